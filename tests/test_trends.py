"""Customer history and forecasts against plain Python, on lines made up for the tests."""

import datetime as dt
import random

import numpy as np

from salesmart.plans import trends
from tests.rows import line, lines


def test_every_dated_line_lies_in_one_version(spark):
    rnd = random.Random(3)
    rows = [line(customer_id=rnd.choice("AB") if n % 9 else None,
                 order_date=f"2012-0{rnd.randint(1, 9)}-0{rnd.randint(1, 9)}" if n % 7 else "junk",
                 customer_name=rnd.choice(["X", "Y", None]), segment=rnd.choice(["S", None]))
            for n in range(150)]
    versions = trends.customer_history(lines(spark, *rows, *rows)).collect()
    open_ended = dt.date(9999, 1, 1)
    for customer in "AB":
        mine = sorted((v for v in versions if v.customer_id == customer), key=lambda v: v.valid_from)
        assert [v.is_current for v in mine] == [False] * (len(mine) - 1) + [True]
        for one, after in zip(mine, mine[1:]):
            assert one.valid_to + dt.timedelta(1) == after.valid_from
            assert (one.customer_name, one.segment) != (after.customer_name, after.segment)
        days = {}
        for r in lines(spark, *rows).where(f"customer_id = '{customer}' and order_date != 'junk'").collect():
            state = (r.customer_name is None, r.customer_name or "", r.segment is None, r.segment or "")
            day = dt.date.fromisoformat(r.order_date)
            days[day] = min(days.get(day, state), state)
        for day, state in days.items():
            holding = [v for v in mine if v.valid_from <= day <= (v.valid_to or open_ended)]
            assert len(holding) == 1
            assert (holding[0].customer_name or "", holding[0].segment or "") == (state[1], state[3])


def test_forecast_matches_least_squares(spark):
    """Series with gaps, one of them with a single line."""
    rnd = random.Random(8)
    rows, totals = [], {("EU", "Chairs"): np.zeros(48), ("EU", None): np.zeros(48)}
    for _ in range(80):
        month, sales = rnd.randrange(48), rnd.choice([None, rnd.uniform(-5, 90)])
        totals["EU", "Chairs"][month] += sales or 0
        date = f"{2011 + month // 12}-{month % 12 + 1:02d}-11"
        rows.append(line(market="EU", sub_category="Chairs", order_date=date, sales=sales))
    totals["EU", None][47] = 48.0
    rows += [line(market="EU", sub_category=None, order_date="2014-12-31", sales=48.0),
             line(market="EU", sub_category="Late", order_date="2015-01-01", sales=9.0),
             line(market="EU", sub_category="Chairs", order_date="n/a", sales=9.0)]
    t = np.arange(1, 61)
    design = np.column_stack([np.eye(12)[(t - 1) % 12], t])
    got = trends.sales_forecast(lines(spark, *rows)).collect()
    assert len(got) == 24
    for key, values in totals.items():
        fit = np.linalg.lstsq(design[:48], values, rcond=None)[0]
        mine = sorted((r for r in got if (r.market, r.sub_category) == key), key=lambda r: r.month)
        assert [r.month for r in mine] == [dt.date(2015, m, 1) for m in range(1, 13)]
        assert np.allclose([r.forecast_sales for r in mine], design[48:] @ fit)
