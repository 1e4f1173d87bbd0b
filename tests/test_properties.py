"""Property checks of the column functions against plain Python statements."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.functions import order_date

PATTERN = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?")


def expected_day(text):
    """The day a text names, read the way the order-date rule states it."""
    if text is None or not PATTERN.fullmatch(text):
        return None
    try:
        day = dt.date(int(text[:4]), int(text[5:7]), int(text[8:10]))
    except ValueError:
        return None
    if len(text) > 10:
        hh, mm, ss = int(text[11:13]), int(text[14:16]), int(text[17:19])
        if hh > 23 or mm > 59 or ss > 59:
            return None
    return day


digits = st.text(alphabet="0123456789", min_size=1, max_size=4)
texts = st.one_of(
    st.none(),
    st.text(max_size=25),
    st.builds(
        lambda y, m, d, t: f"{y:04d}-{m:02d}-{d:02d}{t}",
        st.integers(1, 9999),
        st.integers(0, 13),
        st.integers(0, 32),
        st.sampled_from(["", " 00:00:00", " 23:59:59", " 24:00:00", " 12:60:00", " 05:17:59.000", " 1:2:3", "T00:00:00"]),
    ),
    st.builds(lambda a, b, c: f"{a}-{b}-{c}", digits, digits, digits),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_order_date_matches_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(order_date("t")).collect()]
    assert got == [expected_day(v) for v in values]


parts = st.one_of(st.none(), st.text(max_size=6))
