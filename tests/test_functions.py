import datetime as dt

from pyspark.sql import functions as F

from salesmart.functions import category_code, date_key, is_weekend, normalize_name, order_date
from salesmart.plans.star import dim_date


def test_order_date_accepts_the_three_forms_and_rejects_the_rest(spark):
    texts = ["2012-02-29", "2012-02-29 00:00:00", "2012-02-29 00:00:00.000", "2012-02-30",
             "2012-02-30 00:00:00", "junk", "13/07/2012", "", "n/a", "2012-7-4 00:00:00",
             " 2012-02-29", "2012-02-29 25:00:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(order_date("t")).collect()]
    day = dt.date(2012, 2, 29)
    assert got == [day, day, day] + [None] * 10


def test_date_key_and_weekend(spark):
    df = spark.createDataFrame([(dt.date(2011, 1, 1),), (dt.date(2012, 2, 29),), (None,)], "d date")
    rows = df.select(date_key("d").alias("k"), is_weekend("d").alias("w")).collect()
    assert [(r.k, r.w) for r in rows] == [(20110101, True), (20120229, False), (None, False)]


def test_header_name_normalised():
    assert normalize_name(" Order.ID ") == "order_id"


def test_category_code(spark):
    df = spark.createDataFrame([("Home  Office",), (" Tech",), (None,)], "c string")
    assert [r[0] for r in df.select(category_code("c")).collect()] == ["Home__Office", "_Tech", None]


def test_default_calendar(spark):
    cal = dim_date(spark)
    assert cal.count() == 1826
    assert cal.where("is_weekend").count() == 522
    want = {
        20110101: ("Saturday", 7, 52, 1, True),
        20120229: ("Wednesday", 4, 9, 1, False),
        20141229: ("Monday", 2, 1, 4, False),
        20151231: ("Thursday", 5, 53, 4, False),
    }
    got = {
        r.date_key: (r.day_name, r.day_of_week, r.week_of_year, r.quarter, r.is_weekend)
        for r in cal.where(F.col("date_key").isin(list(want))).collect()
    }
    assert got == want


def test_send_time_fills_only_missing_arrival(spark):
    from salesmart.functions import landed_at

    df = spark.createDataFrame(
        [("2025-09-01 10:00:00", "2025-09-01 09:00:00"), (None, "2025-09-01 09:00:00"),
         ("junk", "2025-09-01 09:00:00"), ("2025-09-02", None)],
        "arrival_time string, event_time string",
    )
    got = [str(r[0]) for r in df.select(landed_at()).collect()]
    assert got == ["2025-09-01 10:00:00", "2025-09-01 09:00:00", "None", "2025-09-02 00:00:00"]


def test_text_is_read_to_its_very_end(spark):
    from pyspark.sql import functions as F

    from salesmart.functions.dates import order_date
    from salesmart.functions.text import normalize_name, normalize_name_col
    from salesmart.sources.landing import _typed
    from pyspark.sql.types import LongType

    df = spark.createDataFrame([("2012-02-29\n", "9007199254740993", "﻿ Order.ID ")], "d string, n string, h string")
    got = df.select(order_date("d"), _typed(F.col("n"), LongType()), normalize_name_col(F.col("h"))).first()
    assert tuple(got) == (None, 9007199254740993, "order_id")
    assert normalize_name("﻿ Order.ID ") == "order_id"
