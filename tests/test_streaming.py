import datetime as dt
import os

from salesmart.schema import DECLARED_HEADER, ORDER_LINE_COLUMNS
from salesmart.sources.landing import WRITE_OPTIONS
from salesmart.streaming import aggregates, ingest
from tests.rows import line, lines


def _land(df, folder):
    df.select(*ORDER_LINE_COLUMNS).coalesce(1).write.options(**WRITE_OPTIONS).mode("append").csv(folder)


def test_incremental_ingest_adds_each_file_once(spark, scratch):
    landing, bronze, cp = f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/cp"
    seen = spark.createDataFrame([("old.csv",)], "file_name string")
    _land(lines(spark, line(file_name="f1.csv"), line(file_name="f1.csv"), line(file_name="old.csv")), landing)
    first = ingest.incremental_ingest(spark, landing, seen, bronze, cp)
    assert first.count() == 2
    _land(lines(spark, line(file_name="f2.csv", order_id="B")), landing)
    second = ingest.incremental_ingest(spark, landing, seen, bronze, cp)
    assert [r.file_name for r in second.collect()] == ["f2.csv"]
    third = ingest.incremental_ingest(spark, landing, seen, bronze, cp)
    assert third.count() == 0
    total = ingest.incremental_bronze(spark, bronze)
    assert total.count() == 3
    assert sorted(r.file_name for r in ingest.committed_files(spark, bronze).collect()) == ["f1.csv", "f2.csv"]
    assert dict(total.dtypes)["order_date"] == "date"


def test_incremental_ingest_reads_files_of_different_headers(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(f"{landing}/day1")
    short = [n for n in DECLARED_HEADER if n not in ("batch_id", "arrival_time")]
    moved = ["Row.ID", *reversed([f" {n} " for n in DECLARED_HEADER])]
    values = {"Order.Date": "2012-02-29", "Sales": "2.5", "batch_id": "7", "City": '"a\nb, c"'}
    for name, header in {"a.csv": DECLARED_HEADER, "day1/b.csv": short, "c.csv": moved, "old.csv": short}.items():
        row = [name if n.strip() == "Order.ID" else values.get(n.strip(), "") for n in header]
        with open(f"{landing}/{name}", "w", encoding="utf-8-sig" if name == "a.csv" else "utf-8") as file:
            file.write(",".join(header) + "\n" + (",".join(row) + "\n") * 2)
    with open(f"{landing}/clash.csv", "w") as file:
        file.write("Order.ID,order_id\nx,y\n")
    seen = spark.createDataFrame([("old.csv",)], "file_name string")
    added = ingest.incremental_ingest(spark, landing, seen, f"{scratch}/bronze", f"{scratch}/cp")
    got = sorted((r.file_name, r.order_id, r.sales, r.batch_id, r.city) for r in added.collect())
    assert got == [
        (name, name, 2.5, batch, "a\nb, c")
        for name, batch in (("a.csv", 7), ("c.csv", 7), ("day1/b.csv", None)) for _ in range(2)
    ]


def test_daily_sales_survive_restarts(spark, scratch):
    landing, cp, out = f"{scratch}/landing", f"{scratch}/cp", f"{scratch}/out"
    _land(lines(spark, line(sales=1.0), line(sales=2.0, order_date="junk")), landing)
    aggregates.streaming_daily_sales(spark, landing, cp, out)
    _land(lines(spark, line(sales=4.0), line(sales=None)), landing)
    got = aggregates.streaming_daily_sales(spark, landing, cp, out)
    again = aggregates.streaming_daily_sales(spark, landing, cp, out)
    rows = {r.order_date: (r.line_count, r.sales_total) for r in got.collect()}
    assert rows == {dt.date(2012, 2, 29): (3, 5.0), None: (1, 2.0)}
    assert {r.order_date: tuple(r) for r in again.collect()} == {r.order_date: tuple(r) for r in got.collect()}


def test_window_counts_drop_rows_behind_the_watermark(spark, scratch):
    landing, cp, out = f"{scratch}/landing", f"{scratch}/cp", f"{scratch}/out"
    _land(lines(spark, line(event_time="2025-09-01 10:01:00"), line(event_time="2025-09-01 10:05:00")), landing)
    aggregates.event_time_window_counts(spark, landing, cp, out)
    _land(lines(spark, line(event_time="2025-09-01 13:00:00")), landing)
    aggregates.event_time_window_counts(spark, landing, cp, out)
    # Made-up late file: three hours behind the latest event time.
    _land(lines(spark, line(event_time="2025-09-01 10:02:00"), line(event_time="2025-09-01 12:30:00")), landing)
    got = aggregates.event_time_window_counts(spark, landing, cp, out)
    rows = {str(r.window_start): r.row_count for r in got.collect()}
    assert rows == {"2025-09-01 10:00:00": 2, "2025-09-01 13:00:00": 1, "2025-09-01 12:30:00": 1}


def test_hourly_counts_keep_late_files_in_their_hour(spark, scratch):
    landing, cp, out = f"{scratch}/landing", f"{scratch}/cp", f"{scratch}/out"
    _land(lines(spark, line(file_name="a.csv", event_time="2025-09-01 10:05:00"),
                line(file_name="a.csv", event_time="2025-09-01 10:05:00")), landing)
    aggregates.streaming_hourly_counts(spark, landing, cp, out)
    _land(lines(spark, line(file_name="b.csv", event_time="2025-09-01 11:30:00")), landing)
    aggregates.streaming_hourly_counts(spark, landing, cp, out)
    # Made-up late file: sent at 10:40, landing after the 11:00 file.
    _land(lines(spark, line(file_name="c.csv", event_time="2025-09-01 10:40:00"),
                line(file_name="d.csv", event_time="junk")), landing)
    got = aggregates.streaming_hourly_counts(spark, landing, cp, out)
    rows = {str(r.event_hour): (r.file_count, r.row_count) for r in got.collect()}
    assert rows == {"2025-09-01 10:00:00": (2, 3), "2025-09-01 11:00:00": (1, 1)}
