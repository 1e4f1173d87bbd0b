import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesmart.plans import star
from salesmart.sources.lake import read_lake_table, write_lake_table
from tests.rows import line, lines


def test_one_product_with_two_names_keeps_the_lower(spark):
    df = lines(spark, line(product_name="Zed"), line(product_name="Chair"), line(product_name=None))
    rows = star.dim_product(df).collect()
    assert len(rows) == 1 and rows[0].product_name == "Chair"


def test_repeated_line_gives_two_fact_rows_and_one_member(spark):
    df = lines(spark, line(), line(), line(order_date="2012-02-30"))
    fact = star.fact_sales(df)
    assert fact.count() == 3
    assert fact.where(F.col("date_key").isNull()).count() == 1
    assert star.dim_customer(df, "2025-01-01").count() == 1


def test_stored_customer_keeps_row_and_created_date(spark):
    stored = spark.createDataFrame(
        [("AB-00000001", "Ann Bell", "Corporate", "Retail", dt.date(2020, 1, 1)),
         ("ZZ-00000009", "Gone Away", "Consumer", "Retail", dt.date(2019, 5, 5))],
        "customer_id string, customer_name string, segment string, customer_type string, created_date date",
    )
    df = lines(spark, line(segment="Consumer"), line(customer_id="NEW-1", customer_name="Neo"))
    merged = {r.customer_id: r for r in star.merge_customers(stored, df, "2025-12-31").collect()}
    assert merged["AB-00000001"].segment == "Corporate"
    assert merged["AB-00000001"].created_date == dt.date(2020, 1, 1)
    assert "ZZ-00000009" in merged
    assert merged["NEW-1"].created_date == dt.date(2025, 12, 31)
    again = star.merge_customers(star.merge_customers(stored, df, "2025-12-31"), df, "2026-01-01")
    assert sorted(again.collect()) == sorted(merged.values())


def test_location_in_two_regions_and_null_parts(spark):
    df = lines(
        spark,
        line(city="a", state=None, country="x", region="West"),
        line(city="a", state=None, country="x", region="East"),
        line(city=None, state="a", country="x"),
    )
    rows = star.dim_location(df).collect()
    assert len(rows) == 2
    by = {(r.city, r.state): r for r in rows}
    assert by[("a", None)].region == "East"
    assert by[("a", None)].location_key != by[(None, "a")].location_key


def test_failed_write_leaves_old_version(spark, scratch):
    path = f"{scratch}/t"
    write_lake_table(spark.range(3), path)
    bad = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        write_lake_table(bad, path)
    assert read_lake_table(spark, path).count() == 3


def test_redelivery_tells_null_positions_apart(spark):
    from salesmart.plans import quality

    listing = spark.createDataFrame(
        [("a.csv", dt.datetime(2025, 9, 1)), ("b.csv", dt.datetime(2025, 9, 2)), ("c.csv", dt.datetime(2025, 9, 3))],
        "file_name string, written_at timestamp_ntz",
    )
    df = lines(
        spark,
        line(file_name="a.csv", customer_name="a", segment=None),
        line(file_name="b.csv", customer_name=None, segment="a"),
        line(file_name="c.csv", customer_name="a", segment=None, arrival_time="2025-09-03 00:00:00"),
        line(file_name="c.csv", customer_name="a", segment=None),
    )
    got = [(r.file_name, r.original_file, r.row_count) for r in quality.redelivered_files(df, listing).collect()]
    assert got == [("c.csv", "a.csv", 2)]


def test_new_location_with_a_key_in_use_stops_the_merge(spark):
    new = star.dim_location(lines(spark, line(city="Bonn"))).first().location_key
    stored = star.dim_location(lines(spark, line(city="Lyon")))
    used = stored.withColumn("location_key", F.lit(new))
    assert star.merge_locations(stored, lines(spark, line(city="Bonn"))).count() == 2
    with pytest.raises(Exception, match="two members share the location_key"):
        star.merge_locations(used, lines(spark, line(city="Bonn"))).collect()
