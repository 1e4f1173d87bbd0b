"""Laws of the sampled lines on a whole table."""

import math

from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.sources.tables import read_table


def test_sample_laws_on_the_whole_table(spark, sf001):
    lines = read_table(spark, sf001, "order_lines")
    n = lines.count()
    first = jobs.sampled_lines(spark, sf001)
    second = jobs.sampled_lines(spark, sf001)
    assert first.columns == lines.columns
    k = first.count()
    assert abs(k - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99)
    # Same rows on the same input, partitioning and seed.
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    # Every sampled row is an input row, copies included.
    assert first.exceptAll(lines).count() == 0


def test_load_time_is_one_second_for_all_rows(spark, sf001):
    stamped = jobs.stamp_load_time(spark, sf001)
    row = stamped.agg(
        F.count_distinct("load_time").alias("n"),
        F.max(F.date_format("load_time", "SSS")).alias("ms"),
    ).first()
    assert row.n == 1 and row.ms == "000"
