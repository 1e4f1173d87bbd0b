from pyspark.sql import functions as F

from salesmart.session import SCALE_CONF, configure_for_scale, new_work_dir, work_root
from salesmart.sources.lake import (
    current_version,
    read_if_exists,
    read_lake_table,
    schema_readback,
    write_if_nonempty,
    write_lake_table,
    write_once,
)


def test_versions_replace_whole_tables(spark, scratch):
    path = f"{scratch}/t"
    assert read_if_exists(spark, path) is None
    write_lake_table(spark.range(3), path)
    write_lake_table(spark.range(5), path)
    assert current_version(spark, path) == 2
    assert read_lake_table(spark, path).count() == 5


def test_a_table_can_be_replaced_from_itself(spark, scratch):
    path = f"{scratch}/t"
    write_lake_table(spark.range(3), path)
    write_lake_table(read_lake_table(spark, path).withColumn("id", F.col("id") + 10), path)
    assert sorted(r.id for r in read_lake_table(spark, path).collect()) == [10, 11, 12]


def test_write_once_and_write_if_nonempty(spark, scratch):
    path = f"{scratch}/cal"
    assert write_once(spark.range(2), path) is True
    assert write_once(spark.range(9), path) is False
    assert read_lake_table(spark, path).count() == 2
    assert len(read_lake_table(spark, path).inputFiles()) == 1
    assert write_if_nonempty(spark.range(0), path) is False
    assert read_lake_table(spark, path).count() == 2


def test_schema_readback(spark, scratch):
    path = f"{scratch}/s"
    write_lake_table(spark.createDataFrame([(1, "a")], "n int, t string"), path)
    rows = [tuple(r) for r in schema_readback(spark, path).collect()]
    assert rows == [(1, "n", "int", True), (2, "t", "string", True)]


def test_work_folders_sit_under_the_checkpoint_folder(spark):
    root = work_root(spark)
    assert root.rstrip("/") in new_work_dir(spark, "job")
    assert new_work_dir(spark, "job") != new_work_dir(spark, "job")


def test_scale_settings_keep_explicit_ones(spark):
    configure_for_scale(spark, input_bytes=10 * (256 << 20))
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) >= 11
    assert set(SCALE_CONF) >= {"spark.sql.adaptive.skewJoin.enabled"}
    spark.conf.set("spark.sql.shuffle.partitions", "8")
