import os

import pytest

from salesmart.operators import assign_batches
from salesmart.schema import DECLARED_HEADER, ORDER_LINE_COLUMNS
from salesmart.sources.landing import (
    HeaderError,
    export_landing_csv,
    normalized_names,
    read_landing_csv,
    read_landing_folder,
)
from tests.rows import line, lines


def test_export_round_trip_keeps_odd_values(spark, scratch):
    # Made-up names with commas, quotes, line breaks, accents and padding.
    rows = [
        line(product_name='Rack, 12" deep, red', customer_name="Zoë Müller"),
        line(product_name="two\nlines", customer_name=" padded "),
        line(product_name="", customer_name=None, sales=None, quantity=None),
        line(product_name='"quoted"', sales=float("nan"), order_date="n/a"),
    ] + [line(order_id=f"O-{i}") for i in range(397)]
    df = lines(spark, *rows)
    folder = f"{scratch}/landing"
    export_landing_csv(assign_batches(df, 200), folder, 200)
    back = read_landing_csv(spark, folder, ORDER_LINE_COLUMNS)
    key = lambda r: tuple(str(v) for v in r)
    assert sorted(map(key, back.collect())) == sorted(map(key, df.collect()))
    files = [f for f in os.listdir(folder) if f.endswith(".csv")]
    counts = sorted(
        spark.read.option("header", "true").option("multiLine", "true").option("escape", '"')
        .csv(os.path.join(folder, f)).count()
        for f in files
    )
    assert counts == [1, 200, 200]


def test_exported_files_have_no_checksum_files_beside_them(spark, scratch):
    """Those double the number of files, and each costs more time than its few rows."""
    export_landing_csv(assign_batches(lines(spark, *[line()] * 5), 2), f"{scratch}/landing", 2)
    names = os.listdir(f"{scratch}/landing")
    assert len([n for n in names if n.startswith("part-")]) == 3
    assert not [n for n in names if n.startswith(".part-")]


def test_many_folders_are_listed_in_few_tasks(spark, scratch):
    for n in range(100):
        os.makedirs(f"{scratch}/landing/day {n}+")
        with open(f"{scratch}/landing/day {n}+/a.csv", "w") as file:
            file.write(f"Order.ID,Sales\nO-{n},1\n")
    spark.sparkContext.setJobGroup("listing", "list a landing folder")
    rows = read_landing_folder(spark, f"{scratch}/landing")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    tasks = [tracker.getStageInfo(s).numTasks for s in stages]
    assert tasks and max(tasks) <= 4 * spark.sparkContext.defaultParallelism < 100
    assert {(r.file_name, r.order_id) for r in rows.collect()} == {(f"day {n}+/a.csv", f"O-{n}") for n in range(100)}


def test_header_names_normalise_and_clash():
    assert normalized_names([" Order.ID ", "Ship.Mode"]) == ["order_id", "ship_mode"]
    with pytest.raises(HeaderError, match="a_b"):
        normalized_names(["a.b", "a_b"])


def test_quantity_text_reads_as_whole_units(spark, scratch):
    path = os.path.join(scratch, "q.csv")
    with open(path, "w") as fh:
        fh.write("Quantity,Sales\n3.0, 4 \n2.7,-12.5\nx,1d\n")
    got = read_landing_csv(spark, path, "Quantity,Sales").select("quantity", "sales").collect()
    assert [(r.quantity, r.sales) for r in got] == [(3, 4.0), (2, -12.5), (None, None)]


def test_inferred_export_names_types_and_required_columns(spark, scratch):
    from salesmart.sources.landing import read_inferred_export

    good = os.path.join(scratch, "good")
    os.makedirs(good)
    with open(os.path.join(good, "x.csv"), "w") as fh:
        fh.write(",".join(DECLARED_HEADER[:22] + ["simulated_customer_group", " Extra "]) + "\n")
        fh.write(",".join(["O-1", "2012-02-29"] + ["t"] * 4 + ["1.5", "2", "3", "0", "1"] + ["u"] * 9 + ["2012", "EMEA", "G", "e"]) + "\n")
    df = read_inferred_export(spark, good)
    assert df.columns[-2:] == ["customer_group", "extra"]
    assert dict(df.dtypes)["sales"] == "double" and dict(df.dtypes)["quantity"] == "int"
    short = os.path.join(scratch, "short")
    os.makedirs(short)
    with open(os.path.join(short, "y.csv"), "w") as fh:
        fh.write(",".join(h for h in DECLARED_HEADER[:22] if h not in ("Profit", "Market")) + "\n")
    with pytest.raises(HeaderError, match="profit, market"):
        read_inferred_export(spark, short)


def test_numeric_text_read_then_filled(spark, scratch):
    from salesmart.operators import coerce_numeric

    path = os.path.join(scratch, "n.csv")
    with open(path, "w") as fh:
        fh.write("Sales,Order.ID\n,a\nn/a,b\nNaN,c\n\"1,200\",d\n1d,e\n 4 ,f\n-12.5,g\n")
    read = read_landing_csv(spark, path, "Sales,Order.ID").orderBy("order_id")
    got = [r.sales for r in coerce_numeric(read).collect()]
    assert got == [0.0, 0.0, 0.0, 0.0, 0.0, 4.0, -12.5]
