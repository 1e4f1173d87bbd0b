"""Tables that advance together: what readers see when a run stops between two writes."""

import itertools

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from salesmart.plans import star as plans
from salesmart.sources.commits import CommittedTables
from salesmart.sources.landing import WRITE_OPTIONS
from salesmart.streaming import star
from tests.rows import line, lines


class Stopped(Exception):
    pass


def stop_after(monkeypatch, writes):
    """Let ``writes`` Parquet writes pass and break off at the next."""
    done, write = itertools.count(1), DataFrameWriter.parquet

    def limited(self, path, *args, **kwargs):
        if next(done) > writes:
            raise Stopped(path)
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", limited)


def test_commits_count_once_and_replace_by_key(spark, scratch):
    store = CommittedTables(spark, f"{scratch}/store")
    rows = lambda *data: spark.createDataFrame(list(data), "k int, v string")
    read = lambda: sorted(map(tuple, store.read("t").collect()), key=str)
    assert store.read("t") is None
    assert store.commit("a", {"t": rows((1, "x"), (1, "x"), (2, "y"), (None, "n"))})
    assert not store.commit("a", {"t": rows((9, "z"))})
    assert store.commit("b", {"t": rows((1, "new"), (None, "m")), "u": rows()}, replace={"t": "k"})
    assert read() == [(1, "new"), (2, "y"), (None, "m"), (None, "n")]
    assert store.commit("c", {"t": rows((1, "more"))})
    assert store.commit("d", {"t": rows((2, "last"))}, replace={"t": "k"})
    assert read() == [(1, "more"), (1, "new"), (2, "last"), (None, "m"), (None, "n")]
    assert store.read("u").columns == ["k", "v"] and store.read("u").count() == 0


def land(spark, folder, *rows):
    lines(spark, *rows).coalesce(1).write.options(**WRITE_OPTIONS).mode("append").csv(folder)


@pytest.mark.parametrize("writes", [0, 4, 6])
def test_star_load_stopped_after_any_write_adds_every_row_once(spark, scratch, monkeypatch, writes):
    """A micro-batch makes six writes and the record that commits them."""
    store = CommittedTables(spark, f"{scratch}/star")
    old = lines(spark, line(file_name="old"), line(file_name="old", customer_id=None))
    stored = {"dim_product": plans.dim_product(lines(spark, line(product_id="P0")))}
    assert star.start_star(store, old, stored, old.select("file_name"), "2025-12-31")
    landing, checkpoint = f"{scratch}/landing", f"{scratch}/checkpoint"
    land(spark, landing, line(file_name="old"))
    land(spark, landing, line(file_name="a", customer_id="C2", city="Bonn"),
         line(file_name="a", customer_id="C2", city="Bonn"), line(file_name="a", order_id=None))
    with monkeypatch.context() as patch:
        stop_after(patch, writes)
        with pytest.raises(Exception):
            star.incremental_star_load(store, landing, checkpoint, "2025-12-31")
    assert store.read("fact_sales").count() == 2
    first = star.incremental_star_load(store, landing, checkpoint, "2025-12-31")
    assert {r.table_name: tuple(r)[1:] for r in first.collect()} == {
        "dim_customer": (2, 1, 3), "dim_product": (2, 0, 2), "dim_order": (1, 1, 2),
        "dim_location": (1, 1, 2), "fact_sales": (2, 3, 5),
    }
    for again in (checkpoint, f"{scratch}/other"):
        report = star.incremental_star_load(store, landing, again, "2025-12-31")
        assert {r.rows_added for r in report.collect()} == {0}


def test_commit_made_just_before_a_stop_is_not_repeated(spark, scratch, monkeypatch):
    store = CommittedTables(spark, f"{scratch}/star")
    land(spark, f"{scratch}/landing", line(file_name="a"), line(file_name="a"))
    commit = CommittedTables.commit

    def stop_afterwards(self, *args, **kwargs):
        commit(self, *args, **kwargs)
        raise Stopped

    with monkeypatch.context() as patch:
        patch.setattr(CommittedTables, "commit", stop_afterwards)
        with pytest.raises(Exception):
            star.incremental_star_load(store, f"{scratch}/landing", f"{scratch}/checkpoint")
    star.incremental_star_load(store, f"{scratch}/landing", f"{scratch}/checkpoint")
    assert store.read("fact_sales").count() == 2
    assert store.read("dim_customer").count() == 1
