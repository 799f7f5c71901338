"""Merges by key rewrite only the buckets they touch; the customer feed uses them. All rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.sources.keyed import KeyedTable, upsert
from ledgerline.sources.store import TableStore
from ledgerline.streaming.drop_folder import FEED_SCHEMA, merge_batch


def test_a_small_batch_rewrites_few_buckets(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    table = KeyedTable(store, "t", "k", buckets=16)
    assert table.read() is None
    upsert(table, spark.range(1000).select(F.col("id").alias("k"), F.lit("old").alias("v")))
    before = table.read()
    changed = upsert(table, spark.createDataFrame([(3, "new"), (5, "new"), (2000, "new")], "k long, v string"))
    folders = [p.name for p in (tmp_path / "t" / "data" / "v=2").iterdir() if p.is_dir()]
    assert 1 <= len(folders) == len(changed) <= 3
    again = KeyedTable(store, "t", "k", buckets=99)  # the stored number of buckets counts
    assert again.buckets == 16
    rows = {r.k: r.v for r in again.read().collect()}
    assert len(rows) == again.read().count() == 1001 and {k for k, v in rows.items() if v == "new"} == {3, 5, 2000}
    assert before.filter("v = 'new'").isEmpty()  # an earlier reader keeps its rows
    assert upsert(again, spark.createDataFrame([], "k long, v string")) == set()


def test_an_unfinished_merge_stays_invisible(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    table = KeyedTable(store, "t", "k", buckets=4)
    upsert(table, spark.range(20).select(F.col("id").alias("k")))
    spark.range(5).write.parquet(str(tmp_path / "t" / "data" / "v=2" / "key_bucket=0"))  # written, never committed
    assert KeyedTable(store, "t", "k").read().count() == 20
    upsert(table, spark.createDataFrame([(50, 1)], "k long, extra int"))
    assert sorted(r.k for r in KeyedTable(store, "t", "k").read().collect()) == [*range(20), 50]
    with pytest.raises(ValueError):
        table.replace(spark.range(20).select(F.col("id").alias("k")), {0})


def feed(spark, *rows):
    return spark.createDataFrame([(i, name, "a@example.com", 30, "F", "Lima", dt.date(2024, 1, 1), file, n)
                                  for i, name, file, n in rows], FEED_SCHEMA)


def test_the_feed_keeps_first_rows_and_replays_change_nothing(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    late = feed(spark, (1, "second", "c_2024-02-01.csv", 1), (2, "two", "c_2024-02-01.csv", 2), (9, "lost", "c.csv", 1), (9, "lost", None, 2))
    early = feed(spark, (1, "first", "c_2024-01-01.csv", 1))
    assert merge_batch(late, store, 0)["inserted"] == 2
    assert merge_batch(early, store, 1) == {"batch_id": 1, "rows_read": 1, "inserted": 0, "quarantined": 0, "skipped": 1}
    again = merge_batch(late, store, 2)
    assert (again["inserted"], again["quarantined"], again["skipped"]) == (0, 2, 2)
    master = KeyedTable(store, "customer_master", "cliente_id").read()
    assert {r.cliente_id: r.nombre for r in master.collect()} == {1: "first", 2: "two"}
    assert store.read_log("customer_master_quarantine").count() == 2
