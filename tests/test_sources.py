"""File sources, sinks, key maintenance and cleaning helpers on small files the tests write."""

import datetime as dt
import os
import tempfile
import zipfile

from pyspark.sql import functions as F

from ledgerline.operators import clean
from ledgerline.sources import files
from ledgerline.sources.store import TableStore, assign_ids, delete_with_archive, update_by_key


def _tmp():
    return tempfile.mkdtemp(prefix="src-test-")


def test_read_delimited_null_tokens(spark):
    d = _tmp()
    with open(os.path.join(d, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write("id;amount;name\n1;2.5;ana\n2;NaN;NULL\n3;nan;\"b;c\"\n")
    df = files.read_delimited(spark, d, "id int, amount double, name string", sep=";")
    rows = sorted((r.id, r.amount, r.name) for r in df.collect())
    assert rows == [(1, 2.5, "ana"), (2, None, None), (3, None, "b;c")]


def test_bulk_load_keeps_going_past_bad_rows(spark):
    d = _tmp()
    with open(os.path.join(d, "b.csv"), "w", encoding="utf-8") as fh:
        fh.write("id,qty\n1, 5\nx,7\n3,9\n")
    good, bad = files.bulk_load(spark, d, "id int, qty int")
    assert sorted((r.id, r.qty) for r in good.collect()) == [(1, 5), (3, 9)] and bad.count() == 1


def _xlsx(path, rows):
    """A minimal workbook with inline strings (made up for the test)."""
    def cell(ref, v):
        return f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'
    body = "".join(f'<row r="{i + 1}">' + "".join(cell(f"{chr(65 + j)}{i + 1}", v) for j, v in enumerate(r)) + "</row>"
                   for i, r in enumerate(rows))
    sheet = ('<?xml version="1.0"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
             f"<sheetData>{body}</sheetData></worksheet>")
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/worksheets/sheet1.xml", sheet)


def test_read_workbooks_decodes_on_executors(spark):
    d = _tmp()
    _xlsx(os.path.join(d, "customer 2024-01-02.xlsx"), [["serial", "email"], ["1", "a@x.test"], ["2", "b@x.test"]])
    _xlsx(os.path.join(d, "customer 2024-01-03.xlsx"), [["email", "serial"], ["c@x.test", "3"]])
    df = files.read_workbooks(spark, os.path.join(d, "*.xlsx"), ["serial", "email"])
    got = sorted((r.serial, r.email, r.file_name, r.row_in_file) for r in df.collect())
    assert got == [("1", "a@x.test", "customer 2024-01-02.xlsx", 1), ("2", "b@x.test", "customer 2024-01-02.xlsx", 2),
                   ("3", "c@x.test", "customer 2024-01-03.xlsx", 1)]


def test_read_latest_snapshot_by_name(spark):
    d = _tmp()
    for name, v in [("feed 2024-01-01.csv", 1), ("feed 2024-03-01.csv", 2), ("feed undated.csv", 3)]:
        with open(os.path.join(d, name), "w") as fh:
            fh.write(f"v\n{v}\n")
    df = files.read_latest_snapshot(spark, d, "*.csv", fmt="csv", header=True)
    rows = df.collect()
    assert [(r.v, r.file_date) for r in rows] == [("2", dt.date(2024, 3, 1))]


def test_export_round_trip(spark):
    d = _tmp()
    df = spark.createDataFrame([(1, "ñandú")], "id int, name string")
    files.export_rows(df, os.path.join(d, "out"), "csv", single_file=True)
    back = spark.read.option("header", True).csv(os.path.join(d, "out")).collect()
    assert [(r.id, r.name) for r in back] == [("1", "ñandú")]


def test_conform_by_name_and_missing(spark):
    df = spark.createDataFrame([("7", "x")], "ID string, Extra string")
    out = clean.conform(df, "id int, name string", on_missing="null")
    assert out.columns == ["id", "name"] and out.first() == (7, None)


def test_recode_complete_months_and_rules(spark):
    df = spark.createDataFrame([(1.0, dt.date(2024, 11, 5)), (0.0, dt.date(2024, 12, 2)), (None, dt.date(2024, 12, 9))],
                               "d double, f date")
    rec = [r.s for r in clean.recode(df, "d", {1.0: "approved", 0.0: "rejected", None: "pending"}, out="s").collect()]
    assert rec == ["approved", "rejected", "pending"]
    assert clean.complete_months(df, "f", "2024-12-20").count() == 1
    assert clean.complete_months(df, "f", "2025-01-05").count() == 3
    flags = clean.rule_flags(df, {"ok": F.col("d") > 0}).select("ok").collect()
    assert [r.ok for r in flags] == [True, False, False]


def test_sample_rows_is_stable_and_whole(spark):
    df = spark.range(2000).select((F.col("id") % 500).alias("k"), "id")
    a = {r.k for r in clean.sample_rows(df, "k", 0.1, 7).collect()}
    b = {r.k for r in clean.sample_rows(df.repartition(13), "k", 0.1, 7).collect()}
    assert a == b and 20 < len(a) < 80
    per = clean.sample_rows(df, "k", 0.1, 7).groupBy("k").count().collect()
    assert all(r["count"] == 4 for r in per)


def test_update_assign_and_archive(spark):
    store = TableStore(spark, _tmp())
    store.replace("reg", spark.createDataFrame([(1, "a", 5.0, None), (2, "b", 0.0, None)],
                                               "ID long, Codigo string, Cantidad double, UpdatedAt timestamp_ntz"))
    stamp = dt.datetime(2025, 1, 2)
    out = {r.ID: r for r in update_by_key(store, "reg", spark.createDataFrame([(2, 9.0, "zzz")],
                                                                               "ID long, Cantidad double, Codigo string"),
                                          "ID", ["Cantidad"], stamp=stamp).collect()}
    assert out[2].Cantidad == 9.0 and out[2].Codigo == "b" and out[2].UpdatedAt == stamp and out[1].UpdatedAt is None
    new = assign_ids(spark.createDataFrame([("x",), ("y",)], "n string"), 41, ["n"], code_col="Codigo").collect()
    assert sorted((r.n, r.ID, r.Codigo) for r in new) == [("x", 42, "GR-00000042"), ("y", 43, "GR-00000043")]
    gone = delete_with_archive(store, "reg", "reg_archive", spark.createDataFrame([(1,), (99,)], "ID long"), "ID",
                               stamp).collect()
    kept = store.read("reg").collect()
    assert [r.ID for r in gone] == [1] and [r.ID for r in kept] == [2]


def test_parse_number_decimal_comma(spark):
    from ledgerline.plans.contact import parse_number
    df = spark.createDataFrame([("87,5%",), ("1.234,5",), (" 12 ",), ("n/a",), (None,)], "s string")
    got = [r.v for r in df.select(parse_number("s").alias("v")).collect()]
    assert got == [87.5, 1234.5, 12.0, None, None]


def test_half_written_snapshot_is_skipped(spark):
    root = _tmp()
    store = TableStore(spark, root)
    store.replace("t", spark.createDataFrame([(1,)], "k int"))
    os.makedirs(os.path.join(root, "t", "v=2"))  # a write that died before committing
    assert store.versions("t") == [1]
    path = store.replace("t", spark.createDataFrame([(2,)], "k int"))
    assert path.endswith("v=3") and [r.k for r in store.read("t").collect()] == [2]
