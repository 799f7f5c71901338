"""The interval report and new register entries, on rows made up for the tests and on a small data set."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.plans import contact, waste

REPORT = ("reporte_id long, Fecha string, Intervalo string, Cola string, Enc_Enviadas string, Enc_Realizadas string, "
          "Enc_Positivas string, Enc_Neutras string, Enc_Negativas string, SLA string, AHT_Min string, AWT string")


def test_interval_report_is_typed(spark):
    rows = [(1, "2021-01-01", "06:30:00", " Cola 1", "5", "3", "1", "1", "1", "89,41%", "1.008,5", "1,31"),
            (2, "s/f", "06:30:00", "Cola 1", "n/d", " 2 ", "2", None, "0", "n/d", None, "0,08"),
            (3, "2021-01-02", None, None, "4", None, "1", "0", "0", "100%", "7", "x")]
    a, b, c = contact.interval_report_csat(spark.createDataFrame(rows, REPORT)).orderBy("reporte_id").collect()
    assert (a.fecha, a.interval_start.strftime("%F %T"), a.cola) == (dt.date(2021, 1, 1), "2021-01-01 06:30:00", "Cola 1")
    assert (a.sla_pct, a.aht_min, a.awt_min, a.interval_csat) == (89.41, 1008.5, 1.31, 66.7)
    assert (b.fecha, b.interval_start, b.surveys_sent, b.surveys_answered, b.interval_csat) == (None, None, None, 2, 100.0)
    assert (c.interval_start, c.surveys_answered, c.interval_csat, c.awt_min) == (None, None, 0.0, None)


def test_interval_report_of_the_small_data_set(spark, small_dir):
    out = contact.interval_csat_etl(spark, small_dir)
    total, timed, odd = out.agg(F.count("*"), F.count("interval_start"),
                                F.count_if(~F.col("interval_csat").between(0, 100))).first()
    assert total == spark.read.parquet(f"{small_dir}/interval_report.parquet").count() and timed > 0.9 * total and odd == 0


def test_entries_get_the_keys_of_all_seven_dimensions(spark, small_dir):
    entries = spark.read.parquet(f"{small_dir}/waste_entries.parquet").collect()
    names = {}
    for r in spark.read.parquet(f"{small_dir}/waste_dimensions.parquet").collect():
        key = r.Dimension, r.Nombre.strip().lower()
        names[key] = min(r.Clave, names.get(key, r.Clave))
    found = {r.entrada_id: r for r in waste.waste_resolve_keys(spark, small_dir).collect()}
    assert len(found) == len(entries)
    for entry in entries:
        keys = {d: None if entry[d] is None else names.get((d, entry[d].strip().lower())) for d in waste.DIMENSIONS}
        row = found[entry.entrada_id]
        assert {d: row[f"{d}ID"] for d in waste.DIMENSIONS} == keys
        missing = [d for d in waste.DIMENSIONS if entry[d] is not None and keys[d] is None]
        assert row.unresolved == (",".join(missing) or None)
