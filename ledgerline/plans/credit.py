"""Credit risk: application master, approval reports, rule check, bands, models, forecast."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.arith import pct, safe_ratio
from ledgerline.functions.calendar import month_start, week_start
from ledgerline.functions.text import band
from ledgerline.operators import ml
from ledgerline.operators import timeseries as ts
from ledgerline.operators.clean import rule_violations
from ledgerline.sources.tables import SCHEMAS, Tables

NUMERIC_FEATURES = ["edad", "ingresos_anuales", "puntaje_crediticio", "deuda_actual", "antiguedad_laboral",
                    "numero_dependientes"]
CATEGORICAL_FEATURES = ["historial_pagos", "estado_civil", "tipo_empleo"]

# Band labels used by the credit dashboards.
AGE_BANDS = ([None, 18, 30, 40, 50, 60, None],
             ["0: <18", "A: 18-29", "B: 30-39", "C: 40-49", "D: 50-59", "E: 60+"])
SCORE_BANDS = ([300, 500, 600, 650, 700, 750, 851],
               ["1: Muy Bajo (300-499)", "2: Bajo (500-599)", "3: Medio Bajo (600-649)",
                "4: Medio Alto (650-699)", "5: Alto (700-749)", "6: Muy Alto (750-850)"])
INCOME_BANDS = ([0, 20000, 40000, 60000, 80000, 100000, None],
                ["1: Muy Bajo (0-19,999)", "2: Bajo (20,000-39,999)", "3: Medio Bajo (40,000-59,999)",
                 "4: Medio Alto (60,000-79,999)", "5: Alto (80,000-99,999)", "6: Muy Alto (100,000+)"])


def _banded(c: str, spec) -> F.Column:
    edges, labels = spec
    if edges[0] is None:  # open bottom band
        first = F.when(F.col(c) < F.lit(edges[1]), F.lit(labels[0]))
        rest = band(c, edges[1:], labels[1:])
        return F.coalesce(first, rest)
    return band(c, edges, labels)


def applications(spark: SparkSession, root: str) -> DataFrame:
    """One row per application (repeated rows are identical copies)."""
    return Tables(spark, root).credit_applications.dropDuplicates(["id_cliente"])


def master(apps: DataFrame) -> DataFrame:
    estado = F.when(F.col("solicitud_credito") == 1, "approved").when(
        F.col("solicitud_credito") == 0, "rejected").when(F.col("solicitud_credito").isNull(), "pending")
    return apps.select("*", estado.alias("estado"), month_start("fecha_solicitud").alias("inicio_mes"),
                       week_start("fecha_solicitud", "monday").alias("inicio_semana"))


def master_violations(apps: DataFrame) -> DataFrame:
    """Rows breaking the master's integrity rules (side output; rows are still kept)."""
    checks = [
        ("edad_range", ~F.col("edad").between(18, 80)),
        ("puntaje_range", ~F.col("puntaje_crediticio").between(300, 850)),
        ("ingresos_negative", F.col("ingresos_anuales") < 0),
        ("deuda_negative", F.col("deuda_actual") < 0),
        ("historial_domain", ~F.col("historial_pagos").isin("good", "fair", "poor")),
    ]
    parts = [apps.filter(F.coalesce(cond, F.lit(False))).select("id_cliente", F.lit(name).alias("rule"))
             for name, cond in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def credit_prepare(spark: SparkSession, root: str) -> DataFrame:
    return master(applications(spark, root))


def approval_counts(df: DataFrame, by: str) -> DataFrame:
    d = F.col("solicitud_credito")
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("total_solicitudes"), F.count(d).alias("solicitudes_revisadas"),
        F.count_if(d == 1).alias("solicitudes_aprobadas"), F.count_if(d == 0).alias("solicitudes_rechazadas"),
        F.count_if(d.isNull()).alias("solicitudes_pendientes"))


def approval_summary(spark: SparkSession, root: str) -> DataFrame:
    apps = applications(spark, root).withColumn("fecha_mes", month_start("fecha_solicitud"))
    agg = approval_counts(apps, "fecha_mes")
    return agg.withColumn("tasa_aprobacion", pct("solicitudes_aprobadas", "solicitudes_revisadas"))


def approval_rule(df: DataFrame) -> F.Column:
    """Written approval rule: score > 650, income > 30,000, good/fair history, debt < 0.4 income."""
    ok = ((F.col("puntaje_crediticio") > 650) & (F.col("ingresos_anuales") > 30000)
          & F.col("historial_pagos").isin("good", "fair")
          & (F.col("deuda_actual") < F.lit(0.4) * F.col("ingresos_anuales")))
    return F.when(F.coalesce(ok, F.lit(False)), 1).otherwise(0)


def credit_rule_check(spark: SparkSession, root: str) -> DataFrame:
    reviewed = applications(spark, root).filter(F.col("solicitud_credito").isNotNull())
    scored = reviewed.select(F.col("solicitud_credito").cast("int").alias("y"), approval_rule(reviewed).alias("p"))
    return ml.confusion_metrics(scored, "y", "p")


#: Band column of each reported dimension.
BAND_COLUMNS = {"edad": "banda_edad", "puntaje": "banda_puntaje", "ingresos": "banda_ingresos",
                "puntaje_ingresos": "banda_puntaje_ingresos"}


def with_bands(apps: DataFrame) -> DataFrame:
    """``apps`` with its age, score and income bands, and the latter two crossed; null where a value has no band."""
    banded = (apps.withColumn("banda_edad", _banded("edad", AGE_BANDS))
              .withColumn("banda_puntaje", _banded("puntaje_crediticio", SCORE_BANDS))
              .withColumn("banda_ingresos", _banded("ingresos_anuales", INCOME_BANDS)))
    both = F.col("banda_puntaje").isNotNull() & F.col("banda_ingresos").isNotNull()
    return banded.withColumn("banda_puntaje_ingresos", F.when(both, F.concat_ws(" | ", "banda_puntaje", "banda_ingresos")))


def per_band(banded: DataFrame, columns: dict[str, str], *measures: F.Column) -> DataFrame:
    """``measures`` per ``dimension`` and ``band``; ``columns`` maps dimensions to band columns."""
    entries = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(c).alias("band")) for d, c in columns.items()])
    return banded.select("*", F.inline(entries)).filter(F.col("band").isNotNull()).groupBy("dimension", "band").agg(*measures)


def credit_band_rates(spark: SparkSession, root: str) -> DataFrame:
    reviewed = with_bands(applications(spark, root).filter(F.col("solicitud_credito").isNotNull()))
    return per_band(reviewed, BAND_COLUMNS, F.count("*").alias("revisadas"),
                    F.count_if(F.col("solicitud_credito") == 1).alias("aprobadas")) \
        .withColumn("tasa_aprobacion", pct("aprobadas", "revisadas"))


def credit_income_bins(spark: SparkSession, root: str, n: int = 6) -> DataFrame:
    apps = applications(spark, root).filter(F.col("ingresos_anuales").isNotNull())
    lo, hi = apps.agg(F.min("ingresos_anuales"), F.max("ingresos_anuales")).first()
    grid = spark.range(1, n + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return grid.select("bin", *[F.lit(None).cast(t).alias(c) for c, t in
                                    [("lower", "double"), ("upper", "double"), ("solicitudes", "bigint"),
                                     ("revisadas", "bigint"), ("aprobadas", "bigint"),
                                     ("tasa_aprobacion", "double")]])
    w = (hi - lo) / n
    x = F.col("ingresos_anuales")
    idx = F.lit(1)
    for i in range(1, n):
        idx = idx + F.when(x > F.lit(lo + i * w), 1).otherwise(0)
    d = F.col("solicitud_credito")
    agg = apps.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("solicitudes"), F.count(d).alias("revisadas"),
                                             F.count_if(d == 1).alias("aprobadas"))
    out = grid.join(agg, "bin", "left")
    return out.select("bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(w)).alias("lower"),
                      (F.lit(lo) + F.col("bin") * F.lit(w)).alias("upper"),
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("solicitudes", "revisadas", "aprobadas")]) \
        .withColumn("tasa_aprobacion", pct("aprobadas", "revisadas"))


def credit_trailing_weekly(spark: SparkSession, root: str, months: int = 17) -> DataFrame:
    apps = applications(spark, root)
    start = apps.agg(F.add_months(F.trunc(F.max("fecha_solicitud"), "month"), -months)).scalar()
    window = apps.filter(F.col("fecha_solicitud") >= start)
    d = F.col("solicitud_credito")
    agg = window.groupBy(week_start("fecha_solicitud", "monday").alias("inicio_semana")).agg(
        F.count(F.lit(1)).alias("total"), F.count(d).alias("revisadas"), F.count_if(d == 1).alias("aprobadas"),
        F.count_if(d.isNull()).alias("pendientes"))
    return agg.withColumn("tasa_aprobacion", pct("aprobadas", "revisadas"))


def credit_validation_report(spark: SparkSession, root: str) -> DataFrame:
    raw = Tables(spark, root).credit_applications
    cols = [c.split()[0] for c in SCHEMAS["credit_applications"].split(", ")]
    rules = [("not_null", c, F.col(c).isNull()) for c in cols]
    rules += [("range", "edad", ~F.col("edad").between(18, 80)),
              ("range", "puntaje_crediticio", ~F.col("puntaje_crediticio").between(300, 850)),
              ("non_negative", "ingresos_anuales", F.col("ingresos_anuales") < 0),
              ("non_negative", "deuda_actual", F.col("deuda_actual") < 0),
              ("domain", "historial_pagos", ~F.col("historial_pagos").isin("good", "fair", "poor")),
              ("domain", "estado_civil", ~F.col("estado_civil").isin("single", "married", "divorced", "widowed")),
              ("domain", "tipo_empleo", ~F.col("tipo_empleo").isin("salaried", "self-employed", "contractor",
                                                                    "unemployed")),
              ("domain", "solicitud_credito", ~F.col("solicitud_credito").isin(0.0, 1.0))]
    base = rule_violations(raw, rules)
    dup = (raw.groupBy("id_cliente").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
           .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations")))
    unique = dup.select(
        F.lit("unique").alias("rule"), F.lit("id_cliente").alias("column_name"), "violations",
        F.lit(raw.count()).cast("long").alias("rows"))
    return base.unionByName(unique)


def credit_score_roc(spark: SparkSession, root: str) -> DataFrame:
    reviewed = applications(spark, root).filter(F.col("solicitud_credito").isNotNull())
    pts = ml.roc_points(reviewed.select(F.col("solicitud_credito").cast("int").alias("y"),
                                        "puntaje_crediticio"), "y", "puntaje_crediticio")
    return pts.select(F.col("threshold").cast("int"), "tp", "fp", "tn", "fn", "tpr", "fpr", "precision", "auc")


def credit_balanced_training(spark: SparkSession, root: str) -> DataFrame:
    reviewed = applications(spark, root).filter(F.col("solicitud_credito").isNotNull())
    return ml.upsample_copies(reviewed.select("id_cliente", F.col("solicitud_credito").cast("int").alias("y")),
                              "id_cliente", "y")


# ----------------------------------------------------------------- models

def _logistic_pipeline(train: DataFrame, label: str = "label"):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
    idx = [StringIndexer(inputCol=c, outputCol=c + "_idx", handleInvalid="keep") for c in CATEGORICAL_FEATURES]
    ohe = OneHotEncoder(inputCols=[c + "_idx" for c in CATEGORICAL_FEATURES],
                        outputCols=[c + "_ohe" for c in CATEGORICAL_FEATURES], handleInvalid="keep")
    imp = Imputer(inputCols=["ingresos_anuales"], outputCols=["ingresos_imp"], strategy="median")
    num = ["edad", "ingresos_imp", "puntaje_crediticio", "deuda_actual", "antiguedad_laboral", "numero_dependientes"]
    asm = VectorAssembler(inputCols=num + [c + "_ohe" for c in CATEGORICAL_FEATURES], outputCol="raw_features",
                          handleInvalid="keep")
    sc = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol=label, weightCol="class_weight",
                            regParam=0.01, elasticNetParam=0.0, maxIter=100)
    return Pipeline(stages=idx + [ohe, imp, asm, sc, lr]).fit(train)


def _with_balanced_weights(df: DataFrame, label: str) -> DataFrame:
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    w = F.lit(1.0)
    for cls, n in counts.items():
        w = F.when(F.col(label) == cls, F.lit(total / (len(counts) * n))).otherwise(w)
    return df.withColumn("class_weight", w)


def train_logistic(spark: SparkSession, root: str, seed: int = 42, apps: DataFrame | None = None):
    """Fit the approval model; returns (model, threshold, metrics rows, hold-out scored frame).

    ``apps`` are the :func:`applications`, where they are at hand.
    """
    from pyspark.ml.functions import vector_to_array
    reviewed = (apps or applications(spark, root)).filter(F.col("solicitud_credito").isNotNull()) \
        .withColumn("label", F.col("solicitud_credito").cast("int"))
    train, test = ml.stratified_split(reviewed, "id_cliente", "label", 0.7, seed)
    train = _with_balanced_weights(train, "label")
    model = _logistic_pipeline(train)
    scored = model.transform(test.withColumn("class_weight", F.lit(1.0))) \
        .withColumn("p", vector_to_array("probability")[1]).select("id_cliente", "label", "p").cache()
    threshold = ml.best_f1_threshold(scored, "label", "p")
    pred = scored.withColumn("pred", (F.col("p") >= threshold).cast("int"))
    m = ml.confusion_metrics(pred, "label", "pred").first()
    auc = ml.binary_auc(scored, "label", "p")
    rows = [("auc", auc), ("accuracy", m["accuracy"]), ("precision", m["precision"]), ("recall", m["recall"]),
            ("f1", m["f1"]), ("specificity", m["specificity"]), ("npv", m["npv"]), ("threshold", threshold),
            ("rows_train", float(train.count())), ("rows_test", float(test.count()))]
    return model, threshold, rows, scored


def credit_logistic_model(spark: SparkSession, root: str) -> DataFrame:
    _, _, rows, _ = train_logistic(spark, root)
    return spark.createDataFrame([(k, float(v)) for k, v in rows], "metric string, value double")


def score_pending(prepared: DataFrame, model, threshold: float) -> DataFrame:
    from pyspark.ml.functions import vector_to_array
    pending = prepared.filter(F.col("solicitud_credito").isNull()).withColumn("class_weight", F.lit(1.0))
    scored = model.transform(pending).select("id_cliente", vector_to_array("probability")[1].alias("_p"))
    out = prepared.select("id_cliente", F.when(F.col("solicitud_credito").isNull(), "pending")
                          .otherwise("evaluated").alias("estado")).join(scored, "id_cliente", "left")
    pred = F.when(F.col("_p").isNotNull(), (F.col("_p") >= F.lit(threshold)).cast("int"))
    return out.select("id_cliente", "estado", pred.alias("predicted"), F.col("_p").alias("probabilidad_aprobacion"),
                      F.when(pred == 1, F.col("_p")).when(pred == 0, 1 - F.col("_p")).alias("probabilidad_prediccion"))


def predicted_summary(scored: DataFrame, prepared: DataFrame) -> DataFrame:
    """Predicted approvals, rejections and rate among pending rows, overall and by week."""
    pend = scored.filter(F.col("estado") == "pending").join(prepared.select("id_cliente", "inicio_semana"), "id_cliente")
    agg = pend.rollup("inicio_semana").agg(
        F.count_if(F.col("predicted") == 1).alias("aprobadas"), F.count_if(F.col("predicted") == 0).alias("rechazadas"))
    return agg.withColumn("tasa_aprobacion", pct("aprobadas", F.col("aprobadas") + F.col("rechazadas")))


def scaled_applicants(apps: DataFrame) -> tuple[DataFrame, list[str]]:
    """``apps`` with their numeric features as z-scores (missing income as the mean), and the new columns' names."""
    mean_income = apps.agg(F.avg("ingresos_anuales")).first()[0]
    feats = apps.select("id_cliente", "solicitud_credito", *[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES]) \
        .withColumn("ingresos_anuales", F.coalesce("ingresos_anuales", F.lit(mean_income)))
    return ml.standardize(feats, NUMERIC_FEATURES, "_z")[0], [c + "_z" for c in NUMERIC_FEATURES]


def credit_clusters(spark: SparkSession, root: str, ks=range(2, 11), seed: int = 42) -> DataFrame:
    scaled, zcols = scaled_applicants(applications(spark, root))
    k, assigned, _, _ = ml.choose_k_by_cost_ratio(scaled.select("id_cliente", *zcols).cache(), zcols, ks, seed)
    return assigned.select("id_cliente", F.col("cluster").cast("int"), F.lit(k).alias("k"))


# ----------------------------------------------------------------- forecast

def approval_rate_forecast(spark: SparkSession, root: str, h: int = 12) -> DataFrame:
    """Monthly approval rate history stacked with a seasonal ARIMA forecast and 95% bounds."""
    summary = approval_summary(spark, root).filter(F.col("tasa_aprobacion").isNotNull()) \
        .select(F.lit("all").alias("serie"), "fecha_mes", F.col("tasa_aprobacion").alias("value"))

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("fecha_mes")
        y = pdf["value"].to_numpy(dtype=float)
        last = pd.Timestamp(pdf["fecha_mes"].iloc[-1])
        try:
            res = ts.auto_sarima(y, 12, h)
            fc, se = res["forecast"], res["se"]
        except Exception:
            fc = np.repeat(y[-1], h)
            se = np.repeat(np.std(y, ddof=1) if len(y) > 1 else 0.0, h)
        months = ts.month_range(last + pd.DateOffset(months=1), h)
        return pd.DataFrame({"fecha_mes": months, "origen": "forecast", "value": fc,
                             "lower": fc - ts.Z95 * se, "upper": fc + ts.Z95 * se})

    fc = summary.groupBy("serie").applyInPandas(
        fit, "fecha_mes date, origen string, value double, lower double, upper double")
    hist = summary.select("fecha_mes", F.lit("historico").alias("origen"), "value",
                          F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"))
    return hist.unionByName(fc)
