"""Contact centre: prepared cases, service KPIs, statistics, hand-off network, comments.

``prepare_cases`` is the one cleaning step every report reads: it
de-duplicates cases, normalises channel and sentiment, splits the resolver
hand-off list into an array and imputes missing SLA flags and durations in a
fixed order.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.arith import pct, safe_ratio
from ledgerline.functions.calendar import month_start, week_start
from ledgerline.operators import graph, stats, text
from ledgerline.operators.clean import quality_report, trim_all
from ledgerline.operators.ordering import global_rank
from ledgerline.sources.tables import Tables, read_table

MEASURES = ["csat_rating_received", "sentiment_rate", "resolution_time_day", "aht", "talk_time",
            "hold_time", "wrap_up_time", "total_groups"]
CORRELATION_MEASURES = MEASURES + ["first_touch_resolution", "resolved_in_sla"]
TIME_MEASURES = ["aht", "talk_time", "hold_time", "wrap_up_time", "resolution_time_day"]
OPERATING_MEASURES = ["resolution_time_day", "aht", "talk_time", "hold_time", "wrap_up_time", "total_groups"]

# Default comment issue keywords, in priority order for ties.
DEFAULT_ISSUE_KEYWORDS = [
    ("billing", ["invoice", "refund", "charge", "factura"]),
    ("delivery", ["delivery", "arrived", "envío"]),
    ("service", ["agent", "hold", "transferred", "answered", "line"]),
    ("praise", ["thanks", "great", "friendly", "excellent", "buena"]),
]


def prepare_cases(raw: DataFrame) -> DataFrame:
    """Typed, de-duplicated, imputed case table."""
    cases = raw.dropDuplicates(["case_id"])
    parts = F.transform(F.split(F.coalesce(F.col("group_name_history"), F.lit("")), ","), lambda g: trim_all(g))
    groups = F.filter(parts, lambda g: g != F.lit(""))
    cases = cases.select(
        "*",
        month_start("date").alias("month_start"), week_start("date", "sunday").alias("week_start"),
        F.date_format("date", "yyyy-MM").alias("year_month"),
        groups.alias("groups"),
        (F.col("resolution_time_min") / F.lit(1440.0)).alias("_rtd"))
    sla = F.coalesce(F.col("resolved_in_sla"),
                     F.when(F.col("_rtd") < F.lit(60.0 / 1440.0), 1).otherwise(0)).cast("int")
    cases = cases.withColumn("resolved_in_sla", sla)
    rtd = F.coalesce(F.col("_rtd"), F.when((F.col("resolved_in_sla") == 1)
                                           | (F.col("classification") == "PROMOTER"), 0.5).otherwise(1.0))
    comment = trim_all("translated_comments")
    comment = F.when((comment == "") | (comment == "..."), F.lit(None)).otherwise(comment)
    return cases.select(
        "case_id", "date", "month_start", "week_start", "year_month",
        F.lower(trim_all("channel")).alias("channel"), "classification", "issue_classification",
        "groups", F.size("groups").cast("int").alias("total_groups"),
        F.size(F.array_distinct("groups")).cast("int").alias("unique_groups"),
        F.try_element_at("groups", F.lit(-1)).alias("last_group"),
        rtd.cast("double").alias("resolution_time_day"), "resolved_in_sla", "first_touch_resolution",
        "aht", "talk_time", "hold_time", "wrap_up_time", "sentiment_rate", "csat_rating_received",
        comment.alias("comment"), F.lower("sentiment").alias("sentiment"))


def _cases(spark: SparkSession, root: str) -> DataFrame:
    return prepare_cases(Tables(spark, root).support_cases)


def case_prepare(spark: SparkSession, root: str) -> DataFrame:
    return _cases(spark, root)


def service_kpis_of(cases: DataFrame) -> DataFrame:
    agg = cases.rollup("year_month", "channel").agg(
        F.grouping("channel").alias("_all"), F.grouping("year_month").alias("_gm"),
        F.count(F.lit(1)).alias("cases"),
        F.count_if(F.col("classification") == "PROMOTER").alias("_prom"),
        F.count(F.col("classification")).alias("_classified"),
        F.count_if(F.col("resolved_in_sla") == 1).alias("_sla"),
        F.avg("resolution_time_day").alias("mean_resolution_days"),
        F.median("resolution_time_day").alias("median_resolution_days"),
        F.avg("total_groups").alias("mean_groups"),
        F.avg("csat_rating_received").alias("mean_rating"))
    agg = agg.filter(F.col("_gm") == 0)
    return agg.select(
        "year_month", F.when(F.col("_all") == 1, F.lit("ALL")).otherwise(F.col("channel")).alias("channel"),
        "cases",
        F.when(F.col("_classified") > 0, pct("_prom", "cases", digits=1)).alias("csat_score"),
        pct("_sla", "cases", digits=1).alias("sla_percent"),
        "mean_resolution_days", F.col("median_resolution_days").cast("double"),
        "mean_groups", "mean_rating")


def service_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Monthly CSAT, SLA, resolution, hand-offs and rating per channel plus 'ALL'."""
    return service_kpis_of(_cases(spark, root))


def case_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality_report(Tables(spark, root).support_cases)


def capability(df: DataFrame, metric: str, value: str, lsl: float, usl: float = 100.0) -> DataFrame:
    """Cp, Cpk and sigma level of a score series against its specification limits."""
    agg = df.agg(F.count(value).alias("months"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("sd"))
    sd, mean = F.col("sd"), F.col("mean")
    ok = sd.isNotNull() & (sd > 0)
    cpk_raw = F.least(F.lit(usl) - mean, mean - F.lit(lsl)) / (F.lit(3.0) * sd)
    return agg.select(
        F.lit(metric).alias("metric"), "months", "mean", "sd",
        F.when(ok, F.round(F.lit(usl - lsl) / (F.lit(6.0) * sd), 2)).alias("cp"),
        F.when(ok, F.round(cpk_raw, 2)).alias("cpk"),
        F.when(ok, F.round(F.least(F.lit(6.0), F.greatest(F.lit(0.0), F.lit(3.0) * cpk_raw)), 1))
        .alias("sigma_level"))


def csat_capability(spark: SparkSession, root: str) -> DataFrame:
    kpis = service_kpis(spark, root).filter(F.col("channel") == "ALL").cache()
    return capability(kpis, "csat", "csat_score", 75.0).unionByName(capability(kpis, "sla", "sla_percent", 90.0))


def survey_sufficiency(spark: SparkSession, root: str, z: float = 1.96, e: float = 0.05) -> DataFrame:
    """Weekly surveys needed for a proportion estimate at margin ``e`` versus answered."""
    cases = _cases(spark, root)
    agg = cases.groupBy("week_start").agg(F.count(F.lit(1)).alias("sent"),
                                          F.count("csat_rating_received").alias("answered"))
    N, n = F.col("sent").cast("double"), F.col("answered").cast("double")
    z2q = z * z * 0.25
    needed = F.ceil(F.lit(z2q) * N / (F.lit(e * e) * (N - 1) + F.lit(z2q))).cast("long")
    margin = F.when((n > 0) & (N > 1), F.lit(100.0 * z) * F.sqrt(F.lit(0.25) / n * (N - n) / (N - 1)))
    return agg.select("week_start", "sent", "answered", needed.alias("needed"),
                      (F.lit(100.0) * n / N).alias("completion_pct"), margin.alias("achieved_margin_pct")) \
        .withColumn("shortfall", F.greatest(F.lit(0), F.col("needed") - F.col("answered")).cast("long")) \
        .withColumn("sufficient", F.col("answered") >= F.col("needed"))


# ----------------------------------------------------------------- hand-off network

def edges_of(cases: DataFrame, self_loops: bool = True) -> DataFrame:
    m = {"detractor_count": F.when(F.col("classification") == "DETRACTOR", 1).otherwise(0),
         "sla_fail_count": F.when(F.col("resolved_in_sla") == 0, 1).otherwise(0)}
    e = graph.transition_edges(cases, "groups", m, self_loops)
    rate = F.col("detractor_count") / F.col("weight")
    return e.select(F.col("src").alias("from_group"), F.col("dst").alias("to_group"), "weight",
                    "detractor_count", "sla_fail_count", rate.alias("detractor_rate"),
                    (rate * F.col("weight") + F.col("sla_fail_count")).alias("problem_score"))


def handoff_edges(spark: SparkSession, root: str, self_loops: bool = True) -> DataFrame:
    return edges_of(_cases(spark, root), self_loops)


def handoff_nodes(spark: SparkSession, root: str) -> DataFrame:
    cases = _cases(spark, root)
    occ = cases.select(F.explode("groups").alias("group_name"), "classification")
    agg = occ.groupBy("group_name").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_if(F.col("classification") == "DETRACTOR").alias("_det"),
        F.count(F.col("classification")).alias("_cls"))
    e = edges_of(cases).select(F.col("from_group").alias("src"), F.col("to_group").alias("dst"))
    deg = graph.degrees(e).withColumnRenamed("node", "group_name")
    out = agg.join(deg, "group_name", "left")
    share = safe_ratio(F.col("_det"), F.col("_cls"))
    whole = Window.partitionBy()
    lo, hi = F.min("occurrences").over(whole), F.max("occurrences").over(whole)
    size = F.when(hi == lo, F.lit(20.0)).otherwise(F.lit(20.0) + F.lit(80.0) * (F.col("occurrences") - lo) / (hi - lo))
    return out.select("group_name", "occurrences", F.coalesce("degree", F.lit(0)).cast("long").alias("degree"),
                      F.round(F.lit(100.0) * share, 1).alias("detractor_rate"),
                      (share * F.col("occurrences")).alias("problem_score"), size.cast("double").alias("node_size"))


def handoff_betweenness(spark: SparkSession, root: str, distance: str = "count") -> DataFrame:
    e = edges_of(_cases(spark, root)).select(F.col("from_group").alias("src"),
                                              F.col("to_group").alias("dst"), "weight")
    if distance == "inverse":
        length = F.lit(1.0) / F.col("weight")
    elif distance == "hops":
        length = F.lit(1.0)
    else:
        length = F.col("weight").cast("double")
    return graph.betweenness(e, length).select(F.col("node").alias("group_name"), "betweenness")


def handoff_communities(spark: SparkSession, root: str) -> DataFrame:
    """Louvain communities of the undirected hand-off graph, with the partition's modularity."""
    e = edges_of(_cases(spark, root)).select(F.col("from_group").alias("src"),
                                              F.col("to_group").alias("dst"), "weight")
    e = e.cache()
    member = graph.louvain(e).cache()
    q = graph.modularity(e, member)
    return member.select(F.col("node").alias("group_name"), "community", F.lit(q).alias("modularity"))


def critical_paths(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    cases = _cases(spark, root).filter(F.size("groups") > 0)
    agg = cases.groupBy(F.array_join("groups", ",").alias("path")).agg(
        F.count(F.lit(1)).alias("total_cases"),
        F.count_if(F.col("classification") == "DETRACTOR").alias("detractor_count"))
    agg = agg.filter(F.col("total_cases") > 1).withColumn(
        "detractor_rate", F.round(F.lit(100.0) * F.col("detractor_count") / F.col("total_cases"), 1))
    order = [F.col("detractor_rate").desc(), F.col("total_cases").desc(), F.col("path")]
    top = agg.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")) \
        .select("rank", "path", "total_cases", "detractor_count", "detractor_rate")


def group_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return graph.cooccurrence(_cases(spark, root), "groups")


# ----------------------------------------------------------------- statistics

def case_describe(spark: SparkSession, root: str) -> DataFrame:
    return stats.describe(_cases(spark, root), MEASURES)


def case_box_stats(spark: SparkSession, root: str, value: str = "aht", by: str = "channel") -> DataFrame:
    cases = _cases(spark, root).filter(F.col(value).isNotNull())
    quartiles = stats.quantiles(cases, value, [0.25, 0.5, 0.75], (by,)).withColumnRenamed("quantiles", "_q")
    q = cases.groupBy(by).agg(F.avg(value).alias("mean")).join(quartiles, by)
    q = q.select(by, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                 F.col("_q")[2].alias("q3"), "mean")
    fences = q.select(by, (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
                              (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"))
    counts = cases.join(fences, by).groupBy(by).agg(
        F.count_if(F.col(value) < F.col("_lo")).alias("low_outliers"),
        F.count_if(F.col(value) > F.col("_hi")).alias("high_outliers"))
    out = q.join(counts, by)
    shape = F.when(F.abs(F.col("mean") - F.col("median")) < 0.1, "centred") \
        .when(F.col("mean") > F.col("median"), "skewed right").otherwise("skewed left")
    return out.select(by, "q1", "median", "q3", "mean", "low_outliers", "high_outliers", shape.alias("shape"))


def equal_width_histogram(df: DataFrame, value: str, bins: int = 30) -> DataFrame:
    """Left-closed equal-width bins (last one closed), empty bins kept."""
    spark = df.sparkSession
    vals = df.select(F.col(value).cast("double").alias("v")).filter(F.col("v").isNotNull())
    lo, hi = vals.agg(F.min("v"), F.max("v")).first()
    if lo is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, cases bigint")
    if hi == lo:
        return vals.agg(F.lit(1).alias("bin"), F.lit(lo).alias("lower"), F.lit(hi).alias("upper"),
                        F.count(F.lit(1)).alias("cases"))
    w = (hi - lo) / bins
    idx = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(w)).cast("int") + 1, F.lit(bins))
    counts = vals.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("cases"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(w)).alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(w)).alias("upper"),
        F.coalesce("cases", F.lit(0)).cast("long").alias("cases"))


def handle_time_histogram(spark: SparkSession, root: str, column: str = "aht", bins: int = 30) -> DataFrame:
    return equal_width_histogram(_cases(spark, root), column, bins)


def case_tukey_outliers(spark: SparkSession, root: str, k: float = 1.5) -> DataFrame:
    return stats.tukey_outliers(_cases(spark, root), "case_id", TIME_MEASURES, k)


def kpi_correlation(spark: SparkSession, root: str) -> DataFrame:
    return stats.pairwise_correlation(_cases(spark, root), CORRELATION_MEASURES)


def csat_drivers(spark: SparkSession, root: str, target: str = "csat_rating_received") -> DataFrame:
    feats = [c for c in CORRELATION_MEASURES if c != target]
    corr = stats.pairwise_correlation(_cases(spark, root), [target] + feats)
    r = corr.filter((F.col("col_a") == target) & F.col("r").isNotNull()) \
        .select(F.col("col_b").alias("feature"), "r")
    rank = F.row_number().over(Window.orderBy(F.abs("r").desc(), F.col("feature"))).cast("int")
    neg = F.row_number().over(Window.orderBy(F.col("r"), F.col("feature")))
    return r.select("feature", "r", rank.alias("rank"), ((F.col("r") < 0) & (neg <= 2)).alias("main_cause")) \
        .select("feature", "r", "rank", "main_cause")


def csat_target_ranges(spark: SparkSession, root: str) -> DataFrame:
    met = _cases(spark, root).filter(F.col("classification") == "PROMOTER")
    long = stats.to_long(met, OPERATING_MEASURES, name="feature")
    limits = stats.quantiles(long, "value", [0.05, 0.25, 0.75, 0.95], ("feature",)).withColumnRenamed("quantiles", "_q")
    agg = long.groupBy("feature").agg(F.count(F.lit(1)).alias("rows")).join(limits, "feature")
    return agg.select("feature", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p25"),
                      F.col("_q")[2].alias("p75"), F.col("_q")[3].alias("p95"),
                      ((F.col("_q")[1] + F.col("_q")[2]) / 2).alias("midpoint"), "rows")


def anderson_darling(df: DataFrame, cols: list[str]) -> DataFrame:
    """A-squared normality statistic per column, with ranks from a distributed sort."""
    long = stats.to_long(df, cols)
    mom = long.groupBy("column_name").agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("_mu"),
                                          F.stddev_samp("value").alias("_sd"))
    ranked = global_rank(long, ["value"], by="column_name", rank_col="i")
    z = (F.col("value") - F.col("_mu")) / F.col("_sd")
    ln_phi, ln_sf = stats.log_normal_tails(z)
    i, n = F.col("i").cast("double"), F.col("n").cast("double")
    term = (2 * i - 1) * ln_phi + (2 * n + 1 - 2 * i) * ln_sf
    summed = (ranked.join(mom, "column_name")
              .filter(F.col("_sd") > 0)
              .groupBy("column_name").agg(F.sum(term).alias("_s")))
    out = mom.join(summed, "column_name", "left")
    n = F.col("n").cast("double")
    a2 = F.when((F.col("_sd") > 0) & (n >= 8), -n - F.col("_s") / n)
    crit = F.lit(0.787) / (F.lit(1.0) + F.lit(4.0) / n - F.lit(25.0) / (n * n))
    return out.select("column_name", "n", a2.alias("a2"), crit.alias("critical_5pct")) \
        .withColumn("normal", F.col("a2") < F.col("critical_5pct"))


def case_normality(spark: SparkSession, root: str) -> DataFrame:
    return anderson_darling(_cases(spark, root), MEASURES)


def aht_approx_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of handle time per channel and overall (GK sketch)."""
    cases = _cases(spark, root).filter(F.col("aht").isNotNull())
    agg = cases.rollup("channel").agg(
        F.grouping("channel").alias("_all"), F.count(F.lit(1)).alias("cases"),
        F.percentile_approx("aht", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return agg.select(F.when(F.col("_all") == 1, "ALL").otherwise(F.col("channel")).alias("channel"),
                      "cases", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


# ----------------------------------------------------------------- comments

def case_tokens(spark: SparkSession, root: str, stopwords=None, lemmas=None) -> DataFrame:
    cases = _cases(spark, root).filter(F.col("comment").isNotNull())
    return text.with_tokens(cases, "comment", stopwords=stopwords, lemmas=lemmas)


def comment_tokens(spark: SparkSession, root: str) -> DataFrame:
    return case_tokens(spark, root).select("case_id", "tokens")


def comment_ngrams(spark: SparkSession, root: str, max_features: int = 200) -> DataFrame:
    counts = text.term_counts(case_tokens(spark, root))
    return text.top_terms(counts, max_features).select("rank", "term", "count", "docs")


def comment_tfidf(spark: SparkSession, root: str) -> DataFrame:
    docs = case_tokens(spark, root).select("case_id", "tokens")
    return text.tfidf(docs, "case_id")


def comment_top_terms(spark: SparkSession, root: str, min_count: int = 5, k: int = 50) -> DataFrame:
    counts = text.term_counts(case_tokens(spark, root), n_max=1)
    return text.top_terms(counts, k, min_count).select("rank", "term", "count")


def comment_lexicon_sentiment(spark: SparkSession, root: str, lexicon=None, negators=None) -> DataFrame:
    cases = _cases(spark, root)
    toks = cases.withColumn("tokens", F.coalesce(text.tokens(F.col("comment")), F.array().cast("array<string>")))
    return text.lexicon_scores(toks, "case_id", "tokens", lexicon, negators)


def issue_tags(spark: SparkSession, root: str, keywords=None) -> DataFrame:
    docs = case_tokens(spark, root)
    tagged = text.tag_issues(docs, "tokens", keywords or DEFAULT_ISSUE_KEYWORDS)
    return tagged.select("case_id", "issue", "hits")


def sentiment_trend(spark: SparkSession, root: str) -> DataFrame:
    cases = _cases(spark, root)
    agg = cases.groupBy("month_start").agg(F.count(F.lit(1)).alias("cases"),
                                           F.count_if(F.col("sentiment") == "positive").alias("_pos"))
    agg = agg.withColumn("positive_pct", pct("_pos", "cases", default=0.0))
    return agg.select("month_start", "cases", "positive_pct",
                      F.avg("positive_pct").over(Window.partitionBy()).alias("mean_positive_pct"))


def sentiment_breakdown(spark: SparkSession, root: str) -> DataFrame:
    cases = _cases(spark, root)
    agg = cases.groupBy("sentiment", "issue_classification").agg(F.count(F.lit(1)).alias("cases"))
    tot = F.sum("cases").over(Window.partitionBy("sentiment"))
    return agg.select("sentiment", "issue_classification", "cases",
                      (F.lit(100.0) * F.col("cases") / tot).alias("share_pct"))


# ----------------------------------------------------------------- service limits

#: Minutes in which a case of each channel should be resolved.
SLA_LIMITS = {"chatbot": 10, "phone": 30, "email": 1440}


def sla_limit_check(spark: SparkSession, root: str) -> DataFrame:
    """Recorded SLA flags against each channel's time limit, and attainment by the limit.

    One row per channel with a limit and one for ``ALL`` of them. Times and flags
    count as recorded.
    """
    limits = F.create_map(*[F.lit(x) for pair in SLA_LIMITS.items() for x in pair])
    raw = Tables(spark, root).support_cases.select("case_id", "channel", "resolution_time_min", "resolved_in_sla")
    cases = (raw.dropDuplicates(["case_id"]).withColumn("channel", F.lower(F.trim("channel")))
             .withColumn("limit_min", F.try_element_at(limits, F.col("channel"))).filter("limit_min is not null"))
    time, flag = F.col("resolution_time_min"), F.col("resolved_in_sla")
    timed = time.isNotNull() & ~F.isnan(time)
    within = timed & (time <= F.col("limit_min"))
    counts = cases.groupBy("channel", "limit_min").agg(
        F.count("*").alias("cases"), F.count_if(timed).alias("timed"), F.count_if(within).alias("within_limit"),
        F.count_if(within & (flag == 0)).alias("flagged_late"),
        F.count_if(timed & ~within & (flag == 1)).alias("flagged_met"))
    sums = ["cases", "timed", "within_limit", "flagged_late", "flagged_met"]
    total = (counts.groupBy().agg(*[F.sum(c).alias(c) for c in sums]).filter("cases is not null")
             .select(F.lit("ALL").alias("channel"), F.lit(None).cast("int").alias("limit_min"), *sums))
    return (counts.unionByName(total)
            .select("channel", "limit_min", "cases", "timed", "within_limit",
                    F.try_divide(100.0 * F.col("within_limit"), F.col("timed")).alias("sla_pct"),
                    "flagged_late", "flagged_met"))


# ----------------------------------------------------------------- interval report

def parse_number(c) -> F.Column:
    """'87,5%' / '1.234,5' / ' 12 ' -> double; junk -> NULL (decimal comma, thousands dot, percent sign)."""
    s = trim_all(F.col(c) if isinstance(c, str) else c)
    s = F.regexp_replace(s, "%", "")
    s = F.when(s.contains(","), F.regexp_replace(F.regexp_replace(s, r"\.", ""), ",", ".")).otherwise(s)
    return s.try_cast("double")


def interval_report_csat(report: DataFrame) -> DataFrame:
    """Typed half-hourly interval report of the queues with interval CSAT.

    ``report`` has ``reporte_id`` and the text columns of the contact-centre
    tool: ``Fecha`` (yyyy-MM-dd), ``Intervalo`` (HH:mm:ss), ``Cola``, survey
    counts ``Enc_...``, ``SLA``, ``AHT_Min`` and ``AWT``. Numbers take a decimal
    comma and may end in '%'. What can't be read is NULL; undated rows stay.
    interval_csat = 100 x (positive + neutral) / answered surveys, 1 dp; 0 without surveys.
    """
    fecha = F.try_to_date(trim_all("Fecha"), "yyyy-MM-dd")
    stamp = F.try_to_timestamp(F.concat(F.date_format(fecha, "yyyy-MM-dd"), F.lit(" "), trim_all("Intervalo")),
                               F.lit("yyyy-MM-dd HH:mm:ss"))
    counts = {"Enc_Enviadas": "surveys_sent", "Enc_Realizadas": "surveys_answered", "Enc_Positivas": "positive",
              "Enc_Neutras": "neutral", "Enc_Negativas": "negative"}
    measures = {"SLA": "sla_pct", "AHT_Min": "aht_min", "AWT": "awt_min"}
    typed = report.select("reporte_id", fecha.alias("fecha"), stamp.alias("interval_start"), trim_all("Cola").alias("cola"),
                          *[parse_number(c).cast("long").alias(to) for c, to in counts.items()],
                          *[F.round(parse_number(c), 2).alias(to) for c, to in measures.items()])
    content = F.coalesce("positive", F.lit(0)) + F.coalesce("neutral", F.lit(0))
    csat = F.when(F.col("surveys_answered") > 0, F.round(F.lit(100.0) * content / F.col("surveys_answered"), 1)).otherwise(0.0)
    return typed.withColumn("interval_csat", csat)


def interval_csat_etl(spark: SparkSession, root: str) -> DataFrame:
    """The interval report with typed measures and the CSAT of each half hour and queue."""
    return interval_report_csat(read_table(spark, root, "interval_report"))
