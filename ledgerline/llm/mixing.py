"""Mixing documents to target domain weights by soft membership.

A classifier learned from a labelled table gives every document a probability
for each domain. Projected-gradient least squares then fits a nonnegative rate
per document, so that the expected tokens of each domain meet their targets.
Every step is one distributed aggregate; only one number per domain reaches the
driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import read, written

#: Share of the tokens that each domain of the labelled table should have.
TARGETS = {"high": 0.9, "low": 0.1}
#: Most labelled rows that training reads; beyond it, those with the smallest hash of ``doc_id``.
TRAINING_ROWS = 10_000
FEATURES = 1024
#: Largest relative distance of a domain's tokens from its target.
TOLERANCE = 1e-3


def word_shapes(text: Column) -> Column:
    """The words of a text by their form: runs of small letters, capitals and digits shrink to one character each.

    Punctuation stays, so tables, shouting and junk signs look unlike prose in
    any language.
    """
    short = F.regexp_replace(F.coalesce(text, F.lit("")), r"\p{Ll}+", "a")
    short = F.regexp_replace(F.regexp_replace(short, r"\p{Lu}+", "A"), r"[0-9]+", "0")
    return F.filter(F.split(short, r"[ \n]"), lambda w: w != "")


def label_domain(quality: Column) -> Column:
    return F.when(quality == 1, "high").when(quality == 0, "low")


def learn_domains(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> PipelineModel | None:
    """Learn domains from ``labels`` (``doc_id``, ``domain``); rows without a domain teach nothing.

    None when the labels mark no document, or all with one domain.
    """
    chosen = (labels.filter("domain is not null and doc_id is not null").select("doc_id", "domain")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    sample = written(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most ``rows`` short rows
                     .select("domain", word_shapes(F.col("text")).alias("_shapes")))
    if sample.select("domain").distinct().count() < 2:
        return None
    stages = [StringIndexer(inputCol="domain", outputCol="_label", stringOrderType="alphabetAsc"),
              HashingTF(inputCol="_shapes", outputCol="_counts", numFeatures=FEATURES),
              Normalizer(inputCol="_counts", outputCol="_features", p=1.0),
              LogisticRegression(labelCol="_label", featuresCol="_features", probabilityCol="_probability",
                                 rawPredictionCol="_raw", predictionCol="_predicted", family="multinomial",
                                 regParam=1e-4, maxIter=50)]
    return Pipeline(stages=stages).fit(sample)


def with_domains(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """``rows`` with ``n_tokens`` (words of their ``text``) and ``posterior`` (a probability per domain) added."""
    scored = PipelineModel(model.stages[1:]).transform(rows.withColumn("_shapes", word_shapes(F.col("text"))))
    return scored.select(*rows.columns, F.size("_shapes").cast("long").alias("n_tokens"),
                         vector_to_array("_probability").alias("posterior"))


def rate_after(steps: list[list[float]], least: float) -> Column:
    """A document's rate after the given steps, each held at ``least`` or more."""
    if not steps:
        return F.lit(1.0)
    moves = F.array(*[F.array(*map(F.lit, s)) for s in steps])

    def move(rate: Column, step: Column) -> Column:
        by_domain = F.zip_with("posterior", step, lambda p, s: p * s)
        return F.greatest(F.lit(least), rate - F.aggregate(by_domain, F.lit(0.0), lambda a, b: a + b))

    return F.aggregate(moves, F.lit(1.0), move)


def fit_rates(scored: DataFrame, targets: list[float], total: float | None = None, least: float = 0.0) -> Column:
    """The rate of each row of ``scored`` (``n_tokens``, ``posterior``) that brings domain tokens to their targets.

    ``targets`` are shares in the order of ``posterior``; they are scaled to
    ``total`` expected tokens, or to the present number. The squares are
    weighted by the present tokens of each domain, which makes a step of length
    one safe whatever the data. Steps go on until every domain is within
    ``TOLERANCE`` of its target, or the largest distance shrinks by less than a
    hundredth, as it does when no rates reach the targets.
    """
    def tokens(steps: list[list[float]]) -> list[float]:
        rate = rate_after(steps, least)
        sums = [F.sum(rate * F.col("n_tokens") * F.col("posterior")[d]) for d in range(len(targets))]
        return [x or 0.0 for x in scored.agg(*[s.alias(f"s{d}") for d, s in enumerate(sums)]).first()]

    present = tokens([])
    goal = [(total or sum(present)) * t / sum(targets) for t in targets]
    steps: list[list[float]] = []
    now, before = present, float("inf")
    while True:
        off = max((abs(n - g) / g for n, g in zip(now, goal) if g), default=0.0)
        if off <= TOLERANCE or off > before * 0.99:
            return rate_after(steps, least)
        steps.append([(n - g) / p if p else 0.0 for n, g, p in zip(now, goal, present)])
        now, before = tokens(steps), off


def _domains(labels: DataFrame) -> DataFrame:
    return labels.select("doc_id", label_domain(F.col("quality")).alias("domain"))


def document_rates(spark: SparkSession, root: str, targets: dict[str, float] = TARGETS) -> DataFrame:
    """Rate, tokens and domain probabilities (``p_...``) of every row of ``documents``.

    Null texts have no tokens. Where the labels can't tell domains apart, every
    rate is 1 and every probability null. Repeated rows are rated alike.
    """
    docs = read(spark, root, "documents").select("doc_id", F.col("text").cast("string"))
    model = learn_domains(docs, _domains(read(spark, root, "labels")))
    if model is None:
        return docs.select("doc_id", F.size(word_shapes(F.col("text"))).cast("long").alias("n_tokens"),
                           *[F.lit(None).cast("double").alias(f"p_{n}") for n in sorted(targets)], F.lit(1.0).alias("rate"))
    names = model.stages[0].labels
    scored = written(with_domains(docs, model).select("doc_id", "n_tokens", "posterior"))
    rate = fit_rates(scored, [targets[n] for n in names])
    return scored.select("doc_id", "n_tokens", *[F.col("posterior")[k].alias(f"p_{n}") for k, n in enumerate(names)],
                         rate.alias("rate"))


def mix_documents(docs: DataFrame, labels: DataFrame, targets: dict[str, float] = TARGETS) -> DataFrame:
    """``docs`` mixed to ``targets`` without losing a document: scarce domains are repeated until the weights fit.

    A document with rate r comes r times on average, and once at least; the
    fraction is decided by a hash of its ``doc_id`` and text, so repeated rows
    share it. Null and empty texts are kept like any other. Where the labels
    can't tell domains apart, ``docs`` come back as they are.
    """
    model = learn_domains(docs, _domains(labels))
    if model is None:
        return docs
    names = model.stages[0].labels
    scored = with_domains(docs.select(F.struct("*").alias("doc"), F.col("text").cast("string").alias("text")), model)
    narrow = written(scored.select("n_tokens", "posterior"))
    present = narrow.agg(*[F.sum(F.col("n_tokens") * F.col("posterior")[k]).alias(n) for k, n in enumerate(names)]).first()
    shares = [targets[n] for n in names]
    total = max((p or 0.0) / t * sum(shares) for p, t in zip(present, shares))
    chance = F.pmod(F.xxhash64("doc.doc_id", "doc.text"), F.lit(1 << 20)) / float(1 << 20)
    copies = F.floor(fit_rates(narrow, shares, total, least=1.0) + chance).cast("int")
    return (scored.withColumn("copy", F.explode(F.sequence(F.lit(1), F.greatest(copies, F.lit(1))))).select("doc.*"))
