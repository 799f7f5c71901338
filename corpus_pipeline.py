"""The corpus pipeline: raw documents in, token counts of the mixed, clean corpus out.

Each stage takes ``(spark, docs, root)``, where ``root`` holds the raw tables,
and works on everything that the stage before it kept. All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.bpe import round_trip
from ledgerline.llm.common import read, written
from ledgerline.llm.exact_dedup import drop_exact_duplicates
from ledgerline.llm.mixing import mix_documents
from ledgerline.llm.near_dedup import drop_near_duplicates
from ledgerline.llm.toxicity import drop_toxic


def toxicity(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove documents that the toxicity lexicon rejects."""
    return drop_toxic(docs, read(spark, root, "labels"))


def exact_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mixing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat documents of scarce domains until the token weights fit."""
    return mix_documents(docs, read(spark, root, "labels"))


def tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode and decode what remains; one row per document with its token count and digests."""
    return round_trip(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", toxicity),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("mixing", mixing),
    ("tokens", tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again."""
    docs = read(spark, root, "documents")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, root))
    return STAGES[-1][1](spark, docs, root)
