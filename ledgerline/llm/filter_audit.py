"""How filters of a corpus interact: what each removes in every order, and its fair share.

Every document gets a mask of the filters it fails. Counts per mask say how many
documents any set of filters removes together. That is a game between the
filters, and its Hart-Mas-Colell potential gives the rest: the potential of a set
is the mean, over its filters, of the potential without that filter, plus the
set's own count divided by its size. A filter's Shapley value is the potential of
all filters minus the potential without it. What a filter removes as a step of an
order is the difference between two sets' counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import read, written

FILTERS = "ABCDE"
_SPACE = r"[\x20\x09-\x0D]+"
_REPORT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
           "good_lost long, toxic_lost long, shapley long")


def text_failures(text: Column) -> Column:
    """Mask of the filters A to D that a text fails; bit 0 is A.

    A: under 200 words. B: under half of the words are distinct. C: over 3 % of
    the characters are capitals A-Z. D: a character of ``#$%&*|``. An empty text
    fails A alone.
    """
    words = F.filter(F.split(text, _SPACE), lambda w: w != "")
    n, different = F.size(words), F.size(F.array_distinct(words))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    failed = [n < 200, different * 100 < n * 50, capitals * 100 > F.length(text) * 3, text.rlike(r"[#$%&*|]")]
    return sum((F.when(f, 1 << k).otherwise(0) for k, f in enumerate(failed)), F.lit(0))


def failure_masks(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``part`` (its language) and the ``mask`` of all five filters.

    Filter E, bit 4, fails a text that a smaller ``doc_id`` has too. Rows without
    ``doc_id`` never fail it, nor does any row fail it because of them. A null
    text counts as empty, a null language as the empty string.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = written(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                               F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
                               text_failures(text).alias("own"), F.unhex(F.sha2(text, 256)).alias("digest")))
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    # joined on both columns, so that the copies of one text are spread over all partitions
    repeated = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return (rows.join(first, ["digest", "doc_id"], "left")
            .select("doc_id", "part", (F.col("own") + F.when(repeated, 16).otherwise(0)).alias("mask")))


def potentials(worth: np.ndarray, players: int) -> list[int]:
    """Potential of every set of players, times ``players!``, which keeps it whole.

    ``worth[s]`` is the value of the set whose members are the bits of ``s``.
    """
    whole, found = factorial(players), [0] * (1 << players)
    for s in range(1, 1 << players):
        members = [k for k in range(players) if s >> k & 1]
        found[s] = (whole * int(worth[s]) + sum(found[s ^ 1 << k] for k in members)) // len(members)
    return found


def removal_game(counts: np.ndarray) -> np.ndarray:
    """For each set of filters, how many documents fail one of them; ``counts`` is given by mask."""
    sets = np.arange(len(counts))
    return ((sets[:, None] & sets[None, :]) > 0) @ counts


def audit_rows(part: str, counts: np.ndarray, good: np.ndarray, toxic: np.ndarray,
               filters: str = FILTERS) -> Iterator[tuple]:
    """All orders and steps of one part, from its documents by mask."""
    n, everyone = len(filters), (1 << len(filters)) - 1
    game, good_game, toxic_game = (removal_game(x) for x in (counts, good, toxic))
    potential = potentials(game, n)
    shapley = [potential[everyone] - potential[everyone ^ 1 << k] for k in range(n)]
    total = int(counts.sum())
    for order in permutations(range(n)):
        before = 0
        for step, k in enumerate(order, 1):
            after = before | 1 << k
            removed = int(game[after] - game[before])
            yield (part, "".join(filters[j] for j in order), step, total - int(game[after]), removed,
                   int(game[1 << k]) - removed, int(game[everyone] - game[everyone ^ 1 << k]),
                   int(good_game[after] - good_game[before]), int(toxic_game[after] - toxic_game[before]), shapley[k])
            before = after


def _audit(key: tuple, masks: pd.DataFrame) -> pd.DataFrame:
    by_mask = np.zeros((3, 1 << len(FILTERS)), dtype=np.int64)
    by_mask[:, masks["mask"]] = masks[["n", "good", "toxic"]].to_numpy().T
    names = [field.split()[0] for field in _REPORT.split(", ")]
    return pd.DataFrame(list(audit_rows(key[0], *by_mask)), columns=names)


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the five filters and step of that order.

    ``kept`` and ``removed`` count documents after and at the step, ``redundant``
    those that fail its filter but went earlier, ``unique_fails`` those that fail
    no other filter, ``good_lost`` and ``toxic_lost`` the removed ones that
    ``labels`` marks with ``quality`` or ``toxic`` 1. ``shapley`` is what the
    filter removes summed over all 120 orders. A document with several labels
    counts by the highest. Repeated rows all count. No documents, no parts.
    """
    marks = labels.filter("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
        F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"))
    counts = (failure_masks(docs).join(marks, "doc_id", "left").groupBy("part", "mask")
              .agg(F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                   F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))
    return counts.groupBy("part").applyInPandas(_audit, _REPORT)  # at most 32 rows of each part


def corpus_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The audit over the whole ``documents`` table, by language."""
    return filter_audit(read(spark, root, "documents"), read(spark, root, "labels"))
