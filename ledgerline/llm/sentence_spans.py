"""Substring deduplication by sliding spans of sentences.

Each text is cut into sentences; the shortest runs of several consecutive
sentences that hold enough words are hashed, from every sentence on and up to
every sentence. Runs are joined over the whole corpus, and the sentences under
any occurrence of a repeated run but its first (by ``doc_id``, then position)
are removed.
"""

from __future__ import annotations

import hashlib
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import read, written

#: A run takes as many sentences as it needs for this many words, and two at least.
MIN_WORDS = 20
MIN_SENTENCES = 2
#: A sentence with more words counts as several, so that one long sentence can also form a run.
LONG_SENTENCE = 12

_SENTENCE = re.compile(r"\S.*?(?:[.!?…。！？]+(?=\s|$)|(?=\n)|$)", re.M)
_WORD = re.compile(r"\S+")


def _cuts(sentence: str) -> Iterator[int]:
    """Numbers of words after which a long sentence is cut: at the word of least hash in each ``LONG_SENTENCE`` words.

    Only the words around a cut decide on it, so a passage gets the same cuts
    wherever in a sentence it begins, apart from its outermost words.
    """
    words = " ".join(sentence.lower().split()).encode("utf-8", "surrogatepass").split(b" ")
    marks = list(map(zlib.crc32, words))
    at = -1
    for i in range(LONG_SENTENCE - 1, len(marks)):
        if at <= i - LONG_SENTENCE:
            at = min(range(i, i - LONG_SENTENCE, -1), key=marks.__getitem__)
        elif marks[i] <= marks[at]:
            at = i
        else:
            continue
        yield at + 1


def sentences(text: str) -> list[tuple[int, int, int]]:
    """(start, end, words) of each sentence; long ones in pieces of at most ``LONG_SENTENCE`` words."""
    found = []
    for m in _SENTENCE.finditer(text):
        start, end = m.span()
        words = text.count(" ", start, end) + 1
        if words <= LONG_SENTENCE:
            found.append((start, end, words))
            continue
        starts = [w.start() for w in _WORD.finditer(text, start, end)]
        cuts = [0, *(c for c in _cuts(text[start:end]) if c < len(starts)), len(starts)]
        starts.append(end)
        found += [(starts[a], starts[b], b - a) for a, b in zip(cuts, cuts[1:])]
    return found


def runs(text: str, min_words: int = MIN_WORDS) -> Iterator[tuple[int, int, bytes]]:
    """(first sentence, number of sentences, 128-bit hash) of the shortest runs that begin or end with each sentence.

    Case and white space do not count. A run is no longer than its words need,
    so equal passages give equal runs whatever stands around them, and these
    reach from the first to the last sentence of the passage.
    """
    parts = sentences(text)
    norm = [" ".join(text[a:b].lower().split()) for a, b, _ in parts]

    def run(first: int, last: int) -> tuple[int, int, bytes]:
        data = " ".join(norm[first:last]).encode("utf-8", "surrogatepass")
        return first, last - first, hashlib.blake2b(data, digest_size=16).digest()

    first, words = 0, 0
    for last, part in enumerate(parts, 1):
        words += part[2]
        if first and (words < min_words or last - first < MIN_SENTENCES):
            yield run(first - 1, last)  # no shortest run from any sentence ends here
        while words >= min_words and last - first >= MIN_SENTENCES:
            yield run(first, last)
            words -= parts[first][2]
            first += 1


def _text_key(text: str) -> int:
    """Tells apart texts that share an id."""
    return zlib.crc32(text.encode("utf-8", "surrogatepass"))


def _partition_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, keys, counts, runs_held = [], [], [], []

    def packed() -> pa.RecordBatch:
        first, length, digests = zip(*runs_held)
        halves = np.frombuffer(b"".join(digests), dtype="<i8").reshape(-1, 2)
        return pa.RecordBatch.from_arrays(
            [pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(np.repeat(np.array(ids, np.int64), counts)),
             pa.array(np.repeat(np.array(keys, np.int64), counts)), pa.array(first, pa.int32()),
             pa.array(length, pa.int32())], ["span", "span_rest", "doc_id", "text_key", "first", "length"])

    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            text, before = text.as_py() or "", len(runs_held)
            runs_held += runs(text)
            ids.append(doc_id.as_py())
            keys.append(_text_key(text))
            counts.append(len(runs_held) - before)
            if len(runs_held) > 100_000:
                yield packed()
                ids, keys, counts, runs_held = [], [], [], []
    if runs_held:
        yield packed()


def _without(text: str | None, spans: list[dict] | None) -> tuple[str | None, int, list[tuple[int, int]]]:
    """The text without its covered sentences, their number, and their places as (start, end) in characters."""
    if not text or not spans:
        return text, 0, []
    parts = sentences(text)
    covered = sorted({i for s in spans for i in range(s["first"], s["first"] + s["length"]) if i < len(parts)})
    places: list[list[int]] = []
    for i in covered:
        end = parts[i + 1][0] if i + 1 < len(parts) else len(text)
        if places and places[-1][1] == parts[i][0]:
            places[-1][1] = end
        else:
            places.append([parts[i][0], end])
    kept, at = [], 0
    for a, b in places:
        kept.append(text[at:a])
        at = b
    return "".join([*kept, text[at:]]).rstrip(), len(covered), [tuple(p) for p in places]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    place = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        done = [_without(t.as_py(), s.as_py()) for t, s in zip(batch.column("text"), batch.column("spans"))]
        columns = [batch.column("doc_id"), pa.array([d[0] for d in done], pa.string()),
                   pa.array([d[1] for d in done], pa.int32()),
                   pa.array([[{"start": a, "end": b} for a, b in d[2]] for d in done], place)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "removed", "places"])


def remove_repeated_spans(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``text`` without repeated sentences, ``removed`` sentences and their ``places``.

    Every row of ``docs`` comes back. A null text stays null and an empty one
    empty. Rows repeated with one ``doc_id`` and text are one document and do
    not repeat each other. Rows without ``doc_id`` come back as they are and
    count for nothing.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = written(rows.filter("doc_id is not null and text is not null")
                    .mapInArrow(_partition_runs, "span long, span_rest long, doc_id long, text_key long, first int, length int"))
    # most runs occur once; counts of half the hash set them aside before whole rows are compared
    several = written(found.groupBy("span").count().filter("count > 1").select("span"))
    found = written(found.join(several, "span", "left_semi"))
    span, place = ["span", "span_rest"], F.struct("doc_id", "text_key", "first")
    repeated = written(found.groupBy(*span).agg(F.min(place).alias("origin"), F.max(place).alias("latest"))
                       .filter("origin <> latest").select(*span, "origin"))
    covered = (found.join(repeated, span).filter(place != F.col("origin"))
               .groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("first", "length")).alias("spans")))
    return (rows.withColumn("text_key", F.crc32(F.encode("text", "UTF-8"))).join(covered, ["doc_id", "text_key"], "left")
            .select("doc_id", "text", "spans")
            .mapInArrow(_cut, "doc_id long, text string, removed int, places array<struct<start:int,end:int>>"))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table without its repeated passages."""
    return remove_repeated_spans(read(spark, root, "documents"))
