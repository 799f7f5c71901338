"""Token-id files: texts encoded with a ``tokenizers`` file and stored as range-coded blocks.

The file format is a Parquet table of frames in document order. A frame holds
whole documents: their ids and token counts, and the blocks of
:mod:`ledgerline.llm.range_coder`, each with its own checksum. Spark's writer
commits the files, so a lost executor leaves no half-written ones, and any
store that Spark can reach will do.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import read
from ledgerline.llm.range_coder import decode_blocks, encode_blocks
from ledgerline.session import scratch_path

END_ID = 1
FRAME_IDS = 4_000_000
REMEMBERED = 800_000

_FRAME = pa.schema([
    ("part", pa.int32()), ("frame", pa.int32()), ("before", pa.int64()), ("size", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("ids", pa.binary()),
    ("shares", pa.binary()), ("blocks", pa.list_(pa.binary())), ("checks", pa.list_(pa.int64()))])
_FRAME_DDL = ("part int, frame int, before long, size long, doc_ids array<long>, lengths array<long>, ids binary, "
              "shares binary, blocks array<binary>, checks array<long>")


class WordEncoder:
    """Encodes whole texts by the words between spaces, each of which the tokenizer sees once.

    Right for tokenizers that never merge across white space and drop it, as
    those with an end-of-word suffix do.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known = self.known
        words = [text.replace("\n", " ").split(" ") for text in texts]
        new = list({w for ws in words for w in ws if w not in known})
        for k in range(0, len(new), 10_000):
            part = new[k:k + 10_000]
            for word, found in zip(part, self.tokenizer.encode_batch(part, add_special_tokens=False)):
                known[word] = np.array(found.ids, "<u4").tobytes()
        return [b"".join(map(known.__getitem__, ws)) for ws in words]


def write_id_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode the whole texts of ``docs`` and write them to ``path`` in ascending ``doc_id`` order.

    Each document ends with ``end_id``; a null or empty text is that id alone.
    Rows without ``doc_id`` come first, and repeated rows are written as often
    as they occur.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = WordEncoder(tokenizer), np.array([end_id], "<u4").tobytes()
        part, frame, before = TaskContext.get().partitionId(), 0, 0
        doc_ids, held, size = [], [], 0

        def full():
            coded = encode_blocks(np.frombuffer(b"".join(held), "<u4"))
            row = {"part": part, "frame": frame, "before": before, "doc_ids": doc_ids,
                   "lengths": [len(h) // 4 for h in held], **coded}
            return pa.RecordBatch.from_pylist([row], _FRAME)

        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                some = batch.slice(k, 500)
                for doc_id, ids in zip(some.column(0).to_pylist(),
                                       encoder.encode([t or "" for t in some.column(1).to_pylist()])):
                    doc_ids.append(doc_id)
                    held.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= FRAME_IDS:
                        yield full()
                        frame, before = frame + 1, before + size
                        doc_ids, held, size = [], [], 0
        if held:
            yield full()

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(run, _FRAME_DDL).write.parquet(path))


def read_id_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (packed)."""
    frames = spark.read.schema(_FRAME_DDL).parquet(path)
    # one number per written partition
    sizes = sorted(tuple(r) for r in frames.groupBy("part").agg(F.sum("size")).collect())
    starts, total = {}, 0
    for part, size in sizes:
        starts[part] = total
        total += size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                frame = batch.slice(k, 1).to_pylist()[0]
                ids, lengths = decode_blocks(frame), np.array(frame["lengths"], np.int64)
                ends = np.cumsum(lengths)
                first = starts[frame["part"]] + frame["before"]
                for a in range(0, len(lengths), 2000):
                    cut = slice(a, a + 2000)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(frame["doc_ids"][cut], pa.int64()), pa.array(first + ends[cut] - lengths[cut]),
                         pa.array(lengths[cut]),
                         pa.array([ids[e - n:e].tobytes() for e, n in zip(ends[cut], lengths[cut])], pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])

    return frames.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def document_ids(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the whole ``documents`` table to id files, read them back and sum up each document's ids."""
    path = scratch_path(spark, "id_files", unique=True)
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    write_id_files(read(spark, root, "documents"), path, os.path.join(folder, "word_bpe_49k.json"))
    return read_id_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
