"""Exact deduplication of texts by Grace hashing.

Records are dealt into spill files by a hash of their content, again and again
until a file fits the memory limit; an open-addressing table then compares
whole contents. The same routine runs twice: over each input partition, so a
text that fills a third of the corpus shrinks to one record per partition
before the shuffle, and over each hash partition after it.

Texts are equal when they are identical after lower-casing A-Z only; a null
text counts as empty. Of equal texts the row with the largest ``doc_id`` stays.
Rows repeated with one ``doc_id`` are one document: all of them count in
``group_size`` and carry the same flag. A row without ``doc_id`` stays only
where no equal text has one.
"""

from __future__ import annotations

import hashlib
import pickle
import struct
import tempfile
from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import read

FANOUT = 16
MEMORY_LIMIT = 64 << 20
#: The same where whole rows are held beside their contents.
ROWS_LIMIT = 32 << 20
NO_ID = -(1 << 63)
_HEAD = "<QqqII"  # hash, largest id, rows, length of the content and of the row

#: Hash, content, largest id, rows, and the row with that id where rows are wanted.
Record = tuple[int, bytes, int, int, bytes]


def content(text: str | None) -> bytes:
    """The bytes that are compared: UTF-8 with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower()


def content_hash(data: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "little")


class ContentTable:
    """Open addressing with linear probing; equal means equal content, not equal hash."""

    def __init__(self, slots: int = 1024):
        self.slots: list[list | None] = [None] * slots
        self.used = 0

    def _slot(self, key: int, data: bytes) -> int:
        mask = len(self.slots) - 1
        at = key & mask
        while (held := self.slots[at]) is not None and (held[0] != key or held[1] != data):
            at = (at + 1) & mask
        return at

    def add(self, key: int, data: bytes, largest: int, rows: int, row: bytes = b"") -> bool:
        """Merge a record; true when its content is new."""
        at = self._slot(key, data)
        held = self.slots[at]
        if held is not None:
            if largest > held[2]:
                held[2], held[4] = largest, row
            held[3] += rows
            return False
        self.slots[at] = [key, data, largest, rows, row]
        self.used += 1
        if self.used * 2 > len(self.slots):
            old, self.slots = self.slots, [None] * (2 * len(self.slots))
            for held in filter(None, old):
                self.slots[self._slot(held[0], held[1])] = held
        return True

    def __iter__(self) -> Iterator[Record]:
        return (tuple(held) for held in self.slots if held is not None)


def _replay(file) -> Iterator[Record]:
    file.seek(0)
    while head := file.read(struct.calcsize(_HEAD)):
        key, largest, rows, size, more = struct.unpack(_HEAD, head)
        yield key, file.read(size), largest, rows, file.read(more)


def distinct_records(records: Iterable[Record], limit: int = MEMORY_LIMIT, level: int = 0) -> Iterator[Record]:
    """One record per distinct content, holding at most about ``limit`` bytes of contents in memory.

    Contents that do not fit go to ``FANOUT`` spill files by the next four bits
    of their hash, and each file is treated the same way. Contents already in
    the table keep absorbing their copies, so copies never fill a file.
    """
    table, held, spilled = ContentTable(), 0, None
    try:
        for key, data, largest, rows, row in records:
            if held < limit or level > 15 or table.slots[table._slot(key, data)] is not None:
                if table.add(key, data, largest, rows, row):
                    held += len(data) + len(row) + 200
                continue
            if spilled is None:
                spilled = [tempfile.TemporaryFile() for _ in range(FANOUT)]
            part = spilled[key >> (60 - 4 * level) & (FANOUT - 1)]
            part.write(struct.pack(_HEAD, key, largest, rows, len(data), len(row)))
            part.write(data)
            part.write(row)
        yield from table
        del table
        for part in spilled or ():
            yield from distinct_records(_replay(part), limit, level + 1)
            part.close()
    finally:
        for part in spilled or ():
            part.close()


def _batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType], most: int = 16 << 20):
    """Arrow batches of at most about ``most`` bytes."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + sum(len(x) for x in row if isinstance(x, bytes))
        if size >= most:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)


def _combine_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def records():
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                data, doc_id = content(text.as_py()), doc_id.as_py()
                yield content_hash(data), data, NO_ID if doc_id is None else doc_id, 1, b""

    signed = ((k - (1 << 64) if k >> 63 else k, d, i, n) for k, d, i, n, _ in distinct_records(records()))
    yield from _batches(signed, ["key", "data", "largest", "copies"],
                        [pa.int64(), pa.binary(), pa.int64(), pa.int64()])


def _merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def records():
        for batch in batches:
            keys, data, largest, copies = batch.columns
            for k, d, i, n in zip(keys.to_pylist(), data, largest.to_pylist(), copies.to_pylist()):
                yield k & ((1 << 64) - 1), d.as_py(), i, n, b""

    groups = ((hashlib.sha256(d).hexdigest().encode(), None if i == NO_ID else i, n)
              for _, d, i, n, _ in distinct_records(records()))
    yield from _batches(groups, ["text_sha256", "keep_id", "group_size"], [pa.string(), pa.int64(), pa.int64()])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shas = [hashlib.sha256(content(x.as_py())).hexdigest() for x in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shas, pa.string())], ["doc_id", "text_sha256"])


def text_groups(docs: DataFrame) -> DataFrame:
    """One row per distinct text: ``text_sha256``, ``keep_id`` and ``group_size``."""
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    combined = rows.mapInArrow(_combine_partition, "key long, data binary, largest long, copies long")
    return (combined.repartition("key")
            .mapInArrow(_merge_partition, "text_sha256 string, keep_id long, group_size long"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document with its group: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    members = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .mapInArrow(_digests, "doc_id long, text_sha256 string"))
    return (members.join(text_groups(docs), "text_sha256")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def _numbered(batch: pa.RecordBatch, places: tuple[int, int]) -> Iterator[tuple[bytes, int]]:
    """Content and id of each row; ``places`` are the columns of id and text."""
    for doc_id, text in zip(batch.column(places[0]).to_pylist(), batch.column(places[1])):
        yield content(None if text.as_py() is None else str(text.as_py())), NO_ID if doc_id is None else int(doc_id)


def drop_exact_duplicates(docs: DataFrame, limit: int = ROWS_LIMIT) -> DataFrame:
    """One row of ``docs`` for each distinct text, with all its columns: the one with the largest ``doc_id``.

    Whole rows pass through the Grace step, so texts are shuffled once. Of rows
    that agree in text and id any one stays.
    """
    names = docs.columns
    places = names.index("doc_id"), names.index("text")

    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Copies within about half of ``limit`` bytes of rows leave before the shuffle, which splits a very common text."""
        held, size = [], 0

        def survivors() -> Iterator[pa.RecordBatch]:
            best: dict[bytes, tuple[int, int, int]] = {}
            for b, batch in enumerate(held):
                for r, (data, doc_id) in enumerate(_numbered(batch, places)):
                    digest = hashlib.sha256(data).digest()
                    if digest not in best or doc_id > best[digest][0]:
                        best[digest] = doc_id, b, r
            rows: list[list[int]] = [[] for _ in held]
            for _, b, r in best.values():
                rows[b].append(r)
            yield from (batch.take(pa.array(chosen, pa.int32())) for batch, chosen in zip(held, rows) if chosen)

        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size >= limit // 2:
                yield from survivors()
                held, size = [], 0
        yield from survivors()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds: list[pa.DataType] = []

        def records() -> Iterator[Record]:
            for batch in batches:
                kinds[:] = batch.schema.types
                for row, (data, doc_id) in zip(batch.to_pylist(), _numbered(batch, places)):
                    yield content_hash(data), data, doc_id, 1, pickle.dumps(tuple(row.values()), protocol=5)

        rows, size = [], 0
        for *_, row in distinct_records(records(), limit):
            rows.append(pickle.loads(row))
            size += len(row)
            if size >= 16 << 20:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    small = F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), ascii_uppercase, ascii_lowercase)
    return docs.mapInArrow(thin, docs.schema).repartition(F.xxhash64(small)).mapInArrow(merge, docs.schema)


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of equal texts over the whole ``documents`` table."""
    return exact_duplicates(read(spark, root, "documents"))
