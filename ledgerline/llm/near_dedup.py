"""Near-duplicate texts: BagMinHash signatures, banding, and a check of the real overlap.

Texts with the same words are one class from the start. Signatures of the class
representatives are cut into bands; texts that share a band are candidates. In
each band group every text is first held against one centre, which is linear in
the group and joins most of what belongs together. Only texts that are still in
different components of a group are then held against each other, and only if
their signatures leave the threshold possible. All links are verified on whole
texts, and the result is the connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.bag_minhash import mix, occurrences, shingles, signatures, weighted
from ledgerline.llm.common import connected_components, keep_marked, read, sieve, written

THRESHOLD = 0.8
#: 36 bands of 7 slots find a pair at the threshold with a probability of 99.98 %.
BANDS, ROWS = 36, 7
SLOTS = BANDS * ROWS
#: Bits kept of each slot to compare whole signatures.
PLANES = 3
#: Standard errors by which a signature may miss the threshold.
SLACK = 4.0
_CHUNK_WORDS = 250_000
#: Texts on each side of one block of comparisons.
BLOCK = 128
_COMPARED = ("id", "part", "bands", "planes", "bag")
_BLOCK_KEYS = ["band", "block_a", "block_b"]


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")


def _lists(column: pa.ListArray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Bounded stretches of a list column: its rows, the values one after another, and where each row ends."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    ends = np.diff(column.offsets.to_numpy()).cumsum()
    row = done = 0
    while row < len(ends):
        upto = max(row + 1, int(np.searchsorted(ends, done + _CHUNK_WORDS, "right")))
        yield slice(row, upto), flat[done:ends[upto - 1]], ends[row:upto] - done
        row, done = upto, ends[upto - 1]


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    band_seed = mix(np.arange(1, BANDS + 1, dtype=np.uint64))
    for batch in batches:
        for rows, words, ends in _lists(batch.column("words")):
            found = signatures(*weighted(*shingles(words, ends)), len(ends), SLOTS)
            bands = np.tile(band_seed, (len(ends), 1))
            for k in range(ROWS):
                bands = mix(bands + found[:, k::ROWS].astype(np.uint64))
            spread = mix(found.astype(np.uint64))
            planes = np.zeros((len(ends), PLANES, 256), np.uint8)
            for p in range(PLANES):
                planes[:, p, :SLOTS] = spread >> np.uint64(p) & np.uint64(1)
            packed = np.packbits(planes, axis=2).reshape(len(ends), -1).view(np.int64)
            part = batch.slice(rows.start, rows.stop - rows.start)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("words_md5"),
                 pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64).reshape(-1)), BANDS)
                 .cast(pa.list_(pa.int64())),
                 pa.FixedSizeListArray.from_arrays(pa.array(packed.reshape(-1)), 4 * PLANES)
                 .cast(pa.list_(pa.int64()))], ["doc_id", "words_md5", "bands", "planes"])


def _possible(a: str, b: str, threshold: float) -> Column:
    """Whether two signatures leave a similarity of ``threshold`` possible."""
    chance = 2.0 ** -PLANES
    agree = threshold + (1 - threshold) * chance
    least = agree - SLACK * (agree * (1 - agree) / SLOTS) ** 0.5
    differ = None
    for word in range(4):
        bits = None
        for p in range(PLANES):
            x = F.col(a)[4 * p + word].bitwiseXOR(F.col(b)[4 * p + word])
            bits = x if bits is None else bits.bitwiseOR(x)
        differ = F.bit_count(bits) if differ is None else differ + F.bit_count(bits)
    return differ <= int((1 - least) * SLOTS)


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, words, ends in _lists(batch.column("words")):
            keys, owner = shingles(words, ends)
            found, sizes = occurrences(keys, owner), np.bincount(owner, minlength=len(ends))
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(rows.start, rows.stop - rows.start),
                 pa.ListArray.from_arrays(offsets, pa.array(found.view(np.int64)))], ["id", "bag"])


def _bags(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """The word-run multiset (``bag``) of each text in ``ids``, as a set of numbers."""
    ids = written(ids.select(F.col("id").alias("doc_id")).distinct())
    return written(sieve(texts, ids, "doc_id").filter("maybe").join(ids, "doc_id", "left_semi")
                   .dropDuplicates(["doc_id"])
                   .select("doc_id", F.transform(_words(F.col("text")), lambda w: F.xxhash64(w)).alias("words"))
                   .mapInArrow(_occurrences, "id long, bag array<long>"))


def _overlaps(a: str, b: str, threshold: float) -> Column:
    """Whether two bags have a Jaccard similarity of ``threshold`` or more."""
    common = F.size(F.array_intersect(a, b))
    return common >= threshold * (F.size(a) + F.size(b) - common)


def _overlapping(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose texts have a similarity of ``threshold`` or more."""
    bags = _bags(pairs.select(F.explode(F.array("a", "b")).alias("id")), texts)
    return written(pairs.join(bags.select(F.col("id").alias("a"), F.col("bag").alias("bag_a")), "a")
                   .join(bags.select(F.col("id").alias("b"), F.col("bag").alias("bag_b")), "b")
                   .filter(_overlaps("bag_a", "bag_b", threshold)).drop("bag_a", "bag_b"))


def _dealt(members: DataFrame, side: str, other: str) -> DataFrame:
    """Band members dealt to blocks of their own side, once for each block of the other side.

    A band group of any size becomes many blocks of about ``BLOCK`` texts a side,
    so that no task holds a whole group.
    """
    return (members
            .withColumn(f"block_{side}", F.pmod(F.xxhash64("id"), F.col(f"blocks_{side}")).cast("int"))
            .withColumn(f"block_{other}", F.explode(F.sequence(F.lit(0), F.col(f"blocks_{other}") - 1)))
            .repartition(*_BLOCK_KEYS))


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` and ``kept``.

    Two texts are linked when their multisets of five-word runs have a Jaccard
    similarity of ``threshold`` or more; case and punctuation do not count. A
    class is what links connect, ``class_id`` its smallest ``doc_id``, and that
    document is kept. Texts without words, null ones too, are like nothing and
    stay. Rows repeated with one ``doc_id`` are one document. Rows without
    ``doc_id`` are left out.
    """
    texts = (docs.filter("doc_id is not null")
             .select(F.col("doc_id").cast("long"), F.col("text").cast("string")))
    signed = written(texts.select("doc_id", _words(F.col("text")).alias("words"))
                     .select("doc_id", F.unhex(F.md5(F.array_join("words", " "))).alias("words_md5"),
                                  F.transform("words", lambda w: F.xxhash64(w)).alias("words"))
                     .mapInArrow(_sign, "doc_id long, words_md5 binary, bands array<long>, planes array<long>"))
    no_words = F.unhex(F.md5(F.lit("").cast("binary")))
    same = written(signed.filter(F.col("words_md5") != no_words).groupBy("words_md5").agg(F.min("doc_id").alias("first")))
    known = written(signed.join(same.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
                    .dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("id"), "bands", "planes"))

    # every text of a band group against the group's first one
    narrow = known.select("id", F.explode("bands").alias("band"))
    groups = written(narrow.groupBy("band").agg(F.min("id").alias("centre"), F.count("*").alias("n")).filter("n > 1"))
    members = written(narrow.join(groups, "band").select("band", "centre", "id", "n"))
    planes = known.select(F.col("id").alias("a"), F.col("planes").alias("pa"))
    others = known.select(F.col("id").alias("b"), F.col("planes").alias("pb"))
    near_centre = written(members.filter("id <> centre").select(F.col("centre").alias("a"), F.col("id").alias("b"))
                          .distinct().join(planes, "a").join(others, "b")
                          .filter(_possible("pa", "pb", threshold)).select("a", "b"))
    links = _overlapping(near_centre, texts, threshold)
    components = connected_components(links)

    # what is still apart in a group of three or more, except for its largest part, against the whole group
    placed = written(members.filter("n > 2").join(components, F.col("id") == F.col("node"), "left")
                     .select("band", "centre", "id", F.coalesce("component", "id").alias("part")))
    parts = placed.groupBy("band", "part").agg(F.count("*").alias("n"))
    blocks = [F.ceil(n / BLOCK).cast("int") for n in (F.sum("n") - F.max("n"), F.sum("n"))]
    apart = written(parts.groupBy("band").agg(F.max_by("part", F.struct("n", "part")).alias("largest"),
                                              F.count("*").alias("k"), blocks[0].alias("blocks_a"),
                                              blocks[1].alias("blocks_b"))
                    .filter("k > 1").drop("k"))
    rest = written(placed.join(apart, "band").filter("id <> centre")
                   .select("band", "id", "part", "largest", "blocks_a", "blocks_b"))
    # bags travel with the texts here: a pair is settled in its block, since a group can have very many possible pairs
    rest = rest.join(known, "id").join(_bags(rest, texts), "id")
    one = _dealt(rest.filter("part <> largest"), "a", "b").select(*_BLOCK_KEYS, *[F.col(c).alias(f"{c}_a") for c in _COMPARED])
    two = _dealt(rest, "b", "a").select(*_BLOCK_KEYS, "largest", *[F.col(c).alias(f"{c}_b") for c in _COMPARED])
    first_common = F.array_position(F.zip_with("bands_a", "bands_b", lambda x, y: x == y), True).cast("int")
    found = written(one.join(
        two, _BLOCK_KEYS).filter(
        (F.col("part_a") != F.col("part_b")) & ((F.col("part_b") == F.col("largest")) | (F.col("id_a") < F.col("id_b")))
        & _possible("planes_a", "planes_b", threshold) & (F.element_at("bands_a", first_common) == F.col("band"))
        & _overlaps("bag_a", "bag_b", threshold)).select(F.col("part_a").alias("a"), F.col("part_b").alias("b")))
    merged = connected_components(found).toDF("part", "merged")

    classes = written(same.join(components, F.col("first") == F.col("node"), "left")
                      .select("words_md5", F.coalesce("component", "first").alias("part"))
                      .join(merged, "part", "left")
                      .select("words_md5", F.coalesce("merged", "part").alias("class_id")))
    return (signed.select("doc_id", "words_md5").join(classes, "words_md5", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
            .withColumn("kept", F.col("doc_id") == F.col("class_id")))


def drop_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One document of each class of ``docs``, with all its columns.

    Different texts that share a ``doc_id``, and texts without one, are
    documents of their own; a hash of id and text stands for their id.
    """
    own = F.xxhash64("doc_id", F.col("text").cast("string"))
    shared = written(docs.filter("doc_id is not null").groupBy("doc_id").agg(F.min(own).alias("a"), F.max(own).alias("b"))
                     .filter("a <> b").select("doc_id"))
    packed = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("doc_id"), own.alias("own"))
    alone = F.col("maybe") | F.col("doc_id").isNull()
    rows = sieve(packed, shared, "doc_id").select("doc", F.when(alone, F.col("own")).otherwise(F.col("doc_id")).alias("row"))
    found = near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"), threshold)
    return keep_marked(rows, found.select(F.col("doc_id").alias("row"), "kept"), "row").select("doc.*")


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes of the whole ``documents`` table."""
    return near_duplicates(read(spark, root, "documents"))
