"""Personal data in texts: exact patterns first, then identifiers that their contexts give away.

Four patterns find e-mail addresses, IP addresses, card and phone numbers. These
are the seeds of a bootstrap. Words near a seed are its cues, and a cue that stands
next to identifiers nearly wherever it occurs ("phone", "tarjeta") says what the
identifier beside it is. Cues and identifiers form a graph: known identifiers make
cues credible, credible cues make further identifiers known, and so on until nothing
new is found. That adds identifiers of forms which no pattern describes.

Contexts, counts and scores cover all texts. Between steps identifiers are held as
digests, never as text.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import read, written

KINDS = ("email", "ip", "card", "phone")
#: Different identifiers that a cue must stand near.
SUPPORT = 5
#: Least share of a cue's occurrences that are near an identifier.
SPECIFIC = 0.5
#: Least share of a cue's identifiers that are known to be of one kind.
CREDIBLE = 0.3
#: Least certainty at which an identifier counts as known.
CERTAIN = 0.5
#: Bits of the filter that spares words which are no cue from being counted.
FILTER_BITS = 1 << 20

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Each run of digits is tried once, from its start; a later start within it can't match where the first does not.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBER = re.compile(r"[0-9](?:[\x20()./-]{0,2}[0-9])++")
_AT = re.compile(r"@|[(\[]at[)\]]")
_WORD_END = re.compile(r"\S*")
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
_EDGES = " \t\r\n.,;:!?\"'`´()[]{}<>«»„“”‚‘’¿¡*_=#|/\\-–—"

Span = tuple[int, int, int]  # number of the kind, start, end


def passes_luhn(digits: str) -> bool:
    """Whether the digits end with the right check digit."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each ``@`` to both sides, so that long words without one cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def seed_spans(text: str) -> list[Span]:
    """Spans that the four patterns match, by kind and start, in code points."""
    found = [(0, a, b) for a, b in _emails(text)]
    found += [(1, *m.span()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m.group().split("."))]
    for kind, pattern, least, most in ((2, _CARD, 13, 19), (3, _PHONE, 9, 15)):
        for match in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", match.group())
            if least <= len(digits) <= most and (kind == 3 or passes_luhn(digits)):
                found.append((kind, *match.span()))
    return found


def other_spans(text: str, seeds: list[Span]) -> list[tuple[int, int]]:
    """Stretches that look like identifiers and touch no seed: six digits or more, or a word around an at sign."""
    found, taken = [], sorted((a, b) for _, a, b in seeds)
    free = 0
    for match in _NUMBER.finditer(text):
        if match.start() >= free and match.end() - match.start() > 5 and sum(map(str.isdigit, match.group())) > 5:
            start = free + len(text[free:match.start()].rstrip(_LETTERS))
            free = match.end()
            while free < len(text) and text[free] in _LETTERS:
                free += 1
            found.append((start, free))
    free = 0
    for match in _AT.finditer(text):
        if match.start() >= free:
            before = text[free:match.start()]
            start = free + len(before) - len(before.split()[-1]) if before and not before[-1].isspace() else match.start()
            free = _WORD_END.match(text, match.end()).end()
            if start < match.start() and free > match.end():
                found.append((start, free))
    clear, k = [], 0
    for a, b in sorted(found):
        while k < len(taken) and taken[k][1] <= a:
            k += 1
        if (k == len(taken) or b <= taken[k][0]) and (not clear or clear[-1][1] <= a):
            clear.append((a, b))
    return clear


def _cue(word: str) -> str:
    """A word without signs around it; empty if it has no letter."""
    word = word.strip(_EDGES)
    return word if any(map(str.isalpha, word)) else ""


def cues(text: str, start: int, end: int) -> set[str]:
    """Up to three words before and two after a stretch, within 80 characters, in lower case."""
    low, high = max(0, start - 80), min(len(text), end + 80)
    before, after = text[low:start].lower(), text[end:high].lower()
    words = before.split()
    if low and words and not (text[low - 1].isspace() or before[0].isspace()):
        words = words[1:]  # cut by the window
    near, words = words[-3:], after.split()
    if high < len(text) and words and not (text[high].isspace() or after[-1].isspace()):
        words = words[:-1]
    return {c for c in map(_cue, near + words[:2]) if c}


def _value(text: str) -> int:
    """Digest of an identifier, the same for all ways to space and punctuate it."""
    plain = re.sub(r"[^\w@]+", "", text.lower()).encode("utf-8", "surrogatepass")
    return int.from_bytes(hashlib.blake2b(plain, digest_size=8).digest(), "little", signed=True)


def spans_text(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans)


_SCAN = ("doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
         "seeds array<struct<kind:int,start:int,end:int>>, others array<struct<value:long,start:int,end:int>>, "
         "near array<struct<cue:string,value:long,kind:int>>")
_SPAN = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
_OTHER = pa.struct([("value", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])
_NEAR = pa.struct([("cue", pa.string()), ("value", pa.int64()), ("kind", pa.int32())])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column(1):
            text = text.as_py() or ""
            seeds = seed_spans(text)
            others = [(_value(text[a:b]), a, b) for a, b in other_spans(text, seeds)]
            marked = [(_value(text[a:b]), a, b, kind) for kind, a, b in seeds] + [(*o, None) for o in others]
            near = [(cue, value, kind) for value, a, b, kind in marked for cue in cues(text, a, b)]
            counts = Counter(kind for kind, _, _ in seeds)
            rows.append((*(counts[k] for k in range(4)), hashlib.sha256(spans_text(seeds).encode()).hexdigest(),
                         seeds, others, near))
        types = [pa.int64()] * 4 + [pa.string(), pa.list_(_SPAN), pa.list_(_OTHER), pa.list_(_NEAR)]
        columns = list(zip(*rows)) or [()] * len(types)
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))],
                                         [field.split()[0] for field in _SCAN.split(", ")])


def word_counts(docs: DataFrame, words: DataFrame) -> DataFrame:
    """``cue`` and ``total``: how often each of ``words`` (``cue``) occurs in ``docs.text``.

    Tasks count with a filter of fixed size that lets through every cue and few
    other words; the join then keeps the cues.
    """
    bits = bytearray(FILTER_BITS // 8)
    place = F.crc32(F.col("cue").cast("binary")) % FILTER_BITS
    for row in words.select(place.cast("int").alias("bit")).distinct().toLocalIterator():  # at most FILTER_BITS rows
        bits[row.bit >> 3] |= 1 << (row.bit & 7)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def kept() -> pa.RecordBatch:
            totals: Counter[str] = Counter()
            for word, n in held.items():
                cue = _cue(word)
                bit = zlib.crc32(cue.encode("utf-8", "surrogatepass")) % FILTER_BITS
                if cue and bits[bit >> 3] >> (bit & 7) & 1:
                    totals[cue] += n
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(totals.keys(), pa.string()),
                                               pa.array(totals.values(), pa.int64())], ["cue", "total"])

        for batch in batches:
            for text in batch.column(0):
                held.update((text.as_py() or "").lower().split())
                if len(held) > 200_000:
                    yield kept()
        yield kept()

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "cue string, total long")
    return counted.groupBy("cue").agg(F.sum("total").alias("total")).join(words, "cue", "left_semi")


def identifiers_by_context(edges: DataFrame, cue_sizes: DataFrame) -> DataFrame:
    """``value`` and ``kind`` of the identifiers that credible cues make known.

    ``edges`` has ``cue``, ``value``, ``kind`` (of a seed, else null) and ``n``
    mentions; ``cue_sizes`` the cues to trust, with all their mentions ``near``.
    A cue's credibility for a kind is the share of its mentions that are known to
    be of that kind. An identifier is as certain as its cues are together. The
    known ones only ever grow in number, so the rounds end.
    """
    edges = written(edges.join(cue_sizes, "cue"))
    known = written(edges.filter("kind is not null").select("value", "kind").distinct())
    seeds = known
    unknown = edges.select("cue", "value").join(known, "value", "left_anti")
    while True:
        credible = (edges.groupBy("cue", "value").agg(F.sum("n").alias("n"), F.first("near").alias("near"))
                    .join(known, "value").groupBy("cue", "kind")
                    .agg((F.sum("n") / F.first("near")).alias("share"), F.count("*").alias("support"))
                    .filter((F.col("support") >= SUPPORT) & (F.col("share") >= CREDIBLE)))
        doubt = F.exp(F.sum(F.log(F.greatest(1 - F.col("share"), F.lit(1e-9)))))
        found = written(unknown.distinct().join(credible, "cue").groupBy("value", "kind")
                        .agg((1 - doubt).alias("certain")).filter(F.col("certain") >= CERTAIN)
                        .groupBy("value").agg(F.max_by("kind", F.struct("certain", -F.col("kind"))).alias("kind"))
                        .join(known, "value", "left_anti"))
        if found.isEmpty():
            return known.join(seeds, "value", "left_anti")
        known = written(known.unionByName(found))


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with the personal data in its text.

    ``n_email``, ``n_ip``, ``n_card``, ``n_phone`` and ``base_sha256`` (a digest of
    the spans as text) cover what the four patterns match. ``spans`` lists these
    and the identifiers known by their context, as ``kind:start:end`` by kind and
    start, and ``n_by_context`` counts the latter. A null text counts as empty;
    rows without ``doc_id`` and repeated rows are treated like any other.
    """
    scanned = written(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_scan, _SCAN)
                      .withColumn("row", F.monotonically_increasing_id()))
    edges = written(scanned.select(F.explode("near").alias("e")).groupBy("e.cue", "e.value", "e.kind")
                    .agg(F.count("*").alias("n")))
    sizes = written(edges.groupBy("cue").agg(F.sum("n").alias("near"), F.count("*").alias("values"))
                    .filter(F.col("values") >= SUPPORT).select("cue", "near"))
    added = None
    if not sizes.isEmpty():
        totals = word_counts(docs, sizes.select("cue"))
        trusted = written(sizes.join(totals, "cue").filter(F.col("near") >= SPECIFIC * F.col("total"))
                          .select("cue", "near"))
        if not trusted.isEmpty():
            added = (scanned.select("row", F.explode("others").alias("o")).select("row", "o.*")
                     .join(identifiers_by_context(edges, trusted), "value").groupBy("row")
                     .agg(F.collect_list(F.struct("kind", "start", "end")).alias("added")))
    none = F.array().cast("array<struct<kind:int,start:int,end:int>>")
    if added is None:
        rows = scanned.withColumn("added", none)
    else:
        rows = scanned.join(added, "row", "left").withColumn("added", F.coalesce("added", none))
    names = F.array(*map(F.lit, KINDS))
    spans = F.transform(F.array_sort(F.concat("seeds", "added")),
                        lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"]))
    return rows.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256",
                       F.array_join(spans, ",").alias("spans"), F.size("added").cast("long").alias("n_by_context"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in the whole ``documents`` table."""
    return personal_data(read(spark, root, "documents"))
