"""Byte-level BPE as a streaming transducer with bounded lookahead.

The encoder reads a text piece by piece and emits tokens as soon as nothing
that follows can change them. Two bounds make that possible. Between
pre-tokens, a boundary is final once the next characters are known. Inside a
long pre-token, the merge list has a *sufficient lookahead*: a token that ends
at least that many bytes before the end of what has been read is final. The
memory in use is therefore constant, whatever the length of a text. Decoding
feeds token bytes to an incremental UTF-8 state machine.

Tokenizer files are the JSON files of the ``tokenizers`` library for byte-level
BPE without normalisation.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import read

#: How byte-level BPE splits text before merging.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Most words whose ids are remembered at a time.
REMEMBERED = 400_000
READ_CHARS = 1 << 16


def _byte_names() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files, and the byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes after a token's end that decide whether it is final.

    Two texts that share a beginning can disagree before the point where they
    part only through a chain of merges: a merge (u, v) that happens in one of
    them alone moves the disagreement back by the length of u, and needs v to
    begin at the place that an earlier merge of the chain moved it to, with that
    merge's u. The longest such chain, by length, bounds the disagreement.
    """
    reach: dict[bytes, int] = {}
    longest = 0
    for u, v in merges:
        back = len(u) + max((reach.get(v[:k], 0) for k in range(1, len(v) + 1)), default=0)
        reach[u] = max(reach.get(u, 0), back)
        longest = max(longest, back)
    return longest + max((len(u) + len(v) for u, v in merges), default=0)


class BytePairCoder:
    """Encoder and decoder of one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        names, model = _byte_names(), spec["model"]
        raw = {piece: bytes(names[c] for c in piece) for piece in model["vocab"]}
        ids = {raw[piece]: i for piece, i in model["vocab"].items()}
        merges = [(raw[u], raw[v]) for u, v in (m.split(" ") if isinstance(m, str) else m for m in model["merges"])]
        self.lookahead = sufficient_lookahead(merges)
        self.of_byte = [ids[bytes([b])] for b in range(256)]
        self.ranks = {ids[u] << 32 | ids[v]: rank for rank, (u, v) in enumerate(merges)}
        self.made = [ids[u + v] for u, v in merges]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for piece, i in [*ids.items(), *((s.encode(), i) for s, i in self.special.items())]:
            self.tokens[i] = piece
        self.pre_tokens = regex.compile(PRE_TOKENS)
        self.known: dict[str, bytes] = {}

    def merge(self, data: bytes) -> list[int]:
        """The ids of a short run of bytes: always the merge of lowest rank, leftmost first."""
        rank, none = self.ranks.get, len(self.made)
        ids = [self.of_byte[b] for b in data]
        pairs = [rank(u << 32 | v, none) for u, v in zip(ids, ids[1:])]
        while pairs and (best := min(pairs)) < none:
            i = pairs.index(best)
            ids[i:i + 2] = [self.made[best]]
            del pairs[i]
            if i:
                pairs[i - 1] = rank(ids[i - 1] << 32 | ids[i], none)
            if i < len(pairs):
                pairs[i] = rank(ids[i] << 32 | ids[i + 1], none)
        return ids

    def pre_token(self, text: str) -> list[int]:
        """Ids of one pre-token, through a window of bytes that moves on as tokens become final."""
        data = text.encode("utf-8", "replace")
        at, window, found = 0, 3 * self.lookahead, []
        while at + window < len(data):
            final = at + window - self.lookahead
            for i in self.merge(data[at:at + window]):
                if at + len(self.tokens[i]) > final:
                    break
                found.append(i)
                at += len(self.tokens[i])
        return found + self.merge(data[at:])

    def _word(self, word: str) -> bytes:
        """Packed ids of text between two places where a pre-token always begins."""
        packed = b"".join([self.known.get(piece) or self._piece(piece) for piece in self.pre_tokens.findall(word)])
        return self._remember(word, packed)

    def _piece(self, piece: str) -> bytes:
        ids = self.pre_token(piece)
        return self._remember(piece, struct.pack(f"<{len(ids)}I", *ids))

    def _remember(self, word: str, packed: bytes) -> bytes:
        if len(word) < 64:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[word] = packed
        return packed

    def _plain(self, text: str) -> Iterator[bytes]:
        """Packed ids of text without special tokens, a bounded stretch at a time.

        A pre-token begins at every space that follows or precedes a character
        other than white space, and nothing before that place matters after it.
        """
        known, start = self.known, 0
        while start < len(text):
            end = start + READ_CHARS
            if end < len(text):
                cut = regex.compile(r"(?<=\S) (?=\S)").search(text, end)
                end = cut.start() if cut else len(text)
            stretch = text[start:end]
            if regex.search(r"\s \s", stretch):
                words = regex.split(r"(?V1)(?=(?<=\S) | (?=\S)(?<=\s ))", stretch)
            else:
                first, *rest = stretch.split(" ")
                words = [first, *[" " + w for w in rest]]
            yield b"".join([known.get(w) or self._word(w) for w in words])
            start = end

    def encode(self, text: str) -> Iterator[bytes]:
        """Ids as little-endian unsigned 32-bit integers, in chunks. Special tokens written out in the text count as such."""
        if not any(s in text for s in self.special):
            yield from self._plain(text)
            return
        for piece in regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text):
            if piece in self.special:
                yield np.array([self.special[piece]], "<u4").tobytes()
            else:
                yield from self._plain(piece)

    def decode(self, chunks: Iterable[bytes]) -> Iterator[str]:
        """Text of packed ids, chunk by chunk; a character may begin in one chunk and end in the next."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for chunk in chunks:
            yield state.decode(b"".join(map(self.tokens.__getitem__, np.frombuffer(chunk, "<u4").tolist())))
        yield state.decode(b"", True)


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """One row per document: ``doc_id``, ``n_tokens``, and digests of its ids and of the text decoded from them.

    A null text counts as empty: no tokens, and the digests of nothing. All rows
    come back, repeated ones too.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = BytePairCoder(tokenizer)
        for batch in batches:
            counts, ids, texts = [], [], []
            for text in batch.column("text"):
                encoded, decoded, size = hashlib.sha256(), hashlib.sha256(), 0

                def chunks():
                    nonlocal size
                    for chunk in coder.encode(text.as_py() or ""):
                        encoded.update(chunk)
                        size += len(chunk)
                        yield chunk

                for piece in coder.decode(chunks()):
                    decoded.update(piece.encode())
                counts.append(size // 4)
                ids.append(encoded.hexdigest())
                texts.append(decoded.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids), pa.array(texts)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_round_trip(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode the whole ``documents`` table; the tokenizer folder defaults to ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return round_trip(read(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
