"""Token counts that follow edits.

Each document keeps a segment tree. Its leaves are stretches of text that begin
where a pre-token always begins, with their length and token count; inner nodes
hold the sums. An edit re-encodes the leaves that it touches, and those whose
boundary its neighbourhood could move, and updates the sums above them.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.bpe import PRE_TOKENS
from ledgerline.llm.common import read

LEAF_CHARS = 512
#: A single space between other characters: no pre-token reaches over its start, whatever stands farther off.
_BOUNDARY = re.compile(r"(?<=\S) (?=\S)")

Edit = tuple[int, int, str]  # start, end, replacement


class TokenCounter:
    """Counts the tokens of a text with a rank file of the ``tiktoken`` library."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as f:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
        self.encoding = tiktoken.Encoding("counter", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: str) -> int:
        return len(self.encoding.encode_ordinary(text))


def leaves(text: str) -> list[str]:
    """The text in stretches of about ``LEAF_CHARS`` characters that can be encoded on their own."""
    parts, start = [], 0
    while start < len(text):
        cut = _BOUNDARY.search(text, start + LEAF_CHARS)
        end = cut.start() if cut else len(text)
        parts.append(text[start:end])
        start = end
    return parts


class CountTree:
    """Segment tree over leaves: node ``i`` has the sums of nodes ``2i`` and ``2i + 1``; the root is node 1."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.half = 1 << max(0, (len(chars) - 1).bit_length())
        self.sums = np.zeros((2 * self.half, 2), np.int64)
        if chars:
            self.sums[self.half:self.half + len(chars)] = np.array([chars, tokens]).T
        for i in range(self.half - 1, 0, -1):
            self.sums[i] = self.sums[2 * i] + self.sums[2 * i + 1]

    @classmethod
    def of(cls, text: str, count: Callable[[str], int]) -> CountTree:
        parts = leaves(text)
        return cls([len(p) for p in parts], [count(p) for p in parts])

    @property
    def chars(self) -> int:
        return int(self.sums[1, 0])

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def find(self, place: int) -> tuple[int, int, int]:
        """(leaf, start, end) of the leaf with the character at ``place``; the last one for the end of the text."""
        node, start = 1, 0
        place = min(place, self.chars - 1)
        while node < self.half:
            left = int(self.sums[2 * node, 0])
            node = 2 * node + (place - start >= left)
            start += left * (node & 1)
        return node - self.half, start, start + int(self.sums[node, 0])

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        node = leaf + self.half
        change = np.array([chars, tokens]) - self.sums[node]
        while node:
            self.sums[node] += change
            node >>= 1


def apply_edits(text: str, tree: CountTree, edits: list[Edit], count: Callable[[str], int]) -> tuple[str, int]:
    """Change ``tree`` to that of the edited text; returns the new text and the number of characters encoded again.

    Edits give places in the old text. They are taken in order; one that begins
    before the end of the one before it is refused with ValueError.
    """
    regions: list[list] = []  # first leaf, last leaf, start, end, edits
    for edit in sorted(edits):
        start, end, _ = edit
        if not 0 <= start <= end <= len(text) or regions and start < regions[-1][4][-1][1]:
            raise ValueError(f"edit {edit[:2]} overlaps another or lies outside the text")
        if not text:
            regions.append([0, 0, 0, 0, [edit]])
            continue
        first, a, _ = tree.find(start)
        while a and start <= a + 1:  # a boundary holds while the characters around it do
            first, a, _ = tree.find(a - 1)
        last, _, b = tree.find(end)
        while b < len(text) and end >= b:
            last, _, b = tree.find(b)
        if regions and first <= regions[-1][1]:
            regions[-1][1], regions[-1][3] = max(last, regions[-1][1]), max(b, regions[-1][3])
            regions[-1][4].append(edit)
        else:
            regions.append([first, last, a, b, [edit]])
    pieces, at, encoded = [], 0, 0
    for first, last, a, b, own in regions:
        parts, place = [], a
        for start, end, new in own:
            parts += [text[place:start], new]
            place = end
        region = "".join([*parts, text[place:b]])
        for leaf in range(first + 1, last + 1):
            tree.put(leaf, 0, 0)
        tree.put(first, len(region), count(region))
        encoded += len(region)
        pieces += [text[at:a], region]
        at = b
    return "".join([*pieces, text[at:]]), encoded


_DOMAIN = re.compile(r"[\w-]+(?:\.[\w-]+)+")
#: What a release of the texts must not show besides e-mail addresses, and what stands there instead.
REDACTIONS = (
    (re.compile(r"\b(?:\d{1,3}\.){3}\d{1,3}\b"), "[address]"),
    (re.compile(r"\+?\d[\d ()-]{7,}\d"), "[number]"),
    (re.compile(r"\b[0-9a-fA-F]{32,}\b"), "[key]"),
)


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses, each from its at sign to both sides, in time that grows with the text only."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and (text[start - 1].isalnum() or text[start - 1] in "_.+-"):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def redactions(text: str) -> list[Edit]:
    """Edits that mask e-mail addresses, IP addresses, long numbers and keys; of overlapping finds the first stays."""
    found = sorted([(a, b, "[email]") for a, b in _addresses(text)]
                   + [(m.start(), m.end(), new) for pattern, new in REDACTIONS for m in pattern.finditer(text)])
    edits: list[Edit] = []
    for edit in found:
        if not edits or edit[0] >= edits[-1][1]:
            edits.append(edit)
    return edits


def edited_counts(docs: DataFrame, ranks: str, propose: Callable[[str], list[Edit]] = redactions) -> DataFrame:
    """One row per document: ``doc_id``, ``edits``, tokens before and after them, and how much was encoded again.

    ``propose`` gives a text's edits. A null text counts as empty. All rows come
    back, repeated ones too.
    """
    names = ["doc_id", "edits", "tokens_before", "tokens_after", "chars", "chars_encoded_again"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = TokenCounter(ranks)
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                tree, edits = CountTree.of(text, count), propose(text)
                before = tree.tokens
                _, again = apply_edits(text, tree, edits, count)
                rows.append((len(edits), before, tree.tokens, tree.chars, again))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in zip(*rows))]
                                             if rows else [pa.array([], pa.int64())] * 6, names)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, ", ".join(f"{n} long" for n in names))


def redacted_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of the whole ``documents`` table before and after redaction."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return edited_counts(read(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken"))
