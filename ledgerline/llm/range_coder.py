"""Context-mixing range coder for blocks of token ids.

A frame of ids is cut into blocks of equal length that are coded side by side,
one numpy lane per block. Every block starts from a reset state and has its own
checksum, so it can be read without the others.

Per id three models speak. Order 2 and order 1 predict the id that last
followed the same two ids, or the same one, in the block. Order 0 is the id's
share of the frame. How much of the code space each prediction gets is learned
per lane, for each state of the predictions' confidence.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 4096
SHARE_BITS = 20
WEIGHT_BITS = 16
SLOTS = 4096
_U64, _WORD = np.uint64, np.uint64(32)
_LOW = np.uint64((1 << 32) - 1)


def id_shares(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to whole shares of 2**SHARE_BITS, none of them zero."""
    total = 1 << SHARE_BITS
    if len(counts) > total // 2:
        raise ValueError(f"a frame can hold at most {total // 2} different ids")
    shares = 1 + (counts.astype(np.float64) * ((total - len(counts)) / counts.sum())).astype(np.int64)
    shares[np.argmax(shares)] += total - shares.sum()
    return shares


class _Lanes:
    """Range coder states of all blocks; subclasses write or read 32-bit words."""

    def __init__(self, lanes: int):
        self.low = np.zeros(lanes, _U64)
        self.span = np.full(lanes, (1 << 64) - 1, _U64)

    def narrow(self, at, unit, start, size) -> None:
        """Give lanes ``at`` the part [start, start + size) of their span, counted in ``unit``; move settled words out."""
        low, span = self.low[at] + unit * start, unit * size
        short = np.flatnonzero(span <= _LOW)
        if len(short):
            lo, sp = low[short], span[short]
            # a span that crosses a word boundary is cut there, which settles its upper word
            crosses = (lo ^ (lo + sp - _U64(1))) >> _WORD != 0
            sp = np.where(crosses, _U64(1 << 32) - (lo & _LOW), sp)
            self.shift(at[short], lo >> _WORD)
            low[short], span[short] = lo << _WORD, sp << _WORD
        self.low[at], self.span[at] = low, span


class _Writer(_Lanes):
    def __init__(self, lanes: int, ids: int):
        super().__init__(lanes)
        self.words = np.zeros((lanes, 2 * ids + 4), "<u4")
        self.size = np.zeros(lanes, np.int64)

    def shift(self, lanes, words) -> None:
        self.words[lanes, self.size[lanes]] = words
        self.size[lanes] += 1

    def blocks(self) -> list[bytes]:
        every = np.arange(len(self.low))
        self.shift(every, self.low >> _WORD)
        self.shift(every, self.low & _LOW)
        return [w[:n].tobytes() for w, n in zip(self.words, self.size)]


class _Reader(_Lanes):
    def __init__(self, blocks: list[bytes]):
        super().__init__(len(blocks))
        self.words = np.zeros((len(blocks), max(map(len, blocks)) // 4 + 2), _U64)
        for row, block in zip(self.words, blocks):
            row[:len(block) // 4] = np.frombuffer(block, "<u4")
        self.code = self.words[:, 0] << _WORD | self.words[:, 1]
        self.size = np.full(len(blocks), 2)

    def shift(self, lanes, _) -> None:
        # a damaged block can ask for more words than it has; its checksum then tells
        at = np.minimum(self.size[lanes], self.words.shape[1] - 1)
        self.code[lanes] = self.code[lanes] << _WORD | self.words[lanes, at]
        self.size[lanes] += 1


class _Models:
    """Order-1 and order-2 predictions of all lanes and the weights they have earned."""

    def __init__(self, lanes: int):
        self.row = np.arange(lanes) * SLOTS
        self.next = [np.zeros(lanes * SLOTS, np.int32) for _ in range(2)]
        self.trust = [np.zeros(lanes * SLOTS, np.int8) for _ in range(2)]
        # by lane and state: the weight of order 2, and that of order 1 in what order 2 leaves
        self.weight = [np.full(lanes * 32, 1 << (WEIGHT_BITS - 2), np.int32) for _ in range(2)]
        self.gate = np.arange(lanes) * 32
        self.last = np.zeros((2, lanes), np.int64)

    def predict(self):
        one, two = self.last
        self.slot = (self.row + (one * 40503 + 7 * two * 30011 >> 3) % SLOTS, self.row + one % SLOTS)
        first, second = self.next[0][self.slot[0]], self.next[1][self.slot[1]]
        sure, fair = self.trust[0][self.slot[0]], self.trust[1][self.slot[1]]
        self.state = self.gate + (sure * 8 + fair * 2 + (first == second))
        self.guess = (first, second)
        top = 1 << WEIGHT_BITS
        w2 = self.weight[0][self.state]
        w1 = np.maximum((top - w2) * self.weight[1][self.state].astype(np.int64) >> WEIGHT_BITS, 1)
        return w2.astype(_U64), w1.astype(_U64)

    def learn(self, ids, by_two, by_one) -> None:
        for k, hit in enumerate((by_two, by_one)):
            weight = self.weight[k][self.state]
            goal = np.where(hit, (1 << WEIGHT_BITS) - 2048, 1024)
            moved = weight + ((goal - weight) >> 5)
            self.weight[k][self.state] = np.where(by_two, weight, moved) if k else moved
            slot, right = self.slot[k], self.guess[k] == ids
            trust = self.trust[k][slot]
            self.next[k][slot] = np.where(right | (trust > 1), self.guess[k], ids)
            self.trust[k][slot] = np.where(right, np.minimum(trust + 1, 3), np.where(trust > 1, trust - 1, 0))
        self.last[1] = self.last[0]
        self.last[0] = ids


def encode_blocks(ids: np.ndarray) -> dict:
    """A frame: its distinct ids and their shares, and for each block its code and the CRC-32 of its ids.

    The last block is filled up with its last id.
    """
    ids = np.ascontiguousarray(ids, "<u4")
    if not len(ids):
        return {"size": 0, "ids": b"", "shares": b"", "blocks": [], "checks": []}
    known, symbols, counts = np.unique(ids, return_inverse=True, return_counts=True)
    shares = id_shares(counts)
    starts = (np.cumsum(shares) - shares).astype(_U64)
    sizes = shares.astype(_U64)
    lanes = -(-len(ids) // BLOCK_IDS)
    grid = np.full(lanes * BLOCK_IDS, symbols[-1], np.int64)
    grid[:len(ids)] = symbols
    columns = np.ascontiguousarray(grid.reshape(lanes, BLOCK_IDS).T)
    coder, models, every = _Writer(lanes, BLOCK_IDS), _Models(lanes), np.arange(lanes)
    for now in columns:
        w2, w1 = models.predict()
        by_two = models.guess[0] == now
        by_one = ~by_two & (models.guess[1] == now)
        other = ~(by_two | by_one)
        start = np.where(by_two, _U64(0), np.where(by_one, w2, w2 + w1))
        size = np.where(by_two, w2, np.where(by_one, w1, _U64(1 << WEIGHT_BITS) - w2 - w1))
        coder.narrow(every, coder.span >> _U64(WEIGHT_BITS), start, size)
        rest = np.flatnonzero(other)
        if len(rest):
            coder.narrow(rest, coder.span[rest] >> _U64(SHARE_BITS), starts[now[rest]], sizes[now[rest]])
        models.learn(now, by_two, by_one)
    checks = [zlib.crc32(ids[k:k + BLOCK_IDS].tobytes()) for k in range(0, len(ids), BLOCK_IDS)]
    return {"size": len(ids), "ids": known.astype("<u4").tobytes(), "shares": shares.astype("<u4").tobytes(),
            "blocks": coder.blocks(), "checks": checks}


def decode_blocks(frame: dict, only: list[int] | None = None) -> np.ndarray:
    """The ids of a frame, or of the blocks ``only``; raises ValueError where a checksum does not fit."""
    picked = list(range(len(frame["blocks"]))) if only is None else only
    if not picked:
        return np.zeros(0, "<u4")
    known = np.frombuffer(frame["ids"], "<u4")
    shares = np.frombuffer(frame["shares"], "<u4").astype(np.int64)
    starts = (np.cumsum(shares) - shares).astype(_U64)
    sizes = shares.astype(_U64)
    owner = np.repeat(np.arange(len(shares), dtype=np.int32), shares)
    lanes = len(picked)
    coder, models, every = _Reader([frame["blocks"][k] for k in picked]), _Models(lanes), np.arange(lanes)
    columns = np.zeros((BLOCK_IDS, lanes), np.int64)
    for now in columns:
        w2, w1 = models.predict()
        unit = coder.span >> _U64(WEIGHT_BITS)
        place = coder.code - coder.low
        by_two = place < unit * w2
        by_one = ~by_two & (place < unit * (w2 + w1))
        start = np.where(by_two, _U64(0), np.where(by_one, w2, w2 + w1))
        size = np.where(by_two, w2, np.where(by_one, w1, _U64(1 << WEIGHT_BITS) - w2 - w1))
        coder.narrow(every, unit, start, size)
        now[:] = np.where(by_two, models.guess[0], models.guess[1])
        rest = np.flatnonzero(~(by_two | by_one))
        if len(rest):
            unit = coder.span[rest] >> _U64(SHARE_BITS)
            share = np.minimum((coder.code[rest] - coder.low[rest]) // unit, _U64((1 << SHARE_BITS) - 1))
            found = owner[share.astype(np.int64)]
            now[rest] = found
            coder.narrow(rest, unit, starts[found], sizes[found])
        models.learn(now, by_two, by_one)
    ids = known[columns.T]
    parts = []
    for k, row in zip(picked, ids):
        row = row[:min(BLOCK_IDS, frame["size"] - k * BLOCK_IDS)]
        if zlib.crc32(np.ascontiguousarray(row).tobytes()) != frame["checks"][k]:
            raise ValueError(f"block {k} is damaged: its checksum does not fit")
        parts.append(row)
    return np.concatenate(parts).astype("<u4", copy=False)
