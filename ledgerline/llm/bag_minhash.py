"""Signatures for weighted Jaccard similarity by hierarchical Poisson processes (BagMinHash).

Each word run (shingle) of a text, with its number of occurrences as weight,
owns a random field of points: a position, a weight level and a signature slot.
A text sees the points whose level lies under its weight, and each slot keeps
the smallest position. Two texts agree in a slot with a probability that equals
their weighted Jaccard similarity.

Levels are generated by octaves - (0, 1], (1, 2], (2, 4], ... - so a weight w
costs log w steps, and only points under a bound are generated, so a text costs
about as much as its signature, not slots times words.
"""

from __future__ import annotations

import numpy as np

SHINGLE = 5
_GOLD, _M1, _M2 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))
_NONE = np.uint32(0xFFFFFFFF)


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


def shingles(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text) of every run of five words; a text with fewer words is one run.

    ``words`` are word hashes of texts one after another, ``ends`` where each ends.
    """
    words = words.astype(np.uint64)
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    sizes = ends - starts
    counts = np.where(sizes > 0, np.maximum(sizes - SHINGLE + 1, 1), 0)
    owner = np.repeat(np.arange(len(ends)), counts)
    first = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(starts, counts)
    padded = np.concatenate([words, np.zeros(SHINGLE, np.uint64)])
    short, key = np.repeat(sizes < SHINGLE, counts), np.zeros(len(first), np.uint64)
    for k in range(SHINGLE):
        word = padded[first + k]
        if short.any():
            word = np.where(short & (k >= np.repeat(sizes, counts)), np.uint64(0), word)
        key = mix(key * _GOLD + word + np.uint64(k + 1))
    return key, owner


def weighted(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, text, occurrences) of the distinct shingles of each text."""
    order = np.argsort(mix(keys + owner.astype(np.uint64) * _GOLD), kind="stable")
    keys, owner = keys[order], owner[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    return keys[at], owner[at], np.diff(np.append(at, len(keys)))


def _points(keys, texts, weights, octave, slots, bound, best) -> None:
    """Put the points of one octave of levels that lie under each text's bound into ``best``."""
    low = 0 if octave == 0 else 1 << (octave - 1)
    width = max(1, low)
    if octave:
        some = weights > low
        keys, texts, weights = keys[some], texts[some], weights[some]
    state = mix(keys ^ mix(np.full(1, octave + 1, np.uint64) * _GOLD))
    at, limit = np.zeros(len(keys)), bound[texts]
    while len(keys):
        state = mix(state + _GOLD)
        at = at - np.log1p((state >> np.uint64(11)) * -(2.0 ** -53)) / (slots * width)
        some = np.flatnonzero(at < limit)
        keys, texts, weights, state, at, limit = (x[some] for x in (keys, texts, weights, state, at, limit))
        draw = mix(state ^ _M1)
        slot = ((draw >> np.uint64(32)) * np.uint64(slots) >> np.uint64(32)).astype(np.int64)
        here = texts * slots + slot
        if octave:
            level = low + ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(width) >> np.uint64(32)).astype(np.int64)
            seen = level < weights
            np.minimum.at(best, here[seen], at[seen])
        else:
            np.minimum.at(best, here, at)


def signatures(keys: np.ndarray, texts: np.ndarray, weights: np.ndarray, n: int, slots: int) -> np.ndarray:
    """Signature of each of ``n`` texts, one 32-bit number per slot; all ones for a text without shingles.

    Positions are kept in single precision, which hides the last digits that
    differ between processors.
    """
    total = np.bincount(texts, weights, n)
    best = np.full((n, slots), np.inf)
    bound = np.where(total > 0, (np.log(slots) + 3) / np.maximum(total, 1), 0)
    todo = total > 0
    while todo.any():
        mine = todo[texts]
        k, t, w = keys[mine], texts[mine], weights[mine]
        for octave in range(int(w.max() - 1).bit_length() + 1):
            _points(k, t, w, octave, slots, bound, best.reshape(-1))
        todo &= np.isinf(best).any(axis=1)  # a slot without a point: look farther
        bound = bound * 2
    return np.where(np.isinf(best), _NONE, best.astype(np.float32).view(np.uint32))


def occurrences(keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For the shingles of texts one after another, numbers that tell a text's second occurrence of one from its first.

    The overlap of two texts' sets of numbers is the overlap of their multisets.
    """
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    nth = np.arange(len(keys)) - np.repeat(first, np.diff(np.append(first, len(keys))))
    return mix(keys + nth.astype(np.uint64) * _GOLD)
