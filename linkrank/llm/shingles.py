"""Word shingles of texts as sets of 64-bit hashes, computed with numpy over whole batches."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np

WORDS = 5
#: Bytes hashed at once; a longer text is hashed on its own.
CHUNK = 1 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x100000001B3
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base % (1 << 64), np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def _word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and how many words come before each text."""
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    space = _SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    # A polynomial per word from running sums: its value is divided by the power at its start.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[_FOLD[data]] * _powers(_BASE, len(data)))])
    inverse = _powers(pow(_BASE, -1, 1 << 64), len(data))
    hashes = _mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    edges = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return hashes, np.searchsorted(starts, edges)


def _sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    words, edges = _word_hashes(texts)
    joined = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
    for k in range(WORDS):
        joined = _mixed(joined + words[k:len(words) - WORDS + 1 + k])
    for first, last in zip(edges[:-1].tolist(), edges[1:].tolist()):
        if last - first >= WORDS:
            own = np.sort(joined[first:last - WORDS + 1])
            yield own[np.concatenate([[True], own[1:] != own[:-1]])]
        elif last > first:
            whole = np.array([last - first], np.uint64)
            for word in words[first:last]:
                whole = _mixed(whole + word)
            yield whole
        else:
            yield np.empty(0, np.uint64)


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's shingles of five words.

    Words are separated by white space, with A-Z in lower case. A text of fewer words is one
    shingle; one without words, or null, has none.
    """
    chunk: list[bytes] = []
    size = 0
    for text in texts:
        chunk.append((text or "").encode("utf-8", "replace"))
        size += len(chunk[-1])
        if size >= CHUNK:
            yield from _sets(chunk)
            chunk, size = [], 0
    if chunk:
        yield from _sets(chunk)


def set_key(own: np.ndarray) -> int:
    """A 64-bit name of a set."""
    return int.from_bytes(hashlib.blake2b(own.tobytes(), digest_size=8).digest(), "little", signed=True)
