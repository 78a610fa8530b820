"""Word shingles of texts as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
SLICE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin and end.

    Words are runs of characters other than space, tab, line feed, vertical
    tab, form feed and carriage return.
    """
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    white = WHITE[data]
    edges = np.flatnonzero(np.diff(white, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    count = len(data)
    # Sums of byte * BASE**position; a word's difference, moved to position 0.
    sums = np.append(np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, count)))
    hashes = mix((sums[ends] - sums[starts]) * powers(pow(BASE, -1, 2**64), count)[starts])
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.append(0, np.searchsorted(starts, text_ends))


def numbered(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A sorted set with one element for each occurrence of each hash.

    The similarity of two such sets is the weighted one of the hashes.
    """
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.sort(mix(np.repeat(hashes, counts) + place.astype(np.uint64)))


def shingle_counts(texts: list[str], width: int = 5) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text the sorted hashes of its ``width``-word shingles, and how often each occurs.

    A text of fewer words has one shingle of all its words; one without words
    has none.
    """
    k = 0
    while k < len(texts):
        part, size = [], 0
        while k < len(texts) and (not part or size < SLICE_BYTES):
            part.append(texts[k].encode())
            size += len(part[-1])
            k += 1
        hashes, bounds = word_hashes(part)
        runs = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
        for j in range(width):
            runs = mix(runs + hashes[j : j + len(runs)])
        for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
            if end - start >= width:
                yield np.unique(runs[start : end - width + 1], return_counts=True)
            else:
                one = np.full(min(1, end - start), end - start, np.uint64)
                for h in hashes[start:end]:
                    one = mix(one + h)
                yield one, np.ones(len(one), np.int64)
