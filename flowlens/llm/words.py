"""Words of whole texts as numpy arrays.

A word is a longest run of bytes other than space and the five control characters from
tab to carriage return; ``A``-``Z`` count as ``a``-``z``.  Whole batches of texts are hashed
at once: with a random number ``r[b]`` for each byte value and an odd base ``B``, the hash of
a word is the sum of ``r[byte] * B**offset`` modulo 2**64, which running sums over all bytes
give for every word together.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_SEPARATORS = b" \t\n\v\f\r"

_byte_value = np.random.Generator(np.random.PCG64(20240304)).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_byte_value[ord("A") : ord("Z") + 1] = _byte_value[ord("a") : ord("z") + 1]
_in_word = np.ones(256, dtype=bool)
_in_word[list(_SEPARATORS)] = False

_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _power_tables(size: int) -> list[np.ndarray]:
    """``B**i`` and its inverse for ``i < size``, modulo 2**64, kept between calls."""
    if len(_powers[0]) < size:
        size = max(size, 1 << 20)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base & _MASK, dtype=np.uint64)
            table[0] = 1
            _powers[k] = np.cumprod(table, dtype=np.uint64)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over the whole number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_groups(texts: Sequence[str | None], most_chars: int = 500_000) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``most_chars`` together; a longer text stands alone."""
    start = size = 0
    for i, text in enumerate(texts):
        length = len(text or "") + 1
        if i > start and size + length > most_chars:
            yield start, i
            start, size = i, 0
        size += length
    if len(texts) > start:
        yield start, len(texts)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each of the given stretches of bytes."""
    return hash_values(_byte_value[data], starts, ends)


def hash_values(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each of the given stretches of 64-bit numbers, none of which is zero."""
    powers, inverse = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of the texts in order, and how many words each text has.

    A null text has no words."""
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"\n".join(encoded) + b"\n", dtype=np.uint8)
    inside = _in_word[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[0::2], edges[1::2]
    hashes = hash_spans(data, starts, ends)
    limits = np.cumsum([len(e) + 1 for e in encoded])
    return hashes, np.diff(np.searchsorted(starts, limits), prepend=0)


def shingle_sets(texts: Sequence[str | None], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``words``-word shingles of each text: all sets' sorted 64-bit hashes in a row,
    and each set's size.  A text with fewer words has its whole sequence as one shingle; a
    text without words has none."""
    hashes, counts = word_hashes(texts)
    first = np.cumsum(counts) - counts
    n = np.where(counts == 0, 0, np.maximum(counts - words + 1, 1))
    owner = np.repeat(np.arange(len(texts)), n)
    at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + first[owner]
    width = np.minimum(counts, words)[owner].astype(np.uint64)
    value = width.copy()
    for k in range(words):
        here = width > k
        value[here] = mix(value[here] * np.uint64(_BASE) + hashes[at[here] + k])
    order = np.lexsort((value, owner))
    owner, value = owner[order], value[order]
    new = np.ones(len(value), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (value[1:] != value[:-1])
    return value[new], np.bincount(owner[new], minlength=len(texts))
