"""Hashes of words and word n-grams, computed over whole Arrow text columns with NumPy.

A token is a maximal run of bytes of one kind.  Its 64-bit hash comes from a prefix sum
of byte values times powers of an odd base, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1

#: Words are what lies between ASCII white space.
SPACED = np.ones(256, dtype=np.uint8)
SPACED[[9, 10, 11, 12, 13, 32]] = 0

#: Runs of letters, digits and non-ASCII bytes are words; runs of other marks are words of their own.
SPLIT_MARKS = np.full(256, 2, dtype=np.uint8)
SPLIT_MARKS[[9, 10, 11, 12, 13, 32]] = 0
SPLIT_MARKS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1

_BYTES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _FOLDED[97:123]

_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, kept and grown as longer texts appear."""
    global _powers
    if len(_powers[0]) < size:
        grown = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(max(size, 1 << 20), base, dtype=np.uint64)
            table[0] = 1
            grown.append(np.multiply.accumulate(table))
        _powers = (grown[0], grown[1])
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def token_hashes(texts: pa.Array, kinds: np.ndarray, fold_case: bool = False,
                 first_bytes: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts in order, and where each text's tokens begin (one bound more than texts).

    A null text has no tokens.  ``fold_case`` treats A-Z as a-z.  With ``first_bytes`` only
    the beginning of each token counts.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0]) if len(texts) else 0
    if not size:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    kind = kinds[data]
    edge = np.ones(size + 1, dtype=bool)
    np.not_equal(kind[1:], kind[:-1], out=edge[1:size])
    edge[offsets] = True
    cuts = np.flatnonzero(edge)
    starts, ends = cuts[:-1], cuts[1:]
    inside = kind[starts] > 0
    starts, ends = starts[inside], ends[inside]
    if first_bytes is not None:
        ends = np.minimum(ends, starts + first_bytes)
    power, inverse = _power_tables(size)
    prefix = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum((_FOLDED if fold_case else _BYTES)[data] * power[:size], out=prefix[1:])
    return mix((prefix[ends] - prefix[starts]) * inverse[starts]), np.searchsorted(starts, offsets)


def text_blocks(batch: pa.RecordBatch, column: str, most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into row ranges of about ``most_bytes`` of text; a longer text is a range of its own."""
    lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths)
    start = 0
    while start < len(ends):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + most_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's ``size``-word shingles, A-Z folded.

    A text with fewer words has its whole word sequence as its only shingle; a text
    without words has an empty set.
    """
    words, bounds = token_hashes(texts, SPACED, fold_case=True)
    factors = [np.uint64(pow(_BASE, 3 * k + 5, 1 << 64)) for k in range(size)]
    full = max(len(words) - size + 1, 0)
    grams = np.zeros(full, dtype=np.uint64)
    for k, factor in enumerate(factors):
        grams += words[k:k + full] * factor
    grams = mix(grams)
    found = []
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if stop - start >= size:
            found.append(np.unique(grams[start:stop - size + 1]))
        elif stop > start:
            short = words[start:stop] * np.array(factors[:stop - start], dtype=np.uint64)
            found.append(mix(short.sum(keepdims=True) + np.uint64(stop - start)))
        else:
            found.append(np.zeros(0, dtype=np.uint64))
    return found
