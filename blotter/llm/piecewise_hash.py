"""Context-triggered piecewise hashes of texts, compared by edit distance.

A rolling hash over the last ``WINDOW`` bytes decides where a chunk ends: at
block size ``2**level`` a place is a boundary if its rolling hash ends in
``level`` zero bits, so the boundaries of a level are among those of the level
below. Each chunk becomes one character. An edit changes only the characters of
the chunks it touches. Chunks that the text repeats are drawn together, so that a
text of many repeats still shows its detail. A fingerprint is ``level:signature:...`` with signatures at
the text's own block size and at the next larger ones; two fingerprints are
compared at the smallest block size that both have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 7
LONGEST = 64  # characters of a signature
LEVELS = 4  # block sizes of a fingerprint
ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", "u1")
BYTES_AT_ONCE = 1 << 20
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
INVERSE = np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(count - 1, base, "u8")]), dtype="u8")


UP, DOWN = _powers(MULTIPLIER, BYTES_AT_ONCE), _powers(INVERSE, BYTES_AT_ONCE)


def _scramble(values: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit numbers over all their bits."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return values ^ (values >> np.uint64(29))


SPREAD = _scramble(np.arange(1, 257, dtype="u8") * MULTIPLIER)


def boundaries(data: np.ndarray) -> np.ndarray:
    """For each byte, how many zero bits its rolling hash ends in (64 if it is zero)."""
    spread = SPREAD[data]
    rolling = np.zeros(len(data), "u8")
    for back in range(min(WINDOW, len(data))):
        rolling[back:] += spread[:len(data) - back] << np.uint64(3 * back)
    rolling = _scramble(rolling)
    lowest = rolling & (~rolling + np.uint64(1))
    return np.where(rolling == 0, 64, np.bitwise_count(lowest - np.uint64(1))).astype("u1")


def _chunk_hashes(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each chunk that does not depend on where the chunk stands."""
    hashes, carry, start = [], np.uint64(0), 0
    length = 0  # bytes of the open chunk before this stretch
    for at in range(0, len(data), BYTES_AT_ONCE):
        part = SPREAD[data[at:at + BYTES_AT_ONCE]]
        sums = np.cumsum(part * UP[:len(part)], dtype="u8")
        own = ends[(ends > at) & (ends <= at + len(part))] - at
        before = np.concatenate([[0], own[:-1]]).astype("int64") if len(own) else np.array([], "int64")
        if len(own):
            found = (sums[own - 1] - np.where(before > 0, sums[before - 1], np.uint64(0))) * DOWN[before]
            found[0] = found[0] * np.uint64(pow(int(MULTIPLIER), length, 1 << 64)) + carry
            hashes.append(found)
            carry, length, start = np.uint64(0), 0, int(own[-1])
        else:
            start = 0
        if start < len(part):
            rest = (sums[-1] - (sums[start - 1] if start else np.uint64(0))) * DOWN[start]
            carry = carry + rest * np.uint64(pow(int(MULTIPLIER), length, 1 << 64))
            length += len(part) - start
    return _scramble(np.concatenate(hashes)) if hashes else np.array([], "u8")


def _drawn_together(hashes: np.ndarray) -> np.ndarray:
    """Each chunk where it first occurs; a run of chunks that all occurred before becomes one hash."""
    new = np.zeros(len(hashes), bool)
    new[np.unique(hashes, return_index=True)[1]] = True
    if new.all():
        return hashes
    starts = new.copy()
    starts[1:] |= new[:-1]
    at = np.flatnonzero(starts)
    linked = hashes.copy()
    linked[1:] += np.where(starts[1:], np.uint64(0), _scramble(hashes[:-1]))  # the order within a run counts
    return np.where(new[at], hashes[at], _scramble(np.add.reduceat(_scramble(linked), at)))


def _signature(data: np.ndarray, zeros: np.ndarray, level: int) -> str:
    ends = np.flatnonzero(zeros >= level) + 1
    if len(data) and (not len(ends) or ends[-1] != len(data)):
        ends = np.append(ends, len(data))
    return ALPHABET[(_drawn_together(_chunk_hashes(data, ends)) >> np.uint64(58)).astype("int64")].tobytes().decode()


def fingerprint(text: str | None) -> str:
    """The piecewise hash of a whole text; signatures are empty for an empty or null one."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), "u1")
    with np.errstate(over="ignore"):
        zeros = boundaries(data)
        # The finest level with a signature of at most LONGEST characters.
        counts = np.bincount(zeros, minlength=65)[::-1].cumsum()[::-1]
        level = int(np.argmax(counts < LONGEST))
        signatures = [_signature(data, zeros, level + i) for i in range(LEVELS)]
        # Repeats make the boundaries of finer levels many, but their signatures may still be short enough.
        while level and len(signatures[0]) < LONGEST // 2 and len(finer := _signature(data, zeros, level - 1)) <= LONGEST:
            level, signatures = level - 1, [finer, *signatures[:-1]]
        return ":".join([str(level), *signatures])


def with_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns of ``docs`` by their fingerprints: ``{text column: new name}``; others stay."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pdf.assign(**{c: pd.Series([fingerprint(t) for t in pdf[c]], dtype=object) for c in columns}).rename(columns=columns)

    # Whole numbers travel as text: next to a null, pandas would round large ones.
    longs = [name for name, kind in docs.dtypes if kind == "bigint"]
    kinds = ", ".join(f"`{columns.get(name, name)}` {'string' if name in columns or name in longs else kind}" for name, kind in docs.dtypes)
    shown = docs.withColumns({name: F.col(f"`{name}`").cast("string") for name in longs})
    return shown.mapInPandas(run, kinds).withColumns({name: F.col(f"`{name}`").cast("long") for name in longs})


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1, at the smallest block size that both have; 0 without any."""
    first, second = F.split(a, ":"), F.split(b, ":")
    levels = [F.get(p, F.lit(0)).cast("int") for p in (first, second)]
    shared = F.greatest(*levels)
    x, y = F.get(first, shared - levels[0] + 1), F.get(second, shared - levels[1] + 1)
    longest = F.greatest(F.length(x), F.length(y))
    return F.when(a == b, 1.0).otherwise(F.coalesce(1 - F.levenshtein(x, y) / F.nullif(longest, F.lit(0)), F.lit(0.0)))
