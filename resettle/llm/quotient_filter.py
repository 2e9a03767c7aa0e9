"""Counting quotient filters: compact exact counters of integer keys.

An invertible permutation scatters the keys evenly. The leading bits of a scattered key are its quotient,
the others its remainder. A filter holds the remainders in sorted order, with the number of remainders of each
quotient in unary code and one byte for most counters, so a quotient takes about two bits instead of its
own. The full remainder is stored: keys and counts come back exactly, and sorted filters merge like sorted lists.

A key is a pair ``high, low`` of arrays of ``half`` bits each (64 at most).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from resettle.llm.shingles import mix

#: Added to one half of a key in each round of the permutation.
ROUNDS = np.arange(1, 5, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
#: Counters from this value on are stored apart from the others.
LARGE = 255

Counts = tuple[np.ndarray, np.ndarray, np.ndarray]


def mask(bits: int) -> np.uint64:
    return np.uint64((1 << bits) - 1)


def scatter(high: np.ndarray, low: np.ndarray, half: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys under a permutation of all numbers of twice ``half`` bits."""
    for added in ROUNDS:
        high, low = low, high ^ (mix(low + added) & mask(half))
    return high, low


def gather(high: np.ndarray, low: np.ndarray, half: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys that ``scatter`` turned into these."""
    for added in ROUNDS[::-1]:
        high, low = low ^ (mix(high + added) & mask(half)), high
    return high, low


def _leading(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, int, int]:
    """The keys' leading 64 bits, how many of these are bits of ``low``, and how many bits of ``low`` are left out."""
    taken, width = (int(half.max(initial=0)).bit_length() for half in (high, low))
    used = min(64 - taken, width)
    return high << np.uint64(used) | low >> np.uint64(width - used), used, width - used


def _first_of_each(new: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, new))


def merged(filters: list[Counts]) -> Counts:
    """One sorted list of scattered keys with the sums of their counts."""
    high, low, counts = (np.concatenate(column) for column in zip(*filters))
    if not len(high):
        return high, low, counts
    # One sort of plain numbers is several times faster than one by both halves.
    leading, _, left_out = _leading(high, low)
    order = np.argsort(leading)
    if left_out:
        leading = leading[order]
        if ((leading[1:] == leading[:-1]) & (low[order[1:]] < low[order[:-1]])).any():
            order = np.lexsort((low, high))
    high, low, counts = high[order], low[order], counts[order]
    starts = _first_of_each((high[1:] != high[:-1]) | (low[1:] != low[:-1]))
    return high[starts], low[starts], np.add.reduceat(counts, starts)


def counted(high: np.ndarray, low: np.ndarray) -> Counts:
    """A sorted list of the scattered keys with the number of times that each occurs."""
    leading, used, left_out = _leading(high, low)
    if left_out or not len(high):
        return merged([(high, low, np.ones(len(high), dtype=np.int64))])
    leading.sort()
    starts = _first_of_each(leading[1:] != leading[:-1])
    times = np.diff(starts, append=len(leading))
    return leading[starts] >> np.uint64(used), leading[starts] & mask(used), times


def to_bytes(values: np.ndarray, bits: int) -> bytes:
    """Each value in as few whole bytes as ``bits`` need."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : -(-bits // 8)].tobytes()


def from_bytes(data: bytes, bits: int, n: int) -> np.ndarray:
    values = np.zeros((n, 8), dtype=np.uint8)
    width = -(-bits // 8)
    values[:, :width] = np.frombuffer(data, dtype=np.uint8).reshape(n, width)
    return values.view("<u8").ravel().astype(np.uint64)


def _column(data: bytes, ends: np.ndarray) -> pa.Array:
    offsets = np.append(0, ends).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _joined(column: pa.Array) -> bytes:
    return b"".join(column.to_pylist())


def pack_parts(counts: Counts, half: int, shared: int) -> pa.RecordBatch:
    """Filters of sorted scattered keys, a row for each ``part`` with the same first ``shared`` bits.

    All parts are packed together, as a large input has many small ones.
    """
    high, low, times = counts
    parts = high >> np.uint64(half - shared) if shared else np.zeros(len(high), dtype=np.uint64)
    starts = np.flatnonzero(np.append(True, parts[1:] != parts[:-1])[: len(parts)])
    ends = np.append(starts[1:], len(parts))[: len(starts)]
    quotient_bits = min(half - shared, max(1, len(high) // max(1, len(starts))).bit_length())
    rest = half - shared - quotient_bits
    quotients = ((high & mask(half - shared)) >> np.uint64(rest)).astype(np.int64)
    # The runs of each part start with a new byte.
    run_bytes = (ends - starts + (1 << quotient_bits) + 7) // 8
    run_ends = np.cumsum(run_bytes)
    runs = np.zeros(run_bytes.sum() * 8, dtype=np.uint8)
    runs[quotients + np.arange(len(high)) + np.repeat((run_ends - run_bytes) * 8 - starts, ends - starts)] = 1
    large = times >= LARGE
    columns = {
        "part": pa.array(parts[starts].astype(np.int64)),
        "n": pa.array((ends - starts).astype(np.int32)),
        "quotient_bits": pa.array(np.full(len(starts), quotient_bits, dtype=np.int32)),
        "runs": _column(np.packbits(runs).tobytes(), run_ends),
        "high": _column(to_bytes(high & mask(rest), rest), ends * -(-rest // 8)),
        "low": _column(to_bytes(low, half), ends * -(-half // 8)),
        "times": _column(np.minimum(times, LARGE).astype(np.uint8).tobytes(), ends),
        "large": _column(times[large].astype("<i8").tobytes(), np.append(0, np.cumsum(large))[ends] * 8),
    }
    return pa.RecordBatch.from_pydict(columns)


def unpack_part(filters: pa.RecordBatch, half: int, shared: int, prefix: int) -> Counts:
    """The scattered keys and counts of all filters of a part, sorted within each filter; ``prefix`` is the part."""
    found = []
    for quotient_bits in filters.column("quotient_bits").unique().to_pylist():
        some = filters.filter(pc.equal(filters.column("quotient_bits"), quotient_bits))
        sizes = some.column("n").to_numpy().astype(np.int64)
        n = int(sizes.sum())
        rest = half - shared - quotient_bits
        run_bits = pc.binary_length(some.column("runs")).to_numpy().astype(np.int64) * 8
        before = np.cumsum(run_bits) - run_bits - (np.cumsum(sizes) - sizes)
        runs = np.flatnonzero(np.unpackbits(np.frombuffer(_joined(some.column("runs")), dtype=np.uint8)))
        quotients = (runs - np.arange(n) - np.repeat(before, sizes)).astype(np.uint64)
        high = np.uint64(prefix) << np.uint64(half - shared) if shared else np.uint64(0)
        times = np.frombuffer(_joined(some.column("times")), dtype=np.uint8).astype(np.int64)
        times[times == LARGE] = np.frombuffer(_joined(some.column("large")), dtype="<i8")
        high = high | quotients << np.uint64(rest) | from_bytes(_joined(some.column("high")), rest, n)
        found.append((high, from_bytes(_joined(some.column("low")), half, n), times))
    return tuple(np.concatenate(column) for column in zip(*found))


def pack(counts: Counts, half: int, shared: int) -> dict[str, int | bytes]:
    """A filter of sorted scattered keys whose first ``shared`` bits are the same, as columns of a row."""
    return pack_parts(counts, half, shared).to_pylist()[0]


def unpack(row: dict[str, int | bytes], half: int, shared: int, prefix: int) -> Counts:
    """The sorted scattered keys and counts of a filter; ``prefix`` holds their first ``shared`` bits."""
    return unpack_part(pa.RecordBatch.from_pylist([row]), half, shared, prefix)
