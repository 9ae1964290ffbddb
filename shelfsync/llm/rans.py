"""Static range asymmetric numeral system for integer sequences, vectorised over lanes.

Blocks of a fixed number of values are coded independently with one frequency table. Within a
block the values alternate between lanes, each with a 64-bit state and a stream of 32-bit words;
all lanes of many blocks advance together in numpy.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

SCALE_BITS = 20
LANES = 64
BLOCK = 65_536
_LOW = np.uint64(1 << 31)
#: Blocks that are coded at once.
_GROUP = 16


@dataclass(frozen=True)
class FrequencyTable:
    """``symbols`` (ascending) and their frequencies, which add up to 2 ** SCALE_BITS."""

    symbols: np.ndarray
    frequencies: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(self.frequencies)[:-1]]).astype(np.uint64)


def frequency_table(values: np.ndarray) -> FrequencyTable:
    """Frequencies in proportion to the counts, one at least for every value that occurs."""
    counts = np.zeros(int(values.max()) + 1 if len(values) else 0, np.int64)
    for a in range(0, len(values), _GROUP * BLOCK):
        counts += np.bincount(values[a:a + _GROUP * BLOCK], minlength=len(counts))
    symbols = np.flatnonzero(counts)
    if len(symbols) > 1 << (SCALE_BITS - 1):
        raise ValueError(f"more than {1 << (SCALE_BITS - 1)} different values")
    counts = counts[symbols]
    room = (1 << SCALE_BITS) - len(symbols)
    frequencies = 1 + counts * room // max(1, counts.sum())
    if len(symbols):
        frequencies[counts.argmax()] += (1 << SCALE_BITS) - frequencies.sum()
    return FrequencyTable(symbols.astype(np.uint32), frequencies.astype(np.uint32))


def encode(values: np.ndarray, table: FrequencyTable) -> list[bytes]:
    """One byte string per block: lane states, words per lane, words."""
    frequency, start = table.frequencies.astype(np.uint64), table.starts
    out = []
    slots = np.zeros(int(table.symbols.max()) + 1 if len(table.symbols) else 0, np.int32)
    slots[table.symbols] = np.arange(len(table.symbols))
    for first in range(0, len(values), _GROUP * BLOCK):
        slot = slots[values[first:first + _GROUP * BLOCK]]
        part = np.pad(slot, (0, -len(slot) % BLOCK)).reshape(-1, BLOCK // LANES, LANES)
        steps = np.ascontiguousarray(part.transpose(1, 0, 2)).reshape(BLOCK // LANES, -1)
        lanes = steps.shape[1]
        state, lane = np.full(lanes, _LOW), np.arange(lanes)
        words, filled = np.zeros((lanes, BLOCK // LANES + 1), np.uint32), np.zeros(lanes, np.int64)
        for step in steps[::-1]:
            f = frequency[step]
            full = np.flatnonzero(state >= f << np.uint64(63 - SCALE_BITS))
            words[full, filled[full]] = state[full].astype(np.uint32)
            filled[full] += 1
            state[full] >>= np.uint64(32)
            quotient = state // f
            state = (quotient << np.uint64(SCALE_BITS)) + (state - quotient * f) + start[step]
        for a in range(0, lanes, LANES):
            own = lane[a:a + LANES]
            streams = [words[k, :filled[k]][::-1] for k in own]
            out.append(state[own].tobytes() + filled[own].astype(np.uint32).tobytes() + np.concatenate(streams).tobytes())
    return out


def decode(blocks: list[bytes], table: FrequencyTable, count: int) -> np.ndarray:
    """The first ``count`` values of consecutive blocks."""
    frequency, start = table.frequencies.astype(np.uint64), table.starts
    by_slot = np.repeat(np.arange(len(table.symbols)), table.frequencies)
    out = np.empty(len(blocks) * BLOCK, np.uint32)
    for first in range(0, len(blocks), _GROUP):
        part = blocks[first:first + _GROUP]
        state = np.concatenate([np.frombuffer(b, np.uint64, LANES) for b in part])
        filled = np.concatenate([np.frombuffer(b, np.uint32, LANES, 8 * LANES) for b in part]).astype(np.int64)
        words = np.concatenate([*(np.frombuffer(b, np.uint32, offset=12 * LANES) for b in part), np.zeros(1, np.uint32)])
        at = np.cumsum(filled) - filled
        steps = np.empty((BLOCK // LANES, len(state)), np.int64)
        for k in range(len(steps)):
            low = state & np.uint64((1 << SCALE_BITS) - 1)
            steps[k] = symbol = by_slot[low]
            state = frequency[symbol] * (state >> np.uint64(SCALE_BITS)) + low - start[symbol]
            empty = np.flatnonzero(state < _LOW)
            state[empty] = (state[empty] << np.uint64(32)) | words[at[empty]]
            at[empty] += 1
        values = table.symbols[steps].reshape(BLOCK // LANES, len(part), LANES).transpose(1, 0, 2)
        out[first * BLOCK:(first + len(part)) * BLOCK] = values.reshape(-1)
    return out[:count]


def checksum(block: bytes) -> int:
    return zlib.crc32(block)
