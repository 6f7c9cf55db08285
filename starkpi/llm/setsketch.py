"""SetSketch registers of document word shingles, for many documents at a time.

A document is the set of its five-word shingles. Every shingle starts a Poisson process whose points
fall on random registers; a register keeps the earliest point of all shingles, on an exponential
scale: ``value = floor(1 - log_b(time))``, truncated to 16 bits. Registers of a union are the maxima
of the registers of its parts, and two sets agree in a register about as often as they share
elements. Only the first few points of each shingle can matter, so the work per document grows with
its shingles plus the registers, not with their product.
"""

from __future__ import annotations

import numpy as np

from starkpi.llm.batches import mix, prefix_hashes, stretch_hashes, words

SHINGLE_WORDS = 5
REGISTERS = 200
BASE = 1.001
LEAST_TIME = BASE**-60_000  # earlier points share the highest value
OFFSET = 20_000  # values of late points are negative before this is added

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each row as sorted 64-bit hashes, and where each row begins.

    A to Z count as lower case. A row with one to four words has its whole word sequence as its only
    shingle; a row without words has none.
    """
    data = _FOLD[data]
    starts, ends, before = words(data, offsets)
    hashes = stretch_hashes(prefix_hashes(data), starts, ends)
    counts = np.diff(before)
    # Hash each word together with the next ones of its row, as many as a shingle has.
    row = np.repeat(np.arange(len(counts)), counts)
    left = before[1:][row] - np.arange(len(row))  # words from here to the end of the row
    value = np.zeros(len(row), np.uint64)
    for k in range(SHINGLE_WORDS):
        inside = left > k
        value = mix(value + np.uint64(0x9E3779B97F4A7C15))
        value[inside] += hashes[np.flatnonzero(inside) + k]
    full = (left >= SHINGLE_WORDS) | ((counts[row] < SHINGLE_WORDS) & (left == counts[row]))
    value, row = mix(value[full]), row[full]
    order = np.lexsort((value, row))
    value, row = value[order], row[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1])
    return value[new], np.concatenate([[0], np.cumsum(np.bincount(row[new], minlength=len(counts)))])


def _uniform(state: np.ndarray) -> np.ndarray:
    return ((state >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def registers(sets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Register values of each row's set, one row of ``REGISTERS`` unsigned 16-bit numbers each.

    Points are drawn up to a time by which every register is almost surely hit; the few rows with an
    untouched register are drawn on for longer. Rows without shingles have zeros.
    """
    sizes = np.diff(offsets)
    times = np.full((len(sizes), REGISTERS), np.inf)
    todo, horizon = np.flatnonzero(sizes), (np.log(REGISTERS) + 4) / np.maximum(sizes, 1)
    while len(todo):
        count = sizes[todo]
        row = np.repeat(todo, count)
        state = sets[np.repeat(offsets[todo] - np.cumsum(count) + count, count) + np.arange(count.sum())]
        at = np.zeros(len(row))
        while len(row):
            state = mix(state + np.uint64(0x9E3779B97F4A7C15))
            at = at - np.log(_uniform(state)) / REGISTERS
            near = at <= horizon[row]
            row, state, at = row[near], state[near], at[near]
            slot = (mix(state ^ np.uint64(0xD1B54A32D192ED03)) % np.uint64(REGISTERS)).astype(np.int64)
            np.minimum.at(times.reshape(-1), row * REGISTERS + slot, at)
        todo = todo[np.isinf(times[todo]).any(axis=1)]
        times[todo] = np.inf
        horizon[todo] *= 2
    values = np.floor(1 - np.log(np.maximum(times, LEAST_TIME)) / np.log(BASE)) + OFFSET
    return np.where(np.isinf(times), 0, np.clip(values, 1, 65_535)).astype(np.uint16)


def bands(values: np.ndarray, rows: int) -> np.ndarray:
    """A 64-bit key for each run of ``rows`` registers; equal keys mean equal runs at the same place."""
    count = values.shape[1] // rows
    runs = values[:, : count * rows].reshape(len(values), count, rows).astype(np.uint64)
    key = np.broadcast_to(np.arange(1, count + 1, dtype=np.uint64), (len(values), count))
    for k in range(rows):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + runs[:, :, k])
    return key.view(np.int64)


def similarity(one: np.ndarray, other: np.ndarray, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of each pair of rows, given the sizes of their sets.

    A register is higher in the first sketch exactly if the earliest point comes from its own part
    of the union, so the three outcomes (higher, lower, equal) have the shares of both own parts
    and of the common part. With known sizes one unknown is left, found by bisection on the slope.
    """
    higher, lower = (one > other).sum(axis=1), (one < other).sum(axis=1)
    equal = one.shape[1] - higher - lower
    a, b = (x / (size + other_size) for x in (size, other_size))
    low, high = np.zeros(len(a)), np.minimum(a / b, b / a)
    for _ in range(20):
        j = (low + high) / 2
        # Shares: own part of one a - j b, own part of the other b - j a, common part j.
        slope = equal / np.maximum(j, 1e-9) - higher * b / np.maximum(a - j * b, 1e-9) - lower * a / np.maximum(b - j * a, 1e-9)
        low, high = np.where(slope > 0, j, low), np.where(slope > 0, high, j)
    return (low + high) / 2
