"""Suffix arrays by induced sorting, with numpy doing each bucket at once.

Suffixes are S-type (smaller than the next one) or L-type. The leftmost S-type suffixes are sorted
first: their substrings are ordered by one induction, named, and the names ranked recursively in
pairs, quadruples and so on. A second induction then places all other suffixes in linear time.
"""

from __future__ import annotations

import numpy as np

from starkpi.llm.batches import prefix_hashes, stretch_hashes


def _types(data: np.ndarray) -> np.ndarray:
    """Whether each suffix is S-type; the last one is L-type, as if a smaller end mark followed."""
    n = len(data)
    change = np.full(n, n, np.int64)
    differs = np.flatnonzero(data[:-1] != data[1:])
    change[differs] = differs
    change = np.minimum.accumulate(change[::-1])[::-1]
    inside = change < n - 1
    at = np.minimum(change, n - 2)
    return inside & (data[at] < data[at + 1])


def _scatter(queue: list[list[np.ndarray]], data: np.ndarray, places: np.ndarray) -> None:
    """Append the places to the queues of their bytes, keeping their order."""
    chars = data[places]
    order = np.argsort(chars, kind="stable")
    counts = np.bincount(chars, minlength=256)
    ends = np.cumsum(counts)
    for char in np.flatnonzero(counts):
        queue[char].append(places[order[ends[char] - counts[char] : ends[char]]])


def _sweep(data: np.ndarray, take: np.ndarray, seeds: list[np.ndarray], backwards: bool) -> list[np.ndarray]:
    """One direction of the induction: suffixes marked in ``take`` follow from those after them.

    ``seeds`` has, per byte, the sorted suffixes of the other type that start the sweep. Buckets are
    visited in order; within a bucket, runs of its own byte take one step per repetition.
    """
    queue: list[list[np.ndarray]] = [[] for _ in range(256)]
    out = [np.zeros(0, np.int64)] * 256
    if not backwards:
        queue[data[-1]].append(np.array([len(data) - 1]))
    for char in range(255, -1, -1) if backwards else range(256):
        found = []
        now = np.concatenate(queue[char]) if queue[char] else np.zeros(0, np.int64)
        while len(now):
            found.append(now)
            before = now[now > 0] - 1
            before = before[take[before]]
            same = data[before] == char
            _scatter(queue, data, before[~same])
            now = before[same]
        if found:
            out[char] = np.concatenate(found)
        before = seeds[char][seeds[char] > 0] - 1
        if len(before):
            _scatter(queue, data, before[take[before]])
    return out


def _induce(data: np.ndarray, small: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost S-type ones in order."""
    seeds: list[list[np.ndarray]] = [[] for _ in range(256)]
    _scatter(seeds, data, leftmost)
    large = _sweep(data, ~small, [np.concatenate(s) if s else np.zeros(0, np.int64) for s in seeds], False)
    # Backwards, the largest come first.
    rest = _sweep(data, small, [part[::-1] for part in large], True)
    return np.concatenate([x for part, other in zip(large, rest, strict=True) for x in (part, other[::-1])])


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Start places of all suffixes of ``data``, sorted by their first ``depth`` bytes at least."""
    if len(data) < 2:
        return np.arange(len(data))
    small = _types(data)
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(leftmost) > 1:
        # Induction from any order of the leftmost S-type suffixes sorts their substrings.
        order = _induce(data, small, leftmost)
        is_leftmost = np.zeros(len(data), bool)
        is_leftmost[leftmost] = True
        order = order[is_leftmost[order]]
        ends = np.append(leftmost[1:] + 1, len(data))[np.searchsorted(leftmost, order)]
        hashes = stretch_hashes(prefix_hashes(data), order, ends)
        names = np.empty(len(order), np.int64)
        names[np.searchsorted(leftmost, order)] = np.cumsum(np.append(True, hashes[1:] != hashes[:-1]))
        # Every substring but the last has two bytes of its own or more.
        width = 1
        while width * 2 < depth + 2 and names.max() < len(names):
            follow = np.append(names[width:], np.zeros(min(width, len(names)), np.int64))[: len(names)]
            pair = names * (len(names) + 1) + follow
            names = np.unique(pair, return_inverse=True)[1] + 1
            width *= 2
        leftmost = leftmost[np.argsort(names, kind="stable")]
    return _induce(data, small, leftmost)


def common_prefixes(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """For each suffix in text order, its common prefix with the one before it in the array.

    Counted up to ``depth`` bytes, eight at a time; the first suffix of the array has zero.
    """
    padded = np.concatenate([data, np.zeros(depth + 8, np.uint8)])
    packed = np.lib.stride_tricks.sliding_window_view(padded, 8)
    before = np.full(len(data), -1, np.int64)
    before[order[1:]] = order[:-1]
    length = np.zeros(len(data), np.int64)
    places = np.flatnonzero(before >= 0)
    for step in range(0, depth, 8):
        same = packed[places + step] == packed[np.minimum(before[places] + step, len(packed) - 1)]
        run = np.where(same.all(axis=1), 8, same.argmin(axis=1))
        length[places] += run
        places = places[run == 8]
    ends = len(data) - np.maximum(np.arange(len(data)), before)
    return np.minimum(np.minimum(length, depth), ends)
