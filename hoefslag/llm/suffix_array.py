"""Suffix arrays in linear time by grouping suffixes of equal Lyndon prefix.

The longest Lyndon prefix of a suffix ends where the next smaller suffix begins.
Suffixes are grouped by it in two phases. The first goes through the groups from
the highest down: each suffix finds the previous smaller one by pointers, and
those found move into new groups right above their own, the higher the more
suffixes of the group point at them. The second phase writes out the order:
whenever a suffix gets its place, so do those whose Lyndon prefix ends at it.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np


def suffix_array(data: bytes) -> np.ndarray:
    """Starts of all suffixes of ``data`` in ascending order."""
    text = np.append(np.frombuffer(data, np.uint8).astype(np.int64) + 1, 0)  # the end is lower than any byte
    group, previous = lyndon_groups(text)
    size = len(text)
    order, free = [-1] * size, list(range(size))  # free: next place in the group that begins there
    placed = bytearray(size)
    order[0] = size - 1
    placed[-1] = 1
    for at in range(size):
        suffix = order[at] - 1
        while suffix >= 0 and not placed[suffix]:
            place = group[suffix]
            order[free[place]] = suffix
            free[place] += 1
            placed[suffix] = 1
            suffix = previous[suffix]
    return np.array(order[1:], np.int64)


def lyndon_groups(text: np.ndarray) -> tuple[list[int], list[int]]:
    """For each suffix its group, named by its first place in the suffix array, and
    the previous smaller suffix (-1: none)."""
    size = len(text)
    by_first = np.argsort(text, kind="stable")
    begins = np.searchsorted(text[by_first], text)
    group, members = begins.tolist(), by_first.tolist()
    place = np.empty(size, np.int64)
    place[by_first] = np.arange(size)
    place = place.tolist()
    ends = [0] * size  # of the group that begins there
    for begin, count in zip(*np.unique(begins, return_counts=True), strict=True):
        ends[begin] = int(begin + count)
    previous = [-1] * size

    def move(chosen: list[int]) -> None:
        """Part these suffixes from their groups into new ones right above."""
        was: dict[int, int] = {}
        for suffix in chosen:
            own = group[suffix]
            end = ends[own]
            was.setdefault(own, end)
            end -= 1
            other, gap = members[end], place[suffix]
            members[end], members[gap] = suffix, other
            place[suffix], place[other] = end, gap
            ends[own] = end
        for own, end in was.items():
            begin = ends[own]
            if begin == own:  # the whole group moved: it stays as it was
                ends[own] = end
                continue
            ends[begin] = end
            for suffix in members[begin:end]:
                group[suffix] = begin

    high = size
    while high > 1:
        low = group[members[high - 1]]
        found: dict[int, int] = {}
        for suffix in members[low:high] if high - low == 1 else sorted(members[low:high]):
            before = suffix - 1
            while before >= 0 and group[before] >= low:
                before = previous[before]
            previous[suffix] = before
            if before >= 0:
                found[before] = found.get(before, 0) + 1
        if len(found) == high - low:  # each is pointed at once
            move(list(found))
        else:
            times = found.__getitem__
            for _, chosen in groupby(sorted(found, key=times, reverse=True), times):
                move(list(chosen))
        high = low
    return group, previous
