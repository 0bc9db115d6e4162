"""Suffix arrays in linear time by grouping (Baier, 2016).

A suffix's Lyndon prefix is the longest prefix that is smaller than all its own
proper suffixes; it ends where the next smaller suffix starts.  Suffixes are
first grouped by their Lyndon prefixes and the groups put in order, then each
group is put in order by what follows the prefix.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``text`` (integers), smallest suffix first."""
    place, previous = _lyndon_groups(text)
    size = len(place)
    result = [0] * size
    placed = bytearray(size)
    free = list(range(size))  # next free place, for every group by its first place
    for turn in range(-1, size):
        # All suffixes whose next smaller suffix is this one are the smallest
        # ones left in their groups.
        at = (size if turn < 0 else result[turn]) - 1
        while at >= 0 and not placed[at]:
            group = place[at]
            result[free[group]] = at
            free[group] += 1
            placed[at] = 1
            at = previous[at]
    return np.array(result, dtype=np.int64)


def _lyndon_groups(text: np.ndarray) -> tuple[list[int], list[int]]:
    """For every suffix, the first place of its group in the suffix array, and
    the closest earlier suffix in a smaller group.

    Groups start as equal first symbols.  Taking them from the largest down,
    each suffix of a group hands its prefix to the closest earlier suffix in a
    smaller group, whose own prefix thereby grows.  Suffixes that grew alike
    leave for a group of their own, right above their old one."""
    order = np.argsort(text, kind="stable")
    ranked = text[order]
    first = np.maximum.accumulate(np.where(np.r_[True, ranked[1:] != ranked[:-1]], np.arange(len(text)), 0)) if len(text) else order
    members, groups = order.tolist(), np.empty(len(text), dtype=np.int64)
    groups[order] = first
    group = groups.tolist()
    spot = np.argsort(order, kind="stable").tolist()  # where each suffix stands in members
    length = np.bincount(first, minlength=len(text)).tolist() if len(text) else []
    previous = [-1] * len(text)
    stop = len(members)
    while stop:
        start = group[members[stop - 1]]
        taken: dict[int, int] = {}
        for at in members[start:stop] if stop - start == 1 else sorted(members[start:stop]):
            before = at - 1
            while before >= 0 and group[before] >= start:
                before = previous[before]
            previous[at] = before
            if before >= 0:
                taken[before] = taken.get(before, 0) + 1
        stop = start
        if not taken:
            continue
        grown: dict[tuple[int, int], list[int]] = {}
        for at, times in taken.items():
            grown.setdefault((-times, group[at]), []).append(at)
        for (_, old), moved in sorted(grown.items()) if len(grown) > 1 else grown.items():
            length[old] -= len(moved)
            new = old + length[old]
            last = new + len(moved) - 1
            for at in moved:
                here, other = spot[at], members[last]
                members[here], members[last] = other, at
                spot[other], spot[at] = here, last
                group[at] = new
                last -= 1
            length[new] = len(moved)
    return group, previous


def common_prefixes(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """How many symbols each suffix shares with the one before it in the array."""
    shared = np.zeros(len(suffixes), dtype=np.int64)
    open_ = np.arange(1, len(suffixes))
    depth = 0
    while len(open_):
        a, b = suffixes[open_ - 1] + depth, suffixes[open_] + depth
        inside = np.maximum(a, b) < len(text)
        open_, a, b = open_[inside], a[inside], b[inside]
        open_ = open_[text[a] == text[b]]
        depth += 1
        shared[open_] = depth
    return shared
