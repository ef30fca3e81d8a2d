"""A suffix array by linear grouping.

First, suffixes are grouped by their Lyndon prefix, the longest prefix that is
smaller than all its own suffixes. Groups are visited from the greatest down. Each
member points to the nearest earlier suffix of a smaller group; what it points
to continues with the group's prefix and moves up within its own group.

Then the groups are filled in ascending order. Once a suffix has its place, the
suffixes that end their Lyndon prefix right before it follow along the same
pointers, each taking the next place of its group. No suffix is ever renamed.
"""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> list[int]:
    """Start positions of the suffixes in order. The last symbol must be smaller
    than all others."""
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    first = np.flatnonzero(np.diff(symbols[order].astype(np.int64), prepend=-1))
    sizes = np.diff(first, append=n)
    group_of, place_of = np.empty(n, np.int64), np.empty(n, np.int64)
    group_of[order] = np.repeat(first, sizes)
    place_of[order] = np.arange(n)
    group, place, at = group_of.tolist(), place_of.tolist(), order.tolist()
    last = dict(zip(first.tolist(), (first + sizes - 1).tolist()))
    smaller = [-1] * n
    top = n - 1
    while top >= 0:
        current = group[at[top]]
        pointed: dict[int, int] = {}
        for i in sorted(at[current:top + 1]) if top > current else (at[top],):
            j = i - 1
            while j >= 0 and group[j] >= current:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                pointed[j] = pointed.get(j, 0) + 1
        # A suffix followed by the prefix more often is greater, so it moves again.
        moving = list(pointed)
        while moving:
            ends: dict[int, int] = {}
            for j in moving:
                own = group[j]
                end = ends.get(own, last[own])
                ends[own] = end - 1
                other, here = at[end], place[j]
                at[here], at[end] = other, j
                place[other], place[j] = here, end
            for j in moving:
                own = group[j]
                group[j] = ends[own] + 1 if own in ends else own
            for own, end in ends.items():
                if end >= own:
                    last[end + 1], last[own] = last[own], end
            moving = [j for j in moving if pointed[j] > 1]
            for j in moving:
                pointed[j] -= 1
        top = current - 1
    result, free, placed = [n - 1] * n, list(range(n)), [False] * n
    placed[n - 1] = True
    for i in range(n):
        j = result[i] - 1
        while j >= 0 and not placed[j]:
            own = group[j]
            result[free[own]] = j
            free[own] += 1
            placed[j] = True
            j = smaller[j]
    return result
