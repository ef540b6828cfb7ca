"""Suffix arrays in linear time, by grouping suffixes by their Lyndon prefixes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def suffix_array(symbols: Sequence[int] | np.ndarray) -> np.ndarray:
    """Start places of all suffixes of a sequence of integers, in ascending order of the suffixes.

    A suffix that is a prefix of another comes first. An empty sequence has no suffixes.

    The longest Lyndon word that starts a suffix reaches to the next smaller suffix. First, suffixes are
    grouped by that word: from the highest group down, each group's words are appended to the words of the suffixes
    that end right before them. Those are found through the previous smaller suffix, and move to the top
    of their group. Then the groups are put in order from the lowest suffix up: each suffix in place
    determines the place of those it continues. No shorter sequence is named and sorted in between.
    """
    symbols = np.asarray(symbols)
    n = len(symbols)
    if n == 0:
        return np.zeros(0, np.int64)
    order = np.argsort(symbols, kind="stable")
    ordered = symbols[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    starts = np.repeat(first, np.diff(np.append(first, n)))
    group = np.empty(n, np.int64)
    group[order] = starts
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    size = np.zeros(n, np.int64)
    size[first] = np.diff(np.append(first, n))
    order, group, place, size = order.tolist(), group.tolist(), place.tolist(), size.tolist()
    before = _group_by_lyndon_prefix(order, group, place, size)
    return _order_groups(group, before)


def _group_by_lyndon_prefix(order: list[int], group: list[int], place: list[int], size: list[int]) -> list[int]:
    """Refine ``group`` (the first rank of a suffix's group) until suffixes share their whole Lyndon prefix.

    Returns the previous smaller suffix of each: the nearest one to the left in a lower group, or -1.
    """
    n = len(order)
    # From a suffix to one on its left, with nothing but higher groups between; n stands for -1.
    left = list(range(n + 1))
    before = [-1] * n
    end = n
    while end:
        start = group[order[end - 1]]
        if end - start == 1:
            i = order[start]
            j = i - 1 if i else n
            left[i] = j
            while left[j] != j:
                left[j] = left[left[j]]
                j = left[j]
            if j != n:
                before[i] = j
                low = group[j]
                last = low + size[low] - 1
                if last != low:
                    k, at = order[last], place[j]
                    order[at], order[last], place[k], place[j] = k, j, at, last
                    size[low] -= 1
                    group[j] = last
                    size[last] = 1
            end = start
            continue
        members = order[start:end]
        for i in members:
            left[i] = i - 1 if i else n
        times: dict[int, int] = {}
        for i in members:
            j = left[i]
            while left[j] != j:
                left[j] = left[left[j]]
                j = left[j]
            left[i] = j
            if j != n:
                before[i] = j
                times[j] = times.get(j, 0) + 1
        by_times: dict[int, list[int]] = {}
        for j, count in times.items():
            by_times.setdefault(count, []).append(j)
        for count in sorted(by_times, reverse=True):  # a word that is repeated more often ranks higher
            moved: dict[int, int] = {}
            for j in by_times[count]:
                low = group[j]
                done = moved.get(low, 0) + 1
                moved[low] = done
                last = low + size[low] - done
                k, at = order[last], place[j]
                order[at], order[last], place[k], place[j] = k, j, at, last
            for low, done in moved.items():
                top = low + size[low] - done
                if top != low:
                    size[low] -= done
                    size[top] = done
                    for at in range(top, top + done):
                        group[order[at]] = top
        end = start
    return before


def _order_groups(group: list[int], before: list[int]) -> np.ndarray:
    """The suffixes in order, by a pass over the result while it fills."""
    n = len(group)
    found, free, done = [0] * n, list(range(n)), [False] * n
    j = n - 1  # the empty suffix is the lowest; it leads to the last one
    for at in range(-1, n):
        if at >= 0:
            j = found[at] - 1
        while j >= 0 and not done[j]:
            start = group[j]
            found[free[start]] = j
            free[start] += 1
            done[j] = True
            j = before[j]
    return np.array(found, np.int64)
