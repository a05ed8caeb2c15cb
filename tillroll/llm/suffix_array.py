"""Suffix arrays: of one text, and of many aligned rows at once."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np


def suffix_array(text: Sequence[int]) -> list[int]:
    """Start positions of all suffixes of ``text`` in ascending order, by grouping
    suffixes under their longest Lyndon prefix.

    The last symbol must be smaller than all others.  Suffixes start out grouped
    by their first symbol.  Groups are taken in descending order: each member
    points to the nearest suffix before it that is in a lower group, and suffixes
    pointed to equally often leave their group for a new one just above it.  In
    the end a group shares its longest Lyndon prefix.  One pass from the smallest
    suffix up then puts every group in order, following the same pointers; no
    suffix is ever renamed and sorted again.
    """
    n = len(text)
    by_symbol = defaultdict(list)
    for i, symbol in enumerate(text):
        by_symbol[symbol].append(i)
    members = [set(by_symbol[s]) for s in sorted(by_symbol)]
    group = [0] * n
    for g, found in enumerate(members):
        for i in found:
            group[i] = g
    below = list(range(-1, len(members) - 1))
    above = [*range(1, len(members)), -1]
    pointer, taken = [-1] * n, [False] * (n + 1)
    g, descending = len(members) - 1, []
    while g >= 0:
        if members[g]:
            descending.append(g)
            times: dict[int, int] = defaultdict(int)
            for i in members[g]:
                taken[i] = True
            for i in sorted(members[g]):
                p = i - 1
                while p >= 0 and taken[p]:
                    p = pointer[p]
                pointer[i] = p
                if p >= 0:
                    times[p] += 1
            leaving = defaultdict(list)
            for p, k in times.items():
                leaving[k, group[p]].append(p)
            for k, old in sorted(leaving, reverse=True):
                moved = leaving[k, old]
                if len(moved) == len(members[old]):
                    continue  # the whole group goes on as it is
                new = len(members)
                members.append(set(moved))
                members[old].difference_update(moved)
                for i in moved:
                    group[i] = new
                above.append(above[old])
                below.append(old)
                below[above[old]] = new
                above[old] = new
        g = below[g]
    free, total = [0] * len(members), 0
    for g in reversed(descending):
        free[g] = total
        total += len(members[g])
    order, placed = [0] * n, [False] * n
    order[0] = n - 1
    free[group[n - 1]] += 1
    placed[n - 1] = True
    for k in range(n):
        s = order[k] - 1
        while s >= 0 and not placed[s]:
            order[free[group[s]]] = s
            free[group[s]] += 1
            placed[s] = True
            s = pointer[s]
    return order


def suffix_orders(rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Suffix arrays of a matrix of bytes: each column, from the last to the first, with
    the order of the rows by their bytes from there on.

    Each order is the one before, sorted stably by one more byte."""
    columns, order = np.ascontiguousarray(rows.T), np.arange(len(rows))
    for k in range(len(columns) - 1, -1, -1):
        order = order[np.argsort(columns[k][order], kind="stable")]
        yield k, order
