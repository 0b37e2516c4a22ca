"""Suffix arrays in linear time by grouping suffixes, and the repeats they show.

The first phase sorts suffixes into groups of equal Lyndon prefix.  Groups are
taken from the highest down.  Each suffix of a group points to the previous
smaller one; that one's Lyndon prefix is followed by the group's, so it moves up
within its own group, the further the more members point to it.  The second
phase goes through the suffixes in their final order and puts each suffix that
ends before the current one into the next place of its group.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np


def suffix_array(text: bytes) -> list[int]:
    """Starts of the text's suffixes in ascending order of the suffixes."""
    n = len(text)
    members: list[list[int]] = [[] for _ in range(256)]
    for i, byte in enumerate(text):
        members[byte].append(i)
    group = list(text)
    below = list(range(-1, 255))  # the next lower group
    above = [*range(1, 256), -1]
    before = [-1] * (n + 1)  # previous smaller suffix
    done = bytearray(n + 1)
    ranked: list[tuple[int, int]] = []  # groups from the highest down, with their sizes
    now = 255
    while now >= 0:
        own = [i for i in members[now] if group[i] == now]
        if own:
            own.sort()
            for i in own:
                done[i] = 1
            followed: dict[int, int] = defaultdict(int)
            for i in own:
                p = i - 1
                while p >= 0 and done[p]:
                    p = before[p]
                before[i] = p
                if p >= 0:
                    followed[p] += 1
            ranked.append((now, len(own)))
            moved: dict[tuple[int, int], list[int]] = defaultdict(list)
            for p, times in followed.items():
                moved[group[p], -times].append(p)
            for old, times in sorted(moved) if len(moved) > 1 else moved:
                # The highest count comes first, and each next one is put between it and the old group.
                new, upper = len(members), above[old]
                some = moved[old, times]
                members.append(some)
                for p in some:
                    group[p] = new
                below.append(old)
                above.append(upper)
                above[old] = new
                if upper >= 0:
                    below[upper] = new
        members[now] = []
        now = below[now]
    place, free = [0] * len(members), n
    for g, size in ranked:
        free -= size
        place[g] = free
    order = [0] * n
    for k in range(-1, n):
        s = n if k < 0 else order[k]
        i, stop = s - 1, before[s]
        while i != stop:
            g = group[i]
            order[place[g]] = i
            place[g] += 1
            i = before[i]
    return order


def repeated_windows(strings: list[bytes], length: int) -> list[np.ndarray]:
    """For each string, the starts of the windows of ``length`` bytes that also stand in an earlier string or earlier in it."""
    text = b"".join(strings)
    sizes = np.fromiter(map(len, strings), np.int64, len(strings))
    ends = np.repeat(np.cumsum(sizes), sizes)
    order = np.array(suffix_array(text), np.int64)
    order = order[order + length <= ends[order]]
    flags = np.zeros(len(text), bool)
    starts = order.tolist()
    windows = [text[i : i + length] for i in starts]
    same = np.fromiter((a == b for a, b in zip(windows[1:], windows)), bool, max(0, len(windows) - 1))
    if len(order):
        run = np.append(0, np.cumsum(~same))
        first = np.full(run[-1] + 1, len(text))
        np.minimum.at(first, run, order)
        flags[order[order != first[run]]] = True
    offsets = np.cumsum(sizes) - sizes
    return [np.flatnonzero(flags[o : o + n]) for o, n in zip(offsets.tolist(), sizes.tolist())]
