"""Sort the suffixes of a text in linear time by grouping them."""

from __future__ import annotations


def sort_suffixes(text: list[int]) -> list[int]:
    """Starts of all suffixes of ``text`` in ascending order; its last symbol must be the least and occur once.

    Suffixes are grouped by the longest Lyndon word that they begin with.  It
    starts as their first symbol.  Groups are taken in descending order: each
    member points to the nearest earlier suffix of a lower group, whose word
    the member's word prolongs.  Once the groups are final, a suffix follows
    the order of the smaller suffix behind its word, so one ascending pass puts
    every group in order; no suffix is named or compared anew.
    """
    symbols = sorted(set(text))
    number = {c: g for g, c in enumerate(symbols)}
    group = [number[c] for c in text]
    members: list[list[int]] = [[] for _ in symbols]
    for s, g in enumerate(group):
        members[g].append(s)
    size = [len(m) for m in members]
    below = list(range(-1, len(symbols) - 1))
    above = list(range(1, len(symbols) + 1))
    above[-1] = -1
    pointer = [-1] * len(text)
    final = bytearray(len(text) + 1)  # the last entry stands for "before the text"

    g = len(symbols) - 1
    while g >= 0:
        prolonged: dict[int, int] = {}
        for s in members[g]:
            if group[s] == g:
                p = s - 1
                while final[p]:
                    p = pointer[p]
                pointer[s] = p
                final[s] = 1
                if p >= 0:
                    prolonged[p] = prolonged.get(p, 0) + 1
        members[g] = []
        if len(prolonged) > 1 or any(size[group[p]] > 1 for p in prolonged):
            moved: dict[tuple[int, int], list[int]] = {}
            for p, times in prolonged.items():
                moved.setdefault((-times, group[p]), []).append(p)
            # More repetitions of the word make a higher group, so these go first.
            for times, old in sorted(moved) if len(moved) > 1 else moved:
                leaving = moved[times, old]
                if len(leaving) == size[old]:
                    continue
                new, upper = len(size), above[old]
                size[old] -= len(leaving)
                size.append(len(leaving))
                members.append(leaving)
                below.append(old)
                above.append(upper)
                above[old] = new
                below[upper] = new
                for p in leaving:
                    group[p] = new
        g = below[g]

    place, start, g = [0] * len(size), 0, 0
    while g >= 0:
        place[g] = start
        start += size[g]
        g = above[g]
    order = [len(text) - 1] * len(text)
    group[-1] = -1
    for i in range(len(text)):
        s = order[i] - 1
        while s >= 0 and (g := group[s]) >= 0:
            order[place[g]] = s
            place[g] += 1
            group[s] = -1
            s = pointer[s]
    return order
