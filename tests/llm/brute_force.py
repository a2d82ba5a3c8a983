"""Plain single-machine versions of the corpus operators, for small inputs."""

from __future__ import annotations

import hashlib
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def components(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def shingles(text, width):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if len(words) >= width else {tuple(words)} - {()}


def near_duplicates(docs, width, percent):
    """``{(id, size, component)}`` by comparing all pairs."""
    sets = {i: shingles(t, width) for i, t in docs}
    ids = sorted(sets)
    links = [
        (a, b)
        for k, a in enumerate(ids)
        for b in ids[:k]
        if sets[a] and sets[b] and 100 * min(len(sets[a]), len(sets[b])) >= percent * max(len(sets[a]), len(sets[b]))
        and 100 * (n := len(sets[a] & sets[b])) >= percent * (len(sets[a]) + len(sets[b]) - n)
    ]
    group = components(ids, links)
    return {(i, len(sets[i]), group[i]) for i in ids}


def repeated_words(docs, width):
    """``{(id, words, removed, sha256 of the kept words)}``; every copy of a repeated window goes."""
    words = {i: WORD.findall(t or "") for i, t in docs}
    seen = {}
    for i, w in words.items():
        for k in range(len(w) - width + 1):
            seen.setdefault(tuple(w[k : k + width]), []).append((i, k))
    gone = {i: [False] * len(w) for i, w in words.items()}
    for places in seen.values():
        if len(places) > 1:
            for i, k in places:
                gone[i][k : k + width] = [True] * width
    return {(i, len(w), sum(gone[i]), hashlib.sha256(" ".join(x for x, g in zip(w, gone[i]) if not g).encode()).hexdigest()) for i, w in words.items()}


def repeated_bytes(docs, width):
    """``{(id, bytes, removed, spans, sha256 of the kept bytes)}``; the first copy of a repeated string stays."""
    seen, out = set(), set()
    for i, t in sorted(docs):
        data = (t or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - width + 1):
            piece = data[k : k + width]
            if piece in seen:
                gone[k : k + width] = b"\1" * width
            else:
                seen.add(piece)
        spans = len(re.findall(rb"\x01+", bytes(gone)))
        out.add((i, len(data), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest()))
    return out
