"""Plain Python versions of the corpus operators, for small inputs."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def substrings(docs, width=20):
    """{doc_id: (n_words, n_removed, digest of the kept words)}"""
    words = {d: WORD.findall(t or "") for d, t in docs}
    seen, out = set(), {}
    for d in sorted(words):
        w, gone = words[d], set()
        for i in range(len(w) - width + 1):
            window = tuple(w[i:i + width])
            if window in seen:
                gone.update(range(i, i + width))
            seen.add(window)
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        out[d] = len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()
    return out


def lines(docs, window=3):
    """{doc_id: kept text}"""
    seen, out = set(), {}
    for d, t in sorted(docs):
        parts = (t or "").split("\n")
        gone = set()
        for i in range(max(len(parts) - window + 1, 1)):
            w = tuple(parts[i:i + window])
            if not any(WORD.search(x) for x in w):
                continue
            if w in seen:
                gone.update(range(i, i + window))
            seen.add(w)
        out[d] = None if t is None else "\n".join(x for i, x in enumerate(parts) if i not in gone)
    return out


def shingles(text, n=5):
    w = WORD.findall((text or "").translate(LOWER))
    return {tuple(w[i:i + n]) for i in range(max(len(w) - n + 1, 1))} if w else set()


def near_duplicates(docs, percent=85):
    """{doc_id: (n_shingles, component_id)}"""
    sets = {d: shingles(t) for d, t in docs}
    where = defaultdict(list)
    for d, s in sets.items():
        for x in s:
            where[x].append(d)
    parent = {d: d for d in sets}

    def root(d):
        while parent[d] != d:
            d = parent[d]
        return d

    for a in sets:
        for b, shared in Counter(d for x in sets[a] for d in where[x] if d > a).items():
            if 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {d: (len(s), root(d)) for d, s in sets.items()}


def licence_phrases(text, phrases):
    """(n_words, places, labels) of the phrases in a text"""
    w = PLAIN_WORD.findall((text or "").translate(LOWER))
    found = sorted((i, label) for p, label in phrases.items() for i in range(len(w))
                   if w[i:i + len(p.split())] == p.split())
    return len(w), [i for i, _ in found], ",".join(sorted({x for _, x in found}))


def quality(text):
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)"""
    t = text or ""
    w = WORD.findall(t)
    held = [x for x in t.split("\n") if WORD.search(x)]
    triples = Counter(tuple(w[i:i + 3]) for i in range(len(w) - 2))
    covered = {j for i in range(len(w) - 2) if triples[tuple(w[i:i + 3])] > 1 for j in range(i, i + 3)}
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(held) - len(set(held)), len(covered)


def contained(docs, items, least=0.8):
    """{(doc_id, item_id): containment}"""
    def of(text, n=5):
        w = PLAIN_WORD.findall((text or "").lower())
        return {tuple(w[i:i + n]) for i in range(max(len(w) - n + 1, 1))} if w else set()

    wanted = {i: of(t) for i, t in items}
    out = {}
    for d, t in docs:
        held = set().union(*(of(t, n) for n in range(1, 6)))
        for i, s in wanted.items():
            if s and len(s & held) / len(s) >= least:
                out[d, i] = len(s & held) / len(s)
    return out
