"""The operators' rules in plain Python, for small inputs."""

import itertools
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def components(ids, links):
    parent = {i: i for i in ids}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {i: root(i) for i in ids}


def near_duplicates(rows):
    sets = {}
    for i, text in rows:
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()
    linked = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    groups = components(sets, linked)
    return {i: (len(sets[i]), groups[i]) for i in sets}


def without_repeats(rows):
    first = {}
    for i, text in rows:
        w = words(text)
        for k in range(len(w) - 12):
            window = tuple(w[k : k + 13])
            first[window] = min(first.get(window, i), i)
    out = {}
    for i, text in rows:
        w = words(text)
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(k, k + 13)}
        out[i] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    return out


def repeated_words(w, window=8):
    seen = {}
    for k in range(len(w) - window + 1):
        seen.setdefault(tuple(w[k : k + window]), []).append(k)
    return len({j for places in seen.values() if len(places) > 1 for k in places for j in range(k, k + window)})
