"""Plain restatements of the corpus operators, for small inputs."""

import hashlib
import re
from itertools import combinations

CONTENT_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACE_WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def contamination(docs, items, span=10):
    """(doc_id, n_words, n_hit, n_items, items_sha256, contaminated) for rows (doc_id, text) and (item_id, text)."""
    windows = {}
    for item_id, text in items:
        words = CONTENT_WORD.findall((text or "").translate(LOWER))
        size = min(span, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(item_id)
    sizes = {len(w) for w in windows}
    rows = []
    for doc_id, text in docs:
        words = CONTENT_WORD.findall((text or "").translate(LOWER))
        hit, found = set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if own := windows.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    found |= own
        rows.append((doc_id, len(words), len(hit), len(found), digest(",".join(sorted(map(str, found)))), bool(hit)))
    return rows


def shingles(text):
    words = SPACE_WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def near_duplicates(docs):
    """(doc_id, n_shingles, component_id, kept) for rows (doc_id, text)."""
    sets = {doc_id: shingles(text) for doc_id, text in docs}
    holders = {}
    for doc_id, own in sets.items():
        for s in own:
            holders.setdefault(s, []).append(doc_id)
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for a, b in {p for h in holders.values() for p in combinations(sorted(h), 2)}:
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            x, y = find(a), find(b)
            root[max(x, y)] = min(x, y)
    return [(d, len(s), find(d), find(d) == d) for d, s in sets.items()]


def repeats(docs, window=13):
    """(doc_id, n_words, n_removed, kept_sha256) for rows (doc_id, text)."""
    words = [(d, SPACE_WORD.findall(t or "")) for d, t in docs]
    first = {}
    for d, own in words:
        for i in range(len(own) - window + 1):
            key = tuple(own[i : i + window])
            first[key] = min(d, first.get(key, d))
    rows = []
    for d, own in words:
        gone = {j for i in range(len(own) - window + 1) if first[tuple(own[i : i + window])] < d for j in range(i, i + window)}
        rows.append((d, len(own), len(gone), digest(" ".join(w for j, w in enumerate(own) if j not in gone))))
    return rows


def document_counts(docs):
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed) for rows (doc_id, text)."""
    rows = []
    for doc_id, text in docs:
        text = text or ""
        words = SPACE_WORD.findall(text)
        places = {}
        for i in range(len(words) - 4):
            places.setdefault(tuple(words[i : i + 5]), []).append(i)
        repeated = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 5)}
        lines = [line for line in text.split("\n") if SPACE_WORD.search(line)]
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        rows.append((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed))
    return rows
