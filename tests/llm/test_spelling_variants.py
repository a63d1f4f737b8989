"""Spelling variants against a comparison of all pairs of words, on invented vocabularies."""

import random
import re
from collections import Counter

import pytest

from tablesync.llm import spelling_variants as sv


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def restated(texts):
    lowered = (re.sub("[A-Z]+", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-z\u00C0-\u00FF]+", t or ""))
    counts = {w: n for w, n in Counter(lowered).items() if len(w) >= 6 and n >= 5}
    forms, near = {}, {}
    for w, n in counts.items():
        near[w] = [v for v in counts if one_edit(w, v)]
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best is not None and counts[best] >= 5 * n else None
    rows = []
    for w, n in counts.items():
        root = w
        while forms[root] is not None:
            root = forms[root]
        rows.append((w, forms[w], root, n, len(near[w]), counts.get(forms[w])))
    return rows


def found(docs):
    return sorted(map(tuple, sv.spelling_variants(docs).collect()), key=repr)


def edited(rng, word):
    at, letter = rng.randrange(len(word) + 1), rng.choice("abcéß÷")
    return rng.choice([word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :], word[:at] + word[at + 1 :]])


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    words = []
    for _ in range(60):
        word = "".join(rng.choice("abcé") for _ in range(rng.choice([6, 7, 8, 11, 40])))
        # Paths of several steps, each with five times the count of the one before.
        for n in (5, 25, 130):
            words += [word if rng.random() < 0.5 else word.upper().replace("É", "é")] * n
            word = edited(rng, word)
            words += [edited(rng, word)] * rng.choice([4, 5, 25])
    rng.shuffle(words)
    lines = [" ".join(words[i : i + 50]) for i in range(0, len(words), 50)]
    # Odd rows: null, empty, digits and signs between letters, one very long word, repeated rows.
    return [*lines, None, "", "ab1cd_ef", *["x" * 20_000, "x" * 20_001] * 5, lines[0], lines[0]]


@pytest.mark.parametrize("crowded", [sv.CROWDED, 3])
def test_all_pairs_are_found_in_blocks_of_any_size(spark, texts, monkeypatch, crowded):
    monkeypatch.setattr(sv, "CROWDED", crowded)
    docs = spark.createDataFrame([(t, "clash", 0) for t in texts], "text string, word string, n int").repartition(3)
    expected = restated(texts)
    assert found(docs) == sorted(expected, key=repr)
    assert sum(root not in (word, form) for word, form, root, *_ in expected) > 5


def test_edits():
    assert [sv.first_edit(*p) for p in [("abc", "abcd"), ("abc", "xabc"), ("abc", "axc"), ("abc", "abc"), ("abc", "bca"), ("aab", "aaab"), ("abc", "abde")]] == [3, 0, 1, None, None, 2, None]


def test_no_words(spark):
    assert found(spark.createDataFrame([(None,), ("short words only",)], "text string")) == []
