"""Rearranged documents against a plain restatement, on invented texts with odd rows."""

import hashlib
import re

import pytest

from tablesync.llm import fill_in_middle as fim

# Made-up texts: line ends of several kinds, marks inside, parts of marks next to cuts, characters beyond 16 bits.
TEXTS = [
    None, "", "\n", "\n\n\n", "one line", "a\nb", "a\nb\n", "\r\nx\r\n\u2028y\n", "has <S> inside\nb", "ends with <P\n>S>\n<\nM>", "$1 \\ $3\n\\n\n",
    "\U0001F600\nhä\n中文\n" * 5, "\n".join(f"line {i} of some length" for i in range(30_000)), "x" * 300_000 + "\n" + "y" * 300_000,
    *["\n".join("abcdefgh"[: i % 9]) for i in range(60)],
]


def restated(doc_id, text, seed=7, percent=100, suffix_first=50):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return len(lines), "plain", text, None
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(lines[i:j]) for i, j in ((0, a), (a, b), (b, None)))
    if h[3] % 100 < suffix_first:
        return len(lines), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", (prefix, middle, suffix)
    return len(lines), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", (prefix, middle, suffix)


@pytest.fixture(scope="module")
def rows():
    return [*enumerate(TEXTS), (None, "a\nb\nc"), (5, "a\nb"), (5, "a\nb")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    named = [(i, t, "clash", -1) for i, t in rows]
    return spark.createDataFrame(named, "doc_id long, text string, form string, n int")


@pytest.mark.parametrize("options", [{}, {"seed": 8, "percent": 40, "suffix_first": 0}])
def test_outputs_equal_the_restatement(docs, rows, options):
    found = fim.fill_in_middle(docs, **options).collect()
    expected = [(i, *restated(i, t, **options)[:3]) for i, t in rows]
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def test_digest_is_read_back_from_the_outputs(docs, rows):
    found = {(r.doc_id, r.n): r for r in fim.fill_in_middle_digest(docs).collect()}
    forms = set()
    for doc_id, text in rows:
        n, form, output, parts = restated(doc_id, text)
        row = found[doc_id, n]
        assert row.form == form
        assert (row.prefix_chars, row.middle_chars) == ((None, None) if parts is None else (len(parts[0]), len(parts[1])))
        assert row.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert row.restored_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
        forms.add(form)
    assert forms == {"plain", "psm", "spm"}


def test_an_empty_table_gives_an_empty_result(docs):
    assert fim.fill_in_middle_digest(docs.limit(0)).count() == 0
