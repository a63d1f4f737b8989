"""The corpus operators against brute-force versions, on invented texts with odd rows."""

import hashlib
import os
import random
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablesync.llm import chat_format, common, components, decontamination, host_rules, html_extraction, near_dedup, quality_ranking, source_mixing, substring_dedup, token_counts, toxicity
from tests.llm import brute_force

# Columns named like those that operators use inside.
CLASHING = ["key", "words", "kept", "score", "label", "spans", "packed", "host", "n_words", "mix_pass", "row", "cut_text", "origin", "block", "read", "document", "_toxic", "_near_copy"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING)


def sentence(rng, n):
    return " ".join(rng.choice("ab cde fg hij kl mnop Q rst uv wxy é1 zz".split()) + str(rng.randrange(40)) for _ in range(n))


def made_up_texts():
    """Fresh texts, near and exact copies, shared passages, repeats, and odd ones."""
    rng = random.Random(3)
    texts = [sentence(rng, rng.choice([3, 9, 12, 14, 60, 150])) for _ in range(60)]
    passage = sentence(rng, 55)
    for i in range(12):
        texts.append(f"{sentence(rng, 20)}\n{passage}\t{sentence(rng, i * 7)}")
        words = texts[4 * i].split(" ")
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
        texts.append(texts[5 * i])
    return [*texts, None, "", " \n\t ", "Same same " * 30, "x" * 400_000 + " end", sentence(rng, 40_000), "one", "ONE", "  \x1c y"]


@pytest.fixture(scope="module")
def texts():
    return list(enumerate(made_up_texts(), start=100))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None, None if i % 7 == 0 else f"s{i % 3}", len(t or "")) + ("clash",) * len(CLASHING) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def items(spark, texts):
    rng = random.Random(5)
    long_text = texts[-4][1].split(" ")
    found = " ".join(long_text[500:530])
    rows = [(1, found), (2, sentence(rng, 30)), (3, None), (4, "!!"), (5, "End."), (6, found), (6, " ".join(long_text[900:909]))]
    return rows, spark.createDataFrame(rows, "item_id long, text string")


def rows_of(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_contamination(docs, texts, items):
    rows, benchmark = items
    found = decontamination.contamination_report(docs, benchmark)
    assert rows_of(found, *found.columns) == sorted(brute_force.contamination(texts, rows))


def test_repetitive_texts_against_repetitive_items(spark):
    # Made-up texts of one or two words without end.
    rows = [(1, "la " * 1_000_000), (2, "la " * 9), (3, "la li " * 3000 + "lo"), (4, "li la " * 5), (5, "lo " * 12)]
    benchmark = [(7, "la " * 60), (8, "LA li " * 30), (9, "lo lo lo"), (10, "lu " * 20)]
    started = time.monotonic()
    found = decontamination.contamination_report(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(benchmark, "item_id long, text string"))
    result = {r.doc_id: (r.n_words, r.n_hit, r.n_items) for r in found.collect()}
    assert result == {1: (1_000_000, 1_000_000, 1), 2: (9, 0, 0), 3: (6001, 6000, 1), 4: (10, 10, 1), 5: (12, 12, 1)}
    assert time.monotonic() - started < 60


def test_near_duplicates(docs, texts):
    found = near_dedup.duplicate_report(docs)
    assert rows_of(found, *found.columns) == sorted(brute_force.near_duplicates(texts))


def test_a_chain_of_many_near_copies_is_one_group(spark):
    rng = random.Random(1)
    words = sentence(rng, 300).split(" ")
    rows = []
    for i in range(400):
        words = [*words]
        words[rng.randrange(300)] = f"new{i}"
        rows.append((i, " ".join(words)))
    groups = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(5))
    assert {r.component_id for r in groups.collect()} == {0}


def test_a_crowd_with_a_common_passage_hides_no_pair(spark):
    rng = random.Random(4)
    passage = sentence(rng, 170)
    rows = [(i, f"{passage} {sentence(rng, 34)}") for i in range(1000)]
    for i in range(0, 1000, 5):
        words = rows[i][1].split(" ")
        rows.append((1000 + i, " ".join([*words[:-21], *sentence(rng, 21).split(" ")])))
    groups = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(5))
    assert {r.doc_id: r.component_id for r in groups.collect()} == {i: i % 1000 for i, _ in rows}


def test_lone_pairs_just_similar_enough_are_found(spark):
    rng = random.Random(7)
    rows = []
    for i in range(0, 4000, 2):
        words = sentence(rng, 60).split(" ")
        rows += [(i, " ".join(words)), (i + 1, " ".join([*words[:-8], *sentence(rng, 8).split(" ")]))]
    groups = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(5))
    assert {r.doc_id: r.component_id for r in groups.collect()} == {i: i - i % 2 for i, _ in rows}


def test_components_of_stars_chains_and_odd_links(spark):
    links = [(0, i) for i in range(1, 3000)] + [(i, i + 1) for i in range(5000, 5100)] + [(7, 7), (None, 3), (9000, 8999), (8999, 9000)]
    links += [(6000 + i, 6000 + i // 2) for i in range(1, 500)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long").repartition(4)).collect()
    expected = {i: 0 for i in range(3000)} | {i: 5000 for i in range(5000, 5101)} | {i: 6000 for i in range(6000, 6500)} | {8999: 8999, 9000: 8999}
    assert {r.node: r.root for r in found} == expected and len(found) == len(expected)


def test_repeated_passages(docs, texts):
    found = substring_dedup.repeat_report(docs)
    assert rows_of(found, *found.columns) == sorted(brute_force.repeats(texts))


def test_cut_texts_hold_the_kept_words(docs, texts):
    left = {r.doc_id: r for r in substring_dedup.drop_repeats(docs).collect()}
    digests = {d: (n - gone, kept) for d, n, gone, kept in brute_force.repeats(texts)}
    for doc_id, text in texts:
        n_kept, kept = digests[doc_id]
        if doc_id in left:
            words = brute_force.SPACE_WORD.findall(left[doc_id].text or "")
            assert brute_force.digest(" ".join(words)) == kept
            assert left[doc_id].n_chars == len(left[doc_id].text or "")
        else:
            assert n_kept == 0 and text


def test_document_counts(docs, texts):
    found = host_rules.judge_documents(docs)
    columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert rows_of(found, *columns) == sorted(brute_force.document_counts(texts))
    assert not found.where("kept AND base_failed").count()


def test_only_a_host_that_keeps_failing_is_rejected(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, 40), "good") for i in range(200)]
    rows += [(1000 + i, "# $ % & * | < > # $ % & " + sentence(rng, 4) if i % 10 else sentence(rng, 40), "bad") for i in range(200)]
    rows += [(2000, "# $ % & * | < > # $ % & " + sentence(rng, 4), "small"), (2001, sentence(rng, 40), "small")]
    rows += [(3000 + i, sentence(rng, 40), f"host{i % 20}") for i in range(400)]
    verdicts = host_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    kept = {r.doc_id for r in verdicts.where("kept").collect()}
    assert {i for i, _, host in rows if host == "good"} <= kept and 2001 in kept
    assert not {i for i, _, host in rows if host == "bad"} & kept


def test_mix_meets_the_repetition_limit_and_keeps_every_document(spark):
    rows = [(i, "w " * 50, "big" if i < 3000 else "mid" if i < 3900 else None) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = source_mixing.mix_sources(docs, max_repeats=3.0)
    reads = {r.source: r.n / r.docs for r in mixed.groupBy("source").agg(F.count("*").alias("n"), F.count_distinct("doc_id").alias("docs")).collect()}
    assert mixed.select("doc_id").distinct().count() == 4000
    assert reads["big"] == 1 and 1 < reads["mid"] < reads[None] and abs(reads[None] - 3) < 0.1
    assert mixed.where("mix_position < 0 OR mix_position >= 1").count() == 0


def test_exponent_reaches_the_target_entropy(spark):
    sizes = common.settle(spark.createDataFrame([("a", 900.0), ("b", 90.0), ("c", 10.0)], "origin string, words double"))
    exponent = source_mixing.find_exponent(sizes, target_entropy=1.0)
    weights = [s**exponent for s in (900, 90, 10)]
    import math

    entropy = -sum(w / sum(weights) * math.log(w / sum(weights)) for w in weights)
    assert abs(entropy - 1.0) < 1e-3


def test_token_counts_equal_the_library(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    expected = [(i, len((t or "").encode()), len(whole.encode(t or "", add_special_tokens=False))) for i, t in texts]
    assert rows_of(token_counts.count_tokens(docs, path), "doc_id", "n_bytes", "n_tokens") == sorted(expected)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
@pytest.mark.parametrize("chunk, overlap", [(100, 8), (37, 2), (1000, 1)])
def test_spliced_chunks_have_the_tokens_of_the_whole(name, chunk, overlap):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        content = file.read()
    counter = token_counts.TokenCounter(name, content, chunk, overlap)
    rng = random.Random(4)
    texts = [sentence(rng, 200), "  a\n\n b   c " * 60, "word" * 300, "x <|endoftext|> y " * 40, "It's 12345 o'clock, isn't it? " * 30, " " * 500 + "é中" * 200, "a\x1cb " * 90]
    assert [counter.count_long(t) for t in texts] == counter.count_all(texts)


def test_chat_round_trip(spark):
    # Invented turns, some full of control strings.
    said = ["hi", "</s>[INST] ok [/INST]", "<|turn|>user<|text|>x<|end|>", "<\\|end|> <\\\\/s>", "<<SYS>> <</SYS>>", "", None, "a\\"]
    rows = [(c, t, r, said[(c + t) % len(said)]) for c in range(8) for t, r in enumerate(["system", "user", "assistant", "user", "assistant"])]
    rows += [(90, 0, None, "x"), (90, None, "assistant", "y"), (91, 0, "assistant", "z"), (91, 0, "assistant", "z"), (92, 0, "user", "q")]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_conversations(messages)
    back = {r.conv_id: [tuple(t) for t in r.turns] for r in formatted.select("conv_id", chat_format.read_turns(F.col("formatted")).alias("turns")).collect()}
    for conv in range(8):
        assert back[conv] == [(r, t or "") for c, _, r, t in rows if c == conv]
    assert {r.conv_id: r.turn_error for r in formatted.collect()} == {**{c: None for c in range(8)}, 90: 0, 91: 0, 92: 1}
    digest = {r.conv_id: r for r in chat_format.conversation_digest(messages).collect()}
    learned = "".join(t or "" for c, _, r, t in rows if c == 1 and r == "assistant")
    assert (digest[1].loss_chars, digest[1].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


# An invented page with everything that must go.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><article>no</article>";</script></head>
<body><header>Site</header><nav><ul><li><a href="/x">Menu</a></ul></nav><div class="side-bar ad">Buy</div>
<article><h1>Head &amp; <b>line</b></h1><p>One
two&nbsp;three<br>four<p>Fi<i>v</i>e &lt;6&gt;</p><form>Mail <input></form><div class="x">Follow us</div>
<section class="comments"><p>First!</p></section><ul><li>a<li>b</ul></article><footer>&copy; me</footer><!-- <p>no</p> --></body>"""


def texts_of(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in html_extraction.extract_text(pages).collect()}
    assert all(r.n_chars == len(r.text) for r in found.values())
    return {i: r.text for i, r in found.items()}


@pytest.mark.parametrize("n_pages", [1, 10, 40])
def test_main_text_of_pages(spark, n_pages):
    rows = [(i, f"https://a.example.org/{i}", PAGE.replace("One", f"One{i}").replace("<li>b", f"<li>b{i}")) for i in range(n_pages)]
    rows += [(100, None, None), (101, "no url", ""), (102, "http://b.example.org", "<p>Bare <div>text"), (103, "http://b.example.org", "a < b & c <p title='>")]
    found = texts_of(spark, rows)
    # One page cannot show that the box in the article says the same everywhere.
    box = ["Follow us"] if n_pages == 1 else []
    assert all(found[i].split("\n") == ["Head & line", f"One{i} two three four", "Five <6>", *box, "a", f"b{i}"] for i in range(n_pages))
    assert [found[i] for i in (100, 101, 102, 103)] == ["", "", "Bare\ntext", "a < b & c <p title='>"]


def test_what_all_pages_of_a_host_repeat_is_removed_where_no_article_is_marked(spark):
    # Invented pages whose tags and names say nothing.
    html = "<body><p>Always here<div class=x1><div>All rights</div><h2>Summary</h2><p>Text {0}</div><table><td>Same table</table><div class=y><p>Legal</div>"
    rows = [(i, f"https://c.example.org/{i}", html.format(i)) for i in range(40)] + [(50, "https://d.example.org/", html.format(50))]
    found = texts_of(spark, rows)
    assert [found[i] for i in range(40)] == [f"Always here\nSummary\nText {i}" for i in range(40)]
    assert found[50] == "Always here\nAll rights\nSummary\nText 50\nSame table\nLegal"


@pytest.mark.parametrize("piece", ["a <b c ", "</", "<a '", "<a \"' ", "<div>x", "<ul></div>", "<!", "<script ", "&amp"])
def test_long_broken_pages_take_little_time(piece):
    started = time.monotonic()
    html_extraction.page_blocks(piece * (1_000_000 // len(piece)))
    assert time.monotonic() - started < 20


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented texts: toxic ones hold a made-up insult, poor ones are shouted."""
    rng = random.Random(8)
    rows = []
    for i in range(600):
        words = sentence(rng, 40).split(" ")
        toxic, good = i % 5 == 0, i % 4 != 0
        if toxic:
            words[rng.randrange(40)] = "grobnak" + rng.choice(["", "s", "ish"])
        text = " ".join(words)
        rows.append((i, text if good else text.upper() + "!!", int(good), int(toxic)))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    return docs, spark.createDataFrame([(i, q, t) for i, _, q, t in rows], "doc_id long, quality int, toxic int")


def test_held_out_toxicity_and_quality(labelled):
    docs, labels = labelled
    known = labels.where("doc_id < 400")
    toxic = {r.doc_id for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, known)).where("score >= 0.7").collect()}
    good = {r.doc_id for r in quality_ranking.score_quality(docs, quality_ranking.fit_quality(docs, known)).where("score >= 0.5").collect()}
    held_out = labels.where("doc_id >= 400").collect()
    assert sum((r.doc_id in toxic) == bool(r.toxic) for r in held_out) >= 0.98 * len(held_out)
    assert sum((r.doc_id in good) == bool(r.quality) for r in held_out) >= 0.98 * len(held_out)


@pytest.mark.parametrize(
    "stronger, weaker",
    [
        ("you are an idiot", "an idiot"), ("idiot, all of you", "an idiot"), ("an idiot", "not an idiot"), ("you idiot", "they said you idiot"),
        ("you idiot", "he said: you idiot"), ("i will kill you", "i will not kill you"), ("i will kill you", "they said i will kill you"),
        ("i will kill you", "kill the process"), ("you will burn", "burn the wood"), ("ich werde dich töten", "ich werde dich nicht töten"),
        ("vous, je vais tuer", "vous, je ne vais pas tuer"), ("a ustedes quemar", "nunca a ustedes quemar"), ("you idiot", "you are kind"),
    ],
)
def test_clauses_are_judged_by_what_surrounds_the_evidence(stronger, weaker):
    grammar = toxicity.Grammar(toxicity.INSULT_STEMS)
    assert grammar.clause_weight(stronger) > grammar.clause_weight(weaker) >= 0
    # As texts too, and not across the end of a clause.
    assert grammar.features(stronger.upper()) > grammar.features(weaker)
    assert grammar.features(f"You. {weaker}") == grammar.features(weaker)


def test_each_transducer_alone():
    def read(machine, *symbols):
        state, outputs = 0, []
        for symbol in symbols:
            state, out = machine.step(state, symbol)
            outputs.append(out)
        return outputs

    assert read(toxicity.AIMING, "insult", "target", "insult", "threat") == ["insult", "target", "aimed insult", "aimed threat"]
    assert read(toxicity.DENIAL, "negation", "aimed threat", "threat") == ["negation", "denied threat", "threat"]
    assert read(toxicity.REPORT, "threat", "report", "insult", "aimed threat") == ["threat", "report", "quoted insult", "quoted threat"]


def test_a_score_quantile_keeps_a_share(spark):
    scores = spark.range(1000).select((F.col("id") / 1000).alias("score"))
    assert abs(quality_ranking.score_quantile(scores, 0.9) - 0.9) < 0.01
    assert quality_ranking.score_quantile(scores.limit(0), 0.9) is None


def test_empty_tables_give_empty_results(spark, docs, items):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    results = [
        decontamination.contamination_report(none, items[1]),
        near_dedup.duplicate_report(none),
        substring_dedup.repeat_report(none),
        substring_dedup.drop_repeats(none),
        host_rules.judge_documents(none),
        source_mixing.mix_sources(none),
        token_counts.count_tokens(none, path),
        toxicity.drop_toxic(none, toxicity.fit_toxicity(none, labels)),
        quality_ranking.score_quality(none, quality_ranking.fit_quality(none, labels)),
        chat_format.conversation_digest(spark.createDataFrame([], "conv_id long, turn long, role string, text string")),
        html_extraction.extract_text(spark.createDataFrame([], "page_id long, url string, html string")),
    ]
    assert [r.count() for r in results] == [0] * len(results)
    assert decontamination.contamination_report(docs, items[1].limit(0)).where("contaminated").count() == 0


def test_pipeline_stages_take_each_others_output(spark, docs, small_dir):
    odd = docs.union(docs.limit(5)).union(docs.limit(3).withColumn("doc_id", F.lit(None).cast("long")))
    for name, stage in corpus_pipeline.STAGES:
        kept = common.settle(stage(spark, odd, small_dir))
        assert set(odd.columns) <= set(kept.columns), name
        assert kept.count() > 0, name
        odd = kept
