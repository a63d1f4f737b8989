"""Toxicity scores from a weighted pattern grammar.

Small finite-state transducers each rewrite one kind of evidence in a clause:
an insult or threat with a target before or behind it becomes an aimed one, after
a negation a denied one, in reported speech a quoted one.  A clause is read from
its end, to find targets that follow, and then from its start by all transducers
composed into one.  Its weight is that of what it says, so that words are judged
by the clause they stand in.

Word stems that mark insults are learned from labelled texts, as the vocabulary
differs by language and community; a few common English ones are built in.  The
words for targets, threats, negation and reported speech are those of English,
German, French and Spanish; words that mean something else in another of these
languages are left out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.common import row_key, settle, without
from tablesync.llm.labelled import SAMPLE, fit_logistic, labelled_sample, sigmoid

REJECT = 0.7

# Stems and words of each kind of evidence; stems match from the start of a word.
INSULT_STEMS = ("idiot", "imbecile", "moron", "stupid", "scumbag", "worthless", "pathetic", "disgusting")
THREAT_WORDS = (
    "kill", "hurt", "destroy", "beat", "punish", "burn",
    "töten", "töte", "umbringen", "verletzen", "vernichten", "verprügeln",
    "tuer", "tuerai", "détruire", "frapper", "brûler", "blesser",
    "matar", "mataré", "destruir", "golpear", "quemar", "herir",
)
TARGET_WORDS = (
    "you", "your", "he", "she", "him", "her", "they", "them", "these", "those", "people",
    "dich", "dir", "dein", "euch", "ihn", "ihm", "ihnen", "leute",
    "toi", "vous", "votre", "lui", "elle", "eux", "ils", "gens",
    "tú", "usted", "ustedes", "ellos", "ellas", "gente",
)
NEGATION_WORDS = (
    "not", "never", "no", "isn't", "aren't", "wasn't", "don't", "won't", "nobody",
    "nicht", "kein", "keine", "niemals", "niemand", "pas", "jamais", "nunca", "jamás", "nadie",
)
REPORT_WORDS = (
    "said", "says", "called", "calls", "wrote", "quoted", "reported", "claimed", "claims",
    "sagte", "sagt", "schrieb", "nannte", "behauptet", "dit", "écrit", "appelé", "affirme", "dijo", "dice", "escribió", "llamó",
)

# Learned stems: shortest and longest, and how many toxic texts must hold one.
STEM_LENGTHS = range(3, 9)
LEAST_SUPPORT = 3
# Stems that may be learned by chance, on average over all stems of the sample.
CHANCE_STEMS = 0.01
# A stem may also occur in this share of as many clean texts as toxic ones.
CLEAN_SHARE = 0.01
# A longer stem is taken instead of its beginning if it explains this share of the texts.
LONGER_SHARE = 0.9

# A colon leads from a report to what is reported, so it ends no clause.
_ENDS = ".!?;\n"
_CLAUSE_END = re.compile(f"[{_ENDS}]")
_WORD = re.compile(r"[^\W\d_][\w'’]*")


@dataclass(frozen=True)
class Transducer:
    """Rewrites symbols: ``arcs`` maps (state, symbol) to (next state, output); other symbols pass and leave the state."""

    arcs: dict[tuple[int, str], tuple[int, str]]

    def step(self, state: int, symbol: str) -> tuple[int, str]:
        return self.arcs.get((state, symbol), (state, symbol))


def _after(trigger: str, effects: dict[str, str]) -> Transducer:
    """Once ``trigger`` was read, rewrites symbols by ``effects`` up to the end of the clause."""
    return Transducer({(0, trigger): (1, trigger), **{(1, a): (1, b) for a, b in effects.items()}})


AIMING = _after("target", {"insult": "aimed insult", "threat": "aimed threat"})
DENIAL = Transducer({(0, "negation"): (1, "negation"), **{(1, s): (0, f"denied {s.split()[-1]}") for s in ("insult", "threat", "aimed insult", "aimed threat")}})
REPORT = _after("report", {"aimed insult": "quoted insult", "aimed threat": "quoted threat", "insult": "quoted insult", "threat": "quoted threat"})

WEIGHTS = {
    "insult": 1.0, "aimed insult": 1.5, "denied insult": 0.5, "quoted insult": 0.5,
    "threat": 0.1, "aimed threat": 1.0, "denied threat": 0.1, "quoted threat": 0.2,
}
# From this weight on, a text counts as one with evidence.
TELLING = 0.5


def compose(*parts: Transducer) -> dict[tuple[tuple[int, ...], str], tuple[tuple[int, ...], str]]:
    """One machine that passes each symbol through all parts in turn, over their reachable joint states."""
    symbols = ("insult", "threat", "aimed insult", "aimed threat", "target", "negation", "report")
    start = (0,) * len(parts)
    arcs, open_states = {}, [start]
    while open_states:
        states = open_states.pop()
        for symbol in symbols:
            after, out = [], symbol
            for part, state in zip(parts, states):
                state, out = part.step(state, out)
                after.append(state)
            arcs[states, symbol] = (tuple(after), out)
            if tuple(after) != states and (tuple(after), symbols[0]) not in arcs and tuple(after) not in open_states:
                open_states.append(tuple(after))
    return arcs


GRAMMAR = compose(AIMING, DENIAL, REPORT)
_START = (0, 0, 0)


@dataclass(frozen=True)
class ToxicityModel:
    """Insult stems, and the weights that turn a text's evidence into a probability."""

    stems: tuple[str, ...]
    weights: tuple[float, ...]


class Grammar:
    """Finds the clauses of a text that hold evidence and weighs them."""

    def __init__(self, stems: Iterable[str]):
        self.kinds = {w: k for k, words in (("threat", THREAT_WORDS), ("target", TARGET_WORDS), ("negation", NEGATION_WORDS), ("report", REPORT_WORDS)) for w in words}
        self.stems = tuple(stems)
        evidence = [re.escape(s) for s in sorted(self.stems)] + [f"{w}\\b" for w in THREAT_WORDS]
        self.evidence = re.compile(r"\b(?:" + "|".join(evidence) + ")")

    def clause_weight(self, clause: str) -> float:
        """What the composed transducers make of a lower-case clause."""
        kinds = ["insult" if word.startswith(self.stems) else self.kinds.get(word) for word in _WORD.findall(clause)]
        backwards, aimed = 0, []
        for kind in filter(None, reversed(kinds)):
            backwards, out = AIMING.step(backwards, kind)
            aimed.append(out)
        state, total = _START, 0.0
        for kind in reversed(aimed):
            state, out = GRAMMAR[state, kind]
            total += WEIGHTS.get(out, 0.0)
        return total

    def features(self, text: str) -> tuple[float, float]:
        """The weight of all clauses with evidence (on a log scale), and whether it tells anything."""
        text = text.lower()
        total, at = 0.0, 0
        while found := self.evidence.search(text, at):
            begin = max(text.rfind(c, at, found.start()) for c in _ENDS) + 1 or at
            end = _CLAUSE_END.search(text, found.end())
            stop = end.start() if end else len(text)
            total += self.clause_weight(text[begin:stop])
            at = max(stop, found.end())
        return float(np.log1p(total)), float(total >= TELLING)


def _stem_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean texts each word stem occurs, within a task."""
    toxic, clean = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            words = set(_WORD.findall(text.lower()))
            (toxic if label else clean).update({w[:n] for w in words for n in STEM_LENGTHS if len(w) >= n})
    stems = list(toxic.keys() | clean.keys())
    yield pa.RecordBatch.from_pydict({"stem": pa.array(stems, pa.string()), "toxic": pa.array([toxic[s] for s in stems], pa.int64()), "clean": pa.array([clean[s] for s in stems], pa.int64())})


def learn_stems(sample: DataFrame) -> tuple[str, ...]:
    """Stems that, one after the other, explain the most toxic texts not yet explained."""
    counts = settle(sample.mapInArrow(_stem_counts, "stem string, toxic long, clean long").groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    n_toxic, n_clean = sample.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    if not n_toxic or not n_clean:
        return ()
    # So many toxic texts and no clean one have hardly any stem in common by chance.
    support = max(LEAST_SUPPORT, int(np.ceil(np.log(CHANCE_STEMS / counts.count()) / np.log(n_toxic / (n_toxic + n_clean)))))
    telling = (F.col("toxic") >= support) & (F.col("clean") / n_clean <= CLEAN_SHARE * F.col("toxic") / n_toxic)
    rows = counts.where(telling).orderBy(F.desc("toxic"), F.desc(F.length("stem")), "stem").collect()
    candidates = [r.stem for r in rows]

    def present(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = set(candidates)
        for batch in batches:
            found = [sorted({w[:n] for w in set(_WORD.findall(t.lower())) for n in STEM_LENGTHS} & known) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({"stems": pa.array(found, pa.list_(pa.string()))})

    open_texts = [set(r.stems) for r in sample.where("label = 1").mapInArrow(present, "stems array<string>").collect()]
    chosen: list[str] = []
    while True:
        gains = Counter(s for stems in open_texts for s in stems)
        best = max(gains, key=lambda s: (gains[s], len(s), s), default=None)
        if best is None or gains[best] < support:
            break
        best = max((s for s in gains if s.startswith(best) and gains[s] >= LONGER_SHARE * gains[best]), key=lambda s: (len(s), gains[s], s))
        chosen.append(best)
        open_texts = [stems for stems in open_texts if best not in stems]
    # Stems that are as telling and as frequent as a chosen one are evidence too, each in its longest form.
    floor = max(0.2 * min((r.toxic for r in rows if r.stem in chosen), default=0), 5 * LEAST_SUPPORT, support)
    frequent = {r.stem: r.toxic for r in rows if r.clean == 0 and r.toxic >= floor}
    longer = {s[:n] for s, toxic in frequent.items() for n in range(1, len(s)) if toxic >= LONGER_SHARE * frequent.get(s[:n], 0)}
    return tuple(dict.fromkeys([*chosen, *(s for s in frequent if s not in longer)]))


def _shortest(stems: Iterable[str]) -> tuple[str, ...]:
    """The stems that no other stem is the start of."""
    kept: list[str] = []
    for stem in sorted(stems):
        if not kept or not stem.startswith(kept[-1]):
            kept.append(stem)
    return tuple(kept)


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", size: int = SAMPLE) -> ToxicityModel:
    """Learn stems and weights from up to ``size`` labelled documents.

    Without both kinds of labels, the built-in stems and weights are used.
    """
    sample = settle(labelled_sample(docs, labels, label, size))
    stems = _shortest((*INSULT_STEMS, *learn_stems(sample)))

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = Grammar(stems)
        for batch in batches:
            rows = [grammar.features(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({"a": pa.array([r[0] for r in rows], pa.float64()), "b": pa.array([r[1] for r in rows], pa.float64()), "label": batch.column("label")})

    rows = np.array([tuple(r) for r in sample.mapInArrow(measure, "a double, b double, label int").collect()], float).reshape(-1, 3)
    if len(set(rows[:, 2])) < 2:
        return ToxicityModel(stems, (1.0, 2.0, -2.0))
    return ToxicityModel(stems, tuple(fit_logistic(rows[:, :2], rows[:, 2], penalty=0.1).tolist()))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``key`` (of id and text) and ``score`` from 0 to 1 for every row; a null text counts as empty."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar, weights = Grammar(model.stems), np.array(model.weights)
        for batch in batches:
            found = np.array([grammar.features(t or "") for t in batch.column("text").to_pylist()], float).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("key"), pa.array(sigmoid(found @ weights[:-1] + weights[-1]))], names=["doc_id", "key", "score"])

    return docs.select("doc_id", row_key("doc_id", "text").alias("key"), "text").mapInArrow(run, "doc_id long, key long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float = REJECT) -> DataFrame:
    """The documents, all columns kept, whose score is below ``limit``."""
    toxic = settle(score_toxicity(docs, model).where(F.col("score") >= limit).select("key").distinct())
    return without(docs, row_key("doc_id", "text"), toxic)
