"""Token counts of texts of any length.

A long text is encoded in overlapping chunks, with the place of every token.
Neighbouring chunks are spliced at a place in their overlap where both start a
token at the edge of a word, and each chunk's tokens are counted from splice to
splice.  Tokenizers split a text at word edges before they merge anything, so
nothing on one side of such a place can change the tokens on the other.  If an
overlap holds no such place, it is widened.

Short texts are encoded whole; where the tokenizer never joins words, the token
numbers of words are remembered and added up instead.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 32_768
OVERLAP = 128
# Words whose token numbers a worker remembers before it starts afresh.
REMEMBERED_WORDS = 400_000
# Characters that str.split() takes for white space and tokenizers do not.
_CONTROL_SPACE = re.compile("[\x1c-\x1f]")


def _characters(text: str, places: list[int]) -> list[int]:
    """Places in a text's UTF-8 bytes as places among its characters."""
    if text.isascii():
        return places
    starts = (np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80
    return (np.append(0, np.cumsum(starts))[places]).tolist()


class TokenCounter:
    """Counts tokens, without begin, end or padding tokens, with the library that the file belongs to.

    ``encode`` gives the start of every token of a text; ``count_all`` gives the
    numbers of tokens of many texts.
    """

    def __init__(self, name: str, content: bytes, chunk: int = CHUNK, overlap: int = OVERLAP):
        self.chunk, self.overlap = chunk, overlap
        self.words: dict[str, int] = {}
        # Whether a word's first token takes in the blank before it.
        self.blank_starts_word = False
        if name.endswith(".json"):
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_str(content.decode())
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self.encode: Callable[[str], list[int]] = lambda text: [a for a, _ in tokenizer.encode(text, add_special_tokens=False).offsets]
            self.count_all: Callable[[list[str]], list[int]] = lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            # White space that leaves no token is dropped before merging, so no token reaches across it.
            self.words_apart = self.count_all([" \t\n ", "a \n b"]) == [0, sum(self.count_all(["a", "b"]))]
        elif name.endswith(".model"):
            from sentencepiece import SentencePieceProcessor

            model = SentencePieceProcessor(model_proto=content)
            self.encode = lambda text: _characters(text, [p.begin for p in model.encode(text, return_type="proto").pieces])
            self.count_all = lambda texts: [len(x) for x in model.encode(texts, num_threads=1)]
            self.words_apart = False
            self.blank_starts_word = True
        else:
            raise ValueError(f"{name}: expected a .json or .model file")

    def _at_word_edge(self, text: str, place: int) -> bool:
        before, here, after = map(str.isspace, text[place - 1 : place + 2])
        return (not before and text[place] == " " and not after) if self.blank_starts_word else before != here

    def count_long(self, text: str) -> int:
        """The number of tokens of a text that is encoded in overlapping chunks."""
        total, counted = 0, 0
        begin, end, overlap = 0, self.chunk, self.overlap
        left = self.encode(text[:end])
        while end < len(text):
            start, reach = max(begin, end - overlap), end + self.chunk
            right = [start + s for s in self.encode(text[start:reach])]
            # The last character of a chunk may belong to a word that goes on.
            common = {s for s in left if start < s < end - 1 and s > counted}.intersection(right)
            place = max((s for s in common if self._at_word_edge(text, s)), default=0)
            if place:
                total += bisect_left(left, place) - bisect_left(left, counted)
                counted, begin, end, overlap, left = place, start, reach, self.overlap, right
            elif start > begin:
                overlap *= 2
            else:
                end += end - begin
                left = [begin + s for s in self.encode(text[begin:end])]
        return total + len(left) - bisect_left(left, counted)

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        totals = [self.count_long(t) if len(t) > self.chunk else 0 for t in texts]
        short = [(i, t) for i, t in enumerate(texts) if len(t) <= self.chunk]
        plain = [(i, t) for i, t in short if not self.words_apart or _CONTROL_SPACE.search(t)]
        for (i, _), n in zip(plain, self.count_all([t for _, t in plain])):
            totals[i] = n
        if self.words_apart:
            split = [(i, t.split()) for i, t in short if not _CONTROL_SPACE.search(t)]
            if len(self.words) > REMEMBERED_WORDS:
                self.words.clear()
            fresh = list({w for _, words in split for w in words if w not in self.words})
            self.words.update(zip(fresh, self.count_all(fresh)))
            for i, words in split:
                totals[i] = sum(map(self.words.__getitem__, words))
        return totals


_COUNTERS: dict[tuple[str, int], TokenCounter] = {}


def _counter(name: str, content: bytes) -> TokenCounter:
    """This worker's counter for a tokenizer file, kept between tasks."""
    key = (name, hash(content))
    if key not in _COUNTERS:
        _COUNTERS.clear()
        _COUNTERS[key] = TokenCounter(name, content)
    return _COUNTERS[key]


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """Per document: bytes in UTF-8, tokens, and whether these exceed ``limit``.

    The tokenizer file is read once here and travels with the tasks.  Special
    strings inside a text are handled as the library does by default.  Every
    row of ``docs`` gives one row; a null text counts as empty.
    """
    with open(tokenizer_path, "rb") as file:
        content = file.read()
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_path, content))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(*shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                counts = counter.count([t or "" for t in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("n_bytes"), pa.array(counts, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    sized = docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), "text")
    return sized.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
