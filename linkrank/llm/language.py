"""Language identification by unigram piece models, summed over all segmentations.

Each language gives every piece of a fixed public vocabulary a probability. A
word's probability is the sum over all ways to cut it into pieces, found with
the forward algorithm; a text's is the product over its words. Piece
probabilities are learned by expectation maximisation from labelled texts.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.memory import WordMemory, keep_only

UNKNOWN = "und"
# Words are runs of letters.
LETTERS = re.compile(r"[^\W\d_]+")
# Letters after which the sums over a word's start are scaled up, before they become too small for a float.
RESCALE = 16
# The models learn from words of up to this many letters; words of any length are scored.
LONGEST_LEARNED = 32
# Labelled documents the models are fitted on, and rounds of fitting.
SAMPLE_DOCS = 4000
ROUNDS = 2
SMOOTHING = 0.1
# Bytes of scored words that a Python worker keeps, in each of two generations.
MEMO_BYTES = 15_000_000
# Letters of words scored in one go.
GROUP_LETTERS = 50_000
# Texts whose new words are scored together.
TOGETHER = 500


def letter_pieces(vocabulary: str) -> list[str]:
    """The pieces of a tokenizer file that are made of letters, without word-end marks."""
    names = {name.removesuffix("</w>") for name in json.loads(vocabulary)["model"]["vocab"]}
    decoded = {_from_byte_letters(name) for name in names}
    return sorted(p for p in decoded if LETTERS.fullmatch(p))


def _byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one printable letter: itself
    where printable, else the next letter from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


_BYTES = _byte_letters()


def _from_byte_letters(name: str) -> str:
    """The text of a byte-level piece; nothing if it is not whole characters."""
    return bytes(_BYTES.get(c, 0x20) for c in name).decode("utf-8", errors="ignore")


def words_of(text: str | None) -> Counter:
    """Lower-case words of a text with their frequencies."""
    return Counter(LETTERS.findall((text or "").lower()))


def _start_hashes(group: list[str]) -> np.ndarray:
    """64-bit hashes of every start of words of equal length: one row per word, from the empty start on."""
    size = len(group[0])
    letters = np.array(group, f"U{size}").view(np.uint32).reshape(len(group), size).astype(np.uint64)
    hashes = np.zeros((len(group), size + 1), np.uint64)
    for at in range(size):
        hashes[:, at + 1] = hashes[:, at] * _BASE + letters[:, at]
    return hashes


_BASE = np.uint64(0x9E3779B97F4A7C15)
_TABLE_BITS = np.uint64(44)


@dataclass
class PieceModels:
    """Piece probabilities: one row per piece, one column per language.

    Row 0 stands for a single letter outside the vocabulary.
    """

    languages: list[str]
    pieces: list[str]
    probabilities: np.ndarray
    memory: WordMemory = field(default_factory=lambda: WordMemory(MEMO_BYTES), init=False, repr=False)

    def __post_init__(self) -> None:
        rows, hashes = [], []
        self.lengths = sorted({len(piece) for piece in self.pieces})
        where = {piece: row for row, piece in enumerate(self.pieces, 1)}
        for group in by_length(self.pieces):
            rows += [where[piece] for piece in group]
            hashes.append(_start_hashes(group)[:, -1])
        hashes = np.concatenate([*hashes, np.zeros(0, np.uint64)])
        order = np.argsort(hashes)
        self.hashes, self.rows = hashes[order], np.array(rows, np.int64)[order]
        # Most stretches of a word are no piece; this table tells without a search.
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[hashes * _BASE >> _TABLE_BITS] = True

    def __getstate__(self) -> dict:
        return self.__dict__ | {"memory": WordMemory(MEMO_BYTES)}

    def _pieces(self, starts: np.ndarray, length: int) -> np.ndarray:
        """The table row of every word's piece of a length at each place; -1 where it is no piece."""
        hashes = starts[:, length:] - starts[:, :-length] * np.uint64(pow(int(_BASE), length, 1 << 64))
        found = np.full(hashes.shape, -1)
        likely = np.nonzero(self.maybe[hashes * _BASE >> _TABLE_BITS])
        wanted = hashes[likely]
        at = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
        found[likely] = np.where(self.hashes[at] == wanted, self.rows[at], -1)
        return found

    def lattice(self, group: list[str], table: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple]]:
        """Sums over all segmentations of words of equal length, by their starts.

        Also returns the logarithm of what the sums were scaled by, and the
        pieces they run over: (end, length, words, table rows).
        """
        size = len(group[0])
        starts = _start_hashes(group)
        found = {length: self._pieces(starts, length) for length in self.lengths if length <= size}
        # A single letter outside the vocabulary is a piece too.
        found[1] = np.maximum(found[1], 0) if 1 in found else np.zeros((len(group), size), np.int64)
        somewhere = {length: (rows >= 0).any(axis=0).tolist() for length, rows in found.items()}
        forward = np.zeros((size + 1, len(group), table.shape[1]))
        forward[0] = 1
        scale = np.zeros(forward.shape[1:])
        steps = []
        for end in range(1, size + 1):
            for length in (length for length in found if length <= end and somewhere[length][end - length]):
                rows = found[length][:, end - length]
                words = np.flatnonzero(rows >= 0)
                rows = rows[words]
                forward[end, words] += forward[end - length, words] * table[rows]
                steps.append((end, length, words, rows))
            if end % RESCALE == 0 and size > LONGEST_LEARNED:
                peak = forward[end].copy()
                forward[max(0, end + 1 - max(found)):end + 1] /= peak
                scale += np.log(peak)
        return forward, scale, steps

    def score(self, words: list[str]) -> None:
        """Keep the log-probability of each word in each language."""
        for group in by_length(words):
            forward, scale, _ = self.lattice(group, self.probabilities)
            self.memory.add(dict(zip(group, map(tuple, (np.log(forward[-1]) + scale).tolist()))))

    def expected(self, counted: list[tuple[str, float]], language: int) -> np.ndarray:
        """Expected uses of every piece by one language's words, given the present probabilities."""
        weights, uses = dict(counted), np.zeros(len(self.pieces) + 1)
        table = self.probabilities[:, language:language + 1]
        for group in by_length([word for word in weights if len(word) <= LONGEST_LEARNED]):
            forward, _, steps = self.lattice(group, table)
            backward = np.zeros_like(forward)
            backward[-1, :, 0] = np.array([weights[w] for w in group]) / forward[-1, :, 0]
            for end, length, words, rows in reversed(steps):
                flow = backward[end, words] * table[rows]
                np.add.at(uses, rows, (flow * forward[end - length, words])[:, 0])
                backward[end - length, words] += flow
        return uses

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Each text's likeliest language and its posterior under even priors."""
        keep_only(self, self.memory.forget)
        self.memory.start()
        counted = [words_of(text) for text in texts]
        if self.languages:
            # New words of all the texts are scored together: few large matrices, not many small ones.
            self.score(self.memory.recall({word for words in counted for word in words}))
        return [self._likeliest(words) for words in counted]

    def _likeliest(self, frequencies: Counter) -> tuple[str, float]:
        if not self.languages or not any(c.isalpha() for word in frequencies for c in word):
            return UNKNOWN, 0.0
        total = np.fromiter(frequencies.values(), float) @ np.array(list(map(self.memory.known.__getitem__, frequencies)))
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def by_length(words: list[str]) -> Iterator[list[str]]:
    groups = defaultdict(list)
    for word in words:
        groups[len(word)].append(word)
    for length, group in groups.items():
        most = max(1, GROUP_LETTERS // length)
        for at in range(0, len(group), most):
            yield group[at:at + most]


def fit(labelled: DataFrame, vocabulary: str, sample_docs: int = SAMPLE_DOCS) -> PieceModels:
    """Learn every language's piece probabilities from labelled texts.

    ``labelled`` needs text and lang; rows with a null in either, and texts
    without letters, teach nothing. About ``sample_docs`` documents of each
    language are used, chosen by a hash of their text. Without any labelled
    text the models know no language. The driver gets one number per piece and
    language.
    """
    usable = labelled.where("text is not null and lang is not null").select("text", "lang")
    sizes = {row.lang: row["count"] for row in usable.groupBy("lang").count().collect()}
    languages, pieces = sorted(sizes), letter_pieces(vocabulary)
    share = F.coalesce(*[F.when(F.col("lang") == lang, F.lit(min(1.0, sample_docs / n))) for lang, n in sizes.items()],
                       F.lit(0.0))
    sample = usable.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                seen[lang].update(words_of(text.as_py()))
        rows = [(lang, word, n) for lang, words in seen.items() for word, n in words.items()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["lang", "word", "n"])

    words = (sample.mapInArrow(count, "lang string, word string, n long")
             .groupBy("lang", "word").agg(F.sum("n").alias("n")).persist())
    even = np.full((len(pieces) + 1, len(languages)), 1 / (len(pieces) + 1))
    models = PieceModels(languages, pieces, even)
    for _ in range(ROUNDS if languages else 0):
        def expect(batches: Iterator[pa.RecordBatch], models: PieceModels = models) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                by_lang = defaultdict(list)
                for lang, word, n in zip(*[c.to_pylist() for c in batch.columns]):
                    by_lang[lang].append((word, n))
                for lang, counted in by_lang.items():
                    uses = models.expected(counted, models.languages.index(lang))
                    some = np.flatnonzero(uses)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(some)), pa.array(some), pa.array(uses[some])], names=["lang", "piece", "uses"])

        uses = np.full(even.shape, SMOOTHING)
        for row in (words.mapInArrow(expect, "lang string, piece long, uses double")
                    .groupBy("lang", "piece").agg(F.sum("uses").alias("uses")).collect()):
            uses[row.piece, languages.index(row.lang)] += row.uses
        models = PieceModels(languages, pieces, uses / uses.sum(axis=0))
    words.unpersist()
    return models


def predicted(models: PieceModels, batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, list[tuple[str, float]]]]:
    """Parts of the batches with the language and score of every row's text."""
    for batch in batches:
        for at in range(0, batch.num_rows, TOGETHER):
            part = batch.slice(at, TOGETHER)
            yield part, models.predict(part.column(column).to_pylist())


def identify(docs: DataFrame, models: PieceModels) -> DataFrame:
    """The language of every whole text: doc_id, lang_pred and score (0 to 1).

    ``docs`` needs doc_id and text; other columns are ignored. A null text, or
    one without any letter, is ``und`` with score 0. One row per input row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in predicted(shared.value, batches, 1):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([lang for lang, _ in found], pa.string()),
                 pa.array([score for _, score in found], pa.float64())], names=["doc_id", "lang_pred", "score"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(predict, "doc_id long, lang_pred string, score double"))


def keep_identified(docs: DataFrame, models: PieceModels, least: float = 0.5) -> DataFrame:
    """The documents whose language is told with a score of at least ``least``.

    All columns are kept. A null text, or one without any letter, goes; without
    any labelled text to learn from nothing can be judged, and everything stays.
    """
    if not models.languages:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(models)
    at = docs.columns.index("text")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in predicted(shared.value, batches, at):
            yield batch.filter(pa.array([lang != UNKNOWN and score >= least for lang, score in found], pa.bool_()))

    return docs.mapInArrow(judge, docs.schema)
