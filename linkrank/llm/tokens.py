"""Token counts of whole texts under a public BPE vocabulary.

The vocabularies this module serves drop white space and case, so no piece
crosses white space: a text's pieces are those of its words (the stretches between
white space), one word after the other. The pieces of each distinct word are
counted once, in a table that is joined to every document's word frequencies.
"""

from __future__ import annotations

import os
import string
from array import array
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.memory import WordMemory, keep_only
from linkrank.sources.storage import write_out

# Bytes of encoded words that a Python worker keeps, in each of two generations.
MEMO_BYTES = 200_000_000
ID_BYTES = 4
SEPARATOR = "\0"
TOGETHER = 500
# Words handed back to Spark at a time.
WORDS_TOGETHER = 50_000
# Words that every task gets with their pieces, and the most letters of one: a few megabytes.
COMMON_WORDS = 100_000
COMMON_LENGTH = 50
# Bytes of word parts remembered while distinct words are counted: endings and stems recur in many words.
PARTS_BYTES = 20_000_000
PUNCTUATION = string.punctuation.encode()


def read_vocabulary(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file's text, by default from the folder in TOKENIZER_DIR."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], name)).read_text(encoding="utf-8")


def _parts(word: bytes) -> tuple[bytes, ...]:
    """A word without its closing punctuation, and that punctuation.

    Pieces end between a letter or digit and punctuation, so the parts' ids are
    the word's, and far fewer parts than words are distinct. Case does not
    matter to a vocabulary of lower-case pieces; outside ASCII it is kept, for
    the tokenizer composes accents first. Special tokens stay whole.
    """
    if b"<|" in word:
        return (word,)
    word = word.lower() if word.isascii() else word
    stem = word.rstrip(PUNCTUATION)
    # In lower case a letter can end in a mark that joins the punctuation, such as the dot of a Turkish capital I.
    if stem and len(stem) < len(word) and stem.decode().lower()[-1].isalpha():
        return stem, word[len(stem):]
    return (word,)


class WordEncoder:
    """Encodes words once and remembers their ids, as little-endian 32-bit integers."""

    def __init__(self, vocabulary: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(vocabulary)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self.tokenize = tokenizer.encode_batch_fast
        self.memory = WordMemory(MEMO_BYTES)
        # The id of a lone NUL character, if it is one piece: nothing else has that id.
        ids = tokenizer.encode(SEPARATOR, add_special_tokens=False).ids
        self.separator = ids[0] if len(ids) == 1 else None

    def _encode(self, words: list[bytes]) -> Iterator[bytes]:
        """Each word's ids. Many words go through the tokenizer as one text, with
        separators between them, which costs half as much as one by one."""
        for at in range(0, len(words), TOGETHER):
            texts = [word.decode() for word in words[at:at + TOGETHER]]
            joined = f" {SEPARATOR} ".join(texts)
            if self.separator is None or joined.count(SEPARATOR) != len(texts) - 1:
                yield from (array("I", e.ids).tobytes() for e in self.tokenize(texts, add_special_tokens=False))
                continue
            ids = array("I", self.tokenize([joined], add_special_tokens=False)[0].ids)
            start = 0
            for _ in texts[1:]:
                end = ids.index(self.separator, start)
                yield ids[start:end].tobytes()
                start = end + 1
            yield ids[start:].tobytes()

    def learn(self, words: Iterable[bytes]) -> dict[bytes, bytes]:
        """A mapping that holds every given word's ids."""
        self.memory.start()
        parts = {word: _parts(word) for word in self.memory.recall(words)}
        fresh = self.memory.recall({part for found in parts.values() for part in found})
        self.memory.add(dict(zip(fresh, self._encode(fresh))))
        known = self.memory.known
        self.memory.add({word: b"".join(map(known.__getitem__, found)) for word, found in parts.items() if word not in known})
        return known

    def ids(self, text: str | None) -> bytes:
        """A whole text's ids; none for a null text."""
        words = (text or "").encode().split()
        ids = list(map(self.memory.known.get, words))
        if None in ids:
            ids = map(self.learn(set(words)).__getitem__, words)
        return b"".join(ids)


_encoder = lru_cache(maxsize=2)(WordEncoder)


def word_encoder(vocabulary: str, memo_bytes: int = MEMO_BYTES) -> WordEncoder:
    """The encoder a Python worker keeps from task to task. Ask for it once per task."""
    encoder = _encoder(vocabulary)
    encoder.memory.limit = memo_bytes
    keep_only(encoder, _encoder.cache_clear)
    return encoder


def _batch(columns: dict[str, list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.string() if name == "word" else pa.int64()) for name, c in columns.items()],
                                      names=list(columns))


def _word_uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of a task's texts and how often they occur, each word in few rows."""
    uses: Counter[bytes] = Counter()
    for batch in batches:
        for text in batch.column(0):
            uses.update((text.as_py() or "").encode().split())
            if len(uses) >= WORDS_TOGETHER:
                yield _batch({"word": list(uses), "uses": list(uses.values())})
                uses.clear()
    yield _batch({"word": list(uses), "uses": list(uses.values())})


def piece_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(word, uses, pieces): how often each distinct word occurs in all texts, and how many tokens it has."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary, PARTS_BYTES)
        for batch in batches:
            words = [word.encode() for word in batch.column(0).to_pylist()]
            known = encoder.learn(words)
            pieces = pa.array([len(known[word]) // ID_BYTES for word in words], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, pieces], names=["word", "uses", "pieces"])

    return (docs.select("text").mapInArrow(_word_uses, "word string, uses long").groupBy("word").agg(F.sum("uses").alias("uses"))
            .mapInArrow(count, "word string, uses long, pieces long"))


def common_words(pieces: DataFrame, most: int) -> DataFrame:
    """The words used at least so often that no more than ``most`` are; long ones are left out."""
    # Words used about equally often share a level, of which there are a few hundred at any size.
    level = F.floor(F.log2("uses") * 8)
    short = pieces.where(F.length("word") <= COMMON_LENGTH)
    least, total = float("inf"), 0
    for row in sorted(short.groupBy(level.alias("level")).count().collect(), reverse=True):
        total += row["count"]
        if total > most:
            break
        least = row.level
    return short.where(level >= F.lit(float(least)))


def _frequencies(common: dict[bytes, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row per document and distinct word that is not common. The first one has
    the text's bytes and the tokens of its common words."""
    names = ["row", "doc_id", "n_bytes", "n_common", "word", "n"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns: dict[str, list] = {name: [] for name in names}
        for batch in batches:
            for row, doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                raw = (text.as_py() or "").encode()
                words = Counter(raw.split())
                rare = {word: n for word, n in words.items() if word not in common}
                n_common = sum(common[word] * n for word, n in words.items() if word in common)
                # Without a rare word, a text goes where its number leads, as a word that it holds zero times.
                rare = rare or {str(row).encode(): 0}
                zeros = [0] * (len(rare) - 1)
                for name, values in zip(names, ([row] * len(rare), [doc_id] * len(rare), [len(raw), *zeros], [n_common, *zeros], rare, rare.values())):
                    columns[name].extend(values)
                if len(columns["row"]) >= WORDS_TOGETHER:
                    yield _batch(columns)
                    columns = {name: [] for name in names}
        yield _batch(columns)

    return count


def token_counts(docs: DataFrame, vocabulary: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document's whole text.

    ``docs`` needs doc_id and text; other columns are ignored. ``vocabulary`` is
    the text of a tokenizer file whose normalisation drops white space. Returns
    doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens), one
    row per input row: a repeated row is counted again, a null or empty text has
    0 bytes and 0 tokens, an empty table gives an empty result.
    """
    pieces = write_out(piece_counts(docs, vocabulary), "word-pieces")
    # Most words of a text are among a few common ones, which every task gets; only the others are shuffled.
    common = {row.word.encode(): row.pieces for row in common_words(pieces, COMMON_WORDS).select("word", "pieces").collect()}
    frequencies = (docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
                   .mapInArrow(_frequencies(common), "row long, doc_id long, n_bytes long, n_common long, word string, n long"))
    rare = F.coalesce(F.col("n") * F.col("pieces"), F.lit(0).cast("long"))
    return (frequencies.join(pieces.select("word", "pieces"), "word", "left").groupBy("row", "doc_id")
            .agg(F.sum("n_bytes").alias("n_bytes"), F.sum(F.col("n_common") + rare).alias("n_tokens"))
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
