"""Packing documents into training sequences with minimum bin slack.

For every sequence a bitset subset-sum over the lengths still waiting finds the
multiset that fills it closest to capacity. What no multiset can fill is filled
by cutting one more document, so sequences carry no padding at all.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.tokens import MEMO_BYTES, ID_BYTES, word_encoder

CAPACITY = 4096
END_ID = 2
# Documents that wait in a task for a fitting sequence.
WAITING = 4096

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@dataclass
class Piece:
    """A stretch of one document's ids, as bytes."""

    doc_id: int
    start: int
    ids: bytes
    doc_tokens: int

    def __len__(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (Piece(self.doc_id, self.start, self.ids[:at * ID_BYTES], self.doc_tokens),
                Piece(self.doc_id, self.start + at, self.ids[at * ID_BYTES:], self.doc_tokens))


def closest_fill(copies_of: Callable[[int], int], lengths: list[int], room: int) -> dict[int, int]:
    """How many pieces of each length to take so that their sum comes closest to ``room``.

    ``lengths`` is ascending and ``copies_of`` tells how many pieces have one.
    Bit s of the bitset is set when some choice sums to s. Lengths enter from the
    longest down, in bundles of 1, 2, 4 ... copies, until the room can be filled;
    the bundles are then followed back from the best sum.
    """
    within = (1 << (room + 1)) - 1
    reachable = 1
    steps: list[tuple[int, int, int]] = []
    for at in range(bisect_right(lengths, room) - 1, -1, -1):
        length, bundle = lengths[at], 1
        left = min(copies_of(length), room // length)
        while left and not reachable >> room:
            copies = min(bundle, left)
            steps.append((reachable, length, copies))
            reachable |= reachable << (length * copies) & within
            left -= copies
            bundle *= 2
        if reachable >> room:
            break
    total, chosen = reachable.bit_length() - 1, defaultdict(int)
    for before, length, copies in reversed(steps):
        if not before >> total & 1:
            chosen[length] += copies
            total -= length * copies
    return dict(chosen)


class Waiting:
    """Pieces by length, not yet in a sequence."""

    def __init__(self) -> None:
        self.by_length: dict[int, list[Piece]] = {}
        self.lengths: list[int] = []
        self.count = 0
        self.tokens = 0

    def add(self, piece: Piece) -> None:
        length = len(piece)
        if length not in self.by_length:
            self.by_length[length] = []
            insort(self.lengths, length)
        self.by_length[length].append(piece)
        self.count += 1
        self.tokens += length

    def take(self, length: int) -> Piece:
        piece = self.by_length[length].pop()
        if not self.by_length[length]:
            del self.by_length[length]
            del self.lengths[bisect_left(self.lengths, length)]
        self.count -= 1
        self.tokens -= length
        return piece

    def copies(self, length: int) -> int:
        return len(self.by_length[length])

    def fill(self, capacity: int) -> list[Piece]:
        """Pieces that fill ``capacity`` exactly: the longest one, the closest multiset, and a cut for the rest."""
        longest = self.take(self.lengths[-1])
        if len(longest) > capacity:
            longest, rest = longest.cut(capacity)
            self.add(rest)
        pieces = [longest]
        room = capacity - len(longest)
        if room:
            for length, copies in closest_fill(self.copies, self.lengths, room).items():
                pieces += [self.take(length) for _ in range(copies)]
                room -= length * copies
        if room:
            head, rest = self.take(self.lengths[-1]).cut(room)
            self.add(rest)
            pieces.append(head)
        return pieces


def sequences(pieces: Iterator[Piece], capacity: int = CAPACITY, waiting: int = WAITING) -> Iterator[list[Piece]]:
    """Deal pieces into full sequences; the last tokens go into sequences whose
    lengths are powers of two, which need no padding either."""
    pool = Waiting()
    for piece in pieces:
        while len(piece) > capacity:
            full, piece = piece.cut(capacity)
            yield [full]
        pool.add(piece)
        while pool.count > waiting and pool.tokens >= capacity:
            yield pool.fill(capacity)
    while pool.tokens >= capacity:
        yield pool.fill(capacity)
    while pool.tokens:
        yield pool.fill(1 << (pool.tokens.bit_length() - 1))


def pack(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID,
         memo_bytes: int = MEMO_BYTES) -> DataFrame:
    """Tokenise every whole text, end it with ``end_id`` and pack all of them.

    ``docs`` needs doc_id and text; other columns are ignored. Returns one row
    per piece: doc_id, start (its document's ids before it), length, ids
    (little-endian 32-bit integers), doc_tokens, sequence_id and offset (where
    it begins in its sequence). Every id lies in exactly one piece, and each
    sequence has ``capacity`` ids or a power of two of them. Each task packs its
    own partition, so nothing is shuffled and a lost task is simply run again.
    A null or empty text is the end id alone; repeated rows are packed again.
    A Python worker keeps up to about twice ``memo_bytes`` of encoded words.
    """
    end = end_id.to_bytes(ID_BYTES, "little")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        encoder = word_encoder(vocabulary, memo_bytes)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.ids(text.as_py()) + end
                yield Piece(doc_id, 0, ids, len(ids) // ID_BYTES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        rows: list[tuple] = []
        for number, pieces in enumerate(sequences(encoded(batches), capacity)):
            offset = 0
            for p in pieces:
                rows.append((p.doc_id, p.start, len(p), p.ids, p.doc_tokens, first + number, offset))
                offset += len(p)
            if len(rows) >= 2000:
                yield as_batch(rows)
                rows = []
        if rows:
            yield as_batch(rows)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        names = [field.split()[0] for field in PIECES.split(", ")]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, zip(*rows))], names=names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, PIECES)
