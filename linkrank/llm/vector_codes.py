"""Compress vectors to short codes: product quantisation with ball k-means.

Vectors become integers and are cut into equal parts; every part is replaced by
the index of its nearest codebook entry. Codebooks are learned by k-means in
integer arithmetic, so results do not depend on how rows are spread.

A round starts from each part's entry of the round before. The parts of an
entry form a ball around it, and by the triangle inequality

* an entry further from the ball's centre than twice its radius is nearest to
  none of its parts, so only the others are its neighbours;
* parts nearer to the centre than half the way to the first neighbour form the
  ball's stable core and keep their entry without another distance;
* the rest lie in rings, by how many neighbours are near enough to matter, and
  are compared with just those.

The driver holds the codebooks alone: entries times vector length integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.sources.storage import write_out

PARTS = 8
ENTRIES = 16
ROUNDS = 6
# Components are multiplied by this and rounded down.
SCALE = 4096
# Larger components could overflow the 64-bit sums of squares.
LARGEST = 2.0 ** 15
# Components handled at once in a task.
BLOCK_COMPONENTS = 2_000_000


@dataclass
class Codebooks:
    """Entries by part: an integer array of shape (parts, entries, part length)."""

    entries: np.ndarray

    def as_text(self) -> str:
        """All components by part, entry and position, comma-joined."""
        return ",".join(map(str, self.entries.ravel().tolist()))


def nearest(points: np.ndarray, own: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest entry (the lower index on a tie) and its squared distance.

    ``own`` is any earlier assignment; the better it fits, the less is computed.
    """
    gaps = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
    codes, errors = own.copy(), np.zeros(len(points), np.int64)
    for centre in np.unique(own):
        members = np.flatnonzero(own == centre)
        distance = ((points[members] - entries[centre]) ** 2).sum(axis=1)
        others = np.argsort(gaps[centre], kind="stable")
        # Squared distances throughout: half the gap reaches a point if gap <= 4 * distance.
        neighbours = others[(others != centre) & (gaps[centre][others] <= 4 * distance.max())]
        ring = np.searchsorted(gaps[centre][neighbours], 4 * distance, side="right")
        outermost = np.argsort(-ring, kind="stable")
        members, best, ring = members[outermost], distance[outermost], ring[outermost]
        code = np.full(len(members), centre)
        for at, entry in enumerate(neighbours):
            reached = np.searchsorted(-ring, -at, side="left")
            found = ((points[members[:reached]] - entries[entry]) ** 2).sum(axis=1)
            better = (found < best[:reached]) | ((found == best[:reached]) & (entry < code[:reached]))
            code[:reached][better], best[:reached][better] = entry, found[better]
        codes[members], errors[members] = code, best
    return codes, errors


def _assign(numbers: np.ndarray, codes: np.ndarray, books: Codebooks) -> tuple[np.ndarray, np.ndarray]:
    """New codes of every vector's parts, and the squared distances summed over parts."""
    parts, _, width = books.entries.shape
    found, errors = np.empty_like(codes), np.zeros(len(numbers), np.int64)
    for part in range(parts):
        points = numbers[:, part * width:(part + 1) * width]
        found[:, part], error = nearest(points, codes[:, part].astype(np.int64), books.entries[part])
        errors += error
    return found, errors


def _totals(numbers: np.ndarray, codes: np.ndarray, books: Codebooks) -> np.ndarray:
    """For every part and entry: how many parts it has, then their component sums."""
    parts, entries, width = books.entries.shape
    totals = np.zeros((parts, entries, width + 1), np.int64)
    for part in range(parts):
        order = np.argsort(codes[:, part], kind="stable")
        used, starts, counts = np.unique(codes[order, part], return_index=True, return_counts=True)
        totals[part, used, 0] = counts
        totals[part, used, 1:] = np.add.reduceat(numbers[order, part * width:(part + 1) * width], starts, axis=0)
    return totals.ravel()


def _usable(vectors: DataFrame, column: str) -> DataFrame:
    broken = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col(column).isNotNull() & (F.size(column) > 0) & ~broken)


def _as_integers(vectors: pa.Array, length: int) -> np.ndarray:
    components = np.asarray(vectors.flatten(), np.float64).reshape(-1, length)
    if len(components) and np.abs(components).max() > LARGEST:
        raise ValueError(f"vector components must lie between -{LARGEST:.0f} and {LARGEST:.0f}")
    return np.floor(components * SCALE).astype(np.int64)


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, Codebooks]:
    """Codes of all vectors, and the codebooks that decode them.

    ``vectors`` needs vec_id, embedding (an array of numbers) and label; other
    columns are ignored. Returns vec_id, label, code (two hexadecimal digits a
    part) and error (squared distance to the decoded vector, in integer units).

    A vector that is null, empty, or holds a null or non-finite component is
    left out, as is one of another length than that of the smallest vec_id left;
    that length must be a multiple of ``parts``. The codebooks start from the
    ``entries`` smallest vec_ids, or all if there are fewer; repeated rows count
    as often as they occur. An empty table gives no codes and empty codebooks.
    """
    if not 1 <= entries <= 256:
        raise ValueError("entries must be between 1 and 256")
    usable = _usable(vectors.select("vec_id", "embedding", "label"), "embedding")
    smallest = usable.orderBy("vec_id", "embedding").limit(1).select(F.size("embedding")).collect()
    length = smallest[0][0] if smallest else 0
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    schema = usable.select("vec_id", "label").schema
    coded = schema.add("code", "string").add("error", "long")
    if not length:
        return vectors.sparkSession.createDataFrame([], coded), Codebooks(np.zeros((parts, 0, 0), np.int64))
    usable = usable.where(F.size("embedding") == length)
    first = usable.orderBy("vec_id", "embedding").limit(entries).select("embedding").toArrow()["embedding"]
    start = _as_integers(first.combine_chunks(), length)
    books = Codebooks(start.reshape(len(start), parts, -1).transpose(1, 0, 2))

    arrow = usable.select("vec_id", "label").limit(0).toArrow().schema
    block = pa.schema([("ids", pa.list_(arrow.field("vec_id").type)), ("labels", pa.list_(arrow.field("label").type)),
                       ("numbers", pa.binary()), ("codes", pa.binary()), ("totals", pa.list_(pa.int64()))])
    id_type, label_type = (usable.schema[name].dataType.simpleString() for name in ("vec_id", "label"))
    rows = f"ids array<{id_type}>, labels array<{label_type}>, numbers binary, codes binary, totals array<long>"

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = max(1, BLOCK_COMPONENTS // length)
        for batch in (b.slice(at, size) for b in batches for at in range(0, b.num_rows, size)):
            numbers = _as_integers(batch.column(1), length)
            codes = np.zeros((len(numbers), parts), np.uint8)
            yield pa.RecordBatch.from_pylist([{
                "ids": batch.column(0), "labels": batch.column(2), "numbers": numbers.astype(np.int32).tobytes(),
                "codes": codes.tobytes(), "totals": []}], schema=block)

    def unpack(row: dict) -> tuple[np.ndarray, np.ndarray]:
        return (np.frombuffer(row["numbers"], np.int32).reshape(-1, length).astype(np.int64),
                np.frombuffer(row["codes"], np.uint8).reshape(-1, parts))

    def next_round(books: Codebooks):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (b.slice(at, 1) for b in batches for at in range(b.num_rows)):
                numbers, codes = unpack({name: batch.column(name)[0].as_py() for name in ("numbers", "codes")})
                codes, _ = _assign(numbers, codes, books)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids"), batch.column("labels"), batch.column("numbers"), pa.array([codes.tobytes()], pa.binary()),
                     pa.array([_totals(numbers, codes, books)], pa.list_(pa.int64()))], schema=block)
        return run

    # A lost block is computed again from the vectors: every step is row by row, with fixed codebooks.
    state = usable.select("vec_id", "embedding", "label").mapInArrow(blocks, rows)
    held = []
    for _ in range(rounds):
        state = state.mapInArrow(next_round(books), rows).persist(StorageLevel.MEMORY_AND_DISK)
        held.append(state)
        totals = np.zeros(books.entries.size + books.entries.shape[0] * books.entries.shape[1], np.int64)
        summed = state.select(F.posexplode("totals").alias("at", "n")).groupBy("at").agg(F.sum("n").alias("n"))
        for row in summed.collect():
            totals[row["at"]] = row["n"]
        totals = totals.reshape(*books.entries.shape[:2], -1)
        counts = totals[:, :, :1]
        books = Codebooks(np.where(counts > 0, totals[:, :, 1:] // np.maximum(counts, 1), books.entries))
        if len(held) > 1:
            held.pop(0).unpersist()

    def finish(batches: Iterator[pa.RecordBatch], books: Codebooks = books) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 1) for b in batches for at in range(b.num_rows)):
            codes, errors = _assign(*unpack({name: batch.column(name)[0].as_py() for name in ("numbers", "codes")}), books)
            yield pa.RecordBatch.from_arrays(
                [batch.column("ids").flatten(), batch.column("labels").flatten(),
                 pa.array([code.tobytes().hex() for code in codes]), pa.array(errors)], names=coded.names)

    result = write_out(state.mapInArrow(finish, coded), "vector-codes")
    for state in held:
        state.unpersist()
    return result, books


def label_errors(coded: DataFrame) -> DataFrame:
    """(label, label_error): errors summed over equal labels; null is a label of its own."""
    return coded.groupBy("label").agg(F.sum("error").alias("label_error"))
