"""Near duplicates by SimHash: fingerprints that differ in few bits, found exactly.

Two 64-bit fingerprints with at most three different bits have a 32-bit half in
which at most one bit differs. Each half is looked up among anchors: the words of
a covering code, spread so that every 32-bit value lies within one bit (the
covering radius) of an anchor. A half goes to every anchor within the radius
plus the one differing bit, so it meets any half that close at that half's own
anchor, and fingerprints are compared with those at the same anchor only.

The code is the Hamming code on 31 bits, with one free bit: 2**27 anchors, of
which a half goes to 2 or 17. Equal fingerprints are compared once, and at an
anchor only as many links are returned as join what belongs together, so
thousands of copies neither fill a task nor multiply pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.components import components
from linkrank.sources.storage import broadcast_if_small, write_out

SHINGLE_WORDS = 3
SEED = 42
# Fingerprints that differ in up to this many bits are linked.
BITS = 3
# Rows compared in one piece of work. More are dealt into blocks, and the blocks compared pair by pair.
BUCKET_ROWS = 1_000_000
# Anchors with up to this many fingerprints are compared together, by array operations.
FEW = 32
_SLICE = 1 << 16


def fingerprint(text: str | None) -> int:
    """The SimHash of a text's shingles as an unsigned 64-bit integer.

    A-Z count as a-z and words lie between ASCII white space. A text with fewer
    words than a shingle has all of them as its one shingle; one without words
    has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(SHINGLE_WORDS, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    count = len(words) - width + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", count)
    ones = sum(np.unpackbits(hashes[at:at + _SLICE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
               for at in range(0, count, _SLICE))
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint (a signed long with the same bits) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py()) for text in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def _syndrome(half: np.ndarray) -> np.ndarray:
    """Which anchor neighbourhood a 32-bit value has: 0 for an anchor, else the place of the bit that leads to one."""
    places = np.arange(1, 32, dtype=np.uint32)
    checks = [np.uint32((((places >> i) & 1) << (places - 1)).sum()) for i in range(5)]
    return sum((np.bitwise_count(half & check).astype(np.int64) & 1) << i for i, check in enumerate(checks))


def _steps() -> list[np.ndarray]:
    """By syndrome: all changes of at most two bits that lead to an anchor."""
    single = np.concatenate([np.zeros(1, np.uint32), np.uint32(1) << np.arange(32, dtype=np.uint32)])
    changes = np.unique(single[:, None] | single[None])
    found = _syndrome(changes)
    return [changes[found == syndrome] for syndrome in range(32)]


STEPS = _steps()


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every anchor that each fingerprint goes to: fingerprint indexes, and anchors as integers."""
    at, found = [], []
    for side in range(2):
        half = (prints >> np.uint64(32 * side)).astype(np.uint32)
        syndromes = _syndrome(half)
        for syndrome in np.unique(syndromes):
            rows = np.flatnonzero(syndromes == syndrome)
            words = half[rows][:, None] ^ STEPS[syndrome][None]
            at.append(np.repeat(rows, words.shape[1]))
            found.append(words.ravel().astype(np.int64) | side << 32)
    return np.concatenate(at), np.concatenate(found)


def _close(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= BITS


def _join_many(prints: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links (as indexes) that join all fingerprints connected at one anchor, at most one for each."""
    left = np.arange(len(prints))
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = _close(prints[left], prints[at])
            fresh = left[near].tolist()
            yield from zip(repeat(int(at)), fresh)
            reached += fresh
            left = left[~near]


def links_at_anchors(anchor: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between rows with the same anchor, as two arrays of row indexes."""
    order = np.argsort(anchor, kind="stable")
    _, starts, counts = np.unique(anchor[order], return_index=True, return_counts=True)
    crowded = [order[start:start + n] for start, n in zip(starts[counts > FEW], counts[counts > FEW])]
    rows = order[np.repeat((counts > 1) & (counts <= FEW), counts)]
    a, b = [], []
    for step in range(1, FEW):
        left, right = rows[:-step], rows[step:]
        linked = (anchor[left] == anchor[right]) & _close(prints[left], prints[right])
        a.append(left[linked])
        b.append(right[linked])
    for group in crowded:
        found = np.array(list(_join_many(prints[group])), np.int64).reshape(-1, 2)
        a.append(group[found[:, 0]])
        b.append(group[found[:, 1]])
    return np.concatenate(a), np.concatenate(b)


def fingerprint_links(items: DataFrame, buckets: int) -> DataFrame:
    """(a, b): links that join all items whose fingerprints are connected.

    ``items`` has node (long) and fingerprint, each fingerprint once. Anchors are
    dealt into ``buckets``; one that gets too many rows is split into blocks.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            at, found = anchors(batch.column(1).to_numpy().view(np.uint64))
            yield batch, at, found, (found * np.int64(0x9E3779B1) >> np.int64(20)) % buckets

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, _, bucket in deal(batches):
            found, n = np.unique(bucket, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], names=["bucket", "n"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, at, found, bucket in deal(batches):
            rows = pa.array(at)
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket), pa.array(found), batch.column(0).take(rows), batch.column(1).take(rows)],
                names=["bucket", "anchor", "node", "fingerprint"])

    def compare(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        a, b = links_at_anchors(table["anchor"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64))
        return pa.table({"a": nodes[a], "b": nodes[b]})

    items = items.select("node", "fingerprint")
    sizes = items.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    crowded = sizes.where(F.col("n") > 2 * BUCKET_ROWS).select("bucket", F.ceil(2 * F.col("n") / BUCKET_ROWS).alias("blocks"))
    own = F.pmod(F.xxhash64("fingerprint"), "blocks")
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                        lambda other: F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("low"), F.lit(0).cast("long").alias("high")))
    return (items.mapInArrow(send, "bucket long, anchor long, node long, fingerprint long")
            .join(broadcast_if_small(crowded), "bucket", "left")
            .withColumn("pair", F.explode(F.when(F.col("blocks").isNull(), whole).otherwise(pairs)))
            .select("bucket", "pair", "anchor", "node", "fingerprint")
            .groupBy("bucket", "pair").applyInArrow(compare, "a long, b long"))


def simhash_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id of every document.

    ``docs`` needs doc_id (unique) and text; other columns are ignored. Documents
    are linked when their fingerprints differ in BITS bits or fewer;
    component_id is the smallest doc_id that links lead to. A null, empty or
    blank text has fingerprint 0, which is linked like any other. One row per
    input row; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    profiles = write_out(fingerprints(docs), "simhash-fingerprints")
    # A fingerprint's node is its smallest document, so a component is named by its smallest node.
    items = write_out(profiles.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "simhash-distinct")
    per_item = 2 * sum(len(steps) for steps in STEPS) // len(STEPS)
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), items.count() * per_item // BUCKET_ROWS + 1)
    joined = components(fingerprint_links(items, buckets)).toDF("node", "component_id")
    named = write_out(items.join(joined, "node", "left").select(
        "fingerprint", F.coalesce("component_id", "node").alias("component_id")), "simhash-components")
    return profiles.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
