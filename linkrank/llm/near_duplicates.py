"""N-gram Jaccard join: which texts share at least three quarters of their shingles.

The join is exact. It works on a token-group matrix: texts that look alike are
put into groups, the matrix holds which shingles occur in which group, and a
text is compared with a group's members only if it shares enough shingles with
the group as a whole. Texts that links join already need no further comparison, so
thousands of copies cost about as much per text as a few.

Steps:

1. Profile: every text's shingle set, as its size and a 64-bit key. Texts with
   equal sets form a class and are one item from here on.
2. Shingles: sets are dealt out by shingle, and those that occur in one class
   only are dropped; they cannot be shared.
3. Prefix: of each class, rarest shingles first, only as many are kept as any
   class it links to must share LEAST_HITS of. Most classes keep none.
4. Groups: classes that share their commonest prefix shingle are compared in
   blocks of bounded size. Those that links join become a group, and so do those
   that stay apart but look alike.
5. Matrix: a class and another group that share enough prefix shingles are
   compared, block by block.
6. Components of the links found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.memory import keep_only
from linkrank.operators.components import components
from linkrank.sources.storage import materialize, scratch_path

SHINGLE_WORDS = 5
# Similarity, in percent, from which two texts are linked.
PERCENT = 75
# Prefix shingles that linked classes share at least.
LEAST_HITS = 3
# Classes compared with each other in one piece of work.
BLOCK = 256
DEALS = 3
# Shingles sorted at once where they are dealt out.
BUCKET_SHINGLES = 2_000_000
# Texts packed together there: few enough for a worker's memory, and their numbers take two bytes.
OWNERS = 1 << 12

_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles.

    A-Z count as a-z, and words lie between ASCII white space. A text with fewer
    than SHINGLE_WORDS words has all of them as its one shingle, one without
    words has none.
    """
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    if not width:
        return hashes
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ hashes[i:len(words) - width + 1 + i]) * _MIX
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit key of a shingle set; two different sets share one with probability 2**-64."""
    return int(np.uint64(xxhash.xxh64_intdigest(shingles.tobytes())).view(np.int64))


def profile(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and the set's key (null for an empty set) of every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Nothing is remembered here, and what another operator kept would be in the way.
        keep_only(profile, lambda: None)
        for batch in batches:
            sets = [shingle_set(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([set_key(s) if len(s) else None for s in sets], pa.int64())], names=["doc_id", "n_shingles", "class"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(run, "doc_id long, n_shingles long, class long"))


def _deal_out(docs: DataFrame, buckets: int) -> DataFrame:
    """Every text's shingles by bucket: packed arrays, so that a shuffle moves few bytes for each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, OWNERS) for b in batches for at in range(0, b.num_rows, OWNERS)):
            sets = [s for s in (shingle_set(text.as_py()) for text in batch.column(0)) if len(s)]
            if not sets:
                continue
            sizes = np.array([len(s) for s in sets], np.int32)
            keys = np.array([set_key(s) for s in sets], np.int64)
            _, first = np.unique(keys, return_index=True)
            kept = np.isin(np.arange(len(sets)), first)
            shingles = np.concatenate([s for s, keep in zip(sets, kept) if keep])
            owner = np.repeat(np.arange(len(first), dtype=np.uint32), sizes[kept])
            keys, sizes = keys[kept], sizes[kept]
            bucket = shingles % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            found, starts = np.unique(bucket[order], return_index=True)
            rows = []
            for b, part in zip(found, np.split(order, starts[1:])):
                owners, index = np.unique(owner[part], return_inverse=True)
                rows.append((int(b), shingles[part].tobytes(), index.astype(np.uint16).tobytes(),
                             keys[owners].tobytes(), sizes[owners].tobytes()))
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), *[pa.array(c, pa.binary()) for c in columns[1:]]],
                names=["bucket", "shingles", "owners", "classes", "sizes"])

    return docs.select("text").mapInArrow(run, "bucket long, shingles binary, owners binary, classes binary, sizes binary")


def _buffers(column: pa.ChunkedArray) -> Iterator[pa.Buffer]:
    """The bytes of each value of a binary column, not copied."""
    return (value.as_buffer() for chunk in column.chunks for value in chunk)


def _repeated(values: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    ordered = np.sort(values)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    del ordered
    if not len(again):
        return np.zeros(len(values), bool)
    found = np.empty(len(values), bool)
    for at in range(0, len(values), 1 << 16):
        part = values[at:at + (1 << 16)]
        found[at:at + len(part)] = again[np.minimum(np.searchsorted(again, part), len(again) - 1)] == part
    return found


def _shared_in_bucket(table: pa.Table) -> pa.Table:
    """(class, size, shingle, n) of a bucket's packed arrays, for every shingle that occurs in n > 1 classes."""
    # A shingle is held with the place of its class in the bucket's list of classes, so it takes 12 bytes.
    counts = [len(value) // 8 for value in _buffers(table["shingles"])]
    shingle, of = np.empty(sum(counts), np.int64), np.empty(sum(counts), np.uint32)
    at = known = 0
    for n, shingles, owners, classes in zip(counts, *(_buffers(table[c]) for c in ("shingles", "owners", "classes"))):
        shingle[at:at + n] = np.frombuffer(shingles, np.int64)
        of[at:at + n] = np.frombuffer(owners, np.uint16)
        of[at:at + n] += np.uint32(known)
        at, known = at + n, known + len(classes) // 8
    every_class, every_size = (np.concatenate([np.frombuffer(value, kind) for value in _buffers(table[c])])
                               for c, kind in (("classes", np.int64), ("sizes", np.int32)))
    del table
    # Most shingles occur once and go before anything else is sorted.
    repeated = _repeated(shingle)
    shingle, of = shingle[repeated], of[repeated]
    classes, sizes = every_class[of], every_size[of]
    order = np.lexsort((classes, shingle))
    shingle, classes, sizes = shingle[order], classes[order], sizes[order]
    # Copies of a text bring the same class again.
    new = np.ones(len(shingle), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (classes[1:] != classes[:-1])
    shingle, classes, sizes = shingle[new], classes[new], sizes[new]
    _, index, n = np.unique(shingle, return_inverse=True, return_counts=True)
    many = n[index] > 1
    return pa.table({"class": classes[many], "size": sizes[many], "shingle": shingle[many], "n": n[index][many].astype(np.int32)})


def shared_shingles(docs: DataFrame, buckets: int) -> DataFrame:
    """(class, size, shingle, n) for every shingle that occurs in n > 1 classes."""
    return (_deal_out(docs, buckets).groupBy("bucket")
            .applyInArrow(_shared_in_bucket, "class long, size int, shingle long, n int"))


def least_shared(size: Column) -> Column:
    """Shingles that a set of this size shares with any set it links to."""
    return F.ceil(size * PERCENT / 100).cast("int")


def hits_needed(size: Column) -> Column:
    return F.least(F.lit(LEAST_HITS), least_shared(size))


def candidates(shared: DataFrame) -> DataFrame:
    """Classes that may link to others: size, all their shared shingles, and the prefix.

    If two sets share at least k shingles, then in any common order of all
    shingles the first (size - k + h) of each have h in common. Rare ones come
    first; those that no other class has come before them all.
    """
    own = shared.groupBy("class", "size").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("shared"))
    room = F.col("size") - least_shared(F.col("size")) + hits_needed(F.col("size")) - (F.col("size") - F.size("shared"))
    return (own.withColumn("room", room).where(F.col("room") >= hits_needed(F.col("size")))
            .select("class", "size", F.transform("shared", lambda s: s["shingle"]).alias("shingles"),
                    F.slice("shared", F.lit(1), F.col("room")).alias("prefix")))


def linked(a: list[np.ndarray], a_sizes: np.ndarray, b: list[np.ndarray], b_sizes: np.ndarray) -> np.ndarray:
    """Which sets of one list link to which of the other, as a matrix.

    Sets hold at least all shingles they share; sizes are those of the whole sets.
    """
    common = np.zeros((len(a), len(b)), np.float32)
    _, index = np.unique(np.concatenate([*a, *b]), return_inverse=True)
    rows = np.repeat(np.arange(len(a) + len(b)), [len(s) for s in (*a, *b)])
    order = np.argsort(index, kind="stable")
    index, rows = index[order], rows[order]
    step = 8192
    for start in range(0, int(index[-1]) + 1 if len(index) else 0, step):
        lo, hi = np.searchsorted(index, (start, start + step))
        holds = np.zeros((len(a) + len(b), step), np.float32)
        holds[rows[lo:hi], index[lo:hi] - start] = 1
        common += holds[:len(a)] @ holds[len(a):].T
    union = a_sizes[:, None].astype(np.int64) + b_sizes[None, :] - common.astype(np.int64)
    return (100 * common.astype(np.int64) >= PERCENT * union)


def _sets(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.asarray(value.values) for chunk in column.chunks for value in chunk]


def _inside_blocks(items: DataFrame) -> DataFrame:
    """Links among the classes of each (label, deal, block): enough of them to join all that are connected there."""
    def run(table: pa.Table) -> pa.Table:
        classes, sizes, sets = table["class"].to_numpy(), table["size"].to_numpy(), _sets(table["shingles"])
        links = linked(sets, sizes, sets, sizes)
        group = np.full(len(classes), -1)
        for at in range(len(classes)):
            if group[at] < 0:
                group[at], reached = at, [at]
                while reached:
                    fresh = np.flatnonzero(links[reached.pop()] & (group < 0))
                    group[fresh] = at
                    reached += fresh.tolist()
        return pa.table({"a": classes, "b": classes[group]})

    return items.select("label", "deal", "block", "class", "size", "shingles").groupBy("label", "deal", "block").applyInArrow(run, "a long, b long")


def _open_groups(queries: DataFrame, members: DataFrame) -> DataFrame:
    """Links from each query class to the group block it is dealt to, one for each component there."""
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple[int, int]] = []
        if left.num_rows and right.num_rows:
            classes, parts = left["class"].to_numpy(), right["component"].to_numpy()
            b, b_sizes = _sets(right["shingles"]), right["size"].to_numpy()
            a, a_sizes = _sets(left["shingles"]), left["size"].to_numpy()
            for at in range(0, len(a), BLOCK):
                links = linked(a[at:at + BLOCK], a_sizes[at:at + BLOCK], b, b_sizes)
                found += {(int(classes[at + i]), int(parts[j])) for i, j in zip(*np.nonzero(links))}
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([y for _, y in found], pa.int64())})

    keys = ["group", "block", "part"]
    return queries.groupBy(*keys).cogroup(members.groupBy(*keys)).applyInArrow(run, "a long, b long")


def _part(key: str, count: Column, of: int) -> Column:
    """Which of the parts of at most about ``of`` rows a key belongs to."""
    return F.pmod(F.xxhash64(key), F.ceil(count / of))


def class_links(items: DataFrame) -> DataFrame:
    """Links that join all classes that are connected: (a, b), also (a, a) for a class alone in its block."""
    prefix = materialize(items.select("class", "size", F.explode("prefix").alias("p")).select(
        "class", "size", "p.shingle", "p.n"))
    # Classes alike share their commonest prefix shingle, hence its smallest class.
    smallest = prefix.groupBy("shingle").agg(F.min("class").alias("smallest"))
    labels = materialize(prefix.join(smallest, "shingle").groupBy("class").agg(F.max_by("smallest", F.struct("n", "shingle")).alias("label")))
    counts = labels.groupBy("label").agg(F.count("*").alias("count"))
    # Several deals of a large group's classes into blocks join what one deal leaves apart.
    deals = F.explode(F.when(F.col("count") > BLOCK // 2, F.sequence(F.lit(1), F.lit(DEALS))).otherwise(F.array(F.lit(1))))
    blocks = labels.join(counts, "label").withColumn("deal", deals).select(
        "class", "label", "deal", F.pmod(F.xxhash64("class", "deal"), F.ceil(F.col("count") * 2 / BLOCK)).alias("block"))
    inside = materialize(_inside_blocks(items.join(blocks, "class")))

    # Large components are groups; what is left of a label, linked or not, is one group too.
    found = materialize(components(inside).toDF("class", "component"))
    together = found.groupBy("component").agg(F.count("*").alias("count"))
    sorted_out = found.join(together, "component").join(labels.join(counts.withColumnRenamed("count", "alike"), "label"), "class")
    rest = F.col("count") < BLOCK // 8
    groups = materialize(sorted_out.select(
        "class", "component", F.when(rest, F.xxhash64("label", F.lit("rest"))).otherwise(F.col("component")).alias("group"),
        (rest & (F.col("alike") > BLOCK // 2)).alias("inside")))
    group_sizes = groups.groupBy("group").agg(F.count("*").alias("members"))
    sized = groups.join(group_sizes, "group")
    matrix = prefix.join(sized, "class")
    columns = matrix.select("shingle", F.struct("members", "group").alias("other")).distinct()
    # Two groups are compared once, by the classes of the smaller one. A rest that did not fit
    # into one block is compared with itself as well.
    hits = (matrix.withColumn("own", F.struct("members", "group")).join(columns, "shingle").where("own < other or (inside and own = other)")
            .groupBy("class", "size", F.col("other.group").alias("group"), F.col("other.members").alias("members"))
            .agg(F.count("*").alias("hits")).where(F.col("hits") >= hits_needed(F.col("size"))))
    asked = materialize(hits.select("class", "group", "members"))
    load = asked.groupBy("group").agg(F.count("*").alias("queries"))

    every = lambda n, of: F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(n / of) - 1))
    queries = (asked.join(load, "group")
               .select("class", "group", _part("class", F.col("queries"), 4 * BLOCK).alias("part"), every(F.col("members"), BLOCK).alias("block"))
               .join(items.select("class", "size", "shingles"), "class"))
    members = (sized.join(load, "group")
               .select("class", "component", "group", _part("class", F.col("members"), BLOCK).alias("block"), every(F.col("queries"), 4 * BLOCK).alias("part"))
               .join(items.select("class", "size", "shingles"), "class"))
    return inside.unionAll(_open_groups(queries, members))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    ``docs`` needs doc_id (unique, not null) and text; other columns are ignored.
    Documents are linked when their shingle sets have a Jaccard similarity of
    PERCENT or more; component_id is the smallest doc_id that links lead to. A
    null, empty or blank text has no shingles and is linked with nothing.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "shingle-profiles")
    profile(docs).write.parquet(path)
    profiles = spark.read.parquet(path)
    total = profiles.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // BUCKET_SHINGLES + 1)

    path = scratch_path(spark, "shingle-candidates")
    candidates(shared_shingles(docs, buckets)).write.parquet(path)
    joined = components(class_links(spark.read.parquet(path))).toDF("class", "_component")

    classes = profiles.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("_first"))
    classes = classes.join(joined, "class", "left").withColumn("_component", F.coalesce("_component", "class"))
    firsts = classes.groupBy("_component").agg(F.min("_first").alias("component_id"))
    named = classes.join(firsts, "_component").select("class", "component_id")
    return profiles.join(named, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
