"""SimHash fingerprints, anchors and components against plain versions."""

import re

import numpy as np
import xxhash

from linkrank.llm import simhash


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """By document: the smallest document reachable over fingerprints that differ in at most three bits."""
    found = {}
    for start in sorted(prints):
        if start in found:
            continue
        found[start], reached = start, [start]
        while reached:
            at = reached.pop()
            for other in prints:
                if other not in found and (prints[at] ^ prints[other]).bit_count() <= 3:
                    found[other] = start
                    reached.append(other)
    return found


def test_every_close_pair_shares_an_anchor():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**64, 400, np.uint64, endpoint=False)
    for bits in range(4):
        other = base.copy()
        for row in range(len(other)):
            for bit in rng.choice(64, bits, replace=False):
                other[row] ^= np.uint64(1) << np.uint64(bit)
        (at, a), (to, b) = simhash.anchors(base), simhash.anchors(other)
        shared = {(i, x) for i, x in zip(at.tolist(), a.tolist())} & {(i, x) for i, x in zip(to.tolist(), b.tolist())}
        assert {i for i, _ in shared} == set(range(len(base)))


def test_components_match_a_plain_search(spark):
    rng = np.random.default_rng(5)
    words = np.array("the river runs under an old bridge and turns north of town where boats wait for rain".split())
    texts = [None, "", " \n\t ", "one", "One", "a b", "é́ \U0001f600 naïve", "A\x1cb c d", "x " * 70_000]
    for _ in range(25):
        base = rng.choice(words, 120)
        for _ in range(6):
            copy = base.copy()
            copy[rng.integers(120)] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += texts[10:14]
    docs = spark.createDataFrame([(i * 7 % 1000, t, "clash", i) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string, node int")
    rows = simhash.simhash_duplicates(docs).collect()
    prints = {i * 7 % 1000: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert len(rows) == len(texts)
    assert {r.doc_id: int(r.fingerprint, 16) for r in rows} == prints
    expected = plain_components(prints)
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert len(set(expected.values())) < len(set(prints.values())), "some links join different fingerprints"


def test_crowded_anchors_are_split_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 300)
    rng = np.random.default_rng(9)
    centre = np.uint64(0x0123456789ABCDEF)
    near = {int(centre ^ np.uint64(sum(1 << int(b) for b in rng.choice(24, 4, replace=False)))) for _ in range(400)}
    prints = {i: p for i, p in enumerate(sorted(near))}
    rows = [(i, int(np.uint64(p).view(np.int64))) for i, p in prints.items()]
    links = simhash.fingerprint_links(spark.createDataFrame(rows, "node long, fingerprint long"), 4).collect()
    assert all((prints[a] ^ prints[b]).bit_count() <= 3 for a, b in links)
    groups = {i: i for i in prints}
    for a, b in links:
        old, new = groups[a], groups[b]
        groups = {i: new if g == old else g for i, g in groups.items()}
    expected = plain_components(prints)
    assert len({(groups[i], expected[i]) for i in prints}) == len(set(expected.values())) == len(set(groups.values()))


def test_an_empty_table_has_no_components(spark):
    assert simhash.simhash_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
