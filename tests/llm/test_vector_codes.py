"""Vector codes against plain k-means in integers."""

from math import floor, inf, nan

import numpy as np
import pytest

from linkrank.llm import vector_codes

VECTORS = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(vectors, parts, entries, rounds):
    """Full k-means over every part: {vec_id: (code, error)} and the codebooks."""
    numbers = {i: [floor(4096 * x) for x in v] for i, v in sorted(vectors.items())}
    width = len(next(iter(numbers.values()))) // parts
    cut = {i: [n[p * width:(p + 1) * width] for p in range(parts)] for i, n in numbers.items()}
    books = [[cut[i][p] for i in list(cut)[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))

    def assign(part, point):
        return min((distance(point, entry), at) for at, entry in enumerate(books[part]))

    for _ in range(rounds):
        for p in range(parts):
            held = [[] for _ in books[p]]
            for point in cut.values():
                held[assign(p, point[p])[1]].append(point[p])
            books[p] = [[sum(c) // len(group) for c in zip(*group)] if group else entry for group, entry in zip(held, books[p])]
    found = {i: [assign(p, point[p]) for p in range(parts)] for i, point in cut.items()}
    return {i: ("".join(f"{at:02x}" for _, at in f), sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.mark.parametrize("seed, spread, entries", [(1, 0.3, 16), (2, 0.0008, 16), (3, 0.3, 40)])
def test_codes_match_plain_k_means(spark, monkeypatch, seed, spread, entries):
    # A small spread gives many ties and equal entries.
    monkeypatch.setattr(vector_codes, "BLOCK_COMPONENTS", 320)
    rng = np.random.default_rng(seed)
    points = rng.normal(0, spread, (150, 32)).astype(np.float32)
    vectors = {int(i): p.tolist() for i, p in zip(rng.permutation(150), points)}
    odd = [(900, None, 1, ""), (901, [None] * 32, 1, ""), (902, [nan] + [0.0] * 31, 1, ""), (903, [inf] + [0.0] * 31, 1, ""),
           (904, [], 1, ""), (905, [0.5] * 8, 1, ""), (-1, None, None, None)]
    table = spark.createDataFrame([(i, v, i % 3 or None, "clash") for i, v in vectors.items()] + odd, VECTORS)
    coded, books = vector_codes.compress(table, 8, entries)
    expected, plain_books = plain_codes(vectors, 8, entries, 6)
    assert books.entries.tolist() == plain_books
    rows = coded.collect()
    assert {r.vec_id: (r.code, r.error) for r in rows} == expected and len(rows) == 150
    labels = {r.label: r.label_error for r in vector_codes.label_errors(coded).collect()}
    assert labels == {k: sum(e for i, (_, e) in expected.items() if (i % 3 or None) == k) for k in (None, 1, 2)}


def test_few_repeated_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.25] * 8, 1, ""), (1, [0.25] * 8, 1, ""), (2, [0.5] * 8, None, "")], VECTORS)
    coded, books = vector_codes.compress(table)
    assert sorted((r.vec_id, r.code, r.error) for r in coded.collect()) == [(1, "00" * 8, 0), (1, "00" * 8, 0), (2, "02" * 8, 0)]
    assert books.entries.shape == (8, 3, 1)
    coded, books = vector_codes.compress(table.limit(0))
    assert coded.collect() == [] and books.as_text() == ""
