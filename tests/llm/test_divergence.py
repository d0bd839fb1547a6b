"""The source audit against a plain version in exact integers."""

import random
import re
from collections import Counter, defaultdict

from linkrank.llm import divergence

DOCS = "doc_id long, text string, lang string, source string, term string, n long, value double"


def plain_audit(docs, least, top):
    docs = [tuple(x or "" for x in d) for d in docs]
    found = [Counter(re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))) for t, _, _ in docs]
    holders, counts = defaultdict(Counter), defaultdict(Counter)
    for (_, lang, source), terms in zip(docs, found):
        holders[lang].update(terms.keys())
        counts[lang, source].update(terms)
    rows = []
    for lang in {l for _, l, _ in docs}:
        kept = [t for t, n in holders[lang].items() if n >= least]
        sources = sorted({s for _, l, s in docs if l == lang})
        whole = Counter()
        for s in sources:
            whole.update(counts[lang, s])

        def shares(of):
            total = sum(of[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 1_000_000_000 * (of[t] + 2) // total for t in kept}

        p = {s: shares(counts[lang, s]) for s in sources}
        q = shares(whole)
        f = lambda a, b: (a - b) ** 2 // (a + b)
        for s in sources:
            pairs = [(-sum(f(p[s][t], p[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-f(p[s][t], q[t]), t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            rows += [(lang, s, "pair", item.decode(), -v, at) for at, (v, item) in enumerate(sorted(pairs), 1)]
            rows += [(lang, s, "term", item.decode(), -v, at) for at, (v, item) in enumerate(sorted(terms)[:top], 1)]
    return sorted(rows)


def test_audit_matches_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(divergence, "HELD_TERMS", 50)
    monkeypatch.setattr(divergence, "BLOCK", 40)
    rng = random.Random(7)
    words = ["the", "The", "river", "ÉTÉ", "été", "naïve", "\U0001f600", "￮", "a1b", "x-y", "don't"] + [f"w{chr(97 + i)}" for i in range(26)]
    docs = [(" ".join(rng.choice(words[:10 + 6 * (i % 5)]) for _ in range(rng.randrange(30))), rng.choice(["en", "fr", None, ""]), f"s{i % 5}")
            for i in range(400)]
    docs += [(None, "en", "s1"), ("", "en", "empty"), (None, None, None), ("only one here", "xx", "a"), ("twice", "xx", "b"), ("x", "xx", None)]
    docs += docs[:20]
    table = spark.createDataFrame([(i, *d, "clash", 1, 0.5) for i, d in enumerate(docs)], DOCS)
    got = sorted(tuple(r) for r in divergence.audit_sources(table).collect())
    assert got == plain_audit(docs, 10, 10)
    assert {r[2] for r in got} == {"pair", "term"}


def test_shares_stay_exact_for_very_large_counts(spark):
    count, total, kept = 3_456_789_012_345, 98_765_432_109_876, 1_234_567
    row = spark.range(1).select(divergence.share(*[divergence.F.lit(x).cast("long") for x in (count, total, kept)])).first()
    assert row[0] == 1 + 1_000_000_000 * (count + 2) // (total + 2 * kept)


def test_an_empty_table_has_no_differences(spark):
    assert divergence.audit_sources(spark.createDataFrame([], DOCS)).collect() == []
