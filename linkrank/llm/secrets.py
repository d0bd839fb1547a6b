"""Secret scans: known credential forms, and random strings found by their characters.

Three patterns find credentials that announce themselves. What they miss is
found by two character Markov models, one of random strings and one of ordinary
identifiers: a candidate string is a secret when the log-likelihood ratio of
the two says so. Everything is a built-in column expression; positions are code
points, ends exclusive.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.columns import let, running_total, words


@dataclass(frozen=True)
class Pattern:
    """A credential form: matches count when ``group`` has ``least`` characters or more."""

    kind: str
    regex: str
    group: int
    least: int


ASSIGN = Pattern("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8)
ACCESS = Pattern("access", r"AKIA[A-Z0-9]{12,}", 0, 16)
HEX = Pattern("hex", r"[0-9a-f]{32,}", 0, 32)
PATTERNS = (ASSIGN, ACCESS, HEX)
# Candidates for the character models: long strings without spaces.
RANDOM = Pattern("random", r"[A-Za-z0-9+/_=-]{20,}", 0, 20)

# Names whose parts are words, years or other short numbers, or dates.
_PART = "(?:[A-Za-z]?[a-z]{2,}|[A-Z]{2,}|[0-9]{1,4}|(?:19|20)[0-9]{6})"
NAME = f"(?<![A-Za-z0-9+/_=-]){_PART}(?:[_/=-]{_PART})+(?![A-Za-z0-9+/_=-])"

# The models' alphabet; any other character is one further symbol.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
SYMBOLS = len(ALPHABET) + 1
SMOOTHING = 0.5
# Mean log-likelihood ratio per character pair from which a string is a secret.
THRESHOLD = 2.0
# Fewer different characters than this make a ruler or a counter, not a secret.
LEAST_DISTINCT = 8


def _matches(text: Column, pattern: Pattern, group: int = 0) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern.regex), F.lit(group))


def _gaps(text: Column, pattern: Pattern) -> Column:
    return F.split(text, pattern.regex, -1)


def find_spans(text: Column, pattern: Pattern, accept=None) -> Column:
    """Spans of a pattern's leftmost non-overlapping matches that pass its length.

    ``accept`` may name a further test of the matched string. An array of
    (start, end) structs in text order, empty where nothing matches.
    """
    def located(matched: Column) -> Column:
        # Text before, match, text between, match ...: the running total has every border.
        lengths = F.flatten(F.transform(
            _gaps(text, pattern),
            lambda gap, i: F.array(F.char_length(gap).cast("long"),
                                   F.coalesce(F.char_length(F.get(matched, i)), F.lit(0)).cast("long"))))
        return let(running_total(lengths), lambda borders: F.transform(matched, lambda m, i: F.struct(
            borders[i * 2 + 1].alias("start"), borders[i * 2 + 2].alias("end"), m.alias("found"))))

    def passing(spans: Column) -> Column:
        tests = F.filter(spans, lambda s: accept(s["found"])) if accept else spans
        return F.transform(tests, lambda s: F.struct(s["start"], s["end"]))

    def long_enough(spans: Column) -> Column:
        if not pattern.group:
            return spans
        return let(_matches(text, pattern, pattern.group),
                   lambda values: F.filter(spans, lambda s, i: F.char_length(values[i]) >= pattern.least))

    return F.when(text.rlike(pattern.regex), passing(long_enough(let(_matches(text, pattern), located)))) \
        .otherwise(F.array().cast("array<struct<start:bigint,end:bigint>>"))


def replace_matches(text: Column, pattern: Pattern, put, accept=None) -> Column:
    """The text with ``put(match)`` in place of every match that counts."""
    def counts(match: Column, value: Column) -> Column:
        ok = F.char_length(value) >= pattern.least
        return ok & accept(match) if accept else ok

    rebuilt = let(_matches(text, pattern), lambda matched: let(
        _matches(text, pattern, pattern.group), lambda values: F.array_join(F.flatten(F.transform(
            _gaps(text, pattern), lambda gap, i: F.array(gap, F.when(
                i < F.size(matched), F.when(counts(F.get(matched, i), F.get(values, i)), put(F.get(matched, i)))
                .otherwise(F.get(matched, i))).otherwise(F.lit(""))))), "")))
    return F.when(text.rlike(pattern.regex), rebuilt).otherwise(text)


@dataclass(frozen=True)
class CharacterModels:
    """Log-likelihood ratios, random against ordinary, of every pair of symbols."""

    ratios: tuple[float, ...]

    def score(self, value: Column) -> Column:
        """Mean log-likelihood ratio per character pair; above 0 looks random."""
        weights = F.split(F.lit(",".join(f"{r:.4f}" for r in self.ratios)), ",").cast("array<double>")
        symbols = F.transform(F.split(value, ""), lambda c: F.coalesce(
            F.nullif(F.instr(F.lit(ALPHABET), c), F.lit(0)), F.lit(SYMBOLS)) - 1)
        return let(symbols, lambda s: F.aggregate(
            F.sequence(F.lit(1), F.size(s) - 1), F.lit(0.0),
            lambda total, i: total + F.get(weights, s[i - 1] * SYMBOLS + s[i])) / (F.size(s) - 1))

    def is_random(self, value: Column) -> Column:
        """Whether a string is a secret: random, and no long number, ruler or counter."""
        varied = F.size(F.array_distinct(F.split(value, ""))) >= LEAST_DISTINCT
        return value.rlike("[A-Za-z]") & varied & (self.score(value) >= THRESHOLD)


def fit_models(samples: DataFrame) -> CharacterModels:
    """Train both Markov models from labelled strings.

    ``samples`` needs value (string) and is_random (boolean); rows where either
    is null, and values under two characters, teach nothing. Random strings
    have no typical pairs, so their model is smoothed towards even use of all
    characters, that of ordinary ones towards how often each character occurs.
    Without samples of both kinds every ratio is 0 and nothing is found.
    Only the pair counts, at most two per pair of symbols, reach the driver.
    """
    pairs = (samples.where("value is not null and is_random is not null and char_length(value) > 1")
             .select("is_random", F.explode(F.transform(
                 F.sequence(F.lit(1), F.char_length("value") - 1),
                 lambda i: F.translate(F.substr(F.col("value"), i, F.lit(2)), "\n", " "))).alias("pair"))
             .select("is_random", *[F.coalesce(F.nullif(F.instr(F.lit(ALPHABET), F.substring("pair", at, 1)), F.lit(0)),
                                               F.lit(SYMBOLS)).alias(name) for at, name in ((1, "a"), (2, "b"))])
             .groupBy("is_random", "a", "b").count().collect())
    counts = {True: [0.0] * SYMBOLS ** 2, False: [0.0] * SYMBOLS ** 2}
    for row in pairs:
        counts[row.is_random][(row.a - 1) * SYMBOLS + row.b - 1] += row["count"]
    if not any(counts[True]) or not any(counts[False]):
        return CharacterModels((0.0,) * SYMBOLS ** 2)
    even = [1 / SYMBOLS] * SYMBOLS
    usual = [sum(counts[False][b::SYMBOLS]) + SMOOTHING for b in range(SYMBOLS)]
    expected = {True: even, False: [n / sum(usual) for n in usual]}
    logs = {}
    for label, cells in counts.items():
        totals = [sum(cells[a * SYMBOLS:(a + 1) * SYMBOLS]) for a in range(SYMBOLS)]
        logs[label] = [math.log((n + SMOOTHING * SYMBOLS * expected[label][i % SYMBOLS]) / (totals[i // SYMBOLS] + SMOOTHING * SYMBOLS))
                       for i, n in enumerate(cells)]
    return CharacterModels(tuple(r - o for r, o in zip(logs[True], logs[False])))


def _named(a: Column, b: Column) -> Column:
    """Two words as one name, in a style, with a date or number, that depends on the words."""
    pick = F.pmod(F.hash(a, b), F.lit(1 << 20))
    day = F.date_add(F.lit("1990-01-01").cast("date"), (pick % 16000).cast("int"))
    number = (F.pmod(F.hash(b, a), F.lit(1000))).cast("string")
    dated = lambda separator, form: F.concat_ws(separator, a, F.date_format(day, form), b)
    low, high = F.lower(a), F.upper(a)
    styles = [
        F.concat_ws("_", a, b), F.concat_ws("_", low, F.lower(b)), F.concat_ws("_", high, F.upper(b)), F.concat_ws("-", low, F.lower(b)),
        F.concat_ws("/", low, F.lower(b)), F.concat(low, F.initcap(b)), F.concat(F.initcap(a), F.initcap(b)), F.concat_ws("=", low, F.lower(b)),
        dated("_", "yyyyMMdd"), dated("-", "yyyy-MM-dd"), dated("/", "yyyy/MM/dd"), dated("_", "yyyy_MM_dd"),
        F.concat_ws("_", low, number, F.lower(b)), F.concat_ws("-", low, F.concat(F.lower(b), number)), F.concat_ws("_", high, F.concat(F.upper(b), number)),
        F.concat(low, F.lit("="), number)]
    return F.get(F.array(*styles), (F.pmod(F.xxhash64(a, b), F.lit(len(styles)))).cast("int"))


def labelled_strings(docs: DataFrame, secret_docs: int = 50_000, plain_docs: int = 500) -> DataFrame:
    """Labelled samples from a corpus: credential values, and ordinary identifiers.

    The values of the three credential patterns are random strings, and so are
    digests of the texts in base64, as credentials alone are mostly hexadecimal. Ordinary are
    the names found in the texts whose parts are words, numbers or dates, and
    neighbouring words joined as constants, paths, dated files and the like are. Secrets
    are rare and words are not, so about ``secret_docs`` documents are read for
    the former and ``plain_docs`` for the latter, chosen by a hash of their text.
    """
    total = max(1, docs.count())
    text = F.col("text")

    def sample(size: int) -> DataFrame:
        return docs.where(text.isNotNull() & (F.pmod(F.xxhash64(text), F.lit(1 << 20)) <= int(min(1.0, size / total) * (1 << 20))))

    random = F.concat(_matches(text, ASSIGN, 2), _matches(text, ACCESS), _matches(text, HEX))
    plain = F.filter(words(text), lambda w: w.rlike("^[A-Za-z]{3,}$"))
    joined = let(plain, lambda w: F.zip_with(w, F.slice(w, 2, F.size(w)), _named))
    ordinary = F.concat(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(NAME), F.lit(0)), F.filter(joined, lambda n: n.isNotNull()))
    return (sample(secret_docs).select(F.lit(True).alias("is_random"), F.explode(random).alias("value")).where(F.char_length("value") >= 16)
            .unionAll(sample(secret_docs).select(F.lit(True), F.translate(F.base64(F.unhex(F.sha2(text, 512))), "\r\n=", "")))
            .unionAll(sample(plain_docs).select(F.lit(False).alias("is_random"), F.explode(ordinary).alias("value"))))


def scan_secrets(docs: DataFrame, models: CharacterModels) -> DataFrame:
    """Every secret in every whole text, by kind.

    ``docs`` needs doc_id and text; other columns are ignored. Returns doc_id
    and one array of (start, end) spans per kind: assign, access, hex and
    random. Spans of the first three kinds may overlap each other; a random
    string inside one of them is not reported again. One row per input row; a
    null or empty text has no spans.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    blank = lambda match: F.repeat(F.lit(" "), F.char_length(match))
    rest = docs.select("doc_id", text.alias("text"), text.alias("rest"))
    for pattern in PATTERNS:
        rest = rest.withColumn("rest", replace_matches(F.col("rest"), pattern, blank))
    return rest.select("doc_id", *[find_spans(F.col("text"), p).alias(p.kind) for p in PATTERNS],
                       find_spans(F.col("rest"), RANDOM, models.is_random).alias(RANDOM.kind))


def redact_secrets(docs: DataFrame, models: CharacterModels) -> DataFrame:
    """The same documents with every secret replaced by ``<kind>``, n_chars following.

    All columns and rows stay; a text without secrets, and a null text, stay as
    they are.
    """
    out = docs
    for pattern in (*PATTERNS, RANDOM):
        accept = models.is_random if pattern is RANDOM else None
        out = out.withColumn("text", replace_matches(
            F.col("text"), pattern, lambda _, kind=pattern.kind: F.lit(f"<{kind}>"), accept))
    return out.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else out


def list_spans(kinds: list[str]) -> Column:
    """``kind:start:end`` of the named kinds' spans, by start then kind as listed, comma-joined."""
    def tagged(at: int, kind: str) -> Column:
        return F.transform(F.col(kind), lambda s: F.struct(
            s["start"].alias("start"), F.lit(at).alias("at"), F.concat_ws(":", F.lit(kind), s["start"], s["end"]).alias("label")))

    spans = F.concat(*[tagged(at, kind) for at, kind in enumerate(kinds)])
    return F.array_join(F.transform(F.sort_array(spans), lambda s: s["label"]), ",")
