"""Quality rules: a table of thresholds compiled into one Spark projection.

Every figure is a built-in expression over the whole text; the rules are data,
so a corpus can swap in its own table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.columns import let, words

# Very frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "be", "to", "of", "and", "that", "have", "with", "in", "is", "it", "for", "was", "on", "a",
    "der", "die", "das", "und", "ist", "nicht", "von", "zu", "den", "ein", "eine", "mit", "auf", "für", "im",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "est", "que", "en", "dans", "pour", "qui",
    "el", "los", "las", "del", "y", "por", "con", "una", "para", "se", "no", "es", "lo", "al", "su",
)
WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """Keep a text only if ``lowest <= figure <= highest``; a null bound is open.

    ``from_words`` exempts texts with fewer words, for ratios that mean little
    in a short text.
    """

    figure: str
    lowest: float | None = None
    highest: float | None = None
    from_words: int = 0


# Length, symbol, stop-word and line ratios.
RULES = (
    Rule("n_words", lowest=10),
    Rule("repeat_ratio", highest=0.2),
    Rule("mean_word_chars", lowest=2, highest=15),
    Rule("symbol_ratio", highest=0.1),
    Rule("stop_word_ratio", lowest=0.02, from_words=50),
    Rule("dup_line_ratio", highest=0.3),
)


def _repeated_words(tokens: Column) -> Column:
    """Words inside a window of WINDOW words that occurs at least twice in the text."""
    windows = F.when(F.size(tokens) >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size(tokens) - (WINDOW - 1)),
        lambda at: F.struct(F.xxhash64(F.slice(tokens, at, WINDOW)).alias("key"), at.alias("at"))))

    def covered(starts: Column) -> Column:
        # Each repeated window adds its words up to where the next one begins.
        return F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(1).alias("free")), lambda acc, at: F.struct(
            (acc["n"] + at + WINDOW - F.greatest(at, acc["free"])).alias("n"), (at + WINDOW).alias("free")))["n"]

    def repeated(ordered: Column) -> Column:
        same = lambda i, j: F.get(ordered, i)["key"] == F.get(ordered, j)["key"]
        twice = F.filter(ordered, lambda w, i: F.coalesce(same(i, i - 1), F.lit(False)) | F.coalesce(same(i, i + 1), F.lit(False)))
        return covered(F.array_sort(F.transform(twice, lambda w: w["at"])))

    return F.coalesce(let(F.sort_array(windows), repeated), F.lit(0))


def text_figures(docs: DataFrame) -> DataFrame:
    """The figures that rules may name, beside doc_id, for every whole text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = docs.select(
        F.col("doc_id"),
        words(text).alias("tokens"),
        F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    figures = counted.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_words"),
        F.char_length(F.array_join("tokens", "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace(F.array_join("tokens", ""), r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("tokens")).cast("long").alias("n_repeat_words"),
        F.size(F.filter(F.split(F.lower(F.array_join("tokens", " ")), r"[^\p{L}]+"),
                        lambda w: w.isin(*STOP_WORDS))).cast("long").alias("n_stop_words"))
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return figures.select(
        "*",
        share("word_chars", "n_words").alias("mean_word_chars"),
        share("n_symbols", "word_chars").alias("symbol_ratio"),
        share("n_stop_words", "n_words").alias("stop_word_ratio"),
        share("n_dup_lines", "n_lines").alias("dup_line_ratio"),
        share("n_repeat_words", "n_words").alias("repeat_ratio"))


def failing(rule: Rule) -> Column:
    """Whether a row of figures breaks a rule."""
    value = F.col(rule.figure)
    broken = F.lit(False)
    if rule.lowest is not None:
        broken = broken | (value < rule.lowest)
    if rule.highest is not None:
        broken = broken | (value > rule.highest)
    return broken & (F.col("n_words") >= rule.from_words)


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Figures, the names of the broken rules and the verdict for every document.

    ``docs`` needs doc_id and text; other columns are ignored. One row per input
    row. A null, empty or blank text has no words, so every count is 0 and a
    lower bound on words rejects it. A table with no rules keeps everything.
    """
    broken = F.array_compact(F.array(*[F.when(failing(r), F.lit(r.figure)) for r in rules])) if rules \
        else F.array().cast("array<string>")
    return text_figures(docs).withColumn("broken_rules", broken).withColumn("kept", F.size("broken_rules") == 0)
