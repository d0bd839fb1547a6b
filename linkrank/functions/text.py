"""Column expressions that read titles and links out of raw wiki markup.

Everything here is a built-in Spark expression evaluated in the JVM; no row
ever passes through Python. Patterns use Java regular expressions, whose ``.``
excludes the line terminators ``\\n``, ``\\r``, U+0085, U+2028 and U+2029.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The page title: the first '<title>...</title>' with a non-empty, shortest body.
TITLE_PATTERN = r"<title>(.+?)</title>"
# A wiki link occurrence: '[[', the shortest non-empty run, ']]'.
LINK_PATTERN = r"\[\[(.+?)\]\]"
# Characters stripped from both ends of a link target: U+0000 through U+0020.
EDGE_CONTROLS = r"^[\x00-\x20]+|[\x00-\x20]+$"


def title_of(page: Column) -> Column:
    """Verbatim title of a page line, or null when the line has none."""
    return F.nullif(F.regexp_extract(page, TITLE_PATTERN, 1), F.lit(""))


def raw_links_of(page: Column) -> Column:
    """Every raw link occurrence of a page line, in order, as an array."""
    return F.regexp_extract_all(page, F.lit(LINK_PATTERN), 1)


def is_kept_link(raw: Column) -> Column:
    """False for namespaced or inter-wiki links (any colon) and same-page sections."""
    return ~raw.contains(":") & ~raw.startswith("#")


def upper_first(text: Column) -> Column:
    """Upper-case the first code point by the full mapping ('ß' -> 'SS'), keep the rest."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.substring(text, 2, 2147483647))


def link_target(raw: Column) -> Column:
    """Target title of a kept raw link: cut at '#', cut at '|', capitalise, strip."""
    cut = F.substring_index(F.substring_index(raw, "#", 1), "|", 1)
    return F.regexp_replace(upper_first(cut), EDGE_CONTROLS, "")


def link_outcome(raw: Column) -> Column:
    """What the link rules do with one raw occurrence: colon, section, empty or kept."""
    return (F.when(raw.contains(":"), F.lit("colon"))
            .when(raw.startswith("#"), F.lit("section"))
            .when(link_target(raw) == "", F.lit("empty"))
            .otherwise(F.lit("kept")))


def link_targets(page: Column) -> Column:
    """Distinct link targets of a page line, sorted by code point."""
    kept = F.filter(raw_links_of(page), is_kept_link)
    targets = F.filter(F.transform(kept, link_target), lambda t: t != "")
    return F.array_sort(F.array_distinct(targets))


def namespace_of(title: Column) -> Column:
    """Text before the first colon of a title, verbatim."""
    return F.substring_index(title, ":", 1)


def link_label(raw: Column) -> Column:
    """What a reader sees of a raw link: the text after its first '|', or all of it, stripped."""
    return F.regexp_replace(F.regexp_replace(raw, r"^[^|]*\|", ""), EDGE_CONTROLS, "")


def body_of(page: Column) -> Column:
    """The markup between the first '<text ...>' and the next '</text>', or null."""
    return F.get(F.regexp_extract_all(page, F.lit(r"(?s)\A(?>.*?<text)(?>.*?>)(.*?)</text>"), 1), 0)


def redirect_target(page: Column) -> Column:
    """Where a page redirects to, or null: its markup starts with '#REDIRECT' and a kept link."""
    raw = F.regexp_extract(body_of(page), r"\A[ \t]*#(?i:redirect)[ \t]*\[\[(.+?)\]\]", 1)
    return F.when((raw != "") & is_kept_link(raw), F.nullif(link_target(raw), F.lit("")))


def search_words(markup: Column) -> Column:
    """Runs of letters and decimal digits, in lower case."""
    return F.transform(F.regexp_extract_all(markup, F.lit(r"[\p{L}\p{Nd}]+"), 0), F.lower)


def category_of(raw: Column) -> Column:
    """The name in a raw 'Category:' link, without its sort key, stripped."""
    name = F.substring_index(F.regexp_replace(raw, "^Category:", ""), "|", 1)
    return F.regexp_replace(name, EDGE_CONTROLS, "")


def passages_of(page: Column) -> Column:
    """The words of the markup between links, one array for every stretch that has any."""
    stretches = F.split(F.coalesce(body_of(page), F.lit("")), LINK_PATTERN, -1)
    return F.filter(F.transform(stretches, search_words), lambda words: F.size(words) > 0)
