"""Random markup: Spark's parsing equals a direct statement of the rules."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from linkrank.operators import parse

NOT_EOL = "[^\n\r\u0085\u2028\u2029]"
TITLE = re.compile(f"<title>({NOT_EOL}+?)</title>")
LINK = re.compile(rf"\[\[({NOT_EOL}+?)\]\]")
EDGE = "".join(chr(c) for c in range(0x21))

FRAGMENTS = ["[[", "]]", "<title>", "</title>", "a", "B", "x y", " ", "\t", "#", "|", ":",
             "ß", "é", "\u2028", "\n", "[", "]", "Talk:", "z_z", "&amp;"]


def title_of(page):
    m = TITLE.search(page)
    return m.group(1) if m else None


def targets_of(page):
    found = set()
    for m in LINK.finditer(page):
        raw = m.group(1)
        if ":" in raw or raw.startswith("#"):
            continue
        cut = raw.split("#", 1)[0].split("|", 1)[0]
        if cut:
            cut = cut[0].upper() + cut[1:]
        cut = cut.strip(EDGE)
        if cut:
            found.add(cut)
    return sorted(found, key=lambda s: s.encode("utf-8"))


pages = st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
                 min_size=1, max_size=300)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(pages)
def test_parsing_matches_the_rules(make_dump, lines):
    dump = make_dump(lines)
    titles = {r.line_id: r.title for r in parse.extract_titles(dump).collect()}
    links = {r.line_id: list(r.links) for r in parse.distinct_links(dump).collect()}
    for i, page in enumerate(lines):
        title = title_of(page)
        assert titles[i] == title, page
        if title is not None and ":" not in title:
            assert links[i] == targets_of(page), page
        else:
            assert i not in links
