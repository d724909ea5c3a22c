"""Layout of pages and lines of sites; all pages and texts are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from salescope.llm.html_text import visible_text
from salescope.llm.site_lines import remove_site_boilerplate


@pytest.mark.parametrize("html, text", [
    ("<pre><code>def f():\n    return 1\n</code></pre>", "def f():\n    return 1"),
    ("<pre>\n<b>a</b>\n  <i>b</i> c\n\n</pre>after", "a\n  b c\n\nafter"),
    ("<pre>a<br>  b</pre>", "a\n  b"),
    ("<p>x <b> y </b>\n z</p>", "x y z"),
    ("<ol start=5><li>a<li>b</ol>", "5. a\n6. b"),
    ("<ol start=x><li>a</ol>", "1. a"),
    ("<table><tr><td colspan=2>wide<td>c<tr><td>a<td>b<td>d</table>", "wide     c\na     b  d"),
    ("<table><tr><td rowspan=2>high<td>b<tr><td>c<tr><td>d<td>e</table>", "high  b\n      c\nd     e"),
])
def test_layout(html, text):
    assert visible_text(html) == text


def plain_removal(rows: list[tuple], least: int) -> dict[int, str]:
    sites = defaultdict(set)
    key = lambda line: line.strip(" \t\r\f\v\x85\xa0　").lower()
    for _, text, site, *_ in rows:
        for line in (text or "").split("\n"):
            if site is not None:
                sites[key(line)].add(site)
    stays = lambda line: not key(line) or len(sites[key(line)]) < least
    return {k: text and "\n".join(filter(stays, text.split("\n"))) for k, text, *_ in rows}


def test_lines_of_many_sites_equal_counting_them_all(spark):
    rng = random.Random(12)
    lines = ["Read more", "read MORE\r", "\tHome ", "", "\r", " \t", *(f"line {k}" for k in range(30))]
    rows = [(k, "\n".join(rng.choices(lines, k=rng.randint(0, 9))), rng.choice([None, *map(str, range(14))]), "h", "i") for k in range(150)]
    rows.append((999, None, "1", None, None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, hits string, id string")
    found = remove_site_boilerplate(docs, least_sites=10)
    assert found.columns == [*docs.columns, "removed_lines"]
    assert {r.doc_id: r.text for r in found.collect()} == plain_removal(rows, 10)
    assert remove_site_boilerplate(docs.limit(0)).count() == 0
