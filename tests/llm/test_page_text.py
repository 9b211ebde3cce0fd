"""Main text of pages: short articles, marginals against full enumeration, broken markup."""

from __future__ import annotations

import itertools
import time

import numpy as np
import pytest

from scrutin.llm import html_text

# Made-up pages: an article of a few short paragraphs between the usual surroundings.
PARAGRAPHS = [
    "The harbour reopened on Monday after repairs to its northern wall.",
    "Ships had waited outside for nine days, and some had turned back to other ports along the coast.",
    "Officials expect normal traffic by the end of the month, weather permitting.",
]
AROUND = [
    ('<nav><a href="/">Home</a><a href="/news">News</a></nav>', "<footer><p>Copyright The Daily</p></footer>"),
    ('<div class="top-menu"><ul><li><a href="/">Home</a></li></ul></div>', '<div id="footer">All rights reserved. <a href="/c">Contact</a></div>'),
    ('<div class="notice"><p>We use cookies.<br>Accept them?</p></div>', '<div class="ad"><p>Buy shoes today.<br>Only now.<img src="x">Half price!</p></div>'),
]


@pytest.fixture(scope="module")
def model():
    return html_text.train()


@pytest.mark.parametrize("layout", ["<div>{}</div>", "<main>{}</main>", '<div class="content">{}</div>', "{}", "<article>{}</article>", '<div class="xq7">{}</div>'])
def test_short_articles_come_out_whole(model, layout):
    for count, (before, after) in itertools.product([1, 2, 3], AROUND):
        article = layout.format("".join(f"<p>{p}</p>" for p in PARAGRAPHS[:count]))
        page = html_text.Page(f"<html><head><title>T</title></head><body>{before}{article}{after}</body></html>")
        assert model.text([page]) == [" ".join(PARAGRAPHS[:count])]


def test_marginals_match_enumeration(model):
    page = html_text.Page('<body><nav><a href="/">Home</a></nav><div><p>Some text of a page.</p><ul><li>One</li></ul></div></body>')
    forest = html_text.Forest([page], model.index)
    own = np.bincount(forest.node, model.weight[forest.feature], minlength=len(forest.parent))
    total, main = 0.0, np.zeros(len(forest.parent))
    for state in itertools.product([0, 1], repeat=len(forest.parent)):
        weight = np.exp(own @ np.array(state) + sum(model.pair[state[up], state[i]] for i, up in enumerate(forest.parent) if up >= 0))
        total += weight
        main += weight * np.array(state)
    assert np.allclose(model.beliefs(forest)[0], main / total)


@pytest.mark.parametrize("html", ["<b>" * 20_000, "<div>" * 10_000 + "</p>" * 10_000, "<span></div>" * 20_000])
def test_unclosed_tags_take_linear_time(html):
    start = time.process_time()
    html_text.Page(html)
    assert time.process_time() - start < 5


def test_paragraphs_end_at_blocks_only():
    page = html_text.Page("<p>One<br>two<img>three<div>four</div><ul><li>a<p>b<li>c</ul>")
    tags = [f[0] for f in page.features]
    place = {t.strip(): tags[i] for i, t in page.text if t.strip()}
    assert place == {"One": "tag p", "two": "tag p", "three": "tag p", "four": "tag div", "a": "tag li", "b": "tag p", "c": "tag li"}
    up = [tags[page.parent[i]] for i, tag in enumerate(tags) if tag == "tag li"]
    assert up == ["tag ul", "tag ul"]
