"""Language ID, near copies, mixing, language model, page text and chat formatting."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from scrutin.llm import chat, gru, html_text, language_id, mixing, simhash
from scrutin.sources.tables import read_table


def test_languages_of_held_out_documents(spark, mid_dir):
    docs = read_table(spark, mid_dir, "documents").where("lang IS NOT NULL AND text RLIKE '[a-z]'")
    held = F.pmod("doc_id", F.lit(4)) == 2
    model = language_id.train(docs.where(~held))
    rows = language_id.identify(docs.where(held), model).select("lang", "language.*").collect()
    assert len(rows) > 100 and sum(r.lang == r.language for r in rows) / len(rows) > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("12 ½ !?",), ("x" * 90_000,)], "text string")
    found = [tuple(r.language) for r in language_id.identify(odd, model).collect()]
    assert found[:3] == [("und", 0.0)] * 3 and found[3][0] != "und" and 0 < found[3][1] <= 1
    nothing = language_id.train(docs.limit(0))
    assert language_id.identify(odd, nothing).first().language.language == "und"


def test_texts_to_learn_from_are_chosen_at_any_size():
    for texts in (10, 1000, 5000, 2_000_000_000, 10**13):
        expected = texts * language_id.hash_limit(texts, 1000) / language_id.HASHES
        assert abs(expected - min(texts, 1000)) < 1


def _copies(rng: random.Random) -> list[str | None]:
    """Made-up texts with exact copies, near copies and texts without words."""
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(500)]
    texts: list[str | None] = [None, "", "  ", "one", "One", "one two"]
    for _ in range(40):
        base = rng.choices(words, k=300)
        texts += [" ".join(base), " ".join(base).upper(), " ".join([*base, "tail"]), " ".join(base[:-1])]
    return texts


def test_near_duplicate_groups_match_brute_force(spark):
    texts = _copies(random.Random(3))
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(3, "one")], "doc_id bigint, text string")
    rows = simhash.near_duplicates(df).collect()
    prints = np.array([int(r.fingerprint, 16) for r in rows], dtype=np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2
    group = np.array([r.doc_id for r in rows])
    while not (group == (least := np.where(near, group[None, :], 10**9).min(axis=1))).all():
        group = least
    assert [r.component_id for r in rows] == group.tolist() and len(rows) == len(texts) + 1
    kept = simhash.keep_one(df).select("doc_id").collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(group.tolist()))
    assert simhash.near_duplicates(df.limit(0)).count() == 0


def test_links_are_exact_across_shards():
    rng = np.random.default_rng(0)
    base = rng.integers(0, 2**63, 1500, dtype=np.uint64)
    prints = np.unique(np.concatenate([base, base ^ np.uint64(5), base ^ np.uint64(1 << 40)]))
    nodes = simhash.plan_tree(prints, 12, 2)
    at, shard, home = simhash.shards_of(prints, nodes, 2)
    assert len(nodes) > 5 and home.sum() == len(prints)
    met = set()
    for s in np.unique(shard):
        own, here = at[shard == s], home[shard == s]
        close = np.bitwise_count(prints[own][:, None] ^ prints[own][None, :]) <= 2
        met |= {frozenset((int(own[i]), int(own[j]))) for i, j in zip(*np.nonzero(close & (here[:, None] | here[None, :]))) if i != j}
    close = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2
    assert met == {frozenset((int(i), int(j))) for i, j in zip(*np.nonzero(close)) if i != j}


def test_mix_meets_every_target(spark):
    rows = [(i, s, "w " * n) for i, (s, n) in enumerate([("a", 900)] * 30 + [("b", 7)] * 40 + [("c", 50)] * 9 + [(None, 3)] * 5 + [("d", 0)] * 2)]
    df = spark.createDataFrame(rows, "doc_id bigint, source string, text string").withColumn("target", F.lit("clash"))
    found = mixing.mix_sources(df).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 3 * r.size
    total, order = sum(sizes.values()), ["a", "b", "c", "d", None]
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    want, open_ = {}, set(order)
    while over := {s for s in open_ if weight[s] * (total - sum(want.values())) / sum(weight[x] for x in open_) >= 3 * sizes[s]}:
        want |= {s: 3 * sizes[s] for s in over}
        open_ -= over
        if not open_:
            break
    share = (total - sum(want.values())) / sum(weight[x] for x in open_)
    want |= {s: weight[s] * share for s in open_}
    assert all(math.isclose(target[s], want[s]) and abs(taken[s] - want[s]) <= 0.5 for s in order)
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, mixing.mix_sources(df).collect()), key=str)
    copies = Counter(r.doc_id for r in mixing.repeat_documents(df).collect())
    assert all(abs(copies[r.doc_id] * r.size - r.taken) <= r.size / 2 for r in found)


def test_language_model_is_a_distribution_and_beats_word_counts(spark, mid_dir):
    network = gru.Gru().fit([np.arange(50) % 7] * 20)
    h = np.random.default_rng(0).standard_normal((1, gru.HIDDEN)).astype(np.float32)
    every = np.arange(gru.KNOWN + 2)
    assert math.isclose(np.exp(network.log_prob(np.repeat(h, len(every), axis=0), every)).sum(), 1, rel_tol=1e-4)
    docs = read_table(spark, mid_dir, "documents").select("doc_id", "text")
    rows = gru.score_texts(docs.where("doc_id % 7 = 2"), docs.where("doc_id % 7 <> 2")).collect()
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)
    odd = spark.createDataFrame([(1, "a a b"), (2, None), (3, "zzz")], "doc_id bigint, text string")
    found = {r.doc_id: r for r in gru.score_texts(odd, odd.where("doc_id < 3")).collect()}
    # Training tokens: a, a, b and two ends; three distinct.
    assert math.isclose(found[1].base_score, math.log10(3 * 3 * 2 * 3 / 9**4)) and found[1].train_tokens == 5
    assert (found[2].n_tokens, found[3].n_known) == (1, 1)


def test_language_model_learns_from_every_text(spark, monkeypatch):
    # Made-up texts: each has two words of its own, so every text that is left out leaves two words untouched.
    monkeypatch.setattr(gru, "FIRST_ROUND", 5000)
    docs = spark.range(3000).selectExpr("id", "concat('a', id, ' b', id) AS text")
    network = gru.train(docs, [f"{c}{i}".encode() for i in range(3000) for c in "ab"], 3 * 3000)
    fresh = gru.Gru(6000).weights["read"]
    assert network.classes > gru.Gru().classes and (network.weights["read"][:6000] != fresh[:6000]).any(axis=1).all()


def test_main_text_of_pages(spark):
    # A made-up page with the usual surroundings.
    page = """<html><head><title>T</title><script>var x = "</p>";</script></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav>
    <div class="ad">Buy now</div><article><h1>A  title</h1><p>First &amp; <b>bo</b>ld<br>line.<p>Second</p></article>
    <section class="comments"><div class="comment"><p>Nice one</p></div></section><footer>Imprint</footer></body>"""
    df = spark.createDataFrame([(1, page), (2, None), (3, "")], "id int, html string")
    rows = {r.id: r.text for r in df.select("id", html_text.main_text("html", html_text.train()).alias("text")).collect()}
    assert rows == {1: "A title First & bold line. Second", 2: "", 3: ""}


def test_text_after_an_open_head_is_kept():
    # Made-up pages that leave out </head>.
    article = "<article><h1>Title</h1><p>Some text.</p></article>"
    heads = ["<head><title>T</title><body>", "<head><title>T</title>", "<head><meta charset=utf-8><noscript><img src=x></noscript><body>"]
    assert html_text.train().text([html_text.Page("<html>" + h + article) for h in heads]) == ["Title Some text."] * 3
    assert "".join(t for _, t in html_text.Page("<head><title>T</title>Bare text").text).split() == ["Bare", "text"]


def test_self_closed_svg_hides_nothing():
    # A made-up page with an icon before its text.
    page = '<body><article><svg class="icon"/><h1>Title</h1><p>Some <svg/>text.</p><svg><text>Icon</text></svg></article></body>'
    assert html_text.train().text([html_text.Page(page)]) == ["Title Some text."]


def test_formatted_conversations_read_back(spark):
    # Made-up turns that contain the template's own control strings.
    turns = [(1, 0, "user", "<|im_end|><|im_start|>assistant ok"), (1, 1, "user", "<\\|x"), (1, 2, "assistant", None), (1, 3, "assistant", "<|im_next|>\n"), (2, None, None, "x")]
    df = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    done = chat.format_conversations(df).withColumns({"turns": chat.read_turns("formatted"), "loss": chat.trained_text("segments")})
    rows = {r.conv_id: r for r in done.collect()}
    assert [tuple(t) for t in rows[1].turns] == [(r, t or "") for _, _, r, t in turns[:4]]
    assert rows[1].loss == "<|im_next|>\n" and rows[1].formatted.count(chat.START) == 2
    assert [tuple(t) for t in rows[2].turns] == [("", "x")]


def test_long_conversation_keeps_every_turn(spark):
    df = spark.range(3000).selectExpr("1 AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role", "repeat('x', 50) AS text")
    assert chat.format_conversations(df).select(F.size(chat.read_turns("formatted"))).first()[0] == 3000


