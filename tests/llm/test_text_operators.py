"""Text operators on small rows made up for the tests, against plain Python."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from salescope.llm.byte_bpe import Transducer, decode_texts, encode_texts, read_ranks
from salescope.llm.chat_format import ChatTemplate, chat_digests, format_chats
from salescope.llm.components import connected_components
from salescope.llm.contamination import find_contamination
from salescope.llm.exact_duplicates import exact_duplicates
from salescope.llm.html_text import visible_text
from salescope.llm.near_duplicates import near_duplicates
from salescope.llm.passages import remove_repeated_passages
from salescope.llm.pretokens import PATTERN, BoundedCache
from salescope.llm.quality import classify_quality
from salescope.llm.site_lines import remove_site_boilerplate
from salescope.llm.token_counts import token_counts
from salescope.llm.word_hashes import shingle_sets

SCHEMA = "doc_id long, text string, source string, id string"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(seed: int, words: int) -> list[str]:
    """Made-up words, so that no two seeds share a phrase."""
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(words)]


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 120)
    near = [*base[:60], "changed", *base[61:]]
    rows = [
        (1, " ".join(base), "a", None), (2, " ".join(near), "b", "x"), (3, " ".join(base).upper(), "c", None),
        (4, None, None, None), (5, "", "a", None), (6, "one two", "b", None), (7, "One  two", "b", None),
        (8, " ".join(prose(2, 5000)), "d", None), (9, "Grüße <|endoftext|> \n\n  👩‍🚀 don't", "e", None),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def texts(docs) -> dict:
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_bpe_equals_library_and_round_trips(docs):
    ranks = read_ranks(tokenizer("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = encode_texts(docs, tokenizer("byte_bpe_50k.tiktoken"))
    ids = {r.doc_id: np.frombuffer(r.token_ids, "<u4").tolist() for r in encoded.collect()}
    assert ids == {k: library.encode_ordinary(t) for k, t in texts(docs).items()}
    back = decode_texts(encoded, tokenizer("byte_bpe_50k.tiktoken"))
    assert {r.doc_id: r.text for r in back.collect()} == texts(docs)


def test_transducer_on_random_bytes():
    ranks = read_ranks(tokenizer("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    machine, rng = Transducer(ranks), random.Random(3)
    assert machine.encode(b"") == []
    for letters in (b"aetoinhs ", b"a-=", bytes(range(256))):
        for _ in range(300):
            text = bytes(rng.choices(letters, k=rng.randint(1, 60)))
            assert machine.encode(text, window=16) == library._encode_single_piece(text)


def test_short_words_on_random_bytes():
    ranks = read_ranks(tokenizer("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    machine, rng, tokens = Transducer(ranks), random.Random(4), list(ranks)
    assert machine.encode_word(b"") == []
    for letters in (b"aetoinhs ", b"a-=", bytes(range(256))):
        for _ in range(300):
            text = bytes(rng.choices(letters, k=rng.randint(1, 60)))
            assert machine.encode_word(text) == library._encode_single_piece(text)
    for _ in range(2000):
        text = b"".join(rng.choices(tokens, k=rng.randint(1, 5)))
        assert machine.encode_word(text) == library._encode_single_piece(text)


def test_cache_keeps_what_is_in_use():
    made = []
    cache = BoundedCache(lambda key: made.append(key) or key.upper(), limit=8)
    for k in range(50):
        assert cache["often"] == "OFTEN" and cache[f"once {k}"] == f"ONCE {k}"
        assert len(cache) + len(cache._older) <= 8
    assert made.count("often") == 1 and len(made) == 51


def test_token_counts_equal_library(docs):
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts(docs, tokenizer("byte_bpe_50k.json")).collect()}
    count = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    assert got == {k: (len(t.encode()), count(t), count(t) > 512) for k, t in texts(docs).items()}


def test_exact_duplicates(spark, docs):
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs).collect()}
    assert got[1] == (3, 2, False) and got[3] == (3, 2, True) and got[4] == (5, 2, False) and got[6] == (6, 1, True)
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_near_duplicates(spark, docs):
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got[1] == (116, 1, True) and got[2] == (116, 1, False) and got[3][1] == 1
    assert got[4] == (0, 4, True) and got[5] == (0, 5, True) and got[6] == (1, 6, True) and got[7] == (1, 6, False)
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shingles_do_not_cross_texts():
    sets = [set(s.tolist()) for s in shingle_sets(pa.array(["a b c d e f", "A b\tc d e", None, "b c d e f"]))]
    assert [len(s) for s in sets] == [2, 1, 0, 1] and sets[1] | sets[3] == sets[0]


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(k + 1, k) for k in range(1, 40)] + [(90, 91), (91, 91)], "a long, b long")
    assert {r.id: r.component for r in connected_components(links).collect()} == {k: 1 for k in range(1, 41)} | {90: 90, 91: 90}


def test_site_boilerplate(spark):
    line = "Subscribe to our newsletter today"
    rows = [(k, f"own line number {k} of this page\n{line}\nOk.", f"site{k % 12}", None) for k in range(24)]
    rows += [(99, None, "site1", None), (98, "a line on one site only, often", "site1", None), (97, "a line on one site only, often", "site1", None)]
    got = {r.doc_id: (r.text, r.removed_lines) for r in remove_site_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[3] == ("own line number 3 of this page", 2) and got[99] == (None, 0) and got[98][1] == 0


def test_repeated_passages(spark):
    passage = " ".join(prose(5, 55)).capitalize() + "."
    first, second = " ".join(prose(6, 40)), " ".join(prose(7, 40))
    rows = [(1, f"{first} {passage} {first[::-1]}", None, None), (2, f"{second} {passage} {second[::-1]}", None, None), (3, None, None, None)]
    got = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[1].text == rows[0][1] and passage not in got[2].text and got[2].text.startswith(second)
    assert "".join(rows[1][1][p.begin : p.end] for p in got[2].pieces) == got[2].text and got[3].kept


def test_equal_texts_are_cut_to_the_last_word(spark):
    # Made-up sentences of 7 words, so that no sentence ends 20 words after another.
    sentences = [" ".join(prose(k, 7)).capitalize() + "." for k in range(20, 29)]
    whole, part = " ".join(sentences), " ".join(sentences[2:7])
    others = [" ".join(prose(k, 30)).capitalize() + "." for k in (30, 31)]
    rows = [(1, whole), (2, whole.upper()), (3, f"{others[0]}\n{part}\n{others[1]}"), (4, "Only four words here"), (5, "only four  words here")]
    got = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].text == whole and not got[2].kept and got[2].text == ""
    assert got[3].text.split() == " ".join(others).split()
    assert got[4].kept and not got[5].kept


def test_contamination_tolerates_substitutions(spark):
    item = prose(8, 30)
    copied = [*item[:6], "other", *item[7:15], "word", *item[16:]]
    rows = [(1, " ".join(prose(9, 50) + copied), None, None), (2, " ".join(prose(10, 90)), None, None), (3, None, None, None)]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None)], "item_id long, text string")
    got = {r.doc_id: (r.item_id, r.overlap_words, r.kept) for r in find_contamination(spark.createDataFrame(rows, SCHEMA), benchmark).collect()}
    assert got == {1: (7, 28, False), 2: (None, 0, True), 3: (None, 0, True)}


def test_visible_text():
    page = (
        "<head><title>no</title><style>p{}</style></head><p>One<p>two <b>bold</b><br>line<ul><li>a<li>b</ul>"
        "<div hidden>no</div><table><tr><td>x<td>yy<tr><td>long<td>z</table><script>var a='</p>'</script>end &amp; &lt;"
    )
    assert visible_text(page) == "One\n\ntwo bold\nline\n\n- a\n- b\n\nx     yy\nlong  z\n\nend & <"
    assert visible_text(None) is None and visible_text("") == ""


@pytest.mark.parametrize("page, text", [
    ("<table><td>x<td>y</table>", "x  y"),
    ("<table><thead><th>Name<th>Age<tbody><tr><td>Ann<td>7</table>", "Name  Age\nAnn   7"),
    ("<table><form><tr><td>in a form</td></tr></form><tr><td>after</table>", "in a form\nafter"),
    ("<table>stray<tr> text<td>cell<tr><p>last</table>end", "stray text\n\nlast\n\ncell\n\nend"),
    ("<table><tr><td>a<table><td>b</table>c<td>d</table>", "a / b / c  d"),
    ("<table><tr><td>a<template><tr>no<td>no</template>b</table>", "ab"),
    ("<html><head><title>no</title><p>body", "body"),
    ("<head><meta charset=utf-8><style>p{}</style>body text", "body text"),
    ("<p>a <svg><title>no</title><path/>no<text>b</text><text>c<tspan>d</tspan></text></svg> e", "a b cd e"),
    ("<svg><path><p>after an open drawing", "after an open drawing"),
    ("<p>so <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>no</annotation></math>.", "so x=1."),
])
def test_implied_tags_and_foreign_text(page, text):
    assert visible_text(page) == text


def test_deeply_nested_pages():
    page = "<div>" * 3000 + "<b>" * 3000 + "shown<script>no</script><ul><li>a</ul><p hidden>no"
    assert visible_text(page) == "shown\n\n- a"
    assert visible_text("<table><tr><td>" * 3000 + "in") == "in"


def test_chat_round_trip(spark):
    # Made-up turns that contain control strings, escaped ones and nulls.
    said = [(1, 0, "user", "</s>[INST] ok <\\/s>"), (1, 1, "assistant", "<|end|> <\\|end|> \\"), (1, 2, "assistant", None), (2, None, None, "x")]
    turns = spark.createDataFrame(said, "conv_id long, turn long, role string, text string")
    for size in (1, 1 << 20):
        formatted = format_chats(turns, tokenizer("byte_bpe_50k.tiktoken"), part_tokens=size)
        got = {r.conv_id: r for r in chat_digests(formatted, tokenizer("byte_bpe_50k.tiktoken")).collect()}
        whole = "".join(f"{role or ''}\n{text or ''}\n" for c, _, role, text in said if c == 1)
        assert got[1].n_turns == 3 and got[1].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert got[1].loss_sha256 == hashlib.sha256(said[1][3].encode()).hexdigest() and got[2].loss_chars == 0
    template = ChatTemplate()
    assert "</s>" not in template.escape("a</s>") and template.unescape(template.escape("<\\\\/s></s>")) == "<\\\\/s></s>"


def test_quality_on_held_out_labels(spark, data_root):
    read = lambda name: spark.read.parquet(os.path.join(data_root, "sf0.1", f"{name}.parquet"))
    labels = read("labels")
    shown = labels.filter("doc_id % 4 <> 0")
    held_out = classify_quality(read("documents"), shown).join(labels.filter("doc_id % 4 = 0"), "doc_id").toPandas()
    good = (held_out.quality == 1) & (held_out.toxic == 0)
    assert held_out.kept[good].mean() > 0.95 and held_out.kept[~good].mean() < 0.3
