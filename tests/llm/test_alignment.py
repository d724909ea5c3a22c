"""Aligning two tokenizers, against plain Python; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from salescope.llm.alignment_counts import RunMerger, align_corpus, pack_run, unpack_run
from salescope.llm.pretokens import byte_letters

SCHEMA = "doc_id long, text string, block string, radix string, id string"


def files() -> tuple[str, str]:
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def plain_alignment(texts: list) -> list[tuple]:
    """Every pair of tokens compared, document by document."""
    a, b = Tokenizer.from_file(files()[0]), sentencepiece.SentencePieceProcessor(model_file=files()[1])
    a.encode_special_tokens = True
    byte = {letter: number for number, letter in byte_letters().items()}
    documents = []
    for text in texts:
        ids_a, ids_b = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        bytes_a = [text.encode() if text == "<|endoftext|>" else bytes(byte[c] for c in text) for text in map(a.id_to_token, ids_a)]
        pieces = [(b.id_to_piece(k), b.is_byte(k)) for k in ids_b]
        bytes_b = [bytes([int(piece[3:5], 16)]) if single else piece.replace("▁", " ").encode() for piece, single in pieces]
        whole = (" " + text).encode() if text else b""
        if b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            ids_a, ids_b, bytes_a, bytes_b = [], [], [], []
        ends_a, ends_b = np.cumsum([0, *map(len, bytes_a)]).tolist(), np.cumsum([0, *map(len, bytes_b)]).tolist()
        links, first = [], 0
        for i, token in enumerate(ids_a):
            while first < len(ids_b) and ends_b[first + 1] <= ends_a[i]:
                first += 1
            j = first
            while j < len(ids_b) and ends_b[j] < ends_a[i + 1]:
                links.append((token, ids_b[j]))
                j += 1
        groups, i, j = [], 0, 0
        for end in sorted(set(ends_a[1:]) & set(ends_b[1:])):
            next_i, next_j = ends_a.index(end), ends_b.index(end)
            groups.append(",".join(map(str, ids_a[i:next_i])) + "|" + ",".join(map(str, ids_b[j:next_j])))
            i, j = next_i, next_j
        documents.append((len(ids_a), len(ids_b), groups, links))
    counts = Counter(link for *_, links in documents for link in links)
    highest = Counter()
    for (_, token), count in counts.items():
        highest[token] = max(highest[token], count)
    return [
        (n_a, n_b, len(groups), len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), ";".join(groups))
        for n_a, n_b, groups, links in documents
    ]


def test_equals_the_comparison_of_all_tokens(spark):
    rng = random.Random(8)
    letters = ["a", "B", "é", " ", " ", "  ", "\n", "\r", ";\r", "\t", "'s", "1", "\x1c", "\x00", "　", " ", "漢", "🚀", "<s>", "the ", "ing"]
    texts = [None, "", " ", "  ", "\n", "x", "a▁b", "one two▁", "<|endoftext|> </s> <0x0A>", "z" * 3000, "end \n", " " * 50, "end \n"]
    texts += ["".join(rng.choices(letters, k=rng.randint(1, 40))) for _ in range(400)]
    rows = [(k, text, "x", None, "y") for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    found = [tuple(row[1:]) for row in align_corpus(docs, *files()).select("doc_id", *columns).orderBy("doc_id").collect()]
    wanted = plain_alignment(texts)
    assert [pair for pair in zip(texts, found, wanted, strict=True) if pair[1] != pair[2]] == []
    digests = align_corpus(docs, *files(), digests=True).orderBy("doc_id").collect()
    assert [row.groups for row in digests] == [x[-1] and hashlib.sha256(x[-1].encode()).hexdigest() for x in wanted]


def test_repeated_and_null_ids_keep_a_row_each(spark):
    docs = spark.createDataFrame([(1, "one two", "", "", ""), (1, "one", "", "", ""), (None, "two", "", "", ""), (None, None, "", "", "")], SCHEMA)
    found = align_corpus(docs, *files()).collect()
    assert sorted((row.doc_id or 0, row.n_a, row.count_sum) for row in found) == [(0, 0, 0), (0, 1, 2), (1, 1, 2), (1, 2, 4)]


def test_no_documents(spark):
    assert align_corpus(spark.createDataFrame([], SCHEMA), *files()).count() == 0


def test_merged_runs_add_up():
    rng = np.random.default_rng(9)
    merger, wanted = RunMerger(fan_in=3), Counter()
    for _ in range(20):
        keys = np.unique(rng.integers(0, 1 << 40, 50) // (1 << 33))
        counts = rng.integers(1, 1 << 45, len(keys))
        wanted.update(dict(zip(keys.tolist(), counts.tolist())))
        merger.add(*unpack_run(pack_run(keys, counts)))
    keys, counts = merger.result()
    assert list(zip(keys.tolist(), counts.tolist())) == sorted(wanted.items())
