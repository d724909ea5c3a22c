"""Packing documents into sequences; all texts are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from salescope.llm.packing import Piece, WordEncoder, best_fit, lay_end_to_end, pack_documents

SCHEMA = "doc_id long, text string, start string, length int, id string"


def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_words_by_themselves_give_the_ids_of_the_whole_text():
    rng = random.Random(4)
    letters = "aAéÉΣİ 1!'s\n\t\x1c\x1f 　<|>́ͅ한ᄀ"
    texts = ["", " ", "a\x1cb <|endoftext|>x", "x" * 4000 + " y", *("".join(rng.choices(letters, k=rng.randint(0, 40))) for _ in range(500))]
    with open(path(), encoding="utf-8") as file:
        encoder = WordEncoder(file.read(), most=50)
    library = Tokenizer.from_file(path())
    for _ in range(2):
        got = [ids.tolist() for ids in encoder.encode(texts)]
        assert got == [library.encode(text, add_special_tokens=False).ids for text in texts]


def test_tokenizers_that_keep_white_space_are_refused(spark):
    other = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with pytest.raises(ValueError):
        pack_documents(spark.createDataFrame([], SCHEMA), other, end_id=1)


def test_best_fit_takes_the_tightest_window_as_a_linear_search_does():
    rng = random.Random(5)
    for size in (1, 7, 64, 100):
        lengths = [rng.randint(1, size) for _ in range(200)]
        rooms = []
        for length in sorted(lengths, reverse=True):
            fitting = [room for room in rooms if room >= length]
            if fitting:
                rooms.remove(min(fitting))
                rooms.append(min(fitting) - length)
            else:
                rooms.append(size - length)
        windows = best_fit(lengths, size)
        assert sorted(k for window in windows for k in window) == list(range(200))
        assert sorted(size - sum(lengths[k] for k in window) for window in windows) == sorted(rooms)


def test_pieces_laid_end_to_end_need_no_padding():
    pieces = [Piece(k, 0, np.arange(11), 11) for k in range(9)]
    windows = lay_end_to_end(pieces, 16)
    assert [sum(len(piece.ids) for piece in window) for window in windows] == [16] * 6 + [2, 1]


@pytest.mark.parametrize("pool", [1, 300, 1 << 22])
def test_every_token_lies_in_one_piece(spark, pool):
    rng = random.Random(6)
    text = lambda words: " ".join(rng.choice(["Tree", "house", "über", "x1,"]) for _ in range(words))
    rows = [(k, text(rng.randint(0, 60)), "s", 3, "x") for k in range(200)]
    rows += [(7, None, None, None, None), (None, "", "s", 1, None), (300, text(900), "s", 3, "x"), rows[5], rows[5]]
    docs = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    packed = pack_documents(docs, path(), end_id=1, size=64, pool_tokens=pool).collect()
    library = Tokenizer.from_file(path())
    wanted = sorted((str(r[0]), library.encode(r[1] or "", add_special_tokens=False).ids + [1]) for r in rows)
    whole, sequences = {}, {}
    for piece in packed:
        ids = np.frombuffer(piece.token_ids, "<u4").tolist()
        assert len(ids) == piece.length
        sequences.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
        whole.setdefault((str(piece.doc_id), piece.doc_tokens), []).append((piece.start, ids))
    tokens = lambda pieces: sum((ids for _, ids in sorted(pieces)), [])
    repeated = {key for key in whole if sum(1 for name, ids in wanted if (name, len(ids)) == key) > 1}
    assert sorted((key[0], tokens(pieces)) for key, pieces in whole.items() if key not in repeated) == [
        (name, ids) for name, ids in wanted if (name, len(ids)) not in repeated
    ]
    assert sum(piece.length for piece in packed) == sum(len(ids) for _, ids in wanted)
    for places in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(places))]
        assert [offset for offset, _ in sorted(places)] == ends[:-1]
        assert ends[-1] & (ends[-1] - 1) == 0  # 64, or a power of two at the end


def test_no_documents_give_no_sequences(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA), path(), end_id=1).count() == 0
