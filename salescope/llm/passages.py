"""Repeated passages, removed wherever they are not in their first place.

Texts are parted into units that do not overlap: lines, the sentences in them
and, away from the ends of those, shorter stretches that begin at words chosen
by a hash of what follows. So a passage is parted alike wherever it stands, also
in scripts without capitals or full stops. The hash of a unit's words, without
regard to case and white space, is its key. Keys are grouped over the whole
corpus with a map-side minimum of where they occur, and the earliest occurrence
(by document id, then position) stays. Of the others, runs of neighbouring units
with enough words together are cut out. What is left keeps its original offsets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.shared import store
from salescope.llm.word_hashes import mix, small_batches, window_hashes, words_of

LEAST_WORDS = 20
MARGIN, SPACING = 8, 8  # words from the ends of a sentence to a cut inside it, and between such cuts on average
COMMON = 20_000  # at most so many keys can have more than one in 20,000 of all units
WHOLE_TEXT = -1  # unit numbers below it stand for whole lines
_ENDS = np.isin(np.arange(256), list(b".!?"))
_BASE = 0xA0761D6478BD642F


def _powers(value: int, length: int) -> np.ndarray:
    factors = np.full(length, value, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


@dataclass(frozen=True)
class Units:
    """The units of a column of texts, in order, and the keys to look for."""

    text: np.ndarray  # index of the text of each unit
    line: np.ndarray  # number of its line, over all texts
    begin: np.ndarray  # byte span in its text
    end: np.ndarray
    words: np.ndarray
    first: np.ndarray  # text i has the units first[i] up to first[i + 1]
    keys: np.ndarray  # of all units, then of short lines and short texts as wholes
    key_text: np.ndarray
    key_unit: np.ndarray  # number of the unit in its text


def units_of(texts: pa.Array, least_words: int = LEAST_WORDS, line_words: int = LEAST_WORDS) -> Units:
    """Part each text into units; lines from ``line_words`` words on and texts below ``least_words`` get keys as wholes."""
    words = words_of(texts)
    total = len(words.hashes)
    place = np.arange(total)
    breaks = np.searchsorted(np.flatnonzero(words.data == 10), words.begins)
    opens_line = np.append(True, breaks[1:] > breaks[:-1])[:total]
    opens_line[words.first[:-1][words.first[:-1] < words.first[1:]]] = True
    opens = opens_line | np.append(True, _ENDS[words.data[words.ends[:-1] - 1]])[:total]
    bounds = np.append(np.flatnonzero(opens), total)
    sentence = np.searchsorted(bounds, place, "right")
    inside = (place - bounds[sentence - 1] >= MARGIN) & (bounds[sentence] - place >= MARGIN)
    following = window_hashes(words.hashes, range(3))
    inside[: len(following)] &= following % np.uint64(SPACING) == 0
    starts = np.flatnonzero(opens | inside)
    stops = np.append(starts[1:], total)[: len(starts)]
    # A polynomial over the word hashes; dividing by the first power makes it independent of the place.
    sums = np.append(np.zeros(1, np.uint64), np.cumsum(words.hashes * _powers(_BASE, total), dtype=np.uint64))
    shift = _powers(pow(_BASE, -1, 2**64), total)

    def keys(begin: np.ndarray, end: np.ndarray, kind: int) -> np.ndarray:
        return (mix((sums[end] - sums[begin]) * shift[begin] + np.uint64(kind)) + (end - begin).astype(np.uint64)).view(np.int64)

    text = np.searchsorted(words.first, starts, "right") - 1
    first = np.searchsorted(starts, words.first)
    number = np.arange(len(starts)) - first[text]
    lines = np.flatnonzero(opens_line)
    line_ends = np.append(lines[1:], total)[: len(lines)]
    short = (line_ends - lines >= line_words) & (line_ends - lines < least_words)
    lines, line_ends = lines[short], line_ends[short]
    at_line = np.searchsorted(starts, lines)
    sizes = np.diff(words.first)
    small = np.flatnonzero((sizes > 0) & (sizes < least_words))
    return Units(
        text, np.cumsum(opens_line)[starts], words.begins[starts] - words.starts[text], words.ends[stops - 1] - words.starts[text],
        stops - starts, first,
        np.concatenate([keys(starts, stops, 0), keys(lines, line_ends, 1), keys(words.first[small], words.first[small + 1], 2)]),
        np.concatenate([text, text[at_line], small]),
        np.concatenate([number, WHOLE_TEXT - 1 - number[at_line], np.full(len(small), WHOLE_TEXT)]).astype(np.int32),
    )


def repeated_spans(units: Units, repeated: pa.ListArray, least_words: int = LEAST_WORDS) -> list[list[tuple[int, int]]]:
    """The byte spans to cut from each text, given the numbers of its units that occur earlier."""
    text = np.repeat(np.arange(len(repeated)), repeated.value_lengths().fill_null(0).to_numpy())
    number = repeated.flatten().to_numpy()
    later = np.zeros(len(units.text), bool)
    part = number >= 0
    later[units.first[text[part]] + number[part]] = True
    opens = np.append(True, (later[1:] != later[:-1]) | (units.text[1:] != units.text[:-1]))[: len(later)]
    run = np.cumsum(opens) - 1
    gone = later & (np.bincount(run, units.words)[run] >= least_words) if len(run) else later
    line = number < WHOLE_TEXT
    gone |= np.isin(units.line, units.line[units.first[text[line]] + WHOLE_TEXT - 1 - number[line]])
    gone |= np.isin(units.text, text[number == WHOLE_TEXT])
    opens = gone & np.append(True, ~gone[:-1] | (units.text[1:] != units.text[:-1]))[: len(gone)]
    closes = gone & np.append(~gone[1:] | (units.text[1:] != units.text[:-1]), True)[: len(gone)]
    spans: list[list[tuple[int, int]]] = [[] for _ in range(len(repeated))]
    for owner, begin, end in zip(units.text[opens].tolist(), units.begin[opens].tolist(), units.end[closes].tolist(), strict=True):
        spans[owner].append((begin, end))
    return spans


def _later_units(found: DataFrame) -> DataFrame:
    """(id, version, units): the numbers of the units of each text that have an earlier occurrence.

    The few keys that may be very frequent are broadcast, all others joined by a
    shuffle, whatever their number.
    """
    first = found.groupBy("key").agg(F.min(F.struct("id", "version", "unit")).alias("first"), F.count("*").alias("n"))
    first = store(first.filter("n > 1"), "repeated_units")
    is_common = F.col("n") > found.count() // COMMON
    common = F.broadcast(first.filter(is_common))
    others = found.join(common.select("key"), "key", "left_anti").join(first.filter(~is_common).hint("merge"), "key")
    later = found.join(common, "key").unionByName(others).filter("not struct(id, version, unit) <=> first")
    return later.groupBy("id", "version").agg(F.collect_set("unit").alias("units"))


def remove_repeated_passages(
    docs: DataFrame, least_words: int = LEAST_WORDS, id_col: str = "doc_id", text_col: str = "text", line_words: int | None = None
) -> DataFrame:
    """Cut every repeated passage of at least ``least_words`` words out of all texts but the first that has it.

    Returns one row per input row: the id, ``text`` (what is left), ``pieces``
    (the begin and end of each piece left, as byte offsets in the original
    UTF-8 text), ``removed_bytes`` and ``kept`` (something is left). A passage
    repeated within one text stays once, too. Texts that are equal to an earlier
    one are cut whole, also shorter ones. With ``line_words``, so are repeated
    lines from that many words on; by default short lines that documents share, such
    as greetings or footers, stay. A passage that begins or ends within a sentence
    can leave some words there.

    A null text is an empty one. Ids may be null or repeated: different texts
    under one id are ranked by a hash, and rows equal in id and text count as one
    document and give equal results.
    """
    text = F.coalesce(text_col, F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.hash(text).alias("version"), text.alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    line_words = least_words if line_words is None else line_words

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 2):
            units = units_of(batch.column(2), least_words, line_words)
            owner = pa.array(units.key_text)
            columns = [pa.array(units.keys), batch.column(0).take(owner), batch.column(1).take(owner), pa.array(units.key_unit)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "id", "version", "unit"])

    later = _later_units(store(rows.mapInArrow(find, f"key long, id {kind}, version int, unit int"), "units"))
    later = later.withColumnsRenamed({"id": "later_id", "version": "later_version"})
    same = F.col("id").eqNullSafe(F.col("later_id")) & (F.col("version") == F.col("later_version"))
    joined = rows.join(later.hint("merge"), same, "left").select("id", "text", "units")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            texts, left, pieces, removed = batch.column(1), [], [], []
            spans = repeated_spans(units_of(texts, least_words, line_words), batch.column(2), least_words)
            for text, cuts in zip(texts, spans, strict=True):
                data, at, stay = text.as_py().encode(), 0, []
                for begin, end in [*cuts, (None, None)]:
                    if data[at:begin].strip() or not cuts:
                        stay.append({"begin": at, "end": len(data) if begin is None else begin})
                    at = end
                left.append(b"".join(data[p["begin"] : p["end"]] for p in stay).decode())
                pieces.append(stay)
                removed.append(len(data) - sum(p["end"] - p["begin"] for p in stay))
            kept = [bool(text) or not cuts for text, cuts in zip(left, spans, strict=True)]
            columns = [batch.column(0), pa.array(left, pa.string()), pa.array(pieces, piece), pa.array(removed, pa.int64()), pa.array(kept)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "text", "pieces", "removed_bytes", "kept"])

    piece = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
    schema = f"id {kind}, text string, pieces array<struct<begin:long,end:long>>, removed_bytes long, kept boolean"
    return joined.mapInArrow(cut, schema).withColumnRenamed("id", id_col)
