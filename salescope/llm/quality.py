"""A document quality classifier learned from weak labels.

A document is good if it is neither junk nor toxic. For each of the two faults
overlapping heuristics vote, as do people's labels where there are some; any of
them may abstain. Expectation-maximisation over the votes of all documents
estimates how each labeller votes on faulty and on sound ones, and from that
the posterior chance of a fault. The posteriors train a linear scorer for each
fault over hashed words and word beginnings, which also judges what no
heuristic knows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.shared import store
from salescope.llm.word_hashes import mix, small_batches, words_of

REJECT, ACCEPT, ABSTAIN = 0, 1, 2
# Common English insults.
INSULTS = ("clown", "disgusting", "fool", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")
JUNK = ("symbols", "capitals", "variety", "bars", "people_junk")
TOXIC = ("insults", "people_toxic")
HEURISTICS = (*JUNK[:-1], *TOXIC[:-1])
BUCKETS = 1 << 20
OTHERS = 50  # with so many documents that people voted on, each of the others counts half
PREFIXES = (4, 6)  # bytes at the beginning of a word that count as features of their own
_STYLE = 64  # further weights, for the shares below in tenths
_PARTS = np.ones(256, bool)  # all but letters, digits and bytes of other alphabets part words
_PARTS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#$%&*+<=>@^_`{|}~!")] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_insults = words_of(pa.array(INSULTS)).hashes


def document_features(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Heuristic votes (a row per text) and the active weights of the scorer for each text."""
    words = words_of(texts, _PARTS)
    count = lambda table: np.diff(np.concatenate([[0], np.cumsum(table[words.data])])[words.starts])
    letters, symbols, upper, bars = (count(t).astype(float) for t in (_LETTER, _SYMBOL, _UPPER, np.arange(256) == 124))
    sizes = np.diff(words.first)
    hashes, known = [words.hashes], np.zeros(len(words.hashes), np.uint64)
    for k in range(max(PREFIXES)):
        at = words.begins + k
        inside = at < words.ends
        known[inside] |= _LOWER[words.data[at[inside]]] << np.uint64(8 * k)
        if k + 1 in PREFIXES:
            hashes.append(mix(known + np.uint64(k)))
    buckets = (np.stack(hashes) >> np.uint64(64 - 20)).astype(np.int32)
    features, variety, insults = [], np.ones(len(sizes)), np.zeros(len(sizes), int)
    insult = np.concatenate([[0], np.cumsum(np.isin(words.hashes, _insults))])
    for k, (begin, end) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
        features.append(np.unique(buckets[:, begin:end]))
        variety[k] = len(np.unique(buckets[0, begin:end])) / max(1, min(end - begin, 200))
        insults[k] = insult[end] - insult[begin]
    shares = np.stack([symbols / np.maximum(letters, 1), upper / np.maximum(letters, 1), np.minimum(variety, 1), 10 * bars / np.maximum(letters, 1)])
    tenths = np.minimum(np.ceil(10 * shares), 15).astype(np.int32)
    features = [np.append(f, BUCKETS + 16 * np.arange(4, dtype=np.int32) + tenths[:, k]) for k, f in enumerate(features)]
    vote = lambda bad, good: np.where(bad, REJECT, np.where(good, ACCEPT, ABSTAIN))
    long = sizes >= 20
    votes = [
        vote(shares[0] > 0.15, shares[0] < 0.05), vote(long & (shares[1] > 0.4), shares[1] < 0.2),
        vote(long & (variety < 0.25), long & (variety > 0.4)), vote(shares[3] > 0.2, bars == 0),
        vote(insults > 0, False),
    ]
    return np.stack(votes, axis=1).astype(np.int8), features


def estimate_labellers(votes: np.ndarray, counts: np.ndarray, prior: float = 0.8, rounds: int = 200):
    """Expectation-maximisation over distinct vote patterns and how often each occurs.

    Returns the share of good documents, the chances of each vote of each
    labeller on bad and good documents, and the posterior of each pattern.
    Labellers start out as right in four votes of five.
    """
    chosen = np.eye(3)[votes]  # pattern, labeller, vote
    overall = np.einsum("plv,p->lv", chosen, counts) / counts.sum()
    lean = np.array([[1.6, 0.4, 1.0], [0.4, 1.6, 1.0]])
    chances = overall[None] * lean[:, None, :] + 1e-6
    chances /= chances.sum(-1, keepdims=True)
    good = np.array([1 - prior, prior])
    for _ in range(rounds):
        joint = np.log(good) + np.einsum("plv,clv->pc", chosen, np.log(chances))
        posterior = np.exp(joint - joint.max(1, keepdims=True))
        posterior /= posterior.sum(1, keepdims=True)
        weight = posterior * counts[:, None]
        before, good = good, np.clip(weight.sum(0) / counts.sum(), 1e-6, 1)
        chances = np.einsum("pc,plv->clv", weight, chosen) + 0.5
        chances /= chances.sum(-1, keepdims=True)
        if np.abs(before - good).max() < 1e-7:
            break
    return good[1], chances, posterior[:, 1]


def train_scorer(features: list[np.ndarray], sound: np.ndarray, trust: np.ndarray, least: int = 5, rounds: int = 60) -> np.ndarray:
    """Logistic regression on sets of features; the last weight is the constant.

    ``trust`` says how much each document counts. Only features that speak for a
    fault take part (at least e times as frequent in faulty documents, and in
    ``least`` documents or more), so a long text cannot hide one behind much
    ordinary prose. They are scaled by their log odds, and both classes weigh the same.
    """
    width = BUCKETS + _STYLE
    share = np.clip(np.average(sound, weights=trust), 1e-3, 1 - 1e-3)
    seen, users, good = np.zeros((3, width))
    for k in range(0, len(features), 1000):  # some at a time, which keeps the arrays small
        part = slice(k, k + 1000)
        columns, sizes = np.concatenate(features[part]), [len(f) for f in features[part]]
        seen += np.bincount(columns, minlength=width)
        users += np.bincount(columns, np.repeat(trust[part], sizes), width)
        good += np.bincount(columns, np.repeat((trust * sound)[part], sizes), width)
    odds = np.log(good / share + 1) - np.log((users - good) / (1 - share) + 1)
    odds[(seen < least) | ((odds > -1) & (np.arange(width) < BUCKETS))] = 0
    used = [f[odds[f] != 0] for f in features]
    columns, rows = np.concatenate(used), np.repeat(np.arange(len(used)), [len(f) for f in used])
    scale = odds[columns]
    balance = np.where(sound > 0.5, 0.5 / share, 0.5 / (1 - share)) * trust / trust.mean()
    weights, squares = np.zeros(width + 1), np.full(width + 1, 1e-8)
    for _ in range(rounds):
        score = np.bincount(rows, weights[columns] * scale, len(features)) + weights[-1]
        error = balance * (1 / (1 + np.exp(-np.clip(score, -30, 30))) - sound)
        gradient = np.append(np.bincount(columns, error[rows] * scale, width), error.sum()) / len(features) + 1e-5 * weights
        squares += gradient**2
        weights -= 0.4 * gradient / np.sqrt(squares)
    return np.append(weights[:-1] * odds, weights[-1]).astype(np.float32)


def classify_quality(
    docs: DataFrame, labels: DataFrame | None = None, sample: int = 12_000, least: float = 0.5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Score every document; keep those that are likely good.

    ``labels`` (``doc_id``, ``quality``, ``toxic``; 0 or 1) are people's votes on
    some documents: good means of quality 1 and not toxic. Returns one row per
    input row: the id, ``score`` (0 to 1, by the worse of both faults),
    ``weak_score`` (the labellers' posterior) and ``kept`` (``score`` of at least
    ``least``). A null text is an empty one; ids may be null or repeated, and
    people's votes count for all rows of an id. Of several votes on one document
    the worst counts.

    The labellers are estimated over all documents. The scorer is trained on the
    posteriors of about ``sample`` documents, which bounds what the driver holds:
    half of them such that people have voted on, half any others. The more of
    the former there are, the less each of the others counts.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    session, everyone = docs.sparkSession, [*JUNK, *TOXIC]
    if labels is None:
        labels = session.createDataFrame([], f"doc_id {kind}, quality int, toxic int")
    said = labels.groupBy(F.col("doc_id").alias("id")).agg(F.min("quality").alias("sound"), F.min(1 - F.col("toxic")).alias("mild"))
    said = store(said.filter("id is not null and (sound is not null or mild is not null)"), "people")

    def run(weights=None, active_too: bool = False):
        def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches, 1):
                votes, active = document_features(batch.column(1))
                columns = {"id": batch.column(0)} | {n: pa.array(v) for n, v in zip(HEURISTICS, votes.T, strict=True)}
                if active_too:
                    columns["active"] = pa.array([a.tobytes() for a in active], pa.binary())
                if weights is not None:
                    sums = np.array([min(w[a].sum() + w[-1] for w in weights.value) for a in active])
                    columns["score"] = pa.array(1 / (1 + np.exp(-np.clip(sums, -30, 30))), pa.float64())
                yield pa.RecordBatch.from_pydict(columns)

        return judge

    def voted(texts: DataFrame, judge, more: str = "") -> DataFrame:
        """The votes of heuristics and people on each of ``texts``."""
        votes = texts.mapInArrow(judge, f"id {kind}, " + ", ".join(f"{n} byte" for n in HEURISTICS) + more).join(said, "id", "left")
        people = {"people_junk": "sound", "people_toxic": "mild"}
        return votes.withColumns({n: F.coalesce(c, F.lit(ABSTAIN)).cast("byte") for n, c in people.items()}).drop("sound", "mild")

    patterns = voted(rows, run()).groupBy(*everyone).count().toPandas()
    if patterns.empty:
        return rows.selectExpr("id", "cast(null as double) score", "cast(null as double) weak_score", "false kept").withColumnRenamed("id", id_col)
    counts = patterns["count"].to_numpy(float)
    sound, mild = (estimate_labellers(patterns[list(group)].to_numpy(), counts)[2] for group in (JUNK, TOXIC))
    weak = patterns[everyone].assign(sound=sound, mild=mild)
    weak = F.broadcast(session.createDataFrame(weak, ", ".join(f"{n} byte" for n in everyone) + ", sound double, mild double"))

    def drawn(total: float, *columns: str):
        return F.pmod(F.xxhash64(*columns, F.lit(7)), F.lit(1 << 40)) < int((1 << 40) * min(1.0, sample / 2 / max(total, 1)))

    chosen = said.filter(drawn(said.count(), "id")).select("id", F.lit(True).alias("by_people"))
    chosen = rows.join(F.broadcast(chosen), "id", "left").filter(F.col("by_people") | drawn(counts.sum(), "id", "text"))
    train = voted(chosen.select("id", "text"), run(active_too=True), ", active binary").join(weak, everyone).toPandas()
    by_people = ((train["people_junk"] != ABSTAIN) | (train["people_toxic"] != ABSTAIN)).to_numpy()
    trust = np.where(by_people, 1.0, OTHERS / (OTHERS + by_people.sum()))
    active = [np.frombuffer(a, np.int32) for a in train.pop("active")]
    fit = lambda fault: train_scorer(active, train[fault].to_numpy(), trust) if active else np.append(np.zeros(BUCKETS + _STYLE), 1)
    weights = session.sparkContext.broadcast([fit("sound"), fit("mild")])
    scored = voted(rows, run(weights), ", score double").join(weak, everyone)
    weak_score = (F.col("sound") * F.col("mild")).alias("weak_score")
    return scored.select(F.col("id").alias(id_col), "score", weak_score, (F.col("score") >= least).alias("kept"))
