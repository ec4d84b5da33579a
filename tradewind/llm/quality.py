"""Quality classifier trained on weak labels.

Heuristics vote on every document: is it junk, does it insult? So do annotators,
where a table of their labels covers a document. The voters overlap, contradict each
other and may abstain. Expectation-maximisation over the counts of vote patterns
estimates how reliable each one is. The resulting posteriors label a bounded sample
that trains a linear scorer over hashed words, word beginnings and text
statistics, and the scorer alone judges every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.blocks import in_blocks
from tradewind.llm.corpus import documents, free_name, written
from tradewind.llm.weak_labels import ABSTAIN, posteriors
from tradewind.sources.tables import read_table

# Short function words of English, French, German and Spanish; running text is full of them.
FUNCTION_WORDS = (
    "a and are as at be by for from in is it of on or that the this to was with "
    "au avec dans de des du elle en est et la le les par pas pour que qui sur un une "
    "auf das dem den der die ein eine ist mit nicht sich und von zu "
    "con del el las los no para por se su una y"
).split()
# Insults by what they attack. Each word stands in two of the three lists, so that the lists check each other.
INSULTS = (
    "clown dumb fool idiot loser moron stupid disgusting filth garbage scum trash".split(),
    "clown dumb fool idiot loser moron stupid pathetic useless worthless".split(),
    "disgusting filth garbage scum trash pathetic useless worthless".split(),
)
# The share from which a statistic votes "junk"; each looks for one kind of junk and abstains otherwise.
JUNK_LIMITS = {"symbols": 0.02, "capitals": 0.2, "repeats": 0.1, "content": 0.97}
# Expected number of documents that train the scorer.
TRAINING_DOCUMENTS = 6_000
# How many documents that only heuristics judged an annotated one outweighs.
ANNOTATED_WEIGHT = 10
FEATURES = 1 << 16
STEPS = 200
# Standard deviations from chance at which a feature counts.
LEAST_DEVIATIONS = 6
# Word beginnings that are features beside the whole word, in bytes.
BEGINNINGS = (4, 5, 7)
TARGETS = ("junk", "toxic")

# Kinds of bytes: 0 symbol, 1 small letter, 2 capital, 3 digit, 4 white space, 5 punctuation of running text.
_KIND = np.zeros(256, np.int64)
_KIND[[*range(97, 123), *range(128, 256)]] = 1
_KIND[65:91] = 2
_KIND[48:58] = 3
_KIND[[9, 10, 11, 12, 13, 32]] = 4
_KIND[[ord(c) for c in ".,;:!?'\"()-"]] = 5
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_BASE, _INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)


def _powers(base: int, size: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, base, np.uint64)])


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each word's lower-case bytes, wherever it stands."""
    prefix = np.r_[np.uint64(0), np.cumsum((_LOWER[data] + np.uint64(1)) * _powers(_BASE, len(data))[:-1], dtype=np.uint64)]
    hashes = (prefix[ends] - prefix[starts]) * _powers(_INVERSE, len(data))[starts]
    return hashes ^ hashes >> np.uint64(29)


def _hashes_of(words: list[str]) -> np.ndarray:
    data = np.frombuffer("".join(words).encode(), np.uint8)
    ends = np.cumsum([len(w.encode()) for w in words])
    return np.sort(_word_hashes(data, np.r_[0, ends[:-1]], ends))


_FUNCTION, _INSULT = _hashes_of(FUNCTION_WORDS), [_hashes_of(words) for words in INSULTS]


def _listed(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes


def examine(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Votes per text (1 yes, 0 no, -1 abstain), and (text number, feature) of all hashed features."""
    data = np.frombuffer(b" ".join([t or b"" for t in texts]) + b" ", np.uint8)
    ends = np.cumsum([len(t or b"") + 1 for t in texts])
    owner = np.repeat(np.arange(len(texts)), np.diff(np.r_[0, ends]))
    kind = _KIND[data]
    counts = np.bincount(owner * 6 + kind, minlength=6 * len(texts)).reshape(-1, 6)
    inside = (kind >= 1) & (kind <= 3)
    edges = np.flatnonzero(np.diff(np.r_[0, inside.view(np.int8), 0]))
    hashes, of = _word_hashes(data, edges[::2], edges[1::2]), owner[edges[::2]]
    words = np.maximum(np.bincount(of, minlength=len(texts)), 1)
    again = np.r_[False, (hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])]
    letters = np.maximum(counts[:, 1] + counts[:, 2], 1)
    shares = {
        "symbols": counts[:, 0] / np.maximum(counts.sum(axis=1) - counts[:, 4], 1),
        "capitals": np.where(letters >= 20, counts[:, 2] / letters, 0),
        "repeats": np.bincount(of, again, len(texts)) / words,
        "content": 1 - np.bincount(of, _listed(hashes, _FUNCTION), len(texts)) / words,
    }
    # Too few words to tell: as in running text.
    shares["repeats"] = np.where(words < 20, 0, shares["repeats"])
    shares["content"] = np.where(words < 20, 0.7, shares["content"])
    insults = [np.bincount(of, _listed(hashes, known), len(texts)) for known in _INSULT]
    cast = [shares[name] >= limit for name, limit in JUNK_LIMITS.items()] + [n > 0 for n in insults]
    votes = np.where(np.stack(cast, axis=1), 1, ABSTAIN)
    # Statistics are features too: the twentieth in which a share lies, and the number of insults from each list.
    levels = [np.minimum(20 * s, 19).astype(np.int64) for s in shares.values()]
    levels += [np.minimum(n, 3).astype(np.int64) for n in insults]
    plain = FEATURES - 20 * len(levels)
    present = np.zeros((len(texts), FEATURES), bool)
    starts, stops = edges[::2], edges[1::2]
    for found in (hashes, *(_word_hashes(data, starts, np.minimum(stops, starts + n)) + np.uint64(n) for n in BEGINNINGS)):
        present[of, (found % np.uint64(plain)).astype(np.int64)] = True
    for i, level in enumerate(levels):
        present[np.arange(len(texts)), plain + 20 * i + level] = True
    return votes, *np.nonzero(present)


VOTERS = {"junk": slice(0, len(JUNK_LIMITS)), "toxic": slice(len(JUNK_LIMITS), None)}


def _train(rows: np.ndarray, features: np.ndarray, wanted: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weights of a logistic scorer; the last one is the constant. ``weight`` says how much each document counts.

    Only features that go with the target beyond chance get a weight, so that the
    thousands of other words in a long text don't add up to a verdict.
    """
    yes = np.bincount(features, (weight * wanted)[rows], FEATURES)
    total = np.bincount(features, weight[rows], FEATURES)
    sides = np.stack([weight * wanted, weight * (1 - wanted)])
    share, size = total / weight.sum(), sides.sum(axis=1) + 1e-9
    # Documents of unequal weight prove less than as many of equal weight.
    proof = size**2 / ((sides * weight).sum(axis=1) + 1e-9)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / proof).sum())
    telling = np.abs(yes / size[0] - (total - yes) / size[1]) > LEAST_DEVIATIONS * spread
    keep = telling[features]
    rows, features = rows[keep], features[keep]
    weights, squares = np.zeros(FEATURES + 1), np.full(FEATURES + 1, 1e-8)
    for _ in range(STEPS):
        margin = np.bincount(rows, weights[features], len(wanted)) + weights[-1]
        error = weight * (1 / (1 + np.exp(-np.clip(margin, -50, 50))) - wanted)
        slope = np.r_[np.bincount(features, error[rows], FEATURES), error.sum()] / weight.sum() + 1e-5 * weights
        squares += slope**2
        weights -= 0.5 * slope / np.sqrt(squares)
    return weights


def _beliefs(votes: DataFrame) -> list[dict[tuple, float]]:
    """Per target, the posterior of each pattern of votes (heuristics, then the annotators' vote on the target)."""
    seen = votes.groupBy("votes", *TARGETS).count().toPandas()
    patterns, counts = np.array(seen["votes"].tolist(), np.int64), seen["count"].to_numpy(float)
    out = []
    for target, at in VOTERS.items():
        own = np.column_stack([patterns[:, at], seen[target].to_numpy(np.int64)])
        found = posteriors(own, counts, group=(own[:, -1] != ABSTAIN).astype(np.int64))
        out.append({tuple(p): y for p, y in zip(own.tolist(), found, strict=True)})
    return out


def learn_scorer(docs: DataFrame, labels: DataFrame | None = None) -> np.ndarray:
    """Weights per target from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality, toxic; 0, 1 or null).

    The vote patterns of all documents are counted. The scorer is trained on
    about ``TRAINING_DOCUMENTS`` of them: annotated ones first, then others, which count
    less. Repeated rows train once.
    """

    @F.pandas_udf("array<long>")
    def vote(column: pd.Series) -> pd.Series:
        return pd.Series([v for block in in_blocks(column) for v in examine(block)[0]], dtype=object)

    votes = written(docs.select("doc_id", vote(F.col("text").cast("binary")).alias("votes")), "votes")
    none = F.lit(ABSTAIN)
    if labels is None:
        votes = votes.select("*", none.alias("junk"), none.alias("toxic"), F.lit(False).alias("annotated"))
    else:
        given = labels.groupBy("doc_id").agg(F.max(1 - F.col("quality")).alias("junk"), F.max("toxic").alias("toxic"))
        given = given.where("junk is not null or toxic is not null").withColumn("annotated", F.lit(True))
        votes = votes.join(given, "doc_id", "left").select(
            "doc_id", "votes", *(F.coalesce(c, none).alias(c) for c in TARGETS), F.coalesce("annotated", F.lit(False)).alias("annotated")
        )
    known, others = votes.agg(F.count_if("annotated"), F.count_if(~F.col("annotated"))).first()
    if not known + others:
        return np.zeros((len(TARGETS), FEATURES + 1))
    beliefs = _beliefs(votes)
    # A sample of bounded expected size, so that it can be sent to every task and needs no shuffle of the texts.
    share = F.when(F.col("annotated"), min(1.0, TRAINING_DOCUMENTS / max(known, 1))).otherwise(
        min(1.0, max(0, TRAINING_DOCUMENTS - known) / max(others, 1))
    )
    chosen = votes.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * share).drop("votes").distinct()
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("data"))
    rows = texts.join(F.broadcast(chosen), "doc_id").distinct()

    def train(rows: pd.DataFrame) -> pd.DataFrame:
        owner, features, votes, done = [], [], [], 0
        for block in in_blocks(rows["data"]):
            v, r, f = examine(block)
            votes.append(v)
            owner.append((r + done).astype(np.int32))
            features.append(f.astype(np.int32))
            done += len(block)
        owner, features = np.concatenate(owner), np.concatenate(features)
        votes, weights = np.concatenate(votes), []
        weight = np.where(rows["annotated"], float(ANNOTATED_WEIGHT), 1.0)
        for (target, at), belief in zip(VOTERS.items(), beliefs, strict=True):
            own = np.column_stack([votes[:, at], rows[target].to_numpy(np.int64)])
            weights.append(_train(owner, features, np.array([belief[tuple(v)] for v in own.tolist()]), weight).tobytes())
        return pd.DataFrame({"target": TARGETS, "weights": weights})

    found = {r["target"]: r["weights"] for r in rows.groupBy().applyInPandas(train, "target string, weights binary").collect()}
    return np.stack([np.frombuffer(found[t]) if t in found else np.zeros(FEATURES + 1) for t in TARGETS])


def _scored(docs: DataFrame, labels: DataFrame | None, name: str) -> DataFrame:
    """``docs`` with a struct ``name`` of its scores, junk and toxic."""
    weights = learn_scorer(docs, labels).astype(np.float32)

    @F.pandas_udf("junk double, toxic double")
    def score(column: pd.Series) -> pd.DataFrame:
        found = []
        for block in in_blocks(column):
            _, rows, features = examine(block)
            margin = [np.bincount(rows, w[features], len(block)) + w[-1] for w in weights]
            found.append(1 / (1 + np.exp(-np.clip(np.stack(margin, axis=1), -50, 50))))
        return pd.DataFrame(np.concatenate(found or [np.empty((0, 2))]), columns=list(TARGETS))

    return docs.withColumn(name, score(F.col("text").cast("binary")))


def _accepted(name: str) -> Column:
    return (F.col(f"{name}.junk") < 0.5) & (F.col(f"{name}.toxic") < 0.5)


def classify(docs: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """``docs`` with junk_score, toxic_score (0 to 1) and ``accepted``: both scores under one half.

    A null or empty text scores like other very short texts, and repeated rows
    get the same scores. Labels of unknown documents, or without a value, don't count.
    Columns of ``docs`` that are named like a result are replaced by it.
    """
    name = free_name(docs, "scores")
    results = {"junk_score": F.col(f"{name}.junk"), "toxic_score": F.col(f"{name}.toxic"), "accepted": _accepted(name)}
    return _scored(docs, labels, name).withColumns(results).drop(name)


def keep_accepted(docs: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """``docs`` without the documents that the classifier rejects; all columns stay as they are."""
    name = free_name(docs, "scores")
    return _scored(docs, labels, name).where(_accepted(name)).drop(name)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Scores and decision for every document."""
    docs = documents(spark, base).select("doc_id", "text")
    return classify(docs, read_table(spark, base, "labels")).drop("text")
