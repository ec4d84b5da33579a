"""Language identification by n-gram filters that answer for all languages at once.

The frequent letter trigrams of each language go into its Bloom filter. The
filters are stored bit-sliced: one cell holds one bit per language, so the cells of
a trigram, combined by AND, name all languages that contain it. A text's language is
the one that contains most of its trigrams, after correction for the share
that its filter would claim by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.blocks import in_blocks
from tradewind.llm.corpus import documents, free_name

UNKNOWN = "und"
FOLDS = 5
# Documents per language from which trigrams are learned (expected size of the sample).
LEARNED_DOCUMENTS = 3_000
# A trigram belongs to a language from this share of the language's trigrams on, so a filter holds at most 1 / share.
LEAST_SHARE = 2e-5
CELLS = 1 << 19
HASHES = 2
LANGUAGES_PER_WORD = 64


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, trigram) of all trigrams. Everything but letters is a space, and spaces in a row are one."""
    lowered = [f" {(t or '').lower()} " for t in texts]
    points = np.frombuffer("".join(lowered).encode("utf-32-le", "replace"), np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in lowered])
    points = np.where(_letters()[points], points, 32)
    keep = np.r_[True, (points[1:] != 32) | (points[:-1] != 32) | (owner[1:] != owner[:-1])]
    points, owner = points[keep].astype(np.int64), owner[keep]
    grams = points[:-2] << 42 | points[1:-1] << 21 | points[2:]
    inside = (owner[:-2] == owner[2:]) & (points[1:-1] != 32)
    return owner[:-2][inside], grams[inside]


def _cells(grams: np.ndarray) -> Iterator[np.ndarray]:
    """The cells of each trigram, one array per hash function."""
    mixed = grams.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93)
    for k in range(HASHES):
        yield (mixed >> np.uint64(64 - 21 * (k + 1)) & np.uint64(CELLS - 1)).astype(np.int64)


class LanguageFilters:
    """Bit-sliced Bloom filters: ``cells[w, c]`` has bit l for language ``64 * w + l``."""

    def __init__(self, languages: list[str], language: np.ndarray, grams: np.ndarray) -> None:
        self.languages = languages
        self.cells = np.zeros((-(-len(languages) // LANGUAGES_PER_WORD), CELLS), np.uint64)
        word, bit = np.divmod(language, LANGUAGES_PER_WORD)
        for at in _cells(grams):
            np.bitwise_or.at(self.cells, (word, at), np.uint64(1) << bit.astype(np.uint64))
        full = [(self._bit(self.cells, i) != 0).mean() for i in range(len(languages))]
        self.by_chance = np.minimum(np.array(full) ** HASHES, 0.99)

    @staticmethod
    def _bit(masks: np.ndarray, language: int) -> np.ndarray:
        word, bit = divmod(language, LANGUAGES_PER_WORD)
        return masks[word] >> np.uint64(bit) & np.uint64(1)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text; the score is the best language's part of all languages' evidence."""
        owner, grams = trigrams(texts)
        if not len(grams) or not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        first, second = (self.cells[:, at] for at in _cells(grams))
        masks = first & second
        count = np.bincount(owner, minlength=len(texts))
        share = np.stack(
            [np.bincount(owner, self._bit(masks, i), len(texts)) for i in range(len(self.languages))], axis=1
        ) / np.maximum(count, 1)[:, None]
        share = np.clip((share - self.by_chance) / (1 - self.by_chance), 1e-6, 1)
        best = share.argmax(axis=1)
        score = np.where(count > 0, share.max(axis=1) / share.sum(axis=1), 0.0)
        return [self.languages[b] if c else UNKNOWN for b, c in zip(best, count, strict=True)], score


def learn_filters(labelled: DataFrame) -> LanguageFilters:
    """Filters from ``labelled`` (text, lang), rows without either left out.

    At most about ``LEARNED_DOCUMENTS`` documents per language are read; their
    trigrams are counted by Spark, and only the frequent ones, a bounded
    number per language, reach the driver.
    """
    usable = labelled.where("text is not null and lang is not null").select("text", "lang")
    sizes = {r[0]: r[1] for r in usable.groupBy("lang").count().collect()}
    languages = sorted(sizes)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for block in in_blocks(texts):
                    grams, n = np.unique(trigrams(block)[1], return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": grams, "n": n})

    sample = usable.sampleBy("lang", {lang: min(1.0, LEARNED_DOCUMENTS / n) for lang, n in sizes.items()}, seed=11)
    counts = sample.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = counts.join(totals, "lang").where(F.col("n") >= F.col("total") * LEAST_SHARE).select("lang", "gram").toPandas()
    place = {lang: i for i, lang in enumerate(languages)}
    return LanguageFilters(languages, frequent["lang"].map(place).to_numpy(np.int64), frequent["gram"].to_numpy(np.int64))


def identify(texts: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``texts`` with ``lang_pred`` and ``score`` (0 to 1) of its column ``text``.

    A null text, or one without letters, is ``und`` with score 0. Equally good languages go by name.
    Columns that are named like a result are replaced by it.
    """

    @F.pandas_udf("lang string, score double")
    def predict(column: pd.Series) -> pd.DataFrame:
        found = [filters.predict(block) for block in in_blocks(column)]
        return pd.DataFrame(
            {"lang": [lang for langs, _ in found for lang in langs], "score": np.concatenate([s for _, s in found] or [[]])}
        )

    name = free_name(texts, "found")
    results = {"lang_pred": F.col(f"{name}.lang"), "score": F.col(f"{name}.score")}
    return texts.withColumn(name, predict("text")).withColumns(results).drop(name)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document. One fifth of them, by a checksum of the id, is never learned from."""
    docs = documents(spark, base)
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    filters = learn_filters(docs.where(fold != 0).select("text", "lang"))
    found = identify(docs.select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), "text"), filters)
    return found.select("doc_id", "held_out", "lang_pred", "score")
