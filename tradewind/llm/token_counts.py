"""Exact token counts of documents and their prefixes.

A document is read once. Its prefix table holds the change of the token count
at every character, one byte each, and answers later questions without the
tokenizer: how many tokens the first n characters have, and how much of the
text fits into a budget.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.corpus import documents
from tradewind.llm.tokens import prefix_counts

VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024


def prefix_table(text: Column, vocabulary: str) -> Column:
    """Binary column: for every character of ``text``, the change of the token count (signed byte). Null gives null."""

    @F.pandas_udf("binary")
    def table(texts: pd.Series) -> pd.Series:
        counter = prefix_counts(vocabulary)
        return pd.Series([None if t is None else counter.steps(t).tobytes() for t in texts], dtype=object)

    return table(text)


def tokens_within(table: Column, limit: int) -> Column:
    """Struct of a prefix table: ``n_tokens`` of the whole text and ``fitting_chars``, its longest prefix in ``limit``."""

    @F.pandas_udf("n_tokens long, fitting_chars long")
    def answer(tables: pd.Series) -> pd.DataFrame:
        totals, fits = [], []
        for steps in tables:
            counts = np.cumsum(np.frombuffer(steps or b"", np.int8), dtype=np.int64)
            total = int(counts[-1]) if len(counts) else 0
            within = len(counts) if total <= limit else int(np.flatnonzero(np.r_[0, counts] <= limit)[-1])
            totals.append(total)
            fits.append(within)
        return pd.DataFrame({"n_tokens": totals, "fitting_chars": fits}, dtype="int64")

    return answer(table)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit, fitting_chars) of every row of ``docs`` (doc_id, text).

    No special tokens are added; special strings inside a text count as the
    vocabulary's special tokens. A null text counts as empty: no bytes and no
    tokens. Repeated rows and rows without doc_id are counted like any other.
    """
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        tokens_within(prefix_table(F.col("text"), vocabulary), limit).alias("t"),
    )
    return counted.select(
        "doc_id", "n_bytes", "t.n_tokens", (F.col("t.n_tokens") > limit).alias("over_limit"), "t.fitting_chars"
    )


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Token counts of every document, and how much of it fits into 1,024 tokens."""
    return count_tokens(documents(spark, base), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
