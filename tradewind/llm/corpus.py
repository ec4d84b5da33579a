"""The corpus tables, and intermediate results kept in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradewind import session as S
from tradewind.sources.tables import read_table


def documents(spark: SparkSession, base: str) -> DataFrame:
    """``documents``: doc_id, text, lang, source, n_chars."""
    return read_table(spark, base, "documents")


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` computed once into a new table under the shared folder and read back.

    Later steps read the table instead of repeating the work, and a lost
    executor costs only the tasks that ran on it.
    """
    spark = df.sparkSession
    path = S.run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as keep it apart from the columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
