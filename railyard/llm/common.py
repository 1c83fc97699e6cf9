"""Reading input tables and storing intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railyard.session import fresh_root

# A word is a run of characters other than space, tab, line feed, vertical tab, form feed
# and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the data root."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Several later steps can then use it without computing it again, and the loss of an
    executor costs no more than rereading it.
    """
    path = fresh_root(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
