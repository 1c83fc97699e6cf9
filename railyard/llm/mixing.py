"""Mixing the sources of a corpus to target weights by systematic sampling.

Every document of a source is expected the same number of times, the source's target over
its size. Laid end to end, the expected copies of its documents fill a line; a comb with one
tooth per unit and one random offset is put on it, and a document is emitted once per tooth
that falls on its stretch. The documents lie in order of size, so each tooth stands for
documents of nearly its own size and the words taken stay close to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railyard.llm.common import WORD, stored, table

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_COPIES = 2.0
SEED = 17
# Documents of one source and size are dealt into this many slices, so that a very common
# size is not ranked in one task.
SLICES = 64


def source_targets(sizes: DataFrame, weights=WEIGHTS, total_share=TOTAL_SHARE, cap=MAX_COPIES) -> DataFrame:
    """Words to take of each source: ``(source, source_size, target)``.

    Sources in code point order, null last, get ``weights`` in turn and share
    ``total_share`` times all words by weight. A target stops at ``cap`` times its source's
    size; what it leaves goes to the others by weight. With the sources in order of size per
    weight, the share per weight grows with each source that is filled up to its stop, and
    falls again once filled sources could have taken more: the greatest is the one to use.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("room", F.col("source").asc_nulls_last())
    everyone = Window.partitionBy(F.lit(0))
    turn = F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights)))
    filled = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double"))
        .withColumn("limit", cap * F.col("source_size"))
        .withColumn("room", F.col("limit") / F.col("weight"))
        .withColumn("before", F.sum("limit").over(filling) - F.col("limit"))
        .withColumn("open", F.sum("weight").over(everyone) - F.sum("weight").over(filling) + F.col("weight"))
        .withColumn("level", (total_share * F.sum("source_size").over(everyone) - F.col("before")) / F.col("open"))
        .withColumn("share", F.max("level").over(everyone))
    )
    target = F.least("limit", F.col("share") * F.col("weight"))
    return filled.select("source", "source_size", target.alias("target"))


def uniform(seed: int, *columns: str | Column) -> Column:
    """A number from 0 up to 1 that depends on the columns and the seed alone."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 52)) / F.lit(float(1 << 52))


def sized(documents: DataFrame, *columns: Column) -> DataFrame:
    """``(doc_id, source, size, content)`` and the given columns; ``content`` is a hash of the text."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return documents.select("doc_id", "source", size.alias("size"), F.xxhash64("text").alias("content"), *columns)


def with_copies(rows: DataFrame, sizes: DataFrame, weights=WEIGHTS, total_share=TOTAL_SHARE, cap=MAX_COPIES,
                seed=SEED) -> DataFrame:
    """The sized rows with ``source_size``, ``target`` and ``copies``.

    ``sizes`` holds the same rows; their number and sizes are taken from there.
    """
    targets = source_targets(sizes, weights, total_share, cap)
    # Keys without nulls let the ranking and the join share one shuffle of the rows.
    cell = ["named", "unnamed", "size", "slice"]
    keys = {
        "named": F.coalesce("source", F.lit("")),
        "unnamed": F.col("source").isNull(),
        "slice": F.pmod(F.xxhash64(F.lit(seed), "doc_id", "content"), F.lit(SLICES)),
    }
    along = Window.partitionBy("source").orderBy("size", "slice")
    cells = (
        sizes.withColumns(keys)
        .groupBy("source", *cell)
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("before", F.sum("rows").over(along) - F.col("rows"))
        .alias("c")
        .join(targets.alias("t"), F.col("c.source").eqNullSafe(F.col("t.source")))
        .select(*cell, "before", "source_size", "target")
    )
    order = F.xxhash64(F.lit(seed + 1), "doc_id", "content"), "doc_id", "content"
    ranked = rows.withColumns(keys).withColumn(
        "rank", F.row_number().over(Window.partitionBy(*cell).orderBy(*order))
    )
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    end = F.col("before") + F.col("rank")
    offset = uniform(seed, "source")
    copies = F.floor(end * expected + offset) - F.floor((end - 1) * expected + offset)
    return ranked.join(cells, cell).select(*rows.columns, "source_size", "target", copies.cast("long").alias("copies"))


def mix_sources(documents: DataFrame, **options) -> DataFrame:
    """How often the mix takes each document.

    Returns ``(doc_id, source, size, source_size, target, copies)``, one row per input row;
    ``size`` counts the words of the text, 0 for a null. Rows with a null source form a
    source of their own. Equal rows may differ in copies; reruns on the same rows agree. A
    source without words has target 0 and gives no copies. Other columns are ignored.
    """
    sizes = stored(sized(documents), "mix-sizes")
    return with_copies(sizes, sizes, **options).drop("content")


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: each row as often as it is taken, numbered by ``copy`` from 1.

    Rows that share a doc_id, or have none, are taken each by itself.
    """
    columns = [c for c in documents.columns if c != "copy"]
    rows = sized(documents, F.struct(*columns).alias("row"))
    taken = with_copies(rows, stored(sized(documents), "mix-sizes"), **options).where("copies > 0")
    copy = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")
    return taken.select("row", copy).select("row.*", "copy")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of every document of the corpus."""
    mix = mix_sources(table(spark, root, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")
