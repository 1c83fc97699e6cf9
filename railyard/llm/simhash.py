"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Documents whose 64-bit fingerprints differ in a few bits only are linked, and linked
documents form groups. Equal fingerprints are collapsed first, so thousands of exact copies
cost one row. Two fingerprints within three bits agree on at least two of five bit blocks;
each pair of blocks therefore deals the fingerprints into shards, and no link is lost. A
BK-tree is built over each shard and asked for the neighbours of its members, following only
the edges that the triangle inequality leaves open.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from railyard.llm.common import stored, table
from railyard.llm.components import connected_components

SEED = 42
# Fingerprints per part of a shard. A larger shard is cut into parts, and each pair of parts
# is searched by itself, so a task never holds more than two parts.
PART_SIZE = 1000
# Bound on the node visits of one vectorised search.
VISITS = 4_000_000

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.float64)
_OCTET = 256 * np.arange(8)


def majority_bits(hashes: np.ndarray) -> int:
    """The 64 bits that are set in over half of the hashes, as a signed integer; 0 for none."""
    octets = hashes.view(np.uint8).reshape(-1, 8) + _OCTET
    counts = np.bincount(octets.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def simhash(text: bytes | None, shingle: int) -> int:
    """Fingerprint of one UTF-8 text: majority bits of the XXH64 of its word shingles.

    A to Z are lower-cased. A text of fewer words than a shingle is one shingle; a text
    without words (or a null) has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    joined = map(b" ".join, zip(*(words[i:] for i in range(width))))
    return majority_bits(np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(SEED)), np.uint64))


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash of a text column as a BIGINT."""

    @pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return of(text.cast("binary"))


def build_tree(values: np.ndarray, shard: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A BK-tree per shard: ``(root of each member, edges, child of each edge)``.

    Edge ``65 * parent + distance`` leads to the parent's only child at that distance. All
    members move down together, one level a step; the first to arrive at a free edge
    becomes its node.
    """
    _, first, member = np.unique(shard, return_index=True, return_inverse=True)
    root = first[member]
    at, below = root.copy(), np.flatnonzero(root != np.arange(len(values)))
    edges, children = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    while len(below):
        edge = 65 * at[below] + np.bitwise_count(values[below] ^ values[at[below]])
        taken, first, member = np.unique(edge, return_index=True, return_inverse=True)
        child = below[first]
        edges.append(taken)
        children.append(child)
        at[below] = child[member]
        below = below[at[below] != below]
    edge, child = np.concatenate(edges), np.concatenate(children)
    order = np.argsort(edge)
    return root, edge[order], child[order]


def tree_links(values: np.ndarray, shard: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of one shard that differ in at most ``radius`` bits."""
    node, edges, children = build_tree(values, shard)
    query = np.arange(len(values))
    left, right = [], []
    while len(query):
        distance = np.bitwise_count(values[query] ^ values[node]).astype(np.int64)
        near = (distance <= radius) & (query != node)
        left.append(query[near])
        right.append(node[near])
        low = np.searchsorted(edges, 65 * node + np.maximum(distance - radius, 0))
        high = np.searchsorted(edges, 65 * node + np.minimum(distance + radius, 64), side="right")
        count = high - low
        start = np.repeat(low - np.cumsum(count) + count, count)
        query, node = np.repeat(query, count), children[start + np.arange(len(start))]
    return np.concatenate(left), np.concatenate(right)


def spanning_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The least position that each of ``size`` positions reaches over the links."""
    root = np.arange(size)
    while True:
        least = root.copy()
        np.minimum.at(least, left, root[right])
        np.minimum.at(least, right, root[left])
        least = least[least]
        if np.array_equal(least, root):
            return root
        root = least


def _search_shards(radius: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["members"].map(len).to_numpy()
            cut = np.cumsum(sizes.astype(np.int64) ** 2) // VISITS
            for _, rows in batch["members"].groupby(cut):
                values = np.concatenate(rows.to_list()).astype(np.int64)
                shard = np.repeat(np.arange(len(rows)), rows.map(len))
                root = spanning_roots(len(values), *tree_links(values.view(np.uint64), shard, radius))
                moved = np.flatnonzero(root != np.arange(len(values)))
                yield pd.DataFrame({"a": values[moved], "b": values[root[moved]]})

    return search


def block_masks(radius: int) -> list[int]:
    """Masks of all pairs of ``radius + 2`` bit blocks, as signed integers.

    ``radius`` differing bits touch at most that many blocks, so two values within the
    radius agree under at least one mask.
    """
    blocks = np.array_split(np.arange(64), radius + 2)
    masks = (sum(1 << int(bit) for block in pair for bit in block) for pair in combinations(blocks, 2))
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def near_links(values: DataFrame, radius: int = 3, part_size: int = PART_SIZE) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fingerprint`` values within ``radius`` bits.

    Within a shard the links are thinned to a spanning forest: they join the same groups,
    but their number stays below that of the members however dense a group is.
    """
    keyed = values.select("fingerprint", F.explode(F.array(*(
        F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")).alias("bits"))
        for i, m in enumerate(block_masks(radius))
    ))).alias("shard")).select("fingerprint", "shard.mask", "shard.bits")
    shared = keyed.groupBy("mask", "bits").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / part_size).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    pairs = F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), F.col("own"))
    )
    cells = (
        keyed.join(shared, ["mask", "bits"])
        .withColumn("parts", parts)
        .withColumn("own", own)
        .withColumn("other", F.explode(pairs))
        .groupBy("mask", "bits", F.least("own", "other"), F.greatest("own", "other"))
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    return cells.select("members").mapInPandas(_search_shards(radius), "a long, b long")


def fingerprint_groups(prints: DataFrame, radius: int) -> DataFrame:
    """``(fingerprint, root, component_id)``: the group of each fingerprint and its least doc_id."""
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = connected_components(near_links(firsts.select("fingerprint"), radius))
    members = roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
    linked = firsts.join(members, firsts["fingerprint"] == members["node"]).select("fingerprint", "root", "first")
    least = linked.groupBy("root").agg(F.min("first").alias("least"))
    linked = linked.join(least, "root").select("fingerprint", "root", "least")
    return firsts.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"), F.coalesce("least", "first").alias("component_id")
    )


def near_duplicates(documents: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Fingerprint and group of every document: ``(doc_id, fingerprint, component_id)``.

    ``fingerprint`` is the SimHash as 16 hex digits; ``component_id`` is the least doc_id
    that the document reaches over links of at most ``radius`` differing bits, itself
    included. One row is returned per input row. Null and empty texts have fingerprint
    zero and link like any other. Rows without a doc_id take part; their group is null when
    no other member has an id. Other columns are ignored.
    """
    prints = stored(documents.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint")), "simhash")
    return prints.join(fingerprint_groups(prints, radius), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_per_group(documents: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """The documents without their near duplicates: of each group one row stays.

    It is the row of the least doc_id, and of these that of the least text hash; rows without
    a doc_id come last. Rows that share a doc_id but no similar text belong to different
    groups, so each group keeps its own.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("content"))
    prints = stored(documents.select("doc_id", key.alias("key"), fingerprint(F.col("text"), shingle).alias("fingerprint")), "simhash")
    best = prints.groupBy("fingerprint").agg(F.min("key").alias("key"))
    kept = best.join(fingerprint_groups(prints, radius), "fingerprint").groupBy("root").agg(F.min("key").alias("key"))
    rows = documents.select(F.struct("*").alias("row"), key.alias("key")).select("row", "key.*")
    names = ["unnamed", "id", "content"]
    return rows.join(kept.select("key.*"), names, "left_semi").dropDuplicates(names).select("row.*")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document of the corpus."""
    return near_duplicates(table(spark, root, "documents"))
