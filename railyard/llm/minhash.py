"""Near-duplicate documents by one-permutation MinHash and confirmed Jaccard similarity.

One hash of every word shingle serves all bins of a document's sketch: the hash range is cut
into bins, each bin keeps its least value, and an empty bin borrows the value of another one
in an order fixed for that bin. Bins are read in bands, and documents that agree on a band
share a bucket. In each bucket a hub is compared with all others, so candidates form stars
and not all pairs. What a star leaves apart may still be linked without its hub; only such
members are compared with each other, in blocks of bounded size. Every link is confirmed on
the full shingle sets, and equal sets are one set from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from railyard.llm.common import stored, table
from railyard.llm.components import connected_components
from railyard.llm.simhash import spanning_roots

BINS = 100
# Chance that two sets of exactly the wanted similarity share no bucket.
MISS = 1e-5
# Members of a star are dealt into this many slices, each with a copy of the hub's set.
SLICES = 256
# Shingles and members of a block; a larger bucket is cut into parts that are compared in pairs.
BLOCK_SHINGLES, BLOCK_MEMBERS = 200_000, 1_000

_RANDOM = np.random.default_rng(11)
_EDGES = np.array([-(-(i << 64) // BINS) for i in range(BINS)], np.uint64)
_DONORS = np.array([_RANDOM.permutation(BINS) for _ in range(BINS)])
_MIX = _RANDOM.integers(1 << 62, size=BINS, dtype=np.uint64) * 2 + 1


def band_rows(percent: int) -> int:
    """The most bins a band may have for similar sets to share a bucket almost surely."""
    return max(r for r in range(1, 21) if r == 1 or (1 - (percent / 100) ** r) ** (BINS // r) < MISS)


def shingle_hashes(text: bytes | None, shingle: int) -> np.ndarray:
    """Sorted hashes of the distinct word shingles of a UTF-8 text, A to Z lower-cased.

    A text of fewer words than a shingle is one shingle; one without words has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    width = min(shingle, len(words))
    joined = map(b" ".join, zip(*(words[i:] for i in range(width))))
    return np.unique(np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(0)), np.uint64))


def bin_values(hashes: np.ndarray) -> np.ndarray:
    """The least hash of each bin, empty bins filled from others; ``hashes`` is sorted, not empty."""
    first = np.searchsorted(hashes, _EDGES)
    full = np.append(first[1:], len(hashes)) > first
    donor = np.arange(BINS)
    empty = np.flatnonzero(~full)
    donor[empty] = _DONORS[empty, full[_DONORS[empty]].argmax(axis=1)]
    return hashes[first[donor]]


def band_keys(hashes: np.ndarray, rows: int) -> np.ndarray:
    """One bucket key per band of ``rows`` bins."""
    if not len(hashes):
        return np.empty(0, np.int64)
    used = BINS // rows * rows
    mixed = (bin_values(hashes)[:used] * _MIX[:used]).reshape(-1, rows).sum(axis=1, dtype=np.uint64)
    return mixed.view(np.int64)


def shingles(text: Column, shingle: int) -> Column:
    """The sorted shingle hashes of a text column, eight bytes each."""

    @pandas_udf("binary")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_hashes(t, shingle).tobytes() for t in texts], dtype=object)

    return of(text.cast("binary"))


def sketch(text: Column, shingle: int, percent: int) -> Column:
    """``(n_shingles, set_id, keys)`` of a text column; ``set_id`` names the shingle set."""
    rows = band_rows(percent)

    @pandas_udf("n_shingles long, set_id binary, keys array<long>")
    def of(texts: pd.Series) -> pd.DataFrame:
        found = [shingle_hashes(t, shingle) for t in texts]
        return pd.DataFrame({
            "n_shingles": np.array([len(h) for h in found], np.int64),
            "set_id": [xxhash.xxh3_128_digest(h.tobytes()) for h in found],
            "keys": [band_keys(h, rows) for h in found],
        })

    return of(text.cast("binary"))


def _compare_with_hub(percent: int):
    """Links between each hub and its star; the hub's row comes before its members' rows."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hub = np.empty(0, np.uint64)
        for batch in batches:
            near = np.zeros(len(batch), bool)
            for i, (member, shingles) in enumerate(zip(batch["member"], batch["shingles"])):
                found = np.frombuffer(shingles, np.uint64)
                if not member:
                    hub = found
                elif 100 * min(len(hub), len(found)) >= percent * max(len(hub), len(found)):
                    both = len(np.intersect1d(hub, found, assume_unique=True))
                    near[i] = 100 * both >= percent * (len(hub) + len(found) - both)
            yield batch.loc[near, ["hub", "set_id"]].rename(columns={"hub": "a", "set_id": "b"})

    return compare


def star_links(stars: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(hub, set_id)`` of ``stars`` that are similar, as ``(a, b)``."""
    dealt = stars.withColumn("slice", F.pmod(F.xxhash64("set_id"), F.lit(SLICES)))
    members = dealt.join(sets, "set_id").select("hub", "slice", F.lit(True).alias("member"), "set_id", "shingles")
    hubs = dealt.select("hub", "slice").distinct().join(sets, F.col("hub") == F.col("set_id"))
    rows = members.unionByName(hubs.select("hub", "slice", F.lit(False).alias("member"), "set_id", "shingles"))
    ordered = rows.repartition("hub", "slice").sortWithinPartitions("hub", "slice", "member")
    return ordered.mapInPandas(_compare_with_hub(percent), "a binary, b binary")


def similar_pairs(sets: list[np.ndarray], percent: int, columns: int = 4096) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of sets that are similar."""
    size = np.array([len(s) for s in sets])
    _, shingle, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), size)
    common = times[shingle] > 1
    shingle, owner = np.unique(shingle[common], return_inverse=True)[1], owner[common]
    order = np.argsort(shingle, kind="stable")
    shingle, owner = shingle[order], owner[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shingle[-1]) + 1 if len(shingle) else 0, columns):
        low, high = np.searchsorted(shingle, [start, start + columns])
        present = np.zeros((len(sets), columns), np.float32)
        present[owner[low:high], shingle[low:high] - start] = 1
        both += present @ present.T
    return np.nonzero(np.triu(100 * both.astype(np.int64) >= percent * (size[:, None] + size - both.astype(np.int64)), 1))


def _compare_blocks(percent: int):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for members in batch["members"]:
                ids = np.array([m["set_id"] for m in members], object)
                root = spanning_roots(len(ids), *similar_pairs([np.frombuffer(m["shingles"], np.uint64) for m in members], percent))
                moved = np.flatnonzero(root != np.arange(len(ids)))
                yield pd.DataFrame({"a": ids[moved], "b": ids[root[moved]]})

    return compare


def block_links(buckets: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect all similar sets of each bucket ``(key, set_id, n_shingles)``."""
    sizes = buckets.groupBy("key").agg(
        F.greatest(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES), F.ceil(F.count(F.lit(1)) / BLOCK_MEMBERS)).cast("int").alias("parts")
    )
    own = F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")
    others = F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), F.col("own"))
    cells = (
        buckets.select("key", "set_id").join(sizes, "key").withColumn("own", own)
        .withColumn("other", F.explode(F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(others)))
        .join(sets, "set_id")
        .groupBy("key", F.least("own", "other"), F.greatest("own", "other"))
        .agg(F.collect_list(F.struct("set_id", "shingles")).alias("members"))
    )
    return cells.select("members").mapInPandas(_compare_blocks(percent), "a binary, b binary")


def shingle_sets(documents: DataFrame, sketches: DataFrame, wanted: DataFrame, shingle: int) -> DataFrame:
    """``(set_id, shingles)`` of the wanted sets, read again from one text of each."""
    texts = documents.select(F.xxhash64("text").alias("content"), "text").dropDuplicates(["content"])
    chosen = sketches.join(wanted, "set_id", "left_semi").groupBy("set_id").agg(F.min("content").alias("content"))
    return texts.join(chosen, "content").select("set_id", shingles(F.col("text"), shingle).alias("shingles"))


def similar_set_groups(documents: DataFrame, sketches: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``(node, root)`` of all shingle sets that are linked to another one, roots left out."""
    keyed = sketches.where("n_shingles > 0").select("set_id", "n_shingles", "keys").dropDuplicates(["set_id"])
    keyed = keyed.select("set_id", "n_shingles", F.explode("keys").alias("key"))
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = stored(keyed.join(sizes, "key"), "minhash-buckets")
    # A set that meets many others, over all its bands, lies in the middle of its kind.
    weight = shared.groupBy("set_id").agg(F.sum("size").alias("weight"))
    hubs = shared.join(weight, "set_id").groupBy("key").agg(F.max(F.struct("weight", "set_id"))["set_id"].alias("hub"))
    starred = stored(shared.join(hubs, "key").where("set_id <> hub"), "minhash-stars")
    sets = stored(shingle_sets(documents, sketches, shared.select("set_id").distinct(), shingle), "minhash-sets")
    links = stored(star_links(starred.select("hub", "set_id").distinct(), sets, percent), "minhash-links")
    roots = connected_components(links)
    group = F.coalesce("root", "set_id")
    apart = (
        starred.join(roots, F.col("set_id") == F.col("node"), "left")
        .groupBy("key").agg(F.min(group).alias("low"), F.max(group).alias("high")).where("low <> high")
    )
    rest = block_links(starred.join(apart, "key", "left_semi"), sets, percent)
    return connected_components(links.unionByName(rest))


def near_duplicates(documents: DataFrame, shingle: int = 3, percent: int = 85) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` of every document, one row per input row.

    Documents are linked if their sets of distinct ``shingle``-word shingles have at least
    ``percent`` per cent of their union in common. ``component_id`` is the least doc_id that
    a document reaches over links, itself included; ``kept`` marks the document of that id.
    Null texts and texts without words have no shingles and no links. Rows without a doc_id
    take part in the links; if no other member has an id, their ``component_id`` is null and
    they are kept. Rows that repeat a doc_id count as one document. Other columns are ignored.
    """
    sketched = documents.select("doc_id", F.xxhash64("text").alias("content"), sketch(F.col("text"), shingle, percent).alias("s"))
    sketches = stored(sketched.select("doc_id", "content", "s.*"), "minhash")
    roots = similar_set_groups(documents, sketches, shingle, percent)
    members = roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
    firsts = sketches.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    linked = firsts.join(members, F.col("set_id") == F.col("node"), "left").select(
        "set_id", "first", F.coalesce("root", "set_id").alias("root")
    )
    least = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = linked.join(least, "root").select("set_id", "component_id")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return sketches.join(groups, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of similar documents of every document of the corpus."""
    return near_duplicates(table(spark, root, "documents"))
