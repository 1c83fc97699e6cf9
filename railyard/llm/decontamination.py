"""Training documents that contain items of a benchmark.

The benchmark is an inverted index with BM25 weights. Each passage of each document is a
query that retrieves all items above a threshold by block-max WAND: the greatest weights
that its words have in each block of items are added up, leaving out words too common to
carry an item over the threshold, and only blocks that can reach it are scored. Retrieved
items are then checked for the words of their question and answer.
"""

from __future__ import annotations

import re
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from railyard.llm.common import table

SHINGLE = 5
SIMILARITY = 0.8
# Items per index. A larger benchmark is searched through several indexes, one after another,
# so that what is sent to the executors stays bounded.
INDEX_ITEMS = 20_000
BLOCK_ITEMS = 16
K1, B = 1.2, 0.75
# An item's lightest words, up to this share of its threshold, never decide whether it is scored.
COMMON = 0.5

_words = re.compile(r"\w+").findall
_last_sentence = re.compile(r"(?<=[.!?])\s+(?=\S)|\n+")


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """Words of all sentences but the last, and of the last; a lone sentence is a question."""
    sentences = [words for part in _last_sentence.split(text.lower()) if (words := _words(part))]
    question = [word for words in sentences[:-1] for word in words]
    return (question, sentences[-1]) if question else ((sentences or [[]])[0], [])


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    """All runs of five words; of fewer words, the whole run."""
    width = min(SHINGLE, len(words))
    return set(zip(*(words[i:] for i in range(width))))


class ItemIndex:
    """BM25 index of benchmark items in which an item's retrieval threshold is 1.

    An item that passes the overlap check may lack up to a fifth of its question's shingles,
    hence as many word positions at most, and a fifth of its answer's words. Its threshold is
    its own score without that many of its heaviest words, so no such item is missed.
    """

    def __init__(self, texts: list[str]):
        self.parts = [question_and_answer(text) for text in texts]
        counts = [pd.Series(q + a, dtype=object).value_counts() for q, a in self.parts]
        lengths = np.array([c.sum() for c in counts])
        # A copied item may hold a few more words than the item itself.
        self.reach = int(np.ceil(lengths.max(initial=1) / SIMILARITY))
        frequency = pd.concat(counts).groupby(level=0).size() if len(counts) else pd.Series(dtype=int)
        self.ids = {word: i for i, word in enumerate(frequency.index)}
        rarity = np.log(1 + (len(texts) - frequency.to_numpy() + 0.5) / (frequency.to_numpy() + 0.5))
        word, item, weight, deciding = [[]], [[]], [[]], [[]]
        for i, (count, (question, answer)) in enumerate(zip(counts, self.parts)):
            ids, n = np.array([self.ids[w] for w in count.index], int), count.to_numpy()
            score = rarity[ids] * n * (K1 + 1) / (n + K1 * (1 - B + B * lengths[i] / lengths.mean()))
            order = np.argsort(score)
            ids, score = ids[order], score[order]
            lost = int((1 - SIMILARITY) * len(shingles(question)) + 1e-9) + int((1 - SIMILARITY) * len(set(answer)) + 1e-9)
            score /= score[: max(1, len(score) - lost)].sum() * (1 - 1e-9)
            light = np.searchsorted(np.cumsum(score), COMMON)
            word.append(ids)
            item.append(np.full(len(ids), i))
            weight.append(score)
            deciding.append(np.where(np.arange(len(ids)) < light, 0, score / (1 - score[:light].sum())))
        postings = pd.DataFrame({
            "word": np.concatenate(word).astype(int), "item": np.concatenate(item).astype(int),
            "weight": np.concatenate(weight), "deciding": np.concatenate(deciding),
        }).sort_values(["word", "item"])
        blocks = postings[postings["deciding"] > 0].assign(block=postings["item"] // BLOCK_ITEMS)
        blocks = blocks.groupby(["word", "block"])["deciding"].max().reset_index()
        # One more entry stands for all words that are not in the index.
        edges = np.append(np.arange(len(self.ids) + 1), len(self.ids))
        self.posting_start = np.searchsorted(postings["word"], edges)
        self.block_start = np.searchsorted(blocks["word"], edges)
        self.item, self.weight = postings["item"].to_numpy(), postings["weight"].to_numpy()
        self.block, self.block_most = blocks["block"].to_numpy(), blocks["deciding"].to_numpy()
        self.blocks = -(-len(texts) // BLOCK_ITEMS)
        self.question_shingles = [shingles(q) for q, _ in self.parts]
        self.answer_words = [set(a) for _, a in self.parts]

    def candidates(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Stretches of ``reach`` words, and blocks, that may hold an item from there on.

        A passage is two stretches long, so that every copy of an item lies in one whole.
        """
        at, rows = posting_rows(self.block_start, ids)
        stretches = len(ids) // self.reach + 2
        most = np.bincount(at // self.reach * self.blocks + self.block[rows], self.block_most[rows], stretches * self.blocks)
        most = most.reshape(stretches, self.blocks)
        return np.nonzero(most[:-1] + most[1:] >= 1)

    def retrieve(self, ids: np.ndarray, block: int) -> list[int]:
        """Items of a block that the distinct words of a passage score at 1 or more."""
        _, rows = posting_rows(self.posting_start, np.unique(ids))
        rows = rows[self.item[rows] // BLOCK_ITEMS == block]
        return np.flatnonzero(np.bincount(self.item[rows], self.weight[rows]) >= 1).tolist()

    def overlap(self, passage: list[str], item: int) -> tuple[float, float]:
        """Shares of the item's question shingles and answer words that the passage holds."""
        question, answer = self.question_shingles[item], self.answer_words[item]
        width = len(next(iter(question)))
        seen = question.intersection(zip(*(passage[i:] for i in range(width))))
        return len(seen) / len(question), len(answer.intersection(passage)) / len(answer) if answer else 1.0

    def leaks(self, text: str | None) -> dict[int, tuple[float, float]]:
        """Items found in a text, with the shares of :meth:`overlap` in the best passage."""
        words = _words((text or "").lower())
        ids = np.fromiter(map(self.ids.get, words, repeat(len(self.ids))), np.int64, len(words))
        found: dict[int, tuple[float, float]] = {}
        for stretch, block in zip(*self.candidates(ids)):
            passage = slice(stretch * self.reach, (stretch + 2) * self.reach)
            for item in self.retrieve(ids[passage], block):
                shares = self.overlap(words[passage], item)
                if min(shares) >= SIMILARITY:
                    found[item] = max(found.get(item, shares), shares)
        return found


def posting_rows(start: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each posting of each word, the word's position in ``ids`` and the posting's row."""
    count = start[ids + 1] - start[ids]
    at = np.flatnonzero(count)
    count, ids = count[at], ids[at]
    rows = np.repeat(start[ids] - np.cumsum(count) + count, count) + np.arange(count.sum())
    return np.repeat(at, count), rows


def benchmark_leaks(benchmark: DataFrame, index_items: int = INDEX_ITEMS):
    """A function from a text column to the benchmark items found in it.

    The items are ``array<struct<item_id, question, answer>>``, where the last two are the
    shares found. Items without a word are passed over; repeated items are found repeatedly.
    """
    items = benchmark.select("item_id", "text").where(F.col("text").rlike(r"(?U)\w"))
    kind = benchmark.schema["item_id"].dataType.simpleString()
    result = f"array<struct<item_id:{kind},question:double,answer:double>>"
    parts = -(-items.count() // index_items)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(parts, 1)))
    searches = []
    for i in range(parts):
        rows = items.where(part == i).orderBy("item_id", "text").collect()
        searches.append(_search(ItemIndex([r.text for r in rows]), [r.item_id for r in rows], result))
    return lambda text: F.concat(*(s(text) for s in searches)) if searches else F.array().cast(result)


def _search(index: ItemIndex, item_ids: list, result: str):
    @pandas_udf(result)
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([
            [{"item_id": item_ids[i], "question": q, "answer": a} for i, (q, a) in sorted(index.leaks(text).items())]
            for text in texts
        ], dtype=object)

    return search


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains.

    Returns ``(doc_id, item_id, question, answer)``; the last two are the shares of the
    question's five-word shingles and of the answer's words that one passage holds, at least
    0.8 each. Null and empty texts contain nothing. Rows that repeat a document repeat its
    pairs. Other columns are ignored.
    """
    leak = F.explode(benchmark_leaks(benchmark)(F.col("text"))).alias("leak")
    return documents.select("doc_id", leak).select("doc_id", "leak.*")


def drop_leaking(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    return documents.where(F.size(benchmark_leaks(benchmark)(F.col("text"))) == 0)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents of the corpus that contain benchmark items, with the items."""
    return find_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))
