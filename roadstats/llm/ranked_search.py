"""Ranking all documents for each of a set of texts, by the terms they share.

The search runs the other way round: not the documents are indexed but the searched texts ("items"), which
are far fewer. An index from term to items is sent to all executors, and each document streams through it
once. Every task keeps the best documents of each item in a heap of fixed size, and the heaps are merged.
A large set of items is taken in blocks, so that the index always fits into memory.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstats.llm.common import read, stored

BEST = 10
#: Characters of items in one block.
BLOCK_CHARS = 2_000_000

# Letters, digits and everything beyond ASCII belong to terms; capital ASCII letters become small.
_TERM_BYTES = bytes(ord(chr(b).lower()) if b >= 128 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in their order, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


class _ItemIndex:
    """From term to number and from number to items, as two flat arrays."""

    def __init__(self, items: list[set[bytes]]):
        self.n_items = len(items)
        self.number = {term: at for at, term in enumerate(sorted(set().union(*items)))}
        pairs = sorted((self.number[term], item) for item, terms in enumerate(items) for term in terms)
        self.items = np.array([item for _, item in pairs], dtype=np.int64)
        self.start = np.searchsorted([term for term, _ in pairs], np.arange(len(self.number) + 1))

    def counts(self, text: str | None) -> tuple[int, np.ndarray, np.ndarray]:
        """The number of terms in a text, and which of them some item has, and how often."""
        terms = terms_of(text)
        known = [at for at in map(self.number.get, terms) if at is not None]
        return len(terms), *np.unique(np.array(known, dtype=np.int64), return_counts=True)


def _corpus(docs: DataFrame, index) -> tuple[int, int, np.ndarray]:
    """Documents with terms, terms in all documents, and documents that hold each term of the index."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(index.value.number)
        found = np.zeros(size + 2, np.int64)  # the last two are the totals
        for batch in batches:
            for text in batch.column(0):
                n, terms, _ = index.value.counts(text.as_py())
                found[terms] += 1
                found[size:] += (n > 0, n)
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(found[held])], names=["at", "n"])

    total = docs.select("text").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    size = len(index.value.number)
    found = np.zeros(size + 2, np.int64)
    found[total["at"]] = total["n"]
    return int(found[size]), int(found[size + 1]), found[:size]


def _best_of_tasks(docs: DataFrame, index, weights, n_docs: int, n_terms: int, best: int) -> DataFrame:
    """(item, doc_id, score) for the documents in the heaps of all tasks."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weight = index.value, weights.value
        heaps: list[list[tuple[int, int]]] = [[] for _ in range(items.n_items)]
        least = np.zeros(items.n_items, np.int64)  # the score that a document must reach to enter
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                n, terms, times = items.counts(text.as_py())
                if not len(terms):
                    continue
                length = 10 + (90 * n * n_docs) // n_terms
                gains = weight[terms] * ((1_000_000_000 * times) // (1000 * times + 8 * length))
                sizes = items.start[terms + 1] - items.start[terms]
                places = np.arange(sizes.sum()) + np.repeat(items.start[terms] - np.cumsum(sizes) + sizes, sizes)
                scores = np.zeros(items.n_items, np.int64)
                np.add.at(scores, items.items[places], np.repeat(gains, sizes))
                for item in np.flatnonzero((scores >= least) & (scores > 0)).tolist():
                    heap, entry = heaps[item], (int(scores[item]), -doc_id)
                    if len(heap) < best:
                        heapq.heappush(heap, entry)
                    else:
                        heapq.heappushpop(heap, entry)
                        least[item] = heap[0][0]
        found = [(item, -minus_id, score) for item, heap in enumerate(heaps) for score, minus_id in heap]
        columns = list(zip(*found)) or [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["item", "doc_id", "score"])

    named = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), "text")
    return named.mapInArrow(search, "item long, doc_id long, score long")


def _blocks(items: DataFrame) -> Iterator[list[tuple[object, set[bytes]]]]:
    """The items with their terms, in blocks of bounded size; rows with the same id are one item."""
    block, chars = [], 0
    for row in items.select("item_id", "text").orderBy("item_id").toLocalIterator():
        if block and block[-1][0] == row.item_id:
            block[-1][1].update(terms_of(row.text))
        else:
            if chars >= BLOCK_CHARS:
                yield block
                block, chars = [], 0
            block.append((row.item_id, set(terms_of(row.text))))
        chars += len(row.text or "")
    if block:
        yield block


def best_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``best`` documents (doc_id, text) of each item (item_id, text).

    Rare terms weigh more, further occurrences of a term add less and less, and long documents need more of
    them. Only scores above 0 count, and equal scores rank by id. Texts without terms match nothing.
    Documents without an id count in the statistics but are not returned; repeated rows each take a rank.
    """
    context, found = docs.sparkSession.sparkContext, []
    item_type = items.schema["item_id"].dataType
    for block in _blocks(items):
        index = context.broadcast(_ItemIndex([terms for _, terms in block]))
        n_docs, n_terms, held = _corpus(docs, index)
        if not n_terms:
            break
        weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in held], dtype=np.int64)
        tops = _best_of_tasks(docs, index, context.broadcast(weight), n_docs, n_terms, best)
        by_score = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        ranked = tops.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= best)
        ids = docs.sparkSession.createDataFrame([(at, item_id) for at, (item_id, _) in enumerate(block)], f"item long, item_id {item_type.simpleString()}")
        found.append(stored(ranked.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")))
    if found:
        return reduce(DataFrame.unionAll, found)
    return docs.sparkSession.createDataFrame([], f"item_id {item_type.simpleString()}, rank int, doc_id long, score long")


def ranked_benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
