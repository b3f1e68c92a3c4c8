"""Finding benchmark passages in training documents with a positional inverted index.

A benchmark item occurs in a document where ``WINDOW`` of its consecutive words do. Looking every
window up at every position of the corpus would be wasteful, so the search starts from rare words:

1. count in how many documents each benchmark word occurs;
2. in each window choose the rarest words as its leads: one for an exact match, and one more for every word
   that a near match may lack, so that at least one lead is there; a window that lacks more words is out;
3. index the documents: a posting (word, document, position) for every occurrence of a lead word, kept
   with the words around it;
4. join windows and postings on the lead words. The lead's offset fixes where the window would start, and
   the neighbours at their own offsets must be the window's other words (an exact match) or most of them
   must at least be close by (a near match).

Benchmarks are worked off in blocks of ``BLOCK_CHARS`` characters of item text, so what is broadcast is
bounded however large the benchmark is.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from roadstats.llm.common import read, row_key, stored

WINDOW = 10
#: Distinct words of a window that must stand around a posting of its lead to call the item near.
NEAR_WORDS = 8
BLOCK_CHARS = 4_000_000
#: Postings that a task hands on at a time; each carries the words around it.
POSTINGS = 2000

#: ASCII letters in lower case, digits and all bytes beyond ASCII are word characters.
_WORD_BYTES = bytes(ord(chr(b).lower()) if b >= 128 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


def _distinct_words(items: DataFrame) -> DataFrame:
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = {word.decode() for text in batch["text"] for word in words_of(text)}
            yield pd.DataFrame({"word": sorted(found)}, dtype=object)

    return items.select("text").mapInPandas(split, "word string").distinct()


def _document_counts(docs: DataFrame, vocabulary) -> DataFrame:
    """How many documents hold each word of the broadcast ``vocabulary``; absent words are left out."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(vocabulary.value.intersection(words_of(text)))
        yield pd.DataFrame({"word": [word.decode() for word in found], "n_docs": list(found.values())}, dtype=object)

    return docs.select("text").mapInPandas(count, "word string, n_docs long").groupBy("word").agg(F.sum("n_docs").alias("n_docs"))


def _windows(items: DataFrame, n_docs, near: bool) -> DataFrame:
    """Each window of each item with each of its leads; windows that cannot occur, or be near, are left out."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = n_docs.value
        for batch in batches:
            rows = []
            for item_id, text in zip(batch["item_id"], batch["text"]):
                words = [word.decode() for word in words_of(text)]
                size = min(WINDOW, len(words))
                for start in range(len(words) - size + 1) if words else ():
                    window = words[start : start + size]
                    rarest = sorted(set(window), key=lambda word: (counts.get(word, 0), word))
                    may_lack = max(len(rarest) - NEAR_WORDS, 0) if near else 0
                    if rarest[may_lack] in counts:
                        rows += [(item_id, lead, window.index(lead), window) for lead in rarest[: may_lack + 1] if lead in counts]
            yield pd.DataFrame(rows, columns=["item_id", "lead", "lead_at", "window"], dtype=object)

    return items.mapInPandas(cut, "item_id string, lead string, lead_at int, window array<string>")


def _postings(docs: DataFrame, leads) -> DataFrame:
    """(key, word, position, first, around) for every place of a lead word in ``docs`` (key, text), handed on in small batches."""

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lead_words, rows, columns = leads.value, [], ["key", "word", "position", "first", "around"]
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"]):
                words = words_of(text)
                if lead_words.isdisjoint(words):
                    continue
                for position, word in enumerate(words):
                    if word in lead_words:
                        first = max(0, position - WINDOW + 1)
                        rows.append((key, word.decode(), position, first, [near.decode() for near in words[first : position + WINDOW]]))
                        if len(rows) >= POSTINGS:
                            yield pd.DataFrame(rows, columns=columns, dtype=object)
                            rows = []
        yield pd.DataFrame(rows, columns=columns, dtype=object)

    return docs.mapInPandas(index, "key string, word string, position int, first int, around array<string>")


def _block_matches(docs: DataFrame, items: DataFrame, near: bool) -> DataFrame:
    """(key, item_id, start, size, exact) for every place where an item of the block occurs or is near."""
    context = docs.sparkSession.sparkContext
    vocabulary = context.broadcast({row.word.encode() for row in _distinct_words(items).toLocalIterator()})
    n_docs = context.broadcast({row.word: row.n_docs for row in _document_counts(docs, vocabulary).toLocalIterator()})
    windows = stored(_windows(items, n_docs, near).distinct())
    leads = context.broadcast({row.lead.encode() for row in windows.select("lead").distinct().toLocalIterator()})
    postings = _postings(docs.select(row_key().alias("key"), "text"), leads)

    start = F.col("position") - F.col("lead_at")
    from_start = F.col("first") <= start
    phrase = F.slice("around", F.greatest(start - F.col("first"), F.lit(0)) + 1, F.size("window"))
    common = F.size(F.array_intersect("around", "window"))
    return (
        postings.join(F.broadcast(windows), F.col("word") == F.col("lead"))
        .withColumn("exact", from_start & (phrase == F.col("window")))
        .where(F.col("exact") | (common >= NEAR_WORDS) if near else F.col("exact"))
        .select("key", "item_id", start.alias("start"), F.size("window").alias("size"), "exact")
    )


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, near: bool = True) -> DataFrame:
    """Every exact or near occurrence of a window of ``benchmark`` (item_id, text) in ``docs`` (doc_id, text).

    Without ``near`` only exact ones are searched for.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    slim = docs.select("doc_id", "text")
    found = [_block_matches(slim, items.where(block == number), near) for number in range(blocks)]
    return stored(reduce(DataFrame.unionAll, found).distinct())


@F.pandas_udf(LongType())
def word_count(texts: pd.Series) -> pd.Series:
    return pd.Series([len(words_of(text)) for text in texts], dtype="int64")


def overlap_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Words of every document that lie inside a benchmark window, and the items they come from.

    Items and documents without text have no words and match nothing. An item without an id is
    listed as an empty one. Repeated rows each get the full result. ``n_near_items`` counts items
    of which most words of a window stand close together without the exact phrase.
    """
    matches = benchmark_matches(docs, benchmark)
    exact = matches.where("exact")
    words = exact.select("key", F.explode(F.expr("sequence(start, start + size - 1)")).alias("at")).distinct().groupBy("key").agg(F.count("*").alias("n_hit"))
    items = (
        matches.groupBy("key", "item_id").agg(F.max("exact").alias("exact")).groupBy("key").agg(
            F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("item_id")))).alias("items"),
            F.sum((~F.col("exact")).cast("long")).alias("n_near_items"),
        )
    )
    rows = docs.select("doc_id", row_key().alias("key"), word_count("text").alias("n_words"))
    found = stored(items.join(words, "key", "left"))
    listed = F.coalesce("items", F.array().cast("array<string>"))
    return rows.join(found, "key", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(listed).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", listed), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
        F.coalesce("n_near_items", F.lit(0)).cast("long").alias("n_near_items"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no exact benchmark window, with their columns as they came."""
    bad = benchmark_matches(docs, benchmark, near=False).select(F.col("key").alias("_bad")).distinct()
    return docs.join(bad, row_key() == bad["_bad"], "left_anti")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Overlap of every document with the benchmark items."""
    return overlap_report(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
