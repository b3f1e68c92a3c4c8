"""Removing every passage of ``LENGTH`` bytes that occurs more than once in the corpus.

The corpus is parsed into phrases whose limits depend on the text alone: a rolling hash over ``TRIGGER``
bytes runs along each document, and of the trigger windows inside a string of LENGTH bytes the one with the
smallest hash is the string's trigger. Neighbouring strings with the same trigger form a phrase, so that
equal passages are cut into equal phrases wherever they stand. This keeps the work on repetitive text small:

1. a trigger that occurs once rules out all strings of its phrase, which is most of the corpus;
2. if all phrases around a trigger are equal, all of their strings are repeated;
3. only where different phrases share a trigger are single strings looked at, once for each different
   phrase: they are brought into order by their hash, where equal strings become neighbours, and how often
   a string occurs is the sum of the occurrences of its phrases.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from roadstats.llm.common import attach, interim, read, stored

LENGTH = 400
TRIGGER = 300
#: Strings that a task sends back at a time.
BATCH_STRINGS = 500_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PHRASES = "doc long, trigger long, phrase long, first int, last int"
_STRINGS = "phrase long, n long, place int, string long"
_KEPT = StructType([StructField(name, LongType()) for name in ("n_bytes", "n_removed", "n_spans")] + [StructField("kept_sha256", StringType())])


def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


class RollingHash:
    """Hashes of any slice of one text, in constant time each."""

    tables = (np.ones(1, np.uint64), np.ones(1, np.uint64))

    def __init__(self, data: bytes):
        codes = _BYTE_CODES[np.frombuffer(data, np.uint8)]
        if len(RollingHash.tables[0]) <= len(codes):
            size = 2 * len(codes) + 1
            RollingHash.tables = _powers(_BASE, size), _powers(_INVERSE, size)
        up, self.down = RollingHash.tables
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes * up[: len(codes)], dtype=np.uint64)))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        mixed = (self.sums[ends] - self.sums[starts]) * self.down[starts]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ (mixed >> np.uint64(32))


def _phrases(data: bytes) -> tuple[np.ndarray, ...]:
    """Trigger hash, phrase hash, first and last string start of every phrase of a text."""
    strings = len(data) - LENGTH + 1
    if strings <= 0:
        return (np.empty(0, np.int64),) * 4
    rolling = RollingHash(data)
    at = np.arange(len(data) - TRIGGER + 1)
    triggers = rolling.of(at, at + TRIGGER)
    ranked = (triggers & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    reach, window = 1, LENGTH - TRIGGER + 1
    while 2 * reach <= window:
        ranked = np.minimum(ranked[:-reach], ranked[reach:])
        reach *= 2
    if reach < window:
        ranked = np.minimum(ranked[: reach - window], ranked[window - reach :])
    chosen = (ranked & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], chosen[1:] != chosen[:-1])))
    last = np.append(first[1:], strings) - 1
    place = (chosen[first] - first) * (LENGTH + 1) + (last - first)
    phrase = rolling.of(first, last + LENGTH) + place.astype(np.uint64) * np.uint64(_BASE)
    return triggers[chosen[first]].view(np.int64), phrase.view(np.int64), first, last


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [column.split()[0] for column in _PHRASES.split(", ")]
    for batch in batches:
        parsed = [_phrases(text.encode("utf-8", "surrogatepass")) for text in batch["text"]]
        docs = np.repeat(batch["doc"].to_numpy(np.int64), [len(p[0]) for p in parsed])
        yield pd.DataFrame(dict(zip(names, [docs, *(np.concatenate(column) for column in zip(*parsed))] if parsed else [[]] * 5)))


def _strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """All strings of the wanted phrases: phrase, its occurrences, place of the string in it, hash of the string."""
    names = [column.split()[0] for column in _STRINGS.split(", ")]
    joined = lambda out: pd.DataFrame(dict(zip(names, [np.concatenate(column) for column in zip(*out)] if out else [np.empty(0, np.int64)] * 4)))
    for batch in batches:
        out, size = [], 0
        for text, wanted in zip(batch["text"], batch["wanted"]):
            rolling = RollingHash(text.encode("utf-8", "surrogatepass"))
            for phrase in wanted:
                starts = np.arange(phrase["first"], phrase["last"] + 1)
                out.append((np.full(len(starts), phrase["phrase"]), np.full(len(starts), phrase["n"]), starts - phrase["first"], rolling.of(starts, starts + LENGTH).view(np.int64)))
                size += len(starts)
                if size > BATCH_STRINGS:
                    yield joined(out)
                    out, size = [], 0
        yield joined(out)


@F.pandas_udf(_KEPT)
def _cut(texts: pd.Series, marks: pd.Series) -> pd.DataFrame:
    """What is left of each text without the strings that start in the marked ranges."""
    rows = []
    for text, ranges in zip(texts, marks):
        data = (text or "").encode("utf-8", "surrogatepass")
        edges = np.zeros(len(data) + 1, np.int64)
        for marked in ranges if ranges is not None else ():
            edges[marked["first"]] += 1
            edges[marked["last"] + LENGTH] -= 1
        removed = np.cumsum(edges)[:-1] > 0
        spans = int(removed[:1].sum() + (removed[1:] & ~removed[:-1]).sum())
        kept = np.frombuffer(data, np.uint8)[~removed].tobytes() if spans else data
        rows.append((len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
    return pd.DataFrame(rows, columns=[field.name for field in _KEPT.fields])


def _key() -> Column:
    return F.xxhash64("doc_id", "text")


def _runs(places: Column) -> Column:
    """Sorted ``places`` as runs (low, high) of neighbouring ones."""
    lows = F.array_except(places, F.transform(places, lambda place: place + 1))
    highs = F.array_except(places, F.transform(places, lambda place: place - 1))
    return F.arrays_zip(lows.alias("low"), highs.alias("high"))


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """(doc, ranges): for each text the ranges of starts at which a repeated string begins."""
    texts = docs.where(F.octet_length("text") >= LENGTH).select(_key().alias("doc"), "text")
    with interim(docs.sparkSession) as kept:
        phrases = kept(texts.mapInPandas(_parse, _PHRASES))
        triggers = phrases.groupBy("trigger").agg(F.count("*").alias("n"), F.min("phrase").alias("low"), F.max("phrase").alias("high")).where("n > 1")
        shared = attach(phrases, kept(triggers), "trigger", "n", ["doc", "first"], "t").where("t is not null")
        shared = stored(shared.select("doc", "phrase", "first", "last", (F.col("t.low") == F.col("t.high")).alias("all_equal")))

    # The dictionary: different phrases around shared triggers, with one place where each can be read.
    place = F.min(F.struct("doc", "first", "last")).alias("place")
    dictionary = stored(shared.where("not all_equal").groupBy("phrase").agg(F.count("*").alias("n"), place))
    wanted = dictionary.groupBy(F.col("place.doc").alias("doc")).agg(F.collect_list(F.struct("phrase", "n", "place.first", "place.last")).alias("wanted"))
    # A repeated row is read twice; its strings are all repeated anyway, so counting them twice changes nothing.
    with interim(docs.sparkSession) as kept:
        strings = kept(texts.join(wanted, "doc").select("text", "wanted").mapInPandas(_strings, _STRINGS))
        repeated = strings.groupBy("string").agg(F.sum("n").alias("n"), F.count("*").alias("uses")).where("n > 1")
        found = attach(strings.select("phrase", "place", "string"), kept(repeated), "string", "uses", ["phrase", "place"], "s").where("s is not null")
        runs = found.groupBy("phrase").agg(_runs(F.array_sort(F.collect_set("place"))).alias("runs"))
        places = stored(runs.join(dictionary.select("phrase", "n"), "phrase"))

    parts = attach(shared.where("not all_equal"), places, "phrase", "n", ["doc", "first"], "p").select("doc", "first", F.explode("p.runs").alias("run"))
    ranges = shared.where("all_equal").select("doc", "first", "last").unionAll(parts.select("doc", F.col("first") + F.col("run.low"), F.col("first") + F.col("run.high")))
    return ranges.groupBy("doc").agg(F.collect_set(F.struct("first", "last")).alias("ranges"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Bytes removed from and left of every text of ``docs`` (doc_id, text).

    Every byte inside a string of LENGTH bytes that also starts elsewhere is removed, all copies alike. A
    null text has no bytes; repeated rows are copies of each other. An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    marks = stored(repeated_ranges(docs)).withColumnRenamed("doc", "_doc")
    return docs.join(marks, _key() == F.col("_doc"), "left").select("doc_id", _cut("text", "ranges").alias("c")).select("doc_id", "c.*")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated passages leaves of every document."""
    return without_repeats(read(spark, folder, "documents"))
