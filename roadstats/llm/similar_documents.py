"""Linking documents whose sets of word shingles are at least three quarters alike.

Two sets of a and b shingles with a Jaccard similarity of 3/4 or more differ in at most H = (a + b) / 7
shingles. Shingles are dealt by hash into more than H segments, so of two such sets at least all but H
segments are equal: a pair is found by looking for a common segment.

* Segments are counted by size band (sizes from one power of two to the next), so that two sets of similar
  size are cut alike; a set near the end of its band is entered in the next one too.
* A set is indexed under its H + 1 cheapest segments, those that the fewest other sets will share: segments
  rank by how many shingles they hold that are not common in the corpus, such as those of a licence text.
  As every set ranks its segments in the same way, the cheapest segment two similar sets share is among
  the H + 1 cheapest of both.
* A set with too few filled segments adds the one-deletion neighbourhoods of its segments, which cover two
  differences each: two sets that share no such entry differ in more than H shingles.

Sets that share an entry are candidates. Those that their sketches do not rule out are compared exactly. Where very many sets share one, they are
compared with a few pivots first; only if the pivots leave them in different components do the others
follow, block by block, until none is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, IntegerType, LongType, StructField, StructType

from roadstats.llm.common import HEAVY_SHARE, attach, interim, read, rows_of_texts, stored
from roadstats.llm.sketches import may_be_alike, sketch
from roadstats.operators.components import components

SHINGLE_WORDS = 5
#: Two sets are linked if they share this percentage of their union.
SIMILARITY = 75
#: Entries shared by more sets than this are compared by pivots.
SMALL_GROUP = 8
#: How many common shingles are kept at most, and how many shingles are searched for them at a time.
COMMON_SHINGLES = 100_000
CHUNK = 500_000
#: Pivots of the first block; each further block has four times as many.
FIRST_PIVOTS = 16
#: A set in one of so many pairs or more is sent to all executors for the comparison.
PAIR_SHARE = 100

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)
_SIGNED = StructType(
    [StructField("n", IntegerType()), StructField("set_id", LongType()), StructField("entries", ArrayType(LongType())), StructField("sketch", ArrayType(LongType()))]
)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _ODD[3]
    values = (values ^ (values >> np.uint64(29))) * _ODD[0]
    return values ^ (values >> np.uint64(32))


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the text's distinct shingles; a shorter text is one shingle, one without words none."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes know ASCII letters and spaces only
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < SHINGLE_WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], dtype=np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    n = len(codes) - SHINGLE_WORDS + 1
    total = np.zeros(n, np.uint64)
    for at in range(SHINGLE_WORDS):
        total += codes[at : at + n] * _ODD[at]
    return np.unique(_mix(total))


def _band_entries(hashes: np.ndarray, rare: np.ndarray, band: int, differences: int) -> np.ndarray:
    """Entries of a set in the index of one size band, for partners that differ in so many shingles at most."""
    segments = np.uint64(max(1 << band, 1))  # half the largest size of the band
    place = (hashes >> np.uint64(20)) % segments
    order = np.argsort(place, kind="stable")
    place, values = place[order], _mix(hashes[order])
    first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
    sums = np.add.reduceat(values, first)
    sizes = np.diff(np.append(first, len(place)))
    salt = _mix(place[first] * _ODD[1] + np.uint64(band))
    exact = _mix(sums + salt)
    if len(exact) > differences:
        fullness = 256 * np.add.reduceat(rare[order], first).clip(max=255) + sizes.clip(max=255)
        rank = ((65535 - fullness).astype(np.uint64) << np.uint64(48)) | (exact >> np.uint64(16))
        return exact[np.argpartition(rank, differences)[: differences + 1]]
    several = np.repeat(sizes > 1, sizes)
    less_one = _mix(np.repeat(sums + salt, sizes)[several] - values[several])
    return np.unique(np.concatenate((exact, less_one)))


def entries(hashes: np.ndarray, common: np.ndarray) -> np.ndarray:
    """All index entries of a set; ``common`` are the sorted hashes of common shingles."""
    n = len(hashes)
    if not n:
        return hashes
    rare = np.ones(n, np.int64)
    if len(common):
        rare[common[np.searchsorted(common, hashes).clip(max=len(common) - 1)] == hashes] = 0
    band, largest = n.bit_length() - 1, 4 * n // 3
    own = _band_entries(hashes, rare, band, (n + min(largest, (2 << band) - 1)) // 7)
    if largest < 2 << band:
        return own
    return np.concatenate((own, _band_entries(hashes, rare, band + 1, (n + largest) // 7)))


def _common_shingles(docs: DataFrame) -> np.ndarray:
    """Hashes of the shingles that many documents share, at most ``COMMON_SHINGLES``, sorted.

    Executors report what repeats within ``CHUNK`` shingles, where equal texts count once. The result only ranks segments: whichever
    shingles it holds, no similar pair is lost.
    """

    def repeated(chunk: list[np.ndarray]) -> pd.DataFrame:
        hashes, counts = np.unique(np.concatenate(chunk), return_counts=True)
        return pd.DataFrame({"shingle": hashes[counts > 1].view(np.int64), "n": counts[counts > 1]})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk, size, seen = [np.empty(0, np.uint64)], 0, set()
        for batch in batches:
            for text in batch["text"]:
                if not text or hash(text) in seen:
                    continue
                seen.add(hash(text))
                chunk.append(shingles(text))
                size += len(chunk[-1])
                if size >= CHUNK:
                    yield repeated(chunk)
                    chunk, size, seen = chunk[:1], 0, set()
        yield repeated(chunk)

    found = docs.select("text").mapInPandas(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    most = found.where(F.col("n") > SMALL_GROUP).orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES).select("shingle").toArrow()
    return np.sort(most["shingle"].to_numpy().view(np.uint64))


def _signer(common):
    @F.pandas_udf(_SIGNED)
    def signed(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            hashes = shingles(text)
            set_id = np.uint64(xxhash.xxh3_64_intdigest(hashes.tobytes())).astype(np.int64) if len(hashes) else None
            rows.append((len(hashes), set_id, entries(hashes, common.value).view(np.int64), sketch(hashes)))
        return pd.DataFrame(rows, columns=["n", "set_id", "entries", "sketch"], dtype=object)

    return signed


@F.pandas_udf(BinaryType())
def _shingle_bytes(texts: pd.Series) -> pd.Series:
    return pd.Series([shingles(text).tobytes() for text in texts], dtype=object)


@F.pandas_udf(BooleanType())
def _alike(left: pd.Series, right: pd.Series) -> pd.Series:
    def check(one: bytes, other: bytes) -> bool:
        a, b = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
        if 4 * min(len(a), len(b)) < 3 * max(len(a), len(b)):
            return False
        both = np.concatenate((a, b))
        both.sort(kind="stable")
        common = int((both[1:] == both[:-1]).sum())
        return 100 * common >= SIMILARITY * (len(both) - common)

    return pd.Series([check(one, other) for one, other in zip(left, right)], dtype=bool)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows (entry, set_id, n) in this order: (entry, a, b, fits, large) for each set b but an entry's first.

    In small groups a runs over all sets before b, in large ones it is the first set only. ``fits`` tells
    whether the two sizes allow the similarity at all.
    """
    entry, members = None, []
    for batch in batches:
        keys, sets, sizes = (batch.column(at).to_numpy() for at in range(3))
        fresh = np.concatenate(([True], (keys[1:] != keys[:-1]) | (sets[1:] != sets[:-1])))[: len(keys)]
        keys, sets, sizes = keys[fresh], sets[fresh], sizes[fresh]
        same = np.concatenate(([False], keys[1:] == keys[:-1]))[: len(keys)]
        shared = same | np.append(same[1:], True)[: len(keys)]  # the last key may go on in the next batch
        shared[:1] = True  # and the first may come from the one before
        out = []
        for key, member, size in zip(keys[shared].tolist(), sets[shared].tolist(), sizes[shared].tolist()):
            if key != entry:
                entry, members, last = key, [(member, size)], member
            elif member != last:
                last, large = member, len(members) > SMALL_GROUP
                for before, other in members[:1] if large else members:
                    out.append((key, before, member, 4 * min(size, other) >= 3 * max(size, other), large))
                if not large:
                    members.append((member, size))
        columns = list(zip(*out)) or [[]] * 5
        types = [pa.int64()] * 3 + [pa.bool_()] * 2
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["entry", "a", "b", "fits", "large"])


def _compared(pairs: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) of sets that are similar, by an exact comparison of their shingles."""
    with interim(docs.sparkSession) as kept:
        one, other = (sets.select(F.col("set_id").alias(side), F.col("n").alias(f"n_{side}"), F.col("sketch").alias(f"sketch_{side}")) for side in "ab")
        possible = pairs.select("a", "b").distinct().join(one, "a").join(other, "b").where(may_be_alike("sketch_a", "sketch_b", "n_a", "n_b", SIMILARITY))
        pairs = kept(possible.select("a", "b"))
        uses = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).groupBy("set_id").agg(F.count("*").alias("uses"))
        needed = kept(sets.join(uses, "set_id").select("set_id", "uses", "first.*"))
        hashes = kept(rows_of_texts(docs, needed).select("set_id", "uses", _shingle_bytes("text").alias("hashes")))
        hashes = hashes.dropDuplicates(["set_id"])
        left = attach(pairs, hashes.withColumnRenamed("set_id", "a"), "a", "uses", ["b"], "one", PAIR_SHARE)
        both = attach(left, hashes.withColumnRenamed("set_id", "b"), "b", "uses", ["a"], "other", PAIR_SHARE)
        return stored(both.where(_alike("one.hashes", "other.hashes")).select("a", "b"))


def _rest_of_large_groups(groups: DataFrame, links: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Links with the components of ``links`` and of those that comparing large groups with their first sets has missed."""
    large = groups.where("large").select("entry").distinct()
    members = groups.join(large, "entry", "left_semi").select("entry", F.explode(F.array("a", "b")).alias("set_id")).distinct()
    members, pivots = stored(members), FIRST_PIVOTS
    while not members.isEmpty():
        found = components(links)
        stars = found.where("node != root").select(F.col("node").alias("a"), F.col("root").alias("b"))  # say the same with fewer links
        roots = found.withColumnRenamed("node", "set_id")
        placed = members.join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
        split = placed.groupBy("entry").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
        rank = F.row_number().over(Window.partitionBy("entry").orderBy("set_id"))
        sketched = placed.join(split, "entry", "left_semi").join(sets.select("set_id", "n", "sketch"), "set_id")
        ranked = stored(sketched.withColumn("rank", rank))
        pivot = ranked.where(F.col("rank") <= pivots).select("entry", *[F.col(c).alias(f"{c}_a") for c in ("set_id", "root", "n", "sketch")])
        pairs = ranked.join(pivot, "entry").where("set_id_a < set_id and root != root_a").where(may_be_alike("sketch", "sketch_a", "n", "n_a", SIMILARITY))
        pairs = pairs.select(F.col("set_id_a").alias("a"), F.col("set_id").alias("b"))
        links = stored(stars.unionAll(_compared(pairs, sets, docs)))
        members = ranked.where(F.col("rank") > pivots).select("entry", "set_id")
        pivots *= 4
    return links


def _sets(signed: DataFrame) -> DataFrame:
    """(set_id, first, copies, n, sketch) for every distinct set: the row that stands for it, the number of its rows, its size and sketch."""
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    return stored(signed.where("n > 0").groupBy("set_id").agg(F.min(first).alias("first"), F.count("*").alias("copies"), F.first("n").alias("n"), F.first("sketch").alias("sketch")))


def _candidates(signed: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of sets that share an index entry, as :func:`_groups` gives them.

    Of sets with very many copies only the first is indexed; there are at most HEAVY_SHARE of them.
    """
    heavy = sets.where(F.col("copies") * HEAVY_SHARE >= signed.count()).select(F.col("set_id").alias("_set"), F.col("first.doc_id").alias("_first"))
    indexed = signed.join(F.broadcast(heavy), F.col("set_id") == F.col("_set"), "left").where(F.col("_set").isNull() | F.col("doc_id").eqNullSafe(F.col("_first")))
    rows = indexed.select(F.explode("entries").alias("entry"), "set_id", "n").repartition("entry").sortWithinPartitions("entry", "set_id")
    return stored(rows.mapInArrow(_groups, "entry long, a long, b long, fits boolean, large boolean"))


def similarity_classes(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that can be reached over links, the row's own included. Rows of
    equal texts are linked. A null or empty text has no shingles and is linked with nothing; a null id
    is passed over in the choice of the smallest. Repeated rows each get the result.
    """
    docs = docs.select("doc_id", "text")
    sign = _signer(docs.sparkSession.sparkContext.broadcast(_common_shingles(docs)))
    with interim(docs.sparkSession) as kept:
        with_entries = kept(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), sign("text").alias("s")).select("doc_id", "text_hash", "s.*"))
        signed = stored(with_entries.drop("entries", "sketch"))
        sets = _sets(with_entries)
        groups = _candidates(with_entries, sets)

    links = _compared(groups.where("fits"), sets, docs)
    links = _rest_of_large_groups(groups, links, sets, docs)
    roots = components(links).withColumnRenamed("node", "set_id")
    classes = sets.join(roots, "set_id", "left").select("set_id", "copies", F.coalesce("root", "set_id").alias("root"), "first.doc_id")
    smallest = stored(classes.groupBy("root").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("n_sets")))
    named = attach(classes, smallest, "root", "n_sets", ["set_id"], "component").select("set_id", "copies", "component.component_id")
    found = attach(signed.select("doc_id", "text_hash", "n", "set_id"), stored(named), "set_id", "copies", ["doc_id"], "class")
    return found.select("doc_id", "text_hash", F.col("n").cast("long").alias("n_shingles"), F.coalesce("class.component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class of similar documents: the one with the smallest id.

    Rows without an id go if a row of their class has one. Texts without words are kept.
    """
    classes = stored(similarity_classes(docs))
    extra = classes.where("n_shingles > 0 and not (doc_id <=> component_id)").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    kept = docs.join(extra, docs["doc_id"].eqNullSafe(extra["_id"]) & (F.xxhash64(docs["text"]) == extra["_hash"]), "left_anti")
    repeated = classes.where("n_shingles > 0 and doc_id <=> component_id").groupBy("doc_id", "text_hash").count().where("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def similar_document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of similar documents for every document."""
    return similarity_classes(read(spark, folder, "documents")).drop("text_hash")
