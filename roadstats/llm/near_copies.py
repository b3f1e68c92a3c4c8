"""Finding near copies of documents through a multi-index over MinHash signatures.

A document's set of word shingles is summed up in a signature of ``SYMBOLS`` values, each the least hash of
the set under another hash function: two sets agree in a value as often as their Jaccard similarity says.
The signature is cut into chunks. Of two signatures that differ in ``DISTANCE`` values at most, some chunk
pair differs in one value or none, as one difference more per chunk would already exceed that distance. So
every chunk is entered once for each value left out, and all such pairs meet under a common key. Sets with
a similarity of 0.8 exceed the distance in all chunks at once with a probability near one in a billion.

Large groups are not compared pair by pair:

* Equal sets count once.
* The members of a key are first compared with its most central set only, the one that meets the most other
  sets. In a group of near copies that is usually the original.
* Only members that this has not brought into one component are compared with each other, and a pair goes
  on only if its sketches allow the similarity and its signatures, kept as ``BITS`` bits a value, are close enough.

Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, IntegerType, LongType, StructField, StructType

from roadstats.llm.common import attach, interim, read, rows_of_texts, stored
from roadstats.llm.sketches import may_be_alike, sketch
from roadstats.operators.components import components
from roadstats.operators.joins import join_on_key

SHINGLE_WORDS = 4
#: Two sets are linked if they share this percentage of their union.
SIMILARITY = 80
CHUNKS, CHUNK = 12, 4
SYMBOLS = CHUNKS * CHUNK
DISTANCE = 2 * CHUNKS - 1
BITS = 8
#: Sets that share a key are compared in parts of so many.
PART = 2000
#: A set in one of so many pairs or more is sent to all executors for the comparison.
PAIR_SHARE = 100

_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 1 << 63, SYMBOLS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _random.integers(0, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SIGNED = StructType(
    [StructField("n", IntegerType()), StructField("set_id", LongType())]
    + [StructField(name, ArrayType(LongType())) for name in ("keys", "signature", "sketch")]
)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of the text's distinct shingles; a shorter text is one shingle, one without words none."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes know ASCII letters and spaces only
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < SHINGLE_WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], dtype=np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    n = len(codes) - SHINGLE_WORDS + 1
    return np.unique(_mix(reduce(np.add, [codes[at : at + n] * place for at, place in enumerate(_PLACES)])))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The signature of each set, one row each; no set may be empty."""
    hashes, starts = np.concatenate(sets), np.cumsum([0] + [len(s) for s in sets[:-1]])
    return np.stack([np.minimum.reduceat(_mix(hashes * factor), starts) for factor in _FACTORS], axis=1)


def index_keys(found: np.ndarray) -> np.ndarray:
    """For each signature, a key for every chunk and every value of it that is left out."""
    parts = _mix(found + np.arange(SYMBOLS, dtype=np.uint64)).reshape(len(found), CHUNKS, CHUNK)
    number = np.arange(SYMBOLS, dtype=np.uint64).reshape(CHUNKS, CHUNK)
    return _mix(parts.sum(axis=2, keepdims=True, dtype=np.uint64) - parts + _mix(number + np.uint64(1))).reshape(len(found), SYMBOLS)


@F.pandas_udf(_SIGNED)
def _sign(texts: pd.Series) -> pd.DataFrame:
    sets = [shingle_set(text) for text in texts]
    rows = pd.DataFrame({"n": [len(s) for s in sets], "set_id": None, "keys": None, "signature": None, "sketch": None}, dtype=object)
    filled = [at for at, s in enumerate(sets) if len(s)]
    if filled:
        found = signatures([sets[at] for at in filled])
        short = np.ascontiguousarray(found.astype(np.uint8)).view(np.int64)  # the last BITS bits of each value
        for at, keys, signature in zip(filled, index_keys(found).view(np.int64), short):
            rows.iat[at, 1] = np.uint64(xxhash.xxh3_64_intdigest(sets[at].tobytes())).astype(np.int64)
            rows.iat[at, 2], rows.iat[at, 3], rows.iat[at, 4] = keys, signature, sketch(sets[at])
    return rows


def differences(one: str, other: str) -> Column:
    """In how many values two signatures differ, counting the bytes that are not zero in their difference.

    The expression is kept short, as the JVM does not compile very long methods.
    """
    total, every_other = F.lit(0), F.lit(0x00FF00FF00FF00FF)
    for word in range(SYMBOLS * BITS // 64):
        apart = F.get(one, F.lit(word)).bitwiseXOR(F.get(other, F.lit(word)))
        for some in (apart, F.shiftrightunsigned(apart, 8)):  # a byte that is not zero carries into the empty one above it
            total = total + F.bit_count((some.bitwiseAND(every_other) + every_other).bitwiseAND(F.lit(0x0100010001000100)))
    return total


@F.pandas_udf(BinaryType())
def _set_bytes(texts: pd.Series) -> pd.Series:
    return pd.Series([shingle_set(text).tobytes() for text in texts], dtype=object)


@F.pandas_udf(BooleanType())
def _alike(left: pd.Series, right: pd.Series) -> pd.Series:
    def check(one: bytes, other: bytes) -> bool:
        both = np.concatenate((np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)))
        both.sort(kind="stable")
        common = int((both[1:] == both[:-1]).sum())
        return 100 * common >= SIMILARITY * (len(both) - common)

    return pd.Series([check(one, other) for one, other in zip(left, right)], dtype=bool)


def _sizes_fit(one: str, other: str) -> Column:
    return 100 * F.least(one, other) >= SIMILARITY * F.greatest(one, other)


def _confirmed(pairs: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) of different sets that are similar by their full shingle sets."""
    with interim(docs.sparkSession) as kept:
        pairs = kept(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        uses = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).groupBy("set_id").agg(F.count("*").alias("uses"))
        needed = sets.select("set_id", "first").join(uses, "set_id").select("set_id", "uses", "first.*")
        full = kept(rows_of_texts(docs, kept(needed)).dropDuplicates(["set_id"]).select("set_id", "uses", _set_bytes("text").alias("shingles")))
        left = attach(pairs, full.withColumnRenamed("set_id", "a"), "a", "uses", ["b"], "one", PAIR_SHARE)
        both = attach(left, full.withColumnRenamed("set_id", "b"), "b", "uses", ["a"], "other", PAIR_SHARE)
        return stored(both.where(_alike("one.shingles", "other.shingles")).select("a", "b"))


def _links(sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) with the same components as all pairs of similar sets."""
    with interim(docs.sparkSession) as kept:
        entries = sets.select(F.explode("keys").alias("key"), "set_id", "n")
        met = entries.groupBy("key").agg(F.count("*").alias("met")).where("met > 1")
        shared = kept(entries.join(met, "key"))
        central = shared.groupBy("set_id").agg(F.sum("met").alias("weight"))
        pivots = shared.join(central, "set_id").groupBy("key").agg(F.max(F.struct("weight", "set_id", "n")).alias("pivot"))
        first = shared.join(pivots, "key").where(F.col("set_id") != F.col("pivot.set_id")).where(_sizes_fit("n", "pivot.n"))
        links = _confirmed(first.select(F.col("pivot.set_id").alias("a"), F.col("set_id").alias("b")), sets, docs)

        placed = shared.join(components(links).withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
        placed = kept(placed.select("key", "set_id", "n", "root"))
        split = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("key")
        rest = kept(placed.join(split, "key").join(sets.select("set_id", "signature", "sketch"), "set_id"))
        one, other = (rest.select("key", *[F.col(c).alias(f"{c}_{side}") for c in ("set_id", "n", "root", "signature", "sketch")]) for side in "ab")
        apart = join_on_key(one, other, "key", PART).where("set_id_a < set_id_b and root_a != root_b").where(_sizes_fit("n_a", "n_b"))
        apart = apart.where(may_be_alike("sketch_a", "sketch_b", "n_a", "n_b", SIMILARITY))
        near = apart.where(differences("signature_a", "signature_b") <= DISTANCE)
        more = _confirmed(near.select(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b")), sets, docs)
        return stored(links.unionAll(more))


def near_copies(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that can be reached over links, the row's own included, and the row
    that has it is kept. Equal texts are linked. A null or empty text has no shingles, is linked with nothing
    and kept. A null id is passed over in the choice of the smallest. Repeated rows each get the result.
    """
    docs = docs.select("doc_id", "text")
    with interim(docs.sparkSession) as kept:
        signed = kept(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _sign("text").alias("s")).select("doc_id", "text_hash", "s.*"))
        first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
        sets = kept(
            signed.where("n > 0")
            .groupBy("set_id")
            .agg(F.min(first).alias("first"), F.count("*").alias("copies"), F.first("n").alias("n"), *[F.first(c).alias(c) for c in ("keys", "signature", "sketch")])
        )
        roots = components(_links(sets, docs)).withColumnRenamed("node", "set_id")
        classes = kept(sets.select("set_id", "copies", "first.doc_id").join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id")))
        smallest = kept(classes.groupBy("root").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("n_sets")))
        named = kept(attach(classes, smallest, "root", "n_sets", ["set_id"], "component").select("set_id", "copies", "component.component_id"))
        found = attach(signed.select("doc_id", "n", "set_id"), named, "set_id", "copies", ["doc_id"], "class")
        component = F.coalesce("class.component_id", "doc_id")
        return stored(
            found.select("doc_id", F.col("n").cast("bigint").alias("n_shingles"), component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
        )


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near copies for every document, and which document of each class to keep."""
    return near_copies(read(spark, folder, "documents"))
