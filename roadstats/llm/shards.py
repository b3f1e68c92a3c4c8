"""Cutting a corpus into shards of equal bytes with sampled splitters, equal texts together.

A unit is what must not be cut: all rows of one text. Where these do not fit into a shard, each row is a unit.

1. Units of a hundredth of a shard or more, of which there can be only a hundred per shard, are placed first,
   the largest into the emptiest shard.
2. All others are put in the order of their hashes and fill the room that is left. For this order no global sort
   is needed: a sample in which a unit's chance grows with its size gives the boundaries of ranges of about equal
   bytes, and ranges that come out overfull are subdivided;
3. the units inside each range are added up, what lies before the range is added, and the whole order is cut
   where a shard is full.
"""

from __future__ import annotations

import heapq
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstats.llm.common import attach, interim, read, stored

SHARDS = 40
#: Bytes that a record takes besides its text.
RECORD_BYTES = 16
#: Units of one in so many parts of a shard are placed one by one.
PARTS = 100
RANGES_PER_SHARD = 8
ROWS_PER_RANGE = 1_000_000
SAMPLES_PER_RANGE = 20
#: A range with more than this many times the mean size is subdivided.
OVERFULL = 2

_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1
_PREFIX_BITS = 12


def _prefix(hashed: Column) -> Column:
    """The leading bits of a hash, from 0, growing with it."""
    return F.shiftright(hashed, 64 - _PREFIX_BITS) + (1 << (_PREFIX_BITS - 1))


def place_large(groups: list[tuple[int, int, int]], shards: int, target: float) -> tuple[dict[int, int], list[int], list[int]]:
    """Shards of the largest (text hash, bytes, rows), the hashes of those to be cut, and the bytes in each shard.

    A group goes into the emptiest shard. It is cut if it has several rows and would overfill even that.
    """
    filled, placed, cut = [(0, shard) for shard in range(shards)], {}, []
    for text_hash, size, rows in sorted(groups, key=lambda group: (-group[1], group[0])):
        if rows > 1 and filled[0][0] + size > target:
            cut.append(text_hash)
            continue
        placed[text_hash] = filled[0][1]
        heapq.heapreplace(filled, (filled[0][0] + size, filled[0][1]))
    return placed, cut, [size for size, _ in sorted(filled, key=lambda entry: entry[1])]


def room_ends(filled: list[int], rest: int) -> list[float]:
    """Where each shard is full if ``rest`` bytes are poured into them in turn, up to one level for all."""
    lowest = sorted(filled)
    levels = [(rest + below) / n for n, below in enumerate(accumulate(lowest), 1)]
    level = next((level for level, following in zip(levels, lowest[1:]) if level <= following), levels[-1])
    return list(accumulate(max(level - size, 0.0) for size in filled))


def _ranges(units: DataFrame, n_ranges: int, total: int) -> DataFrame:
    """Boundaries (low, high, range) from a size-weighted sample, one row per hash prefix a range touches."""
    draw = F.pmod(F.xxhash64("unit", F.lit("draw")), F.lit(1 << 30)) / float(1 << 30)
    sample = units.where(draw * total < F.col("bytes") * (n_ranges * SAMPLES_PER_RANGE)).select("unit")
    splitters = sample.withColumn("tile", F.ntile(n_ranges).over(Window.orderBy("unit"))).groupBy("tile").agg(F.min("unit").alias("low"))
    ordered = Window.orderBy("low")
    number, following = F.row_number().over(ordered), F.lead("low").over(ordered)
    return (
        splitters.select(F.when(number == 1, _LOWEST).otherwise(F.col("low")).alias("low"), F.coalesce(following - 1, F.lit(_HIGHEST)).alias("high"), number.alias("range"))
        .withColumn("prefix", F.explode(F.sequence(_prefix(F.col("low")), _prefix(F.col("high")))))
    )


def _in_order(units: DataFrame, total: int, n_ranges: int) -> DataFrame:
    """``units`` (unit, bytes, rows) with ``middle``: the bytes up to the middle of each in the order of all."""
    ranges = F.broadcast(stored(_ranges(units, n_ranges, total)))
    ranged = units.join(ranges, (_prefix(F.col("unit")) == F.col("prefix")) & F.col("unit").between(F.col("low"), F.col("high")), "left")
    ranged = ranged.select(*units.columns, *[F.coalesce(c, F.lit(other)).alias(c) for c, other in (("low", _LOWEST), ("high", _HIGHEST), ("range", 0))])
    fullness = ranged.groupBy("range").agg(F.sum("bytes").alias("range_bytes"))
    pieces = F.ceil(F.col("range_bytes") * n_ranges / F.lit(total)).cast("int")
    overfull = stored(fullness.where(F.col("range_bytes") * n_ranges > OVERFULL * total).select("range", pieces.alias("pieces")))
    along = (F.col("unit").cast("double") - F.col("low")) / (F.col("high").cast("double") - F.col("low") + 1)
    piece = F.coalesce(F.floor(along * F.col("pieces")).cast("int"), F.lit(0))
    celled = ranged.join(F.broadcast(overfull), "range", "left").select(*units.columns, "range", piece.alias("piece"))

    before = Window.orderBy("range", "piece").rowsBetween(Window.unboundedPreceding, -1)
    cells = celled.groupBy("range", "piece").agg(F.sum("bytes").alias("cell_bytes"))
    cells = stored(cells.select("range", "piece", F.coalesce(F.sum("cell_bytes").over(before), F.lit(0)).alias("bytes_before")))
    up_to = F.sum("bytes").over(Window.partitionBy("range", "piece").orderBy("unit").rowsBetween(Window.unboundedPreceding, 0))
    added = celled.withColumn("up_to", up_to).join(F.broadcast(cells), ["range", "piece"])
    return added.select(*units.columns, (F.col("bytes_before") + F.col("up_to") - F.col("bytes") / 2).alias("middle"))


def _numbered(placed: DataFrame, rows: int) -> DataFrame:
    """``placed`` with a gapless ``slot`` from 0 in every shard, however many of the rows one shard holds."""
    celled = placed.withColumn("cell", F.pmod(F.xxhash64("row"), F.lit(-(-rows // ROWS_PER_RANGE) or 1)))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = celled.groupBy("shard", "cell").agg(F.count("*").alias("n"))
    starts = cells.select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    number = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("row"))
    return celled.withColumn("number", number).join(starts, ["shard", "cell"]).withColumn("slot", (F.col("start") + F.col("number") - 1).cast("long"))


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """A shard from 0 and a slot within it for every row of ``docs`` (doc_id, text).

    Shards differ in bytes by about a hundredth, or by one document where documents are larger than that. Rows
    with equal texts share a shard if they fit into one beside larger groups. A null text has no bytes; null
    texts are equal to each other. Repeated rows each get a slot of their own. An empty table gives an empty result.
    """
    with interim(docs.sparkSession) as kept:
        records = kept(
            docs.select(
                "doc_id",
                (F.coalesce(F.octet_length("text"), F.lit(0)) + RECORD_BYTES).cast("long").alias("size"),
                F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32"),
                F.xxhash64("text").alias("text_hash"),
                F.monotonically_increasing_id().alias("row"),
            )
        )
        total, rows = records.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
        groups = records.groupBy("text_hash").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        large = groups.where(F.col("bytes") * (shards * PARTS) >= total)  # at most PARTS for each shard
        placed, cut, filled = place_large([tuple(row) for row in large.collect()], shards, total / shards)

        unit = F.when(F.col("text_hash").isin(cut), F.xxhash64("text_hash", "row")).otherwise(F.col("text_hash"))
        records = records.withColumn("unit", unit)
        first = docs.sparkSession.createDataFrame(list(placed.items()), "unit long, placed int")
        units = kept(records.groupBy("unit").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).join(F.broadcast(first), "unit", "left"))
        rest = units.where("placed is null").select("unit", "bytes", "rows")
        rest_bytes = total - sum(filled)
        n_ranges = max(shards * RANGES_PER_SHARD, rows // ROWS_PER_RANGE)
        ends = F.array(*[F.lit(end) for end in room_ends(filled, rest_bytes)])
        full = F.size(F.filter(ends, lambda end: end <= F.col("middle")))
        poured = _in_order(rest, max(rest_bytes, 1), n_ranges).select("unit", "rows", F.least(full, F.lit(shards - 1)).alias("shard"))
        found = kept(poured.unionAll(units.where("placed is not null").select("unit", "rows", "placed")))
        assigned = kept(attach(records, found, "unit", "rows", ["row"], "at").select("doc_id", "size", "text_crc32", "row", "at.shard"))
        return stored(_numbered(assigned, rows).select("doc_id", "size", "text_crc32", "shard", "slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, by the law of equal bytes."""
    assigned = assign_shards(read(spark, folder, "documents"))
    return assigned.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
