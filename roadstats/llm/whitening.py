"""Whitening embeddings along the leading directions of their spread.

The directions are eigenvectors of the covariance matrix, found one by one by spectrum slicing. The matrix
minus a shift has as many positive pivots in its LDL' factorisation as eigenvalues above the shift, so two
such counts prove that an interval holds exactly the k-th eigenvalue. Rayleigh quotient iteration, started
inside, then converges in a few steps, and its result is only accepted inside that interval.

Spark computes everything that grows with the table: distinct vectors, sums, covariances and projections.
Only the covariance matrix, whose size is that of one vector squared, is factorised in the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstats.llm.common import interim, read, stored

COMPONENTS = 4
#: Entries are rounded down to whole numbers of this part of one.
STEPS = 256
#: Pivots of two rows are taken when a single one would be smaller than this share of the largest entry.
_PIVOT = (1 + 17**0.5) / 8


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """The number of eigenvalues above ``shift``: the positive pivots of the shifted matrix.

    By Sylvester's law the factorisation keeps the signs. Its pivots are single entries of the diagonal, or
    two rows at once (one positive and one negative eigenvalue) where the diagonal is too small.
    """
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        diagonal = np.abs(np.diag(rest))
        largest = np.unravel_index(np.argmax(np.abs(rest)), rest.shape)
        if not rest[largest]:
            return above
        if diagonal.max() >= _PIVOT * abs(rest[largest]):
            taken = [int(diagonal.argmax())]
            above += int(rest[taken[0], taken[0]] > 0)
        else:
            taken = [int(at) for at in largest]
            above += 1
        left = np.setdiff1d(np.arange(len(rest)), taken)
        across = rest[np.ix_(left, taken)]
        rest = rest[np.ix_(left, left)] - across @ np.linalg.solve(rest[np.ix_(taken, taken)], across.T)
        rest = (rest + rest.T) / 2
    return above


def _rayleigh(matrix: np.ndarray, shift: float, others: list[np.ndarray], seed: int) -> tuple[float, np.ndarray]:
    """The eigenpair that Rayleigh quotient iteration reaches from ``shift``, at right angles to ``others``."""
    identity, scale = np.eye(len(matrix)), np.abs(matrix).sum(axis=1).max()
    vector, value = np.random.default_rng(seed).standard_normal(len(matrix)), shift
    for step in range(50):
        try:
            vector = np.linalg.solve(matrix - value * identity, vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            vector = np.linalg.solve(matrix - (value + 4 * np.finfo(float).eps * scale) * identity, vector)
        for other in others:
            vector = vector - (other @ vector) * other
        vector = vector / np.linalg.norm(vector)
        value = value if step < 2 else float(vector @ matrix @ vector)  # settle near the shift first
        if np.linalg.norm(matrix @ vector - value * vector) <= 8 * np.finfo(float).eps * scale:
            break
    return float(vector @ matrix @ vector), vector


def leading_components(matrix: np.ndarray, most: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a covariance matrix, falling, and their unit eigenvectors as rows.

    Eigenvalues that are zero but for rounding are left out. Equal eigenvalues get vectors at right angles.
    """
    size, values, vectors = len(matrix), [], []
    scale = float(np.abs(matrix).sum(axis=1).max()) if size else 0.0  # no eigenvalue is larger
    nothing = 4 * size * np.finfo(float).eps * scale
    for number in range(1, min(most, size) + 1):
        low, high, above_low, above_high = nothing, scale + nothing, eigenvalues_above(matrix, nothing), 0
        if above_low < number:
            break
        while True:
            alone = above_low == number and above_high == number - 1
            if alone or high - low <= nothing:
                value, vector = _rayleigh(matrix, (low + high) / 2, vectors, number)
                if low <= value <= high or high - low <= nothing:
                    break
            middle = (low + high) / 2
            count = eigenvalues_above(matrix, middle)
            if count >= number:
                low, above_low = middle, count
            else:
                high, above_high = middle, count
        values.append(value)
        vectors.append(vector)
    return np.array(values), np.array(vectors).reshape(len(values), size)


def _matrix(column: pa.ListArray, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)


def _integers(x: np.ndarray) -> np.ndarray:
    """The same numbers, of unlimited size where their sums and products might not fit into 64 bits."""
    return x if not x.size or np.abs(x.astype(float)).max() < 2**40 else x.astype(object)


def _sums(vectors: DataFrame, size: int) -> list[int]:
    """The exact sum of every entry over all rows of ``vectors`` (x)."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, object)
        for batch in batches:
            total = total + _integers(_matrix(batch.column(0), size)).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int64()), pa.array([str(t) for t in total], pa.string())], names=["at", "total"])

    found = vectors.select("x").mapInArrow(add, "at long, total string").groupBy("at").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    return [int(row.total) for row in found.orderBy("at").collect()]


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """For each row, the exact sum of (n x - sum)^2 over its entries, or None beyond 64 bits."""
    about = (np.square(n * x.astype(float) - np.array(sums, float))).sum(axis=1)
    if not len(x) or about.max() < 2**62:
        return list(np.square(n * x - np.array(sums, np.int64)).sum(axis=1).tolist())
    exact = [sum((n * int(c) - total) ** 2 for c, total in zip(row, sums)) for row in x]
    return [value if value < 2**63 else None for value in exact]


def _covariance(vectors: DataFrame, size: int, n: int, sums: list[int]) -> np.ndarray:
    """Covariance of the ``n`` rows of ``vectors`` (x), centred before multiplying."""
    mean = np.array([total / n for total in sums])

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            centred = _matrix(batch.column(0), size) - mean
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], names=["at", "total"])

    found = vectors.select("x").mapInArrow(products, "at long, total double").groupBy("at").agg(F.sum("total").alias("total")).toPandas()
    matrix = np.zeros(size * size)
    matrix[found["at"]] = found["total"] / n
    matrix = matrix.reshape(size, size)
    return (matrix + matrix.T) / 2


def whole_vectors(embeddings: DataFrame) -> tuple[DataFrame, int]:
    """(vec_id, x) with every entry as a whole number of steps, and the length of the vectors.

    Rows whose vector is null or holds a null or a number that is not finite are left out. Shorter vectors
    are filled up with zeros.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = embeddings.select("vec_id", "embedding").where(F.col("embedding").isNotNull() & finite)
    size = usable.agg(F.max(F.size("embedding"))).first()[0] or 0
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS))
    filled = F.concat("x", F.array_repeat(F.lit(0).cast("bigint"), F.lit(size) - F.size("x")))
    return usable.select("vec_id", x.alias("x")).withColumn("x", filled), size


def whitened(embeddings: DataFrame, most: int = COMPONENTS) -> DataFrame:
    """Each vector of ``embeddings`` (vec_id, embedding) along the leading components, one row for each.

    The components are fitted to every distinct vector once, so copies do not weigh more. ``deviation`` is
    the vector's exact squared distance from the mean, times n squared; it is null where it exceeds 64 bits.
    ``explained`` is the component's share of all variance, and ``identity_error`` tells how far the
    covariance of the whitened vectors is from the identity. Directions without variance are no components,
    so a table with a single distinct vector, or none, gives no rows. Repeated rows each get their own.
    """
    spark = embeddings.sparkSession
    with interim(spark) as kept:
        rows, size = whole_vectors(embeddings)
        rows = kept(rows)
        fit = kept(rows.select("x").distinct())
        n = fit.count()
        sums = _sums(fit, size)
        covariance = _covariance(fit, size, n, sums)
        values, vectors = leading_components(covariance, most)
        mean, along = np.array([total / n for total in sums]), vectors.T / np.sqrt(values)

        @F.pandas_udf("deviation long, w array<double>")
        def project(x: pd.Series) -> pd.DataFrame:
            matrix = np.stack(x) if len(x) else np.empty((0, size), np.int64)
            return pd.DataFrame({"deviation": pd.Series(_deviations(matrix, n, sums), dtype="Int64"), "w": list((matrix - mean) @ along)})

        pairs = [(a, b) for a in range(len(values)) for b in range(a + 1)]
        spread = [F.covar_pop(F.get("w", F.lit(a)), F.get("w", F.lit(b))) for a, b in pairs]
        found = fit.select(project("x").getField("w").alias("w")).agg(F.lit(0), *spread).first()[1:]
        error = max((abs(value - (a == b)) for value, (a, b) in zip(found, pairs)), default=0.0) if n else 0.0

        shares = F.array(*[F.lit(float(value / np.trace(covariance))) for value in values]) if len(values) else F.array().cast("array<double>")
        projected = rows.select("vec_id", project("x").alias("found")).select("vec_id", "found.*")
        return stored(
            projected.select("vec_id", "deviation", F.posexplode("w").alias("at", "whitened")).select(
                "vec_id",
                (F.col("at") + 1).alias("component"),
                F.lit(n).cast("bigint").alias("n"),
                "deviation",
                "whitened",
                F.get(shares, F.col("at")).alias("explained"),
                F.lit(float(error)).alias("identity_error"),
            )
        )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings along their four leading components."""
    return whitened(read(spark, folder, "embeddings"))
