"""Language identification that allows a document to mix languages.

Each labelled language gets a distribution over letter trigrams. A document is seen as trigrams drawn
from a mixture of these distributions; expectation-maximisation finds the shares of the languages that
make its trigrams most likely. Languages are then dropped, smallest share first, as long as the
likelihood lost is less than the penalty for carrying one more language. What remains is the document's
language set, and the language with the largest share is its prediction.

Trigrams are hashed to ``BUCKETS`` places, so the model has a fixed size per language however large
the corpus it is learned from.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from roadstats.llm.common import read

BUCKETS = 1 << 16
SMOOTHING = 0.5
#: Log-likelihood that one more language must gain, per logarithm of the number of trigrams.
PENALTY = 3.0
MAX_ROUNDS = 50
UNDETERMINED = "und"

_SHARE = StructType([StructField("lang", StringType()), StructField("share", DoubleType())])
_GUESS = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("languages", ArrayType(_SHARE))])


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), dtype=bool, count=0x110000)


def trigram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the text's trigrams and their counts; letters only, any other run counts as one space."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letters = _is_letter()[codes]
    if not letters.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    codes = np.concatenate(([32], np.where(letters, codes, 32), [32])).astype(np.uint64)
    codes = codes[np.concatenate(([True], (codes[1:] != 32) | (codes[:-1] != 32)))]
    mixed = (codes[:-2] * np.uint64(0x9E3779B97F4A7C15)) ^ (codes[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F)) ^ (codes[2:] * np.uint64(0x165667B19E3779F9))
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique((mixed >> np.uint64(48)).astype(np.int64), return_counts=True)


def learn(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages of ``labelled`` (text, lang) and their trigram probabilities, one row per language."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                buckets, counts = trigram_counts(text)
                totals.setdefault(lang, np.zeros(BUCKETS, np.int64))[buckets] += counts
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pd.DataFrame({"lang": np.full(len(seen), lang, dtype=object), "bucket": seen, "n": total[seen]})

    counted = (
        labelled.where("lang is not null and text is not null")
        .select("text", "lang")
        .mapInPandas(count, "lang string, bucket int, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages, rows = np.unique(counted["lang"].to_numpy().astype(str), return_inverse=True)
    counts = np.full((len(languages), BUCKETS), SMOOTHING)
    np.add.at(counts, (rows, counted["bucket"].to_numpy()), counted["n"].to_numpy())
    return languages.tolist(), counts / counts.sum(axis=1, keepdims=True)


def _fit(likelihood: np.ndarray, counts: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, float]:
    """Shares of the languages (rows of ``likelihood``) by expectation-maximisation, and the log-likelihood."""
    total = counts.sum()
    for _ in range(MAX_ROUNDS if len(shares) > 1 else 0):
        updated = shares * (likelihood @ (counts / (shares @ likelihood))) / total
        moved = np.abs(updated - shares).max()
        shares = updated
        if moved < 1e-3:
            break
    return shares, float(counts @ np.log(shares @ likelihood))


def mixture(buckets: np.ndarray, counts: np.ndarray, model: np.ndarray) -> dict[int, float]:
    """The document's languages (rows of ``model``) with their shares."""
    likelihood = model[:, buckets]
    chosen = np.arange(len(model))
    shares, fit = _fit(likelihood, counts, np.full(len(model), 1 / len(model)))
    cost = PENALTY * np.log(counts.sum() + 1)
    while len(chosen) > 1:
        rest = np.delete(np.arange(len(chosen)), shares.argmin())
        start = shares[rest] + 1e-9
        fewer, worse = _fit(likelihood[chosen[rest]], counts, start / start.sum())
        if fit - worse > cost:
            break
        chosen, shares, fit = chosen[rest], fewer, worse
    return dict(zip(chosen.tolist(), shares.tolist()))


def identify(docs: DataFrame, text: Column, languages: list[str], model: np.ndarray) -> DataFrame:
    """``docs`` with a struct column ``guess``: lang_pred, score (its share of the text) and languages."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(_GUESS)
    def guess(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            buckets, counts = trigram_counts(value)
            if not len(buckets) or not languages:
                rows.append((UNDETERMINED, 0.0, []))
                continue
            found = sorted(((share, languages[row]) for row, share in mixture(buckets, counts, shared.value).items()), key=lambda x: (-x[0], x[1]))
            rows.append((found[0][1], min(found[0][0], 1.0), [{"lang": lang, "share": share} for share, lang in found]))
        return pd.DataFrame(rows, columns=["lang_pred", "score", "languages"], dtype=object)

    return docs.withColumn("guess", guess(text))


def is_held_out() -> Column:
    """A fixed quarter of the documents is kept out of the training, chosen by a checksum of the id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2


def predicted_languages(docs: DataFrame) -> DataFrame:
    """Learn from three quarters of ``docs`` (doc_id, text, lang) and predict the language of every text.

    A null text or one without letters is ``und`` with score 0, and so is every text when no document
    is labelled. Repeated rows are learned from and predicted one by one; a null id is never held out.
    """
    languages, model = learn(docs.where(~is_held_out()))
    return identify(docs.select("doc_id", "text"), F.col("text"), languages, model).select("doc_id", is_held_out().alias("held_out"), "guess.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language and language mixture of every document."""
    return predicted_languages(read(spark, folder, "documents"))
