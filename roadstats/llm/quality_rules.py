"""Quality rules whose strictness follows the host a document comes from.

Every document is measured by simple text rules. The share of documents that break a rule is then
taken per host and shrunk towards the rate of all hosts with a beta prior fitted to the hosts
themselves, so that a host with three documents is not judged by three documents. The host's verdict
goes back to its documents:

* ``trusted`` hosts (shrunk rate at most ``TRUSTED_RATE``): one broken rule is forgiven;
* ``ordinary`` hosts: a document that breaks a rule goes;
* ``suspect`` hosts (shrunk rate at least ``SUSPECT_RATE``): the rules' limits are halved as well.

A document that keeps every rule with room to spare stays whatever its host.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from roadstats.llm.common import attach, read, stored, whole_row

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_SYMBOLS_PER_WORD = 0.1
MAX_DUPLICATE_LINES = 0.3
WORD_LENGTH = (3, 10)
TRUSTED_RATE = 0.01
SUSPECT_RATE = 0.5
#: The prior weighs as many documents at most.
MAX_PRIOR = 1000.0

_SPACES = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"
_MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def _repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that the text holds twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    repeated, covered = 0, 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            repeated += start + 3 - max(start, covered)
            covered = start + 3
    return repeated


def _measure(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()  # bytes split at exactly the six ASCII spaces
    lines = [line for line in text.split("\n") if line.strip(_SPACES)]
    return (
        len(words),
        len(text) - sum(map(text.count, _SPACES)),
        sum(map(text.count, _SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        _repeated_words(words),
    )


@F.pandas_udf(StructType([StructField(name, LongType()) for name in _MEASURES]))
def text_measures(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_measure(text) for text in texts], columns=_MEASURES)


def _broken_rules(strictness: float):
    """How many of the rules a measured document breaks, with every limit divided by ``strictness``."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    mean_length = F.col("word_chars") / words
    rules = [
        F.col("n_symbols") > MAX_SYMBOLS_PER_WORD / strictness * words,
        F.col("n_dup_lines") > MAX_DUPLICATE_LINES / strictness * lines,
        F.col("n_repeat_words") * 100 > MAX_REPEATED_PERCENT / strictness * words,
        (mean_length < WORD_LENGTH[0]) | (mean_length > WORD_LENGTH[1]),
    ]
    return sum((rule.cast("int") for rule in rules), F.lit(0))


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the measures and base verdict of every text; the original row stays in ``_row``."""
    return (
        docs.select(whole_row(docs).alias("_row"), text_measures("text").alias("_m"), F.coalesce("source", F.lit("")).alias("_host"))
        .select("_row", "_host", "_m.*")
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT))
        .withColumn("_broken", _broken_rules(1))
        .withColumn("_broken_strict", _broken_rules(2))
    )


def host_verdicts(measures: DataFrame) -> DataFrame:
    """One row per host: documents, failures, shrunk failure rate and verdict.

    The beta prior has the mean of all documents and the spread between hosts (method of moments);
    where hosts do not differ more than chance, it is worth ``MAX_PRIOR`` documents.
    """
    hosts = stored(
        measures.groupBy("_host").agg(
            F.count("*").alias("n_docs"),
            F.sum((F.col("base_failed") | (F.col("_broken") > 0)).cast("long")).alias("n_failed"),
        )
    )
    mean, spread, n_docs, n_hosts = hosts.agg(
        F.sum("n_failed") / F.sum("n_docs"),
        F.sum(F.pow(F.col("n_failed"), 2) / F.col("n_docs")) / F.sum("n_docs"),
        F.sum("n_docs"),
        F.count("*"),
    ).first()
    mean, spread = mean or 0.0, spread or 0.0
    noise = mean * (1 - mean)
    between = max(spread - mean * mean - noise * (n_hosts or 0) / max(n_docs or 0, 1), 0.0)
    strength = min(noise / between - 1, MAX_PRIOR) if between > 0 else MAX_PRIOR
    strength = max(strength, 1.0)
    rate = (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength)
    verdict = F.when(rate <= TRUSTED_RATE, "trusted").when(rate >= SUSPECT_RATE, "suspect").otherwise("ordinary")
    return hosts.withColumn("host_rate", rate).withColumn("host_verdict", verdict)


def judge(measures: DataFrame) -> DataFrame:
    """``measures`` with ``host_rate``, ``host_verdict`` and ``kept``."""
    judged = attach(measures, host_verdicts(measures), "_host", "n_docs", ["n_words", "word_chars", "_row.doc_id"], "_judged")
    verdict = F.col("_judged.host_verdict")
    broken = F.when(verdict == "suspect", F.col("_broken_strict")).otherwise(F.col("_broken"))
    allowed = F.when(verdict == "trusted", 1).otherwise(0)
    return judged.select(
        *measures.columns,
        F.col("_judged.host_rate").alias("host_rate"),
        verdict.alias("host_verdict"),
        (~F.col("base_failed") & (broken <= allowed)).alias("kept"),
    )


def quality_report(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every document of ``docs`` (doc_id, text, source).

    A null text has no words and fails; documents without a source form one host with those of an
    empty one; repeated rows are measured and counted one by one; an empty table gives an empty result.
    """
    slim = docs.select("doc_id", "text", "source")
    measures = measured(slim).withColumn("_row", F.struct(F.col("_row.doc_id").alias("doc_id")))
    return judge(stored(measures)).select(
        "_row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate", "host_verdict"
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns as they came."""
    return judge(measured(docs)).where("kept").select("_row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_report(read(spark, folder, "documents"))
