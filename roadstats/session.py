"""Spark session settings for the crash jobs.

On a cluster the submitter owns the master, memory and checkpoint folder; this
module only fills in SQL settings the jobs rely on when the submitter left them
unset: adaptive execution (runtime coalescing of small shuffles and splitting
of skewed join partitions), ANSI SQL semantics, a UTC session time zone, and
streaming state on disk instead of in executor memory.

Shuffles start wide (``initialPartitionNum``) and adaptive execution merges
their output into partitions of about the advisory size, so one setting serves
a few gigabytes and many terabytes alike.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SQL_DEFAULTS: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def get_session(app_name: str = "roadstats", extra: dict[str, str] | None = None) -> SparkSession:
    """Get the active session as it is, or create one with the defaults above.

    A new session keeps every setting the submitter configured and takes the
    defaults only for settings left unset.
    """
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    submitted = spark.sparkContext.getConf()
    for key, value in {**SQL_DEFAULTS, **(extra or {})}.items():
        if not submitted.contains(key):
            spark.conf.set(key, value)
    return spark
