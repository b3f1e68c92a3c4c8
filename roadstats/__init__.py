"""roadstats: PySpark analytics for road-crash records.

Load the person, unit, charge and damaged-property extracts, answer the crash
questions as lazy DataFrames, store the answers, and keep them current as new
extract files arrive. See ``roadstats.runs`` for every query as a function of
``(spark, folder)``.
"""
