"""How likely a crash is to be fatal, learned from earlier years.

A crash is described by the conditions recorded about it, its persons and its vehicles. Injuries and death
counts are not among them: they are what the model predicts.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstats.functions.texts import integer_text, minute_of_day, real_day
from roadstats.operators.lineage import interim, stored
from roadstats.plans.periods import with_fatal

#: The commonest conditions that the model knows, and how many crashes a condition needs.
CONDITIONS = 1000
LEAST_CRASHES = 20


def _named(**values: Column | str) -> Column:
    """Conditions as texts such as ``weather=RAIN``; missing values give none."""
    texts = [F.concat(F.lit(f"{name}="), (F.col(v) if isinstance(v, str) else v).cast("string")) for name, v in values.items()]
    return F.explode(F.array_compact(F.array(*texts))).alias("condition")


def conditions(crashes: DataFrame, persons: DataFrame, units: DataFrame) -> DataFrame:
    """(CRASH_ID, condition) for everything recorded that may bear on how a crash ends."""
    of_crash = _named(weather="WTHR_COND_ID", limit="CRASH_SPEED_LIMIT", hour=F.floor(minute_of_day() / 60))
    of_person = _named(
        person="PRSN_TYPE_ID",
        gender="PRSN_GNDR_ID",
        airbag="PRSN_AIRBAG_ID",
        restraint="PRSN_REST_ID",
        alcohol="PRSN_ALC_RSLT_ID",
        decade=F.floor(integer_text("PRSN_AGE") / 10),
        unprotected=F.concat_ws("/", "PRSN_TYPE_ID", "PRSN_AIRBAG_ID", "PRSN_REST_ID"),
    )
    of_unit = _named(style="VEH_BODY_STYL_ID", damage="VEH_DMAG_SCL_1_ID", second_damage="VEH_DMAG_SCL_2_ID", fled="VEH_HNR_FL")
    return crashes.select("CRASH_ID", of_crash).unionAll(persons.select("CRASH_ID", of_person)).unionAll(units.select("CRASH_ID", of_unit))


def crash_fatality_risk(crashes: DataFrame, persons: DataFrame, units: DataFrame) -> DataFrame:
    """(CRASH_ID, risk) for every crash of the latest year: the probability that somebody was killed.

    A logistic regression is fitted to all crashes of earlier years. Where these hold no fatal crash, or only
    fatal ones, their share of fatal crashes is everybody's risk, counted with one crash of each kind more.
    """
    dated = crashes.where("CRASH_ID is not null").groupBy("CRASH_ID").agg(F.year(F.min(real_day())).alias("year")).where("year is not null")
    with interim(crashes.sparkSession) as kept:
        found = conditions(crashes, persons, units).groupBy("CRASH_ID").agg(F.collect_set("condition").alias("conditions"))
        described = with_fatal(dated, persons).join(found, "CRASH_ID", "left")
        rows = kept(described.withColumns({"conditions": F.coalesce("conditions", F.array().cast("array<string>")), "fatal": F.col("fatal").cast("double")}))
        latest = rows.agg(F.max("year")).first()[0]
        learned, scored = rows.where(F.col("year") < latest), rows.where(F.col("year") == latest)
        n, fatal = learned.agg(F.count("*"), F.coalesce(F.sum("fatal"), F.lit(0.0))).first()
        if fatal in (0, n):
            return stored(scored.select("CRASH_ID", F.lit((fatal + 1) / (n + 2)).alias("risk")))
        vocabulary = CountVectorizer(inputCol="conditions", outputCol="features", binary=True, vocabSize=CONDITIONS, minDF=min(LEAST_CRASHES, n)).fit(learned)
        model = LogisticRegression(labelCol="fatal", regParam=1e-3, maxIter=50).fit(vocabulary.transform(learned))
        risk = F.get(vector_to_array("probability"), F.lit(1))
        return stored(model.transform(vocabulary.transform(scored)).select("CRASH_ID", risk.alias("risk")))
