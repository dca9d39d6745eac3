"""How likely a transport leg is to arrive late, learned from earlier legs and told at departure."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolake.functions.dates import elapsed_ms
from cargolake.plans.mirror import mirror_for

AS_OF = dt.datetime(2026, 5, 1)


def departure_features() -> dict[str, Column]:
    """Numbers known when a leg departs: the time planned for it, its distance, the speed these ask for, hour and weekday."""
    start = F.col("start_vehicle_dt")
    planned = F.greatest(elapsed_ms(start, F.col("predict_arrivals_dt")) / 3_600_000, F.lit(0))
    distance = F.greatest(F.col("distance"), F.lit(0)).cast("double")
    hour = F.hour(start) * (2 * math.pi / 24)
    known = {
        "planned": planned, "planned_log": F.log1p(planned), "planned_square": planned * planned / 100, "distance": distance / 1000,
        "speed": F.log1p(distance / (planned + 1)), "hour_sin": F.sin(hour), "hour_cos": F.cos(hour),
        "weekend": (F.weekday(start) >= 5).cast("double"), "no_plan": F.col("predict_arrivals_dt").isNull().cast("double"),
    }
    return {name: F.coalesce(value, F.lit(0.0)) for name, value in known.items()}


def late_probability(legs: DataFrame) -> Column:
    """Probability that a leg arrives late, fitted on ``legs`` with a known outcome ``late``.

    A logistic regression, fitted by Spark over all of them. What it learns is one number per feature, so the result is a
    plain column expression. Without any legs it is 0.5, and their smoothed share of late ones where all ended alike.
    """
    features = departure_features()
    known = legs.where("late is not null").select(F.col("late").cast("double").alias("label"), *[f.alias(n) for n, f in features.items()])
    total, late = known.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if late in (0, total):
        return F.lit((late + 0.5) / (total + 1))
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(known)
    model = LogisticRegression(maxIter=50, regParam=1e-4).fit(vectors.select("label", "features"))
    evidence = F.lit(float(model.intercept))
    for weight, feature in zip(model.coefficients.toArray().tolist(), features.values()):
        evidence += F.lit(weight) * feature
    return 1 / (1 + F.exp(-evidence))


def late_arrival_risk(records: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Transport records that depart at or after ``as_of``, with the chance that they arrive late.

    Learns from the records that had departed and arrived before. ``late`` is what came true, NULL where that is open.
    """
    at = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    legs = records.withColumn("late", F.col("actual_arrivals_dt") > F.col("predict_arrivals_dt"))
    chance = late_probability(legs.where((F.col("start_vehicle_dt") < at) & (F.col("actual_arrivals_dt") < at)))
    return legs.where(F.col("start_vehicle_dt") >= at).select("id", "start_vehicle_dt", "late", chance.alias("late_probability"))


def late_arrival_risk_job(spark: SparkSession, source_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Risk of a late arrival for all current transport records from ``as_of`` on."""
    return late_arrival_risk(mirror_for(spark, source_dir, "tbl_transport_record").table("tbl_transport_record"), as_of)
