"""Forecasts of who comes back, learned from what players did a little earlier."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreline.session import materialize

# Events lose half their weight after so many horizons; one measure of activity for each.
HALF_LIVES = (0.25, 1.0, 4.0)


def _faded_counts(at_ms: int, horizon_ms: int) -> Column:
    """How many events a user had before ``at_ms``, with weights that fade with age."""
    age = (F.lit(at_ms) - F.col("ms")).cast("double") / F.lit(float(horizon_ms))
    weights = [F.exp(age * F.lit(-math.log(2) / half_life)) for half_life in HALF_LIVES]
    return F.array(*[F.sum(F.when(F.col("ms") < at_ms, weight).otherwise(0.0)) for weight in weights])


def forecast_returns(events: DataFrame, cutoff_ms: int, horizon_ms: int) -> DataFrame:
    """``user, probability`` of an event within ``horizon_ms`` from ``cutoff_ms`` on.

    ``events`` holds ``user, ms``.  The last horizon before the cut-off is
    rehearsed: who was there before it and who came back in it teach a logistic
    regression, which then looks at everyone's activity up to the cut-off.
    Later events are never read.  If there is nobody to learn from, or all did
    the same, everybody gets the smoothed share of those who came back.
    """
    rehearsal = cutoff_ms - horizon_ms
    players = materialize(
        events.where(F.col("ms") < cutoff_ms)
        .groupBy("user")
        .agg(
            _faded_counts(rehearsal, horizon_ms).alias("earlier"),
            _faded_counts(cutoff_ms, horizon_ms).alias("now"),
            F.min("ms").alias("first"),
            (F.max("ms") >= rehearsal).cast("double").alias("label"),
        ),
        "player-activity",
    )
    known = players.where(F.col("first") < rehearsal)
    number, returned = known.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if returned in (0, number):
        return players.select("user", F.lit((returned + 1) / (number + 2)).alias("probability"))

    # Records that began a short while ago hold less of the slowly fading counts, and more so at the rehearsal.
    start = known.agg(F.percentile_approx("first", 0.01, 10_000)).first()[0]

    def vectors(rows: DataFrame, counts: str, at_ms: int) -> DataFrame:
        recorded = (at_ms - start) / horizon_ms
        activity = {
            f"activity_{at}": F.log1p(F.get(counts, F.lit(at)) / F.lit(1 - 2 ** (-recorded / half_life)))
            for at, half_life in enumerate(HALF_LIVES)
        }
        assembler = VectorAssembler(inputCols=list(activity), outputCol="features")
        return assembler.transform(rows.select("user", "label", *[c.alias(name) for name, c in activity.items()]))

    model = LogisticRegression(regParam=1e-4).fit(vectors(known, "earlier", rehearsal))
    scored = model.transform(vectors(players, "now", cutoff_ms))
    return scored.select("user", F.get(vector_to_array("probability"), F.lit(1)).alias("probability"))
