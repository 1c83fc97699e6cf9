"""Held-out accuracy of the final-delay forecast against two simple predictors."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from railyard.operators import analytics, forecast, warehouse
from railyard.plans import forecast as jobs
from railyard.sources.tables import TableSet, restrict_days


def test_forecast_beats_baselines(spark, medium_root, scratch):
    model_path = os.path.join(scratch, "model")
    t = TableSet(spark, medium_root)
    a, c, b = jobs.default_split(t.stop_updates)
    got = jobs.final_delay_forecast(spark, medium_root, model_path=model_path)
    assert os.path.exists(model_path)
    facts = warehouse.facts_for_days(t.stop_updates, t.trips, a, b)
    targets = analytics.last_stop_per_trip(facts, forecast.TRIP_KEY).groupBy(*forecast.TRIP_KEY).agg(
        F.avg("trip_delay").alias("final_delay"))
    features = forecast.trip_outcomes(facts).drop("final_delay")
    evaluation = restrict_days(targets, c + dt.timedelta(days=1), b)
    joined = evaluation.join(got, forecast.TRIP_KEY).join(features, forecast.TRIP_KEY)
    assert joined.count() == evaluation.count() == got.count()
    route_means = restrict_days(targets, a, c).join(features, forecast.TRIP_KEY).groupBy("route_id").agg(
        F.avg("final_delay").alias("route_mean"))
    overall = restrict_days(targets, a, c).agg(F.avg("final_delay")).first()[0]
    scored = joined.join(route_means, "route_id", "left").agg(
        F.avg(F.abs(F.col("final_delay") - F.col("predicted_delay"))).alias("model"),
        F.avg(F.abs(F.col("final_delay") - F.col("first_delay"))).alias("first"),
        F.avg(F.abs(F.col("final_delay") - F.coalesce("route_mean", F.lit(overall)))).alias("route"),
    ).first()
    assert scored.model <= scored.first
    assert scored.model < scored.route
