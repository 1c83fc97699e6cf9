"""Training and applying the final-delay forecast over a data root."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.operators import forecast, warehouse
from railyard.plans.defaults import known_day
from railyard.session import fresh_root
from railyard.sources.tables import TableSet, restrict_days


def default_split(updates: DataFrame) -> tuple[dt.date, dt.date, dt.date]:
    """Training days from the first day to two thirds of the span; evaluation after that."""
    a, b = known_day(None, updates, pick=F.min), known_day(None, updates)
    c = a + dt.timedelta(days=((b - a).days * 2) // 3)
    return a, c, b


def final_delay_forecast(spark: SparkSession, root: str, first=None, last_training=None, last=None,
                         model_path: str | None = None) -> DataFrame:
    """Train on days ``first``..``last_training``, store the model, predict the later days."""
    t = TableSet(spark, root)
    a, c, b = default_split(t.stop_updates)
    a = dt.date.fromisoformat(str(first)) if first else a
    c = dt.date.fromisoformat(str(last_training)) if last_training else c
    b = dt.date.fromisoformat(str(last)) if last else b
    folder = fresh_root(spark, "final_delay_forecast")
    # One row per trip and day, stored once for training and prediction.
    forecast.trip_outcomes(warehouse.facts_for_days(t.stop_updates, t.trips, a, b)).write.parquet(f"{folder}/outcomes")
    outcomes = spark.read.parquet(f"{folder}/outcomes")
    model_path = model_path or f"{folder}/models/final_delay"
    forecast.fit(restrict_days(outcomes, a, c)).write.mode("overwrite").parquet(model_path)
    return forecast.predict(restrict_days(outcomes, c + dt.timedelta(days=1), b), spark.read.parquet(model_path))
