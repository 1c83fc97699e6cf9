"""Making stored gold tables queryable by name in Spark SQL."""

from __future__ import annotations

from pyspark.sql import SparkSession

from railyard import schemas

GOLD_TABLES = {
    "dim_routes": schemas.DIM_ROUTES,
    "dim_trips": schemas.DIM_TRIPS,
    "fact_train_trips": schemas.FACT_TRAIN_TRIPS,
    "train_delay": schemas.TRAIN_DELAY,
}


def register_gold_views(spark: SparkSession, gold_root: str) -> list[str]:
    """Register each gold table under ``gold_root`` as a temporary view of the same name."""
    names = []
    for name, schema in GOLD_TABLES.items():
        spark.read.schema(schema).parquet(f"{gold_root}/{name}").createOrReplaceTempView(name)
        names.append(name)
    return names
