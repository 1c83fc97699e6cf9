"""Making the executor-side decoders available to Python workers.

The functions that run inside ``mapInArrow`` (snapshot and archive decoding) or a pandas UDF
(route names) live in a few modules. They are registered to be pickled by value, so each task
carries their code and the workers need no copy of this package, no extra files and no
particular working folder.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import SparkSession

_registered = False


def ship_package(spark: SparkSession) -> None:
    """Send the decoder modules' code with each task that uses them."""
    global _registered
    if _registered:
        return
    from railyard.operators import archives, lines, realtime

    for module in (archives, lines, realtime):
        cloudpickle.register_pickle_by_value(module)
    _registered = True


def spread_objects(objects, key: str = "path"):
    """Spread feed objects over at least the cluster's default parallelism.

    Decoding is CPU work per object. A large input already has many partitions and is left
    as it is; a small one (a few files, one Parquet split) would decode in one task, so it
    is hash-partitioned by ``key`` first.
    """
    parallelism = objects.sparkSession.sparkContext.defaultParallelism
    if objects.rdd.getNumPartitions() >= parallelism:
        return objects
    return objects.repartition(parallelism, key)
