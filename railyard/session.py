"""Where jobs put intermediate and default outputs.

Jobs write to roots passed by the caller. When a caller gives none, the job uses a fresh
folder under the cluster's shared checkpoint folder (``spark.checkpoint.dir``), which every
executor can reach; a machine-local folder would not survive the loss of that machine.
"""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises if the cluster names none."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; pass an output root or set it for the session")


def fresh_root(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of job ``name`` under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/railyard/{name}-{uuid.uuid4().hex}"


# Rows and bytes per Arrow batch sent to the Python decoders. Feed objects are blobs of up
# to hundreds of megabytes, so batches are bounded by bytes, not only by row count.
BLOB_BATCH_ROWS = 64
BLOB_BATCH_BYTES = 256 * 1024 * 1024


class blob_batches:
    """Within the block, bound the Arrow batches that carry feed objects to Python workers.

    Blocks may nest and may run in several threads of one session at once: the first to
    enter sets the limits, the last to leave restores the session's previous values.
    """

    KEYS = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(BLOB_BATCH_ROWS),
        "spark.sql.execution.arrow.maxBytesPerBatch": str(BLOB_BATCH_BYTES),
    }
    _lock = threading.Lock()
    _depth: dict[int, int] = {}
    _saved: dict[int, dict[str, str | None]] = {}

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.key = id(spark)

    def __enter__(self):
        with self._lock:
            depth = self._depth.get(self.key, 0)
            if depth == 0:
                self._saved[self.key] = {k: self.spark.conf.get(k, None) for k in self.KEYS}
                for k, v in self.KEYS.items():
                    self.spark.conf.set(k, v)
            self._depth[self.key] = depth + 1
        return self

    def __exit__(self, *exc):
        with self._lock:
            self._depth[self.key] -= 1
            if self._depth[self.key] == 0:
                for k, v in self._saved.pop(self.key).items():
                    if v is None:
                        self.spark.conf.unset(k)
                    else:
                        self.spark.conf.set(k, v)
        return False
