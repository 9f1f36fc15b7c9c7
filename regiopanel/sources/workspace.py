"""Shared working folders.

Jobs that write intermediate data (stores, exports, stream checkpoints, cut
lineage) put it under the cluster's shared checkpoint folder, read from the
session (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``), so
every executor sees it and a lost executor loses nothing. When the session
names none, the folder ``_checkpoints`` under the session's warehouse - the
shared location managed tables already live in - is used and set as the
checkpoint folder. Each run takes a new sub-folder; nothing here deletes
anything.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to one under the warehouse if unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        sc.setCheckpointDir(f"{warehouse.rstrip('/')}/_checkpoints")
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
