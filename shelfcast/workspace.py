"""Intermediate results that outlive executors, kept in the folder named by ``spark.checkpoint.dir``."""

import logging
import math
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import RDD, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

Result = TypeVar("Result")


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="shelfcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    path = f"{get_shared_root(spark)}/{label}-{uuid.uuid4().hex}"
    log.info("Writing %s to %s", label, path)
    return path


def checkpointed(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate the lineage so that multiple actions can reuse the result."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], max_workers: int = 8
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    get_shared_root(spark)
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def compute_tree_reduce_depth(rdd: RDD) -> int:
    """Return a ``treeReduce`` depth that limits the fan-in at each level to roughly 64 partial results."""
    return max(math.ceil(math.log(max(rdd.getNumPartitions(), 1), 64)), 1)
