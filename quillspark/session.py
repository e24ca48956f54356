"""Session helpers: where jobs keep what they write.

Jobs that persist results (keyword files, stored tables, quarantine output,
streaming checkpoints) write below one folder that the Spark driver and every
executor can reach.  It is read from the session: the setting
``spark.checkpoint.dir``, or else the folder given to
``SparkContext.setCheckpointDir``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output and checkpoints; an error if none is set."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or context.getCheckpointDir()
    if not root:
        raise RuntimeError(f"set {CHECKPOINT_CONF} (or SparkContext.setCheckpointDir) "
                           "to a folder that the Spark driver and all executors share")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A folder path, not yet created, unique to this run of ``job``."""
    return f"{shared_root(spark)}/quillspark/{job}/{uuid.uuid4().hex}"


@contextmanager
def tasks_of(spark: SparkSession, n_rows: int, rows_per_task: int) -> Iterator[None]:
    """Within it, shuffles deal ``n_rows`` out to so many tasks that each gets about ``rows_per_task`` at most.

    A task's memory then does not grow with the input.  It holds for what is
    run inside, not for results that are worked out later.
    """
    tasks = max(spark.sparkContext.defaultParallelism, -(-n_rows // rows_per_task))
    wanted = {"spark.sql.shuffle.partitions": str(tasks), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
