"""Spark session helpers shared by the jobs.

Jobs never create their own scratch space on a machine-local folder: every
intermediate result that must survive executor loss is written below the
session's ``spark.checkpoint.dir``, which on a cluster names a shared file
system.  The folder is read from the session; callers (a cluster config or a
test) set it.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "strata",
                  shuffle_partitions: int | None = None, checkpoint_dir: str | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the warehouse expects.

    Adaptive execution stays on so Spark re-plans joins at runtime, merges small
    partitions and splits skewed join partitions.  It never adds partitions
    otherwise, so ``shuffle_partitions`` is for small local runs; a cluster sets
    its own.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session has none: writing scratch data to a node-local
    folder would not survive the loss of that node.
    """
    directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        directory = spark.conf.get("spark.checkpoint.dir", None)
        if directory:
            spark.sparkContext.setCheckpointDir(directory)
            directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder "
            "before running jobs that materialize intermediate results")
    return directory


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name below the checkpoint root for one run."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def today() -> _dt.date:
    """The date used for ``as_of`` when a caller gives none (read once per job)."""
    return _dt.date.today()


def now() -> _dt.datetime:
    """The load timestamp used when a caller gives none (read once per job)."""
    return _dt.datetime.now().replace(microsecond=0)


def run_concurrently(tasks: dict, max_workers: int = 4) -> dict:
    """Run independent Spark actions from several driver threads; return their results by name.

    Spark schedules jobs submitted from different threads side by side, so
    small jobs that leave cores idle overlap.  The first failure is raised
    after every task has finished.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
    results, errors = {}, []
    for name, future in futures.items():
        try:
            results[name] = future.result()
        except Exception as exc:
            errors.append(exc)
    if errors:
        raise errors[0]
    return results
