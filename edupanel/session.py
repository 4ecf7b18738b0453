"""Session helpers: the shared work folder and the settings every job relies on."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import SparkSession

_SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "edupanel", **conf: str) -> SparkSession:
    """Create (or reuse) a session with adaptive execution on and the UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(_SESSION_DEFAULTS)
    settings["spark.ui.enabled"] = "false"
    settings["spark.ui.showConsoleProgress"] = "false"
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate and curated tables under it, so executors on any node can read them
    back after a loss. A single-machine session without the setting gets a fresh local folder for the
    rest of the session; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("spark.checkpoint.dir must name a folder that all nodes share")
        root = tempfile.mkdtemp(prefix="edupanel-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared checkpoint root for one job run."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df):
    """Cut lineage: write ``df`` as a Parquet table in the shared checkpoint folder and continue
    from the written copy.

    Used where a result is reused several times (a cohort feeding many statistics, a panel joined
    to itself), so the plan stays small, the result is computed once, and a lost executor
    recomputes nothing upstream.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "stage")
    df.write.parquet(path)
    return spark.read.parquet(path)


_shared_results: ContextVar[dict | None] = ContextVar("shared_results", default=None)


@contextmanager
def share_results() -> Iterator[None]:
    """Within this block, functions marked `shared` compute each of their results once.

    For reports that build on the same tables, which would otherwise each curate them anew.
    """
    before = _shared_results.get()
    token = _shared_results.set({} if before is None else before)
    try:
        yield
    finally:
        _shared_results.reset(token)


def shared(function: Callable) -> Callable:
    """Mark a function of a session and further arguments whose written result can serve several reports."""

    @wraps(function)
    def once(spark: SparkSession, *args, **options):
        kept = _shared_results.get()
        if kept is None:
            return function(spark, *args, **options)
        key = (function.__module__, function.__qualname__, args, tuple(sorted(options.items())))
        if key not in kept:
            kept[key] = function(spark, *args, **options)
        return kept[key]

    return once


def shared_step(function: Callable) -> Callable:
    """Mark a function of a session and further arguments whose table several reports start from.

    The table is written and read again where results are shared. A single report has it as part of its own plan.
    """

    @shared
    @wraps(function)
    def step(spark: SparkSession, *args, **options):
        table = function(spark, *args, **options)
        return table if _shared_results.get() is None else materialize(table)

    return step
