"""Scratch space in the cluster's shared directory, where results survive executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from toposift.errors import NoSharedDirectoryError
from toposift.sources.files import HadoopFileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_app_scratch_dirs: dict[tuple[str, str], str] = {}
_step_scratch_dir: ContextVar[str | None] = ContextVar("step_space", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temporary one."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise NoSharedDirectoryError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="toposift-"))
    return spark.sparkContext.getCheckpointDir()


def _get_app_scratch_dir(spark: SparkSession) -> str:
    """Get or create this application's scratch directory under the shared directory."""
    cache_key = (spark.sparkContext.applicationId, get_shared_folder(spark))
    if cache_key not in _app_scratch_dirs:
        app_dir = f"{get_shared_folder(spark)}/toposift-{uuid4().hex}"
        HadoopFileSystem(spark, app_dir).create_transient_folder(app_dir)
        _app_scratch_dirs[cache_key] = app_dir
    return _app_scratch_dirs[cache_key]


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Scope the scratch paths allocated inside the block so they are deleted when it exits."""
    app_dir = _get_app_scratch_dir(spark)
    with HadoopFileSystem(spark, app_dir).own_folder(app_dir, "step") as step_dir:
        token = _step_scratch_dir.set(step_dir)
        try:
            yield
        finally:
            _step_scratch_dir.reset(token)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path scoped to the application or enclosing `short_lived_scratch` block."""
    return f"{_step_scratch_dir.get() or _get_app_scratch_dir(spark)}/{label}-{uuid4().hex}"


def materialize(
    rows: DataFrame, label: str = "rows", session: SparkSession | None = None
) -> DataFrame:
    """Write a DataFrame to scratch space and read it back, in its own session by default.

    This truncates the lineage, enables column pruning in later steps, and gives the planner
    accurate size statistics for choosing broadcast joins.
    """
    spark = session or rows.sparkSession
    path = scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
