"""Scratch storage that is shared by all executors and survives executor loss."""

import logging
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from millrace.errors import SettingsError
from millrace.files import Folder, unique_token
from millrace.session import is_local

log = logging.getLogger(__name__)

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        if checkpoint_dir.startswith("file:") and not is_local(sc.master):
            _warn_local_folder(checkpoint_dir)
        return checkpoint_dir.rstrip("/")
    if not is_local(sc.master):
        raise SettingsError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="millrace-"))
    return sc.getCheckpointDir()


def new_workspace(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory for one run's tables and checkpoints."""
    return f"{get_shared_folder(spark)}/{prefix}-{unique_token()}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back to freeze its rows and truncate lineage."""
    spark = df.sparkSession
    shared_dir = Folder(spark, get_shared_folder(spark))
    name = shared_dir.reserve(f"{prefix}-")
    if stack := _cleanup_stack.get():
        stack.callback(shared_dir.discard, name)
    df.write.parquet(shared_dir / name)
    return spark.read.schema(df.schema).parquet(shared_dir / name)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete the block's ``materialize`` output on exit, so streams do not accumulate files."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


@cache
def _warn_local_folder(path: str) -> None:
    log.warning(
        "%s is a local path; it must be the same mounted folder on every machine", path
    )
