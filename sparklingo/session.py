"""Spark session helpers: configuration, parallelism and shared scratch storage."""

from __future__ import annotations

import io
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import Column, DataFrame, SparkSession

from sparklingo.sources import filesystem

# With long texts, Spark's default of 10,000 rows produces multi-megabyte Arrow batches. These
# inflate the socket buffers between the JVM and the worker, which stalls transfers on some kernels.
BATCH_BYTES = 512 * 1024
ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
SESSION_CONF = {
    **ARROW_BATCH_CONF,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Speculative execution would duplicate expensive model calls.
    "spark.speculation": "false",
    "spark.ui.enabled": "false",
    # Capturing the Python call site costs several extra JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One run generates more classes than the default limit of 100, so the next would recompile.
    "spark.sql.codegen.cache.maxEntries": "1000",
}
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Shuffle files are never read again once a table is written, so their disk space can be freed.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Table paths for each active `scratch_tables` scope, innermost last.
_scratch_scopes: ContextVar[tuple[list[str], ...]] = ContextVar("owners", default=())
_contexts_with_package = weakref.WeakSet()
_application_folders = weakref.WeakKeyDictionary()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("sparklingo").config(
        map=SESSION_CONF | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks for a compute-heavy stage.

    This is one per core, or the configured number of shuffle partitions if that is higher.
    """
    shuffle_partitions = spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) or 0
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions))


def repartition_evenly(df: DataFrame, *key: str | Column) -> DataFrame:
    """Hash-partition by a nearly unique `key` before work that costs far more than the shuffle.

    Adaptive query execution sizes partitions by bytes, and would put hours of inference into a few
    tasks. Unlike round-robin, hashing sends a row to the same partition when a stage is retried.
    """
    return df.repartition(task_count(df.sparkSession), *key)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """Name a new folder below `spark.checkpoint.dir`, which lasts as long as the application."""
    return f"{_get_application_dir(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a path from `new_scratch_dir` and delete the directory on exit."""
    path = new_scratch_dir(spark, label)
    try:
        yield path
    finally:
        filesystem.remove_temp_dir(spark, path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """Track the tables that `materialize` writes in this scope and delete them on exit."""
    table_paths: list[str] = []
    token = _scratch_scopes.set((*_scratch_scopes.get(), table_paths))
    try:
        yield
    finally:
        _scratch_scopes.reset(token)
        for path in table_paths:
            filesystem.remove_temp_dir(spark, path)


def materialize(df: DataFrame, label: str, *, keep: bool = False) -> DataFrame:
    """Write `df` to shared scratch storage, where it survives executor loss, and read it back.

    The table is deleted when the innermost `scratch_tables` scope exits, or its parent scope if
    `keep` is set. If there is no such scope, it is retained until the application ends.
    """
    spark = df.sparkSession
    scopes = _scratch_scopes.get()[:-1] if keep else _scratch_scopes.get()
    path = new_scratch_dir(spark, label)
    if scopes:
        scopes[-1].append(path)
    with default_settings(spark, ARROW_BATCH_CONF | _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors so that Python workers can import it."""
    context = spark.sparkContext
    if context in _contexts_with_package:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        _add_modules(archive, resources.files(__package__), __package__)
    path = f"{new_scratch_dir(spark, __package__)}.zip"
    context.addPyFile(filesystem.write_file(spark, path, zip_buffer.getvalue()))
    _contexts_with_package.add(context)


def _get_application_dir(spark: SparkSession) -> str:
    """Return this application's scratch root, which Hadoop deletes when the JVM exits."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir and not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    app_dirs = _application_folders.setdefault(context, {})
    if checkpoint_dir not in app_dirs:
        root = (checkpoint_dir or tempfile.gettempdir()).rstrip("/")
        fs, hadoop_path = filesystem.resolve_path(
            spark, f"{root}/sparklingo-{uuid.uuid4().hex}"
        )
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        app_dirs[checkpoint_dir] = hadoop_path.toString()
    return app_dirs[checkpoint_dir]


def _add_modules(
    archive: zipfile.ZipFile, package_dir: Traversable, prefix: str
) -> None:
    for entry in package_dir.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
