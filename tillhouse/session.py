"""Spark session helpers and shared scratch storage for intermediate tables."""

import atexit
import io
import shutil
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from contextvars import ContextVar, copy_context
from functools import cache
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.folders import Folder

Result = TypeVar("Result")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

STREAM_DEFAULTS = {
    # Batches often contain small files; the default open cost packs at most 32 into a task.
    "spark.sql.files.openCostInBytes": "128k",
    # Late-arriving sales are never dropped, so state is unbounded and must be stored on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_shipped_contexts = weakref.WeakSet()
_ship_lock = threading.Lock()

# Paths created by `materialize` within the innermost `temporary_tables` context.
_temp_paths: ContextVar[list[str]] = ContextVar("temporary")


def build_session(
    app_name: str = "tillhouse",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with AQE enabled. `master` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName(app_name).config(
        map=SESSION_DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def build_stream_session(
    spark: SparkSession, state_partitions: int | None = None
) -> SparkSession:
    """Clone `spark` with file streaming defaults, leaving the original session unchanged.

    A stream's state partition count is fixed on its first run, so choose `state_partitions`
    for the eventual state size. It defaults to the session's shuffle partitions.
    """
    # Cap listing parallelism; Spark would otherwise launch one task per file in a batch.
    listing_tasks = str(spark.sparkContext.defaultParallelism)
    settings = (
        STREAM_DEFAULTS
        | {"spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_tasks}
        | spark.conf.getAll
    )
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    session = spark.newSession()
    for key, value in settings.items() - session.conf.getAll.items():
        # `getAll` can include application-level configs, which cannot be set per session.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    return session


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Name a fresh folder under `spark.checkpoint.dir`, which every executor can reach."""
    return f"{_scratch_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make tillhouse importable on the executors, whether or not it is installed there."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        package = Path(__file__).parent
        if (
            package.is_dir()
        ):  # Otherwise it was imported from an archive Spark already shipped.
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
                for module in sorted(package.rglob("*.py")):
                    archive.writestr(
                        str(module.relative_to(package.parent)), module.read_bytes()
                    )
            folder = Folder(spark, scratch_folder(spark, "code"))
            folder.write("tillhouse-modules.zip", buffer.getvalue())
            spark.sparkContext.addPyFile(folder.path("tillhouse-modules.zip"))
        _shipped_contexts.add(spark.sparkContext)


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a size config such as "128m" in bytes, or 0 if it is negative (disabled)."""
    value = spark.conf.get(key)
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    return 0 if value.startswith("-") else parse_bytes(value)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to scratch storage and read them back.

    The result is computed only once, survives executor loss, and has size statistics that Spark
    can use to choose a join strategy. Inside `temporary_tables`, it is deleted when the context
    exits.
    """
    return materialize_result(rows.sparkSession, lambda: rows, label)


def materialize_result(
    spark: SparkSession, build_df: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize `build_df()`, then delete any intermediate tables it materialized."""
    path = scratch_folder(spark, label)
    with temporary_tables(spark):
        df = build_df()
        df.write.parquet(path)
    _temp_paths.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized in this context on exit; they must not be read afterwards.

    Only the uniquely named folders created by `materialize` in this context are removed.
    """
    created_paths: list[str] = []
    token = _temp_paths.set(created_paths)
    try:
        yield
    finally:
        _temp_paths.reset(token)
        for folder in created_paths:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
            path.getFileSystem(hadoop_conf).delete(path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` until the context exits. Lost blocks are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query within this context.

    Otherwise the files remain until the next garbage collection, and a job that materializes many
    steps needs enough disk for all of their shuffles.
    """
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    was_disabled = spark.conf.get(conf_key) == "false"
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(conf_key, "false")


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently so that straggler tasks do not leave executors idle.

    Waits for all steps, then returns their results or raises the first error in argument order.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        targets = (inheritable_thread_target(spark)(step) for step in steps)
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_scratch()


@cache
def _local_scratch() -> str:
    """Return a temporary directory for local mode that is deleted on process exit."""
    temp_dir = tempfile.mkdtemp(prefix="tillhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file://{temp_dir}"
