"""Spark session setup, shared scratch storage, and helpers for checkpointing, broadcasting and concurrent jobs."""

import io
import os
import tempfile
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from wardsight.sources import filesystem
from wardsight.sources.filesystem import ManagedDirectory

MAX_BROADCAST_ROWS = 50_000
DEFAULT_MAX_BROADCAST_BYTES = 64 * 2**20
MAX_BROADCAST_BYTES_KEY = "spark.wardsight.maxBroadcastBytes"
MAX_CONCURRENT_JOBS = 6

# Tasks needed per core to keep it busy while some of the concurrent jobs are between stages.
BUSY_TASKS_PER_CORE = 2

# These settings do not affect results, so an externally created session also works.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A chart line takes about 8 bytes in Parquet, so even a file of a few megabytes is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # Cross-validation folds, searches and micro-batches reuse more plans than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Training runs hundreds of short queries, so generating detailed plan descriptions would add significant overhead.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Short Python tasks otherwise spend most of their time waiting on TCP.
    "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower(),
}

_lock = threading.RLock()
_scratch_roots: dict[str, ManagedDirectory] = {}
_scoped_scratch: ContextVar[ManagedDirectory | None] = ContextVar(
    "scoped_scratch", default=None
)
_shipped_app_ids: set[str] = set()
_task_slots_condition = threading.Condition()
_active_task_counts: list[int] = []


def build_session(
    name: str, master: str | None = None, extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. If ``master`` is omitted, the spark-submit value is used."""
    builder = SparkSession.builder.appName(name).config(
        map=DEFAULT_SPARK_CONF | (extra_conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, with a minimum of one per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def spread(frame: DataFrame) -> DataFrame:
    """Repartition a table whose files are too few and too small to use half the cores. Large tables are never shuffled."""
    spark = frame.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    estimated_bytes = int(
        str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    needs_repartition = (
        2 * estimated_bytes < num_cores * max_partition_bytes
        and 0 < 2 * len(frame._jdf.inputFiles()) < num_cores
    )
    return frame.repartition(num_cores) if needs_repartition else frame


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _lock:
        shared_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if shared_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            shared_dir = tempfile.mkdtemp(prefix="wardsight-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir


def _get_app_scratch_dir(spark: SparkSession) -> ManagedDirectory:
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _scratch_roots:
            _scratch_roots[app_id] = ManagedDirectory(
                spark,
                filesystem.generate_unique_path(get_shared_dir(spark), "wardsight"),
            )
        return _scratch_roots[app_id]


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under this application's scratch directory on shared storage."""
    return filesystem.generate_unique_path(
        (_scoped_scratch.get() or _get_app_scratch_dir(spark)).path, name
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete data the block wrote to any `new_scratch_path`, so long-running jobs do not leak storage."""
    scope_dir = ManagedDirectory(
        spark,
        filesystem.generate_unique_path(_get_app_scratch_dir(spark).path, "scope"),
    )
    token = _scoped_scratch.set(scope_dir)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        scope_dir.remove()


def cleanup_scratch_dir(spark: SparkSession) -> None:
    """Delete this application's scratch directory. Call this last, as DataFrames backed by it become unusable."""
    with _lock:
        scratch_dir = _scratch_roots.pop(spark.sparkContext.applicationId, None)
    if scratch_dir is not None:
        scratch_dir.remove()


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def stage(frame: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize ``frame`` as Parquet. Prefer this to `checkpoint` for large tables that need column or partition pruning."""
    path = new_scratch_path(frame.sparkSession, "stage")
    frame.write.parquet(path, partitionBy=partition_by)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows that has exact size statistics and is read without Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(1)


def broadcast_if_small(
    frame: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize a narrow lookup table: broadcast it if it has at most ``max_rows`` rows, otherwise checkpoint it."""
    rows = frame.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return checkpoint(frame)
    return F.broadcast(create_local_df(frame.sparkSession, rows, frame.schema))


def can_broadcast(materialized_df: DataFrame) -> bool:
    """Check whether a materialized table of string and numeric columns fits the broadcast limit. Scans all rows."""
    string_cols = [
        field.name
        for field in materialized_df.schema
        if isinstance(field.dataType, StringType)
    ]
    row_bytes_expr = " + ".join(
        [
            str(16 * len(materialized_df.columns)),
            *(f"zeroifnull(octet_length(`{name}`))" for name in string_cols),
        ]
    )
    [(total_bytes,)] = materialized_df.selectExpr(
        f"zeroifnull(sum({row_bytes_expr}))"
    ).collect()
    return total_bytes <= int(
        materialized_df.sparkSession.conf.get(
            MAX_BROADCAST_BYTES_KEY, str(DEFAULT_MAX_BROADCAST_BYTES)
        )
    )


def run_concurrently[T](
    spark: SparkSession, jobs: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions in a thread pool to make use of otherwise idle cores."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]


@contextmanager
def taking_turns(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Wait until other throttled blocks no longer saturate the cores, then reserve ``tasks`` task slots for this one.

    ``tasks`` is the block's task count per stage. Use this for cache-heavy jobs, which would evict each other's
    cached data if too many ran at once.
    """
    task_limit = BUSY_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    with _task_slots_condition:
        _task_slots_condition.wait_for(lambda: sum(_active_task_counts) < task_limit)
        _active_task_counts.append(tasks)
    try:
        yield
    finally:
        with _task_slots_condition:
            _active_task_counts.remove(tasks)
            _task_slots_condition.notify_all()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, unless it was already submitted as an archive."""
    package_dir = Path(__file__).parent
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id in _shipped_app_ids or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module_path in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        zip_path = f"{filesystem.generate_unique_path(_get_app_scratch_dir(spark).path, package_dir.name)}.zip"
        filesystem.create(spark, zip_path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(filesystem.qualify_path(spark, zip_path))
        _shipped_app_ids.add(app_id)
