"""Spark session setup, shared temporary storage and session-level helpers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Each session runs one job, so artifact isolation is disabled to let queries share compiled code.
# The codegen cache is sized to retain all generated code between micro-batches. With the web UI
# disabled, detailed query plans are not needed. Unreferenced checkpoints are cleaned up.
SESSION_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one with the resources set by ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)
    return (
        SparkSession.getActiveSession()
        or builder.config(map=dict(settings or {})).getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the intermediate data directory shared by all executors.

    On a cluster, configure it with ``spark.checkpoint.dir``. Only local mode may fall back to a
    temporary directory, since files on an executor's local disk are lost with that executor.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tidetable-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path under the shared directory."""
    return f"{get_shared_dir(spark)}/tidetable/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def trigger_executor_gc(spark: SparkSession) -> None:
    """Request garbage collection on the executors to release unused heap memory.

    The JVM does not shrink its heap until a full GC, and Python workers need memory in addition
    to that heap. Running one task per core reaches every idle executor.
    """
    num_cores = spark.sparkContext.defaultParallelism
    tasks = spark.range(num_cores, numPartitions=num_cores)
    tasks.selectExpr("reflect('java.lang.System', 'gc')").collect()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block; lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from in-memory rows, with its exact size known to the optimizer."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


@contextmanager
def meanwhile(spark: SparkSession, *actions: Callable[[], object]) -> Iterator[None]:
    """Run Spark actions in background threads while a ``with`` block executes.

    On exit, waits for all actions and raises the first failure in submission order.
    """
    with ThreadPoolExecutor(len(actions) + 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        yield
    for future in futures:
        future.result()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently."""
    with meanwhile(spark, *actions[1:]):
        actions[0]()
