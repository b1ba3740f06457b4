"""Spark session defaults, shared scratch storage and helpers for materialising intermediate results."""

from __future__ import annotations

import pickle
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import Broadcast, SparkConf, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_MAX_CONCURRENT_ACTIONS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with the library's defaults, overridden by ``settings``."""
    conf = (
        SparkConf()
        .setAppName("pixelvet")
        .setAll(list({**SESSION_DEFAULTS, **(settings or {})}.items()))
    )
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which every executor can reach.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="pixelvet-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/pixelvet/{prefix}-{uuid.uuid4().hex}"


def pin(rows: DataFrame) -> DataFrame:
    """Materialise a narrow DataFrame as a reliable checkpoint that survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(
    rows: DataFrame, path: str | None = None, rows_per_page: int | None = None
) -> DataFrame:
    """Write a wide DataFrame to Parquet and read it back, enabling column pruning downstream.

    Filters skip whole pages, so a small ``rows_per_page`` reduces the data read by highly selective filters.
    """
    path = path or make_scratch_path(rows.sparkSession, "stage")
    options = {"parquet.page.row.count.limit": rows_per_page} if rows_per_page else {}
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def spread(df: DataFrame, *partition_keys: str) -> DataFrame:
    """Repartition a small table scan across all cores before expensive per-row work.

    A scan with more partitions than cores is returned unchanged, so large tables are never shuffled. With
    ``partition_keys``, rows are hash-partitioned, so a row's partition does not depend on other rows.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() > parallelism
        else df.repartition(parallelism, *partition_keys)
    )


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


class _PickledWithCode:
    """Wrapper that unpickles as ``value``, using cloudpickle to include the library classes it depends on."""

    def __init__(self, value: object):
        self._packed = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._packed,)


def broadcast_with_code[T](spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast an object of bounded size without requiring this library to be installed on the executors."""
    return spark.sparkContext.broadcast(_PickledWithCode(value))


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, such as a class list, raising ``ValueError`` if it exceeds ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"Expected at most {limit:,} {description}.")
    return collected


def parse_arrow_schema(ddl_schema: str) -> pa.Schema:
    """Parse a Spark DDL string such as ``"id BIGINT, name STRING"`` into an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl_schema))


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], ddl_schema: str
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the query plan, so no Python worker is needed."""
    schema = parse_arrow_schema(ddl_schema)
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
