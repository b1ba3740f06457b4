"""Join narrow results to a table of large rows without shuffling the large rows."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelvet.runtime import stage

# monotonically_increasing_id uses this many low bits for the row number, and the rest for the partition ID.
_ROW_BITS = 33


class PartitionPinnedTable:
    """A table whose rows stay in their scan partitions while results are shuffled to match.

    Each row gets a unique ID, ``place``, built from its partition ID and position in that partition, so
    null or duplicate keys are safe. ``rows`` has the columns ``place`` and ``row`` (a struct of the table's
    columns), and ``index`` has ``place`` and the ``keys``, read with the other columns pruned.

    A file scan returns the same rows in the same order when a task is retried. Any other input is
    first staged to the shared folder so that it can be read as a file scan.
    """

    def __init__(self, table: DataFrame, *keys: str):
        scan = table if _is_file_scan(table) else stage(table)
        row_id = F.monotonically_increasing_id().alias("place")
        sc = table.sparkSession.sparkContext
        # A small table's file splits depend on the core count, so plan both scans now with the same parallelism.
        parallelism = None
        while parallelism != sc.defaultParallelism:
            parallelism = sc.defaultParallelism
            scans = scan.select(row_id, F.struct("*").alias("row")), scan.select(
                row_id, *keys
            )
            self._heavy, index_rdd = (df._jdf.toJavaRDD() for df in scans)
        self.rows, self.index = map(
            _to_df_with_scan_schema, scans, (self._heavy, index_rdd)
        )

    def attach(self, results: DataFrame, on: str = "place") -> DataFrame:
        """Left-join ``results`` to ``rows``. The added columns are null for unmatched rows.

        The join key ``on`` is ``place`` or one of the keys, and must be unique in ``results``.
        """
        rows_rdd = self._heavy
        result_cols = [name for name in results.columns if name != on]
        matched = self.index.join(results, on, "left").select("place", *result_cols)
        partition_id = F.shiftright("place", _ROW_BITS).cast("int")
        aligned = matched.repartitionById(
            max(rows_rdd.getNumPartitions(), 1), partition_id
        ).sortWithinPartitions("place")
        results_rdd = aligned._jdf.toJavaRDD()
        if results_rdd.getNumPartitions() != rows_rdd.getNumPartitions():
            # Spark plans zero partitions for an empty table.
            return self.rows.join(matched, "place")

        spark = self.rows.sparkSession
        encoder = spark._jvm.org.apache.spark.sql.Encoders.tuple(
            self.rows._jdf.encoder(), aligned._jdf.encoder()
        )
        zipped = DataFrame(
            spark._jsparkSession.createDataset(
                rows_rdd.zip(results_rdd).rdd(), encoder
            ).toDF(),
            spark,
        )
        id_check = F.assert_true(
            F.col("_1.place") == F.col("_2.place"),
            "The table changed while it was being read.",
        )
        return zipped.filter(id_check.isNull()).select(
            "_1.*", *(F.col("_2")[name].alias(name) for name in result_cols)
        )


def _is_file_scan(table: DataFrame) -> bool:
    plan = table._jdf.queryExecution().optimizedPlan()
    is_deterministic = plan.deterministic()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    relation_type = (
        plan.nodeName() == "LogicalRelation"
        and plan.relation().getClass().getSimpleName()
    )
    return is_deterministic and relation_type == "HadoopFsRelation"


def _to_df_with_scan_schema(scan: DataFrame, rows: JavaObject) -> DataFrame:
    spark = scan.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(rows, scan._jdf.schema()), spark
    )
