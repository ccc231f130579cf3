"""Global ranking without a single-task window.

``Window.orderBy`` with no partition key moves every row into one task.
``dense_rank_desc`` instead range-partitions the distinct values, numbers
them inside each range partition, and offsets each partition by the number
of values in the partitions before it. Only the per-partition counts (one
row per partition) are combined globally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_rank_desc(df: DataFrame, value: str, rank_col: str = "rank",
                    partitions: int | None = None) -> DataFrame:
    """``df`` with ``rank_col``: 1 for the largest ``value``, ties sharing a
    rank and no gaps. Null values get a null rank."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    values = (df.select(value).filter(F.col(value).isNotNull()).distinct()
              .repartitionByRange(n, F.col(value).desc())
              .withColumn("_pid", F.spark_partition_id()))
    local = values.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid").orderBy(F.col(value).desc())))
    counts = values.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, so the running sum over it is cheap.
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    ranks = (local.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
             .select(value, (F.col("_offset") + F.col("_local")).cast("long").alias(rank_col)))
    return df.join(ranks, value, "left")
