"""Continuous staging and reconciliation while settlement reports arrive.

Settlement lines are read as a file stream. Redelivered lines are dropped by
Structured Streaming's keyed de-duplication on (source_file, line_no), whose
state lives in the query's checkpoint, so a line arriving again in a later
micro-batch is never counted twice and a restarted query resumes exactly
where the last committed batch ended.

Sinks:

* staged lines and rejects go to one table of the built-in Parquet file sink,
  which is exactly-once: readers see only batches committed in the sink's log.
  Rejects have partitions of their own;
* running aggregates (per settlement, per order) are emitted in update mode
  and appended as versions tagged with the batch id; ``latest_versions``
  reads the current row per key. A replayed batch writes the same rows
  again under the same batch id, so the current view does not change.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.config import FACILITATOR_TAX_COMPONENT, ORDER_COMPONENTS, ReconConfig
from ledgerloom.functions.money import money_sum
from ledgerloom.operators import reconcile, staging
from ledgerloom.session import settings
from ledgerloom.sources.partitioned import is_file, read_partitioned
from ledgerloom.sources.tables import SETTLEMENT_COLUMNS

KEY = ["source_file", "line_no"]

# Every batch commits the state of all partitions, so a backlog is read in few large batches.
BATCH_SIZE = 256 << 20  # bytes of files

# The keys of all lines seen are kept on disk. In the memory of executors they would be
# copied for every batch.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Lines of a file that are written by one task.
BLOCK = 50_000


def read_settlement_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Settlement lines as a stream, see ``read_table_stream``."""
    return read_table_stream(spark, path, SETTLEMENT_COLUMNS, files_per_batch)


def read_table_stream(spark: SparkSession, path: str, columns: tuple[str, ...], files_per_batch: int | None = None) -> DataFrame:
    """Columns of a table as a stream: the Parquet files of folder ``path``,
    or the single Parquet file ``path``. A batch has ``files_per_batch`` files, or
    as many as ``BATCH_SIZE`` holds."""
    schema = spark.read.parquet(path).select(*columns).schema
    reader = spark.readStream.schema(schema)
    reader = (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch
              else reader.option("maxBytesPerTrigger", BATCH_SIZE))
    if is_file(spark, path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path).select(*columns)


def staged_lines(stream: DataFrame) -> DataFrame:
    """Staged lines as they are delivered, so some come again. Drop those that a result
    doesn't need before ``dropDuplicates(KEY)``, which keeps the key of every line it sees."""
    return staging.split_rejects(staging.parse_settlement_lines(staging.drop_repeated_headers(stream)))[0]


def _parsed_unique_lines(stream: DataFrame) -> DataFrame:
    """Header lines dropped, amounts parsed, each line once across batches."""
    return staging.parse_settlement_lines(staging.drop_repeated_headers(stream).dropDuplicates(KEY))


def _run(query_builder, checkpoint: str) -> StreamingQuery:
    with settings(SparkSession.active(), STATE_SETTINGS):
        q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def stage_stream(spark: SparkSession, source: str, out_dir: str,
                 files_per_batch: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Stage every available settlement file into ``out_dir/lines``; returns all
    staged lines and rejects so far. Rerunning with the same ``out_dir`` continues
    from the checkpoint."""
    parsed = _parsed_unique_lines(read_settlement_stream(spark, source, files_per_batch))
    path = os.path.join(out_dir, "lines")
    # Without this, every task would write a file for every run.
    together = parsed.repartition("source_file", F.floor(F.col("line_no") / BLOCK))
    writer = (together.withColumn("rejected", F.col("reason").isNotNull()).writeStream.format("parquet")
              .outputMode("append").partitionBy("rejected", "period", "country").option("path", path))
    _run(writer, os.path.join(out_dir, "_checkpoints", "lines"))
    lines = read_partitioned(spark, path, StructType(parsed.schema.fields).add("rejected", "string"))
    return (staging.split_rejects(lines.filter("rejected = 'false'"))[0],
            staging.split_rejects(lines.filter("rejected = 'true'"))[1])


def _append_versions(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")) \
            .write.mode("append").partitionBy("batch_id").parquet(path)
    return write


def latest_versions(spark: SparkSession, path: str, key: list[str], schema: StructType) -> DataFrame:
    """The current row per key of a versioned sink (highest batch id)."""
    versions = read_partitioned(spark, path, StructType(schema.fields).add("batch_id", "string")).withColumn(
        "batch_id", F.col("batch_id").cast("long"))
    latest = versions.groupBy(*key).agg(F.max("batch_id").alias("batch_id"))
    return versions.join(latest, key + ["batch_id"], "inner").drop("batch_id").dropDuplicates(key)


def settlement_payouts_stream(spark: SparkSession, source: str, out_dir: str,
                              files_per_batch: int | None = None) -> DataFrame:
    """Running payout, line sum, gap and line count per settlement."""
    staged, _ = staging.split_rejects(_parsed_unique_lines(read_settlement_stream(spark, source, files_per_batch)))
    totals = staged.groupBy("settlement_id").agg(
        F.first("period", ignorenulls=True).alias("period"),
        F.first("country", ignorenulls=True).alias("country"),
        F.sum("total_amount").cast("decimal(18,2)").alias("payout"),
        F.sum("amount").cast("decimal(18,2)").alias("line_sum"),
        F.count("amount").alias("line_count"))
    sink = os.path.join(out_dir, "payouts")
    writer = totals.writeStream.outputMode("update").foreachBatch(_append_versions(sink))
    _run(writer, os.path.join(out_dir, "_checkpoints", "payouts"))
    current = latest_versions(spark, sink, ["settlement_id"], totals.schema)
    return current.select(
        "settlement_id", "period", "country", "payout", "line_sum",
        (F.col("payout") - F.col("line_sum")).cast("decimal(18,2)").alias("gap"), "line_count")


def order_recon_stream(spark: SparkSession, source: str, out_dir: str,
                       customers: DataFrame, default_customer_id, amounts: DataFrame,
                       taxes: DataFrame, config: ReconConfig | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """Order reconciliation kept current as settlement lines arrive.

    Component lines are enriched with the order's customer (a stream-static
    join on the order key), summed per order in streaming state, and every
    order changed by a micro-batch is re-matched against the static ledger
    sums and appended as a new version.
    """
    config = config or ReconConfig()
    staged = staged_lines(read_settlement_stream(spark, source, files_per_batch))
    components = (reconcile.component_lines(staged).select(*KEY, *reconcile.ORDER, "amount_description", "amount")
                  .dropDuplicates(KEY))
    known = customers.withColumn("_known", F.lit(True))
    enriched = components.join(known, ["period", "order_id"], "left").withColumn(
        "customer_internal_id",
        F.when(F.col("_known").isNotNull(), F.col("customer_internal_id"))
        .otherwise(default_customer_id))
    enriched = enriched.filter(F.col("customer_internal_id").isNotNull())
    desc = F.col("amount_description")
    sums = [money_sum(F.when(desc == d, F.col("amount"))).alias(c)
            for d, c in ORDER_COMPONENTS + (FACILITATOR_TAX_COMPONENT,)]
    pivot = enriched.groupBy(*reconcile.ORDER, *reconcile.CUSTOMER_COLUMNS).agg(*sums)
    sink = os.path.join(out_dir, "recon")

    def matched(batch: DataFrame) -> DataFrame:
        grand_total = sum((F.col(c) for c in reconcile.COMPONENT_COLUMNS), F.lit(0))
        with_total = batch.withColumn("grand_total", grand_total.cast("decimal(18,2)"))
        recon = reconcile.reconcile_orders(with_total, amounts, taxes, config.tolerance)
        return recon.select(*reconcile.ORDER, "grand_total", "sale", "credit", "tax_adjust", "delta",
                            "band", "reason")

    def rematch(batch: DataFrame, batch_id: int) -> None:
        _append_versions(sink)(matched(batch), batch_id)

    writer = pivot.writeStream.outputMode("update").foreachBatch(rematch)
    _run(writer, os.path.join(out_dir, "_checkpoints", "recon"))
    return latest_versions(spark, sink, reconcile.ORDER, matched(pivot).schema)
