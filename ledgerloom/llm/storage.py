"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet and go on from the written table: its work runs
    once, and a lost executor costs no more than the tasks it was running."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_numbers(table: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Number the rows of a table read from Parquet 0, 1, 2, ..., the same at every
    reading, and count them. The table has no column ``name`` yet."""
    spark, path = table.sparkSession, F.col("_metadata.file_path")
    sizes = sorted(map(tuple, table.groupBy(path.alias("path")).count().collect()))
    starts = list(accumulate((size for _, size in sizes), initial=0))
    other = max(map(len, [*table.columns, name]))  # longer names can't clash
    file, place, start = ("x" * (other + i) for i in (1, 2, 3))
    files = spark.createDataFrame([(f, n) for (f, _), n in zip(sizes, starts, strict=False)],
                                  f"{file} string, {start} long")  # one row for each file
    return (table.select("*", path.alias(file), F.col("_metadata.row_index").alias(place))
            .join(F.broadcast(files), file).select(*(F.col(f"`{c}`") for c in table.columns),
                                                   (F.col(start) + F.col(place)).alias(name))), starts[-1]


def numbered(df: DataFrame, folder: str, name: str) -> tuple[DataFrame, int]:
    """Store a table and number its rows."""
    return with_row_numbers(stored(df, folder), name)


def only_rows(table: DataFrame, numbers: DataFrame, name: str) -> DataFrame:
    """The rows of ``table`` whose number in the column ``name`` is in ``numbers``.

    Numbers become bitmaps with a bit for each row. So small a table is broadcast
    up to large sizes, and the rows, which may hold long texts, stay in place.
    """
    number = F.col(name) + 1  # bitmaps start at 1
    bits = stored(numbers.groupBy(F.bitmap_bucket_number(number).alias("bucket"))
                  .agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits")), "row-bitmaps")
    place = F.bitmap_bit_position(number)
    byte = F.conv(F.hex(F.substring(bits["bits"], F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10)
    return (table.join(bits, F.bitmap_bucket_number(number) == bits["bucket"])
            .filter(F.getbit(byte.cast("int"), (place % 8).cast("int")) == 1).select(*(table[f"`{c}`"] for c in table.columns)))
