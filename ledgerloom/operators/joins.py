"""Checks and predicates for joins.

``unique_keys`` makes a lookup table fail the job when its key repeats, so a bad
dimension can never multiply amounts. The check is a scalar subquery evaluated
once by Spark. Joins themselves are plain: Spark broadcasts a side by its size
in bytes and splits skewed partitions at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def unique_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """The table unchanged, except that reading it fails when a non-null
    value of ``key`` occurs more than once."""
    duplicated = (df.filter(F.col(key).isNotNull())
                  .groupBy(key).count()
                  .filter(F.col("count") > 1)
                  .select((F.count(F.lit(1)) > 0).alias("dup"))
                  .scalar())
    guard = F.when(duplicated, F.raise_error(
        F.lit(f"duplicate {key} in {table_name}"))).otherwise(F.col(key))
    return df.withColumn(key, guard.cast(df.schema[key].dataType))


def null_safe_in(col: Column, values: tuple[str, ...]) -> Column:
    """``col IN values`` that is false, not null, for a null col."""
    return F.coalesce(col.isin(*values), F.lit(False))
