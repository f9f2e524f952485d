"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, functions as F

from hoopscope.session import run_dir


def packed_columns(table: DataFrame, *without: str) -> Column:
    """All columns of a table but some as one struct: whatever their names, they cannot clash with others beside it."""
    names = ["`" + c.replace("`", "``") + "`" for c in table.columns if c not in without]
    return F.struct(*names) if names else F.struct(F.lit(0))


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` as Parquet to a new shared folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks it was
    running, and several later passes read the same rows without computing
    them again.  It also lets Spark split a hot key of a join with the result
    of an aggregation by the same key, which it would otherwise join in place.
    """
    path = f"{run_dir(table.sparkSession, name)}/table"
    table.write.option("compression", "zstd").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def stored_by(table: DataFrame, name: str, key: str) -> DataFrame:
    """Like ``stored``, in buckets of ``key``: joins on it leave these rows where they are."""
    spark = table.sparkSession
    path = run_dir(spark, name)
    entry = os.path.basename(path).replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (table.write.bucketBy(buckets, key).option("compression", "zstd").option("path", f"{path}/table")
     .saveAsTable(entry))
    rows = spark.table(entry)
    spark.sql(f"DROP TABLE {entry}")  # the catalog's entry only; the rows stay in the shared folder
    return rows
