"""Reading the stored Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one stored table, ``<folder>/<name>.parquet``.

    Projections and filters applied afterwards reach the Parquet scan.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_written(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read back a table this package wrote, under its declared schema.

    Declaring the schema keeps partition columns such as ``tournament_id``
    as text even when their values look like numbers.
    """
    return spark.read.schema(schema).parquet(path)


def by_tournament(table: DataFrame) -> DataFrame:
    """Rows gathered by tournament before a write partitioned by it.

    Otherwise every task adds a file of its own to almost every tournament.
    Small tournaments share a task, and a very large one is spread over several.
    """
    return table.hint("rebalance", "tournament_id")


def spread_by_tournament(table: DataFrame) -> DataFrame:
    """Like ``by_tournament``, for tables with few rows per tournament.

    Writing them takes time by the file, not by the byte.  Every core gets a
    share of the tournaments, even where all rows would fit into one task.
    """
    return table.repartition(table.sparkSession.sparkContext.defaultParallelism, "tournament_id")


def written_once(table: DataFrame, path: str) -> DataFrame:
    """Rows that several later steps read, stored so that what is behind them is computed once."""
    table.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return read_written(table.sparkSession, path, table.schema)
