"""Streaming page ingest: stored pages in, their rows in stored tables, unusable pages set apart.

Pages arrive as a file stream.  Each micro-batch writes, under ``out``:

* ``team_links``, ``game_links``, ``box_rows`` and ``raw_plays``: the rows of
  its pages, each with the page's ``snapshot_id``;
* ``quarantine``: the pages without any usable row, whole, so that they can be
  looked at or read again;
* ``pages``: one line per page with the number of rows stored from it.

Every table has one folder per batch, which the batch replaces as a whole.  A
batch that is replayed after a failure therefore changes nothing, and no
batch touches another's rows.  ``pages`` is written last: a batch that is
listed there is complete.  Batch numbers come from the progress kept in
``out/_progress``, so a stopped stream goes on where it stopped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hoopscope.schemas import SNAPSHOTS
from hoopscope.sources import pages as pg

PAGES_SCHEMA = "snapshot_id bigint, tournament_id string, kind string, n_rows bigint, set_apart boolean"


def page_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Stored page files of a folder as a stream, oldest file first."""
    return spark.readStream.schema(SNAPSHOTS).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def store_pages(batch: DataFrame, out: str, batch_id: int) -> None:
    """Write the rows of one batch of pages, then its pages without rows, then its line per page."""
    spark = batch.sparkSession

    def write(table: DataFrame, name: str) -> str:
        path = f"{out}/{name}/batch={batch_id}"
        table.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
        return path

    counts = []
    for kind, (name, *_) in pg.PAGE_TABLES.items():
        path = write(pg.page_rows(batch, kind), name)
        counts.append(spark.read.schema(pg.table_schema(kind)).parquet(path)
                      .groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("n_rows")))
    counted = reduce(DataFrame.unionAll, counts)
    write(batch.join(counted, "snapshot_id", "left_anti"), "quarantine")
    n_rows = F.coalesce("n_rows", F.lit(0))
    write(batch.select("snapshot_id", "tournament_id", "kind").join(counted, "snapshot_id", "left")
          .select("snapshot_id", "tournament_id", "kind", n_rows.alias("n_rows"), (n_rows == 0).alias("set_apart")), "pages")


def start_page_ingest(stream: DataFrame, out: str, available_now: bool = True) -> StreamingQuery:
    """Start storing what the pages of a stream hold under ``out``."""
    writer = (stream.writeStream.foreachBatch(lambda batch, batch_id: store_pages(batch, out, batch_id))
              .option("checkpointLocation", f"{out}/_progress"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def read_ingested(spark: SparkSession, out: str, table: str) -> DataFrame:
    """One of the stored tables: ``pages``, ``quarantine`` or a table of rows."""
    schemas = {name: pg.table_schema(kind) for kind, (name, *_) in pg.PAGE_TABLES.items()}
    schema = {"pages": PAGES_SCHEMA, "quarantine": SNAPSHOTS, **schemas}[table]
    return spark.read.schema(schema).parquet(f"{out}/{table}").drop("batch")
