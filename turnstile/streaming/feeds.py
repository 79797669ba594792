"""Feeds read as streams: current season totals, roster sizes, and rosters from page captures.

Every micro-batch is reduced per key and merged into a plain table, which is then replaced as a whole. The merge
rules are those of the batch jobs (latest report wins; largest size; lowest usable attempt). Applying a batch twice,
or late, changes nothing that is already better, so restarts and late rows are harmless.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from turnstile.operators.stats import current_stats
from turnstile.plans.rosters import capture_pages, roster_rows
from turnstile.sources.tables import SCHEMAS, nullable_schema, read_versioned, replace_table

#: New files that one micro-batch takes at most, so a backlog is read by many tasks at once.
FILES_PER_BATCH = 1000


def _file_stream(spark: SparkSession, source_dir: str, table: str, files_per_batch: int) -> DataFrame:
    return (spark.readStream.schema(nullable_schema(SCHEMAS[table]))
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def _merge_into(table_dir: str, reduce: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A batch writer that replaces the table with ``reduce`` of its rows and the batch's rows."""
    def write(batch: DataFrame, batch_id: int) -> None:
        stored = read_versioned(batch.sparkSession, table_dir)
        replace_table(reduce(batch if stored is None else stored.unionByName(batch)), table_dir)
    return write


def _run(stream_writer, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    w = stream_writer.option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def start_stats_upsert(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                       available_now: bool = True, files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Keep the table of current season totals: the latest report per (team, season, player_id)."""
    stream = _file_stream(spark, source_dir, "player_stats", files_per_batch)
    return _run(stream.writeStream.foreachBatch(_merge_into(table_dir, current_stats)), checkpoint_dir, available_now)


def largest_sizes(sizes: DataFrame) -> DataFrame:
    """Latest size per team-season (sizes only grow, so the largest is the latest)."""
    return sizes.groupBy("team", "season").agg(F.max("roster_size").alias("roster_size"))


def start_roster_sizes(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                       available_now: bool = True, files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Keep the number of distinct known players per team-season as (late) feed rows arrive.

    Membership is deduplicated in the state store (no watermark: a late load
    for an old season still counts), and the per team-season count is emitted
    in update mode whenever it changes.
    """
    stream = _file_stream(spark, source_dir, "roster_entries", files_per_batch)
    sizes = (stream.where(F.col("player_id").isNotNull())
             .select("team", "season", "player_id")
             .dropDuplicates(["team", "season", "player_id"])
             .groupBy("team", "season").agg(F.count(F.lit(1)).alias("roster_size")))
    return _run(sizes.writeStream.outputMode("update").foreachBatch(_merge_into(table_dir, largest_sizes)),
                checkpoint_dir, available_now)


def lowest_attempts(candidates: DataFrame) -> DataFrame:
    """The usable page of each team-season: lowest attempt, then earliest fetch, then page_id."""
    return candidates.groupBy("team", "season").agg(F.min("page").alias("page"))


def start_capture_rosters(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                          available_now: bool = True, files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Parse captures as they arrive and keep the usable page of each team-season with its roster table.

    A lower attempt that arrives later replaces the stored one.
    """
    stream = _file_stream(spark, source_dir, "captures", files_per_batch)
    merge = _merge_into(table_dir, lowest_attempts)

    def step(batch: DataFrame, batch_id: int) -> None:
        pages = capture_pages(batch).where(F.col("usable"))
        merge(pages.select("team", "season", F.struct("attempt", "fetched_at", "page_id", "roster").alias("page")), batch_id)

    return _run(stream.writeStream.foreachBatch(step), checkpoint_dir, available_now)


def read_rosters(spark: SparkSession, table_dir: str) -> DataFrame:
    """Roster rows of the pages that :func:`start_capture_rosters` keeps."""
    pages = read_versioned(spark, table_dir)
    return roster_rows(pages.select("team", "season", F.col("page.roster").alias("roster")))
