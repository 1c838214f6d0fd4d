"""Write feeds to the landing zone. Seasonal feeds are partitioned by season so jobs read only what they need."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from hashmark.operators.relational import union_by_name
from hashmark.session import run_concurrently, session_settings
from hashmark.sources.feeds import Feeds, Seasons, normalize_seasons
from hashmark.sources.schemas import GAME_FEEDS, PROJECTIONS, Feed

# Each open file buffers one row group, so these two settings bound per-task memory usage.
_OPEN_FILES = 32
_ROW_GROUP_BYTES = 16 * 2**20


def land(target: Feeds, feed: Feed, df: DataFrame) -> None:
    """Write a feed, overwriting the partitions present in ``df``, or the entire feed if it is unpartitioned.

    There is no shuffle: each task writes its own rows, so a large season is written in parallel. Concurrent output
    writers keep one file open per partition, as Spark would otherwise buffer a task's rows to sort them by season.
    A task only sorts its remaining rows, spilling to disk as needed, if it exceeds the open file limit.
    """
    partition_cols = (
        ["season"]
        if feed in GAME_FEEDS
        else ["season", "season_type"] if feed is PROJECTIONS else None
    )
    writer = feed.check(df).write.option("partitionOverwriteMode", "dynamic")
    with session_settings(
        df.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": str(_OPEN_FILES)}
    ):
        writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            target.path(feed), "overwrite", partition_cols
        )


def land_feeds(
    source: Feeds,
    root: str,
    seasons: Seasons = None,
    feeds: Sequence[Feed] = GAME_FEEDS,
) -> Feeds:
    """Copy game feeds unchanged into ``<root>/<feed>.parquet/season=<season>`` and return the landed feeds.

    Each season keeps its own schema. If an explicitly requested season has no source rows, its existing partition
    is truncated. All feeds are validated before any is written.
    """
    target, seasons = Feeds(source.spark, root, source.id_map_csv), normalize_seasons(
        seasons
    )
    validated_dfs = {
        feed: source.read_by_layout(feed, seasons, needs=["week"]) for feed in feeds
    }

    def land_feed(feed: Feed) -> None:
        existing_partitions = target.season_folders(feed)
        for df in validated_dfs[feed]:
            land(target, feed, df)
        for season in (
            season for season in seasons or () if str(season) in existing_partitions
        ):
            season_df = (
                union_by_name(validated_dfs[feed])
                .where(col("season") == season)
                .drop("season")
            )
            if season_df.isEmpty():
                season_df.write.parquet(existing_partitions[str(season)], "overwrite")

    run_concurrently(source.spark, land_feed, feeds)
    return target


def season_inventory(
    source: Feeds, seasons: Seasons = None, feeds: Sequence[Feed] = GAME_FEEDS
) -> DataFrame:
    """Return the row count and week range for each feed and season."""
    weeks_df = union_by_name(
        source.read(feed, seasons).select(
            lit(feed.name).alias("feed"), "season", "week"
        )
        for feed in feeds
    )
    return weeks_df.groupBy("feed", "season").agg(
        count("*").alias("row_count"),
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
    )
