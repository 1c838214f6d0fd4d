"""Incremental jobs that overwrite only the season or week partitions that changed.

Each table must have one writer at a time.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, lit, sort_array

from hashmark.jobs.refresh import YPRR_TABLE
from hashmark.operators.relational import drop_null_keys, union_by_name
from hashmark.operators.versions import get_latest_versions
from hashmark.plans.routes.estimate import YPRR_COLUMNS, YPRR_DESCRIPTION
from hashmark.plans.routes.inputs import load_yprr
from hashmark.plans.selection import STAT_LINE_KEY
from hashmark.scratch import materialize
from hashmark.settings import MIN_ROUTES, ROUTE_SEASONS
from hashmark.sources.catalog import Namespace
from hashmark.sources.feeds import Feeds
from hashmark.sources.schemas import GAME_SNAPS, PLAYS, WEEKLY_STATS

log = logging.getLogger(__name__)

CURRENT_LINES = "weekly_stats_current"
LINES_JOURNAL = "weekly_stats_journal"
LINES_QUARANTINE = "weekly_stats_quarantine"
YPRR_PROGRESS = "yprr_progress"

_WEEK_KEYS = ("season", "week")


def merge_weekly_lines(namespace: Namespace, batch_df: DataFrame) -> list[int]:
    """Upsert a batch into the current stat lines table and return the seasons with rewritten partitions.

    A row replaces the stored one only if its ``loaded_at`` is later, so the merge is idempotent and independent
    of batch order. Rows with a null key column are deduplicated and quarantined. New columns are added to the
    table schemas, and columns missing from the batch are null in its rows.

    Parquet can't overwrite a partition atomically, so the existing and incoming rows for the affected weeks are
    first appended to a write-ahead journal, which is cleared only after the table is rewritten. An interrupted
    merge is completed by the next run.
    """
    target_df = namespace.ensure(
        CURRENT_LINES,
        dict(WEEKLY_STATS.check(batch_df, also=["loaded_at"]).dtypes),
        _WEEK_KEYS,
    )
    journal_df = namespace.ensure(
        LINES_JOURNAL, dict(batch_df.dtypes) | dict(target_df.dtypes)
    )
    quarantine_df = namespace.ensure(LINES_QUARANTINE, dict(batch_df.dtypes))
    if len(journal_df.columns) > len(target_df.columns):
        target_df = namespace.ensure(CURRENT_LINES, dict(journal_df.dtypes), _WEEK_KEYS)

    null_key_df = batch_df.where(" OR ".join(f"{key} IS NULL" for key in STAT_LINE_KEY))
    namespace.append(
        LINES_QUARANTINE, null_key_df.to(quarantine_df.schema).subtract(quarantine_df)
    )

    valid_df = drop_null_keys(batch_df, STAT_LINE_KEY)
    latest_loads_df = valid_df.groupBy(*STAT_LINE_KEY).agg(
        F.max("loaded_at").alias("arrived_at")
    )
    existing_df = target_df.where(
        _build_week_filter(_collect_weeks_by_season(valid_df))
    )
    updates_df = latest_loads_df.join(existing_df, STAT_LINE_KEY, "left").where(
        "loaded_at IS NULL OR arrived_at > loaded_at"
    )
    affected_weeks = _collect_weeks_by_season(updates_df, journal_df)
    if affected_weeks:
        namespace.append(
            LINES_JOURNAL,
            union_by_name([target_df, valid_df]).where(
                _build_week_filter(affected_weeks)
            ),
        )
        namespace.replace_partitions(
            CURRENT_LINES,
            get_latest_versions(namespace.read(LINES_JOURNAL), STAT_LINE_KEY),
            _WEEK_KEYS,
        )
        namespace.clear(LINES_JOURNAL)
    log.info("Merged a delivery of stat lines; rewritten weeks: %s", affected_weeks)
    return list(affected_weeks)


def rebuild_changed_seasons(
    feeds: Feeds,
    namespace: Namespace,
    seasons: Sequence[int] = ROUTE_SEASONS,
    min_routes: float = MIN_ROUTES,
) -> list[int]:
    """Rebuild the route efficiency table for the seasons whose feeds changed, and return those seasons.

    A progress table tracks the latest load time and row count per feed and season; the count also detects
    deleted rows and late-arriving rows with old timestamps. Progress is captured before the rebuild and
    committed after it, so the next run picks up an interrupted rebuild or rows that landed in the meantime.

    A table that isn't partitioned by season, as after a full refresh, is rebuilt entirely. Changes to the
    registry or to ``min_routes`` aren't detected and require a full refresh.
    """
    loads_df = union_by_name(
        feeds.read(feed, seasons, needs=["loaded_at"]).select(
            lit(feed.name).alias("feed"), "season", "loaded_at"
        )
        for feed in (PLAYS, GAME_SNAPS, WEEKLY_STATS)
    )
    feed_state_df = materialize(
        loads_df.groupBy("feed", "season").agg(
            F.max("loaded_at").alias("loaded_at"), count("*").alias("row_count")
        )
    )
    namespace.ensure(YPRR_PROGRESS, dict(feed_state_df.dtypes))
    if not namespace.has_partitions(YPRR_TABLE, "season"):
        namespace.clear(YPRR_PROGRESS)
        namespace.replace(
            YPRR_TABLE, namespace.no_rows(YPRR_COLUMNS), partition_by="season"
        )
    namespace.ensure(YPRR_TABLE, YPRR_COLUMNS, partition_by="season")
    if namespace.description(YPRR_TABLE) is None:
        namespace.describe(YPRR_TABLE, YPRR_DESCRIPTION)

    progress_df = materialize(namespace.read(YPRR_PROGRESS))
    in_scope = col("season").isin(list(seasons))
    changed_seasons = _collect_seasons(
        feed_state_df.subtract(progress_df),
        progress_df.where(in_scope).subtract(feed_state_df),
    )
    if changed_seasons:
        rebuilt_df = materialize(load_yprr(feeds, changed_seasons, min_routes))
        namespace.replace_partitions(YPRR_TABLE, rebuilt_df, "season")
        for season in sorted(set(changed_seasons) - set(_collect_seasons(rebuilt_df))):
            namespace.clear(YPRR_TABLE, {"season": season})
        namespace.replace(
            YPRR_PROGRESS, feed_state_df.unionByName(progress_df.where(~in_scope))
        )
    log.info("Rebuilt route efficiency for seasons: %s", changed_seasons)
    return changed_seasons


def _collect_seasons(*dfs: DataFrame) -> list[int]:
    seasons_df = union_by_name(df.select("season") for df in dfs).distinct()
    return sorted(row.season for row in seasons_df.collect())


def _collect_weeks_by_season(*dfs: DataFrame) -> dict[int, list[int]]:
    season_groups = union_by_name(df.select(*_WEEK_KEYS) for df in dfs).groupBy(
        "season"
    )
    return dict(sorted(season_groups.agg(sort_array(collect_set("week"))).collect()))


def _build_week_filter(weeks_by_season: dict[int, list[int]]) -> Column:
    predicates = (
        f"season = {season} AND week IN ({', '.join(map(str, weeks))})"
        for season, weeks in weeks_by_season.items()
    )
    return expr(" OR ".join(predicates) or "false")
