"""Streaming rankings. One new row can change many ranks, so each micro-batch re-ranks entire groups."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from hashmark.operators.relational import conform_to_schema, drop_null_keys
from hashmark.operators.versions import get_latest_versions
from hashmark.plans.selection import STAT_LINE_KEY, current_lines
from hashmark.plans.valuation import prices, projections, rankings
from hashmark.plans.weekly.ranks import SCORE_COLUMN, leaders
from hashmark.settings import DEFAULT_LEAGUE, PROJECTION_SEASON, League
from hashmark.sources.catalog import Namespace
from hashmark.sources.schemas import PROJECTIONS, WEEKLY_STATS
from hashmark.streaming.inbox import Inbox
from hashmark.streaming.sinks import BatchLog, UpsertTable

log = logging.getLogger(__name__)

LEADERS_TABLE = "live_weekly_leaders"
PRICES_TABLE = "live_auction_prices"

_PRICE_COLUMNS = {
    "sleeper_id": "string",
    "position": "string",
    "rank": "bigint",
    "auction_value": "bigint",
}


def start_weekly_leaders(
    inbox: Inbox, namespace: Namespace, league: League = DEFAULT_LEAGUE
) -> list[StreamingQuery]:
    """Start a stream that upserts weekly leaders by position as stat lines and corrections arrive.

    All stat lines are retained because a correction can move any player back onto the leaderboard.
    """
    stats_df = drop_null_keys(inbox.read(WEEKLY_STATS), STAT_LINE_KEY).select(
        *STAT_LINE_KEY, "position", SCORE_COLUMN, "loaded_at"
    )
    batch_log = BatchLog(
        namespace, f"{LEADERS_TABLE}_lines", ["season", "week"], current_lines
    )
    leaders_table = UpsertTable(
        namespace, LEADERS_TABLE, batch_log.keys, dict(leaders(stats_df).dtypes)
    )

    def upsert_leaders(batch_df: DataFrame, batch_id: int) -> None:
        affected_weeks_df, affected_stats_df = batch_log.append_and_recall(
            batch_df, batch_id
        )
        leaders_table.upsert(
            leaders(affected_stats_df, league.demand), batch_id, affected_weeks_df
        )

    return [
        inbox.writer(stats_df, namespace, LEADERS_TABLE)
        .foreachBatch(upsert_leaders)
        .start()
    ]


def start_auction_prices(
    inbox: Inbox,
    namespace: Namespace,
    directory: DataFrame,
    season: int = PROJECTION_SEASON,
    league: League = DEFAULT_LEAGUE,
) -> list[StreamingQuery]:
    """Start a stream that reprices all players after each batch of projections, allocating the exact budget.

    Each record is parsed once on ingestion, and the latest forecast per player is used. Malformed records
    are skipped. While the player pool has zero value, the table is empty and the stream keeps running.
    """
    projections_df = inbox.read(PROJECTIONS).where(
        (col("season") == season) & (col("season_type") == "regular")
    )
    batch_log = BatchLog(
        namespace, f"{PRICES_TABLE}_forecasts", ["sleeper_id"], _get_latest_forecasts
    )

    def recompute_prices(batch_df: DataFrame, batch_id: int) -> None:
        forecasts_df = _get_latest_forecasts(
            batch_log.append(batch_df.withColumn("batch_id", lit(batch_id)), batch_id)
        )
        scored_df = projections.score_forecasts(forecasts_df, directory, league)
        valued_df = rankings.value_players(
            scored_df.select("sleeper_id", "position", "age", "proj_pts"), league
        )
        ranked_df = rankings.rank_players(valued_df, by_position=False)
        try:
            priced_df = conform_to_schema(
                prices.price_players(ranked_df, league), _PRICE_COLUMNS
            )
        except prices.ZeroValuePoolError as error:
            log.warning("Batch %d leaves no prices: %s", batch_id, error)
            priced_df = namespace.no_rows(_PRICE_COLUMNS)
        namespace.replace(PRICES_TABLE, priced_df)

    return [
        inbox.writer(
            projections.extract_forecasts(projections_df), namespace, PRICES_TABLE
        )
        .foreachBatch(recompute_prices)
        .start()
    ]


def _get_latest_forecasts(forecasts: DataFrame) -> DataFrame:
    return get_latest_versions(forecasts, ["sleeper_id"], version="batch_id")
