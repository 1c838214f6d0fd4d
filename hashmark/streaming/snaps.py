"""Streaming jobs over the snap count feed. The player registry is read once, at job startup."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from hashmark.operators.relational import union_by_name
from hashmark.plans.curated.tables import snap_counts
from hashmark.plans.identity.resolution import build_crosswalk, with_canonical_id
from hashmark.plans.routes import estimate
from hashmark.scratch import materialize
from hashmark.settings import ROUTE_SEASONS
from hashmark.sources.catalog import Namespace
from hashmark.sources.schemas import GAME_SNAPS, PLAYS
from hashmark.streaming.inbox import Inbox
from hashmark.streaming.sinks import BatchLog, UpsertTable

SNAPS_TABLE = "live_snap_counts"
ROUTES_TABLE = "live_routes_run"


def start_snap_counts(
    inbox: Inbox, namespace: Namespace, registry: DataFrame
) -> list[StreamingQuery]:
    """Start a query that adds canonical player IDs to skill-position snap counts and appends them exactly once."""
    snaps_df = with_canonical_id(
        snap_counts(inbox.read(GAME_SNAPS)), _materialize_crosswalk(registry)
    )
    writer = inbox.writer(snaps_df, namespace, SNAPS_TABLE)
    return [
        writer.toTable(
            namespace.qualified(SNAPS_TABLE),
            "parquet",
            path=namespace.path(SNAPS_TABLE),
        )
    ]


def start_routes_run(
    inbox: Inbox,
    namespace: Namespace,
    registry: DataFrame,
    seasons: Sequence[int] = ROUTE_SEASONS,
) -> list[StreamingQuery]:
    """Start a query that maintains season route estimates from the play and snap feeds, in any arrival order.

    A stream-stream join would keep every play in state indefinitely. Since routes are snap share times dropbacks,
    it is enough to store partial sums of both and recompute the team-seasons affected by each micro-batch.
    """
    crosswalk_df = _materialize_crosswalk(registry)
    dropbacks_df = estimate.select_dropback_plays(
        inbox.read(PLAYS), "1 AS team_dropbacks"
    ).drop("game_id")
    events_df = union_by_name(
        [estimate.select_receiver_snaps(inbox.read(GAME_SNAPS)), dropbacks_df]
    )
    events_df = events_df.where(col("season").isin(list(seasons)))

    def estimate_season_routes(sums_df: DataFrame) -> DataFrame:
        team_week_groups = sums_df.where("team_dropbacks IS NOT NULL").groupBy(
            *estimate.TEAM_WEEK_KEY
        )
        dropback_totals_df = team_week_groups.agg(
            F.sum("team_dropbacks").alias("team_dropbacks")
        )
        shares_df = sums_df.where("share IS NOT NULL").drop("team_dropbacks")
        return estimate.aggregate_season_routes(
            estimate.compute_game_routes(shares_df, dropback_totals_df, crosswalk_df)
        )

    batch_log = BatchLog(
        namespace, f"{ROUTES_TABLE}_sums", ["season", "team"], _sum_shares_and_dropbacks
    )
    table = UpsertTable(
        namespace,
        ROUTES_TABLE,
        batch_log.keys,
        dict(estimate_season_routes(events_df).dtypes),
    )

    def upsert_season_routes(batch_df: DataFrame, batch_id: int) -> None:
        affected_keys_df, sums_df = batch_log.append_and_recall(
            _sum_shares_and_dropbacks(batch_df), batch_id
        )
        table.upsert(estimate_season_routes(sums_df), batch_id, affected_keys_df)

    return [
        inbox.writer(events_df, namespace, ROUTES_TABLE)
        .foreachBatch(upsert_season_routes)
        .start()
    ]


def _materialize_crosswalk(registry: DataFrame) -> DataFrame:
    return materialize(build_crosswalk(registry).select("pfr_id", "gsis_id"))


def _sum_shares_and_dropbacks(arrivals: DataFrame) -> DataFrame:
    """Sum ``share`` (null in play rows) and ``team_dropbacks`` (null in snap rows), grouped by all other columns."""
    measure_cols = ("share", "team_dropbacks")
    return arrivals.groupBy(*arrivals.drop(*measure_cols).columns).agg(
        *(F.sum(name).alias(name) for name in measure_cols)
    )
