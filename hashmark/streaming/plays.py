"""Streaming aggregations over the play-by-play feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, count_if, expr, isnull, size, window
from pyspark.sql.streaming import StreamingQuery

from hashmark.plans.plays.drives import PLAY_IDS_PER_BLOCK
from hashmark.plans.plays.players import aggregate_game_points, score_plays
from hashmark.plans.routes.estimate import select_dropback_plays
from hashmark.plans.selection import current_plays, is_dropback
from hashmark.sources.catalog import Namespace
from hashmark.sources.schemas import PLAYS
from hashmark.streaming.inbox import Inbox
from hashmark.streaming.sinks import BatchLog, UpsertTable

DROPBACKS_TABLE = "live_team_dropbacks"
POINTS_TABLE = "live_game_points"
WINDOWS_TABLE = "live_play_windows"
LATE_PLAYS_TABLE = "late_plays"

WINDOW_DURATION = "15 minutes"
WATERMARK_DELAY = "1 hour"


def start_team_dropbacks(inbox: Inbox, namespace: Namespace) -> list[StreamingQuery]:
    """Start a query that counts dropbacks per team and game, deduplicated by play ID.

    The state is a set of play IDs per team, game and ID block. This avoids a state entry per play, lets partial
    aggregation remove duplicates before the shuffle, and bounds each set by the block size.
    """
    game_keys = ["season", "week", "game_id", "team"]
    dropbacks_df = select_dropback_plays(
        inbox.read(PLAYS), "play_id", f"play_id DIV {PLAY_IDS_PER_BLOCK} AS block"
    )
    counts_df = (
        dropbacks_df.where("team IS NOT NULL")
        .groupBy(*game_keys, "block")
        .agg(size(collect_set("play_id")).alias("dropbacks"))
    )
    block_table = UpsertTable(
        namespace,
        f"{DROPBACKS_TABLE}_by_block",
        [*game_keys, "block"],
        dict(counts_df.dtypes),
    )
    totals_sql = f"SELECT {', '.join(game_keys)}, sum(dropbacks) AS team_dropbacks FROM {namespace.qualified(block_table.name)}"
    namespace.replace_view(DROPBACKS_TABLE, f"{totals_sql} GROUP BY ALL")
    return [inbox.start_aggregation(counts_df, block_table)]


def start_live_points(inbox: Inbox, namespace: Namespace) -> list[StreamingQuery]:
    """Start a query that maintains points per player and game.

    Each micro-batch recomputes the affected games from the latest version of each play. A correction can therefore
    retract points, even from a player who is no longer credited on the play.
    """
    scored_plays_df = score_plays(inbox.read(PLAYS))
    batch_log = BatchLog(namespace, f"{POINTS_TABLE}_plays", ["game_id"], current_plays)
    table = UpsertTable(
        namespace,
        POINTS_TABLE,
        batch_log.keys,
        dict(aggregate_game_points(scored_plays_df).dtypes),
    )

    def upsert_game_points(batch_df: DataFrame, batch_id: int) -> None:
        affected_games_df, history_df = batch_log.append_and_recall(batch_df, batch_id)
        table.upsert(aggregate_game_points(history_df), batch_id, affected_games_df)

    return [
        inbox.writer(scored_plays_df, namespace, POINTS_TABLE)
        .foreachBatch(upsert_game_points)
        .start()
    ]


def start_play_windows(inbox: Inbox, namespace: Namespace) -> list[StreamingQuery]:
    """Start queries that count on-time and late rows per offense in 15-minute tumbling windows of play time.

    Lateness compares ``loaded_at`` with ``play_time`` rather than a watermark, so counts are independent of arrival
    order. Late rows and rows with a null ``play_time`` are also appended unchanged to a side table.
    """
    plays_df = inbox.read(PLAYS)
    is_late = expr(f"loaded_at > play_time + INTERVAL {WATERMARK_DELAY}")
    counts_df = (
        plays_df.where("posteam IS NOT NULL AND play_time IS NOT NULL")
        .groupBy(window("play_time", WINDOW_DURATION), "posteam")
        .agg(
            count_if(~is_late).alias("timely_rows"),
            count_if(~is_late & is_dropback()).alias("timely_dropbacks"),
            count_if(is_late).alias("late_rows"),
        )
        .selectExpr("window.start AS window_start", "* EXCEPT (window)")
    )
    table = UpsertTable(
        namespace, WINDOWS_TABLE, ["window_start", "posteam"], dict(counts_df.dtypes)
    )
    late_writer = inbox.writer(
        plays_df.where(is_late | isnull("play_time")), namespace, LATE_PLAYS_TABLE
    )
    return [
        inbox.start_aggregation(counts_df, table),
        late_writer.toTable(
            namespace.qualified(LATE_PLAYS_TABLE),
            "parquet",
            path=namespace.path(LATE_PLAYS_TABLE),
        ),
    ]
