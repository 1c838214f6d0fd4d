"""Compute auction prices that sum to the league budget and build the published auction table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, format_string, lit, rint

from hashmark.functions.scoring import tier_columns
from hashmark.operators.budget import MIN_PRICE, allocate_budget
from hashmark.operators.joins import broadcast_summary
from hashmark.operators.ranking import top_n_per_group
from hashmark.operators.relational import conform_to_schema
from hashmark.plans.valuation.rankings import overall_order
from hashmark.settings import DEFAULT_LEAGUE, League

# Templates for the published ranking note, such as "WR1 · 200 proj pts", and the data source label.
NOTE_FORMAT = "%s%d · %.0f proj pts"
SOURCE_FORMAT = "Sleeper {season} proj · VOR + SF premium"

AUCTION_COLUMNS = {
    "player_id": "string",
    "player_name": "string",
    "rank": "bigint",
    "position": "string",
    "auction_value": "bigint",
    "tier": "string",
    "tier_desc": "string",
    "ranking_note": "string",
    "data_source": "string",
    "created_at": "timestamp",
}


class ZeroValuePoolError(ValueError):
    """Raised when the budget can't be allocated because no player in the pool has value over replacement."""


def select_auction_pool(
    valued: DataFrame, league: League = DEFAULT_LEAGUE
) -> DataFrame:
    """Return the best ``top_n`` players with their ``rank``, avoiding a global sort."""
    columns = ["sleeper_id", "vor_adj", "dyn_val", "proj_pts"]
    if "rank" in valued.columns:
        return valued.where(col("rank") <= league.top_n).select(*columns, "rank")
    return top_n_per_group(
        valued.select(*columns), [], overall_order(), league.top_n, "rank"
    )


def price_players(valued: DataFrame, league: League = DEFAULT_LEAGUE) -> DataFrame:
    """Add ``base_price``, ``auction_value`` and ``in_pool``. Players outside the pool get the minimum price.

    The pool is priced eagerly, so a zero-value pool raises :class:`ZeroValuePoolError` before any output is written.
    """
    pool = allocate_budget(
        select_auction_pool(valued, league), "vor_adj", league.budget, league.top_n
    )
    prices = broadcast_summary(
        pool.selectExpr("sleeper_id", "base_price", "auction_value", "true AS in_pool")
    )
    if not prices.where("auction_value IS NULL").isEmpty():
        raise ZeroValuePoolError(
            f"can't spread the budget: the best {league.top_n} players have no value over replacement"
        )
    defaults = {"base_price": MIN_PRICE, "auction_value": MIN_PRICE, "in_pool": False}
    return valued.join(prices, "sleeper_id", "left").fillna(defaults)


def with_tier(priced: DataFrame) -> DataFrame:
    """Add ``tier`` and ``tier_desc`` based on the final auction price."""
    return priced.withColumns(tier_columns(col("auction_value")))


def with_ranking_note(ranked: DataFrame) -> DataFrame:
    """Add ``ranking_note``. Points are rounded half-to-even first, because ``format_string`` rounds half-up."""
    return ranked.withColumn(
        "ranking_note",
        format_string(NOTE_FORMAT, "position", "pos_rank", rint("proj_pts")),
    )


def with_provenance(
    df: DataFrame, season: int, as_of: datetime | None = None
) -> DataFrame:
    """Add ``data_source`` and a constant ``created_at``, set to ``as_of`` if given or else the current time."""
    source = lit(SOURCE_FORMAT.format(season=season))
    return df.withColumns(
        {"data_source": source, "created_at": lit(as_of or datetime.now(UTC))}
    )


def build_auction_table(
    priced: DataFrame, season: int, as_of: datetime | None = None
) -> DataFrame:
    """Build the published auction table from ranked and priced players with resolved IDs."""
    enriched = with_provenance(with_ranking_note(with_tier(priced)), season, as_of)
    return conform_to_schema(
        enriched, AUCTION_COLUMNS, {"player_id": "gsis_id", "player_name": "name"}
    )


def summarize_tiers(priced: DataFrame) -> DataFrame:
    """Summarize player counts, price ranges and spend per position and tier, with subtotals labeled ``ALL``."""
    summary = (
        with_tier(priced)
        .cube("position", "tier")
        .agg(
            count("*").alias("players"),
            F.min("auction_value").alias("min_price"),
            F.max("auction_value").alias("max_price"),
            count_if("in_pool").alias("pool_players"),
            expr("sum(if(in_pool, auction_value, 0)) AS pool_spend"),
        )
    )
    return summary.fillna("ALL", ["position", "tier"])
