"""Data quality reports over the feeds in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hashmark.plans.identity.resolution import build_crosswalk
from hashmark.plans.quality import checks
from hashmark.settings import ROUTE_SEASONS
from hashmark.sources.feeds import Feeds


def route_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count receiver snap rows by their join outcome in the route estimate."""
    feeds = Feeds(spark, data_dir)
    crosswalk = build_crosswalk(feeds.registry())
    return checks.count_route_join_outcomes(
        feeds.plays(ROUTE_SEASONS), feeds.snaps(ROUTE_SEASONS), crosswalk
    )


def reconcile_stats_with_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find player-weeks where the weekly feed's targets or receiving yards differ from play-by-play."""
    feeds = Feeds(spark, data_dir)
    return checks.find_receiving_mismatches(feeds.plays(), feeds.weekly_stats())


def missing_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games present in only some of the play, snap and opportunity feeds."""
    feeds = Feeds(spark, data_dir)
    return checks.find_incomplete_games(
        feeds.plays(), feeds.snaps(), feeds.opportunity()
    )


def restatement_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each week's stat lines were restated and how long they took to become final."""
    return checks.summarize_restatements(Feeds(spark, data_dir).weekly_stats())
