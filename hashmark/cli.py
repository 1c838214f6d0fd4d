"""The command line: ``python -m hashmark <command>``."""

import argparse
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from hashmark.jobs import analysis, incremental, refresh
from hashmark.models.name_matching import link_entries
from hashmark.models.next_season import predict_next_season
from hashmark.models.opportunity import predict_opportunity
from hashmark.models.plays import predict_catches, predict_dropbacks
from hashmark.query_index import all_queries
from hashmark.scratch import materialize
from hashmark.session import build_session
from hashmark.settings import (
    CURRENT_SEASON,
    ID_OVERRIDES,
    MIN_ROUTES,
    PROJECTION_SEASON,
    ROUTE_SEASONS,
    League,
)
from hashmark.sources import documents
from hashmark.sources.catalog import Namespace
from hashmark.sources.feeds import Feeds
from hashmark.sources.landing import land, land_feeds
from hashmark.sources.schemas import (
    PLATFORM_IDS,
    PLAYER_DIRECTORY,
    PLAYER_MASTER,
    PROJECTIONS,
)
from hashmark.streaming import plays, rankings, snaps
from hashmark.streaming.inbox import Inbox

Options = argparse.Namespace

CURATED_NAMESPACE = "curated"
VALUATION_NAMESPACE = "valuation"

_ANALYSIS_JOBS = {
    "clean-snaps": analysis.quarantine_snaps,
    "week-facts": analysis.refresh_week_facts,
    "pregame-form": analysis.refresh_pregame_form,
    "league-prices": analysis.refresh_league_prices,
    "receiver-sketches": analysis.refresh_receiver_sketches,
}

# Each model's function, and the feeds that it learns from.
_MODELS = {
    "dropbacks": (predict_dropbacks, [Feeds.plays]),
    "catches": (predict_catches, [Feeds.plays]),
    "opportunity": (predict_opportunity, [Feeds.plays]),
    "season-points": (predict_next_season, [Feeds.weekly_stats, Feeds.registry]),
    "player-ids": (link_entries, [Feeds.directory, Feeds.registry]),
}

# Each stream's start function, and the tables of the feed folder that it needs beside its inbox.
_STREAMS = {
    "team-dropbacks": (plays.start_team_dropbacks, []),
    "live-points": (plays.start_live_points, []),
    "play-windows": (plays.start_play_windows, []),
    "snap-counts": (snaps.start_snap_counts, [Feeds.registry]),
    "routes-run": (snaps.start_routes_run, [Feeds.registry]),
    "weekly-leaders": (rankings.start_weekly_leaders, []),
    "auction-prices": (rankings.start_auction_prices, [Feeds.directory]),
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command in ``arguments``, by default that of the process."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    if options.run is None:
        for name, query in sorted(all_queries().items()):
            print(f"{name:28} {query.__doc__}")
    else:
        options.run(
            SparkSession.getActiveSession()
            or build_session(options.master, dict(options.conf)),
            options,
        )


def _refresh(spark: SparkSession, options: Options) -> None:
    """replace the curated tables and the route efficiency table"""
    _print_table_sizes(
        refresh.refresh_default(
            *_get_feeds_and_namespace(spark, options), dry_run=options.dry_run
        )
    )


def _curated(spark: SparkSession, options: Options) -> None:
    """replace the curated tables with one season's rows"""
    feeds, namespace = _get_feeds_and_namespace(spark, options)
    _print_table_sizes(
        refresh.refresh_curated(
            feeds, namespace, options.season, dry_run=options.dry_run
        )
    )


def _yprr(spark: SparkSession, options: Options) -> None:
    """replace the route efficiency table"""
    feeds, namespace = _get_feeds_and_namespace(spark, options)
    refresh.refresh_yprr(
        feeds,
        namespace,
        options.seasons,
        min_routes=options.min_routes,
        dry_run=options.dry_run,
    ).show()


def _auction(spark: SparkSession, options: Options) -> None:
    """replace the auction values"""
    feeds, namespace = _get_feeds_and_namespace(spark, options)
    refresh.refresh_auction_values(
        feeds,
        namespace,
        options.season,
        League(**options.league),
        overrides=options.overrides,
        dry_run=options.dry_run,
    ).show(truncate=False)


def _rebuild(spark: SparkSession, options: Options) -> None:
    """rebuild the seasons of the route efficiency table whose feeds changed"""
    incremental.rebuild_changed_seasons(
        *_get_feeds_and_namespace(spark, options), options.seasons, options.min_routes
    )


def _merge(spark: SparkSession, options: Options) -> None:
    """merge a delivery of weekly stat lines into the table of current lines"""
    incremental.merge_weekly_lines(
        _get_namespace(spark, options), spark.read.parquet(options.delivery)
    )


def _analyze(spark: SparkSession, options: Options) -> None:
    """replace an analysis table"""
    _ANALYSIS_JOBS[options.name](*_get_feeds_and_namespace(spark, options))


def _land(spark: SparkSession, options: Options) -> None:
    """copy what a refresh reads into another folder, with the game feeds split by season"""
    source = Feeds(spark, options.feeds)
    people = {PLAYER_MASTER: source.registry(), PLATFORM_IDS: source.platform_ids()}
    target = land_feeds(source, options.target, options.seasons)
    for feed, rows in people.items():
        land(target, feed, rows)


def _ingest(spark: SparkSession, options: Options) -> None:
    """store the projection service's JSON documents as feeds"""
    target = Feeds(spark, options.feeds)
    directory = documents.read_directory(spark, options.directory, options.multiline)
    lines = documents.read_projections(
        spark, options.projections, options.season, multiline=options.multiline
    )
    # Both are parsed before either is replaced, so a broken document costs no stored feed.
    for feed, rows in {
        PLAYER_DIRECTORY: materialize(directory),
        PROJECTIONS: materialize(lines),
    }.items():
        land(target, feed, rows)


def _train(spark: SparkSession, options: Options) -> None:
    """fit and store a model, and replace the table of its predictions"""
    predict, inputs = _MODELS[options.name]
    feeds, namespace = _get_feeds_and_namespace(spark, options)
    predictions = predict(*(read(feeds) for read in inputs), options.model)
    namespace.replace(f"predicted_{options.name.replace('-', '_')}", predictions.rows)


def _verify(spark: SparkSession, options: Options) -> None:
    """list a namespace's stored tables with their row counts"""
    namespace = _get_namespace(spark, options)
    namespace.recover()
    namespace.row_counts().show(1_000, truncate=False)


def _stream(spark: SparkSession, options: Options) -> None:
    """keep a table current from arriving files"""
    start, standing = _STREAMS[options.name]
    feeds, namespace = _get_feeds_and_namespace(spark, options)
    running = start(
        Inbox(spark, options.inbox, options.interval),
        namespace,
        *(read(feeds) for read in standing),
    )
    while running:
        running = [query for query in running if not query.awaitTermination(1)]


def _query(spark: SparkSession, options: Options) -> None:
    """run one of the queries that `list` shows"""
    rows = all_queries()[options.name](spark, options.feeds)
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(truncate=False)


def _get_namespace(spark: SparkSession, options: Options) -> Namespace:
    return Namespace(spark, options.namespace, options.location)


def _get_feeds_and_namespace(
    spark: SparkSession, options: Options
) -> tuple[Feeds, Namespace]:
    return Feeds(spark, options.feeds), _get_namespace(spark, options)


def _print_table_sizes(tables: Mapping[str, DataFrame]) -> None:
    for name, rows in tables.items():
        print(f"{name}: {rows.count():,} rows, {len(rows.columns)} columns")


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _json_file(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hashmark", description="Player analytics for gridiron feeds."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("list", help="show the available queries").set_defaults(
        run=None
    )

    def command(
        run: Callable,
        *,
        feeds: bool = True,
        namespace: str | None = CURATED_NAMESPACE,
        dry_run: bool = False,
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        if feeds:
            sub.add_argument(
                "--feeds", required=True, help="folder with one <feed>.parquet per feed"
            )
        if namespace:
            sub.add_argument(
                "--namespace",
                default=namespace,
                help="database of the tables (%(default)s)",
            )
            sub.add_argument(
                "--location",
                help="folder of the namespace; a relative one is in Spark's warehouse",
            )
        if dry_run:
            sub.add_argument(
                "--dry-run",
                action="store_true",
                help="compute the tables but store nothing",
            )
        return sub

    command(_refresh, dry_run=True)
    command(_curated, dry_run=True).add_argument(
        "--season", type=int, default=CURRENT_SEASON
    )
    for routes in (command(_yprr, dry_run=True), command(_rebuild)):
        routes.add_argument("--seasons", type=int, nargs="+", default=ROUTE_SEASONS)
        routes.add_argument("--min-routes", type=float, default=MIN_ROUTES)

    auction = command(_auction, namespace=VALUATION_NAMESPACE, dry_run=True)
    auction.add_argument("--season", type=int, default=PROJECTION_SEASON)
    auction.add_argument(
        "--league", type=_json_file, default={}, help="JSON file with fields of League"
    )
    auction.add_argument(
        "--overrides",
        type=_json_file,
        default=ID_OVERRIDES,
        help="JSON file from name to id",
    )

    command(_merge, feeds=False).add_argument(
        "delivery", help="Parquet file or folder of stat lines"
    )
    command(_analyze).add_argument("name", choices=_ANALYSIS_JOBS)
    command(_verify, feeds=False)

    landing = command(_land, namespace=None)
    landing.add_argument("target", help="folder to land the feeds in")
    landing.add_argument(
        "--seasons", type=int, nargs="+", help="land only these seasons"
    )

    ingest = command(_ingest, namespace=None)
    ingest.add_argument("directory", help="file or folder of directory documents")
    ingest.add_argument(
        "projections",
        help="file or folder of one regular season's projection documents",
    )
    ingest.add_argument("--season", type=int, default=PROJECTION_SEASON)
    ingest.add_argument(
        "--multiline",
        action="store_true",
        help="each file is one document, not each line",
    )

    train = command(_train)
    train.add_argument("name", choices=_MODELS)
    train.add_argument("model", help="new folder for the model and its evaluation")

    stream = command(_stream)
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument(
        "--inbox",
        required=True,
        help="folder with one subfolder of arriving files per feed",
    )
    stream.add_argument(
        "--interval",
        help='such as "1 minute"; without it, stop when the inbox is worked off',
    )

    query = command(_query, namespace=None)
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument(
        "--output",
        help="write all rows to this new Parquet folder instead of showing some",
    )
    return parser
