"""Readers for the raw feed directory used by every batch job."""

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from hashmark.operators.relational import quoted, union_by_name
from hashmark.session import run_concurrently
from hashmark.sources import schemas
from hashmark.sources.id_map import read_id_map
from hashmark.sources.schemas import Feed
from hashmark.sources.storage import list_subdirs

Seasons = int | Iterable[int] | None

SEASON_PARTITION_PREFIX = "season="


def normalize_seasons(seasons: Seasons) -> list[int] | None:
    """Convert one or more seasons to a list. None, meaning all seasons, is returned unchanged."""
    return (
        None
        if seasons is None
        else [seasons] if isinstance(seasons, int) else list(seasons)
    )


class Feeds:
    """Lazy, schema-validated reader for ``<root>/<feed>.parquet``: a file, or a flat or season-partitioned directory.

    ``seasons`` is one season, several, or None for all. The filter is pushed down to the scan to prune partitions
    or row groups. Extra columns are preserved and placed after the declared ones.

    Schemas may differ between season partitions. Only the requested partitions are read and validated, then unioned
    by column name. Schemas are cached, so create a new instance for each run.
    """

    def __init__(
        self, spark: SparkSession, root: str, id_map_csv: str | None = None
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.id_map_csv = id_map_csv or f"{self.root}/{schemas.PLATFORM_IDS.name}.csv"
        self._stored_schemas: dict[str, StructType] = {}

    def path(self, feed: Feed) -> str:
        return f"{self.root}/{feed.name}.parquet"

    def read(
        self, feed: Feed, seasons: Seasons = None, needs: Sequence[str] = ()
    ) -> DataFrame:
        """Read a feed, validating its required columns and those in ``needs``."""
        df = union_by_name(self.read_by_layout(feed, seasons, needs))
        declared_columns = [name for name in feed.schema.names if name in df.columns]
        ordered_columns = declared_columns + [
            name for name in df.columns if name not in declared_columns
        ]
        return (
            df
            if ordered_columns == df.columns
            else df.select(*map(quoted, ordered_columns))
        )

    def read_by_layout(
        self, feed: Feed, seasons: Seasons = None, needs: Sequence[str] = ()
    ) -> list[DataFrame]:
        """Read a feed as one DataFrame per group of seasons that share a schema."""
        seasons, season_dirs = normalize_seasons(seasons), self.season_folders(feed)
        if season_dirs:
            selected = (
                season_dirs
                if seasons is None
                else [name for name in season_dirs if name in map(str, seasons)]
            )
            dfs = self._scan_seasons(
                feed, {name: season_dirs[name] for name in selected}, needs
            )
        else:
            dfs = [feed.check(self._scan(feed, self.path(feed)), needs)]
        return (
            dfs
            if seasons is None
            else [df.where(col("season").isin(seasons)) for df in dfs]
        )

    def season_folders(self, feed: Feed) -> dict[str, str]:
        """Map each season string to its partition directory. Empty if the feed isn't partitioned by season."""
        dir_names = list_subdirs(self.spark, self.path(feed), SEASON_PARTITION_PREFIX)
        return {
            name.removeprefix(SEASON_PARTITION_PREFIX): f"{self.path(feed)}/{name}"
            for name in dir_names
        }

    def _scan_seasons(
        self, feed: Feed, season_dirs: dict[str, str], needs: Sequence[str]
    ) -> list[DataFrame]:
        def get_validated_schema(season: str) -> StructType:
            schema = (
                self._scan(feed, season_dirs[season])
                .withColumn("season", lit(None).cast("int"))
                .schema
            )
            feed.check_schema(schema, needs, season)
            return schema

        by_schema = defaultdict(list)
        for schema, path in zip(
            run_concurrently(self.spark, get_validated_schema, season_dirs),
            season_dirs.values(),
        ):
            by_schema[schema].append(path)
        if not by_schema:
            return [self._reader(feed.schema).parquet(self.path(feed)).limit(0)]
        return [
            self._reader(key).option("basePath", self.path(feed)).parquet(*paths)
            for key, paths in by_schema.items()
        ]

    def _scan(self, feed: Feed, path: str) -> DataFrame:
        try:
            df = self._reader(self._stored_schemas.get(path)).parquet(path)
        except AnalysisException as error:
            # A feed ingested with no rows has no files to infer its schema from.
            if (
                error.getCondition() != "UNABLE_TO_INFER_SCHEMA"
                or feed not in schemas.GAME_FEEDS
            ):
                raise
            return self._reader(feed.schema).parquet(path)
        self._stored_schemas[path] = df.schema
        return df

    def _reader(self, schema: StructType | None) -> DataFrameReader:
        """Return a reader that fails on corrupt files, even if the session is configured to ignore them."""
        reader = self.spark.read.option("ignoreCorruptFiles", False)
        return reader if schema is None else reader.schema(schema)

    def plays(self, seasons: Seasons = None) -> DataFrame:
        return self.read(schemas.PLAYS, seasons)

    def snaps(self, seasons: Seasons = None) -> DataFrame:
        return self.read(schemas.GAME_SNAPS, seasons)

    def weekly_stats(self, seasons: Seasons = None) -> DataFrame:
        return self.read(schemas.WEEKLY_STATS, seasons)

    def tracking(self, stat_type: str, seasons: Seasons = None) -> DataFrame:
        """Read the ``passing``, ``receiving`` or ``rushing`` tracking feed."""
        return self.read(schemas.TRACKING_FEEDS[stat_type], seasons)

    def opportunity(
        self, seasons: Seasons = None, model_version: str = "latest"
    ) -> DataFrame:
        return self.read(schemas.OPPORTUNITY, seasons).where(
            col("model_version") == model_version
        )

    def charted_routes(self, seasons: Seasons = None) -> DataFrame:
        """Read the charting service's route and block counts, which cover only some teams and seasons."""
        return self.read(schemas.CHARTED_ROUTES, seasons)

    def registry(self) -> DataFrame:
        """Read the player master: every player with a canonical ID, across all positions."""
        return self.read(schemas.PLAYER_MASTER)

    def platform_ids(self) -> DataFrame:
        """Read the cross-platform ID mapping, falling back to its CSV copy if the Parquet source is unreadable."""
        return read_id_map(
            self.spark, self.path(schemas.PLATFORM_IDS), self.id_map_csv
        ).rows

    def directory(self) -> DataFrame:
        """Read the projection service's player directory."""
        return self.read(schemas.PLAYER_DIRECTORY)

    def projections(
        self, seasons: Seasons = None, season_type: str | None = "regular"
    ) -> DataFrame:
        """Read raw projected stat lines for ``season_type``, or for all season types if it is None."""
        df = self.read(schemas.PROJECTIONS, seasons)
        return (
            df if season_type is None else df.where(col("season_type") == season_type)
        )

    def league_rules(self) -> DataFrame:
        return self.read(schemas.LEAGUE_RULES)
