"""Feed schema definitions and the validation that runs before a job uses a feed."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    IntegralType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)


class SchemaError(ValueError):
    """Raised when a required feed column is missing or has an incompatible type."""


@dataclass(frozen=True)
class Feed:
    """A feed's declared schema and the columns required to build the published tables."""

    name: str
    ddl: str
    required: tuple[str, ...]

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    def check(self, df: DataFrame, also: Sequence[str] = ()) -> DataFrame:
        """Validate the required columns and those in ``also``; return ``df`` unchanged or raise ``SchemaError``."""
        self.check_schema(df.schema, also)
        return df

    def check_schema(
        self, schema: StructType, also: Sequence[str] = (), season: str | None = None
    ) -> None:
        """Raise a ``SchemaError`` listing any missing or incompatible columns, including the season if given."""
        actual_types = {field.name.lower(): field.dataType for field in schema}
        errors = []
        for column in (*self.required, *also):
            declared_type = self.schema[column].dataType
            if column not in actual_types:
                errors.append(f"{column} is missing")
            elif not isinstance(actual_types[column], _compatible_types(declared_type)):
                errors.append(
                    f"{column} is {actual_types[column].simpleString()}, not {declared_type.simpleString()}"
                )
        if errors:
            feed_label = (
                self.name if season is None else f"{self.name}, season {season}"
            )
            raise SchemaError(f"feed {feed_label}: {'; '.join(errors)}")


def _compatible_types(declared_type: DataType) -> tuple[type, ...]:
    if isinstance(declared_type, IntegralType):
        return (IntegralType,)
    if isinstance(declared_type, NumericType):
        return (NumericType,)
    if isinstance(declared_type, TimestampType):
        return TimestampType, TimestampNTZType
    return (type(declared_type),)


PLAYS = Feed(
    "plays",
    """game_id string, play_id bigint, season int, week int, season_type string, posteam string,
    defteam string, drive int, game_seconds_remaining int, down int, ydstogo int, yardline_100 int,
    score_differential int, play_type string, shotgun double, pass_attempt double, sack double,
    rush_attempt double, complete_pass double, interception double, touchdown double, air_yards int,
    yards_gained int, passer_player_id string, receiver_player_id string, rusher_player_id string,
    play_note string, play_time timestamp, loaded_at timestamp""",
    ("season", "week", "game_id", "posteam", "pass_attempt", "sack"),
)

GAME_SNAPS = Feed(
    "game_snaps",
    """game_id string, season int, week int, game_type string, pfr_player_id string, player string,
    position string, team string, opponent string, offense_snaps int, offense_pct double,
    defense_snaps int, st_snaps int, loaded_at timestamp""",
    (
        "season",
        "week",
        "game_id",
        "pfr_player_id",
        "player",
        "position",
        "team",
        "offense_pct",
    ),
)

WEEKLY_STATS = Feed(
    "weekly_stats",
    """player_id string, player_display_name string, position string, season int, week int,
    season_type string, team string, opponent_team string, completions bigint, attempts bigint,
    passing_yards bigint, passing_tds bigint, passing_interceptions bigint, carries bigint,
    rushing_yards bigint, rushing_tds bigint, targets bigint, receptions bigint, receiving_yards bigint,
    receiving_air_yards bigint, receiving_tds bigint, fumbles_lost bigint, passing_2pt_conversions bigint,
    rushing_2pt_conversions bigint, receiving_2pt_conversions bigint, fantasy_points_ppr double,
    loaded_at timestamp""",
    (
        "season",
        "week",
        "player_id",
        "position",
        "fantasy_points_ppr",
        "targets",
        "receiving_yards",
    ),
)

_TRACKING_PLAYER_SCHEMA = """player_gsis_id string, player_display_name string, player_position string, season int,
    week int, season_type string, team_abbr string"""

TRACKING_PASSING = Feed(
    "tracking_passing",
    f"""{_TRACKING_PLAYER_SCHEMA}, attempts int, avg_time_to_throw double, avg_intended_air_yards double,
    aggressiveness double""",
    ("season", "player_position"),
)

TRACKING_RECEIVING = Feed(
    "tracking_receiving",
    f"{_TRACKING_PLAYER_SCHEMA}, targets int, avg_cushion double, avg_separation double, avg_intended_air_yards double",
    ("season", "player_position"),
)

TRACKING_RUSHING = Feed(
    "tracking_rushing",
    f"""{_TRACKING_PLAYER_SCHEMA}, rush_attempts int, efficiency double, avg_time_to_los double,
    rush_yards_over_expected_per_att double""",
    ("season", "player_position"),
)

OPPORTUNITY = Feed(
    "opportunity",
    """player_id string, full_name string, position string, season int, week int, game_id string,
    posteam string, model_version string, pass_attempt int, rec_attempt int, rush_attempt int,
    receptions_exp double, total_fantasy_points_exp double""",
    ("season", "position", "model_version"),
)

CHARTED_ROUTES = Feed(
    "charted_routes",
    "player_id string, season int, week int, team string, position string, route_snaps int, block_snaps int",
    ("player_id", "season", "week", "position", "route_snaps", "block_snaps"),
)

PLAYER_MASTER = Feed(
    "player_master",
    """src_order bigint, gsis_id string, pfr_id string, display_name string, position string,
    birth_date date, height int, weight int, rookie_season int, latest_team string""",
    ("gsis_id", "pfr_id", "display_name", "position"),
)

PLATFORM_IDS = Feed(
    "platform_ids",
    """registry_id string, gsis_id string, sleeper_id string, pfr_id string, media_id string, name string,
    position string, team string, draft_year int""",
    ("gsis_id",),
)

PLAYER_DIRECTORY = Feed(
    "player_directory",
    """sleeper_id string, gsis_id string, first_name string, last_name string, position string, team string,
    age double, fantasy_positions array<string>, injury struct<status string, notes string>""",
    ("sleeper_id", "gsis_id", "first_name", "last_name", "position", "team", "age"),
)

PROJECTIONS = Feed(
    "projections",
    "sleeper_id string, season int, season_type string, stats string",
    ("sleeper_id", "season", "season_type", "stats"),
)

LEAGUE_RULES = Feed(
    "league_rules",
    """league_id bigint, pass_td_pts double, ppr_qb double, ppr_rb double, ppr_wr double, ppr_te double,
    demand_qb int, demand_rb int, demand_wr int, demand_te int, qb_premium double, top_n int, budget int""",
    (
        "league_id",
        "pass_td_pts",
        *(
            f"{rule}_{position}"
            for rule in ("ppr", "demand")
            for position in ("qb", "rb", "wr", "te")
        ),
        "qb_premium",
        "top_n",
        "budget",
    ),
)

TRACKING_FEEDS = {
    "passing": TRACKING_PASSING,
    "receiving": TRACKING_RECEIVING,
    "rushing": TRACKING_RUSHING,
}
GAME_FEEDS = (PLAYS, GAME_SNAPS, WEEKLY_STATS, *TRACKING_FEEDS.values(), OPPORTUNITY)
