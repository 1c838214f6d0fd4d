"""Link directory entries to the registry, handling typos, accents, nicknames and duplicate names.

Entries with a known ID provide the ground truth for a logistic regression over name, position, team and age.
IDs are used only as labels, never as features.

Players who share a name are not joined to an entry individually. Those with the same match attributes are
aggregated into one candidate that holds their count and the top-ranked player. A name shared by n players is
n times weaker evidence for each: its negative pairs get a training weight of 1/n, and its odds are divided by n.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    expr,
    instr,
    lit,
    right,
    sort_array,
    struct,
    when,
    year,
)

from hashmark.functions.names import fold_name
from hashmark.models.training import (
    Predictions,
    evaluate,
    fit_classifier,
    with_probability,
)
from hashmark.operators.edit_distance import find_fuzzy_matches
from hashmark.operators.joins import join_lookup
from hashmark.operators.ranking import top_n_per_group
from hashmark.operators.relational import drop_null_keys, union_by_name
from hashmark.plans.identity.resolution import (
    select_directory_players,
    get_registry_order_column,
    with_name_match,
)
from hashmark.plans.selection import has_position
from hashmark.scratch import materialize
from hashmark.settings import PROJECTION_SEASON

HELD_OUT_ID_SUFFIXES = ("0", "1", "2")
MIN_PROBABILITY = 0.5

_PROFILE_KEYS = ["entry_name", "position", "team", "birth_year"]
# Position and plausible birth year have low cardinality, so the number of cohorts per name is bounded.
_COHORT_KEYS = ["listed_name", "listed_position", "listed_year"]

_MATCH_FEATURES = {
    "distance": "distance",
    "team_match": "team_match",
    "has_team": "team IS NOT NULL",
    "same_position": "position = listed_position",
    "year_gap": "abs(birth_year - listed_year)",
}
_TERMS = (
    "distance",
    "distance > 0",
    "distance IS NULL",
    "NOT same_position",
    "team_match = 'same'",
    "has_team AND team_match = 'other'",
    "has_team AND team_match = 'none'",
    "NOT has_team AND team_match = 'other'",
    "year_gap = 0",
    "year_gap > 0",
    "year_gap > 1",
)


def link_entries(
    directory: DataFrame,
    registry: DataFrame,
    model_path: str,
    season: int = PROJECTION_SEASON,
    held_out_endings: Sequence[str] = HELD_OUT_ID_SUFFIXES,
) -> Predictions:
    """Predict the registry ID of each skill-position entry, or null if the match probability is too low.

    Ties are broken by registry order, and ``confidence`` is split among the tied players.

    Ages are as of ``season``. Entries whose ID ends in one of ``held_out_endings`` are excluded from training
    and used to compare the model's error count with that of a plain name lookup.
    """
    entries = materialize(
        _prepare_directory_entries(directory, registry, season, held_out_endings)
    )
    players = materialize(_prepare_registry_players(registry, season))
    candidates = materialize(_generate_candidates(entries, players))

    examples = materialize(
        _build_training_examples(
            entries.where("known_id IS NOT NULL AND NOT held_out"), players, candidates
        )
    )
    model = fit_classifier(examples, _TERMS, model_path)

    links = (
        with_probability(candidates, model, _TERMS)
        .withColumn("odds", expr("probability / (1 - probability) / namesakes"))
        .groupBy(*_PROFILE_KEYS)
        .agg(
            expr("min(struct(-odds AS doubt, first)) AS best"),
            expr("sum(odds * people) AS all_odds"),
        )
        .where(expr("all_odds / (1 + all_odds)") >= MIN_PROBABILITY)
        .selectExpr(
            *_PROFILE_KEYS,
            "best.first.gsis_id AS predicted_id",
            "-best.doubt / (1 + all_odds) AS confidence",
        )
    )
    linked = materialize(join_lookup(entries, links, _PROFILE_KEYS, match_nulls=True))
    held_out = with_name_match(
        linked.where("held_out AND known_id IS NOT NULL"), registry
    )
    error_exprs = (
        f"count_if(NOT {prediction_col} <=> known_id)"
        for prediction_col in ("predicted_id", "matched_id")
    )
    evaluation = evaluate("Wrong or missing links", held_out, *error_exprs, model_path)
    return Predictions(
        linked.select(
            "sleeper_id", "held_out", "known_id", "predicted_id", "confidence"
        ),
        evaluation,
    )


def _plausible_birth_year(age: Column, season: int) -> Column:
    """Derive the birth year, or null for implausible ages so that placeholders don't penalize a true match."""
    return when(age.between(15, 70), season - ceil(age)).alias("birth_year")


def _prepare_directory_entries(
    directory: DataFrame,
    registry: DataFrame,
    season: int,
    held_out_endings: Sequence[str],
) -> DataFrame:
    known_ids = registry.selectExpr("gsis_id", "gsis_id AS known_id").distinct()
    return join_lookup(
        select_directory_players(directory), known_ids, ["gsis_id"]
    ).select(
        "sleeper_id",
        right("sleeper_id", lit(1)).isin(*held_out_endings).alias("held_out"),
        "known_id",
        "name",
        fold_name("name").alias("entry_name"),
        "position",
        "team",
        _plausible_birth_year(col("age"), season),
    )


def _prepare_registry_players(registry: DataFrame, season: int) -> DataFrame:
    """Deduplicate the registry by ID and normalized attributes, mapping non-skill positions to ``other``."""
    players = drop_null_keys(registry, ["gsis_id", "display_name"])
    players = players.withColumn(
        "position", expr("upper(trim(substring_index(position, '/', 1)))")
    )
    return players.groupBy(
        "gsis_id",
        fold_name("display_name").alias("listed_name"),
        when(~has_position(), "other")
        .otherwise(col("position"))
        .alias("listed_position"),
        _plausible_birth_year(season - year("birth_date"), season).alias("listed_year"),
        col("latest_team").alias("listed_team"),
    ).agg(F.min(get_registry_order_column(registry)).alias("place"))


def _find_similar_names(entries: DataFrame, players: DataFrame) -> DataFrame:
    """Return distinct pairs of similar names with their edit ``distance`` (null for nickname-only matches).

    An entry name matches a registry name if it is within two edits or only truncates the first name.
    """
    entry_names = entries.select("entry_name").where("entry_name <> ''").distinct()
    registry_names = players.select("listed_name").distinct()
    nicknames = (
        registry_names.withColumn("space", instr("listed_name", " "))
        .where("space > 2")
        .withColumn("letters", expr("explode(sequence(1, space - 2))"))
        .selectExpr(
            "listed_name",
            "left(listed_name, letters) || substring(listed_name, space) AS entry_name",
        )
    )
    pairs = [
        find_fuzzy_matches(entry_names, "entry_name", registry_names, "listed_name"),
        join_lookup(nicknames, entry_names, ["entry_name"], "left_semi"),
    ]
    return (
        union_by_name(pairs)
        .groupBy("entry_name", "listed_name")
        .agg(F.min("distance").alias("distance"))
    )


def _generate_candidates(entries: DataFrame, players: DataFrame) -> DataFrame:
    """Join each distinct entry profile to the cohorts with similar names and compute the match features.

    Each cohort yields up to three candidates: players on the entry's team, on another team, and with no team.
    """
    cohort_teams = materialize(
        players.groupBy(*_COHORT_KEYS, col("listed_team").alias("team")).agg(
            count("*").alias("people"), F.min(struct("place", "gsis_id")).alias("first")
        )
    )
    teammates = cohort_teams.where("team IS NOT NULL").withColumnsRenamed(
        {"people": "mates", "first": "first_mate"}
    )
    name_matches = join_lookup(
        entries.select(*_PROFILE_KEYS).distinct(),
        _find_similar_names(entries, players),
        ["entry_name"],
        "inner",
    )
    cohort_matches = join_lookup(
        name_matches,
        materialize(_aggregate_cohorts(cohort_teams)),
        ["listed_name"],
        "inner",
    )
    team_stack_sql = """stack(3,
        'same', mates, first_mate,
        'other', teamed - zeroifnull(mates), get(filter(leaders, leader -> NOT leader.team <=> team), 0).first,
        'none', teamless, first_teamless
    ) AS (team_match, people, first)"""
    return (
        join_lookup(
            cohort_matches, teammates, [*_COHORT_KEYS, "team"], match_nulls=True
        )
        .selectExpr(
            *_PROFILE_KEYS, *_COHORT_KEYS, "distance", "namesakes", team_stack_sql
        )
        .where("people > 0")
        .withColumns({name: expr(term) for name, term in _MATCH_FEATURES.items()})
    )


def _aggregate_cohorts(cohort_teams: DataFrame) -> DataFrame:
    """Return each cohort's player counts and the top-ranked player from each of its top two teams.

    Keeping two teams ensures that at least one differs from the entry's team.
    """
    sizes = cohort_teams.groupBy(*_COHORT_KEYS).agg(
        expr("sum(people) FILTER (WHERE team IS NOT NULL) AS teamed"),
        expr("sum(people) FILTER (WHERE team IS NULL) AS teamless"),
        expr("min(first) FILTER (WHERE team IS NULL) AS first_teamless"),
    )
    top_players = top_n_per_group(
        cohort_teams.where("team IS NOT NULL"), _COHORT_KEYS, ["first", "team"], 2
    ).groupBy(*_COHORT_KEYS)
    top_players = top_players.agg(
        sort_array(collect_list(struct("first", "team"))).alias("leaders")
    )
    name_counts = cohort_teams.groupBy("listed_name").agg(
        F.sum("people").alias("namesakes")
    )
    return join_lookup(
        join_lookup(sizes, top_players, _COHORT_KEYS, match_nulls=True),
        name_counts,
        ["listed_name"],
    )


def _build_training_examples(
    labeled_entries: DataFrame, players: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Compute weighted counts of positive and negative entry-player pairs for each feature combination."""
    team_match = expr(
        "if(listed_team = team, 'same', nvl2(listed_team, 'other', 'none'))"
    )
    candidate_keys = [*_PROFILE_KEYS, *_COHORT_KEYS, "team_match"]
    true_matches = join_lookup(
        labeled_entries,
        players.withColumnRenamed("gsis_id", "known_id"),
        ["known_id"],
        "inner",
    )
    true_matches = (
        true_matches.withColumn("team_match", team_match)
        .groupBy(*candidate_keys)
        .agg(count("*").alias("links"))
    )
    entry_counts = labeled_entries.groupBy(*_PROFILE_KEYS).agg(
        count("*").alias("askers")
    )
    training_candidates = join_lookup(
        candidates, entry_counts, _PROFILE_KEYS, "inner", match_nulls=True
    )
    label_stack_sql = "stack(2, true, links, false, askers * people - zeroifnull(links)) AS (label, pairs)"
    pairs = join_lookup(
        training_candidates, true_matches, candidate_keys, match_nulls=True
    ).selectExpr(*_MATCH_FEATURES, "namesakes", label_stack_sql)
    weight = expr("sum(pairs / if(label, 1, namesakes)) AS weight")
    return pairs.where("pairs > 0").groupBy(*_MATCH_FEATURES, "label").agg(weight)
