import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from hashmark import League
from hashmark.functions import names, numbers, scoring
from hashmark.functions.stat_lines import is_forecast, parse_stat_line
from tests.support import table

NAN = float("nan")


def evaluate_expression(spark, expression, values, data_type):
    """Evaluate the expression for each value of column ``x`` and return the results in input order."""
    df = table(spark, f"id int, x {data_type}", enumerate(values)).select(
        "id", expression.alias("result")
    )
    return [row.result for row in sorted(df.collect(), key=lambda row: row.id)]


def test_round_to_tenth_matches_python_near_ties(spark):
    ties = [hundredths / 100 for hundredths in range(-2005, 40000, 10)]
    values = [
        value
        for tie in ties
        for value in (
            math.nextafter(tie, -math.inf),
            tie,
            math.nextafter(tie, math.inf),
        )
    ]
    assert evaluate_expression(
        spark, numbers.round_to_tenth(col("x")), values, "double"
    ) == [round(x, 1) for x in values]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.floats(-1e12, 1e12), min_size=1, max_size=200))
def test_round_to_tenth_matches_python(spark, values):
    assert evaluate_expression(
        spark, numbers.round_to_tenth(col("x")), values, "double"
    ) == [round(x, 1) for x in values]


def test_to_exact_decimal_returns_null_for_non_finite_values(spark):
    results = evaluate_expression(
        spark,
        numbers.to_exact_decimal("x").cast("string"),
        [0.1234564, NAN, math.inf, None],
        "double",
    )
    assert results == ["0.123456", None, None, None]


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1.0, 2.0), (2.0, 4.0), (3.0, 6.0), (9.0, None)], pytest.approx(1.0)),
        ([(1.0, 2.0), (2.0, 4.0), (None, 1.0)], None),
        ([(0.1, 1.0), (0.1, 2.0), (0.1, 3.0), (5.0, None)], None),
    ],
)
def test_pearson_requires_three_pairs_and_nonzero_variance(spark, pairs, expected):
    assert (
        table(spark, "x double, y double", pairs)
        .agg(numbers.pearson_correlation("x", "y"))
        .first()[0]
        == expected
    )


def test_normalize_name(spark):
    cases = {
        "D.J. O'Hara-Lee Jr.": "dj ohara lee",
        "Sam Vale III": "sam vale",
        "Sam Vale II": "sam vale",
        "Sam Vale IV": "sam vale iv",
        "Sam Vale, Sr.": "sam vale,",
        "Tom Sroka": "tomoka",
        "\t ÉMILE  O’Vale \n": "émile  o’vale",
        "Sam Vale-Jr -": "sam vale  ",
        None: None,
    }
    assert evaluate_expression(
        spark, names.normalize_name("x"), cases, "string"
    ) == list(cases.values())


def test_fold_name_ignores_accents_and_punctuation(spark):
    spellings = [
        "Émile O’Vale-Sroka, Jr.",
        " emile  ovale sroka\t",
        "Émile O'Vale Sroka IV",
    ]
    assert set(
        evaluate_expression(spark, names.fold_name("x"), spellings, "string")
    ) == {"emile ovale sroka"}


def test_parse_stat_line_preserves_keys_with_invalid_values(spark):
    text = '{"a": 1, "b": "-3.5", "c": null, "d": "", "e": "NaN", "f": "1d", "g": true, "h": [1], "i": 1e999, "a": 2e1}'
    expected = {"a": 20.0, "b": -3.5} | dict.fromkeys("cdefghi")
    assert evaluate_expression(
        spark, parse_stat_line("x"), [text, " {} "], "string"
    ) == [expected, {}]


def test_parse_stat_line_requires_single_valid_json_object(spark):
    # Intentionally malformed test inputs.
    texts = [
        None,
        "",
        "null",
        "5",
        "[]",
        '[{"a":1}]',
        '{"a":1',
        '{"a":1} x',
        '{"a":1},{}',
        "{'a':1}",
        '{"a":NaN}',
    ]
    assert evaluate_expression(spark, parse_stat_line("x"), texts, "string") == [
        None
    ] * len(texts)


def test_parse_stat_line_rejects_spoofed_sentinel(spark):
    # Intentionally malformed test inputs.
    (line_hash,) = spark.sql("""SELECT xxhash64('{"a":1}')""").first()
    texts = [
        f'{{"a":1}},{{"{sentinel}":0}}]' for sentinel in ("end of line", line_hash)
    ]
    assert evaluate_expression(spark, parse_stat_line("x"), texts, "string") == [
        None,
        None,
    ]


def test_to_exact_decimal_preserves_large_values_and_raises_on_overflow(spark):
    assert evaluate_expression(
        spark, numbers.to_exact_decimal("x").cast("double"), [1e12, -9e21], "double"
    ) == [1e12, -9e21]
    with pytest.raises(Exception, match="x is too large to be summed exactly"):
        evaluate_expression(spark, numbers.to_exact_decimal("x"), [1e22], "double")


def test_is_forecast_requires_key_with_pts_prefix(spark):
    stat_lines_df = table(
        spark,
        "x string",
        [('{"pts_std": null}',), ('{"ptsx": 1}',), ('{"my_pts_": 1}',), ("{}",)],
    )
    forecasts_df = stat_lines_df.withColumn("stats", parse_stat_line("x")).where(
        is_forecast("stats")
    )
    assert [row.x for row in forecasts_df.collect()] == ['{"pts_std": null}']


def test_age_multiplier_uses_first_matching_band(spark):
    expected_by_age = {
        23.0: 1.12,
        23.5: 1.05,
        32.0: 0.74,
        33.0: 0.62,
        99.0: 0.62,
        100.0: 1.0,
        NAN: 1.0,
        None: 1.0,
    }
    players_df = table(
        spark,
        "position string, age double",
        [*(("RB", age) for age in expected_by_age), ("K", 22.0)],
    )
    multipliers = players_df.select(
        scoring.age_multiplier(League(), col("age"))
    ).collect()
    assert [row[0] for row in multipliers] == [*expected_by_age.values(), 1.0]


def test_tier_lower_bounds_are_inclusive(spark):
    tiers = {50: 1, 49: 2, 30: 2, 29: 3, 18: 3, 17: 4, 8: 4, 7: 5, 2: 5, 1: 6, -1: 6}
    labels = evaluate_expression(
        spark, scoring.tier_columns(col("x"))["tier"], tiers, "bigint"
    )
    assert labels == [f"TIER {tier}" for tier in tiers.values()]


@pytest.mark.parametrize(
    "rules",
    [
        {"demand": {"QB": 0}},
        {"top_n": 0},
        {"age_cutoffs": (30,)},
        {"age_cutoffs": (3, 2, 1, 4, 5, 6)},
    ],
)
def test_league_rejects_invalid_rules(rules):
    with pytest.raises(ValueError):
        League(**rules)
