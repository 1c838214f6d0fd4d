import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from hashmark.llm.boosting import fit_boosted_trees
from hashmark.llm.queries import URL_RULES, url_verdicts
from hashmark.llm.url_filter import (
    Rule,
    apply_rules,
    classify_urls,
    train_url_model,
    with_lexical_features,
)
from tests.llm.corpus import get_executed_plan, generate_text, write_corpus
from tests.support import table, collect_sorted_rows

# Synthetic URLs with their expected host, path, matching rule and verdict.
MATCHED_URL_CASES = [
    (
        "http://a.example.net/en/1?x=/de/",
        "a.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("https://EXAMPLE.Net/EN/#/en/", "example.net", "/EN/", "net/", "block"),
    ("x://net/", "net", "/", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    (
        "http://example.com/de/a\nb",
        "example.com",
        "/de/a\nb",
        "example.com/de/",
        "block",
    ),
    ("://Ü.org/fr/x://b.net/", "Ü.org", "/fr/x://b.net/", "org/fr/", "allow"),
]
UNMATCHED_URL_CASES = [
    ("http://example.net?/en/", "example.net", ""),
    ("http://example.net:80/", "example.net:80", "/"),
    ("http://internet/", "internet", "/"),
    ("http://example.com/de", "example.com", "/de"),
    ("http://a.org/" + "é1" * 50_000, "a.org", "/" + "é1" * 50_000),
    ("example.net/", "", ""),
    ("", "", ""),
    (None, "", ""),
]


def test_applies_matching_rules_and_falls_back_to_model(spark, tmp_path):
    pages = [
        (page_id, url)
        for page_id, (url, *_) in enumerate(MATCHED_URL_CASES + UNMATCHED_URL_CASES)
    ]
    verdicts_df = url_verdicts(spark, write_corpus(tmp_path, pages=pages * 2))
    actual = collect_sorted_rows(verdicts_df)
    assert actual[::2] == actual[1::2]
    assert [row[1:5] for row in actual[: 2 * len(MATCHED_URL_CASES) : 2]] == [
        case[1:] for case in MATCHED_URL_CASES
    ]
    for (_, host, path, rule, verdict, probability), case in zip(
        actual[2 * len(MATCHED_URL_CASES) :: 2], UNMATCHED_URL_CASES, strict=True
    ):
        assert (host, path, rule, verdict) == (
            *case[1:],
            None,
            "block" if probability > 0.5 else "allow",
        )
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(verdicts_df))


def test_equal_length_rules_prefer_longer_host_then_block(spark):
    rules = [
        Rule("block", "org", "/ab"),
        Rule("allow", "a.org"),
        Rule("allow", "com"),
        Rule("block", "com"),
    ]
    urls_df = table(spark, "url string", [("x://a.com/",), ("x://a.org/ab",)])
    assert [row[-2:] for row in collect_sorted_rows(apply_rules(urls_df, rules))] == [
        ("com/", "block"),
        ("a.org/", "allow"),
    ]


def test_lexical_features(spark):
    url = "http://a.b.test/x/y2//z?p=1&q=22#r&s"
    entropy = -sum(
        count / len(url) * math.log2(count / len(url))
        for count in Counter(url).values()
    )
    null_row, url_row = collect_sorted_rows(
        with_lexical_features(
            apply_rules(table(spark, "url string", [(url,), (None,)]), [])
        )
    )
    assert url_row[5:] == pytest.approx((36, 8, 8, 3, 3, 4 / 36, entropy, 2))
    assert null_row[5:] == (0,) * 8


def test_boosted_trees_learn_feature_interaction_regardless_of_partitioning(spark):
    df = spark.range(2000).selectExpr(
        "id % 10 AS a", "id DIV 10 % 10 AS b", "(a > 2) <> (b > 5) AS label"
    )
    first, second = (
        fit_boosted_trees(df.repartition(num_partitions), ["a", "b"], "label", 2, 2)
        for num_partitions in (1, 5)
    )
    assert first == second
    assert first.predict(df, "chance").where("(chance > 0.5) <> label").count() == 0


def test_held_out_accuracy_with_lexical_and_suffix_features(spark):
    rng, rows = random.Random(1), []
    for i in range(3000):
        site_id = rng.randrange(60)
        path = generate_text(i, rng.randint(1, 4)).replace(" ", "/")
        is_generated = rng.random() < 0.25
        path += (
            f"?id={rng.getrandbits(60)}&k={rng.getrandbits(40):x}"
            if is_generated
            else rng.choice(["", "?page=2"])
        )
        rows.append(
            (
                i,
                f"https://www.s{site_id:02}.test/{path}",
                "block" if is_generated or site_id % 5 == 0 else "allow",
            )
        )
    labelled_df = table(spark, "number int, url string, label string", rows)
    model = train_url_model(
        labelled_df.where("number < 2000"), verdict="label", trees=3
    )
    classified_df = classify_urls(labelled_df.where("number >= 2000"), [], model)
    assert classified_df.where("verdict = label").count() > 980


def test_handles_empty_input_missing_labels_and_conflicting_columns(spark, tmp_path):
    assert url_verdicts(spark, write_corpus(tmp_path)).collect() == []
    pages_df = table(spark, "url string", [("http://a.test/",)])
    pages_df = pages_df.withColumns(
        {name: lit(7) for name in ("host", "verdict", "fold", "length", "page")}
    )
    classified_df = classify_urls(
        pages_df, URL_RULES, train_url_model(apply_rules(pages_df, URL_RULES))
    )
    assert collect_sorted_rows(classified_df) == [
        ("http://a.test/", 7, 7, 7, "a.test", "/", None, "allow", 0.5)
    ]
