"""URL filtering with allow/block rules, falling back to boosted trees when no rule matches.

The model uses only lexical URL features and statistics of labelled URLs by host suffix, such as the block rate.
Only built-in DataFrame functions are used, so no Python runs on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    regexp_extract,
    struct,
    substring_index,
    translate,
    try_divide,
    when,
    xxhash64,
)

from hashmark.llm.boosting import BoostedTrees, fit_boosted_trees
from hashmark.llm.frames import explode_range, with_struct_fields
from hashmark.operators.joins import join_lookup, broadcast_if_small
from hashmark.operators.relational import quoted
from hashmark.scratch import materialize

LEXICAL_FEATURES = {
    "length": "length(url)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "host_depth": "regexp_count(host, '[^.]+')",
    "path_depth": "regexp_count(path, '[^/]+')",
    "digit_ratio": "try_divide(regexp_count(url, '[0-9]'), length(url))",
    "entropy": "aggregate(shares, 0D, (bits, share) -> bits - zeroifnull(share * log2(share)))",
    "parameters": "regexp_count(regexp_extract(url, '^[^?#]*[?]([^#]*)', 1), '[^&]+')",
}

_SUFFIX_DEPTHS = (1, 2)
_SUFFIX_FEATURES = tuple(
    f"{name}_{depth}"
    for depth in _SUFFIX_DEPTHS
    for name in ("block_share", "traffic_share")
)
_NUM_FOLDS = 5
_PRIOR_URLS = 10
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict", "block_probability")


class Rule(NamedTuple):
    """Matches URLs on a lowercase ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def precedence(self) -> tuple[int, int, bool]:
        return len(self.host + self.path), len(self.host), self.verdict == "block"


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees and the host suffix statistics they were trained with."""

    trees: BoostedTrees
    suffixes: DataFrame
    block_share: float


def apply_rules(pages: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` with its ``verdict`` (both null if none matches).

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path runs
    from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Ties in rule length prefer
    the longer host, then the blocking rule. Existing columns with the output names are replaced.
    """
    parsed = pages.withColumns(_parse_host_and_path(col(url)))
    best_match = when(lit(False), lit(None).cast("struct<rule string, verdict string>"))
    for rule in sorted(rules, key=Rule.precedence, reverse=True):
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        outcome = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        best_match = best_match.when(is_match, outcome)
    return with_struct_fields(parsed, best_match, ["rule", "verdict"])


def train_url_model(
    labelled_urls: DataFrame,
    url: str = "url",
    verdict: str = "verdict",
    **boosting_params: float,
) -> UrlModel:
    """Fit the model on all rows whose ``verdict`` is ``allow`` or ``block``, without deduplicating them.

    Suffix statistics for training rows are computed out of fold to prevent target leakage.
    ``boosting_params`` are passed to :func:`fit_boosted_trees`. Without labelled rows, the model blocks nothing.
    """
    training_data = materialize(
        labelled_urls.where(col(verdict).isin("allow", "block")).select(
            col(url).alias("url"),
            (col(verdict) == "block").alias("blocked"),
            pmod(xxhash64(url), lit(_NUM_FOLDS)).alias("fold"),
        )
    ).withColumns(_parse_host_and_path(col("url")))
    total_count, blocked_count = training_data.agg(
        count("*"), count_if("blocked")
    ).first()
    block_share = (blocked_count + 1) / (total_count + 2)
    suffix_stats = broadcast_if_small(
        _compute_suffix_statistics(training_data, total_count, block_share)
    )
    features = [*LEXICAL_FEATURES, *_SUFFIX_FEATURES]
    trees = fit_boosted_trees(
        _with_features(training_data, suffix_stats, block_share),
        features,
        "blocked",
        **boosting_params,
    )
    return UrlModel(trees, suffix_stats, block_share)


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel, url: str = "url"
) -> DataFrame:
    """Add the columns of :func:`apply_rules` and the model's ``block_probability``, with a verdict for every row.

    If no rule matches, a URL is blocked when its probability exceeds 0.5 and allowed otherwise. Null URLs are
    scored as empty strings, and long URLs are not truncated. Duplicate rows get the same verdict, empty input
    gives empty output, and columns that don't share an output name pass through.
    """
    passthrough_cols = pages.drop(*_OUTPUT_COLUMNS).columns
    packed = pages.select(
        col(url).alias("url"), struct(*map(quoted, passthrough_cols)).alias("page")
    )
    rule_results = apply_rules(packed, rules).withColumn(
        "fold", lit(_NUM_FOLDS).cast("long")
    )
    scored = model.trees.predict(
        _with_features(rule_results, model.suffixes, model.block_share),
        "block_probability",
    )
    verdict = expr("nvl(verdict, if(block_probability > 0.5, 'block', 'allow'))")
    return scored.withColumn("verdict", verdict).select("page.*", *_OUTPUT_COLUMNS)


def with_lexical_features(urls: DataFrame) -> DataFrame:
    """Add the ``LEXICAL_FEATURES`` to rows with a ``url``, ``host`` and ``path``. Entropy is in bits per character."""
    temp_columns = {
        "letters": "sort_array(split(nvl(url, ''), ''))",
        "edges": "filter(sequence(0, size(letters)), i -> NOT get(letters, i - 1) <=> get(letters, i))",
        "shares": "transform(edges, (edge, i) -> try_divide(get(edges, i + 1) - edge, size(letters)))",
    }
    for name, expression in temp_columns.items():
        urls = urls.withColumn(name, expr(expression))
    features = {
        name: expr(f"zeroifnull({sql})") for name, sql in LEXICAL_FEATURES.items()
    }
    return urls.withColumns(features).drop(*temp_columns)


def _parse_host_and_path(url: Column) -> dict[str, Column]:
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return {"host": translate(host, ascii_uppercase, ascii_lowercase), "path": path}


def _host_suffix(depth: int) -> Column:
    return concat(lit(f"{depth}:"), substring_index("host", ".", -depth))


def _compute_suffix_statistics(
    training_data: DataFrame, total_count: int, block_share: float
) -> DataFrame:
    """Compute each suffix's out-of-fold smoothed block rate and traffic share.

    The extra last fold holds no rows, so its statistics cover all training data.
    """
    counts = (
        training_data.select(
            "fold",
            "blocked",
            explode(array(*map(_host_suffix, _SUFFIX_DEPTHS))).alias("suffix"),
        )
        .groupBy("suffix", col("fold").alias("counted"))
        .agg(count("*").alias("urls"), count_if("blocked").alias("blocked"))
        .withColumn("fold", explode_range(_NUM_FOLDS + 1))
        .where("fold <> counted")
    )
    out_of_fold_total = when(
        col("fold") < _NUM_FOLDS, total_count * (1 - 1 / _NUM_FOLDS)
    ).otherwise(total_count)
    return counts.groupBy("suffix", "fold").agg(
        (
            (F.sum("blocked") + _PRIOR_URLS * block_share)
            / (F.sum("urls") + _PRIOR_URLS)
        ).alias("block_share"),
        try_divide(F.sum("urls"), out_of_fold_total).alias("traffic_share"),
    )


def _with_features(
    urls: DataFrame, suffix_stats: DataFrame, block_share: float
) -> DataFrame:
    for depth in _SUFFIX_DEPTHS:
        column_names = {
            name: f"{name}_{depth}"
            for name in ("suffix", "block_share", "traffic_share")
        }
        urls = urls.withColumn(column_names["suffix"], _host_suffix(depth))
        urls = join_lookup(
            urls,
            suffix_stats.withColumnsRenamed(column_names),
            [column_names["suffix"], "fold"],
        )
        urls = urls.fillna({column_names["block_share"]: block_share})
    return with_lexical_features(urls)
