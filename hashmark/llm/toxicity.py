"""Multi-label toxicity classification with a classifier chain (Read, Pfahringer, Holmes and Frank, 2011).

Each category has a sparse logistic regression model over a text's words and word stems, its length, and the
probabilities of the preceding categories. Models are trained on out-of-fold probabilities of those categories,
so their coefficients reflect how reliable the earlier predictions are on unseen texts.

Word features are binary (present, repeated) rather than relative frequencies, so a long benign text doesn't
dilute a short toxic passage. Scoring requires no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    try_divide,
    xxhash64,
)

from hashmark.functions.numbers import nan_to_null
from hashmark.llm.arrays import (
    NON_ALPHANUMERIC,
    uint64_windows,
    hash_ranges,
    list_array,
    map_texts,
    mix64,
    sizes_to_offsets,
    offsets_to_group_ids,
    find_run_starts,
    split_words,
    struct_array,
)
from hashmark.llm.frames import bounded_sample, temp_column_name, with_struct_fields
from hashmark.operators.joins import join_lookup, broadcast_if_small, broadcast_summary
from hashmark.operators.ranking import top_n_per_group
from hashmark.scratch import Materializer, temporary_tables
from hashmark.session import pickle_module_by_value

pickle_module_by_value(__name__)

MAX_TRAINING_ROWS = 20_000
NUM_FOLDS = 4
FEATURES_PER_MODEL = 2048

_STEM_BYTES = (4, 5, 6, 7)
_SKETCH_FEATURES = 8
_RICH_TEXT_FEATURES = 4000
_NUM_TEXT_COVARIATES = 3
_NO_FOLD = -1
_MIN_TEXTS = 4
_MIN_LIKELIHOOD_RATIO = 10
_DROPOUT = 0.5
_DROPOUT_COPIES = 8
_L1_PENALTY = 5 * _DROPOUT_COPIES
_L2_PENALTY = 0.01
_DESCENT_ITERATIONS = 30


class Evidence(NamedTuple):
    """Model inputs for a batch of texts: a list of sparse features and a row of dense covariates per text.

    The covariates (``numbers``) are an intercept term, the text's lexical diversity and repetition rate, and the
    probabilities of the preceding categories.
    """

    features: pa.Array
    numbers: np.ndarray

    @classmethod
    def of(cls, features: pa.Array) -> "Evidence":
        sizes = features.value_lengths().to_numpy()
        repeat_counts = np.diff(
            np.flatnonzero(features.flatten().to_numpy() & 1).searchsorted(
                sizes_to_offsets(sizes)
            )
        )
        diversity = np.log(np.clip(sizes, 1, _RICH_TEXT_FEATURES) / _RICH_TEXT_FEATURES)
        return cls(
            features,
            np.column_stack(
                [
                    np.ones(len(sizes)),
                    diversity,
                    10 * repeat_counts / np.maximum(sizes, 1),
                ]
            ),
        )

    def followed_by(self, probabilities: np.ndarray) -> "Evidence":
        return Evidence(self.features, np.column_stack([self.numbers, probabilities]))

    def where(self, mask: np.ndarray) -> "Evidence":
        return Evidence(self.features.filter(mask), self.numbers[mask])

    def occurrences(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text indices and vocabulary indices of all occurrences of ``vocabulary`` features."""
        vocab_indices = (
            pc.index_in(self.features.flatten(), pa.array(vocabulary))
            .fill_null(-1)
            .to_numpy()
        )
        matches = np.flatnonzero(vocab_indices >= 0)
        offsets = sizes_to_offsets(self.features.value_lengths().to_numpy())
        return np.searchsorted(offsets, matches, "right") - 1, vocab_indices[matches]


@dataclass(frozen=True)
class LinearModel:
    """One classifier in a chain, with ``weights`` for its sparse ``features`` and ``slopes`` for the covariates."""

    features: np.ndarray
    weights: np.ndarray
    slopes: np.ndarray

    def probabilities(self, evidence: Evidence) -> np.ndarray:
        rows, columns = evidence.occurrences(self.features)
        word_scores = np.bincount(rows, self.weights[columns], len(evidence.numbers))
        return _sigmoid(word_scores + evidence.numbers @ self.slopes)


@dataclass(frozen=True)
class ClassifierChain:
    """One model per category, in prediction order."""

    categories: tuple[str, ...]
    models: tuple[LinearModel, ...]

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return a list of category probabilities for each text."""
        evidence = Evidence.of(text_features(texts))
        for model in self.models:
            evidence = evidence.followed_by(model.probabilities(evidence))
        scores = evidence.numbers[:, -len(self.models) :]
        scores[evidence.features.value_lengths().to_numpy() == 0] = 0
        return list_array(scores.ravel(), len(self.models) * np.arange(len(texts) + 1))


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    key: str = "doc_id",
    text: str = "text",
    max_rows: int = MAX_TRAINING_ROWS,
    num_folds: int = NUM_FOLDS,
) -> ClassifierChain:
    """Fit a classifier chain on the full texts of a sample of at most ``max_rows`` labelled documents.

    Feature selection runs on the cluster. Only the selected features are collected to the driver, regardless of
    text length.

    ``labels`` has the ``key`` and a 0/1 column for each of the ``categories``. A null label excludes the document
    from that category only, and duplicate labels resolve to their maximum. Rows without an id or without words are
    dropped. Exact duplicates and most near-duplicates are removed, so they are neither overweighted nor leaked
    across folds. A category with no positive examples (e.g. with empty input) is never predicted.
    """
    label_array = array(
        *(F.max(nan_to_null(col(name).cast("double"))) for name in categories)
    )
    doc_labels = labels.groupBy(col(key).alias("id")).agg(label_array.alias("labels"))
    texts = docs.select(col(key).alias("id"), col(text).alias("text"))
    with temporary_tables(docs.sparkSession) as materializer:
        sample = _sample_training_rows(
            texts, doc_labels, max_rows, materializer
        ).withColumn("fold", pmod("sketch", lit(num_folds)))
        selected_features = (
            _select_features(sample, num_folds, materializer).toArrow().sort_by("place")
        )
        training_data = _restrict_to_vocabulary(
            sample, np.unique(selected_features["feature"])
        ).toArrow()
    training_data = training_data.sort_by(
        [("sketch", "ascending"), ("draw", "ascending")]
    )
    label_matrix = (
        pc.list_flatten(training_data["labels"]).to_numpy().reshape(-1, len(categories))
    )
    covariates = (
        pc.list_flatten(training_data["numbers"])
        .to_numpy()
        .reshape(-1, _NUM_TEXT_COVARIATES)
    )
    evidence = Evidence(training_data["features"].combine_chunks(), covariates)
    return ClassifierChain(
        tuple(categories),
        _fit_chain_models(
            evidence, label_matrix, training_data["fold"].to_numpy(), selected_features
        ),
    )


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, text: str = "text", name: str = "scores"
) -> DataFrame:
    """Add a map column ``name`` with each category's probability for the full text.

    Null, empty and wordless texts score 0 in all categories. Rows are scored independently, so duplicate rows get
    equal scores and empty input gives empty output. An existing ``name`` column is replaced; others pass through.
    """
    probabilities = map_texts(chain.probabilities, text, "array<double>")
    return docs.withColumn(
        name, map_from_arrays(lit(list(chain.categories)), probabilities)
    )


def drop_toxic(
    docs: DataFrame,
    chain: ClassifierChain,
    reject: Sequence[str],
    threshold: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Drop rows that score strictly above ``threshold`` in any ``reject`` category. Other rows are unchanged."""
    if unknown := set(reject) - set(chain.categories):
        raise ValueError(f"the chain doesn't predict {sorted(unknown)}")
    scores_col = temp_column_name()
    max_score = array_max(
        array(lit(0.0), *(col(scores_col)[category] for category in reject))
    )
    return (
        score_toxicity(docs, chain, text, scores_col)
        .where(max_score <= threshold)
        .drop(scores_col)
    )


def text_features(texts: pa.Array) -> pa.Array:
    """Return the sorted, distinct 31-bit hashes of each text's words and word stems."""
    words = split_words(texts, NON_ALPHANUMERIC)
    word_text_ids = offsets_to_group_ids(words.offsets)
    sizes = words.ends - words.starts
    prefixes = uint64_windows(words.data)[words.starts]
    text_ids = [word_text_ids]
    hashes = [hash_ranges(words.data, words.starts, words.ends)]
    for stem_size in _STEM_BYTES:
        long_word_indices = np.flatnonzero(sizes > stem_size)
        text_ids.append(word_text_ids[long_word_indices])
        hashes.append(mix64(prefixes[long_word_indices] & (2 ** (8 * stem_size) - 1)))
    pairs = np.sort(
        np.concatenate(text_ids) << 32
        | (np.concatenate(hashes) >> 34 << 1).view(np.int64)
    )
    # The lowest bit distinguishes a repeated feature from its first occurrence.
    pairs[1:] |= pairs[1:] == pairs[:-1]
    pairs = pairs[find_run_starts(pairs)]
    return list_array(
        pairs.astype(np.int32), np.searchsorted(pairs >> 32, np.arange(len(texts) + 1))
    )


def _sample_training_rows(
    texts: DataFrame, doc_labels: DataFrame, max_rows: int, materializer: Materializer
) -> DataFrame:
    """Sample and featurize up to ``max_rows`` labelled texts, deduplicated by labels and bottom-k feature sketch."""
    sampled_labels = bounded_sample(
        materializer(doc_labels.join(texts.select("id").distinct(), "id", "left_semi")),
        max_rows,
    )
    sample = materializer(
        texts.join(broadcast(sampled_labels), "id")
        .select(
            "labels", map_texts(text_features, "text", "array<int>").alias("features")
        )
        .where("size(features) > 0")
        .withColumn("sketch", xxhash64(F.slice("features", 1, _SKETCH_FEATURES)))
        .withColumns(
            {
                "draw": xxhash64("labels", "features"),
                "row": monotonically_increasing_id(),
            }
        )
    )
    representatives = sample.groupBy("labels", "sketch").agg(
        min_by("row", "draw").alias("row"), F.min("draw").alias("draw")
    )
    return sample.join(
        broadcast(materializer(representatives.orderBy("draw").limit(max_rows))),
        "row",
        "left_semi",
    )


def _select_features(
    sample: DataFrame, num_folds: int, materializer: Materializer
) -> DataFrame:
    """Select the top positively associated features by information value, per category and ``left_out`` fold.

    A feature's ``strength`` is its log-likelihood ratio between the category's positive and negative examples.
    """

    def count_labels(df: DataFrame, *keys: str) -> DataFrame:
        return (
            df.select(*keys, "fold", posexplode("labels").alias("category", "label"))
            .groupBy(*keys, "category")
            .agg(inline(array(*map(count_excluding_fold, range(_NO_FOLD, num_folds)))))
        )

    def count_excluding_fold(fold: int) -> Column:
        counts = f"count_if(fold <> {fold} AND label > 0) AS yes, count_if(fold <> {fold} AND label <= 0) AS no"
        return expr(f"struct({fold} AS left_out, {counts})")

    occurrences = sample.select("fold", "labels", explode("features").alias("feature"))
    frequent_features = (
        occurrences.where("array_max(labels) > 0")
        .groupBy("feature")
        .count()
        .where(col("count") >= _MIN_TEXTS)
    )
    counts = count_labels(
        join_lookup(
            occurrences,
            broadcast_if_small(frequent_features, materializer),
            ["feature"],
            "left_semi",
        ),
        "feature",
    )
    totals = broadcast_summary(
        count_labels(sample).withColumnsRenamed({"yes": "all_yes", "no": "all_no"})
    )
    scored_features = (
        counts.where(col("yes") >= _MIN_TEXTS)
        .join(totals, ["category", "left_out"])
        .withColumns(
            {
                "inside": try_divide("yes", "all_yes"),
                "outside": expr("(no + 0.5D) / (all_no + 1)"),
            }
        )
        .withColumn("strength", expr("ln(inside / outside)"))
        .where(col("inside") >= _MIN_LIKELIHOOD_RATIO * col("outside"))
    )
    order = [expr("(outside - inside) * strength"), "feature"]
    return top_n_per_group(
        scored_features, ["category", "left_out"], order, FEATURES_PER_MODEL
    )


def _restrict_to_vocabulary(sample: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Compute the sample's covariates and keep only the features in ``vocabulary``."""

    def restrict_batch(features: pa.Array) -> pa.Array:
        evidence = Evidence.of(features)
        row_bounds = np.arange(len(features) + 1)
        rows, columns = evidence.occurrences(vocabulary)
        return struct_array(
            features=list_array(vocabulary[columns], rows.searchsorted(row_bounds)),
            numbers=list_array(
                evidence.numbers.ravel(), _NUM_TEXT_COVARIATES * row_bounds
            ),
        )

    model_inputs = map_texts(
        restrict_batch, "features", "features array<int>, numbers array<double>"
    )
    return with_struct_fields(sample, model_inputs, ["features", "numbers"])


def _fit_chain_models(
    evidence: Evidence,
    label_matrix: np.ndarray,
    fold_ids: np.ndarray,
    telling: pa.Table,
) -> tuple:
    """Fit one model per column of ``label_matrix`` on the selected features in ``telling``. NaN is a missing label."""
    models = []
    for category, labels in enumerate(label_matrix.T):
        is_last = category == label_matrix.shape[1] - 1
        out_of_fold_probs = np.zeros(len(labels))
        for fold in [_NO_FOLD] if is_last else [*np.unique(fold_ids), _NO_FOLD]:
            holdout_mask = fold_ids == fold
            train_mask = ~np.isnan(labels) & ~holdout_mask
            fold_features = telling.filter(
                (pc.field("category") == category) & (pc.field("left_out") == fold)
            )
            model = _fit_model(
                evidence.where(train_mask), labels[train_mask] > 0, fold_features
            )
            out_of_fold_probs[holdout_mask] = model.probabilities(
                evidence.where(holdout_mask)
            )
        models.append(model)
        evidence = evidence.followed_by(out_of_fold_probs)
    return tuple(models)


def _fit_model(
    evidence: Evidence, labels: np.ndarray, telling: pa.Table
) -> LinearModel:
    """Fit one classifier of the chain on the selected features in ``telling``.

    Abusive words tend to co-occur, so a plain fit would require several to flag a text. Each text is therefore
    replicated with random feature dropout, and features more indicative of the category get a smaller L1 penalty.
    """
    vocabulary = telling["feature"].to_numpy()
    strengths = telling["strength"].to_numpy()
    if not labels.any():
        return LinearModel(
            vocabulary,
            strengths,
            np.append(-np.inf, np.zeros(evidence.numbers.shape[1] - 1)),
        )
    rows, columns = evidence.occurrences(vocabulary)
    copy_ids, retained_indices = np.nonzero(
        np.random.default_rng(0).random((_DROPOUT_COPIES, len(rows))) >= _DROPOUT
    )
    rows = copy_ids * len(labels) + rows[retained_indices]
    columns = columns[retained_indices]
    rows_by_feature = np.split(
        rows[np.argsort(columns, kind="stable")],
        np.bincount(columns, None, len(vocabulary)).cumsum(),
    )
    covariates = np.tile(evidence.numbers, (_DROPOUT_COPIES, 1))
    labels = np.tile(labels, _DROPOUT_COPIES)
    weights, slopes = _fit_logistic_regression(
        rows_by_feature, _L1_PENALTY / strengths**2, covariates, labels
    )
    # There is no dropout at inference. Apply only half the usual rescaling so a single word can still flag a text.
    return LinearModel(
        vocabulary[weights > 0], weights[weights > 0] * (1 - _DROPOUT / 2), slopes
    )


def _fit_logistic_regression(
    rows_by_feature: list[np.ndarray],
    penalties: np.ndarray,
    covariates: np.ndarray,
    labels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a penalized logistic regression by coordinate descent and return feature weights and covariate slopes."""
    weights = np.zeros(len(penalties))
    slopes = np.zeros(covariates.shape[1])
    margins = np.zeros(len(labels))
    for iteration in range(_DESCENT_ITERATIONS):
        probs = _sigmoid(margins)
        hessian = (covariates.T * probs * (1 - probs)) @ covariates + np.eye(
            len(slopes)
        )
        step = np.linalg.solve(
            hessian, covariates.T @ (labels - probs) - np.append(0, slopes[1:])
        )
        step /= max(1, np.abs(step).max())
        slopes += step
        margins += covariates @ step
        # Most weights stay at zero, so zero weights are only revisited every fifth iteration.
        for column in np.flatnonzero(weights) if iteration % 5 else range(len(weights)):
            rows = rows_by_feature[column]
            delta = _newton_step(
                weights[column],
                penalties[column],
                _sigmoid(margins[rows]),
                labels[rows],
            )
            weights[column] += delta
            margins[rows] += delta
    return weights, slopes


def _newton_step(
    weight: float, penalty: float, probs: np.ndarray, labels: np.ndarray
) -> float:
    """Return a clipped Newton update that keeps the weight non-negative, so no word counts against toxicity."""
    gradient = (labels - probs).sum() - penalty - _L2_PENALTY * weight
    return max(-weight, -1, min(1, gradient / (probs @ (1 - probs) + _L2_PENALTY)))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
