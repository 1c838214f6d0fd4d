import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, lit

from hashmark.llm import toxicity
from hashmark.llm.frames import bounded_sample, read_table
from hashmark.llm.queries import toxicity_scores
from hashmark.llm.toxicity import drop_toxic, score_toxicity, train_chain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_text,
    get_sample_dir,
    write_corpus,
)
from tests.support import table, collect_sorted_rows

# Synthetic tokens used as placeholders for abusive language.
INSULTS = [f"{letter}zzult" for letter in "abcdefghijklmnopqrst"]


def test_sparsely_labelled_category_benefits_from_previous_classifier(spark):
    rng, texts, label_rows = random.Random(1), [], []
    for seed in range(1200):
        insult = rng.choice(INSULTS) if seed % 2 else ""
        texts.append(f"{generate_text(seed, 30)} {insult}")
        label_rows.append(
            (seed, seed % 2, seed % 2 if seed < 120 and insult != INSULTS[0] else None)
        )
    docs_df = documents(spark, texts)
    labels_df = table(spark, "doc_id bigint, insult int, threat int", label_rows)
    eval_texts = pa.array(
        [f"{generate_text(5000, 30)} {INSULTS[0]}", generate_text(5000, 30)]
    )
    (_, abusive_score), (_, clean_score) = (
        train_chain(docs_df, labels_df, ["insult", "threat"])
        .probabilities(eval_texts)
        .to_pylist()
    )
    (standalone_score,), _ = (
        train_chain(docs_df, labels_df, ["threat"])
        .probabilities(eval_texts)
        .to_pylist()
    )
    assert abusive_score > 0.5 > max(clean_score, standalone_score)


def test_downstream_classifier_trains_on_out_of_fold_probabilities(spark, monkeypatch):
    """Each insult occurs just often enough to be learned, so a fold that holds out any of its texts cannot learn it."""
    fit_calls, fit_model = [], toxicity._fit_model
    monkeypatch.setattr(
        toxicity, "_fit_model", lambda *args: fit_calls.append(args) or fit_model(*args)
    )
    texts = [
        f"{generate_text(seed, 200)} {INSULTS[seed % 20] * (seed < 80)}"
        for seed in range(800)
    ]
    labels_df = table(
        spark,
        "doc_id bigint, insult int",
        [(seed, int(seed < 80)) for seed in range(800)],
    )
    chain = train_chain(
        documents(spark, texts),
        labels_df.withColumn("threat", col("insult")),
        ["insult", "threat"],
    )
    in_sample_scores = np.array(chain.probabilities(pa.array(texts[:80])).to_pylist())[
        :, 0
    ]
    features, is_abusive, _ = fit_calls[-1]
    assert in_sample_scores.min() > 0.5 > features.numbers[is_abusive, -1].max()


def test_held_out_accuracy_on_sample_corpus(spark):
    docs_df, labels_df = (
        read_table(spark, get_sample_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    labels_df = labels_df.withColumn("junk", 1 - col("quality"))
    scored_df = score_toxicity(
        docs_df,
        train_chain(docs_df, labels_df.where("doc_id % 4 > 0"), ["junk", "toxic"]),
    )
    assert "Exchange" not in get_executed_plan(scored_df)
    held_out_df = scored_df.join(labels_df.where("doc_id % 4 = 0"), "doc_id")
    positive_rates = dict(
        collect_sorted_rows(
            held_out_df.groupBy("toxic").agg(expr("avg(int(scores.toxic > 0.5))"))
        )
    )
    assert positive_rates[1] > 0.95 and positive_rates[0] < 0.005


def test_handles_edge_case_rows_and_labels_with_conflicting_columns(spark):
    texts = [
        f"{generate_text(seed, 20 + seed)} {INSULTS[0] * (seed % 3 == 0)}"
        for seed in range(150)
    ]
    label_rows = [
        *((seed, int(seed % 3 == 0)) for seed in range(149)),
        (149, None),
        (0, 0),
        (None, 1),
        (999, 1),
        (150, 1),
    ]
    long_text = generate_text(1, 150_000)
    docs_df = documents(
        spark,
        [
            *texts,
            *EDGE_CASE_TEXTS,
            long_text,
            f"{long_text} {INSULTS[0].upper()}!",
            texts[0],
            texts[1],
        ],
    )
    docs_df = docs_df.withColumns({name: lit(7) for name in ("scores", "labels", "id")})
    chain = train_chain(
        docs_df,
        table(spark, "doc_id bigint, abuse int", label_rows),
        ["abuse"],
        max_rows=140,
    )
    non_toxic_rows = [
        row for row in collect_sorted_rows(docs_df) if "zzult" not in str(row).lower()
    ]
    assert collect_sorted_rows(drop_toxic(docs_df, chain, ["abuse"])) == non_toxic_rows
    scores = [
        row.scores["abuse"]
        for row in score_toxicity(docs_df, chain).orderBy("doc_id").collect()
    ]
    assert scores[150:153] == [0, 0, 0] and scores[-2:] == pytest.approx(scores[:2])
    assert drop_toxic(docs_df, chain, ["abuse"], threshold=0).count() == 3
    with pytest.raises(ValueError, match="threat"):
        drop_toxic(docs_df, chain, ["threat"])


def test_scores_are_zero_without_labels(spark, tmp_path):
    assert toxicity_scores(spark, write_corpus(tmp_path)).collect() == []
    data_dir = write_corpus(tmp_path, documents=[(1, "some text")])
    assert collect_sorted_rows(toxicity_scores(spark, data_dir)) == [
        (1, False, 0.0, 0.0)
    ]


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        collect_sorted_rows(
            bounded_sample(spark.range(5000, numPartitions=num_partitions), 50)
        )
        for num_partitions in (1, 7)
    )
    assert first == second and len(first) == 50
