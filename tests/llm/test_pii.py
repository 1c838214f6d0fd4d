"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from hashmark.llm.pii import find_pii, mask_pii, train_from_patterns
from hashmark.llm.pii_patterns import pattern_spans
from hashmark.llm.queries import personal_data_spans
from hashmark.llm.semi_markov import (
    Example,
    SemiMarkovCrf,
    Span,
    viterbi_decode,
    compute_marginals,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_text,
    read_rows,
    get_sample_dir,
    write_corpus,
)
from tests.support import collect_sorted_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [*"a@.-+ (0é", "1.2", "255.", "256", "a@b.c", "4111 1111", "0000", "+1 234"]


def passes_luhn(number: str) -> bool:
    return (
        sum(
            int(digit)
            for digit in number[::-2] + "".join(str(2 * int(d)) for d in number[-2::-2])
        )
        % 10
        == 0
    )


def find_reference_spans(text: str) -> list[tuple]:
    spans = []
    for pii_type, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if (
                pii_type == "email"
                or (pii_type == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (
                    pii_type == "card"
                    and 12 <= len(digits) <= 19
                    and passes_luhn(digits)
                )
                or (pii_type == "phone" and 9 <= len(digits) <= 15)
            ):
                spans.append((pii_type, *match.span()))
    return sorted(spans, key=lambda span: span[1])


def fill_template(template: str, rng: random.Random) -> str:
    """Replace each # with a random digit, each B with a number up to 255 and each W with a word."""
    generators = {
        "#": lambda: rng.randint(1, 9),
        "B": lambda: rng.randrange(256),
        "W": lambda: generate_text(rng.random(), 1),
    }
    return re.sub("[#BW]", lambda match: str(generators[match[0]]()), template).replace(
        "ä", "a"
    )


def card(rng: random.Random) -> str:
    prefix = fill_template("4" + "#" * 14, rng)
    return next(prefix + digit for digit in "0123456789" if passes_luhn(prefix + digit))


def enumerate_segmentations(
    num_tokens: int, max_length: int, num_labels: int, start: int = 0
):
    if start == num_tokens:
        yield []
    for end in range(start + 1, min(num_tokens, start + max_length) + 1):
        for label in range(end - start > 1, num_labels):
            yield from (
                [(start, end, label), *rest]
                for rest in enumerate_segmentations(
                    num_tokens, max_length, num_labels, end
                )
            )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    templates = [
        "W.##@W.test",
        "W@W#.W.test",
        "B.B.B.B",
        "+1 (###) ###-####",
        "version #.#",
        "W##W#",
    ]
    values = [fill_template(template, rng) for template in templates * 150] + [
        card(rng) for _ in range(150)
    ]
    texts = [
        f"{generate_text(i, 6)} {value} {generate_text(-i - 0.5, 6)}."
        for i, value in enumerate(values)
    ]
    return train_from_patterns(documents(spark, texts))


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14))
def test_linear_time_patterns_match_reference_patterns(fragments):
    assert pattern_spans("".join(fragments)) == find_reference_spans("".join(fragments))


@pytest.mark.parametrize("seed", range(8))
def test_marginals_and_viterbi_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(size=(1, 5, 3, 3))
    transitions = np.pad(rng.normal(size=(2, 2)), (1, 0))
    scores[0, :, 0, 0], scores[0, :, 1:, 0] = 0, -np.inf
    paths = list(enumerate_segmentations(5, 3, 3))
    path_transitions = [
        list(zip([0, *(label for *_, label in path)], (label for *_, label in path)))
        for path in paths
    ]
    path_scores = [
        sum(scores[0, start, end - start - 1, label] for start, end, label in path)
        + sum(map(transitions.item, steps))
        for path, steps in zip(paths, path_transitions)
    ]
    expected_marginals = np.zeros_like(scores)
    expected_counts = np.zeros_like(transitions)
    for path, steps, probability in zip(
        paths, path_transitions, np.exp(path_scores) / np.exp(path_scores).sum()
    ):
        for (start, end, label), step in zip(path, steps):
            expected_marginals[0, start, end - start - 1, label] += probability
            expected_counts[step] += probability
    marginals, transition_counts = compute_marginals(scores, transitions)
    assert np.allclose(marginals, expected_marginals) and np.allclose(
        transition_counts, expected_counts
    )

    entities = {
        (a, b, y, scores[0, a, b - a - 1, y]) for path in paths for a, b, y in path if y
    }
    assert viterbi_decode(list(entities), transitions) == [
        span for span in paths[np.argmax(path_scores)] if span[2]
    ]


def test_model_detects_held_out_formats_missed_by_patterns(model):
    rng = random.Random(2)
    templates = {
        "(###) ###-####": "phone",
        "###-###-####": "phone",
        "W.## [at] W [dot] test": "email",
        "B[.]B[.]B[.]B": "ip",
    }
    for template, pii_type in templates.items():
        values = [fill_template(template, rng) for _ in range(50)]
        texts = [
            f"write to {value} {generate_text(9000 + i, 5)}"
            for i, value in enumerate(values)
        ]
        assert not any(map(pattern_spans, texts))
        assert (
            sum(
                spans == [(pii_type, 9, 9 + len(value))]
                for value, spans in zip(values, model.find(texts))
            )
            >= 45
        )


def test_model_has_few_false_positives_on_non_pii_numbers(model):
    rng = random.Random(3)
    templates = [
        "20##-0#-1#",
        "#.#.#",
        "$#,###.##",
        "##:##",
        "19##",
        "[##]",
        "9##.9##.#.#",
        "#W#W##W",
    ]
    templates = [*templates, "## ## ## ## ##", "@W"] * 30
    texts = [
        f"{generate_text(seed, 5)} {fill_template(template, rng)} {generate_text(seed + 1, 5)}"
        for seed, template in enumerate(templates)
    ]
    assert sum(map(bool, model.find(texts))) <= 3


def test_model_learns_custom_pii_types_from_labelled_examples():
    rng = random.Random(4)
    examples = [
        Example(fill_template("W no ###-##-#### W", rng)[-24:].rjust(30), [])
        for _ in range(100)
    ]
    examples = [
        Example(text, [Span("tax id", *re.search(r"\d\S+", text).span())])
        for text, _ in examples
    ]
    examples += [
        Example(fill_template("W no ####-##-## W", rng), []) for _ in range(100)
    ]
    crf = SemiMarkovCrf(["tax id"]).fit(
        [*examples, Example("no cue here", [Span("tax id", 0, 2)])]
    )
    assert crf.find(["é no 123-45-6789 and no 2024-01-02 x", ""]) == [
        [("tax id", 5, 16)],
        [],
    ]


def test_sample_corpus(spark):
    texts = dict(read_rows(get_sample_dir(), "documents", "doc_id", "text"))
    rows = collect_sorted_rows(personal_data_spans(spark, get_sample_dir()))
    assert len(rows) == len(texts)
    for doc_id, *counts, digest, spans, _ in rows:
        expected = find_reference_spans(texts[doc_id])
        serialized_spans = [":".join(map(str, span)) for span in expected]
        assert counts == [
            sum(span[0] == pii_type for span in expected)
            for pii_type in REFERENCE_PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert set(serialized_spans) <= set(spans.split(",")) and bool(spans) == bool(
            serialized_spans
        )
    assert sum(row[-1] for row in rows) >= 0.9 * sum(sum(row[1:5]) for row in rows)


def test_masks_edge_case_long_and_duplicate_texts_with_conflicting_columns(
    spark, model
):
    long_text = f"{generate_text(1, 100_000)} {'9' * 20_000} {'a' * 200_000}"
    cases = {
        "🙂é mail bo.7@ka.test now": "🙂é mail <EMAIL> now",
        "call +1 (212) 555-0187 10.20.30.40 now": "call <PHONE> <IP> now",
        "1.2.3.4@ka.test": "<EMAIL>",
        f"{long_text} or (212) 555-0187 now": f"{long_text} or <PHONE> now",
    }
    texts = [*EDGE_CASE_TEXTS, *cases, *cases]
    docs_df = documents(spark, texts).withColumn("spans", lit(7))
    masked_df = mask_pii(docs_df, model)
    assert collect_sorted_rows(masked_df) == [
        (doc_id, cases.get(text, text), 7) for doc_id, text in enumerate(texts)
    ]
    assert "Exchange" not in get_executed_plan(masked_df)
    spans = [
        list(map(tuple, row.spans))
        for row in find_pii(docs_df, model).orderBy("doc_id").collect()
    ]
    assert spans[:8] == [[]] * 7 + [[("email", 8, 20)]] and spans[9] == [
        ("email", 0, 15),
        ("ip", 0, 7),
    ]


def test_empty_corpus_and_corpus_without_pii(spark, tmp_path):
    assert personal_data_spans(spark, write_corpus(tmp_path)).collect() == []
    actual = collect_sorted_rows(
        personal_data_spans(spark, write_corpus(tmp_path, documents=[(1, None)]))
    )
    assert actual == [(1, 0, 0, 0, 0, hashlib.sha256().hexdigest(), "", 0)]
