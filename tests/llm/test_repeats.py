import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from hashmark.llm.arrays import flatten_bytes
from hashmark.llm.queries import repeated_passages
from hashmark.llm.repeats import remove_repeats
from hashmark.llm.run_length_index import RunLengthIndex
from hashmark.session import session_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    read_rows,
    get_sample_dir,
    write_corpus,
)
from tests.support import FORCE_SHUFFLE_CONF, collect_sorted_rows

SMALL_TEXT = st.lists(
    st.sampled_from([b"a", b"b", b"\0", b"abab" * 3]), max_size=12
).map(b"".join)


def find_repeats_brute_force(
    texts: list[str | None], length: int
) -> list[tuple[list[dict], bytes]]:
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + length]
        for data in encoded_texts
        for i in range(len(data) - length + 1)
    )
    results = []
    for data in encoded_texts:
        mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                mask[i : i + length] = b"x" * length
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", mask)
        ]
        results.append(
            (
                spans,
                bytes(byte for byte, is_repeated in zip(data, mask) if not is_repeated),
            )
        )
    return results


def assert_report_matches(spark, data_dir: str) -> None:
    docs = read_rows(data_dir, "documents", "doc_id", "text")
    expected = []
    for (doc_id, text), (spans, deduplicated) in zip(
        docs, find_repeats_brute_force([text for _, text in docs], 200)
    ):
        size = len((text or "").encode())
        expected.append(
            (
                doc_id,
                size,
                size - len(deduplicated),
                len(spans),
                hashlib.sha256(deduplicated).hexdigest(),
            )
        )
    assert Counter(collect_sorted_rows(repeated_passages(spark, data_dir))) == Counter(
        expected
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(SMALL_TEXT, max_size=4))
def test_bwt_and_matching_statistics_match_brute_force(texts):
    index = RunLengthIndex(*flatten_bytes(pa.array(texts, pa.binary())))
    symbols = index.symbols.tolist()
    expected_bwt = [
        symbols[start - 1]
        for start in sorted(range(len(symbols)), key=lambda start: symbols[start:])
    ]
    assert np.repeat(index.heads, index.lengths).tolist() == expected_bwt

    counts = Counter(
        text[start:end]
        for text in texts
        for end in range(len(text) + 1)
        for start in range(end)
    )
    suffixes = [text[start:] for text in texts for start in range(len(text))]
    match_lengths = [
        sum(counts[suffix[: end + 1]] > 1 for end in range(len(suffix)))
        for suffix in suffixes
    ]
    assert index.matching_statistics().tolist() == match_lengths


def test_near_duplicates_add_few_bwt_runs():
    texts = [
        replace_random_words(generate_text(1, 1000), seed, 1) for seed in range(50)
    ]
    single_doc_index, corpus_index = (
        RunLengthIndex(*flatten_bytes(pa.array(batch))) for batch in (texts[:1], texts)
    )
    assert len(corpus_index.heads) < 1.3 * len(single_doc_index.heads)


def test_sample_corpus_matches_brute_force(spark):
    assert_report_matches(spark, get_sample_dir())


def test_handles_edge_case_texts_duplicate_rows_and_boundary_lengths(spark, tmp_path):
    hex_strings = [random.Random(seed).randbytes(150).hex() for seed in range(5)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{sep}{hex_strings[0][:200]}{sep}{hex_strings[1][:199]}{sep}"
            for sep in "<>"
        ),
        hex_strings[2][:150],
        hex_strings[2][150:],
        hex_strings[2],
        "b" * 200,
        "c" * 201,
        "語 " * 70,
        f"{hex_strings[3]} {generate_text(1, 120_000)} {hex_strings[3]}",
    ]
    docs = [
        *enumerate(texts),
        (50, hex_strings[4]),
        (50, hex_strings[4]),
        (50, generate_text(2, 90)),
        (None, "é" + hex_strings[4]),
        (None, ""),
    ]
    assert_report_matches(spark, write_corpus(tmp_path, documents=docs))


@pytest.mark.parametrize("length", [9, 200])
def test_handles_skewed_anchors(spark, length):
    rng = random.Random(length)
    passage = generate_text(7, 60)
    line = generate_text(8, 20)
    texts = [
        f"{generate_text(100 + seed, 30)} {rng.choice([passage, line])} {generate_text(200 + seed, 30)}"
        for seed in range(40)
    ]
    texts += [
        "".join(rng.choices("abc", k=rng.randint(1, 40))) * rng.randint(1, 12)
        for _ in range(40)
    ]
    conflicting_columns = ("key", "removed", "kept", "start", "_lookup_0")
    docs_df = documents(spark, texts).withColumns(
        dict.fromkeys(conflicting_columns, lit(7))
    )
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        deduplicated_df = remove_repeats(docs_df, length, runs_per_anchor=4)
        actual = collect_sorted_rows(
            deduplicated_df.select("doc_id", "key", "start", "removed", "kept")
        )
    assert actual == [
        (doc_id, 7, 7, *result)
        for doc_id, result in enumerate(find_repeats_brute_force(texts, length))
    ]


def test_handles_empty_corpus(spark, tmp_path):
    assert_report_matches(spark, write_corpus(tmp_path))
