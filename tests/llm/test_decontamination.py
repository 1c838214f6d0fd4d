import hashlib
import re
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from hashmark.llm.decontamination import WuManber, drop_contaminated, find_contamination
from hashmark.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_text,
    read_rows,
    get_sample_dir,
    write_corpus,
)
from tests.support import table, collect_sorted_rows

PASSAGE = generate_text(1, 30).split()
BENCHMARK_ITEMS = [
    (2, " ".join(PASSAGE)),
    (10, " ".join(PASSAGE[5:15])),
    (10, " ".join(PASSAGE[5:15])),
    (3, "Short, item!"),
    (4, "ÜNÏ"),
    (5, "one"),
    (6, "?!"),
    (7, None),
    (None, "nameless item"),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    "It says: " + ",\n".join(PASSAGE[3:20]).replace("a", "A"),
    " ".join(PASSAGE[:9]),
    " ".join(PASSAGE[9:12]),
    "short item short_item shortitem, a nameless item",
    f"{generate_text(2, 150_000)} {' '.join(PASSAGE[-10:])}",
]


def tokenize_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def find_contamination_brute_force(
    docs: list[tuple], items: list[tuple]
) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[words[start : start + 10]].add(item_id)
    results = []
    for doc_id, text in docs:
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        results.append((doc_id, len(words), sorted(hit_positions), sorted(matched_ids)))
    return results


def assert_report_matches(spark, data_dir: str) -> None:
    docs = read_rows(data_dir, "documents", "doc_id", "text")
    items = read_rows(data_dir, "benchmark", "item_id", "text")
    expected = []
    for doc_id, num_words, hit_positions, matched_ids in find_contamination_brute_force(
        docs, items
    ):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_ids))).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                num_words,
                len(hit_positions),
                len(matched_ids),
                digest,
                bool(hit_positions),
            )
        )
    assert collect_sorted_rows(benchmark_contamination(spark, data_dir)) == sorted(
        expected
    )


@settings(deadline=None)
@given(st.integers(1, 6), st.integers(0, 700), st.integers(2, 9), st.integers(0, 2**32))
def test_wu_manber_finds_all_matches(pattern_length, num_symbols, alphabet_size, seed):
    rng = np.random.default_rng(seed)
    patterns = np.unique(rng.integers(0, 2, (4, pattern_length), np.uint32), axis=0)
    symbols = rng.integers(0, alphabet_size, num_symbols, np.uint32)
    expected = [
        (start, pattern_id)
        for start in range(num_symbols)
        for pattern_id, pattern in enumerate(patterns.tolist())
        if symbols[start : start + pattern_length].tolist() == pattern
    ]
    assert sorted(zip(*WuManber(patterns).search(symbols))) == expected


def test_sample_corpus(spark):
    assert_report_matches(spark, get_sample_dir())


def test_edge_case_texts_short_items_and_duplicate_rows(spark, tmp_path):
    assert_report_matches(
        spark,
        write_corpus(
            tmp_path,
            documents=[*enumerate(TEXTS), (3, TEXTS[3])],
            benchmark=BENCHMARK_ITEMS,
        ),
    )


def test_empty_tables(spark, tmp_path):
    assert_report_matches(spark, write_corpus(tmp_path, benchmark=BENCHMARK_ITEMS))
    assert_report_matches(
        spark, write_corpus(tmp_path, documents=enumerate(EDGE_CASE_TEXTS))
    )


def test_benchmark_requiring_multiple_passes(spark):
    benchmark_df = table(spark, "item_id bigint, text string", BENCHMARK_ITEMS)
    result_df = find_contamination(
        documents(spark, TEXTS), benchmark_df, bytes_per_pass=200
    ).drop("text")
    assert collect_sorted_rows(result_df) == find_contamination_brute_force(
        list(enumerate(TEXTS)), BENCHMARK_ITEMS
    )


def test_drop_contaminated_preserves_conflicting_columns_and_avoids_shuffle(spark):
    docs_df = documents(spark, TEXTS).withColumns(
        {"hit_words": lit("mine"), "row": lit(None).cast("int")}
    )
    clean_df = drop_contaminated(
        docs_df, table(spark, "item_id bigint, text string", BENCHMARK_ITEMS)
    )
    clean_ids = [
        doc_id
        for doc_id, _, hits, _ in find_contamination_brute_force(
            list(enumerate(TEXTS)), BENCHMARK_ITEMS
        )
        if not hits
    ]
    assert collect_sorted_rows(clean_df) == [
        (doc_id, TEXTS[doc_id], "mine", None) for doc_id in clean_ids
    ]
    assert "Exchange" not in get_executed_plan(clean_df)
