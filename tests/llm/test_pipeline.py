"""End-to-end tests for the corpus pipeline. The toxic text, email address and benchmark item are synthetic."""

from pyspark.sql.functions import lit

import corpus_pipeline
from hashmark.llm import bpe
from hashmark.llm.frames import read_table
from hashmark.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    write_corpus,
)
from tests.support import collect_sorted_rows

BENCHMARK_ITEM = generate_text(500, 25)
CLEAN_TEXTS = [
    *(generate_text(seed, 80) for seed in range(60)),
    *EDGE_CASE_TEXTS,
    generate_text(99, 100_000),
]
INJECTED_DOCS = {
    **{100 + seed: f"{generate_text(100 + seed, 80)} zzult" for seed in range(20)},
    200: replace_random_words(CLEAN_TEXTS[0], 1, 1),
    201: CLEAN_TEXTS[1],
    300: f"{generate_text(300, 40)} {BENCHMARK_ITEM}",
    400: "write to bo.7@ka.test today",
}


def write_synthetic_corpus(output_dir) -> str:
    docs = [
        (doc_id, text, None, "web", None if text is None else len(text))
        for doc_id, text in enumerate(CLEAN_TEXTS)
    ]
    docs += [
        docs[2],
        *(
            (doc_id, text, "en", None, len(text))
            for doc_id, text in INJECTED_DOCS.items()
        ),
    ]
    docs.append((None, "a row without an id"))
    labels = [
        (doc_id, 1, int(doc_id >= 100)) for doc_id in [*range(50), *range(100, 115)]
    ]
    return write_corpus(
        output_dir, documents=docs, labels=labels, benchmark=[(1, BENCHMARK_ITEM)]
    )


def test_each_stage_changes_expected_rows_and_preserves_columns(spark, tmp_path):
    data_dir = write_synthetic_corpus(tmp_path)
    extra_columns = ("scores", "kept", "row", "hit_words", "spans", "decoded")
    docs_df = read_table(spark, data_dir, "documents").withColumns(
        {name: lit(7) for name in extra_columns}
    )
    changed_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        changed_ids.append(
            sorted(row.doc_id for row in input_df.exceptAll(docs_df).collect())
        )
    assert changed_ids == [list(range(100, 120)), [2, 200, 201], [300], [400]]
    encoded_df = corpus_pipeline.tokenize(spark, docs_df, data_dir)
    assert set(
        collect_sorted_rows(encoded_df.select("round_trip", *extra_columns))
    ) == {(True, *[7] * 6)}


def test_tokens_decode_to_cleaned_corpus(spark, tmp_path):
    decoded_df = bpe.decode(
        corpus_pipeline.run(spark, write_synthetic_corpus(tmp_path)),
        bpe.Tokenizer.load(),
    )
    expected = [
        *enumerate((text or "").encode() for text in CLEAN_TEXTS),
        (400, b"write to <EMAIL> today"),
    ]
    assert collect_sorted_rows(decoded_df.select("doc_id", "decoded")) == [
        (None, b"a row without an id"),
        *expected,
    ]


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
