import hashlib
import struct
import sys

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from hashmark.llm import bpe
from hashmark.llm.perfect_hash import PerfectHash
from hashmark.llm.pre_tokens import SPLIT_PATTERN, PatternSplitter
from hashmark.llm.queries import token_round_trip
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_rows,
    get_sample_dir,
    write_corpus,
)
from tests.support import collect_sorted_rows

TOKENIZER = bpe.Tokenizer.load()
REFERENCE_ENCODING = tiktoken.Encoding(
    "own", pat_str=SPLIT_PATTERN, mergeable_ranks=TOKENIZER.ranks, special_tokens={}
)
SINGLE_BYTES = {bytes([code]): code for code in range(256)}
FRAGMENTS = [
    *"  \n\x1c\x85''stmdrevlSé語🙂1٣.",
    "'s",
    "'t",
    "'re",
    "'ve",
    "'m",
    "'ll",
    "'d",
]


def assert_report_matches(spark, data_dir: str) -> None:
    expected = []
    for doc_id, text in read_rows(data_dir, "documents", "doc_id", "text"):
        ids = REFERENCE_ENCODING.encode_ordinary(text or "")
        payloads = struct.pack(f"<{len(ids)}I", *ids), (text or "").encode()
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(data).hexdigest() for data in payloads))
        )
    assert collect_sorted_rows(token_round_trip(spark, data_dir)) == sorted(expected)


@settings(deadline=None)
@given(
    st.lists(st.binary(max_size=20), min_size=1, unique=True),
    st.lists(st.binary(max_size=20)),
)
def test_perfect_hash_is_minimal_and_detects_unknown_keys(keys, extra_keys):
    table = PerfectHash(pa.array(keys), np.arange(len(keys)))
    assert sorted(table.slots(pa.array(keys))) == list(range(len(keys)))
    probes = keys + extra_keys
    assert table.lookup(pa.array(probes)).tolist() == [
        keys.index(key) if key in keys else -1 for key in probes
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text(" \t\n\r\x1c\x85 　'stlrevaaeé語🙂1٣.!"), max_size=4))
def test_token_ids_match_tiktoken(texts):
    ids = TOKENIZER.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        REFERENCE_ENCODING.encode_ordinary(text) for text in texts
    ]
    assert TOKENIZER.decode(ids).to_pylist() == [text.encode() for text in texts]


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        max_size=4,
    )
)
def test_splitter_matches_regex_splitter(texts):
    texts = pa.array(texts, pa.string())
    actual = TOKENIZER.splitter.split(texts)
    expected = PatternSplitter(SPLIT_PATTERN).split(texts)
    assert actual.pieces.to_pylist() == expected.pieces.to_pylist()
    assert actual.offsets.tolist() == expected.offsets.tolist()


@pytest.mark.parametrize(
    ("pattern", "member"), [(r"\p{L}", "a"), (r"\p{N}", "1"), (r"\s", "\n")]
)
def test_unicode_character_classes_match_tiktoken(pattern, member):
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    ]
    matcher = tiktoken.Encoding(
        "class", pat_str=pattern, mergeable_ranks=SINGLE_BYTES, special_tokens={}
    )
    piece_counts = np.diff(
        TOKENIZER.splitter.split(
            pa.array([member + char for char in characters])
        ).offsets
    )
    same_class_chars = "".join(characters[i] for i in np.flatnonzero(piece_counts == 1))
    assert set(same_class_chars) == set(
        matcher.decode(matcher.encode_ordinary("".join(characters)))
    )


def test_custom_split_pattern():
    pattern = r"(\p{N}{1,3})|\P{N}+"
    texts = ["", "It's 1234567 o'clock", generate_text(5, 40)]
    reference = tiktoken.Encoding(
        "other", pat_str=pattern, mergeable_ranks=TOKENIZER.ranks, special_tokens={}
    )
    ids = bpe.Tokenizer(TOKENIZER.ranks, pattern).encode(pa.array(texts))
    assert ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]


def test_exact_vocabulary_match_is_used_even_if_unreachable_by_merges():
    tokenizer = bpe.Tokenizer(SINGLE_BYTES | {b"abc": 256, b"aa": 257})
    assert tokenizer.encode(pa.array(["abc", "abcd", "aaa"])).to_pylist() == [
        [256],
        [97, 98, 99, 100],
        [257, 97],
    ]


def test_encoding_is_independent_of_previous_batches():
    for text in (generate_text(1, 50), generate_text(1, 80)):
        assert TOKENIZER.encode(pa.array([text])).to_pylist() == [
            REFERENCE_ENCODING.encode_ordinary(text)
        ]


def test_batch_merge_matches_single_merge_across_piece_lengths():
    texts = [
        "a" * 140,
        "ab" * 70,
        "語é" * 30,
        *(generate_text(seed, 80).replace(" ", "") for seed in range(20)),
    ]
    pieces = [text.encode()[:size] for text in texts for size in range(140)]
    merged = TOKENIZER.merger.merge(pa.array(pieces, pa.binary()))
    assert merged.to_pylist() == list(map(TOKENIZER.merger.merge_one, pieces))


def test_vocabulary_without_merges_encodes_to_bytes():
    assert bpe.Tokenizer(SINGLE_BYTES).encode(pa.array(["ab é"])).to_pylist() == [
        list("ab é".encode())
    ]


def test_sample_corpus(spark):
    assert_report_matches(spark, get_sample_dir())


def test_edge_case_long_and_duplicate_texts(spark, tmp_path):
    docs = list(
        enumerate([*EDGE_CASE_TEXTS, "<|endoftext|>", generate_text(3, 150_000)])
    )
    assert_report_matches(spark, write_corpus(tmp_path, documents=docs + docs[:4]))


def test_empty_corpus(spark, tmp_path):
    assert_report_matches(spark, write_corpus(tmp_path))


def test_overwrites_conflicting_columns(spark):
    docs_df = documents(spark, ["Hello", None]).withColumns(
        {"token_ids": lit(1), "decoded": lit(2)}
    )
    decoded_df = bpe.decode(bpe.encode(docs_df, TOKENIZER), TOKENIZER)
    assert collect_sorted_rows(decoded_df) == [
        (0, "Hello", REFERENCE_ENCODING.encode_ordinary("Hello"), b"Hello"),
        (1, None, [], b""),
    ]


def test_round_trip_checksum_detects_invalid_utf8(spark):
    # The second text is intentionally invalid UTF-8.
    docs_df = documents(spark, ["c3a9", "61ff", None]).withColumn(
        "text", unhex("text").cast("string")
    )
    result_df = bpe.encode_with_checksum(docs_df, TOKENIZER).selectExpr(
        "doc_id", "decoded_sha256 = sha2(nvl(text, ''), 256)"
    )
    assert collect_sorted_rows(result_df) == [(0, True), (1, False), (2, True)]


def test_null_lists_unknown_ids_and_incomplete_vocabularies():
    assert TOKENIZER.decode(pa.array([None, []], pa.list_(pa.int32()))).to_pylist() == [
        b"",
        b"",
    ]
    for unknown_id in (None, -1, 10**6):
        with pytest.raises(IndexError):
            TOKENIZER.decode(pa.array([[1, unknown_id]]))
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Tokenizer({b"a": 0})
