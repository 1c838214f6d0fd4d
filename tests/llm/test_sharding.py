import zlib
from collections import Counter

import numpy as np
import pytest

from hashmark.llm.__main__ import main
from hashmark.llm.queries import shard_manifest
from hashmark.llm.sharding import assign_shards, assign_slots, jump_hash, write_shards
from hashmark.session import session_settings
from tests.llm.corpus import EDGE_CASE_TEXTS, write_corpus
from tests.support import FORCE_SHUFFLE_CONF, table, collect_sorted_rows


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 2, 16, 1000, 2**31 - 1])
def test_jump_hash_matches_reference_implementation(shards):
    keys = [*range(200), 2**63, 2**64 - 1]
    assert jump_hash(np.array(keys, np.uint64), shards).tolist() == [
        reference_jump_hash(key, shards) for key in keys
    ]


def test_resharding_moves_minimal_keys_and_only_to_new_shards():
    keys = np.arange(200_000, dtype=np.uint64)
    before = jump_hash(keys, 16)
    after = jump_hash(keys, 20)
    assert np.bincount(before) == pytest.approx(len(keys) / 16, rel=0.03)
    assert (after[before != after] >= 16).all()
    assert (before != after).mean() == pytest.approx(4 / 20, rel=0.03)


def test_manifest_has_sizes_checksums_and_contiguous_slots(spark, tmp_path):
    docs = [
        (7 * i - 300, EDGE_CASE_TEXTS[i % len(EDGE_CASE_TEXTS)]) for i in range(300)
    ]
    expected, shard_counts = [], Counter()
    for doc_id, text in docs:
        data = (text or "").encode()
        shard = reference_jump_hash(doc_id, 16)
        assignment = (shard, shard_counts[shard], reference_jump_hash(doc_id, 17))
        expected.append((doc_id, len(data) + 1, zlib.crc32(data), "key", *assignment))
        shard_counts[shard] += 1
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        assert (
            collect_sorted_rows(
                shard_manifest(spark, write_corpus(tmp_path, documents=docs))
            )
            == expected
        )


def test_handles_null_and_duplicate_string_keys_with_conflicting_columns(spark):
    keys = ["hot"] * 60 + [None] * 3 + [f"key {i}" for i in range(40)]
    df = table(
        spark,
        "key string, shard string, slot string, _slice int, row int",
        [(k, "", "", 1, 2) for k in keys],
    )
    sharded_rows = assign_slots(assign_shards(df, "key", 4), "key").collect()
    assert Counter(
        (row.key, row["_slice"], row.row) for row in sharded_rows
    ) == Counter((key, 1, 2) for key in keys)
    assert {row.shard for row in sharded_rows if row.key is None} == {0}
    assert len({row.shard for row in sharded_rows if row.key == "hot"}) == 1
    for shard in range(4):
        slots = sorted(row.slot for row in sharded_rows if row.shard == shard)
        assert slots and slots == list(range(len(slots)))


def test_written_shards_match_cli_manifest(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, documents=[(doc_id, "text") for doc_id in range(50)]
    )
    write_shards(
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        "doc_id",
        16,
        f"{data_dir}/shards",
    )
    main(["shard_manifest", data_dir, "--output", f"{data_dir}/manifest"])
    shards_df, manifest_df = (
        spark.read.parquet(f"{data_dir}/{name}") for name in ("shards", "manifest")
    )
    assert collect_sorted_rows(
        shards_df.select("doc_id", "shard")
    ) == collect_sorted_rows(manifest_df.select("doc_id", "shard"))


def test_handles_empty_corpus_and_rejects_zero_shards(spark, tmp_path):
    assert shard_manifest(spark, write_corpus(tmp_path)).collect() == []
    with pytest.raises(ValueError, match="number of shards"):
        assign_shards(spark.range(1), "id", 0)
