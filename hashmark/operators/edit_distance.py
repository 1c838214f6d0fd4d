"""Exact string similarity join for Levenshtein distances of at most two.

Each string is split into twelve segments. Two edits affect at most two of them, so a string and its misspelling
are equal once those two segments are excluded. A target has one signature, a hash of the remaining segments, for
each pair of excluded segments. A probe has one for each way the edits could have changed those segments' lengths.
Only strings that share a signature, and therefore agree on five sixths of their characters, are compared.

There are too many signatures to shuffle. However, two edits also leave one third of the string unchanged, so
strings are bucketed by their thirds, and signatures are computed and matched within each bucket. Large buckets
are split into blocks, and each probe block is paired with each target block.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    expr,
    greatest,
    levenshtein,
    lit,
    pmod,
    xxhash64,
)

from hashmark.operators.joins import join_lookup, broadcast_if_small
from hashmark.operators.relational import drop_null_keys, literal_rows, union_by_name
from hashmark.scratch import materialize
from hashmark.session import pickle_module_by_value

pickle_module_by_value(__name__)

MAX_EDITS = 2
TEXTS_PER_BLOCK = 2**16
PAIRS_PER_BATCH = 2**20

_NUM_SEGMENTS = 12
# Strings longer than this count proportionally more toward the block size.
_CHARS_PER_STRING = 32
_SHIFTS = range(-MAX_EDITS, MAX_EDITS + 1)
_BUCKET_KEY = ["_length", "_third", "_bucket"]

EditPattern = tuple[int, int, int]


def _build_edit_patterns() -> dict[tuple[int, int, int], list[EditPattern]]:
    """Enumerate the ways two edits can change a target, grouped by the alignment of an unchanged third.

    An alignment is (unchanged third, its offset, total length change). A pattern is (first segment, second segment,
    offset of the segments between them). Two adjacent segments are treated as one that contains both edits.
    """
    patterns = {}
    for first, second in combinations(range(_NUM_SEGMENTS), 2):
        nonadjacent_shifts = [
            (shift, shift + extra_shift)
            for shift, extra_shift in product((-1, 0, 1), repeat=2)
        ]
        third = next(
            third
            for third in (0, 2, 1)
            if third not in (first * 3 // _NUM_SEGMENTS, second * 3 // _NUM_SEGMENTS)
        )
        for shift, length_delta in (
            nonadjacent_shifts if second > first + 1 else product([0], _SHIFTS)
        ):
            patterns.setdefault(
                (third, (0, shift, length_delta)[third], length_delta), []
            ).append((first, second, shift))
    return patterns


_PROBE_EDIT_PATTERNS = _build_edit_patterns()
_TARGET_EDIT_PATTERNS = {
    (third, 0, 0): [
        pattern for pattern in _PROBE_EDIT_PATTERNS[third, 0, 0] if pattern[2] == 0
    ]
    for third in range(3)
}


def find_fuzzy_matches(
    probes: DataFrame,
    probe_col: str,
    targets: DataFrame,
    target_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return distinct string pairs within two edits per group: the group columns, both strings and ``distance``.

    An edit inserts, deletes or replaces one code point. Each probe is replicated to 19 buckets and each target to 3,
    so pass the smaller table as ``probes``. The two string columns must have different names.
    """
    sides = (
        df.select(
            *group_cols, col(text_col).alias("_text"), lit(is_probe).alias("_is_probe")
        )
        for df, text_col, is_probe in (
            (probes, probe_col, True),
            (targets, target_col, False),
        )
    )
    texts = materialize(drop_null_keys(union_by_name(sides), ["_text"]).distinct())
    blocks = _replicate_to_block_pairs(_assign_buckets(texts, group_cols)).groupBy(
        "_block"
    )
    pairs = blocks.applyInArrow(
        _find_block_candidates,
        texts.selectExpr(*group_cols, "_text", "_text AS _target").schema,
    )
    return (
        pairs.toDF(*group_cols, probe_col, target_col)
        .withColumn("distance", levenshtein(probe_col, target_col, MAX_EDITS))
        .where("distance >= 0")
        .distinct()
    )


def _assign_buckets(texts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Assign each string one bucket per alignment, with the ``_length`` of the targets it can match there."""

    def explode_alignments(
        side_filter: str, alignments: Sequence[tuple[int, int, int]]
    ) -> DataFrame:
        records = (
            {"_third": third, "_shift": shift, "_gain": length_delta}
            for third, shift, length_delta in alignments
        )
        return texts.where(side_filter).select(
            "*", literal_rows(records, "_third int, _shift int, _gain int")
        )

    start = "int(_third * _length DIV 3)"
    end = "int((_third + 1) * _length DIV 3)"
    return (
        union_by_name(
            [
                explode_alignments("_is_probe", list(_PROBE_EDIT_PATTERNS)),
                explode_alignments("NOT _is_probe", list(_TARGET_EDIT_PATTERNS)),
            ]
        )
        .withColumn("_length", expr("length(_text) - _gain"))
        .withColumn(
            "_key",
            xxhash64(
                *group_cols,
                expr(f"substring(_text, {start} + _shift + 1, {end} - {start})"),
            ),
        )
        .withColumn("_bucket", pmod("_key", lit(texts.count() // TEXTS_PER_BLOCK + 1)))
    )


def _replicate_to_block_pairs(bucketed: DataFrame) -> DataFrame:
    """Hash-partition each side of a bucket into blocks, and replicate every row to all blocks of the other side."""
    blocks_per_row = (
        greatest(col("_length") / _CHARS_PER_STRING, lit(1)) / TEXTS_PER_BLOCK
    )
    block_counts = bucketed.groupBy(*_BUCKET_KEY).agg(
        ceil(count_if("_is_probe") * blocks_per_row).alias("_probe_blocks"),
        ceil(count_if(~col("_is_probe")) * blocks_per_row).alias("_target_blocks"),
    )
    block_index = "pmod(xxhash64(_text), if(_is_probe, _probe_blocks, _target_blocks))"
    pair_hash = f"hash(_bucket, if(_is_probe, {block_index}, _other), if(_is_probe, _other, {block_index}))"
    # One numeric key sorts faster than five. Colliding blocks have the same length and third, so merging them is safe.
    block_id = f"(_length * 3L + _third) * {2**30} + pmod({pair_hash}, {2**30})"
    return (
        join_lookup(
            bucketed,
            broadcast_if_small(
                block_counts.where("_probe_blocks > 0 AND _target_blocks > 0")
            ),
            _BUCKET_KEY,
            "inner",
        )
        .withColumn(
            "_other",
            expr(
                "explode(sequence(0, if(_is_probe, _target_blocks, _probe_blocks) - 1))"
            ),
        )
        .withColumn("_block", expr(block_id))
        .drop("_bucket", "_other", "_probe_blocks", "_target_blocks")
    )


def _find_block_candidates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the probe-target pairs that share a signature within one block pair."""
    block = pa.Table.from_batches(batches)
    length = block["_length"][0].as_py()
    third = block["_third"][0].as_py()
    is_probe, shifts, length_deltas, keys = (
        block[name].to_numpy() for name in ("_is_probe", "_shift", "_gain", "_key")
    )
    prefix_hashes = _compute_prefix_hashes(block["_text"], length)

    def build_signatures(
        side_mask: np.ndarray,
        edit_patterns: dict[tuple[int, int, int], list[EditPattern]],
    ) -> tuple[np.ndarray, np.ndarray]:
        signatures, row_indices = [], []
        for (unchanged_third, shift, length_delta), patterns in edit_patterns.items():
            if unchanged_third == third:
                rows = np.flatnonzero(
                    side_mask & (shifts == shift) & (length_deltas == length_delta)
                )
                signatures.append(
                    (
                        _compute_signatures(
                            prefix_hashes[:, :, rows], patterns, length_delta
                        )
                        + keys[rows]
                    ).ravel("F")
                )
                row_indices.append(rows.repeat(len(patterns)))
        return np.concatenate(signatures), np.concatenate(row_indices)

    projected = block.select(range(block.column_names.index("_text") + 1))
    for probe_rows, target_rows in _match_signatures(
        *build_signatures(is_probe, _PROBE_EDIT_PATTERNS),
        *build_signatures(~is_probe, _TARGET_EDIT_PATTERNS),
    ):
        batch_size = PAIRS_PER_BATCH // max(length, _CHARS_PER_STRING) + 1
        for offset in range(0, len(probe_rows), batch_size):
            target_texts = block["_text"].take(
                target_rows[offset : offset + batch_size]
            )
            yield from projected.take(
                probe_rows[offset : offset + batch_size]
            ).append_column("_target", target_texts).to_batches()


def _compute_prefix_hashes(texts: pa.ChunkedArray, length: int) -> np.ndarray:
    """Compute prefix hashes, indexed by shift, segment and string, for targets of the given ``length``.

    Each hash is the weighted sum of the code points before the segment. Weights are tied to target positions, so
    a substring has the same hash however the edits shifted it.
    """
    code_points = np.zeros((length + 2 * MAX_EDITS, len(texts)), np.int64)
    code_points[MAX_EDITS:] = (
        texts.to_numpy()
        .astype(f"U{length + MAX_EDITS}")
        .view(np.uint32)
        .reshape(len(texts), -1)
        .T
    )
    weights = np.random.default_rng(0).integers(-(2**63), 2**63, (length, 1))
    bounds = np.arange(_NUM_SEGMENTS + 1) * length // _NUM_SEGMENTS
    hashes = np.zeros((len(_SHIFTS), _NUM_SEGMENTS + 1, len(texts)), np.int64)
    for shift in _SHIFTS:
        weighted = code_points[MAX_EDITS + shift :][:length] * weights
        for segment in range(_NUM_SEGMENTS):
            hashes[shift, segment + 1] = hashes[shift, segment] + weighted[
                bounds[segment] : bounds[segment + 1]
            ].sum(axis=0)
    return hashes


def _compute_signatures(
    prefix_hashes: np.ndarray, patterns: Sequence[EditPattern], length_delta: int
) -> np.ndarray:
    """For each edit pattern and string, hash the characters before, between and after the two excluded segments."""
    first, second, shift = np.array(patterns).T
    middle_hash = prefix_hashes[shift, second] - prefix_hashes[shift, first + 1]
    suffix_hash = (
        prefix_hashes[length_delta, _NUM_SEGMENTS]
        - prefix_hashes[length_delta, second + 1]
    )
    return (
        prefix_hashes[0, first]
        + middle_hash
        + suffix_hash
        + (first * _NUM_SEGMENTS + second)[:, None]
    )


def _match_signatures(
    probe_signatures: np.ndarray,
    probe_rows: np.ndarray,
    target_signatures: np.ndarray,
    target_rows: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of probes and targets with equal signatures, in batches of bounded size."""
    # Most signatures have no match, and filtering them out is cheaper than sorting them.
    candidate_indices = _prefilter_hashes(probe_signatures, target_signatures)
    probe_signatures, probe_rows = (
        probe_signatures[candidate_indices],
        probe_rows[candidate_indices],
    )
    candidate_indices = _prefilter_hashes(target_signatures, probe_signatures)
    candidate_indices = candidate_indices[
        np.argsort(target_signatures[candidate_indices])
    ]
    target_signatures = target_signatures[candidate_indices]
    target_rows = target_rows[candidate_indices]

    starts = np.searchsorted(target_signatures, probe_signatures)
    counts = np.searchsorted(target_signatures, probe_signatures, "right") - starts
    batch_starts = np.flatnonzero(np.diff(np.cumsum(counts) // PAIRS_PER_BATCH)) + 1
    for rows, start, count in zip(
        *(np.split(values, batch_starts) for values in (probe_rows, starts, counts))
    ):
        match_indices = np.arange(count.sum()) + np.repeat(
            start + count - np.cumsum(count), count
        )
        pairs = np.sort(rows.repeat(count) << 32 | target_rows[match_indices])
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        yield pairs >> 32, pairs & 0xFFFFFFFF


def _prefilter_hashes(hashes: np.ndarray, lookup_hashes: np.ndarray) -> np.ndarray:
    """Return the indices of all hashes that occur in ``lookup_hashes``, possibly with a few false positives."""
    bitmap = np.zeros(16 << len(lookup_hashes).bit_length(), bool)
    bitmap[lookup_hashes & len(bitmap) - 1] = True
    return np.flatnonzero(bitmap[hashes & len(bitmap) - 1])
