"""Exact substring deduplication of a corpus using run-length indexes.

A whole corpus is too large for one task to index, so it is partitioned such that identical windows land in the
same index. A window's anchor (minimizer) is the smallest hash among its shorter substrings, so identical windows
have the same anchor, and a run of consecutive windows shares one. A run with a unique anchor is filtered out
without shuffling any text. The remaining runs are extracted and bucketed by anchor alone:

- A rare anchor uses the bucket of one location where it occurs. Adjacent runs are then shuffled together as one
  piece, and a document is indexed with its near-duplicates.
- A frequent anchor gets its own bucket.
- If an anchor is too frequent for one index, its distinct pieces are searched recursively with longer anchors.

Hashes are used only for partitioning. Repeats are detected from the indexes' matching statistics, so the result
is exact.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    inline,
    lit,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)

from hashmark.llm.arrays import (
    HASH_MULTIPLIER,
    binary_array,
    chunk_slices,
    uint64_windows,
    expand_ranges,
    flatten_bytes,
    list_array,
    map_texts,
    mix64,
    sizes_to_offsets,
    struct_array,
)
from hashmark.llm.frames import temp_column_name
from hashmark.llm.run_length_index import RunLengthIndex
from hashmark.operators.joins import join_lookup, broadcast_if_small, fits_broadcast
from hashmark.scratch import materialize
from hashmark.session import pickle_module_by_value

pickle_module_by_value(__name__)

MIN_REPEAT_BYTES = 200
RUNS_PER_ANCHOR = 8192

_SMALL_RUN_COUNT = 64
_BYTES_PER_PLACE = 8192
_INDEX_BYTES = 2**17
_SLACK_DIVISOR = 12


def remove_repeats(
    docs: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    key_col: str = "doc_id",
    text_col: str = "text",
    runs_per_anchor: int = RUNS_PER_ANCHOR,
) -> DataFrame:
    """Add ``removed``, the maximal spans (``start``, ``end``) of repeated UTF-8 bytes, and ``kept``, the other bytes.

    A byte is removed if it lies in a substring of ``length`` bytes that also occurs elsewhere in the input, in
    the same document or another. All occurrences are removed, including overlapping ones. Substrings never cross
    document boundaries. Spans may split a character, so ``kept`` is binary. ``runs_per_anchor`` limits the size
    of each index and does not affect the result.

    Null text is treated as empty, and long texts are not truncated. Rows are identified by ``key_col`` and a
    checksum of the text, so ids may be null or non-unique; a duplicate row counts as a second occurrence of its
    text. Empty input produces empty output. Existing ``removed`` and ``kept`` columns are replaced, and all
    others pass through.
    """
    if length < 1 or runs_per_anchor < 2:
        raise ValueError(
            "need a length of at least one byte, and at least two runs per anchor"
        )
    doc_key = struct(col(key_col).alias("id"), F.hash(text_col).alias("checksum"))
    texts = docs.select(
        doc_key.alias("key"),
        col(text_col).cast("binary").alias("body"),
        lit(False).alias("copied"),
    )
    windows = _find_repeated_windows(texts, length, 2 * length // 3, runs_per_anchor)

    join_key = temp_column_name()
    spans = broadcast_if_small(
        _merge_windows_into_spans(windows, length).withColumnRenamed("key", join_key)
    )
    with_spans = join_lookup(
        docs.withColumn(join_key, doc_key).drop("removed"), spans, [join_key]
    ).drop(join_key)
    with_spans = with_spans.withColumn("removed", coalesce("removed", array()))
    return with_spans.withColumn(
        "kept", map_texts(_remove_spans, text_col, "binary", "removed")
    )


def _find_repeated_windows(
    texts: DataFrame, length: int, slack: int, runs_per_anchor: int
) -> DataFrame:
    """Return the ranges (``key``, ``start``, ``end``) of positions at which a repeated window starts.

    A row flagged ``copied`` represents several identical texts. Anchors are ``slack`` bytes shorter than a window.
    """
    runs = materialize(_find_shared_runs(texts, length, slack, runs_per_anchor))
    pieces = (
        _extract_run_pieces(texts, runs.where("bucket IS NOT NULL"), length)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    schema = f"key {texts.schema['key'].dataType.simpleString()}, start int, end int"
    matches = pieces.mapInArrow(partial(_search_buckets, length=length), schema)
    skewed_runs = runs.where("bucket IS NULL")
    if not skewed_runs.count():
        return matches

    pieces = materialize(
        _extract_run_pieces(texts, skewed_runs, length).withColumn(
            "digest", unhex(sha2("body", 256))
        )
    )
    distinct = pieces.groupBy(col("digest").alias("key"), "body").agg(
        expr("count(*) > 1 OR any(copied) AS copied")
    )
    piece_matches = _find_repeated_windows(
        materialize(distinct), length, slack // _SLACK_DIVISOR, runs_per_anchor
    )
    skewed_matches = join_lookup(
        pieces, piece_matches.withColumnRenamed("key", "digest"), ["digest"], "inner"
    )
    return matches.union(
        skewed_matches.selectExpr("key", "offset + start", "offset + end")
    )


def _find_shared_runs(
    texts: DataFrame, length: int, slack: int, runs_per_anchor: int
) -> DataFrame:
    """Return the runs with a non-unique anchor and their ``bucket``, which is null if the anchor is too frequent."""
    kernel = partial(_compute_anchor_runs, length=length, slack=slack)
    runs_struct = map_texts(
        kernel, "body", "anchors array<long>, edges array<int>"
    ).alias("runs")
    runs = (
        materialize(texts.select("key", "copied", runs_struct))
        .selectExpr(
            "key",
            "copied",
            "runs.edges",
            "posexplode(runs.anchors) AS (number, anchor)",
        )
        .selectExpr(
            "key",
            "copied",
            "anchor",
            "edges[number] AS start",
            "edges[number + 1] AS end",
        )
    )
    anchor_stats = runs.groupBy("anchor").agg(
        count("*").alias("runs"),
        bool_or("copied").alias("copied"),
        expr(f"min(hash(key, start DIV {_BYTES_PER_PLACE})) AS place"),
    )
    is_rare = col("runs") <= min(_SMALL_RUN_COUNT, runs_per_anchor)
    fits_index = col("runs") <= runs_per_anchor
    bucket = (
        when(is_rare, col("place")).when(fits_index, F.hash("anchor")).alias("bucket")
    )
    shared_anchors = anchor_stats.where("runs > 1 OR copied").select("anchor", bucket)
    return join_lookup(runs, shared_anchors, ["anchor"], "inner").select(
        "key", "start", "end", "bucket"
    )


def _extract_run_pieces(texts: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """Extract the bytes covered by the runs as pieces, each with a ``body`` and its ``offset`` in the text."""
    runs_by_key = materialize(
        runs.groupBy("key").agg(
            _collect_sorted_set("start", "end", "bucket").alias("runs")
        )
    )
    if fits_broadcast(runs_by_key.select("key")):
        texts = texts.join(broadcast(runs_by_key.select("key")), "key", "left_semi")
    piece_type = "struct<offset int, bucket int, body binary>"
    pieces = map_texts(
        partial(_slice_pieces, length=length), "body", f"array<{piece_type}>", "runs"
    )
    with_pieces = join_lookup(texts, runs_by_key, ["key"], "inner").withColumn(
        "pieces", pieces
    )
    return with_pieces.select("key", "copied", inline("pieces"))


def _merge_windows_into_spans(windows: DataFrame, length: int) -> DataFrame:
    """Merge each text's overlapping or adjacent windows into maximal byte spans."""
    byte_ranges = windows.withColumn("end", col("end") + (length - 1))
    starts_expr = (
        "filter(covers, (cover, i) -> i = 0 OR cover.start > get(covers, i - 1).end)"
    )
    ends_expr = "filter(covers, (cover, i) -> i = size(covers) - 1 OR cover.end < get(covers, i + 1).start)"
    return (
        byte_ranges.groupBy("key")
        .agg(_collect_sorted_set("start", "end").alias("covers"))
        .selectExpr(
            "key",
            f"zip_with({starts_expr}, {ends_expr}, (a, b) -> struct(a.start AS start, b.end AS end)) AS removed",
        )
    )


def _collect_sorted_set(*columns: str) -> Column:
    return sort_array(collect_set(struct(*columns)))


def _compute_anchor_runs(texts: pa.Array, length: int, slack: int) -> pa.Array:
    """Split each text into runs of at most ``slack + 1`` same-anchor windows; return the anchors and run boundaries."""
    data, offsets = flatten_bytes(texts)
    anchor_bytes = length - slack
    word_bytes = min(8, anchor_bytes)
    ngrams = uint64_windows(data)[: max(0, len(data) - word_bytes + 1)] & (
        2 ** (8 * word_bytes) - 1
    )
    ngrams = mix64(_widen_windows(ngrams, word_bytes, anchor_bytes, _combine_hashes))
    anchors = _widen_windows(ngrams, 1, slack + 1, np.minimum)

    start_limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1 : max(1, len(anchors))] = anchors[1:] != anchors[:-1]
    is_boundary[offsets] = is_boundary[start_limits] = True
    # A run that continues after an occurrence of its anchor leaves the window may contain an internal repeat.
    # Split it in two so that its anchor counts as shared.
    edges = np.flatnonzero(is_boundary)
    recurring_positions = np.flatnonzero(
        (ngrams[: len(anchors)] == anchors) > is_boundary[1 : len(anchors) + 1]
    )
    is_boundary[edges[np.searchsorted(edges, recurring_positions, "right") - 1] + 1] = (
        True
    )

    edges = np.flatnonzero(is_boundary)
    run_indices, steps = expand_ranges(
        np.zeros(len(edges) - 1, np.int64), (np.diff(edges) + slack) // (slack + 1)
    )
    starts = edges[run_indices] + steps * (slack + 1)
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts < start_limits[text_indices]
    starts = starts[in_bounds]
    text_indices = text_indices[in_bounds]
    run_offsets = np.searchsorted(starts, offsets)
    edges = np.insert(
        starts - offsets[text_indices], run_offsets[1:], start_limits - offsets[:-1]
    ).astype(np.int32)
    return struct_array(
        anchors=list_array(anchors[starts].view(np.int64), run_offsets),
        edges=list_array(edges, run_offsets + np.arange(len(run_offsets))),
    )


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left ^ left >> 29) * HASH_MULTIPLIER + right


def _widen_windows(
    values: np.ndarray,
    width: int,
    target_width: int,
    combine: Callable[..., np.ndarray],
) -> np.ndarray:
    """Widen sliding-window aggregates from ``width`` to ``target_width`` positions by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _slice_pieces(texts: pa.Array, runs: pa.Array, length: int) -> pa.Array:
    """Slice the runs out of each text, merging adjacent runs with the same bucket into one piece."""
    data, offsets = flatten_bytes(texts)
    run_offsets = sizes_to_offsets(runs.value_lengths().to_numpy())
    starts, ends, buckets = runs.flatten().flatten()
    can_merge = pc.and_(
        pc.equal(starts[1:], ends[:-1]), pc.equal(buckets[1:], buckets[:-1])
    ).fill_null(False)
    edges = np.union1d(
        run_offsets, np.flatnonzero(~can_merge.to_numpy(zero_copy_only=False)) + 1
    )
    first_runs, last_runs = edges[:-1], edges[1:] - 1
    base = offsets[np.searchsorted(run_offsets, first_runs, "right") - 1]
    ranges = zip(
        (base + starts.to_numpy()[first_runs]).tolist(),
        (base + ends.to_numpy()[last_runs] + length - 1).tolist(),
    )
    buffer = data.tobytes()
    bodies = pa.array([buffer[start:end] for start, end in ranges], pa.binary())
    pieces = struct_array(
        offset=starts.take(first_runs), bucket=buckets.take(first_runs), body=bodies
    )
    return list_array(pieces, np.searchsorted(edges, run_offsets))


def _search_buckets(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Search pieces for repeats, a few complete buckets at a time. The input must be sorted by bucket."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for chunk in chunk_slices(batch["body"], _INDEX_BYTES):
            pieces = batch[chunk]
            buckets = pieces["bucket"].to_numpy()
            last_bucket_start = np.searchsorted(buckets, buckets[-1])
            if last_bucket_start or (
                pending and pending[-1]["bucket"][-1].as_py() != buckets[-1]
            ):
                yield _search_pieces(
                    pa.concat_batches([*pending, pieces[:last_bucket_start]]), length
                )
                pending = []
            pending.append(pieces[last_bucket_start:])
    if pending:
        yield _search_pieces(pa.concat_batches(pending), length)


def _search_pieces(pieces: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return the ranges of positions whose matching statistic is at least ``length``.

    At most two copies of each distinct piece are indexed.
    """
    bodies = pieces["body"].dictionary_encode()
    distinct = bodies.dictionary
    body_indices = bodies.indices.to_numpy()
    is_duplicated = (
        np.bincount(body_indices, 1 + pieces["copied"].to_numpy(zero_copy_only=False))
        > 1
    )
    data, offsets = flatten_bytes(
        pa.concat_arrays([distinct, distinct.filter(is_duplicated)])
    )
    is_repeat = RunLengthIndex(data, offsets).matching_statistics() >= length

    extends_range = np.concatenate([[False], is_repeat[:-1] & is_repeat[1:], [False]])
    extends_range[offsets] = False
    starts = np.flatnonzero(is_repeat > extends_range[:-1])
    ends = np.flatnonzero(is_repeat > extends_range[1:]) + 1
    range_offsets = np.searchsorted(starts, offsets)
    rows, range_indices = expand_ranges(
        range_offsets[body_indices], np.diff(range_offsets)[body_indices]
    )
    shift = (pieces["offset"].to_numpy() - offsets[body_indices])[rows]
    start, end = (
        (edges[range_indices] + shift).astype(np.int32) for edges in (starts, ends)
    )
    return pa.record_batch(
        {"key": pieces["key"].take(rows), "start": start, "end": end}
    )


def _remove_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    span_counts = removed.value_lengths().to_numpy()
    starts, ends = (
        edges.to_numpy() + np.repeat(offsets[:-1], span_counts)
        for edges in removed.flatten().flatten()
    )
    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    return binary_array(
        data[keep_mask],
        offsets - sizes_to_offsets(ends - starts)[sizes_to_offsets(span_counts)],
    )
