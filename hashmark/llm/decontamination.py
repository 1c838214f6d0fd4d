"""Benchmark contamination detection using multi-pattern search (Wu and Manber, 1994).

The alphabet is the benchmark's vocabulary. A shift table over two-word blocks gives the distance the search can
skip without missing the end of a pattern. Where the shift is zero, hashes of the suffix block and the preceding
words select candidate patterns, which are verified word by word. Documents are never shuffled.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_union,
    col,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from hashmark.llm.arrays import (
    HASH_MULTIPLIER,
    NON_ALPHANUMERIC,
    binary_array,
    collect_distinct_by_group,
    expand_ranges,
    list_array,
    map_texts,
    mix64,
    offsets_to_group_ids,
    split_words,
    struct_array,
)
from hashmark.llm.frames import temp_column_name
from hashmark.scratch import materialize
from hashmark.session import pickle_module_by_value

pickle_module_by_value(__name__)

WINDOW_WORDS = 10
BENCHMARK_BYTES_PER_PASS = 8 * 2**20

_BLOCK_WORDS = 2
_LANE_WORDS = 128
_BYTES_PER_ITEM = 16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    text_col: str = "text",
    bytes_per_pass: int = BENCHMARK_BYTES_PER_PASS,
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` and ``item_ids``, describing each document's matches with benchmark items.

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. The patterns are
    all n-grams of ``window`` words in each item (``item_id``, ``text``), or the whole item if it is shorter.
    ``hit_words`` lists the zero-based positions of the document's words covered by any match.

    The benchmark's size is checked before it is sent to the executors. If it exceeds ``bytes_per_pass``, it is split
    into partitions of about that size, each requiring one pass over the documents. The result is the same.

    Null and empty texts have no words, and long texts are not truncated. Duplicate documents are preserved.
    All items matching a window are listed, duplicate items are listed once, and items with a null id contribute only
    to ``hit_words``. An empty benchmark matches nothing, and empty input produces empty output. Existing columns
    with the output names are replaced, and all others are preserved.
    """
    if window < 1:
        raise ValueError(f"a window needs at least one word, not {window}")
    items_df = benchmark.select("item_id", "text").where(col("text").isNotNull())
    total_bytes = items_df.selectExpr(
        f"zeroifnull(sum(octet_length(text) + {_BYTES_PER_ITEM}L))"
    ).first()[0]
    num_passes = max(1, math.ceil(total_bytes / bytes_per_pass))
    id_type = items_df.schema["item_id"].dataType.simpleString()
    temp_col = temp_column_name()
    for pass_index in range(num_passes):
        partition_df = items_df.where(
            pmod(xxhash64("item_id", "text"), lit(num_passes)) == pass_index
        ).distinct()
        search = _BenchmarkSearch(partition_df.toArrow(), window)
        hits = map_texts(
            search.hits,
            text_col,
            f"n_words long, hit_words array<int>, item_ids array<{id_type}>",
        )
        cols = {name: col(temp_col)[name] for name in ("hit_words", "item_ids")}
        if pass_index:
            docs = materialize(docs)
            cols = {
                name: sort_array(array_union(name, new_values))
                for name, new_values in cols.items()
            }
        docs = (
            docs.withColumn(temp_col, hits)
            .withColumns({"n_words": col(temp_col)["n_words"], **cols})
            .drop(temp_col)
        )
    return docs


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows for which :func:`find_contamination` finds no match, with all columns unchanged."""
    packed = docs.select(struct("*").alias("row"))
    return (
        find_contamination(packed, benchmark, window, f"row.{text_col}")
        .where("size(hit_words) = 0")
        .select("row.*")
    )


class WuManber:
    """Multi-pattern matcher for symbol sequences. The rows of ``patterns`` are equal-length patterns."""

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        count, self.length = patterns.shape
        self.block = min(_BLOCK_WORDS, self.length)
        symbols = patterns.ravel()
        ends = np.arange(1, count + 1) * self.length

        max_shift = self.length - self.block + 1
        self.shifts = np.full(
            2 ** max(16, (16 * count).bit_length()),
            max_shift,
            np.min_scalar_type(self.length),
        )
        for shift in reversed(range(max_shift)):
            self.shifts[self._suffix_hash(symbols, ends - shift)] = shift

        keys = self._bucket_keys(symbols, ends)
        self.by_key = np.argsort(keys)
        self.keys = keys[self.by_key]

    def search(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match, including overlapping matches."""
        ends = self._possible_ends(symbols)
        keys = self._bucket_keys(symbols, ends)
        key_starts = np.searchsorted(self.keys, keys)
        end_indices, key_indices = expand_ranges(
            key_starts, np.searchsorted(self.keys, keys, "right") - key_starts
        )
        starts = ends[end_indices] - self.length
        pattern_ids = self.by_key[key_indices]
        is_match = (
            symbols[starts[:, None] + np.arange(self.length)]
            == self.patterns[pattern_ids]
        ).all(axis=1)
        return starts[is_match], pattern_ids[is_match]

    def _possible_ends(self, symbols: np.ndarray) -> np.ndarray:
        """Find candidate end positions by splitting the sequence into lanes and scanning them in lockstep."""
        cursors = np.arange(self.length, len(symbols) + 1, _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, len(symbols) + 1)
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._suffix_hash(symbols, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_bounds = cursors < limits
            cursors = cursors[in_bounds]
            limits = limits[in_bounds]
        return np.concatenate(candidate_ends)

    def _suffix_hash(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _hash_preceding_symbols(symbols, ends, self.block) & (
            len(self.shifts) - 1
        )

    def _bucket_keys(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Build sort keys that bucket patterns by suffix hash and order each bucket by prefix hash."""
        prefix_hash = _hash_preceding_symbols(
            symbols, ends - self.block, self.length - self.block
        )
        return self._suffix_hash(symbols, ends) << 32 | prefix_hash >> 32


class _BenchmarkSearch:
    """Index of benchmark n-grams, with one searcher per length so that short items don't reduce every shift."""

    def __init__(self, items: pa.Table, window: int):
        words, offsets = _tokenize_words(items["text"].combine_chunks())
        self.vocabulary = words.unique()
        self.item_ids = items["item_id"].drop_null().unique().sort()
        item_indices = (
            pc.index_in(items["item_id"], self.item_ids).fill_null(-1).to_numpy()
        )
        symbols = self._symbols(words)
        sizes = np.diff(offsets)
        lengths = np.minimum(sizes, window)

        self.searchers: list[tuple[WuManber, pa.Array]] = []
        for length in np.unique(lengths[lengths > 0]):
            item_rows = np.flatnonzero(lengths == length)
            range_ids, starts = expand_ranges(
                offsets[item_rows], sizes[item_rows] - length + 1
            )
            patterns, inverse = np.unique(
                symbols[starts[:, None] + np.arange(length)],
                axis=0,
                return_inverse=True,
            )
            sources = item_indices[item_rows[range_ids]]
            items_by_pattern = collect_distinct_by_group(
                inverse[sources >= 0], sources[sources >= 0], len(patterns)
            )
            self.searchers.append((WuManber(patterns), items_by_pattern))

    def hits(self, texts: pa.Array) -> pa.Array:
        words, offsets = _tokenize_words(texts)
        symbols = self._symbols(words)
        text_ids = offsets_to_group_ids(offsets)
        is_hit = np.zeros(len(symbols), bool)
        matched_texts = [text_ids[:0]]
        matched_items = [text_ids[:0]]
        for searcher, items_by_pattern in self.searchers:
            starts, pattern_ids = searcher.search(symbols)
            in_one_text = text_ids[starts] == text_ids[starts + searcher.length - 1]
            starts = starts[in_one_text]
            pattern_ids = pattern_ids[in_one_text]
            is_hit[starts[:, None] + np.arange(searcher.length)] = True
            patterns_by_text = collect_distinct_by_group(
                text_ids[starts], pattern_ids, len(texts)
            )
            items = items_by_pattern.take(patterns_by_text.values)
            matched_texts.append(
                patterns_by_text.value_parent_indices()
                .take(items.value_parent_indices())
                .to_numpy()
            )
            matched_items.append(items.flatten().to_numpy())

        items = collect_distinct_by_group(
            np.concatenate(matched_texts), np.concatenate(matched_items), len(texts)
        )
        hit_pos = np.flatnonzero(is_hit)
        return struct_array(
            n_words=np.diff(offsets),
            hit_words=list_array(
                (hit_pos - offsets[text_ids[hit_pos]]).astype(np.int32),
                hit_pos.searchsorted(offsets),
            ),
            item_ids=list_array(
                self.item_ids.take(items.values), items.offsets.to_numpy()
            ),
        )

    def _symbols(self, words: pa.Array) -> np.ndarray:
        """Map words to vocabulary indices. All out-of-vocabulary words share one extra index."""
        return (
            pc.index_in(words, self.vocabulary)
            .fill_null(len(self.vocabulary))
            .to_numpy()
            .view(np.uint32)
        )


def _tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words = split_words(texts, NON_ALPHANUMERIC)
    boundaries = np.append(np.column_stack([words.starts, words.ends]), len(words.data))
    return (
        binary_array(words.data, boundaries).take(2 * np.arange(len(words.starts))),
        words.offsets,
    )


def _hash_preceding_symbols(
    symbols: np.ndarray, ends: np.ndarray, count: int
) -> np.ndarray:
    hashes = np.zeros(len(ends), np.uint64)
    for offset in range(1, count + 1):
        hashes = hashes * HASH_MULTIPLIER + symbols[ends - offset]
    return mix64(hashes)
