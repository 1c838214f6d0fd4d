"""Vectorized NumPy and Arrow helpers for text batches, avoiding per-byte and per-word Python overhead."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from hashmark.session import pickle_module_by_value

pickle_module_by_value(__name__)

CHUNK_BYTES = 2**19
# 2**64 divided by the golden ratio: an odd constant with well-mixed bits, for order-sensitive hash combining.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15

WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Words of a text batch as byte ranges in ``data``. Text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def map_texts(
    kernel: Callable[..., pa.Array],
    column: Column | str,
    return_type: str,
    *extra_columns: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``kernel`` to a text or list column in chunks sized independently of Spark's batches.

    Values are never split, so a chunk can exceed ``chunk_bytes`` by at most one value. The kernel also receives
    the corresponding rows of ``extra_columns``. The UDF is marked nondeterministic only to prevent Spark from
    evaluating it again for a filter.
    """

    def apply_in_chunks(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for chunk in chunk_slices(columns[0], chunk_bytes):
                yield kernel(*(values[chunk] for values in columns))
        # Workers are reused across tasks and would otherwise retain this memory in later stages.
        pa.default_memory_pool().release_unused()

    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()(
        column, *extra_columns
    )


def chunk_slices(values: pa.Array, chunk_size: int = CHUNK_BYTES) -> list[slice]:
    """Return consecutive slices covering about ``chunk_size`` text bytes or list elements each."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    starts = sizes_to_offsets(length_fn(values).fill_null(0).to_numpy())[:-1]
    return [
        slice(*bounds)
        for bounds in pairwise(
            [*find_run_starts(starts // chunk_size).tolist(), len(values)]
        )
    ]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build a struct array from equal-length columns."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_python_strings(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return [
        text.decode("utf-8", "replace")
        for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ]


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Lowercase ASCII letters and split each text into maximal runs of non-separator bytes."""
    data, offsets = flatten_bytes(texts)
    lowered = data.tobytes().lower()
    in_word = np.frombuffer(
        lowered.translate(bytes(code not in separators for code in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word > continues_word[:-1])
    ends = np.flatnonzero(in_word > continues_word[1:]) + 1
    return Words(
        np.frombuffer(lowered, np.uint8), starts, ends, np.searchsorted(starts, offsets)
    )


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at each byte offset, including one past the end."""
    return np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to uint64 values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each range."""
    windows = uint64_windows(data)
    sizes = ends - starts
    hashes = mix64(
        windows[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    ) + sizes.astype(np.uint64)
    long_ranges = np.flatnonzero(sizes > 8)
    range_ids, block_indices = expand_ranges(
        np.ones(len(long_ranges), np.int64), (sizes[long_ranges] - 1) // 8
    )
    range_ids = long_ranges[range_ids]
    positions = starts[range_ids] + 8 * block_indices
    tail_blocks = (
        windows[positions] & _LOW_BYTE_MASKS[np.minimum(ends[range_ids] - positions, 8)]
    )
    np.add.at(
        hashes, range_ids, mix64(tail_blocks ^ mix64(block_indices.astype(np.uint64)))
    )
    return mix64(hashes)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into parallel arrays of range indices and values."""
    offsets = sizes_to_offsets(sizes)
    return offsets_to_group_ids(offsets), np.arange(offsets[-1]) + np.repeat(
        starts - offsets[:-1], sizes
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the first index and every index where any column changes value."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def collect_distinct_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> pa.Array:
    """Return a sorted list of distinct values for each group. Values must be in [0, 2**31 - 1]."""
    pairs = np.sort(group_ids << 32 | values)
    pairs = pairs[find_run_starts(pairs)]
    return list_array(
        pairs.astype(np.int32), np.searchsorted(pairs >> 32, np.arange(num_groups + 1))
    )
