"""BPE merging of pre-token bytes into tokens. The lowest-ranked adjacent pair is merged first, leftmost on ties.

A pre-token's parts form a linked list indexed by start offset, and a heap holds the mergeable pairs, so merging
n bytes takes O(n log n) time. Short pre-tokens are vectorized: their heaps share arrays and advance in lockstep.
Long pre-tokens would stall the batch, so they are merged individually, with the same result.
"""

from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hashmark.llm.arrays import flatten_bytes, list_array, sizes_to_offsets
from hashmark.llm.perfect_hash import PerfectHash
from hashmark.session import pickle_module_by_value

pickle_module_by_value(__name__)

_HEAP_WIDTHS = (8, 16, 32, 64)
_LEAVES_PER_BATCH = 2**17
_NO_PART = -1
_NO_PAIR = np.iinfo(np.int64).max


class TournamentHeaps:
    """Min-heaps stored as tournament trees of ``width`` leaves (a power of two). Leaf keys can be updated in place."""

    def __init__(self, keys: np.ndarray, width: int):
        self.levels = [keys]
        for _ in range(width.bit_length() - 1):
            self.levels.append(np.minimum(self.levels[-1][::2], self.levels[-1][1::2]))

    def smallest(self) -> np.ndarray:
        """Return the minimum key of each heap."""
        return self.levels[-1]

    def change(self, leaves: np.ndarray, keys: np.ndarray | int) -> None:
        """Update the keys at ``leaves`` and propagate the new minimums to the roots."""
        self.levels[0][leaves] = keys
        for children, parents in pairwise(self.levels):
            keys = np.minimum(keys, children[leaves ^ 1])
            leaves = leaves >> 1
            parents[leaves] = keys


class BpeMerger:
    """Applies BPE merges. The vocabulary must contain a token for every byte."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.ranks = ranks
        self.byte_ids = np.array([ranks[bytes([code])] for code in range(256)])
        pairs = {
            _pack_pair(ranks[token[:split]], ranks[token[split:]]): rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self.pairs = (
            PerfectHash(pa.array(list(pairs)), np.array(list(pairs.values())))
            if pairs
            else None
        )

    def merge(self, pre_tokens: pa.Array) -> pa.Array:
        """Merge the bytes of each pre-token into a list of token ids."""
        bucket_ids = np.searchsorted(
            _HEAP_WIDTHS, pc.binary_length(pre_tokens), "right"
        )
        results = []
        for bucket_id, width in enumerate(_HEAP_WIDTHS):
            bucket, batch_size = (
                pre_tokens.filter(bucket_ids == bucket_id),
                _LEAVES_PER_BATCH // width,
            )
            results += [
                self._together(bucket[i : i + batch_size], width)
                for i in range(0, len(bucket), batch_size)
            ]
        long_pre_tokens = pre_tokens.filter(bucket_ids == len(_HEAP_WIDTHS)).to_pylist()
        results.append(
            pa.array(map(self.merge_one, long_pre_tokens), pa.list_(pa.int32()))
        )
        return pa.concat_arrays(results).take(
            np.argsort(np.argsort(bucket_ids, kind="stable"))
        )

    def merge_one(self, data: bytes) -> list[int]:
        """Merge one pre-token into token ids. Stale heap entries no longer span two parts and are skipped on pop."""
        get_rank, size = self.ranks.get, len(data)
        tombstone = size + 1
        next_pos = [*range(1, tombstone), tombstone, tombstone]
        prev_pos = [*range(-1, size)]
        heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(data[i : i + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = next_pos[start]
            if next_pos[middle] != end:
                continue
            next_pos[start], next_pos[middle], prev_pos[end] = end, tombstone, start
            if start and (rank := get_rank(data[prev_pos[start] : end])) is not None:
                heappush(heap, (rank, prev_pos[start], end))
            if (
                end < size
                and (rank := get_rank(data[start : next_pos[end]])) is not None
            ):
                heappush(heap, (rank, start, next_pos[end]))
        return [
            get_rank(data[start:end])
            for start, end in enumerate(next_pos)
            if end != tombstone
        ]

    def _together(self, pre_tokens: pa.Array, width: int) -> pa.Array:
        """Merge a batch of pre-tokens shorter than ``width`` bytes. Trailing padding never forms a pair."""
        data, offsets = flatten_bytes(pre_tokens)
        byte_positions = np.flatnonzero(np.arange(width) < np.diff(offsets)[:, None])
        ids = np.full(len(pre_tokens) * width, _NO_PART)
        ids[byte_positions] = self.byte_ids[data]
        next_pos, prev_pos = (np.roll(np.arange(len(ids)), shift) for shift in (-1, 1))
        keys = np.full(len(ids), _NO_PAIR)
        keys[byte_positions] = self._keys(ids, byte_positions, next_pos)
        heaps = TournamentHeaps(keys, width)
        while len(min_keys := heaps.smallest()[heaps.smallest() != _NO_PAIR]):
            starts = min_keys & 0xFFFF_FFFF
            middles = next_pos[starts]
            ends = next_pos[middles]
            ids[starts], ids[middles] = min_keys >> 32, _NO_PART
            next_pos[starts], prev_pos[ends] = ends, starts
            changed = np.concatenate([prev_pos[starts], starts])
            heaps.change(middles, _NO_PAIR)
            heaps.change(changed, self._keys(ids, changed, next_pos))
        is_token = ids != _NO_PART
        return list_array(
            ids[is_token].astype(np.int32),
            sizes_to_offsets(is_token.reshape(-1, width).sum(axis=1)),
        )

    def _keys(
        self, ids: np.ndarray, starts: np.ndarray, next_pos: np.ndarray
    ) -> np.ndarray:
        """Return packed (rank, position) heap keys for the pairs beginning at ``starts``."""
        pairs = pa.array(_pack_pair(ids[starts], ids[next_pos[starts]]))
        ranks = self.pairs.lookup(pairs) if self.pairs else np.full(len(pairs), -1)
        return np.where(ranks < 0, _NO_PAIR, _pack_pair(ranks, starts))


def _pack_pair(high: np.ndarray | int, low: np.ndarray | int) -> np.ndarray | int:
    """Pack two 31-bit integers into one. The result is negative if either input is."""
    return high << 32 | low
