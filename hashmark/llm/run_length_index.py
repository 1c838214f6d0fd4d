"""A run-length Burrows-Wheeler transform (BWT) index for computing matching statistics.

The suffix array is sampled only at the two boundaries of each run (Gagie, Navarro and Prezza, 2020), so more
repetitive texts produce a smaller index and need fewer comparisons to compute the statistics.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from hashmark.llm.arrays import find_run_starts
from hashmark.session import pickle_module_by_value

pickle_module_by_value(__name__)

_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2
_SYMBOL_BITS = 9
_MAX_COMPARISON_WIDTH = 1024


class RunLengthIndex:
    """A run-length BWT index of the texts ``data[offsets[i]:offsets[i + 1]]``, each followed by a separator."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.offsets = offsets
        delimited = np.insert(
            data.astype(np.uint16) + _FIRST_BYTE, offsets[1:], _SEPARATOR
        )
        self.symbols = np.append(delimited, np.uint16(_END))
        suffix_array = build_suffix_array(self.symbols)
        bwt = self.symbols[suffix_array - 1]
        run_starts = find_run_starts(bwt)
        self.heads = bwt[run_starts]
        self.lengths = np.diff(run_starts, append=len(bwt))
        self.first_samples, self.last_samples = (
            suffix_array[run_starts],
            suffix_array[run_starts + self.lengths - 1],
        )

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each byte, capped at the end of its text.

        The longest match is with an adjacent suffix in sorted order. Scanning from right to left, a step inside
        a run preserves both neighbors, so both matches grow by one byte and keep their end positions. Only a
        step from a run boundary changes a neighbor, to the sampled boundary of the next run of the same symbol,
        so bytes are compared only there (Boucher et al., "PHONI", 2021).
        """
        size = len(self.symbols)
        run_order = np.argsort(self.heads, kind="stable")
        firsts = (self.first_samples[run_order] - 1) % size
        lasts = (self.last_samples[run_order] - 1) % size
        lcp = self._common_lengths(lasts[:-1], firsts[1:])
        match_ends = np.maximum(
            self._stream(firsts, np.append(0, lcp)),
            self._stream(lasts, np.append(lcp, 0)),
        )
        lengths = (match_ends - np.arange(size, dtype=np.int32))[
            self.symbols >= _FIRST_BYTE
        ]
        text_ends = np.repeat(self.offsets[1:].astype(np.int32), np.diff(self.offsets))
        return np.minimum(lengths, text_ends - np.arange(len(lengths), dtype=np.int32))

    def _stream(self, samples: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Propagate each sampled match's end position leftward, up to the next sample."""
        match_ends = np.full(len(self.symbols), len(self.symbols), np.int32)
        match_ends[samples] = samples + lengths
        return np.minimum.accumulate(match_ends[::-1])[::-1]

    def _common_lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each pair of distinct suffixes, using doubling windows."""
        padded = np.pad(self.symbols, (0, _MAX_COMPARISON_WIDTH))
        lengths = np.zeros(len(left), np.int32)
        active_pairs = np.arange(len(left), dtype=np.int32)
        width = 8
        while len(active_pairs):
            windows = sliding_window_view(padded, width)
            mismatches = windows[left] != windows[right]
            first_mismatch = mismatches.argmax(axis=1)
            all_equal = (first_mismatch == 0) & ~mismatches[:, 0]
            lengths[active_pairs] += np.where(all_equal, width, first_mismatch)
            active_pairs = active_pairs[all_equal]
            left = left[all_equal] + width
            right = right[all_equal] + width
            width = min(2 * width, _MAX_COMPARISON_WIDTH)
        return lengths


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes. ``symbols`` must end in a unique 0."""
    size = len(symbols)
    prefix_length = 63 // _SYMBOL_BITS
    keys = np.zeros(size, np.int64)
    for window in sliding_window_view(np.pad(symbols, (0, prefix_length - 1)), size):
        keys <<= _SYMBOL_BITS
        keys |= window
    suffixes = np.argsort(keys).astype(np.int32)
    keys = keys[suffixes]
    tied = suffixes
    rows = np.arange(size, dtype=np.int32)
    ranks = np.empty(size, np.int32)
    while len(tied):
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[tied] = group_ranks = np.maximum.accumulate(rows * is_boundary[:-1])
        is_tied = ~(is_boundary[:-1] & is_boundary[1:])
        rows, tied = rows[is_tied], tied[is_tied]
        keys = group_ranks[is_tied].astype(np.int64) << 32 | ranks[tied + prefix_length]
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        tied = tied[order]
        prefix_length = 2 * prefix_length
        suffixes[rows] = tied
    return suffixes
