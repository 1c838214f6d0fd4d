"""Pre-tokenization: split texts into the pre-tokens that byte-level BPE encodes independently.

With the standard pattern, a pre-token boundary depends only on a few neighboring characters. Boundary detection
is therefore vectorized over the whole batch, without a regular expression or a Python object per pre-token.
"""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from hashmark.llm.arrays import binary_array, sizes_to_offsets, to_python_strings
from hashmark.session import pickle_module_by_value

pickle_module_by_value(__name__)

# The pre-tokenizer pattern used to train the published byte-level vocabularies, and its contraction suffixes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _WHITE = range(4)


class PreTokens(NamedTuple):
    """Pre-tokens for a batch of texts, as UTF-8 bytes. Text ``i`` maps to ``pieces[offsets[i]:offsets[i + 1]]``."""

    pieces: pa.Array
    offsets: np.ndarray


class PatternSplitter:
    """Pre-tokenizer for an arbitrary regex pattern."""

    def __init__(self, pattern: str):
        self.pattern = regex.compile(pattern)

    def split(self, texts: pa.Array) -> PreTokens:
        matches = [
            [match[0] for match in self.pattern.finditer(text)]
            for text in to_python_strings(texts)
        ]
        return PreTokens(
            pa.array(matches, pa.list_(pa.binary())).flatten(),
            sizes_to_offsets(list(map(len, matches))),
        )


class StandardSplitter:
    """Vectorized pre-tokenizer for ``SPLIT_PATTERN``. Uses Arrow's Unicode tables to classify letters and numbers."""

    def __init__(self):
        self.classes = _build_character_classes()

    def split(self, texts: pa.Array) -> PreTokens:
        strings = to_python_strings(texts)
        joined = "".join(strings)
        offsets = sizes_to_offsets(list(map(len, strings)))
        boundaries = np.flatnonzero(
            self._cuts(np.frombuffer(joined.encode("utf-32-le"), "<u4"), offsets)
        )
        return PreTokens(
            _split_at_offsets(joined, boundaries), boundaries.searchsorted(offsets)
        )

    def _cuts(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a boolean mask of pre-token start positions, with a final true entry marking the end of the input."""
        classes = self.classes[code_points]
        is_text_start = np.zeros(len(code_points) + 1, bool)
        is_text_start[offsets] = True
        is_boundary = is_text_start.copy()
        is_boundary[1:-1] |= classes[1:] != classes[:-1]

        # Split off the last whitespace character before non-whitespace; a plain space prefixes the next pre-token.
        last_whitespace = np.flatnonzero(
            (classes[:-1] == _WHITE) & (classes[1:] != _WHITE) & ~is_text_start[1:-1]
        )
        is_boundary[last_whitespace] = True
        is_boundary[last_whitespace + 1] = code_points[last_whitespace] != ord(" ")

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
        for suffix in _CONTRACTIONS:
            starts = apostrophes
            for i, letter in enumerate(suffix, 1):
                starts = starts[~is_text_start[starts + i]]
                starts = starts[code_points[starts + i] == ord(letter)]
            is_boundary[starts + 1] = False
            is_boundary[starts + 1 + len(suffix)] = True
        return is_boundary


def get_splitter(pattern: str) -> PatternSplitter | StandardSplitter:
    """Return the fastest splitter that supports ``pattern``."""
    return StandardSplitter() if pattern == SPLIT_PATTERN else PatternSplitter(pattern)


def _build_character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class. Surrogates are treated as the replacement character."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "replace")
    )
    char_array = _split_at_offsets(all_chars, np.arange(len(all_chars) + 1)).cast(
        pa.string()
    )
    classes = np.full(len(all_chars), _OTHER, np.uint8)
    classes[np.asarray(pc.utf8_is_alpha(char_array))] = _LETTER
    classes[np.asarray(pc.utf8_is_numeric(char_array))] = _NUMBER
    classes[[match.start() for match in regex.finditer(r"\s", all_chars)]] = _WHITE
    return classes


def _split_at_offsets(text: str, char_offsets: np.ndarray) -> pa.Array:
    """Return the UTF-8 bytes between each pair of consecutive character offsets."""
    data = text.encode()
    byte_offsets = np.flatnonzero(
        np.frombuffer(data + b"\0", np.uint8) & 0b1100_0000 != 0b1000_0000
    )
    return binary_array(data, byte_offsets[char_offsets])
