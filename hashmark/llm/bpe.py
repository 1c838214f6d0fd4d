"""Byte-level BPE encoding and decoding with a published vocabulary of ranks.

Text is split into pre-tokens, which are encoded in two steps. Those already in the vocabulary are found by a
minimal perfect hash lookup. The rest go through BPE merging, using a linked list of bytes and a heap of adjacent
pairs, which takes O(n log n) time for a pre-token of n bytes. No shuffle is required.
"""

import base64
import hashlib
import os
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hashmark.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    map_texts,
    sizes_to_offsets,
    struct_array,
)
from hashmark.llm.frames import with_struct_fields
from hashmark.llm.merges import BpeMerger
from hashmark.llm.perfect_hash import PerfectHash
from hashmark.llm.pre_tokens import SPLIT_PATTERN, get_splitter
from hashmark.session import pickle_module_by_value

pickle_module_by_value(__name__)

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# Larger chunks deduplicate more pre-tokens but use more memory.
_CHUNK_BYTES = 2**20


class Tokenizer:
    """A byte-level BPE tokenizer. Token ids are also merge ranks: lower ids are merged first."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([code]) not in ranks for code in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = dict(ranks)
        self.splitter = get_splitter(pattern)
        self.whole_tokens = PerfectHash(
            pa.array(list(ranks), pa.binary()), np.array(list(ranks.values()))
        )
        self.merger = BpeMerger(self.ranks)
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 1)],
            pa.binary(),
        )

    @classmethod
    def load(
        cls, filename: str = MULTILINGUAL_RANKS, directory: str | None = None
    ) -> "Tokenizer":
        """Load a file with one base64 token and its rank per line. ``directory`` defaults to ``TOKENIZER_DIR``."""
        lines = (
            Path(directory or os.environ["TOKENIZER_DIR"], filename)
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in (line.split() for line in lines if line)
            }
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids. Duplicate pre-tokens in a batch are encoded only once."""
        pre_tokens, offsets = self.splitter.split(texts)
        dict_encoded = pre_tokens.dictionary_encode()
        ids = self._resolve(dict_encoded.dictionary).take(dict_encoded.indices)
        return list_array(ids.values, ids.offsets.to_numpy()[offsets])

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        tokens = self.tokens.take(ids.flatten())
        if tokens.null_count:
            raise IndexError("a token id is null or not in the vocabulary")
        data, offsets = flatten_bytes(tokens)
        return binary_array(
            data, offsets[sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())]
        )

    def _resolve(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the token ids of each pre-token by perfect hash lookup, falling back to BPE merging."""
        lookup_ids = self.whole_tokens.lookup(pre_tokens)
        needs_merge = lookup_ids < 0
        merged_ids = self.merger.merge(pre_tokens.filter(needs_merge))
        sizes = np.ones(len(pre_tokens), np.int64)
        sizes[needs_merge] = merged_ids.value_lengths()
        ids = np.repeat(lookup_ids.astype(np.int32), sizes)
        ids[ids < 0] = merged_ids.flatten()
        return list_array(ids, sizes_to_offsets(sizes))


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    text_col: str = "text",
    output_col: str = "token_ids",
) -> DataFrame:
    """Add the token ids of each full text as ``output_col``. Text is never interpreted as a special token.

    Null and empty texts produce empty lists. Rows are encoded independently, including duplicates, and empty
    input produces empty output. An existing ``output_col`` is replaced and all other columns are preserved.
    """
    return docs.withColumn(
        output_col,
        map_texts(tokenizer.encode, text_col, "array<int>", chunk_bytes=_CHUNK_BYTES),
    )


def encode_with_checksum(
    docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text"
) -> DataFrame:
    """Add ``token_ids`` as in :func:`encode`, plus ``decoded_sha256``, the digest of the decoded bytes.

    The digest differs from that of the input only if the text is invalid UTF-8 or the split pattern skips characters.
    """

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in tokenizer.decode(ids).to_pylist()
        ]
        return struct_array(token_ids=ids, decoded_sha256=pa.array(digests))

    results = map_texts(
        round_trip,
        text_col,
        "token_ids array<int>, decoded_sha256 string",
        chunk_bytes=_CHUNK_BYTES,
    )
    return with_struct_fields(docs, results, ["token_ids", "decoded_sha256"])


def decode(
    df: DataFrame,
    tokenizer: Tokenizer,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add the decoded bytes as ``output_col``. Decoding a slice of a text's ids may split a multibyte character.

    Null and empty lists decode to empty bytes, and an out-of-vocabulary id raises an error. Rows and columns are
    handled as in :func:`encode`.
    """
    return df.withColumn(output_col, map_texts(tokenizer.decode, ids_col, "binary"))
