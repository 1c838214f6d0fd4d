"""MinHash signatures of word shingles, and a similarity join within a block of documents."""

import hashlib
import math
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from hashmark.llm.arrays import (
    HASH_MULTIPLIER,
    WHITESPACE,
    expand_ranges,
    flatten_bytes,
    hash_ranges,
    list_array,
    mix64,
    split_words,
    struct_array,
)
from hashmark.session import pickle_module_by_value

pickle_module_by_value(__name__)

SKETCH_TYPE = "digest binary, size long, signature array<long>"

_SHINGLES_PER_BATCH = 512


class MinHash:
    """Sketches documents to find near-duplicates: shingle sets with a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, with ASCII letters lowercased. A shingle set holds the 64-bit hashes of a
    document's distinct n-grams of ``shingle_words`` words. In shorter documents, all words form a single shingle.

    Two signatures match in a coordinate with probability equal to the similarity. ``matches`` is the largest required
    number of matching coordinates for which the false negative rate at the threshold is at most ``max_miss_rate``.
    """

    def __init__(
        self,
        threshold: float = 0.8,
        shingle_words: int = 5,
        coordinates: int = 128,
        max_miss_rate: float = 1e-9,
    ):
        self.threshold = Fraction(threshold).limit_denominator()
        self.shingle_words = shingle_words
        self.coordinates = coordinates
        binomial_pmf = (
            math.comb(coordinates, k)
            * threshold**k
            * (1 - threshold) ** (coordinates - k)
            for k in range(coordinates)
        )
        self.matches = sum(
            miss_rate <= max_miss_rate for miss_rate in accumulate(binomial_pmf)
        )
        if not 0 < threshold <= 1 or shingle_words < 1 or not self.matches:
            raise ValueError(
                "need a threshold in (0, 1], a word per shingle, and enough coordinates for the threshold"
            )
        self.multipliers = (
            mix64(np.arange(1, coordinates + 1, dtype=np.uint64))[:, None] | 1
        )

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return the 128-bit digest, size and MinHash signature of each text's shingle set."""
        return struct_array(**self._summaries(self._sets(texts)))

    def sketch_with_set(self, texts: pa.Array) -> pa.Array:
        """Return the sketch plus a ``shingles`` field holding the full shingle set as packed bytes."""
        sets = self._sets(texts)
        return struct_array(
            **self._summaries(sets),
            shingles=pa.array([s.tobytes() for s in sets], pa.binary())
        )

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = split_words(texts, WHITESPACE)
        padding = self.shingle_words - 1
        # Zero padding stops shingles from spanning texts and completes the single shingle of a short text.
        padded = np.insert(
            hash_ranges(words.data, words.starts, words.ends),
            np.repeat(words.offsets[1:], padding),
            0,
        )
        shingles = np.zeros(len(padded) - padding, np.uint64)
        for offset in range(self.shingle_words):
            shingles = (
                shingles * HASH_MULTIPLIER + padded[offset : offset + len(shingles)]
            )
        shingles, sets = mix64(shingles), []
        for text_index, (word_start, word_end) in enumerate(
            pairwise(words.offsets.tolist())
        ):
            start = word_start + text_index * padding
            sorted_hashes = np.sort(
                shingles[
                    start : start
                    + max(word_end - word_start - padding, word_end > word_start)
                ]
            )
            sets.append(
                np.append(
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                )
            )
        return sets

    def _summaries(self, sets: list[np.ndarray]) -> dict[str, pa.Array]:
        min_hashes = np.full((len(sets), self.coordinates), np.iinfo(np.uint64).max)
        for row, shingles in zip(min_hashes, sets):
            for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
                np.minimum(
                    row,
                    (
                        self.multipliers * shingles[start : start + _SHINGLES_PER_BATCH]
                    ).min(axis=1),
                    out=row,
                )
        # Pack each hash and its coordinate into one integer to use as a posting list key.
        posting_keys = min_hashes.view(np.int64) * self.coordinates + np.arange(
            self.coordinates
        )
        return {
            "digest": pa.array(
                [
                    hashlib.blake2b(shingles, digest_size=16).digest()
                    for shingles in sets
                ],
                pa.binary(),
            ),
            "size": pa.array(map(len, sets), pa.int64()),
            "signature": list_array(
                posting_keys.ravel(), self.coordinates * np.arange(len(sets) + 1)
            ),
        }


class BlockJoin:
    """Similarity join over one block of documents, using posting lists keyed by signature coordinate and value.

    A candidate must appear in ``matches`` of a document's posting lists, and so in at least one outside the
    ``matches - 1`` longest. Only that prefix of short lists is merged. Long lists are not scanned: membership is
    checked directly against each candidate's signature (Sarawagi and Kirpal, 2004; Li, Lu and Lu, 2008).
    """

    def __init__(self, minhash: MinHash, signatures: pa.Array, shingle_sets: pa.Array):
        self.minhash = minhash
        self.signatures = (
            signatures.flatten()
            .to_numpy()
            .reshape(len(signatures), minhash.coordinates)
        )
        order = np.argsort(self.signatures, axis=None)
        self.keys = self.signatures.ravel()[order]
        self.posted = order // minhash.coordinates
        data, offsets = flatten_bytes(shingle_sets)
        distinct_shingles, self.shingles = np.unique(
            data.view(np.uint64), return_inverse=True
        )
        self.offsets = offsets // 8
        self.sizes = np.diff(offsets) // 8
        self._marked = np.zeros(len(distinct_shingles), bool)

    def merge_groups(
        self, group_ids: np.ndarray, num_probes: int, first_candidate: int
    ) -> np.ndarray:
        """Group each of the first ``num_probes`` documents with later near-duplicates from ``first_candidate`` on.

        ``group_ids`` holds the current group assignments, and merged groups take the smallest of their ids.
        Documents already in the same group are never compared.
        """
        group_ids = group_ids.copy()
        for probe in range(num_probes):
            eligible = group_ids != group_ids[probe]
            eligible[: max(probe, first_candidate)] = False
            candidates = self.colliding(probe, eligible) if eligible.any() else []
            batch_size = 1
            while len(candidates):
                matched = np.append(
                    candidates[:batch_size][
                        self.similar(probe, candidates[:batch_size])
                    ],
                    probe,
                )
                if len(matched) > 1:
                    group_ids[np.isin(group_ids, group_ids[matched])] = group_ids[
                        matched
                    ].min()
                candidates = candidates[batch_size:][
                    group_ids[candidates[batch_size:]] != group_ids[probe]
                ]
                batch_size *= 8
        return group_ids

    def colliding(self, probe: int, eligible: np.ndarray) -> np.ndarray:
        """Return the ``eligible`` documents that share enough posting lists with ``probe``, by descending overlap."""
        signature = self.signatures[probe]
        starts = np.searchsorted(self.keys, signature)
        lengths = np.searchsorted(self.keys, signature, "right") - starts
        prefix, suffix = np.split(
            np.argsort(lengths), [len(signature) - self.minhash.matches + 1]
        )
        counts = np.bincount(
            self.posted[expand_ranges(starts[prefix], lengths[prefix])[1]],
            minlength=len(eligible),
        )
        candidates = np.flatnonzero(eligible & (counts > 0))
        counts = counts[candidates] + (self.signatures[candidates] == signature)[
            :, suffix
        ].sum(axis=1)
        return candidates[
            np.argsort(-counts)[: np.count_nonzero(counts >= self.minhash.matches)]
        ]

    def similar(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of the candidates whose exact Jaccard similarity with ``probe`` meets the threshold."""
        probe_shingles = self.shingles[self.offsets[probe] : self.offsets[probe + 1]]
        candidate_indices, positions = expand_ranges(
            self.offsets[candidates], self.sizes[candidates]
        )
        self._marked[probe_shingles] = True
        intersection = np.bincount(
            candidate_indices[self._marked[self.shingles[positions]]],
            minlength=len(candidates),
        )
        self._marked[probe_shingles] = False
        union = len(probe_shingles) + self.sizes[candidates] - intersection
        threshold = self.minhash.threshold
        return intersection * threshold.denominator >= union * threshold.numerator
