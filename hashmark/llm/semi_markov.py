"""A semi-Markov conditional random field (CRF) for entity recognition (Sarawagi and Cohen, 2004).

A segmentation splits a text into entities of up to ``max_tokens`` tokens and single non-entity tokens. Its score
is the sum of the entity scores plus a transition weight for each pair of adjacent entities. Entities are scored
on span-level features, such as their overall shape and check digit, which are unavailable to a token-level
model. Dynamic programming finds the best boundaries and entity types jointly.

Candidates are limited to single-line spans containing a trigger character, so ordinary prose is cheap to process.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from string import digits
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from hashmark.llm.arrays import hash_ranges, mix64, sizes_to_offsets
from hashmark.session import pickle_module_by_value

pickle_module_by_value(__name__)

MAX_TOKENS = 16
TRIGGER_CHARACTERS = digits + "@["

_SPACE, _LETTER, _DIGIT, _MARK = range(4)
_NUM_FEATURE_BUCKETS = 2**18
_STARTS_PER_BATCH = 2**16
_EXAMPLES_PER_BATCH = 24
_LEARNING_RATE = 0.4
# Pad each text with two line breaks so that context features never cross text boundaries.
_TEXT_PADDING = "\n\n"


class Span(NamedTuple):
    """An entity span in code point offsets; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


class Example(NamedTuple):
    """A training example: a short passage with all of its entities labeled."""

    text: str
    spans: Sequence[Span]


class Candidates(NamedTuple):
    """Candidate token spans from ``firsts`` to ``ends`` (exclusive), each with a row of hashed features."""

    firsts: np.ndarray
    ends: np.ndarray
    features: np.ndarray


def _encode_character(char: str) -> int:
    if char.isspace():
        return ord("\n" if char == "\n" else " ")
    return (
        ord(char)
        if char.isascii()
        else 128 + ord(char) % 128 if char.isalpha() else 127
    )


def _classify_character(code: int) -> int:
    char = chr(code)
    return (
        _LETTER
        if code >= 128 or char.isalpha()
        else _DIGIT if char.isdigit() else _MARK * (char != " ")
    )


# Map each code point to one byte, so byte offsets equal code point offsets, and each byte to its character class.
_CHARACTER_CODES = np.array(
    [_encode_character(chr(code)) for code in range(2**16)], np.uint8
)
_CHARACTER_CLASSES = np.array(
    [_classify_character(code) for code in range(256)], np.uint8
)


class Tokens:
    """A batch of texts tokenized into one sequence of letter runs, digit runs and single symbols."""

    def __init__(self, texts: Sequence[str], trigger_chars: str):
        code_points = np.frombuffer(
            _TEXT_PADDING.join(["", *texts, ""]).encode("utf-32-le"), "<u4"
        )
        codes = _CHARACTER_CODES[np.minimum(code_points, len(_CHARACTER_CODES) - 1)]
        classes = _CHARACTER_CLASSES[codes]
        edges = np.flatnonzero(
            np.concatenate(
                [[True], (classes[1:] != classes[:-1]) | (classes[1:] == _MARK), [True]]
            )
        )
        is_token = classes[edges[:-1]] != _SPACE
        self.starts = edges[:-1][is_token]
        self.ends = edges[1:][is_token]
        self.text_starts = sizes_to_offsets(
            [len(text) + len(_TEXT_PADDING) for text in texts]
        ) + len(_TEXT_PADDING)
        trigger_positions = np.flatnonzero(
            np.isin(np.arange(256), list(trigger_chars.encode()))[codes]
        )
        self.cues = np.append(
            np.searchsorted(self.starts, trigger_positions, "right") - 1,
            len(self.starts),
        )

        # A token's outline (coarse shape) is its character class or, for a symbol, the symbol itself.
        # Its shape also encodes a number's length or whether a word is capitalized.
        token_classes = classes[self.starts]
        first_codes = codes[self.starts].astype(np.int64)
        sizes = self.ends - self.starts
        self.is_word = token_classes == _LETTER
        is_number = token_classes == _DIGIT
        self.gaps = np.append(False, self.starts[1:] > self.ends[:-1])
        self.breaks = np.flatnonzero(first_codes == ord("\n"))
        self.outlines = np.where(
            token_classes == _MARK, first_codes + _MARK, token_classes
        )
        shape_details = np.where(
            is_number,
            np.minimum(sizes, 31),
            (first_codes >= ord("A")) & (first_codes <= ord("Z")),
        )
        self.shapes = self.outlines * 32 + shape_details
        lowercase = np.frombuffer(codes.tobytes().lower(), np.uint8)
        self.words = np.where(
            self.is_word,
            hash_ranges(lowercase, self.starts, self.ends).view(np.int64),
            self.shapes,
        )
        self._read_numbers(
            codes[classes == _DIGIT].astype(np.int64) - ord("0"), sizes * is_number
        )

    def _read_numbers(self, values: np.ndarray, digit_counts: np.ndarray) -> None:
        """Flag numbers above 255 and compute Luhn prefix sums from the digit values and per-token digit counts."""
        self.digits_before = sizes_to_offsets(digit_counts)
        first_three = sliding_window_view(np.pad(values, (0, 3)), 3) @ [100, 10, 1]
        self.above_byte = (digit_counts > 3) | (
            (digit_counts == 3) & (first_three[self.digits_before[:-1]] > 255)
        )
        doubled = 2 * values - 9 * (values > 4)
        is_odd = np.arange(len(values)) % 2
        self.luhn_sums = np.stack(
            [
                sizes_to_offsets(np.where(is_odd == parity, doubled, values))
                for parity in (0, 1)
            ]
        )

    def candidates(self, max_tokens: int) -> Iterator[Candidates]:
        """Yield all single-line spans of up to ``max_tokens`` tokens that contain a trigger, in bounded batches."""
        indices = np.arange(len(self.starts))
        next_trigger, next_break = (
            positions[np.searchsorted(positions, indices)]
            for positions in (self.cues, self.breaks)
        )
        candidate_starts = indices[
            next_trigger < np.minimum(next_break, indices + max_tokens)
        ]
        for offset in range(0, len(candidate_starts), _STARTS_PER_BATCH):
            firsts = candidate_starts[offset : offset + _STARTS_PER_BATCH]
            state = np.zeros((6, len(firsts)), np.int64)
            for length in range(1, max_tokens + 1):
                within_line = firsts + length <= next_break[firsts]
                firsts = firsts[within_line]
                state = state[:, within_line]
                lasts = firsts + length - 1
                shape, outline, outline_mask, gap_count, word_count, above_byte = state
                has_gap = self.gaps[lasts] & (length > 1)
                shape[:] = shape * 1_000_003 + 2 * self.shapes[lasts] + has_gap
                outline[:] = outline * 1_000_003 + 2 * self.outlines[lasts] + has_gap
                outline_mask |= 1 << self.outlines[lasts] % 61
                gap_count += has_gap
                word_count += self.is_word[lasts]
                above_byte |= self.above_byte[lasts]
                has_trigger = next_trigger[firsts] <= lasts
                features = self._features(
                    firsts[has_trigger], lasts[has_trigger], *state[:, has_trigger]
                )
                yield Candidates(firsts[has_trigger], lasts[has_trigger] + 1, features)

    def locate(
        self, firsts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token span's text index and its start and end offsets within that text."""
        text_ids = np.searchsorted(self.text_starts, self.starts[firsts], "right") - 1
        return (
            text_ids,
            self.starts[firsts] - self.text_starts[text_ids],
            self.ends[ends - 1] - self.text_starts[text_ids],
        )

    def _features(
        self, firsts: np.ndarray, lasts: np.ndarray, *span_state: np.ndarray
    ) -> np.ndarray:
        shape, outline, outline_mask, gap_count, word_count, above_byte = span_state
        low = self.digits_before[firsts]
        high = self.digits_before[lasts + 1]
        digit_count = np.minimum(high - low, 24)
        passes_luhn = (digit_count >= 12) & (
            (self.luhn_sums[high % 2, high] - self.luhn_sums[high % 2, low]) % 10 == 0
        )
        left = self.outlines[firsts], self.gaps[firsts], self.outlines[firsts - 1]
        right = self.outlines[lasts], self.gaps[lasts + 1], self.outlines[lasts + 1]
        templates = [
            (),
            (shape,),
            (outline, above_byte),
            (outline, digit_count, passes_luhn),
            (digit_count, passes_luhn, word_count > 0),
            (outline_mask, gap_count, above_byte),
            (outline_mask, word_count),
            left,
            right,
            (*left, self.gaps[firsts - 1], self.outlines[firsts - 2]),
            (*right, self.gaps[lasts + 2], self.outlines[lasts + 2]),
            (outline_mask, *left[:2], *right[:2]),
            (self.words[firsts - 1],),
            (self.words[lasts],),
        ]
        hashes = np.empty((len(templates), len(firsts)), np.int64)
        for template_index, (row, parts) in enumerate(zip(hashes, templates)):
            row[:] = 0
            for part in (*parts, template_index + 1):
                row *= 1_000_003
                row += part
        return (mix64(hashes.view(np.uint64)) % _NUM_FEATURE_BUCKETS).astype(np.int32).T


class SemiMarkovCrf:
    """A recognizer for the entity types in ``kinds``. An unfitted model predicts no entities.

    Label 0 is the non-entity label. Its row and column of ``transitions`` stay 0 because each entity type's bias
    term accounts for them.
    """

    def __init__(
        self,
        kinds: Sequence[str],
        max_tokens: int = MAX_TOKENS,
        trigger_chars: str = TRIGGER_CHARACTERS,
    ):
        self.kinds = tuple(kinds)
        self.max_tokens = max_tokens
        self.cues = trigger_chars
        self.weights = np.zeros((_NUM_FEATURE_BUCKETS, len(kinds)), np.float32)
        self.transitions = np.zeros((len(kinds) + 1, len(kinds) + 1))

    def fit(self, examples: Sequence[Example], epochs: int = 4) -> "SemiMarkovCrf":
        """Maximize the likelihood with AdaGrad, skipping examples with an entity that is not a candidate span."""
        rng = np.random.default_rng(0)
        order = rng.permutation(len(examples))
        batches = [
            self._batch(
                [examples[i] for i in order[offset : offset + _EXAMPLES_PER_BATCH]]
            )
            for offset in range(0, len(examples), _EXAMPLES_PER_BATCH)
        ]
        weight_sum_sq = np.full(self.weights.shape, 0.1)
        transition_sum_sq = np.full(self.transitions.shape, 0.1)
        for _ in range(epochs):
            for batch in filter(None, batches):
                buckets, weight_grad, transition_grad = self._gradient(batch)
                weight_sum_sq[buckets] += weight_grad**2
                self.weights[buckets] += (
                    _LEARNING_RATE * weight_grad / np.sqrt(weight_sum_sq[buckets])
                )
                transition_sum_sq += transition_grad**2
                self.transitions[1:, 1:] += (
                    _LEARNING_RATE
                    * (transition_grad / np.sqrt(transition_sum_sq))[1:, 1:]
                )
        return self

    def find(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the entities in each text's highest-scoring segmentation."""
        entities: list[list[Span]] = [[] for _ in texts]
        triggered_indices = [
            i
            for i, text in enumerate(texts)
            if any(trigger in text for trigger in self.cues)
        ]
        tokens = Tokens([texts[i] for i in triggered_indices], self.cues)
        # Prune candidates that can't outscore the non-entity label even with the best transitions on both sides,
        # since they can never improve a segmentation.
        thresholds = (
            -self.transitions.max(axis=0)[1:] - self.transitions.max(axis=1)[1:]
        )
        segments = []
        for firsts, ends, features in tokens.candidates(self.max_tokens):
            scores = self._scores(features)
            rows, kinds = np.nonzero(scores > thresholds)
            segments += zip(
                *(
                    values.tolist()
                    for values in (
                        firsts[rows],
                        ends[rows],
                        kinds + 1,
                        scores[rows, kinds],
                    )
                )
            )
        for first, end, label in viterbi_decode(segments, self.transitions):
            text_id, char_start, char_end = map(int, tokens.locate(first, end))
            entities[triggered_indices[text_id]].append(
                Span(self.kinds[label - 1], char_start, char_end)
            )
        return entities

    def _scores(self, features: np.ndarray) -> np.ndarray:
        return sum(self.weights.take(buckets, axis=0) for buckets in features.T)

    def _batch(self, examples: Sequence[Example]) -> tuple | None:
        """Build a batch of candidate indices (example, token, length), features, gold labels and gold transitions."""
        tokens = Tokens([example.text for example in examples], self.cues)
        candidate_batches = list(tokens.candidates(self.max_tokens))
        if not candidate_batches:
            return None
        firsts, ends, features = map(np.concatenate, zip(*candidate_batches))
        example_ids, char_starts, char_ends = tokens.locate(firsts, ends)
        gold_labels = np.zeros((len(firsts), len(self.kinds)))
        gold_transitions = np.zeros_like(self.transitions)
        is_valid = np.ones(len(firsts), bool)
        for i, example in enumerate(examples):
            spans = sorted(example.spans, key=lambda span: span.start)
            rows = [
                np.flatnonzero(
                    (example_ids == i) & (char_starts == s.start) & (char_ends == s.end)
                )
                for s in spans
            ]
            if not all(map(len, rows)) or any(
                a.end > b.start for a, b in zip(spans, spans[1:])
            ):
                is_valid[example_ids == i] = False
                continue
            previous_end, previous_label = -1, 0
            for span, (row,) in zip(spans, rows):
                label = self.kinds.index(span.kind) + 1
                gold_labels[row, label - 1] = 1
                gold_transitions[previous_label, label] += previous_end == firsts[row]
                previous_end, previous_label = ends[row], label
        positions = (
            firsts - np.searchsorted(tokens.starts, tokens.text_starts)[example_ids]
        )
        indices = (
            example_ids[is_valid],
            positions[is_valid],
            (ends - firsts - 1)[is_valid],
        )
        buckets, features = np.unique(features[is_valid], return_inverse=True)
        return (
            (
                indices,
                buckets,
                features.astype(np.int32),
                gold_labels[is_valid],
                gold_transitions,
            )
            if is_valid.any()
            else None
        )

    def _gradient(self, batch: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the feature buckets and the weight and transition gradients (observed minus expected counts)."""
        indices, buckets, features, gold_labels, gold_transitions = batch
        example_ids, positions, lengths = indices
        shape = (
            example_ids.max() + 1,
            (positions + lengths).max() + 1,
            self.max_tokens,
            len(self.transitions),
        )
        scores = np.full(shape, -np.inf)
        scores[:, :, 0, 0] = 0
        scores[*indices, 1:] = self._scores(buckets[features])
        marginals, expected_transitions = compute_marginals(scores, self.transitions)
        errors = np.repeat(
            gold_labels - marginals[*indices, 1:], features.shape[1], axis=0
        )
        weight_grad = np.column_stack(
            [
                np.bincount(features.ravel(), label_errors, len(buckets))
                for label_errors in errors.T
            ]
        )
        return buckets, weight_grad, gold_transitions - expected_transitions


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute segment marginal probabilities and expected transition counts with the forward-backward algorithm.

    ``scores`` is indexed by example, first token, length minus one, and label.
    """
    num_examples, num_tokens, max_length, num_labels = scores.shape
    logsumexp = np.logaddexp.reduce
    alpha_end, beta_end = np.full(
        (2, num_examples, num_tokens + max_length, num_labels), -np.inf
    )
    alpha_start, beta_start = np.empty((2, num_examples, num_tokens, num_labels))
    alpha_end[:, 0, 0] = beta_end[:, num_tokens] = 0
    for pos in range(num_tokens):
        end_slice = slice(pos + 1, pos + 1 + max_length)
        alpha_start[:, pos] = logsumexp(
            alpha_end[:, pos, :, None] + transitions, axis=1
        )
        alpha_end[:, end_slice] = np.logaddexp(
            alpha_end[:, end_slice], alpha_start[:, pos, None] + scores[:, pos]
        )
    beta_segment = np.empty_like(scores)
    for pos in reversed(range(num_tokens)):
        beta_segment[:, pos] = (
            scores[:, pos] + beta_end[:, pos + 1 : pos + 1 + max_length]
        )
        beta_start[:, pos] = logsumexp(beta_segment[:, pos], axis=1)
        beta_end[:, pos] = logsumexp(transitions + beta_start[:, pos, None], axis=2)
    log_z = beta_end[:, 0, 0, None, None, None]
    transition_probs = np.exp(
        alpha_end[:, :num_tokens, :, None]
        + transitions
        + beta_start[:, :, None]
        - log_z
    )
    return np.exp(alpha_start[:, :, None] + beta_segment - log_z), transition_probs.sum(
        axis=(0, 1)
    )


def viterbi_decode(
    segments: Sequence[tuple], transitions: np.ndarray
) -> list[tuple[int, int, int]]:
    """Return the highest-scoring path through (first, end, label, score) segments as (first, end, label) tuples.

    The Viterbi recursion visits only the token positions where a segment starts or ends. Each path is stored as
    (score, last segment, backpointer).
    """
    segments_by_start = defaultdict(list)
    paths_by_end = defaultdict(dict)
    weights = transitions.tolist()
    for first, *rest in sorted(segments):
        segments_by_start[first].append(rest)
    best_path = (0.0, None, None)
    for pos in sorted({*segments_by_start, *(end for _, end, _, _ in segments)}):
        incoming = {0: best_path, **paths_by_end.pop(pos, {})}
        for end, label, score in segments_by_start.get(pos, ()):
            best_previous = max(
                incoming,
                key=lambda previous: incoming[previous][0] + weights[previous][label],
            )
            path_score = (
                incoming[best_previous][0] + weights[best_previous][label] + score
            )
            if (
                label not in paths_by_end[end]
                or path_score > paths_by_end[end][label][0]
            ):
                paths_by_end[end][label] = (
                    path_score,
                    (pos, end, label),
                    incoming[best_previous],
                )
        best_path = max(incoming.values(), key=lambda path: path[0])
    decoded = []
    while best_path[1]:
        _, segment, best_path = best_path
        decoded.append(segment)
    return decoded[::-1]
