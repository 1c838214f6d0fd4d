"""PII detection and masking using validated regex patterns, plus a semi-Markov model for what they miss.

The model can be trained on any labeled passages. Without labels, :func:`train_from_patterns` weakly labels the
corpus with the patterns and augments the matches with formats that the patterns don't cover. The model then
detects obfuscated addresses, and phone numbers that lack a country code or are adjacent to other numbers.
Inference does not require a shuffle.
"""

import random
import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline

from hashmark.llm.arrays import map_texts, to_python_strings, struct_array
from hashmark.llm.frames import bounded_sample, with_struct_fields
from hashmark.llm.pii_patterns import (
    KINDS,
    is_valid,
    find_pattern_matches,
    pattern_spans,
)
from hashmark.llm.semi_markov import TRIGGER_CHARACTERS, Example, SemiMarkovCrf, Span
from hashmark.scratch import materialize
from hashmark.session import pickle_module_by_value

pickle_module_by_value(__name__)

PASSAGES_PER_KIND = 120

# Alternative formats for each PII kind. In a number format, each # is a placeholder for one digit.
_OBFUSCATIONS = {
    "email": [
        {"@": " [at] "},
        {"@": "[at]"},
        {"@": " @ "},
        {"@": " [at] ", ".": " [dot] "},
    ],
    "ip": [{".": "[.]"}, {".": "(.)"}],
}
_NUMBER_FORMATS = {
    "phone": ["(###) ###-####", "###-###-####", "###.###.####", "#-###-###-####"],
    "card": [
        "####.####.####.####",
        "####/####/####/####",
        "#### #### #### ####",
        "####-####-####-####",
    ],
}
# Non-PII numbers: dates, times, amounts, versions, ranges and lists.
_HARD_NEGATIVE_FORMATS = [
    "####-##-##",
    "##.##.####",
    "##/##/####",
    "##:##:##",
    "#,###,###.##",
    "#.##.#",
    "####-####",
    "### ### ####",
]
_WRAPPER_TEMPLATES = ["{}", "{}", "[{}]", "({})", "${}", "{}%", "+{}", "x{}", "@{}"]

_CONTEXT_CHARACTERS = 24
_MAX_VALUE_LENGTH = 100
_CANDIDATE_PATTERN = re.compile(
    r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?: [^\s0-9@]*+[0-9@]\S*+)*+"
)
_SPANS_TYPE = "array<struct<kind string, start int, end int>>"


class Passage(NamedTuple):
    """A value with its surrounding context. ``kind`` is empty if the value is not PII."""

    kind: str
    before: str
    value: str
    after: str

    def example(self) -> Example:
        span = Span(self.kind, len(self.before), len(self.before + self.value))
        return Example(
            self.before + self.value + self.after, [span] if self.kind else []
        )


def train_from_patterns(
    docs: DataFrame, text: str = "text", max_per_kind: int = PASSAGES_PER_KIND
) -> SemiMarkovCrf:
    """Train a model on up to ``max_per_kind`` passages of each PII kind, and up to as many with non-PII numbers.

    Passages are extracted from all texts and deduplicated before sampling. The model never predicts a kind that is
    absent from the corpus; with an empty corpus, only the patterns detect anything.
    """
    passage_type = (
        "array<struct<kind string, before string, value string, after string>>"
    )
    extracted = docs.select(
        map_texts(_extract_passages_batch, text, passage_type).alias("passages")
    )
    passages = materialize(extracted.select(inline("passages")).distinct())
    samples = (
        bounded_sample(passages.where(col("kind") == kind), max_per_kind)
        for kind in (*KINDS, "")
    )
    sample = [Passage(*row) for df in samples for row in df.collect()]
    rng = random.Random(0)
    examples = [
        example for passage in sample for example in _augment_passage(passage, rng)
    ]
    examples += map(_concat_passages, sample[::2], rng.sample(sample, len(sample)))
    return SemiMarkovCrf(KINDS).fit(examples)


def find_pii(docs: DataFrame, model: SemiMarkovCrf, text: str = "text") -> DataFrame:
    """Add ``pattern_spans``, ``model_spans`` and ``spans``: arrays of (``kind``, ``start``, ``end``) in code points.

    ``spans`` contains all pattern spans, plus the model spans that don't overlap any of them. Arrays are sorted by
    start offset, with ties broken by the order of ``KINDS``.

    Null and empty texts have no spans, and long texts are not truncated. Rows are processed independently, so
    duplicate rows get identical spans and empty input returns no rows. Existing columns with the output names are
    overwritten, and all others pass through.
    """
    names = ("pattern_spans", "model_spans", "spans")

    def detect_batch(texts: pa.Array) -> pa.Array:
        arrow_type = pa.list_(
            pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
        )
        detected = _detect_spans(to_python_strings(texts), model)
        return struct_array(
            **{
                name: pa.array(span_lists, arrow_type)
                for name, span_lists in zip(names, detected)
            }
        )

    return with_struct_fields(
        docs,
        map_texts(
            detect_batch, text, ", ".join(f"{name} {_SPANS_TYPE}" for name in names)
        ),
        names,
    )


def mask_pii(docs: DataFrame, model: SemiMarkovCrf, text: str = "text") -> DataFrame:
    """Replace each of the ``spans`` from :func:`find_pii` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged into one placeholder that uses the first span's kind. Nulls, the remaining text and
    other columns are unchanged.
    """
    return docs.withColumn(
        text, map_texts(partial(_mask_texts, model=model), text, "string")
    )


def _detect_spans(
    texts: list[str], model: SemiMarkovCrf
) -> tuple[list[list[Span]], ...]:
    matches = [pattern_spans(text) for text in texts]
    predictions = model.find(texts)
    combined = []
    for text, regex_spans, model_spans in zip(texts, matches, predictions):
        covered = bytearray(len(text) if model_spans else 0)
        for span in regex_spans if model_spans else ():
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
        non_overlapping = [
            span for span in model_spans if 1 not in covered[span.start : span.end]
        ]
        combined.append(
            sorted(regex_spans + non_overlapping, key=lambda span: span.start)
        )
    return matches, predictions, combined


def _mask_texts(texts: pa.Array, model: SemiMarkovCrf) -> pa.Array:
    strings, results = to_python_strings(texts), []
    for text, spans in zip(strings, _detect_spans(strings, model)[-1]):
        parts, cursor = [], 0
        for span in spans:
            if span.start >= cursor:
                parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
            cursor = max(cursor, span.end)
        results.append("".join([*parts, text[cursor:]]))
    return pa.array(
        results, pa.string(), mask=texts.is_null().to_numpy(zero_copy_only=False)
    )


def _extract_passages_batch(texts: pa.Array) -> pa.Array:
    arrow_type = pa.list_(pa.struct(dict.fromkeys(Passage._fields, pa.string())))
    prefiltered = (
        text if any(char in text for char in TRIGGER_CHARACTERS) else ""
        for text in to_python_strings(texts)
    )
    return pa.array([list(_extract_passages(text)) for text in prefiltered], arrow_type)


def _extract_passages(text: str) -> Iterator[Passage]:
    """Yield a passage for each run of words containing digits or an @ that can be labeled unambiguously.

    Skip runs with multiple valid matches, and runs that resemble a phone number but are not labeled as one.
    """
    for candidate in _CANDIDATE_PATTERN.finditer(text):
        if len(candidate[0]) > _MAX_VALUE_LENGTH:
            continue
        matches = list(find_pattern_matches(candidate[0]))
        valid_spans = [span for span in matches if is_valid(candidate[0], span)]
        shape = re.sub("[0-9]", "#", candidate[0])
        is_phone_like = any(span.kind == "phone" for span in matches) or any(
            fmt in shape for fmt in _NUMBER_FORMATS["phone"]
        )
        kind, start, end = valid_spans[0] if valid_spans else ("", 0, len(candidate[0]))
        if len(valid_spans) <= 1 and is_phone_like == (kind == "phone"):
            start = candidate.start() + start
            end = candidate.start() + end
            before = text[
                max(0, candidate.start() - _CONTEXT_CHARACTERS) : candidate.start()
            ]
            after = text[candidate.end() : candidate.end() + _CONTEXT_CHARACTERS]
            # Truncate the context at the nearest digit or @, which could belong to another value.
            before = re.split("[0-9@]", before)[-1]
            after = re.split("[0-9@]", after)[0]
            yield Passage(
                kind,
                before + text[candidate.start() : start],
                text[start:end],
                text[end : candidate.end()] + after,
            )


def _augment_passage(passage: Passage, rng: random.Random) -> Iterator[Example]:
    """Yield the original example and, for PII passages, a reformatted variant and hard negatives."""
    yield passage.example()
    kind, before, value, after = passage
    if not kind:
        return
    before = rng.choice([before, before, "", f"{before.rstrip()}: "])
    after = rng.choice(["", "", ".", ","]) + after
    number = re.sub("[^0-9]", "", value)
    if kind in _OBFUSCATIONS:
        prefix_len = rng.choice([0, max(0, value.find("@"))])
        obfuscated = value[:prefix_len] + value[prefix_len:].translate(
            str.maketrans(rng.choice(_OBFUSCATIONS[kind]))
        )
        yield Passage(kind, before, obfuscated, after).example()
    else:
        fmt = rng.choice(_NUMBER_FORMATS[kind])
        if (
            len(number) == fmt.count("#")
            or kind == "phone"
            and len(number) > fmt.count("#")
        ):
            yield Passage(kind, before, _format_number(number, fmt), after).example()

    negatives = [
        _format_number(f"{rng.getrandbits(64):020}", rng.choice(_HARD_NEGATIVE_FORMATS))
    ]
    if kind == "card":
        invalid = number[:-1] + str((int(number[-1]) + rng.randint(1, 9)) % 10)
        negatives += [
            invalid,
            (
                _format_number(invalid, rng.choice(_NUMBER_FORMATS[kind]))
                if len(invalid) == 16
                else invalid
            ),
        ]
    elif kind == "ip":
        octets = value.split(".")
        octets[rng.randrange(4)] = str(rng.randint(256, 1200))
        negatives += [".".join(octets)] * 2
    yield Passage("", before, rng.choice(negatives), after).example()
    groups = [
        str(rng.randrange(10 ** rng.randint(1, 4)))
        for _ in range(rng.choice([1, 2, 3, 5, 6]))
    ]
    yield Passage(
        "",
        before,
        rng.choice(_WRAPPER_TEMPLATES).format(rng.choice(" ,:/").join(groups)[:11]),
        after,
    ).example()


def _concat_passages(first: Passage, second: Passage) -> Example:
    """Build an example of two space-separated values, which a pattern could mistake for a single value."""
    text, spans = second._replace(before=f"{first.before}{first.value} ").example()
    return Example(text, [*first.example().spans, *spans])


def _format_number(number: str, fmt: str) -> str:
    return fmt.replace("#", "{}").format(*number[-fmt.count("#") :])
