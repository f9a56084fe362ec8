"""Detect credentials in source code, configuration and prose.

Three fixed regular expressions match secrets by format. In addition, assignments are lexed into names and literals,
constants are propagated, and each literal is scored by the sensitivity of the names it flows into.
For example, both literals in `a = "Tr0ub4"; db_pass = a + "dor&3"` are flagged, though neither is suspicious alone.
"""

import re
from collections import Counter
from collections.abc import Iterator
from math import log2
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from storemart.llm.arrays import make_text_udf
from storemart.llm.assignments import Constant, extract_bindings

MIN_SCORE = 0.5

# Maps each kind to its regex, the capture group containing the secret, and that group's minimum length.
# A hexadecimal run is matched in full, so its minimum length can be part of the regex.
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
KINDS = (*PATTERNS, "literal", "propagated")

# Name suffixes, keyed by how strongly they indicate that the value is a credential.
SENSITIVE_WORDS = {
    1.0: "password passwd passphrase secret secretkey privatekey apikey accesskey signingkey encryptionkey masterkey",
    0.9: "pwd token credential credentials accountkey authkey licensekey sessionkey",
    0.7: "pass pw auth authorization bearer",
    0.55: "key salt",
}
# Name suffixes that are ignored when scoring because they do not change what the name refers to.
NEUTRAL_WORDS = frozenset(
    "value str string text hex b64 base64 raw plain prod live dev old new backup".split()
)

_SENSITIVITY = {
    word: weight for weight, words in SENSITIVE_WORDS.items() for word in words.split()
}
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+(?:64)?")
_PLACEHOLDER = re.compile(
    r"(?i)^(?:none|null|nil|true|false|undefined|required|optional|string|str|(.)\1*)$|^[<%]|^[~.]{0,2}/\w+/|^\w+://"
    r"|\$\{|\{\{|\.\.\.|\*\*\*|xxxx|change.?me|example|placeholder|redacted|dummy|your.?(?:pass|secret|token|api|key)"
)
_SPAN_TYPES = {
    "start": pa.int64(),
    "end": pa.int64(),
    "kind": pa.string(),
    "name": pa.string(),
    "score": pa.float64(),
}
_SPANS_SCHEMA = (
    "array<struct<start long, end long, kind string, name string, score double>>"
)


class Span(NamedTuple):
    """A secret's code point range [`start`, `end`), with the name it is assigned to, if known."""

    start: int
    end: int
    kind: str
    name: str | None
    score: float


def score_name_sensitivity(name: str) -> float:
    """Score a name from 0 to 1 by its suffix: `dbPassword` is sensitive, but `password_length` is not."""
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    while words and words[-1] in NEUTRAL_WORDS:
        words.pop()
    if not words:
        return 0.0
    suffix = "".join(words[-2:])
    suffix_weights = (
        weight
        for word, weight in _SENSITIVITY.items()
        if len(word) > 4 and suffix.endswith(word)
    )
    return max([_SENSITIVITY.get(words[-1], 0.0), *suffix_weights])


def score_value_plausibility(value: Constant) -> float:
    """Score a value from 0 to 1: zero for placeholders, low for plain words, high for long, high-entropy strings."""
    text = re.sub(r"^(?:Bearer|Basic|Token) ", "", value.sample)
    if len(text) < 4 or _PLACEHOLDER.search(text):
        return 0.0
    entropy_bits = -sum(
        count * log2(count / len(text)) for count in Counter(text).values()
    )
    strength = min(entropy_bits / 64, 1.0)
    if (
        re.fullmatch(r"[^\W\d]+(?:[ .,'-]+[^\W\d]+)*[.!?:]?\s*", text)
        and text[1:] == text[1:].lower()
    ):
        return (0.5 if value.is_code else 0.3) + 0.05 * strength
    return 0.7 + 0.3 * strength


def _find_pattern_spans(text: str) -> Iterator[Span]:
    for kind, (pattern, group, min_length) in PATTERNS.items():
        for match in re.finditer(pattern, text):
            if match.end(group) - match.start(group) >= min_length:
                yield Span(*match.span(), kind, None, 1.0)


def _find_assignment_spans(text: str, min_score: float) -> Iterator[Span]:
    """Yield each flagged literal once, attributed to the highest-scoring name it flows into."""
    scored_bindings = [
        (weight * score_value_plausibility(value), name, value)
        for name, value in extract_bindings(text)
        if (weight := score_name_sensitivity(name))
    ]
    reported: set[Constant] = set()
    for score, name, value in sorted(scored_bindings, key=lambda binding: -binding[0]):
        pending = [(value, "literal")] if score >= min_score else []
        while pending:
            constant, kind = pending.pop()
            if constant not in reported:
                reported.add(constant)
                yield from (
                    Span(start, end, kind, name, score) for start, end in constant.spans
                )
                pending += [(source, "propagated") for source in constant.sources]


def scan_text(text: str, min_score: float = MIN_SCORE) -> list[Span]:
    """Return the secret spans in a text, sorted by start, then `KINDS` order. Spans of different kinds may overlap."""
    spans = [*_find_pattern_spans(text), *_find_assignment_spans(text, min_score)]
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def secret_spans(text: Column | str, min_score: float = MIN_SCORE) -> Column:
    """Return the result of `scan_text` as an array of structs. It contains locations, never the secret values."""

    def scan_batch(texts: list[str]) -> pa.Array:
        return pa.array(
            [scan_text(text, min_score) for text in texts],
            pa.list_(pa.struct(_SPAN_TYPES)),
        )

    return make_text_udf(scan_batch, _SPANS_SCHEMA)(text)


def find_secrets(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return `doc_id` and `spans` for every row, including rows with null or duplicate ids.

    Each text is scanned in full, in linear time. Null and empty texts have no spans.
    Empty input produces an empty result, and extra columns are ignored.
    """
    return docs.select("doc_id", secret_spans("text", min_score).alias("spans"))
