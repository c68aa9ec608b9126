"""Regex rules for high-confidence secrets, and candidate extraction for the classifier."""

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHARS_BEFORE, CHARS_AFTER = 20, 8

# Maps each kind to (pattern, minimum secret length). The last capture group is the secret.
RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 16),
    "hex": ("([0-9a-f]{32,})", 32),
}

# A candidate is a maximal run of eight or more token characters containing a digit or a camelCase
# boundary. An assigned value needs neither if it starts with twelve letters.
_TOKEN_CHAR = "[A-Za-z0-9+/_.-]"
_CANDIDATE_HINT = "[0-9]|[a-z][A-Z]"
_ASSIGNMENTS = ("[:=]", """[:=][ "']""", """[:=] ["']""")
_PLAIN_VALUE = "[A-Za-z]{12}"
_IS_ASSIGNED = "|".join(f"(?<={prefix}){_PLAIN_VALUE}" for prefix in _ASSIGNMENTS)
_MAY_HOLD_CANDIDATE = "|".join(
    [_CANDIDATE_HINT, *(prefix + _PLAIN_VALUE for prefix in _ASSIGNMENTS)]
)
CANDIDATE = re.compile(
    rf"(?<!{_TOKEN_CHAR})(?={_TOKEN_CHAR}{{8}})(?={_TOKEN_CHAR}*?(?:{_CANDIDATE_HINT})|{_IS_ASSIGNED})"
    rf"{_TOKEN_CHAR}{{8,}}(?<!\.)={{0,2}}"
)


class Span(NamedTuple):
    """A detected secret at code point offsets ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    probability: float = 1.0


class Finding(NamedTuple):
    """A candidate secret with its surrounding context."""

    before: str
    candidate: str
    after: str

    @classmethod
    def of(cls, match: re.Match) -> "Finding":
        text, (start, end) = match.string, match.span()
        before = text[max(start - CHARS_BEFORE, 0) : start]
        return cls(before, match[0], text[end : end + CHARS_AFTER])


def rule_spans(texts: pa.Array, values_only: bool = False) -> list[list[Span]]:
    """Return each rule's leftmost non-overlapping matches per text, sorted by start, then rule.

    Args:
        values_only: Start the span of an assignment at its value instead of its keyword.
    """
    spans_by_text: list[list[Span]] = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in RULES.items():
        regex = re.compile(pattern, re.ASCII)
        group = regex.groups if values_only else 0
        for i, text in _iter_matching_texts(texts, pattern):
            matches = (
                match
                for match in regex.finditer(text)
                if len(match[regex.groups]) >= min_length
            )
            spans_by_text[i] += [Span(kind, *match.span(group)) for match in matches]
    return [sorted(spans, key=lambda span: span.start) for spans in spans_by_text]


def candidates(
    texts: pa.Array, known_spans: Sequence[Sequence[Span]]
) -> Iterator[tuple[int, re.Match, bool]]:
    """Yield each candidate's text index, regex match, and whether a known span covers it."""
    for i, text in _iter_matching_texts(texts, _MAY_HOLD_CANDIDATE):
        starts = [span.start for span in known_spans[i]]
        max_ends = list(
            accumulate((span.end for span in known_spans[i]), max, initial=0)
        )
        for match in CANDIDATE.finditer(text):
            yield i, match, max_ends[
                bisect_left(starts, match.start() + 1)
            ] >= match.end()


def _iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Yield matching (index, text) pairs. Arrow skips the many non-matches faster than ``re``."""
    for i in np.flatnonzero(pc.match_substring_regex(texts, pattern)).tolist():
        yield i, texts[i].as_py()
