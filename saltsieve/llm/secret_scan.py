"""Detect credentials in text using pattern matching and entropy.

Known formats are matched by regex. In addition, every run of characters from a class such as hex
or Base64 is a candidate, and is flagged as a secret if the Shannon entropy of any sliding window
reaches the class threshold. The window detects keys embedded in long, low-entropy strings, which
whole-string entropy would miss. An allow-list suppresses false positives.

Everything is implemented as per-row column expressions, with no shuffles or Python UDFs.
"""

import math
import operator
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    concat,
    concat_ws,
    element_at,
    greatest,
    least,
    length,
    lit,
    position,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from saltsieve.llm.support.columns import (
    split_into_chunks,
    index_range,
    null_to_empty,
    prefix_scan,
    chunked_substring,
    evaluate_once,
)


@dataclass(frozen=True)
class SecretPattern:
    """A known secret format: a match of ``pattern`` whose ``group`` meets a minimum length."""

    kind: str
    pattern: str
    least_length: int
    group: int = 0

    def accepts(self, match: Column) -> Column:
        """Return whether a pattern match is long enough to be a secret."""
        return (
            length(regexp_extract(match, self.pattern, self.group)) >= self.least_length
        )


@dataclass(frozen=True)
class CharacterClass:
    """Strings over ``alphabet`` where a ``window`` reaches entropy ``threshold`` (bits/char)."""

    kind: str
    alphabet: str
    window: int
    threshold: float

    @property
    def pattern(self) -> str:
        """Regex for candidates: maximal runs of the alphabet at least one window long."""
        char_class = f"[{re.escape(self.alphabet)}]"
        return f"(?<!{char_class}){char_class}{{{self.window},}}"

    def peak_entropy(self, candidate: Column, enough: float = math.inf) -> Column:
        """Return the candidate's maximum window entropy, or the first value to reach ``enough``.

        A window of *w* characters with counts *c* has entropy log *w* - sum(*c* log *c*) / *w*.
        Each step changes two counts, so only two terms of the sum need updating.
        """
        possible_counts = range(self.window + 2)
        terms = array(
            *(lit(count * math.log2(max(count, 1))) for count in possible_counts)
        )

        def max_entropy(state: Column) -> Column:
            return math.log2(self.window) - state["least"] / self.window

        def scan_windows(codes: Column) -> Column:
            def slide_window(state: Column, index: Column) -> Column:
                counts, incoming = state["tally"], codes[index]
                outgoing = when(
                    index >= self.window, codes[index - self.window]
                ).otherwise(-1)
                increase = terms[counts[incoming] + 1] - terms[counts[incoming]]
                decrease = when(
                    outgoing >= 0, terms[counts[outgoing]] - terms[counts[outgoing] - 1]
                )
                new_sum = state["sum"] + (increase - decrease.otherwise(0.0))
                new_counts = transform(
                    counts,
                    lambda n, code: n
                    + (code == incoming).cast("int")
                    - (code == outgoing).cast("int"),
                )
                min_sum = least(state["least"], when(index >= self.window - 1, new_sum))
                skip_update = (max_entropy(state) >= enough) | (incoming == outgoing)
                return when(skip_update, state).otherwise(
                    _entropy_state(new_counts, new_sum, min_sum)
                )

            zero_counts = array_repeat(lit(0), len(self.alphabet))
            initial_state = _entropy_state(zero_counts, lit(0.0), lit(math.inf))
            return aggregate(
                index_range(size(codes)), initial_state, slide_window, max_entropy
            )

        characters = split(candidate, "")
        codes = transform(
            characters, lambda char: position(char, lit(self.alphabet)) - 1
        )
        return evaluate_once(codes, scan_windows)


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        least_length=12,
        group=2,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]+", least_length=18),
    SecretPattern("hex", "[0-9a-f]{16,}", least_length=16),
)

_UPPER_AND_DIGITS = string.ascii_uppercase + string.digits
_BASE64_AND_URLSAFE_CHARS = string.ascii_letters + string.digits + "+/_-"

# Each threshold is chosen so that about 99% of random windows from its class reach it.
CHARACTER_CLASSES = (
    CharacterClass("random_hex", string.hexdigits, window=24, threshold=3.0),
    CharacterClass("random_upper", _UPPER_AND_DIGITS, window=20, threshold=3.3),
    CharacterClass("random_mixed", _BASE64_AND_URLSAFE_CHARS, window=24, threshold=3.9),
)

# Known false positives of the entropy check.
ALLOW_LIST = (
    # Words, names and paths, with short numbers between them.
    r"^(?:[A-Z]?[a-z]{2,}+|(?:[A-Z]++|[a-z]|[0-9]++)(?![A-Za-z0-9])|[+/_-])++$",
    # UUIDs.
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    # Subresource Integrity hashes.
    r"^sha(1|256|384|512)-",
    # Placeholders and sequential characters.
    r"(?i)example|placeholder|abcdefgh|01234567",
)

REDACTION = "[SECRET]"


@dataclass(frozen=True)
class SecretScanner:
    """A configurable secret scanner. The allow-list applies only to entropy-based detection."""

    forms: Sequence[SecretPattern] = SECRET_PATTERNS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST

    def spans(self, text: Column | str) -> Column:
        """Return all secrets in the text as an array of (``start``, ``end``, ``kind``).

        Positions are zero-based code point offsets, and ``end`` is exclusive. Spans can overlap
        only if their kinds differ. They are sorted by start, then by the configured order of
        kinds. Null or empty text yields no spans.
        """
        detectors = [
            (secret.kind, secret.pattern, secret.accepts) for secret in self.forms
        ]
        detectors += [
            (charset.kind, charset.pattern, self._is_random(charset))
            for charset in self.classes
        ]
        span_arrays = [
            _find_match_spans(null_to_empty(text), pattern, predicate, rank)
            for rank, (_, pattern, predicate) in enumerate(detectors)
        ]
        kinds = array(*(lit(kind) for kind, _, _ in detectors))
        return transform(
            sort_array(concat(*span_arrays)),
            lambda span: _named_struct(
                start=span["start"], end=span["end"], kind=kinds[span["rank"]]
            ),
        )

    def _is_random(self, charset: CharacterClass) -> Callable[[Column], Column]:
        def is_secret(candidate: Column) -> Column:
            is_allowed = lit(False)
            for pattern in self.allow_list:
                is_allowed |= candidate.rlike(pattern)
            is_high_entropy = (
                charset.peak_entropy(candidate, enough=charset.threshold)
                >= charset.threshold
            )
            return when(is_allowed, False).otherwise(is_high_entropy)

        return is_secret


def find_secrets(
    documents: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Add or replace a ``secrets`` column with the spans found in ``text``.

    Rows are scanned independently, so duplicates are preserved and other columns are unrestricted.
    """
    return documents.withColumn("secrets", scanner.spans("text"))


def redact_secrets(
    documents: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    replacement: str = REDACTION,
) -> DataFrame:
    """Replace each secret in the ``text`` column with ``replacement``.

    Overlapping or adjacent spans get a single replacement. Null text and text without secrets are
    unchanged, and no other column is read or modified.
    """
    text = col("text")
    redacted = evaluate_once(
        scanner.spans(text),
        lambda spans: when(
            size(spans) > 0, _redact_spans(text, spans, replacement)
        ).otherwise(text),
    )
    return documents.withColumn("text", redacted)


def _find_match_spans(
    text: Column, pattern: str, predicate: Callable[[Column], Column], rank: int
) -> Column:
    """Return (``start``, ``rank``, ``end``) for each match that satisfies ``predicate``.

    Spark does not expose match offsets, so they are derived from cumulative gap and match lengths.
    """

    def locate_matches(matches: Column) -> Column:
        def build_spans(accepted_indices: Column, ends: Column) -> Column:
            return transform(
                accepted_indices,
                lambda index: _named_struct(
                    start=ends[index] - length(matches[index]),
                    rank=lit(rank),
                    end=ends[index],
                ),
            )

        segment_lengths = zip_with(
            split(text, pattern),
            matches,
            lambda gap, match: length(gap) + length(match),
        )
        return evaluate_once(
            F.filter(
                index_range(size(matches)), lambda index: predicate(matches[index])
            ),
            lambda accepted_indices: when(
                size(accepted_indices) > 0,
                evaluate_once(
                    prefix_scan(segment_lengths, operator.add),
                    lambda ends: build_spans(accepted_indices, ends),
                ),
            ).otherwise(array()),
        )

    return evaluate_once(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _redact_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each contiguous range covered by the sorted spans with ``replacement``."""

    def rebuild_text(chunks: Column, max_ends: Column) -> Column:
        def gap_before(span: Column, index: Column) -> Column:
            gap_start = when(index > 0, max_ends[index - 1]).otherwise(0)
            gap = chunked_substring(chunks, gap_start, span["start"])
            return when((index == 0) | (span["start"] > gap_start), gap)

        suffix = chunked_substring(chunks, element_at(max_ends, -1))
        return concat_ws(replacement, transform(spans, gap_before), suffix)

    running_max_ends = prefix_scan(spans["end"], greatest)
    return evaluate_once(
        split_into_chunks(text),
        lambda chunks: evaluate_once(running_max_ends, partial(rebuild_text, chunks)),
    )


def _entropy_state(counts: Column, term_sum: Column, min_sum: Column) -> Column:
    return _named_struct(tally=counts, sum=term_sum, least=min_sum)


def _named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
