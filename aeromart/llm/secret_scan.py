"""Secret detection by known patterns and sliding-window entropy, using only Spark expressions.

A candidate is a maximal run of characters from one character class. A window slides over it one
character at a time, updating the counts of the entering and leaving characters. The candidate is
reported if any window's Shannon entropy reaches the class's threshold, unless it matches the allow
list. The allow list never suppresses a known pattern.

The scan is row-wise and needs no shuffle. Each input row produces one output row, regardless of its
id. Null and empty texts have no findings, and long texts are not truncated. Other columns are
ignored, and an empty input produces an empty result.
"""

import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_repeat,
    array_sort,
    coalesce,
    concat,
    element_at,
    flatten,
    least,
    length,
    lit,
    position,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from aeromart.functions.columns import any_of

# Sums of c * log2(c) use fixed-point integers to avoid rounding drift as the window slides.
FIXED_POINT_SCALE = 1 << 32
SUMS_PER_BLOCK = 256


@dataclass(frozen=True)
class SecretPattern:
    """A secret regex. The full match is reported if capture ``group`` reaches ``min_length``."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet to scan for, with its window size and entropy threshold in bits per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)
CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 24, 3.0),
    CharacterClass("entropy_upper", string.ascii_uppercase + string.digits, 20, 3.5),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.0
    ),
)
# High-entropy false positives: words and numbers, alone or joined into a path or identifier;
# camelCase identifiers; UUIDs; placeholders; and sequential letters or digits.
ALLOW_LIST = (
    r"^[/_+-]*+(?:(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]++)(?:[/_+-]++|$))++$",
    r"^[a-z]*+(?:[A-Z][a-z]{2,}+)++$",
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"(?i)example|placeholder|changeme|redacted",
    r"(?i)abcdefghij|0123456789",
)


def scan_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = PATTERNS,
    char_classes: Sequence[CharacterClass] = CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings``, sorted by start offset, then by rule order.

    A finding has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Entropy findings
    also have the maximum ``bits`` per character. The secret values themselves aren't returned.
    """
    text = coalesce("text", lit(""))
    findings_by_kind = [
        *[_pattern_findings(text, pattern) for pattern in patterns],
        *[
            _entropy_findings(text, char_class, allow_list)
            for char_class in char_classes
        ],
    ]
    # The sort is stable, so findings with the same start offset stay in rule order.
    findings = array_sort(
        concat(*findings_by_kind), lambda a, b: a["start"] - b["start"]
    )
    return docs.select("doc_id", findings.alias("findings"))


def max_window_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the maximum window entropy of a ``char_class`` run, in bits per character."""
    window = char_class.window
    terms = [
        round(c * math.log2(c or 1) * FIXED_POINT_SCALE) for c in range(window + 2)
    ]
    deltas = array(
        *[lit(terms[c + 1] - terms[c]).cast("long") for c in range(window + 1)]
    )

    def slide_window(state: Column, step: Column) -> Column:
        counts = state["counts"]
        entering = step["entering"]
        leaving = step["leaving"]
        decrement = when(leaving >= 0, deltas[counts[leaving] - 1]).otherwise(0)
        total = (
            state["total"]
            - decrement
            + deltas[counts[entering] - (entering == leaving).cast("int")]
        )
        new_counts = transform(
            counts,
            lambda n, i: n + (i == entering).cast("int") - (i == leaving).cast("int"),
        )
        new_min = when(leaving >= 0, least(state["least"], total)).otherwise(total)
        return struct(
            new_counts.alias("counts"), total.alias("total"), new_min.alias("least")
        )

    def build_steps(indices: Column) -> Column:
        return transform(
            indices,
            lambda char_index, i: struct(
                char_index.alias("entering"),
                when(i >= window, indices[i - window]).otherwise(-1).alias("leaving"),
            ),
        )

    chars = regexp_extract_all(candidate, lit("."), 0)
    char_indices = transform(
        chars, lambda char: position(char, lit(char_class.alphabet)) - 1
    )
    zero = lit(0).cast("long")
    zero_counts = array_repeat(lit(0), len(char_class.alphabet))
    initial_state = struct(
        zero_counts.alias("counts"), zero.alias("total"), zero.alias("least")
    )
    min_total = aggregate(_let(char_indices, build_steps), initial_state, slide_window)[
        "least"
    ]
    return math.log2(window) - min_total / (window * FIXED_POINT_SCALE)


def _pattern_findings(text: Column, pattern: SecretPattern) -> Column:
    def to_finding(match: Column, end: Column) -> Column:
        secret = regexp_extract(match, pattern.regex, pattern.group)
        finding = _finding_struct(pattern.kind, end - length(match), end, lit(None))
        return when(length(secret) >= pattern.min_length, finding)

    return array_compact(_transform_matches(text, pattern.regex, to_finding))


def _entropy_findings(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    def to_finding(match: Column, end: Column) -> Column:
        is_allowed = any_of(match.rlike(regex) for regex in allow_list)
        bits = when(~is_allowed, max_window_entropy(match, char_class))
        return _finding_struct(char_class.kind, end - length(match), end, bits)

    findings = _transform_matches(
        text, f"{_class_regex(char_class.alphabet)}{{{char_class.window},}}", to_finding
    )
    return F.filter(findings, lambda finding: finding["bits"] >= char_class.min_bits)


def _finding_struct(kind: str, start: Column, end: Column, bits: Column) -> Column:
    fields = {
        "kind": lit(kind),
        "start": start,
        "end": end,
        "bits": bits.cast("double"),
    }
    return struct(*[value.alias(name) for name, value in fields.items()])


def _class_regex(alphabet: str) -> str:
    """Build a regex character class from the alphabet."""
    return f"[{re.escape(alphabet)}]"


def _transform_matches(
    text: Column, regex: str, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(match, end)`` to each leftmost non-overlapping match.

    Spark doesn't return match offsets, so they are computed from cumulative match and gap lengths.
    """

    def apply_with_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, regex), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        ends = when(size(matches) > 0, _let(lengths, _running_sums))
        return zip_with(matches, ends.otherwise(array().cast("array<int>")), func)

    return _let(regexp_extract_all(text, lit(regex), 0), apply_with_offsets)


def _running_sums(values: Column) -> Column:
    """Compute prefix sums of a non-empty array, in blocks because each append copies the array."""

    def prefix_sums(numbers: Column, initial: Column) -> Column:
        return aggregate(
            numbers,
            array(initial),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    def get_block(start: Column) -> Column:
        return F.slice(values, start, SUMS_PER_BLOCK)

    starts = sequence(lit(1), size(values), lit(SUMS_PER_BLOCK))
    totals = transform(
        starts, lambda i: aggregate(get_block(i), lit(0), lambda a, b: a + b)
    )
    offsets = F.slice(prefix_sums(totals, lit(0)), 1, size(starts))
    block_sums = zip_with(
        starts, offsets, lambda i, offset: prefix_sums(get_block(i), offset)
    )
    return flatten(transform(block_sums, lambda sums: F.slice(sums, 2, SUMS_PER_BLOCK)))


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating it once. Spark would re-evaluate it in a lambda."""
    return transform(array(value), lambda x: func(x))[0]
