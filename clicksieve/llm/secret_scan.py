"""Detect credentials in text with regex rules and entropy checks, using only built-in Spark functions.

Rules match known secret formats. Anything else that could be a key is a *candidate*: a long run of
characters used in keys. Within a candidate, a sliding window moves over each run of a single character
class. Each step adds one character and removes one, so the Shannon entropy is updated incrementally
from two counts. A run is reported if any window reaches the entropy threshold for its class, unless
the candidate matches the allow list. A run shorter than the window is scored as a whole.

The scan is a single projection: it requires no shuffle and holds one text in memory at a time.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    flatten,
    get,
    least,
    length,
    lit,
    log2,
    position,
    regexp_extract,
    replace,
    right,
    sort_array,
    split,
    transform,
    when,
)

from clicksieve.llm.expressions import (
    bind,
    find_matches_with_offsets,
    record,
    text_or_empty,
)
from clicksieve.llm.frames import with_struct_fields


@dataclass(frozen=True)
class Rule:
    """A regex detection rule. The full match is reported if its ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """A key alphabet and the entropy threshold, in bits per character, that at least one window must reach.

    A run must also match the ``mix`` regex, which distinguishes keys from long words and numbers. For a run
    shorter than the window but at least ``min_length`` characters long, the threshold is scaled by the
    maximum entropy possible at that length, i.e. by log2(length) / log2(window).
    """

    kind: str
    alphabet: str
    min_entropy: float
    mix: str
    window: int = 24
    min_length: int = 16

    @property
    def shortest(self) -> int:
        """The minimum length for a run to be scored."""
        return min(self.min_length, self.window)


@dataclass(frozen=True)
class AllowList:
    """Known high-entropy false positives, matched by exact value, regex or immediately preceding context."""

    values: Sequence[str] = ()
    patterns: Sequence[str] = (
        r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
        r"(?i)example|placeholder|abcdefgh|0123456789",
        r"^sha(256|384|512)-",
    )
    contexts: Sequence[str] = (
        r";base64,",
        r"(?i)\b(commit|checksum|md5|sha-?(1|256|512))[ :=\"']{1,4}",
    )

    def allows(self, value: Column, text_before: Column) -> Column:
        """Return whether the candidate matches any allow list entry."""
        left_context = right(text_before, lit(_CONTEXT_LENGTH))
        conditions = [value.isin(*self.values), *map(value.rlike, self.patterns)]
        conditions += [
            left_context.rlike(rf"(?:{context})\z") for context in self.contexts
        ]
        return array_contains(array(*conditions), True)


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# About 98% of random strings exactly one window long meet each threshold.
CHARACTER_CLASSES = (
    CharacterClass(
        "entropy_hex", string.hexdigits, 3.05, r"^(?=.*[0-9])(?=.*[A-Fa-f])"
    ),
    CharacterClass(
        "entropy_base32",
        string.ascii_uppercase + "234567",
        3.6,
        r"^(?=.*[2-7])(?=.*[G-Z])",
    ),
    CharacterClass(
        "entropy_base64",
        string.ascii_letters + string.digits + "+/_-",
        3.9,
        r"^(?=.*[0-9])(?=.*[G-Z])(?=.*[g-z])",
    ),
)

_CONTEXT_LENGTH = 32


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow: AllowList = AllowList(),
    text_col: str = "text",
) -> DataFrame:
    """Add a ``secrets`` column containing an array of (kind, start, end, entropy) spans.

    Offsets are in code points and ``end`` is exclusive. Spans are sorted by start, then by the order of
    the rules and classes. Spans of different kinds may overlap. ``entropy`` is the maximum over the span's
    windows, or null for a rule match. The allow list does not apply to rule matches.

    Null or empty text produces no spans, and long text is not truncated. Rows are scanned independently, so
    duplicate rows get identical results and empty input returns no rows. An existing ``secrets`` column
    is overwritten.
    """
    text = text_or_empty(text_col)
    span_arrays = [_rule_spans(text, rule, rank) for rank, rule in enumerate(rules)]
    if classes:
        span_arrays.append(_entropy_spans(text, classes, allow, first_rank=len(rules)))
    spans = transform(
        sort_array(concat(*span_arrays)),
        lambda span: record(
            kind=span.kind, start=span.start, end=span.end, entropy=span.entropy
        ),
    )
    return with_struct_fields(docs, record(secrets=spans))


def peak_entropy(run: Column, alphabet: str, window: int) -> Column:
    """Return the maximum sliding-window entropy in bits per character, or null if ``run`` is shorter than the window.

    Entropy is log2(window) - mass / window, where ``mass`` is the sum of c * log2(c) over the window's character counts.
    """
    masses = [count * math.log2(count) if count else 0.0 for count in range(window + 1)]
    mass_by_count = lit(masses)

    def scan_windows(symbols: Column) -> Column:
        def update_state(state: Column, incoming: Column) -> Column:
            outgoing = coalesce(get(symbols, state.seen - window), lit(-1))
            outgoing_count = state.counts[outgoing]
            incoming_count = state.counts[incoming] - (incoming == outgoing).cast("int")
            removed_mass = when(
                outgoing >= 0,
                mass_by_count[outgoing_count] - mass_by_count[outgoing_count - 1],
            ).otherwise(0.0)
            mass = (
                state.mass
                - removed_mass
                + mass_by_count[incoming_count + 1]
                - mass_by_count[incoming_count]
            )
            counts = transform(
                state.counts,
                lambda count, i: count
                + (i == incoming).cast("int")
                - (i == outgoing).cast("int"),
            )
            min_mass = when(state.seen + 1 >= window, least(state.least, mass))
            return record(seen=state.seen + 1, counts=counts, mass=mass, least=min_mass)

        zero_counts = array_repeat(lit(0), len(alphabet))
        initial_state = record(
            seen=lit(0),
            counts=zero_counts,
            mass=lit(0.0),
            least=lit(None).cast("double"),
        )
        return aggregate(
            symbols,
            initial_state,
            update_state,
            lambda state: math.log2(window) - state.least / window,
        )

    return bind(
        transform(split(run, ""), lambda char: position(char, lit(alphabet)) - 1),
        scan_windows,
    )


def _shannon_entropy(run: Column) -> Column:
    """Return the Shannon entropy of a string in bits per character."""

    def add_entropy_term(entropy: Column, char: Column) -> Column:
        probability = 1 - length(replace(run, char)) / length(run)
        return entropy - probability * log2(probability)

    return aggregate(array_distinct(split(run, "")), lit(0.0), add_entropy_term)


def _span(start: Column, end: Column, kind: str, rank: int, entropy: Column) -> Column:
    return record(
        start=start,
        rank=lit(rank),
        end=end,
        kind=lit(kind),
        entropy=entropy.cast("double"),
    )


def _rule_spans(text: Column, rule: Rule, rank: int) -> Column:
    def meets_min_length(match: Column) -> Column:
        group_value = (
            regexp_extract(match.value, rule.pattern, rule.group)
            if rule.group
            else match.value
        )
        return length(group_value) >= rule.min_length

    valid_matches = F.filter(
        find_matches_with_offsets(text, rule.pattern), meets_min_length
    )
    return transform(
        valid_matches,
        lambda match: _span(match.start, match.end, rule.kind, rank, lit(None)),
    )


def _run_pattern(alphabet: str, min_length: int) -> str:
    char_pattern = f"[{re.escape(''.join(sorted(set(alphabet))))}]"
    return f"(?<!{char_pattern}){char_pattern}{{{min_length},}}"


def _entropy_spans(
    text: Column, classes: Sequence[CharacterClass], allow: AllowList, first_rank: int
) -> Column:
    pattern = _run_pattern(
        "".join(char_class.alphabet for char_class in classes),
        min(char_class.shortest for char_class in classes),
    )

    def drop_allowlisted(matches: Column) -> Column:
        def get_text_before(match: Column, i: Column) -> Column:
            """Return the preceding text, including the previous two candidates since a context may overlap them."""
            previous = get(matches, i - 1)
            second_previous = get(matches, i - 2)
            return concat_ws(
                "", second_previous.value, previous.gap, previous.value, match.gap
            )

        return F.filter(
            matches,
            lambda match, i: ~allow.allows(match.value, get_text_before(match, i)),
        )

    def scan_candidate(candidate: Column) -> Column:
        return concat(
            *(
                _class_spans(candidate, char_class, rank)
                for rank, char_class in enumerate(classes, first_rank)
            )
        )

    return flatten(
        transform(
            bind(find_matches_with_offsets(text, pattern), drop_allowlisted),
            scan_candidate,
        )
    )


def _class_spans(candidate: Column, char_class: CharacterClass, rank: int) -> Column:
    def score_run(run: Column) -> Column:
        peak = peak_entropy(run.value, char_class.alphabet, char_class.window)
        entropy = when(
            run.end - run.start < char_class.window, _shannon_entropy(run.value)
        ).otherwise(peak)
        return _span(
            candidate.start + run.start,
            candidate.start + run.end,
            char_class.kind,
            rank,
            entropy,
        )

    def is_high_entropy(span: Column) -> Column:
        scale = log2(least(span.end - span.start, lit(char_class.window))) / log2(
            lit(char_class.window)
        )
        return span.entropy >= char_class.min_entropy * scale

    runs = find_matches_with_offsets(
        candidate.value, _run_pattern(char_class.alphabet, char_class.shortest)
    )
    return F.filter(
        transform(
            F.filter(runs, lambda run: run.value.rlike(char_class.mix)), score_run
        ),
        is_high_entropy,
    )
