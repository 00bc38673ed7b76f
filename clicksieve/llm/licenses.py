"""Detect licences by the Dice coefficient of word bigrams, using only built-in Spark functions.

A licence may span a whole document or a single line, so each text is compared passage by passage. With A
and B the bigram sets of a passage and a template, Dice = 2|A & B| / (|A| + |B|). A threshold t implies
two bounds, neither of which causes false negatives:

- |A| lies between t / (2 - t) and (2 - t) / t times |B|, which prunes most templates for a passage.
- A contains at least t / (2 - t) of B, so it must contain one of the template's *cue words*, chosen so that
  the bigrams without one are too few to match. A prefilter skips texts and passages with no cue word.

The same bounds apply to runs of consecutive lines and sentences. Runs are compared only with templates that
overlap the whole text by that much, and a run is extended until it has too many bigrams for the largest one.

The templates are a literal in the query plan, and the scan is a single projection without a shuffle.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_position,
    array_prepend,
    array_size,
    array_union,
    concat,
    concat_ws,
    element_at,
    exists,
    flatten,
    get,
    least,
    lit,
    lower,
    replace,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
)

from clicksieve.llm.expressions import (
    bind,
    nested_literal,
    find_matches,
    record,
    text_or_empty,
)
from clicksieve.llm.frames import with_struct_fields
from clicksieve.llm.license_templates import (
    CATEGORIES,
    RIGHTS_RESERVED,
    TEMPLATES,
    Template,
)

# Maps spelling variants to their canonical form.
_SPELLINGS = {"licence": "license", "https": "http", "non-commercial": "noncommercial"}

_WORD = r"[\p{L}\p{N}]+"
_PARAGRAPH_BREAK = r"\n[ \t\r#*/;>-]*\n"
_SENTENCE_BREAK = r"[.!?]\s"

_TEMPLATE_TYPE = "array<struct<license:string,category:string,fewest:int,most:int,bigrams:array<string>>>"
_RUNS_TYPE = "array<struct<first:int,bigrams:array<string>>>"
_RUN_MATCHES_TYPE = "array<struct<first:int,last:int,size:int,match:struct<minus_dice:double,license:string,category:string>>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    threshold: float = 0.8,
    text_col: str = "text",
) -> DataFrame:
    """Add columns for the licences detected in each text.

    ``licenses`` contains one (license, category, dice) for each licence that is the best match for some
    passage, sorted by descending score and then by name. ``license``, ``license_category`` and
    ``license_dice`` describe the most restrictive one. "All rights reserved" is selected only if it is
    the sole match, since it also appears in the header of many open licences.

    Passages are the whole text, its lines, its sentences, and runs of the paragraphs that consist mostly
    of licence text. Every run of consecutive lines or sentences is also a passage, unless it overlaps a
    run of at least half its size that matches another licence better, because part of one licence can
    resemble another. Case, punctuation and comment markers are ignored.

    Null, empty and unmatched texts get an empty array and nulls. Long texts are not truncated. Rows are
    scanned independently, so duplicate rows get identical results and empty input gives empty output.
    Existing columns with the same names as the output columns are overwritten.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    matcher = _TemplateMatcher(templates, threshold)

    def find_best_matches(text: Column) -> Column:
        matches = transform(
            F.filter(matcher.passages(text), matcher.has_cue), matcher.best_match
        )
        sorted_matches = sort_array(
            array_distinct(concat(array_compact(matches), matcher.run_matches(text)))
        )
        return when(matcher.has_cue(text), sorted_matches).otherwise(array())

    return with_struct_fields(
        docs,
        bind(
            bind(_normalise(text_or_empty(text_col)), find_best_matches),
            _summarise_matches,
        ),
    )


def template_bigrams(text: str) -> set[str]:
    """Return a template's word bigrams, using the same normalisation as for documents."""
    text = text.lower()
    for variant, canonical in _SPELLINGS.items():
        text = text.replace(variant, canonical)
    return set(map(" ".join, pairwise(re.findall(r"[^\W_]+", text))))


def _normalise(text: Column) -> Column:
    text = lower(text)
    for variant, canonical in _SPELLINGS.items():
        text = replace(text, lit(variant), lit(canonical))
    return text


def _words_to_bigrams(words: Column) -> Column:
    return transform(
        F.slice(words, 2, size(words)), lambda word, i: concat_ws(" ", words[i], word)
    )


def _distinct_bigrams(passage: Column) -> Column:
    return array_distinct(bind(find_matches(passage, _WORD), _words_to_bigrams))


def _extend_runs(
    runs: Column, sentences: Column, index: Column, max_bigrams: Column
) -> Column:
    """Extend ``runs`` with the sentence at ``index``, start a new run there, and drop runs over ``max_bigrams``.

    Each run's bigrams are a superset of the next run's, so equal sizes mean equal sets; only the shorter run is kept.
    """

    def append_sentence(bigrams: Column) -> Column:
        boundary_bigram = concat_ws(
            " ", element_at(sentences[index - 1], -1), sentences[index][0]
        )
        added = array_prepend(bigrams, boundary_bigram)
        extended = transform(
            runs,
            lambda run: record(
                first=run.first, bigrams=array_union(run.bigrams, added)
            ),
        )
        return concat(extended, array(record(first=index, bigrams=bigrams)))

    def prune_runs(extended: Column) -> Column:
        def should_keep(run: Column, i: Column) -> Column:
            is_duplicate = size(run.bigrams).eqNullSafe(
                array_size(get(extended, i + 1).bigrams)
            )
            return (size(run.bigrams) <= max_bigrams) & ~is_duplicate

        return F.filter(extended, should_keep)

    return bind(
        bind(array_distinct(_words_to_bigrams(sentences[index])), append_sentence),
        prune_runs,
    )


def _drop_dominated_matches(found: Column) -> Column:
    """Deduplicate run matches and drop those whose runs are all dominated by a better match for another licence."""

    def should_keep(match: Column) -> Column:
        def has_undominated_run(competing_runs: Column) -> Column:
            def is_undominated(run: Column) -> Column:
                def dominates(other: Column) -> Column:
                    return (
                        (other.first <= run.last)
                        & (run.first <= other.last)
                        & (2 * other.size >= run.size)
                    )

                return (run.match == match) & ~exists(competing_runs, dominates)

            return exists(found, is_undominated)

        def is_competing_run(run: Column) -> Column:
            return (run.match.minus_dice < match.minus_dice) & (
                run.match.license != match.license
            )

        return bind(F.filter(found, is_competing_run), has_undominated_run)

    return F.filter(array_distinct(found["match"]), should_keep)


def _select_prefilter_words(bigrams: set[str], min_overlap: int) -> set[str]:
    """Greedily select a template's longest words until fewer than ``min_overlap`` bigrams remain uncovered."""
    cues, uncovered = set(), [bigram.split() for bigram in bigrams]
    while len(uncovered) >= min_overlap:
        cue = max(
            (word for pair in uncovered for word in pair),
            key=lambda word: (len(word), word),
        )
        cues.add(cue)
        uncovered = [pair for pair in uncovered if cue not in pair]
    return cues


class _TemplateMatcher:
    """Holds the templates and their size bounds, and builds expressions that match normalised text against them."""

    def __init__(self, templates: Sequence[Template], threshold: float) -> None:
        self.threshold = threshold
        self.cues: set[str] = set()
        self.wording: set[str] = set()
        self.most_paragraphs = 1
        min_ratio = Fraction(str(threshold)) / (2 - Fraction(str(threshold)))
        entries = []
        for template in templates:
            if not (bigrams := template_bigrams(template.text)):
                raise ValueError(
                    f"a template of {template.license} has fewer than two words"
                )
            min_bigrams = math.ceil(len(bigrams) * min_ratio)
            max_bigrams = math.floor(len(bigrams) / min_ratio)
            metadata = {"license": template.license, "category": template.category}
            entries.append(
                metadata
                | {
                    "fewest": min_bigrams,
                    "most": max_bigrams,
                    "bigrams": sorted(bigrams),
                }
            )
            self.cues |= _select_prefilter_words(bigrams, min_bigrams)
            self.wording |= bigrams
            self.most_paragraphs = max(
                self.most_paragraphs, len(re.split(_PARAGRAPH_BREAK, template.text))
            )
        self.templates = nested_literal(entries, _TEMPLATE_TYPE)

    def has_cue(self, passage: Column) -> Column:
        return exists(
            find_matches(passage, _WORD), lambda word: word.isin(sorted(self.cues))
        )

    def is_wording(self, bigram: Column) -> Column:
        return bigram.isin(sorted(self.wording))

    def is_mostly_wording(self, passage: Column) -> Column:
        def is_mostly_in_templates(bigrams: Column) -> Column:
            return 2 * size(F.filter(bigrams, self.is_wording)) > size(bigrams)

        return bind(_distinct_bigrams(passage), is_mostly_in_templates)

    def passages(self, text: Column) -> Column:
        def build_runs(paragraphs: Column) -> Column:
            def build_runs_from(_: Column, start: Column) -> Column:
                lengths = sequence(
                    lit(1), least(lit(self.most_paragraphs), size(paragraphs) - start)
                )
                return transform(
                    lengths,
                    lambda length: array_join(
                        F.slice(paragraphs, start + 1, length), " "
                    ),
                )

            return flatten(transform(paragraphs, build_runs_from))

        sentences = split(text, f"{_SENTENCE_BREAK}|{_PARAGRAPH_BREAK}")
        line_sentences = split(text, rf"{_SENTENCE_BREAK}|\n")
        license_paragraphs = F.filter(
            split(text, _PARAGRAPH_BREAK), self.is_mostly_wording
        )
        passages = concat(
            array(text),
            split(text, r"\n"),
            sentences,
            line_sentences,
            bind(license_paragraphs, build_runs),
        )
        return array_distinct(passages)

    def best_match(self, passage: Column) -> Column:
        return bind(
            _distinct_bigrams(passage),
            lambda bigrams: self.closest(bigrams, self.templates),
        )

    def closest(self, bigrams: Column, templates: Column) -> Column:
        """Return the most similar template as a struct that sorts best first, or null if none meets the threshold."""

        def score(template: Column) -> Column:
            overlap = size(array_intersect(bigrams, template.bigrams))
            dice = 2 * overlap / (size(bigrams) + size(template.bigrams))
            return record(
                minus_dice=-dice, license=template.license, category=template.category
            )

        candidates = F.filter(
            templates,
            lambda template: size(bigrams).between(template.fewest, template.most),
        )
        return array_min(
            F.filter(
                transform(candidates, score),
                lambda match: -match.minus_dice >= self.threshold,
            )
        )

    def within_reach(self, text: Column) -> Column:
        """Return the templates that share enough bigrams with the whole text for one of its passages to match."""

        def select_candidates(known_bigrams: Column) -> Column:
            def has_min_overlap(template: Column) -> Column:
                overlap = size(array_intersect(known_bigrams, template.bigrams))
                return (size(known_bigrams) >= template.fewest) & (
                    overlap >= template.fewest
                )

            return F.filter(self.templates, has_min_overlap)

        return bind(
            F.filter(_distinct_bigrams(text), self.is_wording), select_candidates
        )

    def run_matches(self, text: Column) -> Column:
        """Find the best matches for all runs of consecutive lines and sentences in a single pass."""

        def scan(sentences: Column, templates: Column) -> Column:
            def update_state(state: Column, index: Column) -> Column:
                def match_run(run: Column) -> Column:
                    match = self.closest(run.bigrams, templates)
                    return record(
                        first=run.first, last=index, size=size(run.bigrams), match=match
                    )

                def with_matches(runs: Column) -> Column:
                    matched = F.filter(
                        transform(runs, match_run), lambda run: run.match.isNotNull()
                    )
                    return record(runs=runs, found=concat(state.found, matched))

                return bind(
                    _extend_runs(
                        state.runs, sentences, index, array_max(templates["most"])
                    ),
                    with_matches,
                )

            initial_state = record(
                runs=nested_literal([], _RUNS_TYPE),
                found=nested_literal([], _RUN_MATCHES_TYPE),
            )
            indices = transform(sentences, lambda _, i: i)
            return aggregate(
                indices,
                initial_state,
                update_state,
                lambda state: _drop_dominated_matches(state.found),
            )

        def scan_if_any_candidates(templates: Column) -> Column:
            tokens = transform(
                split(text, rf"{_SENTENCE_BREAK}|\n"),
                lambda sentence: find_matches(sentence, _WORD),
            )
            matches = bind(
                F.filter(tokens, lambda words: size(words) > 0),
                lambda sentences: scan(sentences, templates),
            )
            return when(size(templates) > 0, matches).otherwise(array())

        return bind(self.within_reach(text), scan_if_any_candidates)


def _summarise_matches(found: Column) -> Column:
    def restrictiveness_key(match: Column) -> Column:
        category = array_position(lit(list(CATEGORIES)), match.category)
        return record(
            open=match.license != RIGHTS_RESERVED.license,
            category=category,
            dice=match.dice,
            match=match,
        )

    def with_strictest(licenses: Column) -> Column:
        strictest = array_max(transform(licenses, restrictiveness_key)).match
        fields = {
            "license": strictest.license,
            "license_category": strictest.category,
            "license_dice": strictest.dice,
        }
        return record(**fields, licenses=licenses)

    best_per_license = F.filter(
        found, lambda match, i: array_position(found["license"], match.license) == i + 1
    )
    licenses = transform(
        best_per_license,
        lambda match: record(
            license=match.license, category=match.category, dice=-match.minus_dice
        ),
    )
    return bind(licenses, with_strictest)
