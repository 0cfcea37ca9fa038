"""Licence detection using the Dice coefficient of word bigrams between passages and templates.

A notice is a small part of its document, so every sentence, line and paragraph is scored as well
as the full text. A licence may also span paragraphs or cover only part of a sentence, so each
template is also compared with sliding windows of its own length, starting at each shared bigram.

With threshold t, a passage can match a template of n bigrams only if it shares at least
n * t / (2 - t) of them and has at most n * (2 - t) / t. These bounds prune the candidate templates,
first per document and then per passage. The scan is a single per-row expression of built-in Spark
functions and needs no shuffle.
"""

import json
import re
from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise
from math import ceil, floor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import let, pack_columns, text_or_empty, unpack_columns
from tillroll.llm.licence_templates import TEMPLATES, LicenceTemplate

# Java and Python regexes for a word: letters and digits, including the dots in a version number.
_TEXT_WORD_PATTERN = r"[\p{L}\p{N}]++(?:\.[0-9]++){0,3}"
_TEMPLATE_WORD_PATTERN = r"[^\W_]+(?:\.[0-9]+){0,3}"
# Stop words that notices often omit, and synonyms that they use interchangeably.
_STOP_WORDS = ("a", "an", "the", "v", "version")
_SYNONYMS = {
    "license": ("licence",),
    "licensed": ("licenced", "released", "distributed", "published", "available"),
    "work": (
        "article",
        "code",
        "content",
        "file",
        "library",
        "program",
        "project",
        "software",
    ),
}
# Generic bigrams that precede a licence name but also match e.g. "published under a pseudonym".
_LEAD_IN_BIGRAMS = ("this work", "work is", "is licensed", "licensed under")
# Paragraph, line and sentence delimiters.
_PASSAGE_DELIMITERS = (r"\n[^\p{L}\p{N}\n]*+\n", r"\n", r"[.!?]\s")


def with_licences(
    documents: DataFrame,
    text_col: str = "text",
    templates: Sequence[LicenceTemplate] = TEMPLATES,
    threshold: Fraction = Fraction(4, 5),
) -> DataFrame:
    """Add a sorted ``licences`` array and the best match's ``licence``, ``terms`` and ``dice``.

    Matching ignores case, punctuation, articles and common wording variants. A passage matches only
    its most similar template, and a window is discarded if a better one overlaps at least half of
    it. Ties go to the longer template, then to the first licence by name. If nothing matches, as
    for null and empty texts, the array is empty and the other added columns are null.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    features = [_build_template_features(template, threshold) for template in templates]
    vocabulary = sorted(
        {bigram for template in features for bigram in template["bigrams"]}
    )
    template_array = F.from_json(
        F.lit(json.dumps(features)),
        "array<struct<licence:string, terms:string, bigrams:array<string>, length:int,"
        " least:int, most:int>>",
    )

    def select_candidates(known_bigrams: Column) -> Column:
        return F.filter(
            template_array,
            lambda template: (F.size(known_bigrams) >= template["least"])
            & (_count_shared_bigrams(known_bigrams, template) >= template["least"]),
        )

    def find_matches(candidates: Column) -> Column:
        passages = F.concat(
            F.array("text"), *(F.split("text", sep) for sep in _PASSAGE_DELIMITERS)
        )
        passage_matches = F.transform(
            F.array_distinct(passages),
            lambda passage: let(
                F.array_distinct(_bigrams(passage)),
                lambda bigrams: _find_best_match(bigrams, candidates, threshold),
            ),
        )
        windows = let(
            _bigrams(F.col("text")),
            lambda bigrams: _find_matching_windows(
                bigrams, candidates, vocabulary, threshold
            ),
        )
        matches = F.concat(
            F.array_compact(passage_matches), let(windows, _resolve_overlapping_matches)
        )
        return F.when(F.size(candidates) > 0, matches).otherwise(F.array())

    known_bigrams = F.array_distinct(
        F.filter(_bigrams(F.col("text")), lambda bigram: bigram.isin(vocabulary))
    )
    best_match = F.array_min("matches")
    output_columns = {
        "licences": F.sort_array(F.array_distinct("matches.licence")),
        "licence": best_match["licence"],
        "terms": best_match["terms"],
        "dice": -best_match["minus_dice"],
    }
    scanned = pack_columns(documents, text=text_or_empty(text_col)).withColumn(
        "matches", let(let(known_bigrams, select_candidates), find_matches)
    )
    return unpack_columns(scanned.withColumns(output_columns), *output_columns)


def _build_template_features(template: LicenceTemplate, threshold: Fraction) -> dict:
    """Compute a template's distinct bigrams, total bigram count and size bounds for a match."""
    synonym_map = {
        variant: word for word, variants in _SYNONYMS.items() for variant in variants
    }
    raw_words = re.findall(_TEMPLATE_WORD_PATTERN, template.text.lower())
    words = [
        synonym_map.get(word, word) for word in raw_words if word not in _STOP_WORDS
    ]
    bigrams = sorted({" ".join(pair) for pair in pairwise(words)})
    if not bigrams:
        raise ValueError(f"a template of {template.licence} has fewer than two words")
    ratio = threshold / (2 - threshold)
    return {
        "licence": template.licence,
        "terms": template.terms,
        "bigrams": bigrams,
        "length": len(words) - 1,
        "least": ceil(len(bigrams) * ratio),
        "most": floor(len(bigrams) / ratio),
    }


def _bigrams(text: Column) -> Column:
    """Return the word bigrams of the normalised text, including duplicates."""

    def normalise_word(word: Column) -> Column:
        cases = (
            F.when(word.isin(*variants), canonical)
            for canonical, variants in _SYNONYMS.items()
        )
        return F.coalesce(*cases, word)

    def to_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        return F.transform(
            next_words, lambda next_word, i: F.concat(words[i], F.lit(" "), next_word)
        )

    raw_words = F.regexp_extract_all(F.lower(text), F.lit(_TEXT_WORD_PATTERN), 0)
    return let(
        F.transform(
            F.filter(raw_words, lambda word: ~word.isin(*_STOP_WORDS)), normalise_word
        ),
        to_bigrams,
    )


def _count_shared_bigrams(bigrams: Column, template: Column) -> Column:
    return F.size(F.array_intersect(bigrams, template["bigrams"]))


def _score_template(bigrams: Column, template: Column) -> Column:
    """Score distinct bigrams against a template, returning a struct that sorts best match first."""
    size = F.size(template["bigrams"])
    return F.struct(
        (
            -2 * _count_shared_bigrams(bigrams, template) / (F.size(bigrams) + size)
        ).alias("minus_dice"),
        (-size).alias("minus_size"),
        template["licence"].alias("licence"),
        template["terms"].alias("terms"),
    )


def _find_best_match(
    bigrams: Column, candidates: Column, threshold: Fraction
) -> Column:
    """Return the best match for a passage, or null if no template meets the threshold."""
    eligible = F.filter(
        candidates,
        lambda template: F.size(bigrams).between(template["least"], template["most"]),
    )
    scored = F.transform(eligible, lambda template: _score_template(bigrams, template))
    return F.array_min(
        F.filter(scored, lambda match: -match["minus_dice"] >= float(threshold))
    )


def _find_matching_windows(
    bigrams: Column, candidates: Column, vocabulary: list[str], threshold: Fraction
) -> Column:
    """Return the ``match``, ``start`` and ``end`` of each text window that matches a template."""

    def match_window(template: Column, start: Column) -> Column:
        def score_window(window_bigrams: Column) -> Column:
            match = _score_template(window_bigrams, template)
            has_licence_bigram = (
                _count_shared_bigrams(
                    F.array_except(window_bigrams, F.lit(list(_LEAD_IN_BIGRAMS))),
                    template,
                )
                > 0
            )
            end = start + template["length"]
            return F.when(
                (-match["minus_dice"] >= float(threshold)) & has_licence_bigram,
                F.struct(match.alias("match"), start.alias("start"), end.alias("end")),
            )

        return let(
            F.array_distinct(F.slice(bigrams, start + 1, template["length"])),
            score_window,
        )

    def match_template(template: Column, positions: Column) -> Column:
        starts = F.filter(
            positions, lambda i: F.array_contains(template["bigrams"], bigrams[i])
        )
        return F.array_compact(
            F.transform(starts, lambda start: match_window(template, start))
        )

    known_positions = F.transform(
        bigrams, lambda bigram, i: F.when(bigram.isin(vocabulary), i)
    )
    return let(
        F.array_compact(known_positions),
        lambda positions: F.flatten(
            F.transform(
                candidates, lambda template: match_template(template, positions)
            )
        ),
    )


def _resolve_overlapping_matches(windows: Column) -> Column:
    """Return the window matches, dropping weaker overlapping matches from similar licences."""

    def append_unless_overlapping(acc: Column, window: Column) -> Column:
        def overlaps_half(other: Column) -> Column:
            start = F.greatest(window["start"], other["start"])
            end = F.least(window["end"], other["end"])
            return 2 * (end - start) >= window["end"] - window["start"]

        return F.when(F.exists(acc, overlaps_half), acc).otherwise(
            F.array_append(acc, window)
        )

    selected = F.aggregate(
        F.sort_array(windows), F.slice(windows, 1, 0), append_unless_overlapping
    )
    return selected["match"]
