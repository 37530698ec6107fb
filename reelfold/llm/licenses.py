"""Detect license notices by sentence matching, using Spark built-ins and no shuffle.

Based on German, Manabe and Inoue, "A sentence-matching method for automatic license identification
of source code files" (2010). Sentences are normalized and mapped to IDs, then ordered rules are
matched against the ID sequence. `license_rules` defines the sentence patterns and the rules.
"""

import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_remove,
    coalesce,
    col,
    concat_ws,
    flatten,
    lit,
    lower,
    regexp_instr,
    regexp_replace,
    rlike,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from reelfold.llm import corpus
from reelfold.llm import license_rules as known

# Notices are often wrapped, so a single newline is not a sentence boundary. A line without words is.
_SENTENCE_END_PATTERN = r"""[.!?]["')]?\s|\n[^\p{L}\p{N}\n]*+\n"""

# Placeholder ID for sentences that are not part of a notice. Bare list numbers get no placeholder.
_UNMATCHED_SENTENCE_ID = "-"
_WORD_PATTERN = r"\p{L}{3}"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `license`, `category`, `licenses` and `sentence_ids` for each input row.

    `licenses` is the sorted list of detected licenses. `license` is the most restrictive one (the
    last by name on a tie) and `category` is its category; both are null if none is detected. A
    grant that matches no rule is `Unknown`. `sentence_ids` lists the matched sentences in order.

    Each row's full text is scanned independently, so duplicate rows and null IDs are preserved.
    Null or empty text has no license. Other columns are ignored; empty input gives an empty result.
    """
    sentences = split(lower("text"), _SENTENCE_END_PATTERN)
    sentence_ids_df = corpus.select_id_and_text(docs).select(
        "doc_id", flatten(transform(sentences, _match_sentence_ids)).alias("ids")
    )
    matched_ids = array_remove("ids", _UNMATCHED_SENTENCE_ID)
    rule_matches_df = sentence_ids_df.select(
        "doc_id",
        when(size(matched_ids) > 0, _match_rules(col("ids"))).alias("found"),
        matched_ids.alias("sentence_ids"),
    )
    return rule_matches_df.selectExpr(
        "doc_id",
        "array_max(found).license AS license",
        "array_max(found).category AS category",
        "coalesce(array_sort(array_distinct(found.license)), array()) AS licenses",
        "sentence_ids",
    )


def normalize_sentence(sentence: Column) -> Column:
    """Normalize case and spelling, strip comment markers and punctuation, and keep version numbers."""
    cleaned = regexp_replace(
        lower(sentence), r"[^\p{L}\p{N}.]++|(?<!\d)\.|\.(?!\d)", " "
    )
    replacements = {" {2,}": " ", **known.SPELLING_REPLACEMENTS}.items()
    return trim(
        reduce(lambda text, pair: regexp_replace(text, *pair), replacements, cleaned)
    )


def _match_sentence_ids(sentence: Column) -> Column:
    """Return the IDs matching a sentence. A sentence that combines notices has multiple IDs."""

    def match_patterns(text: Column) -> Column:
        matches = [
            struct(
                regexp_instr(text, lit(rf"\b{pattern}\b")).alias("at"), lit(sentence_id)
            )
            for sentence_id, pattern in known.SENTENCE_PATTERNS.items()
        ]
        ids = sort_array(F.filter(array(matches), lambda match: match.at > 0)).col2
        return when(
            ~text.rlike(known.NEGATION_PATTERN),
            _bind_once(ids, _drop_redundant_fallback),
        )

    matched_ids = when(
        sentence.rlike(known.LICENSE_KEYWORD_PATTERN),
        _bind_once(normalize_sentence(sentence), match_patterns),
    )
    placeholder = when(
        sentence.rlike(_WORD_PATTERN), array(lit(_UNMATCHED_SENTENCE_ID))
    )
    return coalesce(matched_ids, placeholder, array())


def _drop_redundant_fallback(names: Column) -> Column:
    without_fallback = when(
        size(names) > 1, array_remove(names, known.FALLBACK_SENTENCE_ID)
    )
    return without_fallback.when(size(names) == 1, names)


def _match_rules(sentence_ids: Column) -> Column:
    """Apply the rules in order. Each match consumes its sentences so later rules cannot use them."""

    def build_outcome(rule: known.LicenseRule) -> Column:
        rank = lit(known.CATEGORIES.index(rule.category))
        name = lit(rule.license)
        category = lit(rule.category)
        return struct(
            rank.alias("rank"), name.alias("license"), category.alias("category")
        )

    def apply_rule(acc: Column, rule: Column) -> Column:
        remaining = regexp_replace(
            acc.rest, rule.pattern, lit(f" {_UNMATCHED_SENTENCE_ID}")
        )
        matches = when(
            rlike(acc.rest, rule.pattern), array_append(acc.found, rule.outcome)
        )
        return struct(
            remaining.alias("rest"), matches.otherwise(acc.found).alias("found")
        )

    rules = [
        struct(
            lit(_build_rule_pattern(rule)).alias("pattern"),
            build_outcome(rule).alias("outcome"),
        )
        for rule in known.RULES
    ]
    empty_matches = array().cast(
        "array<struct<rank: int, license: string, category: string>>"
    )
    id_sequence = concat_ws(" ", lit(""), sentence_ids, lit(""))
    initial_state = struct(id_sequence.alias("rest"), empty_matches.alias("found"))
    return aggregate(array(rules), initial_state, apply_rule).found


def _build_rule_pattern(rule: known.LicenseRule) -> str:
    tokens = f"{known.PREAMBLE} {rule.sentences}".split()
    parts = (
        f"(?: {re.escape(token.rstrip('?'))}(?= )){'?' * token.endswith('?')}"
        for token in tokens
    )
    return "".join(parts)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return transform(array(value), func)[0]
