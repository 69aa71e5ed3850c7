"""Licence detection by sentence matching (German, Manabe and Inoue, 2010), implemented as column expressions.

Text is split into sentences, and each is normalised and mapped to the ids of the known licence sentences it contains.
The resulting sequence is matched against the rules in order. A rule consumes the sentences it matches, so a
three-clause licence is not also reported as the two-clause licence it contains. No shuffle is required.
"""

import operator
import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    flatten,
    get,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from knotwork.llm.columns import evaluate_once, null_to_empty, with_struct_fields
from knotwork.llm.license_catalog import (
    CATEGORIES,
    COMMON_LICENSES,
    PROPRIETARY,
    LicenseCatalog,
    LicenseRule,
)

# Don't split on a single line break, because notices are usually wrapped, or on the dot in "v. 2.0".
SENTENCE_END_PATTERN = r"(?<=[.!?])(?<!\bv\.)\s+|\n[ \t\r]*\n"

# Placeholder for an unrecognised sentence, and how many are allowed between two sentences of a rule.
UNKNOWN_SENTENCE_ID = "?"
MAX_UNKNOWN_BETWEEN = 3


def scan_licenses(
    documents: DataFrame, catalog: LicenseCatalog = COMMON_LICENSES
) -> DataFrame:
    """Add the known `sentence_ids` of each `text`, its `licenses`, and the effective `license` with its `category`.

    `licenses` is deduplicated and sorted. The effective licence is the most restrictive, with ties broken by rule
    order. "All rights reserved" counts only if no licence is granted, since open licences often start with it. Text
    without a licence, including null or empty text, yields empty arrays and nulls. Each row is scanned independently
    and in full.
    """
    ranked_rules = sorted(
        catalog.rules, key=lambda rule: CATEGORIES.index(rule.category)
    )
    categories = {rule.license: rule.category for rule in ranked_rules}
    proprietary_licenses = _string_array(
        name for name, category in categories.items() if category == PROPRIETARY
    )
    category_map = map_from_arrays(
        _string_array(categories), _string_array(categories.values())
    )

    def resolve_licenses(matches: Column) -> Column:
        grants = array_except(matches, proprietary_licenses)
        return sort_array(
            when(size(grants) > 0, grants).otherwise(array_distinct(matches))
        )

    def build_result(sentence_ids: Column, licenses: Column) -> Column:
        effective_license = get(array_intersect(_string_array(categories), licenses), 0)
        return struct(
            array_remove(sentence_ids, UNKNOWN_SENTENCE_ID).alias("sentence_ids"),
            licenses.alias("licenses"),
            effective_license.alias("license"),
            category_map[effective_license].alias("category"),
        )

    def classify(sentence_ids: Column) -> Column:
        return evaluate_once(
            evaluate_once(_match_rules(sentence_ids, catalog.rules), resolve_licenses),
            lambda licenses: build_result(sentence_ids, licenses),
        )

    return with_struct_fields(
        documents,
        evaluate_once(_extract_sentence_ids(null_to_empty("text"), catalog), classify),
    )


def _string_array(values) -> Column:
    return lit(list(values)).cast("array<string>")


def _extract_sentence_ids(text: Column, catalog: LicenseCatalog) -> Column:
    """Return the text's sentence ids in order. Texts and sentences without a prefilter keyword skip regex matching."""

    def has_keyword(lower_text: Column) -> Column:
        return reduce(operator.or_, map(lower_text.contains, catalog.cues))

    def identify_sentence(sentence: Column) -> Column:
        known_ids = evaluate_once(
            _normalise(sentence),
            lambda normalised: _match_known_sentences(normalised, catalog),
        )
        return coalesce(
            when(has_keyword(sentence), known_ids), _string_array([UNKNOWN_SENTENCE_ID])
        )

    def extract_ids(lower_text: Column) -> Column:
        sentence_ids = flatten(
            transform(split(lower_text, SENTENCE_END_PATTERN), identify_sentence)
        )
        return when(has_keyword(lower_text), sentence_ids).otherwise(_string_array([]))

    return evaluate_once(lower(text), extract_ids)


def _normalise(lower_text: Column) -> Column:
    return replace(
        regexp_replace(lower_text, r"[^\p{L}\p{N}]+", " "), lit("licenc"), lit("licens")
    )


def _match_known_sentences(normalised: Column, catalog: LicenseCatalog) -> Column:
    """Return matching sentence ids by position, or null if none. Lines without a full stop can yield several."""
    positions = (
        struct(
            regexp_instr(normalised, lit(rf"\b{pattern}\b")).alias("place"),
            lit(name).alias("id"),
        )
        for name, pattern in catalog.sentences.items()
    )
    matched_ids = sort_array(
        F.filter(array(*positions), lambda sentence: sentence["place"] > 0)
    )["id"]
    return evaluate_once(matched_ids, lambda ids: when(size(ids) > 0, ids))


def _match_rules(sentence_ids: Column, rules: tuple[LicenseRule, ...]) -> Column:
    """Return the licences whose rules match. Each rule in turn replaces its matched sentences with `<licence>`."""
    gap_pattern = rf"(?: {re.escape(UNKNOWN_SENTENCE_ID)}){{0,{MAX_UNKNOWN_BETWEEN}}} "
    rewritten = array_join(sentence_ids, " ")
    for rule in rules:
        pattern = rf"(?<!\S){gap_pattern.join(map(re.escape, rule.sentence_ids))}(?!\S)"
        rewritten = regexp_replace(rewritten, pattern, f"<{rule.license}>")
    return when(
        size(sentence_ids) > 0, regexp_extract_all(rewritten, lit("<([^>]+)>"))
    ).otherwise(_string_array([]))
