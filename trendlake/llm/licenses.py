"""Detect the licenses declared in documents with rule-based sentence matching.

Follows German, Manabe and Inoue, "A Sentence-Matching Method for Automatic License
Identification of Source Code Files" (ASE 2010). Each text is split into sentences, which are
normalised and mapped to the ids of known license sentences. The id sequence is then matched
against ordered rules. The whole scan is a single projection of Spark SQL functions, with no
shuffle.
"""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    trim,
    upper,
    when,
    zip_with,
)

from trendlake.llm.license_rules import (
    CONTEXTS,
    CUES,
    QUALIFIERS,
    RULES,
    SENTENCE_PATTERNS,
    NORMALISATION_RULES,
    LICENSE_CATEGORIES,
)
from trendlake.llm.texts import drop_null_ids

# Don't split on a single line break, because license texts are usually wrapped, or after "v.".
_SENTENCE_END = r"\.(?<!\bv\.)\s|\n[^\p{L}\p{N}\n]*+\n"
_SPDX_TAG = (
    r"SPDX-License-Identifier:[ \t(]*([\w.+-]+(?:[ )]+(?:OR|AND|WITH)[ (]+[\w.+-]+)*+)"
)
_SPDX_NAME = r"(?<![\w.+-]|WITH )(?!(?:OR|AND|WITH)\b)[\w.+-]*[\w+]"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Return one row per input row, with the license information found in its full text.

    - ``sentence_ids``: ids of the known license sentences, in order of appearance.
    - ``licenses``: licenses matched by the rules, then those in SPDX tags, deduplicated.
    - ``unmatched_ids``: license sentences that match no rule and need manual review.
    - ``terms``: the most restrictive of the ``LICENSE_CATEGORIES`` among the licenses. Falls back
      to ``unknown`` if there is other license text, and to ``none`` otherwise.

    A null or empty text yields empty lists and ``terms`` of ``none``.
    """
    lowercased = drop_null_ids(docs).select(
        "doc_id", "text", lower("text").alias("lowered")
    )
    extracted = lowercased.select(
        "doc_id",
        when(col("lowered").rlike(CUES), _extract_sentence_ids(col("lowered")))
        .otherwise(array())
        .alias("sentence_ids"),
        _extract_spdx_licenses(col("text")).alias("tagged"),
    )
    rule_results = extracted.withColumn("outcome", _apply_rules(col("sentence_ids")))
    matched_licenses = regexp_extract_all("outcome", lit(r"<(\S+)>"))
    detections = rule_results.select(
        "doc_id",
        "sentence_ids",
        array_union(matched_licenses, "tagged").alias("licenses"),
        regexp_extract_all("outcome", lit(r"(?<!\S)([^<\s]\S*)")).alias(
            "unmatched_ids"
        ),
    )
    return detections.withColumn(
        "terms", _strictest_category(col("licenses"), col("unmatched_ids"))
    )


def normalise_sentence(sentence: Column) -> Column:
    """Strip punctuation from a lowercased sentence and canonicalise its license terms."""
    cleaned = trim(
        regexp_replace(sentence, r"(?:[^\p{L}\p{N}©.]|(?<!\d)\.|\.(?!\d))++", " ")
    )
    return functools.reduce(
        lambda text, rule: regexp_replace(text, *rule), NORMALISATION_RULES, cleaned
    )


def _extract_sentence_ids(text: Column) -> Column:
    sentences = F.filter(
        split(text, _SENTENCE_END), lambda sentence: sentence.rlike(CUES)
    )
    ids_per_sentence = transform(
        transform(sentences, normalise_sentence), _identify_sentence
    )
    return flatten(transform(ids_per_sentence, _drop_trailing_qualifiers))


def _drop_trailing_qualifiers(ids: Column) -> Column:
    """Drop a sentence's trailing qualifiers, so that rules don't apply them to the next one."""

    def should_keep(_: Column, index: Column) -> Column:
        return exists(
            F.slice(ids, index + 1, size(ids)), lambda x: ~x.isin(*QUALIFIERS)
        )

    return F.filter(ids, should_keep)


def _identify_sentence(sentence: Column) -> Column:
    """Return the ids that a sentence matches, in order. Multiple clauses can yield several."""
    matches = [
        _find_matches(sentence, sentence_id, pattern)
        for sentence_id, pattern in SENTENCE_PATTERNS
    ]
    return sort_array(concat(*matches))["id"]


def _find_matches(sentence: Column, sentence_id: str, sentence_pattern: str) -> Column:
    """Return every match of a pattern as a struct of its starting word index ``at`` and ``id``."""
    pattern = rf"(?<!\S)(?:{sentence_pattern})(?!\S)"

    def build_match_struct(position: Column, match: Column) -> Column:
        match_id = lit(sentence_id)
        if "$" in sentence_id:
            match_id = translate(
                upper(regexp_replace(match, pattern, sentence_id)), " ", "-"
            )
        return struct(position.alias("at"), match_id.alias("id"))

    # Spark only reports the position of the first match, so mark each match with "#", which never
    # occurs in a normalised sentence.
    words = split(regexp_replace(sentence, pattern, "#$0"), " ")
    positions = transform(
        words, lambda word, position: when(word.startswith("#"), position)
    )
    positions = F.filter(positions, lambda position: position.isNotNull())
    matches = zip_with(
        positions, regexp_extract_all(sentence, lit(pattern), 0), build_match_struct
    )
    has_match = sentence.rlike(pattern)
    if sentence_id in CONTEXTS:
        has_match &= sentence.rlike(CONTEXTS[sentence_id])
    return when(has_match, matches).otherwise(array())


def _apply_rules(sentence_ids: Column) -> Column:
    """Join the sentence ids into one string and replace each rule match with ``<license>``."""
    sequence = concat(array_join(sentence_ids, " "), lit(" "))
    for name, rule in RULES:
        sequence = regexp_replace(
            sequence, rf"(?<!\S)(?:{rule}) ", f"<{name}> " if name else ""
        )
    return sequence


def _extract_spdx_licenses(text: Column) -> Column:
    expressions = array_join(regexp_extract_all(text, lit(_SPDX_TAG)), " ")
    names = regexp_extract_all(expressions, lit(_SPDX_NAME), 0)
    return when(text.contains("SPDX-"), names).otherwise(array())


def _strictest_category(licenses: Column, unmatched_ids: Column) -> Column:
    names = array_join(licenses, " ")
    categories = [
        when(names.rlike(rf"(?<!\S)(?:{pattern})"), category)
        for category, pattern in LICENSE_CATEGORIES
    ]
    has_license_text = size(licenses) + size(unmatched_ids) > 0
    return coalesce(*categories, when(has_license_text, "unknown").otherwise("none"))
