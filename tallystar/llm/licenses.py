"""Detect licence notices by sentence matching, in a single pass of built-in Spark functions.

Based on German, Manabe and Inoue, "A sentence-matching method for automatic license
identification of source code files" (2010).
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    concat,
    exists,
    expr,
    lit,
    lower,
    regexp_like,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from tallystar.llm.frames import quoted_col, let
from tallystar.llm.license_rules import (
    CATEGORIES,
    LEGAL_KEYWORDS,
    GRANTING_PHRASE,
    FALLBACK_RULE,
    RULES,
    SENTENCE_PATTERNS,
    SHORT_NAME,
    LicenseRule,
)

UNKNOWN = "UNKNOWN"

_PROSE = "PROSE"
_COMMENT_MARKS = r"[ \t\r#*/;%>!-]*+"
_NOTICE_OPENERS = (
    "Copyright|Licen[sc]e[d:]|Released|Distributed|Permission|SPDX|This |All "
)
_SENTENCE_END = "|".join(
    [
        r"[.!?](?<!\b[vV]\.)(?<!\bInc\.)(?<!\bLtd\.)[\"')]?\s",
        rf"\n(?={_COMMENT_MARKS}(?:\n|{_NOTICE_OPENERS}))",
        r":[ \t\r]*+\n(?=[^\p{L}\n]*+Redistribution)",
    ]
)
_SPDX_TAG = "SPDX-License-Identifier:"
# Matches one operand of an SPDX expression, from the tag or previous match to the next operator.
_SPDX_OPERAND = rf"((?:{_SPDX_TAG}|\G(?!\A))[\w .+()-]{{1,200}}?) (?:AND|OR) "
_SPDX_LINE = rf"({_SPDX_TAG}[\w \t.+()*/>-]*+)\r?\n"
_LIST_MARK = r"^(?:\d{1,2}|[a-z])?$"


def scan_licenses(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Scan the full text of each document and add licence detection columns.

    - `license_sentences`: the identifiers of the legal sentences in order, with UNKNOWN for those
      that contain legal wording but match no known pattern.
    - `licenses`: the matching licences, in rule order. Includes every licence in an SPDX
      expression, whether joined by AND or OR.
    - `license`, `license_category`: the most restrictive match, with ties going to the earlier
      rule. Without a match, `license` is null and the category is "unknown" if there are legal
      sentences and "none" otherwise, including for null and empty texts.

    Preserves all rows, including duplicates. Existing columns with these names are overwritten and
    all others are preserved.
    """
    scanned_df = docs.withColumn(
        "license_sentences", sentence_identifiers(quoted_col(text_column))
    )
    scanned_df = scanned_df.withColumn(
        "licenses", _matching_rules(col("license_sentences"))
    )
    legal_sentences = array_remove("license_sentences", _PROSE)
    strictest_rule = array_max("licenses")
    default_category = when(size(legal_sentences) > 0, "unknown").otherwise("none")
    return scanned_df.withColumns(
        {
            "license_sentences": legal_sentences,
            "licenses": array_distinct(col("licenses")["license"]),
            "license": strictest_rule["license"],
            "license_category": coalesce(strictest_rule["category"], default_category),
        }
    )


def sentence_identifiers(text: Column) -> Column:
    """Return an identifier per sentence, or an empty array if the text cannot contain a notice."""
    sentences = split(_split_spdx_expressions(text), _SENTENCE_END)
    identifiers = array_compact(transform(sentences, _classify_sentence))
    return when(_may_hold_notice(text), identifiers).otherwise(
        array().cast("array<string>")
    )


def _split_spdx_expressions(text: Column) -> Column:
    """Rewrite the text so each licence in an SPDX expression is a separate sentence."""
    split_text = regexp_replace(text, _SPDX_OPERAND, f"$1\n{_SPDX_TAG} ")
    terminated_text = regexp_replace(split_text, _SPDX_LINE, "$1.\n")
    return when(text.contains(_SPDX_TAG), terminated_text).otherwise(text)


def _may_hold_notice(text: Column) -> Column:
    """Prefilter to skip matching: false only if no sentence is known or contains legal wording."""
    return _has_legal_keyword(text) | lower(text).rlike(GRANTING_PHRASE)


def _has_legal_keyword(text: Column) -> Column:
    keywords = array(*map(lit, LEGAL_KEYWORDS))
    return let(
        lower(text),
        lambda lowered: exists(keywords, lambda keyword: lowered.contains(keyword)),
    )


def _normalize_sentence(sentence: Column) -> Column:
    normalized = replace(lower(sentence), lit("licence"), lit("license"))
    normalized = replace(normalized, lit("©"), lit(" copyright "))
    normalized = regexp_replace(normalized, r"\+(?<=\d\+)", " or later ")
    return trim(regexp_replace(normalized, r"[^\p{L}\p{N}]+", " "))


def _classify_sentence(sentence: Column) -> Column:
    """Return the identifier of a sentence.

    List markers and empty sentences return null so they do not interrupt a rule's sequence.
    """

    def classify(normalized: Column) -> Column:
        cases = when(normalized.rlike(_LIST_MARK), None).when(
            ~_may_hold_notice(sentence), _PROSE
        )
        for name, pattern in SENTENCE_PATTERNS.items():
            cases = cases.when(normalized.rlike(rf"\b(?:{pattern})\b"), name)
        is_legal = _has_legal_keyword(sentence) | (
            normalized.rlike(GRANTING_PHRASE) & normalized.rlike(SHORT_NAME)
        )
        return cases.when(is_legal, UNKNOWN).otherwise(_PROSE)

    return let(_normalize_sentence(sentence), classify)


def _matching_rules(identifiers: Column) -> Column:
    """Return the matching rules as structs that sort by restrictiveness."""
    rules = array(*(_rule_struct(rule, index) for index, rule in enumerate(RULES)))
    fallback_rules = array(_rule_struct(FALLBACK_RULE, len(RULES)))
    no_matches = F.slice(fallback_rules, 1, 0)
    sequence = concat(lit("<"), array_join(identifiers, "><"), lit(">"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        remaining = regexp_replace(acc["rest"], rule["pattern"], lit("<>"))
        matches = array_append(acc["found"], rule)
        updated = struct(remaining.alias("rest"), matches.alias("found"))
        return when(regexp_like(acc["rest"], rule["pattern"]), updated).otherwise(acc)

    def apply_fallback(acc: Column) -> Column:
        fallback_matches = F.filter(
            fallback_rules, lambda rule: regexp_like(acc["rest"], rule["pattern"])
        )
        return when(size(acc["found"]) > 0, acc["found"]).otherwise(fallback_matches)

    initial = struct(sequence.alias("rest"), no_matches.alias("found"))
    return when(
        size(identifiers) > 0, aggregate(rules, initial, apply_rule, apply_fallback)
    ).otherwise(no_matches)


def _rule_struct(rule: LicenseRule, index: int) -> Column:
    tokens = (token.partition("?") for token in rule.sequence.split())
    pattern = "".join(
        f"(?:<{re.escape(name)}>){quantifier}" for name, quantifier, _ in tokens
    )
    return expr(
        f"struct({CATEGORIES.index(rule.category)} AS strictness, {-index} AS precedence,"
        f" '{rule.license}' AS license, '{rule.category}' AS category, r'{pattern}' AS pattern)"
    )
