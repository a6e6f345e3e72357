"""Sentence-based licence detection (German et al., 2010) in pure Spark SQL.

Each text is split into normalised sentences, known sentences are replaced by their IDs, and the ID
sequence is matched against ordered rules. Everything runs in the scan stage, with no shuffle.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.llm.license_rules import (
    CATEGORIES,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

_UNKNOWN_SENTENCE = "?"
# Terminal punctuation or a colon before whitespace, except after abbreviations and labels common in notices.
_SENTENCE_END = (
    r"[.!?:](?=\s)(?<!\bv\.|\binc\.|\bltd\.|\bcorp\.|software:|identifier:|license:)"
)


def scan_licenses(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    max_gap: int = 2,
) -> DataFrame:
    """Detect the licences declared in the full text of each document.

    A pattern must match an entire sentence, or whole lines within one. Notices wrapped in code comments are
    therefore detected, while licences that are only mentioned or negated are not. A rule matches its sentences
    in order, with at most ``max_gap`` unknown sentences between consecutive ones. If several rules start at
    the same sentence, the longest takes precedence. Matches never overlap.

    Returns one row per row of ``docs``: ``doc_id``, ``licenses`` (sorted, distinct), ``category`` (the most
    restrictive one found, or null) and ``sentence_ids`` (the known sentences in order). Results depend only
    on the text, even for null or duplicate ids; a null or empty text has no matches.
    """
    if missing := {name for rule in rules for name in rule.sentences} - set(sentences):
        raise ValueError(f"rules use unknown sentences: {sorted(missing)}")
    rules = sorted(rules, key=lambda rule: -len(rule.sentences))
    patterns = [_rule_pattern(rule, max_gap) for rule in rules]

    def resolve_license(matched: Column) -> Column:
        results = (
            F.struct(F.lit(CATEGORIES.index(rule.category)), F.lit(rule.license))
            for rule in rules
        )
        finding = F.coalesce(
            *(
                F.when(matched.rlike(f"^{pattern}$"), result)
                for pattern, result in zip(patterns, results)
            )
        )
        return finding.cast("struct<severity: int, license: string>")

    sentence_ids_df = docs.select(
        "doc_id",
        _identify_sentences(_normalised_sentences(docs["text"]), sentences).alias(
            "ids"
        ),
    )
    id_sequence = F.concat(F.lit("<"), F.array_join("ids", "><"), F.lit(">"))
    matches = F.regexp_extract_all(
        id_sequence, F.lit(rf"(?=<\w)(?:{'|'.join(patterns)})"), 0
    )
    return sentence_ids_df.withColumn(
        "findings", F.transform(F.array_distinct(matches), resolve_license)
    ).select(
        "doc_id",
        F.sort_array(F.array_distinct("findings.license")).alias("licenses"),
        F.get(F.lit(list(CATEGORIES)), F.array_max("findings.severity")).alias(
            "category"
        ),
        F.array_remove("ids", _UNKNOWN_SENTENCE).alias("sentence_ids"),
    )


def _normalised_sentences(text: Column) -> Column:
    """Split text into lower-case sentences, with words separated by one space, or one newline at a line break."""

    def normalise(sentence: Column) -> Column:
        cleaned = F.regexp_replace(
            sentence, r"[^\p{L}\p{N}\n]{2,}|[^\p{L}\p{N}\n ]", " "
        )
        return F.btrim(F.regexp_replace(cleaned, r" ?\n[ \n]*", "\n"), F.lit(" \n"))

    lowercased = F.replace(
        F.lower(F.coalesce(text.cast("string"), F.lit(""))),
        F.lit("licenc"),
        F.lit("licens"),
    )
    return F.transform(F.split(lowercased, _SENTENCE_END), normalise)


def _identify_sentences(
    sentences: Column, sentence_patterns: Mapping[str, str]
) -> Column:
    """Map normalised sentences to their IDs in order, using ``_UNKNOWN_SENTENCE`` where no pattern matches."""
    combined_pattern = _whole_line_pattern(
        "|".join(f"(?:{pattern})" for pattern in sentence_patterns.values())
    )

    def find_sentence_ids(sentence: Column) -> Column:
        positions = [
            F.struct(
                F.regexp_instr(sentence, F.lit(_whole_line_pattern(pattern))).alias(
                    "at"
                ),
                F.lit(name).alias("id"),
            )
            for name, pattern in sentence_patterns.items()
        ]
        matches = F.sort_array(
            F.filter(F.array(positions), lambda position: position["at"] > 0)
        )
        return F.when(sentence.rlike(combined_pattern), matches["id"]).otherwise(
            F.array(F.lit(_UNKNOWN_SENTENCE))
        )

    return F.flatten(F.transform(sentences, find_sentence_ids))


def _whole_line_pattern(pattern: str) -> str:
    """Anchor a pattern to line boundaries, allowing a leading list number and a line break at any space."""
    return r"(?md)^(?:\d )?(?:{})$".format(pattern).replace(" ", r"\s")


def _rule_pattern(rule: LicenseRule, max_gap: int) -> str:
    gap_pattern = f"(?:<{re.escape(_UNKNOWN_SENTENCE)}>){{0,{max_gap}}}"
    return gap_pattern.join(f"<{re.escape(name)}>" for name in rule.sentences)
