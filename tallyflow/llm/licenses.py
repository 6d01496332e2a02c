"""License detection by sentence matching (German, Manabe and Inoue, 2010), using built-in Spark functions.

Each text is normalised and split into sentences. Each sentence is mapped to a known license sentence ID or to
"unknown", and the sequence of IDs is matched against ordered rules. Merely mentioning a license therefore does not
count as a match, and licenses that share sentences are distinguished by sentence order.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_sort,
    coalesce,
    col,
    get,
    inline,
    lit,
    lower,
    named_struct,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    size,
    str_to_map,
    struct,
    transform,
    translate,
    try_element_at,
    when,
)

from tallyflow.llm.license_rules import (
    COPYLEFT,
    PERMISSIVE,
    RESERVED,
    RESTRICTED,
    LicenseCatalogue,
    build_default_catalogue,
)

NO_LICENSE = "none"
# Most restrictive first. RESERVED comes last because open licenses often begin with "All rights reserved".
CATEGORIES = (RESTRICTED, COPYLEFT, PERMISSIVE, RESERVED)
_UNKNOWN = "?"

# (pattern, replacement) pairs, applied in order to lowercase text. The output contains only words, spaces, and a newline
# at each possible sentence boundary. The patterns behave the same in the Java and Python regex engines.
_NORMALIZATION_RULES = (
    (r"[.!?;:](?=\s)|\r", "\n"),
    (r"(?<=\d)\.0\b|\bv\s*(?=\d)|(?<=gpl)v(?=\d)", " "),
    (r"[^\w\n]+", " "),
    (r"spdx license identifier\s", "\nlicensed under "),
    (r"\b(?:the|an?|licen[sc]e|version|international|unported|universal)\b", " "),
    (r" {2,}", " "),
    (r" ?\n[ \n]*", "\n"),
    (r"^\s+|(?<=\S)\s+$", ""),
    (
        r"\b(?:(?:this\s)?(?:work|file|code|software|program|project|content|text|page|article|document)\sis\s)?"
        r"(?:licen[sc]ed|released|distributed|published|available)\sunder(?:\sterms\sof)?\b",
        "licensed under",
    ),
    (r"neither\sname\sof\s[\w\s]{1,80}?\snor\s", "neither name of holder nor "),
    (r"provided\sby\s[\w\s]{1,80}?\sas\sis\s", "provided by holder as is "),
)


def scan_licenses(
    docs: DataFrame, catalogue: LicenseCatalogue | None = None, max_gap: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, known `sentences` in order, sorted matching `licenses`, and license `category`.

    Up to `max_gap` unknown sentences, such as list numbers, may appear between two sentences of a rule. Known sentences
    may span lines and include comment markers. The category is the first match in `CATEGORIES`. Null or empty text,
    or text without a license, yields two empty arrays and the category "none". No shuffle is required.
    """
    catalogue = catalogue or build_default_catalogue()
    id_by_variant = {
        normalise(variant): name
        for name, variants in catalogue.sentences.items()
        for variant in variants
    }
    known_pattern = "|".join(
        variant.replace(" ", r"\s")
        for variant in sorted(id_by_variant, key=len, reverse=True)
    )
    id_map = str_to_map(
        lit(",".join(f"{variant}:{name}" for variant, name in id_by_variant.items()))
    )

    def identify_sentences(lower_text: Column) -> Column:
        text = reduce(
            lambda acc, rule: regexp_replace(acc, f"(?U){rule[0]}", rule[1]),
            _NORMALIZATION_RULES,
            lower_text,
        )
        sentences = regexp_extract_all(
            text, lit(rf"(?:{known_pattern})(?=\n|\z)|[^\n]+"), 0
        )
        sentence_ids = transform(
            sentences,
            lambda sentence: try_element_at(id_map, translate(sentence, "\n", " ")),
        )
        # Prefilter on the cues: this is much cheaper than normalising, and every known sentence contains one.
        return when(
            reduce(or_, map(lower_text.contains, catalogue.cues)), sentence_ids
        ).otherwise(array())

    gap_pattern = rf"(?: \{_UNKNOWN}){{0,{max_gap}}} "
    rules = array(
        *(
            named_struct(
                *map(
                    lit,
                    (
                        "license",
                        rule.license,
                        "category",
                        rule.category,
                        "pattern",
                        pattern,
                    ),
                )
            )
            for rule in catalogue.rules
            for pattern in [
                rf"(?:^| ){gap_pattern.join(map(re.escape, rule.sentences))}(?: |$)"
            ]
        )
    )

    def match_rules(sentence_ids: Column) -> Column:
        sequence = array_join(sentence_ids, " ", _UNKNOWN)
        known_ids = array_compact(sentence_ids)
        matched = when(
            size(known_ids) > 0,
            F.filter(rules, lambda rule: regexp_like(sequence, rule["pattern"])),
        )
        return struct(
            known_ids.alias("sentences"), coalesce(matched, array()).alias("rules")
        )

    # A single-element array binds each step's input to a lambda variable, so Spark does not recompute it on every use.
    matches = inline(
        transform(transform(array(lower("text")), identify_sentences), match_rules)
    )
    categories = array_intersect(lit(list(CATEGORIES)), col("rules.category"))
    return docs.select("doc_id", matches).select(
        "doc_id",
        "sentences",
        array_sort(array_distinct("rules.license")).alias("licenses"),
        coalesce(get(categories, 0), lit(NO_LICENSE)).alias("category"),
    )


def normalise(sentence: str) -> str:
    """Normalise a catalogue sentence into its lookup key."""
    return " ".join(
        reduce(
            lambda acc, rule: re.sub(*rule, acc), _NORMALIZATION_RULES, sentence.lower()
        ).split()
    )
