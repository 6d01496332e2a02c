"""Test license detection using synthetic notices with fictional copyright holders."""

import textwrap

from tallyflow.llm.license_rules import build_default_catalogue
from tallyflow.llm.licenses import normalise, scan_licenses
from tests.comparing import get_query_plan
from tests.llm.texts import EDGE_CASE_TEXTS, documents, make_prose

CATALOGUE = build_default_catalogue()


def make_license_text(*sentence_names, between=" "):
    return between.join(f"{CATALOGUE.sentences[name][0]}." for name in sentence_names)


def as_comment(text):
    return textwrap.indent(textwrap.fill(text, 50), " * ")


BSD = ("bsd.grant", "bsd.source", "bsd.binary")
CASES = {
    f"{make_prose(0, 30)}\nReleased under the MIT License.": (["MIT"], "permissive"),
    "This work is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0"],
        "copyleft",
    ),
    "Distributed under the terms of the GPLv2!": (["GPL-2.0"], "copyleft"),
    "// SPDX-License-Identifier: LGPL-2.1\r\nint x;": (["LGPL-2.1"], "copyleft"),
    'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not': (
        ["Apache-2.0"],
        "permissive",
    ),
    "Licensed under CC BY 4.0. Licensed under CC BY-NC 4.0.": (
        ["CC-BY-4.0", "CC-BY-NC-4.0"],
        "restricted",
    ),
    "© 2031 Nobody. ALL RIGHTS RESERVED": (["All-Rights-Reserved"], "reserved"),
    as_comment(make_license_text("reserved", "mit.grant", "mit.notice")): (
        ["All-Rights-Reserved", "MIT"],
        "permissive",
    ),
    as_comment(make_license_text("gnu.free", "gnu.terms.AGPL-3.0")): (
        ["AGPL-3.0"],
        "copyleft",
    ),
    make_license_text(*BSD, "bsd.disclaimer", between="\n1. "): (
        ["BSD-2-Clause"],
        "permissive",
    ),
    make_license_text(*BSD, "bsd.endorsement", "bsd.disclaimer").replace(
        "the copyright holder", "Nobody Inc."
    ): (
        ["BSD-3-Clause"],
        "permissive",
    ),
}
WITHOUT_LICENSE = [
    *EDGE_CASE_TEXTS,
    make_license_text("mit.notice", "mit.grant"),
    make_license_text("mit.grant", "mit.notice", between=" One. Two. Three. Four. "),
    "It is not released under the MIT License.",
    "Licensed under the MIT License is what nobody would call it.",
    "under" + " !" * 200_000,
]


def test_detects_licenses_from_ordered_sentences(spark):
    expected = CASES | dict.fromkeys(WITHOUT_LICENSE, ([], "none"))
    result_df = scan_licenses(documents(spark, list(expected)))
    assert [
        (row.licenses, row.category) for row in sorted(result_df.collect())
    ] == list(expected.values())
    assert not any(
        node in get_query_plan(result_df) for node in ("Exchange", "Python", "Arrow")
    )


def test_each_variant_matches_only_its_catalogue_sentence(spark):
    name_by_variant = {
        variant: name
        for name, variants in CATALOGUE.sentences.items()
        for variant in variants
    }
    assert len(set(map(normalise, name_by_variant))) == len(name_by_variant)
    rows = sorted(scan_licenses(documents(spark, list(name_by_variant))).collect())
    assert [row.sentences for row in rows] == [
        [name] for name in name_by_variant.values()
    ]
