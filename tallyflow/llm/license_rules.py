"""Known license sentences and matching rules used by the `licenses` module.

Sentences are quoted from the public license texts and their standard notices. Licenses use their SPDX identifiers.
"""

from __future__ import annotations

from typing import NamedTuple

PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"
RESERVED = "reserved"


class LicenseRule(NamedTuple):
    """A rule that matches when its sentences appear in order, with no other known sentence between them."""

    license: str
    category: str
    sentences: tuple[str, ...]


class LicenseCatalogue(NamedTuple):
    """Sentence variants by ID, matching rules, and lowercase prefilter keywords (`cues`). Every variant must contain a cue."""

    sentences: dict[str, tuple[str, ...]]
    rules: tuple[LicenseRule, ...]
    cues: tuple[str, ...]


# Licenses that can be declared by a one-sentence notice, as (SPDX prefix, category, versions, aliases).
_FAMILIES = (
    ("MIT", PERMISSIVE, ("",), ("Expat",)),
    ("ISC", PERMISSIVE, ("",), ()),
    ("Zlib", PERMISSIVE, ("",), ()),
    ("Unlicense", PERMISSIVE, ("",), ()),
    ("BSD-2-Clause", PERMISSIVE, ("",), ("2-Clause BSD", "Simplified BSD")),
    ("BSD-3-Clause", PERMISSIVE, ("",), ("3-Clause BSD", "New BSD")),
    ("Apache", PERMISSIVE, ("1.1", "2.0"), ("Apache Software",)),
    ("BSL", PERMISSIVE, ("1.0",), ("Boost Software",)),
    ("MPL", COPYLEFT, ("1.1", "2.0"), ("Mozilla Public",)),
    ("EPL", COPYLEFT, ("1.0", "2.0"), ("Eclipse Public",)),
    ("GPL", COPYLEFT, ("", "2.0", "3.0"), ("GNU GPL", "GNU General Public")),
    ("LGPL", COPYLEFT, ("", "2.1", "3.0"), ("GNU LGPL", "GNU Lesser General Public")),
    ("AGPL", COPYLEFT, ("", "3.0"), ("GNU AGPL", "GNU Affero General Public")),
    ("GFDL", COPYLEFT, ("", "1.3"), ("GNU Free Documentation",)),
    ("CC0", PERMISSIVE, ("", "1.0"), ("Creative Commons Zero",)),
    ("CC-BY", PERMISSIVE, ("", "3.0", "4.0"), ("Creative Commons Attribution",)),
    (
        "CC-BY-SA",
        COPYLEFT,
        ("", "3.0", "4.0"),
        ("Creative Commons Attribution-ShareAlike",),
    ),
    (
        "CC-BY-ND",
        RESTRICTED,
        ("", "3.0", "4.0"),
        ("Creative Commons Attribution-NoDerivatives",),
    ),
    (
        "CC-BY-NC",
        RESTRICTED,
        ("", "3.0", "4.0"),
        ("Creative Commons Attribution-NonCommercial",),
    ),
    (
        "CC-BY-NC-SA",
        RESTRICTED,
        ("", "3.0", "4.0"),
        ("Creative Commons Attribution-NonCommercial-ShareAlike",),
    ),
    (
        "CC-BY-NC-ND",
        RESTRICTED,
        ("", "3.0", "4.0"),
        ("Creative Commons Attribution-NonCommercial-NoDerivatives",),
    ),
)

# GNU licenses whose standard notices differ only in title and version.
_GNU_NOTICES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

_SENTENCES = {
    "reserved": (
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
    ),
    "mit.grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without'
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the"
        " Software, and to permit persons to whom the Software is furnished to do so, subject to the following"
        " conditions",
    ),
    "mit.notice": (
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions"
        " of the Software",
    ),
    "isc.grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    "bsd.grant": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
    ),
    "bsd.source": (
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the"
        " following disclaimer",
    ),
    "bsd.binary": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the"
        " following disclaimer in the documentation and/or other materials provided with the distribution",
    ),
    "bsd.advertising": (
        "All advertising materials mentioning features or use of this software must display the following"
        " acknowledgement",
    ),
    "bsd.endorsement": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
        " products derived from this software without specific prior written permission",
    ),
    "bsd.disclaimer": (
        'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED'
        " WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A"
        " PARTICULAR PURPOSE ARE DISCLAIMED",
    ),
    "gnu.free": (
        "This program is free software",
        "This library is free software",
        "This file is free software",
    ),
    "gnu.warranty": (
        "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE",
    ),
    "mpl.subject": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "unlicense.release": (
        "This is free and unencumbered software released into the public domain",
    ),
}

_RULES = (
    LicenseRule("All-Rights-Reserved", RESERVED, ("reserved",)),
    LicenseRule("MIT", PERMISSIVE, ("mit.grant", "mit.notice")),
    LicenseRule("ISC", PERMISSIVE, ("isc.grant",)),
    LicenseRule(
        "BSD-2-Clause",
        PERMISSIVE,
        ("bsd.grant", "bsd.source", "bsd.binary", "bsd.disclaimer"),
    ),
    LicenseRule(
        "BSD-3-Clause",
        PERMISSIVE,
        ("bsd.grant", "bsd.source", "bsd.binary", "bsd.endorsement"),
    ),
    LicenseRule(
        "BSD-4-Clause",
        PERMISSIVE,
        ("bsd.grant", "bsd.source", "bsd.binary", "bsd.advertising", "bsd.endorsement"),
    ),
    LicenseRule("MPL-2.0", COPYLEFT, ("mpl.subject",)),
    LicenseRule("Unlicense", PERMISSIVE, ("unlicense.release",)),
)

_CUES = (
    "under",
    "licen",
    "right",
    "software",
    "permitted",
    "warranty",
    "rechte",
    "droits",
    "derechos",
)


def build_default_catalogue() -> LicenseCatalogue:
    """Build a catalogue from the license texts and headers above, plus a "Licensed under ..." notice for each license."""
    sentences, rules = dict(_SENTENCES), list(_RULES)
    for prefix, category, versions, aliases in _FAMILIES:
        for version in versions:
            spdx_id = f"{prefix}-{version}".rstrip("-")
            sentences[f"notice.{spdx_id}"] = tuple(
                f"Licensed under {alias} {version}" for alias in (prefix, *aliases)
            )
            rules.append(LicenseRule(spdx_id, category, (f"notice.{spdx_id}",)))
    for spdx_id, (title, version) in _GNU_NOTICES.items():
        sentences[f"gnu.terms.{spdx_id}"] = (
            f"you can redistribute it and/or modify it under the terms of the {title} as published by the Free Software"
            f" Foundation, either version {version} of the License, or (at your option) any later version",
        )
        rules.append(
            LicenseRule(spdx_id, COPYLEFT, ("gnu.free", f"gnu.terms.{spdx_id}"))
        )
        rules.append(
            LicenseRule(spdx_id, COPYLEFT, (f"gnu.terms.{spdx_id}", "gnu.warranty"))
        )
    return LicenseCatalogue(sentences, tuple(rules), _CUES)
