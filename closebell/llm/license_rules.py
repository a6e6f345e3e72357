"""Sentence patterns for licence detection, and rules that map sentence sequences to licences.

Patterns are regular expressions over normalised text: lower-case letters, digits and single spaces, so
"Version 2.0," becomes "version 2 0". They are based on the standard licence texts and notices. Licences are
named by their SPDX identifiers.
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A licence, its restrictiveness category, and the ordered sentence IDs that identify it."""

    license: str
    category: str
    sentences: tuple[str, ...]


# Ordered from least to most restrictive.
CATEGORIES = ("public-domain", "permissive", "copyleft", "restricted", "proprietary")

_WORD_GAP = r"(?:\w+ ){0,12}?"
_SENTENCE_TAIL = r"(?: \w+){0,150}?"
_SUBJECT = r"(?:(?:this|these|the|all|it|content|text|code) (?:\w+ ){0,4}?(?:is|are) )?"
_LICENSED_UNDER = (
    rf"(?:{_SUBJECT}(?:licensed|released|distributed|published|provided|(?:made )?available) under "
    r"(?:the terms of )?(?:the |an? )?|spdx license identifier |license )"
)
_NAME_SUFFIX = r"(?: (?:international|unported|universal))?(?: public)?(?: license)?"


def _statement_pattern(name_pattern: str) -> str:
    """Build a regex for a sentence that only states that a work is under the named licence."""
    return f"{_LICENSED_UNDER}(?:{name_pattern}){_NAME_SUFFIX}"


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return f"(?: version | v| |v){major}" + ("(?: 0)?" if minor == "0" else f" {minor}")


# GNU licences as (abbreviation, qualifier in the full name, versions).
_GNU_LICENSES = (
    ("GPL", "", ("2.0", "3.0")),
    ("LGPL", "lesser ", ("2.1", "3.0")),
    ("AGPL", "affero ", ("3.0",)),
)
_GNU_NAMES = {
    f"{abbrev}-{version}": (
        f"(?:gnu )?(?:{qualifier}general public license|{abbrev.lower()})",
        _version_pattern(version),
    )
    for abbrev, qualifier, versions in _GNU_LICENSES
    for version in versions
}

# Creative Commons term patterns keyed by abbreviation, and the category of each combination.
_CC_TERMS = {
    "BY": "attribution",
    "NC": "non ?commercial",
    "SA": "share ?alike",
    "ND": "no ?deriv(?:ative)?s",
}
_CC_CATEGORIES = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "restricted",
    "BY-NC": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC-ND": "restricted",
}


def _cc_name_pattern(terms: str, version: str) -> str:
    terms_pattern = " ".join(
        f"(?:{term.lower()}|{_CC_TERMS[term]})" for term in terms.split("-")
    )
    return f"(?:cc|creative commons) {terms_pattern}{_version_pattern(version)}"


# Licences that can be declared in a single sentence, as SPDX ID -> (category, name pattern).
_LICENSE_NAMES = {
    "CC0-1.0": ("public-domain", "(?:creative commons )?cc0(?: 1 0)?"),
    "Unlicense": ("public-domain", "unlicense"),
    "MIT": ("permissive", "mit"),
    "ISC": ("permissive", "isc"),
    "BSD-2-Clause": ("permissive", "bsd 2 clause|2 clause bsd|simplified bsd"),
    "BSD-3-Clause": ("permissive", "bsd 3 clause|3 clause bsd|new bsd"),
    "Apache-2.0": (
        "permissive",
        f"apache(?: software)?(?: license)?{_version_pattern('2.0')}",
    ),
    "MPL-2.0": ("copyleft", f"(?:mozilla public license|mpl){_version_pattern('2.0')}"),
    **{
        spdx: ("copyleft", f"{name}{version}(?: only| or (?:any )?later(?: version)?)?")
        for spdx, (name, version) in _GNU_NAMES.items()
    },
    **{
        f"CC-{terms}-{version}": (category, _cc_name_pattern(terms, version))
        for terms, category in _CC_CATEGORIES.items()
        for version in ("3.0", "4.0")
    },
}

SENTENCE_PATTERNS = {
    **{
        f"under-{spdx}": _statement_pattern(name)
        for spdx, (_, name) in _LICENSE_NAMES.items()
    },
    "rights-reserved": rf"(?:(?:copyright|c|\d{{4}}) {_WORD_GAP})?all rights reserved",
    "mit-grant": f"permission is hereby granted free of charge to any person obtaining a copy of this software{_SENTENCE_TAIL}",
    "mit-notice": f"the above copyright notice and this permission notice {_WORD_GAP}shall be included in all{_SENTENCE_TAIL}",
    "as-is": f"the software is provided as is without warranty of any kind{_SENTENCE_TAIL}",
    "isc-grant": f"permission to use copy modify and(?: or)? distribute this software for any purpose with or{_SENTENCE_TAIL}",
    "isc-as-is": f"the software is provided as is and {_WORD_GAP}disclaims? all warranties{_SENTENCE_TAIL}",
    "bsd-grant": f"redistribution and use in source and binary forms with or without modification are{_SENTENCE_TAIL}",
    "bsd-source": f"redistributions of source code must retain the above copyright notice{_SENTENCE_TAIL}",
    "bsd-binary": f"redistributions in binary form must reproduce the above copyright notice{_SENTENCE_TAIL}",
    "bsd-advertising": f"all advertising materials mentioning features or use of this software must display{_SENTENCE_TAIL}",
    "bsd-endorsement": f"(?:neither )?the names? of {_WORD_GAP}{_WORD_GAP}be used to endorse or promote products{_SENTENCE_TAIL}",
    "apache-grant": f"licensed under the apache license version 2 0 the license you may not use this{_SENTENCE_TAIL}",
    "apache-copy": f"you may obtain a copy of the license{_SENTENCE_TAIL}",
    "mpl-grant": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "unlicense-release": "this is free and unencumbered software released into the public domain",
    "unlicense-grant": f"anyone is free to copy modify publish use compile sell or distribute this software{_SENTENCE_TAIL}",
    **{
        f"grant-{spdx}": f"{_WORD_GAP}is free software you can redistribute it and or modify it under the terms of "
        f"the {name} as published by the free software foundation(?: either)?{version}{_SENTENCE_TAIL}"
        for spdx, (name, version) in _GNU_NAMES.items()
    },
    "gnu-warranty": f"{_WORD_GAP}is distributed in the hope that it will be useful but without any warranty{_SENTENCE_TAIL}",
}

_BSD_SENTENCES = ("bsd-grant", "bsd-source", "bsd-binary")

_LICENSE_TEXT_RULES = (
    LicenseRule("MIT", "permissive", ("mit-grant", "mit-notice")),
    LicenseRule("MIT", "permissive", ("mit-grant", "mit-notice", "as-is")),
    LicenseRule("MIT-0", "permissive", ("mit-grant", "as-is")),
    LicenseRule("ISC", "permissive", ("isc-grant", "isc-as-is")),
    LicenseRule("BSD-2-Clause", "permissive", _BSD_SENTENCES),
    LicenseRule("BSD-3-Clause", "permissive", (*_BSD_SENTENCES, "bsd-endorsement")),
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        (*_BSD_SENTENCES, "bsd-advertising", "bsd-endorsement"),
    ),
    LicenseRule("Apache-2.0", "permissive", ("apache-grant",)),
    LicenseRule("Apache-2.0", "permissive", ("apache-grant", "apache-copy")),
    LicenseRule("MPL-2.0", "copyleft", ("mpl-grant",)),
    LicenseRule("Unlicense", "public-domain", ("unlicense-release", "unlicense-grant")),
    *(
        LicenseRule(spdx, "copyleft", (f"grant-{spdx}", *suffix))
        for spdx in _GNU_NAMES
        for suffix in ((), ("gnu-warranty",))
    ),
)

RULES = (
    *_LICENSE_TEXT_RULES,
    # An "all rights reserved" line just before a licence text is part of that licence, not a proprietary notice.
    *(
        rule._replace(sentences=("rights-reserved", *rule.sentences))
        for rule in _LICENSE_TEXT_RULES
    ),
    *(
        LicenseRule(spdx, category, (f"under-{spdx}",))
        for spdx, (category, _) in _LICENSE_NAMES.items()
    ),
    LicenseRule("LicenseRef-All-Rights-Reserved", "proprietary", ("rights-reserved",)),
)
