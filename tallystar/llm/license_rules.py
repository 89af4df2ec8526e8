"""Sentence patterns for common licence notices, and rules that map sequences of them to licences.

Sentence patterns are regular expressions over normalised text: lower-case words and numbers with
single spaces between them, "licence" spelt "license". Their wording comes from the public licences.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseRule:
    """A rule that matches a licence by consecutive sentence identifiers; `NAME?` is optional."""

    license: str
    category: str
    sequence: str


# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)

# Keywords that flag a sentence as legal text. Every known sentence has one or a granting phrase.
LEGAL_KEYWORDS = (
    "licen",
    "copyright",
    "©",
    "reserved",
    "permission",
    "redistribut",
    "warrant",
    "liable",
    "domain",
    "advertising",
    "commons",
    "cc by",
    "cc-by",
    "cc0",
)

_LICENSED_UNDER = (
    "(?:licensed|released|distributed|published|available|provided|modify it) under"
)
_BOUND_BY = "governed by|subject to"

# Matches granting phrases in lower-case, unnormalised text, with any separators between words.
GRANTING_PHRASE = f"{_LICENSED_UNDER}|{_BOUND_BY}".replace(" ", r"[^\p{L}\p{N}]++")

# Some of these are also ordinary words, so they indicate legal text only with a granting phrase.
SHORT_NAME = r"\b(?:[al]?gpl|apache|bsd|bsl|cc by|epl|expat|isc|mit|mpl)(?:v?\d+)?\b"

_GRANT = (
    rf"(?:(?<!not )(?<!never )(?<!longer )(?<!n t ){_LICENSED_UNDER}"
    rf"|{_BOUND_BY}|^license|spdx license identifier)"
    r"(?: the terms(?: and conditions)? of)?(?: the| an?)?"
)
_PUBLISHED_BY_FSF = r"(?: as published by the free software foundation)?(?: either)?"
_OR_LATER = r".{0,60}?\b(?:or later|any later version)"

# GNU licences: short name, words before "public license", category and versions.
_GNU = (
    ("AGPL", "affero general", "copyleft", ("3.0",)),
    ("LGPL", "(?:lesser|library) general", "weak_copyleft", ("3.0", "2.1", "2.0")),
    ("GPL", "general", "copyleft", ("3.0", "2.0")),
)

# Creative Commons licences: code, long-name pattern and category.
_NC = "non ?commercial"
_ND = "no ?deriv(?:ative)?s"
_SA = "share ?alike"
_CREATIVE_COMMONS = (
    ("BY-NC-ND", f"attribution {_NC} {_ND}", "non_commercial"),
    ("BY-NC-SA", f"attribution {_NC} {_SA}", "non_commercial"),
    ("BY-NC", f"attribution {_NC}", "non_commercial"),
    ("BY-ND", f"attribution {_ND}", "no_derivatives"),
    ("BY-SA", f"attribution {_SA}", "copyleft"),
    ("BY", "attribution", "permissive"),
)


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    digits = rf"{major}(?: 0|(?! [1-9]\b))" if minor == "0" else f"{major} {minor}"
    return f" ?(?:version |v ?)?{digits}"


def _named_licenses() -> list[tuple[str, str, str]]:
    """Return (identifier, category, name pattern) for each licence that one sentence can grant."""
    licenses = []
    for short_name, long_name, category, versions in _GNU:
        pattern = f"(?:gnu )?(?:{long_name} public license(?: {short_name.lower()})?|{short_name.lower()})"
        for version in versions:
            versioned_pattern = pattern + _PUBLISHED_BY_FSF + _version_pattern(version)
            licenses.append(
                (
                    f"{short_name}-{version}-or-later",
                    category,
                    versioned_pattern + _OR_LATER,
                )
            )
            licenses.append(
                (f"{short_name}-{version}-only", category, versioned_pattern)
            )
        licenses.append((short_name, category, pattern))
    for code, long_name, category in _CREATIVE_COMMONS:
        pattern = (
            f"(?:cc|creative commons) (?:{code.lower().replace('-', ' ')}|{long_name})"
        )
        for version in ("4.0", "3.0"):
            licenses.append(
                (f"CC-{code}-{version}", category, pattern + _version_pattern(version))
            )
        licenses.append((f"CC-{code}", category, pattern))
    return licenses + [
        ("CC0-1.0", "public_domain", "(?:creative commons )?cc0|creative commons zero"),
        ("Unlicense", "public_domain", "unlicense"),
        (
            "Apache-2.0",
            "permissive",
            "apache(?: software)?(?: license)?" + _version_pattern("2.0"),
        ),
        (
            "MIT",
            "permissive",
            "(?:mit|expat)(?= license| style license|$)|(?<=identifier )mit",
        ),
        ("ISC", "permissive", "isc"),
        ("BSD-3-Clause", "permissive", "bsd 3 clause|(?:3 clause|new|modified) bsd"),
        ("BSD-2-Clause", "permissive", "bsd 2 clause|(?:2 clause|simplified) bsd"),
        (
            "BSL-1.0",
            "permissive",
            "(?:boost software license|bsl)" + _version_pattern("1.0"),
        ),
        (
            "MPL-2.0",
            "weak_copyleft",
            "(?:mozilla public license|mpl)" + _version_pattern("2.0"),
        ),
        (
            "EPL-2.0",
            "weak_copyleft",
            "(?:eclipse public license|epl)" + _version_pattern("2.0"),
        ),
    ]


_NAMED_LICENSES = _named_licenses()

# Each sentence is assigned the identifier of the first pattern that matches within it.
SENTENCE_PATTERNS = {
    **{
        f"GRANT:{name}": f"{_GRANT} (?:{pattern})"
        for name, _, pattern in _NAMED_LICENSES
    },
    "MIT_PERMISSION": "permission is hereby granted free of charge to any person obtaining a copy",
    "MIT_KEEP_NOTICE": "copyright notice and this permission notice.{0,40} shall be included in",
    "ISC_PERMISSION": "permission to use copy modify and(?: or)? distribute this software for any"
    " purpose with or without fee is hereby granted provided that",
    "BSD_PERMISSION": "redistribution and use in source and binary forms with or without",
    "BSD_SOURCE": "redistributions of source code must retain the",
    "BSD_BINARY": "redistributions in binary form must reproduce the",
    "BSD_ADVERTISING": "all advertising materials mentioning features or use of this software",
    "BSD_ENDORSEMENT": "to endorse or promote products derived from .{0,60} permission",
    "UNENCUMBERED": "free and unencumbered software released into the public domain",
    "PUBLIC_DOMAIN": "(?<!not )(?:is|are|released|dedicated|placed) (?:in|into|to) the public"
    " domain",
    "APACHE_COMPLIANCE": "you may not use this file except in compliance with the license",
    "APACHE_COPY": "a copy of the license at https? www apache org licenses license 2 0",
    "NO_WARRANTY": "as is.{0,60} warrant(?:y|ies)|without any warranty",
    "NO_LIABILITY": "in no event shall .{0,120}be liable",
    "ALL_RIGHTS_RESERVED": "all rights reserved",
    "COPYRIGHT": r"copyright (?:c )?\d{4}",
}

# Rules are applied in order, and each consumes the sentences it matches, so longer sequences must
# come before the shorter ones they contain.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "BSD_PERMISSION BSD_SOURCE BSD_BINARY BSD_ADVERTISING BSD_ENDORSEMENT",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "BSD_PERMISSION BSD_SOURCE BSD_BINARY BSD_ENDORSEMENT",
    ),
    LicenseRule(
        "BSD-2-Clause", "permissive", "BSD_PERMISSION BSD_SOURCE BSD_BINARY NO_WARRANTY"
    ),
    LicenseRule(
        "MIT", "permissive", "MIT_PERMISSION MIT_KEEP_NOTICE NO_WARRANTY? NO_LIABILITY?"
    ),
    LicenseRule("MIT-0", "permissive", "MIT_PERMISSION NO_WARRANTY NO_LIABILITY"),
    LicenseRule("ISC", "permissive", "ISC_PERMISSION NO_WARRANTY? NO_LIABILITY?"),
    LicenseRule(
        "Apache-2.0", "permissive", "APACHE_COMPLIANCE APACHE_COPY NO_WARRANTY?"
    ),
    LicenseRule("Unlicense", "public_domain", "UNENCUMBERED"),
    *(
        LicenseRule(name, category, f"GRANT:{name}")
        for name, category, _ in _NAMED_LICENSES
    ),
    LicenseRule("Public-Domain", "public_domain", "PUBLIC_DOMAIN"),
)

# Open licences often begin by reserving all rights, so this applies only if no other rule matches.
FALLBACK_RULE = LicenseRule("All-Rights-Reserved", "proprietary", "ALL_RIGHTS_RESERVED")
