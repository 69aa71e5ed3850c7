"""Sentence patterns and matching rules for the licence scanner.

Patterns match normalised text: lowercased, with `licence` spelled `license` and each run of non-alphanumeric
characters collapsed to one space. The wording comes from the licences' own notices.
"""

from dataclasses import dataclass

# Licence categories, ordered from most to least restrictive.
CATEGORIES = (
    "proprietary",
    "non_commercial",
    "no_derivatives",
    "copyleft",
    "permissive",
    "public_domain",
)
PROPRIETARY, NON_COMMERCIAL, NO_DERIVATIVES, COPYLEFT, PERMISSIVE, PUBLIC_DOMAIN = (
    CATEGORIES
)


@dataclass(frozen=True)
class LicenseRule:
    """A rule that detects a licence when its `sentence_ids` occur in order."""

    license: str
    category: str
    sentence_ids: tuple[str, ...]


@dataclass(frozen=True)
class LicenseCatalog:
    """Sentence patterns by id, rules in precedence order, and prefilter keywords (every sentence must contain one)."""

    sentences: dict[str, str]
    rules: tuple[LicenseRule, ...]
    cues: tuple[str, ...]


_GRANT_PATTERN = (
    r"(?:(?<!not )(?<!never )(?:licensed|released|distributed|published|provided|available) under"
    r"(?: the terms of)?(?: the| an?)?|license(?: identifier)?)"
)


def _version_pattern(major: int, minor: int = 0) -> str:
    return rf" ?(?:version |v ?)?{major}" + (
        f" {minor}" if minor else r"(?: 0|(?! [1-9]\b))"
    )


def _gnu_pattern(abbreviation: str, qualifier: str = "") -> str:
    publisher = "(?: as published by the free software foundation)?(?: either)?"
    return rf"(?:gnu )?(?:{qualifier}general public license(?: {abbreviation})?|{abbreviation}){publisher}"


def _creative_commons_pattern(short_suffix: str, long_suffix: str) -> str:
    return rf"(?:cc by{short_suffix}|creative commons attribution{long_suffix})(?: license)?"


_NC = " non ?commercial"
_ND = " no ?deriv(?:ative)?s"
_SA = " share ?alike"

# Creative Commons licences, each of which exists in all of these versions.
_CC_VERSIONS = ((4, 0), (3, 0))
_CC_LICENSES = {
    "CC-BY-NC-ND": (NON_COMMERCIAL, _creative_commons_pattern(" nc nd", _NC + _ND)),
    "CC-BY-NC-SA": (NON_COMMERCIAL, _creative_commons_pattern(" nc sa", _NC + _SA)),
    "CC-BY-NC": (NON_COMMERCIAL, _creative_commons_pattern(" nc", _NC)),
    "CC-BY-ND": (NO_DERIVATIVES, _creative_commons_pattern(" nd", _ND)),
    "CC-BY-SA": (COPYLEFT, _creative_commons_pattern(" sa", _SA)),
    "CC-BY": (PERMISSIVE, _creative_commons_pattern("", "")),
}

# Licences that a single sentence can grant by name: SPDX identifier -> (category, name pattern).
_NAMED_LICENSES = {
    "AGPL-3.0": (COPYLEFT, _gnu_pattern("agpl", "affero ") + _version_pattern(3)),
    "LGPL-3.0": (COPYLEFT, _gnu_pattern("lgpl", "lesser ") + _version_pattern(3)),
    "LGPL-2.1": (COPYLEFT, _gnu_pattern("lgpl", "lesser ") + _version_pattern(2, 1)),
    "GPL-3.0": (COPYLEFT, _gnu_pattern("gpl") + _version_pattern(3)),
    "GPL-2.0": (COPYLEFT, _gnu_pattern("gpl") + _version_pattern(2)),
    "MPL-2.0": (COPYLEFT, "(?:mozilla public license|mpl)" + _version_pattern(2)),
    "EPL-2.0": (COPYLEFT, "(?:eclipse public license|epl)" + _version_pattern(2)),
    "Apache-2.0": (
        PERMISSIVE,
        "apache(?: software)?(?: license)?" + _version_pattern(2),
    ),
    "BSD-3-Clause": (PERMISSIVE, "(?:bsd 3 clause|3 clause bsd|new bsd)"),
    "BSD-2-Clause": (PERMISSIVE, "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    "MIT": (PERMISSIVE, "mit"),
    "ISC": (PERMISSIVE, "isc"),
    "CC0-1.0": (PUBLIC_DOMAIN, "(?:cc0|creative commons (?:zero|cc0))"),
    "Unlicense": (PUBLIC_DOMAIN, "unlicense"),
    **{
        f"{name}-{major}.{minor}": (category, pattern + _version_pattern(major, minor))
        for name, (category, pattern) in _CC_LICENSES.items()
        for major, minor in _CC_VERSIONS
    },
}

_GNU_GRANT_PATTERN = "redistribute it and or modify it under the terms of the "

# Sentence patterns for licence notices that are quoted in full.
_NOTICE_SENTENCES = {
    "mit_permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_condition": "the above copyright notice and this permission notice shall be included in all copies",
    "isc_permission": "permission to use copy modify and(?: or)? distribute this software for any purpose with or",
    "isc_disclaimer": "the software is provided as is and the authors? disclaims? all warranties",
    "bsd_permission": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "agpl3_notice": _GNU_GRANT_PATTERN + _NAMED_LICENSES["AGPL-3.0"][1],
    "lgpl3_notice": _GNU_GRANT_PATTERN + _NAMED_LICENSES["LGPL-3.0"][1],
    "lgpl2_notice": _GNU_GRANT_PATTERN + _NAMED_LICENSES["LGPL-2.1"][1],
    "gpl3_notice": _GNU_GRANT_PATTERN + _NAMED_LICENSES["GPL-3.0"][1],
    "gpl2_notice": _GNU_GRANT_PATTERN + _NAMED_LICENSES["GPL-2.0"][1],
    "mpl_notice": "is subject to the terms of the mozilla public license"
    + _version_pattern(2),
    "unlicense_dedication": "this is free and unencumbered software released into the public domain",
    "public_domain": "(?<!not )(?:released|placed|dedicated) (?:in|into|to) the public domain",
    "rights_reserved": "all rights reserved",
}

_BSD = ("bsd_permission", "bsd_source", "bsd_binary")

# Order matters: a rule must precede any rule that matches a subset of its sentences.
_NOTICE_RULES = (
    LicenseRule(
        "BSD-4-Clause", PERMISSIVE, (*_BSD, "bsd_advertising", "bsd_endorsement")
    ),
    LicenseRule("BSD-3-Clause", PERMISSIVE, (*_BSD, "bsd_endorsement")),
    LicenseRule("BSD-2-Clause", PERMISSIVE, _BSD),
    LicenseRule("MIT", PERMISSIVE, ("mit_permission", "mit_condition")),
    LicenseRule("ISC", PERMISSIVE, ("isc_permission", "isc_disclaimer")),
    LicenseRule("AGPL-3.0", COPYLEFT, ("agpl3_notice",)),
    LicenseRule("LGPL-3.0", COPYLEFT, ("lgpl3_notice",)),
    LicenseRule("LGPL-2.1", COPYLEFT, ("lgpl2_notice",)),
    LicenseRule("GPL-3.0", COPYLEFT, ("gpl3_notice",)),
    LicenseRule("GPL-2.0", COPYLEFT, ("gpl2_notice",)),
    LicenseRule("MPL-2.0", COPYLEFT, ("mpl_notice",)),
    LicenseRule("Unlicense", PUBLIC_DOMAIN, ("unlicense_dedication",)),
    LicenseRule("Public-Domain", PUBLIC_DOMAIN, ("public_domain",)),
)

COMMON_LICENSES = LicenseCatalog(
    sentences=_NOTICE_SENTENCES
    | {
        f"grants_{name}": f"{_GRANT_PATTERN} {pattern}"
        for name, (_, pattern) in _NAMED_LICENSES.items()
    },
    rules=(
        *_NOTICE_RULES,
        *(
            LicenseRule(name, category, (f"grants_{name}",))
            for name, (category, _) in _NAMED_LICENSES.items()
        ),
        LicenseRule("All-Rights-Reserved", PROPRIETARY, ("rights_reserved",)),
    ),
    cues=(
        "licen",
        "under",
        "permission",
        "redistribut",
        "software",
        "domain",
        "reserved",
    ),
)
