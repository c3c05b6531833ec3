"""Sentence patterns for licence detection, and the rules that combine them.

Sentence patterns match normalised text: lower case, "licence" spelled "license", and words and
version numbers separated by single spaces, without any other punctuation.
"""

from typing import NamedTuple

# Ordered from least to most restrictive. A document gets its licences' most restrictive category.
CATEGORIES = (
    "none",
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "unknown",
    "no-derivatives",
    "non-commercial",
    "proprietary",
)

# Prefilter: every sentence below contains one of these keywords, so other text can be skipped.
LICENSE_KEYWORDS = (
    "licen",
    "under",
    "subject",
    "governed",
    "covered",
    "copyright",
    "reserv",
    "réserv",
    "vorbehalten",
    "permission",
    "redistribution",
    "warrant",
    "acknowledg",
    "domain",
    "commons",
    "cc",
)

# Phrases that precede a licence name in a declaration, and phrases that negate a declaration.
_LABEL = "(?:spdx license identifier|^ ?license)"
_LICENSED_UNDER = (
    f"(?:under|subject to|governed by|covered by|{_LABEL})"
    "(?: the terms(?: and conditions)? of)?(?: the| an?| either)?"
)
NEGATION_PATTERN = (
    "(?:not|never|no longer|isn t|aren t)(?: be| been)?"
    " (?:licensed|released|distributed|available|published|covered|governed|in the public domain)"
)

_GPL = "(?:gnu )?(?:general public license|gpl)"
_LGPL = "(?:gnu )?(?:(?:lesser|library) general public license|lgpl)"
_AGPL = "(?:gnu )?(?:affero general public license|agpl)"
_CC_BY = "(?:cc by|creative commons attribution)"
_NC = "(?:nc|non ?commercial)"
_ND = "(?:nd|no ?deriv(?:ative)?s)"
_SA = "(?:sa|share ?alike)"


def _version_pattern(version: str) -> str:
    """Build a regex for a version number that follows a licence name."""
    publisher = "(?: as published by the free software foundation)?"
    return (
        f"(?: license)?{publisher}(?: either)?(?: version | ?v ?| ){version}(?:[.]0)?"
    )


def _creative_commons_pattern(terms: str) -> str:
    return f"{_CC_BY}{terms}(?! (?:{_NC}|{_ND}|{_SA}) )"


# Sentence id -> regex. A sentence that matches several patterns gets their ids in text order.
# If several matches start at the same word, the first pattern listed takes precedence.
SENTENCE_PATTERNS = {
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "the above copyright notice and this permission notice shall be included",
    "mit_as_is": "the software is provided as is without warranty of any kind",
    "mit_name": f"(?:{_LABEL} mit|{_LICENSED_UNDER} (?:mit|expat)(?= license| $| or | and ))",
    "isc_grant": "permission to use copy modify and(?: or)? distribute this software for any",
    "isc_as_is": "the software is provided as is and the authors? disclaims? all warranties",
    "isc_name": f"{_LICENSED_UNDER} isc",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "of this software must display the following acknowledge?ment",
    "bsd_endorsement": "derived from this software without specific prior written permission",
    "bsd_as_is": "as is and any express(?:ed)? or implied warranties",
    "bsd2_name": f"{_LICENSED_UNDER} (?:bsd 2 clause|(?:2 clause|simplified) bsd)",
    "bsd3_name": f"{_LICENSED_UNDER} (?:bsd 3 clause|(?:3 clause|new|modified) bsd)",
    "apache2_name": f"{_LICENSED_UNDER} apache(?: software)?{_version_pattern('2')}",
    "apache_name": f"{_LICENSED_UNDER} apache(?: software)? license",
    "apache_compliance": "you may not use this file except in compliance with the license",
    "mpl2_name": f"{_LICENSED_UNDER} (?:mozilla public|mpl){_version_pattern('2')}",
    "epl1_name": f"{_LICENSED_UNDER} (?:eclipse public|epl){_version_pattern('1')}",
    "epl2_name": f"{_LICENSED_UNDER} (?:eclipse public|epl){_version_pattern('2')}",
    "agpl3_name": f"{_LICENSED_UNDER} {_AGPL}{_version_pattern('3')}",
    "lgpl21_name": f"{_LICENSED_UNDER} {_LGPL}{_version_pattern('2[.]1')}",
    "lgpl3_name": f"{_LICENSED_UNDER} {_LGPL}{_version_pattern('3')}",
    "lgpl_name": f"{_LICENSED_UNDER} {_LGPL}",
    "gpl2_name": f"{_LICENSED_UNDER} {_GPL}{_version_pattern('2')}",
    "gpl3_name": f"{_LICENSED_UNDER} {_GPL}{_version_pattern('3')}",
    "gpl_name": f"{_LICENSED_UNDER} {_GPL}",
    "or_later": "or (?:at your option )?(?:any )?later",
    "cc_by_nc_nd": _creative_commons_pattern(f" {_NC} {_ND}"),
    "cc_by_nc_sa": _creative_commons_pattern(f" {_NC} {_SA}"),
    "cc_by_nc": _creative_commons_pattern(f" {_NC}"),
    "cc_by_nd": _creative_commons_pattern(f" {_ND}"),
    "cc_by_sa": _creative_commons_pattern(f" {_SA}"),
    "cc_by": _creative_commons_pattern(""),
    "cc_version3": f"(?:by|attribution|{_NC}|{_ND}|{_SA}) 3[.]0",
    "cc_version4": f"(?:by|attribution|{_NC}|{_ND}|{_SA}) 4[.]0",
    "cc_zero": "(?:cc0|creative commons zero)",
    "unlicense": f"(?:unencumbered software released into the public domain|{_LICENSED_UNDER} unlicense)",
    "public_domain": "(?:is|are|placed|released|dedicated) (?:in|into|to) the public domain",
    "rights_reserved": (
        "(?:all rights reserved|alle rechte vorbehalten|tous droits réservés"
        "|todos los derechos reservados)"
    ),
    "other_name": (
        f"(?:(?<= licensed )under|{_LICENSED_UNDER}(?: [^ ]+){{1,5}} license|spdx license identifier)"
    ),
}


class LicenseRule(NamedTuple):
    """A sequence of sentence ids that identifies a licence.

    ``a?`` is optional and ``a|b`` matches either id. A ``fallback`` rule applies only when no other
    rule has matched.
    """

    license: str
    category: str
    sentences: str
    fallback: bool = False


_GNU = (
    ("AGPL-3.0", "copyleft", "agpl3_name"),
    ("GPL-3.0", "copyleft", "gpl3_name"),
    ("GPL-2.0", "copyleft", "gpl2_name"),
    ("LGPL-3.0", "weak-copyleft", "lgpl3_name"),
    ("LGPL-2.1", "weak-copyleft", "lgpl21_name"),
)
_CREATIVE_COMMONS = (
    ("CC-BY-NC-ND", "non-commercial", "cc_by_nc_nd"),
    ("CC-BY-NC-SA", "non-commercial", "cc_by_nc_sa"),
    ("CC-BY-NC", "non-commercial", "cc_by_nc"),
    ("CC-BY-ND", "no-derivatives", "cc_by_nd"),
    ("CC-BY-SA", "copyleft", "cc_by_sa"),
    ("CC-BY", "permissive", "cc_by"),
)

# Rules are applied in order and consume the sentences they match, so longer rules come first.
RULES = (
    LicenseRule(
        "BSD-4-Clause", "permissive", "bsd_grant bsd_source bsd_binary bsd_advertising"
    ),
    LicenseRule(
        "BSD-3-Clause", "permissive", "bsd_grant bsd_source bsd_binary bsd_endorsement"
    ),
    LicenseRule(
        "BSD-2-Clause", "permissive", "bsd_grant bsd_source bsd_binary bsd_as_is?"
    ),
    LicenseRule("BSD-3-Clause", "permissive", "bsd3_name"),
    LicenseRule("BSD-2-Clause", "permissive", "bsd2_name"),
    LicenseRule("MIT", "permissive", "mit_grant mit_notice mit_as_is?"),
    LicenseRule("MIT-0", "permissive", "mit_grant mit_as_is"),
    LicenseRule("MIT", "permissive", "mit_name"),
    LicenseRule("ISC", "permissive", "isc_grant isc_as_is"),
    LicenseRule("ISC", "permissive", "isc_name"),
    LicenseRule("Apache-2.0", "permissive", "apache2_name apache_compliance?"),
    LicenseRule("Apache", "permissive", "apache_name"),
    LicenseRule("MPL-2.0", "weak-copyleft", "mpl2_name"),
    LicenseRule("EPL-1.0", "weak-copyleft", "epl1_name"),
    LicenseRule("EPL-2.0", "weak-copyleft", "epl2_name"),
    *(
        LicenseRule(name + suffix, category, sentence_id + extra_id)
        for name, category, sentence_id in _GNU
        for suffix, extra_id in (("-or-later", " or_later"), ("", ""))
    ),
    LicenseRule("GPL", "copyleft", "gpl_name"),
    LicenseRule("LGPL", "weak-copyleft", "lgpl_name"),
    *(
        LicenseRule(name + suffix, category, f"other_name? {sentence_id}{extra_id}")
        for name, category, sentence_id in _CREATIVE_COMMONS
        for suffix, extra_id in (
            ("-4.0", " cc_version4"),
            ("-3.0", " cc_version3"),
            ("", ""),
        )
    ),
    LicenseRule("CC0-1.0", "public-domain", "other_name? cc_zero"),
    LicenseRule("Unlicense", "public-domain", "unlicense public_domain?"),
    LicenseRule("Public-Domain", "public-domain", "public_domain"),
    LicenseRule("Unknown", "unknown", "other_name|mit_grant|isc_grant|bsd_grant"),
    # Fallback only, because most open licences also start with this sentence before granting rights.
    LicenseRule("All-Rights-Reserved", "proprietary", "rights_reserved", fallback=True),
)
