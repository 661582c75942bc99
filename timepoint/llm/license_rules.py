"""Sentence patterns for licence detection, and rules that map sequences of matches to licences.

Patterns apply to normalised sentences: lowercased, with "licence" spelt "license", and with single spaces replacing
everything except letters, digits, "+" and dots within numbers. The first capture group, if any, is the version.
"""

from __future__ import annotations

from typing import NamedTuple

# Matches a non-negated grant phrase, such as "licensed under", that precedes a licence name.
GRANT_PATTERN = (
    r"(?<!not )(?<!never )(?<!n t )(?<!longer )"
    r"(?:(?:licensed|released|distributed|published|available|provided|modify it) under|governed by|subject to"
    r"|spdx license identifier|^license) (?:the terms of )?(?:(?:\S+ ){1,8}?(?:or|and) )?(?:the |an? )?"
)
VERSION_PATTERN = r"(?: ?(?:version |v ?)?(\d(?:\.\d)?))?"
ISSUE_DATE_PATTERN = r"(?:\d\d? )?[a-z]+ \d{4}"
GNU_SUFFIX_PATTERN = rf"(?: license)?(?: as published by the free software foundation)?(?: either)?{VERSION_PATTERN}"
# Web pages often identify a Creative Commons licence only by its URL.
CC_PREFIX_PATTERN = rf"(?:{GRANT_PATTERN}(?:cc by|creative commons attribution)|creativecommons org licenses by)"
NON_COMMERCIAL = " (?:nc|non ?commercial)"
SHARE_ALIKE = " (?:sa|share ?alike)"
NO_DERIVATIVES = r" (?:nd|no ?deriv\w*)"
CC_SUFFIX_PATTERN = rf"(?!{NON_COMMERCIAL}\b|{SHARE_ALIKE}\b|{NO_DERIVATIVES}\b)(?: license)?(?: (\d\.\d))?"

# Patterns for notices that name a licence, and for the characteristic wording of common licence texts.
SENTENCE_PATTERNS = {
    "gpl-notice": rf"{GRANT_PATTERN}(?:gnu general public license|(?:gnu )?gpl){GNU_SUFFIX_PATTERN}",
    "lgpl-notice": rf"{GRANT_PATTERN}(?:gnu (?:lesser|library) general public license|(?:gnu )?lgpl){GNU_SUFFIX_PATTERN}",
    "agpl-notice": rf"{GRANT_PATTERN}(?:gnu affero general public license|(?:gnu )?agpl){GNU_SUFFIX_PATTERN}",
    "or-later": r"or (?:at your option )?any later version|(?<=\d )or later|(?<=\d)\+",
    "apache-notice": rf"{GRANT_PATTERN}apache(?: software)?(?: license)?{VERSION_PATTERN}",
    "mpl-notice": rf"{GRANT_PATTERN}(?:mozilla public license|mpl){VERSION_PATTERN}",
    "epl-notice": rf"{GRANT_PATTERN}(?:eclipse public license|epl){VERSION_PATTERN}",
    "mit-notice": rf"{GRANT_PATTERN}mit",
    "isc-notice": rf"{GRANT_PATTERN}isc",
    "bsd-2-notice": rf"{GRANT_PATTERN}(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "bsd-3-notice": rf"{GRANT_PATTERN}(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)",
    "cc-by-notice": rf"{CC_PREFIX_PATTERN}{CC_SUFFIX_PATTERN}",
    "cc-by-sa-notice": rf"{CC_PREFIX_PATTERN}{SHARE_ALIKE}{CC_SUFFIX_PATTERN}",
    "cc-by-nd-notice": rf"{CC_PREFIX_PATTERN}{NO_DERIVATIVES}{CC_SUFFIX_PATTERN}",
    "cc-by-nc-notice": rf"{CC_PREFIX_PATTERN}{NON_COMMERCIAL}{CC_SUFFIX_PATTERN}",
    "cc-by-nc-sa-notice": rf"{CC_PREFIX_PATTERN}{NON_COMMERCIAL}{SHARE_ALIKE}{CC_SUFFIX_PATTERN}",
    "cc-by-nc-nd-notice": rf"{CC_PREFIX_PATTERN}{NON_COMMERCIAL}{NO_DERIVATIVES}{CC_SUFFIX_PATTERN}",
    "cc0-notice": rf"{GRANT_PATTERN}(?:cc0|creative commons (?:cc0|zero))|creativecommons org publicdomain zero",
    "gpl-title": rf"gnu general public license{VERSION_PATTERN} {ISSUE_DATE_PATTERN}",
    "lgpl-title": rf"gnu (?:lesser|library) general public license{VERSION_PATTERN} {ISSUE_DATE_PATTERN}",
    "agpl-title": rf"gnu affero general public license{VERSION_PATTERN} {ISSUE_DATE_PATTERN}",
    "gnu-verbatim": r"everyone is permitted to copy and distribute verbatim copies of this license document",
    "gnu-enclosed": r"you should have received a copy of the gnu (?:\S+ )?general public license",
    "apache-title": rf"apache license{VERSION_PATTERN} {ISSUE_DATE_PATTERN}",
    "apache-terms": r"terms and conditions for use reproduction and distribution",
    "cc0-waiver": r"affirmer hereby overtly fully permanently irrevocably and unconditionally waives",
    "unlicense": r"this is free and unencumbered software released into the public domain",
    "dedication": r"(?:is|are|been|hereby) (?:(?:placed|released|dedicated) )?(?:in|into|to) the public domain",
    "mit-permission": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit-condition": r"the above copyright notice and this permission notice (?:\S+ ){0,5}?shall be included",
    "isc-permission": r"permission to use copy modify and(?: or)? distribute this software for any purpose with or",
    "zlib-permission": r"permission is granted to anyone to use this software for any purpose including commercial",
    "zlib-origin": r"the origin of this software must not be misrepresented",
    "bsd-permission": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": r"redistributions of source code must retain the above copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": r"all advertising materials mentioning features or use of this software must display",
    "bsd-endorsement": r"be used to endorse or promote products derived from this software without specific prior",
    "as-is": r"is provided (?:\S+ ){0,12}?as is (?:\S+ ){0,6}?warrant(?:y|ies)",
    "copyright": r"copyright (?:c )?\d{4}",
    "rights-reserved": r"all rights reserved",
}

# Prefilter: every known sentence contains one of these keywords, so texts and sentences without any are skipped.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "reserved",
    "permission",
    "redistribution",
    "warrant",
    "advertising",
    "endorse",
    "misrepresented",
    "domain",
    "under",
    "governed",
    "subject",
    "reproduction",
    "affirmer",
)


class LicenseRule(NamedTuple):
    """A licence identifier (with ``{}`` as the version placeholder), its category and its ordered sentence patterns.

    Subsequent matches listed in ``quoted`` are part of the licence's own text and don't count as separate grants.
    """

    license: str
    terms: str
    sentences: tuple[str, ...]
    quoted: tuple[str, ...] = ()


# Licence categories, from least to most restrictive.
TERMS = ("public-domain", "permissive", "copyleft", "restricted")

BSD_CLAUSES = ("bsd-permission", "bsd-source", "bsd-binary")
GNU_OPENING = ("copyright", "gnu-verbatim")
GNU_QUOTED = (
    "gpl-notice",
    "lgpl-notice",
    "agpl-notice",
    "or-later",
    "as-is",
    "copyright",
)

# Rules are applied in order and consume the sentences they match, so a longer rule must precede any rule it contains.
RULES = (
    LicenseRule("AGPL{}", "copyleft", ("agpl-title", *GNU_OPENING), GNU_QUOTED),
    LicenseRule("LGPL{}", "copyleft", ("lgpl-title", *GNU_OPENING), GNU_QUOTED),
    LicenseRule("GPL{}", "copyleft", ("gpl-title", *GNU_OPENING), GNU_QUOTED),
    LicenseRule("AGPL{}-or-later", "copyleft", ("agpl-notice", "or-later")),
    LicenseRule("AGPL{}", "copyleft", ("agpl-notice",)),
    LicenseRule("LGPL{}-or-later", "copyleft", ("lgpl-notice", "or-later")),
    LicenseRule("LGPL{}", "copyleft", ("lgpl-notice",)),
    LicenseRule("GPL{}-or-later", "copyleft", ("gpl-notice", "or-later")),
    LicenseRule("GPL{}", "copyleft", ("gpl-notice",)),
    LicenseRule("MPL{}", "copyleft", ("mpl-notice",)),
    LicenseRule("EPL{}", "copyleft", ("epl-notice",)),
    LicenseRule("Apache{}", "permissive", ("apache-title", "apache-terms")),
    LicenseRule("Apache{}", "permissive", ("apache-notice",)),
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        (*BSD_CLAUSES, "bsd-advertising", "bsd-endorsement"),
    ),
    LicenseRule("BSD-3-Clause", "permissive", (*BSD_CLAUSES, "bsd-endorsement")),
    LicenseRule("BSD-3-Clause", "permissive", ("bsd-3-notice",)),
    LicenseRule("BSD-2-Clause", "permissive", BSD_CLAUSES),
    LicenseRule("BSD-2-Clause", "permissive", ("bsd-2-notice",)),
    LicenseRule("MIT", "permissive", ("mit-permission", "mit-condition")),
    LicenseRule("MIT", "permissive", ("mit-notice",)),
    LicenseRule("MIT-0", "permissive", ("mit-permission", "as-is")),
    LicenseRule("ISC", "permissive", ("isc-permission", "as-is")),
    LicenseRule("ISC", "permissive", ("isc-notice",)),
    LicenseRule("Zlib", "permissive", ("zlib-permission", "zlib-origin")),
    LicenseRule("CC-BY{}", "permissive", ("cc-by-notice",)),
    LicenseRule("CC-BY-SA{}", "copyleft", ("cc-by-sa-notice",)),
    LicenseRule("CC-BY-ND{}", "restricted", ("cc-by-nd-notice",)),
    LicenseRule("CC-BY-NC{}", "restricted", ("cc-by-nc-notice",)),
    LicenseRule("CC-BY-NC-SA{}", "restricted", ("cc-by-nc-sa-notice",)),
    LicenseRule("CC-BY-NC-ND{}", "restricted", ("cc-by-nc-nd-notice",)),
    LicenseRule("CC0-1.0", "public-domain", ("cc0-notice",)),
    LicenseRule("CC0-1.0", "public-domain", ("cc0-waiver",)),
    LicenseRule("Unlicense", "public-domain", ("unlicense",)),
    LicenseRule("LicenseRef-Public-Domain", "public-domain", ("dedication",)),
)
