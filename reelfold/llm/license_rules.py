"""Sentence patterns for license notices, and rules that map sentence sequences to licenses."""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """`sentences` lists sentence ids that must appear consecutively; `?` marks one as optional."""

    license: str
    category: str
    sentences: str


# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "unknown",
    "restricted",
)

# Spelling normalizations, applied in this order before sentences are matched.
SPELLING_REPLACEMENTS = {
    r"licenc(?=e|ing)": "licens",
    r"\b(?:version|ver|v) ?(?=\d)": "",
    r"(?<=gpl)v?(?=\d)": " ",
    r"(?<=\d)\.0\b": "",
    r"(?:gnu )?affero general public license": "agpl",
    r"(?:gnu )?(?:lesser|library) general public license": "lgpl",
    r"(?:gnu )?general public license|gnu gpl": "gpl",
    r"mozilla public license": "mpl",
    r"eclipse public license": "epl",
    r"creative commons attribution|creativecommons org licenses by": "cc by",
    r"non ?commercial": "nc",
    r"share ?alike": "sa",
    r"no ?deriv(?:ative works|atives|s)": "nd",
}

# Prefilter: every known sentence contains one of these keywords, so others can skip normalization.
LICENSE_KEYWORD_PATTERN = (
    "licen|right|permi|warrant|redistribut|public|endorse|liable|released|under|gpl|creative|"
    "provided|cc0|cc.by|advertising|governed|covered|subject"
)

_GOVERNED_BY_PATTERN = "(?:(?:governed|covered) by|subject to)"
_FILLER_PATTERN = "(?: (?:the|an?|terms|and|conditions|of|either)){0,8} "
_GRANT_PATTERN = (
    r"(?:(?:licensed|released|distributed|published|available|provided|modify it) under|"
    rf"{_GOVERNED_BY_PATTERN}|license(?: identifier)?){_FILLER_PATTERN}"
)
_ALTERNATIVE_LICENSE_PATTERN = r"(?:(?:\S+ ){1,5}?(?:or|and) (?:the )?)?"
_MULTI_LICENSE_GRANT_PATTERN = _GRANT_PATTERN + _ALTERNATIVE_LICENSE_PATTERN
_GNU_VERSION_PATTERN = (
    r"(?: a?l?gpl)?(?: as published by the free software foundation)?(?: either)? "
)
_OR_LATER_PATTERN = r"(?: of the license)? or (?:at your option )?(?:any )?later"

_GNU_LICENSES = {
    "AGPL-3.0": ("copyleft", f"agpl{_GNU_VERSION_PATTERN}3"),
    "LGPL-3.0": ("weak_copyleft", f"lgpl{_GNU_VERSION_PATTERN}3"),
    "LGPL-2.1": ("weak_copyleft", rf"lgpl{_GNU_VERSION_PATTERN}2\.1"),
    "GPL-3.0": ("copyleft", f"gpl{_GNU_VERSION_PATTERN}3"),
    "GPL-2.0": ("copyleft", f"gpl{_GNU_VERSION_PATTERN}2"),
}

# Licenses granted by name in a single sentence, mapped to (category, normalized name pattern).
_NAMED_LICENSES = {
    **{
        f"{name}-or-later": (category, pattern + _OR_LATER_PATTERN)
        for name, (category, pattern) in _GNU_LICENSES.items()
    },
    **{
        name: (category, f"{pattern}(?!{_OR_LATER_PATTERN})")
        for name, (category, pattern) in _GNU_LICENSES.items()
    },
    "AGPL": ("copyleft", rf"agpl(?!{_GNU_VERSION_PATTERN}3\b)"),
    "LGPL": ("weak_copyleft", rf"lgpl(?!{_GNU_VERSION_PATTERN}(?:3|2\.1)\b)"),
    "GPL": ("copyleft", rf"gpl(?!{_GNU_VERSION_PATTERN}[23]\b)"),
    "Apache-2.0": ("permissive", "apache (?:software )?(?:license )?2"),
    "MIT": ("permissive", "(?:mit|expat)"),
    "BSD-3-Clause": (
        "permissive",
        "(?:bsd 3 clause|(?:3 clause|new|modified|revised) bsd)",
    ),
    "BSD-2-Clause": ("permissive", "(?:bsd 2 clause|(?:2 clause|simplified) bsd)"),
    "BSD": ("permissive", "bsd(?! [23] clause)"),
    "ISC": ("permissive", "isc"),
    "BSL-1.0": ("permissive", "(?:boost software license|bsl 1)"),
    "MPL-2.0": ("weak_copyleft", "mpl 2"),
    "EPL-2.0": ("weak_copyleft", "epl 2"),
    "EPL-1.0": ("weak_copyleft", "epl 1"),
    "Unlicense": ("public_domain", "unlicense"),
    "CC0-1.0": ("public_domain", "(?:creative commons )?(?:cc0|zero 1)"),
}

_CC_VERSIONS = {"-4.0": " 4", "-3.0": " 3", "": r"(?! (?:nc|nd|sa|3|4)\b)"}
_CC_TERMS = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "restricted",
    "BY-NC": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC-ND": "restricted",
}
_NAMED_LICENSES |= {
    f"CC-{terms}{version}": (
        category,
        f"cc {terms.lower().replace('-', ' ')}{version_pattern}",
    )
    for terms, category in _CC_TERMS.items()
    for version, version_pattern in _CC_VERSIONS.items()
}

_LICENSE_NAME_PATTERN = "|".join(pattern for _, pattern in _NAMED_LICENSES.values())

# Excludes negated grants. "Not subject to" counts as a negation only if a license name follows.
NEGATION_PATTERN = (
    r"\b(?:not|never|no longer|isn t|aren t) (?:\w+ )?"
    r"(?:licensed|released|distributed|available|in the public domain|"
    rf"{_GOVERNED_BY_PATTERN}{_FILLER_PATTERN}{_ALTERNATIVE_LICENSE_PATTERN}(?:{_LICENSE_NAME_PATTERN}))\b"
)

# Maps each sentence id to the pattern that matches it in normalized text.
SENTENCE_PATTERNS = {
    **{
        f"grant:{name}": _MULTI_LICENSE_GRANT_PATTERN + pattern
        for name, (_, pattern) in _NAMED_LICENSES.items()
    },
    "rights_reserved": "all rights (?:are )?reserved",
    "mit_permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "copyright notice and this permission notice (?:.{0,40} )?shall be included",
    "as_is": "software is provided (?:by .{1,80}? )?as is",
    "no_liability": "in no event shall .{1,80}? be liable",
    "isc_permission": "permission to use copy modify and (?:or )?distribute this software for any",
    "bsd_permission": "redistribution and use in source and binary forms with or without",
    "bsd_source": "redistributions of source code must retain",
    "bsd_binary": "redistributions in binary form must reproduce",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "apache_compliance": "may not use this file except in compliance with the license",
    "apache_copy": "obtain a copy of the license at https? www apache org licenses license 2",
    "unlicense": "free and unencumbered software released into the public domain",
    "public_domain": r"(?:work|file|text) (?:is|was) (?:\w+ )?(?:in|into|to) the public domain",
    "unknown_grant": "(?:licensed under|(?:released|distributed) under (?:\\S+ ){1,6}?license)",
}

# Order matters: a matching rule consumes its sentences, so later rules see only the remainder. This
# prevents a three-clause notice from also matching the two-clause rule, and "All rights reserved"
# before a grant from being reported as a restriction.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "bsd_permission bsd_source bsd_binary bsd_advertising",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "bsd_permission bsd_source bsd_binary bsd_endorsement",
    ),
    LicenseRule("BSD-2-Clause", "permissive", "bsd_permission bsd_source bsd_binary"),
    LicenseRule("MIT", "permissive", "mit_permission mit_notice as_is? no_liability?"),
    LicenseRule("MIT-0", "permissive", "mit_permission as_is no_liability?"),
    LicenseRule("ISC", "permissive", "isc_permission as_is no_liability?"),
    LicenseRule(
        "Apache-2.0", "permissive", "grant:Apache-2.0? apache_compliance apache_copy"
    ),
    LicenseRule("Unlicense", "public_domain", "unlicense"),
    *(
        LicenseRule(name, category, f"grant:{name}")
        for name, (category, _) in _NAMED_LICENSES.items()
    ),
    LicenseRule("Public-Domain", "public_domain", "public_domain"),
    *(
        LicenseRule("Unknown", "unknown", sentence_id)
        for sentence_id in (
            "unknown_grant",
            "mit_permission",
            "isc_permission",
            "bsd_permission",
        )
    ),
    LicenseRule("All-Rights-Reserved", "restricted", "rights_reserved"),
)

# Optional prefix allowed before any rule's sentences.
PREAMBLE = "rights_reserved?"

# Assigned only when a sentence matches no other id.
FALLBACK_SENTENCE_ID = "unknown_grant"
