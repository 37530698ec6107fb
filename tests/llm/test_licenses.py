"""Tests for license detection on standard notices. Owners and surrounding text are fictional."""

import re

import pytest

from reelfold.llm import license_rules
from reelfold.llm.licenses import scan_licenses
from tests.llm.support import make_docs_df, with_conflicting_columns
from tests.support import get_final_plan, rows

BSD = """/* Copyright (c) 2001 Norland Films. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 *
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
NO_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of the owner nor the names of its contributors may be
 *    used to endorse or promote products derived from this software.
"""
ADVERTISING_CLAUSE = """ * 3. All advertising materials mentioning features or use of this software
 *    must display the following acknowledgement: This product includes software
 *    developed by Norland Films and its contributors.
"""
PERMISSION_CLAUSE = (
    "Permission is hereby granted, free of charge, to any\n# person obtaining a copy. "
)
NOTICE_CLAUSE = "The above copyright notice and this permission notice shall be included in all copies. "
GPL_OR_LATER_CLAUSE = """you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation; either version 2 of the License, or (at
your option) any later version."""

CASES = {
    "Licensed under the Apache License, Version 2.0.": ["Apache-2.0"],
    "Some prose\nRELEASED  UNDER THE mit LICENCE\nand more": ["MIT"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0"
    ],
    "Distributed under the GNU Lesser General Public License v2.1.": ["LGPL-2.1"],
    "Licensed under GPLv2.": ["GPL-2.0"],
    "Released under the GPL.": ["GPL"],
    GPL_OR_LATER_CLAUSE: ["GPL-2.0-or-later"],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Licensed under a Creative Commons Attribution-ShareAlike 3.0 License.": [
        "CC-BY-SA-3.0"
    ],
    "// SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
    "All rights reserved.": ["All-Rights-Reserved"],
    "All rights reserved. Released under the MIT License. Released under MIT.": ["MIT"],
    "Released under MIT. Photos by Ann. All rights reserved.": [
        "All-Rights-Reserved",
        "MIT",
    ],
    BSD: ["BSD-2-Clause"],
    BSD + NO_ENDORSEMENT_CLAUSE: ["BSD-3-Clause"],
    BSD
    + ADVERTISING_CLAUSE
    + NO_ENDORSEMENT_CLAUSE.replace("3.", "4."): ["BSD-4-Clause"],
    "This file is subject to the terms of the MPL 2.0.": ["MPL-2.0"],
    "This code is governed by the EPL 2.0.": ["EPL-2.0"],
    "This file is not subject to the terms of the MPL 2.0.": [],
    "This code is no longer fully covered by the GPL.": [],
    "This work is in the public domain and not subject to copyright.": [
        "Public-Domain"
    ],
    "The town is governed by a council, covered by snow and subject to floods.": [],
    PERMISSION_CLAUSE + NOTICE_CLAUSE: ["MIT"],
    NOTICE_CLAUSE + PERMISSION_CLAUSE: ["Unknown"],
    PERMISSION_CLAUSE + "Only on Sundays. " + NOTICE_CLAUSE: ["Unknown"],
    "Licensed under the Norland Community License.": ["Unknown"],
    "This is not licensed under the MIT License.": [],
    "She studied at MIT, lost her driving license and read about the Apache.": [],
}

GRANT_PHRASES = (
    "licensed under, released under, distributed under, published under, available under, "
    "provided under, modify it under, governed by, covered by, subject to, license, "
    "license identifier"
).split(", ")

# Minimal matching text for each pattern, so that no extra word can satisfy the keyword filter.
BARE_SENTENCES = {
    "rights_reserved": "all rights reserved",
    "mit_permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "copyright notice and this permission notice shall be included",
    "as_is": "software is provided as is",
    "no_liability": "in no event shall we be liable",
    "isc_permission": "permission to use copy modify and distribute this software for any",
    "bsd_permission": "redistribution and use in source and binary forms with or without",
    "bsd_source": "redistributions of source code must retain",
    "bsd_binary": "redistributions in binary form must reproduce",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "apache_compliance": "may not use this file except in compliance with the license",
    "apache_copy": "obtain a copy of the license at http://www.apache.org/licenses/license-2.0",
    "unlicense": "free and unencumbered software released into the public domain",
    "public_domain": "work is in the public domain",
    "unknown_grant": "licensed under",
}


@pytest.fixture(scope="module")
def scanned(spark):
    result_df = scan_licenses(make_docs_df(spark, list(enumerate(CASES))))
    return dict(zip(CASES, sorted(result_df.collect())))


@pytest.mark.parametrize("text", CASES, ids=range(len(CASES)))
def test_detects_licenses_in_notice(scanned, text):
    assert scanned[text].licenses == CASES[text]


def test_every_known_sentence_and_grant_phrase_contains_a_keyword(spark):
    assert set(BARE_SENTENCES) == {
        n for n in license_rules.SENTENCE_PATTERNS if not n.startswith("grant:")
    }
    examples = [
        *BARE_SENTENCES.items(),
        *(("grant:ISC", f"{grant} isc") for grant in GRANT_PHRASES),
    ]
    names, texts = zip(*examples)
    assert [
        text
        for text in texts
        if not re.search(license_rules.LICENSE_KEYWORD_PATTERN, text)
    ] == []
    results = sorted(
        scan_licenses(make_docs_df(spark, list(enumerate(texts)))).collect()
    )
    assert [row.sentence_ids for row in results] == [[name] for name in names]


def test_selects_most_restrictive_license_and_preserves_sentence_order(scanned):
    multi_license_row = scanned[
        "Released under MIT. Photos by Ann. All rights reserved."
    ]
    assert (multi_license_row.license, multi_license_row.category) == (
        "All-Rights-Reserved",
        "restricted",
    )
    expected_order = ["rights_reserved", "bsd_permission", "bsd_source", "bsd_binary"]
    assert scanned[BSD].sentence_ids == expected_order


def test_handles_edge_case_rows_without_a_shuffle(spark):
    long_text = (
        "license"
        + " the" * 50_000
        + "-" * 50_000
        + "\n" * 20_000
        + "Released under MIT."
    )
    input_rows = [
        (1, None),
        (2, ""),
        (None, "Released under MIT"),
        (3, long_text),
        (3, long_text),
    ]
    result_df = scan_licenses(with_conflicting_columns(make_docs_df(spark, input_rows)))
    expected = [(None, "MIT"), (1, None), (2, None), (3, "MIT"), (3, "MIT")]
    assert rows(result_df, "doc_id", "license") == expected
    assert "Exchange" not in get_final_plan(result_df)
    assert scan_licenses(make_docs_df(spark, {})).isEmpty()
