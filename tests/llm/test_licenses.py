from curblake.llm import queries
from curblake.llm.license_rules import RULES, SENTENCE_PATTERNS
from curblake.llm.licenses import scan_licenses
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    collect_multiset,
    documents,
    make_edge_case_rows,
    prose,
)
from tests.support import get_physical_plan

# Standard license wording with fictitious copyright holders.
MIT_GRANT = """ * Permission is hereby granted, free of charge, to any person obtaining
 * a copy of this software, to deal in the Software without restriction:
"""
MIT_NOTICE = (
    " * The above copyright notice and this permission notice shall be\n * included.\n"
)
MIT_DISCLAIMER = ' * THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.\n'
BSD_GRANT = """# Copyright 2020 Nobody. All rights reserved.
# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = (
    "# 1. Redistributions of source code must retain the above copyright notice.\n"
)
BSD_BINARY = (
    "# 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ADVERTISING = (
    "# 3. Ads for use of this software must display the following acknowledgement.\n"
)
BSD_NO_ENDORSEMENT = """# 4. Neither the name of Nobody Inc. nor others may be used to endorse or promote
# products derived from this software without specific prior written permission.
"""
BSD = BSD_GRANT + BSD_SOURCE + BSD_BINARY
GPL = """You can redistribute it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or (at your option) any later
version."""

EXPECTED = {
    MIT_GRANT + MIT_NOTICE + MIT_DISCLAIMER: (["MIT"], "permissive"),
    MIT_GRANT + MIT_DISCLAIMER: (["MIT-0"], "permissive"),
    BSD: (["BSD-2-Clause"], "permissive"),
    BSD + BSD_NO_ENDORSEMENT: (["BSD-3-Clause"], "permissive"),
    BSD + BSD_ADVERTISING + BSD_NO_ENDORSEMENT: (["BSD-4-Clause"], "permissive"),
    BSD_GRANT + BSD_BINARY + BSD_SOURCE: (["Unknown"], "unknown"),
    BSD_GRANT + prose(1) + BSD_SOURCE + BSD_BINARY: (["Unknown"], "unknown"),
    GPL: (["GPL-2.0-or-later"], "copyleft"),
    "Under the GNU Lesser General Public Licence v2.1.": (
        ["LGPL-2.1"],
        "weak-copyleft",
    ),
    "// SPDX-License-Identifier: AGPL-3.0-only": (["AGPL-3.0"], "copyleft"),
    "Released under GPLv3.": (["GPL-3.0"], "copyleft"),
    "Released under MIT.": (["MIT"], "permissive"),
    "# SPDX-License-Identifier: MIT\nimport os": (["MIT"], "permissive"),
    "Name: tool\n# Licence: ISC\nVersion: 2": (["ISC"], "permissive"),
    "She studied under MIT professors.": ([], "none"),
    "Subject to the terms of the Mozilla Public\nLicense, v. 2.0.": (
        ["MPL-2.0"],
        "weak-copyleft",
    ),
    "Licensed under CC BY-NC 4.0. Released under the MIT License.": (
        ["CC-BY-NC-4.0", "MIT"],
        "non-commercial",
    ),
    "Licensed under a Creative Commons Attribution-ShareAlike 3.0 License.": (
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    "This text is in the public domain.": (["Public-Domain"], "public-domain"),
    "© Niemand. ALLE RECHTE VORBEHALTEN": (["All-Rights-Reserved"], "proprietary"),
    "Licensed under the Frobnitz Community License.": (["Unknown"], "unknown"),
    "This is not released under the MIT License.": ([], "none"),
    "She compared the MIT License with a driving licence.": ([], "none"),
    f"{prose(2, 40_000)}\nLicense: Apache-2.0": (["Apache-2.0"], "permissive"),
}


def test_classifies_licenses_by_sentence_content_and_order(spark):
    result = scan_licenses(documents(spark, enumerate(EXPECTED)))
    actual = {
        row.doc_id: (row.licenses, row.license_category) for row in result.collect()
    }
    assert actual == dict(enumerate(EXPECTED.values()))
    matched_sentences = result.filter("doc_id = 0").first().license_sentences
    assert matched_sentences == ["mit_grant", "mit_notice", "mit_as_is"]


def test_rules_reference_exactly_the_defined_sentence_patterns():
    sentence_refs = (
        ref for rule in RULES for ref in rule.sentences.replace("|", " ").split()
    )
    assert {ref.rstrip("?") for ref in sentence_refs} == set(SENTENCE_PATTERNS)


def test_edge_case_rows_have_no_license(spark):
    result = scan_licenses(documents(spark, make_edge_case_rows()))
    expected = [(*row, (), "none") for row in make_edge_case_rows()]
    assert collect_multiset(
        result, "doc_id", "text", "licenses", "license_category"
    ) == collect_multiset(expected)
    assert_extra_columns_preserved(result, "licenses")
    assert scan_licenses(documents(spark, [])).collect() == []


def test_detects_all_sample_licenses_without_python_udf_or_shuffle(
    spark, sample_dir, sample_texts
):
    notices = {
        "Apache-2.0": "licensed under the apache license version 2 0",
        "CC-BY-NC-4.0": "cc by nc 4 0",
        "GPL-3.0": "under the gnu general public license version 3",
        "MIT": "under the mit license",
    }

    def get_expected_licenses(text):
        normalized = " ".join(
            "".join(c if c.isalnum() else " " for c in text.lower()).split()
        )
        names = [name for name, notice in notices.items() if notice in normalized]
        return names or ["All-Rights-Reserved"] * ("all rights reserved" in normalized)

    result = queries.document_licenses(spark, sample_dir)
    assert collect_multiset(result, "doc_id", "licenses") == collect_multiset(
        (n, get_expected_licenses(t)) for n, t in sample_texts.items()
    )
    assert "Python" not in get_physical_plan(
        result
    ) and "Exchange" not in get_physical_plan(result)
