import pytest
from pyspark.sql.functions import lit

from tallystar.llm import licenses as module
from tallystar.llm.license_rules import SENTENCE_PATTERNS
from tallystar.llm.licenses import scan_licenses
from tests.llm.corpora import assert_columns_untouched, make_documents_df
from tests.support import get_executed_plan

# The notices use the wording of public licenses; the copyright holders are fictional.
MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a
copy of this software, to deal in the Software, subject to the following conditions:

"""
MIT_CONDITION = """The above copyright notice and this permission notice shall be included in
all copies or substantial portions of the Software.

"""
DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND. IN NO EVENT SHALL
THE AUTHORS BE LIABLE FOR ANY CLAIM.
"""
BSD_GRANT = """/* Copyright (c) 2020 Example Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = (
    " * 1. Redistributions of source code must retain the above copyright notice.\n"
)
BSD_BINARY = (
    " * 2. Redistributions in binary form must reproduce the above\n *    notice.\n"
)
BSD_NAME = """ * 3. Neither the name of the holder may be used to endorse or promote products
 *    derived from this software without specific prior written permission.
"""
GNU = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version."""

CASES = {
    MIT_GRANT + MIT_CONDITION + DISCLAIMER: (["MIT"], "permissive"),
    MIT_GRANT + DISCLAIMER: (["MIT-0"], "permissive"),
    MIT_CONDITION + MIT_GRANT: ([], "unknown"),
    MIT_GRANT + "Then we had lunch.\n" + MIT_CONDITION: ([], "unknown"),
    BSD_GRANT + BSD_SOURCE + BSD_BINARY + DISCLAIMER: (["BSD-2-Clause"], "permissive"),
    BSD_GRANT
    + BSD_SOURCE
    + BSD_BINARY
    + BSD_NAME
    + DISCLAIMER: (["BSD-3-Clause"], "permissive"),
    BSD_GRANT
    + BSD_BINARY
    + BSD_SOURCE
    + DISCLAIMER: (["All-Rights-Reserved"], "proprietary"),
    GNU.format("", "3"): (["GPL-3.0-or-later"], "copyleft"),
    GNU.format("Lesser ", "2.1"): (["LGPL-2.1-or-later"], "weak_copyleft"),
    "Licensed under the GNU General Public License, version 2.": (
        ["GPL-2.0-only"],
        "copyleft",
    ),
    "// SPDX-License-Identifier: AGPL-3.0-only\nint x;": (
        ["AGPL-3.0-only"],
        "copyleft",
    ),
    "# SPDX-License-Identifier: MIT\nimport os": (["MIT"], "permissive"),
    "no stop\nLicensed under the Apache License, Version 2.0.": (
        ["Apache-2.0"],
        "permissive",
    ),
    "RELEASED  UNDER THE\r\nMIT LICENCE": (["MIT"], "permissive"),
    "Subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    "Licensed under CC BY-NC 4.0.": (["CC-BY-NC-4.0"], "non_commercial"),
    "Available under Creative Commons Attribution-ShareAlike 3.0": (
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    "Released under the MIT License. Art licensed under CC BY-ND.": (
        ["CC-BY-ND", "MIT"],
        "no_derivatives",
    ),
    "This text is in the public domain.": (["Public-Domain"], "public_domain"),
    "© 2021 Example. All rights reserved.": (["All-Rights-Reserved"], "proprietary"),
    "This is not licensed under the MIT License.": ([], "unknown"),
    "They lost their driving licence.": ([], "unknown"),
    "Er kam mit dem Zug. Apache is a web server.": ([], "none"),
    "Some prose. " * 20_000
    + "Released under the ISC license.": (["ISC"], "permissive"),
    "": ([], "none"),
    None: ([], "none"),
}


@pytest.fixture(scope="module")
def scanned(spark):
    return scan_licenses(
        make_documents_df(spark, [(None, text) for text in CASES] * 2)
    ).collect()


@pytest.mark.parametrize("text", CASES, ids=range(len(CASES)))
def test_detects_license_notices(scanned, text):
    actual = [
        (row.licenses, row.license_category) for row in scanned if row.text == text
    ]
    assert actual == [CASES[text]] * 2


def test_reports_ordered_sentence_matches_and_strictest_license(scanned):
    rows_by_text = {row.text: row for row in scanned}
    assert rows_by_text[MIT_GRANT + DISCLAIMER].license_sentences == [
        "MIT_PERMISSION",
        "NO_WARRANTY",
        "NO_LIABILITY",
    ]
    assert {row.license for row in scanned if len(row.licenses) > 1} == {"CC-BY-ND"}
    assert (rows_by_text[None].license, rows_by_text[None].license_sentences) == (
        None,
        [],
    )
    assert_columns_untouched(scanned)


def test_scan_has_no_python_udf_or_shuffle_and_handles_empty_input(spark):
    plan = get_executed_plan(
        scan_licenses(spark.range(2).selectExpr("string(id) AS text"))
    )
    assert "Python" not in plan and "Exchange" not in plan
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()


def test_detects_all_licenses_in_spdx_expression(spark):
    expected = {
        "MIT AND GPL-3.0-only": (["GPL-3.0-only", "MIT"], "copyleft"),
        "(MIT OR Apache-2.0) AND MPL-2.0": (
            ["Apache-2.0", "MIT", "MPL-2.0"],
            "weak_copyleft",
        ),
        "GPL-2.0+ WITH Linux-syscall-note OR ISC": (
            ["GPL-2.0-or-later", "ISC"],
            "copyleft",
        ),
        "MIT\nimport os": (["MIT"], "permissive"),
        "ISC\nREAD THIS OR GPL-3.0 TOOLS BREAK": (["ISC"], "permissive"),
        "GPL-2.0\nNeeds Python 3 or later": (["GPL-2.0-only"], "copyleft"),
    }
    texts = [f"# SPDX-License-Identifier: {expression}" for expression in expected]
    results = (
        scan_licenses(make_documents_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.licenses, row.license_category) for row in results] == list(
        expected.values()
    )


def test_detects_short_name_grants_without_legal_keywords(spark):
    expected = {
        "Released under the GNU GPL v3.": (["GPL-3.0-only"], "copyleft"),
        "Distributed under Apache 2.0.": (["Apache-2.0"], "permissive"),
        "Available under the MPL 2.0.": (["MPL-2.0"], "weak_copyleft"),
        "Released under MIT.": (["MIT"], "permissive"),
        "Released under the MIT License. Parts are distributed under the GPL v3.": (
            ["GPL-3.0-only", "MIT"],
            "copyleft",
        ),
        "Published under CC Attribution 4.0.": (["CC-BY-4.0"], "permissive"),
        "Provided under LGPLv2.1+": (["LGPL-2.1-or-later"], "weak_copyleft"),
        "Available under the MPL 1.1.": ([], "unknown"),
        "This is not released under the GPL.": ([], "unknown"),
        "Times are subject to change. Er kam mit dem Zug.": ([], "none"),
    }
    results = scan_licenses(
        make_documents_df(spark, list(enumerate(expected)))
    ).collect()
    assert {
        row.text: (row.licenses, row.license_category) for row in results
    } == expected


def test_prefilter_does_not_drop_grants(spark, monkeypatch):
    verbs = (
        "Licensed",
        "Released",
        "Distributed",
        "Published",
        "Available",
        "Provided",
    )
    phrases = [f"{verb} under" for verb in (*verbs, "Modify it")]
    phrases += ["Governed by", "Subject to the", "Licence:", "SPDX-License-Identifier:"]
    expected = {
        separator.join([*phrase.split(), *name.removeprefix("GRANT:").split("-")]): [
            name
        ]
        for name in SENTENCE_PATTERNS
        if name.startswith("GRANT:")
        for phrase in phrases
        for separator in ((" ",) if "SPDX" in phrase else (" ", " \t", "\r\n * "))
    }
    docs = make_documents_df(spark, list(enumerate(expected)))
    with_prefilter = {
        row.text: row.license_sentences for row in scan_licenses(docs).collect()
    }
    assert with_prefilter == expected
    monkeypatch.setattr(module, "_may_hold_notice", lambda text: lit(True))
    assert {
        row.text: row.license_sentences for row in scan_licenses(docs).collect()
    } == with_prefilter
