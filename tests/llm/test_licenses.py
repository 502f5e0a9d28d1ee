"""Test license detection on short notices and multiline headers. Copyright holders are fictional."""

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, make_documents_df
from tests.support import read_table_rows
from trendlake.llm import queries
from trendlake.llm.licenses import scan_licenses

BSD_GRANT = """ * Copyright (c) 2019 Example Ltd. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = """ * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
"""
BSD_BINARY = """ * 2. Redistributions in binary form must reproduce the above copyright
 *    notice in the documentation.
"""
BSD_ENDORSE = """ * 3. Neither the name of Example Ltd. nor the names of its contributors may be
 *    used to endorse or promote products derived from this software.
"""
GPL_HEADER = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 2 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY."""
MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software, to deal in it, subject to the following conditions: The above copyright
notice and this permission notice shall be included in all copies."""

LICENSE_CASES = [
    ("Released under the MIT License.", ["MIT"], "permissive"),
    (MIT_TEXT, ["MIT"], "permissive"),
    (
        "no full stop\nLicensed under the Apache Licence, Version 2.0",
        ["Apache-2.0"],
        "permissive",
    ),
    (GPL_HEADER, ["GPL-2.0-or-later"], "copyleft"),
    ("License: GPLv3", ["GPL-3.0-only"], "copyleft"),
    (
        "Under the GNU Lesser General Public License v2.1.",
        ["LGPL-2.1-only"],
        "copyleft",
    ),
    (
        "It is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    (BSD_GRANT + BSD_SOURCE + BSD_BINARY, ["BSD-2-Clause"], "permissive"),
    (BSD_GRANT + BSD_SOURCE + BSD_BINARY + BSD_ENDORSE, ["BSD-3-Clause"], "permissive"),
    (BSD_BINARY + BSD_SOURCE, [], "unknown"),
    (
        "Creative Commons Attribution-ShareAlike 4.0 International",
        ["CC-BY-SA-4.0"],
        "copyleft",
    ),
    ("LICENSED!! UNDER!! CC!! BY-NC!! 4.0.!!", ["CC-BY-NC-4.0"], "restricted"),
    (
        "Under the ISC license. All rights reserved.",
        ["ISC", "All-Rights-Reserved"],
        "proprietary",
    ),
    ("// SPDX-License-Identifier: (MIT OR EPL-2.0)", ["MIT", "EPL-2.0"], "copyleft"),
    (
        "This work is dedicated to the public domain under CC0.",
        ["CC0-1.0"],
        "public_domain",
    ),
    ("Licensed under the Moonbeam Terms.", [], "unknown"),
    ("This is not licensed under the MIT License.", [], "none"),
    ("It is not under the GPL or the MIT License.", [], "none"),
    (
        "Not licensed under Moonbeam Terms. Released under the MIT License.",
        ["MIT"],
        "permissive",
    ),
    ("Not licensed under the GPL but under the MIT License.", ["MIT"], "permissive"),
    (
        "Under the MIT License or the Apache License 2.0.",
        ["MIT", "Apache-2.0"],
        "permissive",
    ),
    ("Licensed under either GPLv2 or MIT.", ["GPL-2.0-only", "MIT"], "copyleft"),
    ("The MIT License and the Apache License 2.0 are popular.", [], "none"),
    (
        "Available under the GNU Free Documentation License 1.3.",
        ["GFDL-1.3"],
        "copyleft",
    ),
    ("Made available under the Open Database License (ODbL).", ["ODbL"], "copyleft"),
    ("Governed by the Business Source License 1.1.", ["BUSL-1.1"], "restricted"),
    ("Released under Apache 2.0.", ["Apache-2.0"], "permissive"),
    ("Distributed under the BSD 3-Clause.", ["BSD-3-Clause"], "permissive"),
    ("Available under MIT or Apache-2.0.", ["MIT", "Apache-2.0"], "permissive"),
    ("Subject to the 2-clause BSD.", ["BSD-2-Clause"], "permissive"),
    ("Governed by the\nMPL 2.0.", ["MPL-2.0"], "copyleft"),
    ("CC Attribution 4.0. CC Zero 1.0.", ["CC-BY-4.0", "CC0-1.0"], "permissive"),
    ("This is free and unencumbered software.", [], "unknown"),
    ("Altered source versions must be plainly marked as such.", [], "unknown"),
    (
        "All advertising materials mentioning features or use of this software.",
        [],
        "unknown",
    ),
    (
        "Under the GPLv2. Sooner or later it goes under. Or later.",
        ["GPL-2.0-only"],
        "copyleft",
    ),
    (
        "Photo 1: CC BY 4.0\nPhoto 2: CC BY-NC 4.0",
        ["CC-BY-4.0", "CC-BY-NC-4.0"],
        "restricted",
    ),
    ("Under the MPL 2.0 or the EPL 2.0.", ["MPL-2.0", "EPL-2.0"], "copyleft"),
    (
        "Under MPL 2.0 or Apache 2.0 or EPL 2.0.",
        ["MPL-2.0", "Apache-2.0", "EPL-2.0"],
        "copyleft",
    ),
    (
        "a.c: under GPLv2 or later\nb.c: under GPLv3\nc.c: under AGPLv3 or later",
        ["GPL-2.0-or-later", "GPL-3.0-only", "AGPL-3.0-or-later"],
        "copyleft",
    ),
    (
        "Not under the MPL 2.0, not under the SSPL, but under the EPL 2.0.",
        ["EPL-2.0"],
        "copyleft",
    ),
    (
        "Not under Creative Commons Attribution 4.0 International (CC BY 4.0).",
        [],
        "none",
    ),
    ("Not under CC0 1.0 Universal (CC0 1.0).", [], "none"),
    (
        "Wir gehen mit der License spazieren. A driving licence gives rights.",
        [],
        "none",
    ),
    (
        "word " * 300_000 + "\nReleased under the MIT License." * 2,
        ["MIT"],
        "permissive",
    ),
    *((text, [], "none") for text in EDGE_CASE_TEXTS),
]


@pytest.fixture(scope="module")
def scanned(spark):
    return collect_by_doc_id(
        scan_licenses(make_documents_df(spark, [text for text, _, _ in LICENSE_CASES]))
    )


@pytest.mark.parametrize("number", range(len(LICENSE_CASES)))
def test_detects_licenses_and_terms(scanned, number):
    assert (scanned[number]["licenses"], scanned[number]["terms"]) == LICENSE_CASES[
        number
    ][1:]


def test_keyword_prefilter_does_not_change_results(spark, scanned, monkeypatch):
    monkeypatch.setattr("trendlake.llm.licenses.CUES", "")
    assert (
        collect_by_doc_id(
            scan_licenses(
                make_documents_df(spark, [text for text, _, _ in LICENSE_CASES])
            )
        )
        == scanned
    )


def test_out_of_order_sentences_are_reported_as_unmatched(scanned):
    row = scanned[[text for text, _, _ in LICENSE_CASES].index(BSD_BINARY + BSD_SOURCE)]
    assert row["sentence_ids"] == row["unmatched_ids"] == ["BSD_BINARY", "BSD_SOURCE"]


def test_license_query_on_sample_data_uses_no_shuffle_or_udf(spark, sample_dir, capsys):
    license_phrases = {
        "MIT": "mit license",
        "Apache-2.0": "apache license",
        "GPL-3.0-only": "general public license",
        "CC-BY-NC-4.0": "cc by-nc",
        "All-Rights-Reserved": "all rights reserved",
    }
    result = queries.license_scan(spark, sample_dir)
    actual = collect_by_doc_id(result)
    for row in read_table_rows(sample_dir, "documents"):
        expected = {
            name
            for name, phrase in license_phrases.items()
            if phrase in row["text"].lower()
        }
        assert set(actual[row["doc_id"]]["licenses"]) == expected
    result.explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))
