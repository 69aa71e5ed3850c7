from knotwork.llm import queries
from knotwork.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_native_plan,
    physical_plan,
    generate_text,
    read_rows,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal

BSD_OPENING = """ * Copyright (c) 2001 A Made-Up Holder. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BSD_BINARY = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT = " * 3. No name may be used to endorse or promote products derived from this software.\n"
MIT_PERMISSION = "Permission is hereby granted, free of charge, to any person obtaining a copy of it. "
MIT_CONDITION = "The above copyright notice and this permission notice shall be included in all copies. "

NOTICES = {
    BSD_OPENING + BSD_SOURCE + BSD_BINARY + BSD_ENDORSEMENT: ["BSD-3-Clause"],
    BSD_OPENING + BSD_SOURCE + BSD_BINARY: ["BSD-2-Clause"],
    BSD_OPENING + BSD_BINARY + BSD_SOURCE: ["All-Rights-Reserved"],
    MIT_PERMISSION + MIT_CONDITION: ["MIT"],
    MIT_CONDITION + MIT_PERMISSION: [],
    MIT_PERMISSION + "One. Two. Three. Four. " + MIT_CONDITION: [],
    "# You can redistribute it and/or modify it under the terms of the GNU Lesser General Public\n"
    "# License as published by the Free Software Foundation; either version 2.1 of the License.": [
        "LGPL-2.1"
    ],
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "MPL-2.0"
    ],
    "This is free and unencumbered software released into the public domain.": [
        "Public-Domain",
        "Unlicense",
    ],
    "// SPDX-License-Identifier: GPL-2.0-only": ["GPL-2.0"],
    "DISTRIBUTED UNDER THE MIT LICENCE\nreleased under the MIT licence": ["MIT"],
    "Available under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 licence.": [
        "CC-BY-NC-SA-3.0"
    ],
    "Licensed under CC BY 4.0.": ["CC-BY-4.0"],
    "Released under AGPLv3.": ["AGPL-3.0"],
    "This is not licensed under the MIT License. I studied at MIT, under Mitchell, and lost my license.": [],
}


def test_detects_licenses_from_ordered_sentences(spark):
    result_df = scan_licenses(make_texts_df(spark, list(enumerate(NOTICES))))
    assert dict(result_df.select("text", "licenses").collect()) == NOTICES


def test_selects_most_restrictive_license_regardless_of_position(spark):
    text = f"Released under the MIT License. {generate_text(1, 100_000)}\nLicensed under CC BY-NC 4.0."
    documents = with_conflicting_columns(
        make_texts_df(spark, [(1, text)]).repartition(1), "license", "category"
    )
    row = scan_licenses(documents).filter("category IS NOT NULL").first()
    assert (row.license, row.category) == ("CC-BY-NC-4.0", "non_commercial")
    assert row.licenses == ["CC-BY-NC-4.0", "MIT"]
    assert row.sentence_ids == ["grants_MIT", "grants_CC-BY-NC-4.0"]


def test_edge_case_rows_have_no_license(spark):
    assert_rows_equal(
        scan_licenses(make_texts_df(spark, EDGE_CASE_ROWS)),
        [(*row, [], [], None, None) for row in EDGE_CASE_ROWS],
    )
    assert scan_licenses(make_texts_df(spark, [])).collect() == []


def test_detected_licenses_match_corpus_markers(spark, data_dir):
    markers = {
        "All-Rights-Reserved": "All rights reserved",
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0": "General Public License",
        "MIT": "MIT License",
    }
    rows = read_rows(data_dir, "documents", "doc_id", "text")
    result_df = queries.document_licenses(spark, data_dir)
    expected = [
        (doc_id, [name for name, marker in markers.items() if marker in text])
        for doc_id, text in rows
    ]
    assert_rows_equal(result_df.select("doc_id", "licenses"), expected)
    assert_native_plan(result_df)
    assert "Exchange" not in physical_plan(result_df)
