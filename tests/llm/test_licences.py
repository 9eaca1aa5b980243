"""Tests for licence scanning. The notices are synthetic and use wordings that the scanner was not trained on."""

from random import Random

import pytest

from editlake.llm import licences, queries
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import collect_by_doc_id, documents, random_text

HELD_OUT = {
    "This project is made available under the Apache License 2.0; see the NOTICE file.": "Apache",
    "The code in this folder is provided under the MIT license.": "MIT",
    "Permission is hereby granted, free of charge, to any person obtaining a\ncopy of this software and associated"
    "\ndocumentation files, to deal in the Software without restriction.": "MIT",
    "You may copy this tool under the GNU General Public License v2.": "GPL",
    "The library is covered by the GNU Lesser General Public License, version 2.1.": "LGPL",
    "Our server is published under the GNU Affero General Public License.": "AGPL",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "Photos: CC BY-SA 3.0": "CC-BY-SA",
    "All recipes are offered under CC BY-NC-SA 2.5.": "CC-BY-NC",
    "Shared under a Creative Commons Attribution-NonCommercial 4.0 licence.": "CC-BY-NC",
    "This article is distributed under the Creative Commons Attribution 4.0 License.": "CC-BY",
    "© 2024 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
    "Licensed under the Frobnitz Community License, Version 7.": "unknown",
    "This work is licensed under the Open Widget Licence.": "unknown",
    "The general public may visit under supervision.": "none",
    "We reserved all seats for the rights activists.": "none",
    "His fishing license expired in May.": "none",
}


@pytest.fixture(scope="module")
def scanner(spark):
    rng = Random(1)
    return licences.train_licence_scanner(
        documents(spark, [random_text(rng, 80) for _ in range(50)])
    )


def test_classifies_unseen_wordings_and_assigns_no_family_to_unknown_licences(
    spark, scanner
):
    results = collect_by_doc_id(scanner.scan(documents(spark, HELD_OUT)))
    assert {
        text: results[doc_id].licence for doc_id, text in enumerate(HELD_OUT)
    } == HELD_OUT
    assert (scanner.weights == 0).mean() > 0.3


def test_reports_offsets_of_each_notice_in_long_text(spark, scanner):
    notices = ["Released under the MIT License.", "Licensed under CC BY-NC 4.0."]
    text = f"Été 𝒳.\n{notices[0]}\n\n{random_text(Random(2), 50_000)}.\n  {notices[1]}"
    [row] = scanner.scan(documents(spark, [text])).collect()
    assert (row.n_paragraphs, row.families) == (4, ["CC-BY-NC", "MIT"])
    assert [text[finding.start : finding.end] for finding in row.findings] == notices


def test_prediction_without_template_match_is_unconfirmed(spark, scanner):
    fragment = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    [row] = scanner.scan(documents(spark, [fragment])).collect()
    assert [(finding.family, finding.confirmed) for finding in row.findings] == [
        ("MIT", False)
    ]
    assert (row.licence, row.families) == ("unknown", [])


def test_finds_all_notices_in_sample_corpus_without_false_positives(spark, data_root):
    expected_sql = """
        SELECT doc_id, CASE WHEN text LIKE '%Apache License%' THEN 'Apache' WHEN text LIKE '%MIT License%' THEN 'MIT'
                            WHEN text LIKE '%GNU General%' THEN 'GPL' WHEN text LIKE '%CC BY-NC%' THEN 'CC-BY-NC'
                            WHEN text LIKE '%All rights reserved%' THEN 'proprietary' ELSE 'none' END AS licence
        FROM documents
    """
    actual_df = queries.licence_findings(spark, str(data_root / "sf0.1")).select(
        "doc_id", "licence"
    )
    assert_same_rows(actual_df, run_sql(data_root / "sf0.1", expected_sql))
