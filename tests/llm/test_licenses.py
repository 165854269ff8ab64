"""Tests for licence notices against a brute-force search, and SPDX expressions against known values."""

import pytest

from tallymill.llm.license_expressions import RESTRICTIONS, evaluate, to_postfix
from tallymill.llm.licenses import BASE_NOTICES, drop_restricted, license_report
from tallymill.llm.queries import license_scan
from tallymill.sources.tables import table_path
from tests.llm.corpora import (
    to_multiset,
    documents,
    edge_case_rows,
    plain_words,
    sample_rows,
)


@pytest.mark.parametrize(
    "expression, postfix, restriction",
    [
        ("MIT", "mit", 0.2),
        ("MIT OR GPL-3.0 AND SSPL-1.0", "mit gpl-3.0 sspl-1.0 and or", 0.2),
        ("(MIT OR GPL-3.0) AND SSPL-1.0", "mit gpl-3.0 or sspl-1.0 and", 0.8),
        ("GPL-2.0+ or MPL-2.0 or CC0-1.0", "gpl-2.0+ mpl-2.0 or cc0-1.0 or", 0.0),
        (
            "MIT AND GPL-2.0 WITH GCC-exception-3.1",
            "mit gpl-2.0 gcc-exception-3.1 with and",
            0.4,
        ),
        ("GPL-2.0-only WITH Unheard-of", "gpl-2.0-only unheard-of with", 0.6),
        ("((CC-BY-NC-SA-4.0)) */", "cc-by-nc-sa-4.0", 0.8),
        ("Apache-2.0--> and so on", "apache-2.0", 0.2),
        ("LicenseRef-Own applies here", "licenseref-own", 1.0),
    ],
)
def test_parses_and_evaluates_spdx_expressions(expression, postfix, restriction):
    assert to_postfix(expression) == postfix.split()
    assert evaluate(postfix.split(), RESTRICTIONS)[0] == restriction


@pytest.mark.parametrize(
    "expression",
    [
        "",
        "AND MIT",
        "MIT OR",
        "(MIT",
        "()",
        "MIT WITH (A)",
        "(A OR B) WITH C",
        "A WITH B WITH C",
    ],
)
def test_rejects_malformed_expressions(expression):
    with pytest.raises(ValueError):
        to_postfix(expression)


def test_labels_and_scores(spark):
    cases = [
        (
            "// SPDX-License-Identifier: GPL-3.0-or-later OR Apache-2.0",
            ["apache-2", "gpl-3"],
            0.2,
        ),
        ("SPDX-License-Identifier: (MIT\n)", ["malformed-tag"], 1.0),
        ("about the SPDX license identifier in general", [], 0.0),
        (
            "All rights reserved. Under the\nMIT License.",
            ["all-rights-reserved", "mit"],
            0.2,
        ),
        ("© ALL RIGHTS RESERVED", ["all-rights-reserved"], 1.0),
        ("thunder the mit license, then under the", [], 0.0),
        ("mit license", [], 0.0),
        ("CC BY-NC 4.0, parts under the MIT license", ["cc-by-nc", "mit"], 0.8),
        (None, [], 0.0),
    ]
    docs_df = documents(
        spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)], 1
    )
    expected = [(doc_id, *case[1:]) for doc_id, case in enumerate(cases)]
    assert to_multiset(
        license_report(docs_df).select("doc_id", "labels", "score")
    ) == to_multiset(expected)
    assert to_multiset(drop_restricted(docs_df)) == to_multiset(
        docs_df.where("doc_id NOT IN (1, 4, 7)")
    )
    assert license_report(documents(spark, [])).collect() == []


def test_query_matches_brute_force_search(spark, sample_dir, tmp_path):
    rows = sample_rows(sample_dir, "documents", "doc_id", "text") + edge_case_rows()
    rows.append(
        (
            -1,
            "cc by nc CC-BY-NC é Apache License, Version 2.0 apache license version 20",
        )
    )
    documents(spark, rows).write.parquet(table_path(tmp_path, "documents"))
    expected = []
    for doc_id, text in rows:
        words = plain_words(text)
        labels_by_offset = {
            start: label
            for phrase, label in BASE_NOTICES.items()
            for start in range(len(words))
            if " ".join(words[start : start + phrase.count(" ") + 1]) == phrase
        }
        offset_range = min(labels_by_offset, default=None), max(
            labels_by_offset, default=None
        )
        labels = ",".join(sorted(set(labels_by_offset.values())))
        expected.append(
            (doc_id, len(words), len(labels_by_offset), *offset_range, labels)
        )
    result = license_scan(spark, str(tmp_path)).collect()
    assert to_multiset([row[:6] for row in result]) == to_multiset(expected)
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in result
    )
