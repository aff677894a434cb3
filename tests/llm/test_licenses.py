import random
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeferry.llm import jobs
from lakeferry.llm.license_templates import TEMPLATES
from lakeferry.llm.licenses import patience_alignment, scan_licenses
from tests.llm import corpus
from tests.support import assert_same_rows, read_rows, collect_rows


def run_license_scan(spark, texts):
    scanned_df = scan_licenses(corpus.texts_as_documents(spark, texts))
    return sorted(
        collect_rows(
            scanned_df.select("doc_id", "license", "coverage", "licenses", "notices")
        )
    )


@settings(database=None)
@given(st.text("abcdef", max_size=30), st.text("abcdef", max_size=30))
def test_alignment_pairs_equal_items_in_order(left, right):
    pairs = patience_alignment(left, right)
    assert all(left[i] == right[j] for i, j in pairs)
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))
    assert len(patience_alignment(left, left)) == len(left)


@settings(database=None)
@given(st.permutations(range(8)))
def test_unique_items_align_as_their_longest_increasing_subsequence(items):
    increasing_subsequences = (
        c for n in range(9) for c in combinations(items, n) if list(c) == sorted(c)
    )
    assert len(patience_alignment(items, sorted(items))) == max(
        map(len, increasing_subsequences)
    )


def test_identifies_each_template_embedded_in_long_text(spark):
    filler = corpus.generate_text(random.Random(8), 2000, "east")
    texts = [f"{filler} “{template.text.upper()}” {filler}" for template in TEMPLATES]
    assert [(row.licenses, row.coverage) for row in run_license_scan(spark, texts)] == [
        ([template.license], 1.0) for template in TEMPLATES
    ]


def test_detects_edited_and_repeated_but_not_scrambled_notices(spark):
    words = TEMPLATES[1].text.split()
    # Synthetic copies of a license text, deliberately corrupted for this test.
    edited = " ".join("blurred" if i % 9 == 4 else word for i, word in enumerate(words))
    scrambled = " ".join(random.Random(1).sample(words, len(words)))
    repeated = (
        "Ünï: all rights reserved. All rights\nreserved; released under the MIT license"
    )
    near_misses = ["Released under the Pond License.", "all of my rights are reserved"]
    result = run_license_scan(spark, [edited, scrambled, repeated, *near_misses])
    assert (result[0].license, result[0].coverage) == (
        "MIT",
        pytest.approx(0.89, abs=0.02),
    )
    assert [
        repeated[notice["start"] : notice["end"]] for notice in result[2].notices
    ] == [
        "all rights reserved",
        "All rights\nreserved",
        "released under the MIT license",
    ]
    assert [result[i].license for i in (1, 3, 4)] == [None] * 3


def test_distinguishes_spdx_identifiers_and_older_license_versions(spark):
    expected = {
        "// SPDX-License-Identifier: BSD-3-Clause\nint main() {}": ["BSD-3-Clause"],
        "# SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL-2.1"],
        "# SPDX-License-Identifier: CC-BY-NC-2.5": ["CC-BY-NC-2.5"],
        "# SPDX-License-Identifier: Apache-1.1": [],
        "Posts are licensed under CC BY-SA 3.0 since 2 May.": ["CC-BY-SA-3.0"],
        "This work is licensed under a Creative Commons Attribution 2.5 License.": [
            "CC-BY-2.5"
        ],
    }
    assert [row.licenses for row in run_license_scan(spark, expected)] == list(
        expected.values()
    )


def test_edge_case_rows_and_empty_input_have_no_notices(spark):
    rows = corpus.edge_case_documents()
    scanned_df = scan_licenses(
        corpus.documents(spark, rows).withColumnRenamed("lang", "notices")
    )
    actual_df = scanned_df.select(
        "doc_id", "license", "coverage", "licenses", "notices"
    )
    assert_same_rows(actual_df, [(row[0], None, 0.0, [], []) for row in rows])
    corpus.assert_conflicting_columns_preserved(scanned_df)
    assert run_license_scan(spark, []) == []


def test_job_detects_only_expected_licenses_in_samples(spark, samples):
    phrases = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0": "General Public License",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "MIT License",
    }
    expected = [
        (doc.doc_id, [name for name, phrase in phrases.items() if phrase in doc.text])
        for doc in read_rows(samples / "sf0.01", "documents")
    ]
    result_df = jobs.license_scan(spark, str(samples / "sf0.01"))
    assert_same_rows(result_df.select("doc_id", "licenses"), expected)
