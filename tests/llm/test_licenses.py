import random

import numpy as np
import pyarrow as pa
import pytest

from ordermill.llm import queries
from ordermill.llm.license_templates import TEMPLATES
from ordermill.llm.licenses import TemplateIndex, align, scan_licenses, winnow
from tests.llm.corpus import edge_case_rows, prose, table
from tests.support import assert_rows

INDEX = TemplateIndex(TEMPLATES, least_coverage=0.8)


def scan(text: str) -> list[tuple]:
    return [
        (name, coverage, text[start:end])
        for name, coverage, start, end in INDEX.scan(pa.array([text]))[0]
    ]


def strip_template_markup(template: str) -> str:
    return template.replace("{", "").replace("}", "").rstrip("./")


def full_alignment_score(a, b) -> int:
    scores = np.zeros((len(a) + 1, len(b) + 1), int)
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            scores[i + 1, j + 1] = max(
                0,
                scores[i, j] + (2 if x == y else -1),
                scores[i, j + 1] - 1,
                scores[i + 1, j] - 1,
            )
    return scores.max()


def test_query_detects_license_notices_in_sample_data(spark, sample_dir, sample_texts):
    notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
        "GPL-3.0": "licensed under the GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "Released under the MIT License",
    }
    expected = [
        (doc_id, [name for name, notice in notices.items() if notice in text])
        for doc_id, text in sample_texts.items()
    ]
    assert any(names for _, names in expected)
    assert_rows(
        queries.license_notices(spark, sample_dir).select("doc_id", "licenses"),
        expected,
    )


@pytest.mark.parametrize(
    "name, wording", TEMPLATES, ids=[name for name, _ in TEMPLATES]
)
def test_detects_each_template_in_uppercase_block_comment(name, wording):
    notice = strip_template_markup(wording).upper().replace(", ", ",\n * ")
    assert scan(f"İ 🙂 {prose(1)}\n/* {notice} */ {prose(2)}") == [(name, 1.0, notice)]


def test_edits_reduce_coverage_and_low_coverage_does_not_match():
    words = strip_template_markup(dict(TEMPLATES)["ISC"]).replace("/", " ").split()
    # Apply synthetic word deletions, insertions and a substitution.
    edited = " ".join(
        [
            *words[:8],
            *words[10:20],
            "also",
            "and",
            "ever",
            *words[20:25],
            "other",
            *words[26:],
        ]
    )
    assert scan(f"{prose(1)} {edited} {prose(2)}") == [
        ("ISC", (len(words) - 3) / len(words), edited)
    ]
    assert scan(" ".join(words[: len(words) // 2])) == []


def test_requires_exact_license_name_and_reports_every_occurrence():
    assert (
        scan(
            "Released under the Moon License. Licensed under the Apache License, Version 1.0."
        )
        == []
    )
    assert scan("Licensed under CC BY-NC-SA 4.0") == []
    assert [matched_text for *_, matched_text in scan("All rights reserved. " * 3)] == [
        "All rights reserved"
    ] * 3


def test_wide_band_matches_full_alignment():
    rng = random.Random(0)
    for _ in range(200):
        a, b = (rng.choices(range(4), k=rng.randint(1, 15)) for _ in range(2))
        assert align(a, b, diagonal=0, band=15).score == full_alignment_score(a, b)


def test_winnowing_selects_minimum_of_each_window():
    assert winnow(np.array([5, 3, 9, 3, 8, 7, 9, 1]), window=3) == [1, 3, 5, 7]
    assert winnow(np.array([4, 2]), window=3) == [1]


def test_handles_edge_case_rows(spark):
    trailing_notice_rows = [
        (20, prose(1, 50_000) + " All rights reserved.", None, None)
    ] * 2
    result_df = scan_licenses(
        table(spark, edge_case_rows() + trailing_notice_rows)
    ).select("doc_id", "licenses")
    assert_rows(
        result_df,
        [(row[0], []) for row in edge_case_rows()]
        + [(20, ["LicenseRef-All-Rights-Reserved"])] * 2,
    )
    assert_rows(scan_licenses(table(spark, [])), [])
    assert scan("") == []
