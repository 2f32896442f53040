"""Tests for license detection on notices embedded in synthetic text."""

import random
import textwrap

import pytest

from curbline.llm import queries
from curbline.llm.license_templates import LICENSE_KEYWORDS, TEMPLATES, LicenseTemplate
from curbline.llm.licenses import LicenseScanner, scan_licenses
from tests.helpers import collect_rows
from tests.llm.made_up import collect_by_id, generate_text, make_documents

SCANNER = LicenseScanner(
    TEMPLATES, LICENSE_KEYWORDS, min_reduction=0.3, max_difference=0.2
)
MIT = max(
    (template.text for template in TEMPLATES if template.license == "MIT"), key=len
)
NOTICE_CASES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
}


def confirmed(text):
    return [finding.license for finding in SCANNER.scan(text) if finding.confirmed]


def test_identifies_each_template_at_any_offset():
    rng = random.Random(1)
    for template in TEMPLATES * 3:
        comment = textwrap.fill(
            template.text, 40, initial_indent="# ", subsequent_indent="# "
        )
        text = f"{generate_text(rng, rng.randint(0, 900))}\n{comment}\n{generate_text(rng, rng.randint(0, 900))}"
        [finding] = SCANNER.scan(text)
        assert (finding.license, finding.missing_words, finding.added_words) == (
            template.license,
            [],
            [],
        )
        assert finding.confirmed and text[finding.start : finding.end] == comment.strip(
            "# ."
        )


def test_reports_word_differences_and_confirms_only_minor_edits():
    [finding] = SCANNER.scan(
        MIT.replace("associated documentation", "related documentation")
    )
    assert (finding.missing_words, finding.added_words, finding.confirmed) == (
        ["associated"],
        ["related"],
        True,
    )
    [finding] = SCANNER.scan(MIT.replace("is hereby granted", "is hereby not granted"))
    assert (finding.license, finding.added_words, finding.confirmed) == (
        "MIT",
        ["not"],
        False,
    )


@pytest.mark.parametrize(
    ("text", "licenses"),
    [
        (
            "Available under the terms of the MIT Licence or under the Apache License 2.0",
            ["MIT", "Apache-2.0"],
        ),
        ("Licensed under the GNU General Public License, version 1.", []),
        ("This is not released under the MIT License.", []),
        ("He drove under the old license and reserved all seats.", []),
    ],
)
def test_short_notices(text, licenses):
    assert confirmed(text) == licenses


def test_detects_each_repeated_notice_exactly_once():
    assert (
        confirmed("\n".join(list(NOTICE_CASES) * 60))
        == list(NOTICE_CASES.values()) * 60
    )


def test_edge_case_rows_with_custom_templates(spark):
    # A fictional license.
    notice = "Shared under the Garden Gnome Pact"
    rows = [
        (1, None),
        (2, ""),
        (None, notice),
        (None, notice),
        (3, f"{'filler ' * 300_000}{notice.upper()}"),
    ]
    scanned_df = scan_licenses(
        make_documents(spark, rows), [LicenseTemplate("Gnome", notice)], ["pact"]
    )
    expected = [(None, ["Gnome"]), (None, ["Gnome"]), (1, []), (2, []), (3, ["Gnome"])]
    assert collect_rows(scanned_df, "doc_id", "licenses") == expected
    with pytest.raises(ValueError, match="none of the cues"):
        scan_licenses(make_documents(spark, rows), [LicenseTemplate("Gnome", notice)])


def test_query_finds_expected_licenses_in_sample_documents(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    expected = {
        doc_id: sorted(name for notice, name in NOTICE_CASES.items() if notice in text)
        for doc_id, text in collect_by_id(
            queries.read(spark, data_dir, "documents"), "text"
        ).items()
    }
    assert (
        collect_by_id(queries.license_findings(spark, data_dir), "licenses") == expected
    )
