"""Test data is public licence notices, some deliberately corrupted, embedded in synthetic text."""

from __future__ import annotations

import math
import random
import re
import textwrap

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    replace_words,
)
from tests.support import collect_sorted_rows, sorted_rows
from wardlens.llm import jobs
from wardlens.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    common_templates,
    load_license_text,
)
from wardlens.llm.licenses import ROWS_PER_BAND, LicenseScanner, scan_licenses

NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
}

LONG_TEXTS = (
    "Apache-2.0 Artistic-1.0-Perl CC0-1.0 GFDL-1.2 GFDL-1.3 GPL-1.0 GPL-2.0 GPL-3.0 LGPL-2.0 LGPL-2.1 LGPL-3.0 "
    "MPL-1.1 MPL-2.0"
).split()
SHORT_TEXTS = [
    "MIT",
    "MIT-0",
    "ISC",
    "0BSD",
    "BSD-2-Clause",
    "BSD-3-Clause",
    "BSD-4-Clause",
    "Zlib",
]


def whole_text_of(license_id: str) -> str:
    """Return the full licence text with a fictional copyright holder."""
    wording = max(
        (
            template.wording
            for template in common_templates()
            if template.license == license_id
        ),
        key=len,
    )
    wording = re.sub(
        "THE COPYRIGHT HOLDERS?|of the copyright holder",
        "Quillfeather Widget Works Ltd",
        wording,
    )
    return f"Copyright (c) 2011 Quillfeather Widget Works Ltd. All rights reserved.\n\n{wording}"


@pytest.fixture(scope="module")
def scanner() -> LicenseScanner:
    return LicenseScanner()


def detect_licenses(scanner: LicenseScanner, texts: list[str]) -> list[set[str]]:
    return [
        {notice["license"] for notice in notices}
        for notices in scanner.scan(pa.array(texts)).to_pylist()
    ]


def test_lsh_bands_bound_false_negative_rate(scanner):
    for scale in scanner.scales:
        assert (1 - scale.min_similarity**ROWS_PER_BAND) ** scale.bands <= 1e-6


def test_detects_every_template_at_any_offset(scanner):
    for license_id, wording, _ in common_templates():
        offsets = range(0, 70, 3) if len(wording) < 2000 else (0, 900, 7000)
        texts = [
            f"{generate_text(n, n)} {wording} {generate_text(-n, n % 7 * 20)}"
            for n in offsets
        ]
        assert detect_licenses(scanner, texts) == [{license_id}] * len(texts)


@pytest.mark.parametrize("license_id", LONG_TEXTS + SHORT_TEXTS)
def test_full_license_text_matches_only_its_own_id(scanner, license_id):
    text = whole_text_of(license_id)
    rewrapped = textwrap.fill(text, 40, break_long_words=False)
    texts = [
        text,
        rewrapped,
        textwrap.indent(rewrapped, " * "),
        text.partition("END OF TERMS")[0],
    ]
    assert detect_licenses(scanner, texts) == [{license_id}] * 4


def test_detects_concatenated_licenses_in_order(scanner):
    for seed in range(3):
        license_ids = random.Random(seed).sample(
            LONG_TEXTS + SHORT_TEXTS * 2, len(LONG_TEXTS + SHORT_TEXTS * 2)
        )
        (notices,) = scanner.scan(
            pa.array(["\n\n".join(map(whole_text_of, license_ids))])
        ).to_pylist()
        assert [notice["license"] for notice in notices] == license_ids


def test_detects_most_corrupted_licenses_above_containment_threshold(scanner):
    def extract_shingles(text: str) -> set[tuple]:
        tokens = re.findall("[a-z0-9]+", text.lower())
        return set(zip(tokens, tokens[1:], tokens[2:]))

    rng, detected = random.Random(4), []
    for license_id in LONG_TEXTS * 6:
        text, noise_rate = load_license_text(license_id), rng.choice(
            [0.005, 0.02, 0.05, 0.2]
        )
        corrupted = replace_words(
            text, [i for i in range(6000) if rng.random() < noise_rate]
        )
        if len(extract_shingles(corrupted) & extract_shingles(text)) >= 0.8 * len(
            extract_shingles(text)
        ):
            detected.append(detect_licenses(scanner, [corrupted]) == [{license_id}])
    assert len(detected) > 40 and sum(detected) >= 0.9 * len(detected)


@pytest.mark.parametrize(
    ("kind", "version", "expected"),
    [
        ("", "2", {"GPL-2.0"}),
        ("", "3", {"GPL-3.0"}),
        ("Lesser", "2", {"LGPL-2.0"}),
        ("Library", "2", {"LGPL-2.0"}),
        ("Lesser", "2.1", {"LGPL-2.1"}),
        ("Affero", "3", {"AGPL-3.0"}),
        ("Affero", "2", set()),
        ("Greater", "2", set()),
        ("", "4", set()),
    ],
)
def test_distinguishes_gpl_variants_and_versions(scanner, kind, version, expected):
    notice = f"""# This library is free software; you can redistribute it and/or modify it under the terms of the
        # GNU {kind} General Public License as published by the Free Software Foundation; either
        # version {version} of the License, or (at your option) any later version.
        # This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even
        # the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
        # See the GNU {kind} General Public License for more details."""
    assert (
        detect_licenses(scanner, [notice, notice.partition(", or")[0]])
        == [expected] * 2
    )


def test_prefers_longest_match_and_breaks_ties_alphabetically():
    terms = generate_text("terms", 12)
    scanner = LicenseScanner(
        [("B", terms), ("A", terms), ("C", terms), ("D", f"{terms} and more")],
        min_containment=1,
    )
    assert detect_licenses(scanner, [terms, f"{terms} and more"]) == [{"A"}, {"D"}]


def test_scan_matches_brute_force_window_search():
    def extract_shingles(text: str) -> list[tuple]:
        return list(zip(*(text.split()[start:] for start in range(3))))

    def is_contained(template: str, text: str) -> bool:
        template_shingles = set(extract_shingles(template))
        text_shingles = extract_shingles(text)
        stride = 2 ** math.ceil(math.log2(len(template_shingles)))
        windows = (
            text_shingles[start : start + 2 * stride]
            for start in range(0, len(text_shingles), stride)
        )
        return any(
            5 * len(template_shingles.intersection(window))
            >= 4 * len(template_shingles)
            for window in windows
        )

    templates = {
        f"L{length}": generate_text(("terms", length), length)
        for length in (3, 8, 19, 34, 90, 300)
    }
    rng, texts = random.Random(9), []
    for seed in range(400):
        noisy = replace_words(
            rng.choice(list(templates.values())),
            [i for i in range(300) if rng.random() < 0.07],
        )
        texts.append(
            f"{generate_text(seed, rng.randint(0, 400))} {noisy} {generate_text(-seed, rng.randint(0, 400))}"
        )
    expected = [
        {
            license_id
            for license_id, template in templates.items()
            if is_contained(template, text)
        }
        for text in texts
    ]
    assert (
        detect_licenses(LicenseScanner(templates.items()), texts) == expected
        and 100 < sum(map(bool, expected)) < 350
    )


def test_reports_match_offsets_and_ignores_near_misses(scanner):
    results = scanner.scan(
        pa.array(["© 2020. ALL RIGHTS\nRESERVED; code under the “MIT” license"])
    ).to_pylist()
    assert [tuple(notice.values()) for notice in results[0]] == [
        (ALL_RIGHTS_RESERVED, 1.0, 1, 3),
        ("MIT", 1.0, 5, 8),
    ]
    near_misses = [
        "all rights are reserved",
        "GNU General Public License, version 9",
        "a license from MIT",
    ]
    assert detect_licenses(scanner, near_misses) == [set()] * 3
    with pytest.raises(ValueError, match="fewer than 3 words"):
        LicenseScanner([("MIT", "MIT License")])


def test_handles_edge_case_rows(spark, scanner):
    licensed_rows = [
        (None, "CC BY-SA 4.0"),
        (None, "CC BY-SA 4.0"),
        (50, f"{EDGE_CASE_TEXTS[-1]} CC BY-SA 4.0 and CC BY-SA 4.0"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS), *licensed_rows])
    )
    scanned_df = scan_licenses(docs, scanner)
    expected = [(doc_id, []) for doc_id in range(len(EDGE_CASE_TEXTS))]
    expected += [(doc_id, ["CC-BY-SA-4.0"]) for doc_id, _ in licensed_rows]
    assert collect_sorted_rows(scanned_df, "doc_id", "licenses") == sorted_rows(
        expected
    )
    assert scanned_df.columns == [*docs.columns, "licenses"]


def test_job_detects_notices_in_sample_documents(spark, sample_dir):
    texts = collect_sorted_rows(
        jobs.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            sorted(
                license_id for notice, license_id in NOTICES.items() if notice in text
            ),
        )
        for doc_id, text in texts
    ]
    assert (
        collect_sorted_rows(
            jobs.license_notices(spark, sample_dir), "doc_id", "licenses"
        )
        == expected
    )
    assert {
        license_id for _, license_ids in expected for license_id in license_ids
    } == set(NOTICES.values())
