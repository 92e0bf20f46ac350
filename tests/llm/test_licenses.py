"""Tests for license detection. The notices here are synthetic test data and grant no license."""

import pytest

from aulario.llm import queries
from aulario.llm.license_templates import TEMPLATES, Template, read_templates
from aulario.llm.licenses import MAX_HASHES, band_layout, scan_licenses
from tests.llm.made_up import documents, prose, replace_random_words
from tests.plan_checks import get_physical_plan


@pytest.mark.parametrize("similarity", [1 / 8, 0.4, 7 / 9, 1.0])
def test_band_layout_respects_false_negative_rate_and_hash_limit(similarity):
    bands, rows_per_band = band_layout(similarity, 1e-4)
    assert (
        1 - similarity**rows_per_band
    ) ** bands <= 1e-4 and bands * rows_per_band <= MAX_HASHES


def test_detects_every_template_at_every_offset_without_false_positives(spark):
    cases = [(template, offset) for template in TEMPLATES for offset in range(5)]
    texts = [
        f"{prose(n, offset * 9)} {template.text.upper()}\n{prose(n, offset)}"
        for n, (template, offset) in enumerate(cases)
    ]
    matches_df = scan_licenses(documents(spark, texts))
    rows = matches_df.collect()
    assert "Python" not in get_physical_plan(
        matches_df
    ) and "Arrow" not in get_physical_plan(matches_df)
    assert {row[:2] for row in rows} == {
        (n, template.license) for n, (template, _) in enumerate(cases)
    }
    assert {row[:5] for row in rows} >= {
        (n, template.license, template.name, 1.0, offset * 9)
        for n, (template, offset) in enumerate(cases)
    }


def test_distinguishes_license_versions_and_variants(spark):
    header = (
        "This program is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU {}General Public License as published by the Free Software Foundation; either "
        "version {}, or (at your option) any later version."
    )
    mpl_notice = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1."
    expected = {
        header.format("", "1"): {"GPL-1.0"},
        header.format("", "9"): set(),
        header.format("Library ", "2 of the License"): {"LGPL-2.0"},
        header.format("", "3").replace("modify", "change"): {"GPL-3.0"},
        mpl_notice: {"MPL-1.1"},
        "Apache License\nVersion 2.0, January 2004\nTERMS AND CONDITIONS": {
            "Apache-2.0"
        },
        "// SPDX-License-Identifier: MIT": {"MIT"},
        "Photo: CC BY-SA 3.0, text: CC BY 4.0": {"CC-BY-SA-3.0", "CC-BY-4.0"},
    }
    rows = scan_licenses(documents(spark, list(expected))).collect()
    for doc_id, licenses in enumerate(expected.values()):
        assert {row.license for row in rows if row.doc_id == doc_id} == licenses


def test_full_text_detection_matches_brute_force_sliding_window(spark, tmp_path):
    def make_shingles(text):
        return list(zip(*(text.split()[offset:] for offset in range(3))))

    texts = {}
    for size in (3, 7, 12, 17, 20, 21, 27, 28, 40, 90, 1500):
        license_text = " ".join(f"term{size}x{n}" for n in range(size))
        (tmp_path / f"Own-{size}.txt").write_text(license_text)
        for seed in range(12):
            altered_text = replace_random_words(
                license_text, seed, round(size * seed / 110)
            )
            texts[len(texts) or None] = (
                f"{prose(seed, seed * 3)} {altered_text} {prose(size, 9)}"
            )
    templates = read_templates(spark, str(tmp_path))
    expected = set()
    for doc_id, text in texts.items():
        for template in templates:
            template_shingles, doc_shingles = set(
                make_shingles(template.text)
            ), make_shingles(text)
            hits = [shingle in template_shingles for shingle in doc_shingles]
            containment = max(
                sum(hits[i : i + len(template_shingles)]) for i in range(len(hits))
            ) / len(template_shingles)
            expected |= (
                {(doc_id, template.license, containment)}
                if containment >= 0.8
                else set()
            )
    rows = scan_licenses(documents(spark, texts), templates).collect()
    assert {(row.doc_id, row.license, row.containment) for row in rows} == expected
    assert 90 < len(expected) < len(texts)


def test_containment_is_exact_and_computed_per_window(spark, monkeypatch):
    monkeypatch.setattr("aulario.llm.licenses.TEMPLATE_CHARS_PER_SCAN", 100)
    words = [f"clause{n}" for n in range(102)]
    license_text = " ".join(words)
    texts = [
        license_text.replace("clause50 ", "other "),
        f"{prose(1, 60_000)} {license_text} {license_text}",
        replace_random_words(license_text, 1, 25),
        f"{' '.join(words[:51])} {prose(2, 2000)} {' '.join(words[51:])}",
        *[None, "", "too short"],
    ]
    templates = [
        Template("own", "grant", license_text),
        Template("short", "notice", "too short"),
    ]
    docs = documents(spark, texts, "words", "key", "license", "start")
    rows = scan_licenses(docs.union(docs), templates).collect()
    assert sorted((row.doc_id, row.containment) for row in rows) == [
        (0, 0.97),
        (1, 1.0),
    ]
    assert scan_licenses(docs.limit(0), templates).collect() == []
    assert scan_licenses(docs, []).collect() == []


def test_detects_all_notices_in_sample_data(spark, sample_dir):
    notices = {
        "All rights reserved": "Proprietary",
        "under the MIT License": "MIT",
        "under the Apache License, Version 2.0": "Apache-2.0",
        "GNU General Public License, version 3": "GPL-3.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
    }
    docs = queries.read_table(spark, sample_dir, "documents").collect()
    expected = {
        (doc.doc_id, notices[text])
        for doc in docs
        for text in notices
        if text in doc.text
    }
    assert {
        row[:2] for row in queries.license_matches(spark, sample_dir).collect()
    } == expected
