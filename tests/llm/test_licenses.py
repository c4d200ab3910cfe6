"""Test license scanning on synthetic documents against brute-force template matching."""

import math
import random

import pytest
import regex
from pyspark.sql import functions as F

from pedalflow.llm.license_templates import GRANTS, LicenseTemplate, standard_templates
from pedalflow.llm.licenses import WORD_PATTERN, LicenseScanConfig, scan_licenses
from tests.comparison import to_sorted_pandas
from tests.executed_plans import executed_operators
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_DOCUMENTS


def random_filler_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=5)) for _ in range(count)]


def shingles(text: str) -> list[tuple]:
    words = regex.findall(WORD_PATTERN, text.lower())
    return list(zip(words, words[1:], words[2:]))


def max_containment(text: str, template: str) -> float:
    text_shingles = shingles(text)
    template_shingles = shingles(template)
    windows = (
        text_shingles[start : start + math.ceil(len(template_shingles) / 0.8)]
        for start in range(len(text_shingles))
    )
    return max(
        (
            len(set(window) & set(template_shingles)) / len(set(template_shingles))
            for window in windows
        ),
        default=0,
    )


def test_detects_every_standard_template_without_python_udfs(spark, corpus, tmp_path):
    rng = random.Random(0)
    templates = standard_templates()
    texts = [
        " ".join(
            [
                *random_filler_words(rng, index % 13),
                template.text,
                *random_filler_words(rng, index % 3),
            ]
        )
        for index, template in enumerate(templates)
    ]
    with executed_operators(spark, tmp_path) as operators:
        actual = to_sorted_pandas(scan_licenses(corpus(*texts)), "doc_id")
    assert list(map(list, actual.licenses)) == [
        [template.license] for template in templates
    ]
    assert not [
        name
        for names in operators.values()
        for name in names
        if "Python" in name or "Arrow" in name
    ]


def test_containment_of_edited_passages_matches_brute_force(corpus, shuffle_joins):
    rng, texts = random.Random(1), []
    for edit_count in [*range(10)] * 6:
        passage = GRANTS["MIT"].upper().split()
        for index in rng.sample(range(len(passage)), edit_count):
            passage[index] = rng.choice(["", "changed", f"{passage[index]} inserted"])
        texts.append(
            "\n * ".join(
                [
                    *random_filler_words(rng, rng.randrange(50)),
                    *passage,
                    *random_filler_words(rng, 9),
                ]
            )
        )
    actual = to_sorted_pandas(
        scan_licenses(corpus(*texts), [LicenseTemplate("MIT", GRANTS["MIT"])]), "doc_id"
    )
    expected_scores = [max_containment(text, GRANTS["MIT"]) for text in texts]
    containments = [
        [match["containment"] for match in matches] for matches in actual.matches
    ]
    assert containments == [
        [score] if score >= 0.8 else [] for score in expected_scores
    ]
    assert 10 < sum(score >= 0.8 for score in expected_scores) < 50


def test_reports_spans_for_multiple_licenses_and_ignores_near_misses(corpus):
    isc_parts = GRANTS["ISC"].partition("hereby")
    actual = to_sorted_pandas(
        scan_licenses(
            corpus(
                "One two. ALL RIGHTS\nRESERVED. Text: CC BY-SA 4.0; all rights reserved",
                "All rights are reserved for the general public, under a license of version 3.",
                f"{isc_parts[0]} {'far ' * 50} {isc_parts[1]}{isc_parts[2]}",
                f"{LONG_TEXT} Released under the MIT License.",
            )
        ),
        "doc_id",
    )
    first_doc_licenses = ["CC-BY-SA-4.0", "LicenseRef-All-Rights-Reserved"]
    assert list(map(list, actual.licenses)) == [first_doc_licenses, [], [], ["MIT"]]
    spans = [(match["first_word"], match["last_word"]) for match in actual.matches[0]]
    assert spans == [(2, 4), (6, 9), (10, 12)]


def test_detects_license_after_longer_license_containing_its_text(corpus):
    row = scan_licenses(
        corpus(f"{GRANTS['BSD-3-Clause']} Other parts: {GRANTS['BSD-2-Clause']}")
    ).first()
    assert [match.license for match in row.matches] == ["BSD-3-Clause", "BSD-2-Clause"]


def test_adjacent_passages_match_separately(corpus):
    original = GRANTS["MIT"]
    edited_start = original.replace("charge", "cost")
    edited_end = original.replace("furnished", "given")
    texts = (
        f"{original} {original} {original}",
        f"{edited_start} {original} {edited_end}",
        f"{edited_start} {edited_end}",
    )
    actual = to_sorted_pandas(scan_licenses(corpus(*texts)), "doc_id")
    start_offsets = [
        [match["first_word"] for match in matches] for matches in actual.matches
    ]
    word_count = len(shingles(original)) + 2
    assert start_offsets[0] == start_offsets[1] == [0, word_count, 2 * word_count]
    assert len(start_offsets[2]) == 2


def test_edge_case_rows_have_no_matches_and_preserve_columns(odd_docs, no_docs):
    scanned_df = scan_licenses(odd_docs.withColumn("matches", F.lit(1)))[
        ["licenses", "matches", "candidates"]
    ]
    assert list(map(tuple, scanned_df.collect())) == [([], [], "mine")] * len(
        EDGE_CASE_DOCUMENTS
    )
    assert scan_licenses(no_docs).count() == 0


@pytest.mark.parametrize(
    "scan", [LicenseScanConfig(), LicenseScanConfig(window=3, stride=2, band_rows=2)]
)
def test_uses_fewest_bands_that_meet_collision_probability(scan):
    band_probability = (2 * scan.window - 1) ** -scan.band_rows
    fewer_bands_probability, probability = (
        1 - (1 - band_probability) ** bands for bands in (scan.bands - 1, scan.bands)
    )
    assert fewer_bands_probability < scan.collision_probability <= probability
