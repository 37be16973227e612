"""Tests for the containment join against brute force, and hand-computed phrase matches."""

import random
from fractions import Fraction
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from fillscope.llm.license_notices import TEMPLATES
from fillscope.llm.licenses import scan_licenses
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.samples import random_text, table


@pytest.mark.parametrize("threshold", [0.3, 0.75, 1.0])
def test_containment_join_matches_brute_force(spark, threshold):
    rng, letters = random.Random(0), "abcdefghijklmn"
    templates = [rng.choices(letters, k=size) for size in (2, 3, 5, 9, 9, 21, 40)]
    texts = [
        rng.choices(letters, k=7 * n)
        + templates[n % 7][n % 3 :]
        + rng.choices(letters, k=n)
        for n in range(50)
    ]
    expected = []
    for doc_id, words in enumerate(texts):
        bigrams = list(pairwise(words))
        for start in range(0, max(len(words) - 64, 1), 64):
            for template_id, template_bigrams in enumerate(
                set(pairwise(template)) for template in templates
            ):
                containment = Fraction(
                    len(template_bigrams.intersection(bigrams[start : start + 128])),
                    len(template_bigrams),
                )
                if containment >= Fraction(str(threshold)):
                    expected.append(
                        (doc_id, start, template_id, "any", float(containment))
                    )
    docs = table(spark, [(n, " ".join(words)) for n, words in enumerate(texts)])
    scanned = scan_licenses(
        docs, [("any", " ".join(template)) for template in templates], (), threshold
    )
    assert_same_rows(scanned.select("doc_id", F.inline("matches")), expected)


def test_detects_phrases_and_notices_in_edge_case_rows(spark):
    grant = next(
        text for _, text in TEMPLATES if text.startswith("Permission is hereby")
    )
    edited = grant.replace("person", "party").replace(", ", ",\n * ")
    texts = {
        1: "ALL rights-reserved. CC BY-NC 4.0; cc_by",
        2: f"{random_text(random.Random(0), 100_000)} GNU General Public License, version 3",
        3: edited,
        4: "acc by, cc bý, all rightſ reserved; license MIT",
        5: "",
        None: None,
    }
    scanned = scan_licenses(table(spark, [*texts.items(), (3, edited)])).drop("matches")
    no_phrase_hits = (0, None, None, "")
    assert_same_rows(
        scanned,
        [
            (1, 10, 3, 0, 8, "cc-by,reserved", "cc-by,cc-by-nc,reserved", 1.0),
            (2, 100_006, 1, 100_001, 100_001, "gpl", "gpl,gpl-3.0", 1.0),
            *[(3, 29, *no_phrase_hits, "mit", 25 / 27)] * 2,
            (4, 9, *no_phrase_hits, "", 0.0),
            *((doc_id, 0, *no_phrase_hits, "", 0.0) for doc_id in (5, None)),
        ],
    )


def test_detects_every_template_regardless_of_offset(spark):
    rows = [
        (n, "x " * (50 + 3 * n) + template) for n, (_, template) in enumerate(TEMPLATES)
    ]
    actual = collect_rows(
        scan_licenses(table(spark, rows)).select("doc_id", "matches.template")
    )
    assert len(actual) == len(rows) and all(
        template_id in matched for template_id, matched in actual
    )


def test_empty_input_returns_no_rows_and_template_without_words_raises(spark):
    assert scan_licenses(table(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(table(spark, []), [("any", "©")])
