"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from fillscope.llm import jaccard
from fillscope.llm.jaccard import SimilarityConfig
from fillscope.llm.jaccard_candidates import (
    find_min_cost_boundary,
    choose_size_boundary,
)
from tests.comparing import assert_same_rows
from tests.llm.samples import random_text, table, words


def _build_corpus() -> list[tuple]:
    """Build near-duplicate groups, texts with a shared passage, a transitive chain and edge cases."""
    rng = random.Random(0)
    texts = [None, "", " \n", "", "One", "one", "one two", "É", "é"]
    passage = words(rng, 60)
    for size, copies in [
        (3, 4),
        (6, 6),
        (12, 9),
        (20, 9),
        (45, 9),
        (150, 40),
        (900, 5),
    ]:
        original = words(rng, size)
        for _ in range(copies):
            edited = original[: size - rng.randint(0, 1 + size // 10)]
            for _ in range(rng.randint(0, 1 + size // 60)):
                edited[rng.randrange(len(edited))] = random_text(rng, 1)
            texts.append(" ".join(edited))
    texts += [" ".join(passage + words(rng, n)) for n in range(0, 60, 2)]
    chain_words = words(rng, 160)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 60, 4)]
    rows = list(zip(rng.sample(range(-50, 999), len(texts)), texts))
    return [*rows, rows[20], (rows[30][0], rows[70][1]), (None, rows[20][1])]


ROWS = _build_corpus()


def _shingle_set(text: str | None, width: int) -> frozenset:
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - width + 1, bool(tokens)))
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def _brute_force(similarity: SimilarityConfig) -> tuple[list[tuple], list[tuple]]:
    """Return the edges between classes, and each row's shingle count, component and class."""
    shingle_sets = [
        (doc_id, _shingle_set(text, similarity.width)) for doc_id, text in ROWS
    ]
    class_ids = {}
    for doc_id, shingles in shingle_sets:
        if shingles and doc_id is not None:
            class_ids[shingles] = min(doc_id, class_ids.get(shingles, doc_id))
    scores = {
        (a, b): Fraction(len(a & b), len(a | b)) for a, b in combinations(class_ids, 2)
    }
    edges = [pair for pair, score in scores.items() if score >= similarity.ratio]
    roots = dict(class_ids)
    while unmerged := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged:
            roots[a] = roots[b] = min(roots[a], roots[b])
    rows = [
        (
            key,
            len(shingles),
            *(
                (roots[shingles], class_ids[shingles])
                if shingles and key is not None
                else (key, key)
            ),
        )
        for key, shingles in shingle_sets
    ]
    return [
        (*sorted([class_ids[a], class_ids[b]]), float(scores[a, b])) for a, b in edges
    ], rows


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(3, 0.9),
        SimilarityConfig(boundary=42, block_shingles=4096),
        SimilarityConfig(1, 0.5, 19),
    ],
    ids=["boundary by cost", "crowded cells", "single words"],
)
def test_components_match_brute_force(spark, similarity):
    actual = jaccard.assign_components(table(spark, ROWS), similarity).drop("text_hash")
    assert_same_rows(actual, _brute_force(similarity)[1])


@pytest.mark.parametrize(
    ("similarity", "frequent"),
    [
        (SimilarityConfig(2, 0.75, boundary=0, block_shingles=4096), 0),
        (SimilarityConfig(3, 0.8, boundary=140), 150),
        (SimilarityConfig(2, 0.3, boundary=999), 9999),
    ],
    ids=["all large and rare", "mixed", "all small"],
)
def test_similar_pairs_match_brute_force(spark, monkeypatch, similarity, frequent):
    monkeypatch.setattr("fillscope.llm.jaccard_candidates._FREQUENT_SHINGLES", frequent)
    pairs, members = jaccard.find_similar_pairs(table(spark, ROWS), similarity)
    expected_pairs, rows = _brute_force(similarity)
    assert_same_rows(pairs, expected_pairs)
    assert_same_rows(
        members.drop("text_hash"),
        [(key, size, class_id) for key, size, _, class_id in rows],
    )


def test_longer_posting_lists_increase_size_boundary():
    def compute_boundary(list_length: int) -> int:
        costs = [
            (size, 100, 100 * (size // 10 + 1) * list_length) for size in range(1, 500)
        ]
        return find_min_cost_boundary(costs, Fraction(9, 10))

    assert compute_boundary(1) < compute_boundary(8) < compute_boundary(16) < 499


def test_large_near_duplicate_group_attaches_to_hub(spark):
    original = words(random.Random(3), 200)
    copies = [
        [*original[: n % 200], f"edit{n}", *original[n % 200 :]] for n in range(3000)
    ]
    join = jaccard._SimilarityJoin(
        table(spark, enumerate(map(" ".join, copies))), SimilarityConfig()
    )
    assert choose_size_boundary(join.classes, Fraction(4, 5)) == 0
    cells = join.attach_to_hubs()
    assert cells.count() < 4 * len(copies)
    assert cells.filter("NOT attached").count() < 0.05 * len(copies)


def _templated_pages(count: int) -> list[str]:
    """Return two template fragments, then templated pages just below the similarity threshold."""
    template = [f"shared{n}" for n in range(176)]
    fragments = [template[:100], template[76:]]
    pages = [template + [f"own{page}x{n}" for n in range(28)] for page in range(count)]
    return list(map(" ".join, fragments + pages))


def test_templated_pages_avoid_pairwise_comparison(spark):
    texts = _templated_pages(1500)
    join = jaccard._SimilarityJoin(
        table(spark, enumerate(texts)), SimilarityConfig(block_shingles=2**14)
    )
    [(compared,)] = (
        join.tiles(join.attach_to_hubs()).selectExpr("sum(size(tile))").collect()
    )
    assert compared < 4 * len(texts)


def test_finds_similar_pairs_among_templated_pages(spark):
    texts = _templated_pages(60)
    bare_template = " ".join(texts[-1].split()[:176])
    docs = table(spark, enumerate([*texts, f"{texts[5]} more", bare_template]))
    pairs, _ = jaccard.find_similar_pairs(docs, SimilarityConfig(block_shingles=4096))
    expected = [(5, 62)] + [(page, 63) for page in range(2, 63)]
    assert_same_rows(pairs.select("left_id", "right_id"), expected)


@pytest.mark.usefixtures("no_broadcasts")
def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = random_text(random.Random(1), 100_000)
    other_text = random_text(random.Random(2), 50)
    expected = [
        (1, long_text),
        (3, other_text),
        (2, "same id, other text"),
        (7, None),
        (8, ""),
        (None, other_text),
    ]
    docs = table(
        spark,
        [*expected, (2, long_text + " more"), (3, other_text), (4, other_text.upper())],
    )
    deduplicated = jaccard.remove_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(deduplicated, table(spark, expected))


def test_empty_input_returns_no_rows(spark):
    assert jaccard.assign_components(table(spark, [])).isEmpty()
