"""Test retrieval against brute-force scoring, and leak verification on injected benchmark text."""

import math
import random
from collections import Counter
from itertools import chain

import numpy as np
import pytest

from fillscope.llm.bm25 import BlockMaxIndex
from fillscope.llm.decontamination import (
    LeakRule,
    find_leaks,
    remove_leaks,
    split_items,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.samples import random_text, table, words

ITEM_SCHEMA = "item_id long, question string, answer string"


def _relative_bm25(entries: list[list[str]], query: set[str]) -> list[float]:
    doc_freq = Counter(word for entry in entries for word in set(entry))
    mean_length = sum(map(len, entries)) / len(entries)
    scores = []
    for entry in entries:
        weights = {
            word: math.log(
                1 + (len(entries) - doc_freq[word] + 0.5) / (doc_freq[word] + 0.5)
            )
            * (
                2.2
                * term_freq
                / (term_freq + 1.2 * (0.25 + 0.75 * len(entry) / mean_length))
            )
            for word, term_freq in Counter(entry).items()
        }
        scores.append(
            sum(weights[word] for word in query & set(entry)) / sum(weights.values())
        )
    return scores


@pytest.mark.parametrize("block_size", [1, 4, 64])
@pytest.mark.parametrize("threshold", [0.1, 0.4, 1.0])
def test_wand_retrieval_matches_brute_force_scoring(block_size, threshold):
    rng = random.Random(block_size)
    entries = [words(rng, rng.randint(1, 30)) for _ in range(90)]
    queries = [{*words(rng, 5 * n), *rng.choice(entries)[: n % 40]} for n in range(60)]
    index = BlockMaxIndex(entries, block_size)
    term_ids = [
        [index.terms[word] for word in query if word in index.terms]
        for query in queries
    ]
    result_batches = index.retrieve(
        np.array(sum(term_ids, [])), np.array(list(map(len, term_ids))), threshold
    )
    expected = [
        (query_id, entry_id, score)
        for query_id, query in enumerate(queries)
        for entry_id, score in enumerate(_relative_bm25(entries, query))
        if score >= threshold - 1e-9
    ]
    assert expected
    hits = (zip(*(column.tolist() for column in batch)) for batch in result_batches)
    assert_same_rows(chain.from_iterable(hits), expected)


def test_skips_posting_lists_of_terms_common_to_all_entries():
    common_terms = [f"common{n}" for n in range(20)]
    index = BlockMaxIndex([[*common_terms, f"rare{n}"] for n in range(1000)])
    assert len(index.telling_lists(0.5)) == 1000


@pytest.fixture(scope="module")
def planted(spark):
    rng = random.Random(0)
    question = random_text(rng, 20)
    answer = random_text(rng, 30)
    essay = random_text(rng, 700)
    items = [
        (1, question, answer),
        (1, question, answer),
        (2, essay, None),
        (3, None, None),
    ]
    items += [(None, "Straße über größe", "maß")]
    items += [(n, random_text(rng, 25), "") for n in range(9, 40)]
    item_words = f"{question} {answer}".split()
    edited_words = [
        word if position % 12 else "changed" for position, word in enumerate(item_words)
    ]
    texts = {
        1: f"{random_text(rng, 100)} {question}\n{answer} {random_text(rng, 99)}",
        2: f"{random_text(rng, 150_000)} {'!! '.join(item_words).upper()}",
        3: " ".join(edited_words),
        4: f"{random_text(rng, 55)} {question}",
        5: f"{random_text(rng, 33)} {essay} {question} {answer}",
        None: "STRASSE, ÜBER GRÖSSE: MASS",
        6: " ".join(rng.sample(item_words, len(item_words))),
        7: " ".join(item_words[:9]),
        8: random_text(rng, 500),
        9: "",
        10: None,
    }
    return table(spark, [*texts.items(), (4, texts[4])]), table(
        spark, items, ITEM_SCHEMA
    )


@pytest.mark.parametrize("shard_bytes", [10**6, 5000])
def test_detects_excerpts_and_ignores_shuffled_words(planted, shard_bytes):
    leaks_df = find_leaks(*planted, shard_bytes=shard_bytes)
    full_matches = [(doc_id, 1, 1.0, 1.0) for doc_id in (1, 2, 5)] + [
        (None, None, 1.0, 1.0)
    ]
    partial_matches = [
        (3, 1, 0.9, 26 / 30),
        (4, 1, 1.0, 0.0),
        (4, 1, 1.0, 0.0),
        (5, 2, 1.0, None),
    ]
    actual_df = leaks_df.select(
        "doc_id", "item_id", "question_overlap", "answer_overlap"
    )
    assert_same_rows(actual_df, full_matches + partial_matches)


def test_scores_are_independent_of_benchmark_sharding(planted):
    assert_same_rows(find_leaks(*planted, shard_bytes=3000), find_leaks(*planted))


def test_detects_very_short_and_very_long_items(spark):
    rng = random.Random(2)
    long_text = random_text(rng, 30_000)
    items_df = table(spark, [(1, "Zorp?", "Blix"), (2, long_text, None)], ITEM_SCHEMA)
    texts = [
        f"{random_text(rng, 70)} zorp blix",
        "blix zorp",
        f"{random_text(rng, 9)} {long_text}",
        "?!",
    ]
    leaks_df = find_leaks(table(spark, enumerate(texts)), items_df)
    assert_same_rows(
        leaks_df.select("doc_id", "item_id", "first_word"), [(0, 1, 0), (2, 2, 0)]
    )


def test_detects_verbatim_span_regardless_of_overlap_ratio(spark):
    rng = random.Random(3)
    essay = words(rng, 700)
    leaked_spans = [essay[start : start + 13] for start in range(688)] + [
        essay[200:500]
    ]
    clean_spans = [essay[50:62], [*essay[50:60], "gap", *essay[57:67]]]
    texts = (
        " ".join([*words(rng, n % 200, "bb"), *span, *words(rng, n % 90, "bb")])
        for n, span in enumerate(leaked_spans + clean_spans)
    )
    items_df = table(
        spark, [(1, " ".join(essay[:400]), " ".join(essay[400:]))], ITEM_SCHEMA
    )
    leaks_df = find_leaks(table(spark, enumerate(texts)), items_df)
    expected = [(n, len(span) / 700) for n, span in enumerate(leaked_spans)]
    assert_same_rows(leaks_df.select("doc_id", "overlap"), expected)


def _matched_ngram_positions(item: list[str], text: str, ngram_size: int) -> set[int]:
    spans = (
        range(start, start + ngram_size) for start in range(len(item) - ngram_size + 1)
    )
    matched_spans = (
        span
        for span in spans
        if f" {' '.join(item[span.start : span.stop])} " in f" {text} "
    )
    return set(chain.from_iterable(matched_spans))


def _contamination_ratio(
    question: list[str], answer: list[str], text: str
) -> float | None:
    item = question + answer
    matched_positions = _matched_ngram_positions(item, text, min(4, len(item)))
    question_matches = sum(position < len(question) for position in matched_positions)
    counts = (
        len(matched_positions),
        question_matches,
        len(matched_positions) - question_matches,
    )
    thresholds = 0.5 * len(item), 0.8 * len(question), 0.8 * len(answer)
    meets_threshold = any(
        count >= max(threshold, min(8, len(item)))
        for count, threshold in zip(counts, thresholds)
    )
    return (
        len(matched_positions) / len(item)
        if meets_threshold or _matched_ngram_positions(item, text, 13)
        else None
    )


@pytest.mark.parametrize("rule", [LeakRule(), LeakRule(min_bm25=1.0)])
def test_find_leaks_matches_brute_force_verification(spark, rule):
    rng = random.Random(4)
    sizes = [(q, a) for q in (3, 8, 10, 15, 40, 90) for a in (0, 3, 8, 12, 15, 40)]
    items = [(words(rng, q), words(rng, a)) for q, a in sizes]
    texts = []
    for question, answer in items:
        item_words = question + answer
        second_half = item_words[len(item_words) // 2 :]
        edited_words = [
            word if (position + 1) % 6 else "gap"
            for position, word in enumerate(item_words)
        ]
        for excerpt in (
            question,
            answer,
            question[2:],
            answer[:-2],
            second_half,
            edited_words,
        ):
            prefix, suffix = (words(rng, rng.randrange(200), "bb") for _ in range(2))
            texts.append(" ".join(prefix + excerpt + suffix))
    expected = [
        (doc_id, item_id, overlap)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (overlap := _contamination_ratio(*item, text))
    ]
    assert 0 < len(expected) < len(texts)
    items_df = table(
        spark, [(n, *map(" ".join, item)) for n, item in enumerate(items)], ITEM_SCHEMA
    )
    leaks_df = find_leaks(table(spark, enumerate(texts)), items_df, rule)
    assert_same_rows(leaks_df.select("doc_id", "item_id", "overlap"), expected)


def test_short_question_or_answer_is_scored_separately(spark):
    rng = random.Random(5)
    question = random_text(rng, 8)
    answer = random_text(rng, 15)
    items_df = table(
        spark,
        [(0, question, random_text(rng, 7)), (1, random_text(rng, 45), answer)],
        ITEM_SCHEMA,
    )
    leaks_df = find_leaks(table(spark, enumerate([question, answer])), items_df)
    assert_same_rows(
        leaks_df.select("doc_id", "item_id", "bm25"), [(0, 0, 1.0), (1, 1, 1.0)]
    )


def test_detects_item_at_every_offset(spark):
    rng = random.Random(1)
    item = random_text(rng, 64)
    texts = (
        f"{random_text(rng, n)} {item} {random_text(rng, n % 3)}" for n in range(200)
    )
    docs_df = table(spark, enumerate(texts))
    leaks_df = find_leaks(docs_df, table(spark, [(1, item, None)], ITEM_SCHEMA))
    assert_same_rows(leaks_df.select("doc_id", "bm25"), [(n, 1.0) for n in range(200)])


@pytest.mark.parametrize("shard_bytes", [10**6, 5000])
def test_remove_leaks_preserves_clean_documents_and_columns(planted, shard_bytes):
    docs_df, items_df = planted
    clean_df = remove_leaks(docs_df, items_df, shard_bytes=shard_bytes)
    assert clean_df.columns == docs_df.columns
    assert_same_rows(clean_df, docs_df.filter("doc_id >= 6"))


def test_empty_items_or_documents_produce_no_leaks(planted):
    docs_df, items_df = planted
    assert (
        find_leaks(docs_df, items_df.limit(0)).isEmpty()
        and find_leaks(docs_df.limit(0), items_df).isEmpty()
    )
    assert_same_rows(remove_leaks(docs_df, items_df.limit(0)), docs_df)


def test_split_items_uses_last_of_multiple_sentences_as_answer(spark):
    texts = ["One. Which? This one.", "Only one.", "Why\nBecause\n", None]
    items_df = split_items(table(spark, enumerate(texts), "item_id long, text string"))
    expected = [
        ("One. Which? ", "This one."),
        ("Only one.", ""),
        ("Why\n", "Because\n"),
        ("", ""),
    ]
    assert [row[1:] for row in sorted(collect_rows(items_df))] == expected
