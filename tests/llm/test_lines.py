"""Tests for line deduplication against a pure-Python reference."""

import random
from collections import defaultdict

import pytest

from fillscope.llm.lines import LineDedupRule, build_keep_bitmaps, remove_repeated_lines
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.samples import random_text, table


def _brute_force_line_dedup(rows: list[tuple], rule: LineDedupRule) -> list[tuple]:
    def get_sort_key(doc_id, position):
        doc_order = (doc_id is None, (doc_id or 0) * (-1 if rule.newest_first else 1))
        return doc_order, position if rule.only_once else 0

    def normalize(line):
        return line.encode().strip().lower().decode()

    occurrences, expected = defaultdict(set), []
    for doc_id, text in rows:
        for position, line in enumerate((text or "").split("\n")):
            occurrences[normalize(line)].add(get_sort_key(doc_id, position))
    first_occurrence = {
        line: min(sort_keys)
        for line, sort_keys in occurrences.items()
        if len(line) >= rule.min_length and len(dict(sort_keys)) >= rule.min_documents
    }
    for doc_id, text in rows:
        lines = [
            (line, get_sort_key(doc_id, n))
            for n, line in enumerate((text or "").split("\n"))
        ]
        retained_lines = [
            line
            for line, sort_key in lines
            if first_occurrence.get(normalize(line), sort_key) == sort_key
        ]
        n_dropped = len(lines) - len(retained_lines)
        expected.append(
            (
                doc_id,
                "\n".join(retained_lines) if n_dropped else text,
                len(lines),
                n_dropped,
            )
        )
    return expected


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    "rule", [LineDedupRule(), LineDedupRule(0, 1, newest_first=False, only_once=True)]
)
def test_line_dedup_matches_brute_force(spark, rule):
    rng = random.Random(0)
    pool = [random_text(rng, rng.randint(4, 12)) for _ in range(60)]
    pool += [
        "",
        "é" * 39,
        "é" * 40,
        "É" * 40,
        f" \t{pool[0].upper()}\r",
        f"\xa0{pool[0]}",
    ] * 2
    rows = [
        (n, "\n".join(rng.choices(pool, k=rng.randint(1, 9)))) for n in range(-5, 60)
    ]
    rows += [
        (61, None),
        (62, ""),
        (None, rows[3][1]),
        rows[9],
        rows[9],
        (2**63 - 1, rows[4][1]),
    ]
    rows += [(rows[0][0], "\n".join(pool * 300))]
    docs = table(spark, rows)
    cleaned = remove_repeated_lines(docs, rule)
    assert cleaned.columns == [*docs.columns, "n_lines", "n_dropped"]
    actual = cleaned.select("doc_id", "text", "n_lines", "n_dropped")
    assert_same_rows(actual, _brute_force_line_dedup(rows, rule))


def test_keep_bitmap_encodes_runs_of_retained_lines(spark):
    docs = table(spark, [(1, "menu\na\nb\nmenu\nmenu\nc"), (2, "menu")])
    bitmaps = build_keep_bitmaps(docs, LineDedupRule(min_length=4, min_documents=2))
    runs = [{"start": 1, "length": 2}, {"start": 5, "length": 1}]
    assert collect_rows(bitmaps.drop("text_hash")) == [(1, 6, runs)]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(table(spark, [])).isEmpty()
