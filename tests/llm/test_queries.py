"""Tests for corpus queries on stored tables, using reference SQL, round trips and held-out accuracy."""

import zlib

import pytest
from pyspark.sql import functions as F

from fillscope.llm import queries
from fillscope.llm.corpus import read_table
from tests.comparing import (
    assert_same_rows,
    connect_duckdb,
    get_physical_plan,
    collect_rows,
)

WITH_SQL = [
    name.removesuffix("_SQL").lower() for name in vars(queries) if name.endswith("_SQL")
]


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, folder, name):
    result = getattr(queries, name)(spark, folder)
    assert "Cartesian" not in get_physical_plan(
        result
    ) and "NestedLoop" not in get_physical_plan(result)
    with connect_duckdb(folder) as conn:
        conn.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        expected = conn.sql(getattr(queries, f"{name.upper()}_SQL"))
        assert result.columns[: len(expected.columns)] == expected.columns
        assert_same_rows(result.select(*expected.columns), expected.fetchall())


def test_benchmark_leaks_match_substring_search(spark, folder):
    def load_normalized_texts(table_name: str, id_column: str) -> list[tuple]:
        rows = collect_rows(
            read_table(spark, folder, table_name).select(id_column, "text")
        )
        return [
            (key, "".join(filter(str.isalpha, text.casefold()))) for key, text in rows
        ]

    items = load_normalized_texts("benchmark", "item_id")
    docs = load_normalized_texts("documents", "doc_id")
    expected = [
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item in items
        if item in text
    ]
    assert expected
    assert_same_rows(
        queries.benchmark_leaks(spark, folder).select("doc_id", "item_id"), expected
    )


def test_language_identification_accuracy_on_held_out_documents(spark, folder):
    predicted = queries.document_languages(spark, folder).filter("held_out")
    labelled = predicted.join(read_table(spark, folder, "documents"), "doc_id")
    assert (
        labelled.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[
            0
        ]
        > 0.97
    )


def test_sampled_pieces_decode_losslessly(spark, folder):
    assert collect_rows(
        queries.sampled_pieces(spark, folder).select("lossless").distinct()
    ) == [(True,)]
