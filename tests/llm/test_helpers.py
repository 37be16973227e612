"""Tests for tokenization, connected components and skew handling."""

import random
import re
from itertools import pairwise

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fillscope.llm.components import connected_components
from fillscope.llm.ragged import lengths_to_offsets
from fillscope.llm.skew import (
    salted_join,
    collect_most_frequent,
    aggregate_salted,
    with_salt,
)
from fillscope.llm.tasks import slice_batches
from fillscope.llm.words import tokenize_alphanumeric, tokenize_whitespace
from tests.comparing import assert_same_rows
from tests.samples import make_dataframe

_texts = st.lists(st.none() | st.text("aZÉß9 \t\n\v\x1c\xa0.-") | st.text(), min_size=1)


def _split_by_lengths(values, lengths) -> list[list]:
    return [
        list(values[start:stop])
        for start, stop in pairwise(lengths_to_offsets(lengths))
    ]


@given(_texts)
def test_tokenize_whitespace_splits_on_ascii_whitespace(texts):
    tokens = tokenize_whitespace(pa.array(texts, pa.string()))
    lowercased = ((text or "").encode().lower().decode() for text in texts)
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in lowercased]
    assert (
        _split_by_lengths(
            tokens.vocabulary.take(tokens.codes).to_pylist(), tokens.lengths
        )
        == expected
    )


@given(_texts)
def test_alphanumeric_tokens_match_offsets_and_cover_all_letters(texts):
    tokens = tokenize_alphanumeric(pa.array(texts, pa.string()))
    spans_per_text = _split_by_lengths(
        list(zip(tokens.codes, tokens.starts, tokens.ends)), tokens.lengths
    )
    for text, spans in zip(texts, spans_per_text):
        assert all(
            tokens.vocabulary[code] == text[start:end].casefold()
            for code, start, end in spans
        )
        covered_text = "".join(text[start:end] for _, start, end in spans)
        assert list(filter(str.isalpha, covered_text)) == list(
            filter(str.isalpha, text or "")
        )


def test_ideographs_are_tokenized_individually():
    tokens = tokenize_alphanumeric(pa.array(["Spark是快的, isn't it"]))
    assert [
        tokens.vocabulary[code] for code in tokens.codes
    ] == "spark 是 快 的 isn t it".split()


def test_only_single_row_slices_exceed_size_limit():
    batch = pa.record_batch({"text": ["ab", None, "c", "a long one", "d", "ef"]})
    assert [len(batch_slice) for batch_slice in slice_batches([batch], "text", 3)] == [
        3,
        1,
        2,
    ]


def test_connected_components_handles_long_path_star_and_self_loops(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *pairwise(path),
        *((199, leaf) for leaf in range(100, 199)),
        (7, 7),
        (500, 500),
    ]
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in range(101, 200)
    ]
    assert_same_rows(
        connected_components(make_dataframe(spark, edges, "a long, b long")), expected
    )


def test_salted_join_spreads_hot_key_across_salt_buckets(spark):
    skewed_key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("key")
    salted_df = with_salt(spark.range(3000).select("id", skewed_key), "id")
    joined_df = salted_join(
        salted_df, aggregate_salted(salted_df, ["key"], {"n": F.count("*")}), ["key"]
    )
    counts_df = joined_df.groupBy("n").agg(F.count("*"), F.count_distinct("lane"))
    assert_same_rows(counts_df, [(1, 2000, 64), (1000, 1000, 64)])


def test_salt_bucket_count_scales_with_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 500)
    assert (
        with_salt(session.range(20_000), "id").select("lane").distinct().count() == 500
    )


def test_collect_most_frequent_respects_limit(spark):
    counts_df = make_dataframe(
        spark, list(enumerate([90, 20, 20, 20, 1])), "key long, count long"
    )
    assert [len(collect_most_frequent(counts_df, limit)) for limit in (0, 3, 4, 9)] == [
        0,
        1,
        4,
        5,
    ]
