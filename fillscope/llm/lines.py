"""Cross-document line deduplication for boilerplate such as menus, banners and footers.

Duplicates are detected from line hashes and positions only. The result is one run-length encoded
keep bitmap per document, which can be stored, inspected, and applied to the texts later.

Null or empty text is treated as one empty line. Rows that share a ``doc_id`` count as one document,
but each text gets its own bitmap. Rows with a null id count as one document that ranks last.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fillscope.llm.expressions import ASCII_SPACE, ascii_lower, empty_if_null
from fillscope.scratch import store
from fillscope.session import shuffle_partitions

_LINE_KEY_COLUMNS = ["key_high", "key_low"]
_TEXT_KEY_COLUMNS = ["doc_id", "text_hash", "n_lines"]


@dataclass(frozen=True)
class LineDedupRule:
    """Line deduplication settings. The key is the trimmed line with ASCII letters lowercased.

    A key of at least ``min_length`` code points that occurs in at least ``min_documents`` documents
    is kept only in the document with the smallest id, or the largest if ``newest_first`` is set.
    If ``only_once`` is set, only its first occurrence in that document is kept.
    """

    min_length: int = 40
    min_documents: int = 5
    newest_first: bool = True
    only_once: bool = False


def build_keep_bitmaps(
    docs: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_lines`` and ``keep`` for each text with lines to drop.

    ``keep`` lists the ranges of retained lines, each as a zero-based ``start`` and a ``length``.
    """
    lines = store(_hash_lines(docs, rule.min_length), "line-hashes")
    duplicate_keys = (
        _find_first_occurrences(lines, rule)
        .groupBy(*_LINE_KEY_COLUMNS)
        .agg(
            F.count("*").alias("documents"),
            F.min(F.struct(_document_rank(rule).alias("rank"), "position")).alias(
                "first"
            ),
            F.collect_set("lane").alias("lanes"),
        )
        .filter(F.col("documents") >= rule.min_documents)
        .select(*_LINE_KEY_COLUMNS, "first", F.explode("lanes").alias("lane"))
    )
    should_keep = _document_rank(rule) == F.col("first.rank")
    if rule.only_once:
        should_keep &= F.col("position") == F.col("first.position")
    return (
        lines.join(duplicate_keys, [*_LINE_KEY_COLUMNS, "lane"])
        .filter(~should_keep)
        .groupBy(*_TEXT_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_set("position")).alias("dropped"))
        .select(
            *_TEXT_KEY_COLUMNS,
            _retained_ranges(F.col("dropped"), F.col("n_lines")).alias("keep"),
        )
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter the lines of each ``text`` by its keep bitmap, and add ``n_lines`` and ``n_dropped``.

    Texts without a bitmap, including null texts, are unchanged. Other columns are preserved, but
    existing ``n_lines`` and ``n_dropped`` columns are overwritten.
    """
    join_condition = F.col("doc.doc_id").eqNullSafe(F.col("doc_id")) & (
        F.xxhash64("doc.text") == F.col("text_hash")
    )
    runs = F.transform(
        "keep", lambda run: F.slice("lines", run["start"] + 1, run["length"])
    )
    text = F.coalesce(F.array_join("kept", "\n"), F.col("doc.text"))
    n_lines = F.array_size("lines").cast("long")
    updated_doc = (
        F.col("doc")
        .withField("text", text)
        .withField("n_lines", n_lines)
        .withField("n_dropped", n_lines - F.array_size(F.coalesce("kept", "lines")))
    )
    return (
        docs.select(F.struct("*").alias("doc"))
        .join(bitmaps, join_condition, "left")
        .withColumn("lines", _lines("doc.text"))
        .withColumn("kept", F.flatten(runs))
        .select(F.inline(F.array(updated_doc)))
    )


def remove_repeated_lines(
    docs: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Return ``docs`` with duplicate lines removed according to ``rule``."""
    return apply_bitmaps(docs, build_keep_bitmaps(docs, rule))


def _lines(text_col: str) -> Column:
    return F.split(empty_if_null(text_col), "\n")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Compute a 128-bit hash and per-document salt (``lane``) for keys that meet ``min_length``."""
    return (
        docs.select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            _lines("text").alias("lines"),
        )
        .withColumn("n_lines", F.array_size("lines"))
        .select(*_TEXT_KEY_COLUMNS, F.posexplode("lines").alias("position", "line"))
        .withColumn("line", F.btrim("line", F.lit(ASCII_SPACE)))
        .filter(F.length("line") >= min_length)
        .withColumn("key", ascii_lower("line"))
        .select(
            *_TEXT_KEY_COLUMNS,
            "position",
            F.xxhash64("key").alias("key_high"),
            F.xxhash64(F.lit(1), "key").alias("key_low"),
            F.pmod(
                F.hash("doc_id"), F.lit(shuffle_partitions(docs.sparkSession))
            ).alias("lane"),
        )
    )


def _document_rank(rule: LineDedupRule) -> Column:
    """Return a sort key that is lowest for the document that should retain a duplicate line."""
    order = F.bitwise_not("doc_id") if rule.newest_first else F.col("doc_id")
    return F.struct(
        F.isnull("doc_id").alias("unnamed"), F.coalesce(order, F.lit(0)).alias("order")
    )


def _find_first_occurrences(lines: DataFrame, rule: LineDedupRule) -> DataFrame:
    """Return each key's first position in each of the top-ranked documents per salt (``lane``).

    Range partitioning by key and salt avoids skew: a line that occurs in every document is spread
    across all tasks. The top ``min_documents`` per salt are enough to determine whether a key meets
    the threshold and where it first occurs. The rest are skipped while streaming the sorted lines.
    """
    rank = _document_rank(rule)
    sort_cols = [rank["unnamed"].alias("unnamed"), rank["order"].alias("order")]
    rank_window = Window.partitionBy(*_LINE_KEY_COLUMNS, "lane").orderBy(
        "unnamed", "order"
    )
    return (
        lines.select(*_LINE_KEY_COLUMNS, "lane", "doc_id", "position", *sort_cols)
        .repartitionByRange(*_LINE_KEY_COLUMNS, "lane")
        .sortWithinPartitions(
            *_LINE_KEY_COLUMNS, "lane", "unnamed", "order", "position"
        )
        .withColumn("place", F.dense_rank().over(rank_window))
        .filter(F.col("place") <= max(1, rule.min_documents))
        .groupBy(*_LINE_KEY_COLUMNS, "lane", "doc_id")
        .agg(F.min("position").alias("position"))
    )


def _retained_ranges(dropped: Column, n_lines: Column) -> Column:
    """Return the ranges of ``[0, n_lines)`` left after removing the sorted ``dropped`` positions."""
    gaps = F.zip_with(
        F.array_prepend(dropped, -1),
        F.array_append(dropped, n_lines),
        lambda low, high: F.struct(
            (low + 1).alias("start"), (high - low - 1).alias("length")
        ),
    )
    return F.filter(gaps, lambda run: run["length"] > 0)
