"""Test that validation writes rows without sorting, so task memory does not grow with input size."""

from pyspark.sql import DataFrameWriter

from fillscope.jobs.intake import validate_quotes
from fillscope.schemas import QUOTES
from fillscope.sources.tables import ValidatedTable
from tests.comparing import assert_same_rows, get_physical_plan
from tests.samples import make_dataframe, make_quote


def test_validate_quotes_does_not_sort(spark, tmp_path, monkeypatch):
    sort_flags = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, **options):
        # Spark implicitly sorts a partitioned write by its partition columns.
        sort_flags.append(
            bool(options.get("partitionBy")) or "Sort" in get_physical_plan(writer._df)
        )
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    valid_quote = make_quote("A", 0)
    crossed_quote = make_quote("A", 1, bid=102)
    target = ValidatedTable(spark, tmp_path)
    counts_df = validate_quotes(
        make_dataframe(spark, [valid_quote, crossed_quote, valid_quote], QUOTES), target
    )
    assert sort_flags and not any(sort_flags)
    assert_same_rows(counts_df, [("A", "valid", 2), ("A", "crossed", 1)])
    assert_same_rows(target.accepted(), [(*valid_quote, "valid")] * 2)
    assert_same_rows(target.quarantined(), [(*crossed_quote, "crossed")])
