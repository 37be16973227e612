"""The three analysis tables, registered with their schemas in the Spark catalog for SQL access."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fillscope import schemas
from fillscope.scratch import new_folder
from fillscope.sources.dataset import table_path
from fillscope.sources.files import Folder

Frame = DataFrame | pd.DataFrame

TABLE_SCHEMAS = {
    "market_quotes": schemas.QUOTES,
    "executed_orders": schemas.ORDERS,
    "condition_filter": schemas.RULES,
}


def bind_by_position(spark: SparkSession, df: Frame, schema: StructType) -> DataFrame:
    """Rename and cast a Spark or pandas DataFrame's columns by position to match ``schema``."""
    if len(df.columns) != len(schema):
        raise ValueError(
            f"Expected the {len(schema)} columns {schema.names}, got {df.columns}"
        )
    if isinstance(df, pd.DataFrame):
        df = _from_pandas(spark, df.set_axis(schema.names, axis="columns"))
    typed_columns = (F.col(field.name).cast(field.dataType) for field in schema)
    return df.toDF(*schema.names).select(*typed_columns)


def _from_pandas(spark: SparkSession, pdf: pd.DataFrame) -> DataFrame:
    # Pass values as strings to avoid time zone conversion and to map pandas NaN to null.
    string_pdf = pdf.astype("string").astype(object).where(pdf.notna(), None)
    return spark.createDataFrame(
        string_pdf, ", ".join(f"{name} string" for name in pdf.columns)
    )


class AnalysisTables:
    """The quote, order and rule tables in a single catalog namespace."""

    def __init__(self, spark: SparkSession, namespace: str):
        if not namespace.isidentifier():
            raise ValueError(f"{namespace!r} is not a plain name for a namespace")
        self.spark = spark
        self.namespace = namespace

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession) -> Iterator["AnalysisTables"]:
        """Yield an instance with a unique namespace that is dropped from the catalog on exit.

        The data files are retained, so DataFrames built on the tables remain valid.
        """
        tables = cls(spark, f"fillscope_{uuid.uuid4().hex}")
        location = _sql_string_literal(new_folder(spark, "namespace"))
        spark.sql(f"CREATE NAMESPACE {tables.namespace} LOCATION {location}")
        try:
            yield tables
        finally:
            spark.sql(f"DROP NAMESPACE {tables.namespace} CASCADE")

    def create(self, folder: str) -> "AnalysisTables":
        """Create the namespace and tables if they do not exist, with data files in ``folder``.

        Existing tables and data are unchanged. The file layout matches ``Dataset``, so passing
        a dataset's folder registers its tables without copying them. The tables are external:
        dropping them or the namespace does not delete the files.
        """
        folder = Folder(self.spark, folder).path
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.namespace}")
        for name, schema in TABLE_SCHEMAS.items():
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.namespace}.{name} ({schema.toDDL()}) "
                f"USING parquet LOCATION {_sql_string_literal(table_path(folder, name))}"
            )
        return self

    def load(
        self,
        quotes: Frame | None = None,
        orders: Frame | None = None,
        rules: Frame | None = None,
    ) -> "AnalysisTables":
        """Append the given inputs by column position, keeping duplicates.

        Nothing is written unless every input has the expected number of columns.
        """
        dfs_by_table = {
            name: bind_by_position(self.spark, df, TABLE_SCHEMAS[name])
            for name, df in zip(TABLE_SCHEMAS, (quotes, orders, rules), strict=True)
            if df is not None
        }
        for name, typed_df in dfs_by_table.items():
            typed_df.write.insertInto(f"{self.namespace}.{name}")
        return self

    def table(self, name: str) -> DataFrame:
        """Return the named table as a DataFrame."""
        return self.spark.table(f"{self.namespace}.{name}")

    def read(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the quotes, orders and rules DataFrames."""
        quotes, orders, rules = map(self.table, TABLE_SCHEMAS)
        return quotes, orders, rules

    def inventory(self) -> DataFrame:
        """Return row and null counts for each column of each table."""
        quote_counts, order_counts, rule_counts = (
            _column_counts(self.table(name), name) for name in TABLE_SCHEMAS
        )
        return quote_counts.union(order_counts).union(rule_counts)


def _sql_string_literal(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _column_counts(df: DataFrame, table_name: str) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(name)).alias("null_count"),
        )
        for position, name in enumerate(df.columns, start=1)
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))
