"""Five-stage pipeline that turns raw documents into training tokens.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
Empty inputs produce empty outputs, and extra columns pass through regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillscope.llm.corpus import read_table
from fillscope.llm.decontamination import remove_leaks, split_items
from fillscope.llm.expressions import ASCII_SPACE
from fillscope.llm.jaccard import remove_near_duplicates
from fillscope.llm.language import fit_profiles, identify_languages
from fillscope.llm.lines import remove_repeated_lines
from fillscope.llm.queries import piece_round_trip
from fillscope.scratch import store

# Low enough to keep a document that is split evenly between two languages.
MIN_LANGUAGE_SCORE = 0.4


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit language profiles on labelled documents and drop documents with no dominant language.

    Rows whose text is null or has no letters are dropped. Unlabelled and duplicate rows are scored
    like any other. If there are no labels to fit on, every document containing a letter is kept.
    """
    profiles = fit_profiles(docs)
    if not profiles.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    identified = identify_languages(_pack_columns(docs), profiles)
    return _unpack_columns(identified.filter(F.col("lang_score") >= MIN_LANGUAGE_SCORE))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines shared by many documents, and drop documents left blank as a result.

    ``n_chars`` is recomputed if present. Rows whose text was already null or blank are kept.
    """
    cleaned = remove_repeated_lines(_pack_columns(docs))
    became_blank = (F.col("n_dropped") > 0) & (
        F.btrim("text", F.lit(ASCII_SPACE)) == ""
    )
    filtered_docs = _unpack_columns(cleaned.filter(~became_blank))
    if "n_chars" not in docs.columns:
        return filtered_docs
    return filtered_docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each cluster.

    Clusters use a Jaccard similarity threshold of 0.8 on five-word shingles. Identical rows are
    deduplicated too. Rows with no words or a null id are not clustered and are always kept.
    """
    return remove_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with text from the dataset's ``benchmark`` table."""
    return remove_leaks(docs, split_items(read_table(spark, sf_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into sampled ``piece_ids`` (null for null text), verified by decoding."""
    return piece_round_trip(docs)


STAGES = [
    ("language_id", keep_identified),
    ("line_dedup", drop_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the dataset's ``documents``, materializing each intermediate result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct to avoid name collisions with columns operators add."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("doc")
    )


def _unpack_columns(packed: DataFrame) -> DataFrame:
    return packed.select(
        F.col("doc").withField("text", F.col("text")).alias("doc")
    ).select("doc.*")
