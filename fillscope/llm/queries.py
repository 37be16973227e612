"""Queries that run each corpus operator on a full table with production settings.

Each ``<QUERY>_SQL`` constant holds the DuckDB equivalent for the columns expressible in SQL.
"""

import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import batched, chain, groupby
from operator import itemgetter
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillscope.llm import chat, jaccard, warc
from fillscope.llm.corpus import (
    CHAT_TOKENIZER,
    PIECE_MODEL,
    read_table,
    get_tokenizer_path,
)
from fillscope.llm.decontamination import find_leaks, split_items
from fillscope.llm.expressions import fold, empty_if_null
from fillscope.llm.language import fit_profiles, identify_languages
from fillscope.llm.licenses import scan_licenses
from fillscope.llm.lines import remove_repeated_lines
from fillscope.llm.lm_scoring import fit_language_model, score_texts
from fillscope.llm.pieces import sample_pieces
from fillscope.llm.search import quantize, top_k
from fillscope.llm.tasks import Batches, Columns, slice_batches, map_batches
from fillscope.scratch import new_folder, store

_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+')"


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per document and benchmark item it quotes. Clean documents are omitted."""
    items = split_items(read_table(spark, sf_dir, "benchmark"))
    return find_leaks(read_table(spark, sf_dir, "documents"), items).drop("text_hash")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a language model trained on six of seven folds."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = fold("doc_id", 7) == 2
    model = fit_language_model(docs.filter(~is_held_out))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


# Requires a crc32 UDF for strings, since DuckDB has no built-in equivalent.
LANGUAGE_MODEL_SCORES_SQL = f"""
WITH folded AS MATERIALIZED (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 7 = 2 AS held_out, text FROM documents
), tokens AS (
    SELECT doc_id, held_out, unnest({_WORDS} || [' end']) AS token FROM folded
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY ALL
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL
"""


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse the output back, and hash the turns and the training text."""
    lines = F.transform(
        "turns", lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
    )
    transcript = F.col("transcript")
    is_multipart = F.isnotnull("part")
    digests = (
        chat.parse_formatted_conversations(
            chat.format_conversations(turns, get_tokenizer_path(CHAT_TOKENIZER))
        )
        .withColumn("transcript", F.array_join(lines, ""))
        .select(
            "conv_id",
            F.array_size("turns").cast("long").alias("n_turns"),
            F.sha2(transcript, 256).alias("turns_sha256"),
            F.length("trained_text").cast("long").alias("loss_chars"),
            F.sha2("trained_text", 256).alias("loss_sha256"),
            F.length("text").cast("long").alias("formatted_chars"),
            F.array_size("token_ids").cast("long").alias("n_tokens"),
            "part",
            F.when(is_multipart, transcript).alias("transcript"),
            F.when(is_multipart, F.col("trained_text")).alias("trained_text"),
        )
    )
    # Only multipart conversations need their text shuffled to compute the digests.
    digests = store(digests, "conversations")
    single_part_df = digests.filter(~is_multipart).drop(
        "part", "transcript", "trained_text"
    )
    multipart_df = (
        digests.filter(is_multipart)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return single_part_df.union(
        map_batches(multipart_df, _digest_conversations, single_part_df.schema)
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents into connected components at Jaccard similarity >= 0.9 on 3-word shingles."""
    docs = read_table(spark, sf_dir, "documents")
    return jaccard.assign_components(
        docs, jaccard.SimilarityConfig(width=3, threshold=0.9)
    ).drop("text_hash")


NEAR_DUPLICATE_COMPONENTS_SQL = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, unnest([w[i:i + 2] FOR i IN range(1, greatest(len(w) - 1, 2))]) shingle
    FROM (SELECT doc_id, {_WORDS} AS w FROM documents) WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other, 2 * s.n = a.n + b.n AS equal
    FROM shared s JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * s.n >= 90 * (a.n + b.n - s.n)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id,
       coalesce((SELECT min(other) FROM links WHERE one = doc_id AND equal), doc_id) AS class_id
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n
"""


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every 20th embedding, return the top 20 other embeddings by quantized inner product."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 64).alias("vector"))
    return top_k(
        vectors.filter(F.col("vec_id") % 20 == 0), vectors, 20, skip_own_id=True
    )


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT rank,
       vec_id, score
FROM scores QUALIFY rank <= 20
"""


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify each document's language and spans using profiles trained on two of three folds."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = fold("doc_id", 3) == 1
    profiles = fit_profiles(docs.filter(~is_held_out))
    return identify_languages(docs.select("doc_id", "text"), profiles).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
        F.col("lang_spans").alias("spans"),
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect license phrases and notices in each document."""
    return scan_licenses(read_table(spark, sf_dir, "documents"))


DOCUMENT_LICENSES_SQL = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM documents
), runs AS (
    SELECT doc_id, unnest(range(len(w))) AS word,
           unnest([w[i + 1:i + 3] FOR i IN range(len(w))]) AS run
    FROM texts
), places AS (
    SELECT doc_id, word, CASE WHEN run[1:2] = ['cc', 'by'] THEN 'cc-by'
        WHEN run = ['general', 'public', 'license'] THEN 'gpl'
        WHEN run = ['all', 'rights', 'reserved'] THEN 'reserved' END AS label
    FROM runs WHERE label IS NOT NULL
)
SELECT doc_id, len(w) AS n_words, count(word) AS n_base, min(word) AS first_word,
       max(word) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id) GROUP BY ALL
"""


def sampled_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample piece ids for each document and report whether they decode to the original text."""
    return piece_round_trip(read_table(spark, sf_dir, "documents"))


def piece_round_trip(docs: DataFrame) -> DataFrame:
    """Return each document's ``n_pieces``, ``piece_ids`` and ``lossless`` round-trip flag."""
    encoded = sample_pieces(
        docs.select("doc_id", "text"), get_tokenizer_path(PIECE_MODEL), verify=True
    )
    n_pieces = F.coalesce(F.array_size("piece_ids"), F.lit(0)).cast("long")
    return encoded.select("doc_id", n_pieces.alias("n_pieces"), "lossless", "piece_ids")


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the boilerplate lines removed from each document and hash the remaining text."""
    cleaned = remove_repeated_lines(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    digest = F.sha2(empty_if_null("text"), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


DEDUPLICATED_LINES_SQL = rf"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS text, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, regexp_replace({_LOWERED}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 40 AND count(DISTINCT doc_id) OVER same >= 5
              AND doc_id < max(doc_id) OVER same AS goes
    FROM keyed WINDOW same AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
       sha256(coalesce(string_agg(text, chr(10) ORDER BY place) FILTER (NOT goes), '')) kept_sha256
FROM judged GROUP BY ALL
"""


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and return each record's metadata."""
    records = warc.build_page_records(
        read_table(spark, sf_dir, "pages"), datetime.now(UTC)
    )
    manifest = warc.write_archives(records, new_folder(spark, "archives"))
    return warc.resolve_payloads(warc.read_archives(manifest, with_data=False)).drop(
        "record_id"
    )


ARCHIVED_PAGES_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(is_revisit, 'revisit', 'response') AS record_type,
       if(is_revisit, newest, NULL) AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY html) AS newest,
           strlen(payload) >= 1000 AND page_id < newest AS is_revisit
    FROM pages)
"""


def _digest_conversations(batches: Batches) -> Iterator[Columns]:
    """Hash the sorted parts incrementally to avoid holding a full conversation in memory."""
    rows = chain.from_iterable(
        batch.to_pylist() for batch in slice_batches(batches, "transcript")
    )
    digests = (
        _digest(*conversation) for conversation in groupby(rows, itemgetter("conv_id"))
    )
    for digest_batch in batched(digests, 4096):
        yield list(zip(*digest_batch))


def _digest(conv_id: int | None, parts: Iterator[dict]) -> tuple:
    turns_hasher = hashlib.sha256()
    loss_hasher = hashlib.sha256()
    n_turns = n_loss_chars = n_chars = n_tokens = 0
    for part in parts:
        turns_hasher.update(part["transcript"].encode())
        loss_hasher.update(part["trained_text"].encode())
        n_turns += part["n_turns"]
        n_loss_chars += part["loss_chars"]
        n_chars += part["formatted_chars"]
        n_tokens += part["n_tokens"]
    turns_sha256 = turns_hasher.hexdigest()
    loss_sha256 = loss_hasher.hexdigest()
    return conv_id, n_turns, turns_sha256, n_loss_chars, loss_sha256, n_chars, n_tokens
