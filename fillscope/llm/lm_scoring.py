"""Score texts with a hidden Markov language model trained on the full corpus.

Texts are tokenized by splitting on ASCII whitespace, lowercasing A to Z and appending an end token.
The HMM has one emission symbol for the end token, one for each common word, and a rare-word class
for all other words. Within that class, words use add-one smoothed frequencies, with one pseudocount
reserved for all unseen words, so every word in the corpus contributes to the model.

A word is common if it meets a minimum count, so the common vocabulary grows with the corpus.
Emissions for common words that do not fit in the broadcast are stored in a table and joined to the
texts.

A null text is treated as empty and yields only the end token. Duplicate rows and rows with a null
id are each counted in training and each produce an output row in scoring. Other columns are ignored.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from hashlib import shake_128
from itertools import repeat
from math import ceil, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillscope.functions.columns import zero_if_null
from fillscope.llm.hmm import PSEUDO_COUNT, HiddenMarkovModel
from fillscope.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from fillscope.llm.skew import collect_most_frequent
from fillscope.llm.tasks import (
    BATCH_BYTES,
    Batches,
    Columns,
    sort_batches_by_size,
    slice_batches,
    map_batches,
)
from fillscope.llm.words import WhitespaceTokens, raw_bytes, tokenize_whitespace
from fillscope.scratch import store

_END, _RARE, _FIRST_WORD = range(3)
_END_TOKEN = ""
_PROBABILITIES_PER_SLICE = 2**21

# Target number of input tokens per row of expected counts shuffled by a training task.
_TOKENS_PER_COUNT = 128


@dataclass(frozen=True)
class Lexicon:
    """The most frequent words by descending count. The first ``common`` have their own symbols."""

    words: pa.Array
    counts: np.ndarray
    common: int

    def places(self, tokens: WhitespaceTokens) -> np.ndarray:
        """Return each token's lexicon index, or the lexicon size if out of vocabulary (OOV)."""
        indices = map(
            self._places.get, raw_bytes(tokens.vocabulary), repeat(len(self.words))
        )
        return np.fromiter(indices, np.int32)[tokens.codes]

    def symbols(self, indices: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Map lexicon indices to HMM symbols, appending the end symbol to each text."""
        symbols = np.where(indices < self.common, indices + _FIRST_WORD, _RARE)
        return np.insert(symbols, np.cumsum(lengths), _END)

    @cached_property
    def _places(self) -> dict[bytes, int]:
        return {word: index for index, word in enumerate(raw_bytes(self.words))}


@dataclass(frozen=True)
class JoinedWords:
    """Words outside the broadcast lexicon that occur at least ``min_count`` times.

    All of them map to the HMM's last symbol. The ``shares`` table gives each ``word`` its fraction
    of that symbol's emission probability in each state. ``total`` is the sum of their add-one
    smoothed counts.
    """

    shares: DataFrame
    min_count: int
    total: int


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` holds every token's count, and grows with the corpus."""

    chain: HiddenMarkovModel
    lexicon: Lexicon
    counts: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int
    joined: JoinedWords | None = None


def fit_language_model(
    docs: DataFrame,
    states: int = 8,
    iterations: int = 5,
    common_words: int | None = None,
    lexicon_words: int = 2**18,
    seed: int = 0,
    min_count: int = 40,
) -> LanguageModel:
    """Count the tokens in the ``text`` column and fit an HMM to all texts with Baum-Welch.

    Every word that occurs at least ``min_count`` times gets its own emission probabilities. The
    default allows five occurrences per state with eight states. Set ``common_words`` to get a
    fixed-size model instead.

    Counts and emissions are broadcast for up to ``lexicon_words`` words and joined for the rest.
    This affects the cost of training and scoring but not the results.
    An empty corpus yields a uniform model.
    """
    texts = docs.select("text")
    partial_counts = map_batches(texts, _count_tokens, "word string, count long")
    counts = store(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
        "token-counts",
    )
    is_end = F.col("word") == _END_TOKEN
    n_texts, n_tokens, n_distinct = counts.agg(
        zero_if_null(F.sum(F.when(is_end, F.col("count")))),
        zero_if_null(F.sum("count")),
        F.count("*"),
    ).first()

    word_counts = counts.filter(~is_end)
    top_words = collect_most_frequent(
        word_counts, max(lexicon_words, common_words or 0)
    )
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    top_counts = top_words["count"].to_numpy()
    n_common = len(
        top_counts[top_counts >= min_count]
        if common_words is None
        else top_counts[:common_words]
    )
    lexicon = Lexicon(top_words["word"].combine_chunks(), top_counts, n_common)

    # The lexicon cutoff never splits ties, so a count threshold identifies the words outside it.
    max_oov_count = int(top_counts[-1]) - 1 if len(top_counts) else n_tokens
    joined_words = word_counts.filter(
        F.col("count").between(min_count, max_oov_count) & F.lit(common_words is None)
    )
    n_joined_words, n_joined_tokens = joined_words.agg(
        F.count("*"), zero_if_null(F.sum("count"))
    ).first()

    n_rare = n_tokens - n_texts - top_counts[:n_common].sum() - n_joined_tokens
    symbol_counts = np.concatenate([[n_texts, n_rare], top_counts[:n_common]])
    symbol_names = [b" end", b" rare", *raw_bytes(lexicon.words[:n_common])]
    weights = _init_weights(symbol_names, symbol_counts, states, seed)
    texts = texts.withColumn("row", F.monotonically_increasing_id())
    shares = None
    if n_joined_words:
        texts = store(texts, "texts")
        oov_tokens = store(
            _find_oov_tokens(texts, lexicon).join(joined_words, "word", "semi"),
            "tokens",
        )
        shares, totals = _normalize_weights(
            _init_weight_table(joined_words, states, seed), states
        )
        weights = np.vstack([weights, totals])

    chain = HiddenMarkovModel.from_weights(weights)
    sequences = store(_encode_symbol_sequences(texts, lexicon), "symbols")
    n_tasks = _num_training_tasks(
        sequences, n_tokens, max(lexicon_words, len(chain.emission))
    )
    for _ in range(iterations):
        rows = (
            _cluster_by_length(_join_token_shares(sequences, oov_tokens, shares))
            if n_joined_words
            else sequences
        )
        chain, shares = _reestimate(chain, rows.coalesce(n_tasks))
    joined = (
        JoinedWords(shares, min_count, n_joined_tokens + n_joined_words)
        if n_joined_words
        else None
    )
    return LanguageModel(chain, lexicon, counts, n_texts, n_tokens, n_distinct, joined)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the ``doc_id`` and document-level scores for each row.

    ``score`` is the log10 probability under the model, and ``base_score`` is the log10 probability
    under an add-one smoothed unigram baseline. ``n_known`` counts how many of the ``n_tokens``
    were seen in training. ``perplexity`` is per token.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    is_joined = F.lit(False)
    if model.joined:
        docs = store(docs.withColumn("row", F.monotonically_increasing_id()), "texts")
        docs = _join_token_shares(
            docs, _find_oov_tokens(docs, model.lexicon), model.joined.shares
        )
        is_joined = F.col("count") >= model.joined.min_count
    partial_scores = _scan(docs, model)
    partial_scores = store(
        partial_scores.withColumn("row", F.monotonically_increasing_id()), "scores"
    )
    log_counts = F.col("times") * F.log10(F.col("count") + 1)
    oov_stats = (
        partial_scores.select("row", F.inline("unlisted"))
        .join(model.counts, "word")
        .groupBy("row")
        .agg(
            F.sum("times").alias("n_found"),
            F.sum(log_counts).alias("found_logs"),
            F.sum(F.when(is_joined, F.col("times"))).alias("n_joined"),
            F.sum(F.when(is_joined, log_counts)).alias("joined_logs"),
        )
    )
    common_counts = model.lexicon.counts[: model.lexicon.common]
    smoothed_total = model.n_tokens + model.n_distinct + 1
    rare_total = (
        smoothed_total
        - int((common_counts + 1).sum())
        - (model.n_texts + 1 if model.n_texts else 0)
    )
    rare_total -= model.joined.total if model.joined else 0
    rare_log_counts = F.col("rare_logs") + zero_if_null("found_logs")
    base_score = (
        F.col("common_logs")
        + rare_log_counts
        - F.col("n_tokens") * log10(smoothed_total)
    )
    # _scan counts joined words as rare, but the HMM score already includes their full probability.
    n_rare = F.col("n_rare") - zero_if_null("n_joined")
    score = (
        F.col("chain_score")
        + rare_log_counts
        - zero_if_null("joined_logs")
        - n_rare * log10(rare_total)
    )
    return partial_scores.join(oov_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_listed") + zero_if_null("n_found")).alias("n_known"),
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
    )


def _count_tokens(batches: Batches) -> Iterator[Columns]:
    for batch in slice_batches(batches, "text", BATCH_BYTES):
        tokens = tokenize_whitespace(batch["text"])
        yield tokens.vocabulary, np.bincount(tokens.codes)
        yield [_END_TOKEN], [len(batch)]


def _state_names(states: int) -> list[str]:
    return [f"state_{state}" for state in range(states)]


def _init_weights(
    words: Iterable[bytes], counts: np.ndarray, states: int, seed: int
) -> np.ndarray:
    """Scale smoothed counts by per-state noise that is deterministic for a given word and seed."""
    noise = b"".join(
        shake_128(b"%d %b" % (seed, word)).digest(4 * states) for word in words
    )
    uniform = (np.frombuffer(noise, "<u4").reshape(-1, states) + 0.5) / 2**32
    return (counts[:, None] + 1) * -np.log(uniform)


def _init_weight_table(word_counts: DataFrame, states: int, seed: int) -> DataFrame:
    def compute_weights(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            words = batch["word"]
            counts = batch["count"].to_numpy()
            yield [words, *_init_weights(raw_bytes(words), counts, states, seed).T]

    schema = ", ".join(
        ["word string", *(f"{name} double" for name in _state_names(states))]
    )
    return store(map_batches(word_counts, compute_weights, schema), "weights")


def _normalize_weights(weights: DataFrame, states: int) -> tuple[DataFrame, np.ndarray]:
    """Normalize weights per state, returning each word's ``shares`` and the per-state totals."""
    state_cols = _state_names(states)
    totals = weights.groupBy().sum(*state_cols).first()
    shares = F.array(*(F.col(name) / total for name, total in zip(state_cols, totals)))
    return weights.select("word", shares.alias("shares")), np.array(totals)


def _find_oov_tokens(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return the ``row``, ``position`` and ``word`` of each token that is not in the lexicon."""
    lexicon_bc = texts.sparkSession.sparkContext.broadcast(lexicon)

    def extract_oov_tokens(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            tokens = tokenize_whitespace(batch["text"])
            is_oov = lexicon_bc.value.places(tokens) == len(lexicon_bc.value.words)
            yield [
                batch["row"].take(lengths_to_segment_ids(tokens.lengths)[is_oov]),
                concat_ranges(0, tokens.lengths)[is_oov],
                tokens.vocabulary.take(tokens.codes[is_oov]),
            ]

    return map_batches(
        texts, extract_oov_tokens, "row long, position long, word string"
    )


def _join_token_shares(
    rows: DataFrame, tokens: DataFrame, shares: DataFrame
) -> DataFrame:
    """Add a ``joined`` array column of each row's tokens that have a match in ``shares``."""
    joined = F.collect_list(F.struct("position", "word", "shares")).alias("joined")
    return rows.join(
        tokens.join(shares, "word").groupBy("row").agg(joined), "row", "left"
    )


def _extend_with_joined_tokens(
    chain: HiddenMarkovModel,
    symbols: np.ndarray,
    lengths: np.ndarray,
    batch: pa.RecordBatch,
) -> tuple[HiddenMarkovModel, np.ndarray]:
    """Assign a new symbol to each joined token, returning the extended HMM and remapped symbols."""
    if "joined" not in batch.column_names:
        return chain, symbols
    positions, _, shares = batch["joined"].flatten().flatten()
    row_indices = lengths_to_segment_ids(
        pc.list_value_length(batch["joined"]).fill_null(0).to_numpy()
    )
    flat_indices = lengths_to_offsets(lengths)[row_indices] + positions.to_numpy()
    symbols = symbols.copy()
    symbols[flat_indices] = len(chain.emission) + np.arange(len(row_indices))
    joined_emissions = (
        shares.flatten().to_numpy().reshape(-1, len(chain.initial)) * chain.emission[-1]
    )
    return (
        replace(chain, emission=np.vstack([chain.emission, joined_emissions])),
        symbols,
    )


def _encode_symbol_sequences(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Encode each text as an array of HMM ``symbols``, keyed by ``row``."""
    lexicon_bc = texts.sparkSession.sparkContext.broadcast(lexicon)

    def encode(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            tokens = tokenize_whitespace(batch["text"])
            symbols = lexicon_bc.value.symbols(
                lexicon_bc.value.places(tokens), tokens.lengths
            )
            yield [batch["row"], to_list_array(symbols, tokens.lengths + 1)]

    return _cluster_by_length(
        map_batches(texts, encode, "row long, symbols array<int>")
    )


def _cluster_by_length(sequences: DataFrame) -> DataFrame:
    """Sort each partition by sequence length so HMM steps vectorize well across sequences."""
    return sequences.sortWithinPartitions(F.array_size("symbols"))


def _num_training_tasks(sequences: DataFrame, n_tokens: int, n_symbols: int) -> int:
    """Return the task count for a Baum-Welch iteration, as a multiple of the core count.

    Each task emits counts for nearly all symbols, regardless of its input size. With one task per
    input split, shuffle volume would scale with corpus size times vocabulary size.
    """
    n_cores = sequences.sparkSession.sparkContext.defaultParallelism
    return n_cores * max(1, ceil(n_tokens / (_TOKENS_PER_COUNT * n_symbols * n_cores)))


def _reestimate(
    chain: HiddenMarkovModel, sequences: DataFrame
) -> tuple[HiddenMarkovModel, DataFrame | None]:
    """Run one Baum-Welch iteration, returning the updated HMM and joined-word shares, if any.

    Expected counts are pre-aggregated within each task, then summed across tasks by Spark.
    """
    states = len(chain.initial)
    state_cols = _state_names(states)
    shape = (1 + states + len(chain.emission), states)

    def compute_expected_counts(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(shape)
        for batch in slice_batches(
            batches, "symbols", _PROBABILITIES_PER_SLICE // states
        ):
            lengths = pc.list_value_length(batch["symbols"]).to_numpy()
            extended_chain, symbols = _extend_with_joined_tokens(
                chain, batch["symbols"].flatten().to_numpy(), lengths, batch
            )
            if extended_chain is chain:
                chain.expected_counts(symbols, lengths, counts)
                continue
            base_counts, joined_counts = np.split(
                extended_chain.expected_counts(symbols, lengths), [len(counts)]
            )
            counts += base_counts
            if len(joined_counts):
                words = batch["joined"].flatten().field("word")
                yield [
                    pa.nulls(len(joined_counts), pa.int64()),
                    words,
                    *joined_counts.T,
                ]
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        yield [
            nonzero_rows,
            pa.nulls(len(nonzero_rows), pa.string()),
            *counts[nonzero_rows].T,
        ]

    schema = ", ".join(
        ["line long, word string", *(f"{name} double" for name in state_cols)]
    )
    expected_counts = map_batches(sequences, compute_expected_counts, schema).groupBy(
        "line", "word"
    )
    expected_counts = expected_counts.agg(
        *(F.sum(name).alias(name) for name in state_cols)
    )
    counts, shares = np.zeros(shape), None
    if "joined" in sequences.columns:
        expected_counts = store(expected_counts, "expected-counts")
        smoothed_cols = {name: F.col(name) + PSEUDO_COUNT for name in state_cols}
        shares, totals = _normalize_weights(
            expected_counts.filter(F.isnull("line")).withColumns(smoothed_cols), states
        )
        counts[-1] = totals - PSEUDO_COUNT
    row_indices, *state_sums = (
        expected_counts.filter(F.isnotnull("line")).drop("word").toArrow()
    )
    counts[row_indices.to_numpy()] = np.column_stack(
        [column.to_numpy() for column in state_sums]
    )
    return HiddenMarkovModel.from_counts(counts), shares


def _scan(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute partial scores from the broadcast model and list OOV words for the counts join."""
    model_bc = docs.sparkSession.sparkContext.broadcast((model.chain, model.lexicon))
    n_texts = model.n_texts

    def score_batches(batches: Batches) -> Iterator[Columns]:
        chain, lexicon = model_bc.value
        log_counts = np.log10(np.append(lexicon.counts, 0) + 1)
        for batch in slice_batches(sort_batches_by_size(batches, "text"), "text"):
            tokens = tokenize_whitespace(batch["text"])
            word_indices = lexicon.places(tokens)
            row_indices = lengths_to_segment_ids(tokens.lengths)
            n_rows = len(batch)
            is_rare = word_indices >= lexicon.common
            is_oov = word_indices == len(lexicon.words)
            row_word_keys = row_indices[is_oov] << 32 | tokens.codes[is_oov]
            row_word_keys, occurrences = np.unique(row_word_keys, return_counts=True)
            oov_counts = pa.StructArray.from_arrays(
                [tokens.vocabulary.take(row_word_keys & 0xFFFFFFFF), occurrences],
                ["word", "times"],
            )
            symbols = lexicon.symbols(word_indices, tokens.lengths)
            extended_chain, symbols = _extend_with_joined_tokens(
                chain, symbols, tokens.lengths + 1, batch
            )
            yield [
                batch["doc_id"],
                tokens.lengths + 1,
                np.bincount(row_indices[~is_oov], minlength=n_rows) + (n_texts > 0),
                np.bincount(row_indices[is_rare], minlength=n_rows),
                np.bincount(
                    row_indices[~is_rare], log_counts[word_indices[~is_rare]], n_rows
                )
                + log10(n_texts + 1),
                np.bincount(
                    row_indices[is_rare], log_counts[word_indices[is_rare]], n_rows
                ),
                extended_chain.log10_likelihoods(symbols, tokens.lengths + 1),
                to_list_array(
                    oov_counts, np.bincount(row_word_keys >> 32, minlength=n_rows)
                ),
            ]

    schema = """doc_id long, n_tokens long, n_listed long, n_rare long, common_logs double,
        rare_logs double, chain_score double, unlisted array<struct<word: string, times: long>>"""
    return map_batches(docs, score_batches, schema)
