"""License notice detection using an exact containment join between text blocks and templates.

Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
Tokens are word bigrams. Each text is split into blocks that overlap by at least the length of the
longest template, so every notice is fully contained in some block. A block matches a template if it
contains at least a ``threshold`` fraction of the template's distinct tokens.

The join follows PPJoin (Xiao et al., 2008). Tokens are ordered by ascending corpus frequency, and a
block and a template form a candidate pair only if their prefixes share a token. Length and position
filters run before overlaps are counted. None of the filters introduces false negatives.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import pairwise
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillscope.llm.expressions import ascii_lower, empty_if_null
from fillscope.llm.license_notices import PHRASES, TEMPLATES
from fillscope.scratch import store

LabelledTexts = Sequence[tuple[str, str]]

# Templates are embedded in the query plan and broadcast, so their total size is capped.
MAX_TEMPLATE_WORDS = 20_000

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_MIN_STRIDE = 64


@dataclass(frozen=True)
class _Template:
    label: str
    n_words: int
    tokens: frozenset[str]
    needed: int


def scan_licenses(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    phrases: LabelledTexts = PHRASES,
    threshold: float = 0.85,
) -> DataFrame:
    """Return one row per input row, with the licenses detected in its text.

    ``templates`` and ``phrases`` are (label, text) pairs. The output columns are ``doc_id``,
    ``n_words`` and:

    - ``n_base``, ``first_word``, ``last_word``, ``base_labels``: the number of phrase matches, the
      zero-based word offsets of the first and last match (or null), and the matched phrase labels.
    - ``labels``: the matched phrase and template labels. Labels are deduplicated, sorted and
      comma-separated.
    - ``score``: the highest containment of any matched template, or 0.
    - ``matches``: the ``block_start`` word offset, ``template`` index, ``label`` and
      ``containment`` of each template match.

    Null text is treated as empty. Duplicate rows and rows with null ids are preserved. Other columns
    are ignored.
    """
    parsed = _parse_templates(templates, threshold)
    vocabulary = sorted(frozenset().union(*(template.tokens for template in parsed)))
    stride = max(_MIN_STRIDE, *(template.n_words for template in parsed))
    scanned = store(_scan(docs, vocabulary, stride, phrases), "license-blocks")

    blocks = scanned.select("row", F.posexplode("blocks").alias("block", "tokens"))
    token_counts = dict(
        blocks.select(F.explode("tokens")).groupBy("col").count().collect()
    )
    token_order = sorted(vocabulary, key=lambda token: token_counts.get(token, 0))
    start = (F.col("block").cast("long") * stride).alias("block_start")
    matches = (
        _match_templates(blocks, parsed, token_order)
        .groupBy("row")
        .agg(
            F.collect_list(F.struct(start, "template", "label", "containment")).alias(
                "matches"
            )
        )
    )
    return (
        scanned.join(matches, "row", "left")
        .withColumn("matches", F.sort_array(F.coalesce("matches", F.array())))
        .select(
            "doc_id",
            "n_words",
            F.array_size("places").cast("long").alias("n_base"),
            F.array_min("places.word").alias("first_word"),
            F.array_max("places.word").alias("last_word"),
            _format_labels(F.col("places.label")).alias("base_labels"),
            _format_labels(F.concat("places.label", "matches.label")).alias("labels"),
            F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("score"),
            "matches",
        )
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())


def _parse_templates(templates: LabelledTexts, threshold: float) -> list[_Template]:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    parsed = []
    for label, text in templates:
        words = _tokenize(text)
        tokens = frozenset(map(" ".join, pairwise(words)))
        min_overlap = ceil(Fraction(str(threshold)) * len(tokens))
        parsed.append(_Template(label, len(words), tokens, min_overlap))
    if not parsed or not all(template.tokens for template in parsed):
        raise ValueError("Give at least one template, each of at least two words")
    if sum(template.n_words for template in parsed) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"Scan for at most {MAX_TEMPLATE_WORDS} words of templates at a time"
        )
    return parsed


def _scan(
    docs: DataFrame, vocabulary: list[str], stride: int, phrases: LabelledTexts
) -> DataFrame:
    """Extract each text's phrase matches and, per block, the tokens in the template vocabulary."""
    first_words = sorted({token.split(" ")[0] for token in vocabulary})
    bigrams = F.transform(
        "words",
        lambda word, pos: F.when(
            word.isin(first_words), F.concat(word, F.lit(" "), F.get("words", pos + 1))
        ),
    )
    last_start = F.greatest(F.array_size("pairs") - stride, F.lit(1))
    blocks = F.transform(
        F.sequence(F.lit(1), last_start, F.lit(stride)),
        lambda start: F.array_distinct(
            F.filter(
                F.slice("pairs", start, 2 * stride),
                lambda bigram: bigram.isin(vocabulary),
            )
        ),
    )
    empty_matches = F.array().cast("array<struct<word: long, label: string>>")
    matches = F.concat(
        empty_matches, *(_places(label, _tokenize(text)) for label, text in phrases)
    )
    return (
        docs.select("doc_id", ascii_lower(empty_if_null("text")).alias("text"))
        .withColumn("words", F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0))
        .withColumn("pairs", bigrams)
        .select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.array_size("words").cast("long").alias("n_words"),
            matches.alias("places"),
            blocks.alias("blocks"),
        )
    )


def _places(label: str, phrase: list[str]) -> Column:
    """Return the word offset and label of every exact match of ``phrase``."""
    if not phrase:
        raise ValueError(f"The phrase for {label!r} has no words")

    def matches_at(pos: Column) -> Column:
        return reduce(
            and_, (F.get("words", pos + i) == word for i, word in enumerate(phrase))
        )

    starts = F.filter(F.sequence(F.lit(0), F.array_size("words") - 1), matches_at)
    matches = F.transform(
        starts,
        lambda pos: F.struct(
            pos.cast("long").alias("word"), F.lit(label).alias("label")
        ),
    )
    return F.when(F.array_contains("words", max(phrase, key=len)), matches).otherwise(
        F.array()
    )


def _match_templates(
    blocks: DataFrame, templates: list[_Template], token_order: list[str]
) -> DataFrame:
    """Return every (block, template) pair that meets the containment threshold."""
    rank = {token: i for i, token in enumerate(token_order)}
    sorted_tokens = [sorted(template.tokens, key=rank.get) for template in templates]
    prefixes = [
        tokens[: len(tokens) - t.needed + 1]
        for tokens, t in zip(sorted_tokens, templates)
    ]
    template_structs = [
        F.struct(
            F.lit(i).alias("template"),
            F.lit(template.label).alias("label"),
            F.lit(template.needed).alias("needed"),
            _token_array_literal(sorted_tokens[i]).alias("wanted"),
            _token_array_literal(prefixes[i]).alias("prefix"),
        )
        for i, template in enumerate(templates)
    ]
    postings = (
        blocks.sparkSession.range(1, numPartitions=1)
        .select(F.inline(F.array(*template_structs)))
        .select("*", F.posexplode("prefix").alias("wanted_at", "token"))
    )

    min_overlap = min(template.needed for template in templates)
    prefix_tokens = sorted(set().union(*prefixes))
    size = F.array_size("tokens")
    template_size = F.array_size("wanted")
    block_prefix = F.slice("tokens", 1, size - min_overlap + 1)
    probes = (
        blocks.filter(
            (size >= min_overlap)
            & F.exists("tokens", lambda token: token.isin(prefix_tokens))
        )
        .withColumn(
            "tokens", F.array_intersect(_token_array_literal(token_order), "tokens")
        )
        .select("*", F.posexplode(block_prefix).alias("at", "token"))
    )
    length_filter = size >= F.col("needed")
    position_filter = F.least(
        size - F.col("at"), template_size - F.col("wanted_at")
    ) >= F.col("needed")
    # The join emits one row per shared prefix token. Deduplicate pairs by keeping the rarest token.
    is_rarest_shared = F.get("shared", 0) == F.col("token")
    return (
        probes.join(F.broadcast(postings), "token")
        .filter(length_filter & position_filter)
        .withColumn("shared", F.array_intersect("wanted", "tokens"))
        .filter(is_rarest_shared & (F.array_size("shared") >= F.col("needed")))
        .withColumn("containment", F.array_size("shared") / template_size)
    )


def _token_array_literal(tokens: list[str]) -> Column:
    """Build a token array from a single string literal to avoid one JVM call per element."""
    return F.split(F.lit(",".join(tokens)), ",")


def _format_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
