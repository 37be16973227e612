"""Chat formatting and tokenization for training, with a loss mask aligned by character offsets.

A turn is rendered as ``<turn>role<say>text</turn>`` followed by a newline. Roles and texts are
escaped by doubling backslashes and inserting a backslash after each marker's opening bracket. This
prevents content from being parsed as a turn, and is fully reversible.

The rendered conversation is encoded in one pass with byte-level BPE, so the tokens match what the
model will see. Each marker is a single special token, so no token crosses a text boundary.
"""

import base64
import re
from collections.abc import Collection, Iterable, Iterator
from functools import lru_cache
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tiktoken import Encoding

from fillscope.llm.expressions import empty_if_null
from fillscope.llm.tasks import (
    Batches,
    Columns,
    slice_batches,
    map_batches,
    with_computed_columns,
)
from fillscope.operators.lookup import lookup_join
from fillscope.scratch import store

OPEN, SAY, CLOSE = MARKERS = ("<turn>", "<say>", "</turn>")

PART_CHARS = 500_000

# GPT-2's pre-tokenization pattern. The bounded quantifier avoids a regex engine stack overflow.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,100000}(?!\S)|\s+"

_TURN = re.compile(f"{OPEN}(.*?){SAY}(.*?){CLOSE}\n", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURNS_PER_SLICE = 1024
_TURN_ORDER = ("is_last", "turn", "role", "text")
_FORMATTED_SCHEMA = """conv_id long, part long, text string, token_ids array<int>, token_starts array<int>,
    token_ends array<int>, loss_mask array<boolean>"""


def format_conversations(
    turns: DataFrame,
    ranks_file: str | PathLike,
    trained_roles: Collection[str] = ("assistant",),
    train_close: bool = False,
    part_chars: int = PART_CHARS,
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Render and tokenize rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    ``ranks_file`` is a vocabulary in tiktoken format and ``pattern`` is its pre-tokenization regex.
    Returns ``conv_id``, ``part``, the rendered ``text``, and per-token ids, start and end offsets
    in code points, and ``loss_mask``. The mask covers the texts of ``trained_roles``. With
    ``train_close`` it also covers their end-of-turn markers, so the model learns when to stop.

    Each conversation produces one row with a null ``part``. Those longer than ``part_chars`` are
    split at turn boundaries into parts of at most that size plus one turn, which are tokenized in
    parallel. Part numbers are increasing but not consecutive, and concatenating the parts in that
    order gives the tokens of the full conversation.

    A null role or text is treated as empty. Rows are ordered by turn (nulls last), role and text.
    Duplicate rows are kept. Rows with a null ``conv_id`` form a single conversation. Other columns
    are ignored.
    """
    ranks = turns.sparkSession.sparkContext.broadcast(Path(ranks_file).read_bytes())
    trained_roles = frozenset(trained_roles)

    def encode_batches(batches: Batches) -> Iterator[Columns]:
        tokenizer = chat_tokenizer(ranks.value, pattern)
        for batch in slice_batches(batches, "turns", _TURNS_PER_SLICE):
            encoded = [
                _encode(tokenizer, *_render(conversation, trained_roles, train_close))
                for conversation in batch["turns"].to_pylist()
            ]
            yield [batch["conv_id"], batch["part"], *zip(*encoded)]

    text_cols = (
        F.make_valid_utf8(empty_if_null(name)).alias(name) for name in ("role", "text")
    )
    nulls_last = F.isnull("turn").alias("is_last")
    normalized = turns.select(
        F.col("conv_id").cast("long"), nulls_last, "turn", *text_cols
    )
    conversations = (
        _assign_parts(normalized, part_chars)
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list(F.struct(*_TURN_ORDER))).alias("turns"))
    )
    return map_batches(conversations, encode_batches, _FORMATTED_SCHEMA)


def parse_formatted_conversations(formatted: DataFrame) -> DataFrame:
    """Add the parsed ``turns`` and the ``trained_text`` selected by the loss mask.

    Both columns are unescaped and derived only from the rendered text, token offsets and mask.
    """

    def parse_batch(texts: pa.Array, *token_columns: pa.Array) -> Columns:
        turns, trained_texts = [], []
        for text, *tokens in zip(texts.to_pylist(), *token_columns):
            starts, ends, mask = (
                column.values.to_numpy(zero_copy_only=False) for column in tokens
            )
            boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
            spans = zip(starts[boundaries[::2]], ends[boundaries[1::2] - 1])
            trained_texts.append(
                "".join(unescape(text[start:end]) for start, end in spans)
            )
            turns.append([tuple(map(unescape, turn)) for turn in _TURN.findall(text)])
        return turns, trained_texts

    input_cols = ["text", "token_starts", "token_ends", "loss_mask"]
    schema = "turns array<struct<role: string, text: string>>, trained_text string"
    return with_computed_columns(formatted, input_cols, parse_batch, schema)


def escape(text: str) -> str:
    """Escape backslashes and turn markers so that the result contains no marker."""
    text = text.replace("\\", "\\\\")
    for marker in MARKERS:
        text = text.replace(marker, f"<\\{marker[1:]}")
    return text


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub(r"\1", text)


class ChatTokenizer:
    """A BPE tokenizer with the markers as special tokens, after the reserved end-of-text id."""

    def __init__(self, ranks: bytes, pattern: str):
        lines = map(bytes.split, ranks.splitlines())
        vocab = {base64.b64decode(token): int(rank) for token, rank in lines}
        markers = {
            marker: token_id for token_id, marker in enumerate(MARKERS, len(vocab) + 1)
        }
        self.encoding = Encoding(
            "chat", pat_str=pattern, mergeable_ranks=vocab, special_tokens=markers
        )
        # Per token: how many characters start in it, and whether it starts mid-character (UTF-8).
        self._begun, self._continues = np.zeros((2, self.encoding.n_vocab), np.int32)
        for token, rank in vocab.items():
            mid_char = [byte & 0xC0 == 0x80 for byte in token]
            self._begun[rank], self._continues[rank] = mid_char.count(False), any(
                mid_char[:1]
            )
        self._begun[list(markers.values())] = list(map(len, markers))

    def encode(self, text: str) -> tuple[np.ndarray, ...]:
        """Return the token ids of ``text`` and their start and end offsets in code points."""
        ids = self.encoding.encode_to_numpy(text, allowed_special="all").view(np.int32)
        ends = self._begun[ids].cumsum(dtype=np.int32)
        return ids, ends - self._begun[ids] - self._continues[ids], ends


@lru_cache(maxsize=1)
def chat_tokenizer(ranks: bytes, pattern: str = SPLIT_PATTERN) -> ChatTokenizer:
    """Return the tokenizer for the contents of a ranks file, cached per process."""
    return ChatTokenizer(ranks, pattern)


def _assign_parts(turns: DataFrame, part_chars: int) -> DataFrame:
    """Add a ``part`` column, set for turns of oversized conversations and null otherwise."""
    turn_chars = (
        F.length("role").cast("long") + F.length("text") + len("".join(MARKERS)) + 1
    )
    keyed = turns.withColumns(
        {"conversation": F.concat_ws("", "conv_id"), "chars": turn_chars}
    )
    sizes = keyed.groupBy("conversation").agg(F.sum("chars").alias("total"))
    oversized = store(sizes.filter(F.col("total") > part_chars), "long-conversations")
    if oversized.isEmpty():
        return turns.withColumn("part", F.lit(None).cast("long"))
    unsplit = lookup_join(keyed, oversized, ["conversation"], "left_anti")
    to_split = lookup_join(keyed, oversized, ["conversation"], "left_semi")
    return unsplit.unionByName(
        _split_by_size(to_split, part_chars), allowMissingColumns=True
    )


def _split_by_size(turns: DataFrame, part_chars: int) -> DataFrame:
    """Range-partition the turns by sort order, then split each range by cumulative size.

    Range bounds adapt to the data, so skewed turn numbers do not matter. A row id lets even
    duplicate rows span partitions. It is materialized so that task retries partition identically.
    """
    numbered = store(
        turns.withColumn("copy", F.monotonically_increasing_id()), "long-turns"
    )
    sort_cols = [*_TURN_ORDER, "copy"]
    window = Window.partitionBy("conv_id", "range").orderBy(*sort_cols)
    char_offset = F.sum("chars").over(window) - F.col("chars")
    return (
        numbered.repartitionByRange("conv_id", *sort_cols)
        .withColumn("range", F.spark_partition_id().cast("long"))
        .withColumn(
            "part", F.shiftleft("range", 32) + F.floor(char_offset / part_chars)
        )
    )


def _render(
    turns: Iterable[dict], trained_roles: Collection[str], train_close: bool
) -> tuple[str, np.ndarray]:
    """Return the rendered text and the ordered (start, end) offsets of the spans to train on."""
    pieces, spans, offset = [], [], 0
    for turn in turns:
        header = f"{OPEN}{escape(turn['role'])}{SAY}"
        text = escape(turn["text"])
        if turn["role"] in trained_roles:
            start = offset + len(header)
            spans.append(
                (start, start + len(text) + (len(CLOSE) if train_close else 0))
            )
        pieces.append(f"{header}{text}{CLOSE}\n")
        offset += len(pieces[-1])
    return "".join(pieces), np.array(spans, np.int64).reshape(-1, 2)


def _encode(tokenizer: ChatTokenizer, text: str, spans: np.ndarray) -> tuple:
    ids, starts, ends = tokenizer.encode(text)
    mask_starts = np.searchsorted(ends, spans[:, 0], "right")
    mask_stops = np.searchsorted(starts, spans[:, 1], "left")
    mask = np.zeros(len(starts), bool)
    for start, stop in zip(mask_starts, mask_stops):
        mask[start:stop] = True
    return text, ids, starts, ends, mask
