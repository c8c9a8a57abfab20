r"""Convert conversations to token ids and loss masks by concatenating tokenized segments.

Each turn is formatted as `<|im_start|>ROLE\nTEXT<|im_end|>\n`. Role and text are tokenized
separately and the special tokens are inserted by id, so no token crosses a mask boundary and text
cannot inject a turn. Every `<|` in the content is also escaped with a backslash, so content cannot
produce a special token even if the ids are decoded and tokenized again.

Input requires `conv_id`, `turn`, `role` and `text`; other columns are ignored. Null roles and texts
are treated as empty, and text is never truncated. Turns are ordered by `turn` (nulls last), then by
role and text. Duplicate rows are preserved, and rows with a null `conv_id` form one conversation.
Empty input produces an empty result.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    collect_list,
    flatten,
    floor,
    posexplode_outer,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from tagtide.llm.arrays import lists, lengths_to_offsets, concat_ranges
from tagtide.llm.columns import as_text
from tagtide.llm.tokens import Vocabulary

START, END = "<|im_start|>", "<|im_end|>"
TURNS_PER_PART = 1024

_OPENER = re.compile(r"<(\\*+)\|")
_ESCAPED_OPENER = re.compile(r"<\\(\\*+)\|")
_ESCAPED_IN_ROLE = re.compile(r"\\(.)")
_TOKENS_SCHEMA = "STRUCT<input_ids: ARRAY<INT>, loss_mask: ARRAY<BOOLEAN>>"
_DECODED_TURNS_TYPE = pa.list_(
    pa.struct(
        {**dict.fromkeys(["role", "text", "learned"], pa.string()), "chars": pa.int64()}
    )
)
_DIGESTS_SCHEMA = (
    "n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING,"
    " formatted_chars BIGINT"
)
_ROWS_PER_BATCH = 4096


def escape(text: str) -> str:
    """Insert a backslash into every `<|`. Already escaped sequences get one more backslash."""
    return _OPENER.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    """Reverse `escape`."""
    return _ESCAPED_OPENER.sub(r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return _ESCAPED_IN_ROLE.sub(
        lambda match: match[1].replace("n", "\n"), unescape(role)
    )


class ChatTemplate:
    """Encode and decode chat turns using a lossless `vocabulary`.

    Special tokens missing from the vocabulary are assigned ids after its highest id. The loss mask
    is true for the text of `learned_roles` and, if `learn_end` is set, for their end tokens.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        learned_roles: Sequence[str] = ("assistant",),
        learn_end: bool = False,
    ):
        token_to_id = vocabulary.tokenizer.get_vocab()
        self.start_id = token_to_id.get(START, max(token_to_id.values()) + 1)
        self.end_id = token_to_id.get(END, max(token_to_id.values()) + 2)
        self._vocabulary = vocabulary
        self._learned_roles = frozenset(learned_roles)
        self._learn_end = learn_end

    def assemble(self, roles: list[str], texts: list[str]) -> pa.StructArray:
        """Return `input_ids` and `loss_mask` for each turn in a batch."""
        n = len(roles)
        strings = [
            *(f"{_escape_role(role)}\n" for role in roles),
            *map(escape, texts),
            "\n",
        ]
        tokens, bounds = self._vocabulary.encode(pa.array(strings, pa.large_string()))
        tokens = np.append(tokens, np.array([self.start_id, self.end_id], np.int32))
        bounds = np.append(bounds, bounds[-1] + [1, 2])
        newline, start, end = (np.full(n, 2 * n + i) for i in range(3))
        segments = np.stack(
            [start, np.arange(n), n + np.arange(n), end, newline], axis=1
        )

        lengths = np.diff(bounds)[segments].ravel()
        ids = tokens[concat_ranges(bounds[segments].ravel(), lengths)]
        offsets = lengths_to_offsets(lengths)
        _, _, text_pos, end_pos, newline_pos = offsets[:-1].reshape(segments.shape).T
        is_target = np.array([role in self._learned_roles for role in roles], bool)
        mask_deltas = np.zeros(len(ids), np.int8)
        mask_deltas[text_pos[is_target]] += 1
        mask_deltas[(newline_pos if self._learn_end else end_pos)[is_target]] -= 1
        mask = np.cumsum(mask_deltas, dtype=np.int8) > 0
        turn_offsets = offsets[:: segments.shape[1]]
        return pa.StructArray.from_arrays(
            [lists(ids, turn_offsets), lists(mask, turn_offsets)],
            ["input_ids", "loss_mask"],
        )

    def read(self, input_ids: Sequence[int], loss_mask: Sequence[bool]) -> list[tuple]:
        """Decode each turn's role, text, text selected by the loss mask and formatted length."""
        ids = np.asarray(input_ids)
        mask = np.asarray(loss_mask, bool)
        starts, ends = (
            np.flatnonzero(ids == marker) for marker in (self.start_id, self.end_id)
        )
        decode = partial(self._vocabulary.tokenizer.decode, skip_special_tokens=False)
        turns = []
        for span in map(slice, starts + 1, ends):
            content = decode(ids[span].tolist())
            role, _, text = content.partition("\n")
            loss_text = decode(ids[span][mask[span]].tolist())
            n_chars = len(f"{START}{content}{END}\n")
            turns.append(
                (_unescape_role(role), unescape(text), unescape(loss_text), n_chars)
            )
        return turns


def format_turns(df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Tokenize each row, returning `conv_id`, `turn`, `input_ids` and `loss_mask`.

    A conversation is the concatenation of its turns, so no shuffle is needed at any length.
    """
    return df.select("conv_id", "turn", _tokenize_turn(template)).select(
        "conv_id", "turn", "tokens.*"
    )


def format_conversations(
    df: DataFrame, template: ChatTemplate, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Tokenize turns and concatenate their `input_ids` and `loss_mask` per `conv_id` and `part`.

    Each part covers `turns_per_part` turn numbers, which splits very long conversations across
    rows and tasks. Rows with a null `turn` form a final part whose `part` is null.
    """
    part = floor(col("turn") / turns_per_part).alias("part")
    sort_key = struct(
        "turn", as_text("role").alias("role"), as_text("text").alias("text")
    )
    ordered = sort_array(collect_list(struct("place", "tokens"))).tokens
    return (
        df.select("conv_id", part, sort_key.alias("place"), _tokenize_turn(template))
        .groupBy("conv_id", "part")
        .agg(
            *(flatten(ordered[name]).alias(name) for name in ("input_ids", "loss_mask"))
        )
    )


def audit_turns(formatted_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Decode the output of `format_turns` and compute digests to validate it against the source.

    Returns one row per `conv_id` with `n_turns`, `turns_sha256` (over each newline-terminated role
    and text), `loss_chars` and `loss_sha256` (over the text selected by the loss mask), and
    `formatted_chars`. Turns are decoded before the shuffle. SHA-256 is sequential, so each
    conversation is then streamed through a single task without being fully loaded into memory.
    """
    return _audit(formatted_df, template, "turn", ["role", "text"])


def audit_conversations(parts_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute the same digests as `audit_turns` for the output of `format_conversations`.

    Turns are ordered by part and then by token position, so concatenation errors are detectable.
    """
    return _audit(parts_df, template, "part", ["position"])


def _audit(
    df: DataFrame, template: ChatTemplate, sort_col: str, tiebreakers: list[str]
) -> DataFrame:
    """Compute digests per conversation, ordering turns by `sort_col` and then `tiebreakers`."""

    def decode_batch(input_ids: pa.Array, loss_masks: pa.Array) -> pa.Array:
        rows = zip(input_ids, loss_masks, strict=True)
        return pa.array(
            [template.read(ids.values, mask.values) for ids, mask in rows],
            _DECODED_TURNS_TYPE,
        )

    decoded = arrow_udf(decode_batch, from_arrow_type(_DECODED_TURNS_TYPE))(
        "input_ids", "loss_mask"
    )
    schema = StructType([df.schema["conv_id"], *StructType.fromDDL(_DIGESTS_SCHEMA)])
    return (
        df.select("conv_id", sort_col, decoded.alias("turns"))
        .select(
            "conv_id", sort_col, posexplode_outer("turns").alias("position", "read")
        )
        .select("conv_id", sort_col, "position", "read.*")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", asc_nulls_last(sort_col), *tiebreakers)
        .mapInArrow(partial(_digest_batches, to_arrow_schema(schema)), schema)
    )


def _tokenize_turn(template: ChatTemplate) -> Column:
    def assemble(roles: pa.Array, texts: pa.Array) -> pa.Array:
        return template.assemble(roles.to_pylist(), texts.to_pylist())

    return arrow_udf(assemble, _TOKENS_SCHEMA)(as_text("role"), as_text("text")).alias(
        "tokens"
    )


def _digest_batches(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    turns = (turn for batch in batches for turn in batch.to_pylist())
    digests = (
        _digest_conversation(*conversation)
        for conversation in groupby(turns, itemgetter("conv_id"))
    )
    while rows := list(islice(digests, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def _digest_conversation(conv_id, turns: Iterator[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for turn in turns:
        turns_hash.update(f"{turn['role']}\n{turn['text']}\n".encode())
        loss_hash.update(turn["learned"].encode())
        n_turns += 1
        loss_chars += len(turn["learned"])
        formatted_chars += turn["chars"]
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
