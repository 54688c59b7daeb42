"""Conversion of conversations to token ids and loss masks.

Sequences are assembled at the token level, never from a single formatted string. Each message is encoded separately
and wrapped in special tokens whose ids are outside the vocabulary:

    ### User:Hello</turn>### Assistant:Good morning</turn><role>tool</role>42</turn>

Message text can never encode to a special token. Control strings within a message are also escaped, so they cannot be
mistaken for turn boundaries even after decoding.
"""

import hashlib
import re
from collections.abc import Iterator
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from comeback.llm.frames import with_struct_fields
from comeback.llm.texts import SLICE_ROWS, map_rows, iter_rows
from comeback.llm.tokenizer import encode, load_encoding

# Control strings, ordered by special token id.
ROLE_MARKERS = {
    "system": "### System:",
    "user": "### User:",
    "assistant": "### Assistant:",
}
OTHER_ROLE = "<role>"
END_OF_ROLE = "</role>"
END_OF_TURN = "</turn>"
CONTROL_STRINGS = (*ROLE_MARKERS.values(), OTHER_ROLE, END_OF_ROLE, END_OF_TURN)

TARGET_ROLE = "assistant"
TURNS_PER_PART = 256

ESCAPE_PATTERN = re.compile(
    "|".join(
        [r"\\", *(f"{re.escape(s[0])}(?={re.escape(s[1:])})" for s in CONTROL_STRINGS)]
    )
)
UNESCAPE_PATTERN = re.compile(r"\\(.)")

DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_tokens long"


def escape(text: str) -> str:
    """Double each backslash and insert a backslash after the first character of each control string."""
    return ESCAPE_PATTERN.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return UNESCAPE_PATTERN.sub(r"\1", text)


def format_conversations(
    turns: DataFrame,
    ranks_path: str | None = None,
    turns_per_part: int = TURNS_PER_PART,
    train_on_eot: bool = False,
) -> DataFrame:
    """Tokenize (conv_id, turn, role, text) rows into (conv_id, part, is_whole, input_ids, loss_mask).

    The loss mask is 1 for assistant text and, with `train_on_eot`, for its end-of-turn token. A conversation with at
    most `turns_per_part` turns, all numbered in [0, `turns_per_part`), produces one row with `is_whole` set. Other
    conversations are split into parts built by separate tasks; concatenate them in `part` order to get the full
    sequence. Messages are never split or truncated.

    Rows are not deduplicated. Turns are ordered by turn number (nulls last), then by role and text. A null text or role
    is treated as empty, and rows with a null conv_id form one conversation. Extra columns are ignored, and empty input
    produces an empty result.
    """
    encoding = turns.sparkSession.sparkContext.broadcast(load_encoding(ranks_path))
    tokenized = map_rows(
        lambda part: ChatTemplate(encoding.value).assemble(part, train_on_eot),
        "input_ids array<int>, loss_mask array<tinyint>",
        F.col("turns"),
    )
    return with_struct_fields(
        _group_turns_into_parts(turns, turns_per_part), tokenized
    ).drop("turns")


def decode_conversations(
    formatted_df: DataFrame, ranks_path: str | None = None
) -> DataFrame:
    """Add `turns`, `loss_text` (text with mask 1) and `formatted`, decoded only from the token ids and loss masks."""
    encoding = formatted_df.sparkSession.sparkContext.broadcast(
        load_encoding(ranks_path)
    )
    decoded = map_rows(
        lambda input_ids, loss_mask: ChatTemplate(encoding.value).read(
            input_ids, loss_mask
        ),
        "turns array<struct<role: string, text: string>>, loss_text string, formatted string",
        F.col("input_ids"),
        F.col("loss_mask"),
    )
    return with_struct_fields(formatted_df, decoded)


def audit_conversations(
    formatted_df: DataFrame, ranks_path: str | None = None
) -> DataFrame:
    """Compute per-conversation sizes and SHA-256 digests of `decode_conversations` output to check against the source.

    `turns_sha256` hashes each turn as role, newline, text, newline; `loss_sha256` hashes the text with mask 1. Rows
    with `is_whole` set are hashed without a shuffle. Hashing is order-dependent, so the decoded parts of any other
    conversation are streamed through a single task, which keeps only a few in memory at a time.
    """
    schema = StructType(
        [formatted_df.schema["conv_id"], *StructType.fromDDL(DIGEST_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def hash_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        digests = (
            _compute_digests(*conversation)
            for conversation in groupby(iter_rows(batches), itemgetter("conv_id"))
        )
        for rows in batched(digests, SLICE_ROWS):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    size_cols = F.length("formatted").alias("formatted_chars"), F.size(
        "input_ids"
    ).alias("n_tokens")
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    turn_cols = F.size("turns").alias("n_turns"), F.array_join(lines, "").alias(
        "transcript"
    )
    decoded_df = decode_conversations(formatted_df, ranks_path).select(
        "conv_id", "part", "is_whole", *turn_cols, "loss_text", *size_cols
    )
    single_part_df = decoded_df.where("is_whole").withColumns(
        {
            "turns_sha256": F.sha2("transcript", 256),
            "loss_chars": F.length("loss_text"),
            "loss_sha256": F.sha2("loss_text", 256),
        }
    )
    multipart_df = (
        decoded_df.where(~F.col("is_whole"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return single_part_df.select(schema.names).union(
        multipart_df.mapInArrow(hash_conversations, schema)
    )


class ChatTemplate:
    def __init__(self, encoding: tiktoken.Encoding):
        self._encoding = encoding
        self.reserved = {
            control: encoding.n_vocab + i for i, control in enumerate(CONTROL_STRINGS)
        }

    def assemble(self, turns: list[dict], train_on_eot: bool) -> dict:
        """Encode each turn as header, text and end-of-turn segments, using prefix sums for offsets and the loss mask."""
        segments = [
            segment
            for turn in turns
            for segment in (
                self._header(turn["role"]),
                self._encode(turn["text"]),
                [self.reserved[END_OF_TURN]],
            )
        ]
        offsets = np.cumsum([0, *map(len, segments)])
        target_segments = (
            3 * np.flatnonzero([turn["role"] == TARGET_ROLE for turn in turns]) + 1
        )
        mask_deltas = np.zeros(offsets[-1] + 1, np.int8)
        mask_deltas[offsets[target_segments]] += 1
        mask_deltas[offsets[target_segments + 1 + train_on_eot]] -= 1
        input_ids = np.fromiter(chain.from_iterable(segments), np.int32, offsets[-1])
        return {
            "input_ids": input_ids,
            "loss_mask": np.cumsum(mask_deltas[:-1], dtype=np.int8),
        }

    def read(self, input_ids: np.ndarray, loss_mask: np.ndarray) -> dict:
        vocab_size = self._encoding.n_vocab
        marker_to_role = {marker: role for role, marker in ROLE_MARKERS.items()}
        boundaries = np.flatnonzero(input_ids >= vocab_size)
        segments = [
            (
                CONTROL_STRINGS[input_ids[start] - vocab_size],
                self._decode(input_ids[start + 1 : end]),
            )
            for start, end in pairwise([*boundaries, None])
        ]
        turns = [
            {
                "role": marker_to_role.get(control) or unescape(segments[i - 1][1]),
                "text": unescape(text),
            }
            for i, (control, text) in enumerate(segments)
            if control in marker_to_role or control == END_OF_ROLE
        ]
        target_ids = input_ids[(loss_mask == 1) & (input_ids < vocab_size)]
        formatted = "".join(chain.from_iterable(segments))
        return {
            "turns": turns,
            "loss_text": unescape(self._decode(target_ids)),
            "formatted": formatted,
        }

    def _header(self, role: str) -> list[int]:
        if role in ROLE_MARKERS:
            return [self.reserved[ROLE_MARKERS[role]]]
        return [
            self.reserved[OTHER_ROLE],
            *self._encode(role),
            self.reserved[END_OF_ROLE],
        ]

    def _encode(self, text: str) -> list[int]:
        return encode(self._encoding, escape(text))

    def _decode(self, token_ids: np.ndarray) -> str:
        return self._encoding.decode(token_ids.tolist(), errors="strict")


def _group_turns_into_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Group turns into (conv_id, part, is_whole, turns), shuffling the text once by conversation and turn range."""

    def partition_key(turn_range: Column) -> Column:
        return F.struct("conv_id", turn_range.alias("range"))

    range_index = F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(2**63 - 1))
    multipart_keys = turns.where(range_index != 0).select(
        F.explode(F.array(partition_key(range_index), partition_key(F.lit(0)))).alias(
            "key"
        )
    )
    message_cols = [
        F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text")
    ]
    turn_window = Window.partitionBy("key").orderBy("turn", "role", "text")
    turn_count = F.count("*").over(
        turn_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_whole = F.col("is_spread").isNull() & (F.col("size") <= turns_per_part)
    return (
        turns.select(partition_key(range_index).alias("key"), "turn", *message_cols)
        .withColumns(
            {"number": F.row_number().over(turn_window) - 1, "size": turn_count}
        )
        .groupBy(
            "key", "size", F.floor(F.col("number") / turns_per_part).alias("piece")
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("number", "role", "text"))).alias(
                "turns"
            )
        )
        .join(
            multipart_keys.distinct().withColumn("is_spread", F.lit(True)),
            "key",
            "left",
        )
        .select(
            "key.conv_id",
            F.struct("key.range", "piece").alias("part"),
            is_whole.alias("is_whole"),
            "turns",
        )
    )


def _compute_digests(conv_id: object, parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_tokens"), 0)
    for part in parts:
        turns_hash.update(part["transcript"].encode())
        loss_hash.update(part["loss_text"].encode())
        part["loss_chars"] = len(part["loss_text"])
        totals = {name: total + part[name] for name, total in totals.items()}
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **totals,
    }
