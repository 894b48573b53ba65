"""Conversations as training text, with a loss mask aligned to the tokens.

A whole conversation is rendered and encoded once, with the offset of each token.
The mask then follows from binary searches of the assistant's stretches of text
among the token offsets. Control strings are single tokens, so no token reaches
across the border of a turn.
"""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
_SHAPE = re.compile(re.escape(TURN) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.S)
_TYPES = "formatted string, token_ids array<int>, starts array<int>, ends array<int>, loss_mask array<boolean>"


def escape(text: str) -> str:
    """Break up control strings: one more backslash between ``<`` and ``|``."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> str:
    return "".join(f"{TURN}{escape(role)}{TEXT}{escape(text)}{END}" for role, text in turns)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that ``render`` was given."""
    return [(unescape(role), unescape(text)) for role, text in _SHAPE.findall(formatted)]


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The path of a tokenizer in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(described: str):
    """A byte-level tokenizer with the control strings as tokens and exact offsets."""
    from tokenizers import Tokenizer, processors

    tokenizer = Tokenizer.from_str(described)
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    tokenizer.add_special_tokens([TURN, TEXT, END])
    return tokenizer


def loss_mask(formatted: str, starts: np.ndarray, roles: frozenset[str]) -> np.ndarray:
    """Whether each token lies in the text of a turn of one of ``roles``."""
    spans = np.array([m.span(2) for m in _SHAPE.finditer(formatted) if unescape(m[1]) in roles], np.int64).reshape(-1, 2)
    edges = np.searchsorted(starts, spans)
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, edges[:, 0], 1)
    np.add.at(change, edges[:, 1], -1)
    return np.cumsum(change[:-1]) > 0


def loss_text(formatted: str, starts: np.ndarray, ends: np.ndarray, mask: np.ndarray) -> str:
    """The text under the mask, each unbroken stretch unescaped by itself."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], mask.astype(np.int8), [0]))))
    return "".join(unescape(formatted[starts[a]:ends[b - 1]]) for a, b in zip(edges[::2], edges[1::2], strict=True))


def format_conversations(turns: DataFrame, tokenizer: str, conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text", learn: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Render and encode each conversation.

    Returns a row per conversation: its id, ``formatted``, ``token_ids``, the
    ``starts`` and ``ends`` of the tokens in code points of the formatted text, and
    ``loss_mask``, true for the tokens of texts by the roles in ``learn``. Turns go
    by number, then role and text, and repeated ones all stay. Null roles and texts
    count as empty, and turns without a conversation id form one conversation."""
    with open(tokenizer, encoding="utf-8") as file:
        described = turns.sparkSession.sparkContext.broadcast(file.read())
    rows = turns.groupBy(F.col(conversation).alias("id")).agg(F.sort_array(F.collect_list(F.struct(
        F.col(turn).alias("turn"), F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")))).alias("turns"))
    roles = frozenset(learn)

    def encode(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        coder = load_tokenizer(described.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [render([(t["role"], t["text"]) for t in own]) for own in part.column(1).to_pylist()]
                out = []
                for formatted, code in zip(texts, coder.encode_batch(texts, add_special_tokens=False), strict=True):
                    offsets = np.array(code.offsets, np.int32).reshape(-1, 2)
                    out.append((formatted, code.ids, offsets[:, 0], offsets[:, 1], loss_mask(formatted, offsets[:, 0], roles)))
                kinds = (pa.string(), *[pa.list_(pa.int32())] * 3, pa.list_(pa.bool_()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(list(c), k) for c, k in zip(zip(*out, strict=True), kinds, strict=True))],
                    ["id", "formatted", "token_ids", "starts", "ends", "loss_mask"])

    kind = turns.schema[conversation].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, {_TYPES}").withColumnRenamed("id", conversation)


def summaries(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Read each formatted conversation back and digest its turns and its text under the mask."""
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def read_back(batches):
        for batch in batches:
            out = []
            for formatted, starts, ends, mask in zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True):
                turns = read_turns(formatted)
                learned = loss_text(formatted, starts, ends, np.array(mask, bool))
                out.append((len(turns), digest("".join(f"{role}\n{text}\n" for role, text in turns)), len(learned),
                            digest(learned), len(formatted)))
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), *(
                pa.array([o[i] for o in out], k) for i, k in enumerate(kinds))],
                ["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = formatted.schema[conversation].dataType.simpleString()
    return (formatted.select(conversation, "formatted", "starts", "ends", "loss_mask")
            .mapInArrow(read_back, f"id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                                   "formatted_chars long").withColumnRenamed("id", conversation))
