"""Conversations as token ids with a loss mask.

Each turn reads: start, role, separator, text, end.  The three marks are reserved ids
above the tokenizer's own; role and text are encoded separately, so no token spans a
mark.  Where a text contains a control string, such as a mark in writing, a backslash is
put after its first character; the rule is reversible, also for texts that already hold
such backslashes.  The mask is the running sum of +1 where an assistant's text begins
and -1 where it ends.

Null roles, texts and conversation ids are allowed: null text and role count as empty,
null ids form one conversation.  Turns with equal numbers follow in the order of role
and text; repeated rows are repeated turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tokens import encoder

START, SEPARATOR, END = MARKS = ("<|turn|>", "<|says|>", "<|done|>")
#: Strings that chat templates give a meaning; none holds another's first character inside.
CONTROL = (*MARKS, "<|endoftext|>", "<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]")
# The first character and any backslashes, where the rest of a control string follows.
_BEFORE_REST = re.compile("|".join(rf"{re.escape(c[0])}\\*(?={re.escape(c[1:])})" for c in CONTROL))


def escape(text: str) -> str:
    """``text`` without any control string."""
    return _BEFORE_REST.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _BEFORE_REST.sub(lambda m: m[0][:-1] if m[0][-1] == "\\" else m[0], text)


def format_turns(turns: DataFrame, tokenizer: str, learned_role: str = "assistant") -> DataFrame:
    """One row per turn: ``conv_id``, ``turn``, ``role``, ``ids`` (unsigned 32-bit) and ``loss`` (a byte per id).

    A conversation is its rows' ids joined in the order of turn, role and ids.
    """
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        e = encoder(tokenizer, plain=True)
        first = e.tokenizer.get_vocab_size(with_added_tokens=True)
        start, separator, end = (np.array([first + i], "<u4").tobytes() for i in range(3))
        for b in batches:
            ids, steps = [], []
            for role, text in zip(b.column(2).to_pylist(), b.column(3).to_pylist()):
                head = start + e.encode(escape(role)) + separator
                body = e.encode(escape(text))
                step = np.zeros((len(head) + len(body)) // 4 + 1, np.int8)
                if role == learned_role and body:
                    step[len(head) // 4], step[-1] = 1, -1
                ids.append(head + body + end)
                steps.append(step)
            mask = np.cumsum(np.concatenate(steps), dtype=np.int8).tobytes() if steps else b""
            ends = np.cumsum([len(s) for s in steps])
            loss = [mask[z - len(s):z] for s, z in zip(steps, ends)]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), b.column(2), pa.array(ids, pa.binary()), pa.array(loss, pa.binary())],
                                             ["conv_id", "turn", "role", "ids", "loss"])

    return rows.mapInArrow(encoded, "conv_id long, turn long, role string, ids binary, loss binary")


def read_conversations(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """Per conversation, read back from its ids and mask alone: counts and digests of what it says.

    Turns pass in order, one at a time, so a conversation of any length needs little memory.
    """
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t = encoder(tokenizer, plain=True).tokenizer
        first = t.get_vocab_size(with_added_tokens=True)
        decode = lambda ids: t.decode(ids.tolist(), skip_special_tokens=False)
        current, done = None, []

        def close() -> None:
            if current:
                conv, n, all_turns, chars, learned, length = current
                done.append((conv, n, all_turns.hexdigest(), chars, learned.hexdigest(), length))

        for b in batches:
            for conv, ids, loss in zip(*(b.column(c).to_pylist() for c in ("conv_id", "ids", "loss"))):
                if current is None or current[0] != conv:
                    close()
                    current = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                ids, loss = np.frombuffer(ids, "<u4"), np.frombuffer(loss, np.int8)
                split = int(np.flatnonzero(ids == first + 1)[0])
                role, text = decode(ids[1:split]), decode(ids[split + 1:-1])
                learned = unescape(decode(ids[loss == 1]))
                current[1] += 1
                current[2].update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                current[3] += len(learned)
                current[4].update(learned.encode())
                current[5] += len(role) + len(text) + sum(map(len, MARKS))
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), types)], columns)
                done.clear()
        close()
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), types)], columns)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "ids")
    return ordered.mapInArrow(digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                       "loss_sha256 string, formatted_chars long")
