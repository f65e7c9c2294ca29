"""Format conversations as token ids for training, with a mask of what to learn.

In text, a turn looks like this::

    <|turn|>assistant<|says|>Hello<|done|>

The tokens are put together segment by segment. Role and text are encoded on
their own, and reserved ids, which no text can produce, are spliced in between.
So a text's tokens never depend on what stands next to it, and the mask follows
from the lengths of the segments: their prefix sums say where each text begins
and ends.

A control string inside a text would be taken for a mark when tokens are shown as
text. Therefore ``<|`` gets a backslash in between, and what has backslashes there
already gets one more, which can be undone exactly.

Turns are encoded where they are read. One shuffle brings the turns of each
conversation together, in order, one row for each turn; no step holds a whole
conversation, however long it is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.token_ids import decode, encode, vocabulary_size

#: What stands before a role, between role and text, and after a text. Their ids follow the vocabulary's.
MARKS = ("<|turn|>", "<|says|>", "<|done|>")
#: Whose texts are to be learned.
LEARNED = ("assistant",)


def escape(text: str) -> str:
    """``text`` with no ``<|`` in it."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _lists(rows: list[np.ndarray], kind: type) -> pa.Array:
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows).astype(kind)))


def loss_mask(lengths: np.ndarray, texts: np.ndarray, learned: np.ndarray) -> np.ndarray:
    """1 for every token of the texts to learn, over turns of ``lengths`` tokens in a row.

    A turn's text is its last ``texts`` tokens before the closing mark.
    """
    end = np.cumsum(lengths) - 1
    edges = np.zeros(int(lengths.sum()) + 1, np.int8)
    np.add.at(edges, (end - texts)[learned], 1)
    np.add.at(edges, end[learned], -1)
    return np.cumsum(edges[:-1], dtype=np.int8)


def format_conversations(turns: DataFrame, vocabulary: str, learned: tuple[str, ...] = LEARNED) -> DataFrame:
    """Token ids and loss mask of every turn of a table ``conv_id, turn, role, text``.

    Returns ``conv_id, position, start, ids, loss``, one row for each turn:
    ``position`` counts the turns of a conversation from 0, ``start`` its
    tokens before this turn, and ``loss`` is 1 for the tokens of texts whose
    role is in ``learned``. The rows of a conversation follow one another in
    order; joined, their ids are the conversation. Turns go by ``turn``, null
    first, those with an equal number by role and ids. A null role or text is
    empty, and turns without ``conv_id`` are one conversation.
    """
    turn_mark, says, done = (np.array([vocabulary_size(vocabulary) + i]) for i in range(len(MARKS)))

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, texts = [], []
            for role, text in zip(batch["role"].to_pylist(), batch["text"].to_pylist()):
                own = encode(escape(text or ""), vocabulary)
                texts.append(len(own))
                rows.append(np.concatenate([turn_mark, encode(escape(role or ""), vocabulary), says, own, done]))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch["conv_id"], batch["turn"], batch["role"], _lists(rows, np.int32), pa.array(texts, pa.int32())],
                    ["conv_id", "turn", "role", "ids", "text_ids"],
                )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, position, start = None, -1, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            lengths, placed = pc.list_value_length(batch["ids"]).to_numpy(), []
            for own, n in zip(batch["conv_id"].to_pylist(), lengths.tolist()):
                if own != conversation or position < 0:
                    conversation, position, start = own, 0, 0
                placed.append((position, start))
                position, start = position + 1, start + n
            is_learned = pc.is_in(batch["role"], pa.array(learned, pa.string())).to_numpy(zero_copy_only=False)
            mask = loss_mask(lengths, batch["text_ids"].to_numpy(), is_learned)
            loss = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *lengths], dtype=np.int32)), pa.array(mask))
            places = [pa.array(c, pa.int64()) for c in zip(*placed)]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], *places, batch["ids"], loss], ["conv_id", "position", "start", "ids", "loss"])

    given = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text")
    encoded = given.mapInArrow(tokens, "conv_id long, turn long, role string, ids array<int>, text_ids int")
    ordered = encoded.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "ids")
    return ordered.mapInArrow(place, "conv_id long, position long, start long, ids array<int>, loss array<tinyint>")


def read_turn(ids: np.ndarray, vocabulary: str) -> tuple[str, str]:
    """Role and text of a formatted turn, both still escaped."""
    first = vocabulary_size(vocabulary)
    marks = np.flatnonzero(ids >= first)
    if (ids[marks] - first).tolist() != [0, 1, 2] or marks[0] or marks[2] != len(ids) - 1:
        raise ValueError("these tokens are not one whole turn")
    return decode(ids[1 : marks[1]], vocabulary), decode(ids[marks[1] + 1 : -1], vocabulary)


def conversation_digests(formatted: DataFrame, vocabulary: str) -> DataFrame:
    """What formatted conversations say, read back from their tokens.

    Takes what :func:`format_conversations` returns, in its order, and raises
    where a turn is missing. Per conversation: ``conv_id, n_turns``, SHA-256 of
    all roles and texts with a line end after each (``turns_sha256``), length
    and SHA-256 of the text under the mask (``loss_chars, loss_sha256``), and
    the length of the conversation as text with its marks (``formatted_chars``).
    """
    marks = sum(map(len, MARKS))
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, conversation, n, chars, loss_chars = [], None, 0, 0, 0
        said, learned = hashlib.sha256(), hashlib.sha256()

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], schema.replace(",", "").split()[::2])

        for batch in batches:
            for own, position, ids, loss in zip(batch["conv_id"].to_pylist(), batch["position"].to_pylist(), batch["ids"], batch["loss"]):
                if position == 0:
                    if n:
                        done.append((conversation, n, said.hexdigest(), loss_chars, learned.hexdigest(), chars))
                    conversation, n, chars, loss_chars = own, 0, 0, 0
                    said, learned = hashlib.sha256(), hashlib.sha256()
                if own != conversation or position != n:
                    raise ValueError(f"conversation {own}: turn {position} stands where {n} should")
                ids, mask = ids.values.to_numpy(), loss.values.to_numpy()
                role, text = read_turn(ids, vocabulary)
                under = unescape(decode(ids[mask == 1], vocabulary))
                said.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                learned.update(under.encode())
                n, chars, loss_chars = n + 1, chars + len(role) + len(text) + marks, loss_chars + len(under)
            if done:
                yield out()
                done = []
        if n:
            done.append((conversation, n, said.hexdigest(), loss_chars, learned.hexdigest(), chars))
            yield out()

    return formatted.mapInArrow(read, schema)
