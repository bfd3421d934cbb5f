"""Conversations as training sequences in which shared first turns stand once.

Conversations that begin with the same turns are branches of a prefix tree.  A sequence is a
tree written depth first: each turn's tokens stand once, under all the branches that go on
from it.  Three things make up for the missing copies:

* position ids count from the start of the conversation, not of the sequence;
* each turn lists the intervals of its ancestors' tokens, the only ones besides its own that
  it may attend to;
* the loss falls on the texts of the answering role alone.

Sorting conversations by the fingerprints of their turns brings those with the same first
turns together, so a task needs to remember no more than the conversation before.  A tree
that is too large for one sequence goes on in the next, under a copy of the turns that lead
to it.  So neither a first turn shared by a large part of all conversations nor a group of
copies meets in one task or row.

As text a turn reads ``<|im_start|>role``, a line end, its text, ``<|im_end|>``.  Where a
text has ``<|`` itself, a backslash goes in between, and one more where there are some.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopshift.llm.tables import written
from shopshift.llm.vocabularies import BYTE_VOCABULARY, byte_tokenizer

START, END = "<|im_start|>", "<|im_end|>"
ANSWERING = "assistant"
# A sequence takes no further conversation beyond so many tokens or conversations.
MAX_TOKENS = 16_384
MAX_CONVERSATIONS = 4_096


def escape(text: str) -> str:
    """A text without control strings, from which ``unescape`` gives the text back."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role on one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


class Turn(NamedTuple):
    """A turn in a sequence: its tokens, those with loss, where they stand in the conversation, and what they see."""

    start: int
    end: int
    loss_start: int
    loss_end: int
    position: int
    repeated: bool  # copied from the sequence before, which the tree did not fit in
    ancestors: list[dict]


SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
TURN = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("loss_start", pa.int32()), ("loss_end", pa.int32()),
                  ("position", pa.int32()), ("repeated", pa.bool_()), ("ancestors", pa.list_(SPAN))])
SEQUENCE = ("tokens array<int>, positions array<int>, turns array<struct<start:int,end:int,loss_start:int,loss_end:int,"
            "position:int,repeated:boolean,ancestors:array<struct<start:int,end:int>>>>, "
            "conversations array<struct<conv_id:{id},turn:int>>")


class _Sequence:
    """The sequence being written, and the branch that it ends with."""

    def __init__(self):
        self.tokens: list[int] = []
        self.turns: list[Turn] = []
        self.conversations: list[tuple] = []
        self.branch: list[int] = []  # turns of the last conversation, by number

    def add(self, conv_id, coded: list[tuple[list[int], int, int]], shared: int, known: int) -> None:
        """Write a conversation's turns after the first ``shared``; the first ``known`` stand in an earlier sequence."""
        del self.branch[shared:]
        for k in range(shared, len(coded)):
            ids, loss_start, loss_end = coded[k]
            above = self.turns[self.branch[-1]] if self.branch else None
            ancestors: list[dict] = []
            if above:
                ancestors = above.ancestors[:]
                if ancestors and ancestors[-1]["end"] == above.start:
                    ancestors[-1] = {"start": ancestors[-1]["start"], "end": above.end}
                else:
                    ancestors.append({"start": above.start, "end": above.end})
            start = len(self.tokens)
            position = above.position + above.end - above.start if above else 0
            self.branch.append(len(self.turns))
            self.turns.append(Turn(start, start + len(ids), start + loss_start, start + loss_end, position, k < known, ancestors))
            self.tokens += ids
        self.conversations.append((conv_id, self.branch[-1]))

    def row(self) -> tuple:
        positions = np.concatenate([np.arange(t.position, t.position + t.end - t.start) for t in self.turns])
        return self.tokens, positions, [t._asdict() for t in self.turns], self.conversations


def _batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    tokens, positions, turns, conversations = zip(*rows)
    pairs = [[{"conv_id": c, "turn": t} for c, t in row] for row in conversations]
    return pa.RecordBatch.from_arrays(
        [pa.array(tokens, pa.list_(pa.int32())), pa.array(positions, pa.list_(pa.int32())), pa.array(turns, pa.list_(TURN)),
         pa.array(pairs, pa.list_(pa.struct([("conv_id", id_type), ("turn", pa.int32())])))],
        names=["tokens", "positions", "turns", "conversations"])


def _write(batches: Iterator[pa.RecordBatch], vocabulary: str, answering: str, max_tokens: int) -> Iterator[pa.RecordBatch]:
    """Sequences of conversations that arrive sorted by their turns."""
    tokenizer = byte_tokenizer(vocabulary)
    start, end = len(tokenizer.tokens), len(tokenizer.tokens) + 1
    before: list[tuple[str, str]] = []
    coded: list[tuple[list[int], int, int]] = []
    open_, rows, size, id_type = _Sequence(), [], 0, pa.int64()
    for batch in batches:
        id_type = batch.column("conv_id").type
        ends = np.cumsum(batch.column("turns").value_lengths().to_numpy()).tolist()
        flat = batch.column("turns").flatten()
        roles, texts = (flat.field(name).to_pylist() for name in ("role", "text"))
        first = 0
        for conv_id, last in zip(batch.column("conv_id").to_pylist(), ends):
            turns = [*zip(roles[first:last], texts[first:last])]
            first = last
            shared = 0
            while shared < min(len(turns), len(before)) and turns[shared] == before[shared]:
                shared += 1
            new = turns[shared:]
            heads = tokenizer.encode([escape_role(role) + "\n" for role, _ in new])
            bodies = tokenizer.encode([escape(text) for _, text in new])
            del coded[shared:]
            for (role, _), head, body in zip(new, heads, bodies):
                at = len(head) + 1
                coded.append(([start, *head, *body, end], at, at + len(body) if role == answering else at))
            before = turns
            more = sum(len(ids) for ids, *_ in coded[shared:])
            kept = shared
            if open_.turns and (not shared or len(open_.tokens) + more > max_tokens or len(open_.conversations) == MAX_CONVERSATIONS):
                rows.append(open_.row())
                size += len(open_.tokens)
                open_, kept = _Sequence(), 0
            open_.add(conv_id, coded, kept, shared)
            if size > 1 << 20:
                yield _batch(rows, id_type)
                rows, size = [], 0
    if open_.turns:
        yield _batch([*rows, open_.row()], id_type)


def format_conversations(conversations: DataFrame, vocabulary: str, answering: str = ANSWERING,
                         max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Write ``conversations`` (conv_id, turn, role, text) as training sequences.

    Returns one row per sequence:

    * tokens: ids of the byte-level ``vocabulary`` file; the two ids after it mark where a turn starts and ends;
    * positions: a position id for each token;
    * turns: for each turn its tokens (start, end), those with loss (loss_start, loss_end, equal if none), the
      position of its first token, whether it is copied from the sequence before (repeated), and its ancestors' intervals;
    * conversations: conv_id and the number of its last turn in ``turns``.

    Turns go by ``turn``, then by role and text, so repeated rows are turns of their own and their
    order is fixed.  A null role or text is empty; rows of a null conv_id are one conversation.  A conversation
    of more than ``max_tokens`` tokens is a sequence of its own and is not cut.  Each task begins with a whole
    conversation, whose first turns the task before may have too.  Other columns are ignored.
    """
    turn = F.struct("turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    whole = (conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
             .withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))))
    ordered = whole.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").select("conv_id", "turns")
    return ordered.mapInArrow(partial(_write, vocabulary=vocabulary, answering=answering, max_tokens=max_tokens),
                              SEQUENCE.format(id=dict(conversations.dtypes)["conv_id"]))


def _read(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    tokens = [*byte_tokenizer(vocabulary).tokens, START.encode(), END.encode()]
    for batch in batches:
        rows = []
        for ids, turns, conversations in zip(*(batch.column(c) for c in ("tokens", "turns", "conversations"))):
            ids, turns, seen = ids.values.to_numpy(), turns.as_py(), {}
            by_start = {t["start"]: t for t in turns}
            spell = lambda a, b: b"".join(map(tokens.__getitem__, ids[a:b].tolist())).decode()
            for conversation in conversations.as_py():
                last = conversation["turn"]
                if last not in seen:
                    own, formatted, loss = turns[last], [], []
                    for span in [*own["ancestors"], own]:
                        at = span["start"]
                        while at < span["end"]:
                            turn = by_start[at]
                            formatted.append(spell(at, turn["end"]))
                            loss.append(unescape(spell(turn["loss_start"], turn["loss_end"])))
                            at = turn["end"]
                    text = "".join(formatted)
                    said = [part.removesuffix(END).split("\n", 1) for part in text.split(START)[1:]]
                    seen[last] = ([unescape_role(role) for role, _ in said], [unescape(t) for _, t in said], "".join(loss), len(text))
                rows.append((conversation["conv_id"], *seen[last]))
        ids, roles, texts, loss, chars = zip(*rows) if rows else [()] * 5
        id_type = batch.column("conversations").type.value_type.field("conv_id").type
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, id_type), pa.array(roles, pa.list_(pa.string())), pa.array(texts, pa.list_(pa.string())), pa.array(loss, pa.string()),
             pa.array(chars, pa.int64())], names=["conv_id", "roles", "texts", "loss", "formatted_chars"])


def read_conversations(sequences: DataFrame, vocabulary: str) -> DataFrame:
    """Conversations read back from their sequences: conv_id, roles, texts, loss (all text under the mask) and formatted_chars."""
    id_type = sequences.schema["conversations"].dataType.elementType["conv_id"].dataType.simpleString()
    return sequences.mapInArrow(partial(_read, vocabulary=vocabulary),
                                f"conv_id {id_type}, roles array<string>, texts array<string>, loss string, formatted_chars long")


def conversation_digests(conversations: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Write ``conversations`` as sequences to a new folder, read them back and sum up what each reads like afterwards.

    Returns conv_id, n_turns, turns_sha256 (of role, line end, text, line end for each turn), loss_chars,
    loss_sha256 and formatted_chars.  ``tokenizers`` is a folder, by default the one TOKENIZER_DIR names.
    """
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY)
    sequences = written(format_conversations(conversations, vocabulary), "chat-sequences")
    found = read_conversations(sequences, vocabulary)
    said = F.array_join(F.transform(F.arrays_zip("roles", "texts"), lambda t: F.concat(t["roles"], F.lit("\n"), t["texts"], F.lit("\n"))), "")
    return found.select("conv_id", F.size("roles").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
