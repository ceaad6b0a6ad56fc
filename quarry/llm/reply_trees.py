"""Conversations for chat training from trees of replies.

Messages point to the message they answer. Self-joins that double their reach each time find every
message's root, depth and summed score. The best branch of each tree is then listed and formatted as one
conversation, with marks around turns and spans of the text to learn from.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
#: Control strings of common chat templates, with any backslashes after their first character.
CONTROL = re.compile(r"([<\[])(\\*)(/?s>|/?INST\]|\|\w+\|>)")
ESCAPED = re.compile(r"([<\[])\\(\\*)(/?s>|/?INST\]|\|\w+\|>)")


def escape(text: str) -> str:
    """Put a backslash into every control string, so none is left. ``unescape`` takes it out again."""
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def best_branches(messages: DataFrame) -> DataFrame:
    """The branch with the highest summed score of every reply tree.

    ``messages``: message_id (unique, any type that can be compared), parent_id (null, or not in the table:
    the message is a root) and score (null counts as 0). Returns root_id, message_id and position (0 at the
    root). Ties go to the longer branch, then to the smaller message_id of the leaf. Messages that answer
    each other in a circle have no root and are left out.
    """
    nodes = messages.select("message_id", "parent_id", F.coalesce("score", F.lit(0)).cast("double").alias("score"))
    ids = nodes.select(F.col("message_id").alias("parent_id"), F.lit(True).alias("found"))
    nodes = nodes.join(ids, "parent_id", "left")
    up = cut_lineage(nodes.select("message_id", F.when(F.col("found"), F.col("parent_id")).alias("up"), "score",
                                  F.col("message_id").alias("root_id"), F.lit(0).alias("depth")))
    total = up.count()
    first, levels = up, []
    while True:
        open_ = up.where("up is not null")
        if open_.isEmpty():
            break
        if 2 ** len(levels) > total:
            up = up.where("up is null")
            break
        levels.append(open_.select("message_id", "up"))
        above = up.select(F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("score").alias("more"),
                          F.col("root_id").alias("top"), F.col("depth").alias("higher"))
        reach = 2 ** (len(levels) - 1)
        joined = open_.join(above, "up", "left")
        # Messages that have reached their root take no further part.
        up = cut_lineage(up.where("up is null").unionByName(joined.select(
            "message_id", F.col("next").alias("up"), (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score"),
            F.coalesce("top", "root_id").alias("root_id"),
            F.when(F.col("top").isNull(), F.col("depth")).otherwise(reach + F.col("higher")).alias("depth"))))
    leaves = up.join(first.select(F.col("up").alias("message_id")), "message_id", "left_anti")
    # Smallest struct first: the highest score, then the deepest leaf, then the smallest id.
    best = leaves.groupBy("root_id").agg(F.min(F.struct(-F.col("score"), -F.col("depth"), F.col("message_id"))).alias("b"))
    path = best.select("root_id", F.col("b.message_id").alias("message_id"), (-F.col("b.col2")).alias("position"))
    for k in reversed(range(len(levels))):
        # Cut each time: the path so far is used twice, so its plan would double with every level.
        path = cut_lineage(path)
        path = path.unionByName(path.join(levels[k], "message_id").select(
            "root_id", F.col("up").alias("message_id"), (F.col("position") - 2 ** k).alias("position")))
    return path


FORMATTED_SCHEMA = "conversation string, part int, text string, loss_spans array<struct<start:long,end:long>>"


def format_conversations(turns: DataFrame, learn_from: str = "assistant", part_chars: int = 4_000_000) -> DataFrame:
    """Format ordered ``turns`` (conversation string, position, role, text) for chat training.

    Returns one row per conversation: its text, and loss_spans: the places, in code points, of the texts with
    role ``learn_from``. A conversation longer than ``part_chars`` goes on in further rows (``part`` 1, 2, ...),
    each a run of whole turns, so no conversation has to fit a task's memory. Null roles and texts are empty.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        current, part, texts, spans, size = None, 0, [], [], 0
        for batch in batches:
            for key, role, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if texts and (key != current or size >= part_chars):
                    rows.append((current, part, "".join(texts), spans))
                    part, texts, spans, size = part + 1, [], [], 0
                if key != current:
                    current, part = key, 0
                name = (role or "").replace("\\", "\\\\").replace("\n", "\\n")
                head, body = f"{TURN_START}{escape(name)}\n", escape(text or "")
                if role == learn_from:
                    spans.append({"start": size + len(head), "end": size + len(head) + len(body)})
                texts.append(f"{head}{body}{TURN_END}\n")
                size += len(texts[-1])
            if rows:
                yield _batch(rows)
                rows = []
        if texts:
            yield _batch([(current, part, "".join(texts), spans)])

    ordered = turns.select("conversation", "role", "text", "position").repartition("conversation").sortWithinPartitions(
        "conversation", "position")
    return ordered.select("conversation", "role", "text").mapInArrow(write, FORMATTED_SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    kinds = (pa.string(), pa.int32(), pa.string(), spans)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                      names=["conversation", "part", "text", "loss_spans"])


def parse_turns(text: str) -> list[tuple[str, str]]:
    """(role, text) of every turn of a formatted text, exactly as they were before formatting."""
    turns = []
    for turn in text.split(TURN_START)[1:]:
        role, _, body = turn.partition("\n")
        role = re.sub(r"\\(\\|n)", lambda m: "\n" if m[1] == "n" else "\\", unescape(role))
        turns.append((role, unescape(body[:-len(TURN_END) - 1])))
    return turns


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: how many turns each has, digests of its turns and of the text to learn
    from, and its length. Parts are digested one after another, so none has to be joined to the next.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for key, text, spans in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if state is None or key != current:
                    if state is not None:
                        done.append(finish(current, state))
                    current, state = key, {"n": 0, "turns": hashlib.sha256(), "loss": hashlib.sha256(), "learned": 0, "chars": 0}
                for role, body in parse_turns(text):
                    state["n"] += 1
                    state["turns"].update(f"{role}\n{body}\n".encode("utf-8", "surrogatepass"))
                for span in spans:
                    part = unescape(text[span["start"]:span["end"]])
                    state["learned"] += len(part)
                    state["loss"].update(part.encode("utf-8", "surrogatepass"))
                state["chars"] += len(text)
            if done:
                yield pa.RecordBatch.from_pylist(done)
        if state is not None:
            yield pa.RecordBatch.from_pylist([finish(current, state)])

    def finish(key: str, s: dict) -> dict:
        return {"conversation": key, "n_turns": s["n"], "turns_sha256": s["turns"].hexdigest(), "loss_chars": s["learned"],
                "loss_sha256": s["loss"].hexdigest(), "formatted_chars": s["chars"]}

    ordered = formatted.repartition("conversation").sortWithinPartitions("conversation", "part")
    return ordered.select("conversation", "text", "loss_spans").mapInArrow(
        read, "conversation string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def linear_messages(conversations: DataFrame) -> DataFrame:
    """Messages of logged conversations (conv_id, turn, role, text), each answering the turn before it.

    Rows without a turn come first; rows with the same turn follow each other by role and text, repeated rows
    included.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = conversations.select("conv_id", "role", "text", F.row_number().over(order).cast("long").alias("n"))
    return numbered.select(F.struct("conv_id", "n").alias("message_id"),
                           F.when(F.col("n") > 1, F.struct("conv_id", (F.col("n") - 1).alias("n"))).alias("parent_id"),
                           F.lit(1.0).alias("score"), "role", "text")


def format_reply_trees(messages: DataFrame) -> DataFrame:
    """Choose the best branch of every reply tree of ``messages`` (message_id, parent_id, score, role, text) and
    format it; ``conversation`` is the root's id as JSON."""
    chosen = best_branches(messages).join(messages.select("message_id", "role", "text"), "message_id")
    key = F.to_json(F.struct(F.col("root_id").alias("root")))
    return format_conversations(chosen.select(key.alias("conversation"), "position", "role", "text"))
