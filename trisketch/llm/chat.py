"""Reply trees: pick the best root-to-leaf paths and format each as one conversation."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trisketch.llm.storage import Workspace

#: A formatted turn is HEADER, role, BREAK, text, END. Inside roles and texts each
#: ``\``, ``<`` and ``>`` gets a leading backslash, so none of these strings can occur there.
HEADER, BREAK, END = "<turn ", ">\n", "</turn>\n"
_TURN = re.compile(r"<turn ((?:[^\\<>]|\\.)*)>\n((?:[^\\<>]|\\.)*)</turn>\n", re.S)

FORMATTED = "tree_id long, path_rank int, leaf_id long, score double, formatted string, loss_spans array<struct<start:int,end:int>>"


def escape(text: str) -> str:
    """``text`` with every control character of the template escaped."""
    return re.sub(r"([\\<>])", r"\\\1", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def parse_conversation(formatted: str) -> list[tuple[str, str]]:
    """``(role, text)`` of each turn of a formatted conversation."""
    turns, at = [], 0
    while at < len(formatted):
        turn = _TURN.match(formatted, at)
        if not turn:
            raise ValueError(f"no turn starts at character {at}")
        turns.append((unescape(turn[1]), unescape(turn[2])))
        at = turn.end()
    return turns


def best_paths(messages: DataFrame, paths_per_tree: int = 1) -> DataFrame:
    """Messages of the highest-ranked root-to-leaf paths of each reply tree.

    ``messages`` has ``tree_id``, ``message_id`` (one message of its tree),
    ``parent_id`` (null for a root), ``role``, ``text`` and ``score``. Each
    round joins the messages with themselves and doubles the distance that a
    message's pointer spans, so a tree of depth d takes log2(d) rounds. The
    pointers first give each message the sum of scores and the number of
    messages down from its root. The leaves are then ranked by mean score
    (ties: longer path, then smaller id), and the pointers of each round
    collect the ancestors of the chosen leaves, each once.

    Returns ``tree_id, path_rank, leaf_id, path_score, depth`` (from 0) and
    ``role, text``. Messages whose ``tree_id`` or ``message_id`` is null are
    left out; a message whose parent is missing starts a tree of its own; null
    scores count as 0. A message stored more than once counts once, with the
    smallest of its parents and texts. Messages that reply to each other in a circle have no
    root and raise an error.
    """
    work = Workspace(messages.sparkSession)
    nodes = messages.where("tree_id IS NOT NULL AND message_id IS NOT NULL")
    own = F.min(F.struct("parent_id", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))).alias("own")
    once = nodes.groupBy("tree_id", "message_id").agg(own).select("tree_id", "message_id", "own.*")
    ids = once.select("tree_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("known"))
    linked = work.store(
        once.join(ids, ["tree_id", "parent_id"], "left").select(
            "tree_id",
            "message_id",
            F.when(F.col("known"), F.col("parent_id")).alias("up"),
            F.col("score").alias("total"),
            F.lit(1).cast("long").alias("length"),
        )
    )
    rounds = [linked]
    open_before = None
    while (still_open := rounds[-1].where("up IS NOT NULL").count()) > 0:
        if still_open == open_before and len(rounds) > 64:
            raise ValueError("messages reply to each other in a circle")
        open_before = still_open
        near = rounds[-1]
        far = near.select(
            "tree_id", F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("total").alias("more"), F.col("length").alias("further")
        )
        further = (
            near.where("up IS NOT NULL")
            .join(far, ["tree_id", "up"], "left")
            .select(
                "tree_id",
                "message_id",
                F.col("next").alias("up"),
                (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"),
                (F.col("length") + F.coalesce("further", F.lit(0))).alias("length"),
            )
        )
        # Messages whose pointer has passed the root are done and take no part in the join.
        rounds.append(work.store(further.unionByName(near.where("up IS NULL"))))

    parents = linked.where("up IS NOT NULL").select("tree_id", F.col("up").alias("message_id")).distinct()
    leaves = rounds[-1].join(parents, ["tree_id", "message_id"], "left_anti").withColumn("path_score", F.col("total") / F.col("length"))
    order = Window.partitionBy("tree_id").orderBy(F.desc("path_score"), F.desc("length"), "message_id")
    chosen = work.store(
        leaves.withColumn("path_rank", F.row_number().over(order))
        .where(F.col("path_rank") <= paths_per_tree)
        .select("tree_id", "path_rank", F.col("message_id").alias("leaf_id"), "path_score", "message_id", (F.col("length") - 1).alias("depth"))
    )
    for distance, pointers in enumerate(rounds[:-1]):
        step = pointers.where("up IS NOT NULL").select("tree_id", "message_id", "up")
        above = chosen.join(step, ["tree_id", "message_id"]).select(
            "tree_id", "path_rank", "leaf_id", "path_score", F.col("up").alias("message_id"), (F.col("depth") - F.lit(2**distance)).alias("depth")
        )
        chosen = work.store(chosen.unionByName(above))
    texts = nodes.select("tree_id", "message_id", "role", "text")
    placed = chosen.join(texts, ["tree_id", "message_id"]).groupBy("tree_id", "message_id", "path_rank", "leaf_id", "path_score", "depth")
    said = placed.agg(F.min(F.struct("role", "text")).alias("said"))
    return said.select("tree_id", "path_rank", "leaf_id", "path_score", "depth", "said.*")


def format_conversations(paths: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One formatted conversation for each path of ``best_paths``.

    Returns ``tree_id, path_rank, leaf_id, score``, ``formatted``, and
    ``loss_spans``: start and end (code points) of the escaped texts of
    ``trained_role``, on which a model is to be trained. Null roles and texts
    count as empty. ``parse_conversation`` gives the turns back.
    """
    turns = F.sort_array(F.collect_list(F.struct("depth", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    grouped = paths.groupBy("tree_id", "path_rank", "leaf_id", F.col("path_score").alias("score")).agg(turns.alias("turns"))

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, spans = [], []
            for turns in batch.pop("turns"):
                parts, masked, at = [], [], 0
                for turn in turns:
                    head, body = HEADER + escape(turn["role"]) + BREAK, escape(turn["text"])
                    if turn["role"] == trained_role:
                        masked.append({"start": at + len(head), "end": at + len(head) + len(body)})
                    parts += [head, body, END]
                    at += len(head) + len(body) + len(END)
                texts.append("".join(parts))
                spans.append(masked)
            yield batch.assign(formatted=texts, loss_spans=spans)

    return grouped.mapInPandas(build, FORMATTED)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations: turns and trained text.

    Returns ``tree_id, n_turns, turns_sha256`` (role, line feed, text and line
    feed of each turn), ``loss_chars, loss_sha256`` (the unescaped text inside
    ``loss_spans``) and ``formatted_chars``.
    """

    def read_back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for tree_id, text, spans in zip(batch["tree_id"], batch["formatted"], batch["loss_spans"], strict=True):
                turns = parse_conversation(text)
                trained = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
                said = "".join(f"{role}\n{body}\n" for role, body in turns)
                rows.append((tree_id, len(turns), _sha256(said), len(trained), _sha256(trained), len(text)))
            yield pd.DataFrame(rows, columns=["tree_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select("tree_id", "formatted", "loss_spans").mapInPandas(
        read_back, "tree_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
