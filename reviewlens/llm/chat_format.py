"""Chat formatting of reply trees, one conversation for each chosen path.

Messages name the message they reply to. Every path from a root to a message
without replies is a branch; branches of a tree are ranked by their mean score.
Paths are found by self-joins of the reply table, whose steps double each time,
so a tree of depth n takes about log2(n) joins.

A turn is written as ``### role``, a line feed, the text, ``</turn>`` and a line
feed. Inside roles and texts, a backslash becomes two, ``###`` becomes ``\\h``,
``</turn>`` becomes ``\\e``, and in roles a line feed becomes ``\\n``, so no text
can pose as a mark, and reading gives it back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.components import stored

START, END = "### ", "</turn>\n"
_ESCAPES = {"###": "\\h", "</turn>": "\\e"}


def escape(text: Column, line: bool = False) -> Column:
    """``text`` without marks; with ``line`` also without line feeds."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for mark, code in (_ESCAPES | ({"\n": "\\n"} if line else {})).items():
        text = F.replace(text, F.lit(mark), F.lit(code))
    return text


def unescape(text: Column, line: bool = False) -> Column:
    """What ``escape`` was given."""
    def part(x: Column) -> Column:
        for mark, code in (_ESCAPES | ({"\n": "\\n"} if line else {})).items():
            x = F.replace(x, F.lit(code), F.lit(mark))
        return x
    return F.array_join(F.transform(F.split(text, r"\\\\", -1), part), "\\")


def _tree_key() -> Column:
    """tree_id inside a struct, which equals another one if both hold null, so joins keep such rows."""
    return F.struct(F.col("tree_id").alias("id")).alias("tree_id")


def reply_paths(messages: DataFrame) -> DataFrame:
    """(tree_id, leaf, message_id, depth) for each message on the path from each
    leaf up to its root; depth counts from the leaf.

    A message whose parent is null, itself or missing from its tree is a root.
    Messages with a null tree_id form a tree of their own. Replies in a circle
    raise an error.
    """
    nodes = messages.select(_tree_key(), "message_id", "parent_id")
    known = nodes.select("tree_id", F.col("message_id").alias("parent_id"))
    ups = stored(nodes.where("parent_id <> message_id").join(known, ["tree_id", "parent_id"], "left_semi")
                 .select("tree_id", "message_id", F.col("parent_id").alias("up")), "replies")
    paths = nodes.join(ups.select("tree_id", F.col("up").alias("message_id")), ["tree_id", "message_id"], "left_anti") \
        .select("tree_id", F.col("message_id").alias("leaf"), "message_id", F.lit(0).cast("long").alias("depth"))
    step, most = 1, ups.count()
    while not ups.isEmpty():
        if step > most:
            raise ValueError("messages reply to each other in a circle")
        paths = stored(paths.unionByName(paths.join(ups, ["tree_id", "message_id"])
                                         .select("tree_id", "leaf", F.col("up").alias("message_id"), (F.col("depth") + step).alias("depth"))), "paths")
        ups = stored(ups.join(ups.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("next")), ["tree_id", "up"])
                     .select("tree_id", "message_id", F.col("next").alias("up")), "replies")
        step *= 2
    return paths.withColumn("tree_id", F.col("tree_id.id"))


def format_conversations(messages: DataFrame, branches: int = 1, learn_role: str = "assistant") -> DataFrame:
    """(tree_id, leaf, branch, text, loss) of the ``branches`` best paths of each tree.

    ``messages`` holds tree_id, message_id (unique in its tree), parent_id, role,
    text and score; null roles and texts count as empty, null scores as 0, and
    messages with a null tree_id form a tree of their own. Ties
    between branches go to the smaller leaf. loss lists (start, length) in code
    points of the texts of ``learn_role``, the only parts that a model learns
    from; it covers no mark.
    """
    messages = messages.withColumn("tree_id", _tree_key())
    paths = reply_paths(messages)
    scores = paths.join(messages.select("tree_id", "message_id", F.coalesce("score", F.lit(0.0)).alias("score")), ["tree_id", "message_id"]) \
        .groupBy("tree_id", "leaf").agg(F.avg("score").alias("score"))
    place = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf"))
    chosen = scores.withColumn("branch", place).where(F.col("branch") <= branches).drop("score")
    turn = F.struct((-F.col("depth")).alias("place"), (F.coalesce("role", F.lit("")) == learn_role).alias("learn"),
                    F.concat(F.lit(START), escape(F.coalesce("role", F.lit("")), line=True), F.lit("\n")).alias("head"),
                    escape(F.coalesce("text", F.lit(""))).alias("body"))
    turns = paths.join(chosen, ["tree_id", "leaf"]).join(messages.select("tree_id", "message_id", "role", "text"), ["tree_id", "message_id"]) \
        .groupBy("tree_id", "leaf", "branch").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("loss"))

    def add(state: Column, t: Column) -> Column:
        start, size = state["at"] + F.length(t["head"]), F.length(t["body"])
        span = F.array(F.struct(start.alias("start"), size.alias("length")))
        return F.struct((start + size + len(END)).alias("at"), F.when(t["learn"], F.concat(state["loss"], span)).otherwise(state["loss"]).alias("loss"))

    return turns.select(F.col("tree_id.id").alias("tree_id"), "leaf", "branch",
                        F.concat(F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"])), END), F.lit(END)).alias("text"),
                        F.aggregate("turns", empty, add)["loss"].alias("loss"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Add turns (role, text) and learned (the texts under the loss mask), both
    read from the formatted text."""
    def turn(x: Column) -> Column:
        cut = F.instr(x, "\n")
        return F.struct(unescape(F.substring(x, F.lit(len(START) + 1), cut - len(START) - 1), line=True).alias("role"),
                        unescape(F.substring(x, cut + 1, F.length(x))).alias("text"))

    whole = F.split("text", END, -1)
    return formatted.withColumn("turns", F.transform(F.slice(whole, 1, F.size(whole) - 1), turn)) \
        .withColumn("learned", F.transform("loss", lambda s: unescape(F.substring(F.col("text"), s["start"] + 1, s["length"]))))


def linear_messages(conversations: DataFrame) -> DataFrame:
    """Messages of flat conversations (conv_id, turn, role, text): each row replies
    to the one before it. Rows of one turn are ordered by role and text."""
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text"))
    return conversations.select(F.col("conv_id").alias("tree_id"), place.cast("long").alias("message_id"), "role", "text") \
        .withColumn("parent_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1)).withColumn("score", F.lit(0.0))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format flat conversations, read them back and return what was read: conv_id,
    n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars."""
    read = read_conversations(format_conversations(stored(linear_messages(conversations), "messages")))
    learned = F.array_join("learned", "")
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(F.col("tree_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                       F.length("text").cast("long").alias("formatted_chars"))
