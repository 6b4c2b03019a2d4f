"""Training conversations from reply trees: one formatted text for each chosen root-to-leaf path.

Messages form trees through their parent ids.  Self-joins that double the known
part of every path score the root-to-leaf paths in as many rounds as the
logarithm of the deepest thread; a message carries one ancestor and a score, never
its whole path.  Only the best-scored paths of each tree are then expanded over the
stored ancestors, joined with the texts and formatted.

The template wraps each turn as ``<s>role\\ntext</s>\\n``.  Control strings inside a text
get a backslash after their bracket (one more if there are some already), so no text
can open or close a turn and :func:`read_turns` restores every text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.stored import stored

TURN_START, TURN_END = "<s>", "</s>\n"

# What follows the bracket in <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>> and <|...|>.
_CONTROL = r"(?=/?(?:s>|INST\]|SYS>|\|))"


def escape_controls(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*+)" + _CONTROL, r"$1\\$2")


def unescape_controls(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*+)" + _CONTROL, "$1$2")


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(escape_controls(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _unescape_role(role: Column) -> Column:
    return unescape_controls(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def thread_turns(conversations: DataFrame) -> DataFrame:
    """Rows of (conv_id, turn, role, text) as messages, each replying to the turn before it.

    Rows with equal turns follow each other by role and text; null turns come first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    position = F.row_number().over(order).cast("long")
    return conversations.select(
        F.col("conv_id").alias("tree_id"), position.alias("message_id"), "role", "text"
    ).select(
        "tree_id", "message_id",
        F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"),
        "role", "text", F.lit(0.0).alias("score"),
    )


def scored_leaves(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """The leaves of all trees with the score of their path, and each message's ancestors 1, 2, 4, ... steps above.

    Leaves: tree_id, leaf_id, score (sum over the path from the root; null scores count as 0).
    A message whose parent is missing is a root.  Messages that reply to each other in a
    circle, and those below them, have no root and no path.
    """
    links = messages.select("tree_id", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("score"))
    parents = links.where("parent_id IS NOT NULL").select("tree_id", F.col("parent_id").alias("message_id")).distinct()
    replied = parents.withColumn("replied", F.lit(True))
    known = stored(
        links.join(replied, ["tree_id", "message_id"], "left").select(
            "tree_id", "message_id", F.col("parent_id").alias("next_id"), "score", F.col("replied").isNull().alias("is_leaf"),
        )
    )
    # Only messages whose score doesn't reach up to a root yet take part in the next round.
    complete, growing = known.where("next_id IS NULL"), known.where("next_id IS NOT NULL")
    ancestors: list[DataFrame] = []
    before, left = None, growing.count()
    # A round in which no message reaches its root leaves only circles.
    while left and left != before:
        ancestors.append(growing.select("tree_id", "message_id", "next_id"))
        above = complete.union(growing).select(
            "tree_id", F.col("message_id").alias("next_id"), F.col("next_id").alias("above_next"), F.col("score").alias("above_score"),
        )
        grown = stored(
            growing.join(above, ["tree_id", "next_id"], "left").select(
                "tree_id", "message_id", F.col("above_next").alias("next_id"),
                (F.col("score") + F.coalesce("above_score", F.lit(0.0))).alias("score"), "is_leaf",
            )
        )
        complete = complete.union(grown.where("next_id IS NULL"))
        growing = grown.where("next_id IS NOT NULL")
        before, left = left, growing.count()
    return complete.where("is_leaf").select("tree_id", F.col("message_id").alias("leaf_id"), "score"), ancestors


def path_messages(leaves: DataFrame, ancestors: list[DataFrame]) -> DataFrame:
    """``leaves`` with a row for every message_id on their paths, and ``position``, which rises from the root to 0.

    The longest steps are taken first, so each ancestor is reached once, as the sum of different powers of two.
    """
    steps = leaves.select("*", F.col("leaf_id").alias("message_id"), F.lit(0).cast("long").alias("position"))
    for power in reversed(range(len(ancestors))):
        here = F.struct("message_id", "position")
        above = F.struct(F.col("next_id").alias("message_id"), (F.col("position") - 2**power).alias("position"))
        reached = F.when(F.col("next_id").isNull(), F.array(here)).otherwise(F.array(here, above))
        steps = steps.join(ancestors[power], ["tree_id", "message_id"], "left").select(*leaves.columns, F.inline(reached))
    return steps


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best-scored paths of every tree as text: tree_id, leaf_id, branch, formatted, loss_spans.

    ``messages``: tree_id, message_id and parent_id (long), role, text, score; message ids are
    unique in their tree.  ``branch`` ranks from 1; equal scores rank by leaf_id.  Null roles
    and texts are empty.  ``loss_spans`` are the (start, length) in code points of the
    assistant texts in ``formatted``, the part a model is trained to produce.
    """
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf_id"))
    leaves, ancestors = scored_leaves(messages)
    chosen = leaves.withColumn("branch", rank).where(F.col("branch") <= branches).select("tree_id", "leaf_id", "branch")
    steps = path_messages(chosen, ancestors)
    turns = steps.join(messages.select("tree_id", "message_id", "role", "text"), ["tree_id", "message_id"]).select(
        "tree_id", "leaf_id", "branch", "position",
        (F.coalesce("role", F.lit("")) == "assistant").alias("trained"),
        F.concat(F.lit(TURN_START), _escape_role(F.coalesce("role", F.lit(""))), F.lit("\n")).alias("head"),
        escape_controls(F.coalesce("text", F.lit(""))).alias("body"),
    )
    so_far = Window.partitionBy("tree_id", "leaf_id", "branch").orderBy("position").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    length = F.char_length("head") + F.char_length("body") + F.lit(len(TURN_END))
    placed = turns.withColumn("end", F.sum(length).over(so_far) - F.lit(len(TURN_END)))
    turn = F.struct(
        "position", F.concat("head", "body", F.lit(TURN_END)).alias("piece"), "trained",
        F.struct((F.col("end") - F.char_length("body")).alias("start"), F.char_length("body").cast("long").alias("length")).alias("span"),
    )
    ordered = placed.groupBy("tree_id", "leaf_id", "branch").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return ordered.select(
        "tree_id", "leaf_id", "branch",
        F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["trained"]), lambda t: t["span"]).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text), as they were before formatting."""
    pieces = F.filter(F.split(formatted, TURN_END), lambda piece: piece != "")
    whole = rf"(?s)\A{TURN_START}([^\n]*+)\n(.*+)\z"
    return F.transform(pieces, lambda piece: F.struct(
        _unescape_role(F.regexp_extract(piece, whole, 1)).alias("role"),
        unescape_controls(F.regexp_extract(piece, whole, 2)).alias("text"),
    ))


def read_trained_texts(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, as they were before formatting."""
    return F.transform(loss_spans, lambda span: unescape_controls(
        F.substring(formatted, span["start"] + 1, span["length"])
    ))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Each conversation formatted and read back: lengths and digests of its turns and trained texts.

    ``turns_sha256`` covers role, newline, text, newline of every turn; ``loss_sha256``
    the texts under the loss mask.
    """
    formatted = format_conversations(thread_turns(conversations))
    turns = read_turns(F.col("formatted"))
    told = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join(read_trained_texts(F.col("formatted"), F.col("loss_spans")), "")
    return formatted.select(
        F.col("tree_id").alias("conv_id"),
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.char_length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
