"""Reply trees as training conversations: one per path from the root to a leaf.

Messages name the message that they answer.  Paths are found by self-joins that
double their reach: when every message knows its 2^k-th ancestor, the first 2^k
messages of all paths give the next 2^k in one join.  A path of a thousand
messages takes ten joins.  Texts join the paths only at the end.

The branches of a tree are ranked by the mean score of their messages, and each
chosen branch becomes one conversation.  Marks separate its turns; control strings
inside roles and texts are escaped, and ``unescape`` restores them exactly.

Odd rows have defined results.  A null role or text is empty and a null score
counts 0.  A message whose parent is null or itself starts a tree; so do answers
to a missing message, together.  Rows with the same id stay side by side in one
turn position, ordered by role and text, and answer the smallest parent named.
Rows without an id are left out.  Replies that form a circle raise an error.
Everything is written in DataFrame functions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tagtide.session import ensure_checkpoint_dir

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

# Strings that common chat templates and tokenizers treat as control tokens.
CONTROL = (START, MIDDLE, END, "<|endoftext|>", "<|system|>", "<|user|>", "<|assistant|>", "<s>", "</s>", "[INST]",
           "[/INST]")

# Roles whose texts are learned from.
LEARNED = ("assistant",)


def _opening(slashes: str) -> str:
    """Matches the first character of a control string with ``slashes`` behind that character."""
    groups = []
    for first in sorted({c[0] for c in CONTROL}):
        rests = "|".join(re.escape(c[1:]) for c in CONTROL if c[0] == first)
        groups.append(f"{re.escape(first)}(?={slashes}(?:{rests}))")
    return "(" + "|".join(groups) + ")"


def escape(text: Column) -> Column:
    """Put one more backslash behind the first character of every control string.

    Control strings that hold backslashes there already get one more too, which
    makes the step reversible.  All other text stays as it is.
    """
    return _where_needed(text, F.regexp_replace(text, F.lit(_opening(r"\\*")), F.lit(r"$1\\")))


def unescape(text: Column) -> Column:
    return _where_needed(text, F.regexp_replace(text, F.lit(_opening(r"\\+") + r"\\"), F.lit("$1")))


def _where_needed(text: Column, changed: Column) -> Column:
    """Most texts hold no character that begins a control string and need no search by pattern."""
    found = F.lit(False)
    for first in sorted({c[0] for c in CONTROL}):
        found = found | F.contains(text, F.lit(first))
    return F.when(found, changed).otherwise(text)


def reply_paths(replies: DataFrame) -> DataFrame:
    """(leaf, message_id, height) for every message on every path; the leaf has height 0.

    ``replies`` has ``message_id`` and ``parent_id``.  A parent that is missing
    from the table still stands at the top of its paths.
    """
    ensure_checkpoint_dir(replies.sparkSession)
    links = (replies.where(F.col("message_id").isNotNull()).groupBy("message_id")
             .agg(F.min(F.when(F.col("parent_id") != F.col("message_id"), F.col("parent_id"))).alias("up"))).checkpoint()
    total = links.count()
    jumps = links.where(F.col("up").isNotNull())
    answered = jumps.select(F.col("up").alias("message_id")).distinct()
    paths = links.join(answered, "message_id", "left_anti").select(
        F.col("message_id").alias("leaf"), "message_id", F.lit(0).cast("bigint").alias("height"))
    reach = 1
    while not jumps.isEmpty():
        if reach > total:
            raise ValueError("some messages answer each other in a circle")
        further = paths.join(jumps, "message_id").select(
            "leaf", F.col("up").alias("message_id"), (F.col("height") + reach).alias("height"))
        paths = paths.unionByName(further).checkpoint()
        above = jumps.select(F.col("message_id").alias("up"), F.col("up").alias("next"))
        jumps = jumps.join(above, "up").select("message_id", F.col("next").alias("up")).checkpoint()
        reach *= 2
    return paths


def branches(messages: DataFrame, paths: DataFrame) -> DataFrame:
    """(leaf, tree, score, rank) of every path; ``tree`` is the message at its top.

    Scores are added up as decimals, so that ranks don't depend on the order of
    rows.  Ties go to the smaller leaf.
    """
    score = F.coalesce(F.expr("try_cast(score AS decimal(20, 6))"), F.lit(0).cast("decimal(20, 6)"))
    scores = messages.select("message_id", score.alias("score"))
    top = F.max(F.struct("height", "message_id"))
    tops = paths.groupBy("leaf").agg(top["message_id"].alias("tree"))
    means = paths.join(scores, "message_id").groupBy("leaf").agg(F.avg("score").cast("double").alias("score"))
    place = Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")
    return tops.join(means, "leaf").withColumn("rank", F.row_number().over(place))


def conversations(messages: DataFrame, replies: DataFrame, best: int | None = None) -> DataFrame:
    """(tree, leaf, score, rank, segments) for the ``best`` branches of each tree, or for all.

    ``messages`` has ``message_id, role, text, score`` and ``replies`` has
    ``message_id, parent_id``; one table may serve as both.  The conversation is
    the text of its ``segments`` in a row; a segment's ``label`` tells whether a
    model learns from it.
    """
    paths = reply_paths(replies)
    chosen = branches(messages, paths)
    if best is not None:
        chosen = chosen.where(F.col("rank") <= best)
        paths = paths.join(chosen.select("leaf"), "leaf", "left_semi")
    empty = F.lit("")
    turn = F.struct((-F.col("height")).alias("place"), F.coalesce("role", empty).alias("role"),
                    F.coalesce("text", empty).alias("text"))
    turns = (paths.join(messages.select("message_id", "role", "text"), "message_id").groupBy("leaf")
             .agg(F.array_sort(F.collect_list(turn)).alias("turns")))
    return turns.join(chosen, "leaf").select("tree", "leaf", "score", "rank", segments("turns").alias("segments"))


def segments(turns: str) -> Column:
    """An array of (label, text) pieces for an array of turns with ``role`` and ``text``."""
    def piece(label: Column, text: Column) -> Column:
        return F.struct(label.alias("label"), text.alias("text"))

    def pieces(turn: Column) -> Column:
        head = F.concat(F.lit(START), escape(turn["role"]), F.lit(MIDDLE))
        return F.array(piece(F.lit(False), head), piece(turn["role"].isin(*LEARNED), escape(turn["text"])),
                       piece(F.lit(False), F.lit(END)))

    return F.flatten(F.transform(turns, pieces))


def formatted(pieces: str = "segments") -> Column:
    """The conversation as one text."""
    return F.array_join(F.transform(pieces, lambda s: s["text"]), "")


def learned_text(pieces: str = "segments") -> Column:
    """Everything that a model learns from, unescaped, with nothing between."""
    return F.array_join(F.transform(F.filter(pieces, lambda s: s["label"]), lambda s: unescape(s["text"])), "")


def read_turns(conversation: Column) -> Column:
    """The (role, text) turns of a formatted conversation; the reverse of formatting."""
    def turn(part: Column) -> Column:
        halves = F.split(part, re.escape(MIDDLE), 2)
        return F.struct(unescape(halves[0]).alias("role"), unescape(F.replace(halves[1], F.lit(END))).alias("text"))

    parts = F.split(conversation, re.escape(START))
    return F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def replies_in_order(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Messages and replies in which every turn of a conversation answers the one before it.

    ``turns`` has ``conv_id, turn, role, text``.  Rows without a turn number come
    last, and rows of the same turn follow each other by a hash of role and text.
    """
    key = F.struct("conv_id", F.col("turn").isNull().alias("unnumbered"), "turn", F.xxhash64("role", "text").alias("hash"))
    messages = turns.select(key.alias("message_id"), "role", "text", F.lit(0).alias("score"))
    before = F.lag("message_id").over(Window.partitionBy("message_id.conv_id").orderBy("message_id"))
    replies = messages.select("message_id").distinct().select("message_id", before.alias("parent_id"))
    return messages, replies
