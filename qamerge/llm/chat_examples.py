"""Chat formatting: one training example for every assistant turn.

An example holds all turns up to and including one assistant reply; only that
reply is trainable.  Control strings inside texts are escaped reversibly, so a
text can neither close its turn nor open another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
#: What follows the first character ("<" or "[") of each control string of common chat templates.
_CONTROL = r"(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Put a backslash after the first character of every control string."""
    return F.regexp_replace(text, F.lit(r"([<\[])(\\*)" + _CONTROL), F.lit(r"$1\\$2$3"))


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, F.lit(r"([<\[])\\(\\*)" + _CONTROL), F.lit("$1$2$3"))


def prefix_examples(conversations: DataFrame) -> DataFrame:
    """Explode every assistant turn into its own example.

    ``conversations`` has (conv_id, turn, role, text), one row per turn; more
    columns are ignored.  Returns (conv_id, example, text, loss_start,
    loss_chars): ``example`` is the 1-based position of the last turn held,
    and the loss mask covers ``loss_chars`` code points from the 0-based
    ``loss_start``.  Null roles and texts are empty; turns with equal numbers
    are ordered by role and text.  A conversation that does not end with an
    assistant turn also yields its full text with nothing trainable, so no
    turn is lost.
    """
    turn = F.struct(F.col("turn").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    head = lambda t: F.concat(F.lit(TURN_START), F.url_encode(t["role"]), F.lit("\n"))
    whole = (conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
             .select("conv_id", F.size("turns").alias("n"),
                     F.transform("turns", lambda t: F.struct(
                         t["role"].alias("role"), head(t).alias("head"), escape(t["text"]).alias("body"))).alias("t")))
    parts = whole.select("conv_id", "n", "t", F.posexplode("t").alias("before", "last"))
    parts = parts.where((F.col("last.role") == "assistant") | (F.col("before") + 1 == F.col("n")))
    context = F.array_join(F.transform(F.slice("t", F.lit(1), F.col("before")),
                                       lambda t: F.concat(t["head"], t["body"], F.lit(TURN_END))), "")
    trainable = F.col("last.role") == "assistant"
    return (parts.withColumn("context", F.concat(context, "last.head"))
            .select("conv_id", (F.col("before") + 1).alias("example"),
                    F.concat("context", "last.body", F.lit(TURN_END)).alias("text"),
                    F.char_length("context").alias("loss_start"),
                    F.when(trainable, F.char_length("last.body")).otherwise(0).alias("loss_chars")))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Read conversations back from their examples: one row of digests per conversation.

    Columns: conv_id, n_turns, turns_sha256 (role, line feed, text, line feed
    for each turn), loss_chars and loss_sha256 (all trainable text, unescaped,
    in order) and formatted_chars (code points of all examples).
    """
    reply = unescape(F.substring(F.col("text"), F.col("loss_start") + 1, F.col("loss_chars")))
    read = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("longest"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", reply.alias("reply")))),
                                 lambda r: r["reply"]), "").alias("loss"),
        F.sum(F.char_length("text")).alias("formatted_chars"))
    turns = F.split("longest", r"<\|im_end\|>\n", -1)
    turns = F.slice(turns, F.lit(1), F.size(turns) - 1)
    body = lambda t: F.substring(t, F.lit(len(TURN_START) + 1), F.char_length(t))
    role = lambda t: F.substring_index(body(t), "\n", 1)
    text = lambda t: F.substring(body(t), F.char_length(role(t)) + 2, F.char_length(t))
    told = F.transform(turns, lambda t: F.concat(F.url_decode(role(t)), F.lit("\n"), unescape(text(t)), F.lit("\n")))
    return read.select("conv_id", F.size(turns).cast("long").alias("n_turns"),
                       F.sha2(F.array_join(told, ""), 256).alias("turns_sha256"),
                       F.char_length("loss").cast("long").alias("loss_chars"),
                       F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
