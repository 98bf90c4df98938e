"""Turn conversations into training examples by prefix-target expansion.

Every assistant turn becomes an example of its own: all preceding turns are the
context and only that reply is trainable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
LINE_FEED_IN_ROLE = "<|nl|>"
REPLY_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Put a backslash into every ``<|``, so that no text holds a control string; ``unescape`` takes it out."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def chat_examples(df: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                  text: str = "text") -> DataFrame:
    """One example per assistant turn, from a table with one row per turn.

    Returns the key, ``reply`` (the trainable turn's position from 0), ``example``
    (the formatted turns up to the reply), ``loss_start`` and ``loss_end`` (the
    trainable characters) and ``is_whole`` (it holds the whole conversation).
    Turns go by their number, ties by role and text; a null role or text counts
    as empty; repeated rows are turns of their own.  Turns after the last reply
    would appear in no example, so such a conversation gets one more example,
    whole and without a reply or trainable characters.  An example holds its
    whole context, hence a conversation's examples grow with the square of its
    turns.
    """
    clean = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                     F.coalesce(text, F.lit("")).alias("text"))
    turns = df.groupBy(F.col(key).alias("key")).agg(F.sort_array(F.collect_list(clean)).alias("turns"))

    def formatted(t: Column) -> Column:
        head = F.concat(F.lit(TURN_START), F.replace(escape(t["role"]), F.lit("\n"), F.lit(LINE_FEED_IN_ROLE)),
                        F.lit("\n"))
        return F.struct(F.concat(head, escape(t["text"]), F.lit(TURN_END)).alias("part"),
                        (t["role"] == REPLY_ROLE).alias("is_reply"))

    turns = turns.select("key", F.transform("turns", formatted).alias("turns"))
    targets = turns.select("key", F.col("turns.part").alias("parts"), F.posexplode("turns.is_reply"))
    is_last = F.col("pos") == F.size("parts") - 1
    examples = targets.where(F.col("col") | is_last).select(
        "key", F.when(F.col("col"), F.col("pos").cast("long")).alias("reply"), is_last.alias("is_whole"),
        F.array_join(F.slice("parts", F.lit(1), F.col("pos") + 1), "").alias("example"),
        F.length(F.element_at("parts", F.col("pos") + 1)).alias("last"))
    head = len(TURN_START + REPLY_ROLE + "\n")
    end = F.when(F.col("reply").isNotNull(), (F.length("example") - len(TURN_END)).cast("long"))
    return examples.select(F.col("key").alias(key), "reply", "example",
                           (end - (F.col("last") - len(TURN_END) - head)).alias("loss_start"),
                           end.alias("loss_end"), "is_whole")


def read_turns(example: Column) -> Column:
    """The (role, text) turns that a formatted example holds."""
    parts = F.split(example, r"<\|im_end\|>\n", -1)

    def turn(part: Column) -> Column:
        body = F.substr(part, F.lit(len(TURN_START) + 1))
        at = F.instr(body, "\n")
        role = F.replace(F.substr(body, F.lit(1), at - 1), F.lit(LINE_FEED_IN_ROLE), F.lit("\n"))
        return F.struct(unescape(role).alias("role"), unescape(F.substr(body, at + 1)).alias("text"))

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def conversation_digests(examples: DataFrame, key: str = "conv_id") -> DataFrame:
    """Read each conversation back from its examples and digest its turns and trainable text."""
    loss = F.substr("example", (F.col("loss_start") + 1).cast("int"),
                    (F.col("loss_end") - F.col("loss_start")).cast("int"))
    turns = F.when(F.col("is_whole"), read_turns(F.col("example")))
    text = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = examples.select(key, "reply", F.coalesce(unescape(loss), F.lit("")).alias("loss"),
                           F.length("example").alias("chars"), F.size(turns).alias("n"),
                           F.when(F.col("is_whole"), F.sha2(text, 256)).alias("sha"), "is_whole")
    whole = lambda c: F.max(F.when(F.col("is_whole"), F.col(c)))
    replies = F.sort_array(F.collect_list(F.struct("reply", "loss")))
    totals = read.groupBy(key).agg(whole("n").cast("long").alias("n_turns"), whole("sha").alias("turns_sha256"),
                                   F.array_join(replies["loss"], "").alias("loss"),
                                   F.sum("chars").alias("formatted_chars"))
    return totals.select(key, "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"),
                         F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
