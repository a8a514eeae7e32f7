"""Dialogues of several speakers as training examples for each of them.

For every participant the whole dialogue is rendered anew: that speaker is the assistant,
whose words are learned, and the others are users who are called by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What opens and closes a header or an end mark, with the backslashes that escape it.
_OPEN, _CLOSE = r"<(\\*)\|", r"\|(\\*)>"


def escape_marks(text: Column) -> Column:
    """The text with a backslash in each ``<|`` and ``|>``, so that it can hold no mark of its own."""
    return F.regexp_replace(F.regexp_replace(text, _OPEN, r"<\\$1|"), _CLOSE, r"|\\$1>")


def restore_marks(text: Column) -> Column:
    """The text as it was before :func:`escape_marks`."""
    return F.regexp_replace(F.regexp_replace(text, r"\|\\(\\*)>", r"|$1>"), r"<\\(\\*)\|", r"<$1|")


#: Instructions belong to no participant and stay as they are in every rendering.
SYSTEM = "system"


def rotate_perspectives(
    conversations: DataFrame,
    conversation_column: str = "conv_id",
    turn_column: str = "turn",
    speaker_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """One row per participant and message: the dialogue as that participant learns it.

    Columns: the conversation, ``perspective`` (the participant who is the assistant), the
    turn, ``role`` (system, assistant or user), ``name`` (of a user, else null), ``rendered``
    and ``learn_from`` / ``learn_to``, the characters of ``rendered`` that count for the
    loss (both 0 if none do).  The renderings of a perspective in the order of turns are the
    example; messages stay rows, so a dialogue may be of any length.  Texts and names are
    escaped, so no message can forge a turn; ``restore_marks`` gives a speaker's own words.

    A message without a speaker is by the participant ``unknown``, one without text is empty,
    and one without a conversation is left out.  Repeated rows are repeated messages.  A
    conversation of nothing but system messages has no participant and no example.
    """
    messages = conversations.select(
        F.col(conversation_column).alias("conversation"),
        F.col(turn_column).alias("turn"),
        F.coalesce(F.col(speaker_column).cast("string"), F.lit("unknown")).alias("speaker"),
        escape_marks(F.coalesce(F.col(text_column).cast("string"), F.lit(""))).alias("text"),
    ).where("conversation is not null")
    participants = messages.where(F.col("speaker") != SYSTEM).select("conversation", F.col("speaker").alias("perspective")).distinct()
    own = F.col("speaker") == F.col("perspective")
    role = F.when(F.col("speaker") == SYSTEM, SYSTEM).when(own, "assistant").otherwise("user")
    name = F.when(F.col("role") == "user", F.col("speaker"))
    header = F.concat(F.lit("<|"), F.col("role"), F.coalesce(F.concat(F.lit(" name="), escape_marks(F.col("name"))), F.lit("")), F.lit("|>\n"))
    learn = F.col("role") == "assistant"
    return (
        messages.join(participants, "conversation")
        .withColumn("role", role)
        .withColumn("name", name)
        .withColumn("header", header)
        .select(
            F.col("conversation").alias(conversation_column),
            "perspective",
            F.col("turn").alias(turn_column),
            "role",
            "name",
            F.concat("header", "text", F.lit("<|end|>\n")).alias("rendered"),
            F.when(learn, F.length("header")).otherwise(0).alias("learn_from"),
            # The end mark is learned too.
            F.when(learn, F.length("header") + F.length("text") + F.length(F.lit("<|end|>"))).otherwise(0).alias("learn_to"),
        )
    )
