"""Chat formatting: rebuild conversations from their event logs and render them as training text.

A log has one row per event: a ``delta`` adds text to a message, an ``edit``
replaces what it held, a ``regenerate`` throws it away to start anew.  Events
are folded per message first, so a long conversation is worked on in parallel
and only its finished messages meet.

The template is ``<turn>ROLE#TEXT</turn>`` and a line feed per message.  The
characters ``\\``, ``<`` and ``#`` inside roles and texts are escaped as
``\\b``, ``\\l`` and ``\\h``, so no text can hold a control string and the
original is always restored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, ROLE_END, TURN_END = "<turn>", "#", "</turn>\n"
ESCAPES = (("\\", "\\b"), ("<", "\\l"), ("#", "\\h"))


def escape(text: Column) -> Column:
    for plain, coded in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(coded))
    return text


def unescape(text: Column) -> Column:
    for plain, coded in reversed(ESCAPES):
        text = F.replace(text, F.lit(coded), F.lit(plain))
    return text


def fold_events(log: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One row (conversation, message, role, text) per message of an event log.

    ``log`` has the conversation id, message, seq, role, kind and text.
    Events count in the order of seq, ties by kind and text.  The role is the
    last one that is not null, else empty.  Null texts are empty, unknown
    kinds add text.  An event that was delivered twice, equal in all columns,
    counts once.
    """
    text, kind = F.coalesce("text", F.lit("")), F.coalesce("kind", F.lit("delta"))
    event = F.struct("seq", kind.alias("kind"), F.when(kind == "regenerate", "").otherwise(text).alias("text"), "role")
    messages = (
        log.select(F.col(f"`{conversation}`").alias("conversation"), "message", event.alias("event"))
        .groupBy("conversation", "message")
        .agg(
            F.array_sort(F.collect_set("event")).alias("events"),
            F.max(F.when(F.col("event.kind").isin("edit", "regenerate"), F.col("event"))).alias("reset"),
            F.max(F.when(F.col("event.role").isNotNull(), F.col("event"))).alias("speaker"),
        )
    )
    live = F.filter("events", lambda e: F.col("reset").isNull() | (e >= F.col("reset")))
    return messages.select(
        "conversation",
        "message",
        F.coalesce("speaker.role", F.lit("")).alias("role"),
        F.array_join(F.transform(live, lambda e: e["text"]), "").alias("text"),
    )


def format_chats(log: DataFrame, conversation: str = "conv_id", learn_role: str = "assistant") -> DataFrame:
    """One row (conversation id, segments) per conversation of an event log.

    ``segments`` is the training text in pieces, each with ``learn`` telling
    whether the loss counts it: the escaped texts of ``learn_role`` and
    nothing else.  ``formatted`` joins them.  Messages stand in the order of
    their number, null first.  An empty log gives no rows; see
    ``fold_events`` for null and repeated events.
    """
    head = F.concat(F.lit(TURN_START), escape(F.col("role")), F.lit(ROLE_END))
    messages = fold_events(log, conversation).select(
        "conversation",
        F.struct(
            "message", head.alias("head"), escape(F.col("text")).alias("body"), (F.col("role") == learn_role).alias("learn")
        ).alias("m"),
    )
    pieces = F.transform(
        F.array_sort(F.collect_list("m")),
        lambda m: F.array(
            F.struct(m["head"].alias("text"), F.lit(False).alias("learn")),
            F.struct(m["body"].alias("text"), m["learn"].alias("learn")),
            F.struct(F.lit(TURN_END).alias("text"), F.lit(False).alias("learn")),
        ),
    )
    rendered = messages.groupBy("conversation").agg(F.flatten(pieces).alias("segments"))
    return rendered.withColumnRenamed("conversation", conversation)


def formatted(segments: str = "segments") -> Column:
    """The whole training text of a formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def parse_turns(text: Column) -> Column:
    """The turns of a formatted text as an array of (role, text), read back from its template."""
    turns = F.split(text, TURN_END)
    return F.transform(
        F.slice(turns, 1, F.size(turns) - 1),
        lambda t: F.struct(
            unescape(F.substring_index(F.substring(t, len(TURN_START) + 1, 2**31 - 1), ROLE_END, 1)).alias("role"),
            unescape(F.substring_index(t, ROLE_END, -1)).alias("text"),
        ),
    )


def learned_text(segments: str = "segments") -> Column:
    """All text that the loss counts, unescaped."""
    learned = F.filter(segments, lambda s: s["learn"])
    return F.array_join(F.transform(learned, lambda s: unescape(s["text"])), "")


def chat_digest(chats: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Counts and SHA-256 digests of formatted conversations, read back from their text and loss mask."""
    read = chats.select(
        conversation, formatted().alias("text"), learned_text().alias("learned")
    ).withColumn("turns", parse_turns(F.col("text")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        conversation,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
