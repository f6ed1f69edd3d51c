"""Reconstruct conversations from event logs and render them for training, using only built-in DataFrame functions.

A log has the columns ``conv_id``, ``turn``, ``message_id``, ``seq``, ``kind``, ``role`` and ``text``; others are
ignored. The first three identify a message, whose events are applied in ``seq`` order:

==============  ==========================================================
``message``     creates the message with its initial text
``delta``       appends a streamed chunk of text
``edit``        replaces the text
``regenerate``  resets the text for a new attempt, which deltas may follow
``delete``      deletes the message, unless a later event replaces it
==============  ==========================================================

Conversations are split into parts of consecutive turns, so a very large one is distributed across tasks and does not
have to fit in a single row. The text is shuffled once, by conversation and part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import is_broadcastable
from tillroll.sources.scratch import stage

MESSAGE, DELTA, EDIT, REGENERATE, DELETE = KINDS = (
    "message",
    "delta",
    "edit",
    "regenerate",
    "delete",
)
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TURNS_PER_PART = 256

_EVENT_COLUMNS = ("conv_id", "turn", "message_id", "seq", "kind", "role", "text")
_PART_KEY = ("conv_id", "part")
_MESSAGE_KEY = (*_PART_KEY, "is_whole", "turn", "message_id")
_RENDERED_TURN = r"(?s)<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n"


def fold_events(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Reduce a log to its final messages: ``conv_id``, ``part``, ``turn``, ``message_id``, ``role`` and ``text``.

    ``is_whole`` is true when the conversation is known to have a single part.

    Duplicate events are applied once. Events with a null ``seq`` sort first, and ties are broken by kind, role and
    text. Events of a null or unknown kind are ignored. Null text is treated as empty, and a message takes the last
    non-null role among its events, or an empty string. Null ids are valid grouping keys; null turns form their own
    part. Text length is unrestricted, and an empty log produces an empty DataFrame.
    """
    valid = events.filter(F.col("kind").isin(*KINDS)).selectExpr(
        *_EVENT_COLUMNS, f"turn div {int(turns_per_part)} AS part"
    )
    event = F.struct(
        "seq", (F.col("kind") == DELTA).alias("appends"), "kind", "role", "text"
    )
    by_message = (
        _with_single_part_flag(valid).repartition(*_PART_KEY).groupBy(*_MESSAGE_KEY)
    )
    log = F.col("log")
    # Events before the last non-delta event do not affect the final text.
    reset_positions = F.transform(
        log, lambda event, index: F.when(~event["appends"], index + 1)
    )
    effective_events = F.slice(
        log, F.coalesce(F.array_max(reset_positions), F.lit(1)), F.size(log)
    )
    return (
        by_message.agg(F.sort_array(F.collect_set(event)).alias("log"))
        .withColumn("in_effect", effective_events)
        .filter(F.col("in_effect")[0]["kind"] != DELETE)
        .select(
            *_MESSAGE_KEY,
            F.coalesce(
                F.try_element_at(F.array_compact("log.role"), F.lit(-1)), F.lit("")
            ).alias("role"),
            F.array_join("in_effect.text", "").alias("text"),
        )
    )


def render(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Render final messages as ChatML, returning ``formatted`` and ``loss_spans`` per ``conv_id`` and ``part``.

    A turn consists of ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and another newline. Loss spans give
    the ``start`` and ``length``, in code points, of each ``trained_role`` message body. Messages are ordered by turn,
    then role and text. To get a full conversation, concatenate its parts in ascending order, nulls last.
    """
    # The role must fit on one line, so its newlines are percent-encoded.
    role = _apply_replacements(escape(F.col("role")), ("%", "%25"), ("\n", "%0A"))
    header = F.concat(F.lit(TURN_START), role, F.lit("\n"))
    turns = messages.withColumns({"head": header, "body": escape(F.col("text"))})
    rendered = F.concat("head", "body", F.lit(TURN_END))
    window = (
        Window.partitionBy(*_PART_KEY)
        .orderBy("turn", "role", "text")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_offsets = turns.withColumn(
        "start", F.coalesce(F.sum(F.length(rendered)).over(window), F.lit(0))
    )
    span = F.struct(
        (F.col("start") + F.length("head")).cast("int").alias("start"),
        F.length("body").alias("length"),
    )
    return with_offsets.groupBy(*_PART_KEY, "is_whole").agg(
        F.array_join(_collect_ordered(rendered, F.col("start")), "").alias("formatted"),
        F.sort_array(F.collect_list(F.when(F.col("role") == trained_role, span))).alias(
            "loss_spans"
        ),
    )


def summarize(rendered: DataFrame) -> DataFrame:
    """Parse rendered conversations and compute counts and SHA-256 digests for reconciliation with the source.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline; ``loss_sha256`` covers the text in
    the loss spans. Partial digests cannot be merged, so this step requires each conversation to fit in a single row.
    """
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parsed = rendered.withColumn("turns", parse_turns(F.col("formatted"))).withColumns(
        {
            "lines": F.array_join(lines, ""),
            "trained": extract_loss_text(F.col("formatted"), F.col("loss_spans")),
        }
    )

    def compute_digest(text: Column) -> Column:
        """Hash single-part conversations map-side, so only multi-part conversations have their text shuffled."""
        hash_or_text = F.when(F.col("is_whole"), F.sha2(text, 256)).otherwise(text)
        joined = F.array_join(
            _collect_ordered(hash_or_text, F.col("part").isNull(), F.col("part")), ""
        )
        return F.when(F.col("is_whole"), joined).otherwise(F.sha2(joined, 256))

    summaries = parsed.groupBy("conv_id", "is_whole").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        compute_digest(F.col("lines")).alias("turns_sha256"),
        F.sum(F.length("trained")).alias("loss_chars"),
        compute_digest(F.col("trained")).alias("loss_sha256"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )
    return summaries.drop("is_whole")


def parse_turns(formatted: Column) -> Column:
    """Parse rendered text back into the original ``role`` and ``text`` of each turn."""

    def decode_turn(role: Column, text: Column) -> Column:
        decoded_role = _apply_replacements(role, ("%0A", "\n"), ("%25", "%"))
        return F.struct(
            unescape(decoded_role).alias("role"), unescape(text).alias("text")
        )

    return F.zip_with(
        *(
            F.regexp_extract_all(formatted, F.lit(_RENDERED_TURN), group)
            for group in (1, 2)
        ),
        decode_turn,
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Unescape the text in each loss span and concatenate it without separators."""
    texts = F.transform(
        loss_spans,
        lambda span: unescape(
            F.substring(formatted, span["start"] + 1, span["length"])
        ),
    )
    return F.array_join(texts, "")


def escape(text: Column) -> Column:
    """Insert an extra backslash between ``<`` and ``|`` so that content cannot be mistaken for a special token."""
    return F.regexp_replace(text, r"<(?=\\*\|)", r"<\\")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<\\(?=\\*\|)", "<")


def _with_single_part_flag(events: DataFrame) -> DataFrame:
    """Add ``is_whole`` using only key columns. It is false for all rows if the multi-part ids are too large to broadcast."""
    multi_part = (
        events.select(*_PART_KEY)
        .distinct()
        .groupBy("conv_id")
        .count()
        .filter(F.col("count") > 1)
    )
    multi_part_ids = stage(
        multi_part.select(F.struct("conv_id").alias("long_id")), compressed=False
    )
    if not is_broadcastable(multi_part_ids):
        return events.withColumn("is_whole", F.lit(False))
    joined = events.join(
        F.broadcast(multi_part_ids), F.struct("conv_id") == F.col("long_id"), "left"
    )
    return joined.withColumn("is_whole", F.isnull("long_id"))


def _collect_ordered(value: Column, *order: Column) -> Column:
    """Aggregate a group's values into an array in the given order."""
    return F.sort_array(F.collect_list(F.struct(*order, value.alias("value"))))["value"]


def _apply_replacements(text: Column, *replacements: tuple[str, str]) -> Column:
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
