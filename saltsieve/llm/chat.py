"""Convert conversations into training examples, one per assistant reply.

An example contains all turns up to and including a reply, and the loss mask covers only that reply.
A turn is formatted as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline.
To prevent special token injection, a backslash is inserted between ``<`` and ``|`` wherever they
are adjacent or separated only by backslashes. This is reversible and leaves other text unchanged.

Only column expressions are used, with one shuffle by conversation. Output size is quadratic in
conversation length, so the examples of a very long conversation are spread across several tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    inline,
    least,
    left,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from saltsieve.llm.support.columns import index_range, null_to_empty, total
from saltsieve.storage.scratch import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
ASSISTANT = "assistant"

# Approximate number of characters one task generates from a single conversation.
CHARS_PER_TASK = 256 << 20

# Placeholder for a newline inside a role, where a literal newline would terminate the role.
_ROLE_SEPARATOR = "<|br|>"


def escape(text: Column) -> Column:
    """Escape text so that it contains no ``<|``."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse ``escape``."""
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def expand_replies(
    turns: DataFrame,
    *,
    keep_unanswered: bool = False,
    chars_per_task: int = CHARS_PER_TASK,
) -> DataFrame:
    """Build one example per assistant turn from ``conv_id``, ``turn``, ``role`` and ``text``.

    Each example has a ``conv_id``, a turn count ``n_turns``, the formatted ``text``, and the
    reply's code point offsets ``loss_start`` and ``loss_end`` (exclusive). ``is_last`` marks the
    longest example of each conversation. With ``keep_unanswered``, a conversation that does not end
    in a reply gets a final example with all its turns and an empty mask, so no turns are lost.

    A null text or role is treated as empty. Turns are ordered by ``turn`` (nulls last), then role
    and text; duplicate rows are kept as repeated turns. Rows with a null ``conv_id`` are dropped,
    other columns are ignored, and empty input yields no examples. Each example includes its full
    context, so a conversation must fit in a single row; it is never truncated.
    """
    cleaned_turns = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    # Every example is a prefix of one transcript, so contexts are copied only after the shuffle.
    transcripts = _build_transcripts(cleaned_turns, keep_unanswered)
    if extra_tasks := _estimate_long_conversation_tasks(cleaned_turns, chars_per_task):
        transcripts = _repartition_long_transcripts(
            transcripts, chars_per_task, extra_tasks
        )
    loss_end = col("end") - len(TURN_END)
    return transcripts.select("conv_id", "transcript", "last", inline("places")).select(
        "conv_id",
        col("n_turns").cast("bigint"),
        left("transcript", col("end").cast("int")).alias("text"),
        (loss_end - coalesce("reply_length", lit(0))).alias("loss_start"),
        loss_end.alias("loss_end"),
        (col("n_turns") == col("last")).alias("is_last"),
    )


def trainable_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    start = col("loss_start").cast("int")
    end = col("loss_end").cast("int")
    return unescape(substring("text", start + 1, end - start))


def parse_turns(formatted_text: Column | str) -> Column:
    """Parse a formatted example into the original (``role``, ``text``) of each turn."""

    def parse_turn(turn: Column) -> Column:
        role, text = (split(turn, "\n", 2)[i] for i in range(2))
        return struct(
            unescape(_replace_literal(role, _ROLE_SEPARATOR, "\n")).alias("role"),
            unescape(text).alias("text"),
        )

    turn_pattern = rf"(?s)\Q{TURN_START}\E(.*?)\Q{TURN_END}\E"
    return transform(
        regexp_extract_all(formatted_text, lit(turn_pattern), 1), parse_turn
    )


def _build_transcripts(turns: DataFrame, keep_unanswered: bool) -> DataFrame:
    """Build each ``transcript`` with its example boundaries (``places``) and ``last`` end turn."""
    role = col("role")
    header = concat(
        lit(TURN_START),
        _replace_literal(escape(role), "\n", _ROLE_SEPARATOR),
        lit("\n"),
    )
    running_window = (
        Window.partitionBy("conv_id")
        .orderBy(col("turn").asc_nulls_last(), "role", "text")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    formatted_turns = turns.withColumns(
        {"header": header, "body": escape(col("text"))}
    ).select(
        "conv_id",
        struct(
            row_number().over(running_window).alias("n_turns"),
            F.sum(length("header") + length("body") + len(TURN_END))
            .over(running_window)
            .alias("end"),
            when(role == ASSISTANT, length("body")).alias("reply_length"),
        ).alias("place"),
        concat("header", "body", lit(TURN_END)).alias("written"),
    )

    def is_example_end(boundary: Column) -> Column:
        is_last = boundary["n_turns"] == size("turns")
        return boundary["reply_length"].isNotNull() | (is_last & lit(keep_unanswered))

    return (
        formatted_turns.groupBy("conv_id")
        .agg(sort_array(collect_list(struct("place", "written"))).alias("turns"))
        .select(
            "conv_id",
            concat_ws("", "turns.written").alias("transcript"),
            F.filter("turns.place", is_example_end).alias("places"),
        )
        .withColumn("last", array_max("places.n_turns"))
    )


def _estimate_long_conversation_tasks(turns: DataFrame, chars_per_task: int) -> int:
    """Return an upper bound on the tasks needed for conversations that may not fit in one task."""
    turn_bytes = (
        octet_length("role") + octet_length("text") + len(f"{TURN_START}\n{TURN_END}")
    )
    max_examples = count_if(col("role") == ASSISTANT) + 1
    task_counts = turns.groupBy("conv_id").agg(
        ceil(F.sum(turn_bytes) / chars_per_task * max_examples).alias("n")
    )
    return task_counts.filter(col("n") > 1).select(F.sum("n")).first()[0] or 0


def _repartition_long_transcripts(
    transcripts: DataFrame, chars_per_task: int, num_tasks: int
) -> DataFrame:
    """Split each long transcript's examples across replicas. Only the replicas are reshuffled."""
    required_parts = least(
        ceil(total(col("places.end")) / chars_per_task), size("places")
    )
    materialized = materialize(
        transcripts.withColumn("parts", required_parts.cast("int"))
    )
    num_parts = col("parts")
    replicas = (
        materialized.filter(num_parts > 1)
        .withColumn("part", explode(index_range(num_parts)))
        .withColumn(
            "places", F.filter("places", lambda _, i: i % num_parts == col("part"))
        )
        .repartition(num_tasks, "conv_id", "part")
    )
    return materialized.filter(num_parts <= 1).unionByName(replicas.drop("part"))


def _replace_literal(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))
