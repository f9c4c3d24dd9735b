"""Build one training example per participant from multi-party dialogues, using only DataFrame operations.

From the perspective of ``ann``, a dialogue is rendered as::

    <|im_start|>user name=bo
    Shall we?<|im_end|>
    <|im_start|>assistant
    Yes.<|im_end|>

and the loss mask covers ``Yes.<|im_end|>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    char_length,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from scorelake.llm.columns import text_or_empty
from scorelake.operators.joins import skew_safe_join
from scorelake.operators.ordered import build_ordered_groups
from scorelake.sources.scratch import save

SYSTEM_SPEAKER = "system"
UNKNOWN_SPEAKER = "unknown"

_OPEN, _CLOSE = "<|im_start|>", "<|im_end|>"


def _assign_turn_parts(
    turns: DataFrame, speaker: str, part_turns: int | None
) -> DataFrame:
    """Assign each turn a ``position`` and ``part``. Very large conversations are range-partitioned across tasks."""
    sanitized = turns.select(
        "conv_id",
        isnull("turn").alias("is_unnumbered"),
        "turn",
        coalesce(col(speaker).cast("string"), lit(UNKNOWN_SPEAKER)).alias("speaker"),
        regexp_replace(text_or_empty(), r"<\|(im_start|im_end)\|>", "[$1]").alias(
            "said"
        ),
        monotonically_increasing_id().alias("row"),
    )
    ordered = build_ordered_groups(
        sanitized, ["conv_id"], ["is_unnumbered", "turn", "speaker", "said", "row"]
    )
    numbered = ordered.with_position("position", after=-1).rows
    part_expr = f"position DIV {part_turns}" if part_turns else "0L"
    return numbered.selectExpr(
        "conv_id", f"{part_expr} AS part", "position", "speaker", "said"
    )


def _explode_participants(turns: DataFrame) -> DataFrame:
    """Replicate each turn per ``participant`` of its whole conversation, or emit it once with null if there is none."""
    # Wrap the id in a struct to make the join key null-safe.
    keyed = turns.withColumn("conversation", struct("conv_id"))
    speakers = keyed.filter(col("speaker") != SYSTEM_SPEAKER).selectExpr(
        "conversation", "speaker AS participant"
    )
    return skew_safe_join(
        keyed, save(speakers.distinct()), ["conversation"], "left"
    ).drop("conversation")


def rotate_perspectives(
    turns: DataFrame, speaker: str = "speaker", part_turns: int | None = None
) -> DataFrame:
    """Render turns (``conv_id``, ``turn``, the ``speaker`` column, ``text``) once for each participant.

    Returns ``conv_id``, ``part``, ``participant``, ``n_turns``, ``text`` and ``mask``. The mask holds the ``start`` and
    exclusive ``end``, in code points, of each of the participant's turns. Other input columns are ignored.

    * The speaker ``system`` keeps that role and is not a participant. A system-only conversation yields one row with a
      null participant and an empty mask.
    * By default a conversation of any length is rendered whole, as part 0. If that is too large for one row, set
      ``part_turns``: every participant then gets every part, and the parts concatenate in order to the full text.
    * A null speaker is ``unknown``, a null text is empty, and rows with a null ``conv_id`` form one conversation.
    * Null turn numbers sort last, ties are broken by speaker and text, and duplicate rows are all rendered.
    * Input is escaped to prevent turn injection: markers inside a text are rewritten with square brackets, and
      whitespace, pipes and angle brackets in a name become underscores.
    """
    exploded = _explode_participants(_assign_turn_parts(turns, speaker, part_turns))

    is_assistant = col("speaker").eqNullSafe(col("participant"))
    user_role = concat(lit("user name="), regexp_replace("speaker", r"[\s<|>]", "_"))
    role = (
        when(is_assistant, "assistant")
        .when(col("speaker") == SYSTEM_SPEAKER, SYSTEM_SPEAKER)
        .otherwise(user_role)
    )
    group_keys = ["conv_id", "part", "participant"]
    window = (
        Window.partitionBy(*group_keys)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rendered = (
        exploded.withColumn(
            "text", concat(lit(_OPEN), role, lit("\n"), "said", lit(f"{_CLOSE}\n"))
        )
        .withColumn("end", F.sum(char_length("text")).over(window) - 1)
        .withColumn("start", col("end") - len(_CLOSE) - char_length("said"))
    )
    return rendered.groupBy(*group_keys).agg(
        count("*").alias("n_turns"),
        array_join(
            sort_array(collect_list(struct("position", "text")))["text"], ""
        ).alias("text"),
        sort_array(collect_list(when(is_assistant, struct("start", "end")))).alias(
            "mask"
        ),
    )
