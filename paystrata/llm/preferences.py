"""Format preference pairs as a prompt (the common prefix of two conversations) and two completions with loss masks.

All logic is built from DataFrame expressions. Turns are shuffled once, except in oversized conversations.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.llm.columns import let, prefix_scan, text_or_empty, with_struct_fields
from paystrata.operators.joins import lookup_join
from paystrata.operators.running import with_row_number
from paystrata.scratch import materialize

SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a turn: `opening`, the role, `after_role`, the text, `closing`, `separator`. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def header(self, turn: Column) -> Column:
        """Render the role header that precedes a turn's text."""
        return F.concat(
            F.lit(self.opening), self._defused(turn.role), F.lit(self.after_role)
        )

    def render(self, turn: Column) -> Column:
        """Render a complete turn."""
        return F.concat(
            self.header(turn),
            self._defused(turn.text),
            F.lit(self.closing + self.separator),
        )

    def _defused(self, text: Column) -> Column:
        """Escape special tokens by inserting a space, so that a text cannot inject extra turns."""
        for token in (self.opening, self.closing):
            if len(token.strip()) > 1:
                text = F.replace(text, F.lit(token), F.lit(f"{token[0]} {token[1:]}"))
        return text


def format_preferences(
    chosen_df: DataFrame,
    rejected_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 4096,
) -> DataFrame:
    """Pair two tables of turns, each with `conv_id`, `turn`, `role` and `text`, into training examples.

    - `prompt` renders the longest common prefix of turns, compared by role and text; `prompt_turns` counts them.
    - `chosen` and `rejected` render the remaining turns, so the prompt plus a completion is that full conversation.
    - `chosen_mask` and `rejected_mask` list the completion spans to train on, as code point offsets [`start`, `end`).
      They cover the trained role's texts, including the closing tokens.
    - `trainable` is true if both masks are non-empty. It is false for identical conversations and for a missing side.

    Each conversation produces one row, with `part` 0. If a side has more than `turns_per_row` turns, it is split into
    chunks, each `part` continuing the strings of the previous one. Chunks are split by row count, so no task collects
    more turns than that, regardless of the turn numbers or how many rows share an id.

    Null text is treated as empty and a null role as the template's `missing_role`. Ids are matched null-safely. Turns
    are ordered by number (nulls first), then by role and text. Rows are deduplicated, and other columns are ignored.
    """
    if turns_per_row < 1:
        raise ValueError("turns_per_row must be positive")
    chunks_df = _chunk_conversations(
        _prepare_turns(chosen_df, "chosen", template).union(
            _prepare_turns(rejected_df, "rejected", template)
        ),
        turns_per_row,
    )
    turns_equal = F.zip_with(
        "chosen", "rejected", lambda left, right: left.eqNullSafe(right)
    )
    common_prefix_length = F.when(F.col("fork") < F.col("part"), 0).otherwise(
        F.array_position(F.array_append(turns_equal, False), False) - 1
    )
    prompt_turns = F.col("prompt_turns")
    completions = {
        side: F.slice(side, prompt_turns + 1, F.size(side) - prompt_turns)
        for side in SIDES
    }
    formatted_df = with_struct_fields(
        chunks_df, F.struct(common_prefix_length.cast("int").alias("prompt_turns"))
    ).select(
        "conv_id",
        "part",
        "prompt_turns",
        _render_turns(F.slice("chosen", 1, prompt_turns), template).alias("prompt"),
        *[
            _render_turns(completion, template).alias(side)
            for side, completion in completions.items()
        ],
        *[
            let(completion, lambda turns: _mask(turns, template)).alias(f"{side}_mask")
            for side, completion in completions.items()
        ],
    )
    return formatted_df.withColumn(
        "trainable", (F.size("chosen_mask") > 0) & (F.size("rejected_mask") > 0)
    )


def _prepare_turns(df: DataFrame, side: str, template: ChatTemplate) -> DataFrame:
    message = F.struct(
        F.coalesce("role", F.lit(template.missing_role)).alias("role"),
        text_or_empty().alias("text"),
    )
    return df.select(
        "conv_id",
        F.lit(side).alias("side"),
        F.struct("turn", message.alias("said")).alias("entry"),
    )


def _chunk_conversations(turns_df: DataFrame, turns_per_row: int) -> DataFrame:
    """Collect both sides' turns per `part`. For oversized conversations, `fork` is the first part where they differ."""
    sizes_df = turns_df.groupBy("conv_id").agg(
        F.greatest(*[F.count_if(F.col("side") == side) for side in SIDES]).alias("n")
    )
    oversized_ids_df = materialize(
        sizes_df.filter(F.col("n") > turns_per_row).select("conv_id")
    )
    regular_df, oversized_df = (
        lookup_join(turns_df, oversized_ids_df, ["conv_id"], how, match_nulls=True)
        for how in ("left_anti", "left_semi")
    )
    numbered_df = with_row_number(
        oversized_df.distinct(), ["conv_id", "side"], ["entry"], "place"
    )
    chunked_df = materialize(
        _collect_turns(numbered_df, F.expr(f"(place - 1) div {turns_per_row}"))
    )
    divergence_df = (
        chunked_df.filter("chosen != rejected")
        .groupBy("conv_id")
        .agg(F.min("part").alias("fork"))
    )
    unchunked_df = _collect_turns(regular_df, F.lit(0).cast("long"))
    return lookup_join(
        chunked_df, divergence_df, ["conv_id"], match_nulls=True
    ).unionByName(unchunked_df, allowMissingColumns=True)


def _collect_turns(turns_df: DataFrame, chunk_index: Column) -> DataFrame:
    sorted_messages = [
        F.sort_array(F.collect_set(F.when(F.col("side") == side, F.col("entry"))))[
            "said"
        ]
        for side in SIDES
    ]
    return turns_df.groupBy("conv_id", chunk_index.alias("part")).agg(
        *[messages.alias(side) for messages, side in zip(sorted_messages, SIDES)]
    )


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    return F.concat_ws("", F.transform(turns, template.render))


def _mask(turns: Column, template: ChatTemplate) -> Column:
    def build_span(turn: Column, end: Column) -> Column:
        start = end - F.length(template.render(turn)) + F.length(template.header(turn))
        loss_span = F.struct(
            start.alias("start"), (end - len(template.separator)).alias("end")
        )
        return F.when(turn.role == template.trained_role, loss_span)

    end_offsets = prefix_scan(
        F.transform(turns, lambda turn: F.length(template.render(turn))),
        lambda a, b: a + b,
    )
    return F.array_compact(F.zip_with(turns, end_offsets, build_span))
