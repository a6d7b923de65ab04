r"""Convert conversations into training examples, one per assistant reply.

A turn is rendered as ``<|role|>\ntext</s>\n``. Control strings in roles and texts are escaped by inserting a
backslash after their first character, in addition to any backslashes already there. This prevents text from
injecting another turn, is reversible, and leaves all other text unchanged.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_repeat,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    get,
    lead,
    length,
    lit,
    posexplode,
    regexp_replace,
    row_number,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from cartcast.llm.corpus import text_or_empty
from cartcast.llm.execution import stored
from cartcast.llm.expressions import let
from cartcast.operators.lookup import lookup_join

ROLE_START = "<|"
ROLE_END = "|>\n"
TURN_END = "</s>\n"
ASSISTANT = "assistant"

# This template's markers, plus those that other chat models' tokenizers treat as special tokens.
CONTROL_STRINGS = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")


def escape(text: Column) -> Column:
    return regexp_replace(text, _control_start_pattern(backslashes="*"), r"$1\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, _control_start_pattern(backslashes="+") + r"\\", "$1")


def build_reply_examples(
    turns_df: DataFrame,
    keep_unanswered: bool = False,
    train_turn_end: bool = False,
    part_turns: int = 512,
) -> DataFrame:
    """Build one example per assistant turn, with all earlier turns as context and a loss mask over that reply only.

    ``turns_df`` has ``conv_id``, ``turn``, ``role`` and ``text``. With ``keep_unanswered``, a conversation that does
    not end with a reply gets a final example with an empty loss mask, so no turn is dropped. With ``train_turn_end``,
    the mask also covers the reply's end-of-turn marker.

    Returns ``conv_id``, ``example`` (zero-based), ``n_examples``, ``part``, ``text`` and the loss mask as the range
    ``[loss_start, loss_end)`` of zero-based code point offsets. Each example is one row, unless its conversation has
    more than ``part_turns`` turns. Such a conversation is never collected in a single task: it is split every
    ``part_turns`` turns, regardless of turn numbering, and an example is the concatenation of its parts in order.

    A null text or role is treated as empty, and rows with a null ``conv_id`` form one conversation. Null turns sort
    last. Rows with the same turn number are all kept, including duplicates, and are sorted with replies last, then by
    role and text. Other columns are ignored, and empty input yields no rows.
    """
    role = text_or_empty("role")
    turn = col("turn").cast("long")
    sort_key = struct(
        turn.isNull().alias("unnumbered"),
        turn.alias("number"),
        (role == ASSISTANT).alias("is_reply"),
    )
    rendered = concat(
        lit(ROLE_START),
        escape(role),
        lit(ROLE_END),
        escape(text_or_empty()),
        lit(TURN_END),
    )
    parts_df = _build_conversation_parts(
        turns_df.select("conv_id", sort_key.alias("place"), rendered.alias("written")),
        keep_unanswered,
        part_turns,
    )

    last_turn = get("turns", "last_turn")
    is_reply = last_turn.place.is_reply
    end = length("text")
    reply_length = length(last_turn.written) - len(ROLE_START + ASSISTANT + ROLE_END)
    # Examples that end in a later part include all of this part, so their ``last_turn`` index is past its end.
    n_later_examples = (
        col("n_examples") - col("first_example") - size("last_turns")
    ).cast("int")
    last_turns = concat("last_turns", array_repeat(size("turns"), n_later_examples))
    prefix = F.slice("turns.written", 1, col("last_turn") + 1)
    examples_df = parts_df.select("*", posexplode(last_turns).alias("nth", "last_turn"))
    return examples_df.withColumn("text", array_join(prefix, "")).select(
        "conv_id",
        (col("first_example") + col("nth")).cast("long").alias("example"),
        col("n_examples").cast("long"),
        "part",
        "text",
        when(is_reply, end - reply_length).otherwise(0).alias("loss_start"),
        when(is_reply, end - (0 if train_turn_end else len(TURN_END)))
        .otherwise(0)
        .alias("loss_end"),
    )


def trainable_text() -> Column:
    """Return the unescaped text covered by the loss mask of a ``build_reply_examples`` row."""
    return unescape(
        substring("text", col("loss_start") + 1, col("loss_end") - col("loss_start"))
    )


def parse_turns(text: Column) -> Column:
    """Parse a rendered conversation into an array of turns with their original ``role`` and ``text``."""

    def parse_turn(rendered: Column) -> Column:
        fields = split(
            substr(rendered, lit(len(ROLE_START) + 1)), re.escape(ROLE_END), 2
        )
        return let(
            fields,
            lambda pair: struct(
                unescape(pair[0]).alias("role"), unescape(pair[1]).alias("text")
            ),
        )

    return transform(array_remove(split(text, re.escape(TURN_END)), ""), parse_turn)


def _control_start_pattern(backslashes: str) -> str:
    """Build a regex for a control string's first character. ``backslashes`` quantifies the backslashes after it."""
    patterns = (
        rf"{re.escape(marker[0])}(?=\\{backslashes}+{re.escape(marker[1:])})"
        for marker in CONTROL_STRINGS
    )
    return f"({'|'.join(patterns)})"


def _build_conversation_parts(
    df: DataFrame, keep_unanswered: bool, part_turns: int
) -> DataFrame:
    """Return one row per part with its sorted ``turns``, example end indexes (``last_turns``) and example numbering."""
    sorted_turns = sort_array(collect_list(struct("place", "written"))).alias("turns")
    # Wrap the id in a struct to make the join key null-safe.
    keyed_df = df.withColumn("key", struct("conv_id"))
    oversized_df = keyed_df.groupBy("key").count().filter(col("count") > part_turns)
    if oversized_df.isEmpty():
        grouped_df = (
            df.groupBy("conv_id")
            .agg(sorted_turns)
            .withColumn("last_turns", _last_turn_indexes(lit(keep_unanswered)))
        )
        return grouped_df.withColumns(
            {"part": lit(0), "first_example": lit(0), "n_examples": size("last_turns")}
        )

    keyed_df = lookup_join(keyed_df, oversized_df, ["key"], "left")
    unsplit_df = keyed_df.filter("count IS NULL").select(
        "key", "place", "written", lit(0).alias("stretch")
    )
    by_chunk = unsplit_df.unionByName(
        _assign_turn_chunks(keyed_df.filter("count IS NOT NULL"), part_turns)
    ).groupBy("key", "stretch")
    chunk_stats_df = by_chunk.agg(
        count_if("place.is_reply").alias("n_replies"),
        F.max("place").alias("last_place"),
    )
    window = Window.partitionBy("key").orderBy("stretch")
    is_unanswered = (
        lit(keep_unanswered)
        & lead("stretch").over(window).isNull()
        & ~col("last_place.is_reply")
    )
    n_chunk_examples = col("n_replies") + col("is_open").cast("int")
    chunk_stats_df = chunk_stats_df.withColumn("is_open", is_unanswered).withColumns(
        {
            "part": row_number().over(window) - 1,
            "first_example": F.sum(n_chunk_examples).over(window) - n_chunk_examples,
            "n_examples": F.sum(n_chunk_examples).over(Window.partitionBy("key")),
        }
    )
    parts_df = by_chunk.agg(sorted_turns).join(chunk_stats_df, ["key", "stretch"])
    return parts_df.withColumns(
        {
            "conv_id": col("key.conv_id"),
            "last_turns": _last_turn_indexes(col("is_open")),
        }
    )


def _assign_turn_chunks(df: DataFrame, part_turns: int) -> DataFrame:
    """Rank each conversation's turns using range partitioning, and set ``stretch`` to ``rank // part_turns``."""
    sort_cols = ["key", "place", "written"]
    # Including the input partition id lets identical rows be spread across range partitions.
    ranges_df = df.select(
        *sort_cols, spark_partition_id().alias("origin")
    ).repartitionByRange(*sort_cols, "origin")
    ranges_df = stored(
        ranges_df.select(*sort_cols, spark_partition_id().alias("range_no"))
    )
    offset = F.sum("count").over(Window.partitionBy("key").orderBy("range_no")) - col(
        "count"
    )
    offsets_df = (
        ranges_df.groupBy("key", "range_no")
        .count()
        .select("key", "range_no", offset.alias("start"))
    )
    rank = (
        col("start")
        + row_number().over(
            Window.partitionBy("key", "range_no").orderBy("place", "written")
        )
        - 1
    )
    return ranges_df.join(offsets_df, ["key", "range_no"]).select(
        *sort_cols, floor(rank / part_turns).alias("stretch")
    )


def _last_turn_indexes(include_final: Column) -> Column:
    final_index = size("turns") - 1
    indexes = sequence(lit(0), final_index)
    return F.filter(
        indexes,
        lambda i: col("turns")[i].place.is_reply | (include_final & (i == final_index)),
    )
