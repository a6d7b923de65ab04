import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from cartcast.llm.chat import (
    CONTROL_STRINGS,
    escape,
    parse_turns,
    build_reply_examples,
    trainable_text,
)
from cartcast.runtime import create_local_df
from tests.llm.corpora import LONG_TEXT, row_counts, null_last, get_physical_plan
from tests.support import session_settings

# Synthetic chat turns.
TURNS = [
    (1, 3, "user", "And you?"),
    (1, 0, "system", "Be brief."),
    (1, 1, "user", "Hi 😀"),
    (1, 2, "assistant", "Hello 東京"),
    (1, 4, "assistant", "Fine."),
    (1, 5, "user", "Bye"),
    (2, 0, "user", "Anyone?"),
    (3, 0, "assistant", None),
    (3, 0, "assistant", None),
    (3, 0, "user", ""),
    (3, None, None, "late"),
    (3, -7, "tool", LONG_TEXT),
    (None, 0, "user", "Whose?"),
    (None, 1, "assistant", "Nobody's."),
    (None, 9, "assistant", "Really."),
    *(
        (4, turn, "assistant" if turn % 5 == 4 else "user", f"turn {turn}")
        for turn in range(30)
    ),
]


def table(spark, rows):
    records = [dict(zip(["conv_id", "turn", "role", "text"], row)) for row in rows]
    turns_df = create_local_df(
        spark, "conv_id long, turn long, role string, text string", records
    )
    return turns_df.withColumns(
        {
            name: lit(name)
            for name in ("turns", "part", "example", "key", "count", "place")
        }
    )


def reference_chat_examples(rows, keep_unanswered):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (null_last(turn), role == "assistant", role or "", text or "")
        )
    examples = {}
    for conv_id, turns in conversations.items():
        formatted, conv_examples = "", []
        for position, (_, is_reply, role, text) in enumerate(sorted(turns), 1):
            formatted += f"<|{role}|>\n{text}</s>\n"
            if is_reply or (keep_unanswered and position == len(turns)):
                conv_examples.append((formatted, text if is_reply else ""))
        examples |= {
            (conv_id, i, len(conv_examples)): example
            for i, example in enumerate(conv_examples)
        }
    return examples


def joined_parts(rows):
    examples = {}
    for row in rows:
        key = row.conv_id, row.example, row.n_examples
        text, trainable = examples.get(key, ("", ""))
        examples[key] = (
            text + row.text,
            trainable + row.text[row.loss_start : row.loss_end],
        )
    return examples


@pytest.mark.parametrize("part_turns", [512, 2])
@pytest.mark.parametrize("keep_unanswered", [False, True])
def test_builds_one_example_per_reply_with_full_history(
    spark, keep_unanswered, part_turns
):
    rows = (
        build_reply_examples(
            table(spark, TURNS), keep_unanswered, part_turns=part_turns
        )
        .orderBy("part")
        .collect()
    )
    assert joined_parts(rows) == reference_chat_examples(TURNS, keep_unanswered)
    assert max(row.text.count("</s>") for row in rows if row.conv_id == 4) == min(
        30, part_turns
    )


def test_splits_long_conversation_evenly_with_duplicate_null_or_sparse_turn_numbers(
    spark,
):
    turn_fns = {1: lambda _: 7, 2: lambda _: None, 3: lambda i: i * 10**9}
    messages = [
        ("assistant" if i % 50 == 49 else "user", f"turn {i % 3}") for i in range(200)
    ]
    turns = [
        (conv_id, turn_fn(i), *msg)
        for conv_id, turn_fn in turn_fns.items()
        for i, msg in enumerate(messages)
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        rows = (
            build_reply_examples(table(spark, turns).repartition(4), part_turns=20)
            .orderBy("part")
            .collect()
        )
    assert joined_parts(rows) == reference_chat_examples(turns, keep_unanswered=False)
    assert {(row.conv_id, row.part) for row in rows} == {
        (conv_id, part) for conv_id in turn_fns for part in range(10)
    }
    assert max(row.text.count("</s>") for row in rows) == 20


def test_loss_mask_can_include_end_of_turn_marker(spark):
    examples = build_reply_examples(
        table(spark, [(1, 0, "assistant", "Yes")]), train_turn_end=True
    )
    assert list(row_counts(examples, trainable_text())) == [("Yes</s>\n",)]


def test_escapes_control_strings_in_role_and_text(spark):
    rng = random.Random(0)
    fragments = [*CONTROL_STRINGS, *"<|>/s\\\n[$", "</s>\n", "|>\n", "INST]"]

    def fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    conversations = {
        conv_id: [(fuzz_text(), fuzz_text()), ("assistant", fuzz_text())]
        for conv_id in range(1500)
    }
    rows = [
        (conv_id, turn, *msg)
        for conv_id, messages in conversations.items()
        for turn, msg in enumerate(messages)
    ]
    examples = build_reply_examples(table(spark, rows))
    parsed = examples.select(
        "conv_id", parse_turns(col("text")), trainable_text(), escape(trainable_text())
    ).collect()
    assert len(parsed) == len(conversations)
    for conv_id, turns, reply, escaped in parsed:
        assert turns == conversations[conv_id] and reply == conversations[conv_id][1][1]
        assert not any(control in escaped for control in CONTROL_STRINGS)


def test_empty_input_returns_no_rows(spark):
    assert build_reply_examples(table(spark, []), keep_unanswered=True).collect() == []


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    plan = get_physical_plan(build_reply_examples(table(spark, TURNS)))
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
