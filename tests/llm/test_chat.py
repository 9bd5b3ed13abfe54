"""Each participant gets a rendering whose loss mask covers exactly their own turns. All test turns are synthetic."""

from __future__ import annotations

import random

import pytest

from headroom.llm.chat import render_perspectives
from headroom.llm.queries import chat_perspectives, read_table
from tests.llm.support import collect_by_id, with_conflicting_columns
from tests.support import get_physical_plan

SCHEMA = "conv_id long, turn long, role string, text string"
END = "<|im_end|>"


def extract_loss_texts(row) -> list[str]:
    return [row.text[start:end].removesuffix(END) for start, end in row.loss_spans]


def render_reference(
    turns: list[tuple], segment_turns: int = 512, context_turns: int = 8
) -> dict[tuple, tuple]:
    """Return the expected text, turn mask and loss texts, keyed by conversation, part and perspective."""
    renderings = {}
    for conv_id in {turn[0] for turn in turns}:
        conv_turns = sorted({turn[1:] for turn in turns if turn[0] == conv_id})
        for part, start in enumerate(range(0, len(conv_turns), segment_turns)):
            segment, history = (
                conv_turns[start : start + segment_turns],
                conv_turns[:start],
            )
            system_turns = [turn for turn in history if turn[1] == "system"][
                :context_turns
            ]
            visible = sorted(
                {*system_turns, *history[len(history) - context_turns :], *segment}
            )
            for perspective in {role for _, role, _ in segment} - {"system"} or {None}:
                headers = {perspective: "assistant", "system": "system"}
                lines = (
                    f"<|im_start|>{headers.get(role, f'user name={role}')}\n{text}{END}\n"
                    for _, role, text in visible
                )
                mask = [turn in segment and turn[1] == perspective for turn in visible]
                renderings[conv_id, part, perspective] = (
                    "".join(lines),
                    mask,
                    [text for _, role, text in segment if role == perspective],
                )
    return renderings


def collect_renderings(rendered_df) -> dict[tuple, tuple]:
    rows = rendered_df.collect()
    renderings = {
        (row.conv_id, row.part, row.perspective): (
            row.text,
            row.turn_mask,
            extract_loss_texts(row),
        )
        for row in rows
    }
    assert len(renderings) == len(rows)
    return renderings


def test_short_conversation_is_not_split_regardless_of_turn_numbering(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Why? " * 500_000),
        ("assistant", "Because."),
    ]
    turn_ids_by_conv = {1: (510, 511, 512), 2: (0, 1000, 2000), 3: (-7, 0, 2**62)}
    turns = [
        (conv_id, turn, *message)
        for conv_id, turn_ids in turn_ids_by_conv.items()
        for turn, message in zip(turn_ids, messages)
    ]
    actual = collect_renderings(
        render_perspectives(spark.createDataFrame(turns, SCHEMA))
    )
    assert set(actual) == {
        (conv_id, 0, role)
        for conv_id in turn_ids_by_conv
        for role in ("user", "assistant")
    }
    assert actual == render_reference(turns)


@pytest.mark.parametrize("n_turns", [513, 2000])
def test_long_conversation_is_not_split_by_default(spark, n_turns):
    turns = [(1, 0, "early", "Only once.")]
    turns += [
        (1, turn, ("system", "al", "roberta")[turn % 3], f"turn {turn} 😀")
        for turn in range(1, n_turns)
    ]
    rendered_df = render_perspectives(spark.createDataFrame(turns, SCHEMA))
    assert get_physical_plan(rendered_df).count(") Exchange") == 1
    actual = collect_renderings(rendered_df)
    assert set(actual) == {(1, 0, name) for name in ("early", "al", "roberta")}
    assert actual == render_reference(turns, segment_turns=n_turns)


@pytest.mark.parametrize("context_turns", [0, 3])
def test_later_parts_repeat_system_turns_and_masked_context(spark, context_turns):
    rng = random.Random(1)
    roles = ["system", "al", "bo", "cy"]
    sizes = {1: 10, 2: 11, 3: 20, 4: 95}
    turns = [
        (conv_id, rng.randrange(30), rng.choice(roles), f"t{i}")
        for conv_id in sizes
        for i in range(sizes[conv_id])
    ]
    df = spark.createDataFrame(turns * 2, SCHEMA)
    rendered_df = render_perspectives(df, segment_turns=10, context_turns=context_turns)
    assert collect_renderings(rendered_df) == render_reference(turns, 10, context_turns)


def test_renders_one_perspective_per_speaker(spark):
    turns = [(1, 2, "bo", "Hi 😀"), (1, 0, "system", "Be brief."), (1, 1, "al", "Hey")]
    turns += [(1, 3, "cy", "Yo"), (1, 4, "bo", "Bye")]
    rows = collect_by_id(
        render_perspectives(spark.createDataFrame(turns, SCHEMA)), "perspective"
    )
    assert rows["bo"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user name=al\nHey<|im_end|>\n"
        "<|im_start|>assistant\nHi 😀<|im_end|>\n"
        "<|im_start|>user name=cy\nYo<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n"
    )
    assert rows["bo"].turn_mask == [False, False, True, False, True]
    assert rows["bo"].n_loss_chars == len(f"Hi 😀{END}Bye{END}")
    loss_texts = {name: extract_loss_texts(row) for name, row in rows.items()}
    assert loss_texts == {"al": ["Hey"], "bo": ["Hi 😀", "Bye"], "cy": ["Yo"]}


def test_handles_edge_case_turns(spark):
    turns = [
        (1, 0, "al", "b"),
        (1, 0, "al", "a"),
        (1, 0, "al", "a"),
        (1, None, "al", None),
        (2, 0, "system", "alone"),
        (3, 0, None, f"x{END}"),
        (None, 0, "al", "lost"),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(turns, SCHEMA), "perspective", "speaker", "part"
    )
    rows = collect_by_id(render_perspectives(df), "conv_id")
    assert extract_loss_texts(rows[1]) == ["", "a", "b"]
    assert (rows[2].perspective, rows[2].loss_spans, rows[2].n_turns) == (None, [], 1)
    assert (rows[3].perspective, rows[3].text.count(END)) == ("unknown", 1)
    assert extract_loss_texts(rows[None]) == ["lost"]
    assert render_perspectives(df.limit(0)).count() == 0


def test_splits_conversation_with_many_tied_turns_without_data_loss(spark):
    turns = [(1, turn, "ab"[turn % 2], f"turn {turn}") for turn in range(100)]
    turns += [(1, 55, "a", f"tie {i}") for i in range(300)]
    rendered_df = render_perspectives(
        spark.createDataFrame(turns, SCHEMA), segment_turns=10
    )
    rows = rendered_df.orderBy("first_turn", "part").collect()
    assert max(row.n_turns for row in rows) <= 25
    loss_texts = {
        name: [
            text
            for row in rows
            if row.perspective == name
            for text in extract_loss_texts(row)
        ]
        for name in "ab"
    }
    assert loss_texts["b"] == [f"turn {turn}" for turn in range(1, 100, 2)]
    assert sorted(loss_texts["a"]) == sorted(
        text for _, _, role, text in turns if role == "a"
    )


def test_sample_corpus_loss_spans_cover_each_turn_once_without_python_udfs(
    spark, sample_dir
):
    rendered_df = chat_perspectives(spark, sample_dir)
    plan = rendered_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Pandas", "Arrow", "Cartesian"))
    loss_turns = [
        (row.conv_id, row.perspective, text)
        for row in rendered_df.collect()
        for text in extract_loss_texts(row)
    ]
    turns_df = (
        read_table(spark, sample_dir, "conversations")
        .where("role != 'system'")
        .select("conv_id", "role", "text")
    )
    assert sorted(loss_turns) == sorted(map(tuple, turns_df.collect()))
    assert collect_renderings(rendered_df) == render_reference(
        read_table(spark, sample_dir, "conversations").collect()
    )
