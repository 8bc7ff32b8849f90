from __future__ import annotations

from stratus.llm.chat import speaker_views

TURNS = "conv_id long, turn long, role string, text string, extra int"


def test_each_speaker_is_the_assistant_once(spark):
    # a dialogue made up for this test
    rows = [(1, 0, "system", "Be kind.", 0), (1, 1, "ann", "Hi", 0), (1, 2, "bob b", "Hello <|im_end|>", 0), (1, 3, "ann", None, 0), (1, 1, "ann", "Hi", 1)]
    views = {r.speaker: r for r in speaker_views(spark.createDataFrame(rows, TURNS)).collect()}
    assert set(views) == {"ann", "bob b"}
    assert views["ann"].text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n"
        "<|im_start|>user name=bob_b\nHello < |im_end|><|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    )
    trained = {name: [r.text[a:b] for a, b in r.loss_spans] for name, r in views.items()}
    assert trained == {"ann": ["Hi<|im_end|>", "<|im_end|>"], "bob b": ["Hello < |im_end|><|im_end|>"]}


def test_long_conversations_are_cut_into_parts_without_losing_turns(spark):
    rows = [(None, i * 3, "a" if i % 2 else "b", f"t{i}", 0) for i in range(5_000)] + [(2, None, None, "x", 0)]
    views = speaker_views(spark.createDataFrame(rows, TURNS), 100, 0).collect()
    assert len(views) == 101 and all(r.n_turns <= 100 for r in views)
    said = [r.text[a:b].removesuffix("<|im_end|>") for r in sorted(views, key=lambda r: (r.conv_id or 0, r.part)) for a, b in r.loss_spans]
    assert sorted(said) == sorted([f"t{i}" for i in range(5_000)] + ["x"])
    first = next(r for r in views if r.conv_id is None and r.part == 30)
    assert "t3000<" in first.text and "t3099<" in first.text and "t3100<" not in first.text


def rendered(turns, speaker, new=None):
    """The text and trained passages of a dialogue (turns in order) for one speaker, turn by turn."""
    text, trained = "", []
    for at, (role, said) in enumerate(turns):
        name = "assistant" if role == speaker else "system" if role == "system" else f"user name={role}"
        text += f"<|im_start|>{name}\n{said}<|im_end|>\n"
        if role == speaker and (new is None or at in new):
            trained.append(f"{said}<|im_end|>")
    return text, trained


def made_up(count):
    """A dialogue made up for these tests; system turns open it and return later."""
    return [("system" if i in (0, 1, 500) else "ann bob cy".split()[i * i % 3 if i < 900 else i % 2], f"turn {i} é") for i in range(count)]


def test_a_thousand_turns_are_rendered_whole_for_each_speaker(spark):
    turns = made_up(1_000)
    views = speaker_views(spark.createDataFrame([(5, i, *turn, 0) for i, turn in enumerate(turns)], TURNS)).collect()
    assert {r.speaker for r in views} == {role for role, _ in turns} - {"system"} and len(views) == len({r.speaker for r in views})
    for r in views:
        assert (r.text, [r.text[a:b] for a, b in r.loss_spans]) == rendered(turns, r.speaker) and r.n_turns == 1_000


def test_later_parts_open_with_system_turns_and_context(spark):
    turns = made_up(1_000)
    views = speaker_views(spark.createDataFrame([(5, i, *turn, 0) for i, turn in enumerate(turns)], TURNS), 300, 20).collect()
    for r in views:
        start, end = 300 * r.part, min(1_000, 300 * r.part + 300)
        shown = [i for i in range(end) if i >= max(0, start - 20) or (i < 20 and turns[i][0] == "system")]
        new = {at for at, i in enumerate(shown) if i >= start}
        assert (r.text, [r.text[a:b] for a, b in r.loss_spans]) == rendered([turns[i] for i in shown], r.speaker, new)
    assert sum(len(r.loss_spans) for r in views) == sum(role != "system" for role, _ in turns)


def test_no_turns(spark):
    assert speaker_views(spark.createDataFrame([], TURNS)).count() == 0
