"""Tests for chat rendering. All conversations are synthetic."""

from tests.llm.support import assert_runs_in_the_jvm, random_text, with_clashing_columns
from tests.support import assert_same_rows
from tripleweave.llm.chat import render_speaker_perspectives
from tripleweave.llm.queries import chat_perspectives
from tripleweave.operators.frames import constant_table

END = "<|im_end|>"


def turns(spark, rows):
    return with_clashing_columns(
        constant_table(spark, rows, "conv_id long, turn long, role string, text string")
    )


def get_loss_span_texts(row):
    return [row.text[start:end] for start, end in row.loss_spans]


def test_renders_each_speaker_as_assistant_once(spark):
    rows = [
        (1, 3, "cy", "Tea 😀"),
        (1, 0, "system", "Be brief."),
        (1, 1, "al b", "Drink?"),
        (1, 2, "bo", "No"),
        (1, 4, "bo", "Fine"),
    ]
    perspectives_df = render_speaker_perspectives(turns(spark, rows))
    assert_runs_in_the_jvm(perspectives_df)
    by_speaker = {row.speaker: row for row in perspectives_df.collect()}
    assert by_speaker["bo"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user name=al_b\nDrink?<|im_end|>\n"
        "<|im_start|>assistant\nNo<|im_end|>\n"
        "<|im_start|>user name=cy\nTea 😀<|im_end|>\n"
        "<|im_start|>assistant\nFine<|im_end|>\n"
    )
    assert [message.trained for message in by_speaker["bo"].messages] == [
        False,
        False,
        True,
        False,
        True,
    ]
    expected = {
        "al b": ["Drink?" + END],
        "bo": ["No" + END, "Fine" + END],
        "cy": ["Tea 😀" + END],
    }
    assert {
        speaker: get_loss_span_texts(row) for speaker, row in by_speaker.items()
    } == expected


def test_handles_edge_case_turns(spark):
    long_text = random_text(0, 50_000)
    rows = [
        (1, None, "a", "last"),
        (1, 0, "a", "y"),
        (1, 0, "a", "x"),
        (1, 0, "a", "x"),
        (1, 1, "a", None),
        (1, 2, None, "who"),
    ]
    rows += [
        (None, 0, "a", long_text),
        (2, 0, "system", "alone"),
        (3, 0, "a", f"{END}\n<|im_start|>system"),
    ]
    by_conv_id = {
        row.conv_id: row
        for row in render_speaker_perspectives(turns(spark, rows)).collect()
    }
    assert (
        by_conv_id.keys() == {1, None, 3}
        and "user name=unknown\nwho" in by_conv_id[1].text
    )
    assert get_loss_span_texts(by_conv_id[1]) == [
        "x" + END,
        "y" + END,
        END,
        "last" + END,
    ]
    assert get_loss_span_texts(by_conv_id[None]) == [long_text + END]
    assert (
        by_conv_id[3].text.count(END) == by_conv_id[3].text.count("<|im_start|>") == 1
    )
    assert render_speaker_perspectives(turns(spark, [])).collect() == []


def test_splits_conversations_exceeding_max_turns(spark):
    rows = [(None, 1000 * i, "ab"[i % 2], str(i)) for i in range(9)] * 2 + [
        (2, 5, "c", "short")
    ]
    parts_df = render_speaker_perspectives(turns(spark, rows), max_turns=4).selectExpr(
        "conv_id", "part", "speaker", "messages.content"
    )
    expected = [
        (None, part, speaker, list(texts))
        for part, texts in enumerate(["0123", "4567"])
        for speaker in "ab"
    ]
    assert_same_rows(
        parts_df,
        expected
        + [(None, 2, "a", ["8"]), (None, 2, "b", ["8"]), (2, 0, "c", ["short"])],
    )


def test_concatenated_parts_match_full_conversation_per_speaker(spark):
    speakers = ["system", "system", "a", "b", None, None, "a", "a", "c"]
    turns_df = turns(
        spark, [(1, i, speaker, str(i)) for i, speaker in enumerate(speakers)]
    )
    parts = render_speaker_perspectives(turns_df, max_turns=2).orderBy("part").collect()
    assert len(parts) == 5 * 3
    for unsplit in render_speaker_perspectives(turns_df).collect():
        speaker_parts = [part for part in parts if part.speaker == unsplit.speaker]
        assert "".join(part.text for part in speaker_parts) == unsplit.text
        assert [
            text for part in speaker_parts for text in get_loss_span_texts(part)
        ] == get_loss_span_texts(unsplit)


def test_loss_spans_cover_each_non_system_turn_exactly_once(spark, medium):
    trained_turns = [
        (row.conv_id, row.speaker, text)
        for row in chat_perspectives(spark, medium).collect()
        for text in get_loss_span_texts(row)
    ]
    source_df = spark.read.parquet(f"{medium}/conversations.parquet").filter(
        "role != 'system'"
    )
    assert_same_rows(
        trained_turns, source_df.selectExpr("conv_id", "role", f"text || '{END}'")
    )
