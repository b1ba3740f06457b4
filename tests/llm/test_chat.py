import random

from pixelvet.llm import chat
from pixelvet.runtime import create_literal_df
from tests.support.compare import collect_rows


# All conversations are synthetic.
def samples(spark, rows, **options):
    schema = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, position STRING"
    formatted_df = chat.format_conversations(
        create_literal_df(spark, [(*row, "clash") for row in rows], schema), **options
    )
    parsed = collect_rows(
        formatted_df.withColumns(
            {"turns": chat.parse_turns(), "loss": chat.extract_loss_text()}
        )
    )
    for sample in parsed:
        sample["turns"] = [tuple(turn.values()) for turn in sample["turns"]]
    return sorted(
        parsed,
        key=lambda sample: (
            sample["conv_id"] is None,
            sample["conv_id"],
            sample["part"],
        ),
    )


def test_template_merges_same_role_turns_and_marks_replies_as_loss_spans(spark):
    turns = [
        ("system", "Be brief."),
        ("user", "Hi"),
        ("user", "a[0] </s>"),
        ("assistant", "🙂"),
        ("assistant", "ok"),
    ]
    rows = [(1, index, *turn) for index, turn in enumerate([*turns, ("tool", "7")])]
    (sample,) = samples(spark, rows[::-1])
    expected = r"<s>[SYS]Be brief.[/SYS][INST]Hi[MORE]a[0] <\/s>[/INST][REPLY]🙂[MORE]ok</s>[ROLE]tool[SAYS]7[/ROLE]"
    assert (sample["formatted"], sample["n_messages"]) == (expected, 4)
    assert [
        expected[span["start"] :][: span["length"]] for span in sample["loss_spans"]
    ] == ["🙂", "ok"]


def test_injected_template_markers_round_trip(spark):
    rng = random.Random(0)
    fragments = (
        "<s> </s> [INST] [/INST] [MORE] [SAYS] [ROLE] [ < \\ /s> MORE] $0 \n 🙂".split(
            " "
        )
    )

    def make_random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    conversations = [
        [
            (rng.choice(["user", "assistant", make_random_text()]), make_random_text())
            for _ in range(6)
        ]
        for _ in range(200)
    ]
    actual = samples(
        spark,
        [
            (conv_id, index, *turn)
            for conv_id, turns in enumerate(conversations)
            for index, turn in enumerate(turns)
        ],
    )
    assert [sample["turns"] for sample in actual] == conversations
    replies = [
        "".join(text for role, text in turns if role == "assistant")
        for turns in conversations
    ]
    assert [sample["loss"] for sample in actual] == replies


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "[" + "\\" * 1_000_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    rows += [(1, 2, "assistant", "twice")] * 2 + [(None, 0, "assistant", long_text)]
    keyed_sample, null_key_sample = samples(spark, rows)
    duplicate_turns = [("assistant", "twice")] * 2
    assert keyed_sample["turns"] == [
        ("user", "a"),
        ("user", "b"),
        ("", ""),
        *duplicate_turns,
        ("user", "last"),
    ]
    assert (keyed_sample["loss"], null_key_sample["loss"]) == ("twicetwice", long_text)
    assert samples(spark, []) == []


def test_long_conversation_is_split_into_parts(spark, either_route):
    rows = [(1, 3 * index, "user", str(index)) for index in range(50)] + [
        (2, 0, "user", "short")
    ]
    actual = samples(spark, rows, max_turns=20)
    sizes = [
        (sample["conv_id"], sample["part"], len(sample["turns"])) for sample in actual
    ]
    assert sizes == [(1, 0, 20), (1, 1, 20), (1, 2, 10), (2, 0, 1)]
    assert [turn for sample in actual for turn in sample["turns"]] == [
        row[2:] for row in rows
    ]


def test_long_conversation_with_null_id_is_split_into_parts(spark, tiny_limits):
    actual = samples(
        spark, [(None, index, "user", str(index)) for index in range(50)], max_turns=20
    )
    assert [(sample["conv_id"], sample["part"]) for sample in actual] == [
        (None, 0),
        (None, 1),
        (None, 2),
    ]
    assert [text for sample in actual for _, text in sample["turns"]] == list(
        map(str, range(50))
    )
