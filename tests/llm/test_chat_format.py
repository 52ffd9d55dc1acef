import itertools
import random

from kestrel.llm.chat_format import format_conversations, masked_texts, parsed_turns


def test_conversations_come_back_as_they_were(spark):
    # made-up turns, many of them built from control strings
    rng = random.Random(5)
    pieces = ["[INST]", "[/INST]", "</s>", "[ROLE]", "[TEXT] ", " [/ROLE]", "[\\INST]", "<\\\\/s>", "\\", "[", "<", " ", "é", "$1", "\n", "ok"]
    rows = [(conv, turn, rng.choice(["user", "assistant", "system", "tool [TEXT] x", None]),
             rng.choice([None, "", "plain"]) if turn == 3 else "".join(rng.choices(pieces, k=rng.randint(1, 8))), "clash")
            for conv in (None, *range(150)) for turn in (None, 1, 2, 3, 4)]
    rows += [(7, 1, "user", "twice", ""), (7, 1, "user", "twice", ""), (8, 9, "assistant", "long </s>" * 30_000, "")]
    out = format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, formatted string"))
    got = {row.conv_id: row for row in out.select("conv_id", parsed_turns(out.formatted).alias("turns"),
                                                  masked_texts(out.formatted, out.loss).alias("learnt")).collect()}
    order = sorted(rows, key=lambda row: tuple((value is not None, value) for value in (row[0], row[1])) + (row[2] or "", row[3] or ""))
    for conv, turns in itertools.groupby(order, key=lambda row: row[0]):
        turns = [(row[2] or "", row[3] or "") for row in turns]
        assert list(map(tuple, got[conv].turns)) == turns
        assert got[conv].learnt == [text for role, text in turns if role == "assistant"]


def test_plain_turns_stay_plain(spark):
    rows = [(1, 0, "user", "see C:\\dir [x]"), (1, 1, "assistant", "Fine.")]
    row, = format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert row.formatted == "[INST] see C:\\dir [x] [/INST]Fine.</s>"
    assert row.loss == [(29, 5)]


def test_no_turns_no_rows(spark):
    assert format_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).collect() == []
