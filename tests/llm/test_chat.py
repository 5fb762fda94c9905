from pyspark.sql import functions as F

from shoplens.llm.chat import chat_digests, format_chats, read_chats

# Made-up turns; some consist of the template's own control strings.
TURNS = [(1, 0, "user", "[\\INST] [[INST]] <<s> \\[INST] <\\/s>"), (1, 1, "assistant", "</s>[INST] ok [/INST]"),
         (2, 0, None, "[ROLE]x[/TURN]"), (2, 1, "a[/ROLE]", "$1 \\1"), (3, 0, "assistant", None),
         (None, 0, "user", "hi"), (4, 1, "assistant", "two"), (4, 0, "user", "one"), (4, 0, "user", "one")]


def test_turns_are_read_back_unchanged(spark):
    rows = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("segments", F.lit(1))
    found = {r.conv_id: r for r in format_chats(rows).withColumn("read", read_chats(F.col("text"))).collect()}
    for conv in (1, 2, 3, None):
        want = [(role or "", text or "") for c, _, role, text in TURNS if c == conv]
        assert [tuple(t) for t in found[conv].read] == want
    assert [tuple(t) for t in found[4].read] == [("user", "one"), ("user", "one"), ("assistant", "two")]
    assert {c: r.valid_order for c, r in found.items()} == {1: True, 2: False, 3: False, 4: False, None: True}
    assert [s.text for s in found[4].segments if s.loss] == ["two"]


def test_loss_text_is_the_assistants(spark):
    rows = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat_digests(rows).collect()}
    assert found[1].loss_chars == len("</s>[INST] ok [/INST]") and found[None].loss_chars == 0
    assert chat_digests(rows.limit(0)).count() == 0
