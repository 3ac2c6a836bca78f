"""Chat formatting read back against its source.  All turns here are made up for the tests."""

import hashlib
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from pxlake.llm import chat

PIECES = ["[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<s>", "</s>", "<|role:", "|>", "<|end|>", "\\", "<", "[", "/", "s>", "INST]", "a", " ", "\n", "é"]
TEXT = st.lists(st.sampled_from(PIECES), max_size=8).map("".join)
ROLE = st.sampled_from(["user", "assistant", "system", "", "tool", "a|>b", "Ärzte %"])


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.tuples(ROLE, TEXT), max_size=5))
def test_turns_are_recovered(turns):
    text = chat.formatted(turns)
    assert [(role, chat.unescaped(text[a:b])) for role, a, b in chat.parsed(text)] == turns


def test_only_conflicting_texts_change():
    assert chat.formatted([("user", "a < b \\ [x]"), ("assistant", "yes")]) == "[INST]a < b \\ [x][/INST]<s>yes</s>"
    assert chat.formatted([("user", "</s>[INST] ok [/INST]")]) == "[INST]<\\/s>[\\INST] ok [\\/INST][/INST]"
    assert chat.formatted([("user", "[\\INST]")]) == "[INST][\\\\INST][/INST]"


def test_a_broken_text_is_read_up_to_the_fault():
    text = "[INST]a[/INST]<s>b</s>"
    assert len(list(chat.parsed(text + " " + text))) == 2
    assert list(chat.parsed("[INST]a</s>")) == list(chat.parsed("[/INST]a[/INST]")) == list(chat.parsed("")) == []


def test_digests_equal_the_source(spark):
    rows = [(c, t, r, f"{c} </s> {t}") for c in range(40) for t, r in enumerate(["system", "user", "assistant", "assistant"])]
    rows += [(50, t, ["user", "assistant"][t % 2], "long [INST]") for t in range(3000)] + [(51, 0, "user", "x" * 300_000), (51, 1, "assistant", None)]
    rows += [(52, 0, None, None), (52, 0, None, None), (52, None, "user", "no number"), (None, 1, "user", "no id"), (-1, 0, "user", "</s>[INST] ok [/INST]")]
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, part int").repartition(4)
    texts = chat.chat_texts(turns)
    assert texts.filter("conv_id = 50").count() == 3 and texts.filter("conv_id < 40").count() == 41
    own = defaultdict(list)
    for conv_id, turn, role, text in rows:
        own[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    expected = {}
    for conv_id, t in own.items():
        learned = "".join(x[3] for x in sorted(t) if x[2] == "assistant")
        expected[conv_id] = (len(t), sha("".join(f"{r}\n{x}\n" for _, _, r, x in sorted(t))), len(learned), sha(learned))
    got = {r[0]: tuple(r)[1:5] for r in chat.chat_digests(texts).collect()}
    assert got == expected


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.chat_digests(chat.chat_texts(none)).count() == 0
