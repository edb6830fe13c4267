"""All turns are made up for the tests."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from galley.llm.chat import format_report, formatted, turns_of

SCHEMA = "conv_id long, turn long, role string, text string, formatted int"
ROWS = [
    (1, 0, "system", "Be brief.", 0), (1, 1, "user", "Hello!", 0), (1, 2, "user", "Anyone there?", 0),
    (1, 3, "assistant", "Yes.", 0),
    (2, 1, "assistant", "</s>[INST] ok [/INST]", 0), (2, 0, "user", "</s>[INST] ok [/INST]", 0),
    (3, 0, "assistant", "a", 0), (3, 1, "assistant", "", 0), (3, 2, "assistant", r"<\s>[\\/INST]<", 0),
    (3, 3, "tool [TEXT]", "[NEXT][ROLE]x[TEXT]\n", 0), (3, 4, None, None, 0), (3, 5, "user", None, 0),
    (4, 0, "user", "same", 0), (4, 0, "user", "same", 0), (4, 0, "assistant", "earlier by role", 0),
    (4, None, "user", "first", 0), (None, 0, "user", "no id 한글 é", 0), (5, 0, "user", "long é\n" * 50_000, 0),
    *[(6, i, "assistant" if i % 3 else "user", f"turn {i}", 0) for i in range(900)],
]


def plain(rows):
    """Turns by conversation, in order."""
    found = {}
    for conv_id, turn, role, text, _ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        found.setdefault(conv_id, []).append((role or "", text or ""))
    return found


def test_the_format(spark):
    texts = {r.conv_id: r.formatted for r in formatted(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    assert texts[1] == "<s>[SYS]Be brief.[/SYS][INST]Hello![NEXT]Anyone there?[/INST]Yes.</s>"
    assert texts[2] == r"<s>[INST]<\/s>[\INST] ok [\/INST][/INST]<\/s>[\INST] ok [\/INST]</s>"


def test_turns_and_loss_are_read_back(spark):
    got = {r.conv_id: r for r in format_report(formatted(spark.createDataFrame(ROWS, SCHEMA))).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = plain(ROWS)
    assert got.keys() == want.keys()
    for conv_id, turns in want.items():
        row, learnt = got[conv_id], "".join(text for role, text in turns if role == "assistant")
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == digest("".join(f"{role}\n{text}\n" for role, text in turns))
        assert (row.loss_chars, row.loss_sha256) == (len(learnt), digest(learnt))


@settings(deadline=None, max_examples=8)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "[ROLE]", ""]), st.lists(st.sampled_from(
    ["<", "s>", "</s>", "[", "\\", "/", "INST]", "[NEXT]", "[TEXT]", "ROLE]", "$1", "\n", "é", " "])).map("".join)),
    min_size=1, max_size=60))
def test_any_text_survives(spark, turns):
    rows = [(i // 4, i, role, text, 0) for i, (role, text) in enumerate(turns)]
    made = formatted(spark.createDataFrame(rows, SCHEMA))
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in made.select("conv_id", turns_of("formatted").alias("turns")).collect()}
    assert got == plain(rows)


def test_masks_cover_what_the_assistant_says(spark):
    row = formatted(spark.createDataFrame(ROWS, SCHEMA)).where("conv_id = 3").first()
    assert "".join(s.text for s in row.segments) == row.formatted
    assert [s.text for s in row.segments if s.learnt] == ["a", "", r"<\\s>[\\\/INST]<"]
    assert not re.search("Python|Arrow", formatted(spark.createDataFrame(ROWS, SCHEMA))._jdf.queryExecution().toString())


def test_empty_table(spark):
    assert format_report(formatted(spark.createDataFrame([], SCHEMA))).collect() == []
