"""Chat formatting: exact round trips, located turns and templates that rewrite history.

All conversations here are made up for the tests.
"""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from ridelake.llm import chat_format
from ridelake.llm.chat_format import CONTROL_STRINGS

pieces = st.lists(st.sampled_from([*CONTROL_STRINGS, "<", "|", "\\", "[", "/s>", "s>", "INST]", "a", "\n"]), max_size=12)
texts = pieces.map("".join)


@settings(deadline=None, max_examples=500)
@given(st.lists(st.tuples(texts, texts), max_size=4))
def test_any_text_reads_back_exactly(messages):
    escaped = [(chat_format.escape_controls(r), chat_format.escape_controls(t)) for r, t in messages]
    assert not any(mark in part for pair in escaped for part in pair for mark in CONTROL_STRINGS)
    assert [(chat_format.unescape_controls(r), chat_format.unescape_controls(t)) for r, t in escaped] == messages
    for text, spans in chat_format.located_samples(escaped, chat_format.marked_turns):
        assert chat_format.read_turns(text) == messages
        assert [text[s.start:s.end] for s in spans] == [t for _, t in escaped]


SAID = [("system", "be brief"), ("user", "hi"), ("assistant", "(thinks) hello"), ("user", "x"), ("assistant", "(thinks) y")]


def test_a_template_that_drops_earlier_reasoning_gives_a_sample_per_rewriting():
    def render(messages):
        return "".join(f"{role}: {text if at == len(messages) - 1 else text.replace('(thinks) ', '')}\n"
                       for at, (role, text) in enumerate(messages))

    samples = list(chat_format.located_samples(SAID, render))
    assert [[s.turn for s in spans] for _, spans in samples] == [[0, 1, 2], [3, 4]]
    assert [text[s.start:s.end] for text, spans in samples for s in spans] == [text for _, text in SAID]
    assert "(thinks) hello" in samples[0][0] and "(thinks) hello" not in samples[1][0]


def test_texts_that_a_template_changes():
    def trimmed(messages):
        return "".join(f"[{role}]{text.strip()}[{role}]" for role, text in messages)

    [(text, spans)] = chat_format.located_samples([("user", " x "), ("assistant", "[assistant]"), ("user", "  ")], trimmed)
    assert [text[s.start:s.end] for s in spans] == ["x", "[assistant]", ""]
    [(_, spans)] = chat_format.located_samples([("user", "abc")], lambda messages: "always the same")
    assert spans == [(0, "user", -1, -1)]


def test_odd_rows_of_a_table(spark):
    rows = [(1, 2, "assistant", "second", 0), (1, 1, "user", "first", 0), (1, 2, "assistant", "second", 0),
            (2, 1, None, None, 0), (3, None, "assistant", "a" * 300_000, 0), (3, 1, "user", "</s>", 0)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, spans int").repartition(3)
    found = {r.conv_id: r for r in chat_format.conversation_digests(table).collect()}
    assert {i: r.n_turns for i, r in found.items()} == {1: 3, 2: 1, 3: 2}
    said = "user\nfirst\nassistant\nsecond\nassistant\nsecond\n"
    assert found[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert found[1].loss_sha256 == hashlib.sha256(b"secondsecond").hexdigest() and found[1].loss_chars == 12
    assert found[2].turns_sha256 == hashlib.sha256(b"\n\n").hexdigest() and found[2].loss_chars == 0
    assert found[3].loss_chars == 300_000 and found[3].formatted_chars > 300_000
    assert chat_format.conversation_digests(table.limit(0)).collect() == []


def test_given_conversations_read_back(spark, odd_dir):
    table = spark.read.parquet(f"{odd_dir}/conversations.parquet")
    turns: dict[int, list] = {}
    for r in table.collect():
        turns.setdefault(r.conv_id, []).append((r.turn is not None, r.turn or 0, r.role or "", r.text or ""))
    found = {r.conv_id: r for r in chat_format.conversation_digests(table).collect()}
    assert found.keys() == turns.keys()
    for conv_id, rows in turns.items():
        said = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(rows))
        trained = "".join(text for *_, role, text in sorted(rows) if role == "assistant")
        row = found[conv_id]
        assert row.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())
