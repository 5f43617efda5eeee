"""Conversations as training texts, with the places of every turn and a loss mask.

A chat template is treated as a black box that turns a list of messages into
one text.  Rendering a conversation turn by turn and comparing each text with
the one before shows where the new turn lies, and whether the template has
rewritten what it had written earlier (some drop earlier reasoning, for
example).  Two more renderings, which differ only in the new message's text,
show where that text begins and ends inside its turn.

Control strings inside texts are escaped, so no text can end its turn or begin
another; the escape can be undone exactly.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.text import prepare_workers

Message = tuple[str, str]
Template = Callable[[Sequence[Message]], str]

TURN, TEXT, END = "<|start|>", "<|message|>", "<|end|>"
# Marks of the template below and of other usual chat formats.
CONTROL_STRINGS = [TURN, TEXT, END, "<s>", "</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>", "<|endoftext|>"]
TRAINED_ROLES = ("assistant",)
# One-character texts without a common beginning or end.
PROBES = ("x", "y")


def _after_first(backslashes: str) -> str:
    """The first characters of control strings, where so many backslashes and the rest follow."""
    return "|".join(f"{re.escape(s[0])}(?={backslashes}{re.escape(s[1:])})" for s in CONTROL_STRINGS)


_PLAIN, _ESCAPED = re.compile(_after_first(r"\\*")), re.compile(f"({_after_first(r'\\+')})" + r"\\")
_TURNS = re.compile("(.*?)".join(re.escape(mark) for mark in (TURN, TEXT, END)), re.DOTALL)


def escape_controls(text: str) -> str:
    """``text`` without control strings: each gets a backslash after its first character, besides any that are there."""
    return _PLAIN.sub(r"\g<0>\\", text)


def unescape_controls(text: str) -> str:
    """The text that :func:`escape_controls` was given."""
    return _ESCAPED.sub(r"\1", text)


def marked_turns(messages: Sequence[Message]) -> str:
    """The default template: every turn carries its role, and marks around its text."""
    return "".join(f"{TURN}{role}{TEXT}{text}{END}" for role, text in messages)


def read_turns(text: str) -> list[Message]:
    """The messages that :func:`marked_turns` wrote, unescaped."""
    return [(unescape_controls(role), unescape_controls(said)) for role, said in _TURNS.findall(text)]


def common_prefix(a: str, b: str) -> int:
    """How many characters two texts have in common at the beginning."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Span(NamedTuple):
    """A turn's text within a sample, end exclusive; -1 for both where the template doesn't write the text as given."""

    turn: int
    role: str
    start: int
    end: int


def located_samples(messages: Sequence[Message], render: Template) -> Iterator[tuple[str, list[Span]]]:
    """The rendered conversation and where each turn's text lies in it.

    Where the template rewrites earlier turns, the text written until then is
    a sample of its own, and the next one lists only the turns that follow; so
    every turn is listed once, in the context in which it was said.
    """
    shown, spans = "", []
    for turn, (role, _) in enumerate(messages):
        before, shown = shown, render(messages[:turn + 1])
        if not shown.startswith(before):
            yield before, spans
            spans = []
        first, second = (render([*messages[:turn], (role, probe)]) for probe in PROBES)
        start = common_prefix(first, second)
        behind = len(first) - start - 1
        end = len(shown) - behind
        written = start < len(first) and start <= end and shown.startswith(first[:start]) and shown.endswith(first[start + 1:])
        spans.append(Span(turn, role, start, end) if written else Span(turn, role, -1, -1))
    if messages:
        yield shown, spans


SAMPLES = ("sample int, text string, "
           "spans array<struct<turn: int, role: string, start: int, end: int, trained: boolean>>")


def format_conversations(conversations: DataFrame, render: Template = marked_turns,
                         trained_roles: Sequence[str] = TRAINED_ROLES) -> DataFrame:
    """Render conversations (rows of ``conv_id``, ``turn``, ``role``, ``text``) as training texts.

    Returns ``conv_id``, ``sample`` (0, and more where the template rewrites
    history), ``text`` and ``spans``: the place of each turn's text, in
    characters, and whether it is trained on.  Turns are ordered by ``turn``
    (nulls first), then role and text; repeated rows are turns of their own.  A
    null role or text is an empty one, and null ids form one conversation.  An
    empty table gives an empty one, and other columns are ignored.  One
    conversation is rendered in one task, since its text is one value, and its
    work grows with the number of turns times its length.
    """
    prepare_workers(conversations.sparkSession)
    kind = conversations.schema["conv_id"].dataType.simpleString()
    turns = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    gathered = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turns)).alias("turns"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, samples = [], []
            for row in range(batch.num_rows):
                said = [(escape_controls(t["role"]), escape_controls(t["text"])) for t in batch.column(1)[row].as_py()]
                for number, (text, spans) in enumerate(located_samples(said, render)):
                    trained = [s._asdict() | {"trained": s.start >= 0 and s.role in trained_roles} for s in spans]
                    rows.append(row)
                    samples.append({"sample": number, "text": text, "spans": trained})
            made = pa.RecordBatch.from_pylist(samples, schema)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), *made.columns],
                                             names=["conv_id", *schema.names])

    span = pa.struct([("turn", pa.int32()), ("role", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                      ("trained", pa.bool_())])
    schema = pa.schema([("sample", pa.int32()), ("text", pa.string()), ("spans", pa.list_(span))])
    return gathered.mapInArrow(write, f"conv_id {kind}, {SAMPLES}")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """What texts of the default template hold.

    Adds to each row ``turns`` (role and text of each, read from the marks)
    and ``trained_text``, all text under the loss mask, both unescaped.
    """
    prepare_workers(formatted.sparkSession)

    @F.arrow_udf("struct<turns: array<struct<role: string, text: string>>, trained_text: string>")
    def read(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = [{"turns": [{"role": role, "text": said} for role, said in read_turns(text)],
                 "trained_text": "".join(unescape_controls(text[s["start"]:s["end"]]) for s in found if s["trained"])}
                for text, found in zip(texts.to_pylist(), spans.to_pylist())]
        return pa.array(rows, result)

    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    result = pa.struct([("turns", pa.list_(turn)), ("trained_text", pa.string())])
    return formatted.withColumn("_read", read("text", "spans")).select("*", "_read.*").drop("_read")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and prove from the result alone that nothing was lost.

    One row per conversation: its turns and a digest of their roles and texts,
    the characters that are trained on and their digest, and the length of the
    formatted text.
    """
    said = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return read_conversations(format_conversations(conversations)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("trained_text").cast("long").alias("loss_chars"), F.sha2("trained_text", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"))
