r"""Secrets in texts: credential patterns, and strings that a tokenizer finds incompressible.

A byte-pair vocabulary covers ordinary words with few long tokens, while a
random key falls apart into tokens of one or two characters.  Long strings
of letters and digits are therefore tested for their characters per token.
Digests of known lengths, UUIDs and numbers look random as well but are public
identifiers, and short words joined by separators have many tokens; a string
of nothing else is no secret.  Separators cut a string into parts, so that
words before or after a key don't hide it.
"""

from __future__ import annotations

import base64
import os
import re
from bisect import bisect_right
from collections.abc import Callable, Sequence
from itertools import accumulate

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.text import kept_in_worker, prepare_workers, text_parts
from ridelake.sources.tables import table_path

VOCABULARY = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Strings of at least this many characters are secrets when they have fewer characters per token than this.
RANDOM_LENGTH, RANDOM_RATIO = 20, 2.0
# Shorter parts next to a random one belong to it: a key in base 64 holds separators itself.
WORD_LENGTH = 3

# Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")
BASE_KINDS = KINDS[:3]
ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                        re.ASCII | re.IGNORECASE)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_STRING = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % RANDOM_LENGTH)
# The parts of such a string; hexadecimal digests of 128 to 512 bits and UUIDs are known identifiers.
PART = re.compile(
    r"(?P<known>(?<![A-Za-z0-9])(?:[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    r"|[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128})(?![A-Za-z0-9]))"
    r"|(?P<number>(?<![A-Za-z0-9])[0-9]+(?![A-Za-z0-9]))|[A-Za-z0-9]+")

SPANS = "array<struct<kind:string,start:int,end:int>>"


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@kept_in_worker
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in (line.split() for line in lines if line.strip())}
    return tiktoken.Encoding("secrets", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _randomness(part: re.Match, encoding: tiktoken.Encoding) -> float:
    """Above 0 for a part that the vocabulary covers badly, by how much it has too many tokens."""
    if part["known"]:
        return -float(len(part[0]))
    if part["number"]:
        return 0.0
    tokens = len(encoding.encode_ordinary(part[0]))
    excess = RANDOM_RATIO * tokens - len(part[0])
    return excess if tokens > 1 else min(0.0, excess)


def _best_runs(scores: Sequence[float]) -> list[tuple[int, int]]:
    """First and last index of all runs whose sum no longer, shorter or neighbouring run exceeds, in linear time."""
    runs: list[tuple[int, int, float, float, int]] = []  # first, last, sums before and after, last run with a smaller sum before
    total = 0.0
    for k, score in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        first = k
        while True:
            j = len(runs) - 1
            while j >= 0 and runs[j][2] >= before:
                j = runs[j][4]
            if j < 0 or runs[j][3] >= total:
                break
            first, before = runs[j][0], runs[j][2]
            del runs[j:]
        runs.append((first, k, before, total, j))
    return [run[:2] for run in runs]


def _random_spans(string: str, encoding: tiktoken.Encoding) -> list[tuple[int, int]]:
    """Where ``string`` is random: its runs of badly covered parts, or all of it when only the whole is long enough."""
    parts = list(PART.finditer(string))
    runs = []
    for a, b in _best_runs([_randomness(part, encoding) for part in parts]):
        while a and len(parts[a - 1][0]) < WORD_LENGTH:
            a -= 1
        while b < len(parts) - 1 and len(parts[b + 1][0]) < WORD_LENGTH:
            b += 1
        runs.append((parts[a].start() if a else 0, parts[b].end() if b < len(parts) - 1 else len(string)))
    spans = [(start, end) for start, end in runs if end - start >= RANDOM_LENGTH]
    if runs and not spans and len(string) < RANDOM_RATIO * len(encoding.encode_ordinary(string)):
        return [(0, len(string))]
    return spans


def _covered_by(spans: list[tuple[str, int, int]]) -> Callable[[int, int], bool]:
    """Whether one of the spans holds all of a given one."""
    spans = sorted(spans, key=lambda span: span[1])
    starts, reach = [start for _, start, _ in spans], list(accumulate((end for *_, end in spans), max))

    def covered(start: int, end: int) -> bool:
        before = bisect_right(starts, start)
        return before > 0 and reach[before - 1] >= end

    return covered


def secret_spans(text: str, vocabulary: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (code points, end exclusive) of every secret, by start and then kind."""
    found = [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    found += [("hex", *m.span()) for m in HEX_STRING.finditer(text)]
    covered = _covered_by(found)
    for m in CANDIDATE.finditer(text):
        if covered(*m.span()):
            continue  # a pattern has it already
        for start, end in _random_spans(m[0], _encoding(vocabulary)):
            start, end = m.start() + start, m.start() + end
            if not covered(start, end):
                found.append(("random", start, end))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def redacted(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with every secret, or run of overlapping ones, replaced by ``[secret]``."""
    parts, done = [], 0
    for _, start, end in spans:
        if start >= done:
            parts += [text[done:start], "[secret]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def find_secrets(docs: DataFrame, text_column: str = "text", kept: Sequence[str] = ("doc_id",),
                 vocabulary: str | None = None) -> DataFrame:
    """Secrets of every whole text.

    Returns the ``kept`` columns, ``secrets`` (kind, start and end of each, in code points)
    and ``redacted``, the text without them (null where nothing was found).
    A null text has no secrets.  Other columns are ignored.
    """
    prepare_workers(docs.sparkSession)
    path = vocabulary or default_vocabulary()

    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    @F.arrow_udf(f"struct<secrets: {SPANS}, redacted: string>")
    def scan(column: pa.Array) -> pa.Array:
        secrets, texts = [], []
        for part in text_parts(column):
            for text in part.to_pylist():
                found = secret_spans(text or "", path)
                secrets.append([dict(zip(("kind", "start", "end"), s, strict=True)) for s in found])
                texts.append(redacted(text, found) if found else None)
        return pa.StructArray.from_arrays([pa.array(secrets, pa.list_(span)), pa.array(texts, pa.string())], ["secrets", "redacted"])

    # Marked so that several uses of the result don't make Spark compute it more than once.
    found = scan.asNondeterministic()(F.col(text_column)).alias("its secrets")
    return docs.select(*kept, found).select(*kept, "its secrets.*")


def run_secret_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts, digest and list of the secrets in every document."""
    found = find_secrets(spark.read.parquet(table_path(source_dir, "documents")))
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return found.select(
        "doc_id",
        *[F.expr(f"cast(size(filter(secrets, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(F.expr(joined.format("filter(secrets, s -> s.kind != 'random')")).cast("binary"), 256).alias("base_sha256"),
        F.expr(joined.format("secrets")).alias("spans"))
