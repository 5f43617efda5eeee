"""Packing tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full windows first.  What
remains is packed best-fit decreasing: pieces go, longest first, into the
open window with the least room that still holds them, which a segment tree
over remaining capacities finds in logarithmic time.  Pieces are dealt into
large groups that pack independently, each with its own windows.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridelake.llm.components import saved
from ridelake.llm.text import (
    DIGIT,
    GLUE,
    MARK,
    PART_ROWS,
    PLAIN_WORDS,
    WORD,
    Remembered,
    columns_ddl,
    find_words,
    gathered,
    in_parts,
    kept_in_worker,
    prepare_workers,
    release_memory,
    span_hashes,
    text_slices,
)
from ridelake.sources.tables import table_path

VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS, END_TOKEN = 4096, 2
# Pieces that are packed together.
GROUP_PIECES = 50_000
# Tokens that a task holds and packs together where documents keep their order.
GROUP_TOKENS = 2 << 20


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _unit_classes() -> np.ndarray:
    """Where the tokenizer always splits: at white space and between ASCII letters, digits and other signs.

    Non-ASCII characters may be of any kind; apostrophes begin contractions, and ``<|`` may begin a special token.
    """
    classes = PLAIN_WORDS.copy()
    for b in np.flatnonzero(classes):
        sign = chr(b)
        classes[b] = (GLUE if b < 32 or b > 126 or sign in "'<|>" else
                      WORD if sign.isalpha() else DIGIT if sign.isdigit() else MARK)
    return classes


UNITS = _unit_classes()


def _byte_signs() -> list[str]:
    """The sign by which a byte-level vocabulary writes each byte: itself if printable, else one from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return [chr(b) if b in printable else chr(256 + others.index(b)) for b in range(256)]


class UnitTokenizer:
    """Encodes text units, and remembers in ``ids`` those of the units seen before."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        with open(path, encoding="utf-8") as file:
            self.tokenizer = Tokenizer.from_str(file.read())
        self.signs, self.known, self.ids = _byte_signs(), Remembered(), np.zeros(0, "<u4")

    def encode(self, units: list[str]) -> np.ndarray:
        """Encode new units; returns the start and length of each one's tokens in ``ids``."""
        encoded: list[list[int]] = [[]] * len(units)
        others = []
        for i, unit in enumerate(units):
            if unit.isalpha() and unit == unit.lower() and is_normalized("NFC", unit):
                # Neither normalised nor split: one word for the model, which reads each byte as a printable sign.
                word = unit if unit.isascii() else "".join(map(self.signs.__getitem__, unit.encode()))
                encoded[i] = [token.id for token in self.tokenizer.model.tokenize(word)]
            else:
                others.append(i)
        found = self.tokenizer.encode_batch_fast([units[i] for i in others], add_special_tokens=False)
        for i, tokens in zip(others, found, strict=True):
            encoded[i] = tokens.ids
        if self.known.rows is None:
            self.ids = self.ids[:0]
        lengths = np.array([len(e) for e in encoded], np.int64)
        starts = len(self.ids) + np.cumsum(lengths) - lengths
        self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(encoded), "<u4", int(lengths.sum()))))
        return np.stack((starts, lengths), axis=1)


@kept_in_worker
def _tokenizer(path: str) -> UnitTokenizer:
    return UnitTokenizer(path)


def tokenize(column: pa.Array, path: str) -> Iterator[list[np.ndarray]]:
    """Token ids of each text, in runs of texts.

    The tokenizer splits texts into units that it encodes separately, so each distinct unit is encoded once.
    """
    tokenizer = _tokenizer(path)
    for _, _, data, offsets in text_slices(column, lower=False):
        starts, ends, first = find_words(data, offsets, UNITS)
        hashes, sample, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        whole = data.tobytes()
        starts, ends = starts[sample], ends[sample]

        def encode(new: np.ndarray, whole: bytes = whole, starts: np.ndarray = starts, ends: np.ndarray = ends) -> np.ndarray:
            return tokenizer.encode([whole[a:b].decode() for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)])

        rows = tokenizer.known.places(hashes, encode)
        start, length = tokenizer.known.rows[rows[which]].T
        ids = tokenizer.ids[gathered(start, length)]
        cuts = np.r_[0, np.cumsum(length)][first]
        yield [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


PIECES = "start long, length long, doc_tokens long, tokens binary"


def _cut_texts(batches: Iterator[pa.RecordBatch], path: str, window: int) -> Iterator[pa.RecordBatch]:
    """Pieces of texts (second column), each with its id (first column)."""
    end = np.array([END_TOKEN], "<u4")
    for batch in in_parts(batches):
        row = 0
        for texts in tokenize(batch.column(1), path):
            rows, starts, totals, pieces = [], [], [], []
            for i, ids in enumerate(texts, row):
                ids = np.concatenate((ids, end))
                for start in range(0, len(ids), window):
                    rows.append(i)
                    starts.append(start)
                    totals.append(len(ids))
                    pieces.append(ids[start:start + window].tobytes())
            row += len(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
                 pa.array([len(p) // 4 for p in pieces], pa.int64()), pa.array(totals, pa.int64()),
                 pa.array(pieces, pa.binary())],
                names=[batch.schema.names[0], "start", "length", "doc_tokens", "tokens"])


def token_pieces(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", vocabulary: str | None = None,
                 window: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise whole texts, end each with the end token, and cut them into windows.

    Returns a row per piece: the id, ``start`` (the document's tokens before
    it), ``length``, ``doc_tokens`` and ``tokens``, the piece's ids as
    little-endian unsigned 32-bit numbers.  A null or empty text has the end
    token alone.  Other columns are ignored.
    """
    prepare_workers(docs.sparkSession)
    path = vocabulary or default_vocabulary()
    texts = docs.select(id_column, text_column)
    return texts.mapInArrow(lambda batches: _cut_texts(batches, path, window), f"{columns_ddl(docs.select(id_column))}, {PIECES}")


class OpenWindows:
    """Windows by remaining room; a segment tree over the room finds the tightest one that fits."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.tree = [0] * (2 * self.leaves)  # number of windows below each node
        self.windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.tree[node] += change
            node >>= 1

    def put(self, window: int, room: int) -> None:
        if room:
            self.windows[room].append(window)
            self._add(room, 1)

    def tightest(self, length: int) -> tuple[int, int] | None:
        """Take out the window with the least room of at least ``length``: its number and room."""
        node = length + self.leaves
        while not self.tree[node]:
            while node & 1:  # a right child: nothing further right below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.tree[2 * node])
        room = node - self.leaves
        self._add(room, -1)
        return self.windows[room].pop(), room


def best_fit(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """The window and the offset in it of each piece, packed longest first."""
    window, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened, number = OpenWindows(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = opened.tightest(length)
        if found is None:
            found, number = (number, capacity), number + 1
        window[i], offset[i] = found[0], capacity - found[1]
        opened.put(found[0], found[1] - length)
    return window, offset


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there.

    ``pieces`` has a ``length`` of at most ``capacity``; its other columns stay.
    Offsets leave no gap; only a sequence's end is padded.
    """
    prepare_workers(pieces.sparkSession)
    pieces = saved(pieces)
    groups = max(1, round(pieces.count() / group_pieces))

    def run(table: pa.Table) -> pa.Table:
        window, offset = best_fit(table["length"].to_numpy(), capacity)
        return (table.append_column("sequence_id", pa.array(window + (table["packing_group"][0].as_py() << 40)))
                .append_column("offset", pa.array(offset)).drop_columns(["packing_group"]))

    group = F.pmod(F.xxhash64(*pieces.columns), F.lit(groups))
    return (pieces.withColumn("packing_group", group).groupBy("packing_group")
            .applyInArrow(run, columns_ddl(pieces) + ", sequence_id long, offset long"))


def packed_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", vocabulary: str | None = None,
                     capacity: int = SEQUENCE_TOKENS, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Tokenise texts and pack them into sequences in one pass, keeping documents near their neighbours.

    Returns the rows of :func:`token_pieces`, ``tokens`` included, with
    ``sequence_id`` and ``offset``.  Each task packs about ``group_tokens`` at a
    time in the order in which it reads them, so an order made earlier, such as
    shuffled shards, holds but for such groups; nothing is shuffled here.  An
    empty table gives an empty one.
    """
    prepare_workers(docs.sparkSession)
    path = vocabulary or default_vocabulary()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, waiting, tokens = TaskContext.get().partitionId() << 40, [], 0
        for batch in chain(_cut_texts(batches, path, capacity), [None]):
            if batch is not None:
                waiting.append(batch)
                tokens += pc.sum(batch["length"]).as_py() or 0
            if waiting and (batch is None or tokens >= group_tokens):
                group = pa.Table.from_batches(waiting).combine_chunks()
                window, offset = best_fit(group["length"].to_numpy(), capacity)
                group = (group.append_column("sequence_id", pa.array(first + window)).append_column("offset", pa.array(offset))
                         .take(np.lexsort((offset, window))))
                yield from group.to_batches(PART_ROWS)
                first, waiting, tokens = first + int(window.max(initial=-1)) + 1, [], 0
                del group
                release_memory()

    return docs.select(id_column, text_column).mapInArrow(
        pack, f"{columns_ddl(docs.select(id_column))}, {PIECES}, sequence_id long, offset long")


def run_sequence_packing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its tokens."""
    pieces = token_pieces(spark.read.parquet(table_path(source_dir, "documents")))
    return pack_pieces(pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens"))
