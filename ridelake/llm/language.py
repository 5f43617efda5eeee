"""Language identification by unigram piece models summed over all segmentations.

Every language has probabilities for the pieces of one fixed public
vocabulary.  A word's likelihood is the sum over all ways to cut it into
pieces, computed by the forward recursion; a text's is the product over its
words.  Piece probabilities are learned from labelled texts by expectation
maximisation over the same segmentations.
"""

from __future__ import annotations

import base64
import os
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.text import (
    LETTER_WORDS,
    LONG_SLICE_BYTES,
    Remembered,
    find_words,
    gathered,
    kept_in_worker,
    prepare_workers,
    release_memory,
    span_hasher,
    span_hashes,
    text_parts,
    text_slices,
)
from ridelake.sources.tables import table_path

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Labelled texts that each language's model is fitted on (about; chosen by a hash of the id).
SAMPLE_TEXTS = 800
WORD_BYTES, ROUNDS = 40, 4
# Keeps unseen pieces possible, and the product over a word's bytes above the smallest double.
LEAST_PROBABILITY = 1e-7
UNKNOWN = "und"


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@kept_in_worker
def _pieces(path: str) -> tuple[np.ndarray, np.ndarray, int]:
    """Sorted hashes of all pieces that can occur in a word, a table of their low bits that rules out most other spans,
    and the length of the longest piece.

    Words are lower-case letters behind a space; pieces with anything else never fit.
    """
    with open(path, "rb") as lines:
        pieces = [p for p in (base64.b64decode(line.split()[0]) for line in lines if line.strip())
                  if re.fullmatch(rb" ?[a-z\x80-\xff]*", p)]
    ends = np.cumsum([len(p) for p in pieces])
    hashes = np.unique(span_hashes(np.frombuffer(b"".join(pieces), np.uint8), np.r_[0, ends[:-1]], ends))
    known = np.zeros(1 << 22, bool)
    known[hashes & np.uint64(len(known) - 1)] = True
    return hashes, known, max(map(len, pieces))


class Lattice:
    """All segmentations of a set of words into pieces; each word is preceded by a space.

    A word of n bytes has n + 1 nodes, one before each byte and one at its
    end; an arc is a piece that leads from node to node.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, path: str):
        hashes, known, longest = _pieces(path)
        self.order = np.argsort(starts - ends, kind="stable")  # longest first
        lengths = (ends - starts)[self.order] + 1
        begin = np.cumsum(lengths) - lengths
        text = data[np.maximum(gathered(starts[self.order] - 1, lengths), 0)]
        text[begin] = 32
        self.first = begin + np.arange(len(begin))
        self.last, self.size = self.first + lengths, len(text) + len(begin)
        hashed, self.arcs = span_hasher(text), []  # arcs with one end position and length, in order of the end
        for end in range(1, int(lengths[0]) + 1 if len(lengths) else 0):
            words = begin[:np.searchsorted(-lengths, -end, "right")]
            for size in range(1, min(end, longest) + 1):
                keys = hashed(words + (end - size), words + end)
                maybe = np.flatnonzero(known[keys & np.uint64(len(known) - 1)])
                piece = np.minimum(np.searchsorted(hashes, keys[maybe]), len(hashes) - 1)
                good = hashes[piece] == keys[maybe]
                if good.any():
                    node = self.first[maybe[good]].astype(np.int32)
                    self.arcs.append((node + (end - size), node + end, piece[good].astype(np.int32)))

    def forward(self, p: np.ndarray) -> np.ndarray:
        """Probability of what precedes each node; ``p`` has a row per piece and a column per model."""
        before = np.zeros((self.size, p.shape[1]))
        before[self.first] = 1
        for a, b, piece in self.arcs:
            before[b] += before[a] * p[piece]
        return before

    def scores(self, p: np.ndarray) -> np.ndarray:
        """Log likelihood of each word (in the given order) under each model."""
        out = np.empty((len(self.order), p.shape[1]))
        out[self.order] = np.log(self.forward(p)[self.last])
        return out

    def expected(self, p: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Expected uses of every piece when the words occur ``counts`` times under one model."""
        before, after, uses = self.forward(p[:, None])[:, 0], np.zeros(self.size), np.zeros(len(p))
        after[self.last] = counts[self.order] / before[self.last]
        for a, b, piece in reversed(self.arcs):
            flow = after[b] * p[piece]
            uses += np.bincount(piece, before[a] * flow, len(p))
            after[a] += flow
        return uses


def _distinct_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Starts and ends of the distinct words, which of them each word is, each text's first word, and the hashes."""
    starts, ends, first = find_words(data, offsets, LETTER_WORDS)
    parts = (ends - starts + WORD_BYTES - 1) // WORD_BYTES
    if len(parts) and parts.max() > 1:  # a longer run of letters counts as several words
        before = np.r_[0, np.cumsum(parts)]
        nth = np.arange(before[-1]) - np.repeat(before[:-1], parts)
        cuts = np.repeat(starts, parts) + nth * WORD_BYTES
        for _ in range(3):  # back to where a character begins
            cuts -= (nth > 0) & (data[cuts] & 0xC0 == 0x80)
        finish, last = np.repeat(ends, parts), np.r_[nth[1:] == 0, True]
        starts, ends, first = cuts, np.where(last, finish, np.r_[cuts[1:], 0]), before[first]
    hashes, sample, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    return starts[sample], ends[sample], which, first, hashes


def _fit(path: str):
    def run(texts: pa.Table) -> pa.Table:
        """Piece probabilities of one language; words that several runs of texts share count in each."""
        hashes, *_ = _pieces(path)
        lattices = []
        for _, _, data, offsets in text_slices(pc.utf8_lower(texts["text"].combine_chunks())):
            starts, ends, which, *_ = _distinct_words(data, offsets)
            if len(which):
                lattices.append((Lattice(data, starts, ends, path), np.bincount(which)))
        p = np.full(len(hashes), 1 / len(hashes))
        for _ in range(ROUNDS if lattices else 0):
            uses = sum(lattice.expected(p, counts) for lattice, counts in lattices)
            p = np.maximum(uses / uses.sum(), LEAST_PROBABILITY)
        lattices.clear()
        release_memory()
        return pa.table({"language": texts["language"].slice(0, 1), "p": pa.array([p.tolist()])})
    return run


@kept_in_worker
def _scored_words(model: str) -> Remembered:
    """What a worker remembers of one model's word scores."""
    return Remembered()


@dataclass(frozen=True)
class LanguageModel:
    name: str
    vocabulary: str
    languages: list[str]
    probabilities: np.ndarray  # a row per piece, a column per language


def fit_languages(labelled: DataFrame, text_column: str = "text", language_column: str = "lang",
                  id_column: str = "doc_id", vocabulary: str | None = None,
                  sample_texts: int = SAMPLE_TEXTS) -> LanguageModel:
    """Learn every language's piece probabilities from about ``sample_texts`` whole texts of it.

    Rows without a language or text are left out.
    """
    prepare_workers(labelled.sparkSession)
    path = vocabulary or default_vocabulary()
    rows = labelled.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                           F.col(language_column).alias("language")).where("language is not null and text is not null")
    shares = rows.groupBy("language").agg((sample_texts * 1e6 / F.count("*")).alias("share"))
    sample = (rows.join(F.broadcast(shares), "language")  # a row per language
              .where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < F.col("share")).select("language", "text"))
    fitted = sample.groupBy("language").applyInArrow(_fit(path), "language string, p array<double>").collect()
    fitted.sort(key=lambda row: row["language"])
    columns = [np.array(row["p"]) for row in fitted]
    return LanguageModel(uuid.uuid4().hex, path, [row["language"] for row in fitted],
                         np.stack(columns, axis=1) if columns else np.zeros((0, 0)))


def identify_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text",
                       kept: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Predict the language of every whole text.

    Returns the ``kept`` columns, ``lang_pred`` and ``score``, the language's
    share of the likelihood under all languages.  A text that is null or has no letter, and
    any text when the model knows no language, is ``und`` with score 0.  Equal
    likelihoods go to the first language by name.  Other columns are ignored.
    """
    prepare_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def identify(column: pa.Array) -> pa.Array:
        known, names, scores = shared.value, [], [np.zeros(0)]
        for part in text_parts(column):
            texts = pc.fill_null(part, "")
            lettered = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
            for low, high, data, offsets in text_slices(pc.utf8_lower(texts), LONG_SLICE_BYTES):
                if not known.languages or not lettered[low:high].any():
                    names += [UNKNOWN] * (high - low)
                    scores.append(np.zeros(high - low))
                    continue
                starts, ends, which, first, hashes = _distinct_words(data, offsets)
                scored = _scored_words(known.name)
                rows = scored.places(hashes, lambda new: Lattice(
                    data, starts[new], ends[new], known.vocabulary).scores(known.probabilities).astype(np.float32))[which]
                text = np.repeat(np.arange(high - low), np.diff(first))
                sums = np.stack([np.bincount(text, column[rows], high - low) for column in scored.rows.T], axis=1)
                best = sums.argmax(axis=1)
                shares = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
                scores.append(np.where(lettered[low:high], shares, 0))
                names += [known.languages[b] if x else UNKNOWN for b, x in zip(best, lettered[low:high], strict=True)]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(scores))], ["lang_pred", "score"])

    # Marked so that a later filter on the result doesn't make Spark compute it twice.
    found = identify.asNondeterministic()(F.col(text_column)).alias("its language")
    return docs.select(*kept, found).select(*kept, "its language.*")


def held_out(id_column: str, parts: int, part: int):
    """Whether an id falls in the part kept from training: ``crc32(id as text) mod parts = part``."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % parts == part


def run_language_identification(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled four fifths of them."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    kept = held_out("doc_id", 5, 0)
    model = fit_languages(docs.where(~kept))
    return identify_languages(docs, model).select("doc_id", kept.alias("held_out"), "lang_pred", "score")
