"""Toxic documents and the sentences that make them so.

Labels exist for documents only.  Each sentence gets a probability from the
words in it, and a document is toxic unless all its sentences are harmless
(noisy-or), so training on document labels teaches which sentences offend.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.labelled import Adam, fitted_in_task, labelled_sample, scored
from ridelake.llm.language import held_out
from ridelake.llm.text import LETTER_WORDS, find_words, in_parts, prepare_workers, span_hashes, text_slices
from ridelake.sources.tables import table_path

# Labelled documents to fit on (about), word buckets, documents a word must occur in to count, and training steps.
SAMPLE_DOCUMENTS, BUCKETS, LEAST_DOCUMENTS, STEPS = 8_000, 1 << 18, 4, 150
RATE, PENALTY, FIRST_BIAS = 0.1, 2e-4, -6.0
SENTENCE_ENDS = np.isin(np.arange(256), list(b".!?\n"))


def sentence_words(column: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """For runs of texts: each word's bucket, each sentence's first word, end byte and text, and the texts' offsets."""
    for _, _, data, offsets in text_slices(column):
        starts, ends, _ = find_words(data, offsets, LETTER_WORDS)
        words = (span_hashes(data, starts, ends) % np.uint64(BUCKETS)).astype(np.int64)
        text = np.searchsorted(offsets, starts, "right") - 1
        sentence = np.cumsum(SENTENCE_ENDS[data])[starts] if len(starts) else starts
        first = np.flatnonzero(np.r_[True, (sentence[1:] != sentence[:-1]) | (text[1:] != text[:-1])][:len(starts)])
        last = np.r_[first[1:], len(starts)][:len(first)] - 1
        yield words, first, starts[first], ends[last], text[first], offsets


def _log_harmless(logits: np.ndarray) -> np.ndarray:
    return -np.logaddexp(0, logits)


def _fit(table: pa.Table) -> dict[str, np.ndarray]:
    toxic = table["label"].to_numpy() == 1
    words, firsts, texts, before, rows = [], [], [], 0, 0
    for part, first, _, _, text, offsets in sentence_words(table["text"].combine_chunks()):
        words.append(part)
        firsts.append(first + before)
        texts.append(text + rows)
        before, rows = before + len(part), rows + len(offsets) - 1
    words, first, text = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (words, firsts, texts))
    weights, bias = np.zeros(BUCKETS), np.array([FIRST_BIAS])
    if not toxic.any() or not len(words):
        return {"weights": weights, "bias": bias}
    lengths = np.diff(np.r_[first, len(words)])
    used = np.unique(np.repeat(text, lengths) * BUCKETS + words) % BUCKETS
    common = np.flatnonzero(np.bincount(used, minlength=BUCKETS) >= LEAST_DOCUMENTS)
    place = np.full(BUCKETS, len(common))
    place[common] = np.arange(len(common))
    words, sentence = place[words], np.repeat(np.arange(len(first)), lengths)
    kept = words < len(common)
    words, sentence = words[kept], sentence[kept]
    own = np.zeros(len(common))
    steps = Adam([own, bias], RATE)
    for _ in range(STEPS):
        logits = np.bincount(sentence, own[words], len(first)) + bias[0]
        chance = 1 / (1 + np.exp(-logits))
        clean = np.exp(np.bincount(text, _log_harmless(logits), len(toxic)))
        pull = np.where(toxic, -clean / np.maximum(1 - clean, 1e-6), 1.0)[text] * chance
        steps.step([np.bincount(words, pull[sentence], len(common)) / len(toxic) + PENALTY * np.sign(own),
                    np.array([pull.sum() / len(toxic)])])
    weights[common] = own
    return {"weights": weights, "bias": bias}


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 label_column: str = "toxic", sample_documents: int = SAMPLE_DOCUMENTS) -> dict[str, np.ndarray]:
    """Learn word weights from about ``sample_documents`` labelled documents; without any, all texts score near 0."""
    prepare_workers(docs.sparkSession)
    sample = labelled_sample(docs, labels, label_column, [F.col(text_column).alias("text")], sample_documents, id_column)
    return fitted_in_task(sample, _fit) or {"weights": np.zeros(BUCKETS), "bias": np.array([FIRST_BIAS])}


def score_toxicity(docs: DataFrame, model: dict[str, np.ndarray], id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """The id and the probability that the whole text is toxic; a text that is null or has no word scores 0."""
    prepare_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(columns: Sequence[pa.Array]) -> Iterator[np.ndarray]:
        for words, first, _, _, text, offsets in sentence_words(columns[0]):
            logits = np.add.reduceat(shared.value["weights"][words], first) + shared.value["bias"][0] if len(first) else first
            yield -np.expm1(np.bincount(text, _log_harmless(logits), len(offsets) - 1))

    return scored(docs, [text_column], id_column, score)


def offending_sentences(docs: DataFrame, model: dict[str, np.ndarray], id_column: str = "doc_id",
                        text_column: str = "text", least: float = 0.5) -> DataFrame:
    """Every sentence with a toxicity of at least ``least``: the id, the sentence from first to last word, and ``score``."""
    prepare_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            row = 0
            for words, first, starts, ends, text, offsets in sentence_words(batch.column(1)):
                logits = (np.add.reduceat(shared.value["weights"][words], first) if len(first) else first) + shared.value["bias"][0]
                found = np.flatnonzero(logits >= np.log(least / (1 - least)))
                rows, begin = text[found] + row, offsets[text[found]]
                spans = [batch.column(1)[int(i)].as_py().encode()[a:b].decode() for i, a, b in
                         zip(rows, starts[found] - begin, ends[found] - begin, strict=True)]
                row += len(offsets) - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(spans, pa.string()),
                     pa.array(1 / (1 + np.exp(-logits[found].astype(float))))], names=[id_column, "sentence", "score"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(run, f"`{id_column}` {kind}, sentence string, score double")


def run_toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs, labels = (spark.read.parquet(table_path(source_dir, name)) for name in ("documents", "labels"))
    kept = held_out("doc_id", 5, 0)
    scores = score_toxicity(docs, fit_toxicity(docs, labels.where(~kept)))
    return scores.select("doc_id", kept.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
