"""Document quality by a factorisation machine.

Features are a text's distinct words (hashed), statistics of its structure,
and numeric metadata.  Every feature has a weight and a short vector; pairs of
features interact by their vectors' product.  All pairs together cost linear
time, because their sum is half of the squared sum less the sum of squares.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.labelled import Adam, fitted_in_task, labelled_sample, scored
from ridelake.llm.language import held_out
from ridelake.llm.text import PLAIN_WORDS, find_words, prepare_workers, span_hashes, text_slices
from ridelake.sources.tables import table_path

# Labelled documents to fit on (about), word buckets, length of the interaction vectors, and training.
SAMPLE_DOCUMENTS, BUCKETS, RANK, PASSES, BATCH_DOCUMENTS = 8_000, 1 << 14, 6, 12, 256
RATE, PENALTY = 0.02, 1e-4
METADATA = ("n_chars",)
# Share of a text's bytes that are of each kind.
KINDS = [np.isin(np.arange(256), list(k)) for k in (b"0123456789", b".,;:", b"!?", b"*#$%&|~^<>{}[]\\/_=+@", b"\n", b" ")]
UPPER = np.isin(np.arange(256), np.arange(65, 91))


def document_features(columns: Sequence[pa.Array]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of texts: word buckets, each text's first one (and the end), and a matrix of its other features.

    The first column is the text, the others are numeric metadata.
    """
    raw = pc.fill_null(columns[0], "")
    upper = pc.count_substring_regex(raw, "[A-Z]").to_numpy(zero_copy_only=False)
    meta = [np.nan_to_num(pc.cast(c, pa.float64()).to_numpy(zero_copy_only=False), nan=-1.0) for c in columns[1:]]
    for low, high, data, offsets in text_slices(columns[0]):
        starts, ends, first = find_words(data, offsets, PLAIN_WORDS)
        hashes, count = span_hashes(data, starts, ends), np.diff(first)
        text = np.repeat(np.arange(high - low), count)
        keys = np.unique(text.astype(np.uint64) << np.uint64(14) | hashes % np.uint64(BUCKETS))
        cuts = np.searchsorted(keys, np.arange(high - low + 1, dtype=np.uint64) << np.uint64(14))
        size = np.maximum(np.diff(offsets), 1)
        sums = [np.diff(np.r_[0, np.cumsum(kind[data])][offsets]) / size for kind in KINDS]
        known = np.maximum(count, 1)
        statistics = [np.log1p(count), upper[low:high] / size, np.bincount(text, ends - starts, high - low) / known / 10,
                      np.diff(cuts) / known, *sums]
        statistics += [x for m in meta for x in (np.log1p(np.maximum(m[low:high], 0)) / 10, m[low:high] < 0)]
        yield (keys & np.uint64(BUCKETS - 1)).astype(np.int64), cuts, np.stack(statistics, axis=1).astype(float)


def _sums(weights: np.ndarray, words: np.ndarray, cuts: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Sum of each text's word rows of ``weights``, each text's times its share."""
    text = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
    return np.stack([np.bincount(text, column[words], len(cuts) - 1) for column in weights.T], axis=1) * share[:, None]


def _logits(model: dict[str, np.ndarray], words: np.ndarray, cuts: np.ndarray, other: np.ndarray) -> tuple:
    """Scores before the logistic function, and the sums that their gradient needs."""
    other = (other - model["centre"]) / model["spread"]
    # A text's words count as one feature vector of length one.
    share = 1 / np.sqrt(np.maximum(np.diff(cuts), 1))
    both = np.concatenate((model["word_weight"], model["word_vectors"], model["word_vectors"] ** 2), axis=1)
    rank = model["word_vectors"].shape[1]
    sums = _sums(both, words, cuts, share)
    total = sums[:, 1:rank + 1] + other @ model["vectors"]
    squares = sums[:, rank + 1:] * share[:, None] + other ** 2 @ model["vectors"] ** 2
    linear = model["bias"][0] + sums[:, 0] + other @ model["weight"][:, 0]
    return linear + 0.5 * (total ** 2 - squares).sum(axis=1), total, other, share


def _fit(table: pa.Table) -> dict[str, np.ndarray]:
    label, rng = table["label"].to_numpy().astype(float), np.random.default_rng(0)
    parts = list(document_features([table[c].combine_chunks() for c in table.column_names if c != "label"]))
    texts = [(words[a:b]) for words, cuts, _ in parts for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    other = np.concatenate([x for _, _, x in parts])
    spread = other.std(axis=0)
    model = {"centre": other.mean(axis=0), "spread": np.where(spread > 1e-9, spread, 1.0),
             "bias": np.zeros(1), "weight": np.zeros((other.shape[1], 1)), "word_weight": np.zeros((BUCKETS, 1)),
             "vectors": rng.normal(0, 0.05, (other.shape[1], RANK)), "word_vectors": rng.normal(0, 0.05, (BUCKETS, RANK))}
    learned = ["bias", "weight", "word_weight", "vectors", "word_vectors"]
    steps = Adam([model[name] for name in learned], RATE)
    for _ in range(PASSES):
        for batch in np.array_split(rng.permutation(len(label)), -(-len(label) // BATCH_DOCUMENTS)):
            words = np.concatenate([texts[i] for i in batch])
            cuts = np.cumsum([0, *(len(texts[i]) for i in batch)])
            logits, total, x, share = _logits(model, words, cuts, other[batch])
            error = (1 / (1 + np.exp(-logits)) - label[batch]) / len(batch)
            text = np.repeat(np.arange(len(batch)), np.diff(cuts))
            pull = (error * share)[text]
            weight = np.bincount(words, pull, BUCKETS)
            own = np.bincount(words, pull * share[text], BUCKETS)
            vectors = np.stack([np.bincount(words, pull * column[text], BUCKETS) for column in total.T], axis=1)
            steps.step([np.array([error.sum()]), (x.T @ error)[:, None] + PENALTY * model["weight"],
                        weight[:, None] + PENALTY * model["word_weight"],
                        x.T @ (error[:, None] * total) - (x ** 2).T @ error[:, None] * model["vectors"] + PENALTY * model["vectors"],
                        vectors - own[:, None] * model["word_vectors"] + PENALTY * model["word_vectors"]])
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                label_column: str = "quality", metadata: Sequence[str] = METADATA,
                sample_documents: int = SAMPLE_DOCUMENTS) -> dict[str, np.ndarray]:
    """Fit the machine on about ``sample_documents`` labelled documents; without any the result is empty."""
    prepare_workers(docs.sparkSession)
    columns = [F.col(text_column).alias("text"), *(F.col(c).cast("double").alias(f"meta_{i}") for i, c in enumerate(metadata))]
    sample = labelled_sample(docs, labels, label_column, columns, sample_documents, id_column)
    return fitted_in_task(sample, _fit)


def score_quality(docs: DataFrame, model: dict[str, np.ndarray], id_column: str = "doc_id", text_column: str = "text",
                  metadata: Sequence[str] = METADATA) -> DataFrame:
    """The id and the probability that the whole text is of good quality.

    A null text counts as empty, missing metadata as unknown; with an empty model every text scores 0.5.
    """
    prepare_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(columns: Sequence[pa.Array]) -> Iterator[np.ndarray]:
        for words, cuts, other in document_features(columns):
            logits = _logits(shared.value, words, cuts, other)[0] if shared.value else np.zeros(len(other))
            yield 1 / (1 + np.exp(-np.clip(logits, -500, 500)))

    return scored(docs, [text_column, *metadata], id_column, score)


def run_quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of three quarters of them."""
    docs, labels = (spark.read.parquet(table_path(source_dir, name)) for name in ("documents", "labels"))
    kept = held_out("doc_id", 4, 2)
    scores = score_quality(docs, fit_quality(docs, labels.where(~kept)))
    return scores.select("doc_id", kept.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
