"""Bounded samples of labelled documents to fit text classifiers on."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.text import in_parts


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, columns: Sequence[str], documents: int,
                    id_column: str = "doc_id") -> DataFrame:
    """About ``documents`` rows of ``docs`` that have a label, chosen by a hash of the id.

    Returns ``label`` (0 or 1) and the named columns.  The chosen labels are
    few by construction, so the documents are read in place, not shuffled.
    """
    known = labels.select(F.col(id_column).alias("labelled_id"), F.col(label).cast("int").alias("its label")).where(
        "`its label` in (0, 1) and labelled_id is not null")
    share = documents * 1e6 / max(1, known.count())
    chosen = known.where(F.pmod(F.xxhash64("labelled_id"), F.lit(1_000_000)) < F.lit(share)).dropDuplicates(["labelled_id"])
    rows = docs.select(F.col(id_column).alias("its id"), *columns)
    return (rows.join(F.broadcast(chosen), F.col("its id") == F.col("labelled_id"))
            .select(F.col("its label").alias("label"), *rows.columns[1:]))


class Adam:
    """Gradient steps with per-parameter rates, in place."""

    def __init__(self, parameters: Sequence[np.ndarray], rate: float):
        self.parameters, self.rate, self.turn = parameters, rate, 0
        self.moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        self.turn += 1
        rate = self.rate * np.sqrt(1 - 0.999 ** self.turn) / (1 - 0.9 ** self.turn)
        for p, g, (mean, square) in zip(self.parameters, gradients, self.moments, strict=True):
            mean += 0.1 * (g - mean)
            square += 0.001 * (g * g - square)
            p -= rate * mean / (np.sqrt(square) + 1e-8)


def fitted_in_task(sample: DataFrame, fit) -> dict[str, np.ndarray]:
    """Run ``fit(table)`` on a bounded sample in one executor task and return its named arrays."""
    def run(table: pa.Table) -> pa.Table:
        arrays = fit(table)
        return pa.table({"name": list(arrays), "shape": [list(a.shape) for a in arrays.values()],
                         "data": pa.array([a.astype(np.float64).ravel() for a in arrays.values()], pa.list_(pa.float64()))})

    rows = sample.groupBy(F.lit(0).alias("all")).applyInArrow(run, "name string, shape array<long>, data array<double>")
    return {row["name"]: np.array(row["data"]).reshape(row["shape"]) for row in rows.collect()}


def scored(docs: DataFrame, columns: Sequence[str], id_column: str, score) -> DataFrame:
    """The id and ``score(columns)``, where ``score`` yields the scores of each batch's rows in parts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            parts = np.concatenate([np.zeros(0), *score(batch.columns[1:])])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(parts)], names=[id_column, "score"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, *columns).mapInArrow(run, f"`{id_column}` {kind}, score double")
