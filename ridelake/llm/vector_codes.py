"""Compact codes for embeddings: each part of a vector becomes the number of its nearest codebook entry.

Everything is integer arithmetic.  Components are scaled and floored, each
vector is cut into equal parts, and every part position has a codebook that a
few rounds of assignment and averaging refine.  Distances are compared after a
Walsh-Hadamard transform, which multiplies all squared distances by the same
known factor and moves most of a smooth part's energy into the first
coefficients; so most entries are out of the running after one or two of them.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.components import saved
from ridelake.llm.text import prepare_workers
from ridelake.llm.vectors import as_list_array, dimensions
from ridelake.operators.joins import dimension
from ridelake.sources.tables import table_path

SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
# Sums of components travel between tasks in limbs of so many bits, so that they never overflow.
LIMB_BITS = 32
LARGEST_LONG = (1 << 63) - 1


def sequency_matrix(length: int) -> np.ndarray:
    """The Walsh-Hadamard matrix for parts of ``length``, its rows ordered by their number of sign changes.

    Its size is the next power of two, and its columns beyond ``length`` are left out, since they meet zeros only.
    """
    matrix = np.ones((1, 1), np.int64)
    while len(matrix) < length:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    changes = (matrix[:, 1:] != matrix[:, :-1]).sum(axis=1)
    return matrix[np.argsort(changes), :length]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts`` the nearest row of ``entries`` (ties: the lower one) and the squared distance.

    The entry that is nearest in the first coefficient gives each row a limit.
    Differences are then added up coefficient by coefficient, and entries
    beyond the limit are dropped on the way.
    """
    transform = sequency_matrix(parts.shape[1])
    coefficients, wanted = parts @ transform.T, entries @ transform.T
    sums = (coefficients[:, :1] - wanted[None, :, 0]) ** 2
    first = sums.argmin(axis=1)
    limit = ((coefficients - wanted[first]) ** 2).sum(axis=1)
    row, entry = np.nonzero(sums <= limit[:, None])
    sums = sums[row, entry]
    for at in range(1, len(transform)):
        sums = sums + (coefficients[row, at] - wanted[entry, at]) ** 2
        near = sums <= limit[row]
        row, entry, sums = row[near], entry[near], sums[near]
    starts = np.searchsorted(row, np.arange(len(parts)))
    least = np.minimum.reduceat(sums, starts) if len(parts) else sums
    best = np.flatnonzero(sums == least[row])
    best = best[np.searchsorted(row[best], np.arange(len(parts)))]
    return entry[best], least // len(transform)


def scaled_parts(column: pa.Array, scale: int, parts: int) -> np.ndarray:
    """Vectors of equal length as integers, by part position, row and component; short last parts end in zeros.

    Numbers so large that squared distances could pass 64 bits become Python integers.
    """
    size = len(column.flatten()) // max(len(column), 1)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), size)
    width = math.ceil(size / parts)
    if np.abs(values).max(initial=0) * scale < (1 << 29) / max(width, 1) ** 1.5:
        whole = np.floor(values * scale).astype(np.int64)
    else:
        whole = np.array([[math.floor(v * scale) if abs(v) < 1 << 53 else int(v) * scale for v in row]
                          for row in values.tolist()], object).reshape(len(column), size)
    padded = np.zeros((len(column), width * parts), whole.dtype)
    padded[:, :size] = whole
    return padded.reshape(len(column), parts, width).transpose(1, 0, 2)


def assigned(column: pa.Array, books: list[np.ndarray], scale: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The parts of a column of vectors, the entry of each part and its squared distance (by part position and row)."""
    parts = scaled_parts(column, scale, len(books))
    found = [nearest_entries(points, book) for points, book in zip(parts, books)]
    return parts, np.array([entry for entry, _ in found]), np.array([gaps for _, gaps in found])


def _limbs(number: int) -> Iterator[int]:
    """``number`` in base 2 to the ``LIMB_BITS``, lowest first; the last limb carries the sign."""
    while not -(1 << LIMB_BITS) < number < 1 << LIMB_BITS:
        yield number & ((1 << LIMB_BITS) - 1)
        number >>= LIMB_BITS
    yield number


def summing(books: list[np.ndarray], scale: int) -> Callable:
    """A task body that adds up the parts assigned to each entry.

    It returns one row per part position, entry, component and limb; component -1 counts the parts.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(book), book.shape[1] + 1), object) for book in books]
        for batch in batches:
            if not batch.num_rows:
                continue
            parts, entries, _ = assigned(batch.column(0), books, scale)
            for total, points, entry in zip(totals, parts, entries):
                counted = np.concatenate((points, np.ones((len(points), 1), points.dtype)), axis=1)
                order = np.argsort(entry, kind="stable")
                used, starts = np.unique(entry[order], return_index=True)
                total[used] += np.add.reduceat(counted[order], starts, axis=0)
        rows = [(part, entry, at if at < total.shape[1] - 1 else -1, limb, value)
                for part, total in enumerate(totals) for entry, at in zip(*np.nonzero(total))
                for limb, value in enumerate(_limbs(int(total[entry, at])))]
        columns = np.array(rows, np.int64).reshape(-1, 5).T
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["part", "entry", "at", "limb", "value"])

    return sums


def _averaged(rows: DataFrame, books: list[np.ndarray], scale: int) -> list[np.ndarray]:
    """The codebooks with every used entry replaced by the floored mean of its parts."""
    summed = (rows.select("vector").mapInArrow(summing(books, scale), "part long, entry long, at long, limb long, value long")
              .groupBy("part", "entry", "at", "limb").agg(F.sum("value").alias("value")))
    totals: dict[tuple[int, int, int], int] = {}
    for part, entry, at, limb, value in summed.collect():  # bounded by the size of the codebooks
        totals[part, entry, at] = totals.get((part, entry, at), 0) + (value << LIMB_BITS * limb)
    result = []
    for part, book in enumerate(books):
        new = book.astype(object)
        for entry in range(len(book)):
            count = totals.get((part, entry, -1))
            if count:
                new[entry] = [totals.get((part, entry, at), 0) // count for at in range(book.shape[1])]
        result.append(_compact(new))
    return result


def _compact(book: np.ndarray) -> np.ndarray:
    """The same integers in 64 bits, if distances to them are sure to fit."""
    fits = np.abs(book).max(initial=0) < (1 << 29) / max(book.shape[1], 1) ** 1.5
    return book.astype(np.int64) if fits else book


def fit_codebooks(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", scale: int = SCALE,
                  parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> list[np.ndarray]:
    """One integer codebook per part position, learnt from all vectors.

    Codebooks start from the vectors with the smallest ids (ties: the smaller
    vector).  Fewer vectors than ``entries`` give smaller codebooks, and no
    vector gives empty ones.  See :func:`encode_vectors` for rows that take no part.
    """
    prepare_workers(vectors.sparkSession)
    rows = _usable(vectors, id=id_column, vector=vector_column)
    seeds = rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()
    books = [_compact(book) for book in scaled_parts(seeds["vector"].combine_chunks(), scale, parts)]
    for _ in range(rounds if seeds.num_rows else 0):
        books = _averaged(rows, books, scale)
    return books


def _usable(vectors: DataFrame, **columns: str) -> DataFrame:
    """The named columns, for rows whose vector has the usual length and finite components only."""
    rows = vectors.select(*(F.col(name).alias(alias) for alias, name in columns.items()))
    size = dimensions(rows, "vector")
    finite = F.forall("vector", lambda x: F.abs(x) < F.lit(math.inf))  # nan is greater than infinity here
    return rows.where((F.size("vector") == size) & finite)


def encode_vectors(vectors: DataFrame, books: list[np.ndarray], id_column: str = "vec_id",
                   vector_column: str = "embedding", group_column: str = "label", scale: int = SCALE) -> DataFrame:
    """The code of each vector: two hex digits per part, and the squared distance that coding costs.

    Returns the id, ``code``, ``error`` and the value of ``group_column`` as
    ``group``.  Rows are left out whose vector is null, has another length than
    most, or holds null or non-finite components; zero vectors and repeated
    rows are coded like others.  An error beyond 64 bits is null.  Where the
    length isn't a multiple of the number of parts, vectors end in zeros.
    """
    prepare_workers(vectors.sparkSession)
    kept = _usable(vectors, id=id_column, vector=vector_column, group=group_column)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, entries, gaps = assigned(batch.column(1), books, scale)
                codes = [bytes(code).hex() for code in entries.T.astype(np.uint8)]
                errors = [e if e <= LARGEST_LONG else None for e in gaps.astype(object).sum(axis=0)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(codes), pa.array(errors, pa.int64()), batch.column(2)],
                    names=["id", "code", "error", "group"])

    kinds = dict(kept.dtypes)
    return (kept.mapInArrow(encode, f"id {kinds['id']}, code string, error long, group {kinds['group']}")
            .withColumnRenamed("id", id_column))


def decode_vectors(codes: DataFrame, books: list[np.ndarray], scale: int = SCALE, code_column: str = "code") -> DataFrame:
    """``codes`` with ``decoded``, the vector that each code stands for (null for a null code)."""
    prepare_workers(codes.sparkSession)
    centres = [book.astype(np.float64) / scale for book in books]

    @F.arrow_udf("array<double>")
    def decode(column: pa.Array) -> pa.Array:
        known = np.frombuffer(b"".join(bytes.fromhex(c) for c in column.to_pylist() if c is not None), np.uint8)
        known = known.reshape(-1, len(centres))
        points = np.concatenate([centre[known[:, part]] for part, centre in enumerate(centres)], axis=1)
        found = as_list_array(points, pa.float64())
        places = np.cumsum(column.is_valid().to_numpy(zero_copy_only=False)) - 1
        return found.take(pa.array(places, mask=column.is_null().to_numpy(zero_copy_only=False)))

    return codes.withColumn("decoded", decode(code_column))


def codebook_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components as decimal numbers, joined by commas."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()


def run_vector_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes of all embeddings, what coding costs each vector and each label, and the digest of the codebooks."""
    vectors = spark.read.parquet(table_path(source_dir, "embeddings"))
    books = fit_codebooks(vectors)
    coded = saved(encode_vectors(vectors, books))
    costs = coded.groupBy("group").agg(F.when(F.count("error") == F.count("*"), F.try_sum("error")).alias("label_error"))
    costs = dimension(costs.withColumnRenamed("group", "of_group"))
    return (coded.join(costs, F.col("group").eqNullSafe(F.col("of_group")))
            .select("vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256")))
