"""Words of whole Arrow text columns, found with array operations on their bytes.

Texts are never copied into Python strings here: an Arrow column is one byte
buffer with offsets, so word boundaries and 64-bit word hashes of many texts
come from a few NumPy passes.  Upper-case ASCII letters are folded; a byte's
class decides where words begin and end.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import lru_cache, wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from ridelake.session import ship_package

# Texts are worked on in runs of about this many bytes (one longer text forms its own run),
# which bounds a task's memory whatever the batch size.
SLICE_BYTES = 1 << 20
# Rows that are converted or copied at a time.
PART_ROWS = 1_000
BATCH_LIMITS = {"spark.sql.execution.arrow.maxRecordsPerBatch": PART_ROWS, "spark.sql.execution.arrow.maxBytesPerBatch": 4 << 20}
# Where distinct words are worked on once per run, longer runs save more than they take.
LONG_SLICE_BYTES = 2 << 20

SPACE, WORD, DIGIT, MARK, GLUE = 0, 1, 2, 3, 255

_U64 = np.uint64
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _byte_classes(space: bytes, glue: bytes = b"") -> np.ndarray:
    classes = np.full(256, WORD, np.uint8)
    classes[list(space)] = SPACE
    classes[list(glue)] = GLUE
    return classes


WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
# Words between white space, as in ``[^\x20\x09-\x0D]+``.
PLAIN_WORDS = _byte_classes(WHITE_SPACE)
# Runs of letters: ASCII letters and every byte of a non-ASCII character.
LETTER_WORDS = _byte_classes(bytes(b for b in range(128) if not chr(b).isalpha()))


def prepare_workers(spark: SparkSession) -> None:
    """Make the package importable in Python workers, and send them texts in batches of bounded rows and bytes."""
    ship_package(spark)
    for key, limit in BATCH_LIMITS.items():
        if not 0 < int(spark.conf.get(key).rstrip("b")) <= limit:
            spark.conf.set(key, str(limit))


def release_memory() -> None:
    """Hand freed memory back to the system, since Python workers live on between tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


_kept: dict[str, list[Callable]] = {}


def kept_in_worker(function: Callable) -> Callable:
    """Cache the last result of ``function`` until a function of another module that is cached this way is called.

    Workers outlive the operator that started them; so they hold the vocabularies and models of one operator at a time.
    """
    cached = lru_cache(maxsize=1)(function)
    _kept.setdefault(function.__module__, []).append(cached)

    @wraps(function)
    def call(*arguments):
        for module, others in _kept.items():
            if module != function.__module__:
                for other in others:
                    other.cache_clear()
        return cached(*arguments)

    return call


def text_parts(column: pa.Array) -> Iterator[pa.Array]:
    """The same texts in runs of a bounded number of rows; the memory of each is handed back before the next."""
    for at in range(0, len(column), PART_ROWS):
        yield column.slice(at, PART_ROWS)
        release_memory()


def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of a bounded number of rows."""
    for batch in batches:
        for at in range(0, batch.num_rows, PART_ROWS):
            yield batch.slice(at, PART_ROWS)
        del batch
        release_memory()


def text_slices(column: pa.Array, budget: int = SLICE_BYTES,
                lower: bool = True) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts: first row, end row, bytes (A-Z in lower case if ``lower``), the texts' offsets in them (null: empty)."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + budget, "right")) - 1)
        data = raw[offsets[first]:offsets[end]]
        yield first, end, _LOWER[data] if lower else data, offsets[first:end + 1] - offsets[first]
        first = end


def find_words(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and for each text the index of its first word (one more entry at the end).

    A word also ends where the class changes, unless one of the two bytes is glue.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    kind = classes[data]
    inside = kind != SPACE
    joined = (kind[1:] == kind[:-1]) | (kind[1:] == GLUE) | (kind[:-1] == GLUE)
    begins = inside.copy()
    begins[1:] &= ~(joined & inside[:-1])
    text_starts = offsets[:-1][offsets[:-1] < len(data)]
    begins[text_starts] = inside[text_starts]
    finishes = inside.copy()
    finishes[:-1] &= begins[1:] | ~inside[1:]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, offsets)


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values whose every output bit depends on all input bits."""
    values = (values ^ (values >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> _U64(27))) * _U64(0x94D049BB133111EB)
    return values ^ (values >> _U64(31))


_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * _U64(0xD1342543DE82EF95))
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(0, np.uint64), np.ones(0, np.uint64))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < size:
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers = (tables[0], tables[1])
    return _powers


def span_hasher(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that gives 64-bit hashes of byte spans of ``data`` by their starts and ends.

    Equal spans have equal hashes wherever they lie.
    """
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[:len(data)], out=sums[1:])
    return lambda starts, ends: mixed((sums[ends] - sums[starts]) * inverses[starts])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hashes of some spans (see :func:`span_hasher`)."""
    return span_hasher(data)(starts, ends)


class Remembered:
    """Results for words seen before, found by hash; forgotten together when there are too many.

    ``rows`` has a row for each word in the order of computation.
    """

    def __init__(self, limit: int = 600_000):
        self.limit = limit
        self.forget()

    def forget(self) -> None:
        self.hashes, self.order, self.rows = np.zeros(0, np.uint64), np.zeros(0, np.int64), None

    def places(self, hashes: np.ndarray, compute: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Where in ``rows`` the results of distinct sorted hashes are; ``compute`` gets the indices of new ones."""
        at = np.searchsorted(self.hashes, hashes)
        seen = np.zeros(len(hashes), bool)
        inside = np.flatnonzero(at < len(self.hashes))
        seen[inside] = self.hashes[at[inside]] == hashes[inside]
        if len(self.hashes) + (~seen).sum() > self.limit:
            self.forget()
            at, seen = np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        new = np.flatnonzero(~seen)
        if len(new) or self.rows is None:
            rows = compute(new)
            self.order = np.insert(self.order, at[new], len(self.hashes) + np.arange(len(new)))
            self.hashes = np.insert(self.hashes, at[new], hashes[new])
            self.rows = rows if self.rows is None else np.concatenate((self.rows, rows))
        return self.order[np.searchsorted(self.hashes, hashes)]


def gathered(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of the given runs, one run after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def columns_ddl(df: DataFrame) -> str:
    """The columns of ``df`` as a schema string."""
    return ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)
