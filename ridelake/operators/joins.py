"""Joins against dimension tables.

A dimension is broadcast only after its size is checked.  :func:`dimension`
first bounds the size by the bytes of the files the DataFrame reads (file
metadata only, no job; filters and projections only make the data smaller);
data with no input files (built in memory) is bounded by counting at most
``max_rows + 1`` rows.  When the bound holds the table gets a broadcast hint;
otherwise it is returned unchanged, Spark plans a shuffled sort-merge join
and adaptive execution may still switch strategy from runtime sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension that is shipped to every task instead of shuffling the fact side:
# at most this many bytes of (compressed) input files, or this many rows when in memory.
BROADCAST_MAX_FILE_BYTES = 32 * 1024 * 1024
BROADCAST_MAX_ROWS = 1_000_000
# A table spread over more files than this is not treated as a dimension.
MAX_DIMENSION_FILES = 1_000


def input_bytes(df: DataFrame) -> int | None:
    """Total size of the files ``df`` reads, or None when it reads no files."""
    files = df.inputFiles()
    if not files:
        return None
    if len(files) > MAX_DIMENSION_FILES:
        return BROADCAST_MAX_FILE_BYTES + 1
    sc = df.sparkSession.sparkContext
    conf = sc._jsc.hadoopConfiguration()
    total = 0
    for f in files:
        path = sc._jvm.org.apache.hadoop.fs.Path(f)
        total += path.getFileSystem(conf).getFileStatus(path).getLen()
    return total


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_FILE_BYTES,
                   max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` is provably small enough to copy to every task."""
    size = input_bytes(df)
    if size is not None:
        return size <= max_bytes
    return df.limit(max_rows + 1).count() <= max_rows


def dimension(df: DataFrame, max_bytes: int = BROADCAST_MAX_FILE_BYTES,
              max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when :func:`fits_broadcast` holds."""
    return F.broadcast(df) if fits_broadcast(df, max_bytes, max_rows) else df


def prefixed(df: DataFrame, prefix: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Rename the chosen columns ``prefix + name`` so a dimension can play several roles."""
    columns = list(columns or df.columns)
    return df.select(*[F.col(c).alias(prefix + c) for c in columns])


def role_join(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
              how: str = "inner") -> DataFrame:
    """Join ``fact`` to one role of a dimension whose columns are already prefixed."""
    return fact.join(dim, fact[fact_key] == dim[dim_key], how)
