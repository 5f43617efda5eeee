r"""Near-duplicate documents by exact Jaccard similarity of their word shingles.

The join runs in four steps:

1. Documents with equal shingle sets are one class and take part once.
2. Min-hash keys (40 keys of 4 values) gather classes that may be similar
   into families.  A pair at the threshold shares no key with a probability
   below 1e-9, and families hold everything their members' keys lead to.
3. A family is cut into tiles by set size: only sets whose sizes differ by at
   most the threshold can link, so a tile holds one size band and the band
   below.  Inside a tile, hashed bitmaps bound each pair's overlap from above
   by their differing bits; the pairs that remain are settled by intersecting
   the sorted shingle arrays.  Pairs already connected are skipped, so a tile
   emits fewer links than it has members.
4. The links' connected components give the groups.

Large tiles are dealt out as pairs of bounded parts, so no task holds a family.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.components import connected_components, saved
from ridelake.llm.text import (
    PLAIN_WORDS,
    find_words,
    in_parts,
    mixed,
    prepare_workers,
    release_memory,
    span_hashes,
    text_slices,
)
from ridelake.operators.joins import dimension
from ridelake.sources.tables import table_path

WORDS_PER_SHINGLE = 5
THRESHOLD_PERCENT = 80
KEYS, VALUES_PER_KEY = 40, 4
# Members of one part of a tile, and shingles that one task compares at a time.
PART_ROWS, TASK_SHINGLES = 512, 2_000_000

_U64 = np.uint64
_rng = np.random.default_rng(5)
_FACTORS = _rng.integers(0, 1 << 31, KEYS * VALUES_PER_KEY, np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, KEYS * VALUES_PER_KEY, np.uint32)
_ORDER = mixed(np.arange(1, 2 + WORDS_PER_SHINGLE * 2, dtype=np.uint64)) | _U64(1)


def shingle_sets(column: pa.Array, width: int = WORDS_PER_SHINGLE) -> Iterator[list[np.ndarray]]:
    """Sorted distinct shingle hashes of each text, in runs of texts.

    A text with fewer words than ``width`` has its whole word sequence as its
    only shingle; one without words has none.
    """
    for _, _, data, offsets in text_slices(column):
        starts, ends, first = find_words(data, offsets, PLAIN_WORDS)
        words = span_hashes(data, starts, ends)
        runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for k in range(width):
            runs += words[k:k + len(runs)] * _ORDER[k]
        runs = mixed(runs)
        sets = []
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if b - a >= width:
                sets.append(np.unique(runs[a:b - width + 1]))
            elif b > a:
                sets.append(mixed((words[a:b] * _ORDER[:b - a]).sum(keepdims=True) + _ORDER[width + b - a]))
            else:
                sets.append(words[:0])
        yield sets


def _family_keys(sets: list[np.ndarray]) -> np.ndarray:
    """The min-hash keys of non-empty sets, one row per set."""
    flat = (np.concatenate(sets) >> _U64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    keys = np.zeros((len(sets), KEYS), np.uint64)
    for i in range(KEYS * VALUES_PER_KEY):
        least = np.minimum.reduceat(flat * _FACTORS[i] + _SHIFTS[i], starts)
        column = keys[:, i // VALUES_PER_KEY]
        column[:] = mixed(column + least + _U64(i + 1))
    return keys


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches):
        row = 0
        for sets in shingle_sets(batch.column(1)):
            full = [i for i, s in enumerate(sets) if len(s)]
            keys = _family_keys([sets[i] for i in full]).view(np.int64) if full else np.zeros((0, KEYS), np.int64)
            counts = np.zeros(len(sets) + 1, np.int32)
            counts[np.array(full, np.int64) + 1] = KEYS
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(row, len(sets)),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(np.array([mixed(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.cumsum(counts, dtype=np.int32)), pa.array(keys.ravel())),
            ], names=["id", "size", "print", "keys"])
            row += len(sets)


def _arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches):
        row = 0
        for sets in shingle_sets(batch.column(0)):
            ends = np.cumsum([0, *map(len, sets)])
            flat = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays(
                [c.slice(row, len(sets)) for c in batch.columns[1:]]
                + [pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(flat.view(np.int64)))],
                names=[*batch.schema.names[1:], "shingles"])
            row += len(sets)


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """A parity bitmap per set; two bitmaps differ in at most as many bits as their sets in members."""
    bits = 1 << max(6, (8 * max(map(len, sets)) - 1).bit_length())
    maps = [np.packbits(np.bincount((s & _U64(bits - 1)).astype(np.int64), minlength=bits) & 1) for s in sets]
    return np.stack(maps).view(np.uint64)


def tile_links(ids: np.ndarray, sets: list[np.ndarray], left: np.ndarray, right: np.ndarray | None,
               percent: int = THRESHOLD_PERCENT) -> list[tuple[int, int]]:
    """Links that connect what is similar among ``left`` x ``right`` (``None``: within ``left``).

    Similar pairs that earlier links already connect are left out.
    """
    sizes, maps, group = np.array([len(s) for s in sets]), _bitmaps(sets), np.arange(len(sets))
    links = []
    for k, i in enumerate(left):
        others = left[k + 1:] if right is None else right
        others = others[group[others] != group[i]]
        both = sizes[others] + sizes[i]
        others, both = (x[100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i])]
                        for x in (others, both))
        # Overlap o links a pair if 100 o >= percent (both - o); differing bits give o <= (both - bits) / 2.
        bits = np.bitwise_count(maps[others] ^ maps[i]).sum(axis=1, dtype=np.int64)
        near = (100 + percent) * ((both - bits) // 2) >= percent * both
        for j, total in zip(others[near].tolist(), both[near].tolist(), strict=True):
            if group[i] == group[j]:
                continue
            merged = np.concatenate((sets[i], sets[j]))
            merged.sort(kind="stable")
            if (100 + percent) * int((merged[1:] == merged[:-1]).sum()) >= percent * total:
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
    return links


def _link_tiles(percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("family", "tile", "low", "high", "id")]).combine_chunks()
        keys = np.stack([table[c].to_numpy() for c in ("family", "tile", "low", "high")])
        cuts = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0), True])
        ids, own, part = (table[c].to_numpy() for c in ("id", "own", "part"))
        shingles = table["shingles"].chunk(0)
        ends, flat = np.asarray(shingles.offsets), np.asarray(shingles.values).view(np.uint64)
        links: list[tuple[int, int]] = []
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            if b - a < 2:
                continue
            sets = [flat[ends[i]:ends[i + 1]] for i in range(a, b)]
            mine, low, high = own[a:b], part[a:b] == keys[2, a], part[a:b] == keys[3, a]
            at = np.flatnonzero
            if keys[2, a] == keys[3, a]:
                pairs = [(at(mine), None), (at(mine), at(~mine))]
            else:
                pairs = [(at(mine & low), at(high)), (at(~mine & low), at(mine & high))]
            for left, right in pairs:
                if len(left) and (right is None or len(right)):
                    links += tile_links(ids[a:b], sets, left, right, percent)
        release_memory()
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": pa.array(a), "b": pa.array(b)})
    return run


def jaccard_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   percent: int = THRESHOLD_PERCENT) -> DataFrame:
    r"""Group documents whose shingle sets overlap by at least ``percent`` of their union.

    A shingle is five consecutive words ``[^\x20\x09-\x0D]+`` with A-Z
    lower-cased.  Returns, for every row of ``docs``, the id, ``n_shingles``
    (distinct shingles) and ``component_id``, the smallest id that links lead
    to.  A null text or one without words has no shingle and is its own
    component; rows that share an id count as one document; a row without an
    id gets the component of its equals, or null.  Other columns are ignored.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    profiles = saved(texts.mapInArrow(_profiles, "id long, size long, print long, keys array<long>"))
    classes = saved(profiles.where("size > 0").groupBy("size", "print")
                    .agg(F.min("id").alias("node"), F.min_by("keys", "id").alias("keys")).where("node is not null"))

    keyed = classes.select("node", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    families = connected_components(keyed.join(shared, "key").where("node > first").select("node", "first"))
    families = families.union(families.select("component", "component").distinct()).toDF("node", "family")

    # A tile holds the sets of one size band (its own) and those of the band below, since linked sizes differ less.
    band = F.floor(F.log("size") / math.log(100 / percent)).cast("int")
    members = saved(classes.select("node", "size", band.alias("band")).join(families, "node"))
    tiles = (members.groupBy("family", "band").agg(F.count("*").alias("rows"))
             .select("family", "rows", "band", F.explode(F.array("band", F.col("band") + 1)).alias("tile"))
             .groupBy("family", "tile").agg(F.sum("rows").alias("rows"), F.bool_or(F.expr("band = tile")).alias("own"))
             .where("own and rows > 1")
             .select("family", "tile", F.ceil(F.col("rows") / PART_ROWS).cast("int").alias("parts")))
    members = saved(members.join(tiles.toDF("family", "band", "own_parts"), ["family", "band"], "left")
                    .join(tiles.select("family", (F.col("tile") - 1).alias("band"), F.col("parts").alias("upper_parts")),
                          ["family", "band"], "left")
                    .where("own_parts is not null or upper_parts is not null"))
    sets = (texts.withColumnRenamed("id", "node").join(dimension(members), "node")
            .select("text", F.col("node").alias("id"), "family", "band", "own_parts", "upper_parts")
            .mapInArrow(_arrays, "id long, family long, band int, own_parts int, upper_parts int, shingles array<long>"))
    dealt = (sets.select("id", "family", "shingles", F.explode(F.expr(
                 "array(struct(band as tile, true as own, own_parts as parts),"
                 " struct(band + 1 as tile, false as own, upper_parts as parts))")).alias("to"))
             .select("id", "family", "shingles", "to.*").where("parts is not null")
             .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("id", "family", "tile", "own", "shingles", "part",
                     F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")))
    copies = F.coalesce("own_parts", F.lit(0)) + F.coalesce("upper_parts", F.lit(0))
    mass = members.agg(F.sum(F.col("size") * copies)).first()[0] or 0
    tasks = max(1, math.ceil(mass / TASK_SHINGLES))
    links = (dealt.groupBy(F.pmod(F.xxhash64("family", "tile", "low", "high"), F.lit(tasks)).alias("task"))
             .applyInArrow(_link_tiles(percent), "a long, b long"))

    groups = connected_components(links)
    classes = (classes.select("size", "print", "node").join(groups, "node", "left")
               .select("size", "print", F.coalesce("component", "node").alias("component")))
    return (profiles.select("id", "size", "print").join(classes, ["size", "print"], "left")
            .select(F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id")))


def run_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return jaccard_groups(spark.read.parquet(table_path(source_dir, "documents")))
