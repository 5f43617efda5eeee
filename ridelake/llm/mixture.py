r"""Mixing the sources of a corpus to target weights.

Sources share the corpus's words by weight, none beyond a multiple of its own
size.  A source's target is met with whole copies of its documents and one
partial pass over them in a random order.  The drawn copies form blocks of
about equal size; a splitting tree deals them to output shards: at every node
the left half of the shards draws its share of the remaining blocks, source by
source, from the multivariate hypergeometric distribution, so each shard gets
what a full shuffle would give it while the quotas stay exact.  Each shard
takes its own blocks of the source's block permutation and is shuffled
by itself.

Only one row per source, the plan of blocks, and the places of documents that
fill the gap before a very long one pass through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.llm.components import saved
from ridelake.llm.text import PLAIN_WORDS, find_words, mixed, prepare_workers, text_parts, text_slices
from ridelake.sources.tables import table_path

WEIGHTS, MOST_COPIES = (5.0, 2.0, 1.0), 3
SHARD_WORDS, SHARD_BLOCKS = 10_000_000, 16
# A partial pass ends at a point of the random order found in this many steps of 1024 intervals each.  The last few
# documents' worth of words comes from those of the next candidates whose sizes add up best.
PLACE_BITS, STEPS, RESERVE, CANDIDATES = 60, 3, 8.0, 32

DRAWS = "array<struct<shard:int,position:long>>"


def share_words(sizes: Sequence[float], weights: Sequence[float], most: float = MOST_COPIES) -> np.ndarray:
    """Targets that share the total of ``sizes`` by weight, none above ``most`` times its size.

    What a source can't take is shared by the others by weight, until none is above.
    """
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    targets, free = np.zeros(len(sizes)), np.ones(len(sizes), bool)
    while free.any():
        targets[free] = (sizes.sum() - targets[~free].sum()) * weights[free] / weights[free].sum()
        above = free & (targets > most * sizes)
        if not above.any():
            break
        targets[above], free = most * sizes[above], free & ~above
    return targets


def deal_blocks(quotas: Sequence[int], shards: int, rng: np.random.Generator) -> list[np.ndarray]:
    """For each source the shard of each of its blocks; quotas are split exactly along a tree of shard halves."""
    taken = np.zeros((shards, len(quotas)), np.int64)
    open_nodes = [(0, shards, np.asarray(quotas, np.int64))]
    while open_nodes:
        low, high, blocks = open_nodes.pop()
        if high - low == 1:
            taken[low] = blocks
            continue
        middle = (low + high) // 2
        left = rng.multivariate_hypergeometric(blocks, int(blocks.sum()) * (middle - low) // (high - low), method="marginals")
        open_nodes += [(low, middle, left), (middle, high, blocks - left)]
    return [rng.permutation(np.repeat(np.arange(shards, dtype=np.int32), column)) for column in taken.T]


def count_words(docs: DataFrame, text_column: str = "text", kept: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``kept`` columns and ``size``, the number of words of each text."""
    prepare_workers(docs.sparkSession)

    @F.arrow_udf("long")
    def count(column: pa.Array) -> pa.Array:
        sizes = [np.zeros(0, np.int64)]
        for part in text_parts(column):
            sizes += [np.diff(find_words(data, offsets, PLAIN_WORDS)[2]) for _, _, data, offsets in text_slices(part)]
        return pa.array(np.concatenate(sizes), pa.int64())

    return docs.select(*kept, count.asNondeterministic()(F.col(text_column)).alias("size"))


def _advance(sized: DataFrame, begins: dict[int, int], left: dict[int, float],
             most: dict[int, float]) -> tuple[dict[int, int], dict[int, float]]:
    """Where passes from ``begins`` stop before taking more than ``left`` words, and what is then left of these.

    Documents of more than ``most`` words are passed over.
    """
    ends, left, bits = dict(begins), {s: left[s] for s in begins}, PLACE_BITS
    for _ in range(STEPS):
        bits -= 10
        starts = sized.sparkSession.createDataFrame([(s, end, most[s]) for s, end in ends.items()],
                                                    "source_index int, begin long, most double")
        counts = (sized.join(F.broadcast(starts), "source_index").where("size <= most")  # a row per source
                  .where((F.col("place") >= F.col("begin")) & (F.col("place") < F.col("begin") + (1 << (bits + 10))))
                  .groupBy("source_index", F.expr(f"shiftright(place - begin, {bits})").alias("interval"))
                  .agg(F.sum("size")).collect())
        by_source: dict[int, dict[int, int]] = {s: {} for s in ends}
        for source, interval, words in counts:
            by_source[source][interval] = words
        for source, intervals in by_source.items():
            at = 0
            while at < 1023 and intervals.get(at, 0) <= left[source]:
                left[source] -= intervals.get(at, 0)
                at += 1
            ends[source] += at << bits
    return ends, left


def _partial_passes(sized: DataFrame, wanted: dict[int, tuple[float, float]]) -> tuple[dict[int, int], dict[int, set[int]]]:
    """Where each source's partial pass ends in the random order, and single documents that complete it.

    ``wanted`` has each source's words and its mean document size; a few documents' worth is left to the single ones.
    Where a long document ends a pass so early that the next candidates can't make up for it, the pass goes on behind it
    with documents of at most half of the missing words, so that every such round shrinks these by a quarter or more.
    """
    if not wanted:
        return {}, {}
    spark, step = sized.sparkSession, 1 << (PLACE_BITS - 10 * STEPS)
    ends, left = _advance(sized, dict.fromkeys(wanted, 0), {s: max(0.0, words - RESERVE * mean) for s, (words, mean) in wanted.items()},
                          dict.fromkeys(wanted, float("inf")))
    goals = {s: left[s] + min(words, RESERVE * mean) for s, (words, mean) in wanted.items()}
    resume, singles, todo = {s: end + step for s, end in ends.items()}, {s: set() for s in wanted}, set(wanted)
    while todo:
        short = {}
        for source, candidates in _next_documents(sized, {s: (ends[s], resume[s], goals[s]) for s in todo}, singles).items():
            words = sum(size for _, size in candidates)
            if len(candidates) == CANDIDATES and words < goals[source] and resume[source] < 1 << PLACE_BITS:
                short[source] = RESERVE * words / CANDIDATES
            else:
                chosen = closest_subset([size for _, size in candidates], round(goals[source]))
                singles[source] |= {candidates[i][0] for i in chosen}
        if short:
            most = {s: goals[s] / 2 for s in short}
            stops, left = _advance(sized, {s: resume[s] for s in short}, {s: goals[s] - kept for s, kept in short.items()}, most)
            ranges = spark.createDataFrame([(s, resume[s], stops[s], most[s]) for s in short],
                                           "source_index int, begin long, stop long, most double")
            taken = (sized.join(F.broadcast(ranges), "source_index")  # fewer than the long document has words
                     .where("place >= begin and place < stop and size > 0 and size <= most").select("source_index", "place"))
            for source, place in taken.collect():
                singles[source].add(place)
            resume |= {s: stop + step for s, stop in stops.items()}
            goals |= {s: left[s] + kept for s, kept in short.items()}
        todo = set(short)
    return ends, singles


def _next_documents(sized: DataFrame, starts: dict[int, tuple[int, int, float]],
                    taken: dict[int, set[int]]) -> dict[int, list[tuple[int, int]]]:
    """Places and sizes of the next documents that are not taken; ``starts`` has where each source's first pass ended,
    where its pass goes on (documents before that come last), and the missing words, which no document exceeds twofold."""
    spark = sized.sparkSession
    table = spark.createDataFrame([(s, *start) for s, start in starts.items()],
                                  "source_index int, begin long, resume long, goal double")
    rows = sized.join(F.broadcast(table), "source_index").where("place >= begin and size > 0 and size <= 2 * goal")
    places = [(s, place) for s in starts for place in taken[s]]
    if places:
        rows = rows.join(F.broadcast(spark.createDataFrame(places, "source_index int, place long")),
                         ["source_index", "place"], "left_anti")
    order = Window.partitionBy("source_index").orderBy(F.col("place") < F.col("resume"), "place")
    found = {s: [] for s in starts}
    for source, place, size in (rows.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= CANDIDATES)
                                .select("source_index", "place", "size").collect()):
        found[source].append((place, size))
    return found


def closest_subset(sizes: Sequence[int], goal: int) -> list[int]:
    """Indices of sizes whose sum comes closest to ``goal``."""
    sums = [1]  # bit n: a sum of n can be reached with the sizes so far
    for size in sizes:
        sums.append((sums[-1] | sums[-1] << size) & ((2 << 2 * max(goal, 0)) - 1))
    at = min((abs(n - goal), n) for n in range(sums[-1].bit_length()) if sums[-1] >> n & 1)[1]
    chosen = []
    for i in range(len(sizes) - 1, -1, -1):
        if not sums[i] >> at & 1:
            chosen.append(i)
            at -= sizes[i]
    return chosen


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                kept: Sequence[str] = ("doc_id",), weights: Sequence[float] = WEIGHTS,
                shard_words: int = SHARD_WORDS, seed: int = 0) -> DataFrame:
    r"""Draw a mixture of sources that has as many words as ``docs``.

    Sources in code-point order, a null source last, take ``weights`` in turn.
    Returns for every row its ``kept`` columns, ``source_size`` (words
    ``[^\x20\x09-\x0D]+``; a null text has none), ``target`` (words that its
    source should give) and ``draws``: the output shard of each drawn copy of
    the row and its position in the shard's order.  A row is drawn at most
    three times.  The order depends on ids and ``seed`` alone, so reruns agree;
    rows that repeat an id and source are drawn alike.  A kept column that is
    named like a result gives way to it.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    kept = [name for name in kept if name not in ("source_size", "target", "draws")]
    source = F.col(source_column).cast("string")
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), source, F.col(id_column)), 64 - PLACE_BITS)
    sized = saved(count_words(docs.select(F.col(text_column).alias("text"), source.alias("source"), place.alias("place")),
                              kept=("source", "place")))
    totals = sorted(sized.groupBy("source").agg(F.sum("size"), F.count("*")).collect(),
                    key=lambda row: (row[0] is None, row[0] or ""))
    sizes = [row[1] for row in totals]
    targets = share_words(sizes, [weights[i % len(weights)] for i in range(len(totals))]).tolist()
    copies = [int(min(MOST_COPIES, target // size)) if size else 0 for target, size in zip(targets, sizes, strict=True)]
    table = F.broadcast(spark.createDataFrame(  # a row per source
        [(row[0], i, row[1], targets[i]) for i, row in enumerate(totals)],
        "mixed_source string, source_index int, source_size long, target double"))
    rest = {i: (targets[i] - copies[i] * sizes[i], sizes[i] / totals[i][2]) for i in range(len(totals))
            if copies[i] < MOST_COPIES and targets[i] > copies[i] * sizes[i]}
    ends, singles = _partial_passes(sized.join(table, F.col("source").eqNullSafe(F.col("mixed_source"))), rest)

    shards = max(1, round(sum(sizes) / shard_words))
    block_words = max(1.0, sum(sizes) / (shards * SHARD_BLOCKS))
    plan = spark.sparkContext.broadcast((copies, ends, singles, deal_blocks(
        [max(1, round(target / block_words)) for target in targets], shards, np.random.default_rng(seed))))

    @F.arrow_udf(DRAWS)
    def draws(places: pa.Array, sources: pa.Array) -> pa.Array:
        copies, ends, singles, blocks = plan.value
        out = []
        for place, source in zip(places.to_pylist(), sources.to_pylist(), strict=True):
            number = copies[source] + (place < ends.get(source, 0) or place in singles.get(source, ()))
            keys = mixed(np.uint64(place) + np.arange(1, number + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
            at = blocks[source][(keys % np.uint64(len(blocks[source]))).astype(np.int64)]
            out.append([{"shard": int(s), "position": int(k >> np.uint64(1))} for s, k in zip(at, mixed(keys), strict=True)])
        return pa.array(out, pa.list_(pa.struct([("shard", pa.int32()), ("position", pa.int64())])))

    return (docs.select(*kept, source.alias("its source"), place.alias("its place"))
            .join(table, F.col("its source").eqNullSafe(F.col("mixed_source")))
            .select(*kept, "source_size", "target", draws("its place", "source_index").alias("draws")))


def run_source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that the mixture takes from every document."""
    docs = count_words(spark.read.parquet(table_path(source_dir, "documents")), kept=("doc_id", "source", "text"))
    return (mix_sources(docs, kept=("doc_id", "size"))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("draws")).alias("taken")))
