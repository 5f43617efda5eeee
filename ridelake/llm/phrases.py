"""Phrases whose words occur together far more often than their parts would by chance.

Counting is exact and covers every phrase of up to five words.  Texts are first
written as blocks of word numbers with a dictionary each.  Words too rare for
any wanted phrase are known from the dictionaries' sums, and the others get
numbers that hold for all blocks; so no task needs the whole vocabulary.  Each
block then counts its pairs of words in compact filters (:mod:`phrase_filter`),
which are merged by ranges of their entries.  Longer phrases are counted in the
same way where all their pairs are common, since no others can be.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.llm.components import saved
from ridelake.llm.phrase_filter import Packing, PhraseFilter, as_one, from_planes, to_planes
from ridelake.llm.text import SPACE, WORD, find_words, gathered, prepare_workers, release_memory, text_slices
from ridelake.operators.joins import dimension
from ridelake.session import remove_run_folder, run_folder
from ridelake.sources.tables import table_path

LONGEST = 5
MIN_COUNT = 100
PER_LANGUAGE = 2000
UNKNOWN = "und"
PHRASE_ENDS = b".,;:!?\x0a\x0b\x0c\x0d"
# A block holds texts of about this many bytes (or one longer text).
BLOCK_BYTES = 8 << 20
# Words whose phrases of one length meet in one group when filters are merged, and dictionary rows that do.
SEGMENT_WORDS = 1 << 22
SHARE_ROWS = 1 << 19

_CLASSES = np.full(256, WORD, np.uint8)
_CLASSES[list(b"\x20\x09" + PHRASE_ENDS)] = SPACE
_ENDS = np.zeros(256, bool)
_ENDS[list(PHRASE_ENDS)] = True

ENCODED = "block long, lang string, word string, place long, count long, length long, words binary"


def _slice_words(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words of some texts as a dictionary array, the text of each, and whether a new phrase starts there."""
    starts, ends, first = find_words(data, offsets, _CLASSES)
    lengths = ends - starts
    letters = data[gathered(starts, lengths)]
    bounds = np.concatenate(([0], np.cumsum(lengths)))
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(letters))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    piece = np.cumsum(_ENDS[data])[starts] if len(starts) else starts
    new = np.ones(len(starts), bool)
    new[1:] = (text[1:] != text[:-1]) | (piece[1:] != piece[:-1])
    return words.dictionary_encode(), text, new


def _block(number: int, parts: list[tuple[pa.Array, np.ndarray, np.ndarray]], langs: list[str]) -> Iterator[pa.RecordBatch]:
    """A block's dictionary (a row per language and word) and its words as places there; 0 stands between phrases."""
    words = pa.chunked_array([p[0] for p in parts]).unify_dictionaries()
    known = words.chunk(0).dictionary
    index = np.concatenate([c.indices.to_numpy() for c in words.chunks]).astype(np.int64)
    language, new = (np.concatenate([p[i] for p in parts]) for i in (1, 2))
    pairs, place, counts = np.unique(language * max(len(known), 1) + index, return_inverse=True, return_counts=True)
    sequence = np.zeros(len(index) + new.sum(), np.int64)
    sequence[np.arange(len(index)) + np.cumsum(new)] = place + 1
    rows = len(pairs)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.full(rows, number)), pa.array(langs, pa.string()).take(pa.array(pairs // max(len(known), 1))),
         known.take(pa.array(pairs % max(len(known), 1))).cast(pa.string()), pa.array(np.arange(1, rows + 1)), pa.array(counts),
         pa.nulls(rows, pa.int64()), pa.nulls(rows, pa.binary())], names=_NAMES)
    yield pa.RecordBatch.from_arrays(
        [pa.array([number]), pa.nulls(1, pa.string()), pa.nulls(1, pa.string()), pa.nulls(1, pa.int64()),
         pa.nulls(1, pa.int64()), pa.array([len(sequence)]), pa.array([to_planes(sequence)], pa.binary())], names=_NAMES)


_NAMES = [field.split()[0] for field in ENCODED.split(", ")]


def encoded_blocks(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Blocks of the texts (second column) of a task; the first column names their languages."""
    number, size, parts, langs = TaskContext.get().partitionId() << 32, 0, [], {}
    for batch in batches:
        codes = np.array([langs.setdefault(lang, len(langs)) for lang in batch.column(0).to_pylist()], np.int64)
        for first, end, data, offsets in text_slices(batch.column(1)):
            words, text, new = _slice_words(data, offsets)
            parts.append((words, codes[first:end][text], new))
            size += len(data)
            if size >= block_bytes:
                yield from _block(number, parts, list(langs))
                number, size, parts = number + 1, 0, []
                release_memory()
    if parts:
        yield from _block(number, parts, list(langs))


def _numbered_words(dictionary: DataFrame, minimum: int) -> DataFrame:
    """Numbers from 1, with few gaps, for the words that occur often enough.

    Returns two kinds of rows: ``lang``, ``word``, ``count`` and ``number`` of
    each such word, and for a block and a share of the words (``entries``)
    their places in the block's dictionary and their numbers.
    """
    shares = math.ceil(max(dictionary.count(), 1) / SHARE_ROWS)

    def number(rows: pa.Table) -> pa.Table:
        release_memory()
        share, block = rows["share"][0].as_py(), rows["block"].to_numpy()
        lang, word = (rows[name].combine_chunks().dictionary_encode() for name in ("lang", "word"))
        pairs = lang.indices.to_numpy().astype(np.int64) * len(word.dictionary) + word.indices.to_numpy()
        _, first, pair = np.unique(pairs, return_index=True, return_inverse=True)
        counts = np.zeros(len(first), np.int64)
        np.add.at(counts, pair, rows["count"].to_numpy())
        common = counts >= minimum
        numbers = (np.cumsum(common) - 1) * shares + share + 1
        known = pa.array(first[common])
        words = pa.table({"lang": lang.take(known).cast(pa.string()), "word": word.take(known).cast(pa.string()),
                          "count": counts[common], "number": numbers[common]})
        kept = np.flatnonzero(common[pair])
        kept = kept[np.argsort(block[kept], kind="stable")]
        starts = np.flatnonzero(np.diff(block[kept], prepend=-1))
        places = rows["place"].to_numpy()
        parts = [{"block": int(block[part[0]]), "entries": len(part), "places": to_planes(places[part]),
                  "numbers": to_planes(numbers[pair[part]])} for part in np.split(kept, starts[1:]) if len(part)]
        parts = pa.Table.from_pylist(parts, pa.schema([("block", pa.int64()), ("entries", pa.int64()),
                                                       ("places", pa.binary()), ("numbers", pa.binary())]))
        return pa.concat_tables([words, parts], promote_options="default")

    dealt = dictionary.withColumn("share", F.pmod(F.xxhash64("lang", "word"), F.lit(shares)))
    return saved(dealt.groupBy("share").applyInArrow(number, (
        "lang string, word string, count long, number long, block long, entries long, places binary, numbers binary")))


def _phrase_starts(words: pa.Table, numbers: pa.Table, word_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A block's words by number (0: a rare word, or the end of a phrase), and where two words may begin a common phrase.

    ``numbers`` has rows with numbers of words, and rows with filters of common pairs if these are known.
    """
    sequence = from_planes(words["words"][0].as_py(), words["length"][0].as_py()).astype(np.int64)
    number, pairs = np.zeros(sequence.max(initial=0) + 1, np.int64), []
    for row in numbers.to_pylist():
        if row["filter"] is None:
            number[from_planes(row["places"], row["entries"]).astype(np.int64)] = from_planes(row["numbers"], row["entries"])
        else:
            pairs.append([from_planes(limb, row["entries"]) for limb in row["filter"]])
    sequence = number[sequence]
    starts = np.flatnonzero((sequence[:-1] > 0) & (sequence[1:] > 0))
    if pairs:
        packing = Packing(2, word_bits)
        here = as_one(packing.pack([sequence[starts], sequence[starts + 1]]))
        starts = starts[np.isin(here, as_one([np.concatenate(limb) for limb in zip(*pairs)]))]
    return sequence, starts


def _counted(sequences: DataFrame, numbers: DataFrame, lengths: range, word_bits: int, bits: int) -> DataFrame:
    """Filters of each block's phrases of some lengths, cut into segments by the upper ``bits``."""
    def count(words: pa.Table, numbers: pa.Table) -> pa.Table:
        release_memory()
        sequence, starts = _phrase_starts(words, numbers, word_bits)
        paired = np.zeros(len(sequence), bool)
        paired[starts] = True
        rows, schema = [], pa.schema([("length", pa.int32()), ("segment", pa.int64()), ("block", pa.int64()),
                                      ("entries", pa.int64()), ("filter", pa.list_(pa.binary()))])
        for size in range(2, lengths.stop):
            if size > 2:  # every pair of neighbours must be common
                starts = starts[starts + size <= len(sequence)]
                starts = starts[paired[starts + size - 2]]
            if size in lengths:
                packing = Packing(size, word_bits)
                found = PhraseFilter.of(packing, packing.pack([sequence[starts + at] for at in range(size)]))
                cut = min(bits, packing.width)
                rows += [{"length": size, "segment": segment, "block": words["block"][0].as_py(), "entries": len(part.counts),
                          "filter": part.to_bytes(cut)} for segment, part in found.segments(cut)]
        return pa.Table.from_pylist(rows, schema)

    return sequences.groupBy("block").cogroup(numbers.groupBy("block")).applyInArrow(
        count, "length int, segment long, block long, entries long, filter array<binary>")


def _common_phrases(filters: DataFrame, word_bits: int, bits: int, minimum: int) -> DataFrame:
    """Merge filters, segment by segment, and keep phrases that occur at least ``minimum`` times.

    Returns two kinds of rows: a phrase's word ``numbers`` and its ``count``,
    and for pairs also which of them each ``block`` has, as a ``filter``.
    """
    def merge(rows: pa.Table) -> pa.Table:
        release_memory()
        packing = Packing(rows["length"][0].as_py(), word_bits)
        parts = [PhraseFilter.from_bytes(packing, min(bits, packing.width), row["segment"], row["entries"], row["filter"])
                 for row in rows.to_pylist()]
        common = PhraseFilter.merged(parts).common(minimum)
        numbers = np.stack(packing.unpack(common.limbs), axis=1).astype(np.int64)
        bounds = np.arange(len(numbers) + 1, dtype=np.int32) * packing.length
        phrases = pa.table({"numbers": pa.ListArray.from_arrays(pa.array(bounds), pa.array(numbers.ravel())),
                            "count": common.counts})
        held = []
        if packing.length == 2:
            for block, part in zip(rows["block"].to_pylist(), parts):
                kept = np.isin(as_one(part.limbs), as_one(common.limbs))
                held.append({"block": block, "entries": int(kept.sum()), "filter": [to_planes(limb[kept]) for limb in part.limbs]})
        held = pa.Table.from_pylist(held, pa.schema([("block", pa.int64()), ("entries", pa.int64()),
                                                     ("filter", pa.list_(pa.binary()))]))
        return pa.concat_tables([phrases, held], promote_options="default")

    return saved(filters.groupBy("length", "segment").applyInArrow(
        merge, "numbers array<long>, count long, block long, entries long, filter array<binary>"))


def _scored(phrases: DataFrame, parts: DataFrame, totals: DataFrame) -> DataFrame:
    """Each phrase with its lowest-scoring cut (ties: the earliest) and the counts behind it."""
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("numbers") - 1)))
    cuts = cuts.withColumns({"left": F.slice("numbers", 1, F.col("cut")),
                             "right": F.slice("numbers", F.col("cut") + 1, F.size("numbers") - F.col("cut"))})
    parts = dimension(parts)
    cuts = (cuts.join(parts.select(F.col("numbers").alias("left"), F.col("count").alias("l")), "left")
            .join(parts.select(F.col("numbers").alias("right"), F.col("count").alias("r")), "right")
            .join(dimension(totals), "lang"))
    # Products of counts take up to 38 digits.
    score = F.expr("(CAST(1000 AS DECIMAL(4, 0)) * (CAST(count AS DECIMAL(17, 0)) * CAST(n AS DECIMAL(17, 0))))"
                   " div (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0)))")
    return (cuts.withColumn("score", score).groupBy("lang", "numbers", "count", "n")
            .agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest"))
            .select("lang", "numbers", F.col("count").alias("a"), "lowest.l", "lowest.r", "n", "lowest.score"))


def mine_phrases(documents: DataFrame, longest: int = LONGEST, minimum: int = MIN_COUNT, per_language: int = PER_LANGUAGE,
                 segment_words: int = SEGMENT_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The strongest phrases of 2 to ``longest`` words of each language.

    ``documents`` has ``text`` and ``lang`` (null: ``und``); other columns are
    ignored.  A-Z count as lower case, words end at spaces and tabs, and
    phrases don't reach across line ends or any of ``.,;:!?``.  Repeated rows
    count again; null and empty texts, and empty tables, hold no phrase.

    Phrases that occur at least ``minimum`` times are scored by 1000 times
    their count times all words of the language, divided by the counts of their
    two parts, rounded down; the cut into parts with the lowest score counts.
    Phrases within a longer one that is as frequent are left out.  Returns
    ``lang``, ``rank``, ``phrase``, its count ``a``, the parts' counts ``l``
    and ``r``, the language's words ``n`` and ``score``; ties are ranked by
    count, then by the phrase's bytes.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    folder = run_folder(spark, "phrase-blocks")
    texts = documents.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    texts.mapInArrow(lambda batches: encoded_blocks(batches, block_bytes), ENCODED).write.parquet(folder)
    blocks = spark.read.schema(ENCODED)
    dictionary = blocks.parquet(folder).where("word is not null").select("block", "lang", "word", "place", "count")
    sequences = blocks.parquet(folder).where("words is not null").select("block", "length", "words")

    totals = saved(dictionary.groupBy("lang").agg(F.sum("count").alias("n")))
    total = totals.agg(F.sum("n")).first()[0] or 0
    bits = max(0, math.ceil(math.log2(max(total, 1) / segment_words)))
    numbered = _numbered_words(dictionary, minimum)
    words = numbered.where("word is not null").select("lang", "word", "count", "number")
    word_bits = max(1, (words.agg(F.max("number")).first()[0] or 0).bit_length())

    numbers = numbered.where("block is not null").select("block", "entries", "places", "numbers")
    numbers = numbers.withColumn("filter", F.lit(None).cast("array<binary>"))
    pairs = _common_phrases(_counted(sequences, numbers, range(2, 3), word_bits, bits), word_bits, bits, minimum)
    held = pairs.where("block is not null").select("block", "entries", "filter")
    numbers = numbers.unionByName(held, allowMissingColumns=True)
    longer = _common_phrases(_counted(sequences, numbers, range(3, longest + 1), word_bits, bits), word_bits, bits, minimum)
    phrases = pairs.union(longer).where("block is null").select("numbers", "count")
    remove_run_folder(spark, folder)

    # A longer phrase that is as frequent contains one of one more word that is too.
    shorter = F.explode(F.array(F.expr("slice(numbers, 1, size(numbers) - 1)"), F.expr("slice(numbers, 2, size(numbers) - 1)")))
    within = phrases.where(F.size("numbers") > 2).select(shorter.alias("numbers"), "count").distinct()
    kept = phrases.join(within, ["numbers", "count"], "left_anti")
    kept = kept.join(dimension(words.select("number", "lang")), F.col("numbers")[0] == F.col("number")).drop("number")
    parts = phrases.unionByName(words.select(F.array("number").alias("numbers"), "count"))
    scored = _scored(kept, parts, totals)

    by_score = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    best = scored.withColumn("rank", F.rank().over(by_score)).where(F.col("rank") <= per_language)
    spelled = (best.select("*", F.posexplode("numbers").alias("at", "number"))
               .join(dimension(words.select("number", "word")), "number")
               .groupBy("lang", "numbers", "a", "l", "r", "n", "score")
               .agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
               .withColumn("phrase", F.concat_ws(" ", "words.word")))
    return (spelled.withColumn("rank", F.row_number().over(by_score.orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long"))
            .where(F.col("rank") <= per_language).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def run_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The strongest phrases of all documents, by language."""
    return mine_phrases(spark.read.parquet(table_path(source_dir, "documents")))
