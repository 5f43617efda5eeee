"""Corpus preparation: from raw documents to packed training sequences.

``STAGES`` lists the stages in order.  Each takes the documents that the stage
before it kept, and all but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.jaccard import jaccard_groups
from ridelake.llm.language import UNKNOWN, fit_languages, identify_languages
from ridelake.llm.mixture import mix_sources
from ridelake.llm.packing import packed_documents
from ridelake.llm.secret_scan import find_secrets
from ridelake.operators.joins import dimension
from ridelake.session import run_folder
from ridelake.sources.tables import table_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without a letter, and give those without a language the one that the labelled documents predict."""
    model = fit_languages(docs)
    if not model.languages:  # no document is labelled
        return docs.where(F.col("text").rlike(r"\p{L}")).select(*COLUMNS)
    found = identify_languages(docs, model, kept=COLUMNS).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates; rows without an id stay."""
    surplus = (jaccard_groups(docs).where("component_id != doc_id")
               .select(F.col("doc_id").alias("surplus_id")).distinct())
    return docs.select(*COLUMNS).join(dimension(surplus), F.col("doc_id") == F.col("surplus_id"), "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace every secret by a placeholder; documents without secrets are unchanged."""
    scanned = find_secrets(docs, kept=COLUMNS)
    return scanned.select(
        "doc_id", F.coalesce("redacted", "text").alias("text"), "lang", "source",
        F.when(F.col("redacted").isNull(), F.col("n_chars")).otherwise(F.length("redacted")).cast("long").alias("n_chars"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights, in shards of random order."""
    drawn = (mix_sources(docs, kept=COLUMNS).select(*COLUMNS, F.explode("draws").alias("draw"))
             .select(*COLUMNS, "draw.shard", "draw.position"))
    return drawn.repartition("shard").sortWithinPartitions("shard", "position").select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The tokens of all documents, laid out in training sequences in the order of the mixture's shards."""
    return packed_documents(docs).withColumn("ids_crc32", F.crc32("tokens"))


STAGES = [
    ("known languages", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("secrets", redact_secrets),
    ("source mixture", mix_to_weights),
    ("packed sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is stored before the next reads it."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = run_folder(spark, f"corpus-stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
