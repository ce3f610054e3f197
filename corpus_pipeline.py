"""Prepare a text corpus in five stages, each a job over all that the one before it kept.

1. toxicity: documents with a toxicity score of one half or more go.
2. near_copies: of each group of near copies the document with the smallest id stays.
3. secrets: credentials in the texts are replaced by a mark.
4. mixture: sources are mixed to target weights; a document may repeat in several epochs.
5. pieces: texts become vocabulary ids.

Every stage reads a table with the columns of ``documents`` and all but the
last return them.  ``run`` writes each stage's result to the session's shared
work folder and reads it back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairdiff.llm import mixing, secrets, segmentation, similarity_join, toxicity
from pairdiff.sources.staging import new_run_dir, stage

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the model, trained on labelled ones, doesn't call toxic."""
    return toxicity.without_toxic(docs, toxicity.trained_model(spark, sf_dir)).select(*COLUMNS)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return similarity_join.without_copies(docs).select(*COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; the length follows the new text."""
    found = secrets.find_secrets(docs)
    masked = F.when(F.size("secrets") > 0, secrets.redact(F.col("text"), F.col("secrets"))).otherwise(F.col("text"))
    return (
        found.withColumn("text", masked)
        .withColumn("n_chars", F.when(F.size("secrets") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
        .select(*COLUMNS)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix domains, languages and sources to their target weights."""
    return mixing.mix_sources(mixing.with_domain(docs), shares=mixing.SHARES).select(*COLUMNS)


def to_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The two best segmentations of each text into vocabulary pieces."""
    return segmentation.segment(docs, segmentation.read_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", keep_one_copy),
    ("secrets", mask_secrets),
    ("mixture", mix),
    ("pieces", to_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    base = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, step in STAGES[:-1]:
        docs = stage(step(spark, docs, sf_dir), f"{base}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
