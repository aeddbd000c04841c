"""Corpus cleaning from raw documents to packed training sequences.

Every stage takes (spark, docs, folder of the tables) and returns a frame,
which is written as Parquet and read again as the next one's documents.  The
filtering stages keep the columns of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.llm import language, toxicity
from vidlake.llm.near_duplicates import near_duplicates
from vidlake.llm.packing import pack
from vidlake.llm.stored import stored
from vidlake.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in none of the languages that the labelled ones have."""
    return docs.where(language.train(docs).accepted(F.col("text")))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likelier toxic than not, by their nearest labelled examples."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(model.column(F.col("text"))["score"] < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies, that of the smallest id.

    Rows are told apart by id and text together, so repeated ids do no harm.
    """
    row = F.struct("doc_id", F.md5("text").alias("text"))
    found = near_duplicates(docs.select(row.alias("doc_id"), "text"))
    kept = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_row")).distinct()
    return docs.withColumn("kept_row", row).dropDuplicates(["kept_row"]).join(kept, "kept_row", "left_semi").drop("kept_row")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of training sequences of 4,096 tokens, similar documents together."""
    return pack(docs)


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents, each to what the one before it kept."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
