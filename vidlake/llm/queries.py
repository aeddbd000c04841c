"""Jobs over the shared tables: each reads its whole table and applies one operator."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.llm import bpe, language, toxicity
from vidlake.llm.language_model import score_texts
from vidlake.llm.licenses import scan_licenses
from vidlake.llm.near_duplicates import near_duplicates
from vidlake.llm.packing import pack
from vidlake.llm.token_counts import token_count
from vidlake.llm.url_filter import filter_urls, url_host, url_path
from vidlake.llm.vector_search import highest_by_annuli, nearest_by_tree
from vidlake.llm.whitening import quantised, whiten
from vidlake.sources.tables import read_table


def fold(parts: int) -> Column:
    """Number of the fold that a document belongs to, from its id alone."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(parts))


def detect_language(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; the third of them in fold 1 is never learned from."""
    documents = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = fold(3) == 1
    model = language.train(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), model.column(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; labels of the fifth of them in fold 0 are never learned from."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = fold(5) == 0
    model = toxicity.train(documents, read_table(spark, root, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), model.column(F.col("text")).alias("found"))
    return scored.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.evidence")


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-copies over all documents, compared by word pairs; the smallest id of each is kept."""
    found = near_duplicates(read_table(spark, root, "documents"), words=2, percent=80)
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))
    return found.select("doc_id", "n_shingles", "component_id", kept.alias("kept"))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as pieces of training sequences of 4,096 tokens."""
    return pack(read_table(spark, root, "documents"))


def score_language_model(spark: SparkSession, root: str) -> DataFrame:
    """Probability of every document; the seventh of them in fold 2 is never learned from."""
    documents = read_table(spark, root, "documents")
    return score_texts(documents.select("doc_id", (fold(7) == 2).alias("held_out"), "text"))


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Number and digests of every document's byte-pair tokens and of their decoded text."""
    documents = read_table(spark, root, "documents")
    return documents.select("doc_id", bpe.round_trip(F.col("text")).alias("t")).select("doc_id", "t.*")


# Hosts and beginnings of paths, with what they decide.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def judge_urls(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    rules = spark.createDataFrame(list(URL_RULES.items()), "rule string, verdict string")
    judged = filter_urls(pages, rules).withColumnRenamed("url", "judged_url")
    joined = pages.join(judged, F.col("url").eqNullSafe(F.col("judged_url")))
    return joined.select("page_id", "host", "path", "rule", "verdict")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all."""
    return nearest_by_tree(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def highest_products(spark: SparkSession, root: str) -> DataFrame:
    """The 10 highest whole-number products of every hundredth vector among all."""
    return highest_by_annuli(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0, 10)


def page_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence of every page by its own text, or by the directories of its URL's host and path."""
    path = F.concat(url_host(F.col("url")), url_path(F.col("url")))
    pages = read_table(spark, root, "pages").select("page_id", path.alias("path"), F.col("html").alias("text"))
    return scan_licenses(pages).select("page_id", "path", "license", "score", "licensed_by")


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of 1,024 tokens."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    counted = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), token_count(F.col("text")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen whitened components of every vector, quantised to unsigned 64ths around a zero of 1,000,000."""
    vectors = read_table(spark, root, "embeddings")
    return whiten(vectors.select("vec_id", quantised(F.col("embedding"), 64, 1_000_000).alias("vector")), "vector")
