"""The corpus operators applied to a folder of corpus tables.

Each function takes ``(spark, folder)`` and returns one row per document, page,
passage or sequence, with digests in place of long texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.llm.decontaminate import find_benchmark_items
from lineworks.llm.jaccard_join import link_similar_documents
from lineworks.llm.language_id import identify_languages, learn_languages
from lineworks.llm.licenses import find_licenses
from lineworks.llm.line_dedup import drop_repeated_lines
from lineworks.llm.packing import pack_documents
from lineworks.llm.ranked_search import best_matches
from lineworks.llm.repeated_passages import find_repeated_passages
from lineworks.llm.storage import new_folder
from lineworks.llm.token_overlap import align_tokenizers
from lineworks.llm.toxicity import learn_toxicity, score_toxicity
from lineworks.llm.warc import ID_PREFIX, measure_payloads, read_warc, write_warc
from lineworks.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many repeated from other documents, and a digest of the rest."""
    kept = drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its distinct three-word shingles and its group at a similarity of 90 percent."""
    return link_similar_documents(_table(spark, folder, "documents"), shingle_words=3, percent=90)


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its predicted language and score; a quarter of the documents is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = learn_languages(documents.where("not held_out"))
    return identify_languages(documents.drop("lang"), model).drop("text")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents: which, where, and how many edits apart."""
    return find_benchmark_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per piece of a document: its place in the training sequences of 2048 tokens."""
    return pack_documents(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then read the archive back: size and digest of the stored payloads, and what revisits refer to."""
    archive = new_folder(spark, "archive")
    write_warc(_table(spark, folder, "pages"), archive)

    def page(column: str) -> Column:
        return F.replace(column, F.lit(ID_PREFIX), F.lit("")).try_cast("long")

    return measure_payloads(read_warc(spark, archive)).select(
        page("record_id").alias("page_id"),
        F.col("payload_length").alias("payload_bytes"),
        F.replace("payload_digest", F.lit("sha1:"), F.lit("")).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of fifty words and more that documents share."""
    return find_repeated_passages(_table(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in documents: which, where, and how much of their wording is there."""
    return find_licenses(_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match best, by BM25, each document whose id is a multiple of 100."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return best_matches(documents, documents.where("doc_id % 100 = 0").withColumnRenamed("doc_id", "query_id"))


def overlapping_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how its tokens by two tokenizers overlap, with a digest of the groups they form."""
    aligned = align_tokenizers(_table(spark, folder, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how likely it is toxic; a fifth of the documents is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    documents = _table(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out"))
    scored = score_toxicity(documents, learn_toxicity(documents.where("not held_out"), _table(spark, folder, "labels")))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
