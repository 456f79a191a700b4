"""Ready-to-run corpus jobs over a folder of tables: ``documents``, ``labels``, ``pages``."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.llm import (chunked_bpe, decontamination, jaccard_join, mixing, pseudonyms, quality_ranking, quality_rules,
                          repeated_text, sketches, token_files, warc_archive)
from skytrace.llm.tokens import tokenizer_file
from skytrace.llm.shipping import ship_package
from skytrace.sources import tables
from skytrace.sources.tables import new_run_dir

#: Appended to every document in token files.
END_ID = 2

WORD = r"[^\x20\x09-\x0D]+"


def pseudonym_key() -> str:
    """Secret key of the pseudonyms, from the environment variable PSEUDONYM_KEY.

    Whoever has the key can recover the data. Without the variable, every run takes a random
    key that is kept nowhere: values stay linked within the run, but not with other runs.
    """
    return os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the folder, in a session whose workers know this package."""
    ship_package(spark)
    return tables.read_table(spark, data_dir, name)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    folder = new_run_dir(spark, "document-sizes")
    read_table(spark, data_dir, "documents").select(
        "doc_id", "source", F.regexp_count("text", F.lit(WORD)).alias("size")).write.parquet(folder)
    mixed = mixing.mix_sources(spark.read.parquet(folder).withColumnRenamed("size", "words"), F.col("words"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketches of every text and of an edited form, and their estimated likeness.

    The edited form ends with the beginning of the next document instead of its last third.
    """
    docs = read_table(spark, data_dir, "documents")
    third = lambda text: F.floor(F.length(text) / 3).cast("int")
    edit = lambda text, following: F.concat(F.left(text, F.length(text) - third(text)), F.left(following, third(text)))
    compared = sketches.compare_with_next(docs, edit)
    return compared.select(
        "doc_id", F.length("text").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        sketches.as_text(F.col("sketch")).alias("fingerprint"),
        sketches.as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        sketches.resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        sketches.resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the personal data in their texts replaced."""
    return pseudonyms.pseudonymize(read_table(spark, data_dir, "documents"), pseudonym_key())


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and the verdict of the quality rules."""
    measured = quality_rules.measures(read_table(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           failed.alias("base_failed"), (~failed & quality_rules.verdict()).alias("kept"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and look every page up in them again."""
    pages = read_table(spark, data_dir, "pages")
    folder = new_run_dir(spark, "warc")
    warc_archive.write_archive(pages, folder)
    return warc_archive.read_captures(spark, folder, pages).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to binary files, and check what is read back."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_run_dir(spark, "token-ids")
    token_files.write_token_files(docs, folder, tokenizer_file(), END_ID)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents whose labels are kept for measuring the classifier."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from preferences between labelled ones."""
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    folder = new_run_dir(spark, "text-features")
    read_table(spark, data_dir, "documents").select(
        "doc_id", quality_ranking.text_features("text").alias("features")).write.parquet(folder)
    docs = spark.read.parquet(folder)
    model = quality_ranking.learn_quality(docs, labels)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("features")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality_ranking.KEEP_FROM).cast("int"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    encoded = chunked_bpe.encode_documents(read_table(spark, data_dir, "documents"), tokenizer_file())
    return encoded.select("doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 90 % alike."""
    return jaccard_join.similar_documents(read_table(spark, data_dir, "documents"), percent=90, width=3)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings found elsewhere too."""
    removed = repeated_text.remove_repeats(read_table(spark, data_dir, "documents"))
    return removed.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document shares with the benchmark items: words, and the items they come from."""
    found = decontamination.find_benchmark_text(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                                                read_table(spark, data_dir, "benchmark"))
    n_hit = decontamination.hit_words()
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", F.sort_array("hit_items")), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))
