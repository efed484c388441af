"""The operators of this package applied to the whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ledgerline.llm import (
    byte_bpe, chat_format, embedding_dedup, language_id, license_scan, nearest_vectors, ngram_join, packing, page_text,
    repetition, token_alignment, toxicity,
)


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """One dataset of the folder."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def id_remainder(n: int) -> Column:
    """A fold of ``n`` that depends on the document's id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences named in each document: phrase places, labels and the best match's share."""
    found = license_scan.scan_licenses(table(spark, sf_dir, "documents"))
    base = F.filter("matches", lambda m: m["phrase"])
    places = F.transform(base, lambda m: m["word"])

    def labels(of: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda m: m["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["share"])), F.lit(0.0)).alias("score"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of each document, learned from four fifths of the labelled ones."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    train = toxicity.labelled_texts(docs, table(spark, sf_dir, "labels").filter(id_remainder(5) != 0))
    scored = toxicity.tag_toxicity(docs, toxicity.train_toxicity_field(train))
    return scored.select(
        "doc_id", (F.coalesce(id_remainder(5), F.lit(1)) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of each document, learned from two thirds of those that state theirs."""
    docs = table(spark, sf_dir, "documents")
    trees = language_id.train_language_trees(docs.filter(id_remainder(3) != 1))
    return language_id.identify_languages(docs, trees).select(
        "doc_id", (F.coalesce(id_remainder(3), F.lit(0)) == 1).alias("held_out"), "lang_pred", "score", "bits_per_byte")


def repetition_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Length and repetition rules for each document."""
    measured = repetition.repetition_coverage(table(spark, sf_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("passed")).alias("kept"), "dup_line_chars", "dup_ngram_chars")


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text they decode to."""
    encoded = byte_bpe.encode_texts(table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"), with_decoded=True)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    return packing.pack_documents(table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json")).select(
        "doc_id", "start", "length", F.crc32("input_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    return page_text.extract_pages(table(spark, sf_dir, "pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of every conversation, read back from its formatted tokens."""
    template = chat_format.read_template(tokenizer_file("byte_bpe_50k.tiktoken"))
    return chat_format.read_back(chat_format.format_turns(turns, template), template)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's class of near duplicates."""
    return ngram_join.near_duplicates(table(spark, sf_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector's number of near duplicates, its class, and whether it stays."""
    return embedding_dedup.near_duplicate_vectors(table(spark, sf_dir, "embeddings")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = table(spark, sf_dir, "embeddings")
    return nearest_vectors.nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"))


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in each document, with a digest of the groups."""
    docs = table(spark, sf_dir, "documents")
    aligned = token_alignment.align_texts(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"),
                                          of_groups=lambda groups: F.when(groups != "", F.sha2(groups, 256)).otherwise(""))
    found = token_alignment.for_documents(docs, aligned.withColumnRenamed("groups", "groups_sha256"))
    return found.select("doc_id", *(F.coalesce(m, F.lit(0)).alias(m) for m in token_alignment.MEASURES),
                        F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
