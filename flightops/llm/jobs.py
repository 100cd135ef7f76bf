"""Jobs of (spark, tables_dir) that run the operators over whole tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightops.llm import (
    best_fit_packing,
    embedding_links,
    jaccard_join,
    mixing,
    packing,
    quality_classifier,
    quality_rules,
    repeated_lines,
    repeated_passages,
    spelling_variants,
    token_alignment,
    token_files,
)
from flightops.llm.tokens import tokenizer_path
from flightops.llm.words import count_words
from flightops.sources import shared_dir
from flightops.sources.tables import table_path


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def repeated_passages_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every passage that occurs twice or more, in one document or several."""
    return repeated_passages.repeated_passages(table(spark, root, "documents"))


def link_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-duplicates of each document, and its links."""
    return jaccard_join.jaccard_join(table(spark, root, "documents"))


def link_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicates of each vector among those of its label."""
    return embedding_links.link_embeddings(table(spark, root, "embeddings"))


def remove_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the blocks of lines that earlier ones hold."""
    return repeated_lines.remove_repeated_lines(table(spark, root, "documents")).select("doc_id", "n_lines", "n_removed", "text")


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of power-of-two lengths up to 2048."""
    pieces = packing.pack_documents(table(spark, root, "documents"), tokenizer_path("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """The words that a mix of all sources takes of each document."""
    sizes = table(spark, root, "documents").select("doc_id", "source", count_words(F.col("text")).alias("size"))
    mixed = mixing.mix_sources(sizes, F.col("size"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def apply_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """What the quality rules count in each document, and whether it stays."""
    return quality_rules.apply_quality_rules(table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def write_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to token files and read them back."""
    path = f"{shared_dir(spark)}/flightops/token-files-{uuid.uuid4().hex}"
    token_files.write_token_files(table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"), path)
    return token_files.read_token_files(spark, path).drop("ids")


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents by a model that has seen three quarters of the labels."""
    documents, labels = table(spark, root, "documents"), table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    known = labels.where(~held_out & F.col("quality").isNotNull())
    prior = known.agg(F.avg("quality")).first()[0]
    model = quality_classifier.fit_quality_model(
        documents.where(~held_out), known.where("quality = 1"), 0.5 if prior is None else prior)
    return quality_classifier.score_quality(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def align_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers cover each document, and how usual their links are."""
    aligned = token_alignment.align_tokens(
        table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return token_alignment.with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))


def group_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """The words of all documents, some with a letter dropped, and the form that each is a variant of."""
    return spelling_variants.spelling_variants(spelling_variants.corpus_words(table(spark, root, "documents"), drop_letter=199))


def pack_best_fit(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into as few sequences of 4096 tokens as possible."""
    packed = best_fit_packing.pack_best_fit(table(spark, root, "documents"), tokenizer_path("word_bpe_49k.json"))
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
