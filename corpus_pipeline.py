"""From raw documents to packed training sequences, in five stages.

Each stage takes the Spark session, the documents that the stage before it
kept, and the folder of the tables. All but the last return the columns of the
documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightops.llm.jaccard_join import jaccard_join
from flightops.llm.mixing import mix_sources
from flightops.llm.packing import pack_documents
from flightops.llm.quality_rules import apply_quality_rules
from flightops.llm.repeated_lines import remove_repeated_lines
from flightops.llm.tokens import tokenizer_path
from flightops.llm.words import count_words
from flightops.sources import written
from flightops.sources.tables import table_path


# The columns that the operators read.
READ = ["doc_id", "text", "source"]


def _for_operators(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns that no operator reads in one, so that none of
    those an operator adds can take their place."""
    return docs.select(*READ, F.struct(F.lit(True), *(c for c in docs.columns if c not in READ)).alias("_others"))


def _like(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with n_chars, if there, counted anew."""
    counted = lambda: F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return changed.select(*(F.col(c) if c in READ else (counted() if c == "n_chars" else F.col("_others")[c]).alias(c) for c in docs.columns))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and common lines from the others."""
    return _like(apply_quality_rules(_for_operators(docs)).where("kept").withColumn("text", F.col("clean_text")), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut blocks of lines that earlier documents hold; documents left empty go."""
    left = (F.col("n_removed") == 0) | (F.trim("text") != "")
    return _like(remove_repeated_lines(_for_operators(docs)).where(left), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each class of near-duplicates, also of repeated rows."""
    # Written out with their numbers, so that these cannot change between the two reads.
    rows = written(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    others = jaccard_join(rows.select(F.col("_row").alias("doc_id"), "text")).where(~F.col("kept"))
    return rows.join(written(others.select(F.col("doc_id").alias("_row")), "near-duplicates"), "_row", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents until the sources have their target weights."""
    mixed = mix_sources(_for_operators(docs), count_words(F.col("text"))).where(F.col("copies") > 0)
    return _like(mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of power-of-two lengths."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents table, each written before the next."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
