"""Filter, deduplicate, decontaminate and tokenize a corpus of raw documents.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All stages
except the last preserve the input schema. See each operator for how it handles edge cases.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.corpus import read_table, materialize_and_clean_shuffle
from tallyhouse.llm.decontamination import decontaminate
from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.jobs import SENTENCEPIECE_MODEL_FILE, toxicity_model
from tallyhouse.llm.line_chunks import deduplicate_lines
from tallyhouse.llm.pieces import encode_pieces
from tallyhouse.llm.shared_files import resolve_tokenizer_path
from tallyhouse.llm.toxicity import drop_toxic


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line chunks, keeping the first occurrence, and drop documents left empty."""
    return deduplicate_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token IDs and check that decoding round-trips."""
    return encode_pieces(docs, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_shuffle(stage(spark, docs, sf_dir))
    return docs
