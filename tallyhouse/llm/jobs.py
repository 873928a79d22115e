"""Jobs that run each operator on a directory of `documents`, `labels`, `pages` and `benchmark`."""

import zlib
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit

from tallyhouse.defaults import RUN_DATE
from tallyhouse.files import create_scratch_dir
from tallyhouse.llm.batches import Columns, flatten_list_array
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.decontamination import flag_contamination
from tallyhouse.llm.jaccard_join import jaccard_components
from tallyhouse.llm.licences import scan_licences
from tallyhouse.llm.line_chunks import remove_repeated_chunks
from tallyhouse.llm.pieces import encode_pieces
from tallyhouse.llm.quality import score_quality, sample_trusted_documents
from tallyhouse.llm.sharding import place, build_uniform_tree, shard_documents
from tallyhouse.llm.shared_files import resolve_tokenizer_path
from tallyhouse.llm.token_files import scan_token_files, write_token_files
from tallyhouse.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tallyhouse.llm.warc import index_pages, read_warc, write_warc

WORD_VOCABULARY_FILE = "word_bpe_49k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
EOS_TOKEN_ID = 1
# Fills two regions, so an added shard starts a new region and rows move only to that shard.
NUM_SHARDS = 8


def token_file_digests(
    spark: SparkSession,
    corpus_dir: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as Simple-8b token files and read back their locations and checksums."""
    target = target or create_scratch_dir(spark, "tokens")
    vocabulary_path = resolve_tokenizer_path(WORD_VOCABULARY_FILE, tokenizer_dir)
    write_token_files(
        read_table(spark, corpus_dir, "documents"),
        target,
        vocabulary_path,
        EOS_TOKEN_ID,
    )

    def compute_digests(token_ids: pa.Array) -> Columns:
        offsets, ids = flatten_list_array(token_ids)
        ids, spans = ids.astype("<u4"), list(
            zip(offsets.tolist(), offsets[1:].tolist())
        )
        return {
            "n_tokens": [stop - start for start, stop in spans],
            "ids_crc32": [zlib.crc32(ids[start:stop]) for start, stop in spans],
        }

    return scan_token_files(
        spark, target, compute_digests, "n_tokens bigint, ids_crc32 bigint"
    )


def document_licences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Detect the licence texts and notices in each document."""
    return scan_licences(read_table(spark, corpus_dir, "documents"))


def deduplicated_line_chunks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's text without the line chunks that occur earlier in the corpus."""
    return remove_repeated_chunks(read_table(spark, corpus_dir, "documents")).select(
        "document.doc_id", "text", "n_chunks_removed", "n_lines_removed"
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return quality metrics and a verdict per document, using those labelled good as reference."""
    docs = read_table(spark, corpus_dir, "documents")
    return score_quality(
        docs, sample_trusted_documents(docs, read_table(spark, corpus_dir, "labels"))
    )


def held_out() -> Column:
    """Return a predicate for the 20% of documents held out from training for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, corpus_dir: str) -> ToxicityModel:
    """Train a model on the corpus's toxicity labels, excluding the held-out set."""
    labels = read_table(spark, corpus_dir, "labels").filter(~held_out())
    return train_toxicity(read_table(spark, corpus_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label."""
    docs = read_table(spark, corpus_dir, "documents")
    return score_toxicity(docs, toxicity_model(spark, corpus_dir)).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "n_sentences",
        "n_toxic_sentences",
    )


def archived_pages(
    spark: SparkSession,
    corpus_dir: str,
    target: str | None = None,
    captured_at: date = RUN_DATE,
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and index them."""
    target = target or create_scratch_dir(spark, "archives")
    write_warc(read_table(spark, corpus_dir, "pages"), target, captured_at)
    return index_pages(read_warc(spark, target))


def near_duplicate_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and its number of direct links."""
    return jaccard_components(read_table(spark, corpus_dir, "documents"))


def shard_assignments(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's shard and slot with eight shards, and its shard with nine."""
    text_bytes = coalesce(col("text").cast("binary"), lit(b""))
    doc_metadata = read_table(spark, corpus_dir, "documents").select(
        col("doc_id").cast("bigint"),
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    rebalanced_shard = place(col("doc_id"), build_uniform_tree(NUM_SHARDS + 1))
    return shard_documents(doc_metadata, build_uniform_tree(NUM_SHARDS)).withColumn(
        "grown_shard", rebalanced_shard
    )


def document_pieces(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    docs = read_table(spark, corpus_dir, "documents")
    return encode_pieces(
        docs, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag whether each document contains a passage from the benchmark."""
    docs, benchmark = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark)
