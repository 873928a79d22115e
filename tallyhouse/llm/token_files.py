"""Tokenize documents into Simple-8b files for a training job, and read those files back.

A folder holds `part-*.s8b` files, whose names sort in document order, and a Parquet `manifest`.
A file is a sequence of little-endian 64-bit fields:

    header          magic, block size, and the lengths of the six sections
    doc_ids         one per document
    missing_ids     indices of the documents with a null id
    doc_offsets     start offset of each document's token ids, plus the final end offset
    block_offsets   start offset of each block's words, plus the final end offset
    escapes         values too large for a word
    words           the packed token ids
"""

import re
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from tokenizers import Tokenizer

from tallyhouse.files import Folder
from tallyhouse.llm import simple8b
from tallyhouse.llm.batches import (
    Columns,
    get_string_buffer,
    flatten_list_array,
    to_list_array,
    map_partitions,
    sizes_to_offsets,
    to_string_array,
)
from tallyhouse.llm.corpus import select_texts
from tallyhouse.llm.shared_files import require_empty_dir, open_file, write_part
from tallyhouse.llm.words import WordCache, Words

MAGIC = b"SIMPLE8B"
NUM_SECTIONS = 6
MANIFEST = "manifest"
DEFAULT_FILE_TOKENS = 2_000_000
TRAILING_PUNCTUATION = "!#$%&*,.:;?"
PLAIN_WORD_PATTERN = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{TRAILING_PUNCTUATION}]*$"
# Detects tokenizers that preserve whitespace or case, or merge a word with what follows it.
PROBE_TEXT = f" It's one of\tthe  U.S. 12 34 words ,\r\nin New York, Café{TRAILING_PUNCTUATION} END.\x0b\x0c!\n\n"


class TextEncoder:
    """Encodes texts with a `tokenizers` vocabulary, without adding special tokens.

    If the tokenizer ignores whitespace and case and splits off punctuation, each distinct word is
    encoded once and cached, in lower case and without its trailing punctuation.
    """

    def __init__(self, tokenizer_path: str):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets and flattened token ids of all texts."""
        if not self._word_by_word:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            return flatten_list_array(
                pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
            )
        return self._encode_by_word(texts)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._encode_words)

    @cached_property
    def _word_by_word(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if not all(re.fullmatch(r"[<\[]\S+", token.content) for token in added_tokens):
            return False
        expected_ids = self._tokenizer.encode(PROBE_TEXT, add_special_tokens=False).ids
        return expected_ids == self._encode_by_word(pa.array([PROBE_TEXT]))[1].tolist()

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.split(texts)
        segments = _split_trailing_punctuation(words.vocabulary).dictionary_encode()
        segment_offsets, ids = flatten_list_array(
            self._memo(segments.dictionary).take(segments.indices)
        )
        word_offsets, ids = flatten_list_array(
            to_list_array(segment_offsets[::2], ids).take(words.codes)
        )
        return word_offsets[words.offsets], ids

    def _encode_words(self, words: pa.Array, batch_size: int = 256) -> pa.Array:
        ids, sizes = [], np.zeros(len(words), np.int64)
        for start in range(0, len(words), batch_size):
            batch = (
                words[start : start + batch_size]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(encoding.ids)
            word_indices = np.array(encoding.word_ids, np.int64)
            sizes[start : start + batch_size] = np.bincount(
                word_indices, minlength=len(batch)
            )
        return to_list_array(
            sizes_to_offsets(sizes), np.fromiter(chain.from_iterable(ids), np.int32)
        )


def write_token_files(
    docs: DataFrame,
    output_path: str,
    tokenizer_path: str,
    eos_token_id: int,
    file_tokens: int = DEFAULT_FILE_TOKENS,
    block_size: int = simple8b.DEFAULT_BLOCK_SIZE,
) -> None:
    """Write every document's token ids, followed by `eos_token_id`, in ascending `doc_id` order.

    `output_path` must be new or empty. Files roll over at the first document boundary at or after
    `file_tokens` tokens, so a document is never split. A null or empty text is just `eos_token_id`.
    Duplicate rows are all written, equal ids are ordered by text, and null ids come first. Empty
    input produces an empty manifest.
    """
    spark = docs.sparkSession
    folder = require_empty_dir(spark, output_path).path
    encoder = spark.sparkContext.broadcast(TextEncoder(tokenizer_path))

    def tokenize_batch(batch: pa.RecordBatch) -> pa.Table:
        offsets, ids = encoder.value.encode(batch["text"])
        ids_with_eos = np.insert(ids, offsets[1:], eos_token_id)
        token_ids = to_list_array(offsets + np.arange(len(offsets)), ids_with_eos)
        return pa.table({"doc_id": batch["doc_id"], "token_ids": token_ids})

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for part_number, (rows, num_tokens) in enumerate(
            _group_into_files(map(tokenize_batch, batches), file_tokens)
        ):
            name = write_part(
                folder, part_number, ".s8b", encode_file(rows, block_size)
            )
            yield {"file": [name], "n_documents": [len(rows)], "n_tokens": [num_tokens]}

    sorted_docs = (
        select_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    manifest = map_partitions(
        sorted_docs, write_partition, "file string, n_documents bigint, n_tokens bigint"
    )
    manifest.write.parquet(f"{folder}/{MANIFEST}")


def read_token_files(spark: SparkSession, input_path: str) -> DataFrame:
    """Read each document's `doc_id`, `token_ids` and `start` (its global token offset)."""
    return scan_token_files(
        spark,
        input_path,
        lambda token_ids: {"token_ids": token_ids},
        "token_ids array<bigint>",
    )


def scan_token_files(
    spark: SparkSession,
    input_path: str,
    transform: Callable[[pa.Array], Columns],
    schema: str,
) -> DataFrame:
    """Return `doc_id`, `start` and the columns `transform` computes per batch of token id lists."""
    folder = Folder(spark, input_path).path
    # An unpartitioned window is safe here: the manifest has one small row per file.
    preceding_files = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.parquet(f"{folder}/{MANIFEST}").select(
        "file", coalesce(F.sum("n_tokens").over(preceding_files), lit(0)).alias("start")
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for file in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{folder}/{file['file']}") as stream:
                doc_ids, offsets, packed = decode_file(stream.read())
            for start, stop in _split_by_token_count(offsets, most=250_000):
                ids = packed.unpack(int(offsets[start]), int(offsets[stop])).view(
                    np.int64
                )
                yield {
                    "doc_id": doc_ids[start:stop],
                    "start": file["start"] + offsets[start:stop],
                    **transform(
                        to_list_array(offsets[start : stop + 1] - offsets[start], ids)
                    ),
                }

    repartitioned_files = files.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return map_partitions(
        repartitioned_files, read_partition, f"doc_id bigint, start bigint, {schema}"
    )


def encode_file(rows: pa.Table, block_size: int = simple8b.DEFAULT_BLOCK_SIZE) -> bytes:
    """Serialize the `doc_id` and `token_ids` columns of `rows` in the token file format."""
    offsets, ids = flatten_list_array(rows["token_ids"])
    packed = simple8b.pack(ids, block_size)
    sections = [
        np.asarray(rows["doc_id"].fill_null(0)),
        np.flatnonzero(rows["doc_id"].is_null()),
        offsets,
        packed.block_offsets,
        packed.escapes,
        packed.words,
    ]
    header = np.array([block_size, *map(len, sections)])
    return b"".join(
        [MAGIC, *(part.astype("<u8").tobytes() for part in (header, *sections))]
    )


def decode_file(content: bytes) -> tuple[pa.Array, np.ndarray, simple8b.PackedBlocks]:
    """Parse a token file into document ids, their offsets, and randomly accessible packed ids."""
    fields = np.frombuffer(content, "<i8", len(content) // 8)
    sizes = fields[2 : 2 + NUM_SECTIONS]
    body = fields[2 + NUM_SECTIONS :]
    if (
        not content.startswith(MAGIC)
        or len(sizes) < NUM_SECTIONS
        or sizes.sum() != len(body)
    ):
        raise ValueError("not a whole Simple-8b token file")
    doc_ids, null_indices, offsets, block_offsets, escapes, words = np.split(
        body, np.cumsum(sizes)[:-1]
    )
    packed = simple8b.PackedBlocks(
        words.view("<u8"), block_offsets, escapes.view("<u8"), int(fields[1])
    )
    return (
        pa.array(doc_ids, mask=np.isin(np.arange(len(doc_ids)), null_indices)),
        offsets,
        packed,
    )


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into two strings: its lower-cased letters and its trailing punctuation.

    A word that doesn't match `PLAIN_WORD_PATTERN` is left unchanged, followed by an empty string.
    """
    is_plain = pc.match_substring_regex(words, PLAIN_WORD_PATTERN)
    words = pc.if_else(is_plain, pc.ascii_lower(words), words)
    sizes = np.asarray(pc.binary_length(words))
    trimmed_sizes = np.where(
        is_plain, pc.binary_length(pc.ascii_rtrim(words, TRAILING_PUNCTUATION)), sizes
    )
    segment_sizes = np.column_stack([trimmed_sizes, sizes - trimmed_sizes]).ravel()
    return to_string_array(sizes_to_offsets(segment_sizes), get_string_buffer(words))


def _split_by_token_count(offsets: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Yield `[start, stop)` document ranges, ending each once it has at least `most` tokens."""
    start, num_docs = 0, len(offsets) - 1
    while start < num_docs:
        stop = min(int(np.searchsorted(offsets, offsets[start] + most)), num_docs)
        yield start, stop
        start = stop


def _group_into_files(
    tables: Iterable[pa.Table], file_tokens: int
) -> Iterator[tuple[pa.Table, int]]:
    """Yield each file's documents and token count, regardless of input batch boundaries."""
    pending, num_tokens = [], 0
    for table in tables:
        rows = pa.concat_tables([*pending, table])
        offsets = sizes_to_offsets(np.asarray(pc.list_value_length(rows["token_ids"])))
        for start, stop in _split_by_token_count(offsets, file_tokens):
            pending = [rows[start:stop]]
            num_tokens = int(offsets[stop] - offsets[start])
            if num_tokens >= file_tokens:
                yield pending.pop(), num_tokens
    if pending:
        yield pending.pop(), num_tokens
