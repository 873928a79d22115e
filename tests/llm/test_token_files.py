"""Tests for Simple-8b encoding and lossless storage of tokenizer output in token files."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import jobs, simple8b
from tallyhouse.llm.shared_files import resolve_tokenizer_path
from tallyhouse.llm.token_files import (
    TextEncoder,
    decode_file,
    encode_file,
    read_token_files,
    write_token_files,
)
from tallyhouse.llm.words import WordCache
from tests.llm.support import EDGE_CASE_ROWS, read_sample_column
from tests.support import collect_sorted_rows

RUNS = st.lists(st.tuples(st.integers(0, 64), st.integers(1, 300)), max_size=6)


def reference_token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]


@given(RUNS, st.sampled_from([1, 7, 240, 1024]), st.randoms(use_true_random=True))
@settings(deadline=None)
def test_pack_and_unpack_round_trip_any_range(runs, block_size, rng):
    values = [rng.getrandbits(bits) for bits, count in runs for _ in range(count)]
    packed = simple8b.pack(np.array(values, np.uint64), block_size)
    assert packed.unpack(0, len(values)).tolist() == values
    start, stop = sorted(rng.randint(0, len(values)) for _ in range(2))
    assert packed.unpack(start, stop).tolist() == values[start:stop]


@pytest.mark.parametrize("selector", range(15))
def test_packs_maximum_values_per_word(selector):
    count = int(simple8b.COUNTS[selector])
    width = int(simple8b.WIDTHS[selector])
    (word,) = simple8b.pack(np.full(count, 2**width - 1)).words.tolist()
    assert word == selector << 60 | 2 ** (count * width) - 1


def test_large_values_are_escaped_and_blocks_are_word_aligned():
    packed = simple8b.pack(
        np.array([2**59 - 1, 2**64 - 1, 1, 2, 3], np.uint64), block_size=4
    )
    assert packed.escapes.tolist() == [2**64 - 1]
    assert (packed.words >> 60).tolist() == [15, 15, 14, 15]
    assert packed.block_offsets.tolist() == [0, 3, 4]


def test_rejects_truncated_file():
    content = encode_file(pa.table({"doc_id": [3], "token_ids": [[7, -1]]}))
    assert decode_file(content)[2].unpack(0, 2).view(np.int64).tolist() == [7, -1]
    with pytest.raises(ValueError, match="not a whole"):
        decode_file(content[:-8])


def test_per_word_encoding_matches_full_text_encoding():
    path = resolve_tokenizer_path(jobs.WORD_VOCABULARY_FILE)
    encoder = TextEncoder(path)
    tokenizer = Tokenizer.from_file(path)
    parts = [
        *"aZéÉİΣß1.,!'<_ \n\xa0\x85́商",
        "'S",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "The",
    ]

    @given(
        st.lists(st.lists(st.sampled_from(parts)).map("".join) | st.text(), min_size=1)
    )
    @settings(deadline=None, max_examples=300)
    def assert_matches_reference(texts):
        offsets, ids = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert_matches_reference()


def test_word_cache_computes_each_word_once_until_full():
    cache_misses = []
    cache = WordCache(
        lambda uncached: cache_misses.extend(uncached.to_pylist()) or uncached,
        most_bytes=100,
    )
    for words in (["a", "b"], ["b", "c" * 60, "a"], ["a"]):
        assert cache(pa.array(words)).to_pylist() == words
    assert cache_misses == ["a", "b", "c" * 60, "a"]


@pytest.mark.parametrize("name", [jobs.WORD_VOCABULARY_FILE, "byte_bpe_50k.json"])
def test_edge_case_documents_round_trip_in_order(spark, odd_docs, tmp_path, name):
    output_dir = tmp_path / "token files"
    write_token_files(
        odd_docs,
        output_dir,
        resolve_tokenizer_path(name),
        1,
        file_tokens=100,
        block_size=16,
    )
    sorted_rows = sorted(
        EDGE_CASE_ROWS, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    )
    ids = reference_token_ids(name, [text for _, text in sorted_rows])
    expected = zip(
        accumulate(map(len, ids), initial=0), [doc_id for doc_id, _ in sorted_rows], ids
    )
    assert collect_sorted_rows(
        read_token_files(spark, output_dir), "start", "doc_id", "token_ids"
    ) == [*expected]
    assert len(list(output_dir.glob("*.s8b"))) > 4
    with pytest.raises(FileExistsError):
        write_token_files(odd_docs, output_dir, resolve_tokenizer_path(name), 1)


def test_empty_input_produces_no_rows(spark, no_docs, tmp_path):
    write_token_files(
        no_docs, tmp_path, resolve_tokenizer_path(jobs.WORD_VOCABULARY_FILE), 1
    )
    assert read_token_files(spark, tmp_path).isEmpty()


def test_sample_corpus_digests_match_reference(shuffling_spark, sample_dir):
    texts = dict(sorted(read_sample_column(sample_dir, "documents", "text").items()))
    ids = reference_token_ids(jobs.WORD_VOCABULARY_FILE, texts.values())
    checksums = [zlib.crc32(np.array(token_ids, "<u4")) for token_ids in ids]
    expected = zip(
        texts, accumulate(map(len, ids), initial=0), map(len, ids), checksums
    )
    assert collect_sorted_rows(
        jobs.token_file_digests(shuffling_spark, sample_dir)
    ) == [*expected]
