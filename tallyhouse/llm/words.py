"""Dictionary-encode the words in a batch of texts so expensive work runs once per distinct word."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The 64-bit golden ratio constant, an odd multiplier with good bit mixing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
NON_ALPHANUMERIC_PATTERN = r"[^\pL\pM\pN]+"
SENTENCE_END_PATTERN = r"""[.!?]["')\]]*$"""


@dataclass(frozen=True)
class Words:
    """A batch of tokenized, dictionary-encoded texts.

    Text `i` is `codes[offsets[i]:offsets[i + 1]]`, where each code is an index into `vocabulary`.
    """

    offsets: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def split(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        """Tokenize on ASCII whitespace. `texts` must not contain nulls."""
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        offsets = np.asarray(word_lists.offsets, np.int64)
        return cls(
            offsets, np.asarray(encoded.indices), encoded.dictionary
        )._without_empty()

    def respelled(self, replacements: pa.Array) -> "Words":
        """Map each vocabulary entry to its replacement, dropping words that become empty."""
        encoded = replacements.dictionary_encode()
        codes = np.asarray(encoded.indices)[self.codes]
        return Words(self.offsets, codes, encoded.dictionary)._without_empty()

    def folded(self) -> "Words":
        """Return a lowercased copy with non-alphanumeric characters removed."""
        return self.respelled(normalize_words(self.vocabulary))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word occurrence in the batch."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
            self.codes
        ]

    def _without_empty(self) -> "Words":
        empty_indices = np.flatnonzero(
            self.codes == pc.index(self.vocabulary, "").as_py()
        )
        if not len(empty_indices):
            return self
        offsets = self.offsets - np.searchsorted(empty_indices, self.offsets)
        return Words(offsets, np.delete(self.codes, empty_indices), self.vocabulary)


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and remove non-alphanumeric characters."""
    return pc.replace_substring_regex(
        pc.utf8_lower(words), NON_ALPHANUMERIC_PATTERN, ""
    )


def window_hashes(values: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the `values` at the given `offsets` from each index, zero-padding past the end."""
    hashes = np.full(len(values), len(offsets), np.uint64)
    for offset in offsets:
        hashes *= HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
        hashes[: max(len(values) - offset, 0)] += values[offset:]
    hashes *= HASH_MULTIPLIER
    return hashes


class WordCache:
    """Memoize a function over distinct words, clearing the cache when it exceeds `most_bytes`."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], most_bytes: int = 48 << 20
    ):
        self._compute = compute
        self._most_bytes = most_bytes
        self._words = pa.array([], pa.string())
        self._results = compute(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._results.nbytes > self._most_bytes:
            self._words, self._results = self._words[:0], self._results[:0]
        # Build the hash table on the batch and probe it with the cached words to keep it small.
        batch_indices = np.asarray(pc.index_in(self._words, words).fill_null(-1))
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0).cast(pa.string())
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._results = pa.concat_arrays([self._results, self._compute(uncached_words)])
        self._words = pa.concat_arrays([self._words, uncached_words])
        return self._results.take(cache_indices)
