"""A gap-weighted subsequence kernel between words, and its Nyström approximation.

Two words are similar if they share character subsequences (Lodhi et al., 2002). Each character
that an occurrence skips multiplies its weight by `decay`, so a word with an inserted character
stays close to the original. The start and end of a word count as characters. So does a space,
which lets the kernel compare word n-grams in the same way.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from tallyhouse.llm.words import window_hashes

WORDS_PER_BATCH = 2_048
# Each occurrence is packed into one integer sort key: word index, subsequence hash and gap count.
HASH_BITS, GAP_BITS = 44, 4
# `ScoreUpperBound` encodes a subsequence in this many bits, so rarer characters share one code.
SPELLING_BITS = 20
LETTERS_PER_BATCH = 32_768
ROUNDING_TOLERANCE = 1e-3


@dataclass(frozen=True)
class SparseFeatures:
    """Sparse unit vectors: word `rows[i]` has `weights[i]` for the subsequence `keys[i]`."""

    count: int
    rows: np.ndarray
    keys: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class SubsequenceKernel:
    """Normalised kernel over subsequences of `lengths` that skip up to `most_gaps` characters."""

    lengths: tuple[int, ...] = (3, 4)
    most_gaps: int = 2
    decay: float = 0.7

    @property
    def patterns(self) -> list[tuple[tuple[int, ...], int]]:
        """All subsequence patterns, as pairs of relative character offsets and gap count."""
        return [
            ((0, *offsets), offsets[-1] + 1 - length)
            for length in self.lengths
            for offsets in combinations(range(1, length + self.most_gaps), length - 1)
        ]

    def features(self, words: pa.Array) -> SparseFeatures:
        """Compute the sparse feature vectors whose dot products give the kernel."""
        code_points = _encode_with_boundaries(words).astype(np.uint64)
        offsets = sizes_to_offsets(np.asarray(pc.utf8_length(words)) + 2)
        rows = offsets_to_parent_indices(offsets)
        remaining_chars = offsets[rows + 1] - np.arange(len(rows))
        row_prefixes = rows.astype(np.uint64) << (HASH_BITS + GAP_BITS)
        pattern_occurrences = []
        for pattern, gaps in self.patterns:
            keys = window_hashes(code_points, pattern) >> (64 - HASH_BITS)
            pattern_occurrences.append(
                (row_prefixes | keys << GAP_BITS | gaps)[remaining_chars > pattern[-1]]
            )
        occurrences = np.sort(np.concatenate(pattern_occurrences)).view(np.int64)
        gap_weights = (self.decay ** np.arange(1 << GAP_BITS))[
            occurrences & ((1 << GAP_BITS) - 1)
        ]
        occurrences >>= GAP_BITS
        group_starts = np.flatnonzero(np.diff(occurrences, prepend=-1))
        distinct = occurrences[group_starts]
        weights = np.add.reduceat(gap_weights, group_starts)
        rows = distinct >> HASH_BITS
        weights /= np.sqrt(np.bincount(rows, weights * weights))[rows]
        return SparseFeatures(
            len(words), rows, distinct & ((1 << HASH_BITS) - 1), weights
        )

    def in_parts(self, words: pa.Array) -> Iterator[tuple[slice, SparseFeatures]]:
        """Yield the slice and features of each batch of up to `WORDS_PER_BATCH` words."""
        for start in range(0, len(words), WORDS_PER_BATCH):
            batch_slice = slice(start, start + WORDS_PER_BATCH)
            yield batch_slice, self.features(words[batch_slice])


class Landmarks:
    """Words in whose span the kernel is approximated (Williams and Seeger, 2001)."""

    def __init__(self, kernel: SubsequenceKernel, words: pa.Array):
        self.kernel, self.words = kernel, words
        features = kernel.features(words)
        order = np.argsort(features.keys, kind="stable")
        keys, sizes = np.unique(features.keys, return_counts=True)
        self._keys = pa.array(keys)
        self._offsets = sizes_to_offsets(sizes)
        self._rows = features.rows[order]
        self._weights = features.weights[order]

    def similarities(
        self, words: pa.Array, projection: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute the word-by-landmark kernel matrix, optionally multiplied by `projection`."""
        num_landmarks = len(self.words)
        projection = np.eye(num_landmarks) if projection is None else projection
        matrix = np.zeros((len(words), projection.shape[1]), np.float32)
        for batch_slice, features in self.kernel.in_parts(words):
            matched, key_indices = self._look_up(features)
            sizes = np.diff(self._offsets)[key_indices]
            landmark_entries = concat_ranges(self._offsets[key_indices], sizes)
            word_entries = np.repeat(matched, sizes)
            flat_indices = (
                features.rows[word_entries] * num_landmarks
                + self._rows[landmark_entries]
            )
            products = features.weights[word_entries] * self._weights[landmark_entries]
            sums = np.bincount(flat_indices, products, features.count * num_landmarks)
            matrix[batch_slice] = (
                sums.reshape(features.count, num_landmarks).astype(projection.dtype)
                @ projection
            )
        return matrix

    def whitening(self) -> np.ndarray:
        """Return the matrix that projects `similarities` to Nyström features."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.similarities(self.words).astype(np.float64)
        )
        is_stable = eigenvalues > 1e-4
        return eigenvectors[:, is_stable] / np.sqrt(eigenvalues[is_stable])

    def combine(self, coefficients: np.ndarray, words: pa.Array) -> np.ndarray:
        """Compute `similarities(words) @ coefficients`.

        The cost per word is independent of the number of landmarks.
        """
        key_weights = self._by_key(coefficients)
        sums = np.zeros(len(words))
        for batch_slice, features in self.kernel.in_parts(words):
            matched, key_indices = self._look_up(features)
            terms = features.weights[matched] * key_weights[key_indices]
            sums[batch_slice] = np.bincount(
                features.rows[matched], terms, features.count
            )
        return sums

    def worth(self, coefficients: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Return the weight that `combine` applies to each subsequence key, or 0 if unknown."""
        key_indices = np.asarray(pc.index_in(keys, self._keys).fill_null(-1))
        return np.append(self._by_key(coefficients), 0)[key_indices]

    def _by_key(self, coefficients: np.ndarray) -> np.ndarray:
        return np.bincount(
            offsets_to_parent_indices(self._offsets),
            self._weights * coefficients[self._rows],
        )

    def _look_up(self, features: SparseFeatures) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of features shared with a landmark, and their indices in `_keys`."""
        key_indices = np.asarray(pc.index_in(features.keys, self._keys).fill_null(-1))
        matched = np.flatnonzero(key_indices >= 0)
        return matched, key_indices[matched]


class ScoreUpperBound:
    """An upper bound on `Landmarks.combine` for all word n-grams, computed in one pass.

    The sum over an n-gram's subsequences is a difference of prefix sums. Its norm is at least that
    of a string of the same length in which no subsequence occurs twice.
    """

    def __init__(self, landmarks: Landmarks, coefficients: np.ndarray):
        kernel = landmarks.kernel
        code_points = _encode_with_boundaries(landmarks.words)
        self._bits = min(SPELLING_BITS // max(kernel.lengths), 8)
        rare_code = (1 << self._bits) - 1
        self._patterns = [
            (pattern, kernel.decay**gaps) for pattern, gaps in kernel.patterns
        ]
        self._reach = max(pattern[-1] for pattern, _ in self._patterns)
        alphabet, counts = np.unique(code_points, return_counts=True)
        common_chars = alphabet[np.argsort(-counts, kind="stable")[:rare_code]]
        self._kinds = np.full(sys.maxunicode + 1, rare_code, np.uint8)
        self._kinds[common_chars] = np.arange(len(common_chars))
        self._tables = {
            n: np.zeros(1 << self._bits * n, np.float32) for n in kernel.lengths
        }
        for pattern, _ in self._patterns:
            starts = np.arange(len(code_points) - pattern[-1])
            keys = window_hashes(code_points.astype(np.uint64), pattern)[starts] >> (
                64 - HASH_BITS
            )
            key_weights = landmarks.worth(coefficients, keys.view(np.int64))
            char_codes = self._kinds[code_points[np.add.outer(pattern, starts)]]
            table = self._tables[len(pattern)]
            table_indices = self._cells(char_codes)
            is_exact = (char_codes < rare_code).all(axis=0)
            table[table_indices[is_exact]] = key_weights[is_exact]
            np.maximum.at(table, table_indices[~is_exact], key_weights[~is_exact])

    def of_runs(self, words: pa.Array, widths: Iterable[int]) -> Iterator[np.ndarray]:
        """For each width, yield the bounds of the space-joined n-grams, indexed by first word."""
        max_offset = self._reach
        padding = " " * self._reach
        joined = pc.binary_join(to_list_array([0, len(words)], words), " ")[0].as_py()
        char_codes = self._kinds.take(_to_code_points(padding + joined + padding))
        word_offsets = (
            sizes_to_offsets(np.asarray(pc.utf8_length(words)) + 1) + max_offset
        )
        starts = word_offsets[:-1]
        stops = word_offsets[1:] - 1
        sums_by_start, sums_by_end = np.zeros((2, len(char_codes)))
        for start in range(0, len(char_codes) - max_offset, LETTERS_PER_BATCH):
            stop = min(start + LETTERS_PER_BATCH, len(char_codes) - max_offset)
            sums_by_span = np.zeros((max_offset + 1, stop - start), np.float32)
            for pattern, weight in self._patterns:
                pattern_codes = [
                    char_codes[start + step : stop + step] for step in pattern
                ]
                sums_by_span[pattern[-1]] += self._terms(pattern_codes, weight)
            for step in {pattern[-1] for pattern, _ in self._patterns}:
                sums_by_start[start:stop] += sums_by_span[step]
                sums_by_end[start + step : stop + step] += sums_by_span[step]
        start_terms = -sums_by_start.cumsum(out=sums_by_start)[starts - 1]
        end_terms = sums_by_end.cumsum(out=sums_by_end)[stops - 1]
        start_markers, end_markers = (
            np.full(len(words), code) for code in self._kinds[_to_code_points("^$")]
        )
        prefix_codes = [
            start_markers,
            *(char_codes[starts + step] for step in range(max_offset)),
        ]
        suffix_codes = [
            end_markers,
            *(char_codes[stops - 1 - step] for step in range(max_offset)),
        ]
        for pattern, weight in self._patterns:
            start_terms += self._terms([prefix_codes[step] for step in pattern], weight)
            end_terms += self._terms(
                [suffix_codes[pattern[-1] - step] for step in pattern], weight
            )
        sq_norm_per_char = sum(weight**2 for _, weight in self._patterns)
        boundary_correction = sum(
            weight**2 * (2 - pattern[-1]) for pattern, weight in self._patterns
        )
        for width in widths:
            num_ngrams = max(len(words) - width + 1, 0)
            sizes = stops[width - 1 :] - starts[:num_ngrams]
            sums = (
                np.maximum(start_terms[:num_ngrams] + end_terms[width - 1 :], 0)
                + ROUNDING_TOLERANCE
            )
            norms = np.sqrt(
                sq_norm_per_char * np.maximum(sizes, max_offset) + boundary_correction
            )
            # In a very short n-gram, one subsequence can include both boundary markers. The sums
            # don't account for that, so the bound is infinite.
            yield np.where(sizes < max_offset, np.inf, sums / norms)

    def _terms(self, char_codes: Sequence[np.ndarray], weight: float) -> np.ndarray:
        return self._tables[len(char_codes)].take(self._cells(char_codes)) * weight

    def _cells(self, char_codes: Sequence[np.ndarray]) -> np.ndarray:
        table_indices = char_codes[0].astype(np.uint32)
        for next_codes in char_codes[1:]:
            table_indices <<= self._bits
            table_indices |= next_codes
        return table_indices


def _encode_with_boundaries(words: pa.Array) -> np.ndarray:
    return _to_code_points(
        "".join(f"^{word}$" for word in words.to_numpy(zero_copy_only=False))
    )


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
