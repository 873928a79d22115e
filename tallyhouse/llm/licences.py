"""Find licence texts and notices by the Dice coefficient of their word bigrams.

A licence is usually a small part of a document, so several kinds of passage are compared: the
whole text, each paragraph, line and sentence, and each span of closely spaced template bigrams.
Sets of sizes `a` and `b` have a coefficient of at most `2 * min(a, b) / (a + b)`, so a passage is
compared only with templates of a similar size.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, arrays_zip

from tallyhouse.llm.batches import Columns, map_batches, sizes_to_offsets
from tallyhouse.llm.corpus import select_texts
from tallyhouse.llm.licence_templates import DEFAULT_TEMPLATES
from tallyhouse.llm.words import (
    SENTENCE_END_PATTERN,
    Words,
    normalize_words,
    window_hashes,
)

# Maps words that licences and notices use interchangeably to a canonical form.
SYNONYMS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "released": "licensed",
    "distributed": "licensed",
    "sublicence": "sublicense",
    "library": "work",
    "program": "work",
    "project": "work",
}
# Sentinel token for a newline. It has no letters, so normalisation removes it.
LINE_END = "\u2028"
# Maximum consecutive unknown bigrams within a span, e.g. for a copyright holder's name.
MAX_GAP = 6
ROUNDING_TOLERANCE = 1e-9
MATCH_SCHEMA = (
    "struct<licence: string, dice: double, first_word: bigint, last_word: bigint>"
)


class Match(NamedTuple):
    """A passage's best-matching licence, its score and its position in the normalised words."""

    licence: str
    dice: float
    first_word: int
    last_word: int


class LicenceIndex:
    """An index of licence templates, stored as sets of bigram hashes and sorted by size."""

    def __init__(self, templates: Iterable[tuple[str, str]], threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        entries = []
        for licence, text in templates:
            _, bigrams, _ = _find_candidate_passages(pa.array([text]))
            if len(bigrams) < 2:
                raise ValueError(f"a template of {licence} has fewer than two words")
            entries.append((licence, frozenset(bigrams[:-1].tolist())))
        self._templates = sorted(entries, key=lambda entry: (len(entry[1]), entry[0]))
        self._sizes = [len(bigrams) for _, bigrams in self._templates]
        self._known = pa.array(
            set().union(*(bigrams for _, bigrams in entries)), pa.uint64()
        )
        self._threshold = threshold - ROUNDING_TOLERANCE
        self._least_ratio = self._threshold / (2 - self._threshold)

    def candidates(self, size: int) -> list[tuple[str, frozenset]]:
        """Return the templates that a passage with `size` distinct bigrams could match."""
        start = bisect_left(self._sizes, size * self._least_ratio)
        return self._templates[
            start : bisect_right(self._sizes, size / self._least_ratio)
        ]

    def scan(self, texts: pa.Array) -> list[list[Match]]:
        """Return each text's matches by position, keeping the top-ranked one where they overlap."""
        offsets, bigrams, passages = _find_candidate_passages(texts)
        is_known = np.array(pc.is_in(bigrams, self._known))
        is_known[offsets[offsets > 0] - 1] = False
        starts, ends = np.concatenate(
            [passages, _find_match_spans(is_known, offsets)], axis=1
        )
        cumulative_hits = sizes_to_offsets(is_known)
        has_hits = cumulative_hits[ends] > cumulative_hits[starts]
        matches_by_row = [[] for _ in range(len(texts))]
        for start, end in set(zip(starts[has_hits].tolist(), ends[has_hits].tolist())):
            # Only known bigrams can be shared with a template, which bounds the size of a match.
            max_size = int(
                (cumulative_hits[end] - cumulative_hits[start]) / self._least_ratio
            )
            if (
                len(set(bigrams[start : min(end, start + 2 * max_size + 2)].tolist()))
                > max_size
            ):
                continue
            if best := self._best(set(bigrams[start:end].tolist())):
                (dice, n_shared, licence), row = (
                    best,
                    np.searchsorted(offsets, start, "right") - 1,
                )
                first_word = start - int(offsets[row])
                last_word = end - int(offsets[row])
                matches_by_row[row].append(
                    (-n_shared * dice, Match(licence, dice, first_word, last_word))
                )
        return [
            sorted(_select_non_overlapping(matches), key=lambda match: match.first_word)
            for matches in matches_by_row
        ]

    def _best(self, bigrams: set[int]) -> tuple[float, int, str] | None:
        scores = []
        for licence, template in self.candidates(len(bigrams)):
            n_shared = len(bigrams & template)
            scores.append(
                (2 * n_shared / (len(bigrams) + len(template)), n_shared, licence)
            )
        return max(
            (score for score in scores if score[0] >= self._threshold), default=None
        )


def scan_licences(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] = DEFAULT_TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return each row's `doc_id`, all its `matches`, and the best match's `licence` and `dice`.

    `templates` holds (licence, text) pairs. Case, punctuation and line wrapping are ignored.
    `threshold` is inclusive, and ties are broken by taking the alphabetically last licence. A null
    or empty text has no matches and a null licence. Rows are scanned independently, so null and
    duplicate ids pass through.
    """
    index = docs.sparkSession.sparkContext.broadcast(LicenceIndex(templates, threshold))

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        return {"doc_id": batch["doc_id"], "matches": index.value.scan(batch["text"])}

    scanned = map_batches(
        select_texts(docs), scan_batch, f"doc_id bigint, matches array<{MATCH_SCHEMA}>"
    )
    best = array_max(arrays_zip("matches.dice", "matches.licence"))
    return scanned.select(
        "doc_id",
        best["licence"].alias("licence"),
        best["dice"].alias("dice"),
        "matches",
    )


def _find_candidate_passages(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-text word offsets, per-word bigram hashes and inclusive passage word ranges."""
    raw_words = Words.split(pc.replace_substring(texts, "\n", f" {LINE_END} "))
    line_ends = np.flatnonzero(
        raw_words.codes == pc.index(raw_words.vocabulary, LINE_END).as_py()
    )
    paragraph_ends = line_ends[1:][np.diff(line_ends) == 1]
    is_sentence_end = np.asarray(
        pc.match_substring_regex(raw_words.vocabulary, SENTENCE_END_PATTERN)
    )
    sentence_ends = np.flatnonzero(is_sentence_end[raw_words.codes]) + 1

    normalized = normalize_words(raw_words.vocabulary)
    canonical = pa.array(SYNONYMS.values()).take(
        pc.index_in(normalized, pa.array(list(SYNONYMS)))
    )
    words = raw_words.respelled(pc.coalesce(canonical, normalized))
    normalized_positions = sizes_to_offsets(
        (np.asarray(pc.binary_length(normalized)) > 0)[raw_words.codes]
    )
    passages = []
    for split_points in (
        [],
        [paragraph_ends],
        [line_ends],
        [paragraph_ends, sentence_ends],
        [line_ends, sentence_ends],
    ):
        boundaries = np.sort(
            normalized_positions[np.concatenate([raw_words.offsets, *split_points])]
        )
        passages.append(
            np.array([boundaries[:-1], boundaries[1:] - 1])[:, np.diff(boundaries) > 1]
        )
    return (
        words.offsets,
        window_hashes(words.hashes(), (0, 1)),
        np.concatenate(passages, axis=1),
    )


def _find_match_spans(is_known: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    positions = np.flatnonzero(is_known)
    if not len(positions):
        return np.zeros((2, 0), np.int64)
    rows = np.searchsorted(offsets, positions, "right")
    breaks = (np.diff(positions) > MAX_GAP + 1) | (np.diff(rows) > 0)
    return np.array(
        [positions[np.append(True, breaks)], positions[np.append(breaks, True)] + 1]
    )


def _select_non_overlapping(
    ranked_matches: list[tuple[float, Match]],
) -> Iterator[Match]:
    covered_positions = set()
    for _, match in sorted(ranked_matches):
        positions = range(match.first_word, match.last_word + 1)
        if covered_positions.isdisjoint(positions):
            covered_positions.update(positions)
            yield match
