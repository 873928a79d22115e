"""Score documents for toxicity with a string-kernel support vector machine (SVM).

The SVM classifies sentences. A sentence's margin is the maximum over its words and word n-grams.
These are compared with a subsequence kernel that spans spaces, so it detects toxic terms obfuscated
with inserted letters or spaces, as well as toxic phrases made up of non-toxic words. Punctuation
inside a word is ignored, and spaced-out letters are joined into one word.

A document-level label only indicates that at least one sentence is toxic. Training therefore
alternates between fitting the SVM and selecting those sentences (multiple-instance learning;
Andrews et al., 2002). Logistic calibration then maps a text's sentence margins to a probability.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, length, xxhash64

from tallyhouse.llm.batches import (
    Columns,
    to_list_array,
    map_column,
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from tallyhouse.llm.corpus import select_texts, sanitized_text
from tallyhouse.llm.string_kernel import ScoreUpperBound, Landmarks, SubsequenceKernel
from tallyhouse.llm.words import SENTENCE_END_PATTERN, WordCache, Words, window_hashes
from tallyhouse.operators.frames import union_all

PREDICTION_SCHEMA = "score double, n_sentences bigint, n_toxic_sentences bigint"
# Text without whitespace is split into chunks of this many characters.
MAX_WORD_LENGTH = 48
MIN_SPACED_LETTERS = 3
TRAINING_PASSES = 3
# N-gram windows overlap, so longer toxic phrases are still detected by their subphrases.
MAX_WINDOW_SIZE = 8
# Margins at or below this value contribute nothing to the score.
NON_TOXIC_MARGIN = -0.5
# Upper limit on a trigger phrase's chance probability and on its share of non-toxic texts.
UNCERTAINTY = 0.05
BOUNDARY_WORD_PATTERNS = (r"^\S+ ", r" \S+$")
# Smoothing term added to the word count, so very short texts don't get an extreme toxicity density.
PRIOR_WORDS = 50


@dataclass(frozen=True)
class Sentences:
    """Tokenised sentences for a batch of texts. Sentence `i` belongs to text `texts[i]`."""

    words: Words
    texts: np.ndarray
    text_count: int

    @classmethod
    def split(cls, texts: pa.Array) -> "Sentences":
        """Split texts into sentences at newlines and words with sentence-ending punctuation."""
        texts = pc.replace_substring_regex(texts, rf"\S{{{MAX_WORD_LENGTH}}}", r"\0 ")
        raw = Words.split(pc.replace_substring(texts, "\n", " . "))
        is_sentence_end = np.asarray(
            pc.match_substring_regex(raw.vocabulary, SENTENCE_END_PATTERN)
        )
        offsets = np.union1d(
            raw.offsets, np.flatnonzero(is_sentence_end[raw.codes]) + 1
        )
        text_ids = np.searchsorted(raw.offsets, offsets[:-1], "right") - 1
        words = Words(offsets, raw.codes, raw.vocabulary).folded()
        non_empty = np.diff(words.offsets) > 0
        words = Words(np.unique(words.offsets), words.codes, words.vocabulary)
        return cls(_join_spaced_letters(words), text_ids[non_empty], len(texts))

    def worst(self, word_scores: np.ndarray) -> np.ndarray:
        """Return the maximum word score per sentence. `word_scores` is indexed by vocabulary code."""
        return np.maximum.reduceat(
            word_scores[self.words.codes], self.words.offsets[:-1]
        )

    @cached_property
    def owners(self) -> np.ndarray:
        """The sentence index of each word."""
        return offsets_to_parent_indices(self.words.offsets)

    def fitting(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Filter `starts` to positions where an n-gram of `width` words fits within one sentence."""
        return starts[starts + width <= self.words.offsets[self.owners[starts] + 1]]

    def windows(self, starts: np.ndarray, widths: np.ndarray | int) -> pa.Array:
        """Return the space-joined n-grams with the given start positions and widths."""
        widths = np.broadcast_to(widths, len(starts))
        words = self.words.vocabulary.take(
            self.words.codes[concat_ranges(starts, widths)]
        )
        return pc.binary_join(to_list_array(sizes_to_offsets(widths), words), " ")

    def total(self, sentence_values: np.ndarray | None = None) -> np.ndarray:
        """Sum `sentence_values` per text, or count sentences if no values are given."""
        return np.bincount(self.texts, sentence_values, self.text_count)

    def evidence(self, margins: np.ndarray) -> np.ndarray:
        """Return calibration features per text: maximum sentence toxicity and toxicity density."""
        scores = np.clip(margins - NON_TOXIC_MARGIN, 0, 1)
        max_scores = np.zeros(self.text_count)
        np.maximum.at(max_scores, self.texts, scores)
        word_counts = self.total(np.diff(self.words.offsets))
        per_hundred_words = 100 * self.total(scores) / (word_counts + PRIOR_WORDS)
        return np.column_stack([max_scores, np.sqrt(per_hundred_words)])


@dataclass
class ToxicityModel:
    """A fitted, calibrated SVM. The last element of `machine` and `calibration` is the intercept."""

    landmarks: Landmarks
    machine: np.ndarray
    calibration: np.ndarray

    def assess(self, texts: pa.Array) -> Columns:
        """Score a batch of texts and return the `PREDICTION_SCHEMA` columns."""
        sentences = Sentences.split(texts)
        margins = self.margins(sentences)
        return {
            "score": _sigmoid(_affine(sentences.evidence(margins), self.calibration)),
            "n_sentences": sentences.total(),
            "n_toxic_sentences": sentences.total(margins > 0).astype(np.int64),
        }

    def margins(self, sentences: Sentences) -> np.ndarray:
        """Return each sentence's maximum margin over its words and `suspicious_windows`."""
        margins = sentences.worst(
            np.asarray(self._word_margins(sentences.words.vocabulary))
        )
        for sentence_ids, _, ngram_margins in self.suspicious_windows(sentences):
            np.maximum.at(margins, sentence_ids, ngram_margins)
        return margins

    def suspicious_windows(
        self, sentences: Sentences
    ) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
        """Yield (sentence indices, n-grams, margins) above `NON_TOXIC_MARGIN` for each width."""
        words = sentences.words
        widths = range(2, MAX_WINDOW_SIZE + 1)
        upper_bounds = self._ceiling.of_runs(words.vocabulary.take(words.codes), widths)
        for width, upper_bound in zip(widths, upper_bounds):
            starts = np.flatnonzero(upper_bound + self.machine[-1] > NON_TOXIC_MARGIN)
            starts = sentences.fitting(starts, width)
            ngrams = sentences.windows(starts, width)
            encoded = ngrams.dictionary_encode()
            kernel_sums = self.landmarks.combine(self.machine[:-1], encoded.dictionary)
            margins = kernel_sums[np.asarray(encoded.indices)] + self.machine[-1]
            flagged = margins > NON_TOXIC_MARGIN
            yield sentences.owners[starts[flagged]], ngrams.filter(flagged), margins[
                flagged
            ]

    @cached_property
    def _ceiling(self) -> ScoreUpperBound:
        return ScoreUpperBound(self.landmarks, self.machine[:-1])

    @cached_property
    def _word_margins(self) -> WordCache:
        coefficients = self.machine[:-1]
        intercept = self.machine[-1]
        return WordCache(
            lambda words: pa.array(
                self.landmarks.combine(coefficients, words) + intercept
            )
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    texts_per_class: int = 5_000,
    characters_per_class: int = 2_000_000,
    num_landmarks: int = 256,
    cost: float = 1.0,
    kernel: SubsequenceKernel = SubsequenceKernel(),
) -> ToxicityModel:
    """Fit a model to the sentences or documents whose `doc_id` has a `toxic` label of 0 or 1.

    Each class is sampled in `doc_id` hash order, up to `texts_per_class` whole texts and
    `characters_per_class` total characters. Texts are deduplicated, null ids and null labels are
    ignored, and an id with conflicting labels is treated as toxic. If either class has no words,
    the model always predicts the smoothed toxic label rate, or 1/3 for an empty sample.
    """
    valid_labels_df = (
        labels.select(col("doc_id").cast("bigint"), col("toxic").cast("int"))
        .filter(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sample_order = [xxhash64("doc_id"), col("doc_id")]
    sampled_labels_df = union_all(
        valid_labels_df.filter(col("toxic") == label)
        .orderBy(*sample_order)
        .limit(texts_per_class)
        for label in (0, 1)
    )
    cumulative_window = Window.partitionBy("toxic").orderBy(*sample_order, "text")
    cumulative_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sample = (
        select_texts(docs)
        .join(broadcast(sampled_labels_df), "doc_id")
        .groupBy("toxic", "text")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn("size", length("text") + 1)
        .filter(col("size") <= characters_per_class)
        .withColumn("used", F.sum("size").over(cumulative_window))
        .filter(col("used") <= characters_per_class)
        .select("toxic", "used", "text")
        .toArrow()
        .sort_by([("toxic", "ascending"), ("used", "ascending")])
    )
    texts = sample["text"].combine_chunks()
    is_toxic = np.asarray(sample["toxic"]) == 1
    (prevalence,) = valid_labels_df.agg(avg("toxic")).first()
    return fit_model(texts, is_toxic, prevalence, kernel, num_landmarks, cost)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1), `n_sentences` and `n_toxic_sentences` for each row.

    The score depends only on the full text, so duplicates get the same score, and null or duplicate
    ids pass through. Null or empty text scores the same as text with no toxic sentences.
    """
    return docs.select("doc_id", _predict_toxicity(docs, model).alias("found")).select(
        "doc_id", "found.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows that score below `threshold`, preserving all columns."""
    return docs.filter(_predict_toxicity(docs, model)["score"] < threshold)


def fit_model(
    texts: pa.Array,
    is_toxic: np.ndarray,
    prevalence: float,
    kernel: SubsequenceKernel,
    num_landmarks: int,
    cost: float,
) -> ToxicityModel:
    """Fit a model to an in-memory sample. `prevalence` is the toxic rate of all labelled texts."""
    sentences = Sentences.split(texts)
    words = sentences.words
    in_toxic_text = is_toxic[sentences.texts]
    word_in_toxic_text = in_toxic_text[offsets_to_parent_indices(words.offsets)]
    clean_counts = np.bincount(
        words.codes[~word_in_toxic_text], minlength=len(words.vocabulary)
    )
    if word_in_toxic_text.all() or not word_in_toxic_text.any():
        odds = (is_toxic.sum() + 1) / ((~is_toxic).sum() + 2)
        empty_basis = Landmarks(kernel, words.vocabulary[:0])
        return ToxicityModel(
            empty_basis, np.array([-1.0]), np.array([0, 0, np.log(odds)])
        )

    phrases, phrase_counts, has_trigger_phrase = _find_trigger_phrases(
        sentences, is_toxic
    )
    is_candidate = in_toxic_text & ~has_trigger_phrase[sentences.texts]
    initial_scores = _estimate_word_toxicity(sentences, is_toxic, kernel)
    trigger_codes = _find_trigger_words(
        sentences, is_candidate, initial_scores, also_above=np.inf
    )
    if len(trigger_codes):
        median_score = np.median(initial_scores[trigger_codes])
        trigger_codes = _find_trigger_words(
            sentences, is_candidate, initial_scores, also_above=median_score / 2
        )
    landmark_words = words.vocabulary.take(
        _select_landmark_words(
            trigger_codes, initial_scores, clean_counts, num_landmarks
        )
    )
    basis = Landmarks(
        kernel,
        pa.concat_arrays(
            [landmark_words, _with_subphrases(phrases[:num_landmarks])]
        ).unique(),
    )
    whitening = basis.whitening().astype(np.float32)
    features = basis.similarities(words.vocabulary, whitening)
    weights = np.zeros(whitening.shape[1] + 1)
    hard_negatives = Counter()

    def extract_features(strings: Iterable[str]) -> np.ndarray:
        return basis.similarities(pa.array(strings, pa.string()), whitening)

    for _ in range(TRAINING_PASSES):
        unique_codes, counts = np.unique(trigger_codes, return_counts=True)
        toxic_terms = (
            words.vocabulary.take(unique_codes).to_pylist() + phrases.to_pylist()
        )
        counts = np.concatenate([counts, phrase_counts])
        examples = [
            (features, -1, cost * clean_counts),
            (
                extract_features(list(hard_negatives)),
                -1,
                cost * np.array(list(hard_negatives.values())),
            ),
            (extract_features(toxic_terms), 1, cost * counts),
            (
                extract_features(map(_augment_with_inserted_letter, toxic_terms)),
                1,
                cost * counts / 4,
            ),
        ]
        weights = _fit_svm(examples, weights)
        word_margins = _affine(features, weights)
        trigger_codes = _find_trigger_words(
            sentences, is_candidate, word_margins, also_above=0
        )
        model = ToxicityModel(
            basis, np.append(whitening @ weights[:-1], weights[-1]), np.zeros(3)
        )
        margins = sentences.worst(word_margins)
        for sentence_ids, ngrams, ngram_margins in model.suspicious_windows(sentences):
            np.maximum.at(margins, sentence_ids, ngram_margins)
            hard_negatives |= Counter(
                ngrams.filter(~in_toxic_text[sentence_ids]).to_pylist()
            )
    sample_weights = np.where(
        is_toxic, prevalence / is_toxic.mean(), (1 - prevalence) / (1 - is_toxic.mean())
    )
    calibration = _fit_logistic(sentences.evidence(margins), is_toxic, sample_weights)
    return ToxicityModel(basis, model.machine, calibration)


def _predict_toxicity(docs: DataFrame, model: ToxicityModel) -> Column:
    spark = docs.sparkSession
    uncached_model = ToxicityModel(model.landmarks, model.machine, model.calibration)
    broadcast_model = spark.sparkContext.broadcast(uncached_model)
    return map_column(
        spark,
        sanitized_text(),
        lambda texts: broadcast_model.value.assess(texts),
        PREDICTION_SCHEMA,
    )


def _join_spaced_letters(words: Words) -> Words:
    """Replace the first token in each run of single letters with the word the run spells."""
    is_single_char = (np.asarray(pc.utf8_length(words.vocabulary)) == 1)[words.codes]
    continues_run = np.concatenate(
        [[False], is_single_char[1:] & is_single_char[:-1], [False]]
    )
    continues_run[words.offsets] = False
    runs = np.flatnonzero(np.diff(continues_run)).reshape(-1, 2) + [0, 1]
    runs = runs[runs[:, 1] - runs[:, 0] >= MIN_SPACED_LETTERS]
    if not len(runs):
        return words
    letters = words.vocabulary.take(
        np.concatenate([words.codes[start:stop] for start, stop in runs])
    )
    offsets = sizes_to_offsets(runs[:, 1] - runs[:, 0])
    joined_words = pc.binary_join(pa.LargeListArray.from_arrays(offsets, letters), "")
    codes = words.codes.copy()
    codes[runs[:, 0]] = len(words.vocabulary) + np.arange(len(runs))
    vocabulary = pa.concat_arrays([words.vocabulary, joined_words])
    return Words(words.offsets, codes, vocabulary).respelled(vocabulary)


def _augment_with_inserted_letter(word: str) -> str:
    """Insert an underscore mid-word, so the SVM learns to tolerate inserted characters."""
    return f"{word[: len(word) // 2]}_{word[len(word) // 2 :]}"


def _estimate_word_toxicity(
    sentences: Sentences, is_toxic: np.ndarray, kernel: SubsequenceKernel
) -> np.ndarray:
    """Compute initial scores from toxic-to-clean frequency ratios of words and their subsequences."""
    words, num_buckets = sentences.words, 1 << 20
    vocab_size = len(words.vocabulary)
    pair_keys = np.unique(
        sentences.texts[offsets_to_parent_indices(words.offsets)] * vocab_size
        + words.codes
    )
    doc_freqs = [
        np.bincount(
            pair_keys[is_toxic[pair_keys // vocab_size] == label] % vocab_size,
            None,
            vocab_size,
        )
        for label in (0, 1)
    ]
    bucket_counts = np.zeros((2, num_buckets))
    for batch, features in kernel.in_parts(words.vocabulary):
        for class_counts, doc_freq in zip(bucket_counts, doc_freqs):
            np.add.at(
                class_counts,
                features.keys % num_buckets,
                doc_freq[batch].astype(float)[features.rows],
            )
    squared_log_ratios = np.maximum(_log_ratio(bucket_counts), 0) ** 2
    squared_scores = np.zeros(vocab_size)
    for batch, features in kernel.in_parts(words.vocabulary):
        terms = features.weights**2 * squared_log_ratios[features.keys % num_buckets]
        squared_scores[batch] = np.bincount(features.rows, terms, features.count)
    return np.maximum(np.sqrt(squared_scores), _log_ratio(doc_freqs))


def _log_ratio(counts: Sequence[np.ndarray]) -> np.ndarray:
    """Return the smoothed toxic-to-clean log ratio, scaling the larger class down to the smaller."""
    clean, toxic = (
        class_counts * min(map(np.sum, counts)) / class_counts.sum()
        for class_counts in counts
    )
    return np.log((toxic + 2) / (clean + 2))


def _find_trigger_words(
    sentences: Sentences,
    is_candidate: np.ndarray,
    word_scores: np.ndarray,
    also_above: float,
) -> np.ndarray:
    """Return the code of the top-scoring word across each text's candidate sentences.

    The top word of any other candidate sentence is included if its score exceeds `also_above`.
    """
    sorted_codes = np.argsort(word_scores, kind="stable")
    ranks = sentences.worst(np.argsort(sorted_codes))[is_candidate]
    text_ids = sentences.texts[is_candidate]
    order = np.lexsort((-ranks, text_ids))
    top_codes = sorted_codes[ranks[order]]
    text_ids = text_ids[order]
    is_top_in_text = np.diff(text_ids, prepend=-1) > 0
    return top_codes[is_top_in_text | (word_scores[top_codes] > also_above)]


def _find_trigger_phrases(
    sentences: Sentences, is_toxic: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Find phrases that predict toxic labels better than any single word, by greedy set cover.

    Candidates are words and n-grams that rarely occur in clean texts. Each step picks the one that
    covers the most remaining toxic texts, preferring the shorter on ties, until the count is no
    longer statistically significant.

    Return the phrases, the number of texts each covers, and a mask of the texts they cover.
    """
    codes = sentences.words.codes.astype(np.uint64)
    word_text_ids = sentences.texts[sentences.owners]
    candidates = []
    freq_histogram = np.zeros(len(is_toxic) + 2)
    for width in range(1, MAX_WINDOW_SIZE + 1):
        starts = sentences.fitting(np.arange(len(codes)), width)
        encoded = pa.array(
            window_hashes(codes, range(width))[starts]
        ).dictionary_encode()
        ngram_ids = np.asarray(encoded.indices, int)
        ngram_starts = np.zeros(len(encoded.dictionary), int)
        ngram_starts[ngram_ids] = starts
        pair_keys = np.sort(ngram_ids * len(is_toxic) + word_text_ids[starts])
        ngram_ids, text_ids = np.divmod(
            pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(is_toxic)
        )
        doc_freq = np.bincount(ngram_ids)
        clean_freq = np.bincount(ngram_ids, ~is_toxic[text_ids])
        freq_histogram += np.bincount(doc_freq, minlength=len(freq_histogram))
        is_predictive = ((doc_freq > 1) & (clean_freq <= UNCERTAINTY * doc_freq))[
            ngram_ids
        ] & is_toxic[text_ids]
        candidates.append(
            [
                width * len(codes) + ngram_starts[ngram_ids[is_predictive]],
                text_ids[is_predictive],
            ]
        )
    ngram_keys, text_ids = np.concatenate(candidates, axis=1)
    ngram_keys, ngram_ids = np.unique(ngram_keys, return_inverse=True)
    widths, starts = np.divmod(ngram_keys, len(codes))
    expected_by_chance = freq_histogram[::-1].cumsum()[::-1] * is_toxic[
        word_text_ids
    ].mean() ** np.arange(len(freq_histogram))
    selected = []
    phrase_counts = []
    has_trigger_phrase = np.zeros(len(is_toxic), bool)
    while len(ngram_ids):
        best = np.bincount(ngram_ids).argmax()
        covered = text_ids[ngram_ids == best]
        if expected_by_chance[len(covered)] > UNCERTAINTY:
            break
        if widths[best] > 1:
            selected.append(best)
            phrase_counts.append(len(covered))
            has_trigger_phrase[covered] = True
        is_uncovered = ~np.isin(text_ids, covered)
        ngram_ids = ngram_ids[is_uncovered]
        text_ids = text_ids[is_uncovered]
    return (
        sentences.windows(starts[selected], widths[selected]),
        np.array(phrase_counts),
        has_trigger_phrase,
    )


def _with_subphrases(phrases: pa.Array) -> pa.Array:
    """Append each phrase without its first or last word, as these are likely false positives."""
    subphrases = [
        pc.replace_substring_regex(phrases, pattern, "", max_replacements=1)
        for pattern in BOUNDARY_WORD_PATTERNS
    ]
    return pa.concat_arrays([phrases, *subphrases])


def _select_landmark_words(
    trigger_codes: np.ndarray, word_scores: np.ndarray, clean_counts: np.ndarray, n: int
) -> np.ndarray:
    """Select the top trigger words by frequency times score, plus clean words as hard negatives."""
    trigger_codes, counts = np.unique(trigger_codes, return_counts=True)
    toxic_codes = trigger_codes[
        np.argsort(-counts * word_scores[trigger_codes], kind="stable")[: n * 5 // 8]
    ]
    clean_codes = np.setdiff1d(np.flatnonzero(clean_counts), toxic_codes)
    hard_negatives = clean_codes[
        np.argsort(-word_scores[clean_codes], kind="stable")[: n - len(toxic_codes)]
    ]
    return np.concatenate([toxic_codes, hard_negatives])


def _fit_svm(
    examples: list[tuple[np.ndarray, int, np.ndarray]], initial_weights: np.ndarray
):
    """Minimise the squared hinge loss over (features, label, costs) groups with Newton's method."""

    def compute_slacks(weights: np.ndarray) -> list[np.ndarray]:
        return [
            np.maximum(1 - label * _affine(features, weights), 0)
            for features, label, _ in examples
        ]

    def compute_loss(weights: np.ndarray) -> float:
        hinge_loss = sum(
            costs @ slack**2
            for (_, _, costs), slack in zip(examples, compute_slacks(weights))
        )
        return hinge_loss + weights @ weights

    weights, loss = initial_weights, compute_loss(initial_weights)
    for _ in range(30):
        neg_gradient = -weights
        hessian = np.eye(len(weights))
        for (features, label, costs), slack in zip(examples, compute_slacks(weights)):
            for active in np.array_split(
                np.flatnonzero(costs * slack), len(features) // 8192 + 1
            ):
                sqrt_costs = np.sqrt(costs[active], dtype=np.float32)
                scaled = np.column_stack(
                    [features[active] * sqrt_costs[:, None], sqrt_costs]
                )
                neg_gradient = (
                    neg_gradient + label * (sqrt_costs * slack[active]) @ scaled
                )
                hessian += scaled.T @ scaled
        step = np.linalg.solve(hessian, neg_gradient)
        while (new_loss := compute_loss(weights + step)) > loss and np.abs(
            step
        ).max() > 1e-6:
            step /= 2
        weights, improvement, loss = weights + step, loss - new_loss, new_loss
        if improvement < 1e-3 * loss:
            break
    return weights


def _fit_logistic(
    features: np.ndarray, is_toxic: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    design_matrix = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(design_matrix.shape[1])
    ridge = 0.1
    for _ in range(25):
        probs = _sigmoid(design_matrix @ weights)
        weighted_variances = sample_weights * probs * (1 - probs)
        hessian = (
            design_matrix.T * weighted_variances
        ) @ design_matrix + ridge * np.eye(len(weights))
        weights += np.linalg.solve(
            hessian,
            (sample_weights * (is_toxic - probs)) @ design_matrix - ridge * weights,
        )
    return weights


def _affine(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return features @ weights[:-1].astype(features.dtype) + weights[-1]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
