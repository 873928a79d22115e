"""Filter documents by similarity to a trusted sample, using only built-in Spark functions.

Unigrams and bigrams are hashed into buckets. The bucket frequencies of the trusted documents and
of the whole corpus are two multinomials (as in Xie et al., 2023). A document's score is its
log-likelihood ratio between the two, per n-gram. Ordinary text scores near zero or above, because
it makes up most of the corpus too; text that the trusted sample lacks scores well below.
"""

import math
from collections import Counter
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    broadcast,
    col,
    concat,
    concat_ws,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.corpus import sanitized_text
from tallyhouse.llm.expressions import bind_once, indices

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8
PSEUDO_COUNT, PSEUDO_DOCUMENTS = 10, 50


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. `buckets` also bounds the size of the weight array sent to each task."""

    least_words: int = 20
    most_repeated_percent: int = 30
    least_score: float = -0.1
    buckets: int = 1 << 16


def sample_trusted_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int = 20_000
) -> DataFrame:
    """Sample up to `max_documents` documents with a `quality` label of 1, by hash of `doc_id`."""
    sampled_ids = (
        labels.filter((col("quality") == 1) & col("doc_id").isNotNull())
        .select("doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    return docs.join(broadcast(sampled_ids), "doc_id", "left_semi")


def fit_log_ratios(
    trusted_docs: DataFrame, raw_docs: DataFrame, num_buckets: int
) -> list[float]:
    """Return the log ratio of trusted to raw probability for each bucket.

    The raw counts are scaled to the trusted total, and both are smoothed by adding `PSEUDO_COUNT`
    per bucket. A small sample can also misrepresent a language's share by chance, so it is mixed
    with `PSEUDO_DOCUMENTS` average documents. A small trusted sample thus errs towards keeping
    documents, and an empty one gives log ratios of exactly zero.
    """

    def count_by_bucket(docs: DataFrame) -> Counter:
        ngrams = docs.select(
            explode(_compute_ngram_buckets(_hash_words(_words()), num_buckets)).alias(
                "bucket"
            )
        )
        return Counter(dict(ngrams.groupBy("bucket").count().collect()))

    trusted_counts = count_by_bucket(trusted_docs)
    raw_counts = count_by_bucket(raw_docs)
    scale = trusted_counts.total() / max(raw_counts.total(), 1)
    trusted_weight = 1 - PSEUDO_DOCUMENTS / (trusted_docs.count() + PSEUDO_DOCUMENTS)
    expected_counts = [raw_counts[bucket] * scale for bucket in range(num_buckets)]
    return [
        math.log1p(
            trusted_weight
            * (trusted_counts[bucket] - expected)
            / (expected + PSEUDO_COUNT)
        )
        for bucket, expected in enumerate(expected_counts)
    ]


def score_quality(
    docs: DataFrame, trusted_docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's `doc_id`, quality metrics, `score` and `kept` flag.

    `n_words` and `word_chars` count the words and their code points, `n_symbols` the matches of
    `SYMBOL_PATTERN`, `n_dup_lines` the non-blank lines that duplicate an earlier line, and
    `n_repeat_words` the words inside eight-word windows that occur more than once. A text that is
    too short or too repetitive is flagged `base_failed`. Any other is kept if its score is at or
    above the threshold. A null or empty text has all-zero metrics and fails. Rows are scored
    independently, so duplicates get the same result, and null or duplicate ids pass through.
    """
    log_ratios = fit_log_ratios(trusted_docs, docs, rules.buckets)
    weights = split(lit(" ".join(f"{r:.4f}" for r in log_ratios)), " ").cast(
        "array<double>"
    )

    def compute_metrics(words: Column, hashes: Column) -> Column:
        total = aggregate(
            _compute_ngram_buckets(hashes, rules.buckets),
            lit(0.0),
            lambda acc, bucket: acc + weights[bucket],
        )
        counts = {
            "n_words": size(words),
            "word_chars": F.length(concat_ws("", words)),
            "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
            "n_dup_lines": _count_repeated_lines(col("text")),
            "n_repeat_words": _count_repeated_words(words, hashes),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items()),
            (total / greatest(2 * size(words) - 1, lit(1))).alias("score"),
        )

    metrics = bind_once(
        _words(),
        lambda w: bind_once(_hash_words(w), lambda hashes: compute_metrics(w, hashes)),
    )
    base_failed = (col("n_words") < rules.least_words) | (
        100 * col("n_repeat_words") > rules.most_repeated_percent * col("n_words")
    )
    scored_docs = docs.select("doc_id", sanitized_text().alias("text")).select(
        "doc_id", inline(array(metrics))
    )
    return scored_docs.select(
        *scored_docs.drop("score").columns,
        base_failed.alias("base_failed"),
        (~base_failed & (col("score") >= rules.least_score)).alias("kept"),
        "score",
    )


def _words() -> Column:
    return regexp_extract_all(sanitized_text(), lit(WORD_PATTERN), 0)


def _hash_words(words: Column) -> Column:
    return transform(words, lambda word: F.hash(word))


def _compute_ngram_buckets(hashes: Column, num_buckets: int) -> Column:
    """Return the hash bucket of every unigram and bigram."""
    ngrams = bind_once(
        hashes, lambda unigrams: concat(unigrams, _hash_pairs(unigrams, 1))
    )
    return transform(ngrams, lambda ngram: pmod(ngram, lit(num_buckets)))


def _hash_pairs(hashes: Column, distance: int, combine=F.hash) -> Column:
    """Hash each element together with the one `distance` positions after it."""
    shifted = F.slice(hashes, distance + 1, greatest(size(hashes) - distance, lit(0)))
    return transform(shifted, lambda second, i: combine(hashes[i], second))


def _count_repeated_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(
        lines, lambda non_blank: size(non_blank) - size(array_distinct(non_blank))
    )


def _count_repeated_words(words: Column, hashes: Column) -> Column:
    """Count words in repeated windows. The exact comparison runs only if a window hash repeats."""
    for distance in (1, 2, 4):
        hashes = bind_once(
            hashes, partial(_hash_pairs, distance=distance, combine=xxhash64)
        )
    all_distinct = bind_once(
        hashes, lambda values: size(array_distinct(values)) == size(values)
    )
    windows = transform(
        indices(size(words) - REPEAT_WINDOW + 1),
        lambda i: struct(
            concat_ws(" ", F.slice(words, i + 1, REPEAT_WINDOW)).alias("words"),
            i.alias("start"),
        ),
    )

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            neighbours = [get(sorted_windows, i + step)["words"] for step in (-1, 1)]
            return window["words"].isin(*neighbours)

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(lengths, lit(0), lambda acc, length: acc + length)

    return when(all_distinct, 0).otherwise(
        bind_once(
            bind_once(sort_array(windows), find_repeated_starts), count_covered_words
        )
    )
