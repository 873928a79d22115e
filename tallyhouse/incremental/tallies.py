"""Rating aggregates maintained with signed deltas, so updates stay cheap even for hot keys.

A new version of a review has `sign` 1, and the version it replaces has -1. Two kinds of measure
are not additive. First and last dates are derived from daily aggregates, which limits each key to
one row per day. A distinct count changes only when the count for a pair, such as a product and a
customer, changes to or from zero, so only the pairs in the batch are looked up.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.incremental.state import upsert_counts, sum_counts_by_key
from tallyhouse.operators.frames import materialize, union_all
from tallyhouse.operators.ratings import aggregate_ratings, with_rating_measures
from tallyhouse.sources.warehouse import Transaction


@dataclass(frozen=True)
class RatingAggregates:
    """Incrementally maintained rating aggregates per `key` and day.

    `counts` supplies extra aggregate expressions. The distinct count of the `counted` column is
    stored as `distinct_values`.
    """

    name: str
    key: str
    counted: str
    counts: Callable[[], Sequence[Column]] = tuple

    def start(
        self, tx: Transaction, reviews: DataFrame, *extra_counts: DataFrame
    ) -> DataFrame:
        """Store and return the initial aggregates of signed `reviews` and any `extra_counts`."""
        pair_counts = tx.replace(f"{self.name}_pairs", self._pairs(reviews))
        distinct_deltas = pair_counts.select(self.key, lit(1).alias("distinct_values"))
        counts = union_all([self._by_day(reviews), distinct_deltas, *extra_counts])
        return tx.replace(
            f"{self.name}_days", sum_counts_by_key(counts, [self.key, "feedback_date"])
        )

    def update(
        self,
        tx: Transaction,
        keys: DataFrame,
        reviews: DataFrame,
        *extra_counts: DataFrame,
    ) -> DataFrame:
        """Apply signed `reviews`, whose keys must be in `keys`; return all aggregates for `keys`."""
        pair_key = [self.key, self.counted]
        table = f"{self.name}_pairs"
        pair_deltas = self._pairs(reviews)
        existing = tx.read(table, matching=pair_deltas.select(pair_key)).withColumn(
            "before", col("n")
        )
        pair_counts = materialize(
            sum_counts_by_key(union_all([pair_deltas, existing]), pair_key)
        )
        presence_delta = (col("n") > 0).cast("int") - (col("before") > 0).cast("int")
        distinct_deltas = pair_counts.select(
            self.key, presence_delta.alias("distinct_values")
        )
        increments = union_all([self._by_day(reviews), distinct_deltas, *extra_counts])
        tx.replace_keys(
            table, pair_counts.select(pair_key), pair_counts.filter(col("n") > 0)
        )
        return upsert_counts(
            tx, f"{self.name}_days", keys, increments, ["feedback_date"]
        )

    def totals(self, daily_aggregates: DataFrame) -> DataFrame:
        """Roll up daily aggregates by key, adding rating measures, `first_date` and `last_date`."""
        sums = [
            F.sum(name).alias(name)
            for name in daily_aggregates.drop(self.key, "feedback_date").columns
        ]
        date_bounds = F.min("feedback_date").alias("first_date"), F.max(
            "feedback_date"
        ).alias("last_date")
        return with_rating_measures(
            daily_aggregates.groupBy(self.key).agg(*sums, *date_bounds)
        )

    def _by_day(self, reviews: DataFrame) -> DataFrame:
        group_columns = [self.key, "feedback_date"]
        aggregates = aggregate_ratings(
            reviews, [*group_columns, "sign"], *self.counts()
        )
        measures = aggregates.drop(*group_columns, "sign").columns
        return aggregates.select(
            *group_columns, *((col(m) * col("sign")).alias(m) for m in measures)
        )

    def _pairs(self, reviews: DataFrame) -> DataFrame:
        non_null = reviews.filter(col(self.counted).isNotNull())
        return (
            non_null.groupBy(self.key, self.counted)
            .agg(F.sum("sign").alias("n"))
            .filter("n != 0")
        )
