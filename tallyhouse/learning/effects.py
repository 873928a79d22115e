"""An additive model for categorical features: the global mean plus one effect per factor.

There is an effect for every customer or assignee, so the model grows with the data. It is therefore
stored in tables and applied with joins, whereas an MLlib model would have to fit in one process.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, rint, try_divide

from tallyhouse.operators.frames import materialize
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class EffectsModel:
    """Additive effects model with shrinkage.

    `factors` are groups of columns, ordered from coarsest to finest. Null is treated as a level.
    Each effect is shrunk as if its level had `prior_rows` extra rows with zero effect, which
    regularizes rare levels. `fallback` is the prediction when there is no training data.
    """

    name: str
    factors: Sequence[Sequence[str]]
    fallback: float
    prior_rows: float = 5.0

    def train(self, warehouse: Warehouse, df: DataFrame, label: str) -> None:
        """Fit each factor to the residuals of the preceding factors, and save the model."""
        columns = [column for factor in self.factors for column in factor]
        group_stats = materialize(
            df.groupBy(columns).agg(
                count(label).alias("rows"), F.sum(label).alias("total")
            )
        )
        (mean,) = group_stats.agg(try_divide(F.sum("total"), F.sum("rows"))).first()
        mean = self.fallback if mean is None else mean
        fitted = group_stats.withColumn("prediction", lit(mean))
        residual_sum = F.sum(col("total") - col("rows") * col("prediction"))
        effect = (residual_sum / (F.sum("rows") + self.prior_rows)).alias("effect")
        with warehouse.transaction() as tx:
            tx.notes[f"{self.name}/mean"] = mean
            for factor in self.factors:
                effects = tx.replace(
                    self._table(factor), fitted.groupBy(*factor).agg(effect)
                )
                fitted = _add_effects(fitted, effects, factor, group_stats)

    def predict(self, warehouse: Warehouse, df: DataFrame) -> DataFrame:
        """Add a `prediction` column using the saved model. Unseen levels have zero effect."""
        snapshot = warehouse.snapshot()
        effect_tables = [snapshot.read(self._table(factor)) for factor in self.factors]
        scored = df.withColumn("prediction", lit(snapshot.notes[f"{self.name}/mean"]))
        for factor, effects in zip(self.factors, effect_tables):
            scored = _add_effects(scored, effects, factor, df)
        # Round off floating-point noise that depends on the summation order of the training rows.
        return scored.withColumn("prediction", rint(col("prediction") * 1e6) / 1e6)

    def _table(self, factor: Sequence[str]) -> str:
        return "_".join([self.name, "by", *factor])


def _add_effects(
    df: DataFrame, effects: DataFrame, factor: Sequence[str], skew_reference: DataFrame
) -> DataFrame:
    joined = lookup_join(
        df, effects, factor, "left", match_nulls=True, skewed_like=skew_reference
    )
    adjusted = col("prediction") + coalesce("effect", lit(0.0))
    return joined.withColumn("prediction", adjusted).drop("effect")
