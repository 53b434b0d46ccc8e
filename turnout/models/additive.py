"""Additive regression on categorical features, with coefficients stored as DataFrames.

There is an effect per team, per opponent and per (team, weekday), so the coefficients grow with the
data and cannot be held in a vector on one machine. Each is computed by aggregating residuals and
applied with a join at prediction time.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.concurrency import run_concurrently
from turnout.operators.joins import join_null_safe
from turnout.sources.scratch import stage

# Grouping columns; one effect is fitted per distinct combination of their values.
Factor = Sequence[str]

# Shrinks each effect toward zero, as if it had this many extra rows with a zero residual.
SHRINKAGE = 2


@dataclass(frozen=True)
class AdditiveModel:
    """Predicts the mean plus one effect per factor, clipped to the range seen in training."""

    mean: float
    lowest: float
    highest: float
    effects: tuple[tuple[Factor, DataFrame], ...] = ()

    @classmethod
    def fit(
        cls, df: DataFrame, target: str, layers: Sequence[Sequence[Factor]]
    ) -> "AdditiveModel | None":
        """Fit each layer to the residuals of the previous layers. Return None if there is no data.

        Factors within a layer are fitted independently, so they should be nearly uncorrelated.
        `df` is scanned once per factor.
        """
        summary = df.agg(F.avg(target), F.min(target), F.max(target)).first()
        if summary[0] is None:
            return None
        model = cls(*summary)
        for factors in layers:
            fitted = model.predict(df, "_fitted")
            jobs = (partial(_fit_factor, fitted, target, factor) for factor in factors)
            effect_dfs = run_concurrently(df.sparkSession, *jobs)
            model = replace(model, effects=(*model.effects, *zip(factors, effect_dfs)))
        return model

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as `output_col`. Categories unseen in training have zero effect."""
        df = df.withColumn(output_col, F.lit(self.mean))
        for factor, effect_df in self.effects:
            df = join_null_safe(df, effect_df, factor, "left")
            df = df.withColumn(
                output_col, F.expr(f"{output_col} + zeroifnull(_effect)")
            ).drop("_effect")
        clipped = F.least(
            F.greatest(output_col, F.lit(self.lowest)), F.lit(self.highest)
        )
        return df.withColumn(output_col, clipped)


def _fit_factor(fitted: DataFrame, target: str, factor: Factor) -> DataFrame:
    effect = F.expr(
        f"sum({target} - _fitted) / (count({target}) + {SHRINKAGE}) AS _effect"
    )
    return stage(fitted.groupBy(*factor).agg(effect))
