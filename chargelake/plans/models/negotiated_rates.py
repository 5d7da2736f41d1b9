"""Estimate negotiated dollar amounts that hospitals do not publish.

The log ratio of negotiated price to list price is modelled as an intercept plus hospital, plan, contract
(hospital and plan) and procedure code effects. Effects are fitted in that order, each on the residuals of the
previous ones, and are shrunk towards zero for groups with few rows.
"""

import sys
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    exp,
    greatest,
    least,
    lit,
    ln,
    sha2,
)
from pyspark.sql.types import DoubleType

from chargelake.functions.amounts import is_valid_price
from chargelake.operators.joins import broadcast_if_small, join_null_safe
from chargelake.runtime import create_literal_df, materialize, resolve_output_folder
from chargelake.schemas import DOLLAR, GROSS, LINE_KEY, PLAN_COLUMNS, build_schema
from chargelake.sources.tables import read_input
from chargelake.storage.tables import Table, commit_tables


class Factor(NamedTuple):
    """An effect's grouping ``keys`` and its ``shrinkage``, the row count at which the observed effect is halved."""

    keys: tuple[str, ...]
    shrinkage: int


FACTORS = {
    "hospital_effect": Factor(("hospital_key",), 2),
    "plan_effect": Factor(PLAN_COLUMNS, 2),
    "contract_effect": Factor(("hospital_key", *PLAN_COLUMNS), 1),
    "code_effect": Factor(("cpt_code",), 100),
}

# Residuals are clamped to this magnitude to limit the influence of outliers, such as prices entered 100x too high.
MAX_RESIDUAL = 1.0


def _clamp(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))


@dataclass(frozen=True)
class RateModel:
    """Additive model of the log price ratio, with an intercept (``base``) and one ``effects`` table per factor."""

    base: float
    effects: dict[str, DataFrame]

    @classmethod
    def fit(cls, charges: DataFrame) -> Self:
        """Fit the model on ``charges``, which must have positive list prices and negotiated amounts."""
        log_share = ln(DOLLAR) - ln(GROSS)
        model = cls(charges.agg(avg(log_share)).first()[0] or 0.0, {})
        residual = _clamp(log_share - col("log_share"), -MAX_RESIDUAL, MAX_RESIDUAL)
        for name, (keys, shrinkage) in FACTORS.items():
            shrunk_mean = F.sum(residual) / (count("*") + shrinkage)
            effect = (
                model._with_log_share(charges)
                .groupBy(*keys)
                .agg(shrunk_mean.alias(name))
            )
            model = cls(model.base, {**model.effects, name: broadcast_if_small(effect)})
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        base_table, *effect_tables = cls._tables(spark, path)
        if not base_table.exists():
            raise FileNotFoundError(f"No rate model is saved at {path}")
        return cls(
            base_table.read().first()[0],
            {
                name: table.read()
                for name, table in zip(FACTORS, effect_tables, strict=True)
            },
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``path``, overwriting any existing model."""
        base_table, *effect_tables = self._tables(spark, path)
        effects_by_table = dict(zip(effect_tables, self.effects.values(), strict=True))
        commit_tables(
            {
                **effects_by_table,
                base_table: create_literal_df(spark, [[self.base]], base_table.schema),
            }
        )

    def predict(self, charges: DataFrame) -> DataFrame:
        """Add a positive, finite ``predicted_dollar``. Effects default to zero for unseen hospitals, plans or codes."""
        prediction = _clamp(
            col(GROSS) * exp("log_share"), sys.float_info.min, sys.float_info.max
        )
        return (
            self._with_log_share(charges)
            .withColumn("predicted_dollar", prediction)
            .drop("log_share")
        )

    def _with_log_share(self, charges: DataFrame) -> DataFrame:
        for name, effect in self.effects.items():
            charges = join_null_safe(charges, effect, FACTORS[name].keys, "left")
        effect_cols = (coalesce(name, lit(0.0)) for name in self.effects)
        return charges.withColumn("log_share", sum(effect_cols, lit(self.base))).drop(
            *self.effects
        )

    @staticmethod
    def _tables(spark: SparkSession, path: str) -> list[Table]:
        keys = {"base": (), **{name: factor.keys for name, factor in FACTORS.items()}}
        types = dict.fromkeys(keys, DoubleType())
        return [
            Table(spark, f"{path}/{name}", build_schema((*keys[name], name), **types))
            for name in keys
        ]


def negotiated_rate_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the rate model, then predict negotiated amounts for unpriced rows and the held-out test set.

    About 20% of each hospital's codes are held out, with all of their rows, to prevent leakage into training.
    """
    stage = read_input(spark, data_dir, "stage_charges").filter(
        col("cpt_code").isNotNull() & is_valid_price(GROSS)
    )
    is_held_out = sha2(concat_ws("|", "hospital_key", "cpt_code"), 256) < "3"
    charges = stage.select(
        *LINE_KEY, "hospital_key", "cpt_code", *PLAN_COLUMNS, GROSS, DOLLAR
    ).distinct()
    charges = materialize(charges.withColumn("held_out", is_held_out))
    is_training_row = is_valid_price(DOLLAR).eqNullSafe(True) & ~col("held_out")

    path = f"{resolve_output_folder(spark, output_dir)}/models/negotiated_rates"
    RateModel.fit(charges.filter(is_training_row)).save(spark, path)
    return (
        RateModel.load(spark, path)
        .predict(charges.filter(~is_training_row))
        .select(*LINE_KEY, "held_out", "predicted_dollar")
    )
