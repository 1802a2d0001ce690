"""A scorecard model over categorical factors, including high-cardinality ones such as customer phone.

Each level, such as an agent or phone number, is target encoded. Its *evidence* is the deviation of its
mean label from the global mean, smoothed for rare levels. A generalized linear model then fits one
weight per factor. Encodings stay in a distributed table, and null or unseen levels are encoded as 0.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringledger.functions.arithmetic import sum_or_zero
from ringledger.functions.chance import random_bits
from ringledger.functions.sorting import prepend_hash_key
from ringledger.operators.skew import skew_join
from ringledger.scratch import Scratch
from ringledger.sources.files import FileSystem

Family = Literal["binomial", "gaussian"]

FOLDS = 10
MAX_BROADCAST_BYTES = 32 * 2**20

_BYTES_PER_LEVEL = 64
_LEVEL_SCHEMA = "factor string, level string, evidence double"


@dataclass(frozen=True)
class Scorecard:
    """A fitted model. ``sizes`` holds each factor's estimated lookup size in bytes, used to choose broadcast joins."""

    family: Family
    intercept: float
    weights: Mapping[str, float]
    sizes: Mapping[str, int]
    levels: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scorecard":
        """Load a model saved by ``train``."""
        metadata = json.loads(FileSystem(spark).read_text(f"{path}/model.json"))
        return cls(
            **metadata,
            levels=spark.read.schema(_LEVEL_SCHEMA).parquet(f"{path}/levels"),
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory. The metadata file is written last, as a completion marker."""
        self.levels.write.parquet(f"{path}/levels")
        metadata = {
            name: value for name, value in vars(self).items() if name != "levels"
        }
        FileSystem(self.levels.sparkSession).create_text(
            f"{path}/model.json", json.dumps(metadata)
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction``: a probability for the binomial family, otherwise the expected label."""
        terms = [
            weight * F.col(_evidence_column_name(factor))
            for factor, weight in self.weights.items()
        ]
        linear_predictor = sum(terms, F.lit(self.intercept))
        prediction = (
            1 / (1 + F.exp(-linear_predictor))
            if self.family == "binomial"
            else linear_predictor
        )
        encoded_df = _join_evidence(
            rows, self.levels, self.sizes, Scratch(rows.sparkSession)
        )
        return encoded_df.select(*rows.columns, prediction.alias("prediction"))


def train(
    training_df: DataFrame,
    factors: Sequence[str],
    family: Family,
    path: str,
    prior_examples: float = 20.0,
) -> None:
    """Fit and save a model. The input needs ``call_id``, the factor columns and a numeric ``label``.

    Weights are fitted on out-of-fold encodings to prevent target leakage. Otherwise a rare level
    would encode its own label and the model would overfit.
    """
    fold = F.pmod(random_bits(["call_id"], "fold"), F.lit(FOLDS)).alias("fold")
    label = F.col("label")
    with Scratch(training_df.sparkSession) as scratch:
        training_df, label_stats = scratch.save_and_measure(
            training_df.select(
                fold,
                label.cast("double"),
                *[F.col(factor).cast("string") for factor in factors],
            ),
            count=F.count("*"),
            total=sum_or_zero(label),
            vary=F.min(label) != F.max(label),
        )
        prior = _Prior.of(
            family, label_stats["total"], label_stats["count"], prior_examples
        )
        level_bytes = F.octet_length("level") + _BYTES_PER_LEVEL
        evidence_df, sizes = scratch.save_and_measure(
            _out_of_fold_evidence(training_df, factors, prior),
            **{
                factor: sum_or_zero(F.when(F.col("factor") == factor, level_bytes))
                for factor in factors
            },
        )
        coefficients = [prior.baseline, *[0.0] * len(factors)]
        if label_stats["vary"]:
            features_df = _join_evidence(
                training_df, evidence_df, sizes, scratch, ["fold"]
            ).drop("fold", *factors)
            coefficients = _fit_weights(
                scratch.save(features_df), family, penalty=1 / label_stats["count"]
            )
        # Round off floating-point noise, which depends on task completion order.
        intercept, *weights = (round(coefficient, 6) for coefficient in coefficients)
        levels = evidence_df.filter(F.isnotnull("overall")).selectExpr(
            "factor", "level", "overall AS evidence"
        )
        Scorecard(
            family, intercept, dict(zip(factors, weights, strict=True)), sizes, levels
        ).save(path)


@dataclass(frozen=True)
class _Prior:
    """A smoothing prior for each level: ``weight`` pseudo-observations at the global ``mean``."""

    family: Family
    mean: float
    weight: float

    @classmethod
    def of(cls, family: Family, total: float, count: int, weight: float) -> "_Prior":
        smoothed_rate = (total + 0.5) / (count + 1)
        return cls(
            family,
            smoothed_rate if family == "binomial" else total / max(count, 1),
            weight,
        )

    @property
    def baseline(self) -> float:
        return (
            math.log(self.mean / (1 - self.mean))
            if self.family == "binomial"
            else self.mean
        )

    def evidence(self, label_sum: Column, row_count: Column) -> Column:
        smoothed_mean = (label_sum + self.weight * self.mean) / (
            row_count + self.weight
        )
        return (
            F.log(smoothed_mean / (1 - smoothed_mean))
            if self.family == "binomial"
            else smoothed_mean
        ) - self.baseline


def _out_of_fold_evidence(
    training_df: DataFrame, factors: Sequence[str], prior: _Prior
) -> DataFrame:
    """Compute out-of-fold ``evidence`` per level and fold. One row per level holds the all-fold ``overall``."""
    level_window = Window.partitionBy(*prepend_hash_key("factor", "level"))
    label_sum = F.sum("label_sum").over(level_window)
    row_count = F.sum("seen").over(level_window)
    return (
        training_df.unpivot(["fold", "label"], list(factors), "factor", "level")
        .filter(F.isnotnull("level"))
        .groupBy("factor", "level", "fold")
        .agg(F.sum("label").alias("label_sum"), F.count("*").alias("seen"))
        .select(
            "factor",
            "level",
            "fold",
            prior.evidence(
                label_sum - F.col("label_sum"), row_count - F.col("seen")
            ).alias("evidence"),
            F.when(
                F.col("fold") == F.min("fold").over(level_window),
                prior.evidence(label_sum, row_count),
            ).alias("overall"),
        )
    )


def _fit_weights(features_df: DataFrame, family: Family, penalty: float) -> list[float]:
    """Fit a GLM and return the intercept followed by the weight of each column except ``label``."""
    assembler = VectorAssembler(
        inputCols=features_df.drop("label").columns, outputCol="features"
    )
    model = GeneralizedLinearRegression(family=family, regParam=penalty, tol=1e-2).fit(
        assembler.transform(features_df)
    )
    return [model.intercept, *model.coefficients.toArray().tolist()]


def _evidence_column_name(factor: str) -> str:
    return f"_{factor}_evidence"


def _join_evidence(
    rows: DataFrame,
    levels: DataFrame,
    sizes: Mapping[str, int],
    scratch: Scratch,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Join each factor's evidence. Large factors use a shuffle join, with hot keys and nulls salted."""
    for factor, size_bytes in sizes.items():
        evidence_col = _evidence_column_name(factor)
        lookup_df = levels.filter(F.col("factor") == factor).select(
            F.col("level").alias("_level"),
            *extra_keys,
            F.col("evidence").alias(evidence_col),
        )
        rows = rows.withColumn("_level", F.col(factor).cast("string"))
        join_keys = ["_level", *extra_keys]
        if size_bytes <= MAX_BROADCAST_BYTES:
            rows = rows.join(F.broadcast(lookup_df), join_keys, "left")
        else:
            rows = skew_join(scratch.save(rows), lookup_df, join_keys, scratch, "left")
    return rows.drop("_level").fillna(
        0.0, [_evidence_column_name(factor) for factor in sizes]
    )
