"""Call-level models for connect probability, promise-to-pay probability and promised amount.

Each model is trained on enriched calls, saved to a directory, and loaded from there for scoring.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.models.scorecard import Scorecard, train

# The connect model only uses features available before dialling.
CONNECT_FACTORS = (
    "customer_phone",
    "agent_id",
    "call_hour",
    "language",
    "retry_flag",
    "is_weekend",
)
INTENT_FACTORS = ("call_outcome", "agent_id", "duration_band")
AMOUNT_FACTORS = ("disposition_code", "agent_id", "duration_band", "language")


def split_by_date(
    calls: DataFrame, holdout_days: int = 21
) -> tuple[DataFrame, DataFrame]:
    """Split calls into training and test sets, holding out the table's last ``holdout_days`` calendar days."""
    day = F.unix_date("call_date")
    (last_day,) = calls.agg(F.max(day)).first()
    is_holdout = day > (last_day or 0) - holdout_days
    return calls.filter(~is_holdout), calls.filter(is_holdout)


def train_connect_model(calls: DataFrame, path: str) -> None:
    """Train a model of whether a call connects, used to choose the call time and agent for a customer."""
    training_df = calls.withColumn("label", F.col("call_outcome") == "connected")
    train(training_df, CONNECT_FACTORS, "binomial", path)


def train_intent_model(calls: DataFrame, path: str) -> None:
    """Train a model that predicts a promise to pay from the call's outcome, agent and duration."""
    training_df = calls.withColumn(
        "label", F.col("disposition_code") == "PROMISE_TO_PAY"
    )
    train(_with_duration_band(training_df), INTENT_FACTORS, "binomial", path)


def train_amount_model(calls: DataFrame, path: str) -> None:
    """Train a model of the log amount on sales and promises with a positive amount."""
    positive_amount_df = filter_sales_and_promises(calls).filter(
        F.col("amount_promised") > 0
    )
    training_df = positive_amount_df.withColumn("label", F.log("amount_promised"))
    train(
        _with_duration_band(training_df),
        AMOUNT_FACTORS,
        "gaussian",
        path,
        prior_examples=3.0,
    )


def with_probability(calls: DataFrame, path: str, output_col: str) -> DataFrame:
    """Score calls with a saved connect or intent model."""
    return (
        _predict(calls, path)
        .withColumn(output_col, F.col("prediction"))
        .drop("prediction")
    )


def with_estimated_amount(calls: DataFrame, path: str) -> DataFrame:
    """Add ``estimated_amount``, the typical amount for similar calls, using a saved amount model."""
    estimate = F.greatest(F.round(F.exp("prediction"), 2), F.lit(0.01))
    return (
        _predict(calls, path)
        .withColumn("estimated_amount", estimate)
        .drop("prediction")
    )


def filter_sales_and_promises(calls: DataFrame) -> DataFrame:
    """Return sales and promises to pay, the calls expected to have an amount."""
    return calls.filter(F.col("disposition_code").isin("SALE", "PROMISE_TO_PAY"))


def _predict(calls: DataFrame, path: str) -> DataFrame:
    return (
        Scorecard.load(calls.sparkSession, path)
        .predict(_with_duration_band(calls))
        .drop("duration_band")
    )


def _with_duration_band(calls: DataFrame) -> DataFrame:
    """Add a log-scale ``duration_band``, with two bands per doubling and duration capped at one hour."""
    capped_seconds = F.least("call_duration_seconds", F.lit(3600))
    return calls.withColumn("duration_band", F.floor(2 * F.log2(capped_seconds + 1)))
