"""Models over ``call_history``. Predictive models train on the earlier weeks and score the most recent ones."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.models import agent_effects, anomalies, call_models, forecast, segments
from ringledger.operators.enrichment import revert_imputed_amounts
from ringledger.plans.inputs import enriched_history
from ringledger.scratch import scratch_path


def intent_to_pay_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the predicted promise-to-pay probability and actual label for each holdout call."""
    holdout_calls, model_path = _train_on_earlier(
        spark, sf_dir, call_models.train_intent_model
    )
    promised = (F.col("disposition_code") == "PROMISE_TO_PAY").alias("promised")
    scored = call_models.with_probability(holdout_calls, model_path, "intent_score")
    return scored.select("call_id", promised, "intent_score")


def connect_propensity_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each holdout call's connect probability, predicted from pre-dial features, and its actual label."""
    holdout_calls, model_path = _train_on_earlier(
        spark, sf_dir, call_models.train_connect_model
    )
    connected = (F.col("call_outcome") == "connected").alias("connected")
    scored = call_models.with_probability(holdout_calls, model_path, "connect_score")
    return scored.select("call_id", connected, "connect_score")


def promised_amount_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the predicted amount and the recorded amount, if any, for each holdout sale or promise to pay."""
    holdout_calls, model_path = _train_on_earlier(
        spark, sf_dir, call_models.train_amount_model
    )
    predictions = call_models.with_estimated_amount(
        call_models.filter_sales_and_promises(holdout_calls), model_path
    )
    return revert_imputed_amounts(predictions).select(
        "call_id", "amount_promised", "estimated_amount"
    )


def call_volume_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return forecast and actual call volume per local hour for the last two weeks."""
    return forecast.call_volume_forecast(enriched_history(spark, sf_dir))


def promised_revenue_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return forecast and actual promised revenue per language and date for the last two weeks."""
    return forecast.promised_revenue_forecast(enriched_history(spark, sf_dir))


def adjusted_agent_connect_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each agent's connect rate, both raw and adjusted for customer mix."""
    return agent_effects.adjusted_connect_rates(enriched_history(spark, sf_dir))


def agent_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster agents into four segments by connect, drop, promise-to-pay and long-call rates."""
    return segments.agent_segments(enriched_history(spark, sf_dir))


def unusual_agent_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each agent-day against that agent's baseline and flag anomalies."""
    return anomalies.score_agent_day_anomalies(enriched_history(spark, sf_dir))


def _train_on_earlier(
    spark: SparkSession, sf_dir: str, train_fn: Callable[[DataFrame, str], None]
) -> tuple[DataFrame, str]:
    """Train and save a model, holding out the last three weeks. Return the holdout set and the model path."""
    training_calls, holdout_calls = call_models.split_by_date(
        enriched_history(spark, sf_dir)
    )
    model_path = scratch_path(spark, "model")
    train_fn(training_calls, model_path)
    return holdout_calls, model_path
