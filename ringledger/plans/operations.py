"""Call centre operations analytics over ``call_history``: agents, customers and capacity."""

from pyspark.sql import DataFrame, SparkSession

from ringledger.analytics import agents, capacity, customers, durations, resends
from ringledger.operators.aggregates import union_by_name
from ringledger.plans.inputs import enriched_history
from ringledger.sources.tables import read_table


def agent_weekly_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return weekly metrics per agent, with call volume rank and week-over-week change."""
    return agents.weekly_scorecard(enriched_history(spark, sf_dir))


def shift_attribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attribute each call to a shift and shift date using ``agent_shifts``."""
    calls = agents.assign_shifts(
        enriched_history(spark, sf_dir), read_table(spark, sf_dir, "agent_shifts")
    )
    return calls.select("call_id", "agent_id", "shift_id", "shift_name", "shift_date")


def callback_sla(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each callback request against the 24-hour SLA."""
    return customers.callback_sla(read_table(spark, sf_dir, "call_history"))


def retry_chains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group each initial call with its retries and count the attempts needed to reach the customer."""
    return customers.retry_chains(read_table(spark, sf_dir, "call_history"))


def customer_contact_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each customer's contact history. Timestamps are in UTC."""
    return customers.contact_summary(read_table(spark, sf_dir, "call_history"))


def approx_customer_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return approximate daily, trailing-week and cumulative distinct customer counts for each date."""
    return customers.customer_reach(enriched_history(spark, sf_dir))


def approx_most_dialled_phones(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find phone numbers with over 0.2% of calls, such as placeholders, test lines or over-contacted customers."""
    phones = customers.find_heavy_hitter_numbers(
        read_table(spark, sf_dir, "call_history")
    )
    return phones.withColumnRenamed("calls", "estimated_calls")


def peak_concurrent_calls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the peak number of concurrent calls per local date and when it occurred."""
    return capacity.peak_concurrency(enriched_history(spark, sf_dir))


def staffing_per_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return talk time and the lines needed for at most 1% blocking (Erlang B) per language and local hour."""
    return capacity.hourly_staffing(enriched_history(spark, sf_dir))


def duration_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact p50, p90, p99 and maximum call duration per language and outcome."""
    return durations.exact_percentiles(
        enriched_history(spark, sf_dir), ["language", "call_outcome"]
    )


def approx_duration_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the approximate p50, p95 and p99 call duration per agent."""
    return durations.approximate_percentiles(
        enriched_history(spark, sf_dir), ["agent_id"]
    )


def link_resent_calls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group the call IDs in ``call_history`` and ``call_backfills`` that refer to the same call."""
    tables = [
        read_table(spark, sf_dir, name) for name in ("call_history", "call_backfills")
    ]
    return resends.link_resent_calls(union_by_name(*tables))
