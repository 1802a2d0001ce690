"""Business reports over ``call_history`` in local time, and the jobs that publish them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.analytics import reports, trends
from ringledger.jobs import publish
from ringledger.operators.aggregates import union_by_name, with_share_of_total
from ringledger.plans.inputs import enriched_history, create_history_store
from ringledger.scratch import scratch_path
from ringledger.sources.csv_files import read_csv, write_csv_file

WEEKEND_DISPOSITIONS = """
    SELECT is_weekend,
           disposition_code,
           count(*) AS total_calls,
           count_if(retry_flag) AS retries,
           count_if(duration_bucket = 'long') AS long_calls,
           sum(call_duration_seconds) AS talk_seconds,
           100 * count(*) / sum(count(*)) OVER () AS pct_of_total
    FROM calls
    GROUP BY is_weekend, disposition_code
"""


def connect_rate_by_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the connect rate per language, highest first."""
    return reports.connect_rate_by_language(enriched_history(spark, sf_dir))


def top_callback_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five hours with the highest callback rate."""
    return reports.top_callback_hours(enriched_history(spark, sf_dir))


def duration_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the percentage of calls and average promised amount per duration bucket."""
    return reports.duration_profile(enriched_history(spark, sf_dir))


def top_agents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top three agents by call volume, with their outcome counts."""
    return reports.top_agents(enriched_history(spark, sf_dir))


def daily_volume_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily counts of calls, connected calls and callback requests."""
    return reports.daily_volume_trend(enriched_history(spark, sf_dir))


def peak_callback_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the hour with the highest callback rate."""
    return reports.peak_callback_hour(top_callback_hours(spark, sf_dir))


def long_call_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the percentage of calls over five minutes and their average promised amount."""
    return reports.long_call_share(duration_profile(spark, sf_dir))


def date_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first and last dates in the call history."""
    return reports.date_range(daily_volume_trend(spark, sf_dir))


def peak_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the date with the highest call volume."""
    return reports.peak_day(daily_volume_trend(spark, sf_dir))


def report_headlines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a one-row dashboard summary: peak callback hour, long-call metrics, date range and peak day."""
    return reports.headlines(reports.build_reports(enriched_history(spark, sf_dir)))


def outcome_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return outcome counts and the percentage of total calls per agent."""
    return with_share_of_total(
        reports.outcome_counts(enriched_history(spark, sf_dir), "agent_id"),
        "total_calls",
    )


def share_of_total(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the call count and percentage of total calls per disposition."""
    by_disposition = enriched_history(spark, sf_dir).groupBy("disposition_code")
    return with_share_of_total(
        by_disposition.agg(F.count("*").alias("total_calls")), "total_calls"
    )


def promised_amounts_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate promised amounts by month, language and disposition, with subtotals."""
    return trends.promised_amounts_cube(enriched_history(spark, sf_dir))


def rolling_connect_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rolling seven-day call volume and connect rate per language and date."""
    return trends.rolling_connect_rate(enriched_history(spark, sf_dir))


def sql_over_calls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the history into a store and run an ad hoc SQL query comparing weekend and weekday dispositions."""
    return publish.run_sql(
        spark, create_history_store(spark, sf_dir).path, WEEKEND_DISPOSITIONS
    )


def report_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the daily report to a single sorted CSV file and read it back."""
    report_df = daily_volume_trend(spark, sf_dir)
    path = scratch_path(spark, "report")
    write_csv_file(report_df, path)
    return read_csv(spark, path, report_df.schema)


def publish_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the history into a store, publish the five reports, and return the key metrics of each CSV row."""
    output_dir = scratch_path(spark, "reports")
    published_reports = publish.publish_reports(
        spark, create_history_store(spark, sf_dir).path, output_dir
    )
    summary_dfs = []
    for name, report_df in published_reports.items():
        (pct_column,) = (column for column in report_df.columns if "pct" in column)
        # A multiline CSV file is read as a single partition, so the generated IDs are consecutive.
        summary_df = read_csv(
            spark, publish.report_path(output_dir, name), report_df.schema
        ).select(
            F.lit(name).alias("report"),
            (F.monotonically_increasing_id() + 1).cast("int").alias("line_no"),
            F.col(report_df.columns[0]).cast("string").alias("group_key"),
            "total_calls",
            F.col(pct_column).alias("pct"),
        )
        summary_dfs.append(summary_df)
    return union_by_name(*summary_dfs)
