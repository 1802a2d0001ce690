"""Data quality diagnostics for the ``raw_calls`` feed: defects, their sources and their impact."""

from pyspark.sql import DataFrame, SparkSession

from ringledger.analytics import feed
from ringledger.operators.validation import validate_lines
from ringledger.sources.tables import read_feed


def run_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize a dry run of each delivery: record, reject and duplicate counts, and amount totals."""
    return feed.run_summary(read_feed(spark, sf_dir))


def rejection_breakdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rejected records by category, treating the whole feed as one run."""
    return feed.rejection_breakdown(validate_lines(read_feed(spark, sf_dir), keep=[]))


def emitter_fault_spikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute fault rates per emitter and delivery, flagging those above twice the emitter's baseline."""
    return feed.emitter_fault_spikes(read_feed(spark, sf_dir))


def field_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the feed's keys and JSON types, including unexpected ones, to detect schema drift early."""
    return feed.field_profile(read_feed(spark, sf_dir))


def duplicate_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find calls with duplicate records, and the fields in which those records conflict."""
    return feed.duplicate_conflicts(read_feed(spark, sf_dir))


def calls_lost_to_bad_first_copy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find calls that would load only if deduplication ran after the timestamp checks."""
    return feed.find_calls_lost_in_dedup(read_feed(spark, sf_dir))


def late_arrival_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile late-arriving data: the lag in each delivery, and when each call date became complete."""
    return feed.late_arrival_profile(read_feed(spark, sf_dir))


def sample_rejects_for_review(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a random sample of twenty invalid lines per emitter."""
    return feed.sample_rejects(read_feed(spark, sf_dir))
