"""Inputs and stores shared by several queries."""

from pyspark.sql import DataFrame, SparkSession

from ringledger.jobs.tables import CALLS
from ringledger.operators.enrichment import enrich
from ringledger.scratch import scratch_path
from ringledger.sources.store import Store
from ringledger.sources.tables import read_table


def enriched_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the call history with all sixteen columns. Catalyst prunes those a query does not use."""
    return enrich(read_table(spark, sf_dir, "call_history"))


def create_temp_store(spark: SparkSession) -> Store:
    """Create an empty store scoped to the lifetime of the Spark application."""
    return Store(spark, scratch_path(spark, "store"))


def create_history_store(spark: SparkSession, sf_dir: str) -> Store:
    """Create a temporary store and load the enriched history into its calls table."""
    store = create_temp_store(spark)
    store.write(CALLS, enriched_history(spark, sf_dir))
    return store
