"""Detect calls resent under a new id, which an upsert by id would double-count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.operators.components import connected_components, build_edges
from ringledger.operators.skew import skew_join_with_counts
from ringledger.scratch import Scratch

CALL_MATCH_KEYS = ("agent_id", "customer_phone", "start_time")


def link_resent_calls(versions: DataFrame) -> DataFrame:
    """Group call ids that match on agent, phone and start time in any version, directly or transitively.

    Returns each linked id with the minimum id and size of its connected component.
    """
    scratch = Scratch(versions.sparkSession)
    non_null_keys = versions.select("call_id", *CALL_MATCH_KEYS).dropna()
    components = connected_components(
        build_edges(non_null_keys, "call_id", CALL_MATCH_KEYS, scratch), scratch
    )
    members = components.select(
        F.col("node").alias("call_id"), F.col("root").alias("group_call_id")
    )
    group_sizes = members.groupBy("group_call_id").agg(F.count("*").alias("group_size"))
    return skew_join_with_counts(
        members, group_sizes, ["group_call_id"], "group_size", scratch
    ).select(*members.columns, "group_size")
