"""Incrementally maintained agent totals that account for call corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.functions.arithmetic import MONEY_SUMS, money_sums, total_amount
from ringledger.operators.aggregates import union_by_name
from ringledger.operators.dedup import deduplicate_by_priority, latest_record_priority
from ringledger.scratch import Scratch
from ringledger.session import run_concurrently
from ringledger.sources.store import Snapshot, Store, Table, Transaction
from ringledger.sources.upsert import lookup_stored_rows, upsert
from ringledger.streaming.job import KEY_BUCKETS, StreamJob

# The current version of each call. Rows seeded from history have a null batch_date.
CALL_VERSIONS = Table(
    "call_versions",
    {
        "call_id": "string",
        "batch_date": "date",
        "backfill_seq": "bigint",
        "agent_id": "string",
        "call_outcome": "string",
        "amount_promised": "double",
        "bucket": "int",
    },
    partition="bucket",
    key="call_id",
    buckets=KEY_BUCKETS,
)

AGENT_TOTALS = Table(
    "agent_totals",
    {
        "agent_id": "string",
        "total_calls": "bigint",
        "connected_calls": "bigint",
        **MONEY_SUMS,
    },
)


class CorrectedAgentTotals(StreamJob):
    """Adds each correction to its agent's totals and retracts the version that it replaces.

    A call's current version is its first row in the latest delivery, regardless of arrival order.
    Amounts are stored in hundredths, so repeated corrections do not accumulate rounding error.
    """

    name = "corrected_agent_totals"
    source = "call_backfills"
    tables = (CALL_VERSIONS, AGENT_TOTALS)

    def seed(self, store: Store, history: DataFrame) -> None:
        """Initialize the store from historical calls. This is a no-op if the totals table already exists."""
        txn = store.begin()
        if txn.has(AGENT_TOTALS):
            return
        initial_versions = history.withColumns(
            {"batch_date": F.lit(None), "backfill_seq": F.lit(None)}
        )
        _record(txn, initial_versions, _signed_agent_totals(history, sign=1))
        txn.commit()

    def write(self, txn: Transaction, batch: DataFrame, scratch: Scratch) -> None:
        version = F.struct(*CALL_VERSIONS.columns, "write")
        priority = latest_record_priority("batch_date", "backfill_seq")
        versions = CALL_VERSIONS.with_bucket(batch).select(*CALL_VERSIONS.columns)
        incoming = scratch.save(
            deduplicate_by_priority(versions, ["call_id"], priority)
        )
        changes = scratch.save(
            union_by_name(lookup_stored_rows(txn, CALL_VERSIONS, incoming), incoming)
            .groupBy("call_id")
            .agg(
                F.max_by(version, F.when(F.isnotnull("write"), priority)).alias("old"),
                F.max_by(version, priority).alias("new"),
            )
            .filter(~F.col("old").eqNullSafe(F.col("new")))
        )
        added = changes.select("new.*")
        replaced = changes.filter(F.isnotnull("old")).select("old.*")
        totals = (
            union_by_name(
                txn.read(AGENT_TOTALS),
                _signed_agent_totals(added, sign=1),
                _signed_agent_totals(replaced, sign=-1),
            )
            .groupBy("agent_id")
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in AGENT_TOTALS.columns
                    if name != "agent_id"
                ]
            )
        )
        _record(txn, added, totals.filter(F.col("total_calls") > 0), replaced)

    def result(self, snapshot: Snapshot) -> DataFrame:
        totals = snapshot.read(AGENT_TOTALS)
        return totals.withColumn("total_amount", total_amount()).drop(*MONEY_SUMS)


def _signed_agent_totals(calls: DataFrame, sign: int) -> DataFrame:
    return calls.groupBy("agent_id").agg(
        (sign * F.count("*")).alias("total_calls"),
        (sign * F.count_if(F.col("call_outcome") == "connected")).alias(
            "connected_calls"
        ),
        *[
            total.alias(name)
            for name, total in money_sums(sign * F.col("amount_promised")).items()
        ],
    )


def _record(
    txn: Transaction,
    versions: DataFrame,
    totals: DataFrame,
    replaced: DataFrame | None = None,
) -> None:
    run_concurrently(
        txn.store.spark,
        lambda: upsert(txn, CALL_VERSIONS, versions, replaced),
        lambda: txn.replace(AGENT_TOTALS, totals),
    )
