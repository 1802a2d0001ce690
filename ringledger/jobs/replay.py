"""Repair formatting errors in quarantined records and reprocess them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.jobs.ingest import DEFAULT_OPTIONS, IngestOptions
from ringledger.jobs.tables import CALLS, QUARANTINE, QUARANTINE_ORDER
from ringledger.operators.aggregates import union_by_name
from ringledger.operators.dedup import mark_first
from ringledger.operators.enrichment import enrich
from ringledger.operators.keys import semi_join
from ringledger.operators.records import parse_records
from ringledger.operators.repair import repair_records
from ringledger.operators.rules import first_failure
from ringledger.operators.validation import schema_rules, time_rules
from ringledger.schema import FIELDS
from ringledger.scratch import Scratch
from ringledger.session import run_concurrently
from ringledger.sources.store import Store


def replay_quarantine(
    store: Store, options: IngestOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Move records that pass validation after ``repair_records`` from the quarantine to the calls table.

    Existing calls are never overwritten, and only the first of any repaired duplicates is kept, so
    replay is idempotent. Returns each defective record's ``QUARANTINE_ORDER`` columns, ``call_id`` and
    ``status``: ``recovered``, ``duplicate`` or ``still_bad``.
    """
    txn, scratch = store.begin(), Scratch(store.spark)
    quarantine = txn.read(QUARANTINE)
    defective = quarantine.filter(F.isnotnull("defect")).select(
        *QUARANTINE_ORDER, "payload", F.struct(*QUARANTINE.columns).alias("entry")
    )
    is_valid = first_failure(
        [*schema_rules(), *time_rules(), *options.extra_rules]
    ).isNull()
    repaired = repair_records(parse_records(defective)).select(
        *QUARANTINE_ORDER, *FIELDS, "entry", is_valid.alias("passes")
    )
    revalidated, metrics = scratch.save_and_measure(
        mark_first(repaired, ["call_id"], QUARANTINE_ORDER, F.col("passes"), scratch),
        firsts=F.count_if("is_first"),
    )

    candidates = revalidated.filter("is_first")
    existing = semi_join(txn.read(CALLS), candidates, "call_id", metrics["firsts"])
    existing = scratch.save(
        existing.select(
            F.col("call_id").alias("taken_id"), F.lit(True).alias("is_taken")
        )
    )
    status = (
        F.when(~F.col("passes"), "still_bad")
        .when(~F.col("is_first") | F.col("is_taken"), "duplicate")
        .otherwise("recovered")
    )
    # Look up only the first valid record for each call id, so the join key is unique.
    joined = candidates.join(
        existing, F.col("call_id").eqNullSafe(F.col("taken_id")), "left"
    )
    outcomes = union_by_name(joined, revalidated.filter(~F.col("is_first"))).withColumn(
        "status", status
    )

    is_recovered = F.col("status") == "recovered"
    remaining = union_by_name(
        quarantine.filter(F.isnull("defect")),
        outcomes.filter(~is_recovered).select("entry.*"),
    )
    run_concurrently(
        store.spark,
        lambda: txn.append(
            CALLS, enrich(outcomes.filter(is_recovered), options.utc_offset)
        ),
        lambda: txn.replace(QUARANTINE, remaining),
    )
    txn.commit()
    return outcomes.select(*QUARANTINE_ORDER, "call_id", "status")
