"""Compare operators for skewed keys and large tables with brute-force results."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ringledger.analytics import agents
from ringledger.analytics.resends import link_resent_calls
from ringledger.models.scorecard import MAX_BROADCAST_BYTES, Scorecard
from ringledger.operators import running
from ringledger.operators.components import connected_components, build_edges
from ringledger.operators.dedup import mark_first
from ringledger.operators.keys import (
    MAX_BROADCAST_KEYS,
    MAX_FILTER_WORDS,
    semi_join,
    bloom_filter_by_keys,
)
from ringledger.scratch import Scratch
from tests.builders import DAY, columns, build_source_df
from tests.comparison import collect_column, get_physical_plan, collect_rows, settings


@pytest.fixture(scope="module")
def lopsided():
    """Return skewed (key, position, value) rows: about a third share a hot key and a third have a null key."""
    rng = random.Random(4)
    return [
        (
            rng.choice(["hot", None, f"k{rng.randrange(300)}"]),
            position,
            rng.choice([None, position % 97]),
        )
        for position in rng.sample(range(-(10**12), 10**12), 9000)
    ]


def build_df(spark, rows):
    keys, positions, values = zip(*rows, strict=True)
    return columns(spark, key=keys, position=positions, value=values)


@pytest.mark.parametrize("backward", [False, True])
@pytest.mark.parametrize("slice_rows", [3, 200, 100_000])
def test_running_aggregates_do_not_depend_on_slice_size(
    spark, lopsided, slice_rows, backward
):
    state = defaultdict(lambda: (0, None, None))
    expected = {}
    for key, position, value in sorted(
        lopsided, key=lambda row: row[1], reverse=backward
    ):
        count, total, minimum = state[key]
        if value is not None:
            total, minimum = (
                (value, value)
                if total is None
                else (total + value, min(minimum, value))
            )
        state[key] = expected[position] = (count + 1, total, minimum)

    value = F.col("value")
    aggregates = {
        "n": running.running_count(),
        "total": running.running_sum(value),
        "least": running.running_min(value),
    }
    with settings(spark, {running.SLICE_ROWS_SETTING: str(slice_rows)}):
        result_df = running.with_running_aggregates(
            build_df(spark, lopsided),
            ["key"],
            ["position"],
            aggregates,
            backward=backward,
        )
    assert sorted(collect_rows(result_df, "position", *aggregates)) == sorted(
        (pos, *row) for pos, row in expected.items()
    )


def test_large_groups_are_sliced_evenly_and_small_groups_are_not_sliced(
    spark, lopsided
):
    with settings(spark, {running.SLICE_ROWS_SETTING: "200"}):
        sliced_df = running.with_slices(
            build_df(spark, lopsided), ["key"], ["position"]
        )
    slice_counts = collect_rows(sliced_df.groupBy("key", "_slice").count())
    assert max(count for _, _, count in slice_counts) < 400
    assert {key for key, slice_id, _ in slice_counts if slice_id} == {"hot", None}


def test_connected_components_on_long_chains_stars_and_random_graphs(spark):
    rng = random.Random(5)
    shuffled_nodes = rng.sample(range(1000, 2000), 1000)
    pairs = [
        *((node, node + 1) for node in range(900)),
        *zip(shuffled_nodes, shuffled_nodes[1:], strict=False),
        *((leaf, 2999) for leaf in range(2000, 2999)),
        *(rng.sample(range(3000, 5000), 2) for _ in range(1100)),
    ]
    components = {node: {node} for pair in pairs for node in pair}
    for src, dst in pairs:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))

    edges_df = columns(spark, low=map(min, pairs), high=map(max, pairs))
    with Scratch(spark) as scratch:
        actual = collect_rows(connected_components(edges_df, scratch), "node", "root")
    assert sorted(actual) == sorted(
        (node, min(component)) for node, component in components.items()
    )


def test_edge_count_is_linear_in_group_size(spark):
    df = spark.range(3000).withColumn("shared", F.lit("same"))
    with Scratch(spark) as scratch:
        assert build_edges(df, "id", ["shared"], scratch).count() == 2999


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = [None, *(f"k{i}" for i in range(60_000))]
    df = columns(spark, key=keys)
    lookup_df = columns(spark, key=keys[:600])
    candidate_keys = collect_column(
        bloom_filter_by_keys(df, lookup_df, "key", key_count=600), "key"
    )
    assert set(keys[:600]) <= set(candidate_keys)
    assert len(candidate_keys) < 0.05 * len(keys)

    matched_df = semi_join(df, lookup_df, "key", key_count=MAX_BROADCAST_KEYS + 1)
    assert "bit_or" in get_physical_plan(matched_df)
    assert set(collect_column(matched_df, "key")) == set(keys[:600])

    assert set(
        collect_column(semi_join(df, lookup_df, "key", 100 * MAX_FILTER_WORDS), "key")
    ) == set(keys[:600])


@pytest.fixture
def without_adaptive_help(spark):
    """Use many partitions and small slices, with automatic broadcast joins and AQE skew handling disabled."""
    conf = {
        running.SLICE_ROWS_SETTING: "100",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, conf):
        yield


def collect_and_assert_balanced(df, *column_names):
    """Collect the rows, asserting that each partition holds under 10% even though a third share a key."""
    rows = collect_rows(df, F.spark_partition_id(), *column_names)
    assert (
        max(Counter(partition_id for partition_id, *_ in rows).values())
        < len(rows) / 10
    )
    return [tuple(values) for _, *values in rows]


@pytest.mark.usefixtures("without_adaptive_help")
class TestHotKeysAreSplit:
    def test_in_deduplication(self, spark, lopsided):
        rows = collect_and_assert_balanced(
            mark_first(build_df(spark, lopsided), ["key"], ["position"]),
            "position",
            "is_first",
        )
        first_positions = {
            key: position
            for key, position, _ in sorted(lopsided, key=lambda row: -row[1])
        }
        assert sorted(rows) == sorted(
            (position, position == first_positions[key])
            for key, position, _ in lopsided
        )

    def test_in_scoring(self, spark, lopsided):
        levels_df = columns(spark, factor=["key"], level=["hot"], evidence=[2.0])
        model = Scorecard(
            "gaussian", 1.0, {"key": 1.0}, {"key": MAX_BROADCAST_BYTES + 1}, levels_df
        )
        rows = collect_and_assert_balanced(
            model.predict(build_df(spark, lopsided)), "position", "prediction"
        )
        assert sorted(rows) == sorted(
            (position, 3.0 if key == "hot" else 1.0) for key, position, _ in lopsided
        )

    def test_in_shift_attribution(self, spark, lopsided, monkeypatch):
        monkeypatch.setattr(agents, "MAX_BROADCAST_SHIFTS", 0)
        shift = {
            "shift_id": 1,
            "agent_id": "hot",
            "valid_from": DAY,
            "start_hour": 9,
            "length_hours": 1,
        }
        calls_df = build_df(spark, lopsided).withColumns(
            {"agent_id": F.col("key"), "call_hour": F.lit(9)}
        )
        attributed_df = agents.assign_shifts(
            calls_df.withColumn("call_date", F.lit(DAY)),
            build_source_df(spark, "agent_shifts", [shift]),
        )
        rows = collect_and_assert_balanced(attributed_df, "position", "shift_id")
        assert sorted(rows) == sorted(
            (position, 1 if key == "hot" else None) for key, position, _ in lopsided
        )

    def test_in_linking_resent_calls(self, spark):
        key_exprs = [
            "'A1' AS agent_id",
            "if(id < 1000, -1, id div 2) AS customer_phone",
            "0 AS start_time",
        ]
        linked_df = link_resent_calls(
            spark.range(3000).selectExpr("id AS call_id", *key_exprs)
        )
        rows = collect_and_assert_balanced(
            linked_df, "call_id", "group_call_id", "group_size"
        )
        assert sorted(rows) == [
            (i, 0, 1000) if i < 1000 else (i, i - i % 2, 2) for i in range(3000)
        ]
