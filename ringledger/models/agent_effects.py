"""Agent connect rates adjusted for customer reachability.

A call's connect probability is modelled as mean + agent effect + customer effect, with a ridge penalty on
all effects. Given the agent effects, the optimal customer effects have a closed form. Substituting it leaves
a linear system in the agent effects alone, which preconditioned conjugate gradients solve in a few passes
over the (agent, customer) cells. All vectors are DataFrames; only step sizes are scalars.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringledger.operators.aggregates import count_value
from ringledger.scratch import Scratch

_CELLS_PER_TASK = 2_000_000


def adjusted_connect_rates(
    calls: DataFrame,
    penalty: float = 10.0,
    tolerance: float = 1e-9,
    max_passes: int = 200,
) -> DataFrame:
    """Return ``total_calls``, ``raw_rate`` and ``adjusted_rate`` per agent, ignoring calls with a null agent or phone.

    The solver converges when optimizing any single agent's effect would change it by less than ``tolerance``.
    """
    scratch = Scratch(calls.sparkSession)
    cells = (
        calls.dropna(subset=["agent_id", "customer_phone"])
        .groupBy("agent_id", "customer_phone")
        .agg(
            F.count("*").alias("calls"),
            count_value("call_outcome", "connected").alias("connected"),
        )
    )
    cells, metrics = scratch.save_and_measure(
        cells, count=F.count("*"), mean=F.sum("connected") / F.sum("calls")
    )
    mean_rate = metrics["mean"] or 0.0

    with _cache_by_customer(cells, metrics["count"]) as cells:
        agents = scratch.save(
            _with_customer_residuals(
                cells, F.col("connected") - mean_rate * F.col("calls"), penalty
            )
            .groupBy("agent_id")
            .agg(
                F.sum("calls").alias("total_calls"),
                (F.sum("connected") / F.sum("calls")).alias("raw_rate"),
                F.sum("unexplained").alias("residual"),
            )
        )
        for fitted, max_update in islice(
            _conjugate_gradients(cells, agents, penalty, scratch), max_passes
        ):
            if max_update < tolerance:
                adjusted_rate = (mean_rate + F.col("effect")).alias("adjusted_rate")
                return fitted.select(
                    "agent_id", "total_calls", "raw_rate", adjusted_rate
                )
    raise ArithmeticError(f"The agent effects did not settle in {max_passes} passes.")


@contextmanager
def _cache_by_customer(cells: DataFrame, count: int) -> Iterator[DataFrame]:
    """Cache the cells partitioned and sorted by customer, avoiding reshuffles as long as Spark can broadcast the agents."""
    num_partitions = max(
        cells.sparkSession.sparkContext.defaultParallelism, count // _CELLS_PER_TASK
    )
    cached = (
        cells.repartition(num_partitions, "customer_phone")
        .sortWithinPartitions("customer_phone")
        .persist()
    )
    try:
        yield cached
    finally:
        cached.unpersist()


def _conjugate_gradients(
    cells: DataFrame, agents: DataFrame, penalty: float, scratch: Scratch
) -> Iterator[tuple[DataFrame, float]]:
    """After each iteration, yield the agents with their current ``effect`` and the largest absolute preconditioned residual."""
    residual = F.col("residual")
    direction = F.col("direction")
    matvec = F.col("image")
    preconditioned_residual = residual / (F.col("total_calls") + penalty)
    agents = agents.withColumns(
        {"effect": F.lit(0.0), "direction": preconditioned_residual}
    )
    while True:
        cell_directions = cells.join(agents.select("agent_id", direction), "agent_id")
        matvec_by_agent = (
            _with_customer_residuals(
                cell_directions, direction * F.col("calls"), penalty
            )
            .groupBy("agent_id")
            .agg(F.sum("unexplained").alias("image"))
        )
        agents, metrics = scratch.save_and_measure(
            agents.join(matvec_by_agent, "agent_id").withColumn(
                "image", matvec + penalty * direction
            ),
            error=F.sum(residual * preconditioned_residual),
            curvature=F.sum(direction * matvec),
        )
        step_size = (
            metrics["error"] / metrics["curvature"] if metrics["curvature"] else 0.0
        )
        updates = {
            "effect": F.col("effect") + step_size * direction,
            "residual": residual - step_size * matvec,
        }
        agents = agents.withColumns(updates).drop("image")
        error, max_update = agents.agg(
            F.sum(residual * preconditioned_residual),
            F.max(F.abs(preconditioned_residual)),
        ).first()
        yield agents, max_update or 0.0
        agents = agents.withColumn(
            "direction", preconditioned_residual + error / metrics["error"] * direction
        )


def _with_customer_residuals(
    cells: DataFrame, target: Column, penalty: float
) -> DataFrame:
    """Add ``unexplained``, each cell's residual after fitting the customer effect to ``target``.

    A phone number has at most one cell per agent regardless of call volume, which bounds the window size.
    """
    customer_window = Window.partitionBy("customer_phone")
    customer_effect = F.sum(target).over(customer_window) / (
        F.sum("calls").over(customer_window) + penalty
    )
    return cells.withColumn("unexplained", target - F.col("calls") * customer_effect)
