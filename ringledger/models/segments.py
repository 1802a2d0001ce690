"""Agent segmentation by k-means clustering of call metrics."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.functions.chance import DEFAULT_SEED
from ringledger.scratch import Scratch

_AGENTS_PER_TASK = 50_000


def agent_segments(
    calls: DataFrame,
    num_segments: int = 4,
    min_calls: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster agents with k-means on the connect, drop, promise and long-call shares of their enriched calls.

    Features are standardised so that they carry equal weight. Segments are numbered by ascending connect
    share. Agents with fewer than ``min_calls`` calls are excluded because their shares are unreliable.
    """
    features = {
        "connect_share": F.col("call_outcome") == "connected",
        "drop_share": F.col("call_outcome") == "dropped",
        "promise_share": F.col("disposition_code") == "PROMISE_TO_PAY",
        "long_share": F.col("duration_bucket") == "long",
    }
    shares_df = (
        calls.filter(F.isnotnull("agent_id"))
        .groupBy("agent_id")
        .agg(
            F.count("*").alias("calls"),
            *[F.avg(flag.cast("int")).alias(name) for name, flag in features.items()],
        )
        .filter(F.col("calls") >= min_calls)
        .drop("calls")
    )
    shares_df, stats = Scratch(calls.sparkSession).save_and_measure(
        shares_df,
        agents=F.count("*"),
        **{f"{name}_mean": F.round(F.avg(name), 9) for name in features},
        **{f"{name}_spread": F.round(F.stddev_pop(name), 9) for name in features},
    )
    if not any(stats[f"{name}_spread"] for name in features):
        return shares_df.withColumn("segment", F.lit(0))

    z_scores = [
        (F.col(name) - stats[f"{name}_mean"]) / (stats[f"{name}_spread"] or 1.0)
        for name in features
    ]
    features_df = shares_df.withColumn("features", array_to_vector(F.array(*z_scores)))
    # Initial centroids are sampled per partition, so fixed partitioning and ordering make the result reproducible.
    partitioned_df = features_df.repartition(
        2 + stats["agents"] // _AGENTS_PER_TASK, "agent_id"
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=50).fit(
        partitioned_df.sortWithinPartitions("agent_id")
    )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = [sorted(centroids).index(centroid) for centroid in centroids]
    return model.transform(features_df).select(
        *shares_df.columns, F.get(F.lit(segment_ids), "prediction").alias("segment")
    )
