"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``: the session, the previous stage's output, and the directory of the
corpus tables. All stages except the last preserve the columns of ``docs``. Null text is treated as empty text,
which no stage drops, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.llm import jaccard, packing, queries, repeats, toxicity
from ringledger.llm.corpus import (
    Workspace,
    repartition_if_small,
    nest_input_columns,
    unnest_input_columns,
)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``."""
    scored = toxicity.score_toxicity(
        nest_input_columns(repartition_if_small(docs), text=F.col("text")),
        queries.toxicity_model(spark, sf_dir),
    )
    return unnest_input_columns(scored.filter(F.col("predicted") == 0))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, the lowest id, per near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    return jaccard.drop_near_duplicates(repartition_if_small(docs))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated passage of at least 200 bytes, and drop documents left empty as a result."""
    cleaned = repeats.remove_repeats(
        nest_input_columns(repartition_if_small(docs), text=F.col("text")),
        whole_characters=True,
    )
    has_removals = F.size("removed") > 0
    cleaned_text = F.col("kept").cast("string")
    updated_row = F.col("row").withField("text", cleaned_text)
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length(cleaned_text).cast(docs.schema["n_chars"].dataType)
        )
    remaining_docs = cleaned.filter(~has_removals | (cleaned_text != ""))
    return unnest_input_columns(
        remaining_docs.withColumn(
            "row", F.when(has_removals, updated_row).otherwise(F.col("row"))
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 4096-token sequences. Return chunks with their token ids and positions."""
    return packing.pack(
        queries.tokenize_with_checksums(repartition_if_small(docs)),
        queries.SEQUENCE_TOKENS,
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet."""
    workspace = Workspace(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = workspace.save(stage(spark, docs, sf_dir))
    return docs
