"""Predefined queries that run each operator on a directory of corpus tables and summarize results for inspection."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.llm import (
    bpe,
    embeddings,
    extraction,
    jaccard,
    licenses,
    packing,
    repeats,
    sharding,
    toxicity,
)
from ringledger.llm.corpus import read_corpus, encode_utf8
from ringledger.llm.vocabulary import read_tokenizer

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out from training."""
    documents = read_corpus(spark, sf_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(documents, toxicity_model(spark, sf_dir))
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def toxicity_model(spark: SparkSession, sf_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on two thirds of the labeled documents, holding out the rest for evaluation."""
    documents, labels = (
        spark.read.parquet(f"{sf_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    return toxicity.train_toxicity(documents, labels.filter(~_is_held_out()))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard threshold of 0.85."""
    documents = read_corpus(spark, sf_dir, "documents").select("doc_id", "text")
    return jaccard.group_near_duplicates(
        documents, jaccard.SimilarityConfig(4, Fraction(85, 100))
    ).drop("text")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated 200-byte substrings, with a hash of the remainder."""
    cleaned = repeats.remove_repeats(
        read_corpus(spark, sf_dir, "documents").select("doc_id", "text")
    )
    n_bytes = F.length(encode_utf8()).cast("bigint")
    return cleaned.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE, then hash the token ids and the decoded text."""
    tokenizer = read_tokenizer(BYTE_TOKENIZER)
    decoded = bpe.decode(
        bpe.encode(read_corpus(spark, sf_dir, "documents"), tokenizer), tokenizer
    )
    return decoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the shard assignment of each document."""
    return sharding.assign_shards(
        read_corpus(spark, sf_dir, "documents").select("doc_id", "text")
    ).drop("text")


def similar_vector_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's edge count and component, matching within labels at a cosine threshold of 0.98."""
    vectors = read_corpus(spark, sf_dir, "embeddings")
    clustered = embeddings.group_similar_vectors(
        vectors, threshold=0.98, within=["label"]
    )
    return clustered.select("vec_id", "n_links", "component_id", "kept")


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training sequence and offset of each document piece, with a checksum of its token ids."""
    pieces = tokenize_with_checksums(read_corpus(spark, sf_dir, "documents"))
    return packing.pack(pieces.drop("ids"), SEQUENCE_TOKENS)


def tokenize_with_checksums(documents: DataFrame) -> DataFrame:
    """Tokenize and split documents into pieces that fit in a sequence, and add the ``ids_crc32`` checksum."""
    pieces = packing.tokenize_and_split(
        documents, read_tokenizer(WORD_TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's detected licenses, base phrase positions and best match score."""
    scanned = licenses.scan_licenses(
        read_corpus(spark, sf_dir, "documents").select("doc_id", "text")
    )
    base_matches = F.filter("matches", lambda match: match["is_base"])
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        _format_labels(base_matches["label"]).alias("base_labels"),
        _format_labels(F.col("matches.label")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extraction.extract_main_text(read_corpus(spark, sf_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _format_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
