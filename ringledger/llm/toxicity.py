"""Toxicity scoring based on compression distance.

Each window of a text is compressed twice with zstandard: once with a dictionary trained on toxic text and
once with one trained on non-toxic text. A window is toxic if the first output is shorter by a given margin.
The margin and the logistic regression that maps toxic windows to a probability are calibrated by cross-validation.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from ringledger.llm.corpus import (
    Workspace,
    select_id_and_content,
    nest_input_columns,
    unnest_input_columns,
    encode_utf8,
)
from ringledger.llm.dictionaries import MIN_MATCH_LENGTH, SegmentCounts, normalized
from ringledger.llm.jaccard import SimilarityConfig
from ringledger.llm.tasks import arrow_column_udf

TOXICITY_THRESHOLD = 0.7

_WINDOW_BYTES = 128
_WINDOW_STEP = 112
_PASSAGE_WINDOWS = 24
_MARGINS = (1, 2, 3, 4, 6)
_NUM_FOLDS = 5
_L2_PENALTY = 0.05

# zstandard stores a block uncompressed unless compression saves several bytes, and for short inputs it uses
# a hash table so small that it misses matches. Padding the input prevents both.
_ZERO_PADDING = bytes(1024)


@dataclass(frozen=True)
class ToxicityModel:
    """The two compression dictionaries, the minimum bytes saved by a toxic window, and the logistic regression weights."""

    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    margin: int
    weights: tuple[float, ...]

    def score(self, contents: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each UTF-8 text is toxic."""
        savings = compute_compression_savings(
            list(map(normalized, contents)),
            self.toxic_dictionary,
            self.ordinary_dictionary,
        )
        return _sigmoid(_extract_features(savings, self.margin) @ self.weights)


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 2000,
    max_bytes: int = 6 * 2**20,
    dictionary_bytes: int = 2**14,
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Training uses a deterministic random sample of whole texts, capped at ``max_rows`` and ``max_bytes`` per
    class. The class prior is computed before sampling. Null IDs and other label values are ignored, an ID
    with conflicting labels is treated as toxic, and duplicates count once. If either class has no examples,
    every text gets the same score, at most 0.5.
    """
    valid_labels = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    with Workspace(documents.sparkSession) as workspace:
        matched_labels, metrics = workspace.save_and_measure(
            valid_labels.join(
                documents.select("doc_id").distinct(), "doc_id", "left_semi"
            ),
            share=F.avg("toxic"),
        )
        sample = _sample_training_data(documents, matched_labels, max_rows, max_bytes)
    # Deduplicate by minimum shingle hash, which a text shares with most of its near-duplicates.
    deduplicated = {
        (row.toxic, *SimilarityConfig().shingles(bytes(row.content))[:1]): row
        for row in sample
    }.values()
    contents = [bytes(row.content) for row in deduplicated]
    sample_labels = [row.toxic for row in deduplicated]
    return fit(contents, sample_labels, metrics["share"], dictionary_bytes)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each full ``text``, and ``predicted``, which is 1 if ``score >= threshold``.

    The score depends only on the text. Null or empty text scores the same as any text with no toxic windows.
    """

    @arrow_column_udf(documents, "double")
    def score(contents: pa.Array) -> pa.Array:
        chunks = (
            contents[start : start + 256].to_pylist()
            for start in range(0, len(contents), 256)
        )
        return pa.array(np.concatenate([[], *map(model.score, chunks)]))

    scored = nest_input_columns(documents, score=score(encode_utf8()))
    return unnest_input_columns(
        scored, score="score", predicted=(F.col("score") >= threshold).cast("int")
    )


def fit(
    contents: Sequence[bytes],
    labels: Sequence[int],
    toxic_prior: float,
    dictionary_bytes: int,
) -> ToxicityModel:
    """Fit a model to a labelled sample. ``toxic_prior`` is the fraction of toxic texts in the full corpus.

    Calibration is out-of-fold: each text is compressed with dictionaries trained on the other folds.
    """
    texts = [normalized(content) for content in contents]
    is_toxic = np.array(labels, bool)
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(
            b"", b"", _MARGINS[0], (-float(np.log1p((~is_toxic).sum())), 0.0, 0.0, 0.0)
        )

    counts = SegmentCounts(texts)
    frequent_segments = counts.frequent(~is_toxic)

    def train_dictionaries(train_mask: np.ndarray | bool) -> list[bytes]:
        toxic_mask = is_toxic & train_mask
        ordinary_mask = ~is_toxic & train_mask
        class_segments = counts.train(
            toxic_mask, ordinary_mask, dictionary_bytes
        ), counts.train(ordinary_mask, toxic_mask, dictionary_bytes)
        # Pad to equal length so that the frequent segments have the same offset and encoding cost in both dictionaries.
        return [
            frequent_segments + segments.rjust(1 + max(map(len, class_segments)), b"\n")
            for segments in class_segments
        ]

    folds = is_toxic.argsort(kind="stable").argsort() % _NUM_FOLDS
    savings, y_true = [], []
    for fold in range(_NUM_FOLDS):
        savings += compute_compression_savings(
            list(compress(texts, folds == fold)), *train_dictionaries(folds != fold)
        )
        y_true += is_toxic[folds == fold].tolist()
    sample_weights = np.where(
        y_true, toxic_prior / is_toxic.mean(), (1 - toxic_prior) / (1 - is_toxic.mean())
    )
    candidates = [
        (
            *_fit_logistic_regression(
                _extract_features(savings, margin), np.array(y_true), sample_weights
            ),
            margin,
        )
        for margin in _MARGINS
    ]
    _, weights, margin = min(candidates)
    return ToxicityModel(*train_dictionaries(True), margin, weights)


def compute_compression_savings(
    texts: Sequence[bytes], toxic_dictionary: bytes, ordinary_dictionary: bytes
) -> list[np.ndarray]:
    """Return the bytes saved by the toxic dictionary relative to the ordinary one, per window of each normalized text."""
    compress_toxic = _build_compressor(toxic_dictionary).compress
    compress_ordinary = _build_compressor(ordinary_dictionary).compress
    savings = []
    for text in texts:
        starts = range(
            0, max(len(text) - _WINDOW_BYTES + _WINDOW_STEP, 1), _WINDOW_STEP
        )
        windows = (
            text[start : start + _WINDOW_BYTES] + _ZERO_PADDING for start in starts
        )
        savings.append(
            np.array(
                [
                    len(compress_ordinary(window)) - len(compress_toxic(window))
                    for window in windows
                ]
            )
        )
    return savings


@lru_cache(maxsize=2)
def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor whose strategy and target length disable entropy coding of literals, so only matches affect size."""
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=MIN_MATCH_LENGTH,
        hash_log=18,
        window_log=18,
    )
    # Pad both ends: zstandard sizes its hash table from the dictionary and does not index the last few bytes.
    padded = content.rjust(2**17, b"\n") + b"\n" * 16
    dictionary = zstandard.ZstdCompressionDict(
        padded, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _extract_features(savings: Sequence[np.ndarray], margin: int) -> np.ndarray:
    """Build one feature row per text from its most toxic passage.

    The features are an intercept, an indicator for any toxic window, the log count of toxic windows,
    and the log ratio of the full passage length to the actual length.
    """
    features = np.zeros((len(savings), 4))
    features[:, 0] = 1
    for row, window_savings in zip(features, savings):
        if len(toxic_indices := np.flatnonzero(window_savings >= margin)):
            max_count = (
                toxic_indices.searchsorted(toxic_indices + _PASSAGE_WINDOWS)
                - np.arange(len(toxic_indices))
            ).max()
            row[1:] = (
                1,
                np.log(max_count),
                np.log(_PASSAGE_WINDOWS / min(len(window_savings), _PASSAGE_WINDOWS)),
            )
    return features


def _fit_logistic_regression(
    features: np.ndarray, y_true: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, tuple[float, ...]]:
    """Fit a weighted, L2-regularized logistic regression with Newton's method. Return the log loss and coefficients."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        y_prob = _sigmoid(features @ weights)
        hessian = (
            features.T * sample_weights * y_prob * (1 - y_prob)
        ) @ features + _L2_PENALTY * np.eye(len(weights))
        weights -= np.linalg.solve(
            hessian,
            features.T @ (sample_weights * (y_prob - y_true)) + _L2_PENALTY * weights,
        )
    loss = (
        np.logaddexp(0, np.where(y_true, -1, 1) * (features @ weights)) @ sample_weights
    )
    return float(loss), tuple(weights.tolist())


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logit))


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> list[Row]:
    """Collect a sample of each class. IDs are sampled from the labels first, so the corpus is scanned once and not shuffled."""
    ranked = labels.withColumn("rank", F.xxhash64("doc_id"))
    ordinary_labels, toxic_labels = (
        ranked.filter(F.col("toxic") == label).orderBy("rank").limit(max_rows)
        for label in (0, 1)
    )
    cumulative_bytes = F.sum(F.length("content")).over(
        Window.partitionBy("toxic").orderBy("rank")
    )
    sample = (
        select_id_and_content(documents)
        .filter(F.length("content") <= max_bytes)
        .join(F.broadcast(ordinary_labels.unionByName(toxic_labels)), "doc_id")
        .groupBy("toxic", "rank")
        .agg(F.min("content").alias("content"))
        .withColumn("bytes_so_far", cumulative_bytes)
        .filter(F.col("bytes_so_far") <= max_bytes)
    )
    return sorted(sample.collect())
