"""Exact substring deduplication: remove every repeated passage in a corpus using sharded run-length indexes.

A whole corpus is too large to index on one machine, so identical windows are co-located first:

1. Identical windows share an anchor (see ``anchors``). An anchor that occurs once indicates unique text.
2. Every other anchor is assigned a partition key (``home``) derived from one of its occurrences. Adjacent
   windows with the same key are shuffled as one piece, so a passage and its copies are co-located and rarely split.
3. The pieces for a few keys form a small, highly repetitive collection. Its run-length index provides the
   matching statistics used to find long matches.

Hashes are used only for partitioning. The index compares the actual bytes, so the result is exact.

The data per key is bounded. Duplicate texts and pieces are collapsed first. The pieces of a hot anchor,
such as a boilerplate line, differ in their surrounding text. They get no partition key and are instead
processed recursively as a separate corpus, using each whole window as its own anchor.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.llm.anchors import group_windows_by_anchor
from ringledger.llm.corpus import (
    Workspace,
    digest,
    deduplicate_contents,
    nest_input_columns,
    unnest_input_columns,
    encode_utf8,
)
from ringledger.llm.run_length_index import RunLengthIndex
from ringledger.llm.tasks import Columns, arrow_column_udf, map_batches, map_groups
from ringledger.operators.skew import skew_join_with_counts

MIN_REPEAT_BYTES = 200
HOT_ANCHOR_THRESHOLD = 256

# Each partition key identifies a section of a text. Section length and the hot anchor threshold bound the index size.
_SECTION_WINDOWS = 4096
_INDEX_BYTES = 2**18

_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_repeats(
    documents: DataFrame,
    min_length: int = MIN_REPEAT_BYTES,
    whole_characters: bool = False,
    crowded: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every byte of ``text`` covered by a substring of ``min_length`` bytes that occurs more than once.

    Adds ``removed``, the maximal ``[start, end)`` spans of those bytes, and ``kept``, the remaining bytes.
    All occurrences are removed, including overlapping ones and those within one document, but matches never
    cross document boundaries. With ``whole_characters``, spans expand to character boundaries so that
    ``kept`` is valid UTF-8. Null text is treated as empty. IDs are ignored, and duplicate rows count as
    repeated text. ``crowded`` is the hot anchor threshold and affects only performance.
    """
    if min_length < 1:
        raise ValueError("length must be positive.")

    @arrow_column_udf(documents, f"struct<removed: {_SPANS_SCHEMA}, kept: binary>")
    def remove_spans_udf(contents: pa.Array, spans: pa.Array) -> pa.Array:
        removed, kept = [], []
        for content, doc_spans in zip(contents, spans):
            merged_spans, remaining = _remove_spans(
                content.as_py(), doc_spans.as_py() or [], whole_characters
            )
            removed.append(merged_spans)
            kept.append(remaining)
        fields = [pa.array(removed, _SPANS_ARROW_TYPE), pa.array(kept, pa.binary())]
        return pa.StructArray.from_arrays(fields, ["removed", "kept"])

    nested = nest_input_columns(
        documents,
        content=encode_utf8(),
        digest=digest(encode_utf8()),
        copies=F.lit(1),
        home=F.lit(None).cast("bigint"),
    )
    with_spans = _with_repeated_spans(
        nested,
        min_length,
        [(min_length + 1) // 2, min_length],
        crowded,
        Workspace(documents.sparkSession),
    )
    cleaned = with_spans.withColumn(
        "cut", remove_spans_udf(encode_utf8("row.text"), "spans")
    )
    return unnest_input_columns(cleaned, removed="cut.removed", kept="cut.kept")


def _with_repeated_spans(
    df: DataFrame,
    min_length: int,
    anchor_lengths: Sequence[int],
    crowded: int,
    output_workspace: Workspace,
) -> DataFrame:
    """Add each row's repeated ``spans``, which may overlap. A row represents ``copies`` occurrences of its content."""
    with Workspace(df.sparkSession) as workspace:
        texts, metrics = workspace.save_and_measure(
            deduplicate_contents(
                df,
                F.least(F.sum("copies"), F.lit(2)).alias("copies"),
                F.min("home").alias("home"),
            ),
            homeless=F.count_if(F.isnull("home")),
        )
        matches = _match_in_indexes(texts.filter(F.isnotnull("home")), min_length)
        if metrics["homeless"]:
            anchor_length, *remaining_lengths = anchor_lengths
            unassigned = texts.filter(F.isnull("home"))
            pieces = _extract_candidate_pieces(
                unassigned,
                min_length,
                anchor_length,
                crowded if remaining_lengths else float("inf"),
                workspace,
            )
            offset = F.col("offset")
            parent_span = F.struct(
                (F.col("start") + offset).alias("start"),
                (F.col("end") + offset).alias("end"),
            )
            matches = matches.unionByName(
                _with_repeated_spans(
                    pieces, min_length, remaining_lengths, crowded, workspace
                )
                .select("parent", "parent_uses", offset, F.inline("spans"))
                .groupBy(
                    F.col("parent").alias("digest"), F.col("parent_uses").alias("uses")
                )
                .agg(F.collect_list(parent_span).alias("spans"))
            )
        # Strings shorter than a window have no spans, but can still be hot keys in the skew join.
        matches = matches.unionByName(
            texts.filter(
                (F.col("uses") > 1) & (F.length("content") < min_length)
            ).select("digest", "uses"),
            allowMissingColumns=True,
        )
        return skew_join_with_counts(
            df, matches, ["digest"], "uses", output_workspace, "left"
        )


def _extract_candidate_pieces(
    texts: DataFrame,
    min_length: int,
    anchor_length: int,
    crowded: float,
    output_workspace: Workspace,
) -> DataFrame:
    """Extract and save the pieces of text whose anchors repeat. Each window belongs to at most one piece."""

    def find_anchor_runs(batch: pa.RecordBatch) -> Columns:
        row_indices, *run_columns, has_local_repeat = group_windows_by_anchor(
            batch["content"].to_pylist(), min_length, anchor_length
        )
        return (
            batch["node"].take(row_indices),
            batch["copies"].to_numpy()[row_indices] + has_local_repeat,
            *run_columns,
        )

    def extract_pieces(batch: pa.RecordBatch) -> Columns:
        row_indices = batch["stretches"].value_parent_indices().to_numpy()
        starts, window_counts, partition_keys = batch["stretches"].flatten().flatten()
        starts, stops = starts.to_numpy(), starts.to_numpy() + window_counts.to_numpy()
        same_key = (np.diff(partition_keys.fill_null(0).to_numpy()) == 0) & np.asarray(
            partition_keys.is_valid()
        )[1:]
        extends_previous = (
            same_key
            & (row_indices[1:] == row_indices[:-1])
            & (starts[1:] == stops[:-1])
        )
        boundaries = np.flatnonzero(np.concatenate([[True], ~extends_previous, [True]]))
        first_runs = boundaries[:-1]
        ends = stops[boundaries[1:] - 1] + (min_length - 1)
        contents = batch["content"].to_pylist()
        piece_contents = [
            contents[i][start:end]
            for i, start, end in zip(row_indices[first_runs], starts[first_runs], ends)
        ]
        parents = batch.select(["digest", "uses", "copies"]).take(
            row_indices[first_runs]
        )
        return (
            *parents.columns,
            starts[first_runs],
            partition_keys.take(first_runs),
            piece_contents,
        )

    with Workspace(texts.sparkSession) as workspace:
        schema = (
            "node bigint, copies bigint, first bigint, windows bigint, anchor bigint"
        )
        anchor_runs = workspace.save(
            map_batches(
                texts.select("node", "copies", "content"), find_anchor_runs, schema
            )
        )
        section_key = F.xxhash64("node", F.floor(F.col("first") / _SECTION_WINDOWS))
        repeated_anchors = (
            anchor_runs.groupBy("anchor")
            .agg(
                F.count("*").alias("uses"),
                F.sum("copies").alias("copies"),
                F.min(section_key).alias("home"),
            )
            .filter(F.col("copies") > 1)
            .select(
                "anchor",
                "uses",
                F.when(F.col("uses") <= crowded, F.col("home")).alias("home"),
            )
        )
        candidates = (
            skew_join_with_counts(
                anchor_runs, repeated_anchors, ["anchor"], "uses", workspace
            )
            .groupBy("node")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("first", "windows", "home"))
                ).alias("stretches")
            )
        )
        schema = "parent binary, parent_uses bigint, copies bigint, offset bigint, home bigint, content binary"
        pieces = map_batches(texts.join(candidates, "node"), extract_pieces, schema)
        return output_workspace.save(
            pieces.withColumn("digest", digest(F.col("content")))
        )


def _match_in_indexes(pieces: DataFrame, min_length: int) -> DataFrame:
    """Find repeated spans by indexing a few partition keys at a time. Two copies of a piece suffice to detect a repeat."""

    def find_matches(batch: pa.RecordBatch, _: list[slice]) -> Columns:
        contents = batch["content"].to_pylist()
        duplicates = [
            contents[i] for i in np.flatnonzero(batch["copies"].to_numpy() > 1)
        ]
        piece_indices, starts, ends = RunLengthIndex(
            contents + duplicates
        ).long_matches(min_length)
        offsets = piece_indices.searchsorted(np.arange(len(contents) + 1))
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        return (
            batch["digest"],
            batch["uses"],
            pa.ListArray.from_arrays(offsets, spans[: offsets[-1]]),
        )

    return map_groups(
        pieces.drop("node"),
        ["home"],
        find_matches,
        f"digest binary, uses bigint, spans {_SPANS_SCHEMA}",
        _INDEX_BYTES,
    )


def _remove_spans(
    content: bytes, spans: list[dict], whole_characters: bool
) -> tuple[list[tuple[int, int]], bytes]:
    """Merge overlapping or adjacent spans. Return the merged spans and the content with them removed."""

    def splits_character(offset: int) -> bool:
        return (
            whole_characters
            and 0 < offset < len(content)
            and content[offset] & 0xC0 == 0x80
        )

    merged: list[tuple[int, int]] = []
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        while splits_character(start):
            start -= 1
        while splits_character(end):
            end += 1
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    boundaries = [0, *(boundary for span in merged for boundary in span), len(content)]
    return merged, b"".join(
        content[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
