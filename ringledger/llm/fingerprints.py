"""Merkle tree fingerprints: equal roots identify identical texts, and differing subtrees locate edits.

Each tree has three levels below the root: sections, paragraphs (lines) and sentences. A section ends at
a blank line or at a boundary determined by the paragraph hash (content-defined chunking). Boundaries do
not depend on offsets, so an insertion affects only nearby subtrees. Sentence-level leaves keep a single
edit from marking the whole paragraph as changed.
"""

import re
from collections import Counter
from collections.abc import Sequence
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from ringledger.llm.corpus import select_id_and_content, encode_utf8
from ringledger.llm.tasks import Columns, map_batches

_PARAGRAPH_PATTERN = re.compile(r"[^\n]*\n(?:[ \t\r]*+\n)*+|[^\n]+")
# Cap sentences at twenty words so that text without sentence punctuation still produces multiple leaves.
_SENTENCE_PATTERN = re.compile(r"(?!\Z)(?:[^.!?。 ]*+ ){0,19}+[^.!?。 ]*+[.!?。]*+\s*+")
_PARAGRAPHS_PER_SECTION = 8
_DIGEST_BYTES = 16

_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
_COMPARISON_SCHEMA = f"struct<fingerprint: string, likeness: double, removed: {_SPANS_SCHEMA}, added: {_SPANS_SCHEMA}>"
_NODE_FIELDS = "digest: binary, start: bigint, end: bigint"
_SECTIONS_SCHEMA = (
    f"array<struct<{_NODE_FIELDS}, paragraphs: array<struct<{_NODE_FIELDS}>>>>"
)


class Node(NamedTuple):
    """A Merkle tree node: the hash of a text span, its code point range ``[start, end)`` and its children."""

    digest: bytes
    start: int
    end: int
    children: Sequence["Node"] = ()


def fingerprint(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, the hex-encoded root hash as ``fingerprint``, and the ``sections`` with their paragraphs.

    Null text has the same fingerprint as empty text, and no sections. Returns one row per input row.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        roots = _build_trees(batch["content"])
        sections = [
            [
                (*section[:3], [paragraph[:3] for paragraph in section.children])
                for section in root.children
            ]
            for root in roots
        ]
        return batch["doc_id"], [root.digest.hex() for root in roots], sections

    schema = f"doc_id bigint, fingerprint string, sections {_SECTIONS_SCHEMA}"
    return map_batches(select_id_and_content(documents), fingerprint_batch, schema)


def compare_versions(
    df: DataFrame,
    version_cols: Sequence[str],
    passthrough_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Diff each row's ``text`` against the texts in ``version_cols``, treating nulls as empty strings.

    Returns ``passthrough_cols``, the text's ``fingerprint``, and one struct named after each version column.
    Each struct contains the version's ``fingerprint``, the spans ``removed`` from the text, the spans ``added``
    in the version, and ``likeness``, the fraction of both texts outside those spans. Identical texts, including
    empty ones, have a ``likeness`` of 1. Moved content changes the fingerprint but is not reported as removed
    or added.
    """

    def compare_batch(batch: pa.RecordBatch) -> Columns:
        base_trees, *version_trees = map(
            _build_trees, batch.columns[len(passthrough_cols) :]
        )
        comparisons = [
            [_compare_trees(*pair) for pair in zip(base_trees, trees)]
            for trees in version_trees
        ]
        return (
            *batch.columns[: len(passthrough_cols)],
            [root.digest.hex() for root in base_trees],
            *comparisons,
        )

    text_cols = [
        encode_utf8(name).alias(f"text_{i}")
        for i, name in enumerate(["text", *version_cols])
    ]
    fields = [
        f"`{name}` {dtype}" for name, dtype in df.select(*passthrough_cols).dtypes
    ]
    fields += [
        "fingerprint string",
        *(f"`{name}` {_COMPARISON_SCHEMA}" for name in version_cols),
    ]
    return map_batches(
        df.select(*passthrough_cols, *text_cols), compare_batch, ", ".join(fields)
    )


def build_merkle_tree(text: str) -> Node:
    """Build a Merkle tree whose leaves cover every character of ``text``, including whitespace."""
    sections, paragraphs, offset = [], [], 0
    for paragraph in _PARAGRAPH_PATTERN.findall(text):
        sentences = [
            Node(
                _hash(sentence.encode(), b"leaf"),
                offset,
                offset := offset + len(sentence),
            )
            for sentence in _SENTENCE_PATTERN.findall(paragraph)
        ]
        paragraphs.append(_build_parent(sentences))
        if (
            offset == len(text)
            or paragraph.count("\n") > 1
            or paragraphs[-1].digest[0] % _PARAGRAPHS_PER_SECTION == 0
        ):
            sections.append(_build_parent(paragraphs))
            paragraphs = []
    return _build_parent(sections)


def diff_leaves(old_root: Node, new_root: Node) -> tuple[list[Node], list[Node]]:
    """Return the removed and added sentence nodes, skipping subtrees with matching hashes."""
    old_nodes, new_nodes = [old_root], [new_root]
    for _ in ("sections", "paragraphs", "sentences"):
        old_nodes, new_nodes = (
            [
                child
                for node in _find_unmatched_nodes(nodes, other_nodes)
                for child in node.children
            ]
            for nodes, other_nodes in ((old_nodes, new_nodes), (new_nodes, old_nodes))
        )
    return _find_unmatched_nodes(old_nodes, new_nodes), _find_unmatched_nodes(
        new_nodes, old_nodes
    )


def _build_trees(contents: pa.Array) -> list[Node]:
    return [
        build_merkle_tree(content.decode(errors="replace"))
        for content in contents.to_pylist()
    ]


def _hash(content: bytes, node_type: bytes) -> bytes:
    return blake2b(content, digest_size=_DIGEST_BYTES, person=node_type).digest()


def _build_parent(children: list[Node]) -> Node:
    start, end = (children[0].start, children[-1].end) if children else (0, 0)
    return Node(
        _hash(b"".join([child.digest for child in children]), b"branch"),
        start,
        end,
        children,
    )


def _find_unmatched_nodes(nodes: list[Node], other_nodes: list[Node]) -> list[Node]:
    """Return the multiset difference ``nodes - other_nodes`` by digest, matching earlier nodes first."""
    remaining_counts = Counter([node.digest for node in other_nodes])
    unmatched = []
    for node in nodes:
        if remaining_counts.get(node.digest):
            remaining_counts[node.digest] -= 1
        else:
            unmatched.append(node)
    return unmatched


def _compare_trees(old_root: Node, new_root: Node) -> tuple:
    removed, added = map(_leaves_to_spans, diff_leaves(old_root, new_root))
    changed_chars = sum(end - start for start, end in removed + added)
    return (
        new_root.digest.hex(),
        1 - changed_chars / max(old_root.end + new_root.end, 1),
        removed,
        added,
    )


def _leaves_to_spans(leaves: list[Node]) -> list[tuple[int, int]]:
    spans = []
    for leaf in leaves:
        start = spans.pop()[0] if spans and spans[-1][1] == leaf.start else leaf.start
        spans.append((start, leaf.end))
    return spans
