"""Detect license notices with a positional inverted index of rare words, using only DataFrame functions.

Each template is indexed by its required words with the highest inverse document frequency (IDF), along with
their offsets. Each occurrence of an indexed word votes for the template start position it implies. A position
with at least two votes is a candidate, and it is a match if all of the template's key phrases align there.
"""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.llm.corpus import nest_input_columns, unnest_input_columns

# Every non-alphanumeric ASCII character is a word delimiter. Assumes A-Z are already lowercased.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_POSTINGS_PER_TEMPLATE = 3


@dataclass(frozen=True)
class LicenseTemplate:
    """A lowercase license notice. Key phrases in braces are required; other words only add to the score."""

    label: str
    text: str

    @property
    def words(self) -> list[str]:
        """All words in the template, in order."""
        return re.findall(_WORD_PATTERN, self.text)

    @property
    def key_offsets(self) -> list[int]:
        """The offsets of the required words."""
        parts = re.split("[{}]", self.text)
        key_flags = [
            index % 2
            for index, part in enumerate(parts)
            for _ in re.findall(_WORD_PATTERN, part)
        ]
        return [offset for offset, is_key in enumerate(key_flags) if is_key]


# Phrases that identify a license regardless of context.
BASE_PHRASES = (
    LicenseTemplate("cc-by", "{cc by}"),
    LicenseTemplate("gpl", "{general public license}"),
    LicenseTemplate("reserved", "{all rights reserved}"),
)

# Standard wording of common license notices.
NOTICES = (
    LicenseTemplate(
        "agpl", "under the terms of the gnu {affero general public license}"
    ),
    LicenseTemplate("apache-2.0", "licensed under the {apache license, version 2.0}"),
    LicenseTemplate(
        "bsd",
        "{redistribution and use in source and binary forms}, with or without modification",
    ),
    LicenseTemplate("cc-by", "licensed under a {creative commons attribution}"),
    LicenseTemplate("cc-by-nc", "licensed under {cc by-nc}"),
    LicenseTemplate("cc-by-nd", "licensed under {cc by-nd}"),
    LicenseTemplate("cc-by-sa", "licensed under {cc by-sa}"),
    LicenseTemplate("cc0", "{cc0 1.0} universal"),
    LicenseTemplate(
        "gpl-2.0", "licensed under the gnu {general public license, version 2}"
    ),
    LicenseTemplate(
        "gpl-3.0", "licensed under the gnu {general public license, version 3}"
    ),
    LicenseTemplate(
        "isc",
        "{permission to use, copy, modify, and/or distribute} this software for any purpose",
    ),
    LicenseTemplate(
        "lgpl", "under the terms of the gnu {lesser general public license}"
    ),
    LicenseTemplate("mit", "released under the {mit license}"),
    LicenseTemplate(
        "mit",
        "permission is {hereby granted, free of charge}, to any person {obtaining a copy}",
    ),
    LicenseTemplate(
        "mpl-2.0", "subject to the terms of the {mozilla public license}, v. {2.0}"
    ),
    LicenseTemplate(
        "unlicense",
        "this is {free and unencumbered software} released into the {public domain}",
    ),
)


def scan_licenses(
    documents: DataFrame,
    notices: Sequence[LicenseTemplate] = NOTICES,
    phrases: Sequence[LicenseTemplate] = BASE_PHRASES,
) -> DataFrame:
    """Add ``n_words`` and ``matches``, an array of every phrase or notice occurrence in ``text``.

    Each match has ``start`` (zero-based word position of its first key phrase), ``label``, ``is_base`` (whether
    it comes from ``phrases``) and ``score`` (the matched fraction of the template's IDF weight). Null or empty
    text has no words and no matches. The corpus is read twice, for the IDF and for the scan, and is never
    shuffled. IDF ties are broken in favor of the earlier word, which affects performance only.
    """
    templates = [*phrases, *notices]
    if not templates or any(len(template.key_offsets) < 2 for template in templates):
        raise ValueError(
            "Pass at least one template, each with at least two mandatory words."
        )
    idf = inverse_document_frequencies(
        documents, sorted({word for template in templates for word in template.words})
    )
    postings = _build_inverted_index(templates, idf)
    template_entries = F.array(
        *[
            _build_template_entry(template, template_id < len(phrases), idf)
            for template_id, template in enumerate(templates)
        ]
    )

    # Each step is a separate column referenced twice, which stops Spark from recomputing it inside a lambda.
    words, votes = F.col("words"), F.col("votes")
    scanned = nest_input_columns(documents, words=split_words("text")).withColumn(
        "votes", _lookup_postings(words, postings)
    )
    candidates = F.array_distinct(
        F.filter(votes, lambda vote, i: vote == F.get(votes, i + 1))
    )
    matches = F.transform(
        candidates,
        lambda vote: _verify_match(
            words, template_entries[vote["template"]], vote["start"]
        ),
    )
    return unnest_input_columns(
        scanned,
        n_words=F.size(words).cast("bigint"),
        matches=F.sort_array(F.array_compact(matches)),
    )


def split_words(text_col: str) -> Column:
    """Split a text column into words, with A-Z lowercased."""
    lowercased = F.translate(
        F.coalesce(text_col, F.lit("")), _UPPER_CASE, _UPPER_CASE.lower()
    )
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)


def inverse_document_frequencies(
    documents: DataFrame, vocabulary: Sequence[str]
) -> dict[str, float]:
    """Compute the smoothed IDF of each vocabulary word over all documents. Values are always at least 1."""
    # The empty string is never a word, so it serves as a sentinel for counting documents.
    doc_terms = F.array_append(
        F.array_intersect(split_words("text"), F.lit(list(vocabulary))), ""
    )
    counts = dict(
        documents.select(F.explode_outer(doc_terms).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: 1 + log((1 + counts.get("", 0)) / (1 + counts.get(word, 0)))
        for word in vocabulary
    }


def _build_inverted_index(
    templates: Sequence[LicenseTemplate], idf: Mapping[str, float]
) -> dict[str, list[Column]]:
    """Index each template by its rarest required words, which every match must contain."""
    postings = defaultdict(list)
    for template_id, template in enumerate(templates):
        words = template.words
        for offset in sorted(template.key_offsets, key=lambda pos: -idf[words[pos]])[
            :_POSTINGS_PER_TEMPLATE
        ]:
            postings[words[offset]].append(
                _literal_struct(template=template_id, offset=offset)
            )
    return postings


def _lookup_postings(words: Column, postings: Mapping[str, list[Column]]) -> Column:
    """Return a (start, template) vote per posting of each indexed word, sorted so that equal votes are adjacent."""
    index = F.map_from_arrays(
        F.lit(list(postings)),
        F.array(*[F.array(*posting_list) for posting_list in postings.values()]),
    )
    hits = F.array_compact(
        F.transform(words, lambda word, pos: F.when(word.isin(*postings), pos))
    )

    def build_votes(pos: Column) -> Column:
        return F.transform(
            index[words[pos]],
            lambda posting: F.struct(
                (pos - posting["offset"]).alias("start"),
                posting["template"].alias("template"),
            ),
        )

    return F.sort_array(F.flatten(F.transform(hits, build_votes)))


def _build_template_entry(
    template: LicenseTemplate, is_base: bool, idf: Mapping[str, float]
) -> Column:
    total_idf = sum(idf[word] for word in template.words)
    key_offsets = template.key_offsets
    terms = [
        _literal_struct(
            offset=offset,
            word=word,
            is_key=offset in key_offsets,
            weight=idf[word] / total_idf,
        )
        for offset, word in enumerate(template.words)
    ]
    return _literal_struct(
        label=template.label,
        is_base=is_base,
        first_key=key_offsets[0],
        terms=F.array(*terms),
    )


def _verify_match(words: Column, entry: Column, start: Column) -> Column:
    """Return the template's match at ``start``, or null if a required word is not at its expected offset."""
    missing_terms = F.filter(
        entry["terms"],
        lambda term: ~F.get(words, start + term["offset"]).eqNullSafe(term["word"]),
    )
    match = F.struct(
        (start + entry["first_key"]).cast("bigint").alias("start"),
        entry["label"].alias("label"),
        entry["is_base"].alias("is_base"),
        F.aggregate(
            missing_terms, F.lit(1.0), lambda score, term: score - term["weight"]
        ).alias("score"),
    )
    return F.when(~F.exists(missing_terms, lambda term: term["is_key"]), match)


def _literal_struct(**fields: object) -> Column:
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])
