"""Small synthetic test corpora, with text generated from random syllables."""

import random

_SYLLABLES = "ba ko ri tu ne sha mo li ve qu zen dor pi ä é ñu".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "a",
    "It's  two  spaces,\n\n\nand we'll   see   \x1c\x85 12345 67.8",
    "ΣΊΣΥΦΟΣ İstanbul é ́ K 漢字。かな 🙂👩‍👩‍👧 𝐀𝟗 \U000323b0x \x00",
    "one<|endoftext|>two <|endoftext|> <|startoftext|><|ENDOFTEXT|> <|endoftext",
]


def words(word_count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(word_count)
    ]


def generate_text(word_count: int, seed: object) -> str:
    return " ".join(words(word_count, seed))


def apply_random_edits(text: str, edit_count: int, seed: object) -> str:
    rng = random.Random(str(seed))
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), min(edit_count, len(tokens))):
        tokens[index] = f"x{rng.randrange(10**6)}"
    return " ".join(tokens)


def documents(spark, texts):
    """Build a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return build_keyed_documents_df(spark, list(enumerate(texts)))


def build_keyed_documents_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, text string")


def collect_sorted_by_id(df, key="doc_id"):
    return sorted(df.collect(), key=lambda row: (row[key] is not None, row[key] or 0))


def find_connected_components(node_count, edges):
    """Return the smallest node ID in each node's connected component."""
    component_ids = list(range(node_count))
    for src, dst in edges:
        min_id, max_id = sorted((component_ids[src], component_ids[dst]))
        if min_id != max_id:
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return component_ids
