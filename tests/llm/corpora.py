"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

from lipomix.sources.tables import create_local_table

# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = "row spans start stop size key part shard label cell ids count family digest".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One",
    "two words",
    "two\n\nwords ",
    "ÄÖÜ äöü joined too \x1c\x00 ΟΔΟΣ İstanbul",
    "emoji 👩‍🔬🧪 and 中文字符 é isn't 1234567 <|endoftext|>",
    "a" * 3000,
    "ha " * 400,
]


def generate_text(n_words: int, seed: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(_make_word(rng.randrange(vocabulary)) for _ in range(n_words))


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = _make_word(rng.randrange(10**6, 10**7))
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(spark: SparkSession, texts, n_partitions: int = 3) -> DataFrame:
    """Build a DataFrame from texts or (id, text) pairs, adding the ``CONFLICTING_COLUMNS``."""
    documents = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    rows = [
        (i, text, None, text and len(text) or 0, *CONFLICTING_COLUMNS)
        for i, text in documents
    ]
    extra_fields = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    schema = f"doc_id long, text string, source string, n_chars long, {extra_fields}"
    return create_local_table(spark, rows, schema).repartition(n_partitions)


def find_connected_components(ids, edges) -> dict[int, int]:
    component_ids = {doc_id: doc_id for doc_id in ids}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def _make_word(number: int) -> str:
    syllables = "ka lo mi nu pe ra si to vu ze".split()
    return "".join(syllables[int(digit)] for digit in str(number))
