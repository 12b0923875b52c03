"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except packing preserve the document schema. Null and empty texts pass through and are
packed as an end-of-document token. Near-duplicate removal collapses rows with the same ``doc_id``
and keeps the lowest id in each duplicate group; rows with a null id are kept without comparison.
Texts are never truncated, extra columns pass through regardless of name, and empty input produces
empty output. Score and similarity thresholds are inclusive.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lipomix.llm.documents import read_corpus_table
from lipomix.llm.jaccard import drop_near_duplicates
from lipomix.llm.packing import pack_documents
from lipomix.llm.queries import (
    END_OF_DOCUMENT,
    WORD_TOKENIZER,
    tokenizer_file,
    toxicity_model,
)
from lipomix.llm.secret_examples import train_baseline_filter
from lipomix.llm.secret_scan import NAMED_SECRET_PATTERN, redact_secrets
from lipomix.llm.staging import run_staged_steps, run_resumable_steps
from lipomix.llm.substrings import remove_duplicate_substrings
from lipomix.llm.toxicity import drop_toxic
from lipomix.session import get_session


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose 5-word shingles have a Jaccard similarity of at least 0.8."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 35-word span that occurs more than once.

    If a span ends with the name of a credential whose value is kept, the name is also kept,
    because the secret scan needs it to detect the value.
    """
    return remove_duplicate_substrings(docs, keep_whole=NAMED_SECRET_PATTERN)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker."""
    return redact_secrets(
        docs, train_baseline_filter(spark, tokenizer_file(WORD_TOKENIZER))
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack the chunks into 4096-token sequences, grouping related texts."""
    return pack_documents(docs, tokenizer_file(WORD_TOKENIZER), END_OF_DOCUMENT)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("jaccard_join", without_near_copies),
    ("substring_dedup", without_repeated_passages),
    ("secret_scan", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, staging intermediate results as Parquet."""
    steps = [partial(stage_fn, spark, sf_dir=sf_dir) for _, stage_fn in STAGES]
    return run_staged_steps(read_corpus_table(spark, sf_dir, "documents"), steps)


def build(spark: SparkSession, sf_dir: str, out_dir: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage to ``out_dir`` so that a rerun can resume."""
    steps = [
        (name, partial(stage_fn, spark, sf_dir=sf_dir)) for name, stage_fn in STAGES
    ]
    return run_resumable_steps(
        read_corpus_table(spark, sf_dir, "documents"), steps, out_dir
    )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it for training."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="folder for the stages' results; a rerun resumes there"
    )
    args = parser.parse_args()
    packed_df = build(get_session(), args.tables, args.output)
    packed_df.selectExpr(
        "count_if(start = 0) AS documents",
        "count_if(offset = 0) AS sequences",
        "sum(length) AS tokens",
    ).show()


if __name__ == "__main__":
    main()
