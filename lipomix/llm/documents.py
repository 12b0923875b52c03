"""Schema conventions and shared helpers for document tables.

A document has a ``doc_id`` and a ``text``; other columns are ignored or passed through, regardless
of their names. Null text is treated as empty, and text is never truncated. Empty input produces
empty output.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    expr,
    inline,
    length,
    lit,
    make_valid_utf8,
    max_by,
    sort_array,
    struct,
    to_json,
    when,
)

from lipomix.llm.staging import share
from lipomix.sources.tables import table_path

# The Bloom filter uses 32 bits per id, capped at this many 64-bit words (16 MB).
MAX_FILTER_WORDS = 1 << 21


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Keep the row with the greatest ``order_by`` value per ``key``, plus all rows with a null key.

    The key column is checked for duplicates first, so full rows are not shuffled if there are none.
    """
    keyed = df.filter(col(key).isNotNull())
    if keyed.groupBy(key).count().filter("count > 1").isEmpty():
        return df
    row = struct("*")
    ranked = keyed.select(
        key, row.alias("row"), struct(order_by, to_json(row)).alias("rank")
    )
    deduplicated = (
        ranked.groupBy(key).agg(max_by("row", "rank").alias("row")).select("row.*")
    )
    return deduplicated.union(df.filter(col(key).isNull()))


def get_texts_by_id(docs: DataFrame) -> DataFrame:
    """Return one ``text`` per non-null ``doc_id``, for operators that compare documents."""
    texts = docs.filter("doc_id IS NOT NULL").select(col("doc_id").cast("long"), "text")
    return deduplicate_by_key(texts).withColumn("text", sanitize_text())


def with_texts(subset: DataFrame, texts: DataFrame) -> DataFrame:
    """Join ``texts`` to a subset of documents, shuffling very few unmatched texts.

    A size-capped Bloom filter drops unmatched texts during the scan. ``subset`` grows with the
    corpus, so it is never broadcast.
    """
    n_words = min(subset.count() // 2 + 1, MAX_FILTER_WORDS)
    bit = f"pmod(xxhash64(bigint(doc_id)), {64 * n_words})"
    words_df = subset.groupBy(expr(f"{bit} DIV 64")).agg(
        expr(f"bit_or(1L << int({bit} % 64))")
    )
    word_indices, words = (column.to_numpy() for column in words_df.toArrow().columns)
    bitmap = np.zeros(n_words, np.int64)
    bitmap[word_indices] = words
    broadcast_bitmap = share(subset.sparkSession, bitmap)

    @arrow_udf("boolean")
    def might_contain(bit_indices: pa.Array) -> pa.Array:
        word_idx, bit_offset = np.divmod(bit_indices.to_numpy(), 64)
        return pa.array(broadcast_bitmap.value[word_idx] >> bit_offset & 1 == 1)

    return texts.filter(might_contain(expr(bit))).join(subset.hint("merge"), "doc_id")


def rewrite_texts(
    docs: DataFrame, spans: DataFrame, rewrite: Callable[[Column, Column], Column]
) -> DataFrame:
    """Replace the text of each document that has ``spans`` with ``rewrite(text, spans)``.

    ``spans`` has columns ``doc_id``, ``start`` and ``stop``; ``rewrite`` receives each document's
    spans as a sorted array. ``n_chars``, if present, is recomputed from the new text. All other
    rows and columns are unchanged.
    """
    spans_by_doc = spans.groupBy("doc_id").agg(
        sort_array(collect_set(struct("start", "stop"))).alias("spans")
    )
    has_spans = col("spans").isNotNull()
    rewritten = (
        docs.select("doc_id", struct("*").alias("row"))
        .join(spans_by_doc.hint("merge"), "doc_id", "left")
        .withColumn(
            "text",
            rewrite(sanitize_text(when(has_spans, col("row.text"))), col("spans")),
        )
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return rewritten.select(inline(array(when(has_spans, row).otherwise(col("row")))))
