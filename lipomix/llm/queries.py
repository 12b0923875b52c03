"""Queries that run the corpus operators on a folder of tables, reducing large outputs to digests.

Tokenizer files are read from the folder set in the TOKENIZER_DIR environment variable.
"""

import hashlib
import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    sha1,
    sha2,
    size,
    trim,
)

from lipomix.llm import (
    alignment,
    bpe,
    quantization,
    sharding,
    substrings,
    toxicity,
    warc,
)
from lipomix.llm.documents import read_corpus_table, sanitize_text
from lipomix.llm.extraction import extract_main_text
from lipomix.llm.fingerprints import edit_components
from lipomix.llm.hamming_search import HammingIndex
from lipomix.llm.jaccard import jaccard_components
from lipomix.llm.packing import pack_documents
from lipomix.llm.secret_examples import train_baseline_filter
from lipomix.llm.secret_scan import find_candidates
from lipomix.llm.staging import stage
from lipomix.llm.vocabularies import read_vocabulary
from lipomix.operators.joins import lookup
from lipomix.sources.scratch import create_scratch_folder

BYTE_RANKS = "byte_bpe_50k.tiktoken"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
N_SHARDS = 16


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return a predicate for the third of document ids that are held out from training."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the labelled documents, excluding the held-out split."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name).filter(~is_held_out())
        for name in ("documents", "labels")
    )
    return toxicity.fit_toxicity(docs, labels)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text; return the token count and digests of the ids and decoded text."""

    @arrow_udf("string")
    def hash_token_ids(rows: pa.Array) -> pa.Array:
        packed = (row.values.to_numpy().astype("<u4") for row in rows)
        return pa.array(
            [hashlib.sha256(ids).hexdigest() for ids in packed], pa.string()
        )

    ranks = bpe.read_ranks(tokenizer_file(BYTE_RANKS))
    encoded = bpe.encode(read_corpus_table(spark, data_dir, "documents"), ranks)
    return bpe.decode(encoded, ranks).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        hash_token_ids("ids").alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose 3-word shingle sets have a Jaccard similarity of at least 0.9."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return jaccard_components(docs, shingle_words=3, threshold=0.9, count_links=True)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot in 16 contiguous shards of nearly equal byte size."""
    doc_metadata = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.document_size_bytes().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
    )
    return sharding.assign_shards(doc_metadata, N_SHARDS, col("size")).selectExpr(
        *doc_metadata.columns,
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of duplicated 35-word windows.

    Returns the original and removed word counts and a digest of the remaining text.
    """

    def normalize_whitespace(text: Column) -> Column:
        return trim(regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))

    def count_words(text: Column) -> Column:
        n_spaces = octet_length(text) - octet_length(replace(text, lit(" ")))
        return (n_spaces + (text != "").cast("int")).cast("long")

    docs = read_corpus_table(spark, data_dir, "documents")
    normalized = docs.select(
        "doc_id", normalize_whitespace(sanitize_text()).alias("text")
    )
    normalized = normalized.withColumn("n_words", count_words(col("text")))
    remaining_text = trim("text")
    return substrings.remove_passages(
        normalized, substrings.repeated_passages(docs)
    ).select(
        "doc_id",
        "n_words",
        (col("n_words") - count_words(remaining_text)).alias("n_removed"),
        sha2(remaining_text, 256).alias("kept_sha256"),
    )


def edit_distance_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document and cluster texts with a relative edit distance of at most 10%."""
    groups = edit_components(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(F.hex("fingerprint")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest other embeddings for each embedding whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return HammingIndex.build(embeddings, k=20).search(
        embeddings.filter("vec_id % 20 = 0"), k=20
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's position and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = pack_documents(docs, tokenizer_file(WORD_TOKENIZER), END_OF_DOCUMENT)
    crc = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify candidate credentials with the forest model. Values are returned only as digests."""
    candidates = stage(find_candidates(read_corpus_table(spark, data_dir, "documents")))
    predictions = train_baseline_filter(spark, tokenizer_file(WORD_TOKENIZER)).judge(
        candidates
    )
    digest = sha2("value", 256).alias("value_sha256")
    return predictions.select(
        "doc_id", "start", "stop", "kind", digest, "probability", "is_secret"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC, read them back via the index, and return payload sizes and digests."""
    folder = create_scratch_folder(spark, "warc")
    index = warc.write_archives(read_corpus_table(spark, data_dir, "pages"), folder)
    record_metadata = warc.read_records(index, folder).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )
    return warc.resolve_revisits(record_metadata, ["payload_bytes", "payload_digest"])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained without the held-out labels."""
    scored = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        is_held_out().alias("held_out"),
        toxicity_model(spark, data_dir).score().alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= toxicity.THRESHOLD).cast("int")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, located by consensus among pages from the same host."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's 8-byte code, error, total error for its label and codebook digest."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    quantizer, codes = quantization.compress(embeddings, carried=["label"])
    components = ",".join(map(str, quantizer.codebooks.ravel()))
    codes = stage(codes)
    label_errors = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    return lookup(
        codes, label_errors, "label", spread_by="vec_id", match_nulls=True
    ).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        sha2(lit(components), 256).alias("codebooks_sha256"),
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each text's byte-level and SentencePiece tokens and score the links by frequency."""

    def hash_groups(alignments: alignment.Alignments) -> pa.Array:
        serialized_groups = alignments.spelled_groups().to_pylist()
        return pa.array(
            [
                hashlib.sha256(text).hexdigest() if text else ""
                for text in serialized_groups
            ]
        )

    byte_vocab, piece_vocab = (
        read_vocabulary(tokenizer_file(name))
        for name in (BYTE_TOKENIZER, PIECE_TOKENIZER)
    )
    aligned = alignment.align_tokens(
        read_corpus_table(spark, data_dir, "documents"), byte_vocab, piece_vocab
    )
    with_digests = aligned.withColumn(
        "groups_sha256", alignment.per_document_column(hash_groups, "string")
    )
    return alignment.with_link_scores(
        with_digests, alignment.link_counts(aligned)
    ).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )
