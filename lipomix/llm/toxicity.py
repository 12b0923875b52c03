"""Toxicity classifier using character n-grams, which are robust to inflection and misspelling.

Each feature is an n-gram's log-scaled term frequency times its naive Bayes log-count ratio between
toxic and non-toxic texts. Logistic regression is fitted on these features (Wang and Manning, 2012).
"""

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, exp, log, zeroifnull

from lipomix.functions.vectors import sparse_vector
from lipomix.llm.arrays import (
    code_points,
    list_array,
    lengths_to_offsets,
    split_batches,
    split_words,
    window_hashes,
    word_hashes,
)
from lipomix.llm.documents import get_texts_by_id, sanitize_text, with_texts
from lipomix.llm.staging import stage
from lipomix.sources import files
from lipomix.sources.scratch import scratch_scope
from lipomix.sources.stored import VersionedFolder

NGRAM_LENGTHS = (3, 4, 5)
HASH_BITS = 22
MAX_FEATURES = 50_000
THRESHOLD = 0.7
BATCH_BYTES = 1 << 20
# Additive smoothing pseudocount per n-gram, split between the classes in proportion to their sizes.
SMOOTHING = 2.0
# Soft cap on the L2 norm of a feature vector. It makes a single insult count nearly as much as many
# and prevents very long texts from accumulating weak signals into a high score.
FULL_LENGTH = 5.5

# Odd multipliers for the rolling hash and for distributing its values across the hash slots.
_ROLL = np.uint32(0x9E3779B1)
_SPREAD = np.uint32(0x85EBCA6B)
_MODEL_FILE = "toxicity.json"


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Fitted classifier: the selected n-gram hash slots with their log-count ratios and weights."""

    slots: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ToxicityModel":
        """Load the latest model version from ``folder``."""
        version = VersionedFolder(spark, folder).latest()
        params = json.loads(files.read_text(spark, f"{version}/{_MODEL_FILE}"))
        ratios = np.array(params["ratios"])
        weights = np.array(params["weights"])
        return cls(
            np.array(params["slots"], np.int64), ratios, weights, params["intercept"]
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model as a new version in ``folder``, retaining earlier versions."""
        content = json.dumps(asdict(self), default=np.ndarray.tolist)
        with VersionedFolder(spark, folder).publish() as version:
            files.write_text(spark, f"{version}/{_MODEL_FILE}", content)

    def score(self, text: Column | str = "text") -> Column:
        """Return the full text's toxicity probability. Null and empty texts get the base rate."""
        slots = self.slots
        ratios = self.ratios
        weights = self.weights

        @arrow_udf("double")
        def weighted_sum(texts: pa.Array) -> pa.Array:
            features = _extract_features(texts, slots, ratios)
            return pa.array(
                [(weights[idx] * vals).sum() for idx, vals in features], pa.float64()
            )

        return 1 / (1 + exp(-weighted_sum(sanitize_text(text)) - self.intercept))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_features: int | None = MAX_FEATURES,
    penalty: float = 0.3,
) -> ToxicityModel:
    """Fit a model on all documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Features come from the text only. Sample weights sum to 1 within each near-duplicate cluster, so
    the model does not overfit to the wording of a large cluster. Only n-grams significantly
    associated with a class are selected, limited to the top ``max_features`` (None for no limit).
    ``penalty`` is the L2 regularization strength (a Gaussian prior on the weights).

    Null labels and null ids are ignored, and conflicting labels resolve to toxic. Rows are
    deduplicated by ``doc_id``, keeping the maximum text, and other columns are ignored. If either
    class has no examples, the model flags nothing as toxic.
    """
    with scratch_scope():
        examples = _build_training_examples(docs, labels)
        class_totals = dict(examples.groupBy("label").agg(F.sum("vote")).collect())
        prior = math.log((class_totals.get(1, 0) + 1) / (class_totals.get(0, 0) + 1))
        slots, ratios = np.empty(0, np.int64), np.empty(0)
        if len(class_totals) == 2:
            limit = max_features or 1 << HASH_BITS
            slots, ratios = _select_ngram_features(
                examples, sum(class_totals.values()), limit
            )
        if not len(slots):
            return ToxicityModel(slots, ratios, np.empty(0), min(prior, 0.0))

        lr_model = LogisticRegression(
            weightCol="vote",
            regParam=penalty / sum(class_totals.values()),
            standardization=False,
            maxIter=60,
        ).fit(stage(_build_feature_vectors(examples, slots, ratios)))
        return ToxicityModel(
            slots, ratios, lr_model.coefficients.toArray(), lr_model.intercept
        )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged.

    Each row is scored independently on its full text, so duplicate rows and null ids get no special
    handling. Empty input returns an empty DataFrame.
    """
    return docs.filter(model.score() < threshold)


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``text``, ``label`` and sample weight ``vote`` (1 / near-duplicate cluster size)."""
    targets = labels.selectExpr("doc_id", "int(toxic) AS toxic").filter(
        "toxic IN (0, 1)"
    )
    targets = stage(targets.groupBy("doc_id").agg(F.max("toxic").alias("label")))
    labelled = with_texts(targets, get_texts_by_id(docs))
    examples = stage(
        labelled.mapInArrow(_add_minhash, "text string, label int, family long")
    )
    cluster_weights = stage(
        examples.groupBy("family").agg((1 / F.count("*")).alias("vote"))
    )
    return stage(examples.join(cluster_weights.hint("merge"), "family").drop("family"))


def _add_minhash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``family``, a MinHash of word trigrams that near-duplicates usually share."""
    for batch in split_batches(batches, BATCH_BYTES):
        words = split_words(batch["text"])
        doc_hashes = np.split(word_hashes(words), words.offsets[1:-1])
        minhashes = [
            window_hashes(h, min(len(h), 3)).min(initial=2**64 - 1) for h in doc_hashes
        ]
        cluster_ids = np.array(minhashes, np.uint64).view(np.int64)
        yield batch.select(["text", "label"]).append_column(
            "family", pa.array(cluster_ids)
        )


def _select_ngram_features(
    examples: DataFrame, total_weight: float, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select n-grams by likelihood-ratio test (G-test); return their slots and log-count ratios."""
    counts = stage(
        examples.mapInArrow(_count_ngrams, "slot long, toxic double, other double")
        .groupBy("slot")
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    )
    total_toxic, total_other = (
        n or 1 for n in counts.agg(F.sum("toxic"), F.sum("other")).first()
    )
    share = total_toxic / (total_toxic + total_other)
    toxic, other = col("toxic"), col("other")

    def g_test_term(count: Column, expected_share: float) -> Column:
        return zeroifnull(2 * count * log(count / (toxic + other) / expected_share))

    selected = (
        counts.select(
            "slot",
            log((toxic / share + SMOOTHING) / (other / (1 - share) + SMOOTHING)).alias(
                "ratio"
            ),
            (g_test_term(toxic, share) + g_test_term(other, 1 - share)).alias("lean"),
        )
        # Scale the threshold with sample size: testing more n-grams yields larger spurious scores.
        .filter(col("lean") > 3 * math.log(total_weight))
        .orderBy(desc("lean"), "slot")
        .limit(max_features)
        .toArrow()
        .sort_by("slot")
    )
    return selected["slot"].to_numpy(), selected["ratio"].to_numpy()


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute weighted document frequencies per n-gram and class for one partition."""
    counts = np.zeros((2, 1 << HASH_BITS))
    for batch in split_batches(batches, BATCH_BYTES):
        for example in batch.to_pylist():
            # Fancy indexing increments each distinct slot once, even if the text repeats an n-gram.
            counts[example["label"]][_hash_ngrams(example["text"])] += example["vote"]
    slots = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {"slot": slots, "toxic": counts[1, slots], "other": counts[0, slots]}
    )


def _build_feature_vectors(
    examples: DataFrame, slots: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    @arrow_udf("indices array<int>, values array<double>")
    def vectorize(texts: pa.Array) -> pa.Array:
        indices, values = zip(*_extract_features(texts, slots, ratios), strict=True)
        offsets = lengths_to_offsets([len(row_indices) for row_indices in indices])
        fields = [
            list_array(np.concatenate(arrays), offsets) for arrays in (indices, values)
        ]
        return pa.StructArray.from_arrays(fields, ["indices", "values"])

    vector = sparse_vector(len(slots), col("x.indices"), col("x.values")).alias(
        "features"
    )
    return examples.withColumn("x", vectorize("text")).select("label", "vote", vector)


def _extract_features(
    texts: pa.Array, slots: np.ndarray, ratios: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's sparse n-gram features as (indices into ``slots``, values)."""
    slot_lookup = np.zeros(1 << HASH_BITS, np.min_scalar_type(len(slots)))
    slot_lookup[slots] = np.arange(1, len(slots) + 1)
    for text in texts:
        matches = slot_lookup.take(_hash_ngrams(text.as_py()))
        indices, counts = np.unique(
            matches[matches > 0].astype(np.int32) - 1, return_counts=True
        )
        values = ratios[indices] * (1 + np.log(counts))
        yield indices, values / math.sqrt(1 + np.square(values / FULL_LENGTH).sum())


def _hash_ngrams(text: str) -> np.ndarray:
    """Hash the character n-grams of each space-padded word, without crossing word boundaries."""
    characters = np.maximum(code_points(f" {text.lower()} "), ord(" "))
    non_space = characters != ord(" ")
    rolling = characters[:-1] * _ROLL + characters[1:]
    in_word = np.ones(len(non_space) - 1, bool)
    hashes = []
    for length in range(3, max(NGRAM_LENGTHS) + 1):
        rolling = rolling[:-1] * _ROLL + characters[length - 1 :]
        in_word = in_word[:-1] & non_space[length - 2 : -1]
        if length in NGRAM_LENGTHS:
            hashes.append(rolling.compress(in_word))
    return np.concatenate(hashes) * _SPREAD >> (32 - HASH_BITS)
