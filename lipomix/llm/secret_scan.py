"""Detect and redact credentials in text.

Broad regex patterns generate candidates. A random forest trained on labelled findings then filters
out false positives such as placeholders, identifiers and checksums. Its features include the
candidate's length, character class transitions, dictionary word coverage, path components and
neighbouring words.
"""

import json
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise, product

import pyarrow as pa
import pyarrow.compute as pc
from ahocorasick import Automaton
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    col,
    concat,
    desc,
    explode,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lipomix.llm.arrays import split_batches
from lipomix.llm.documents import deduplicate_by_key, rewrite_texts, sanitize_text
from lipomix.llm.staging import share, stage
from lipomix.sources import files
from lipomix.sources.stored import VersionedFolder

THRESHOLD = 0.5
MARKER = "[SECRET]"
# Limits on the training set size and on the vocabulary size. The vocabularies hold the most
# frequent neighbouring words and path components in the training set.
MAX_TRAINING_FINDINGS = 200_000
KNOWN_WORDS = 128
CONTEXT_CHARS = 48
BATCH_BYTES = 4 << 20

_SECRET_NAME_PATTERN = (
    r"(?i:key|token|secret|pass(?:w(?:or)?d|phrase|\b)|pwd|credentials?)\w{0,24}[\"'\]]{0,2}"
    r"[ \t]{0,8}(?::=|=>|[:=])[ \t]{0,8}"
)
# Credential patterns, most specific first. The matching capture group is the candidate.
PATTERNS = {
    "private_key": r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*((?:[A-Za-z0-9+/]{16,}\s{0,2})*"
    r"[A-Za-z0-9+/=]{4,})",
    "url_password": r"://[^\s:/@]{0,64}:([^\s/]{3,256})@",
    "assignment": _SECRET_NAME_PATTERN
    + r"""(?:"((?:[^"\\\n]|\\.){6,})"|'((?:[^'\\\n]|\\.){6,})'"""
    r"""|["'`]?([^\s"'`]{5,}[^\s"'`,;.]))""",
    "authorization": r"(?:Bearer|Authorization: {0,2}Basic) {1,2}([\w.~+/-]{15,}[\w~+/-]={0,2})",
    "vendor_prefix": r"\b((?:AKIA|ASIA|AIza|gh[oprsu]_|glpat-|xox[abprs]-|sk-|[rs]k_live_|hf_)"
    r"[\w-]{16,})",
    "long_token": r"\b(\w[\w+/-]{19,}(?:\.[\w-]{10,})*={0,2})",
}
# These secrets are detectable only by their preceding context. Any step that splits or trims text
# must keep the context and the secret together.
NAMED_SECRET_PATTERN = "|".join(
    PATTERNS[kind] for kind in ("private_key", "assignment", "authorization")
)

_COMPILED_PATTERNS = {
    kind: re.compile(pattern, re.ASCII) for kind, pattern in PATTERNS.items()
}
# A long token is a candidate only if it is neither a plain word nor a plain number.
_MIXED_CHARS_PATTERN = re.compile(r"[A-Za-z][0-9]|[0-9][A-Za-z]|[a-z][A-Z]")
# In a connection string or query string, an unquoted value ends at the next key=value pair.
_NEXT_SETTING_PATTERN = re.compile(r"[;,&][A-Za-z_]{3,}=")
# Non-alphanumeric character classes: word separators and template delimiters.
_JOINERS, _BRACKETS = " _-./", "()[]{}<>"

_WORDS_FILE = "words.json"
_FINDINGS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "stop": pa.int64(),
        "kind": pa.string(),
        "value": pa.string(),
        "before": pa.string(),
        "after": pa.string(),
        "path": pa.string(),
    }
)


def find_candidates(docs: DataFrame, path_column: str = "source") -> DataFrame:
    """Return each candidate credential with its position, ``value`` and surrounding line context.

    ``start`` and ``stop`` are code point offsets. Candidates within a text never overlap. Rows are
    scanned independently. Null and empty texts yield no candidates, and a null or missing path is
    treated as empty. Texts are never truncated, other columns are ignored, and empty input returns
    no rows.

    Add a boolean ``is_secret`` label to use the result as training data for :class:`SecretFilter`.
    """
    texts_df = docs.select(
        col("doc_id").cast("long"),
        sanitize_text().alias("text"),
        _path(docs, path_column),
    )
    return texts_df.mapInArrow(_scan, from_arrow_schema(_FINDINGS_SCHEMA))


@dataclass(frozen=True)
class SecretFilter:
    """Random forest classifier that separates credentials from false positives."""

    forest: PipelineModel
    dictionary: Automaton

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        words: Iterable[str],
        max_findings: int = MAX_TRAINING_FINDINGS,
        seed: int = 0,
        vocab_size: int | None = KNOWN_WORDS,
    ) -> "SecretFilter":
        """Train on candidates labelled with ``is_secret``, using ``words`` as the dictionary.

        Findings with a null label are ignored. Both classes must be present. If ``vocab_size`` is
        None, every neighbouring word and path component seen at least five times is a feature.
        """
        dictionary = _build_automaton(words)
        labelled_df = findings.where("is_secret IS NOT NULL").selectExpr(
            "kind", "value", "before", "after", "path", "double(is_secret) AS label"
        )
        sample_df = labelled_df.orderBy(xxhash64(*labelled_df.columns)).limit(
            max_findings
        )
        train_df = stage(_add_features(sample_df, dictionary))
        if train_df.select("label").distinct().count() < 2:
            raise ValueError("Training needs both true and false findings.")

        size_hint = VectorSizeHint(
            inputCol="shape", size=len(train_df.first()["shape"])
        )
        vectorizers = [
            _fit_count_vectorizer(train_df, name, vocab_size)
            for name in ("neighbours", "path_parts")
        ]
        assembler = VectorAssembler(
            inputCols=["shape", *(v.getOutputCol() for v in vectorizers)],
            outputCol="features",
        )
        classifier = RandomForestClassifier(
            numTrees=40, maxDepth=12, featureSubsetStrategy="0.25", seed=seed
        )
        model = Pipeline(stages=[size_hint, *vectorizers, assembler, classifier]).fit(
            train_df.coalesce(1)
        )
        return cls(model, dictionary)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SecretFilter":
        """Load the latest version of the filter from ``folder``."""
        version_path = VersionedFolder(spark, folder).latest()
        words = json.loads(files.read_text(spark, f"{version_path}/{_WORDS_FILE}"))
        return cls(
            PipelineModel.load(f"{version_path}/forest"), _build_automaton(words)
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Publish the model and dictionary together as a new version in ``folder``."""
        with VersionedFolder(spark, folder).publish() as version_path:
            self.forest.save(f"{version_path}/forest")
            files.write_text(
                spark,
                f"{version_path}/{_WORDS_FILE}",
                json.dumps(sorted(self.dictionary)),
            )

    def judge(self, candidates: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Score candidates, adding ``probability`` and ``is_secret`` (probability >= threshold)."""
        features_df = _add_features(
            candidates.select(_FINDINGS_SCHEMA.names), self.dictionary
        )
        probability = vector_to_array("probability")[1]
        return self.forest.transform(features_df).select(
            *_FINDINGS_SCHEMA.names,
            probability.alias("probability"),
            (probability >= threshold).alias("is_secret"),
        )


def redact_secrets(
    docs: DataFrame,
    secret_filter: SecretFilter,
    path_column: str = "source",
    marker: str = MARKER,
) -> DataFrame:
    """Replace each confirmed credential in ``docs`` with ``marker``, leaving other text unchanged.

    Rows are deduplicated by ``doc_id``, keeping the text that sorts last. Rows with a null ID are
    all retained and are joined to their findings on a hash of text and path. All columns are
    preserved, regardless of name.
    """
    deduplicated_df = deduplicate_by_key(docs.where("doc_id IS NOT NULL"))
    redacted_df = _redact_by_id(deduplicated_df, secret_filter, path_column, marker)
    null_id_df = docs.where("doc_id IS NULL")
    if null_id_df.isEmpty():
        return redacted_df
    hash_keyed_df = null_id_df.withColumn(
        "doc_id", xxhash64(sanitize_text(), _path(docs, path_column))
    )
    redacted_by_hash_df = _redact_by_id(
        hash_keyed_df, secret_filter, path_column, marker
    )
    return redacted_df.union(redacted_by_hash_df.withColumn("doc_id", lit(None)))


def _path(docs: DataFrame, path_column: str) -> Column:
    path = col(path_column).cast("string") if path_column in docs.columns else lit("")
    return sanitize_text(path).alias("path")


def _redact_by_id(
    docs: DataFrame, secret_filter: SecretFilter, path_column: str, marker: str
) -> DataFrame:
    findings = secret_filter.judge(stage(find_candidates(docs, path_column)))

    def redact_spans(text: Column, spans: Column) -> Column:
        keep_starts = concat(array(lit(0)), spans["stop"].cast("array<int>"))
        keep_stops = concat(spans["start"].cast("array<int>"), array(F.length(text)))
        return array_join(
            zip_with(keep_starts, keep_stops, lambda a, b: text.substr(a + 1, b - a)),
            marker,
        )

    secret_spans_df = findings.where("is_secret").select("doc_id", "start", "stop")
    return rewrite_texts(docs, stage(secret_spans_df), redact_spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, BATCH_BYTES):
        # Prefilter with Arrow's fast regex kernel, then locate spans only for matching patterns.
        kinds_by_row: dict[int, list[str]] = {}
        for kind, pattern in PATTERNS.items():
            matching_rows = pc.indices_nonzero(
                pc.match_substring_regex(batch["text"], pattern)
            )
            for row in matching_rows.to_pylist():
                kinds_by_row.setdefault(row, []).append(kind)
        findings = [
            {
                "doc_id": batch["doc_id"][row].as_py(),
                "path": batch["path"][row].as_py(),
                **finding,
            }
            for row, kinds in kinds_by_row.items()
            for finding in _scan_text(batch["text"][row].as_py(), kinds)
        ]
        yield pa.RecordBatch.from_pylist(findings, _FINDINGS_SCHEMA)


def _scan_text(text: str, kinds: list[str]) -> Iterator[dict]:
    matched_mask = bytearray(len(text))
    for kind in kinds:
        for start, stop in _find_match_spans(text, kind):
            value = text[start:stop]
            if (
                any(matched_mask[start:stop])
                or kind == "long_token"
                and not _MIXED_CHARS_PATTERN.search(value)
            ):
                continue
            matched_mask[start:stop] = b"\x01" * (stop - start)
            yield {
                "start": start,
                "stop": stop,
                "kind": kind,
                "value": value,
                "before": text[max(start - CONTEXT_CHARS, 0) : start]
                .rstrip()
                .rpartition("\n")[2],
                "after": text[stop : stop + CONTEXT_CHARS].partition("\n")[0],
            }


def _find_match_spans(text: str, kind: str) -> Iterator[tuple[int, int]]:
    pattern = _COMPILED_PATTERNS[kind]
    for match in pattern.finditer(text):
        start, stop = match.span(match.lastindex)
        is_unquoted = kind == "assignment" and stop == match.end()
        split_points = [
            m.start()
            for m in _NEXT_SETTING_PATTERN.finditer(text, start, stop)
            if is_unquoted
        ]
        submatches = (
            pattern.search(text, *span)
            for span in pairwise([match.start(), *split_points, stop])
        )
        for submatch in filter(None, submatches) if split_points else [match]:
            yield submatch.span(submatch.lastindex)


def _build_automaton(words: Iterable[str]) -> Automaton:
    dictionary = Automaton()
    for word in words:
        dictionary.add_word(word.lower(), len(word))
    dictionary.make_automaton()
    return dictionary


def _add_features(findings: DataFrame, dictionary: Automaton) -> DataFrame:
    dictionary_bc = share(findings.sparkSession, dictionary)

    @arrow_udf("array<double>")
    def shape_features_udf(values: pa.Array) -> pa.Array:
        features = [
            _extract_shape_features(value, dictionary_bc.value)
            for value in values.to_pylist()
        ]
        return pa.array(features, pa.list_(pa.float64()))

    def extract_words(column: str) -> Column:
        camel_case_split = regexp_replace(
            sanitize_text(column), "(?<=[a-z])(?=[A-Z])", " "
        )
        return regexp_extract_all(lower(camel_case_split), lit("[a-z]{2,}"), 0)

    kind_one_hot = array(
        [col("kind").eqNullSafe(name).cast("double") for name in PATTERNS]
    )
    context_words = F.slice(reverse(extract_words("before")), 1, 2), F.slice(
        extract_words("after"), 1, 1
    )
    return findings.withColumns(
        {
            "shape": array_to_vector(
                concat(shape_features_udf(sanitize_text("value")), kind_one_hot)
            ),
            "neighbours": concat(*context_words),
            "path_parts": extract_words("path"),
        }
    )


def _extract_shape_features(value: str, dictionary: Automaton) -> list[float]:
    """Compute length, entropy, dictionary coverage and character class transition frequencies.

    Transitions at the start and end of the string are included, because human-chosen passwords
    tend to begin with a capital and end with digits or symbols.
    """
    n = max(len(value), 1)
    entropy = -sum(
        count / n * math.log2(count / n) for count in Counter(value).values()
    )
    word_matches = dictionary.iter(value.lower()) if len(dictionary) else ()
    covered_positions = {
        end - offset for end, length in word_matches for offset in range(length)
    }
    char_classes = "".join(map(_classify_character, value))
    transitions = Counter(pairwise(f"^{char_classes}^"))
    code_deltas = Counter(ord(b) - ord(a) for a, b in pairwise(value))
    counts = [
        len(covered_positions),
        code_deltas[0],
        code_deltas[1],
        *map(char_classes.count, "aA0_(!"),
    ]
    counts += [transitions[pair] for pair in product("^aA0_(!", repeat=2)]
    return [float(len(value)), entropy, *(count / n for count in counts)]


def _classify_character(character: str) -> str:
    if character.isalpha():
        return "A" if character.isupper() else "a"
    if character.isdigit():
        return "0"
    return "_" if character in _JOINERS else "(" if character in _BRACKETS else "!"


def _fit_count_vectorizer(
    train_df: DataFrame, column: str, vocab_size: int | None
) -> CountVectorizerModel:
    counts_df = train_df.select(explode(column).alias("word")).groupBy("word").count()
    frequent_df = counts_df.where("count >= 5").orderBy(desc("count"), "word")
    vocabulary = [
        row.word
        for row in (
            frequent_df.take(vocab_size) if vocab_size else frequent_df.collect()
        )
    ] or [""]
    return CountVectorizerModel.from_vocabulary(
        vocabulary, column, f"{column}_bag", binary=True
    )
