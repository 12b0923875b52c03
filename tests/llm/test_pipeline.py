"""Tests for the corpus pipeline. All injected insults and credentials are synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lipomix.llm import queries
from lipomix.llm.staging import stage
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    replace_random_words,
)
from tests.support import rows

ORIGINAL = generate_text(300, 0)
PASSAGE = generate_text(60, 1)
FAKE_SECRET_TOKEN = "9b1f44c0d7e2a8365f0c1de79a42b8c35e6f70d1"
INJECTED_DOCUMENTS = {
    1: f"{generate_text(80, 2)} you stupid worthless idiot {generate_text(80, 3)}",
    2: ORIGINAL,
    3: ORIGINAL,
    4: replace_random_words(ORIGINAL, 3, 0),
    5: f"{generate_text(200, 4)}\n{PASSAGE}\nThe end.",
    6: f"{PASSAGE} {generate_text(200, 5)}",
    7: f'{generate_text(50, 6)} token = "{FAKE_SECRET_TOKEN}" {generate_text(50, 7)}',
    8: generate_text(50_000, 8),
    9: None,
    10: "",
    11: EDGE_CASE_TEXTS[8],
}


@pytest.fixture(scope="module")
def data_dir(sample_dir):
    return sample_dir.replace("sf0.001", "sf0.01")


def test_each_stage_changes_only_its_target_documents(spark, data_dir):
    docs_df = input_df = make_documents_df(
        spark,
        [*INJECTED_DOCUMENTS.items(), (8, INJECTED_DOCUMENTS[8]), (None, "no id")],
    )
    texts_by_stage = {}
    for name, transform in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(transform(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        texts_by_stage[name] = {row["doc_id"]: row["text"] for row in rows(docs_df)}

    expected = INJECTED_DOCUMENTS | {None: "no id"}
    del expected[1]
    assert texts_by_stage["toxicity"] == expected
    del expected[3], expected[4]
    assert texts_by_stage["jaccard_join"] == expected
    expected |= {5: f"{generate_text(200, 4)}\nThe end.", 6: generate_text(200, 5)}
    assert texts_by_stage["substring_dedup"] == expected
    expected[7] = expected[7].replace(FAKE_SECRET_TOKEN, "[SECRET]")
    assert texts_by_stage["secret_scan"] == expected

    token_ids_by_doc = {doc_id: [] for doc_id in expected}
    for chunk in rows(
        corpus_pipeline.packed(spark, docs_df, data_dir).orderBy("start")
    ):
        token_ids_by_doc[chunk["doc_id"]] += np.frombuffer(chunk["ids"], "<u4").tolist()
    tokenizer = Tokenizer.from_file(str(queries.tokenizer_file(queries.WORD_TOKENIZER)))
    assert token_ids_by_doc == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for doc_id, text in expected.items()
    }


def test_substring_dedup_does_not_separate_secrets_from_their_keys(spark, data_dir):
    secrets_by_template = {
        'password = "{}"': ["r7Gk2vQx9LmT", "Summer2024!"],
        "db.password: {}": ["Dragon1987", "k9Xv2Lq8#Tz4"],
        "Bearer {}": [FAKE_SECRET_TOKEN, FAKE_SECRET_TOKEN[::-1]],
    }
    texts, expected = [], []
    for seed, (template, secrets) in enumerate(secrets_by_template.items()):
        for secret in secrets:
            unique_suffix = generate_text(5, 100 + len(texts))
            texts.append(
                f"{generate_text(60, seed)} {template.format(secret)} {unique_suffix}"
            )
            expected.append(f"{template.format('[SECRET]')} {unique_suffix}")
    texts += [
        f'{generate_text(40, 9)} password = "Winter2023" {generate_text(5, seed)}'
        for seed in (10, 11)
    ]
    expected += [generate_text(5, seed) for seed in (10, 11)]

    deduplicated_df = stage(
        corpus_pipeline.without_repeated_passages(
            spark, make_documents_df(spark, texts), data_dir
        )
    )
    redacted = rows(
        corpus_pipeline.without_secrets(spark, deduplicated_df, data_dir).orderBy(
            "doc_id"
        )
    )
    assert [row["text"] for row in redacted] == expected


def test_pipeline_handles_empty_corpus(spark, sample_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        spark.read.parquet(f"{sample_dir}/{name}").limit(0).write.parquet(
            str(tmp_path / name)
        )
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
