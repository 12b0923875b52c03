"""Tests for the toxicity classifier. All insults in this file are synthetic test data."""

import math
import random
from collections import Counter

import pytest

from lipomix.llm import queries, toxicity
from lipomix.sources.tables import create_local_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    replace_random_words,
)
from tests.support import collect_by_key, read_table, rows

INSULTS = ["dimwit", "blockhead", "windbag", "twerp"]


def insert_insults(text: str, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for insult in rng.choices(INSULTS, k=3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def labels(spark, records):
    return create_local_table(spark, list(records), "doc_id long, toxic int")


def fit(spark, wrong=range(0)):
    """Train with labels flipped at the ``wrong`` indices and clean near-duplicates labelled toxic."""
    texts = [
        insert_insults(generate_text(80, i), i) if i % 5 == 0 else generate_text(80, i)
        for i in range(500)
    ]
    train_labels = [int((i % 5 == 0) != (i in wrong)) for i in range(500)]
    near_duplicates = [
        replace_random_words(generate_text(200, -999), i % 2, i) for i in range(100)
    ]
    edge_case_labels = [(0, 1), (3, None), (None, 1), (10**9, 1)]
    return toxicity.fit_toxicity(
        make_documents_df(spark, [*texts, *near_duplicates, *EDGE_CASE_TEXTS]),
        labels(
            spark,
            [
                *enumerate([*train_labels, *[1] * 100, *[0] * len(EDGE_CASE_TEXTS)]),
                *edge_case_labels,
            ],
        ),
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark)


def test_drops_unseen_toxic_texts_and_keeps_clean_texts(spark, model):
    clean = [
        *(generate_text(20 * i + 5, 2000 + i) for i in range(60)),
        generate_text(200, -999),
        *EDGE_CASE_TEXTS,
    ]
    clean.append(generate_text(100_000, 7))
    toxic = [insert_insults(generate_text(100, 3000 + i), i) for i in range(60)]
    toxic += ["You BLOCKHEADED Windbags!", f"{clean[-1]} dimwit twerp"]
    docs_df = make_documents_df(
        spark, [*enumerate([*clean, *toxic]), (0, clean[0]), (None, clean[1])]
    )
    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert sorted((row["doc_id"] for row in rows(filtered_df)), key=str) == sorted(
        [*range(len(clean)), 0, None], key=str
    )


def test_label_noise_causes_little_recall_loss_and_no_false_positives(spark):
    clean = [generate_text(100, 2000 + i) for i in range(60)]
    toxic = [insert_insults(generate_text(100, 3000 + i), i) for i in range(60)]
    noisy_model = fit(spark, wrong=range(1, 500, 49))
    retained = collect_by_key(
        toxicity.drop_toxic(make_documents_df(spark, [*clean, *toxic]), noisy_model),
        "doc_id",
    )
    assert set(retained) >= set(range(60)) and len(retained) <= 63


def test_null_and_empty_texts_get_the_same_low_score(spark, model):
    scores = rows(
        make_documents_df(spark, [None, ""]).select(model.score().alias("score"))
    )
    assert 0 < scores[0]["score"] == scores[1]["score"] < 0.3


def test_score_matches_ngram_reference_and_threshold_is_inclusive(spark, model):
    def hash_ngram(ngram: str) -> int:
        rolling_hash = sum(
            ord(c) * int(toxicity._ROLL) ** i for i, c in enumerate(reversed(ngram))
        )
        return rolling_hash * int(toxicity._SPREAD) % 2**32 >> 32 - toxicity.HASH_BITS

    text = f"{insert_insults(generate_text(30, 0), 0)}\tDimwit größer"
    words = [f" {word} " for word in text.lower().split()]
    ngrams = [
        word[i : i + n]
        for word in words
        for n in (3, 4, 5)
        for i in range(len(word) - n + 1)
    ]
    counts = Counter(map(hash_ngram, ngrams))
    model_features = zip(model.slots.tolist(), model.ratios, model.weights, strict=True)
    active_features = [
        (ratio * (1 + math.log(counts[idx])), w)
        for idx, ratio, w in model_features
        if idx in counts
    ]
    norm = math.hypot(
        1, *(value / toxicity.FULL_LENGTH for value, _ in active_features)
    )
    logit = (
        sum(value * weight for value, weight in active_features) / norm
        + model.intercept
    )

    docs_df = make_documents_df(spark, [text])
    (score,) = docs_df.select(model.score()).first()
    assert active_features and score == pytest.approx(1 / (1 + math.exp(-logit)))
    assert toxicity.drop_toxic(docs_df, model, score).isEmpty()
    assert not toxicity.drop_toxic(docs_df, model, math.nextafter(score, 2)).isEmpty()


@pytest.mark.parametrize("marks", [[], [0, 0], [1, 1]])
def test_drops_nothing_when_trained_on_fewer_than_two_classes(spark, marks):
    docs_df = make_documents_df(spark, ["dimwit", "fine"][: len(marks)])
    fitted_model = toxicity.fit_toxicity(docs_df, labels(spark, enumerate(marks)))
    assert toxicity.drop_toxic(docs_df, fitted_model).count() == len(marks)


def test_toxicity_scores_query_is_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    data_dir = sample_dir.replace("sf0.001", "sf0.01")
    scored = collect_by_key(queries.toxicity_scores(spark, data_dir), "doc_id")
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_table(data_dir, "labels")
    }
    held_out_ids = {doc_id for doc_id in true_labels if scored[doc_id]["held_out"]}
    assert sum(
        scored[i]["predicted"] == true_labels[i] for i in held_out_ids
    ) >= 0.93 * len(held_out_ids)
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in scored.values())

    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    flipped_labels = [
        (doc_id, label ^ (doc_id in held_out_ids))
        for doc_id, label in true_labels.items()
    ]
    labels(spark, flipped_labels).write.parquet(str(tmp_path / "labels.parquet"))
    rescored = collect_by_key(queries.toxicity_scores(spark, str(tmp_path)), "doc_id")
    assert all(
        rescored[i]["score"] == pytest.approx(scored[i]["score"], abs=1e-3)
        for i in scored
    )
