import hashlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lipomix.llm import queries, repeats, substrings
from lipomix.llm.arrays import split_words, word_hashes
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    replace_random_words,
    words_of,
)
from tests.support import collect_by_key, read_table, rows


def reference_substring_dedup(
    texts: dict[int, str | None], window: int
) -> dict[int, list[str]]:
    words_by_doc = {doc_id: words_of(text) for doc_id, text in texts.items()}

    def extract_ngrams(words: list[str]) -> list[tuple]:
        return [
            tuple(words[pos : pos + window]) for pos in range(len(words) - window + 1)
        ]

    counts = Counter(
        ngram for words in words_by_doc.values() for ngram in extract_ngrams(words)
    )
    deduplicated = {}
    for doc_id, words in words_by_doc.items():
        starts = [
            pos for pos, ngram in enumerate(extract_ngrams(words)) if counts[ngram] > 1
        ]
        duplicate_positions = {
            pos + offset for pos in starts for offset in range(window)
        }
        deduplicated[doc_id] = [
            word for pos, word in enumerate(words) if pos not in duplicate_positions
        ]
    return deduplicated


@given(texts=st.lists(st.text("ab\x00é \t\x0b\x1c", max_size=40), max_size=6))
def test_split_words_matches_reference_and_hashes_do_not_collide(texts):
    words = split_words(pa.array(texts, pa.string()))
    expected = [words_of(t) for t in texts]
    decoded = [
        bytes(words.data[a:b]).decode() for a, b in zip(words.starts, words.stops)
    ]
    assert [decoded[a:b] for a, b in zip(words.offsets, words.offsets[1:])] == expected
    hashes = word_hashes(words).tolist()
    assert len(set(hashes)) == len(set(decoded)) == len(set(zip(hashes, decoded)))


def test_window_lengths_double_up_to_target_length():
    assert substrings.window_lengths(35) == [9, 18, 35]
    assert substrings.window_lengths(12, shortest=1) == [1, 2, 3, 6, 12]
    assert substrings.window_lengths(3) == [3]
    with pytest.raises(ValueError):
        substrings.window_lengths(0)


@pytest.mark.parametrize("window, shortest, fan_out", [(35, 8, 256), (6, 1, 3)])
def test_remove_passages_matches_brute_force(
    spark, monkeypatch, window, shortest, fan_out
):
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 2000)
    monkeypatch.setattr(repeats, "FAN_OUT", fan_out)
    full_window = generate_text(window, 0)
    partial_window = generate_text(window - 1, 1)
    base = generate_text(300, 2)
    texts = [
        *(
            f"{generate_text(i, 10 + i)} {full_window} {generate_text(9, 20 + i)} {partial_window}"
            for i in range(12)
        ),
        full_window.replace(" ", "\n\t "),
        full_window.upper(),
        f"{generate_text(50, 3)} between {generate_text(50, 3)}",
        base,
        replace_random_words(base, 6, 0),
        *(generate_text(150, seed, vocabulary=3) for seed in range(4)),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = make_documents_df(spark, texts)
    result_df = substrings.remove_passages(
        docs_df, substrings.repeated_passages(docs_df, window, shortest)
    )
    actual = {
        doc_id: words_of(row["text"])
        for doc_id, row in collect_by_key(result_df, "doc_id").items()
    }
    assert actual == reference_substring_dedup(dict(enumerate(texts)), window)


def test_removes_only_duplicate_substrings(spark, without_broadcasts):
    passage = generate_text(40, 0)
    long_text = generate_text(150_000, 1)
    duplicate_text = generate_text(60, 2)
    records = [
        (1, f"First  line\n{passage}\nlast\tline\n"),
        (2, f"{long_text} {passage}"),
        (3, duplicate_text),
        (3, duplicate_text),
        (4, None),
        (None, passage),
    ]
    docs_df = make_documents_df(spark, records)
    result_df = substrings.remove_duplicate_substrings(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    actual = collect_by_key(result_df, "doc_id")
    expected = {
        1: "First  line\nlast\tline\n",
        2: f"{long_text} ",
        3: duplicate_text,
        4: None,
        None: passage,
    }
    assert {doc_id: row["text"] for doc_id, row in actual.items()} == expected
    assert all(row["n_chars"] == len(row["text"] or "") for row in actual.values())
    assert all(
        row[name] == name for row in actual.values() for name in CONFLICTING_COLUMNS
    )


@pytest.mark.parametrize("texts", [[], [generate_text(200, 0), generate_text(200, 1)]])
def test_search_terminates_when_no_candidates_remain(spark, texts):
    assert rows(substrings.repeated_passages(make_documents_df(spark, texts))) == []


def test_substring_dedup_query_matches_brute_force(spark, sample_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in read_table(sample_dir, "documents")}
    assert collect_by_key(queries.substring_dedup(spark, sample_dir), "doc_id") == {
        doc_id: {
            "doc_id": doc_id,
            "n_words": len(words_of(texts[doc_id])),
            "n_removed": len(words_of(texts[doc_id])) - len(retained_words),
            "kept_sha256": hashlib.sha256(
                " ".join(retained_words).encode()
            ).hexdigest(),
        }
        for doc_id, retained_words in reference_substring_dedup(texts, 35).items()
    }
