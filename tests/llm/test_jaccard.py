import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, chain, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lipomix.llm import crowds, jaccard, queries
from lipomix.llm.components import connected_components
from lipomix.llm.divide_skip import InvertedIndex, merge_skip
from lipomix.sources.tables import create_local_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    replace_random_words,
    find_connected_components,
    words_of,
)
from tests.support import collect_by_key, read_table, rows

small_sets = st.sets(st.integers(0, 25), min_size=1).map(sorted)


def shingle_set(text: str | None, n: int) -> frozenset:
    words = words_of((text or "").encode().lower().decode())
    n_shingles = max(len(words) - n + 1, 1) if words else 0
    return frozenset(tuple(words[start : start + n]) for start in range(n_shingles))


def brute_force_similar_pairs(
    sets: dict[int, frozenset], percent: int
) -> dict[tuple[int, int], float]:
    pairs = (
        (a, b, sets[a] & sets[b], sets[a] | sets[b])
        for a, b in combinations(sorted(sets), 2)
    )
    return {
        (a, b): len(intersection) / len(union)
        for a, b, intersection, union in pairs
        if intersection and 100 * len(intersection) >= percent * len(union)
    }


def assert_components(
    result_df, texts: dict[int, str | None], n: int, percent: int
) -> None:
    sets = {doc_id: shingle_set(text, n) for doc_id, text in texts.items()}
    component_ids = find_connected_components(
        sets, brute_force_similar_pairs(sets, percent)
    )
    actual = {
        i: (row["n_shingles"], row["component_id"])
        for i, row in collect_by_key(result_df, "doc_id").items()
    }
    assert actual == {
        doc_id: (len(sets[doc_id]), component_ids[doc_id]) for doc_id in sets
    }


@pytest.fixture(scope="module")
def tangled() -> dict[int, str | None]:
    """Build a corpus of borderline near-duplicates, a long edit chain, boilerplate and edge cases."""
    base = generate_text(120, 0)
    footer = generate_text(60, 1)
    near_duplicates = [replace_random_words(base, 1 + i % 4, i) for i in range(60)]
    edit_chain = accumulate(
        range(25),
        lambda text, i: replace_random_words(text, 1, i),
        initial=generate_text(90, 2),
    )
    with_footer = [f"{generate_text(i, 10 + i)} {footer}" for i in range(20)]
    texts = [
        base,
        base,
        base.upper(),
        *near_duplicates,
        *edit_chain,
        *with_footer,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    ids = random.Random(0).sample(range(-(2**61), 2**61), len(texts))
    return dict(zip(ids, texts, strict=True))


@given(lists=st.lists(small_sets, max_size=8), needed=st.integers(1, 6))
def test_merge_skip_finds_all_values_meeting_min_count(lists, needed):
    offsets = [0, *accumulate(map(len, lists))][:-1]
    counts = Counter(chain.from_iterable(lists))
    actual = list(merge_skip(list(chain.from_iterable(lists)), offsets, needed))
    assert actual == sorted(item for item in counts.items() if item[1] >= needed)


@settings(max_examples=300, deadline=None)
@given(st.lists(small_sets, min_size=1, max_size=40), small_sets, st.integers(1, 10))
def test_inverted_index_search_matches_brute_force(sets, query, threshold_tenths):
    index = InvertedIndex([np.array(tokens) for tokens in sets])
    actual = list(
        index.search(
            np.array(query), Fraction(threshold_tenths, 10), np.ones(len(sets), bool)
        )
    )
    sizes = [(len({*tokens} & {*query}), len({*tokens, *query})) for tokens in sets]
    assert actual == [
        (i, a) for i, (a, b) in enumerate(sizes) if 10 * a >= threshold_tenths * b
    ]


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(1000, 2000), 60)
    links = [
        *zip(path, path[1:], strict=False),
        *((500, leaf) for leaf in range(200)),
        (7, 7),
    ]
    actual = collect_by_key(
        connected_components(create_local_table(spark, links, "a long, b long")),
        "doc_id",
    )
    component_ids = find_connected_components(set(chain.from_iterable(links)), links)
    assert {i: row["component_id"] for i, row in actual.items()} == {
        doc_id: root for doc_id, root in component_ids.items() if doc_id != root
    }


@pytest.mark.parametrize("n, percent, cell", [(3, 90, 4), (5, 80, 256)])
def test_jaccard_components_match_brute_force(
    spark, monkeypatch, tangled, n, percent, cell
):
    monkeypatch.setattr(jaccard, "CELL_DOCUMENTS", cell)
    result_df = jaccard.jaccard_components(
        make_documents_df(spark, tangled.items()), n, percent / 100
    )
    assert_components(result_df, tangled, n, percent)


def test_jaccard_links_finds_all_similar_pairs_of_distinct_sets(
    spark, monkeypatch, tangled, without_broadcasts
):
    monkeypatch.setattr(jaccard, "CELL_DOCUMENTS", 8)
    min_id_by_set = {
        shingle_set(tangled[i], 3): i for i in sorted(tangled, reverse=True)
    }
    docs_df = make_documents_df(spark, tangled.items())
    links = collect_by_key(jaccard.jaccard_links(docs_df, 3, 0.8), "doc_id", "other_id")
    expected = brute_force_similar_pairs(
        {doc_id: shingles for shingles, doc_id in min_id_by_set.items()}, 80
    )
    assert {pair: row["similarity"] for pair, row in links.items()} == expected


def test_link_counts_include_exact_duplicates(spark, monkeypatch, tangled):
    monkeypatch.setattr(jaccard, "CELL_DOCUMENTS", 8)
    monkeypatch.setattr(crowds, "BLOCK_SETS", 10)
    docs_df = make_documents_df(spark, tangled.items())
    actual = collect_by_key(
        jaccard.jaccard_components(docs_df, 3, 0.8, count_links=True), "doc_id"
    )
    links = brute_force_similar_pairs(
        {doc_id: shingle_set(text, 3) for doc_id, text in tangled.items()}, 80
    )
    degrees = Counter(chain.from_iterable(links))
    assert {i: row["n_links"] for i, row in actual.items()} == {
        i: degrees[i] for i in tangled
    }


def count_matches_in_groups(
    spark, sets: dict[int, frozenset], n_clusters: int, percent: int
) -> Counter:
    members = [
        (i, list(sets[i]), 1 + i % 3, i % n_clusters, len(sets) // n_clusters)
        for i in sets
    ]
    schema = "doc_id long, shingles array<long>, copies long, crowd long, n_sets long"
    counts_df = crowds.count_links_within_clusters(
        create_local_table(spark, members, schema), Fraction(percent, 100)
    )
    return Counter(dict(counts_df.groupBy("doc_id").sum("n").collect()))


def test_cluster_link_counts_match_brute_force_on_random_sets(spark, monkeypatch):
    monkeypatch.setattr(crowds, "BLOCK_SETS", 20)
    rng = random.Random(0)
    densities = (0.3, 0.5, 0.8, 0.95)
    sets = {
        i: frozenset(
            {i % 12, *(x for x in range(12) if rng.random() < densities[i % 4])}
        )
        for i in range(240)
    }
    expected = Counter()
    for left_id, right_id in brute_force_similar_pairs(sets, 75):
        if left_id % 4 == right_id % 4:
            expected.update({left_id: 1 + right_id % 3, right_id: 1 + left_id % 3})
    assert count_matches_in_groups(spark, sets, 4, 75) == expected


def test_counts_near_duplicates_without_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(crowds, "_count", None)
    rng = random.Random(0)
    sets = {i: frozenset({-i - 1, *rng.sample(range(100), 97)}) for i in range(6000)}
    assert count_matches_in_groups(spark, sets, 1, 90) == {
        i: 12_000 - 1 - i % 3 for i in sets
    }


def test_drop_near_duplicates_keeps_one_row_per_component_and_all_columns(spark):
    long_text = generate_text(100_000, 3)
    words = [f"w{i}" for i in range(14)]
    at_threshold = [
        (5, " ".join(words)),
        (6, " ".join(words[:12])),
        (7, " ".join(words[3:])),
    ]
    records = [
        (1, replace_random_words(long_text, 50, 0)),
        (2, long_text),
        (3, None),
        (3, None),
        (4, None),
        (None, long_text),
    ]
    docs_df = make_documents_df(spark, [*records, *at_threshold])
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert set(collect_by_key(deduplicated_df, "doc_id")) == {1, 3, 4, 5, 7, None}


def test_empty_input_returns_no_components(spark):
    assert rows(jaccard.jaccard_components(make_documents_df(spark, []))) == []


def test_shingle_components_query_matches_brute_force(spark, sample_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in read_table(sample_dir, "documents")}
    assert_components(queries.shingle_components(spark, sample_dir), texts, 3, 90)
