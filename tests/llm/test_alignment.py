import hashlib
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lipomix.llm import alignment, bpe, queries
from lipomix.llm.vocabularies import read_vocabulary
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import assert_same_rows, read_table, rows

TOKENIZER_PATHS = [
    queries.tokenizer_file(name)
    for name in (queries.BYTE_TOKENIZER, queries.PIECE_TOKENIZER)
]
REFERENCE_TOKENIZER_A = Tokenizer.from_file(str(TOKENIZER_PATHS[0]))
REFERENCE_TOKENIZER_A.encode_special_tokens = True
REFERENCE_TOKENIZER_B = sentencepiece.SentencePieceProcessor(
    model_file=str(TOKENIZER_PATHS[1])
)
RANKS = bpe.read_ranks(queries.tokenizer_file(queries.BYTE_RANKS))
TOKEN_BYTES_A = {rank: token for token, rank in RANKS.items()}


@pytest.fixture(scope="module")
def vocabularies():
    return [read_vocabulary(path) for path in TOKENIZER_PATHS]


def get_token_bytes_b(token_id: int) -> bytes:
    piece = REFERENCE_TOKENIZER_B.id_to_piece(token_id)
    if REFERENCE_TOKENIZER_B.is_byte(token_id):
        return bytes([int(piece[1:-1], 16)])
    return piece.replace("▁", " ").encode()


def byte_by_byte(
    text: str | None,
) -> tuple[list[int], list[int], list[tuple[int, int]], str]:
    """Return token ids, linked id pairs and serialised groups from a per-byte token alignment."""
    ids_a = REFERENCE_TOKENIZER_A.encode(f" {text}", add_special_tokens=False).ids
    ids_b = REFERENCE_TOKENIZER_B.encode(text or "")
    token_seqs = [TOKEN_BYTES_A[i] for i in ids_a], [
        get_token_bytes_b(i) for i in ids_b
    ]
    if not text or {b"".join(seq) for seq in token_seqs} != {f" {text}".encode()}:
        return [], [], [], ""
    byte_to_token = (
        [n for n, token in enumerate(seq) for _ in token] for seq in token_seqs
    )
    links = [
        (ids_a[i], ids_b[j]) for i, j in sorted(set(zip(*byte_to_token, strict=True)))
    ]
    offset_maps = [
        {offset: n for n, offset in enumerate(accumulate(map(len, seq), initial=0))}
        for seq in token_seqs
    ]
    boundaries = sorted(offset_maps[0].keys() & offset_maps[1].keys())
    groups = ";".join(
        "|".join(
            ",".join(map(str, ids[index[lo] : index[hi]]))
            for ids, index in zip((ids_a, ids_b), offset_maps)
        )
        for lo, hi in zip(boundaries, boundaries[1:])
    )
    return ids_a, ids_b, links, groups


def expected_rows(documents: list[tuple]) -> list[dict]:
    aligned = [(doc_id, *byte_by_byte(text)) for doc_id, text in documents]
    counts = Counter(link for row in aligned for link in row[3])
    max_counts = defaultdict(int)
    for (_, id_b), count in counts.items():
        max_counts[id_b] = max(max_counts[id_b], count)
    return [
        {
            "doc_id": doc_id,
            "n_a": len(ids_a),
            "n_b": len(ids_b),
            "n_groups": groups.count("|"),
            "n_links": len(links),
            "n_best": sum(counts[link] == max_counts[link[1]] for link in links),
            "count_sum": sum(counts[link] for link in links),
            "groups_sha256": groups and hashlib.sha256(groups.encode()).hexdigest(),
        }
        for doc_id, ids_a, ids_b, links, groups in aligned
    ]


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(st.text() | st.text("the ré中 ▁\n\t's1<>/", max_size=60), min_size=1)
)
def test_windowed_alignment_matches_byte_level_reference(vocabularies, texts):
    columns = alignment.align_texts(pa.array(texts), *vocabularies)
    (actual,) = alignment.Alignments.read(
        columns["ids_a"], columns["ids_b"], columns["steps"]
    )
    ids_a, ids_b, links, groups = zip(*map(byte_by_byte, texts), strict=True)
    assert (actual.ids_a.tolist(), actual.ids_b.tolist()) == (
        sum(ids_a, []),
        sum(ids_b, []),
    )
    assert [divmod(pair, 1 << 32) for pair in actual.linked_pairs().tolist()] == sum(
        links, []
    )
    assert [
        encoded.decode() for encoded in actual.spelled_groups().to_pylist()
    ] == list(groups)


def test_duplicate_windows_are_aligned_once(vocabularies, monkeypatch):
    batch_sizes = []
    original_align_windows = alignment._align_windows

    def spy_align_windows(windows, *args):
        batch_sizes.append(len(windows))
        return original_align_windows(windows, *args)

    monkeypatch.setattr(alignment, "_align_windows", spy_align_windows)
    alignment.align_texts(
        pa.array(["liposome cholesterol " * 500 + "liposome"] * 3), *vocabularies
    )
    assert batch_sizes == [2]


def test_encode_matches_reference_on_unicode_and_long_whitespace(vocabularies):
    characters = [
        chr(code) for code in range(0, 0x32000, 7) if not 0xD800 <= code < 0xE000
    ]
    texts = ["".join(f"{char}'s " for char in characters), " " * 1_100_000 + "x"]
    expected = [
        REFERENCE_TOKENIZER_A.encode(f" {text}", add_special_tokens=False).ids
        for text in texts
    ]
    assert vocabularies[0].encode(texts).to_pylist() == expected


def test_token_alignment_matches_reference_on_sample_data(spark, sample_dir):
    documents = [
        (row["doc_id"], row["text"]) for row in read_table(sample_dir, "documents")
    ]
    assert_same_rows(
        rows(queries.token_alignment(spark, sample_dir)), expected_rows(documents)
    )


@pytest.mark.parametrize("is_empty", [False, True])
def test_token_alignment_handles_edge_cases(spark, tmp_path, is_empty):
    texts = [
        *EDGE_CASE_TEXTS,
        "a▁b",
        " ",
        "<s></s><unk><0x41>",
        generate_text(40_000, 0),
        "ab",
        "ac",
    ]
    documents = [] if is_empty else [*enumerate(texts), (3, "one"), (None, "no id")]
    make_documents_df(spark, documents).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_rows(
        rows(queries.token_alignment(spark, str(tmp_path))), expected_rows(documents)
    )


def test_link_scores_match_reference_when_rare_pairs_are_joined(spark):
    documents = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *(generate_text(200, seed) for seed in range(20))]
        ),
        (3, "one"),
    ]
    aligned_df = alignment.align_tokens(
        make_documents_df(spark, documents), *map(read_vocabulary, TOKENIZER_PATHS)
    )
    scored_df = alignment.with_link_scores(
        aligned_df, alignment.link_counts(aligned_df), 20
    )
    expected = [dict(list(row.items())[:-1]) for row in expected_rows(documents)]
    assert_same_rows(rows(scored_df), expected)
