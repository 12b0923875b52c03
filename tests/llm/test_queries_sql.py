import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lipomix.llm import queries, queries_sql
from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, read_table, rows


@pytest.fixture(scope="module")
def data_dir(sample_dir, tmp_path_factory):
    """Copy the sample documents and pages to a temp directory, adding edge cases and duplicates."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, id_col, text_col in (
        ("documents", "doc_id", "text"),
        ("pages", "page_id", "html"),
    ):
        records = read_table(sample_dir, name)
        extra_texts = [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            *(record[text_col] for record in records[:10]),
        ]
        records += [
            {id_col: 10**12 + i, text_col: text} for i, text in enumerate(extra_texts)
        ]
        pq.write_table(pa.Table.from_pylist(records), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.shingle_components, queries_sql.SHINGLE_COMPONENTS),
        (queries.substring_dedup, queries_sql.SUBSTRING_DEDUP),
        (queries.warc_round_trip, queries_sql.WARC_ROUND_TRIP),
    ],
    ids=["shingle_components", "substring_dedup", "warc_round_trip"],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    with duckdb.connect() as db:
        for name in ("documents", "pages"):
            db.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        assert_same_rows(
            rows(query(spark, data_dir)), db.sql(sql).to_arrow_table().to_pylist()
        )
