"""CLI tests. The toxic text and secret tokens in this file are synthetic."""

import pytest
from pyspark.sql.functions import col, expr

from lipomix.llm import cli, queries
from lipomix.llm.secret_scan import MARKER
from lipomix.sources.tables import create_local_table
from tests.llm.corpora import make_documents_df, generate_text
from tests.support import collect_by_key, rows

TOKENIZER = queries.tokenizer_file(queries.WORD_TOKENIZER)


@pytest.fixture
def run(spark, tmp_path):
    """Run a command on a DataFrame or a previous command's output and return the output path."""

    def run_command(command, source, **options):
        if hasattr(source, "write"):
            source.write.parquet(source := str(tmp_path / f"{command}-input"))
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        cli.main([command, source, str(tmp_path / command), *flags])
        return str(tmp_path / command)

    return run_command


def read_texts_by_key(spark, path, key="doc_id", column="text"):
    return {
        i: row[column]
        for i, row in collect_by_key(spark.read.parquet(path), key).items()
    }


def test_saved_toxicity_classifier_filters_new_corpus(spark, run, tmp_path):
    texts = [f"{generate_text(30, i)}{' dimwit' * (i % 4 == 0)}" for i in range(200)]
    labels_df = spark.range(200).selectExpr("id AS doc_id", "int(id % 4 = 0) AS toxic")
    labels_df.write.parquet(str(tmp_path / "labels"))
    model_path = run(
        "train-toxicity", make_documents_df(spark, texts), labels=tmp_path / "labels"
    )
    filtered_path = run(
        "drop-toxic",
        make_documents_df(spark, ["you dimwit", generate_text(30, -1), None]),
        model=model_path,
    )
    assert read_texts_by_key(spark, filtered_path) == {
        1: generate_text(30, -1),
        2: None,
    }


def test_redact_uses_model_trained_on_labelled_findings(spark, run):
    texts = [f"token = {pow(7, 99 + i, 16**32):032x}" for i in range(60)]
    docs_df = make_documents_df(spark, texts).withColumn(
        "source", expr("if(doc_id < 30, 'live', 'demo')")
    )
    findings_df = spark.read.parquet(run("find-secrets", docs_df))
    labelled_df = findings_df.withColumn("is_secret", col("path") == "live")
    redacted_path = run(
        "redact", docs_df, model=run("train-secrets", labelled_df, tokenizer=TOKENIZER)
    )
    assert read_texts_by_key(spark, redacted_path) == dict(
        enumerate([f"token = {MARKER}"] * 30 + texts[30:])
    )


def test_extract_resolves_revisit_when_original_response_is_filtered_out(spark, run):
    bodies = {
        1: generate_text(300, 0),
        2: "<p>größer</p>",
        3: generate_text(300, 0),
        4: generate_text(300, 0),
    }
    pages = [(i, f"https://example.com/{i}", html) for i, html in bodies.items()]
    archive_path = run(
        "archive",
        create_local_table(spark, pages, "page_id long, url string, html string"),
    )
    output_path = run(
        "extract", f"{archive_path}/index", archives=archive_path, where="page_id < 4"
    )
    assert read_texts_by_key(spark, output_path, "page_id", "html") == {
        i: bodies[i] for i in (1, 2, 3)
    }


def test_shards_can_be_packed_into_full_sequences(spark, run):
    shards_path = run(
        "shard",
        make_documents_df(spark, [generate_text(20, i) for i in range(6)]),
        shards=2,
    )
    packed_path = run("pack", shards_path, tokenizer=TOKENIZER, end_id=2, window=64)
    sequences = rows(spark.read.parquet(packed_path))
    assert {len(sequence["ids"]) for sequence in sequences} == {4 * 64}
    assert {i for sequence in sequences for i in sequence["doc_ids"]} == set(range(6))


def test_layouts_are_reusable_across_crawls(spark, run):
    def make_crawl_df(articles):
        boilerplate = f'<div class="b">{generate_text(30, -1)}</div>'
        pages = [
            (0, "http://a.example", f'<div class="a">{article}</div>{boilerplate}')
            for article in articles
        ]
        return create_local_table(spark, pages, "page_id long, url string, html string")

    layouts_path = run(
        "vote-on-layouts", make_crawl_df(generate_text(200, i) for i in range(3))
    )
    output_path = run("main-text", make_crawl_df(["Short."]), layouts=layouts_path)
    assert read_texts_by_key(spark, output_path, "page_id") == {0: "Short."}


def test_compress_and_align_write_codes_and_links_to_subfolders(spark, run):
    vectors_df = spark.range(50).selectExpr(
        "id AS vec_id", "array(id % 2, 0D) AS embedding"
    )
    codes_df = spark.read.parquet(
        run("compress", vectors_df, parts=2, entries=2) + "/codes"
    )
    assert {(row["code"], row["error"]) for row in rows(codes_df)} == {
        (b"\0\0", 0),
        (b"\1\0", 0),
    }

    path_a, path_b = map(
        queries.tokenizer_file, (queries.BYTE_TOKENIZER, queries.PIECE_TOKENIZER)
    )
    links_df = spark.read.parquet(
        run("align", make_documents_df(spark, ["the the"]), a=path_a, b=path_b)
        + "/links"
    )
    assert [(row["n_linked"], row["is_best"]) for row in rows(links_df)] == [(2, True)]


def test_fails_fast_when_output_exists(spark, tmp_path):
    with pytest.raises(SystemExit, match="exists already"):
        cli.main(["remove-repeats", str(tmp_path / "absent"), str(tmp_path)])


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert "Parquet table to read" in capsys.readouterr().out
