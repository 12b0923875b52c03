"""Main text extraction from web pages using per-host consensus.

Scoring a page in isolation is unreliable: a long comment thread can outscore a short article.
However, a site puts its articles in the same place on every page. Each page therefore scores its
containers and votes for their DOM paths (tags and classes), votes are aggregated per host, and a
second pass extracts text from the host's top-ranked paths. The same aggregation detects boilerplate
paths whose text never changes, such as notices.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    count_if,
    expr,
    lit,
    lower,
    nullif,
    regexp_extract,
    sort_array,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lipomix.llm.arrays import split_batches
from lipomix.llm.documents import sanitize_text
from lipomix.llm.html_blocks import Container, Page
from lipomix.llm.staging import frees_stages, stage
from lipomix.operators.joins import lookup

# Minimum fraction of a host's pages on which a path must score highest or have identical text.
# This bounds the size of each host's path lists regardless of its page count.
MIN_PAGE_SHARE = 0.1
MIN_BOILERPLATE_PAGES = 3
# A consensus path scoring below this fraction of the page's best score belongs to another layout.
MIN_SCORE_RATIO = 0.05
BATCH_BYTES = 2 << 20

_VOTES_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "path": pa.string(),
        "vote": pa.int64(),
        "won": pa.bool_(),
        "vouched": pa.bool_(),
        "checksum": pa.int64(),
        "page_checksum": pa.int64(),
    }
)


def extract_main_text(
    pages: DataFrame, consensus: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url`` and the extracted article ``text`` for each row of ``pages``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles, markup and reader
    comments are removed. Character references are decoded, whitespace within a block is collapsed,
    and blocks are joined with newlines in document order. ``consensus`` is the output of
    :func:`host_consensus`, computed from ``pages`` by default; reusing one from an earlier crawl
    saves a pass.

    Null or empty ``html`` and boilerplate-only pages produce empty text. A page falls back to its
    own scores if its URL has no host or it lacks the host's paths. Score ties go to the container
    that opens first, and vote ties to the path that sorts first. Duplicate rows each vote and are
    each returned. Pages are never truncated, other columns are ignored, and empty input produces
    empty output.
    """
    consensus = host_consensus(pages) if consensus is None else consensus
    joined = lookup(_with_host(pages), consensus, "host", spread_by="page_id")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_BYTES, "html"):
            columns = (batch[name].to_pylist() for name in ("html", "winners", "fixed"))
            texts = pa.array(
                [extract_page_text(*page) for page in zip(*columns, strict=True)],
                pa.string(),
            )
            yield batch.select(["page_id", "url"]).append_column("text", texts)

    return joined.mapInArrow(
        extract, joined.selectExpr("page_id", "url", "html AS text").schema
    )


@frees_stages
def host_consensus(pages: DataFrame) -> DataFrame:
    """Compute the content paths (``winners``) and boilerplate paths (``fixed``) of each ``host``.

    Content paths are sorted by votes, descending. A path is boilerplate if its text is the same on
    three or more pages that are not all duplicates of each other.
    """
    valid_pages = _with_host(pages).where("host IS NOT NULL AND html <> ''")
    path_stats = (
        valid_pages.select("host", "html")
        .mapInArrow(_compute_batch_votes, from_arrow_schema(_VOTES_SCHEMA))
        .groupBy("host", "path")
        .agg(
            F.sum("vote").alias("votes"),
            count_if("won").alias("n_won"),
            count("*").alias("n_pages"),
            expr(
                f"""count(*) >= {MIN_BOILERPLATE_PAGES} AND min(checksum) = max(checksum)
                AND min(page_checksum) < max(page_checksum) AND NOT every(vouched) AS is_fixed"""
            ),
        )
    )
    path_stats = stage(path_stats.where("n_won > 0 OR is_fixed"))
    quorums = path_stats.groupBy("host").agg(
        (F.sum("n_won") * MIN_PAGE_SHARE).alias("quorum")
    )
    ranked = sort_array(collect_list(expr("IF(is_fixed, NULL, struct(-votes, path))")))
    return (
        lookup(path_stats, quorums, "host", spread_by="path")
        .where("IF(is_fixed, n_pages, n_won) >= quorum")
        .groupBy("host")
        .agg(
            ranked["path"].alias("winners"),
            sort_array(collect_list(expr("IF(is_fixed, path, NULL)"))).alias("fixed"),
        )
    )


def extract_page_text(
    html: str,
    content_paths: Sequence[str] | None,
    boilerplate_paths: Sequence[str] | None,
) -> str:
    """Extract text from the first suitable content path, or else from the page's best container."""
    page = Page(html, set(boilerplate_paths or ()))
    page_best = page.best()
    candidates = (page.best(path) for path in content_paths or ())
    return page.text(
        next(
            (c for c in candidates if c and _should_use_consensus(c, page_best)),
            page_best,
        )
    )


def host_of(url: Column | str = "url") -> Column:
    """Extract a URL's lowercase host without user info, port or leading "www."; null if absent."""
    pattern = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
    return nullif(regexp_extract(lower(url), pattern, 1), lit(""))


def _with_host(pages: DataFrame) -> DataFrame:
    return pages.select(
        "page_id", "url", host_of().alias("host"), sanitize_text("html").alias("html")
    )


def _should_use_consensus(candidate: Container, page_best: Container) -> bool:
    """Return whether to prefer the consensus ``candidate`` over the page's best container.

    A host may have several layouts that use the same path for different content.
    """
    if candidate.bonus > 1:
        return True
    return page_best.bonus == 1 and candidate.score >= MIN_SCORE_RATIO * page_best.score


def _compute_batch_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, BATCH_BYTES, "html"):
        pages = zip(batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True)
        votes = [
            vote
            for host, html in pages
            for vote in _compute_page_votes(host, Page(html))
        ]
        yield pa.RecordBatch.from_pylist(votes, _VOTES_SCHEMA)


def _compute_page_votes(host: str, page: Page) -> Iterator[dict]:
    """Yield a vote for each path with text, in thousandths of the page's best score.

    Votes are integers so that they sum exactly. Containers marked as articles, and those holding
    most of their text, are flagged as ``vouched``. This protects their text from boilerplate
    removal even if every page on the host duplicates it.
    """
    best, protected, by_path = page.best(), set(), {}
    if not best.score:
        return
    for node in page.containers:
        if node.bonus > 1 or (
            node.parent in protected and 2 * node.chars > node.parent.chars
        ):
            protected.add(node)
        if node.chars:
            by_path.setdefault(node.path, []).append(node)
    for node in reversed(page.containers):
        if node in protected:
            protected.add(node.parent)
    for path, containers in by_path.items():
        yield {
            "host": host,
            "path": path,
            "vote": round(1000 * max(node.score for node in containers) / best.score),
            "won": path == best.path,
            "vouched": not protected.isdisjoint(containers),
            "checksum": sum(node.checksum for node in containers),
            "page_checksum": page.containers[0].checksum,
        }
