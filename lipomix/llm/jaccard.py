"""Exact Jaccard similarity join of documents on their sets of word shingles.

Links (pairs that meet the threshold) are found by T-occurrence search (:mod:`divide_skip`) in an
inverted index partitioned into cells with a bounded number of documents. Spark routes documents to
the cells they need to probe:

1. Documents with too many shingles that no other document has cannot reach the required overlap
   and are pruned.
2. Identical sets are deduplicated and represented by their smallest ``doc_id``.
3. Prefix filtering: with shingles ordered by ascending document frequency, two linked sets share a
   shingle in their prefixes. A document probes only the cells with postings for its own prefix.

Text is split into words on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle
becomes a single shingle; a null or wordless text has no shingles and no links. Shingles are
compared by 64-bit hashes. Rows are deduplicated by ``doc_id``, keeping the greatest text, and rows
with a null id are skipped. Texts are never truncated, the threshold is inclusive, other columns
are ignored, and an empty table gives an empty result.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from lipomix.llm.arrays import (
    list_array,
    list_view,
    lengths_to_offsets,
    offsets_to_segment_ids,
    split_batches,
    sorted_distinct,
    split_words,
    window_hashes,
    word_hashes,
)
from lipomix.llm.components import connected_components, filter_minority_labels
from lipomix.llm.crowds import count_links_within_clusters
from lipomix.llm.divide_skip import InvertedIndex
from lipomix.llm.documents import get_texts_by_id, deduplicate_by_key
from lipomix.llm.repeats import BATCH_BYTES, Occurrences, find_duplicate_spans
from lipomix.llm.staging import frees_stages, stage

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Upper bounds on the average cell size. These do not affect the result.
CELL_DOCUMENTS = 256
CELL_SHINGLES = 1 << 20


@frees_stages
def jaccard_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    count_links: bool = False,
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, its component's smallest id.

    ``representative`` is the smallest id with an identical set. Documents probe their own cell
    first, then only cells that could connect them to another component, so the cost for a cluster
    of near-duplicates scales with its size rather than its number of pairs.

    ``count_links`` adds ``n_links``, the number of other documents each one links to. Links between
    documents with the same anchor are counted as described in :mod:`crowds`.
    """
    join = _SimilarityJoin(docs, shingle_words, threshold)
    local_components = stage(join.search_own_cells())
    cell_members = local_components.filter("resident").select("doc_id", "cell", "label")
    entries = stage(join.short_lists.join(cell_members, "doc_id"))
    cross_cell_links = join.search_cells(
        cell_members,
        _visits(filter_minority_labels(entries, "shingle"), entries),
        _new_links,
    )
    links = local_components.select("doc_id", "least").union(
        cross_cell_links.select("doc_id", "other_id")
    )
    components = connected_components(links).withColumnRenamed(
        "doc_id", "representative"
    )
    classes = stage(join.classes.join(components, "representative", "left"))
    count_cols = []
    if count_links:
        classes = classes.join(stage(join.linked_copies()), "representative", "left")
        count_cols = [expr("nvl(copies - 1, 0) + nvl(linked_copies, 0) AS n_links")]
    return join.sets.join(classes, "digest", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "representative", "doc_id").alias("component_id"),
        coalesce("representative", "doc_id").alias("representative"),
        *count_cols,
    )


@frees_stages
def jaccard_links(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return all links between distinct sets as ``doc_id`` < ``other_id`` and ``similarity``.

    Each set is identified by its ``representative`` from :func:`jaccard_components`.
    """
    return (
        _SimilarityJoin(docs, shingle_words, threshold)
        .links()
        .select("doc_id", "other_id", "similarity")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the document with the smallest id in each component, plus rows with a null id."""
    duplicates = jaccard_components(docs, shingle_words, threshold).filter(
        "doc_id <> component_id"
    )
    unique_docs = deduplicate_by_key(docs)
    return unique_docs.join(
        duplicates.hint("merge"),
        unique_docs["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )


class _SimilarityJoin:
    """Staged tables for the join: candidate sets, cell assignments and prefix posting lists."""

    def __init__(self, docs: DataFrame, shingle_words: int, threshold: float):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must lie in (0, 1]."
            )
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)
        self.sets = stage(self._shingle_sets(get_texts_by_id(docs), shingle_words))
        candidates = self.sets.filter("viable")
        self.classes = stage(
            candidates.groupBy("digest").agg(
                F.min("doc_id").alias("representative"), count("*").alias("copies")
            )
        )
        representatives = self.classes.selectExpr("representative AS doc_id", "copies")
        self.distinct = stage(
            candidates.join(representatives, "doc_id").select(
                "doc_id", "shingles", "copies"
            )
        )
        self.short_lists = stage(self._short_lists(stage(self._rarest_shingles())))
        self.homes = stage(self._homes())

    def _shingle_sets(self, texts: DataFrame, shingle_words: int) -> DataFrame:
        texts = texts.withColumnRenamed("doc_id", "text_id")
        duplicate_spans = find_duplicate_spans(
            texts, partial(_shingle_occurrences, shingle_words)
        )
        texts_with_counts = texts.join(
            stage(duplicate_spans.select("text_id", "n_repeated")), "text_id", "left"
        )
        return texts_with_counts.mapInArrow(
            partial(_summarize_shingle_sets, shingle_words, self.threshold),
            "doc_id long, n_shingles long, digest binary, viable boolean, shingles array<long>",
        )

    def _rarest_shingles(self) -> DataFrame:
        """Return each set's shared prefix shingles; ``rest`` is the suffix length from each one."""
        num, den = self.threshold.as_integer_ratio()
        sets_with_size = self.distinct.selectExpr(
            "doc_id", "bigint(size(shingles)) AS size", "shingles"
        )
        postings = sets_with_size.selectExpr(
            "doc_id", "size", "explode(shingles) AS shingle"
        )
        frequencies = stage(postings.groupBy("shingle").count().filter("count > 1"))
        frequency_window = Window.partitionBy("doc_id").orderBy(
            desc("count"), "shingle"
        )
        return (
            postings.join(frequencies, "shingle")
            .withColumn("rest", row_number().over(frequency_window).cast("long"))
            .filter(f"rest * {den} >= size * {num}")
        )

    def _short_lists(self, prefixes: DataFrame) -> DataFrame:
        """Keep the postings that could be the first shingle shared by two linked sets.

        Each also carries the ``anchor`` of its posting list, the member with the fewest rare
        shingles. In a cluster of near-duplicates, that is the text the others were derived from.
        """
        num, den = self.threshold.as_integer_ratio()
        anchor_key = expr(
            "struct(count, rest / size AS shared, -doc_id AS early, doc_id)"
        )
        shingle_stats = prefixes.groupBy("shingle").agg(
            count("*").alias("members"),
            F.min("size").alias("smallest"),
            F.max(anchor_key).alias("anchor"),
        )
        return (
            prefixes.join(stage(shingle_stats.filter("members > 1")), "shingle")
            .filter(f"rest * {num + den} >= (size + smallest) * {num}")
            .select(
                "shingle", "doc_id", "size", struct("members", "anchor").alias("choice")
            )
        )

    def _homes(self) -> DataFrame:
        """Assign each set to a cell by the anchor of its longest prefix posting list.

        Oversized clusters are split into several cells by ``doc_id`` hash.
        """
        doc_anchors = stage(
            self.short_lists.groupBy("doc_id", "size").agg(
                F.max("choice").anchor.doc_id.alias("anchor")
            )
        )
        load = greatest(count("*") / CELL_DOCUMENTS, F.sum("size") / CELL_SHINGLES)
        n_sets = count("*").alias("n_sets")
        cluster_sizes = stage(
            doc_anchors.groupBy("anchor").agg(ceil(load).alias("n_cells"), n_sets)
        )
        cell = struct("anchor", pmod(xxhash64("doc_id"), "n_cells").alias("part"))
        return doc_anchors.join(cluster_sizes, "anchor").select(
            "doc_id", cell.alias("cell"), "n_sets"
        )

    def links(self) -> DataFrame:
        """Return each link between distinct sets once, with the number of copies of both sets."""
        cell_members = self.homes.selectExpr("doc_id", "cell", "doc_id AS label")
        entries = stage(self.short_lists.join(cell_members, "doc_id"))
        # Null out the cell so that each set also probes its own cell.
        query_entries = entries.withColumn("cell", lit(None))
        return self.search_cells(
            cell_members, _visits(query_entries, entries), _all_links
        )

    def linked_copies(self) -> DataFrame:
        """Count each set's linked documents, excluding its own copies, without shuffling pairs."""
        members = self.homes.selectExpr("doc_id", "cell.anchor AS crowd", "n_sets")
        members = members.filter("n_sets > 1").join(self.distinct, "doc_id")
        endpoints_expr = (
            "stack(2, doc_id, other_copies, other_id, copies) AS (representative, n)"
        )
        cross_cluster_counts = self._links_between_crowds().selectExpr(endpoints_expr)
        counts = cross_cluster_counts.union(
            count_links_within_clusters(members, self.threshold)
        )
        return counts.groupBy("representative").agg(F.sum("n").alias("linked_copies"))

    def _links_between_crowds(self) -> DataFrame:
        """Return links between sets with different anchors, probing only other clusters' cells."""
        cell_members = self.homes.selectExpr("doc_id", "cell", "cell.anchor AS label")
        entries = stage(self.short_lists.join(cell_members, "doc_id"))
        cells = stage(entries.selectExpr("shingle", "label AS host", "cell").distinct())
        probes = (
            entries.drop("cell")
            .join(stage(cells.select("shingle", "host").distinct()), "shingle")
            .filter("label < host")
            .join(cells, ["shingle", "host"])
        )
        return self.search_cells(cell_members, probes, _all_links)

    def search_own_cells(self) -> DataFrame:
        """Find connected components within each cell, adding its anchor as a non-member row."""
        anchors = self.homes.selectExpr(
            "cell.anchor AS doc_id", "cell", "false AS resident"
        )
        cell_members = self.homes.select("doc_id", "cell", lit(True).alias("resident"))
        threshold = self.threshold
        return (
            cell_members.union(anchors.distinct())
            .join(self.distinct, "doc_id")
            .groupBy("cell")
            .applyInArrow(
                lambda cell: _label_cell_components(cell, threshold),
                "doc_id long, cell struct<anchor: long, part: long>, resident boolean,"
                " label long, least long",
            )
        )

    def search_cells(
        self, cell_members: DataFrame, probes: DataFrame, search_fn
    ) -> DataFrame:
        """Run ``search_fn`` for each probe's ``doc_id`` and ``label`` in its target ``cell``."""
        probes = stage(probes.select("doc_id", "cell", "label").distinct())
        # Replicate heavily probed cells and salt their probes to keep the group size bounded.
        n_salts = ceil(count("*") / CELL_DOCUMENTS).alias("n_shifts")
        salt_counts = stage(probes.groupBy("cell").agg(n_salts))
        replicated_members = cell_members.join(salt_counts, "cell").selectExpr(
            "*", "true AS resident", "explode(sequence(0, n_shifts - 1)) AS shift"
        )
        salted_probes = probes.join(salt_counts, "cell").selectExpr(
            "*", "false AS resident", "pmod(hash(doc_id), n_shifts) AS shift"
        )
        threshold = self.threshold
        return (
            replicated_members.unionByName(salted_probes)
            .join(self.distinct, "doc_id")
            .groupBy("cell", "shift")
            .applyInArrow(
                lambda cell: _probe_cell(cell, threshold, search_fn),
                "doc_id long, other_id long, copies long, other_copies long, similarity double",
            )
        )


def _visits(query_entries: DataFrame, entries: DataFrame) -> DataFrame:
    """Route each query entry to the other cells that have ``entries`` for the same shingle."""
    shingle_cells = stage(entries.selectExpr("shingle", "cell AS target").distinct())
    probes = query_entries.join(shingle_cells, "shingle").filter("NOT cell <=> target")
    return probes.withColumn("cell", col("target"))


def _shingles(shingle_words: int, texts: pa.Array) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = split_words(pc.ascii_lower(texts))
    hashes = word_hashes(words)
    windows = window_hashes(hashes, shingle_words)
    offsets = words.offsets.tolist()
    return [
        (
            sorted_distinct(windows[start : stop - shingle_words + 1])
            if stop - start >= shingle_words
            else window_hashes(hashes[start:stop], stop - start)
        )
        for start, stop in zip(offsets, offsets[1:], strict=False)
    ]


def _shingle_occurrences(shingle_words: int, texts: pa.Array) -> Occurrences:
    sets = _shingles(shingle_words, texts)
    offsets = lengths_to_offsets([len(shingles) for shingles in sets])
    row_ids = offsets_to_segment_ids(offsets)
    return Occurrences(
        row_ids, np.arange(len(row_ids)) - offsets[row_ids], np.concatenate(sets)
    )


def _summarize_shingle_sets(
    shingle_words: int, threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each set's size and digest, plus its shingles if enough are shared to allow a link."""
    num, den = threshold.as_integer_ratio()
    for batch in split_batches(batches, BATCH_BYTES):
        sets = _shingles(shingle_words, batch["text"])
        sizes = np.array([len(shingles) for shingles in sets])
        is_candidate = (sizes > 0) & (
            batch["n_repeated"].fill_null(0).to_numpy() * den >= sizes * num
        )
        candidate_shingles = np.concatenate(sets)[np.repeat(is_candidate, sizes)].view(
            np.int64
        )
        yield pa.record_batch(
            {
                "doc_id": batch["text_id"],
                "n_shingles": sizes,
                "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "viable": is_candidate,
                "shingles": list_array(
                    candidate_shingles, lengths_to_offsets(sizes * is_candidate)
                ),
            }
        )


def _unpack_shingle_sets(rows: pa.Table) -> list[np.ndarray]:
    shingles, offsets = list_view(rows["shingles"])
    return np.split(shingles, offsets[1:-1])


def _label_cell_components(cell: pa.Table, threshold: Fraction) -> pa.Table:
    """Label each set with the first id in its connected component, with the anchor sorted first."""
    cell = cell.sort_by([("resident", "ascending"), ("doc_id", "ascending")])
    ids = cell["doc_id"].to_numpy()
    sets = _unpack_shingle_sets(cell)
    index = InvertedIndex(sets)
    positions = np.arange(len(sets))
    roots = positions.copy()
    for set_idx, shingles in enumerate(sets):
        for match_idx, _ in _one_link_per_label(
            index, shingles, threshold, roots, positions < set_idx
        ):
            min_root, max_root = sorted((roots[set_idx], roots[match_idx]))
            roots[roots == max_root] = min_root
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    labelled = cell.select(["doc_id", "cell", "resident"]).append_column(
        "label", [ids[roots]]
    )
    return labelled.append_column("least", [min_ids[roots]])


def _probe_cell(cell: pa.Table, threshold: Fraction, search_fn) -> pa.Table:
    members = cell.filter(cell["resident"]).sort_by("doc_id")
    probes = cell.filter(pc.invert(cell["resident"]))
    ids = members["doc_id"].to_pylist()
    labels = members["label"].to_numpy()
    sets = _unpack_shingle_sets(members)
    index, links = InvertedIndex(sets), []
    member_copies = members["copies"].to_pylist()
    probe_columns = (probes[name].to_pylist() for name in ("doc_id", "label", "copies"))
    for doc_id, label, copies, shingles in zip(
        *probe_columns, _unpack_shingle_sets(probes), strict=True
    ):
        for match_idx, overlap in search_fn(index, shingles, threshold, labels, label):
            similarity = overlap / (len(shingles) + len(sets[match_idx]) - overlap)
            links.append(
                (doc_id, ids[match_idx], copies, member_copies[match_idx], similarity)
            )
    fields = [
        (name, pa.int64()) for name in ("doc_id", "other_id", "copies", "other_copies")
    ]
    link_type = pa.struct([*fields, ("similarity", pa.float64())])
    return pa.Table.from_struct_array(pa.array(links, link_type))


def _all_links(
    index: InvertedIndex,
    query: np.ndarray,
    threshold: Fraction,
    labels: np.ndarray,
    own: int,
) -> Iterator[tuple[int, int]]:
    return index.search(query, threshold, labels > own)


def _new_links(
    index: InvertedIndex,
    query: np.ndarray,
    threshold: Fraction,
    labels: np.ndarray,
    own: int,
) -> Iterator[tuple[int, int]]:
    return _one_link_per_label(index, query, threshold, labels, labels != own)


def _one_link_per_label(
    index: InvertedIndex,
    query: np.ndarray,
    threshold: Fraction,
    labels: np.ndarray,
    candidate_mask: np.ndarray,
) -> Iterator[tuple[int, int]]:
    """Yield at most one match per label, since sets with the same label are already connected."""
    while hit := next(index.search(query, threshold, candidate_mask), None):
        candidate_mask = candidate_mask & (labels != labels[hit[0]])
        candidate_mask[: hit[0]] = False
        yield hit
