"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

SHINGLE_COMPONENTS = f"""
WITH RECURSIVE
worded AS (SELECT doc_id, {_WORDS_SQL.format(_LOWERCASE_TEXT_SQL)} AS words FROM documents),
sets AS (
    SELECT doc_id, list_sort(list_distinct([
        array_to_string(words[i:i + 2], ' ')
        FOR i IN generate_series(1, greatest(len(words) - 2, least(len(words), 1)))
    ])) AS shingles
    FROM worded
),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON reached.other_id = links.doc_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id,
    if(len(shingles) = 0, doc_id, min(doc_id) OVER (PARTITION BY shingles)) AS representative,
    (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id AND other_id <> links.doc_id)
        AS n_links
FROM sets JOIN (SELECT doc_id, min(other_id) AS component_id FROM reached GROUP BY 1) USING (doc_id)
"""

SUBSTRING_DEDUP = f"""
WITH worded AS (SELECT doc_id, {_WORDS_SQL.format("text")} AS words FROM documents),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
        unnest([
            array_to_string(words[i:i + 34], ' ') FOR i IN generate_series(1, len(words) - 34)
        ]) AS passage
    FROM worded
),
counted AS (SELECT *, count(passage) OVER (PARTITION BY passage) AS n FROM placed),
judged AS (
    SELECT *, max(n) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) > 1 AS removed
    FROM counted
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM worded LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

WARC_ROUND_TRIP = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
referring AS (
    SELECT *,
        nullif(max(page_id) FILTER (strlen(payload) >= 1000) OVER copies, page_id) AS refers_to
    FROM payloads WINDOW copies AS (PARTITION BY payload)
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referring
"""
