"""Exact DuckDB SQL reference implementations of selected corpus queries. Assumes unique ids."""

DEDUPLICATED_LINES = r"""
WITH split AS (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents),
lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split),
windows AS (
    SELECT doc_id, line_no, lead(line_no, 2) OVER own AS last_no,
        row_number() OVER own AS window_no,
        [line, lead(line) OVER own, lead(line, 2) OVER own] AS content
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    WINDOW own AS (PARTITION BY doc_id ORDER BY line_no)),
repeats AS (
    SELECT * FROM windows WHERE last_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, line_no) > 1),
openings AS (
    SELECT *, coalesce(
        window_no - lag(window_no) OVER (PARTITION BY doc_id ORDER BY line_no) > 3, true) AS opens
    FROM repeats),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY doc_id ORDER BY line_no) AS span_no FROM openings),
spans AS (
    SELECT doc_id, span_no, min(line_no) AS first_no, max(last_no) AS last_no
    FROM numbered GROUP BY ALL),
judged AS (
    SELECT lines.doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (span_no IS NULL), '') AS kept,
        count(span_no) AS n_removed_lines, count(DISTINCT span_no) AS n_spans
    FROM lines LEFT JOIN spans
        ON lines.doc_id = spans.doc_id AND line_no BETWEEN first_no AND last_no
    GROUP BY lines.doc_id)
SELECT doc_id, kept AS text, coalesce(n_removed_lines, 0) AS n_removed_lines,
    coalesce(n_spans, 0) AS n_spans
FROM documents LEFT JOIN judged USING (doc_id)
"""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE
split AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS word_no
    FROM split),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER own, lead(word, 2) OVER own,
        lead(word, 3) OVER own, lead(word, 4) OVER own) AS shingle
    FROM words WINDOW own AS (PARTITION BY doc_id ORDER BY word_no)
    QUALIFY word_no <= greatest(n_words - 4, 1)),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT one.doc_id, two.doc_id AS other
    FROM sized AS one JOIN sized AS two ON one.shingle = two.shingle AND one.doc_id <> two.doc_id
    GROUP BY one.doc_id, two.doc_id, one.size, two.size
    HAVING 5 * count(*) >= 4 * (one.size + two.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id),
classes AS (SELECT doc_id, min(other) AS class_id, count(*) AS class_size FROM reached GROUP BY ALL)
SELECT doc_id, class_id, count(other) AS n_links, class_size
FROM classes LEFT JOIN links USING (doc_id) GROUP BY ALL
"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 10) AS width, unnest(
        [array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]
    ) AS phrase
    FROM items WHERE len(words) > 0),
phrases AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS first_no, unnest(
        [array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]
    ) AS phrase
    FROM docs, (SELECT DISTINCT width FROM windows)),
hits AS (
    SELECT doc_id, item_id, unnest(range(first_no, first_no + width)) AS word_no
    FROM phrases JOIN windows USING (width, phrase)),
found AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (doc_id)
"""
