"""DuckDB reference implementations of the queries that can be expressed in SQL."""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), scores AS (
    SELECT asking.vec_id AS query_id, other.vec_id,
           list_dot_product(asking.vector, other.vector)::BIGINT AS score
    FROM vectors asking JOIN vectors other ON asking.vec_id <> other.vec_id
    WHERE asking.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER best_first)::INT AS rank, vec_id, score
FROM scores
WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 5
"""

LINE_DEDUP_SQL = """
WITH split AS (
    SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line FROM split
), trimmed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM lines
), windows AS (
    SELECT doc_id, line_no AS first_line, lead(line_no, 2) OVER onward AS last_line,
           [content, lead(content, 1) OVER onward, lead(content, 2) OVER onward] AS contents
    FROM trimmed
    WHERE content <> ''
    WINDOW onward AS (PARTITION BY doc_id ORDER BY line_no)
), later AS (
    SELECT * FROM windows
    WHERE last_line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first_line) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(first_line, last_line + 1)) AS line_no, true AS goes
    FROM later
), marked AS (
    SELECT doc_id, line_no, line, goes,
           lag(goes) OVER (PARTITION BY doc_id ORDER BY line_no) AS previous_goes
    FROM lines LEFT JOIN removed USING (doc_id, line_no)
)
SELECT doc_id,
       count(goes) AS n_removed_lines,
       count(goes) FILTER (previous_goes IS NULL) AS n_spans,
       CASE WHEN count(line) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (goes IS NULL), '')
       END AS text
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

SITE_VERDICTS_SQL = """
WITH rules(verdict, site, start) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), unescaped AS (
    SELECT *, [coalesce(array_to_string([
        CASE WHEN regexp_full_match(piece, '(?i)%([46][1-9a-f]|[57][0-9a]|3[0-9]|2[de]|5f|7e)')
             THEN url_decode(piece) WHEN piece[1] = '%' THEN upper(piece) ELSE piece END
        FOR piece IN regexp_extract_all(part, '%[0-9A-Fa-f]{2}|%|[^%]+')], ''), '')
        FOR part IN [regexp_replace(host, '(?s)^.*@|:[0-9]*$', '', 'g'), path]] AS plain
    FROM parts
), canonical AS (
    SELECT *, trim(regexp_replace(lower(plain[1]), '[.]+', '.', 'g'), '.') AS plain_host,
           list_reduce(string_split(plain[2], '/'), lambda so_far, step:
               CASE WHEN step = '..' THEN regexp_replace(so_far, '/[^/]*$', '')
                    WHEN step IN ('', '.') THEN so_far ELSE so_far || '/' || step END)
           || if(regexp_matches(plain[2], '/[.]{0,2}$'), '/', '') AS plain_path
    FROM unescaped
)
SELECT page_id, host, path, site || start AS rule,
       CASE WHEN site IS NOT NULL THEN rules.verdict
            WHEN regexp_matches(plain_host, 'casino|poker|porn|xxx|^([0-9][^/]*[.]){3}[0-9]')
              OR regexp_matches(plain_path, '/(cart|checkout|login|signup|wp-admin)/')
              OR regexp_matches(plain_path, '[.](css|exe|gif|jpg|js|mp3|mp4|png|zip)$') THEN 'block'
            ELSE 'allow' END AS verdict
FROM canonical LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, start)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""
