"""DuckDB equivalents of the reports in :mod:`ovenlog.llm.queries` that can be expressed in SQL."""

WARC_RECORDS = """
SELECT page_id, payload_bytes, payload_digest, if(is_revisit, 'revisit', 'response') AS record_type,
       CASE WHEN is_revisit THEN first_id END AS refers_to
FROM (
    SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
           min(page_id) OVER (PARTITION BY payload) AS first_id,
           payload_bytes >= 100 AND page_id <> first_id AS is_revisit
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))"""

EXACT_DUPLICATES = r"""
SELECT doc_id, first(doc_id) OVER (PARTITION BY bare ORDER BY length(whole) DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY bare) AS group_size, doc_id = keep_id AS kept, sha256(bare) AS text_sha256
FROM (SELECT doc_id, coalesce(text, '') AS whole, regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g') AS bare
      FROM documents)"""

URL_VERDICTS = """
WITH rules(verdict, domain, prefix) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
),
parts AS (
    SELECT page_id, if(contains(url, '://'), url[strpos(url, '://') + 3:], '') AS rest,
           string_split_regex(rest, '[/?#]')[1] AS as_written,
           translate(as_written, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           string_split_regex(rest[length(host) + 1:], '[?#]')[1] AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(rules.verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""
