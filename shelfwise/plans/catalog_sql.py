"""Reference SQL (DuckDB dialect) for the link collector's jobs over
``ranking_pages`` and ``fetch_responses``.

DuckDB's regular expressions (RE2) read ``\\d`` as ASCII digits only, which
is enough here: book ids are ASCII decimal strings.
"""

from shelfwise.plans.folder_sql import (
    FOLDER,
    LENIENT_DECODE,
    PREPARE_CORPUS_SQL,
    PY_SPACE,
    RECOMMEND_FROM_FOLDER_ALL_SQL,
    UTF8_HEX,
    cosine_sql,
    index_sqls,
    keyword_sqls,
)

_LINK = '(?is)<a href="/ebooks/(\\d+)" title=".*?">(.+?)</a>'
_STRIP = f"'^{PY_SPACE}+|{PY_SPACE}+$'"

EXTRACT_LINKS_SQL = f"""
WITH m AS (
  SELECT page_id, regexp_extract_all(html, '{_LINK}', 1) AS ids, regexp_extract_all(html, '{_LINK}', 2) AS titles
  FROM ranking_pages WHERE html IS NOT NULL)
SELECT page_id, CAST(i - 1 AS INTEGER) AS pos, ids[i] AS item_id,
       regexp_replace(replace(titles[i], '&amp;', '&'), {_STRIP}, '', 'g') AS title
FROM (SELECT *, generate_subscripts(ids, 1) AS i FROM m)
"""

FIRST_DISTINCT_LINKS_SQL = f"""
WITH f AS (SELECT page_id, item_id, min(pos) AS pos, arg_min(title, pos) AS title
           FROM ({EXTRACT_LINKS_SQL}) GROUP BY page_id, item_id)
SELECT page_id, CAST(row_number() OVER (PARTITION BY page_id ORDER BY pos) AS INTEGER) AS seq, item_id, title
FROM f QUALIFY seq <= 100
"""

_NAME = f"""regexp_replace(regexp_replace(regexp_replace(title, '[\\\\/:*?"<>|]', '_', 'g'),
             '{PY_SPACE}+|-+', ' ', 'g'), {_STRIP}, '', 'g')"""

_MANIFEST = f"""
SELECT page_id, seq, item_id, title,
       'https://books.example.org/files/' || item_id || '/' || item_id || '-0.txt' AS url,
       CASE WHEN length(n) > 100 THEN regexp_replace(substr(n, 1, 100), '{PY_SPACE}+$', '') || '...' ELSE n END
         || '.txt' AS doc
FROM (SELECT *, {_NAME} AS n FROM ({FIRST_DISTINCT_LINKS_SQL}))
"""

MANIFEST_FROM_IDS_SQL = f"SELECT page_id, seq, item_id, url, doc FROM ({_MANIFEST})"

# True when every byte of the body belongs to a valid UTF-8 sequence.
_VALID = "octet_length(unhex(regexp_replace(hex(body), '(" + UTF8_HEX + ")|[0-9A-F]{2}', '\\1', 'g'))) = octet_length(body)"

_LATEST = f"""
SELECT url, status, body, coalesce({_VALID}, false) AS valid FROM (SELECT DISTINCT * FROM fetch_responses)
QUALIFY row_number() OVER (
  PARTITION BY url ORDER BY fetched_at DESC, coalesce(status BETWEEN 200 AND 299, false) DESC,
  status DESC NULLS LAST, error DESC NULLS LAST, sha256(body) DESC NULLS LAST) = 1
"""

_ENTRIES = f"""
SELECT m.*, l.status, l.body, l.valid,
  CASE WHEN l.status IS NULL THEN 'error'
       WHEN l.status BETWEEN 200 AND 299 AND l.valid THEN 'ok'
       WHEN l.status BETWEEN 200 AND 299 THEN 'error'
       WHEN l.status = 404 THEN 'not_found'
       ELSE 'http_error' END AS outcome
FROM ({_MANIFEST}) m LEFT JOIN ({_LATEST}) l USING (url)
"""

COLLECT_BOOKS_BY_LINK_PATTERN_SQL = f"""
SELECT page_id, seq, item_id, title, url, doc, outcome FROM ({_ENTRIES})
"""

FETCH_OUTCOME_COUNTS_SQL = f"""
SELECT page_id, outcome, count(*) AS entries FROM ({_ENTRIES}) GROUP BY page_id, outcome
"""

ASSEMBLE_CORPUS_SQL = f"""
SELECT doc, arg_max(decode(body), page_id * 1000000 + seq) AS text
FROM ({_ENTRIES}) WHERE outcome = 'ok' GROUP BY doc
"""

ASSEMBLE_CORPUS_LENIENT_SQL = f"""
SELECT doc, arg_max(
  CASE WHEN outcome = 'ok' THEN decode(body)
       ELSE replace(replace({LENIENT_DECODE.format(c='body')}, chr(13) || chr(10), chr(10)), chr(13), chr(10)) END,
  page_id * 1000000 + seq) AS text
FROM ({_ENTRIES})
WHERE outcome = 'ok' OR (status BETWEEN 200 AND 299 AND body IS NOT NULL)
GROUP BY doc
"""

_FETCHED_PREPARED = f"""
SELECT doc, text FROM (
  SELECT doc, regexp_replace(text, {_STRIP}, '', 'g') AS text FROM ({ASSEMBLE_CORPUS_SQL}))
WHERE text IS NOT NULL AND text <> ''
"""

CORPUS_FROM_FETCHES_TO_INDEX_SQL = index_sqls(_FETCHED_PREPARED)["index"]

KEYWORD_SUMMARY_FOR_FETCHED_BOOKS_SQL = keyword_sqls(ASSEMBLE_CORPUS_SQL)["summary"]

RECOMMEND_FOR_FETCHED_CORPUS_SQL = f"""
SELECT doc1, CAST(row_number() OVER (PARTITION BY doc1 ORDER BY round(similarity, 9) DESC, doc2) AS INTEGER) AS rank,
       doc2, similarity
FROM ({cosine_sql(CORPUS_FROM_FETCHES_TO_INDEX_SQL)}) WHERE doc1 <> doc2
QUALIFY rank <= 10
"""

UPDATE_FOLDER_FROM_FETCHES_SQL = f"""
WITH new AS (
  SELECT '{FOLDER}' || doc AS path, arg_max(body, page_id * 1000000 + seq) AS content
  FROM ({_ENTRIES}) WHERE outcome = 'ok' GROUP BY doc)
SELECT path, content FROM text_files WHERE path NOT IN (SELECT path FROM new)
UNION ALL SELECT path, content FROM new
"""

_UPDATED_CORPUS = PREPARE_CORPUS_SQL.replace("FROM text_files", f"FROM ({UPDATE_FOLDER_FROM_FETCHES_SQL})")
_UPDATED_RECOMMENDATIONS = f"""
SELECT doc1, CAST(row_number() OVER (PARTITION BY doc1 ORDER BY round(similarity, 9) DESC, doc2) AS INTEGER) AS rank, doc2
FROM ({cosine_sql(index_sqls(_UPDATED_CORPUS)["index"])}) WHERE doc1 <> doc2
QUALIFY rank <= 10
"""
UPDATE_LIBRARY_AND_RECOMMENDATIONS_SQL = f"""
WITH e AS ({RECOMMEND_FROM_FOLDER_ALL_SQL}), n AS ({_UPDATED_RECOMMENDATIONS})
SELECT doc1, doc2, e.rank AS earlier_rank, n.rank AS rank
FROM e FULL JOIN n USING (doc1, doc2)
WHERE e.rank IS DISTINCT FROM n.rank
"""
