"""Reference SQL (DuckDB dialect) for the jobs over the stored index, the
stored matrix and the request log."""

from shelfwise.plans.folder_sql import (
    INVERSE_DOCUMENT_FREQUENCY_SQL,
    PY_SPACE,
    READ_ANY_FILE_SQL,
    READ_TEXT_FOLDER_SQL,
    index_sqls,
    keyword_sqls,
)

_BOOK = "The Midnight Cipher of Halholt.txt"

_INDEX = "(SELECT DISTINCT * FROM term_weights)"
_MATRIX = "(SELECT DISTINCT * FROM similarity_edges)"

DOCUMENT_NORMS_SQL = f"SELECT doc, sqrt(sum(tfidf * tfidf)) AS norm FROM {_INDEX} GROUP BY doc"

SHARED_TERMS_SQL = f"""
WITH p AS (SELECT * FROM {_INDEX} WHERE tfidf IS NOT NULL)
SELECT a.doc AS doc1, b.doc AS doc2, word, a.tfidf * b.tfidf AS dot FROM p a JOIN p b USING (word)
"""

DOT_PRODUCTS_SQL = f"""
SELECT doc1, doc2, sum(dot) AS dot_product FROM ({SHARED_TERMS_SQL}) GROUP BY doc1, doc2
"""

BUILD_SIMILARITY_MATRIX_FROM_INDEX_SQL = f"""
WITH p AS (SELECT * FROM {_INDEX} WHERE tfidf IS NOT NULL),
n AS (SELECT doc, sqrt(sum(tfidf * tfidf)) AS norm FROM p GROUP BY doc HAVING sqrt(sum(tfidf * tfidf)) > 0),
u AS (SELECT word, doc, tfidf / norm AS u FROM p JOIN n USING (doc))
SELECT a.doc AS doc1, b.doc AS doc2, sum(a.u * b.u) AS similarity FROM u a JOIN u b USING (word) GROUP BY 1, 2
"""

COSINE_FOR_REQUESTED_BOOKS_SQL = f"""
SELECT * FROM ({BUILD_SIMILARITY_MATRIX_FROM_INDEX_SQL})
WHERE doc1 IN (SELECT book FROM book_requests WHERE command = 'recommend' AND book IS NOT NULL)
"""

LIST_INDEXED_BOOKS_SQL = "SELECT DISTINCT doc FROM term_weights"

QUARANTINE_INDEX_ROWS_SQL = """
SELECT word, doc, count(*) AS copies,
  CASE WHEN any_value(tfidf) IS NULL THEN 'null_weight'
       WHEN any_value(tfidf) = 0 THEN 'zero_weight'
       WHEN any_value(tf) < 1 OR any_value(df) < 1 THEN 'bad_count'
       WHEN abs(any_value(tfidf) - any_value(tf) * any_value(idf)) > 1e-9 * abs(any_value(tf) * any_value(idf))
         THEN 'bad_weight'
       ELSE 'ok' END AS verdict
FROM term_weights GROUP BY word, doc
"""

_RANKED = f"""
SELECT doc1, CAST(row_number() OVER (PARTITION BY doc1 ORDER BY round(similarity, 9) DESC, doc2) AS INTEGER) AS rank,
       doc2, similarity
FROM {_MATRIX} WHERE doc1 <> doc2 AND similarity IS NOT NULL
QUALIFY rank <= 10
"""

RECOMMEND_FOR_BOOK_SQL = f"SELECT rank, doc2, similarity FROM ({_RANKED}) WHERE doc1 = '{_BOOK}'"
RECOMMEND_ALL_BOOKS_SQL = _RANKED

MATRIX_CONSISTENCY_REPORT_SQL = """
WITH s AS (SELECT * FROM similarity_edges),
p AS (SELECT doc1, doc2, count(*) AS n, bool_or(similarity IS NULL) AS has_null, max(similarity) AS v
      FROM s GROUP BY doc1, doc2),
d AS (SELECT doc1 AS d FROM s UNION SELECT doc2 FROM s)
SELECT doc1, doc2, 'repeated' AS issue FROM p WHERE n > 1
UNION ALL SELECT doc1, doc2, 'null' FROM p WHERE has_null
UNION ALL SELECT doc1, doc2, 'above_one' FROM p WHERE v > 1 + 1e-9
UNION ALL SELECT a.doc1, a.doc2, 'no_mirror' FROM p a
  WHERE a.doc1 <> a.doc2 AND NOT EXISTS (SELECT 1 FROM p b WHERE b.doc1 = a.doc2 AND b.doc2 = a.doc1)
UNION ALL SELECT a.doc1, a.doc2, 'asymmetric' FROM p a JOIN p b ON b.doc1 = a.doc2 AND b.doc2 = a.doc1
  WHERE a.doc1 <> a.doc2 AND abs(a.v - b.v) > 1e-9
UNION ALL SELECT d, d, 'no_diagonal' FROM d WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.doc1 = d.d AND p.doc2 = d.d)
"""

_REQUESTS = "(SELECT DISTINCT * FROM book_requests)"

ANSWER_RECOMMEND_REQUESTS_SQL = f"""
SELECT r.request_id, t.rank, t.doc2, t.similarity
FROM {_REQUESTS} r JOIN ({_RANKED}) t ON t.doc1 = r.book
WHERE r.command = 'recommend'
"""

ANSWER_SUMMARY_REQUESTS_SQL = f"""
WITH s AS ({keyword_sqls(READ_ANY_FILE_SQL)["summary"]})
SELECT r.request_id, s.doc, s.summary
FROM {_REQUESTS} r JOIN s ON s.doc = r.book
WHERE r.command = 'summarize'
"""

_NAMED = f"""
SELECT * FROM {_REQUESTS}
WHERE command IN ('recommend', 'summarize') AND book IS NOT NULL AND trim(book, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> ''
"""

MOST_REQUESTED_BOOKS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, book) AS INTEGER) AS rank, book, count(*) AS requests
FROM ({_NAMED}) GROUP BY book QUALIFY rank <= 20
"""

# Exact counts; the job's estimates must lie within 5% of these.
APPROX_DISTINCT_READERS_PER_BOOK_EXACT_SQL = f"""
SELECT book, count(DISTINCT user_id) AS readers FROM ({_NAMED}) GROUP BY book
"""

# Books not yet asked for, ranked per reader by summed similarity to the
# twenty nearest neighbours of each book the reader asked for.
RECOMMEND_FOR_READER_SQL = """
WITH m AS (
    SELECT DISTINCT doc1, doc2, similarity FROM similarity_edges
    WHERE doc1 <> doc2 AND similarity IS NOT NULL
),
rd AS (
    SELECT DISTINCT user_id, book AS doc FROM book_requests
    WHERE command IN ('recommend', 'summarize') AND book IS NOT NULL
),
scores AS (
    SELECT rd.user_id, m.doc2, sum(m.similarity) AS score
    FROM rd JOIN m ON m.doc1 = rd.doc
    GROUP BY rd.user_id, m.doc2
),
unread AS (
    SELECT s.* FROM scores s
    WHERE NOT EXISTS (SELECT 1 FROM rd WHERE rd.user_id = s.user_id AND rd.doc = s.doc2)
)
SELECT user_id, rank, doc2, score FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, doc2) AS rank
    FROM unread
) WHERE rank <= 10
"""

# Per word of either vocabulary: stored and recomputed document frequency
# and idf, and whether the word was added, removed, changed or kept.
INDEX_DRIFT_REPORT_SQL = f"""
WITH s AS (SELECT word, max(df) AS stored_df, max(idf) AS stored_idf FROM term_weights GROUP BY word),
c AS (SELECT word, df AS current_df, idf AS current_idf FROM ({INVERSE_DOCUMENT_FREQUENCY_SQL}))
SELECT coalesce(s.word, c.word) AS word, s.stored_df, c.current_df, c.current_df - s.stored_df AS df_change,
       s.stored_idf, c.current_idf,
       CASE WHEN s.stored_df IS NULL AND c.current_df IS NOT NULL THEN 'added'
            WHEN c.current_df IS NULL THEN 'removed'
            WHEN s.stored_df = c.current_df THEN 'same'
            ELSE 'changed' END AS status
FROM s FULL OUTER JOIN c ON s.word = c.word
"""

READERS_ALSO_ASKED_SQL = f"""
WITH r AS (SELECT DISTINCT user_id, book FROM book_requests
           WHERE command IN ('recommend', 'summarize') AND book IN (SELECT doc FROM ({READ_TEXT_FOLDER_SQL}))),
n AS (SELECT book, count(*) AS readers FROM r GROUP BY book),
p AS (SELECT a.book AS doc1, b.book AS doc2, count(*) AS shared_readers
      FROM r a JOIN r b ON a.user_id = b.user_id AND a.book <> b.book GROUP BY 1, 2),
s AS (SELECT doc1, doc2, shared_readers, shared_readers / sqrt(n1.readers * n2.readers) AS similarity
      FROM p JOIN n n1 ON n1.book = doc1 JOIN n n2 ON n2.book = doc2)
SELECT doc1, CAST(row_number() OVER (PARTITION BY doc1 ORDER BY round(similarity, 9) DESC, doc2) AS INTEGER) AS rank,
       doc2, shared_readers, similarity
FROM s QUALIFY rank <= 10
"""

EVALUATE_RECOMMENDATIONS_SQL = f"""
WITH r AS (SELECT DISTINCT request_id, user_id, command, book, requested_at FROM book_requests
           WHERE command IN ('recommend', 'summarize') AND book IN (SELECT doc1 FROM similarity_edges)),
t AS (SELECT a.request_id, any_value(a.book) AS book,
             arg_min(b.book, (b.requested_at, b.request_id)) AS next
      FROM r a JOIN r b ON a.user_id = b.user_id AND a.book <> b.book
        AND (b.requested_at, b.request_id) > (a.requested_at, a.request_id)
      WHERE a.command = 'recommend' GROUP BY a.request_id)
SELECT book, count(*) AS trials, count(rank) AS hits, avg(coalesce(1.0 / rank, 0)) AS mean_reciprocal_rank
FROM t LEFT JOIN ({RECOMMEND_ALL_BOOKS_SQL}) k ON k.doc1 = book AND k.doc2 = next GROUP BY book
"""

# Names and file names as (doc, text): trimmed, without a final ".txt".
_FILE_NAMES = f"SELECT doc, doc AS text FROM ({READ_TEXT_FOLDER_SQL})"
_UNKNOWN_NAMES = f"""
SELECT DISTINCT book AS doc, book AS text FROM book_requests
WHERE command IN ('recommend', 'summarize') AND book IS NOT NULL AND book NOT IN (SELECT doc FROM ({_FILE_NAMES}))
"""


def _name_counts(names_sql: str) -> str:
    cut = f"regexp_replace(regexp_replace(text, '^{PY_SPACE}+|{PY_SPACE}+$', '', 'g'), '\\.[tT][xX][tT]$', '')"
    return index_sqls(f"SELECT doc, {cut} AS text FROM ({names_sql})")["tf"]


SUGGEST_BOOKS_FOR_UNMATCHED_NAMES_SQL = f"""
WITH d AS (SELECT * FROM ({_name_counts(_FILE_NAMES)}) WHERE word <> ''),
q AS (SELECT * FROM ({_name_counts(_UNKNOWN_NAMES)}) WHERE word <> ''),
n AS (SELECT count(*) AS n FROM ({_FILE_NAMES})),
f AS (SELECT word, count(*) AS df FROM d GROUP BY word),
dw AS (SELECT doc, word, tf * (ln((n + 1) / (df + 1)) + 1) AS w FROM d JOIN f USING (word), n),
qw AS (SELECT doc AS name, word, tf * (ln((n + 1) / (coalesce(df, 0) + 1)) + 1) AS w FROM q LEFT JOIN f USING (word), n),
dn AS (SELECT doc, sqrt(sum(w * w)) AS l FROM dw GROUP BY doc),
qn AS (SELECT name, sqrt(sum(w * w)) AS l FROM qw GROUP BY name),
s AS (SELECT name, doc, sum(qw.w * dw.w) / any_value(qn.l * dn.l) AS score
      FROM qw JOIN dw USING (word) JOIN qn USING (name) JOIN dn USING (doc) GROUP BY name, doc)
SELECT name, row_number() OVER (PARTITION BY name ORDER BY round(score, 9) DESC, doc)::int AS rank, doc, score
FROM s QUALIFY rank <= 10
"""
