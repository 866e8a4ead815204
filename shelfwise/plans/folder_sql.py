"""Reference SQL (DuckDB dialect) for the folder jobs.

Each constant states, independently of the Spark code, what one job returns,
over views named like the tables (``text_files``). Tests run both and
compare. The SQL is written for clarity, not speed.
"""

from shelfwise.functions.stopwords import INDEX_STOP, KEYWORD_STOP

FOLDER = "/data/library/books/"

# Valid UTF-8 byte sequences, written over upper-case hex digits.
UTF8_HEX = (
    "[0-7][0-9A-F]"
    "|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]"
    "|E0[AB][0-9A-F][89AB][0-9A-F]"
    "|(?:E[1-9A-C]|E[EF])[89AB][0-9A-F][89AB][0-9A-F]"
    "|ED[89][0-9A-F][89AB][0-9A-F]"
    "|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
    "|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
    "|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
)

# Bytes to text keeping valid sequences and dropping every other byte.
LENIENT_DECODE = (
    "decode(unhex(regexp_replace(hex({c}), "
    "'(" + UTF8_HEX + ")|[0-9A-F]{{2}}', '\\1', 'g')))"
)

# Python's white space: Unicode White_Space plus U+001C..U+001F.
PY_SPACE = (
    "[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
)
ASCII_SPACE = "[ \\t\\n\\x0b\\x0c\\r]"


def _sql_list(words) -> str:
    return ", ".join("'" + w.replace("'", "''") + "'" for w in words)


INDEX_STOP_SQL = _sql_list(INDEX_STOP)
KEYWORD_STOP_SQL = _sql_list(w for w in KEYWORD_STOP)

def _read_files_sql(direct_txt_only: bool) -> str:
    where = (
        f"AND strpos(substr(path, {len(FOLDER) + 1}), '/') = 0 AND ends_with(path, '.txt')"
        if direct_txt_only
        else ""
    )
    return f"""
SELECT substr(path, {len(FOLDER) + 1}) AS doc,
       replace(replace({LENIENT_DECODE.format(c='content')}, chr(13) || chr(10), chr(10)), chr(13), chr(10)) AS text
FROM text_files
WHERE starts_with(path, '{FOLDER}') {where}
"""


READ_TEXT_FOLDER_SQL = _read_files_sql(True)
# Every file under the folder, named by its path after the folder.
READ_ANY_FILE_SQL = _read_files_sql(False)

PREPARE_CORPUS_SQL = f"""
SELECT doc, text FROM (
  SELECT doc, regexp_replace(text, '^{PY_SPACE}+|{PY_SPACE}+$', '', 'g') AS text
  FROM ({READ_TEXT_FOLDER_SQL}))
WHERE text IS NOT NULL AND text <> ''
"""

def index_sqls(prepared_sql: str) -> dict[str, str]:
    """Normalization, tokens, frequencies, IDF and the TF-IDF index of a
    prepared (doc, text) corpus given as SQL."""
    normalized = f"""
SELECT doc, lower(regexp_replace(text, '[^a-zA-Z0-9 \\t\\n\\x0b\\x0c\\r]', ' ', 'g')) AS clean
FROM ({prepared_sql})
"""
    split = f"""
WITH t AS (
  SELECT doc, regexp_replace(clean, '{ASCII_SPACE}+$', '') AS c FROM ({normalized}))
SELECT doc, CASE WHEN c = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(c, '{ASCII_SPACE}') END AS tokens
FROM t
"""
    tokens = f"""
SELECT doc, list_filter(tokens, lambda x: x NOT IN ({INDEX_STOP_SQL})) AS tokens FROM ({split})
"""
    exploded = f"""
SELECT doc, CAST(i - 1 AS INTEGER) AS pos, tokens[i] AS word
FROM (SELECT doc, tokens, generate_subscripts(tokens, 1) AS i FROM ({tokens}))
"""
    tf = f"SELECT doc, word, count(*) AS tf FROM ({exploded}) GROUP BY doc, word"
    df = f"SELECT word, count(*) AS df FROM ({tf}) GROUP BY word"
    n = f"(SELECT count(*) FROM ({prepared_sql}))"
    idf = f"SELECT word, df, ln(({n} + 1.0) / (df + 1.0)) + 1 AS idf FROM ({df})"
    index = f"""
SELECT v.word, t.doc, t.tf, v.df, v.idf, t.tf * v.idf AS tfidf
FROM ({tf}) t JOIN ({idf}) v USING (word)
"""
    no_empty = f"""
WITH tf AS (SELECT * FROM ({tf}) WHERE word <> ''),
v AS (SELECT word, count(*) AS df FROM tf GROUP BY word)
SELECT v.word, tf.doc, tf.tf, v.df, ln({n} + 1.0) - ln(v.df + 1.0) + 1 AS idf,
       tf.tf * (ln({n} + 1.0) - ln(v.df + 1.0) + 1) AS tfidf
FROM tf JOIN v USING (word)
"""
    return {
        "normalized": normalized, "split": split, "tokens": tokens, "exploded": exploded, "tf": tf, "df": df,
        "n": f"SELECT count(*) AS n_docs FROM ({prepared_sql})", "idf": idf, "index": index,
        "index_no_empty": no_empty,
    }


_FOLDER_INDEX = index_sqls(PREPARE_CORPUS_SQL)
NORMALIZE_TEXT_SQL = _FOLDER_INDEX["normalized"]
TOKENIZE_TEXT_SQL = _FOLDER_INDEX["split"]
_TOKENS_SQL = _FOLDER_INDEX["tokens"]
REMOVE_INDEX_STOPWORDS_SQL = _TOKENS_SQL
EXPLODE_TOKENS_SQL = _FOLDER_INDEX["exploded"]
TERM_FREQUENCY_SQL = _FOLDER_INDEX["tf"]
DOCUMENT_FREQUENCY_SQL = _FOLDER_INDEX["df"]
CORPUS_SIZE_SQL = _FOLDER_INDEX["n"]
INVERSE_DOCUMENT_FREQUENCY_SQL = _FOLDER_INDEX["idf"]
TFIDF_INDEX_SQL = _FOLDER_INDEX["index"]
INDEX_WITHOUT_EMPTY_TOKEN_SQL = _FOLDER_INDEX["index_no_empty"]

_EARLIER_TF = index_sqls(PREPARE_CORPUS_SQL.replace("text_files", "earlier_text_files"))["tf"]
REFRESH_INDEX_AFTER_CHANGES_SQL = f"""
SELECT word, doc, coalesce(e.tf, 0) AS earlier_tf, coalesce(n.tf, 0) AS tf
FROM ({_EARLIER_TF}) e FULL JOIN ({TERM_FREQUENCY_SQL}) n USING (word, doc)
WHERE coalesce(e.tf, 0) <> coalesce(n.tf, 0)
"""

VOCABULARY_TOP_TERMS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY df DESC, word) AS INTEGER) AS rank, word, df, idf
FROM ({INVERSE_DOCUMENT_FREQUENCY_SQL})
QUALIFY rank <= 100
"""


def cosine_sql(index_sql: str) -> str:
    return f"""
WITH idx AS ({index_sql}),
unit AS (SELECT doc, word, tfidf / sqrt(sum(tfidf * tfidf) OVER (PARTITION BY doc)) AS u FROM idx)
SELECT a.doc AS doc1, b.doc AS doc2, sum(a.u * b.u) AS similarity
FROM unit a JOIN unit b USING (word) GROUP BY 1, 2
"""


SIMILARITY_MATRIX_FROM_FOLDER_SQL = cosine_sql(TFIDF_INDEX_SQL)

_BOOK = "The Midnight Cipher of Halholt.txt"


def _top_for_book(sims_sql: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY round(similarity, 9) DESC, doc2) AS INTEGER) AS rank, doc2, similarity
FROM ({sims_sql}) WHERE doc1 = '{_BOOK}' AND doc2 <> doc1
QUALIFY rank <= 10
"""


RECOMMEND_FROM_FOLDER_FOR_BOOK_SQL = _top_for_book(SIMILARITY_MATRIX_FROM_FOLDER_SQL)
RECOMMEND_WITHOUT_EMPTY_TOKEN_SQL = _top_for_book(cosine_sql(INDEX_WITHOUT_EMPTY_TOKEN_SQL))

RECOMMEND_FROM_FOLDER_ALL_SQL = f"""
SELECT doc1, CAST(row_number() OVER (PARTITION BY doc1 ORDER BY round(similarity, 9) DESC, doc2) AS INTEGER) AS rank,
       doc2, similarity
FROM ({SIMILARITY_MATRIX_FROM_FOLDER_SQL}) WHERE doc1 <> doc2
QUALIFY rank <= 10
"""

CORPUS_STATISTICS_SQL = f"""
WITH p AS ({PREPARE_CORPUS_SQL}),
t AS ({_TOKENS_SQL}),
k AS (
  SELECT doc, count(*) AS n FROM (
    SELECT doc, unnest(regexp_split_to_array(
      translate(lower(text), '.,;:!?"-()[]{{}}', '              '), '{PY_SPACE}+')) AS w
    FROM ({READ_TEXT_FOLDER_SQL}))
  WHERE length(w) >= 4 AND w NOT IN ({KEYWORD_STOP_SQL}) GROUP BY doc)
SELECT p.doc, CAST(length(p.text) AS BIGINT) AS n_chars,
       CAST(len(t.tokens) AS BIGINT) AS n_tokens,
       CAST(len(list_filter(t.tokens, lambda x: x = '')) AS BIGINT) AS n_empty,
       CAST(len(list_distinct(t.tokens)) + CASE WHEN list_contains(t.tokens, NULL) THEN 1 ELSE 0 END AS BIGINT) AS n_terms,
       CAST(coalesce(k.n, 0) AS BIGINT) AS n_keywords
FROM p JOIN t USING (doc) LEFT JOIN k USING (doc)
"""

def keyword_sqls(corpus_sql: str) -> dict[str, str]:
    """Keyword tokens, frequencies, top words and summaries of a (doc, text)
    corpus given as SQL (texts are not stripped)."""
    tokens = f"""
WITH w AS (
  SELECT doc, regexp_split_to_array(
      translate(lower(text), '.,;:!?"-()[]{{}}', '              '), '{PY_SPACE}+') AS ws
  FROM ({corpus_sql})),
k AS (SELECT doc, list_filter(ws, lambda x: length(x) >= 4 AND x NOT IN ({KEYWORD_STOP_SQL})) AS ks FROM w)
SELECT doc, CAST(i - 1 AS INTEGER) AS pos, ks[i] AS word
FROM (SELECT doc, ks, generate_subscripts(ks, 1) AS i FROM k)
"""
    freq = f"""
SELECT doc, word, count(*) AS freq, CAST(min(pos) AS INTEGER) AS first_pos
FROM ({tokens}) GROUP BY doc, word
"""
    top = f"""
SELECT doc, CAST(row_number() OVER (PARTITION BY doc ORDER BY freq DESC, first_pos) AS INTEGER) AS rank, word, freq
FROM ({freq})
QUALIFY rank <= 20
"""
    summary = f"""
SELECT f.doc, coalesce(s.summary, '') AS summary
FROM ({corpus_sql}) f
LEFT JOIN (SELECT doc, string_agg(word, ', ' ORDER BY rank) AS summary FROM ({top}) GROUP BY doc) s
USING (doc)
"""
    return {"tokens": tokens, "frequency": freq, "top": top, "summary": summary}


_FOLDER_KEYWORDS = keyword_sqls(READ_TEXT_FOLDER_SQL)
KEYWORD_TOKENS_SQL = _FOLDER_KEYWORDS["tokens"]
KEYWORD_FREQUENCY_SQL = _FOLDER_KEYWORDS["frequency"]
TOP_KEYWORDS_SQL = _FOLDER_KEYWORDS["top"]
KEYWORD_SUMMARY_FOR_FOLDER_SQL = _FOLDER_KEYWORDS["summary"]

_EARLIER_SUMMARY = keyword_sqls(READ_TEXT_FOLDER_SQL.replace("text_files", "earlier_text_files"))["summary"]
KEYWORD_SUMMARY_CHANGES_SQL = f"""
SELECT doc, e.summary AS earlier_summary, n.summary
FROM ({_EARLIER_SUMMARY}) e JOIN ({KEYWORD_SUMMARY_FOR_FOLDER_SQL}) n USING (doc)
WHERE e.summary <> n.summary
"""

SUMMARIZE_BOOK_KEYWORDS_SQL = f"""
SELECT doc, summary FROM ({KEYWORD_SUMMARY_FOR_FOLDER_SQL}) WHERE doc = '{_BOOK}'
"""

EXACT_DUPLICATE_FILES_SQL = f"""
WITH p AS ({PREPARE_CORPUS_SQL})
SELECT doc, min(doc) OVER (PARTITION BY text) AS first_doc, count(*) OVER (PARTITION BY text) AS copies
FROM p QUALIFY copies > 1
"""

VALIDATE_TEXT_FOLDER_SQL = f"""
WITH f AS (
  SELECT path, content,
         starts_with(path, '{FOLDER}') AND strpos(substr(path, {len(FOLDER) + 1}), '/') = 0
           AND ends_with(path, '.txt') AS read,
         regexp_replace(replace(replace({LENIENT_DECODE.format(c='content')}, chr(13) || chr(10), chr(10)), chr(13), chr(10)),
                        '^{PY_SPACE}+|{PY_SPACE}+$', '', 'g') AS stripped
  FROM text_files)
SELECT path, read,
       octet_length(unhex(regexp_replace(hex(content), '(' || '{UTF8_HEX}' || ')|[0-9A-F]{{2}}', '\\1', 'g')))
         <> octet_length(content) AS bad_utf8,
       starts_with(hex(content), 'EFBBBF') AS has_bom,
       strpos(hex(content), '0D') > 0 AND regexp_matches(hex(content), '^(..)*0D') AS has_cr,
       read AND stripped = '' AS blank,
       octet_length(content) AS n_bytes
FROM f
"""

NEAR_DUPLICATE_PAIRS_SQL = f"""
SELECT doc1, doc2, similarity FROM ({SIMILARITY_MATRIX_FROM_FOLDER_SQL})
WHERE doc1 < doc2 AND similarity >= 0.95
"""

# Exact values the approximate jobs are measured against.
SIMILAR_PAIRS_EXACT_SQL = f"""
SELECT doc1, doc2, similarity FROM ({SIMILARITY_MATRIX_FROM_FOLDER_SQL})
WHERE doc1 < doc2 AND similarity >= 0.8
"""

TOKEN_COUNTS_SQL = f"SELECT doc, len(tokens) AS n FROM ({_TOKENS_SQL})"

REMOVE_SHARED_BOILERPLATE_SQL = f"""
WITH l AS (SELECT doc, generate_subscripts(s, 1) AS i, unnest(s) AS line
           FROM (SELECT doc, string_split(text, chr(10)) AS s FROM ({PREPARE_CORPUS_SQL}))),
k AS (SELECT *, regexp_replace(regexp_replace(line, '{PY_SPACE}+', ' ', 'g'), '^ | $', '', 'g') AS key FROM l),
b AS (SELECT key FROM k WHERE len(string_split(key, ' ')) >= 5 GROUP BY key
      HAVING count(DISTINCT doc) >= 3 AND 2 * count(DISTINCT doc) >= (SELECT count(DISTINCT doc) FROM l)),
m AS (SELECT *, key IN (SELECT key FROM b) AS shared FROM k)
SELECT doc, regexp_replace(coalesce(string_agg(line, chr(10) ORDER BY i) FILTER (NOT shared), ''),
                           '^{PY_SPACE}+|{PY_SPACE}+$', '', 'g') AS text,
       count(*) FILTER (shared) AS removed_lines
FROM m GROUP BY doc
"""

EXPLAIN_RECOMMENDATIONS_SQL = f"""
WITH idx AS ({INDEX_WITHOUT_EMPTY_TOKEN_SQL}),
products AS (SELECT a.doc AS doc1, b.doc AS doc2, word, a.tfidf * b.tfidf AS p
             FROM idx a JOIN idx b USING (word) WHERE a.doc <> b.doc),
norms AS (SELECT doc, sqrt(sum(tfidf * tfidf)) AS norm FROM idx GROUP BY doc),
sims AS (SELECT doc1, doc2, sum(p) AS dot FROM products GROUP BY doc1, doc2),
recs AS (
  SELECT doc1, doc2, dot, dot / (a.norm * b.norm) AS similarity,
         CAST(row_number() OVER (PARTITION BY doc1 ORDER BY round(dot / (a.norm * b.norm), 9) DESC, doc2) AS INTEGER) AS rank
  FROM sims JOIN norms a ON a.doc = doc1 JOIN norms b ON b.doc = doc2
  QUALIFY rank <= 10)
SELECT doc1, rank,
       CAST(row_number() OVER (PARTITION BY doc1, rank ORDER BY round(p / dot, 9) DESC, word) AS INTEGER) AS place,
       doc2, similarity, word, p / dot AS share
FROM recs JOIN products USING (doc1, doc2)
QUALIFY place <= 5
"""
