"""Expected-result SQL for the named jobs, in DuckDB's dialect.

Each constant states, as plain SQL over the raw tables (registered as views
under their own names), what one job returns.  The SQL is written
independently of the Spark code, from the definitions in the job docstrings,
and tests compare the two.  Iterative scaling is unrolled round by round as
CTEs.  Jobs whose result SQL cannot state exactly (sketch estimates, training
to a tolerance, the pruned kNN search, the index-refresh stream) have none.

The fragments below are the shared definitions: cleaning, the training
documents and their token streams.
"""

from __future__ import annotations

from ..functions.text import BOUNDARY_PATTERN, MENTION_PATTERN, URL_PATTERN

# Words joined by single inner hyphens or apostrophes, in DuckDB's regular expressions.
WORD_SQL = r"[\p{L}\p{Nd}]+(?:['-][\p{L}\p{Nd}]+)*"


def _lit(pattern: str) -> str:
    return "'" + pattern.replace("'", "''") + "'"


def clean_sql(col: str) -> str:
    """Tweet cleaning as a DuckDB expression."""
    t = f"regexp_replace({col}, '[\\t\\r\\n]', ' ', 'g')"
    t = f"regexp_replace({t}, {_lit(URL_PATTERN)}, '', 'g')"
    t = f"regexp_replace({t}, {_lit(MENTION_PATTERN)}, '', 'g')"
    t = f"regexp_replace({t}, '[^A-Za-z0-9 ]', '', 'g')"
    return f"trim({t}, ' ')"


def strip_sql(col: str) -> str:
    """Links and mentions deleted, as the first steps of cleaning."""
    t = f"regexp_replace({col}, '[\\t\\r\\n]', ' ', 'g')"
    t = f"regexp_replace({t}, {_lit(URL_PATTERN)}, '', 'g')"
    return f"regexp_replace({t}, {_lit(MENTION_PATTERN)}, '', 'g')"


def trim_white_sql(col: str) -> str:
    return f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"


DOCS = "SELECT DISTINCT tweet_id, label, coalesce(text, '') AS text FROM tweets WHERE label IN (0, 2, 4)"

SPACE_TOKENS = f"""
SELECT tweet_id, label, term FROM (
  SELECT tweet_id, label, unnest(string_split({clean_sql('text')}, ' ')) AS term FROM ({DOCS})
) WHERE term <> ''"""

EXACT_TOKENS = f"SELECT * FROM ({SPACE_TOKENS}) WHERE term NOT IN (SELECT term FROM stop_terms)"

NOCASE_TOKENS = f"""
SELECT tweet_id, label, lower(term) AS term FROM ({SPACE_TOKENS})
WHERE lower(term) NOT IN (SELECT lower(term) FROM stop_terms)"""

CASED_NB_TOKENS = f"""
SELECT tweet_id, label, term FROM ({SPACE_TOKENS})
WHERE lower(term) NOT IN (SELECT lower(term) FROM stop_terms)"""

KNN_INDEX = f"""
WITH tf AS (SELECT tweet_id, label, term, count(*) AS tf FROM ({EXACT_TOKENS}) GROUP BY ALL),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
n AS (SELECT count(*) AS n FROM ({DOCS}))
SELECT tf.term, tweet_id, label, tf, df, (1 + log10(tf)) * log10(1 + (n.n // df)) AS tfidf
FROM tf JOIN df USING (term) CROSS JOIN n"""

FOLDED_TERMS = f"""
SELECT DISTINCT request_id, term FROM (
  SELECT request_id, lower({trim_white_sql('a')}) AS term FROM (SELECT request_id, unnest(args) AS a FROM search_requests)
) WHERE term <> ''"""

EXACT_TERMS = """
SELECT DISTINCT request_id, a AS term FROM (SELECT request_id, unnest(args) AS a FROM search_requests)
WHERE a <> ''"""

NB_TERMS = f"""
SELECT request_id, term, count(*) AS qtf FROM (
  SELECT request_id, lower(unnest(string_split({clean_sql("array_to_string(args, ' ')")}, ' '))) AS term
  FROM search_requests
) WHERE term <> '' GROUP BY ALL"""


def nb_model(tokens: str, docs: str = DOCS) -> str:
    return f"""
WITH toks AS ({tokens}),
docs AS ({docs}),
cls AS (SELECT * FROM (VALUES (0), (2), (4)) t(label)),
nd AS (SELECT label, count(*) AS n_docs FROM docs GROUP BY label),
nt AS (SELECT label, count(*) AS n_tokens FROM toks GROUP BY label),
stats AS (
  SELECT cls.label, coalesce(n_docs, 0) AS n_docs, coalesce(n_tokens, 0) AS n_tokens,
         (SELECT count(*) FROM docs) AS total_docs, (SELECT count(DISTINCT term) FROM toks) AS vocab_size,
         coalesce(n_docs, 0) / (SELECT count(*) FROM docs) AS prior
  FROM cls LEFT JOIN nd USING (label) LEFT JOIN nt USING (label)),
counts AS (
  SELECT v.term, cls.label, count(t.term) AS n
  FROM (SELECT DISTINCT term FROM toks) v CROSS JOIN cls
  LEFT JOIN toks t ON t.term = v.term AND t.label = cls.label GROUP BY ALL),
lik AS (SELECT term, label, n, (n + 1) / (vocab_size + n_tokens) AS prob FROM counts JOIN stats USING (label))"""


NB_SCORES = f"""{nb_model(NOCASE_TOKENS)},
q AS ({NB_TERMS}),
s AS (SELECT request_id, label, sum(qtf * ln(prob)) AS ll FROM q JOIN lik USING (term) GROUP BY ALL)
SELECT request_id, label, ln(prior) + ll AS log_score FROM s JOIN stats USING (label)"""

NB_CLASSIFY = f"""
WITH sc AS ({NB_SCORES}),
best AS (SELECT request_id, label, log_score FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY round(log_score, 9) DESC, label) AS r FROM sc
) WHERE r = 1)
SELECT r.request_id, coalesce(b.label, -1) AS label, b.log_score
FROM search_requests r LEFT JOIN best b USING (request_id)"""

KNN_SCORES = f"""
WITH idx AS ({KNN_INDEX}), q AS ({FOLDED_TERMS})
SELECT request_id, tweet_id, label, sum(tfidf) AS score
FROM q JOIN idx ON lower(idx.term) = q.term GROUP BY ALL"""

TOP_K = f"""
SELECT request_id, rank, tweet_id, label, score FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, tweet_id, label) AS rank
  FROM ({KNN_SCORES})
) WHERE rank <= 30"""

KNN_VOTES = f"SELECT request_id, label, sum(score) AS vote FROM ({TOP_K}) GROUP BY ALL"

KNN_CLASSIFY = f"""
WITH v AS ({KNN_VOTES}),
best AS (SELECT request_id, label, vote FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY round(vote, 9) DESC, label) AS r FROM v
) WHERE r = 1)
SELECT r.request_id, coalesce(b.label, -1) AS label,
       CASE b.label WHEN 0 THEN 'negative' WHEN 2 THEN 'neutral' WHEN 4 THEN 'positive' END AS sentiment,
       b.vote
FROM search_requests r LEFT JOIN best b USING (request_id)"""

LEXICON_PARSED = f"""
WITH l AS (SELECT list_name, line_no, regexp_replace(line, '\\r$', '') AS body FROM lexicon_lines),
p AS (SELECT *, string_split(body, chr(9)) AS parts, strpos(body, chr(9)) > 0 AS has_tab FROM l),
q AS (SELECT *, {trim_white_sql('parts[1]')} AS t, {trim_white_sql("coalesce(parts[2], '')")} AS s FROM p),
e AS (SELECT *, CASE WHEN NOT has_tab THEN 'no_tab'
                     WHEN NOT regexp_full_match(s, '[+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)') THEN 'bad_score'
                     WHEN t = '' THEN 'empty_term' END AS error FROM q)
SELECT list_name, line_no, CASE WHEN error IS NULL THEN t END AS term,
       CASE WHEN error IS NULL THEN CAST(s AS DOUBLE) END AS score, error FROM e"""

LEXICON = f"SELECT DISTINCT term, score FROM ({LEXICON_PARSED}) WHERE error IS NULL"

MATCH_LEXICON = f"""
SELECT q.request_id, q.term, x.term AS lex_term, x.score
FROM ({FOLDED_TERMS}) q JOIN ({LEXICON}) x ON lower(x.term) = q.term"""

LEXICON_CLASSIFY = f"""
WITH m AS ({MATCH_LEXICON}),
a AS (SELECT request_id, count(*) AS n_matches, avg(score) AS mean_score FROM m GROUP BY request_id)
SELECT r.request_id, coalesce(a.n_matches, 0) AS n_matches, a.mean_score,
       CASE WHEN a.mean_score IS NULL THEN NULL WHEN a.mean_score > 1 THEN 'positive'
            WHEN a.mean_score < -1 THEN 'negative' ELSE 'neutral' END AS sentiment
FROM search_requests r LEFT JOIN a USING (request_id)"""

LEXICON_CONFLICTS = f"""
SELECT lower(term) AS term, count(DISTINCT score) AS n_scores, min(score) AS min_score, max(score) AS max_score,
       min(score) < 0 AND max(score) > 0 AS opposite
FROM ({LEXICON}) GROUP BY lower(term) HAVING count(DISTINCT score) >= 2"""

FILE_TOKENS = f"""
SELECT path, file_name, unnest(regexp_extract_all(content, {_lit(BOUNDARY_PATTERN)})) AS term FROM corpus_files"""

FILE_TF = f"SELECT term, file_name, count(*) AS tf FROM ({FILE_TOKENS}) GROUP BY ALL"

FILE_INDEX = f"""
WITH tf AS ({FILE_TF}), df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
n AS (SELECT count(*) AS n FROM corpus_files)
SELECT term, file_name, tf, df, (1 + log10(tf)) * log10(1 + (n.n // df)) AS tfidf
FROM tf JOIN df USING (term) CROSS JOIN n"""

FILE_MATCHES = f"""
SELECT q.request_id, i.file_name, i.term, i.tfidf FROM ({EXACT_TERMS}) q JOIN ({FILE_INDEX}) i ON i.term = q.term"""

FILE_HITS = f"SELECT request_id, file_name, sum(tfidf) AS score FROM ({FILE_MATCHES}) GROUP BY ALL"

FILE_RANKED = f"""
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, file_name) AS rank,
       file_name, score
FROM ({FILE_HITS})"""

TOPIC_SHARE = f"""
SELECT lower({trim_white_sql('topic')}) AS topic, count(*) AS docs,
       count(*) FILTER (WHERE label = 0) AS negative, count(*) FILTER (WHERE label = 2) AS neutral,
       count(*) FILTER (WHERE label = 4) AS positive,
       count(*) FILTER (WHERE label = 4) / count(*) AS positive_share
FROM (SELECT DISTINCT tweet_id, label, created_at, topic, user_name, text FROM tweets WHERE label IN (0, 2, 4))
GROUP BY 1"""

FIRST_ARRIVALS = """
SELECT * EXCLUDE (r, n), n - 1 AS redeliveries FROM (
  SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY ingest_ts) AS r,
         count(*) OVER (PARTITION BY tweet_id) AS n FROM incoming_tweets
) WHERE r = 1"""

LATE_REPORT = f"""
WITH v AS (SELECT CAST(timezone('UTC', event_ts) AS DATE) AS day, count(*) AS rows,
                  count(DISTINCT tweet_id) AS tweets FROM incoming_tweets GROUP BY 1),
f AS (SELECT CAST(timezone('UTC', event_ts) AS DATE) AS day, epoch_us(ingest_ts) - epoch_us(event_ts) AS lag
      FROM ({FIRST_ARRIVALS})),
l AS (SELECT day, count(*) FILTER (WHERE lag > 3600000000) AS late,
             max(floor(lag / 1000000))::BIGINT AS max_lag_seconds FROM f GROUP BY day)
SELECT v.day, rows, tweets, rows - tweets AS redelivered, coalesce(late, 0) AS late, max_lag_seconds
FROM v LEFT JOIN l USING (day)"""

def lexicon_scored(docs: str, keys: list[str]) -> str:
    """(keys, n_matches, mean_score, sentiment) for every row of ``docs``."""
    k = ", ".join(keys)
    on = " AND ".join(f"d.{c} IS NOT DISTINCT FROM a.{c}" for c in keys)
    return f"""
WITH lx AS ({LEXICON}), d AS ({docs}),
w AS (SELECT DISTINCT {k}, lower(unnest(regexp_extract_all({strip_sql('text')}, {_lit(WORD_SQL)}))) AS term
      FROM d),
m AS (SELECT {", ".join("w." + c for c in keys)}, lx.score FROM w JOIN lx ON lower(lx.term) = w.term),
a AS (SELECT {k}, count(*) AS n, avg(score) AS mean FROM m GROUP BY ALL)
SELECT {", ".join("d." + c for c in keys)}, coalesce(a.n, 0) AS n_matches, a.mean AS mean_score,
       CASE WHEN a.mean IS NULL THEN NULL WHEN a.mean > 1 THEN 'positive'
            WHEN a.mean < -1 THEN 'negative' ELSE 'neutral' END AS sentiment
FROM d LEFT JOIN a ON {on}"""

FIRST_SCORED = lexicon_scored(f"SELECT tweet_id, event_ts, ingest_ts, user_name, text FROM ({FIRST_ARRIVALS})",
                              ["tweet_id", "event_ts", "ingest_ts", "user_name", "text"])

INCOMING_NB = f"""{nb_model(NOCASE_TOKENS)},
f AS ({FIRST_ARRIVALS}),
q AS (SELECT tweet_id, term, count(*) AS qtf FROM (
        SELECT tweet_id, lower(unnest(string_split({clean_sql('text')}, ' '))) AS term FROM f
      ) WHERE term <> '' GROUP BY ALL),
sc AS (SELECT tweet_id, label, ln(prior) + sum(qtf * ln(prob)) AS log_score
       FROM q JOIN lik USING (term) JOIN stats USING (label) GROUP BY tweet_id, label, prior),
best AS (SELECT tweet_id, label, log_score FROM (
  SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY round(log_score, 9) DESC, label) AS r FROM sc
) WHERE r = 1)
SELECT f.tweet_id, f.event_ts, coalesce(b.label, -1) AS label, b.log_score FROM f LEFT JOIN best b USING (tweet_id)"""

INCOMING_KNN = f"""
WITH idx AS ({KNN_INDEX}),
f AS ({FIRST_ARRIVALS}),
q AS (SELECT DISTINCT tweet_id AS qid, term FROM (
        SELECT tweet_id, lower(unnest(string_split({clean_sql('text')}, ' '))) AS term FROM f
      ) WHERE term <> ''),
sc AS (SELECT q.qid, idx.tweet_id, idx.label, sum(idx.tfidf) AS score
       FROM q JOIN idx ON lower(idx.term) = q.term GROUP BY ALL),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY qid ORDER BY round(score, 9) DESC, tweet_id, label)
        AS rank FROM sc) WHERE rank <= 30),
v AS (SELECT qid, label, sum(score) AS vote FROM top GROUP BY ALL),
best AS (SELECT qid, label, vote FROM (
  SELECT *, row_number() OVER (PARTITION BY qid ORDER BY round(vote, 9) DESC, label) AS r FROM v) WHERE r = 1)
SELECT f.tweet_id, f.event_ts, coalesce(b.label, -1) AS label, b.vote FROM f LEFT JOIN best b ON b.qid = f.tweet_id"""

HOURLY = f"""
SELECT date_trunc('hour', timezone('UTC', event_ts)) AS window_start, coalesce(sentiment, 'none') AS sentiment,
       count(*) AS tweets
FROM ({FIRST_SCORED})
WHERE timezone('UTC', ingest_ts) < date_trunc('hour', timezone('UTC', event_ts)) + INTERVAL 25 HOURS
GROUP BY ALL"""

MAXENT_FEATURES = f"""
SELECT tweet_id, label, term, count(*) AS f, 0.0::DOUBLE AS weight FROM ({SPACE_TOKENS}) GROUP BY tweet_id, label, term"""

MAXENT_DOC_STATS = f"""
SELECT tweet_id, label, max(f) AS max_f, sum(f) AS sum_f, sum(f * weight) AS dot,
       exp(sum(f * weight)) / exp(sum(f * weight) + 2) AS p,
       sum(f) / (sum(f) * exp(sum(f * weight)) / exp(sum(f * weight) + 2)) AS delta
FROM ({MAXENT_FEATURES}) GROUP BY tweet_id, label"""

CSV_FIELD = r'''(?:^|,)((?:[^,"]|"[^"]*(?:"|$))*)'''

JUDGED_LINES = f"""
WITH l AS (SELECT file_name, line_no, line, regexp_replace(line, '\\r$', '') AS body FROM tweet_lines),
f AS (SELECT *, list_transform(regexp_extract_all(body, {_lit(CSV_FIELD)}, 1),
        lambda x: CASE WHEN regexp_full_match(x, '"(?s:.*)"') THEN replace(substr(x, 2, length(x) - 2), '""', '"')
                  ELSE x END) AS fs FROM l),
j AS (SELECT *, regexp_full_match(body, '\\s*') AS blank, len(fs) AS nf,
             TRY_CAST(CASE WHEN regexp_full_match({trim_white_sql('fs[1]')}, '-?[0-9]+')
                           THEN {trim_white_sql('fs[1]')} END AS INTEGER) AS lab,
             TRY_CAST(CASE WHEN regexp_full_match(fs[2], '[0-9]+') THEN fs[2] END AS BIGINT) AS tid
      FROM f)
SELECT *, CASE WHEN blank THEN 'blank' WHEN nf <> 6 THEN 'field_count' WHEN lab IS NULL THEN 'bad_label'
               WHEN tid IS NULL THEN 'bad_id' END AS reason FROM j"""

VALID_LINES = f"""
SELECT file_name, line_no, lab AS label, tid AS tweet_id, fs[3] AS created_at, fs[4] AS topic,
       fs[5] AS user_name, fs[6] AS text
FROM ({JUDGED_LINES}) WHERE reason IS NULL"""

UPSERT = f"""
WITH b AS ({VALID_LINES}),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY file_name DESC, line_no DESC)
           AS r FROM b) WHERE r = 1)
SELECT tweet_id, label, created_at, topic, user_name, text FROM tweets
WHERE tweet_id NOT IN (SELECT tweet_id FROM latest)
UNION ALL SELECT tweet_id, label, created_at, topic, user_name, text FROM latest"""

def gis_sql(docs: str, rounds: int = 5) -> str:
    """CTEs unrolling ``rounds`` rounds of generalised iterative scaling over
    the training documents ``docs``: weights ``w0``..``w<rounds>`` as
    (term, c, w) and log-likelihoods ``ll0``..``ll<rounds>``."""
    tokens = f"""
SELECT tweet_id, label, lower(term) AS term FROM (
  SELECT tweet_id, label, unnest(string_split({clean_sql('text')}, ' ')) AS term FROM ({docs})
) WHERE term <> '' AND lower(term) NOT IN (SELECT lower(term) FROM stop_terms)"""
    ctes = [
        f"gdocs AS (SELECT DISTINCT tweet_id, label FROM ({docs}))",
        "cls AS (SELECT * FROM (VALUES (0), (2), (4)) t(c))",
        f"cnt AS (SELECT tweet_id, label, term, count(*) AS tf FROM ({tokens}) GROUP BY ALL)",
        "mm AS (SELECT max(t) AS m FROM (SELECT sum(tf) AS t FROM cnt GROUP BY tweet_id, label))",
        "obs AS (SELECT term, label AS c, sum(tf) AS o FROM cnt GROUP BY ALL)",
        "w0 AS (SELECT term, c, 0.0::DOUBLE AS w FROM obs)",
    ]
    for r in range(rounds + 1):
        ctes += [
            f"""sc{r} AS (SELECT d.tweet_id, d.label, cls.c, coalesce(x.s, 0.0) AS s
  FROM (SELECT DISTINCT tweet_id, label FROM cnt) d CROSS JOIN cls
  LEFT JOIN (SELECT k.tweet_id, k.label, w.c, sum(k.tf * w.w) AS s FROM cnt k JOIN w{r} w USING (term)
             GROUP BY ALL) x ON x.tweet_id = d.tweet_id AND x.label = d.label AND x.c = cls.c)""",
            f"mx{r} AS (SELECT *, max(s) OVER (PARTITION BY tweet_id, label) AS top FROM sc{r})",
            f"""p{r} AS (SELECT tweet_id, label, c,
  exp(s - top) / sum(exp(s - top)) OVER (PARTITION BY tweet_id, label) AS p FROM mx{r})""",
            f"""ll{r} AS (SELECT sum(ln(coalesce(p.p, 1.0 / 3))) AS ll FROM gdocs d
  LEFT JOIN p{r} p ON p.tweet_id = d.tweet_id AND p.label = d.label AND p.c = d.label)""",
        ]
        if r < rounds:
            ctes += [
                f"""e{r} AS (SELECT k.term, p.c, sum(k.tf * p.p) AS e FROM cnt k JOIN p{r} p USING (tweet_id, label)
  GROUP BY ALL)""",
                f"""w{r + 1} AS (SELECT w.term, w.c, w.w + ln(o.o / e.e) / (SELECT m FROM mm) AS w
  FROM w{r} w JOIN obs o USING (term, c) JOIN e{r} e USING (term, c))""",
            ]
    return "WITH " + ",\n".join(ctes)


def maxent_classify_sql(query_counts: str, key: str, rounds: int = 5) -> str:
    """Softmax class probabilities and label for (key, term, tf) counts under
    the weights after ``rounds`` rounds; -1 and uniform when nothing is known."""
    return f""",
qc AS ({query_counts}),
qs AS (SELECT q.{key}, cls.c, sum(q.tf * w.w) AS s FROM qc q JOIN w{rounds} w USING (term)
       CROSS JOIN cls WHERE w.c = cls.c GROUP BY ALL),
qk AS (SELECT DISTINCT q.{key} FROM qc q JOIN w{rounds} w USING (term)),
qa AS (SELECT qk.{key}, cls.c, coalesce(qs.s, 0.0) AS s FROM qk CROSS JOIN cls
       LEFT JOIN qs ON qs.{key} = qk.{key} AND qs.c = cls.c),
qm AS (SELECT *, max(s) OVER (PARTITION BY {key}) AS top FROM qa),
qp AS (SELECT {key}, c, exp(s - top) / sum(exp(s - top)) OVER (PARTITION BY {key}) AS p FROM qm),
qb AS (SELECT {key}, c AS best FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY round(p, 9) DESC, c)
       AS r FROM qp) WHERE r = 1),
qw AS (SELECT {key}, max(p) FILTER (WHERE c = 0) AS p0, max(p) FILTER (WHERE c = 2) AS p2,
              max(p) FILTER (WHERE c = 4) AS p4 FROM qp GROUP BY {key})"""


TRAIN_DOCS = f"SELECT * FROM ({DOCS}) WHERE tweet_id % 5 <> 0"
TEST_DOCS = f"SELECT * FROM ({DOCS}) WHERE tweet_id % 5 = 0"

REQUEST_COUNTS = f"""
SELECT request_id, term, count(*) AS tf FROM (
  SELECT request_id, lower(unnest(string_split({clean_sql("array_to_string(args, ' ')")}, ' '))) AS term
  FROM search_requests
) WHERE term <> '' AND term NOT IN (SELECT lower(term) FROM stop_terms) GROUP BY ALL"""

TEST_COUNTS = f"""
SELECT doc, term, count(*) AS tf FROM (
  SELECT struct_pack(tweet_id := tweet_id, label := label, text := text) AS doc,
         lower(unnest(string_split({clean_sql('text')}, ' '))) AS term FROM ({TEST_DOCS})
) WHERE term <> '' AND term NOT IN (SELECT lower(term) FROM stop_terms) GROUP BY ALL"""

MAXENT_REQUESTS = f"""{gis_sql(DOCS)}{maxent_classify_sql(REQUEST_COUNTS, "request_id")}
SELECT r.request_id, coalesce(qw.p0, 1.0 / 3) AS prob_0, coalesce(qw.p2, 1.0 / 3) AS prob_2,
       coalesce(qw.p4, 1.0 / 3) AS prob_4, coalesce(qb.best, -1) AS label
FROM search_requests r LEFT JOIN qw USING (request_id) LEFT JOIN qb USING (request_id)"""

MAXENT_HOLDOUT = f"""{gis_sql(TRAIN_DOCS)}{maxent_classify_sql(TEST_COUNTS, "doc")}
SELECT t.label AS actual, coalesce(qb.best, -1) AS predicted, count(*) AS n
FROM (SELECT struct_pack(tweet_id := tweet_id, label := label, text := text) AS doc, label FROM ({TEST_DOCS})) t
LEFT JOIN qb USING (doc) GROUP BY ALL"""

MAXENT_PROBABILITIES = f"""{gis_sql(DOCS)}
SELECT d.tweet_id, d.label, cls.c AS class, coalesce(p.p, 1.0 / 3) AS prob
FROM gdocs d CROSS JOIN cls LEFT JOIN p5 p ON p.tweet_id = d.tweet_id AND p.label = d.label AND p.c = cls.c"""

def unseen_fold(fold: int) -> str:
    """The documents of a fold that the model of the other four contradicts."""
    others = f"tweet_id % 5 <> {fold}"
    return f"""{nb_model(f"SELECT * FROM ({NOCASE_TOKENS}) WHERE {others}", f"SELECT * FROM ({DOCS}) WHERE {others}")},
test AS (SELECT * FROM ({DOCS}) WHERE tweet_id % 5 = {fold}),
q AS (SELECT tweet_id, label AS own, text, term, count(*) AS qtf FROM (
        SELECT *, lower(unnest(string_split({clean_sql('text')}, ' '))) AS term FROM test) WHERE term <> '' GROUP BY ALL),
sc AS (SELECT tweet_id, own, text, label, ln(prior) + sum(qtf * ln(prob)) AS score
       FROM q JOIN lik USING (term) JOIN stats USING (label) WHERE prior > 0 GROUP BY tweet_id, own, text, label, prior),
ranked AS (SELECT *, row_number() OVER (PARTITION BY tweet_id, own, text ORDER BY round(score, 9) DESC, label) AS r,
                  max(CASE WHEN label = own THEN score END) OVER (PARTITION BY tweet_id, own, text) AS own_score FROM sc)
SELECT tweet_id, own AS label, text, label AS predicted, score - own_score AS margin FROM ranked
WHERE r = 1 AND (own_score IS NULL OR score - own_score > 0.000001)"""


NB_HOLDOUT = f"""{nb_model(f"SELECT * FROM ({NOCASE_TOKENS}) WHERE tweet_id % 5 <> 0", TRAIN_DOCS)},
test AS (SELECT row_number() OVER () AS id, * FROM ({TEST_DOCS})),
q AS (SELECT id, term, count(*) AS qtf FROM (
        SELECT id, lower(unnest(string_split({clean_sql('text')}, ' '))) AS term FROM test) WHERE term <> '' GROUP BY ALL),
sc AS (SELECT id, label, ln(prior) + sum(qtf * ln(prob)) AS score
       FROM q JOIN lik USING (term) JOIN stats USING (label) GROUP BY id, label, prior),
best AS (SELECT id, label FROM sc QUALIFY row_number() OVER (PARTITION BY id ORDER BY round(score, 9) DESC, label) = 1)
SELECT t.label AS actual, coalesce(b.label, -1) AS predicted, count(*) AS n
FROM test t LEFT JOIN best b USING (id) GROUP BY ALL"""

KNN_HOLDOUT = f"""
WITH tf AS (SELECT tweet_id, label, term, count(*) AS tf FROM ({EXACT_TOKENS}) WHERE tweet_id % 5 <> 0 GROUP BY ALL),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
idx AS (SELECT lower(term) AS term, tweet_id, label,
               (1 + log10(tf)) * log10(1 + ((SELECT count(*) FROM ({TRAIN_DOCS})) // df)) AS w FROM tf JOIN df USING (term)),
test AS (SELECT row_number() OVER () AS id, * FROM ({TEST_DOCS})),
q AS (SELECT DISTINCT id, term FROM (
        SELECT id, lower(unnest(string_split({clean_sql('text')}, ' '))) AS term FROM test) WHERE term <> ''),
sc AS (SELECT id, tweet_id, label, sum(w) AS score FROM q JOIN idx USING (term) GROUP BY ALL),
top AS (SELECT * FROM sc
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY round(score, 9) DESC, tweet_id, label) <= 30),
v AS (SELECT id, label, sum(score) AS vote FROM top GROUP BY ALL),
best AS (SELECT id, label FROM v QUALIFY row_number() OVER (PARTITION BY id ORDER BY round(vote, 9) DESC, label) = 1)
SELECT t.label AS actual, coalesce(b.label, -1) AS predicted, count(*) AS n
FROM test t LEFT JOIN best b USING (id) GROUP BY ALL"""

LEXICON_HOLDOUT = f"""
SELECT label AS actual, CASE sentiment WHEN 'negative' THEN 0 WHEN 'neutral' THEN 2 WHEN 'positive' THEN 4 ELSE -1 END
       AS predicted, count(*) AS n
FROM ({lexicon_scored(TEST_DOCS, ["tweet_id", "label", "text"])}) GROUP BY ALL"""

SCORECARD = f"""
WITH cells AS (
  SELECT 'nb' AS family, * FROM ({NB_HOLDOUT}) UNION ALL SELECT 'knn', * FROM ({KNN_HOLDOUT})
  UNION ALL SELECT 'maxent', * FROM ({MAXENT_HOLDOUT}) UNION ALL SELECT 'lexicon', * FROM ({LEXICON_HOLDOUT})),
sums AS (
  SELECT f.family, c.label, coalesce(sum(n) FILTER (WHERE actual = c.label), 0)::BIGINT AS support,
         coalesce(sum(n) FILTER (WHERE predicted = c.label), 0)::BIGINT AS predicted,
         coalesce(sum(n) FILTER (WHERE actual = c.label AND predicted = c.label), 0)::BIGINT AS correct
  FROM (VALUES ('nb'), ('knn'), ('maxent'), ('lexicon')) f(family) CROSS JOIN (VALUES (0), (2), (4)) c(label)
  LEFT JOIN cells USING (family) GROUP BY ALL)
SELECT *, correct / nullif(predicted, 0) AS precision, correct / nullif(support, 0) AS recall,
       2 * correct / nullif(support + predicted, 0) AS f1 FROM sums"""

RETRAIN_IMPACT = f"""
WITH merged AS ({UPSERT})
SELECT tweet_id, o.label AS old_label, n.label AS new_label
FROM ({INCOMING_NB}) o JOIN ({INCOMING_NB.replace("FROM tweets ", "FROM merged ")}) n USING (tweet_id)
WHERE o.label <> n.label"""

WEEKLY_MENTIONS = f"""
WITH links AS (SELECT tweet_id, CAST(date_trunc('week', timezone('UTC', event_ts)) AS DATE) AS week,
  regexp_replace(regexp_replace(text, '[\\t\\r\\n]', ' ', 'g'), {_lit(URL_PATTERN)}, '', 'g') AS text
  FROM ({FIRST_ARRIVALS})),
targets AS (SELECT DISTINCT tweet_id, week, lower(target) AS target FROM (
  SELECT tweet_id, week, unnest(regexp_extract_all(text, '[@#][\\p{{L}}\\p{{Nd}}_]+')) AS target FROM links)
  WHERE target LIKE '@%' OR regexp_matches(target, '\\p{{L}}'))
SELECT week, target, count(*) AS tweets, count(*) FILTER (WHERE label = 0) AS negative,
       count(*) FILTER (WHERE label = 2) AS neutral, count(*) FILTER (WHERE label = 4) AS positive,
       count(*) FILTER (WHERE label = -1) AS unknown
FROM targets JOIN ({INCOMING_NB}) USING (tweet_id) GROUP BY week, target"""

ORACLES = {
    "nb_holdout_confusion": NB_HOLDOUT,
    "knn_holdout_confusion": KNN_HOLDOUT,
    "tweet_csv_ingest": VALID_LINES,
    "read_tweets": f"""SELECT file_name, line_no, CASE WHEN reason IS NULL THEN lab END AS label,
        CASE WHEN reason IS NULL THEN tid END AS tweet_id, CASE WHEN reason IS NULL THEN fs[6] END AS text,
        reason IS NOT NULL AS corrupt FROM ({JUDGED_LINES}) WHERE reason IS DISTINCT FROM 'blank'""",
    "ingest_reject_summary": f"""SELECT file_name, reason, count(*) AS n FROM ({JUDGED_LINES})
        WHERE reason IS NOT NULL GROUP BY ALL""",
    "tweet_corpus_upsert": UPSERT,
    "lexicon_score_tweets": lexicon_scored("SELECT DISTINCT tweet_id, text FROM tweets", ["tweet_id", "text"]),
    "lexicon_holdout_agreement": f"""SELECT label, coalesce(sentiment, 'none') AS sentiment, count(*) AS n
        FROM ({lexicon_scored(DOCS, ["tweet_id", "label", "text"])}) GROUP BY ALL""",
    "user_sentiment_profile": f"""SELECT user_name, count(*) AS tweets, count(*) FILTER (WHERE n_matches > 0) AS scored,
        avg(mean_score) FILTER (WHERE n_matches > 0) AS mean_score,
        count(*) FILTER (WHERE sentiment = 'positive') AS positive,
        count(*) FILTER (WHERE sentiment = 'negative') AS negative
        FROM ({FIRST_SCORED}) GROUP BY user_name""",
    "nb_classify_incoming": f"SELECT tweet_id, label, log_score FROM ({INCOMING_NB})",
    "knn_classify_incoming": f"SELECT tweet_id, label, vote FROM ({INCOMING_KNN})",
    "corpus_stats": f"""SELECT 'tweets' AS corpus, (SELECT count(*) FROM ({DOCS})) AS n_docs,
            (SELECT count(*) FROM ({KNN_INDEX})) AS n_postings
        UNION ALL SELECT 'files', (SELECT count(*) FROM corpus_files), (SELECT count(*) FROM ({FILE_INDEX}))""",
    "family_agreement": f"""WITH n AS ({NB_CLASSIFY}), k AS ({KNN_CLASSIFY}), l AS ({LEXICON_CLASSIFY})
        SELECT r.request_id, n.label AS nb_label, k.label AS knn_label, l.sentiment AS lexicon_sentiment,
               coalesce(n.label = k.label AND n.label IN (0, 2, 4)
                        AND l.sentiment = CASE n.label WHEN 0 THEN 'negative' WHEN 2 THEN 'neutral'
                                                       WHEN 4 THEN 'positive' END, false) AS agree
        FROM search_requests r JOIN n USING (request_id) JOIN k USING (request_id) JOIN l USING (request_id)""",
    "clean_tweets": f"SELECT tweet_id, label, {clean_sql('text')} AS clean FROM tweets",
    "tokenize_spaces": SPACE_TOKENS,
    "remove_stopwords_exact": EXACT_TOKENS,
    "remove_stopwords_nocase": NOCASE_TOKENS,
    "query_terms_nb": NB_TERMS,
    "query_terms_knn": FOLDED_TERMS,
    "query_terms_search": EXACT_TERMS,
    "query_terms_lexicon": FOLDED_TERMS,
    "term_counts": f"SELECT tweet_id, label, term, count(*) AS tf FROM ({EXACT_TOKENS}) GROUP BY ALL",
    "log_tf": f"SELECT tweet_id, label, term, count(*) AS tf, 1 + log10(count(*)) AS log_tf "
              f"FROM ({EXACT_TOKENS}) GROUP BY ALL",
    "knn_index_build": KNN_INDEX,
    "idf_integer": f"SELECT DISTINCT term, df, log10(1 + ((SELECT count(*) FROM ({DOCS})) // df)) AS idf "
                   f"FROM ({KNN_INDEX})",
    "idf_exact": f"SELECT term, tweet_id, label, (1 + log10(tf)) * log10(1 + (SELECT count(*) FROM ({DOCS})) / df) "
                 f"AS tfidf FROM ({KNN_INDEX})",
    "knn_index_max_df": f"SELECT * FROM ({KNN_INDEX}) WHERE df <= (SELECT count(*) FROM ({DOCS})) / 2",
    "term_df_top": f"""SELECT * FROM (
        SELECT CAST(row_number() OVER (ORDER BY df DESC, term) AS INTEGER) AS rank, term, df,
               df / (SELECT count(*) FROM ({DOCS})) AS share
        FROM (SELECT DISTINCT term, df FROM ({KNN_INDEX}))) WHERE rank <= 100""",
    "match_postings_nocase": f"""WITH idx AS ({KNN_INDEX}), q AS ({FOLDED_TERMS})
        SELECT request_id, tweet_id, label, idx.term, tfidf FROM q JOIN idx ON lower(idx.term) = q.term""",
    "knn_search_scores": KNN_SCORES,
    "top_k_neighbours": TOP_K,
    "knn_votes": KNN_VOTES,
    "knn_classify_requests": KNN_CLASSIFY,
    "nb_train": f"{nb_model(NOCASE_TOKENS)} SELECT * FROM lik",
    "nb_class_stats": f"{nb_model(NOCASE_TOKENS)} SELECT * FROM stats",
    "nb_likelihoods_cased": f"{nb_model(CASED_NB_TOKENS)} SELECT * FROM lik",
    "match_likelihoods": f"""{nb_model(NOCASE_TOKENS)}, q AS ({NB_TERMS})
        SELECT request_id, label, term, qtf, prob FROM q JOIN lik USING (term)""",
    "nb_scores": NB_SCORES,
    "nb_classify_requests": NB_CLASSIFY,
    "model_save_reload": NB_CLASSIFY,
    "read_lexicon": LEXICON_PARSED,
    "lexicon_build": LEXICON,
    "match_lexicon": MATCH_LEXICON,
    "lexicon_classify_requests": LEXICON_CLASSIFY,
    "results_export_delimited": LEXICON_CLASSIFY,
    "lexicon_conflicts": LEXICON_CONFLICTS,
    "tokenize_boundary": FILE_TOKENS,
    "sentiment_share_by_topic": TOPIC_SHARE,
    "late_incoming_report": LATE_REPORT,
}


def oracle_queries() -> dict[str, str]:
    return dict(ORACLES)
