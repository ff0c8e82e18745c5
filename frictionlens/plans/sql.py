"""DuckDB SQL stating what the named plans return, over views named like the tables.

These statements are an independent second statement of each result (written
with window functions, JSON functions and a recursive CTE instead of the
DataFrame operators); the tests compare both.  Regular expressions use RE2
syntax, which has no look-behind, so keyword boundaries are written as
``(^|[^letter digit _])`` and sentence breaks are marked before splitting.
"""

# ASCII white space removed by trims: blank, tab, LF, CR, FF, VT.
ASCII_WS = "(' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"
# Unicode White_Space as an RE2 class.
UNICODE_WS = (r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
              r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def _utrim(x: str) -> str:
    return f"regexp_replace({x}, '^{UNICODE_WS}+|{UNICODE_WS}+$', '', 'g')"


def _kw_hit(text: str, pat: str) -> str:
    """Keyword rule without a per-row regex.

    Splitting the text on the phrase gives the piece before each occurrence;
    an occurrence hits when its piece is empty and first (text start), or ends
    in a character that is not a letter, digit or underscore (an empty later
    piece means the phrase itself came right before).
    """
    parts = f"string_split({text}, {pat})"
    word = "'[\\p{L}\\p{N}_]'"
    return (f"(contains({text}, {pat}) AND ({pat} = '$' OR list_bool_or(list_transform("
            f"list_slice({parts}, 1, len({parts}) - 1), lambda x, i: CASE WHEN x = '' "
            f"THEN i = 1 OR NOT regexp_matches(right({pat}, 1), {word}) "
            f"ELSE NOT regexp_matches(right(x, 1), {word}) END))))")


def _grade(item: str, field: str) -> str:
    num = f"json_type({item}, '$.{field}') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')"
    return (f"(CASE WHEN {num} THEN CAST(greatest(1.0, least(5.0, trunc(CAST(json_extract({item}, '$.{field}') "
            f"AS DOUBLE)))) AS INTEGER) ELSE 1 END)")


MAIL_RECORDS = f"""
mail_acc AS (
  SELECT m.*, trim(lower(m.to_address), {ASCII_WS}) AS channel, c.consent_basis
  FROM inbox_mail m JOIN inbox_consent c ON trim(lower(m.to_address), {ASCII_WS}) = c.address
),
mail_first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY ingested_at, body NULLS FIRST,
                                 to_address, from_role, received_at, subject) AS rn
    FROM mail_acc) WHERE rn = 1
),
mail_rec AS (
  SELECT 'email:' || message_id AS record_id, 'email' AS source_type, 'inbox_mail' AS source_adapter,
         'gmail://' || channel || '/' || message_id AS source_ref, channel,
         coalesce(from_role, 'branch_leader') AS author_role, received_at AS occurred_at, consent_basis,
         regexp_replace(trim(coalesce(subject, ''), {ASCII_WS}), '\\.+$', '') || '. ' || coalesce(body, '') AS content,
         MAP {{'inbox': channel}} AS metadata, message_id, received_at, ingested_at
  FROM mail_first
)"""

CALL_RECORDS = """
call_first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingested_at, transcript_excerpt NULLS FIRST,
                                 meeting_type, title, recorded_at, speaker_role, share_url) AS rn
    FROM call_transcripts
    WHERE meeting_type IN ('post_event_debrief', 'branch_leader_call', 'ambassador_call')
      AND coalesce(targeted, false)) WHERE rn = 1
),
call_rec AS (
  SELECT 'transcript:' || id AS record_id, 'transcript' AS source_type, 'call_transcripts' AS source_adapter,
         coalesce(share_url, 'fathom://' || id) AS source_ref, title AS channel,
         coalesce(speaker_role, 'branch_leader') AS author_role, recorded_at AS occurred_at,
         'targeted-debrief-consent' AS consent_basis, MAP {'meeting_type': meeting_type} AS metadata,
         meeting_type, coalesce(transcript_excerpt, '') AS content
  FROM call_first
)"""

def _lexicon(src: str) -> str:
    """Keyword hits, attrition flag and corroborated winner of the records in CTE ``src``."""
    return f"""
kw AS (SELECT DISTINCT category, lower(pattern) AS p FROM lexicon_terms
       WHERE kind = 'keyword' AND category IS NOT NULL AND pattern IS NOT NULL),
ac AS (SELECT DISTINCT lower(pattern) AS p FROM lexicon_terms WHERE kind = 'acute' AND pattern IS NOT NULL),
hits AS MATERIALIZED (
  SELECT r.record_id, k.category, CAST(count(*) AS INTEGER) AS hits
  FROM {src} r JOIN kw k ON {_kw_hit('lower(r.content)', 'k.p')}
  GROUP BY r.record_id, k.category
),
acute AS (
  SELECT r.record_id, EXISTS (SELECT 1 FROM ac WHERE contains(lower(r.content), ac.p)) AS acute FROM {src} r
),
ranked AS (
  SELECT h.*, row_number() OVER (PARTITION BY h.record_id ORDER BY h.hits DESC, o.ord NULLS LAST, h.category) AS rn
  FROM hits h LEFT JOIN category_config o ON o.category = h.category
),
best AS (
  SELECT r.record_id, r.category, r.hits, a.acute
  FROM ranked r JOIN acute a ON a.record_id = r.record_id
  WHERE r.rn = 1 AND (r.hits >= 2 OR (r.hits = 1 AND a.acute))
)"""

def _sentences(src: str) -> str:
    """Sentences of the records in CTE ``src``."""
    return f"""
sent_list AS (
  SELECT record_id,
         list_filter(list_transform(string_split(regexp_replace({_utrim('content')}, '([.!?]){UNICODE_WS}+',
                     '\\1' || chr(1), 'g'), chr(1)), lambda x: {_utrim('x')}), lambda x: x <> '') AS s
  FROM {src}
),
sent AS (
  SELECT record_id, CAST(generate_subscripts(s, 1) AS INTEGER) AS pos, unnest(s) AS sentence FROM sent_list
)"""

def _quotes(src: str) -> str:
    """Evidence quote of each kept record of CTE ``src``."""
    return f"""
sent_hit AS (
  SELECT s.record_id, min(s.pos) AS pos
  FROM best b JOIN sent s ON s.record_id = b.record_id
  JOIN kw k ON k.category = b.category AND {_kw_hit('lower(s.sentence)', 'k.p')}
  GROUP BY s.record_id
),
quote_src AS (
  SELECT b.record_id, b.category, b.hits, b.acute, s.sentence AS first_sentence, r.content
  FROM best b JOIN {src} r ON r.record_id = b.record_id
  LEFT JOIN sent_hit h ON h.record_id = b.record_id
  LEFT JOIN sent s ON s.record_id = h.record_id AND s.pos = h.pos
),
quotes AS (
  SELECT record_id, category, hits, acute,
         left(regexp_replace({_utrim(f"regexp_replace(coalesce(first_sentence, left(content, 160)), '{UNICODE_WS}+', ' ', 'g')")},
              '^"+|"+$', '', 'g'), 200) AS evidence_snippet
  FROM quote_src
)"""

LEXICON = _lexicon("mail_rec")
SENTENCES = _sentences("mail_rec")
QUOTES = _quotes("mail_rec")

REPLIES = f"""
rep AS (
  SELECT *, coalesce(try(json_valid(response)), false)
            AND coalesce(try(json_type(response)) = 'OBJECT', false)
            AND coalesce(try(json_type(response, '$.pain_points')) = 'ARRAY', false) AS readable
  FROM scorer_replies
),
items AS (
  SELECT reply_id, record_id, scored_at, CAST(i AS INTEGER) AS pos,
         json_extract(response, '$.pain_points[' || i || ']') AS it
  FROM (SELECT *, unnest(range(CAST(json_array_length(response, '$.pain_points') AS BIGINT))) AS i FROM rep WHERE readable)
),
flat AS (
  SELECT reply_id, record_id, scored_at, pos,
         'cand:' || record_id || ':' || pos AS candidate_id,
         json_extract_string(it, '$.category') AS category,
         json_extract_string(it, '$.issue_text') AS issue_text,
         {_grade('it', 'severity')} AS severity,
         {_grade('it', 'urgency')} AS urgency,
         left(json_extract_string(it, '$.evidence_snippet'), 200) AS evidence_snippet,
         CASE WHEN json_type(it, '$.confidence') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')
              THEN CAST(json_extract(it, '$.confidence') AS DOUBLE) ELSE 0.7 END AS confidence,
         CASE WHEN json_type(it, '$.acute') = 'BOOLEAN' THEN CAST(json_extract(it, '$.acute') AS BOOLEAN)
              ELSE false END AS acute
  FROM items
),
first_reply AS (
  SELECT reply_id FROM (
    SELECT reply_id, row_number() OVER (PARTITION BY record_id ORDER BY scored_at, reply_id) AS rn
    FROM scorer_replies) WHERE rn = 1
),
cand AS (
  SELECT f.candidate_id, f.record_id, f.category, f.issue_text, f.severity, f.urgency, f.evidence_snippet,
         f.confidence, f.acute, f.scored_at AS created_at
  FROM flat f JOIN first_reply r ON r.reply_id = f.reply_id
)"""

ROLLUP = """
roll AS (
  SELECT category, count(*) AS cnt, max(severity) AS max_severity, max(urgency) AS max_urgency,
         bool_or(acute) AS any_acute, min(created_at) AS first_seen
  FROM cand GROUP BY category
),
tiered AS (
  SELECT *, CASE WHEN max_severity >= 4 OR any_acute OR (cnt >= 4 AND max_severity >= 3)
                 THEN 'urgent' ELSE 'trend' END AS tier
  FROM roll
),
fired AS (
  SELECT t.category || ':urgent' AS theme_key, t.category, t.cnt, t.max_severity, t.any_acute,
         s.last_count IS NOT NULL AS is_reescalation, s.last_count AS prior_count
  FROM tiered t
  LEFT JOIN (SELECT theme_key, last_count FROM alert_snapshot WHERE status = 'active') s
         ON s.theme_key = t.category || ':urgent'
  WHERE t.tier = 'urgent' AND (s.last_count IS NULL OR t.cnt - s.last_count >= 3)
)"""

THEMES = """
summary AS (
  SELECT r.category || ':weekly' AS theme_key, r.category, coalesce(c.label, r.category) AS label,
         coalesce(c.issue_text, coalesce(c.label, r.category)) AS underlying_issue,
         r.cnt AS count, r.max_severity, r.max_urgency, r.any_acute AS acute, r.first_seen
  FROM roll r LEFT JOIN category_config c ON c.category = r.category
),
hist AS (SELECT DISTINCT week_start, category, count FROM theme_history),
prior_week AS (SELECT category, count AS prior FROM hist WHERE week_start = (SELECT max(week_start) FROM hist)),
trended AS (
  SELECT s.*, CAST(coalesce(p.prior, 0) AS BIGINT) AS prior,
         CASE WHEN coalesce(p.prior, 0) = 0 THEN 'new' WHEN s.count > p.prior THEN 'rising'
              WHEN s.count < p.prior THEN 'cooling' ELSE 'steady' END AS trend
  FROM summary s LEFT JOIN prior_week p ON p.category IS NOT DISTINCT FROM s.category
),
scored AS (
  SELECT *, CAST(2 * max_severity + count AS DOUBLE) + CASE trend WHEN 'rising' THEN 2.0 WHEN 'new' THEN 1.5
            WHEN 'steady' THEN 0.0 WHEN 'cooling' THEN -1.0 ELSE 0.0 END AS score
  FROM trended
),
ranking AS (
  SELECT *, CAST(row_number() OVER (ORDER BY score DESC, first_seen ASC, category ASC NULLS FIRST) AS INTEGER) AS rank
  FROM scored
),
active_cat AS (
  SELECT DISTINCT split_part(theme_key, ':', 1) AS category FROM alert_snapshot WHERE status = 'active'
),
sections AS (
  SELECT r.*, CASE WHEN a.category IS NOT NULL THEN 'escalated' ELSE 'trend' END AS section,
         CASE WHEN a.category IS NOT NULL THEN 'urgent' ELSE 'trend' END AS tier
  FROM ranking r LEFT JOIN active_cat a ON a.category = r.category
)"""

GROUPER = """
grp AS (
  SELECT batch_id, run_at, response FROM grouper_replies
  WHERE coalesce(try(json_valid(response)), false)
    AND coalesce(try(json_type(response)) = 'OBJECT', false)
    AND coalesce(try(json_type(response, '$.themes')) = 'ARRAY', false)
),
theme AS (
  SELECT batch_id, run_at, CAST(i AS INTEGER) AS theme_seq, json_extract(response, '$.themes[' || i || ']') AS t
  FROM (SELECT *, unnest(range(CAST(json_array_length(response, '$.themes') AS BIGINT))) AS i FROM grp)
),
member_ids AS (
  SELECT batch_id, run_at, theme_seq, json_extract_string(t, '$.category') AS category,
         json_extract_string(t, '$.label') AS theme_label,
         json_extract_string(t, '$.underlying_issue') AS theme_issue,
         json_extract_string(t, '$.trend') AS theme_trend,
         CAST(j AS INTEGER) AS pos, json_extract_string(t, '$.candidate_ids[' || j || ']') AS candidate_id
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(t, '$.candidate_ids'), 0) AS BIGINT))) AS j FROM theme)
),
members AS (
  SELECT m.*, c.record_id, c.severity, c.urgency, c.acute, c.evidence_snippet, c.created_at
  FROM member_ids m JOIN cand c ON c.candidate_id = m.candidate_id
),
gsum AS (
  SELECT m.batch_id, m.run_at, m.theme_seq, m.category || ':weekly' AS theme_key, m.category,
         coalesce(m.theme_label, c.label, m.category) AS label, count(*) AS count,
         coalesce(m.theme_issue, '') AS underlying_issue, max(m.severity) AS max_severity,
         max(m.urgency) AS max_urgency, bool_or(m.acute) AS acute, coalesce(m.theme_trend, 'steady') AS trend
  FROM members m LEFT JOIN category_config c ON c.category = m.category
  GROUP BY m.batch_id, m.run_at, m.theme_seq, m.category, m.theme_label, c.label, m.theme_issue, m.theme_trend
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


CANONICAL_MAIL_SQL = _with(MAIL_RECORDS) + """
SELECT record_id, channel, source_ref, author_role, occurred_at, content FROM mail_rec"""

CANONICAL_CALLS_SQL = _with(CALL_RECORDS) + """
SELECT record_id, channel, source_ref, author_role, occurred_at, meeting_type, content FROM call_rec"""

MAIL_CONSENT_GATE_SQL = f"""
SELECT g.address, (c.address IS NOT NULL) AS consented, g.n_rows, g.n_messages
FROM (SELECT trim(lower(to_address), {ASCII_WS}) AS address, count(*) AS n_rows,
             count(DISTINCT message_id) AS n_messages
      FROM inbox_mail GROUP BY 1) g
LEFT JOIN (SELECT DISTINCT address FROM inbox_consent) c ON c.address = g.address"""

CALL_TARGETING_GATE_SQL = """
SELECT meeting_type, targeted,
       meeting_type IN ('post_event_debrief', 'branch_leader_call', 'ambassador_call') AND coalesce(targeted, false)
         AS accepted,
       count(*) AS n_rows, count(DISTINCT id) AS n_calls
FROM call_transcripts GROUP BY meeting_type, targeted"""

ACTIVE_SOURCES_SQL = """
SELECT source_ord, source_name, source_type, coalesce(enabled, false) AS enabled, coalesce(enabled, false) AS polled
FROM source_registry"""

CURSOR_READ_SQL = """
SELECT r.source_name, coalesce(c.watermark, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS watermark,
       c.source_name IS NOT NULL AS stored
FROM source_registry r LEFT JOIN cursor_snapshot c ON c.source_name = r.source_name"""

NEW_RECORDS = """
mail_new AS (
  SELECT * FROM mail_rec WHERE occurred_at > coalesce(
    (SELECT max(watermark) FROM cursor_snapshot WHERE source_name = 'inbox_mail'), TIMESTAMPTZ '1970-01-01 00:00:00+00')
),
call_new AS (
  SELECT * FROM call_rec WHERE occurred_at > coalesce(
    (SELECT max(watermark) FROM cursor_snapshot WHERE source_name = 'call_transcripts'),
    TIMESTAMPTZ '1970-01-01 00:00:00+00')
),
polled AS (
  SELECT record_id, source_adapter, occurred_at FROM mail_new
  UNION ALL SELECT record_id, source_adapter, occurred_at FROM call_new
)"""

MAIL_INGEST_SQL = _with(MAIL_RECORDS, CALL_RECORDS, NEW_RECORDS) + """
SELECT record_id, source_type, source_adapter, source_ref, channel, author_role, occurred_at, consent_basis, metadata
FROM mail_new"""

CALL_INGEST_SQL = _with(MAIL_RECORDS, CALL_RECORDS, NEW_RECORDS) + """
SELECT record_id, source_type, source_adapter, source_ref, channel, author_role, occurred_at, consent_basis, metadata
FROM call_new"""

UNION_RECORDS_BY_SOURCE_SQL = _with(MAIL_RECORDS, CALL_RECORDS, NEW_RECORDS) + """
SELECT r.source_ord, r.source_name, coalesce(r.enabled, false) AS enabled,
       CAST(CASE WHEN coalesce(r.enabled, false) THEN coalesce(n.n, 0) ELSE 0 END AS BIGINT) AS new_records
FROM source_registry r
LEFT JOIN (SELECT source_adapter, count(*) AS n FROM polled GROUP BY 1) n ON n.source_adapter = r.source_name"""

CURSOR_ADVANCE_SQL = _with(MAIL_RECORDS, CALL_RECORDS, NEW_RECORDS) + """
SELECT coalesce(c.source_name, n.source_adapter) AS source_name,
       greatest(c.watermark, n.newest) AS watermark,
       c.watermark IS NULL OR greatest(c.watermark, n.newest) <> c.watermark AS moved
FROM cursor_snapshot c
FULL JOIN (SELECT source_adapter, max(occurred_at) AS newest FROM polled GROUP BY 1) n
       ON n.source_adapter = c.source_name"""

LATE_ROWS_MISSED_SQL = _with(MAIL_RECORDS) + """
SELECT r.message_id, r.received_at, r.ingested_at,
       CAST(floor((epoch_us(r.ingested_at) - epoch_us(r.received_at)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM mail_rec r JOIN cursor_snapshot c ON c.source_name = 'inbox_mail'
WHERE r.received_at <= c.watermark AND r.ingested_at > c.updated_at"""

FIRST_WINS_DEDUP_SQL = """
SELECT message_id, to_address, received_at, ingested_at, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY ingested_at, body NULLS FIRST,
                               to_address, received_at) AS rn,
         count(*) OVER (PARTITION BY message_id) AS copies
  FROM inbox_mail) WHERE rn = 1"""

INSERT_IF_ABSENT_SQL = _with(MAIL_RECORDS) + """
SELECT record_id, occurred_at FROM mail_rec
WHERE record_id NOT IN (
  SELECT record_id FROM mail_rec WHERE occurred_at <= coalesce(
    (SELECT max(watermark) FROM cursor_snapshot WHERE source_name = 'inbox_mail'),
    TIMESTAMPTZ '1970-01-01 00:00:00+00'))"""

KEYWORD_HITS_SQL = _with(MAIL_RECORDS, LEXICON) + "SELECT record_id, category, hits FROM hits"

ACUTE_FLAG_SQL = _with(MAIL_RECORDS, LEXICON) + "SELECT record_id, acute FROM acute"

BEST_CATEGORY_SQL = _with(MAIL_RECORDS, LEXICON) + "SELECT record_id, category, hits, acute FROM best"

SENTENCES_SQL = _with(MAIL_RECORDS, SENTENCES) + "SELECT record_id, pos, sentence FROM sent"

EVIDENCE_QUOTE_SQL = _with(MAIL_RECORDS, LEXICON, SENTENCES, QUOTES) + "SELECT record_id, evidence_snippet FROM quotes"

KEYWORD_CANDIDATES_SQL = _with(MAIL_RECORDS, LEXICON, SENTENCES, QUOTES) + """
SELECT 'cand:' || q.record_id AS candidate_id, q.record_id, q.category,
       CASE WHEN q.acute THEN c.issue_text || ' — person signals they may step back / leave' ELSE c.issue_text END
         AS issue_text,
       CASE WHEN q.acute THEN 5 ELSE greatest(1, least(5, coalesce(c.base_severity, 1))) END AS severity,
       CASE WHEN q.acute THEN 5 ELSE greatest(1, least(5, coalesce(c.base_urgency, 1))) END AS urgency,
       q.evidence_snippet, CAST(CASE WHEN q.acute THEN 0.9 ELSE 0.8 END AS DOUBLE) AS confidence, q.acute
FROM quotes q LEFT JOIN category_config c ON c.category = q.category"""

ANALYZER_INPUT_SQL = _with(MAIL_RECORDS) + """
SELECT record_id, 'SOURCE: email via ' || channel || chr(10) || 'AUTHOR ROLE: ' || author_role || chr(10) ||
       'WHEN: ' || strftime(occurred_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') || chr(10) || chr(10) || content
       AS prompt
FROM mail_rec"""

CLAMP_GRADES_SQL = _with(REPLIES) + "SELECT reply_id, pos, severity, urgency FROM flat"

STRUCTURED_EXTRACT_SQL = _with(REPLIES) + """
SELECT reply_id, pos, candidate_id, record_id, category, issue_text, severity, urgency, evidence_snippet,
       confidence, acute FROM flat"""

STRUCTURED_EXTRACT_JOB_SQL = _with(REPLIES) + "SELECT * FROM cand"

SCORER_REPLY_QUARANTINE_SQL = _with(REPLIES) + "SELECT reply_id, record_id, scored_at FROM rep WHERE NOT readable"

ANALYZER_BATCH_INPUT_SQL = _with(REPLIES) + """
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_candidates,
       string_agg('- id=' || coalesce(candidate_id, '') || ' category=' || coalesce(category, '') ||
                  ' severity=' || coalesce(CAST(severity AS VARCHAR), '') || ' acute=' ||
                  CASE WHEN acute THEN 'True' WHEN NOT acute THEN 'False' ELSE '' END ||
                  ' :: ' || coalesce(issue_text, '') || ' ("' || coalesce(evidence_snippet, '') || '")',
                  chr(10) ORDER BY created_at, candidate_id) AS text
FROM cand GROUP BY 1"""

CATEGORY_ROLLUP_SQL = _with(REPLIES, ROLLUP) + "SELECT * FROM roll"

TIER_DECISION_SQL = _with(REPLIES, ROLLUP) + """
SELECT t.category, coalesce(c.label, t.category) AS label, t.cnt, t.max_severity, t.any_acute, t.tier,
       CASE WHEN t.tier = 'urgent' THEN coalesce(nullif(concat_ws('; ',
            CASE WHEN t.any_acute THEN 'high-severity signal (someone may step back/leave)'
                 WHEN t.max_severity >= 4 THEN 'high-severity grade (' || t.max_severity || '/5)' END,
            CASE WHEN t.cnt >= 4 AND t.max_severity >= 3
                 THEN 'fast-spreading — ' || t.cnt || ' leaders/ambassadors raised it this cycle' END), ''),
            'crossed the urgent threshold') END AS reason
FROM tiered t LEFT JOIN category_config c ON c.category = t.category"""

ALERT_CANDIDATES_SQL = _with(REPLIES, ROLLUP) + "SELECT * FROM fired"

ALERT_STATE_UPSERT_SQL = _with(REPLIES, ROLLUP) + """
SELECT coalesce(s.theme_key, f.theme_key) AS theme_key,
       CASE WHEN f.theme_key IS NOT NULL THEN 'urgent' ELSE s.tier END AS tier,
       CASE WHEN f.theme_key IS NOT NULL THEN 'active' ELSE s.status END AS status,
       CASE WHEN f.theme_key IS NOT NULL THEN f.cnt ELSE s.last_count END AS last_count,
       CASE WHEN f.theme_key IS NOT NULL THEN f.max_severity ELSE s.last_severity END AS last_severity,
       CASE WHEN f.theme_key IS NOT NULL THEN coalesce(s.first_alerted_at, (SELECT max(scored_at) FROM scorer_replies))
            ELSE s.first_alerted_at END AS first_alerted_at,
       CASE WHEN f.theme_key IS NOT NULL THEN (SELECT max(scored_at) FROM scorer_replies)
            ELSE s.last_alerted_at END AS last_alerted_at
FROM alert_snapshot s FULL JOIN fired f ON f.theme_key = s.theme_key"""

ACTIVE_ALERT_CATEGORIES_SQL = """
SELECT DISTINCT split_part(theme_key, ':', 1) AS category FROM alert_snapshot WHERE status = 'active'"""

CUMULATIVE_ROLLUP_BY_RUN_SQL = _with(REPLIES) + """
SELECT category, day, new_cnt,
       sum(new_cnt) OVER w AS cum_cnt, max(sev) OVER w AS cum_max_severity, bool_or(ac) OVER w AS cum_any_acute
FROM (SELECT category, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS new_cnt,
             max(severity) AS sev, bool_or(acute) AS ac FROM cand GROUP BY 1, 2)
WINDOW w AS (PARTITION BY category ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

ALERT_REPLAY_SQL = _with(REPLIES).replace("WITH ", "WITH RECURSIVE ", 1) + """,
daily AS (SELECT category, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n,
                 max(severity) AS sev, bool_or(acute) AS ac FROM cand GROUP BY 1, 2),
cum AS (
  SELECT category, day, sum(n) OVER w AS cnt, max(sev) OVER w AS sev, bool_or(ac) OVER w AS ac,
         row_number() OVER (PARTITION BY category ORDER BY day) AS k
  FROM daily WINDOW w AS (PARTITION BY category ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
cum_u AS (SELECT *, sev >= 4 OR ac OR (cnt >= 4 AND sev >= 3) AS urgent FROM cum),
st AS (SELECT regexp_extract(theme_key, '^(.*):urgent$', 1) AS category, status = 'active' AS active,
              last_count AS last FROM alert_snapshot WHERE theme_key LIKE '%:urgent'),
rec(category, k, day, cnt, sev, fired, was_active, active, last) AS (
  SELECT category, k, day, cnt, sev, fired, was_active,
         CASE WHEN fired THEN true ELSE was_active END, CASE WHEN fired THEN cnt ELSE last END
  FROM (SELECT c.category, c.k, c.day, c.cnt, c.sev, coalesce(s.active, false) AS was_active, s.last,
               c.urgent AND (NOT coalesce(s.active, false) OR c.cnt - s.last >= 3) AS fired
        FROM cum_u c LEFT JOIN st s ON s.category IS NOT DISTINCT FROM c.category WHERE c.k = 1)
  UNION ALL
  SELECT category, k, day, cnt, sev, fired, was_active,
         CASE WHEN fired THEN true ELSE was_active END, CASE WHEN fired THEN cnt ELSE last END
  FROM (SELECT c.category, c.k, c.day, c.cnt, c.sev, r.active AS was_active, r.last,
               c.urgent AND (NOT r.active OR c.cnt - r.last >= 3) AS fired
        FROM rec r JOIN cum_u c ON c.category IS NOT DISTINCT FROM r.category AND c.k = r.k + 1)
)
SELECT category, day, cnt, CAST(sev AS INTEGER) AS max_severity, was_active AS is_reescalation FROM rec WHERE fired"""

THEME_SUMMARY_SQL = _with(REPLIES, ROLLUP, THEMES) + "SELECT * FROM summary"

TREND_VS_PRIOR_SQL = _with(REPLIES, ROLLUP, THEMES) + "SELECT category, count, prior, trend FROM trended"

THEME_RANKING_SQL = _with(REPLIES, ROLLUP, THEMES) + """
SELECT category, label, count, max_severity, trend, score, rank FROM ranking"""

DIGEST_SPLIT_SQL = _with(REPLIES, ROLLUP, THEMES) + """
SELECT category, rank, section, tier,
       CAST(row_number() OVER (PARTITION BY section ORDER BY rank) AS INTEGER) AS section_rank FROM sections"""

RANKED_THEMES_SQL = _with(REPLIES, ROLLUP, THEMES) + """
SELECT rank, label, tier, count, max_severity, trend, acute, count AS evidence_count FROM sections"""

WEEKLY_TREND_SQL = _with(REPLIES) + """,
wk AS (SELECT category, date_trunc('week', created_at AT TIME ZONE 'UTC') AS week_start, count(*) AS count
       FROM cand GROUP BY 1, 2),
hist AS (SELECT DISTINCT week_start AT TIME ZONE 'UTC' AS week_start, category, count FROM theme_history)
SELECT w.category, w.week_start, w.count,
       CAST(coalesce(p.count, h.count, 0) AS BIGINT) AS prior,
       CASE WHEN coalesce(p.count, h.count, 0) = 0 THEN 'new' WHEN w.count > coalesce(p.count, h.count, 0) THEN 'rising'
            WHEN w.count < coalesce(p.count, h.count, 0) THEN 'cooling' ELSE 'steady' END AS trend
FROM wk w
LEFT JOIN wk p ON p.category IS NOT DISTINCT FROM w.category AND p.week_start = w.week_start - INTERVAL 7 DAY
LEFT JOIN hist h ON h.category IS NOT DISTINCT FROM w.category AND h.week_start = w.week_start - INTERVAL 7 DAY"""

STRUCTURED_THEMES_SQL = _with(REPLIES, GROUPER) + """
SELECT batch_id, theme_seq, pos, candidate_id, category FROM members"""

GROUPER_THEME_SUMMARY_SQL = _with(REPLIES, GROUPER) + """
SELECT batch_id, theme_seq, theme_key, category, label, count, underlying_issue, max_severity, max_urgency, acute,
       trend FROM gsum"""

SIGNAL_TOTAL_SQL = _with(REPLIES, GROUPER) + """
SELECT batch_id, count(*) AS n_themes, CAST(sum(count) AS BIGINT) AS signal_total FROM gsum GROUP BY batch_id"""

THEME_UPSERT_LAST_WINS_SQL = _with(REPLIES, GROUPER) + """,
sc AS (SELECT *, CAST(2 * max_severity + count AS DOUBLE) + CASE trend WHEN 'rising' THEN 2.0 WHEN 'new' THEN 1.5
              WHEN 'steady' THEN 0.0 WHEN 'cooling' THEN -1.0 ELSE 0.0 END AS score FROM gsum)
SELECT batch_id, theme_seq, theme_key, category, label, count, underlying_issue, max_severity, max_urgency, acute,
       trend, score, run_at AS updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY theme_key ORDER BY run_at DESC, batch_id DESC, score ASC,
                                   theme_seq DESC) AS rn FROM sc)
WHERE rn = 1"""

FK_CHECKS_SQL = _with(MAIL_RECORDS, CALL_RECORDS, REPLIES, GROUPER) + """,
ids AS (SELECT record_id FROM mail_rec UNION SELECT record_id FROM call_rec)
SELECT 'candidate.record_id' AS relation, count(*) AS orphans FROM cand WHERE record_id NOT IN (SELECT record_id FROM ids)
UNION ALL
SELECT 'reply.record_id', count(*) FROM scorer_replies WHERE record_id NOT IN (SELECT record_id FROM ids)
UNION ALL
SELECT 'theme_member', count(*) FROM member_ids m
WHERE NOT EXISTS (SELECT 1 FROM cand c WHERE c.candidate_id = m.candidate_id)"""

META = """
meta AS (
  SELECT record_id, channel, author_role, source_type FROM mail_rec
  UNION ALL SELECT record_id, channel, author_role, source_type FROM call_rec
)"""

# The default run time of a job over a folder: the newest scorer reply.
RUN_TIME = "(SELECT max(scored_at) FROM scorer_replies)"
# The default digest window label.
WINDOW_LABEL = "'last 7 days'"

LINEAGE = """
lineage AS (
  SELECT m.batch_id, m.theme_seq, m.pos, m.category || ':weekly' AS theme_key, m.candidate_id, m.record_id,
         m.evidence_snippet AS snippet, coalesce(r.channel, '?') AS channel,
         coalesce(r.author_role, 'unknown') AS author_role, m.severity, m.acute
  FROM members m LEFT JOIN meta r ON r.record_id = m.record_id
)"""

ALERT_EVIDENCE = """
aev AS (
  SELECT * FROM (
    SELECT c.category,
           CAST(row_number() OVER (PARTITION BY c.category
                                   ORDER BY c.severity DESC, c.acute DESC, c.created_at, c.candidate_id) AS INTEGER)
             AS pos,
           c.candidate_id, c.record_id, c.severity, c.acute, c.evidence_snippet,
           coalesce(r.channel, '?') AS channel, coalesce(r.author_role, 'unknown') AS author_role,
           coalesce(r.source_type, '?') AS source_type, CAST(greatest(f.cnt - 4, 0) AS BIGINT) AS more_signals
    FROM cand c JOIN fired f ON f.category IS NOT DISTINCT FROM c.category
    LEFT JOIN meta r ON r.record_id = c.record_id)
  WHERE pos <= 4
)"""


def _reason(t: str) -> str:
    """Reason text of an urgent roll-up row aliased ``t``."""
    return (f"coalesce(nullif(concat_ws('; ', "
            f"CASE WHEN {t}.any_acute THEN 'high-severity signal (someone may step back/leave)' "
            f"WHEN {t}.max_severity >= 4 THEN 'high-severity grade (' || {t}.max_severity || '/5)' END, "
            f"CASE WHEN {t}.cnt >= 4 AND {t}.max_severity >= 3 "
            f"THEN 'fast-spreading — ' || {t}.cnt || ' leaders/ambassadors raised it this cycle' END), ''), "
            f"'crossed the urgent threshold')")


REPORT = f"""
report AS (
  SELECT f.theme_key, f.category, coalesce(cc.label, f.category) AS label, f.cnt, f.max_severity, f.any_acute,
         {_reason('f')} AS reason, f.is_reescalation,
         CASE WHEN f.is_reescalation THEN 'RE-ESCALATION (materially grown)'
              ELSE 'URGENT — same-day escalation' END AS headline,
         'A cluster of branch leaders / brand ambassadors are voicing the same unresolved friction around '
           || lower(coalesce(cc.label, f.category)) || '.' AS summary,
         e.evidence, CAST(greatest(f.cnt - 4, 0) AS BIGINT) AS more_signals, true AS review_required
  FROM fired f LEFT JOIN category_config cc ON cc.category = f.category
  LEFT JOIN (SELECT category,
                    list({{'evidence_snippet': evidence_snippet, 'channel': channel, 'author_role': author_role,
                          'tag': CASE WHEN acute THEN '[RETENTION RISK]' ELSE '-' END}} ORDER BY pos) AS evidence
             FROM aev GROUP BY category) e ON e.category IS NOT DISTINCT FROM f.category
)"""

DIGEST = """
trend_quotes AS (
  SELECT * FROM (
    SELECT c.category, c.evidence_snippet AS snippet, coalesce(r.author_role, 'unknown') AS author_role,
           coalesce(r.channel, '?') AS channel,
           row_number() OVER (PARTITION BY c.category
                              ORDER BY c.acute DESC, c.severity DESC, c.created_at, c.candidate_id) AS k
    FROM cand c JOIN sections s ON s.category IS NOT DISTINCT FROM c.category AND s.section = 'trend'
    LEFT JOIN meta r ON r.record_id = c.record_id)
  WHERE k <= 2
),
ranked_sections AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY section ORDER BY rank) AS INTEGER) AS section_rank FROM sections
),
digest AS (
  SELECT d.section, d.section_rank, d.label, d.trend,
         CASE d.trend WHEN 'rising' THEN 'UP rising' WHEN 'steady' THEN '-- steady' WHEN 'new' THEN '* new'
              WHEN 'cooling' THEN 'v cooling' ELSE d.trend END AS trend_display,
         d.count AS reach, d.max_severity, d.underlying_issue,
         CASE WHEN d.section = 'trend' THEN coalesce(q.ev, []) ELSE [] END AS evidence
  FROM ranked_sections d
  LEFT JOIN (SELECT category, list({'snippet': snippet, 'author_role': author_role, 'channel': channel} ORDER BY k)
                    AS ev FROM trend_quotes GROUP BY category) q ON q.category IS NOT DISTINCT FROM d.category
)"""

UPSERT = """
scored_themes AS (
  SELECT *, CAST(2 * max_severity + count AS DOUBLE) + CASE trend WHEN 'rising' THEN 2.0 WHEN 'new' THEN 1.5
            WHEN 'steady' THEN 0.0 WHEN 'cooling' THEN -1.0 ELSE 0.0 END AS score FROM gsum
),
upserted AS (
  SELECT batch_id, theme_seq, theme_key, category, label, count, underlying_issue, max_severity, max_urgency,
         acute, trend, score, run_at AS updated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY theme_key ORDER BY run_at DESC, batch_id DESC, score ASC,
                                     theme_seq DESC) AS rn FROM scored_themes)
  WHERE rn = 1
)"""

NEW_KEYWORD_RECORDS = """
kw_rec AS (
  SELECT record_id, content, occurred_at FROM mail_new
  WHERE EXISTS (SELECT 1 FROM source_registry WHERE source_name = 'inbox_mail' AND enabled)
  UNION ALL
  SELECT record_id, content, occurred_at FROM call_new
  WHERE EXISTS (SELECT 1 FROM source_registry WHERE source_name = 'call_transcripts' AND enabled)
)"""

KEYWORD_CANDIDATE_ROWS = """
kw_cand AS (
  SELECT 'cand:' || q.record_id AS candidate_id, q.record_id, q.category,
         CASE WHEN q.acute THEN c.issue_text || ' — person signals they may step back / leave' ELSE c.issue_text END
           AS issue_text,
         CASE WHEN q.acute THEN 5 ELSE greatest(1, least(5, coalesce(c.base_severity, 1))) END AS severity,
         CASE WHEN q.acute THEN 5 ELSE greatest(1, least(5, coalesce(c.base_urgency, 1))) END AS urgency,
         q.evidence_snippet, CAST(CASE WHEN q.acute THEN 0.9 ELSE 0.8 END AS DOUBLE) AS confidence, q.acute
  FROM quotes q LEFT JOIN category_config c ON c.category = q.category
)"""

THEME_LINEAGE_SQL = _with(MAIL_RECORDS, CALL_RECORDS, META, REPLIES, GROUPER, LINEAGE) + "SELECT * FROM lineage"

THEME_EVIDENCE_TOPK_SQL = _with(MAIL_RECORDS, CALL_RECORDS, META, REPLIES, GROUPER, LINEAGE) + """
SELECT batch_id, theme_seq, rank, candidate_id, snippet, channel, author_role FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY batch_id, theme_seq ORDER BY acute DESC, severity DESC, pos)
                 AS INTEGER) AS rank
  FROM lineage)
WHERE rank <= 2"""

# Default delete list: themes whose category is not a configured category.
THEME_CASCADE_DELETE_SQL = _with(MAIL_RECORDS, CALL_RECORDS, META, REPLIES, GROUPER, LINEAGE) + """
SELECT batch_id, theme_seq, pos, theme_key, candidate_id, record_id FROM lineage
WHERE theme_key IN (SELECT category || ':weekly' FROM category_config)"""

ALERT_EVIDENCE_TOPK_SQL = _with(MAIL_RECORDS, CALL_RECORDS, META, REPLIES, ROLLUP, ALERT_EVIDENCE) + """
SELECT category, pos, candidate_id, record_id, severity, acute, evidence_snippet, channel, author_role, source_type,
       more_signals FROM aev"""

URGENT_ALERT_REPORT_SQL = _with(MAIL_RECORDS, CALL_RECORDS, META, REPLIES, ROLLUP, ALERT_EVIDENCE, REPORT) + """
SELECT * FROM report"""

TRIAGE_ALERT_JOB_SQL = _with(MAIL_RECORDS, CALL_RECORDS, META, REPLIES, ROLLUP, ALERT_EVIDENCE, REPORT) + f"""
SELECT *, {RUN_TIME} AS run_time FROM report"""

DIGEST_HEADER_SQL = _with(REPLIES, ROLLUP, THEMES) + f"""
SELECT {WINDOW_LABEL} AS "window",
       coalesce((SELECT string_agg(source_name, ', ' ORDER BY source_ord) FROM source_registry
                 WHERE coalesce(enabled, false)), '') AS sources,
       (SELECT CAST(coalesce(sum(count), 0) AS BIGINT) FROM summary) AS signal_total,
       (SELECT count(*) FROM summary) AS n_themes"""

DIGEST_REPORT_SQL = _with(MAIL_RECORDS, CALL_RECORDS, META, REPLIES, ROLLUP, THEMES, DIGEST) + "SELECT * FROM digest"

WEEKLY_DIGEST_JOB_SQL = _with(MAIL_RECORDS, CALL_RECORDS, META, REPLIES, ROLLUP, THEMES, DIGEST) + f"""
SELECT *, {RUN_TIME} AS run_time FROM digest"""

THEME_PUBLISH_JOB_SQL = _with(REPLIES, GROUPER, UPSERT) + """
SELECT u.*, CASE WHEN EXISTS (SELECT 1 FROM alert_snapshot a
                             WHERE a.theme_key = u.category || ':urgent' AND a.status = 'active')
                 THEN 'urgent' ELSE 'trend' END AS tier
FROM upserted u"""


def _raw_grade_bad(field: str) -> str:
    num = f"json_type(it, '$.{field}') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')"
    val = f"CAST(json_extract(it, '$.{field}') AS DOUBLE)"
    return f"(CASE WHEN {num} THEN {val} < 1 OR {val} > 5 OR {val} <> floor({val}) ELSE true END)"


DOMAIN_CHECKS_SQL = _with(MAIL_RECORDS, CALL_RECORDS, REPLIES) + f""",
recs AS (SELECT author_role, occurred_at FROM mail_rec UNION ALL SELECT author_role, occurred_at FROM call_rec),
raw AS (
  SELECT json_extract_string(it, '$.category') AS category, json_extract_string(it, '$.issue_text') AS issue_text,
         json_extract_string(it, '$.evidence_snippet') AS evidence_snippet,
         {_raw_grade_bad('severity')} AS bad_severity, {_raw_grade_bad('urgency')} AS bad_urgency,
         CASE WHEN json_type(it, '$.confidence') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')
              THEN CAST(json_extract(it, '$.confidence') AS DOUBLE) ELSE 0.7 END AS confidence
  FROM items
)
SELECT 'author_role' AS rule, count(*) FILTER (WHERE author_role IS NULL OR author_role NOT IN
       ('branch_leader', 'brand_ambassador', 'unknown')) AS violations FROM recs
UNION ALL SELECT 'occurred_at_null', count(*) FILTER (WHERE occurred_at IS NULL) FROM recs
UNION ALL SELECT 'category', count(*) FILTER (WHERE category IS NULL OR category NOT IN
       (SELECT category FROM category_config)) FROM raw
UNION ALL SELECT 'severity', count(*) FILTER (WHERE bad_severity) FROM raw
UNION ALL SELECT 'urgency', count(*) FILTER (WHERE bad_urgency) FROM raw
UNION ALL SELECT 'issue_text_null', count(*) FILTER (WHERE issue_text IS NULL) FROM raw
UNION ALL SELECT 'snippet_null', count(*) FILTER (WHERE evidence_snippet IS NULL) FROM raw
UNION ALL SELECT 'confidence', count(*) FILTER (WHERE confidence IS NULL OR confidence < 0 OR confidence > 1) FROM raw"""


def _pk(table: str, key: str, others: list[str]) -> str:
    row = "struct_pack(" + ", ".join(others) + ")" if others else "0"
    return (f"SELECT '{table}' AS table_name, '{key}' AS key_column, count(*) FILTER (WHERE n > 1) AS repeated_keys, "
            f"CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_rows, "
            f"count(*) FILTER (WHERE n > 1 AND v > 1) AS conflicting_keys "
            f"FROM (SELECT {key}, count(*) AS n, count(DISTINCT {row}) AS v FROM {table} GROUP BY {key})")


PK_CHECKS_SQL = "\nUNION ALL\n".join([
    _pk("inbox_mail", "message_id", ["to_address", "from_role", "received_at", "subject", "body"]),
    _pk("call_transcripts", "id", ["meeting_type", "targeted", "title", "recorded_at", "speaker_role", "share_url",
                                   "transcript_excerpt"]),
    _pk("scorer_replies", "record_id", ["reply_id", "response"]),
    _pk("scorer_replies", "reply_id", ["record_id", "response"]),
    _pk("grouper_replies", "batch_id", ["run_at", "response"]),
])

PRIVACY_CHECK_SQL = _with(REPLIES) + """
SELECT 'mail_ingest_job' AS output, 0 AS text_columns, CAST(NULL AS INTEGER) AS max_snippet_chars
UNION ALL SELECT 'call_ingest_job', 0, CAST(NULL AS INTEGER)
UNION ALL SELECT 'structured_extract_job', 0, (SELECT CAST(max(length(evidence_snippet)) AS INTEGER) FROM cand)"""

THEME_MEMBER_CONFLICTS_SQL = _with(REPLIES, GROUPER) + """
SELECT batch_id, candidate_id, count(*) AS n_themes, list(theme_seq ORDER BY theme_seq) AS theme_seqs,
       list(category ORDER BY theme_seq) AS categories
FROM (SELECT DISTINCT batch_id, candidate_id, theme_seq, category FROM members)
GROUP BY batch_id, candidate_id HAVING count(*) > 1"""

CALL_KEYWORD_CANDIDATES_SQL = _with(CALL_RECORDS, _lexicon("call_rec"), _sentences("call_rec"), _quotes("call_rec"),
                                    KEYWORD_CANDIDATE_ROWS) + "SELECT * FROM kw_cand"

KEYWORD_EXTRACT_JOB_SQL = _with(MAIL_RECORDS, CALL_RECORDS, NEW_RECORDS, NEW_KEYWORD_RECORDS, _lexicon("kw_rec"),
                                _sentences("kw_rec"), _quotes("kw_rec"), KEYWORD_CANDIDATE_ROWS) + """
SELECT * FROM kw_cand"""

FREQUENT_RUN_JOB_SQL = _with(MAIL_RECORDS, CALL_RECORDS, NEW_RECORDS, NEW_KEYWORD_RECORDS, _lexicon("kw_rec"),
                             _sentences("kw_rec"), _quotes("kw_rec"), KEYWORD_CANDIDATE_ROWS) + f""",
cand AS (SELECT k.*, r.occurred_at AS created_at FROM kw_cand k JOIN kw_rec r ON r.record_id = k.record_id),
{ROLLUP.strip()}
SELECT (SELECT count(*) FROM kw_rec) AS new_records, (SELECT count(*) FROM kw_cand) AS new_candidates,
       (SELECT count(*) FROM fired) AS fired_alerts, {RUN_TIME} AS run_time"""


STATEMENTS: dict[str, str] = {
    "canonical_mail": CANONICAL_MAIL_SQL,
    "canonical_calls": CANONICAL_CALLS_SQL,
    "mail_consent_gate": MAIL_CONSENT_GATE_SQL,
    "call_targeting_gate": CALL_TARGETING_GATE_SQL,
    "active_sources": ACTIVE_SOURCES_SQL,
    "cursor_read": CURSOR_READ_SQL,
    "mail_ingest_job": MAIL_INGEST_SQL,
    "call_ingest_job": CALL_INGEST_SQL,
    "union_records_by_source": UNION_RECORDS_BY_SOURCE_SQL,
    "cursor_advance": CURSOR_ADVANCE_SQL,
    "late_rows_missed": LATE_ROWS_MISSED_SQL,
    "first_wins_dedup": FIRST_WINS_DEDUP_SQL,
    "insert_if_absent": INSERT_IF_ABSENT_SQL,
    "keyword_hits": KEYWORD_HITS_SQL,
    "acute_flag": ACUTE_FLAG_SQL,
    "best_category": BEST_CATEGORY_SQL,
    "sentences": SENTENCES_SQL,
    "evidence_quote": EVIDENCE_QUOTE_SQL,
    "keyword_candidates": KEYWORD_CANDIDATES_SQL,
    "analyzer_input": ANALYZER_INPUT_SQL,
    "clamp_grades": CLAMP_GRADES_SQL,
    "structured_extract": STRUCTURED_EXTRACT_SQL,
    "structured_extract_job": STRUCTURED_EXTRACT_JOB_SQL,
    "scorer_reply_quarantine": SCORER_REPLY_QUARANTINE_SQL,
    "analyzer_batch_input": ANALYZER_BATCH_INPUT_SQL,
    "category_rollup": CATEGORY_ROLLUP_SQL,
    "tier_decision": TIER_DECISION_SQL,
    "alert_candidates": ALERT_CANDIDATES_SQL,
    "alert_state_upsert": ALERT_STATE_UPSERT_SQL,
    "active_alert_categories": ACTIVE_ALERT_CATEGORIES_SQL,
    "cumulative_rollup_by_run": CUMULATIVE_ROLLUP_BY_RUN_SQL,
    "alert_replay": ALERT_REPLAY_SQL,
    "theme_summary": THEME_SUMMARY_SQL,
    "trend_vs_prior": TREND_VS_PRIOR_SQL,
    "theme_ranking": THEME_RANKING_SQL,
    "digest_split": DIGEST_SPLIT_SQL,
    "ranked_themes": RANKED_THEMES_SQL,
    "weekly_trend": WEEKLY_TREND_SQL,
    "structured_themes": STRUCTURED_THEMES_SQL,
    "grouper_theme_summary": GROUPER_THEME_SUMMARY_SQL,
    "signal_total": SIGNAL_TOTAL_SQL,
    "theme_upsert_last_wins": THEME_UPSERT_LAST_WINS_SQL,
    "fk_checks": FK_CHECKS_SQL,
    "theme_lineage": THEME_LINEAGE_SQL,
    "theme_evidence_topk": THEME_EVIDENCE_TOPK_SQL,
    "theme_cascade_delete": THEME_CASCADE_DELETE_SQL,
    "alert_evidence_topk": ALERT_EVIDENCE_TOPK_SQL,
    "urgent_alert_report": URGENT_ALERT_REPORT_SQL,
    "triage_alert_job": TRIAGE_ALERT_JOB_SQL,
    "digest_header": DIGEST_HEADER_SQL,
    "digest_report": DIGEST_REPORT_SQL,
    "weekly_digest_job": WEEKLY_DIGEST_JOB_SQL,
    "theme_publish_job": THEME_PUBLISH_JOB_SQL,
    "domain_checks": DOMAIN_CHECKS_SQL,
    "pk_checks": PK_CHECKS_SQL,
    "privacy_check": PRIVACY_CHECK_SQL,
    "keyword_extract_job": KEYWORD_EXTRACT_JOB_SQL,
    "frequent_run_job": FREQUENT_RUN_JOB_SQL,
    "call_keyword_candidates": CALL_KEYWORD_CANDIDATES_SQL,
    "theme_member_conflicts": THEME_MEMBER_CONFLICTS_SQL,
}
