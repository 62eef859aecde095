"""Independent DuckDB SQL statements of the reports, used to test the Spark jobs.

Each constant states what one report returns, written directly from the report
rules (brute force where that is clearer, e.g. the filter cascade as a chain of
EXISTS tests). They run over the exported tables registered as views under
their table names: call_sheet_rows, export_batches, staff_directory,
report_views and workbook_rows.
"""

from __future__ import annotations

from callgauge import schema

# White space stripped by the reports: Unicode white space plus separators.
_WS = r"[\s\pZ\x0b\x1c-\x1f\x85]"
_NUM = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _number(x: str) -> str:
    s = _strip(x)
    return f"(CASE WHEN regexp_full_match({s}, '{_NUM}') THEN TRY_CAST({s} AS DOUBLE) END)"


def _date(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE)"
        f" WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN CAST(try_strptime({x}, '%Y-%m-%d %H:%M:%S') AS DATE)"
        f" WHEN regexp_full_match({x}, '[0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]{{4}}') THEN CAST(try_strptime({x}, '%d.%m.%Y') AS DATE)"
        f" WHEN regexp_full_match({x}, '[0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN CAST(try_strptime({x}, '%d.%m.%Y %H:%M:%S') AS DATE)"
        " END)"
    )


def _typed_columns() -> str:
    cols = []
    for c in schema.CLEAN_COLUMNS:
        if c in ("export_id", "sheet_row"):
            cols.append(f"c.{c}")
        elif c == "call_id":
            cols.append("c.call_key AS call_id")
        elif c == "call_date":
            cols.append(f"{_date('c.call_date')} AS call_date")
        elif c == "manager":
            cols.append(f"coalesce(d.display_name, {_strip('c.manager')}) AS manager")
        elif c == "login":
            cols.append(f"{_strip('c.manager')} AS login")
        elif c == "result":
            cols.append("c.result_title AS result")
        elif c in ("hard_score", "soft_score"):
            cols.append(f"coalesce({_number('c.' + c)}, 0.0) AS {c}")
        elif c in schema.NUMERIC_COLUMNS:
            cols.append(f"{_number('c.' + c)} AS {c}")
        else:
            cols.append(f"c.{c}")
    return ",\n  ".join(cols)


DIRECTORY_SQL = f"""
directory AS (
  SELECT login, display_name, row_no FROM (
    SELECT {_strip('username')} AS login, row_no,
      CASE WHEN full_name IS NULL THEN NULL
           WHEN len(regexp_split_to_array({_strip("split_part(full_name, '/', 1)")}, '{_WS}+')) >= 2
             THEN regexp_split_to_array({_strip("split_part(full_name, '/', 1)")}, '{_WS}+')[1] || ' ' ||
                  regexp_split_to_array({_strip("split_part(full_name, '/', 1)")}, '{_WS}+')[2]
           ELSE {_strip("split_part(full_name, '/', 1)")} END AS display_name,
      row_number() OVER (PARTITION BY {_strip('username')} ORDER BY row_no DESC) AS rn
    FROM staff_directory) WHERE rn = 1)"""

CLEAN_CTES = f"""WITH {DIRECTORY_SQL.strip()},
sheet AS (
  SELECT l.*, b.started_at, nullif({_strip('l.call_id')}, '') AS call_key
  FROM call_sheet_rows l JOIN export_batches b ON l.export_id = b.export_id
  WHERE b.source = 'sheet' AND b.status = 'complete'),
latest AS (
  SELECT call_key, first(export_id ORDER BY started_at DESC, export_id DESC) AS export_id
  FROM sheet WHERE call_key IS NOT NULL GROUP BY call_key),
current_lines AS (
  SELECT s.* FROM sheet s
  WHERE s.call_key IS NULL
     OR EXISTS (SELECT 1 FROM latest t WHERE t.call_key = s.call_key AND t.export_id = s.export_id)),
clean AS (
  SELECT
  {_typed_columns()}
  FROM current_lines c LEFT JOIN directory d
    ON d.login = {_strip('c.manager')} AND d.display_name IS NOT NULL),
s1 AS (SELECT * FROM clean WHERE NOT EXISTS (SELECT 1 FROM clean WHERE call_date IS NOT NULL) OR call_date IS NOT NULL),
s2 AS (SELECT * FROM s1 WHERE NOT EXISTS (SELECT 1 FROM s1 WHERE manager IS NOT NULL) OR manager IS NOT NULL),
s3 AS (SELECT * FROM s2 WHERE NOT EXISTS (SELECT 1 FROM s2 WHERE call_type <> 'Холодний') OR call_type <> 'Холодний'),
s4 AS (SELECT * FROM s3 WHERE NOT EXISTS (SELECT 1 FROM s3 WHERE direction IS NOT NULL) OR direction IS NOT NULL),
s5 AS (SELECT * FROM s4 WHERE NOT EXISTS (SELECT 1 FROM s4 WHERE intent <> 'Low') OR intent <> 'Low'),
s6 AS (SELECT * FROM s5 WHERE NOT EXISTS (SELECT 1 FROM s5 WHERE transferred IS NOT NULL) OR transferred IS NOT NULL),
s7 AS (SELECT * FROM s6 WHERE NOT EXISTS (SELECT 1 FROM s6 WHERE result IS NOT NULL) OR result IS NOT NULL),
dv AS (SELECT * FROM s7 WHERE NOT EXISTS (SELECT 1 FROM s7 WHERE root_problem IS NOT NULL) OR root_problem IS NOT NULL),
priced AS (
  SELECT *,
    (CASE WHEN intent = 'High' THEN 1.0 WHEN intent = 'Medium' THEN 0.5 ELSE 0.0 END) * 1500.0 AS potential,
    CASE WHEN root_problem IS NOT DISTINCT FROM 'Немає' THEN 0.0
         ELSE (CASE WHEN intent = 'High' THEN 1.0 WHEN intent = 'Medium' THEN 0.5 ELSE 0.0 END) * 1500.0 END AS lost_main,
    CASE WHEN root_problem IS NOT DISTINCT FROM 'Немає' AND cross_sell_tried IS NOT DISTINCT FROM 'Ні'
         THEN 150.0 * 10.0 / 100.0 ELSE 0.0 END AS lost_cross
  FROM dv),
priced_total AS (SELECT *, lost_main + lost_cross AS lost_total FROM priced)
"""

_SALE = "root_problem IS NOT DISTINCT FROM 'Немає'"
_CONV = "round_even(CAST(count(*) FILTER (WHERE {sale}) AS DOUBLE) / nullif(count(call_id), 0) * 100 * 10, 0) / 10"

CLEAN_CALL_ROWS_SQL = CLEAN_CTES + "SELECT * FROM clean"
DEFAULT_FILTERED_CALLS_SQL = CLEAN_CTES + "SELECT * FROM dv"
COMPLAINT_CALLS_SQL = CLEAN_CTES + "SELECT * FROM clean WHERE starts_with(tone, 'Скарга')"
DATE_BOUNDS_SQL = CLEAN_CTES + (
    "SELECT min(call_date) AS first_date, max(call_date) AS last_date, count(call_date) AS dated_rows FROM clean"
)
OVERVIEW_KPIS_SQL = CLEAN_CTES + f"""
SELECT count(*) AS calls, coalesce(avg(hard_score), 0.0) AS mean_hard_score,
  count(*) FILTER (WHERE {_SALE}) AS sales,
  coalesce(CAST(count(*) FILTER (WHERE {_SALE}) AS DOUBLE) / nullif(count(*), 0) * 100, 0.0) AS conversion
FROM dv"""
AUDIO_MINUTES_SQL = CLEAN_CTES + "SELECT coalesce(sum(duration_min), 0.0) AS total_minutes FROM dv"
MANAGER_SUMMARY_SQL = CLEAN_CTES + f"""
SELECT manager, count(call_id) AS calls, count(*) FILTER (WHERE {_SALE}) AS sales, avg(hard_score) AS mean_hard_score
FROM dv WHERE manager IS NOT NULL GROUP BY manager"""
MANAGER_SCORECARD_SQL = CLEAN_CTES + f"""
SELECT manager, count(call_id) AS calls, avg(hard_score) AS mean_hard_score, max(hard_score) AS max_hard_score,
  count(*) FILTER (WHERE {_SALE}) AS sales, count(*) FILTER (WHERE NOT ({_SALE})) AS lost,
  {_CONV.format(sale=_SALE)} AS conversion
FROM dv WHERE manager IS NOT NULL GROUP BY manager"""
CONVERSION_FUNNEL_SQL = CLEAN_CTES + f"""
, n AS (SELECT count(*) AS n1, count(*) FILTER (WHERE next_step IS NOT DISTINCT FROM 'Так') AS n2,
        count(*) FILTER (WHERE {_SALE}) AS n3 FROM dv)
SELECT 1 AS stage_no, 'Всі дзвінки' AS stage, n1 AS n, coalesce(CAST(n1 AS DOUBLE) / nullif(n1, 0) * 100, 0.0) AS pct_of_all FROM n
UNION ALL SELECT 2, 'Успішні угоди', n2, coalesce(CAST(n2 AS DOUBLE) / nullif(n1, 0) * 100, 0.0) FROM n
UNION ALL SELECT 3, 'Продажів закрито', n3, coalesce(CAST(n3 AS DOUBLE) / nullif(n1, 0) * 100, 0.0) FROM n"""
HOT_LOSS_RATE_SQL = CLEAN_CTES + f"""
SELECT count(*) FILTER (WHERE intent IN ('High', 'Medium')) AS hot_calls,
  count(*) FILTER (WHERE intent IN ('High', 'Medium') AND NOT ({_SALE})) AS hot_lost,
  coalesce(CAST(count(*) FILTER (WHERE intent IN ('High', 'Medium') AND NOT ({_SALE})) AS DOUBLE)
    / nullif(count(*) FILTER (WHERE intent IN ('High', 'Medium')), 0) * 100, 0.0) AS rate
FROM dv"""
MISSED_CROSS_SELL_RATE_SQL = CLEAN_CTES + f"""
SELECT count(*) FILTER (WHERE {_SALE}) AS sales,
  count(*) FILTER (WHERE {_SALE} AND cross_sell_tried = 'Ні') AS missed,
  coalesce(CAST(count(*) FILTER (WHERE {_SALE} AND cross_sell_tried = 'Ні') AS DOUBLE)
    / nullif(count(*) FILTER (WHERE {_SALE}), 0) * 100, 0.0) AS rate
FROM dv"""
MISSED_ECOSYSTEM_RATE_SQL = CLEAN_CTES + f"""
SELECT count(*) FILTER (WHERE {_SALE}) AS sales,
  count(*) FILTER (WHERE {_SALE} AND coalesce(ecosystem, 0) = 0) AS missed,
  coalesce(CAST(count(*) FILTER (WHERE {_SALE} AND coalesce(ecosystem, 0) = 0) AS DOUBLE)
    / nullif(count(*) FILTER (WHERE {_SALE}), 0) * 100, 0.0) AS rate
FROM dv"""
PRICE_CALL_LOSSES_SQL = CLEAN_CTES + """
SELECT export_id, sheet_row, manager, intent, root_problem, cross_sell_tried, potential, lost_main, lost_cross, lost_total
FROM priced_total"""
LOSS_TOTALS_SQL = CLEAN_CTES + """
SELECT coalesce(sum(lost_main), 0.0) AS lost_main, coalesce(sum(lost_cross), 0.0) AS lost_cross,
  coalesce(sum(lost_total), 0.0) AS lost_total FROM priced_total"""
_BY_REASON = """
, by_reason AS (
  SELECT CASE WHEN root_problem = 'Немає' THEN 'Відсутність Крос-селу' ELSE root_problem END AS reason,
    sum(lost_total) AS lost_total
  FROM priced_total WHERE lost_total > 0 AND root_problem IS NOT NULL GROUP BY root_problem)
"""
LOSS_BY_REASON_SQL = CLEAN_CTES + _BY_REASON + "SELECT reason, lost_total FROM by_reason"
TOP_LOSS_REASONS_SQL = CLEAN_CTES + _BY_REASON + """
SELECT CAST(row_number() OVER (ORDER BY lost_total DESC, reason) AS INTEGER) AS rank, reason, lost_total
FROM by_reason ORDER BY lost_total DESC, reason LIMIT 5"""
LOSS_BY_REASON_PER_MANAGER_SQL = CLEAN_CTES + """
SELECT manager, CASE WHEN root_problem = 'Немає' THEN 'Відсутність Крос-селу' ELSE root_problem END AS reason,
  sum(lost_total) AS lost_total, count(*) AS calls
FROM priced_total WHERE lost_total > 0 AND root_problem IS NOT NULL AND manager IS NOT NULL
GROUP BY manager, root_problem"""
LOST_DEALS_SQL = CLEAN_CTES + f"""
SELECT export_id, sheet_row, manager, intent, root_problem, lost_total, insight, audio_url
FROM priced_total WHERE NOT ({_SALE})"""
DAILY_TREND_SQL = CLEAN_CTES + f"""
SELECT call_date, avg(cross_sell) AS mean_cross_sell, avg(ecosystem) AS mean_ecosystem,
  avg(hard_score) AS mean_hard_score, count(call_id) AS calls, count(*) FILTER (WHERE {_SALE}) AS sales,
  {_CONV.format(sale=_SALE)} AS conversion
FROM dv WHERE call_date IS NOT NULL GROUP BY call_date"""
DAILY_MANAGER_TREND_SQL = CLEAN_CTES + """
SELECT call_date, manager, avg(cross_sell) AS mean_cross_sell, avg(ecosystem) AS mean_ecosystem,
  avg(hard_score) AS mean_hard_score
FROM dv WHERE call_date IS NOT NULL AND manager IS NOT NULL GROUP BY call_date, manager"""
SKILL_MATRIX_SQL = CLEAN_CTES + "SELECT manager, count(call_id) AS calls, avg(hard_score) AS mean_hard_score, " + ", ".join(
    f"avg({s}) AS {s}" for s in schema.SKILLS
) + " FROM dv WHERE manager IS NOT NULL GROUP BY manager"
COMPLAINT_RATE_BY_MANAGER_SQL = CLEAN_CTES + """
SELECT manager, count(*) AS lines, count(*) FILTER (WHERE starts_with(tone, 'Скарга')) AS complaints,
  CAST(count(*) FILTER (WHERE starts_with(tone, 'Скарга')) AS DOUBLE) / count(*) * 100 AS complaint_pct
FROM clean WHERE manager IS NOT NULL GROUP BY manager"""
MONTHLY_MANAGER_SCORECARD_SQL = CLEAN_CTES + f"""
SELECT strftime(call_date, '%Y-%m') AS month, manager, count(call_id) AS calls, avg(hard_score) AS mean_hard_score,
  max(hard_score) AS max_hard_score, count(*) FILTER (WHERE {_SALE}) AS sales,
  count(*) FILTER (WHERE NOT ({_SALE})) AS lost, {_CONV.format(sale=_SALE)} AS conversion
FROM dv WHERE call_date IS NOT NULL AND manager IS NOT NULL GROUP BY 1, 2"""
LOAD_STAFF_DIRECTORY_SQL = "WITH " + DIRECTORY_SQL.strip() + " SELECT login, display_name, row_no FROM directory"
UNKNOWN_MANAGER_LOGINS_SQL = CLEAN_CTES + """
SELECT login, count(*) AS lines FROM clean
WHERE login IS NOT NULL AND login NOT IN (SELECT login FROM directory) GROUP BY login"""
VALIDATE_EXPORT_COUNTS_SQL = """
WITH d AS (SELECT export_id, count(*) AS delivered FROM call_sheet_rows GROUP BY export_id)
SELECT b.export_id, b.file_name, b.row_count AS claimed, coalesce(d.delivered, 0) AS delivered,
  b.row_count - coalesce(d.delivered, 0) AS missing
FROM export_batches b LEFT JOIN d ON b.export_id = d.export_id
WHERE b.source = 'sheet' AND b.status = 'complete'
  AND (b.row_count IS NULL OR b.row_count <> coalesce(d.delivered, 0))"""

_HEADER_MAP = "MAP {" + ", ".join(f"'{h}': '{c}'" for h, c in schema.SOURCE_HEADERS.items()) + "}"
NORMALIZE_EXPORT_HEADERS_SQL = f"""
SELECT export_id, CAST(pos AS INTEGER) AS position, raw_header,
  {_HEADER_MAP}[{_strip('raw_header')}] AS column_name
FROM (SELECT export_id, unnest(header) AS raw_header, unnest(range(1, len(header) + 1)) AS pos
      FROM export_batches WHERE header IS NOT NULL)"""

OUTCOME_COUNTS_SQL = CLEAN_CTES + """
, classed AS (
  SELECT CASE
    WHEN lower(result) SIMILAR TO '.*(viber|вайбер|telegram|телеграм|месенджер).*' THEN 'Перехід у месенджер'
    WHEN lower(result) SIMILAR TO '.*(відмов|скасовано|немає).*' THEN 'Відмова'
    WHEN lower(result) SIMILAR TO '.*(думає|порадить|вирішує|замір).*' THEN 'Клієнт думає'
    WHEN contains(lower(result), 'передзвон') OR contains(lower(result), 'зв''яз') THEN 'Домовились передзвонити'
    WHEN lower(result) SIMILAR TO '.*(сервіс|консультац|уточнення).*' THEN 'Сервісний дзвінок'
    WHEN lower(result) SIMILAR TO '.*(оформ|підтверд|роботі|змінено|скоригов|продаж|купив|успіш).*' THEN 'Продаж закрито'
    ELSE result END AS outcome
  FROM dv WHERE result IS NOT NULL)
SELECT outcome, count(*) AS calls FROM classed GROUP BY outcome"""

SQL_BY_REPORT: dict[str, str] = {
    "clean_call_rows": CLEAN_CALL_ROWS_SQL,
    "default_filtered_calls": DEFAULT_FILTERED_CALLS_SQL,
    "complaint_calls": COMPLAINT_CALLS_SQL,
    "date_bounds": DATE_BOUNDS_SQL,
    "overview_kpis": OVERVIEW_KPIS_SQL,
    "audio_minutes": AUDIO_MINUTES_SQL,
    "manager_summary": MANAGER_SUMMARY_SQL,
    "manager_scorecard": MANAGER_SCORECARD_SQL,
    "conversion_funnel": CONVERSION_FUNNEL_SQL,
    "hot_loss_rate": HOT_LOSS_RATE_SQL,
    "missed_cross_sell_rate": MISSED_CROSS_SELL_RATE_SQL,
    "missed_ecosystem_rate": MISSED_ECOSYSTEM_RATE_SQL,
    "price_call_losses": PRICE_CALL_LOSSES_SQL,
    "loss_totals": LOSS_TOTALS_SQL,
    "loss_by_reason": LOSS_BY_REASON_SQL,
    "top_loss_reasons": TOP_LOSS_REASONS_SQL,
    "loss_by_reason_per_manager": LOSS_BY_REASON_PER_MANAGER_SQL,
    "lost_deals": LOST_DEALS_SQL,
    "daily_trend": DAILY_TREND_SQL,
    "daily_manager_trend": DAILY_MANAGER_TREND_SQL,
    "skill_matrix": SKILL_MATRIX_SQL,
    "complaint_rate_by_manager": COMPLAINT_RATE_BY_MANAGER_SQL,
    "monthly_manager_scorecard": MONTHLY_MANAGER_SCORECARD_SQL,
    "load_staff_directory": LOAD_STAFF_DIRECTORY_SQL,
    "unknown_manager_logins": UNKNOWN_MANAGER_LOGINS_SQL,
    "validate_export_counts": VALIDATE_EXPORT_COUNTS_SQL,
    "normalize_export_headers": NORMALIZE_EXPORT_HEADERS_SQL,
    "outcome_counts": OUTCOME_COUNTS_SQL,
}


# --- further reports -------------------------------------------------------------------

FACET_OPTIONS_SQL = CLEAN_CTES + """
SELECT DISTINCT 'manager' AS facet, manager AS value, true AS default_on FROM s1 WHERE manager IS NOT NULL
UNION ALL SELECT DISTINCT 'call_type', call_type, call_type <> 'Холодний' FROM s2 WHERE call_type IS NOT NULL
UNION ALL SELECT DISTINCT 'direction', direction, true FROM s3 WHERE direction IS NOT NULL
UNION ALL SELECT DISTINCT 'intent', intent, intent <> 'Low' FROM s4 WHERE intent IS NOT NULL
UNION ALL SELECT DISTINCT 'transferred', transferred, true FROM s5 WHERE transferred IS NOT NULL
UNION ALL SELECT DISTINCT 'result', result, true FROM s6 WHERE result IS NOT NULL
UNION ALL SELECT DISTINCT 'root_problem', root_problem, true FROM s7 WHERE root_problem IS NOT NULL"""

CALL_HISTORY_SQL = CLEAN_CTES + """
SELECT export_id, sheet_row, call_date, manager, client_phone, call_id, direction, call_type, result, hard_score FROM dv"""

_BAND = """CASE WHEN hard_score >= 8 THEN 'Відмінно' WHEN hard_score >= 5 THEN 'Задовільно'
  WHEN hard_score >= 3 THEN 'Потребує уваги' ELSE 'Критично' END"""
_TRANSFER = """CASE WHEN transferred IS NOT DISTINCT FROM 'Так' THEN
  CASE WHEN contains(transfer_note, 'Так') THEN 'justified' WHEN contains(transfer_note, 'Ні') THEN 'unjustified'
  ELSE 'unknown' END END"""
_OBJECTION = """CASE WHEN had_objections IS NOT DISTINCT FROM 'Так' THEN
  CASE WHEN objection_score IS NOT DISTINCT FROM 2.0 THEN 'handled' ELSE 'mishandled' END END"""
_REFUSED = "root_problem IN ('Менеджер', 'Ціна', 'Наявність', 'Термін поставки', 'Процес')"
CALL_VERDICTS_SQL = CLEAN_CTES + f"""
SELECT export_id, sheet_row, {_BAND} AS score_band, coalesce(starts_with(tone, 'Скарга'), false) AS is_complaint,
  {_TRANSFER} AS transfer_verdict, {_OBJECTION} AS objection_verdict,
  CASE WHEN {_SALE} THEN 'won' WHEN coalesce({_REFUSED}, false) OR coalesce(contains(result, 'Відмова'), false)
       THEN 'refused' ELSE 'open' END AS severity,
  CASE WHEN {_SALE} THEN 'won' WHEN coalesce({_REFUSED}, false) THEN 'refused' ELSE 'open' END AS severity_personal
FROM dv"""
SCORE_BAND_COUNTS_SQL = CLEAN_CTES + f"""
SELECT manager, {_BAND} AS score_band, count(*) AS calls FROM dv WHERE manager IS NOT NULL GROUP BY 1, 2"""
TRANSFER_QUALITY_BY_MANAGER_SQL = CLEAN_CTES + f"""
SELECT manager, count(*) AS transfers, count(*) FILTER (WHERE v = 'justified') AS justified,
  count(*) FILTER (WHERE v = 'unjustified') AS unjustified, count(*) FILTER (WHERE v = 'unknown') AS unknown
FROM (SELECT manager, {_TRANSFER} AS v FROM dv WHERE manager IS NOT NULL AND transferred = 'Так') GROUP BY manager"""
OBJECTION_HANDLING_BY_MANAGER_SQL = CLEAN_CTES + f"""
SELECT manager, count(*) AS objections, count(*) FILTER (WHERE v = 'handled') AS handled,
  count(*) FILTER (WHERE v = 'mishandled') AS mishandled,
  CAST(count(*) FILTER (WHERE v = 'handled') AS DOUBLE) / count(*) * 100 AS handled_pct
FROM (SELECT manager, {_OBJECTION} AS v FROM dv WHERE manager IS NOT NULL AND had_objections = 'Так') GROUP BY manager"""
MANAGER_VS_COMPANY_SQL = CLEAN_CTES + f"""
, co AS (SELECT count(*) AS company_calls, coalesce(avg(hard_score), 0.0) AS company_mean_hard_score,
    coalesce(CAST(count(*) FILTER (WHERE {_SALE}) AS DOUBLE) / nullif(count(*), 0) * 100, 0.0) AS company_conversion FROM dv)
SELECT m.*, co.* FROM (
  SELECT manager, count(*) AS calls, avg(hard_score) AS mean_hard_score, count(*) FILTER (WHERE {_SALE}) AS sales,
    CAST(count(*) FILTER (WHERE {_SALE}) AS DOUBLE) / count(*) * 100 AS conversion
  FROM dv WHERE manager IS NOT NULL GROUP BY manager) m, co"""
_SUMMARY = f"""
, summary AS (SELECT manager, count(call_id) AS calls, count(*) FILTER (WHERE {_SALE}) AS sales,
    avg(hard_score) AS mean_hard_score FROM dv WHERE manager IS NOT NULL GROUP BY manager)
"""
QUALITY_LEADER_SQL = CLEAN_CTES + _SUMMARY + """
SELECT 1 AS rank, manager, calls, sales, mean_hard_score FROM summary ORDER BY mean_hard_score DESC, manager LIMIT 1"""
TOP_MANAGERS_SQL = CLEAN_CTES + _SUMMARY + """
SELECT CAST(row_number() OVER (ORDER BY sales DESC, mean_hard_score DESC, manager) AS INTEGER) AS rank,
  manager, calls, sales, mean_hard_score FROM summary ORDER BY rank LIMIT 3"""
NEEDS_ATTENTION_SQL = CLEAN_CTES + _SUMMARY + """
, top AS (SELECT manager FROM summary ORDER BY sales DESC, mean_hard_score DESC, manager LIMIT 3)
SELECT CAST(row_number() OVER (ORDER BY mean_hard_score, manager) AS INTEGER) AS rank, manager, calls, sales,
  mean_hard_score FROM summary WHERE manager NOT IN (SELECT manager FROM top) AND mean_hard_score < 4.0
ORDER BY rank LIMIT 3"""
MANAGER_LOSS_RANKING_SQL = CLEAN_CTES + """
, m AS (SELECT manager, sum(lost_total) AS lost_total FROM priced_total WHERE manager IS NOT NULL GROUP BY manager)
SELECT manager, lost_total, CAST(row_number() OVER (ORDER BY lost_total DESC, manager) AS INTEGER) AS rank,
  CASE WHEN max(lost_total) OVER () = min(lost_total) OVER () THEN 0.0
       ELSE (lost_total - min(lost_total) OVER ()) / (max(lost_total) OVER () - min(lost_total) OVER ()) END AS loss_heat
FROM m"""
STACKED_DAILY_SCORES_SQL = CLEAN_CTES + """
, t AS (SELECT call_date, manager, avg(hard_score) AS mean_hard_score FROM dv
        WHERE call_date IS NOT NULL AND manager IS NOT NULL GROUP BY 1, 2)
SELECT call_date, manager, mean_hard_score,
  sum(mean_hard_score) OVER (PARTITION BY call_date ORDER BY manager ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    AS stacked_hard_score
FROM t"""
SKILL_RANKING_SQL = CLEAN_CTES + """
, m AS (""" + SKILL_MATRIX_SQL[len(CLEAN_CTES):] + """)
SELECT CAST(row_number() OVER (ORDER BY mean_hard_score DESC, manager) AS INTEGER) AS rank, * FROM m"""
SKILL_MATRIX_HEAT_SQL = (
    CLEAN_CTES
    + ", m AS (" + SKILL_MATRIX_SQL[len(CLEAN_CTES):] + ")\n"
    + ", long AS (" + " UNION ALL ".join(f"SELECT manager, '{k}' AS skill, {k} AS mean FROM m" for k in schema.SKILLS) + ")\n"
    + "SELECT manager, skill, mean, CASE WHEN mean IS NULL THEN NULL ELSE least(greatest(mean / 2.0, 0.0), 1.0) END AS heat"
    + " FROM long"
)
LATEST_CALL_VERSIONS_SQL = """
WITH lines AS (
  SELECT l.*, b.started_at, nullif(""" + _strip("l.call_id") + """, '') AS call_key
  FROM call_sheet_rows l JOIN export_batches b ON l.export_id = b.export_id
  WHERE b.source = 'sheet' AND b.status = 'complete'),
holding AS (
  SELECT call_key, export_id, started_at, min(sheet_row) AS sheet_row FROM lines
  WHERE call_key IS NOT NULL GROUP BY 1, 2, 3),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY call_key ORDER BY started_at DESC, export_id DESC) AS recency,
    count(*) OVER (PARTITION BY call_key) AS versions,
    first(export_id) OVER (PARTITION BY call_key ORDER BY started_at, export_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_export_id
  FROM holding),
cur AS (SELECT * FROM ranked WHERE recency = 1),
prev AS (SELECT * FROM ranked WHERE recency = 2)
SELECT cur.call_key AS call_id, cur.export_id, cur.sheet_row, cur.versions, cur.first_export_id,
  CASE WHEN cur.versions = 1 THEN NULL ELSE NOT (""" + " AND ".join(
    f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in schema.TEXT_COLUMNS if c != "call_id"
) + """) END AS changed
FROM cur
LEFT JOIN prev ON prev.call_key = cur.call_key
LEFT JOIN call_sheet_rows a ON a.export_id = cur.export_id AND a.sheet_row = cur.sheet_row
LEFT JOIN call_sheet_rows b ON b.export_id = prev.export_id AND b.sheet_row = prev.sheet_row"""
REPEATED_CALL_LINES_SQL = """
SELECT export_id, min(sheet_row) AS first_row, call_id, count(*) AS copies, list_sort(list(sheet_row)) AS sheet_rows
FROM call_sheet_rows
WHERE export_id IN (SELECT export_id FROM export_batches WHERE source = 'sheet' AND status = 'complete')
GROUP BY export_id, """ + ", ".join(schema.TEXT_COLUMNS) + """
HAVING count(*) > 1"""
CHECK_REQUIRED_COLUMNS_SQL = """
WITH h AS (SELECT export_id, source, list_transform(header, lambda x: """ + _strip("x") + """) AS stripped
           FROM export_batches WHERE header IS NOT NULL)
SELECT export_id, source,
  list_filter(""" + "[" + ", ".join(f"'{c}'" for c in schema.REQUIRED_COLUMNS) + "]" + """,
    lambda r: NOT list_contains(list_transform(stripped, lambda x: """ + _HEADER_MAP + """[x]), r)) AS missing_required,
  list_filter(stripped, lambda x: """ + _HEADER_MAP + """[x] IS NULL) AS unknown_headers,
  len(list_filter(""" + "[" + ", ".join(f"'{c}'" for c in schema.REQUIRED_COLUMNS) + "]" + """,
    lambda r: NOT list_contains(list_transform(stripped, lambda x: """ + _HEADER_MAP + """[x]), r))) = 0 AS usable
FROM h"""
RECONCILE_WORKBOOK_CALLS_SQL = """
WITH wb AS (
  SELECT nullif(""" + _strip("w.call_id") + """, '') AS call_id,
    first(w.export_id ORDER BY b.started_at, w.export_id) AS workbook_export_id
  FROM workbook_rows w JOIN export_batches b ON w.export_id = b.export_id
  WHERE b.source = 'workbook' AND b.status = 'complete' GROUP BY 1),
sh AS (
  SELECT nullif(""" + _strip("l.call_id") + """, '') AS call_id,
    first(l.export_id ORDER BY b.started_at, l.export_id) AS sheet_export_id
  FROM call_sheet_rows l JOIN export_batches b ON l.export_id = b.export_id
  WHERE b.source = 'sheet' AND b.status = 'complete' GROUP BY 1)
SELECT wb.call_id, wb.workbook_export_id, sh.sheet_export_id, sh.sheet_export_id IS NOT NULL AS recovered
FROM wb LEFT JOIN sh ON wb.call_id = sh.call_id WHERE wb.call_id IS NOT NULL"""
VALIDATE_CALL_VALUES_SQL = """
WITH l AS (SELECT * FROM call_sheet_rows
           WHERE export_id IN (SELECT export_id FROM export_batches WHERE source = 'sheet' AND status = 'complete'))
SELECT b.export_id, coalesce(c.lines, 0) AS lines, coalesce(c.bad_date, 0) AS bad_date, coalesce(c.bad_hard, 0) AS bad_hard,
  coalesce(c.bad_soft, 0) AS bad_soft, coalesce(c.bad_skill, 0) AS bad_skill, coalesce(c.out_of_range, 0) AS out_of_range,
  coalesce(c.null_call_id, 0) AS null_call_id, coalesce(c.null_manager, 0) AS null_manager
FROM (SELECT export_id FROM export_batches WHERE source = 'sheet' AND status = 'complete') b
LEFT JOIN (SELECT export_id, count(*) AS lines,
  count(*) FILTER (WHERE call_date IS NOT NULL AND """ + _date("call_date") + """ IS NULL) AS bad_date,
  count(*) FILTER (WHERE hard_score IS NOT NULL AND """ + _number("hard_score") + """ IS NULL) AS bad_hard,
  count(*) FILTER (WHERE soft_score IS NOT NULL AND """ + _number("soft_score") + """ IS NULL) AS bad_soft,
  CAST(sum(""" + " + ".join(
    f"CASE WHEN {c} IS NOT NULL AND {_number(c)} IS NULL THEN 1 ELSE 0 END" for c in [*schema.SKILLS, "objection_score"]
) + """) AS BIGINT) AS bad_skill,
  CAST(sum(""" + " + ".join(
    f"CASE WHEN {_number(c)} < {lo} OR {_number(c)} > {hi} THEN 1 ELSE 0 END" for c, (lo, hi) in schema.SCORE_SCALES.items()
) + """) AS BIGINT) AS out_of_range,
  count(*) FILTER (WHERE nullif(""" + _strip("call_id") + """, '') IS NULL) AS null_call_id,
  count(*) FILTER (WHERE nullif(""" + _strip("manager") + """, '') IS NULL) AS null_manager
  FROM l GROUP BY export_id) c ON b.export_id = c.export_id"""

SQL_BY_REPORT.update({
    "facet_options": FACET_OPTIONS_SQL,
    "call_history": CALL_HISTORY_SQL,
    "call_verdicts": CALL_VERDICTS_SQL,
    "score_band_counts": SCORE_BAND_COUNTS_SQL,
    "transfer_quality_by_manager": TRANSFER_QUALITY_BY_MANAGER_SQL,
    "objection_handling_by_manager": OBJECTION_HANDLING_BY_MANAGER_SQL,
    "manager_vs_company": MANAGER_VS_COMPANY_SQL,
    "quality_leader": QUALITY_LEADER_SQL,
    "top_managers": TOP_MANAGERS_SQL,
    "needs_attention": NEEDS_ATTENTION_SQL,
    "manager_loss_ranking": MANAGER_LOSS_RANKING_SQL,
    "stacked_daily_scores": STACKED_DAILY_SCORES_SQL,
    "skill_ranking": SKILL_RANKING_SQL,
    "skill_matrix_heat": SKILL_MATRIX_HEAT_SQL,
    "latest_call_versions": LATEST_CALL_VERSIONS_SQL,
    "repeated_call_lines": REPEATED_CALL_LINES_SQL,
    "check_required_columns": CHECK_REQUIRED_COLUMNS_SQL,
    "reconcile_workbook_calls": RECONCILE_WORKBOOK_CALLS_SQL,
    "validate_call_values": VALIDATE_CALL_VALUES_SQL,
})


# --- saved views and personal coaching ----------------------------------------------------

_FACET_SQL = [
    ("manager", "managers", "{t}.manager IS NOT NULL"),
    ("call_type", "call_types", "{t}.call_type <> 'Холодний'"),
    ("direction", "directions", "{t}.direction IS NOT NULL"),
    ("intent", "intents", "{t}.intent <> 'Low'"),
    ("transferred", "transfers", "{t}.transferred IS NOT NULL"),
    ("result", "results", "{t}.result IS NOT NULL"),
    ("root_problem", "root_problems", "{t}.root_problem IS NOT NULL"),
]


def _view_stages() -> str:
    parts = ["""
, any_dated AS (SELECT count(call_date) > 0 AS yes FROM clean),
v AS (SELECT view_id, audience, manager_name, start_date, end_date, complaints_only, avg_check, cross_check, cross_pct,
        CASE WHEN audience = 'personal' THEN CAST([] AS VARCHAR[]) ELSE managers END AS managers,
        call_types, directions, intents, transfers, results, root_problems FROM report_views),
f0 AS (
  SELECT v.view_id, c.* FROM v, clean c, any_dated
  WHERE NOT v.complaints_only AND (
       (v.start_date IS NOT NULL AND v.end_date IS NOT NULL AND c.call_date BETWEEN v.start_date AND v.end_date)
    OR ((v.start_date IS NULL) <> (v.end_date IS NULL))
    OR (v.start_date IS NULL AND v.end_date IS NULL AND (NOT any_dated.yes OR c.call_date IS NOT NULL))))"""]
    for k, (col, sel, pred) in enumerate(_FACET_SQL, start=1):
        parts.append(f""",
f{k} AS (
  SELECT x.* FROM f{k - 1} x JOIN v ON x.view_id = v.view_id
  WHERE CASE WHEN v.{sel} IS NULL THEN
          NOT EXISTS (SELECT 1 FROM f{k - 1} y WHERE y.view_id = x.view_id AND {pred.format(t='y')})
          OR coalesce({pred.format(t='x')}, false)
        WHEN len(v.{sel}) = 0 THEN true
        ELSE coalesce(list_contains(v.{sel}, x.{col}), false) END)""")
    parts.append(""",
svf AS (
  SELECT * FROM f7
  UNION ALL
  SELECT v.view_id, c.* FROM v, clean c WHERE v.complaints_only AND starts_with(c.tone, 'Скарга')),
mine AS (
  SELECT s.* FROM svf s JOIN v ON s.view_id = v.view_id
  WHERE v.audience = 'personal' AND s.manager = v.manager_name),
pv AS (SELECT view_id, manager_name FROM v WHERE audience = 'personal')
""")
    return "".join(parts)


VIEW_CTES = CLEAN_CTES + _view_stages()

SAVED_VIEW_FILTER_SQL = VIEW_CTES + "SELECT view_id, export_id, sheet_row FROM svf"

_VIEW_PRICED = """
, vp AS (
  SELECT s.*, v.avg_check, v.cross_check, v.cross_pct,
    CASE WHEN s.root_problem IS NOT DISTINCT FROM 'Немає' THEN 0.0
         ELSE (CASE WHEN s.intent = 'High' THEN 1.0 WHEN s.intent = 'Medium' THEN 0.5 ELSE 0.0 END) * v.avg_check END AS lost_main,
    CASE WHEN s.root_problem IS NOT DISTINCT FROM 'Немає' AND s.cross_sell_tried IS NOT DISTINCT FROM 'Ні'
         THEN v.cross_check * v.cross_pct / 100.0 ELSE 0.0 END AS lost_cross
  FROM svf s JOIN v ON s.view_id = v.view_id)
"""
SAVED_VIEW_KPIS_SQL = VIEW_CTES + _VIEW_PRICED + f"""
SELECT v.view_id, coalesce(a.calls, 0) AS calls, coalesce(a.mean_hard_score, 0.0) AS mean_hard_score,
  coalesce(a.sales, 0) AS sales, coalesce(CAST(a.sales AS DOUBLE) / nullif(a.calls, 0) * 100, 0.0) AS conversion,
  coalesce(a.lost_main, 0.0) AS lost_main, coalesce(a.lost_cross, 0.0) AS lost_cross,
  coalesce(a.lost_total, 0.0) AS lost_total
FROM v LEFT JOIN (
  SELECT view_id, count(*) AS calls, avg(hard_score) AS mean_hard_score, count(*) FILTER (WHERE {_SALE}) AS sales,
    sum(lost_main) AS lost_main, sum(lost_cross) AS lost_cross, sum(lost_main + lost_cross) AS lost_total
  FROM vp GROUP BY view_id) a ON v.view_id = a.view_id"""
SAVED_VIEW_LOSS_BY_REASON_SQL = VIEW_CTES + _VIEW_PRICED + """
SELECT view_id, CASE WHEN root_problem = 'Немає' THEN 'Відсутність Крос-селу' ELSE root_problem END AS reason,
  sum(lost_main + lost_cross) AS lost_total
FROM vp WHERE lost_main + lost_cross > 0 AND root_problem IS NOT NULL GROUP BY view_id, root_problem"""
PERSONAL_KPIS_SQL = VIEW_CTES + f"""
SELECT pv.view_id, pv.manager_name, coalesce(a.calls, 0) AS calls, coalesce(a.mean_hard_score, 0.0) AS mean_hard_score,
  coalesce(a.sales, 0) AS sales, coalesce(CAST(a.sales AS DOUBLE) / nullif(a.calls, 0) * 100, 0.0) AS conversion
FROM pv LEFT JOIN (
  SELECT view_id, count(*) AS calls, avg(hard_score) AS mean_hard_score, count(*) FILTER (WHERE {_SALE}) AS sales
  FROM mine GROUP BY view_id) a ON pv.view_id = a.view_id"""
PERSONAL_FUNNEL_SQL = VIEW_CTES + f"""
, n AS (SELECT pv.view_id, count(m.view_id) AS n1,
          count(*) FILTER (WHERE m.next_step IS NOT DISTINCT FROM 'Так') AS n2,
          count(*) FILTER (WHERE m.view_id IS NOT NULL AND m.root_problem IS NOT DISTINCT FROM 'Немає') AS n3
        FROM pv LEFT JOIN mine m ON pv.view_id = m.view_id GROUP BY pv.view_id)
SELECT view_id, 1 AS stage_no, 'Всі дзвінки' AS stage, n1 AS n, coalesce(CAST(n1 AS DOUBLE) / nullif(n1, 0) * 100, 0.0) AS pct_of_all FROM n
UNION ALL SELECT view_id, 2, 'Успішні угоди', n2, coalesce(CAST(n2 AS DOUBLE) / nullif(n1, 0) * 100, 0.0) FROM n
UNION ALL SELECT view_id, 3, 'Продажів закрито', n3, coalesce(CAST(n3 AS DOUBLE) / nullif(n1, 0) * 100, 0.0) FROM n"""
PERSONAL_DAILY_TREND_SQL = VIEW_CTES + f"""
SELECT view_id, call_date, avg(cross_sell) AS mean_cross_sell, avg(ecosystem) AS mean_ecosystem,
  avg(hard_score) AS mean_hard_score, count(call_id) AS calls, count(*) FILTER (WHERE {_SALE}) AS sales,
  {_CONV.format(sale=_SALE)} AS conversion
FROM mine WHERE call_date IS NOT NULL GROUP BY view_id, call_date"""
TREND_VS_COMPANY_SQL = VIEW_CTES + f"""
SELECT view_id, 'Компанія (Середнє)' AS who, call_date, avg(cross_sell) AS mean_cross_sell, avg(ecosystem) AS mean_ecosystem,
  avg(hard_score) AS mean_hard_score, count(call_id) AS calls, count(*) FILTER (WHERE {_SALE}) AS sales,
  {_CONV.format(sale=_SALE)} AS conversion
FROM svf WHERE call_date IS NOT NULL AND view_id IN (SELECT view_id FROM mine) GROUP BY view_id, call_date
UNION ALL
SELECT view_id, 'Ти (Менеджер)', call_date, avg(cross_sell), avg(ecosystem), avg(hard_score), count(call_id),
  count(*) FILTER (WHERE {_SALE}), {_CONV.format(sale=_SALE)}
FROM mine WHERE call_date IS NOT NULL GROUP BY view_id, call_date"""
SKILL_PROFILE_SQL = VIEW_CTES + """
, both_ AS (SELECT s.*, s.manager = pv.manager_name AS me FROM svf s JOIN pv ON s.view_id = pv.view_id
            WHERE s.view_id IN (SELECT view_id FROM mine))
""" + " UNION ALL ".join(
    f"SELECT view_id, '{k}' AS skill, avg({k}) FILTER (WHERE me) AS my_mean, avg({k}) AS company_mean "
    f"FROM both_ GROUP BY view_id" for k in schema.SKILLS
)
PERSONAL_STANDING_SQL = VIEW_CTES + f"""
, summary AS (SELECT view_id, manager, count(call_id) AS calls, count(*) FILTER (WHERE {_SALE}) AS sales,
    avg(hard_score) AS mean_hard_score FROM svf WHERE manager IS NOT NULL
    AND view_id IN (SELECT view_id FROM pv) GROUP BY view_id, manager),
boards AS (
  SELECT view_id, 'leader' AS board, row_number() OVER (PARTITION BY view_id ORDER BY mean_hard_score DESC, manager) AS rank,
    manager, calls, sales, mean_hard_score FROM summary
  UNION ALL
  SELECT view_id, 'top', row_number() OVER (PARTITION BY view_id ORDER BY sales DESC, mean_hard_score DESC, manager),
    manager, calls, sales, mean_hard_score FROM summary)
SELECT b.view_id, b.board, CAST(b.rank AS INTEGER) AS rank, b.manager, b.calls, b.sales, b.mean_hard_score,
  b.manager = pv.manager_name AS is_me
FROM boards b JOIN pv ON b.view_id = pv.view_id
WHERE (b.board = 'leader' AND b.rank = 1) OR (b.board = 'top' AND b.rank <= 3)"""

SQL_BY_REPORT.update({
    "saved_view_filter": SAVED_VIEW_FILTER_SQL,
    "saved_view_kpis": SAVED_VIEW_KPIS_SQL,
    "saved_view_loss_by_reason": SAVED_VIEW_LOSS_BY_REASON_SQL,
    "personal_kpis": PERSONAL_KPIS_SQL,
    "personal_funnel": PERSONAL_FUNNEL_SQL,
    "personal_daily_trend": PERSONAL_DAILY_TREND_SQL,
    "trend_vs_company": TREND_VS_COMPANY_SQL,
    "skill_profile": SKILL_PROFILE_SQL,
    "personal_standing": PERSONAL_STANDING_SQL,
})


# --- items, cards, outcomes and staging ---------------------------------------------------


def _items(col: str) -> str:
    cleaned = (
        f"list_transform(string_split(coalesce({col}, ''), chr(10)), "
        f"lambda x: replace(replace({_strip('x')}, '- ', ''), '* ', ''))"
    )
    return f"list_filter({cleaned}, lambda x: x <> '' AND lower(x) NOT IN ('немає', 'ні', '-'))"


FEEDBACK_ITEMS_SQL = CLEAN_CTES + f"""
, lists AS (
  SELECT export_id, sheet_row, 'strengths' AS list, {_items('strengths')} AS items FROM dv
  UNION ALL SELECT export_id, sheet_row, 'weaknesses', {_items('weaknesses')} FROM dv)
SELECT export_id, sheet_row, list, CAST(generate_subscripts(items, 1) AS INTEGER) AS item_no, unnest(items) AS item
FROM lists"""

_CARD_COMMON = f"""call_id, manager, call_date, client_phone, direction, call_type, intent, tone, hard_score,
  CAST(trunc(soft_score) AS INTEGER) AS soft_points, {_BAND} AS score_band,
  coalesce(starts_with(tone, 'Скарга'), false) AS is_complaint, {_TRANSFER} AS transfer_verdict"""
_CARD_NOTES = f"""{_items('strengths')} AS strengths_items, {_items('weaknesses')} AS weaknesses_items,
  audio_url, rationale, CASE WHEN nullif({_strip('review')}, '') IS NULL THEN NULL ELSE review END AS review"""
EXECUTIVE_CALL_CARDS_SQL = CLEAN_CTES + f"""
SELECT export_id, sheet_row, {_CARD_COMMON}, {_OBJECTION} AS objection_verdict,
  CASE WHEN {_SALE} THEN 'won' WHEN coalesce({_REFUSED}, false) OR coalesce(contains(result, 'Відмова'), false)
       THEN 'refused' ELSE 'open' END AS severity,
  result, result_desc, objection_details, {_CARD_NOTES}, insight,
  CASE WHEN lost_total > 0 THEN lost_total END AS lost_money
FROM priced_total"""

_CLASS = """CASE
    WHEN lower(result) SIMILAR TO '.*(viber|вайбер|telegram|телеграм|месенджер).*' THEN 'Перехід у месенджер'
    WHEN lower(result) SIMILAR TO '.*(відмов|скасовано|немає).*' THEN 'Відмова'
    WHEN lower(result) SIMILAR TO '.*(думає|порадить|вирішує|замір).*' THEN 'Клієнт думає'
    WHEN contains(lower(result), 'передзвон') OR contains(lower(result), 'зв''яз') THEN 'Домовились передзвонити'
    WHEN lower(result) SIMILAR TO '.*(сервіс|консультац|уточнення).*' THEN 'Сервісний дзвінок'
    WHEN lower(result) SIMILAR TO '.*(оформ|підтверд|роботі|змінено|скоригов|продаж|купив|успіш).*' THEN 'Продаж закрито'
    ELSE result END"""
OUTCOME_CLASSES_SQL = CLEAN_CTES + f"""
SELECT result, {_CLASS} AS outcome, count(*) AS calls FROM dv WHERE result IS NOT NULL GROUP BY result"""
OUTCOME_SHARES_SQL = CLEAN_CTES + f"""
, c AS (SELECT {_CLASS} AS outcome, count(*) AS calls FROM dv WHERE result IS NOT NULL GROUP BY 1)
SELECT outcome, calls, CAST(calls AS DOUBLE) / sum(calls) OVER () * 100 AS share FROM c"""
PERSONAL_OUTCOMES_SQL = VIEW_CTES + f"""
SELECT view_id, {_CLASS} AS outcome, count(*) AS calls FROM mine WHERE result IS NOT NULL GROUP BY 1, 2"""
PERSONAL_CALL_CARDS_SQL = VIEW_CTES + f"""
SELECT view_id, export_id, sheet_row, {_CARD_COMMON},
  CASE WHEN {_SALE} THEN 'won' WHEN coalesce({_REFUSED}, false) THEN 'refused' ELSE 'open' END AS severity,
  result, result_desc, {_CARD_NOTES}, advice
FROM mine"""
MANAGER_SCORECARD_HEAT_SQL = CLEAN_CTES + f"""
, s AS ({MANAGER_SCORECARD_SQL[len(CLEAN_CTES):]})
SELECT manager,
  CASE WHEN conversion IS NULL THEN NULL WHEN max(conversion) OVER () = min(conversion) OVER () THEN 0.0
       ELSE (conversion - min(conversion) OVER ()) / (max(conversion) OVER () - min(conversion) OVER ()) END AS conversion_heat,
  CASE WHEN mean_hard_score IS NULL THEN NULL WHEN max(mean_hard_score) OVER () = min(mean_hard_score) OVER () THEN 0.0
       ELSE (mean_hard_score - min(mean_hard_score) OVER ()) / (max(mean_hard_score) OVER () - min(mean_hard_score) OVER ()) END
    AS hard_score_heat
FROM s"""
INGEST_SHEET_EXPORTS_SQL = f"""
WITH chk AS ({CHECK_REQUIRED_COLUMNS_SQL})
SELECT l.export_id, l.sheet_row, b.started_at, b.file_name, {", ".join("l." + c for c in schema.TEXT_COLUMNS)}
FROM call_sheet_rows l JOIN export_batches b ON l.export_id = b.export_id
WHERE b.source = 'sheet' AND b.status = 'complete'
  AND l.export_id IN (SELECT export_id FROM chk WHERE usable)"""
_SERIAL_TS = (
    "(TIMESTAMP '1899-12-30 00:00:00' + to_seconds(CAST(round(CAST(call_date AS DECIMAL(38, 10)) * 86400) AS BIGINT)))"
)
INGEST_WORKBOOK_REPORTS_SQL = f"""
SELECT w.export_id, w.sheet_row,
  CASE WHEN regexp_full_match(call_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
         THEN try_strptime(call_date, '%Y-%m-%d %H:%M:%S')
       WHEN regexp_full_match(call_date, '[0-9]+(\\.[0-9]+)?') THEN {_SERIAL_TS} END AS call_ts,
  {", ".join("w." + c for c in schema.WORKBOOK_COLUMNS if c != "call_date")}
FROM workbook_rows w WHERE w.export_id IN (SELECT export_id FROM export_batches WHERE status = 'complete')"""
ASSEMBLE_CALLS_WITH_FALLBACK_SQL = """
WITH n AS (SELECT export_id, count(*) AS n FROM call_sheet_rows GROUP BY 1
           UNION ALL SELECT export_id, count(*) FROM workbook_rows GROUP BY 1),
a AS (SELECT b.*, coalesce(n.n, 0) AS n,
        CASE WHEN b.status = 'complete' AND coalesce(n.n, 0) > 0 AND b.source = 'sheet' THEN 2
             WHEN b.status = 'complete' AND coalesce(n.n, 0) > 0 AND b.source = 'workbook' THEN 1 ELSE 0 END AS pref
      FROM export_batches b LEFT JOIN n ON b.export_id = n.export_id),
best AS (SELECT refresh_id, max(pref) AS pref,
           arg_max(source, pref * 10000000000000000000 + export_id) AS source,
           arg_max(export_id, pref * 10000000000000000000 + export_id) AS export_id,
           arg_max(n, pref * 10000000000000000000 + export_id) AS n,
           count(*) FILTER (WHERE status <> 'complete') AS failed_attempts
         FROM a GROUP BY refresh_id)
SELECT refresh_id, CASE WHEN pref > 0 THEN source END AS source_used, CASE WHEN pref > 0 THEN export_id END AS export_id,
  CASE WHEN pref > 0 THEN n ELSE 0 END AS rows_used, failed_attempts
FROM best"""
LATE_CALL_LINES_SQL = f"""
WITH l AS (
  SELECT l.export_id, {_date('l.call_date')} AS call_day, CAST(b.started_at AS DATE) AS export_day
  FROM call_sheet_rows l JOIN export_batches b ON l.export_id = b.export_id
  WHERE b.source = 'sheet' AND b.status = 'complete')
SELECT export_id, count(*) AS lines, count(call_day) AS dated_lines,
  count(*) FILTER (WHERE date_diff('day', call_day, export_day) > 30) AS late_lines,
  CAST(max(date_diff('day', call_day, export_day)) AS INTEGER) AS max_days_late
FROM l GROUP BY export_id"""
STREAM_DAILY_TOTALS_SQL = CLEAN_CTES + """
SELECT call_date, count(*) AS lines, count(*) FILTER (WHERE root_problem IS NOT DISTINCT FROM 'Немає') AS sales,
  sum(CASE WHEN root_problem IS NOT DISTINCT FROM 'Немає'
           THEN CASE WHEN cross_sell_tried IS NOT DISTINCT FROM 'Ні' THEN 15.0 ELSE 0.0 END
           ELSE (CASE WHEN intent = 'High' THEN 1.0 WHEN intent = 'Medium' THEN 0.5 ELSE 0.0 END) * 1500.0 END) AS lost_total
FROM clean WHERE call_date IS NOT NULL GROUP BY call_date"""
STREAM_COMPLAINT_ALERTS_SQL = f"""
SELECT l.export_id, l.sheet_row, nullif({_strip('l.call_id')}, '') AS call_id, {_strip('l.manager')} AS login,
  {_date('l.call_date')} AS call_date, l.tone, b.started_at AS alerted_at
FROM call_sheet_rows l JOIN export_batches b ON l.export_id = b.export_id
WHERE b.source = 'sheet' AND b.status = 'complete' AND starts_with(l.tone, 'Скарга')"""

SQL_BY_REPORT.update({
    "feedback_items": FEEDBACK_ITEMS_SQL,
    "executive_call_cards": EXECUTIVE_CALL_CARDS_SQL,
    "outcome_classes": OUTCOME_CLASSES_SQL,
    "outcome_shares": OUTCOME_SHARES_SQL,
    "personal_outcomes": PERSONAL_OUTCOMES_SQL,
    "personal_call_cards": PERSONAL_CALL_CARDS_SQL,
    "manager_scorecard_heat": MANAGER_SCORECARD_HEAT_SQL,
    "ingest_sheet_exports": INGEST_SHEET_EXPORTS_SQL,
    "ingest_workbook_reports": INGEST_WORKBOOK_REPORTS_SQL,
    "assemble_calls_with_fallback": ASSEMBLE_CALLS_WITH_FALLBACK_SQL,
    "late_call_lines": LATE_CALL_LINES_SQL,
    "refresh_call_snapshot": CLEAN_CALL_ROWS_SQL,
    "stream_current_calls": CLEAN_CALL_ROWS_SQL,
    "stream_daily_totals": STREAM_DAILY_TOTALS_SQL,
    "stream_complaint_alerts": STREAM_COMPLAINT_ALERTS_SQL,
})


# --- directory, workbook cleaning and lookup ------------------------------------------------

DIRECTORY_CONFLICTS_SQL = "WITH " + DIRECTORY_SQL.strip() + f""",
d AS (SELECT {_strip('username')} AS login, row_no FROM staff_directory)
SELECT 'login_repeated' AS kind, login AS value, [login] AS logins, list_sort(list(row_no)) AS row_nos
FROM d GROUP BY login HAVING count(*) >= 2
UNION ALL
SELECT 'name_shared', display_name, list(login ORDER BY login), list(row_no ORDER BY login)
FROM directory WHERE display_name IS NOT NULL GROUP BY display_name HAVING count(*) >= 2"""


def _workbook_typed_columns() -> str:
    cols = []
    for c in schema.CLEAN_COLUMNS:
        if c == "advice":
            continue
        if c in ("export_id", "sheet_row"):
            cols.append(f"w.{c}")
        elif c == "call_id":
            cols.append(f"nullif({_strip('w.call_id')}, '') AS call_id")
        elif c == "call_date":
            cols.append("CAST(w.call_ts AS DATE) AS call_date")
        elif c == "manager":
            cols.append(f"coalesce(d.display_name, {_strip('w.manager')}) AS manager")
        elif c == "login":
            cols.append(f"{_strip('w.manager')} AS login")
        elif c == "result":
            cols.append("w.result_plain AS result")
        elif c in ("hard_score", "soft_score"):
            cols.append(f"coalesce({_number('w.' + c)}, 0.0) AS {c}")
        elif c in schema.NUMERIC_COLUMNS:
            cols.append(f"{_number('w.' + c)} AS {c}")
        else:
            cols.append(f"w.{c}")
    return ",\n  ".join(cols)


CLEAN_WORKBOOK_ROWS_SQL = "WITH " + DIRECTORY_SQL.strip() + f""",
w AS ({INGEST_WORKBOOK_REPORTS_SQL})
SELECT {_workbook_typed_columns()}
FROM w LEFT JOIN directory d ON d.login = {_strip('w.manager')} AND d.display_name IS NOT NULL"""

CALL_LOOKUP_SQL = CLEAN_CTES + """
, busiest AS (SELECT call_id FROM clean WHERE call_id IS NOT NULL GROUP BY call_id ORDER BY count(*) DESC, call_id LIMIT 1)
SELECT * FROM clean WHERE call_id = (SELECT call_id FROM busiest)"""

SQL_BY_REPORT.update({
    "directory_conflicts": DIRECTORY_CONFLICTS_SQL,
    "clean_workbook_rows": CLEAN_WORKBOOK_ROWS_SQL,
    "call_lookup": CALL_LOOKUP_SQL,
})


# --- follow-up and training -----------------------------------------------------------------

_CLIENT = "nullif(regexp_replace({}, '[^0-9]', '', 'g'), '')"
LOST_LEAD_FOLLOW_UP_SQL = CLEAN_CTES + f"""
SELECT p.export_id, p.sheet_row, any_value(p.manager) AS manager, any_value(p.client_phone) AS client_phone, any_value(p.call_date) AS call_date,
  min(c.call_date) AS next_call_date, min(c.call_date) FILTER (WHERE c.root_problem = 'Немає') AS next_sale_date,
  CASE WHEN count(*) FILTER (WHERE c.root_problem = 'Немає') > 0 THEN 0.0 ELSE any_value(p.lost_total) END AS still_lost
FROM priced_total p LEFT JOIN clean c ON {_CLIENT.format('c.client_phone')} = {_CLIENT.format('p.client_phone')} AND c.call_date > p.call_date
WHERE p.root_problem IS DISTINCT FROM 'Немає' GROUP BY p.export_id, p.sheet_row"""

IDLE_AGENTS_SQL = CLEAN_CTES + """
, last AS (SELECT login, max(call_date) AS last_call_date FROM clean GROUP BY login)
SELECT d.login, d.display_name, l.last_call_date FROM directory d LEFT JOIN last l ON l.login = d.login
WHERE NOT coalesce(l.last_call_date > (SELECT max(call_date) FROM clean) - 30, false)"""

SALES_AGAINST_LEAD_MIX_SQL = CLEAN_CTES + f"""
, shared AS (SELECT *, ({_SALE}) AS sale, avg(CASE WHEN {_SALE} THEN 1.0 ELSE 0.0 END) OVER (PARTITION BY intent, call_type, direction) AS share FROM dv)
SELECT manager, count(*) AS lines, count(*) FILTER (WHERE sale) AS sales, sum(share) AS expected_sales,
  count(*) FILTER (WHERE sale) / nullif(sum(share), 0) * 100 AS sales_pct
FROM shared WHERE manager IS NOT NULL GROUP BY manager"""

SCORING_AUDIT_SAMPLE_SQL = CLEAN_CTES + """
, once AS (SELECT * FROM dv WHERE manager IS NOT NULL AND call_id IS NOT NULL AND audio_url IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY sheet_row) = 1)
SELECT manager, call_id, export_id, sheet_row, call_date, audio_url, sha256('audit-1|' || call_id) AS draw_key FROM once
QUALIFY row_number() OVER (PARTITION BY manager ORDER BY sha256('audit-1|' || call_id)) <= 5"""

_GAPS = " UNION ALL ".join(
    f"SELECT manager, {k} AS place, '{s}' AS skill, avg({s}) AS agent_mean, (SELECT avg({s}) FROM dv) AS company_mean FROM dv WHERE manager IS NOT NULL GROUP BY manager"
    for k, s in enumerate(schema.SKILLS)
)
_EXAMPLES = " UNION ALL ".join(
    f"SELECT call_id, manager, audio_url, hard_score, call_date, '{s}' AS skill, {s} AS score FROM once WHERE {s} IS NOT NULL" for s in schema.SKILLS
)
COACHING_EXAMPLES_SQL = CLEAN_CTES + f"""
, gaps AS (SELECT *, company_mean - agent_mean AS gap FROM ({_GAPS})),
widest AS (SELECT *, max(gap) OVER (PARTITION BY manager) AS widest FROM gaps WHERE gap > 1e-9),
weak AS (SELECT * FROM widest WHERE gap >= widest - 1e-9 QUALIFY row_number() OVER (PARTITION BY manager ORDER BY place) = 1),
lines AS (SELECT * FROM dv WHERE call_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY sheet_row) = 1),
once AS (SELECT * FROM lines WHERE root_problem = 'Немає' AND manager IS NOT NULL AND audio_url IS NOT NULL),
examples AS ({_EXAMPLES}),
ranked AS (SELECT w.manager, w.skill, w.agent_mean, w.company_mean, e.call_id AS example_call_id, e.manager AS example_manager, e.audio_url,
  row_number() OVER (PARTITION BY w.manager ORDER BY e.score DESC, e.hard_score DESC NULLS LAST, e.call_date DESC NULLS LAST, e.call_id) AS rank
  FROM weak w JOIN examples e ON e.skill = w.skill AND e.manager != w.manager)
SELECT manager, CAST(rank AS INT) AS rank, skill, agent_mean, company_mean, example_call_id, example_manager, audio_url FROM ranked WHERE rank <= 3"""

LOAD_NEW_EXPORTS_SQL = f"""
WITH held AS (SELECT export_id, count(*) AS n FROM (SELECT export_id FROM call_sheet_rows UNION ALL SELECT export_id FROM workbook_rows) GROUP BY export_id),
attempts AS (SELECT b.*, CASE WHEN b.status = 'complete' AND h.n > 0 THEN 'read' WHEN b.status IN ('complete', 'empty') THEN 'empty' ELSE 'failed' END AS outcome, h.n
  FROM export_batches b LEFT JOIN held h ON h.export_id = b.export_id),
calls AS (SELECT nullif({_strip('l.call_id')}, '') AS call_id, l.export_id, a.started_at, count(*) AS n
  FROM call_sheet_rows l JOIN attempts a ON a.export_id = l.export_id WHERE a.source = 'sheet' AND a.outcome = 'read' GROUP BY ALL),
replaced AS (SELECT export_id, sum(before) AS replaced FROM (
  SELECT export_id, lag(n) OVER (PARTITION BY call_id ORDER BY started_at, export_id) AS before FROM calls WHERE call_id IS NOT NULL) GROUP BY export_id)
SELECT a.export_id, a.refresh_id, a.source, a.outcome, CASE WHEN a.outcome = 'read' THEN a.n ELSE 0 END AS lines, CAST(coalesce(r.replaced, 0) AS BIGINT) AS replaced
FROM attempts a LEFT JOIN replaced r ON r.export_id = a.export_id"""

SQL_BY_REPORT.update({
    "lost_lead_follow_up": LOST_LEAD_FOLLOW_UP_SQL,
    "idle_agents": IDLE_AGENTS_SQL,
    "sales_against_lead_mix": SALES_AGAINST_LEAD_MIX_SQL,
    "scoring_audit_sample": SCORING_AUDIT_SAMPLE_SQL,
    "coaching_examples": COACHING_EXAMPLES_SQL,
    "load_new_exports": LOAD_NEW_EXPORTS_SQL,
})
