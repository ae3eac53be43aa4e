"""Reference SQL of the monthly summaries, for checking the Spark plans.

Plain SQL over the raw tables (registered as views under their names), one
month at a time, written directly from the summary definitions: no month
indices, no pre-counting.  ``summary_sql(kind, month)`` fills in the month
bounds.  Tests run it on DuckDB and compare with the DataFrame results.
"""

from __future__ import annotations

from switchyard.functions.periods import month_bounds

# Repeat-free tables, contract terms and the enriched cases (first and last terms).
ENRICHED_CASES_CTES = """
cases AS (SELECT DISTINCT * FROM switch_cases),
hdr AS (SELECT DISTINCT * FROM step_headers),
det AS (SELECT DISTINCT * FROM step_details),
first_terms AS (
    SELECT c.contract_id, v.version_id,
           CASE WHEN v.version_id IS NULL THEN c.tariff_id ELSE v.tariff_id END AS tariff_id,
           CASE WHEN v.version_id IS NULL THEN c.power_kw ELSE v.power_kw END AS power_kw
    FROM contracts c
    LEFT JOIN contract_versions v ON v.contract_id = c.contract_id AND v.previous_id IS NULL
),
last_terms AS (
    SELECT c.contract_id, v.version_id,
           CASE WHEN v.version_id IS NULL THEN c.tariff_id ELSE v.tariff_id END AS tariff_id,
           CASE WHEN v.version_id IS NULL THEN c.power_kw ELSE v.power_kw END AS power_kw
    FROM contracts c
    LEFT JOIN contract_versions v ON v.contract_id = c.contract_id AND v.next_id IS NULL
),
enriched_first AS (
    SELECT k.case_id, t.version_id, p.name AS process, k.created_at, k.contract_id,
           c.distributor_id, d.ref2 AS distributor_ref, d.name AS distributor_name,
           pr.code AS province_code, pr.name AS province_name,
           tf.name AS tariff_name, tf.kind AS tariff_kind, t.power_kw,
           CASE WHEN t.power_kw > 0 AND t.power_kw <= 15 THEN '5'
                WHEN t.power_kw > 15 AND t.power_kw <= 50 THEN '4'
                WHEN t.power_kw > 50 AND t.power_kw <= 450 THEN '3'
                WHEN t.power_kw > 450 AND t.power_kw <= 10000 THEN '2'
                WHEN t.power_kw > 10000 AND t.power_kw <= 1000000000 THEN '1' END AS point_type,
           CASE WHEN tf.kind = 'AT' THEN k.created_at + INTERVAL 15 DAY
                ELSE k.created_at + INTERVAL 7 DAY END AS deadline,
           k.closed_at, k.priority, c.start_date AS contract_start
    FROM cases k
    LEFT JOIN processes p ON p.process_id = k.process_id
    LEFT JOIN supply_points sp ON sp.supply_point_id = k.supply_point_id
    LEFT JOIN municipalities m ON m.municipality_id = sp.municipality_id
    LEFT JOIN provinces pr ON pr.province_id = m.province_id
    LEFT JOIN contracts c ON c.contract_id = k.contract_id
    LEFT JOIN distributors d ON d.distributor_id = c.distributor_id
    LEFT JOIN first_terms t ON t.contract_id = c.contract_id
    LEFT JOIN tariffs tf ON tf.tariff_id = t.tariff_id
),
enriched_last AS (
    SELECT k.case_id, t.version_id, k.created_at,
           c.distributor_id, d.ref2 AS distributor_ref, d.name AS distributor_name,
           pr.code AS province_code, pr.name AS province_name,
           tf.name AS tariff_name, tf.kind AS tariff_kind, t.power_kw,
           CASE WHEN t.power_kw > 0 AND t.power_kw <= 15 THEN '5'
                WHEN t.power_kw > 15 AND t.power_kw <= 50 THEN '4'
                WHEN t.power_kw > 50 AND t.power_kw <= 450 THEN '3'
                WHEN t.power_kw > 450 AND t.power_kw <= 10000 THEN '2'
                WHEN t.power_kw > 10000 AND t.power_kw <= 1000000000 THEN '1' END AS point_type
    FROM cases k
    LEFT JOIN supply_points sp ON sp.supply_point_id = k.supply_point_id
    LEFT JOIN municipalities m ON m.municipality_id = sp.municipality_id
    LEFT JOIN provinces pr ON pr.province_id = m.province_id
    LEFT JOIN contracts c ON c.contract_id = k.contract_id
    LEFT JOIN distributors d ON d.distributor_id = c.distributor_id
    LEFT JOIN last_terms t ON t.contract_id = c.contract_id
    LEFT JOIN tariffs tf ON tf.tariff_id = t.tariff_id
),
one_header AS (
    SELECT case_id, min(header_id) AS header_id FROM hdr GROUP BY case_id HAVING count(*) = 1
),
reasons AS (
    SELECT x.detail_id, min(rr.code) AS reason
    FROM (SELECT detail_id, unnest(reject_reason_ids) AS reason_id FROM det
          WHERE step = '02' AND rejected) x
    JOIN reject_reasons rr ON rr.reason_id = x.reason_id
    GROUP BY x.detail_id
)
"""

_CELL = """e.distributor_id, e.distributor_ref, e.distributor_name, e.province_code, e.province_name,
       e.tariff_name,
       CASE WHEN r.process IN ('C1', 'C2') THEN 'C3' WHEN r.process IN ('A3', 'B1') THEN 'C4' END AS change_type,
       e.point_type"""

_LIST = "string_agg(CAST(r.case_id AS VARCHAR), ',' ORDER BY r.case_id) AS case_list"

_ANSWER_BUCKET = """CASE WHEN r.t <= e.deadline THEN 'ontime'
                WHEN r.t <= e.deadline + INTERVAL 15 DAY THEN 'late' ELSE 'verylate' END"""

_ACTIVATION_BUCKET = """CASE WHEN r.t <= e.created_at + INTERVAL 66 DAY THEN 'ontime'
                WHEN r.t <= e.created_at + INTERVAL 81 DAY THEN 'late' ELSE 'verylate' END"""

_CLAMPED_DAYS = "CASE WHEN r.t >= e.created_at THEN date_sub('day', e.created_at, r.t) ELSE 0 END"


def _counts(with_days: bool) -> str:
    parts = [f"count_if(b = '{b}') AS {b}" for b in ("ontime", "late", "verylate")]
    if with_days:
        parts += [
            f"CAST(coalesce(sum(CASE WHEN b = '{b}' THEN days ELSE 0 END), 0) AS BIGINT) AS {b}_days"
            for b in ("ontime", "late", "verylate")
        ]
    return ",\n       ".join(parts)


def _manual(priority: str) -> str:
    return f"""
    SELECT s.detail_id, k.case_id, s.process, CAST(c.start_date AS TIMESTAMP) AS t, '99' AS reason
    FROM cases k
    JOIN processes p ON p.process_id = k.process_id AND p.name IN ('C1', 'C2', 'A3')
    JOIN one_header o ON o.case_id = k.case_id
    JOIN contracts c ON c.contract_id = k.contract_id
    JOIN det s ON s.header_id = o.header_id AND s.step = '01'
    WHERE k.priority = '{priority}' AND c.start_date >= TIMESTAMP '{{S}}' AND c.start_date <= TIMESTAMP '{{E}}'"""


_ROWS = {
    "sent": """
    SELECT s.detail_id, h.case_id, s.process, s.created_at AS t
    FROM det s LEFT JOIN hdr h ON h.header_id = s.header_id
    WHERE s.process IN ('C1', 'C2', 'A3') AND s.step = '01'
      AND s.created_at >= TIMESTAMP '{S}' AND s.created_at < TIMESTAMP '{E}'""",
    "unanswered": """
    SELECT s.detail_id, sg.case_id, s.process, TIMESTAMP '{E}' AS t
    FROM det s
    JOIN (
        SELECT h.case_id, min(h.header_id) AS header_id
        FROM hdr h
        JOIN cases k ON k.case_id = h.case_id
        JOIN processes p ON p.process_id = k.process_id AND p.name IN ('C1', 'C2', 'A3')
        WHERE h.message_at <= TIMESTAMP '{E}'
          AND (k.closed_at IS NULL OR k.closed_at > TIMESTAMP '{E}')
        GROUP BY h.case_id HAVING count(*) = 1
    ) sg ON sg.header_id = s.header_id
    JOIN cases k ON k.case_id = sg.case_id
    LEFT JOIN contracts c ON c.contract_id = k.contract_id
    WHERE s.step = '01' AND s.created_at < TIMESTAMP '{E}'
      AND (c.start_date IS NULL OR c.start_date > TIMESTAMP '{E}')""",
    "accepted": """
    SELECT s.detail_id, h.case_id, s.process, CAST(s.accepted_on AS TIMESTAMP) AS t, NULL AS reason
    FROM det s LEFT JOIN hdr h ON h.header_id = s.header_id
    WHERE s.process IN ('C1', 'C2', 'A3') AND s.step = '02' AND s.rejected = false
      AND s.accepted_on >= TIMESTAMP '{S}' AND s.accepted_on <= TIMESTAMP '{E}'
    UNION ALL""" + _manual("5"),
    "rejected": """
    SELECT s.detail_id, h.case_id, s.process, h.message_at AS t, coalesce(rs.reason, '99') AS reason
    FROM det s JOIN hdr h ON h.header_id = s.header_id
    LEFT JOIN reasons rs ON rs.detail_id = s.detail_id
    WHERE s.process IN ('C1', 'C2', 'A3') AND s.step = '02' AND s.rejected = true
      AND h.message_at >= TIMESTAMP '{S}' AND h.message_at <= TIMESTAMP '{E}'
    UNION ALL""" + _manual("4"),
    "activated": """
    SELECT s.detail_id, h.case_id, s.process, CAST(s.activated_on AS TIMESTAMP) AS t
    FROM det s LEFT JOIN hdr h ON h.header_id = s.header_id
    WHERE ((s.process IN ('C1', 'C2', 'A3') AND s.step = '05') OR (s.process = 'C2' AND s.step = '07'))
      AND s.activated_on >= TIMESTAMP '{S}' AND s.activated_on < TIMESTAMP '{E}'""",
    "unactivated": """
    SELECT a.detail_id, a.case_id, a.process, TIMESTAMP '{E}' AS t
    FROM accepted_before a
    WHERE NOT EXISTS (SELECT 1 FROM closing WHERE closing.case_id = a.case_id)
    UNION ALL
    SELECT a.detail_id, a.case_id, a.process, TIMESTAMP '{E}' AS t
    FROM accepted_before a JOIN closing ON closing.case_id = a.case_id
    WHERE closing.event_on IS NULL OR closing.event_on > TIMESTAMP '{E}'""",
    "cancelled": """
    SELECT s.detail_id, h.case_id, s.process, CAST(s.accepted_on AS TIMESTAMP) AS t
    FROM det s LEFT JOIN hdr h ON h.header_id = s.header_id
    WHERE ((s.process IN ('C1', 'C2') AND s.step = '09') OR (s.process = 'A3' AND s.step = '07'))
      AND s.rejected = false
      AND s.accepted_on >= TIMESTAMP '{S}' AND s.accepted_on < TIMESTAMP '{E}'""",
    "dropout": """
    SELECT s.detail_id, h.case_id, s.process, CAST(s.activated_on AS TIMESTAMP) AS t
    FROM det s LEFT JOIN hdr h ON h.header_id = s.header_id
    WHERE ((s.process IN ('C1', 'C2') AND s.step = '06') OR (s.process = 'B1' AND s.step = '05'))
      AND s.activated_on >= TIMESTAMP '{S}' AND s.activated_on < TIMESTAMP '{E}'""",
}

# Extra views the unactivated rows need: accepted answers up to E and closing events.
_UNACTIVATED_CTES = """,
accepted_before AS (
    SELECT s.detail_id, h.case_id, s.process
    FROM det s LEFT JOIN hdr h ON h.header_id = s.header_id
    WHERE s.process IN ('C1', 'C2', 'A3') AND s.step = '02' AND s.rejected = false
      AND s.accepted_on <= TIMESTAMP '{E}'
),
closing AS (
    SELECT s.detail_id, h.case_id,
           CASE WHEN s.step = '05' OR (s.process = 'C2' AND s.step = '07')
                THEN s.activated_on ELSE s.accepted_on END AS event_on
    FROM det s JOIN hdr h ON h.header_id = s.header_id
    WHERE (s.process IN ('C1', 'C2', 'A3') AND s.step = '05') OR (s.process = 'C2' AND s.step = '07')
       OR (s.process IN ('C1', 'C2') AND s.step = '09') OR (s.process = 'A3' AND s.step = '07')
)"""


def summary_sql(kind: str, month: str, by_reason: bool = False) -> str:
    """DuckDB SQL giving one summary for one month, one row per cell."""
    start, end = month_bounds(month)
    ctes = ENRICHED_CASES_CTES + (_UNACTIVATED_CTES if kind == "unactivated" else "")
    enriched = "enriched_last" if kind == "dropout" else "enriched_first"
    if kind in ("accepted", "rejected", "unanswered", "unactivated"):
        bucket = _ANSWER_BUCKET
    elif kind == "activated":
        bucket = _ACTIVATION_BUCKET
    else:
        bucket = "NULL"
    if kind == "unactivated":
        days = "date_sub('day', e.created_at, r.t)"
    elif kind in ("accepted", "rejected", "activated"):
        days = _CLAMPED_DAYS
    else:
        days = "NULL"
    reason = ", reason" if by_reason else ""
    group = "distributor_id, distributor_ref, distributor_name, province_code, province_name, tariff_name, change_type, point_type" + reason
    select = [group, "count(*) AS n", _LIST.replace("r.case_id", "case_id")]
    if kind in ("unanswered", "accepted", "rejected", "activated", "unactivated"):
        select.append(_counts(kind != "unanswered"))
    if kind in ("activated", "unactivated"):
        select.append("0 AS ontime_issues, 0 AS late_issues, 0 AS verylate_issues")
    rows = _ROWS[kind]
    sql = f"""WITH {ctes},
counted AS ({rows}
),
placed AS (
    SELECT {_CELL}, r.case_id{", r.reason" if by_reason else ""},
           {bucket} AS b, {days} AS days
    FROM counted r LEFT JOIN {enriched} e ON e.case_id = r.case_id
)
SELECT {", ".join(select)}
FROM placed
GROUP BY {group}"""
    return sql.replace("{S}", f"{start:%Y-%m-%d %H:%M:%S}").replace("{E}", f"{end:%Y-%m-%d %H:%M:%S}")
