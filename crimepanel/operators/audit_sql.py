"""Reference SQL (DuckDB) for the reconciliation of raw workbook totals against the panels.

Each constant states the result of one job over the landed tables (as views
named after them), written independently of the Spark plan, and serves as its
test oracle.  Keys present on one side only come from a union of both sides'
keys, matched null-safely.
"""

from crimepanel.functions.sql_expressions import counts, fold, trim_ws
from crimepanel.operators.enrich_sql import ENRICH_CTE


def _status(r: str, p: str) -> str:
    return (f"CASE WHEN {r} IS NOT NULL AND {p} IS NOT NULL AND abs({r} - {p}) <= 0.01 THEN 'equal' "
            f"WHEN {r} IS NOT NULL AND {p} IS NOT NULL THEN 'different' "
            f"WHEN {r} IS NOT NULL THEN 'raw_only' ELSE 'panel_only' END")


def _diff(r: str, p: str) -> str:
    return f"CASE WHEN {r} IS NOT NULL AND {p} IS NOT NULL THEN abs({r} - {p}) WHEN {r} IS NOT NULL THEN {r} ELSE -{p} END"


def _same(a: str, b: str, cols: list[str]) -> str:
    return " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in cols)


_M_KEYS = ["file_year", "state", "municipality", "date", "typology"]
_S_KEYS = ["state", "date", "typology"]

def municipal_reconciliation(panel: str) -> str:
    """CTEs ``m_raw``, ``m_panel``, ``m_keys`` and ``audit_municipal`` against the panel CTE named ``panel``.

    Needs the CTEs of the municipal panel SQL (``row_values`` for the raw side).
    """
    return f"""
m_raw AS (
  SELECT CAST(file_year AS INTEGER) AS file_year, state, {trim_ws('municipio')} AS municipality, ref_date AS date,
         typ AS typology, sum(coalesce(v, 0)) AS rv
  FROM row_values WHERE state IS NOT NULL AND ref_date IS NOT NULL GROUP BY ALL),
m_panel AS (
  SELECT file_year, state, municipality, date, typology, sum(coalesce(value, 0)) AS pv FROM {panel} GROUP BY ALL),
m_keys AS (SELECT {', '.join(_M_KEYS)} FROM m_raw UNION SELECT {', '.join(_M_KEYS)} FROM m_panel),
audit_municipal AS (
  SELECT k.*, CAST(coalesce(r.rv, 0) AS DOUBLE) AS raw_value, CAST(coalesce(p.pv, 0) AS DOUBLE) AS panel_value,
         CAST({_diff('r.rv', 'p.pv')} AS DOUBLE) AS diff, {_status('r.rv', 'p.pv')} AS status
  FROM m_keys k LEFT JOIN m_raw r ON {_same('r', 'k', _M_KEYS)} LEFT JOIN m_panel p ON {_same('p', 'k', _M_KEYS)})"""


def state_reconciliation(panel: str, name: str = "audit_state") -> str:
    """CTEs ``<name>_panel``, ``<name>_keys`` and ``<name>`` against the state panel CTE named ``panel``.

    Needs ``s_raw`` (the raw side, defined with the audit CTEs).
    """
    return f"""
{name}_panel AS (SELECT state, date, typology, sum(coalesce(value, 0)) AS pv FROM {panel} GROUP BY ALL),
{name}_keys AS (SELECT {', '.join(_S_KEYS)} FROM s_raw UNION SELECT {', '.join(_S_KEYS)} FROM {name}_panel),
{name} AS (
  SELECT k.*, CAST(coalesce(r.rv, 0) AS DOUBLE) AS raw_value, CAST(coalesce(p.pv, 0) AS DOUBLE) AS panel_value,
         CAST({_diff('r.rv', 'p.pv')} AS DOUBLE) AS diff, {_status('r.rv', 'p.pv')} AS status
  FROM {name}_keys k LEFT JOIN s_raw r ON {_same('r', 'k', _S_KEYS)}
  LEFT JOIN {name}_panel p ON {_same('p', 'k', _S_KEYS)})"""


AUDIT_CTE = ENRICH_CTE + ",\n" + municipal_reconciliation("panel").strip() + f""",
s_raw AS (
  SELECT s.state, try_cast(make_date(CAST({counts('c.ano')} AS BIGINT), m.n, 1) AS DATE) AS date,
         coalesce(a.typology, n.typology, 'UNKNOWN: ' || {trim_ws('c.tipo_crime')}) AS typology,
         sum(coalesce({counts('c.ocorrencias')}, 0)) AS rv
  FROM classic_raw c
  LEFT JOIN state_keys s ON s.state_key = {fold('c.uf')}
  LEFT JOIN months m ON m.name = {fold('c.mes')}
  LEFT JOIN state_aliases a ON a.k = {fold('c.tipo_crime')}
  LEFT JOIN state_names n ON n.k = {fold('c.tipo_crime')}
  GROUP BY ALL HAVING s.state IS NOT NULL AND date IS NOT NULL),
{state_reconciliation("state_panel").strip()},
reports AS (
  SELECT 'municipal' AS source, file_year AS year, state, municipality, date, typology,
         raw_value, panel_value, diff, status FROM audit_municipal
  UNION ALL
  SELECT 'state', 0, state, NULL, date, typology, raw_value, panel_value, diff, status FROM audit_state)"""

AUDIT_MUNICIPAL_PANEL_SQL = AUDIT_CTE + """
SELECT file_year, state, municipality, date, typology, raw_value, panel_value, diff, status FROM audit_municipal"""

AUDIT_STATE_PANEL_SQL = AUDIT_CTE + """
SELECT state, date, typology, raw_value, panel_value, diff, status FROM audit_state"""

AUDIT_SUMMARY_SQL = AUDIT_CTE + """
SELECT source, CAST(year AS INTEGER) AS year,
       count(*) FILTER (WHERE status <> 'panel_only') AS raw_groups,
       count(*) FILTER (WHERE status <> 'raw_only') AS panel_groups,
       count(*) FILTER (WHERE status IN ('equal', 'different')) AS matched,
       count(*) FILTER (WHERE status = 'raw_only') AS raw_only,
       count(*) FILTER (WHERE status = 'panel_only') AS panel_only,
       count(*) FILTER (WHERE status = 'different') AS different,
       CAST(coalesce(sum(diff) FILTER (WHERE status IN ('equal', 'different')), 0) AS DOUBLE) AS total_gap,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE 100.0 * count(*) FILTER (WHERE status IN ('equal', 'different')) / count(*) END AS pct_matched
FROM reports GROUP BY ALL"""

TOP_DISCREPANCIES_SQL = AUDIT_CTE + """
SELECT * FROM (
  SELECT source, CAST(year AS INTEGER) AS year,
         CAST(row_number() OVER (PARTITION BY source, year
              ORDER BY diff DESC, state NULLS FIRST, municipality NULLS FIRST, date NULLS FIRST, typology NULLS FIRST)
              AS INTEGER) AS rank,
         state, municipality, date, typology, raw_value, panel_value, diff, status
  FROM reports WHERE status <> 'equal')
WHERE rank <= 20"""

ONE_SIDED_GROUPS_SQL = AUDIT_CTE + """
SELECT * FROM (
  SELECT source, CAST(year AS INTEGER) AS year, status,
         CAST(row_number() OVER (PARTITION BY source, year, status
              ORDER BY state NULLS FIRST, municipality NULLS FIRST, date NULLS FIRST, typology NULLS FIRST)
              AS INTEGER) AS rank,
         state, municipality, date, typology, raw_value, panel_value
  FROM reports WHERE status IN ('raw_only', 'panel_only'))
WHERE rank <= 10"""
