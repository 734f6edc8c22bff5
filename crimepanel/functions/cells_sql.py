"""Reference SQL (DuckDB) for the per-cell readings of the workbooks.

Each constant lists every distinct cell of one kind with what it reads as,
written independently of the Spark column functions, and serves as the test
oracle of the job of the same name.  Tables are views named after the landed
tables.
"""

from crimepanel.functions.sql_expressions import counts, fold, month, trim_ws, weights


def _distinct_cells(table: str, columns: list[str]) -> str:
    parts = " UNION ".join(f"SELECT DISTINCT {c} AS raw FROM {table} WHERE {c} IS NOT NULL" for c in columns)
    return f"({parts})"


# The state keys: folded abbreviations and folded names, the smallest abbreviation winning.
STATE_KEYS_CTE = f"""
state_keys AS (
  SELECT k AS state_key, min(abbreviation) AS state FROM (
    SELECT {fold('abbreviation')} AS k, abbreviation FROM federal_units
    UNION ALL SELECT {fold('name')} AS k, abbreviation FROM federal_units) GROUP BY k)"""

NORMALIZE_KEY_SQL = f"""
SELECT raw, {fold('raw')} AS key FROM {_distinct_cells('vde_raw', ['evento', 'municipio'])}"""

CLEAN_COUNTS_SQL = f"""
SELECT raw, {counts('raw')} AS count
FROM {_distinct_cells('vde_raw', ['feminino', 'masculino', 'nao_informado', 'total', 'total_vitima'])}"""

CLEAN_WEIGHTS_SQL = f"""
SELECT raw, {weights('raw')} AS kg FROM {_distinct_cells('vde_raw', ['total_peso'])}"""

REFERENCE_MONTH_SQL = f"""
SELECT raw, {month('raw')} AS month, {month('raw')} IS NOT NULL AS readable
FROM {_distinct_cells('vde_raw', ['data_referencia'])}"""

RESOLVE_STATES_SQL = f"""
WITH {STATE_KEYS_CTE},
cells AS (SELECT uf AS raw FROM vde_raw WHERE uf IS NOT NULL
          UNION SELECT uf FROM classic_raw WHERE uf IS NOT NULL)
SELECT c.raw, s.state FROM cells c LEFT JOIN state_keys s ON s.state_key = {fold('c.raw')}"""

HARMONIZE_TYPOLOGIES_SQL = f"""
WITH pairs AS (SELECT DISTINCT CAST(file_year AS INTEGER) AS file_year, evento FROM vde_raw WHERE evento IS NOT NULL),
yearly AS (
  SELECT CAST(file_year AS INTEGER) AS file_year, {fold('alias')} AS k, arg_min(typology, alias_id) AS typology
  FROM indicator_aliases WHERE series = 'municipal' AND file_year IS NOT NULL GROUP BY ALL),
year_free AS (
  SELECT {fold('alias')} AS k, arg_min(typology, alias_id) AS typology
  FROM indicator_aliases WHERE series = 'municipal' AND file_year IS NULL GROUP BY ALL),
named AS (
  SELECT {fold('typology')} AS k, arg_min(typology, indicator_id) AS typology
  FROM indicator_catalog WHERE series = 'municipal' GROUP BY ALL),
attrs AS (
  SELECT typology, arg_min(category, indicator_id) AS category, arg_min(measure, indicator_id) AS measure
  FROM indicator_catalog WHERE series = 'municipal' GROUP BY ALL),
canon AS (
  SELECT p.file_year, p.evento, coalesce(y.typology, f.typology, n.typology) AS t
  FROM pairs p
  LEFT JOIN yearly y ON y.file_year = p.file_year AND y.k = {fold('p.evento')}
  LEFT JOIN year_free f ON f.k = {fold('p.evento')}
  LEFT JOIN named n ON n.k = {fold('p.evento')})
SELECT c.file_year, c.evento AS raw,
       CASE WHEN c.t IS NULL THEN {trim_ws('c.evento')} ELSE c.t END AS typology,
       CASE WHEN c.t IS NULL THEN 'other' ELSE a.category END AS category,
       CASE WHEN c.t IS NULL THEN NULL ELSE a.measure END AS measure,
       c.t IS NOT NULL AS known
FROM canon c LEFT JOIN attrs a ON a.typology = c.t"""

HARMONIZE_CLASSIC_SQL = f"""
WITH labels AS (SELECT DISTINCT tipo_crime AS raw FROM classic_raw WHERE tipo_crime IS NOT NULL),
by_alias AS (
  SELECT {fold('alias')} AS k, arg_min(typology, alias_id) AS typology
  FROM indicator_aliases WHERE series = 'state' AND file_year IS NULL GROUP BY ALL),
named AS (
  SELECT {fold('typology')} AS k, arg_min(typology, indicator_id) AS typology
  FROM indicator_catalog WHERE series = 'state' GROUP BY ALL),
canon AS (
  SELECT l.raw, coalesce(a.typology, n.typology) AS typology FROM labels l
  LEFT JOIN by_alias a ON a.k = {fold('l.raw')} LEFT JOIN named n ON n.k = {fold('l.raw')})
SELECT raw, typology,
       CASE WHEN typology IS NOT NULL THEN 'occurrences' END AS category,
       CASE WHEN typology IS NOT NULL THEN 'occurrences' END AS measure
FROM canon"""

# Portuguese month names in calendar order, as the state workbook spells them folded.
_MONTHS = ["janeiro", "fevereiro", "marco", "abril", "maio", "junho",
           "julho", "agosto", "setembro", "outubro", "novembro", "dezembro"]
MONTH_VALUES = ", ".join(f"('{m}', {i})" for i, m in enumerate(_MONTHS, start=1))

DATE_FROM_MONTH_NAME_SQL = f"""
WITH months(name, n) AS (VALUES {MONTH_VALUES}),
pairs AS (SELECT DISTINCT ano, mes FROM classic_raw)
SELECT p.ano, p.mes, try_cast(make_date(CAST({counts('p.ano')} AS BIGINT), m.n, 1) AS DATE) AS month
FROM pairs p LEFT JOIN months m ON m.name = {fold('p.mes')}"""

LIST_TYPOLOGIES_SQL = """
SELECT c.series, c.typology, c.category, c.measure,
       CAST((SELECT count(*) FROM indicator_aliases a WHERE a.series = c.series AND a.typology = c.typology) AS BIGINT)
         AS n_aliases
FROM indicator_catalog c"""

INVENTORY_LANDED_FILES_SQL = """
SELECT path AS file, round_even(size_bytes / 1048576.0, 2) AS mb,
       CAST(row_number() OVER (ORDER BY size_bytes DESC, path) AS INTEGER) AS rank
FROM landed_files"""
