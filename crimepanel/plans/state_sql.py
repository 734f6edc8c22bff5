"""Reference SQL (DuckDB) for the state panel and the queries built on it.

Each constant states the result of one job over the landed tables (as views
named after them), written independently of the Spark plan, and serves as its
test oracle.
"""

from crimepanel.functions.cells_sql import MONTH_VALUES, STATE_KEYS_CTE
from crimepanel.functions.sql_expressions import counts, fold
from crimepanel.sources.population_sql import POPULATION_CTE, STAND_IN_CTE

# The state series after the state keys: vocabulary, panel, population, boundaries, yearly sums.
STATE_SERIES_CTES = f"""
months(name, n) AS (VALUES {MONTH_VALUES}),
state_aliases AS (
  SELECT {fold('alias')} AS k, arg_min(typology, alias_id) AS typology
  FROM indicator_aliases WHERE series = 'state' AND file_year IS NULL GROUP BY ALL),
state_names AS (
  SELECT {fold('typology')} AS k, arg_min(typology, indicator_id) AS typology
  FROM indicator_catalog WHERE series = 'state' GROUP BY ALL),
state_panel AS (
  SELECT try_cast(make_date(CAST({counts('r.ano')} AS BIGINT), m.n, 1) AS DATE) AS date, s.state,
         coalesce(a.typology, n.typology) AS typology,
         CASE WHEN coalesce(a.typology, n.typology) IS NOT NULL THEN 'occurrences' END AS category,
         CASE WHEN coalesce(a.typology, n.typology) IS NOT NULL THEN 'occurrences' END AS measure,
         CAST({counts('r.ocorrencias')} AS DOUBLE) AS value
  FROM classic_raw r
  LEFT JOIN state_keys s ON s.state_key = {fold('r.uf')}
  LEFT JOIN months m ON m.name = {fold('r.mes')}
  LEFT JOIN state_aliases a ON a.k = {fold('r.tipo_crime')}
  LEFT JOIN state_names n ON n.k = {fold('r.tipo_crime')}),
state_population AS (
  SELECT p.year, s.state, arg_min(p.population, p.code) AS population
  FROM population p JOIN state_keys s ON s.state_key = {fold('p.label')}
  WHERE p.level = 'state' GROUP BY ALL),
state_stand_in AS (SELECT year, population_year FROM stand_in WHERE level = 'state'),
state_mesh AS (
  SELECT u.abbreviation AS state, m.geometry
  FROM federal_units u JOIN mesh_features m ON m.level = 'state' AND m.codarea = lpad(CAST(u.uf_code AS VARCHAR), 2, '0')
  WHERE m.source_file NOT IN (SELECT source_file FROM mesh_features WHERE codarea IS NULL)),
state_yearly AS (
  SELECT CAST(year(date) AS INTEGER) AS year, state, typology, category, measure, CAST(sum(value) AS DOUBLE) AS value
  FROM state_panel GROUP BY ALL)"""

STATE_CTE = POPULATION_CTE + STAND_IN_CTE + ",\n" + STATE_KEYS_CTE.strip() + "," + STATE_SERIES_CTES

STATE_PANEL_SQL = STATE_CTE + """
SELECT date, state, typology, category, measure, value FROM state_panel"""

# Rows that make the strict state panel build fail.
STATE_PANEL_PROBLEMS_SQL = STATE_CTE + """
SELECT * FROM state_panel WHERE state IS NULL OR typology IS NULL OR date IS NULL"""

QUERY_STATE_MONTHLY_SQL = STATE_CTE + """
SELECT date, state, typology, category, measure, value FROM state_panel
WHERE state IN ('PE', 'SP') AND typology = 'Roubo de veículo' AND year(date) BETWEEN 2015 AND 2022"""

ADD_STATE_RATE_SQL = STATE_CTE + """
SELECT p.date, p.state, p.typology, p.category, p.measure, p.value, CAST(y.population_year AS INTEGER) AS population_year,
       p.value / nullif(CAST(sp.population AS DOUBLE), 0) * 100000.0 AS rate_100k
FROM state_panel p
LEFT JOIN state_stand_in y ON y.year = year(p.date)
LEFT JOIN state_population sp ON sp.year = y.population_year AND sp.state = p.state"""

ATTACH_STATE_GEOMETRY_SQL = STATE_CTE + """
SELECT y.*, g.geometry FROM state_yearly y LEFT JOIN state_mesh g USING (state)"""

QUERY_STATE_YEARLY_RATED_SQL = STATE_CTE + """
SELECT y.year, y.state, y.typology, y.category, y.measure, y.value, CAST(s.population_year AS INTEGER) AS population_year,
       y.value / nullif(CAST(sp.population AS DOUBLE), 0) * 100000.0 AS rate_100k, g.geometry
FROM state_yearly y
LEFT JOIN state_stand_in s ON s.year = y.year
LEFT JOIN state_population sp ON sp.year = s.population_year AND sp.state = y.state
LEFT JOIN state_mesh g ON g.state = y.state
WHERE y.year BETWEEN 2015 AND 2022"""

STATE_PANEL_REJECTED_ROWS_SQL = STATE_CTE + f"""
SELECT c.source_file, c.uf, c.tipo_crime, c.ano, c.mes, c.ocorrencias,
       s.state IS NULL AS unmapped_state,
       coalesce(a.typology, n.typology) IS NULL AS unmapped_indicator,
       try_cast(make_date(CAST({counts('c.ano')} AS BIGINT), m.n, 1) AS DATE) IS NULL AS unreadable_date
FROM classic_raw c
LEFT JOIN state_keys s ON s.state_key = {fold('c.uf')}
LEFT JOIN months m ON m.name = {fold('c.mes')}
LEFT JOIN state_aliases a ON a.k = {fold('c.tipo_crime')}
LEFT JOIN state_names n ON n.k = {fold('c.tipo_crime')}
WHERE s.state IS NULL OR coalesce(a.typology, n.typology) IS NULL
   OR try_cast(make_date(CAST({counts('c.ano')} AS BIGINT), m.n, 1) AS DATE) IS NULL"""
