"""Reference SQL (DuckDB) for the municipal enrichments: places, registry, rates, codes, state sums.

Each constant states the result of one job over the landed tables (as views
named after them), written independently of the Spark plan, and serves as its
test oracle.
"""

from crimepanel.functions.sql_expressions import fold, trim_ws
from crimepanel.plans.municipal_sql import MUNICIPAL_PANEL_CTE
from crimepanel.plans.state_sql import STATE_SERIES_CTES
from crimepanel.sources.population_sql import POPULATION_CTES, STAND_IN_CTE

# A trailing state suffix of a place label: ' (PE)', ' - PE' or ' – PE'.
_SUFFIX = r" (\([A-Za-z]{2}\)|- [A-Za-z]{2}|– [A-Za-z]{2})$"

ENRICH_CTE = MUNICIPAL_PANEL_CTE.rstrip() + ",\n" + POPULATION_CTES + STAND_IN_CTE + "," + STATE_SERIES_CTES + f""",
unit_codes AS (SELECT lpad(CAST(uf_code AS VARCHAR), 2, '0') AS uf2, abbreviation FROM federal_units),
places AS (
  SELECT p.year, p.code, p.label, p.population, try_cast(p.code AS BIGINT) AS code_num,
         {trim_ws(f"regexp_replace({trim_ws('p.label')}, '{_SUFFIX}', '')")} AS name, u.abbreviation AS state
  FROM population p LEFT JOIN unit_codes u ON u.uf2 = substr(p.code, 1, 2)
  WHERE p.level = 'municipality' AND regexp_full_match(p.code, '[0-9]{{7}}')),
muni_population AS (
  SELECT year, {fold('name')} AS name_key, state, max(code_num) AS code, arg_max(population, code_num) AS population
  FROM places WHERE state IS NOT NULL GROUP BY ALL),
registry AS (
  SELECT {fold('name')} AS name_key, state, max(code_num) AS code, arg_max(name, code_num) AS name
  FROM places
  WHERE state IS NOT NULL AND year = (SELECT max(year) FROM population WHERE level = 'municipality')
  GROUP BY ALL),
muni_stand_in AS (SELECT year, population_year FROM stand_in WHERE level = 'municipality'),
yearly_panel AS (
  SELECT CAST(year(date) AS INTEGER) AS year, state, municipality, typology, category, measure,
         CAST(sum(value) AS DOUBLE) AS value, CAST(sum(female) AS BIGINT) AS female,
         CAST(sum(male) AS BIGINT) AS male, CAST(sum(unspecified) AS BIGINT) AS unspecified
  FROM panel GROUP BY ALL),
municipal_rates AS (
  SELECT y.*, CAST(s.population_year AS INTEGER) AS population_year,
         y.value / nullif(CAST(mp.population AS DOUBLE), 0) * 100000.0 AS rate_100k
  FROM yearly_panel y
  LEFT JOIN muni_stand_in s ON s.year = y.year
  LEFT JOIN muni_population mp
    ON mp.year = s.population_year AND mp.name_key = {fold('y.municipality')} AND mp.state = y.state),
boundaries AS (
  SELECT level, codarea, geometry ->> '$.type' AS geometry_type, geometry FROM mesh_features
  WHERE source_file NOT IN (SELECT source_file FROM mesh_features WHERE codarea IS NULL)),
coded_yearly AS (
  SELECT m.*, r.code AS municipality_code, b.geometry
  FROM municipal_rates m
  LEFT JOIN registry r ON r.name_key = {fold('m.municipality')} AND r.state = m.state
  LEFT JOIN boundaries b ON b.level = 'municipality' AND b.codarea = lpad(CAST(r.code AS VARCHAR), 7, '0'))"""

SPLIT_PLACE_LABEL_SQL = ENRICH_CTE + f"""
SELECT DISTINCT f.d1c AS code, f.d1n AS label,
       {trim_ws(f"regexp_replace({trim_ws('f.d1n')}, '{_SUFFIX}', '')")} AS name, u.abbreviation AS state
FROM fields f LEFT JOIN unit_codes u ON u.uf2 = substr(f.d1c, 1, 2)
WHERE f.level = 'municipality' AND regexp_full_match(f.d1c, '[0-9]{{7}}')"""

BUILD_MUNICIPALITY_REGISTRY_SQL = ENRICH_CTE + """
SELECT name_key, state, code, name FROM registry"""

ADD_MUNICIPAL_RATE_SQL = ENRICH_CTE + """
SELECT year, state, municipality, typology, category, measure, value, population_year, rate_100k FROM municipal_rates"""

ADD_MUNICIPALITY_CODE_SQL = ENRICH_CTE + f"""
SELECT p.*, r.code AS municipality_code
FROM panel p LEFT JOIN registry r ON r.name_key = {fold('p.municipality')} AND r.state = p.state"""

RANK_BY_RATE_SQL = ENRICH_CTE + """
SELECT year, municipality, value, rate_100k,
       CAST(row_number() OVER (PARTITION BY year ORDER BY rate_100k DESC NULLS LAST, municipality ASC NULLS LAST)
            AS INTEGER) AS rank
FROM municipal_rates WHERE state = 'PE' AND typology = 'Homicídio doloso'"""

ROLLUP_TO_STATE_SQL = ENRICH_CTE + """,
summed AS (
  SELECT year, state, typology, measure, CAST(sum(value) AS DOUBLE) AS value FROM yearly_panel GROUP BY ALL)
SELECT s.year, s.state, s.typology, s.measure, s.value,
       s.value / nullif(CAST(sp.population AS DOUBLE), 0) * 100000.0 AS rate_100k, g.geometry
FROM summed s
LEFT JOIN state_stand_in y ON y.year = s.year
LEFT JOIN state_population sp ON sp.year = y.population_year AND sp.state = s.state
LEFT JOIN state_mesh g ON g.state = s.state"""


LOAD_BOUNDARIES_SQL = ENRICH_CTE + """
SELECT level, codarea, geometry_type, geometry FROM boundaries"""

MUNICIPAL_POPULATION_BY_YEAR_SQL = ENRICH_CTE + """
SELECT r.name_key, r.state, CAST(g.year AS INTEGER) AS year, CAST(s.population_year AS INTEGER) AS population_year,
       mp.code, mp.population
FROM registry r CROSS JOIN range(2014, 2025) g(year)
LEFT JOIN muni_stand_in s ON s.year = g.year
LEFT JOIN muni_population mp ON mp.year = s.population_year AND mp.name_key = r.name_key AND mp.state = r.state"""

ATTACH_MUNICIPAL_GEOMETRY_SQL = ENRICH_CTE + """
SELECT year, state, municipality, typology, category, measure, value, municipality_code, geometry FROM coded_yearly"""

UNMATCHED_LOOKUPS_SQL = ENRICH_CTE + f"""
SELECT y.state, count(*) AS rows,
       count(*) FILTER (WHERE mp.name_key IS NULL) AS no_population,
       count(*) FILTER (WHERE r.code IS NULL) AS no_code
FROM yearly_panel y
LEFT JOIN muni_stand_in s ON s.year = y.year
LEFT JOIN muni_population mp
  ON mp.year = s.population_year AND mp.name_key = {fold('y.municipality')} AND mp.state = y.state
LEFT JOIN registry r ON r.name_key = {fold('y.municipality')} AND r.state = y.state
GROUP BY y.state"""

QUERY_MUNICIPAL_YEARLY_RATED_SQL = ENRICH_CTE + """
SELECT year, state, municipality, typology, category, measure, value, female, male, unspecified,
       rate_100k, municipality_code, geometry
FROM coded_yearly WHERE state = 'BA' AND category = 'victims'"""

FILTER_PANEL_BY_MUNICIPALITY_CODES_SQL = ENRICH_CTE + f""",
chosen AS (
  SELECT r.name_key, r.state FROM registry r
  JOIN population p ON p.level = 'municipality' AND try_cast(p.code AS BIGINT) = r.code
   AND p.year = (SELECT max(year) FROM population WHERE level = 'municipality')
  ORDER BY p.population DESC, r.code LIMIT 3)
SELECT p.* FROM panel p JOIN chosen c ON c.name_key = {fold('p.municipality')} AND c.state = p.state"""

STATE_POPULATION_BY_YEAR_SQL = ENRICH_CTE + """
SELECT u.abbreviation AS state, CAST(g.year AS INTEGER) AS year, CAST(s.population_year AS INTEGER) AS population_year,
       CAST(sp.population AS BIGINT) AS population
FROM (SELECT DISTINCT abbreviation FROM federal_units) u CROSS JOIN range(2014, 2025) g(year)
LEFT JOIN state_stand_in s ON s.year = g.year
LEFT JOIN state_population sp ON sp.year = s.population_year AND sp.state = u.abbreviation"""

QUERY_MUNICIPAL_BY_CODE_SQL = ENRICH_CTE + f""",
chosen AS (
  SELECT r.name_key, r.state FROM registry r
  JOIN population p ON p.level = 'municipality' AND try_cast(p.code AS BIGINT) = r.code
   AND p.year = (SELECT max(year) FROM population WHERE level = 'municipality')
  ORDER BY p.population DESC, r.code LIMIT 3)
SELECT m.year, m.state, m.municipality, m.typology, m.category, m.measure, m.value, m.female, m.male, m.unspecified,
       m.rate_100k
FROM municipal_rates m JOIN chosen c ON c.name_key = {fold('m.municipality')} AND c.state = m.state"""
