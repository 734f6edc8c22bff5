"""Reference SQL (DuckDB) for the municipal panel and queries built on it.

The tables are views named after the landed tables.  Each constant states the
result of one Spark job in plain SQL, written independently of the Spark plan,
and serves as its test oracle.
"""

from crimepanel.functions.sql_expressions import counts, fold, month, trim_ws, weights

# Shared CTEs: state keys, label lookups, file verdicts and the collapsed panel.
MUNICIPAL_PANEL_CTE = f"""
WITH state_keys AS (
  SELECT k AS state_key, min(abbreviation) AS state FROM (
    SELECT {fold('abbreviation')} AS k, abbreviation FROM federal_units
    UNION ALL SELECT {fold('name')} AS k, abbreviation FROM federal_units) GROUP BY k),
global_labels AS (
  SELECT label_key, arg_min(typology, priority * 1000000000 + rid) AS typology FROM (
    SELECT {fold('alias')} AS label_key, typology, 1 AS priority, alias_id AS rid
      FROM indicator_aliases WHERE series = 'municipal' AND file_year IS NULL
    UNION ALL SELECT {fold('typology')} AS label_key, typology, 2 AS priority, indicator_id AS rid
      FROM indicator_catalog WHERE series = 'municipal') GROUP BY label_key),
yearly AS (
  SELECT file_year, {fold('alias')} AS label_key, arg_min(typology, alias_id) AS typology
  FROM indicator_aliases WHERE series = 'municipal' AND file_year IS NOT NULL GROUP BY ALL),
attrs AS (SELECT typology, category, measure FROM indicator_catalog WHERE series = 'municipal'),
raw_rows AS (
  SELECT r.*, s.state, {month('r.data_referencia')} AS ref_date
  FROM vde_raw r LEFT JOIN state_keys s ON s.state_key = {fold('r.uf')}),
versions AS (
  SELECT source_file, published_at, count(*) AS n_rows,
         count(*) FILTER (WHERE state IS NULL) AS bad_state,
         count(*) FILTER (WHERE ref_date IS NULL) AS bad_date
  FROM raw_rows GROUP BY ALL),
current_versions AS (
  SELECT v.* FROM versions v
  WHERE v.published_at = (SELECT max(w.published_at) FROM versions w WHERE w.source_file = v.source_file)),
current_rows AS (
  SELECT r.* FROM raw_rows r JOIN current_versions c USING (source_file, published_at)),
accepted_rows AS (
  SELECT r.* FROM current_rows r JOIN current_versions c USING (source_file, published_at)
  WHERE c.bad_state = 0 AND c.bad_date = 0),
labelled AS (
  SELECT a.*, coalesce(y.typology, g.typology) AS canon
  FROM current_rows a
  LEFT JOIN yearly y ON y.file_year = a.file_year AND y.label_key = {fold('a.evento')}
  LEFT JOIN global_labels g ON g.label_key = {fold('a.evento')}),
typed AS (
  SELECT l.*,
    CASE WHEN canon IS NOT NULL THEN canon ELSE {trim_ws('l.evento')} END AS typ,
    CASE WHEN canon IS NOT NULL THEN t.category ELSE 'other' END AS cat,
    CASE WHEN canon IS NOT NULL THEN t.measure WHEN l.total_vitima IS NOT NULL THEN 'victims'
         WHEN l.total_peso IS NOT NULL THEN 'kg' ELSE 'occurrences' END AS meas,
    {counts('l.total_vitima')} AS c_tv, {counts('l.total')} AS c_t,
    {counts('l.feminino')} AS c_f, {counts('l.masculino')} AS c_m, {counts('l.nao_informado')} AS c_u
  FROM labelled l LEFT JOIN attrs t ON t.typology = l.canon),
valued AS (
  SELECT *, CASE WHEN c_f IS NULL AND c_m IS NULL AND c_u IS NULL THEN NULL
                 ELSE coalesce(c_f, 0) + coalesce(c_m, 0) + coalesce(c_u, 0) END AS c_sex
  FROM typed),
row_values AS (
  SELECT *, CASE meas WHEN 'kg' THEN {weights('total_peso')}
     WHEN 'victims' THEN CAST(coalesce(nullif(c_tv, 0), nullif(c_t, 0), nullif(c_sex, 0), c_tv, c_t, c_sex) AS DOUBLE)
     WHEN 'people' THEN CAST(coalesce(nullif(c_t, 0), nullif(c_tv, 0), nullif(c_sex, 0), c_t, c_tv, c_sex) AS DOUBLE)
     ELSE CAST(c_t AS DOUBLE) END AS v
  FROM valued),
panel AS (
  SELECT CAST(r.file_year AS INTEGER) AS file_year, r.ref_date AS date, r.state,
         {trim_ws('r.municipio')} AS municipality, r.typ AS typology, r.cat AS category, r.meas AS measure,
         CAST(sum(r.v) AS DOUBLE) AS value, CAST(sum(r.c_f) AS BIGINT) AS female,
         CAST(sum(r.c_m) AS BIGINT) AS male, CAST(sum(r.c_u) AS BIGINT) AS unspecified
  FROM row_values r JOIN current_versions c USING (source_file, published_at)
  WHERE c.bad_state = 0 AND c.bad_date = 0
  GROUP BY 1, 2, 3, 4, 5, 6, 7)
"""

MUNICIPAL_PANEL_SQL = MUNICIPAL_PANEL_CTE + "SELECT * FROM panel"

CURRENT_WORKBOOK_ROWS_SQL = MUNICIPAL_PANEL_CTE + """
SELECT source_file, file_year, published_at, uf, municipio, evento, data_referencia, feminino, masculino,
       nao_informado, total, total_vitima, total_peso, agente, arma, faixa_etaria, abrangencia
FROM current_rows"""

REJECTED_WORKBOOK_FILES_SQL = MUNICIPAL_PANEL_CTE + """
SELECT source_file, published_at, n_rows AS rows, bad_state AS bad_state_rows, bad_date AS bad_date_rows
FROM current_versions WHERE bad_state > 0 OR bad_date > 0"""

ROLLUP_YEARLY_SQL = MUNICIPAL_PANEL_CTE + """
SELECT CAST(year(date) AS INTEGER) AS year, state, municipality, typology, category, measure,
       CAST(sum(value) AS DOUBLE) AS value, CAST(sum(female) AS BIGINT) AS female,
       CAST(sum(male) AS BIGINT) AS male, CAST(sum(unspecified) AS BIGINT) AS unspecified
FROM panel GROUP BY 1, 2, 3, 4, 5, 6"""

MONTHLY_SERIES_SQL = MUNICIPAL_PANEL_CTE + """
SELECT date, typology, measure, CAST(sum(value) AS DOUBLE) AS value, CAST(count(*) AS BIGINT) AS rows
FROM panel GROUP BY 1, 2, 3"""

TOTALS_BY_MEASURE_SQL = MUNICIPAL_PANEL_CTE + """
SELECT typology, measure, CAST(sum(value) AS DOUBLE) AS value,
       CAST(count(value) AS BIGINT) AS reported_rows, CAST(count(*) - count(value) AS BIGINT) AS null_rows,
       min(date) AS first_date, max(date) AS last_date
FROM panel GROUP BY 1, 2"""

UNMAPPED_INDICATORS_SQL = MUNICIPAL_PANEL_CTE + f"""
SELECT CAST(file_year AS INTEGER) AS file_year, {trim_ws('evento')} AS label, CAST(count(*) AS BIGINT) AS rows
FROM labelled WHERE canon IS NULL AND evento IS NOT NULL GROUP BY 1, 2"""

STATE_TOTAL_COVERAGE_SQL = MUNICIPAL_PANEL_CTE + f"""
SELECT state, CAST(year(date) AS INTEGER) AS year, typology, CAST(count(*) AS BIGINT) AS rows,
       bool_or(coalesce({fold('municipality')} = 'nao informado', false)) AS has_state_total,
       bool_and(coalesce({fold('municipality')} = 'nao informado', false)) AS only_state_total
FROM panel GROUP BY 1, 2, 3"""

SLICE_VOCABULARY_SQL = MUNICIPAL_PANEL_CTE + """
SELECT state, CAST(year(date) AS INTEGER) AS year, list_sort(list(DISTINCT typology)) AS typologies,
       CAST(count(DISTINCT typology) AS INTEGER) AS n_typologies
FROM panel GROUP BY 1, 2"""

AMBIGUOUS_MUNICIPALITIES_SQL = MUNICIPAL_PANEL_CTE + f"""
SELECT {fold('municipality')} AS name_key, list_sort(list(DISTINCT state)) AS states,
       CAST(count(DISTINCT state) AS INTEGER) AS n_states
FROM panel WHERE municipality IS NOT NULL AND {fold('municipality')} <> 'nao informado'
GROUP BY 1 HAVING count(DISTINCT state) > 1"""

FILTER_PANEL_BY_CATEGORIES_SQL = MUNICIPAL_PANEL_CTE + """
SELECT * FROM panel WHERE category IN ('drugs', 'firearms')"""

FILTER_PANEL_BY_STATES_SQL = MUNICIPAL_PANEL_CTE + """
SELECT * FROM panel WHERE state IN ('SP', 'MG', 'RJ')"""

FILTER_PANEL_BY_YEARS_SQL = MUNICIPAL_PANEL_CTE + """
SELECT * FROM panel WHERE file_year IN (2016, 2018, 2019, 2020) AND year(date) IN (2016, 2018, 2019, 2020)"""

FILTER_PANEL_BY_TYPOLOGIES_SQL = MUNICIPAL_PANEL_CTE + """
SELECT * FROM panel WHERE typology IN ('Latrocínio', 'Roubo de veículo')"""

FILTER_PANEL_BY_MUNICIPALITY_NAMES_SQL = MUNICIPAL_PANEL_CTE + f"""
SELECT * FROM panel WHERE {fold('municipality')} IN ('nova itapora', 'lugar inexistente')"""

QUERY_MUNICIPAL_MONTHLY_SQL = MUNICIPAL_PANEL_CTE + """
SELECT date, state, municipality, typology, category, measure, value, female, male, unspecified
FROM panel WHERE state = 'PE' AND typology = 'Homicídio doloso'
  AND file_year IN (2019, 2020) AND year(date) IN (2019, 2020)"""

SELECT_VALUE_SQL = MUNICIPAL_PANEL_CTE + """
SELECT DISTINCT meas AS measure, total_vitima, total, total_peso, feminino, masculino, nao_informado, v AS value
FROM row_values"""

PANEL_MANIFEST_SQL = MUNICIPAL_PANEL_CTE + """
SELECT y.file_year, y.files, y.last_published_at,
       CAST(coalesce(c.raw_rows, 0) AS BIGINT) AS raw_rows, y.rejected_files,
       CAST(coalesce(p.panel_rows, 0) AS BIGINT) AS panel_rows
FROM (SELECT f.file_year, count(*) AS files, max(v.published_at) AS last_published_at,
             count(*) FILTER (WHERE v.bad_state > 0 OR v.bad_date > 0) AS rejected_files
      FROM (SELECT DISTINCT CAST(file_year AS INTEGER) AS file_year, source_file FROM vde_raw) f
      JOIN current_versions v USING (source_file) GROUP BY 1) y
LEFT JOIN (SELECT CAST(file_year AS INTEGER) AS file_year, count(*) AS raw_rows FROM current_rows GROUP BY 1) c USING (file_year)
LEFT JOIN (SELECT file_year, count(*) AS panel_rows FROM panel GROUP BY 1) p USING (file_year)"""

ROLLUP_YEARLY_BY_FILE_SQL = MUNICIPAL_PANEL_CTE + """
SELECT file_year, CAST(year(date) AS INTEGER) AS year, state, typology, measure,
       CAST(sum(value) AS DOUBLE) AS value, CAST(count(*) AS BIGINT) AS rows, year(date) <> file_year AS late
FROM panel GROUP BY ALL"""
