"""Reference SQL (DuckDB) for landing-zone verdicts and population responses.

Each constant states the result of one job over the landed tables (as views
named after them), written independently of the Spark plan, and serves as its
test oracle.
"""

# Verdict of every landed file: the first rule that applies, or ok.
_VERDICTS = """
verdicts AS (
  SELECT l.path,
    CASE
      WHEN l.path LIKE '%.part' THEN 'partial'
      WHEN l.size_bytes < CASE WHEN s.path IS NOT NULL THEN 64 ELSE 1024 END THEN 'too_small'
      WHEN l.path LIKE '%.xlsx' AND NOT starts_with(CAST(l.head AS VARCHAR), 'PK') THEN 'not_zip'
      WHEN s.path IS NOT NULL
           AND (NOT contains(s.body, '"D1C"') OR NOT regexp_matches(s.body, '\\][[:space:]]*$')) THEN 'bad_json'
    END AS reason
  FROM landed_files l LEFT JOIN sidra_files s ON s.path = l.path)"""

VALIDATE_LANDED_FILES_SQL = f"""
WITH {_VERDICTS}
SELECT path, reason IS NULL AS ok, reason FROM verdicts"""

# Population responses that every other job may read.
_VALID_RESPONSES = f"""
{_VERDICTS},
valid AS (
  SELECT s.* FROM sidra_files s LEFT JOIN verdicts v ON v.path = s.path
  WHERE (v.path IS NOT NULL AND v.reason IS NULL)
     OR (v.path IS NULL AND contains(s.body, '"D1C"') AND regexp_matches(s.body, '\\][[:space:]]*$'))),
objects AS (
  SELECT level, unnest(CAST(try_cast(body AS JSON) AS JSON[])) AS o FROM valid),
fields AS (
  SELECT level,
    CASE WHEN json_type(o, '$.D1C') = 'VARCHAR' THEN o ->> '$.D1C' END AS d1c,
    CASE WHEN json_type(o, '$.D1N') = 'VARCHAR' THEN o ->> '$.D1N' END AS d1n,
    CASE WHEN json_type(o, '$.V') = 'VARCHAR' THEN o ->> '$.V' END AS v,
    CASE WHEN json_type(o, '$.D3C') = 'VARCHAR' THEN o ->> '$.D3C' END AS d3c
  FROM objects),
population AS (
  SELECT level, try_cast(d3c AS INTEGER) AS year, d1c AS code, d1n AS label, try_cast(v AS BIGINT) AS population
  FROM fields
  WHERE d1c IS NOT NULL AND d1n IS NOT NULL AND d3c IS NOT NULL AND regexp_full_match(v, '[0-9]+'))"""

# The CTEs without their WITH, for queries that add them to others.
POPULATION_CTES = _VALID_RESPONSES.strip()
POPULATION_CTE = "WITH " + POPULATION_CTES

LOAD_POPULATION_SQL = POPULATION_CTE + """
SELECT * FROM population"""

# Stand-in order for a year y: y itself, then y-1, y+1 and y-2.
_OFFSETS = "(0, 0), (1, -1), (2, 1), (3, -2)"

STAND_IN_CTE = f""",
published AS (SELECT DISTINCT level, year FROM population),
grid AS (
  SELECT l.level, CAST(y.year AS INTEGER) AS year
  FROM (VALUES ('state'), ('municipality')) l(level), range(2014, 2025) y(year)),
stand_in AS (
  SELECT g.level, g.year, arg_min(p.year, o.pos) AS population_year
  FROM grid g CROSS JOIN (VALUES {_OFFSETS}) o(pos, off)
  JOIN published p ON p.level = g.level AND p.year = g.year + o.off
  GROUP BY ALL)"""

POPULATION_FOR_YEARS_SQL = POPULATION_CTE + STAND_IN_CTE + """
SELECT g.level, g.year, CAST(s.population_year AS INTEGER) AS population_year,
       coalesce(s.population_year <> g.year, false) AS substituted
FROM grid g LEFT JOIN stand_in s USING (level, year)"""
