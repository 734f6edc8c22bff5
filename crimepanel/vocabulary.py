"""Fixed vocabulary of the two published series.

Everything here is a small literal: month names, value column names and the
categories users may filter on.  The indicator catalog, its aliases and the
federal units are tables passed in by the caller, not constants.
"""

# Portuguese month names in calendar order (January first); matched folded.
MONTH_NAMES = [
    "janeiro", "fevereiro", "março", "abril", "maio", "junho",
    "julho", "agosto", "setembro", "outubro", "novembro", "dezembro",
]

# Columns a municipal workbook must have, after header folding.
MUNICIPAL_REQUIRED = ["uf", "municipio", "evento", "data_referencia"]

# Value columns of a municipal workbook; absent ones are padded with nulls.
MUNICIPAL_VALUE_COLUMNS = [
    "feminino", "masculino", "nao_informado", "total", "total_vitima", "total_peso",
]

# Optional breakdown and scope columns of a municipal workbook.
MUNICIPAL_OPTIONAL_COLUMNS = ["agente", "arma", "faixa_etaria", "abrangencia"]

# Columns the closed state workbook must have, after header folding.
STATE_REQUIRED = ["uf", "tipo_crime", "ano", "mes", "ocorrencias"]

# Indicator categories a user may filter the municipal series on.
CATEGORIES = [
    "victims", "state_agents", "occurrences", "drugs",
    "firearms", "missing_persons", "warrants", "fire_dept",
]

# Category given to labels that match no catalog entry or alias.
UNKNOWN_CATEGORY = "other"

# Municipality label of rows that carry a state total (matched folded).
STATE_TOTAL_KEY = "nao informado"

# Years covered by each series; arguments outside them are errors.
MUNICIPAL_FIRST_YEAR = 2015
MUNICIPAL_LAST_YEAR = 2024
STATE_FIRST_YEAR = 2015
STATE_LAST_YEAR = 2022

# Stand-in order for a population year y: y, y-1, y+1, y-2 (never y+2).
POPULATION_YEAR_OFFSETS = [0, -1, 1, -2]

# Excel's day zero for serial dates.
EXCEL_EPOCH = "1899-12-30"

# Panel keys and value columns.
PANEL_KEYS = ["file_year", "date", "state", "municipality", "typology", "category", "measure"]
SEX_COLUMNS = ["female", "male", "unspecified"]
