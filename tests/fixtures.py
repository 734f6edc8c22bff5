"""Small tables built by the tests: vocabulary, workbook rows and population responses.

The place names and figures below are made up for the tests; they follow the
shape of the published files, not their content.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

# The federal units used by the small tables: (code, abbreviation, name, region).
UNITS = [
    (26, "PE", "Pernambuco", "Nordeste"),
    (29, "BA", "Bahia", "Nordeste"),
    (35, "SP", "São Paulo", "Sudeste"),
    (31, "MG", "Minas Gerais", "Sudeste"),
    (33, "RJ", "Rio de Janeiro", "Sudeste"),
]

CATALOG = [
    (1, "municipal", "Homicídio doloso", "victims", "victims"),
    (2, "municipal", "Feminicídio", "victims", "victims"),
    (3, "municipal", "Latrocínio", "victims", "victims"),
    (7, "municipal", "Estupro", "victims", "victims"),
    (8, "municipal", "Estupro de vulnerável", "victims", "victims"),
    (16, "municipal", "Roubo de veículo", "occurrences", "occurrences"),
    (17, "municipal", "Furto de veículo", "occurrences", "occurrences"),
    (18, "municipal", "Roubo de carga", "occurrences", "occurrences"),
    (22, "municipal", "Apreensão de cocaína", "drugs", "kg"),
    (23, "municipal", "Arma de fogo apreendida", "firearms", "units"),
    (24, "municipal", "Pessoa desaparecida", "missing_persons", "people"),
    (25, "municipal", "Pessoa localizada", "missing_persons", "people"),
    (30, "municipal", "Vistoria técnica", "fire_dept", "services"),
    (31, "municipal", "Emissão de alvará", "fire_dept", "services"),
    (32, "state", "Homicídio doloso", "occurrences", "occurrences"),
    (33, "state", "Latrocínio", "occurrences", "occurrences"),
    (37, "state", "Roubo de veículo", "occurrences", "occurrences"),
]

ALIASES = [
    (1, "municipal", "Roubo de veículo automotor", None, "Roubo de veículo"),
    (2, "municipal", "Roubo de veículos", None, "Roubo de veículo"),
    (4, "municipal", "Roubo seguido de morte", None, "Latrocínio"),
    (5, "municipal", "Homicídio", None, "Homicídio doloso"),
    (7, "municipal", "Apreensão de arma de fogo", None, "Arma de fogo apreendida"),
    (13, "municipal", "Emissão de alvará de licença", None, "Vistoria técnica"),
    (15, "municipal", "Morte de agente", 2016, "Homicídio doloso"),
    (19, "municipal", "Emissão de alvará", None, "Emissão de alvará"),
    (21, "state", "Roubo seguido de morte", None, "Latrocínio"),
]

RAW_COLUMNS = [
    "source_file", "file_year", "published_at", "uf", "municipio", "evento", "data_referencia",
    "feminino", "masculino", "nao_informado", "total", "total_vitima", "total_peso",
    "agente", "arma", "faixa_etaria", "abrangencia",
]
RAW_SCHEMA = (
    "source_file STRING, file_year INT, published_at TIMESTAMP, uf STRING, municipio STRING, evento STRING, "
    "data_referencia STRING, feminino STRING, masculino STRING, nao_informado STRING, total STRING, "
    "total_vitima STRING, total_peso STRING, agente STRING, arma STRING, faixa_etaria STRING, abrangencia STRING"
)


def units(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(UNITS, "uf_code BIGINT, abbreviation STRING, name STRING, region STRING")


def catalog(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(CATALOG, "indicator_id BIGINT, series STRING, typology STRING, category STRING, measure STRING")


def aliases(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(ALIASES, "alias_id BIGINT, series STRING, alias STRING, file_year INT, typology STRING")


def raw_row(uf, municipio, evento, data, total=None, total_vitima=None, total_peso=None,
            feminino=None, masculino=None, nao_informado=None, arma=None,
            source_file="vde/municipal_2023_00.xlsx", file_year=2023, published_at="2024-01-20 09:00:00"):
    import datetime as dt

    ts = dt.datetime.fromisoformat(published_at)
    return (source_file, file_year, ts, uf, municipio, evento, data, feminino, masculino, nao_informado,
            total, total_vitima, total_peso, None, arma, None, "Municipal")


def workbook_2023(spark: SparkSession) -> DataFrame:
    """A 2023 municipal workbook for PE, BA and SP with the cases the panel build must handle."""
    rows = []
    for m in range(1, 13):
        rows.append(raw_row("PE", "Serra Clara", "Homicídio doloso", f"2023-{m:02d}-01", total_vitima=str(30 + 2 * m)))
        rows.append(raw_row("pe", "Porto Velado", "Homicídio doloso", f"01/{m:02d}/2023", total_vitima=str(3 + m % 4)))
    rows += [
        raw_row("SP", "São Brandão", "Estupro", "2023-01-01", total_vitima="14", feminino="12", masculino="2"),
        raw_row("SP", "São Brandão", "Estupro", "2023-01-01", total_vitima="9", feminino="6", masculino="3"),
        raw_row("SP", "São Brandão", "Apreensão de Cocaína", "2023-03-01", total_peso="7,35"),
        raw_row("BA", "Baía Alta", "Furto de veículo", "45170", total="12"),
        raw_row("Bahia", "Lagoa Mansa", "roubo de veiculo automotor", "2023-05-01", total="31"),
        raw_row("SP", "Vale Sereno", "Estupro de vulnerável", "2023-02-01", total_vitima="4"),
        raw_row("PE", "NÃO INFORMADO", "Roubo de carga", "2023-01-01", total="6"),
        raw_row("PE", "NÃO INFORMADO", "Roubo de carga", "2023-02-01", total="2"),
        raw_row("SP", "Vale Sereno", "Indicador Inventado", "2023-04-01", total="17"),
        raw_row("SP", "Vale Sereno", "Arma de Fogo Apreendida", "2023-06-01", total="9", arma="Revólver"),
        raw_row("SP", "Vale Sereno", "Arma de Fogo Apreendida", "2023-06-01", total="4", arma="Pistola"),
        raw_row("SP", "Vale Sereno", "Pessoa Desaparecida", "2023-07-01", total="0", feminino="4", masculino="3", nao_informado="2"),
        raw_row("SP", "Vale Sereno", "Pessoa Desaparecida", "2023-08-01", total="0", total_vitima="0", feminino="4", masculino="3", nao_informado="2"),
        raw_row("SP", "Vale Sereno", "Pessoa Desaparecida", "2023-09-01", total_vitima="9"),
        raw_row("SP", "Vale Sereno", "Pessoa Localizada", "2023-07-01", feminino="6", masculino="1"),
        raw_row("SP", "Vale Sereno", "EMISSAO DE ALVARA DE LICENCA", "2023-07-01", total="9"),
    ]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def sidra_body(level_code: str, places: list[tuple[str, str, str]], year: str = "2023") -> str:
    """A population response: a header object, then one object per (code, name, value)."""
    header = {"NC": "Nível Territorial (Código)", "NN": "Nível Territorial", "MC": "Unidade de Medida (Código)",
              "MN": "Unidade de Medida", "V": "Valor", "D1C": "Local (Código)", "D1N": "Local",
              "D2C": "Variável (Código)", "D2N": "Variável", "D3C": "Ano (Código)", "D3N": "Ano"}
    objs = [header] + [
        {"NC": level_code, "NN": "x", "MC": "45", "MN": "Pessoas", "V": v, "D1C": c, "D1N": n,
         "D2C": "9324", "D2N": "População residente estimada", "D3C": year, "D3N": year}
        for c, n, v in places
    ]
    return json.dumps(objs, ensure_ascii=False)


STATE_PLACES = [("26", "Pernambuco", "1200300"), ("29", "Bahia", "2400600"), ("35", "São Paulo", "4800900")]
MUNICIPAL_PLACES = [
    ("2699001", "Serra Clara (PE)", "150000"), ("2699002", "Porto Velado - PE", "80000"),
    ("2699003", "Monte Azulado – PE", "60000"), ("2999001", "Baía Alta (BA)", "90000"),
    ("3599001", "São Brandão (SP)", "700000"), ("2999002", "Lagoa Mansa", "..."),
]


def sidra_files(spark: SparkSession, years=(2023,)) -> DataFrame:
    rows = []
    for y in years:
        rows.append((f"populacao/uf_{y}.json", "state", y, sidra_body("3", STATE_PLACES, str(y))))
        rows.append((f"populacao/municipios_{y}.json", "municipality", y, sidra_body("6", MUNICIPAL_PLACES, str(y))))
    return spark.createDataFrame(rows, "path STRING, level STRING, request_year INT, body STRING")


def no_landed_files(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "path STRING, size_bytes BIGINT, modified_at TIMESTAMP, head BINARY")
