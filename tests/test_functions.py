import datetime as dt

import pytest
from pyspark.sql import functions as F

from crimepanel.functions import (
    clean_counts, clean_weights, first_count, month_from_name, normalize_key, reference_month,
    sex_sum, split_place_name,
)
from crimepanel.functions.layout import LayoutError, conform_municipal_layout, fold_header
from crimepanel.functions.text import normalize_key_py, strip_ws


def _eval(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_normalize_key_vectors(spark):
    got = _eval(spark, normalize_key, ["Homicídio Doloso", "  LESÃO  corporal ", "a\tb c", "ÇÃÕ", None])
    assert got == ["homicidio doloso", "lesao corporal", "a b c", "cao", None]


def test_normalize_key_laws(spark):
    samples = ["  São  JOSÉ ", "sao jose", "SAO JOSE", "Nova Itaporã", "ÁGUA  branca\t"]
    once = _eval(spark, normalize_key, samples)
    twice = _eval(spark, normalize_key, once)
    assert once == twice
    assert once[0] == once[1] == once[2]
    for k in once:
        assert k == k.lower() and "  " not in k and k == k.strip()
    assert once == [normalize_key_py(s) for s in samples]


def test_clean_counts_vectors(spark):
    cells = ["42", "41.6", "abc", "2.5", "3.5", "1,5", "1.234", "12.0", "11.5", " 7 ", "-", "s/d", "n/d", " ", "", "NaN", "Infinity", "+3", "-2", "1e2"]
    expected = [42, 42, None, 2, 4, None, 1, 12, 12, 7, None, None, None, None, None, None, None, 3, -2, 100]
    assert _eval(spark, clean_counts, cells) == expected


def test_clean_weights_vectors(spark):
    cells = ["11,15", "3.50", "1.234,5", " ", "abc", "0,03", "7", "NaN", "1e999"]
    expected = [11.15, 3.5, None, None, None, 0.03, 7.0, None, None]
    assert _eval(spark, clean_weights, cells) == expected


def test_reference_month_vectors(spark):
    cells = ["45108", "2023-07-01", "15/07/2023", "45107.6", "2023-7-15", "2023-07-01T00:00:00",
             "31/02/2017", "garbage", " 01/03/2021 ", "45108.5", None]
    first_july = dt.date(2023, 7, 1)
    expected = [first_july, first_july, first_july, first_july, first_july, first_july,
                None, None, dt.date(2021, 3, 1), first_july, None]
    assert _eval(spark, reference_month, cells) == expected


def test_month_from_name(spark):
    df = spark.createDataFrame(
        [("2021", "março"), ("2021", "MARCO"), ("2021", "Marco "), ("2022.0", "dezembro"), ("x", "maio"), ("2021", "nada"), (None, "maio")],
        "ano string, mes string",
    )
    got = [r[0] for r in df.select(month_from_name("ano", "mes")).collect()]
    assert got == [dt.date(2021, 3, 1)] * 3 + [dt.date(2022, 12, 1), None, None, None]


def test_first_count_and_sex_sum(spark):
    df = spark.createDataFrame(
        [(0, 0, 0), (None, None, None), (0, None, 13), (5, 7, None), (None, 2, 3)], "a bigint, b bigint, c bigint"
    )
    got = [r[0] for r in df.select(first_count(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == [0, None, 13, 5, 2]
    sums = [r[0] for r in df.select(sex_sum(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert sums == [0, None, 13, 12, 5]


def test_split_place_name(spark):
    got = _eval(spark, split_place_name, ["Petrolina (PE)", "Petrolina - PE", "Petrolina – PE", " Petrolina ", "Santa Cruz - Norte"])
    assert got == ["Petrolina", "Petrolina", "Petrolina", "Petrolina", "Santa Cruz - Norte"]


def test_conform_layout(spark):
    df = spark.createDataFrame([("PE", "Recife", "Estupro", "2023-01-01", "3")],
                               "UF string, `Município` string, Evento string, `Data Referência` string, Total string")
    out = conform_municipal_layout(df)
    assert {"uf", "municipio", "evento", "data_referencia", "total", "total_peso", "arma"} <= set(out.columns)
    assert out.select("total_peso").first()[0] is None
    assert fold_header("Total / Vítima") == "total_vitima"
    with pytest.raises(LayoutError, match="missing required columns"):
        conform_municipal_layout(df.drop("Evento"))


def test_every_kind_of_white_space_is_stripped_from_the_edges(spark):
    characters = [chr(c) for c in range(1, 0x3100)]
    cells = spark.createDataFrame([(c, f"{c}\n{c}a{c}b \t{c}") for c in characters], "c string, cell string")
    # Java's white space, by which workbook cells are folded elsewhere.
    white = {r.c for r in cells.where(F.col("c").rlike(r"(?U)^\s$")).collect()}
    stripped = {r.c: r.cell for r in cells.select("c", strip_ws("cell").alias("cell")).collect()}
    assert len(white) == 25 and stripped == {c: f"a{c}b" if c in white else f"{c}\n{c}a{c}b \t{c}" for c in characters}
