"""Batches of user requests, answered from one stored municipal panel."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimepanel.operators.ranking import global_rank
from crimepanel.plans.queries import query_municipal

ORDER = ["state", "municipality", "typology", "category", "measure", "year"]
COLUMNS = [
    "request", "position", "error", "year", "state", "municipality", "typology", "category", "measure", "value",
    "population_year", "rate_100k",
]


def answer_requests(
    panel: DataFrame, federal_units: DataFrame, catalog: DataFrame, aliases: DataFrame, population: DataFrame,
    requests: dict[int, dict],
) -> DataFrame:
    """Yearly figures with rates for each numbered request, in published order.

    A request holds the filter arguments of :func:`query_municipal`.  One with an
    invalid argument gives a single row marked ``error`` and doesn't stop the others.
    """
    answers, refused = [], []
    for number, arguments in requests.items():
        try:
            found = query_municipal(
                panel, federal_units, catalog, aliases, granularity="year", relative=True, population_year=True,
                population=population, ordered=False, **arguments,
            )
        except ValueError:
            refused.append((number,))
        else:
            answers.append(found.withColumn("request", F.lit(number)))
    errors = panel.sparkSession.createDataFrame(refused, "request int").select(
        "request", F.lit(1).alias("position"), F.lit(True).alias("error")
    )
    if not answers:
        return errors.select(*[c if c in errors.columns else F.lit(None).alias(c) for c in COLUMNS])
    # Numbered over all requests first, so that a large one is spread over many tasks.
    ranked = global_rank(
        reduce(DataFrame.unionByName, answers), [F.col("request"), *[F.col(c).asc_nulls_last() for c in ORDER]], "overall"
    )
    starts = ranked.groupBy("request").agg(F.min("overall").alias("start"))
    placed = ranked.join(F.broadcast(starts), "request").withColumn("position", F.col("overall") - F.col("start") + 1)
    return placed.withColumn("error", F.lit(False)).select(*COLUMNS).unionByName(errors, allowMissingColumns=True)
