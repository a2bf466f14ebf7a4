"""Data traffic of every network cell in the next three months.

The model learns how a cell's traffic follows from that of the year before, at the starts of
earlier quarters. Nothing that starts on or after the day of the forecast reaches it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telcolake.functions.columns import date_literal
from telcolake.sources.tables import Tables

#: Months before a date over which traffic is summed up.
SPANS = (3, 6, 12)
FEATURES = [f"data_{n}" for n in SPANS]
#: Megabytes up to which a single record counts in learning and forecasts, since one broken counter
#: would outweigh all other use of a cell.
RECORD_CEILING = 100_000


def daily_traffic(tables: Tables) -> DataFrame:
    """Data per cell and day: ``data`` in full, and ``usual`` with each record up to the ceiling.

    Re-sent copies of a usage record count once."""
    data = F.greatest(F.coalesce("data_consumption", F.lit(0)), F.lit(0)).cast("bigint")
    usage = tables["plan_usage"].select("usage_id", F.col("start_date").alias("day"), data.alias("data")).distinct()
    places = tables["usage_location"].where("cell_id is not null").select("usage_id", "cell_id")
    return usage.join(places, "usage_id").groupBy("cell_id", "day").agg(
        F.sum("data").alias("data"), F.sum(F.least("data", F.lit(RECORD_CEILING))).alias("usual"))


def cells_at(traffic: DataFrame, dates: Iterable[dt.date]) -> DataFrame:
    """Cells with usage before each date: ``cell_id``, ``as_of``, the ``FEATURES``, and the data of the
    three months from that date on, in full (``actual_data``) and with the ceiling (``outcome``)."""
    as_of = F.explode(F.array(*map(date_literal, dates))).alias("as_of")
    rows = traffic.select("*", as_of)
    before = F.col("day") < F.col("as_of")
    after = ~before & (F.col("day") < F.add_months("as_of", 3))
    total = lambda condition, c: F.sum(F.when(condition, F.col(c)).otherwise(0))
    monthly = lambda n: F.log1p(total(before & (F.col("day") >= F.add_months("as_of", -n)), "usual") / n)
    return rows.groupBy("cell_id", "as_of").agg(
        *(monthly(n).alias(f"data_{n}") for n in SPANS), F.log1p(total(after, "usual")).alias("outcome"),
        total(after, "data").alias("actual_data"), F.max(before).alias("_known")).where("_known").drop("_known")


def learn_traffic(cells: DataFrame) -> PipelineModel:
    """Fit the ``outcome`` of cells to their ``FEATURES``."""
    if cells.isEmpty():
        raise ValueError("no cell was in use before the dates to learn from")
    regression = LinearRegression(labelCol="outcome", regParam=0.01, predictionCol="forecast")
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), regression]).fit(cells)


def forecast_traffic(cells: DataFrame, model: PipelineModel) -> DataFrame:
    """``cell_id``, ``forecast_data`` and ``actual_data`` in megabytes."""
    forecast = F.greatest(F.expm1("forecast"), F.lit(0.0)).alias("forecast_data")
    return model.transform(cells).select("cell_id", forecast, "actual_data")
