"""Job that learns cells' traffic from a snapshot, saves the model, and forecasts with it."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolake.functions.columns import date_literal
from telcolake.operators import traffic
from telcolake.params import FORECAST_FROM, FORECAST_QUARTERS
from telcolake.plans.churn_run import quarters_before
from telcolake.schema import FEED_SCHEMAS, SCHEMAS
from telcolake.sources.tables import load_tables
from telcolake.sources.work import run_folder, written


def run_forecast_cell_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Forecast for every cell, by a model saved below the session's checkpoint folder."""
    folder = run_folder(spark, "traffic")
    days = written(traffic.daily_traffic(load_tables(spark, root, (*SCHEMAS, *FEED_SCHEMAS))), f"{folder}/days")
    known = days.where(F.col("day") < date_literal(FORECAST_FROM))
    past = traffic.cells_at(known, quarters_before(FORECAST_FROM, FORECAST_QUARTERS))
    traffic.learn_traffic(past).write().save(f"{folder}/model")
    return traffic.forecast_traffic(traffic.cells_at(days, [FORECAST_FROM]), PipelineModel.load(f"{folder}/model"))
