"""Jobs that learn churn from a snapshot, save the model, and score lines with it."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolake.functions.columns import date_literal
from telcolake.operators import churn
from telcolake.params import CHURN_AS_OF, CHURN_QUARTERS
from telcolake.sources.tables import load_tables
from telcolake.sources.work import run_folder, written


def quarters_before(as_of: dt.date, n: int) -> list[dt.date]:
    """Dates 3, 6, 9, ... months before the first of a month."""
    months = [as_of.year * 12 + as_of.month - 1 - 3 * i for i in range(1, n + 1)]
    return [dt.date(m // 12, m % 12 + 1, 1) for m in months]


def write_churn_model(activity: DataFrame, tables, as_of: dt.date, path: str, quarters: int = CHURN_QUARTERS) -> None:
    """Learn from the quarters that ended by ``as_of`` and save the model to a new folder.

    Learning reads the lines many times, so they are written once, below the session's checkpoint folder."""
    known = activity.where(F.col("day") < date_literal(as_of))
    lines = churn.lines_in_use(tables, known, quarters_before(as_of, quarters))
    churn.learn_churn(written(lines, run_folder(activity.sparkSession, "churn-lines"))).write().save(path)


def run_churn_risk(spark: SparkSession, root: str) -> DataFrame:
    """Risk of every line in use, by a model saved below the session's checkpoint folder."""
    folder, tables = run_folder(spark, "churn"), load_tables(spark, root)
    activity = written(churn.daily_activity(tables), f"{folder}/activity")
    write_churn_model(activity, tables, CHURN_AS_OF, f"{folder}/model")
    lines = churn.lines_in_use(tables, activity, [CHURN_AS_OF])
    return churn.score_churn(lines, PipelineModel.load(f"{folder}/model"))
