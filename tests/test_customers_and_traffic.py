"""Customer records, paid usage, pseudonymized copies and traffic forecasts. Names, numbers and passwords are made up."""

import datetime as dt

import pytest
from helpers import data_dir
from pyspark.sql import functions as F

from telcolake.operators import traffic
from telcolake.operators.paid_usage import MATCH_USAGE_TO_PAYMENTS_SQL, match_usage_to_payments
from telcolake.operators.pseudonyms import number_stand_in, pseudonymize
from telcolake.plans import traffic_run
from telcolake.schema import FEED_SCHEMAS, SCHEMAS
from telcolake.sources.tables import read_table
ALL = (*SCHEMAS, *FEED_SCHEMAS)
SECRET = "made up for this test, 32 letters or more"


def _tables(spark, **rows):
    return {name: spark.createDataFrame([[row.get(c) for c in schema.names] for row in rows.get(name, [])], schema)
            for name, schema in (SCHEMAS | FEED_SCHEMAS).items()}


def test_a_payment_covers_a_month(spark):
    day = dt.date
    payment = lambda i, d, status="Successful ", line="a": {"payment_id": i, "mobile_no": line, "date_of_payment": d, "status": status}
    uses = [day(2024, 1, 30), day(2024, 1, 31), day(2024, 2, 28), day(2024, 2, 29), day(2024, 3, 9), day(2024, 3, 10), day(2024, 4, 10)]
    tables = _tables(
        spark, payment=[payment(1, day(2024, 1, 31)), payment(9, day(2024, 3, 1)), payment(3, day(2024, 3, 10)), payment(4, day(2024, 3, 10)),
                        payment(5, day(2024, 3, 10), "pending"), payment(6, None), payment(7, day(2024, 1, 1), line=None)],
        process_payment=[{"payment_id": i, "plan_id": 1} for i in (1, 9, 3, 4, 5, 6, 7)],
        plan_usage=[{"usage_id": i, "start_date": d, "mobile_no": "a ", "plan_id": 1} for i, d in enumerate(uses)]
        + [{"usage_id": 50, "start_date": day(2024, 3, 10), "mobile_no": "a"}, {"usage_id": 51, "start_date": day(2024, 1, 2), "plan_id": 1}])
    got = {r.usage_id: r.payment_id for r in match_usage_to_payments(tables).collect()}
    assert got == {0: None, 1: 1, 2: 1, 3: None, 4: 9, 5: 4, 6: None, 50: None, 51: None}


def test_stand_ins_keep_values_apart(spark):
    numbers = [0, 1, -1, 2**63 - 1, -(2**63), 2**32, None, *range(10, 3000)]
    rows = spark.createDataFrame([(n,) for n in numbers], "n bigint")
    made = lambda secret: [r[0] for r in rows.select("n", number_stand_in(F.col("n"), secret).alias("m")).orderBy("n").select("m").collect()]
    one = made(SECRET)
    assert one[0] is None and len(set(one)) == len(numbers) and one == made(SECRET) and not set(one[1:]) & set(made(SECRET + "x"))
    people = _tables(spark, customer_account=[{"mobile_no": m, "pass": "made up", "national_id": 4} for m in ("010", "010 ", "011", None)],
                     customer_profile=[{"national_id": 4, "first_name": "Ann", "date_of_birth": dt.date(1990, 5, 6)}])
    lines = pseudonymize(people["customer_account"], SECRET).collect()
    person = pseudonymize(people["customer_profile"], SECRET).first()
    assert lines[0].mobile_no == lines[1].mobile_no != lines[2].mobile_no and lines[3].mobile_no is None
    assert {r.national_id for r in lines} == {person.national_id} != {4} and {r["pass"] for r in lines} == {None}
    assert (person.first_name, person.date_of_birth) == (None, dt.date(1990, 1, 1))
    with pytest.raises(ValueError, match="too short"):
        pseudonymize(people["wallet"], "short")


def test_forecasts_are_close_and_blind_to_later_usage(spark, tmp_path):
    root = data_dir("sf0.01")
    rows = traffic_run.run_forecast_cell_traffic(spark, root).collect()
    usage = read_table(spark, root, "plan_usage").join(read_table(spark, root, "usage_location"), "usage_id").where("start_date >= '2024-10-01'")
    busy = {r.cell_id for r in usage.groupBy("cell_id").agg(F.countDistinct("usage_id").alias("n")).where("n >= 100").collect()}
    close = [r.actual_data / 2 <= r.forecast_data <= 2 * r.actual_data for r in rows if r.cell_id in busy]
    pairs = [(a.forecast_data > b.forecast_data) for a in rows for b in rows if a.actual_data > b.actual_data]
    assert len(close) > 5 and sum(close) >= 0.8 * len(close) and sum(pairs) >= 0.7 * len(pairs)
    for name in ("plan_usage", "usage_location"):
        table = read_table(spark, root, name)
        (table.where("start_date < '2024-10-01'") if name == "plan_usage" else table).write.parquet(f"{tmp_path}/{name}.parquet")
    blind = {r.cell_id: (r.forecast_data, r.actual_data) for r in traffic_run.run_forecast_cell_traffic(spark, str(tmp_path)).collect()}
    assert blind == {r.cell_id: (pytest.approx(r.forecast_data), 0) for r in rows}


def test_a_broken_counter_counts_in_full_only_afterwards(spark):
    tables = _tables(spark, plan_usage=[{"usage_id": i, "start_date": dt.date(2024, m, 1), "data_consumption": d} for i, m, d in (
        (1, 9, 2_000_000_000), (1, 9, 2_000_000_000), (2, 10, 2_000_000_000), (3, 10, 2_000_000_000), (4, 10, -5), (5, 10, 7))],
        usage_location=[{"usage_id": i, "cell_id": 1 if i < 5 else 2} for i in range(1, 6)])
    found = traffic.cells_at(traffic.daily_traffic(tables), [dt.date(2024, 10, 1)]).collect()
    assert [(r.cell_id, r.actual_data) for r in found] == [(1, 4_000_000_000)]
