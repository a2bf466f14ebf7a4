"""Reports answering request batches with a date range per request, against SQL."""

import datetime as dt

from pyspark.sql import functions as F

from helpers import assert_matches_sql, data_dir, frame
from telcolake.operators import reports
from telcolake.sources.tables import load_tables


def _dates(col):
    # Three ranges per key, spread by a hash of the key, plus the key repeated.
    return F.element_at(F.array(F.lit(dt.date(2022, 3, 1)), F.lit(dt.date(2023, 7, 15)),
                                F.lit(dt.date(2024, 6, 1))),
                        (F.pmod(F.xxhash64(col), F.lit(3)) + 1).cast("int"))


def test_usage_by_plan_per_request(spark):
    root = data_dir("odd")
    t = load_tables(spark, root)
    reqs = (t["customer_account"].select("mobile_no", _dates("mobile_no").alias("from_date"))
            .unionByName(spark.createDataFrame([("09999999999", dt.date(2022, 1, 1))],
                                               "mobile_no string, from_date date")))
    reqs = reqs.unionByName(reqs)
    sql = """
    SELECT r.mobile_no, r.from_date, u.plan_id,
           CAST(sum(u.data_consumption) AS BIGINT) AS total_data,
           CAST(sum(u.minutes_used) AS BIGINT) AS total_minutes,
           CAST(sum(u.sms_sent) AS BIGINT) AS total_sms
    FROM (SELECT DISTINCT mobile_no, from_date FROM requests) r
    JOIN plan_usage u ON rtrim(u.mobile_no) = rtrim(r.mobile_no) AND u.start_date >= r.from_date
    WHERE EXISTS (SELECT 1 FROM customer_account a WHERE rtrim(a.mobile_no) = rtrim(r.mobile_no))
    GROUP BY r.mobile_no, r.from_date, u.plan_id
    """
    assert_matches_sql(reports.account_usage_by_plan(t, reqs), root, sql, {"requests": reqs})


def test_plan_consumption_per_request(spark):
    root = data_dir("sf0.01")
    t = load_tables(spark, root)
    names = t["service_plan"].filter(F.col("name").isNotNull()).select(
        F.col("name").alias("plan_name"))
    reqs = (names.select("plan_name", _dates("plan_name").alias("from_date"),
                         F.lit(dt.date(2024, 12, 31)).alias("to_date"))
            .unionByName(spark.createDataFrame([("no such plan", dt.date(2022, 1, 1),
                                                 dt.date(2024, 1, 1))],
                                               "plan_name string, from_date date, to_date date")))
    sql = """
    WITH r AS (SELECT DISTINCT lower(rtrim(plan_name)) AS plan_name, from_date, to_date
               FROM requests)
    SELECT r.plan_name, r.from_date, r.to_date,
           CAST(sum(u.data_consumption) AS BIGINT) AS total_data,
           CAST(sum(u.minutes_used) AS BIGINT) AS total_minutes,
           CAST(sum(u.sms_sent) AS BIGINT) AS total_sms
    FROM r LEFT JOIN (SELECT u.*, lower(rtrim(p.name)) AS pn FROM plan_usage u
                      JOIN service_plan p ON p.plan_id = u.plan_id) u
      ON u.pn = r.plan_name AND u.start_date >= r.from_date AND u.end_date <= r.to_date
    GROUP BY r.plan_name, r.from_date, r.to_date
    """
    assert_matches_sql(reports.plan_consumption(t, reqs), root, sql, {"requests": reqs})


def test_average_transfer_per_request(spark):
    root = data_dir("odd")
    t = load_tables(spark, root)
    reqs = t["wallet"].select("wallet_id", _dates("wallet_id").alias("from_date"),
                              F.lit(dt.date(2024, 12, 31)).alias("to_date"))
    reqs = reqs.unionByName(spark.createDataFrame(
        [(123456789, dt.date(2022, 1, 1), dt.date(2024, 1, 1))],
        "wallet_id bigint, from_date date, to_date date"))
    sql = """
    WITH r AS (SELECT DISTINCT wallet_id, from_date, to_date FROM requests),
    t AS (SELECT r.wallet_id, r.from_date, r.to_date,
                 CAST(round(sum(m.amount) * 100) AS HUGEINT) AS s, count(m.amount) AS n
          FROM r JOIN transfer_money m ON m.wallet_id1 = r.wallet_id
           AND m.transfer_date BETWEEN r.from_date AND r.to_date
          GROUP BY 1, 2, 3)
    SELECT r.wallet_id, r.from_date, r.to_date,
           CAST(CASE WHEN t.n > 0
                     THEN sign(t.s) * ((2 * abs(t.s) + t.n) // (2 * t.n)) / 100.0 END
                AS DECIMAL(10,2)) AS average_transfer
    FROM r LEFT JOIN t USING (wallet_id, from_date, to_date)
    """
    assert_matches_sql(reports.wallet_average_transfer(t, reqs), root, sql, {"requests": reqs})


def test_plan_subscribers_per_requested_day(spark):
    root = data_dir("odd")
    t = load_tables(spark, root)
    reqs = (t["subscription"].select("plan_id", F.col("subscription_date").alias("on_date"))
            .filter(F.col("on_date").isNotNull())
            .unionByName(spark.createDataFrame([(17, dt.date(2023, 5, 5)), (999, dt.date(2023, 1, 1))],
                                               "plan_id bigint, on_date date")))
    sql = """
    SELECT r.plan_id, r.on_date, s.mobile_no, p.name
    FROM (SELECT DISTINCT plan_id, on_date FROM requests) r
    JOIN subscription s ON s.plan_id = r.plan_id AND s.subscription_date = r.on_date
    JOIN service_plan p ON p.plan_id = r.plan_id
    """
    assert_matches_sql(reports.plan_subscribers_on_date(t, plan_requests=reqs), root, sql,
                       {"requests": reqs})


def test_plan_amounts_for_requests_in_other_spellings(spark):
    t = load_tables(spark, data_dir("odd"))
    for report in (reports.remaining_plan_amount, reports.extra_plan_amount):
        every = report(t)
        spelled = every.select(F.concat("mobile_no", F.lit(" ")).alias("mobile_no"),
                               F.upper("plan_name").alias("plan_name"))
        asked = report(t, spelled.unionByName(spelled))
        assert sorted(map(str, asked.collect())) == sorted(map(str, every.collect()))


def test_every_requested_key_has_one_answer(spark):
    t = load_tables(spark, data_dir("odd"))
    t = {name: t[name] for name in t} | {
        "technical_support_ticket": frame(spark, "technical_support_ticket", []),
        "plan_provides_benefits": frame(spark, "plan_provides_benefits", []),
    }

    def ask(rows, schema):
        # Keys that no table holds, each asked for twice.
        return spark.createDataFrame(rows * 2, schema)

    number = ask([("09999999999 ",)], "mobile_no string")
    day = dt.date(1999, 1, 1)
    answers = [
        (reports.account_payment_points(t, number), ("09999999999", 0, None)),
        (reports.mobile_has_wallet(t, number), ("09999999999", False)),
        (reports.highest_voucher(t, number), ("09999999999", None)),
        (reports.wallet_average_transfer(t, ask([(-5,)], "wallet_id bigint")), (-5, None)),
        (reports.unresolved_ticket_count(t, ask([(-5,)], "national_id bigint")), (-5, 0)),
        (reports.payment_on_date(t, days=ask([(day,)], "on_date date")), (day, None)),
        (reports.payment_remaining_balance(t, ask([(-5, -6)], "payment_id bigint, plan_id bigint")), (-5, -6, 0)),
        (reports.payment_extra_amount(t, ask([(-5, -6)], "payment_id bigint, plan_id bigint")), (-5, -6, 0)),
        (reports.wallet_plan_cashback(t, ask([(-5, -6)], "wallet_id bigint, plan_id bigint")), (-5, -6, None)),
    ]
    for found, expected in answers:
        assert [tuple(r) for r in found.collect()] == [expected]


def test_any_size_of_plan_catalogue(spark):
    # Made-up plans, more than any operator sells.
    t = load_tables(spark, data_dir("odd"))
    plans = spark.range(12_000).withColumnRenamed("id", "plan_id")
    names = [f for f in t["service_plan"].schema if f.name != "plan_id"]
    plans = plans.select("plan_id", *[F.lit(None).cast(f.dataType).alias(f.name) for f in names])
    number = t["customer_account"].filter("mobile_no is not null").select("mobile_no").distinct().limit(1)
    tables = {name: t[name] for name in t} | {
        "service_plan": plans.select(*t["service_plan"].columns), "subscription": t["subscription"].limit(0)}
    found = reports.unsubscribed_plans(tables, number)
    assert found.select("plan_id").distinct().count() == 12_000
