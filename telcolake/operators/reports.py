"""Account, wallet and plan reports, answered for every key in one Spark job.

A single-key lookup is just a one-row request set; by default a report answers for
every account, wallet, plan or profile at once. Reports that give exactly one row
per key aggregate first and then left-join back to the keys, so a key with no match
still gets its row. Facts are reduced to one row per join key before they meet
another large table, which keeps hot keys (such as a fleet line with a tenth of all
usage) out of many-to-many joins.

Every ``*_SQL`` constant is an independent statement of the same result over tables
named as in the snapshot, with the default parameters of ``telcolake.params``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telcolake import params
from telcolake.functions.columns import (
    as_of_date,
    date_literal,
    enum_is,
    mobile,
    money,
    plan_name,
    timestamp_literal,
    zero_money,
)
from telcolake.operators.views import PLAN_COLUMNS
from telcolake.sources.tables import Tables

AS_OF_SQL = params.AS_OF.strftime("%Y-%m-%d %H:%M:%S")


def accounts(tables: Tables, requests: DataFrame | None = None, *columns: str) -> DataFrame:
    """Account keys: ``mobile_no`` as stored plus its trimmed form ``_m`` for matching,
    and further ``columns`` of the account.

    With ``requests`` (a DataFrame with a ``mobile_no`` column) only those accounts are
    answered."""
    acc = tables["customer_account"].select("mobile_no", mobile("mobile_no").alias("_m"), *columns)
    if requests is not None:
        wanted = requests.select(mobile("mobile_no").alias("_m")).dropDuplicates()
        acc = acc.join(wanted, "_m", "left_semi")
    return acc


def asked_numbers(tables: Tables, requests: DataFrame | None = None, *columns: str) -> DataFrame:
    """Like ``accounts``, but requested numbers without an account are answered too, with
    null ``columns``. For reports that give one value for every number."""
    acc = accounts(tables, None, *columns)
    if requests is None:
        return acc
    wanted = requests.select(mobile("mobile_no").alias("_m")).dropDuplicates()
    return (wanted.join(acc, "_m", "left")
            .withColumn("mobile_no", F.coalesce("mobile_no", "_m")))


def _successful_payments(tables: Tables) -> DataFrame:
    return tables["payment"].filter(enum_is("status", "successful"))


# ---------------------------------------------------------------- payment vs price

def _priced_process_payments(tables: Tables, requests: DataFrame | None = None) -> DataFrame:
    """process_payment rows, or the distinct (payment_id, plan_id) pairs of ``requests``,
    with the payment's amount and mobile and the plan's price."""
    pairs = (tables["process_payment"].select("payment_id", "plan_id") if requests is None
             else requests.select("payment_id", "plan_id").dropDuplicates())
    pay = tables["payment"].select("payment_id", "amount", mobile("mobile_no").alias("_m"))
    plans = tables["service_plan"].select("plan_id", "price")
    return (pairs
            .join(pay, "payment_id", "left")
            .join(plans, "plan_id", "left"))


def _remaining(amount: F.Column, price: F.Column) -> F.Column:
    return F.when(amount < price, money(price - amount)).otherwise(zero_money())


def _extra(amount: F.Column, price: F.Column) -> F.Column:
    return F.when(amount > price, money(amount - price)).otherwise(zero_money())


def payment_remaining_balance(tables: Tables, requests: DataFrame | None = None) -> DataFrame:
    """Per processed payment, how much of its plan's price it left unpaid (never null).
    ``requests`` asks for other pairs of payment_id and plan_id; unknown ones give 0."""
    return (_priced_process_payments(tables, requests)
            .select("payment_id", "plan_id",
                    _remaining(F.col("amount"), F.col("price")).alias("remaining_balance")))


PAYMENT_REMAINING_BALANCE_SQL = """
SELECT pp.payment_id, pp.plan_id,
       CAST(CASE WHEN p.amount < s.price THEN s.price - p.amount ELSE 0 END AS DECIMAL(10,2))
         AS remaining_balance
FROM process_payment pp
LEFT JOIN payment p ON p.payment_id = pp.payment_id
LEFT JOIN service_plan s ON s.plan_id = pp.plan_id
"""


def payment_extra_amount(tables: Tables, requests: DataFrame | None = None) -> DataFrame:
    """Per processed payment, how much it paid beyond its plan's price (never null).
    ``requests`` asks for other pairs of payment_id and plan_id; unknown ones give 0."""
    return (_priced_process_payments(tables, requests)
            .select("payment_id", "plan_id",
                    _extra(F.col("amount"), F.col("price")).alias("extra_amount")))


PAYMENT_EXTRA_AMOUNT_SQL = """
SELECT pp.payment_id, pp.plan_id,
       CAST(CASE WHEN p.amount > s.price THEN p.amount - s.price ELSE 0 END AS DECIMAL(10,2))
         AS extra_amount
FROM process_payment pp
LEFT JOIN payment p ON p.payment_id = pp.payment_id
LEFT JOIN service_plan s ON s.plan_id = pp.plan_id
"""


def account_billing_summary(tables: Tables, requests: DataFrame | None = None) -> DataFrame:
    """Per account: processed payments, total underpaid and total overpaid."""
    per_account = (_priced_process_payments(tables)
                   .filter(F.col("_m").isNotNull())
                   .groupBy("_m")
                   .agg(F.count(F.lit(1)).alias("n"),
                        F.sum(_remaining(F.col("amount"), F.col("price"))).alias("rem"),
                        F.sum(_extra(F.col("amount"), F.col("price"))).alias("ext")))
    zero = F.lit(0).cast("decimal(20,2)")
    return (accounts(tables, requests).join(per_account, "_m", "left")
            .select("mobile_no",
                    F.coalesce("n", F.lit(0).cast("bigint")).alias("processed_payments"),
                    F.coalesce("rem", zero).alias("total_remaining"),
                    F.coalesce("ext", zero).alias("total_extra")))


ACCOUNT_BILLING_SUMMARY_SQL = """
WITH priced AS (
  SELECT rtrim(p.mobile_no) AS m,
         CAST(CASE WHEN p.amount < s.price THEN s.price - p.amount ELSE 0 END AS DECIMAL(10,2)) AS rem,
         CAST(CASE WHEN p.amount > s.price THEN p.amount - s.price ELSE 0 END AS DECIMAL(10,2)) AS ext
  FROM process_payment pp
  JOIN payment p ON p.payment_id = pp.payment_id
  LEFT JOIN service_plan s ON s.plan_id = pp.plan_id
)
SELECT a.mobile_no, CAST(count(pr.m) AS BIGINT) AS processed_payments,
       CAST(coalesce(sum(pr.rem), 0) AS DECIMAL(20,2)) AS total_remaining,
       CAST(coalesce(sum(pr.ext), 0) AS DECIMAL(20,2)) AS total_extra
FROM customer_account a LEFT JOIN priced pr ON pr.m = rtrim(a.mobile_no)
GROUP BY a.mobile_no
"""


# ---------------------------------------------------------------- subscriptions

def account_plans(tables: Tables) -> DataFrame:
    """Subscribed (account, plan) pairs of any status, both sides existing."""
    subs = tables["subscription"].select(mobile("mobile_no").alias("_m"), "plan_id")
    plans = tables["service_plan"].select("plan_id")
    return (subs.join(accounts(tables), "_m")
            .join(plans, "plan_id", "left_semi")
            .select("mobile_no", "plan_id"))


ACCOUNT_PLANS_SQL = """
SELECT a.mobile_no, s.plan_id
FROM subscription s
JOIN customer_account a ON rtrim(a.mobile_no) = rtrim(s.mobile_no)
JOIN service_plan p ON p.plan_id = s.plan_id
"""


def plan_subscribers_on_date(tables: Tables, *, on_date: dt.date = params.ON_DATE,
                             plan_requests: DataFrame | None = None) -> DataFrame:
    """Per plan, the subscriptions dated exactly ``on_date`` (any status).

    ``plan_requests`` (plan_id, and optionally its own on_date) limits the plans; with
    an ``on_date`` column each request is matched on its own day, and the day leads
    the output after plan_id."""
    plans = tables["service_plan"].select("plan_id", "name")
    if plan_requests is not None and "on_date" in plan_requests.columns:
        reqs = plan_requests.select("plan_id", "on_date").dropDuplicates()
        subs = tables["subscription"].select(
            "plan_id", F.col("subscription_date").alias("on_date"), "mobile_no")
        return (reqs.join(subs, ["plan_id", "on_date"]).join(plans, "plan_id")
                .select("plan_id", "on_date", "mobile_no", "name"))
    if plan_requests is not None:
        plans = plans.join(plan_requests.select("plan_id").dropDuplicates(), "plan_id",
                           "left_semi")
    subs = (tables["subscription"]
            .filter(F.col("subscription_date") == date_literal(on_date))
            .select("plan_id", "mobile_no"))
    return subs.join(plans, "plan_id").select("plan_id", "mobile_no", "name")


PLAN_SUBSCRIBERS_ON_DATE_SQL = f"""
SELECT s.plan_id, s.mobile_no, p.name
FROM subscription s JOIN service_plan p ON p.plan_id = s.plan_id
WHERE s.subscription_date = DATE '{params.ON_DATE}'
"""


def _plan_rows(tables: Tables) -> DataFrame:
    return tables["service_plan"].select(*PLAN_COLUMNS)


# Groups of accounts that each meet their own copy of the plan catalogue.
ACCOUNT_GROUPS = 64


def _with_every_plan(keys: DataFrame, tables: Tables) -> DataFrame:
    """Each account (``_m``) with every plan of the catalogue.

    The catalogue is repeated once per group of accounts and joined on the group, so
    Spark may broadcast it while it is small and shuffles both sides evenly if not."""
    groups = F.sequence(F.lit(0), F.lit(ACCOUNT_GROUPS - 1)).cast("array<bigint>")
    plans = _plan_rows(tables).withColumn("_group", F.explode(groups))
    grouped = keys.withColumn("_group", F.pmod(F.xxhash64("_m"), F.lit(ACCOUNT_GROUPS)).cast("bigint"))
    return grouped.join(plans, "_group").drop("_group")


def unsubscribed_plans(tables: Tables, requests: DataFrame | None = None) -> DataFrame:
    """Every plan, for each account that has no subscription at all."""
    subscribed = tables["subscription"].select(mobile("mobile_no").alias("_m"))
    lonely = accounts(tables, requests).join(subscribed, "_m", "left_anti")
    return _with_every_plan(lonely, tables).select("mobile_no", *PLAN_COLUMNS)


UNSUBSCRIBED_PLANS_SQL = """
SELECT a.mobile_no, p.plan_id, p.sms_offered, p.minutes_offered, p.data_offered, p.name,
       p.price, p.description
FROM customer_account a, service_plan p
WHERE NOT EXISTS (SELECT 1 FROM subscription s WHERE rtrim(s.mobile_no) = rtrim(a.mobile_no))
"""


def unsubscribed_plans_per_plan(tables: Tables, requests: DataFrame | None = None) -> DataFrame:
    """For each account, every plan it does not subscribe to (any status).

    An account meets the set of its own plans before it meets the catalogue, so the many
    pairs of accounts and plans are never shuffled."""
    subscribed = (tables["subscription"].groupBy(mobile("mobile_no").alias("_m"))
                  .agg(F.collect_set("plan_id").alias("_own")))
    pairs = _with_every_plan(accounts(tables, requests).join(subscribed, "_m", "left"), tables)
    owned = F.coalesce(F.array_contains("_own", F.col("plan_id")), F.lit(False))
    return pairs.where(~owned).select("mobile_no", *PLAN_COLUMNS)


UNSUBSCRIBED_PLANS_PER_PLAN_SQL = """
SELECT a.mobile_no, p.plan_id, p.sms_offered, p.minutes_offered, p.data_offered, p.name,
       p.price, p.description
FROM customer_account a, service_plan p
WHERE NOT EXISTS (SELECT 1 FROM subscription s
                  WHERE rtrim(s.mobile_no) = rtrim(a.mobile_no) AND s.plan_id = p.plan_id)
"""


def recent_subscriptions(tables: Tables, requests: DataFrame | None = None, *,
                         as_of: dt.datetime = params.AS_OF) -> DataFrame:
    """Plans subscribed to at or after ``as_of`` minus five months (time of day kept)."""
    cutoff = timestamp_literal(as_of) - F.expr("INTERVAL 5 MONTHS")
    subs = (tables["subscription"]
            .filter(F.col("subscription_date").cast("timestamp_ntz") >= cutoff)
            .select(mobile("mobile_no").alias("_m"), "plan_id"))
    return (subs.join(accounts(tables, requests), "_m")
            .join(_plan_rows(tables), "plan_id")
            .select("mobile_no", *PLAN_COLUMNS))


RECENT_SUBSCRIPTIONS_SQL = f"""
SELECT a.mobile_no, p.plan_id, p.sms_offered, p.minutes_offered, p.data_offered, p.name,
       p.price, p.description
FROM subscription s
JOIN customer_account a ON rtrim(a.mobile_no) = rtrim(s.mobile_no)
JOIN service_plan p ON p.plan_id = s.plan_id
WHERE CAST(s.subscription_date AS TIMESTAMP) >= TIMESTAMP '{AS_OF_SQL}' - INTERVAL 5 MONTH
"""


# ---------------------------------------------------------------- usage

def account_usage_by_plan(tables: Tables, requests: DataFrame | None = None, *,
                          from_date: dt.date = params.FROM_DATE) -> DataFrame:
    """Per account and plan, total data, minutes and SMS of usage starting on or after
    ``from_date``. Usage is summed per (line, plan) before it meets the accounts.

    When ``requests`` carries its own ``from_date`` column, each request (mobile_no,
    from_date) is answered for its own date; see ``_usage_by_plan_per_request``."""
    if requests is not None and "from_date" in requests.columns:
        return _usage_by_plan_per_request(tables, requests)
    usage = (tables["plan_usage"]
             .filter(F.col("start_date") >= date_literal(from_date))
             .groupBy(mobile("mobile_no").alias("_m"), "plan_id")
             .agg(F.sum("data_consumption").alias("total_data"),
                  F.sum("minutes_used").alias("total_minutes"),
                  F.sum("sms_sent").alias("total_sms")))
    return (usage.join(accounts(tables, requests), "_m")
            .select("mobile_no", "plan_id", "total_data", "total_minutes", "total_sms"))


def _usage_by_plan_per_request(tables: Tables, requests: DataFrame) -> DataFrame:
    """Per request (mobile_no, from_date) and plan: usage totals of the account from its
    own date. Usage is first summed per line, plan and start day, so a line with a
    tenth of the feed meets each of its requests as at most one row per day and plan."""
    daily = (tables["plan_usage"]
             .groupBy(mobile("mobile_no").alias("_m"), "plan_id", "start_date")
             .agg(F.sum("data_consumption").alias("_d"), F.sum("minutes_used").alias("_mi"),
                  F.sum("sms_sent").alias("_s")))
    known = tables["customer_account"].select(mobile("mobile_no").alias("_m"))
    reqs = (requests.select("mobile_no", "from_date").dropDuplicates()
            .withColumn("_m", mobile("mobile_no"))
            .join(known, "_m", "left_semi"))
    cond = (reqs["_m"] == daily["_m"]) & (daily["start_date"] >= reqs["from_date"])
    return (reqs.join(daily, cond)
            .groupBy(reqs["mobile_no"], reqs["from_date"], daily["plan_id"])
            .agg(F.sum("_d").alias("total_data"), F.sum("_mi").alias("total_minutes"),
                 F.sum("_s").alias("total_sms")))


ACCOUNT_USAGE_BY_PLAN_SQL = f"""
SELECT a.mobile_no, u.plan_id,
       CAST(sum(u.data_consumption) AS BIGINT) AS total_data,
       CAST(sum(u.minutes_used) AS BIGINT) AS total_minutes,
       CAST(sum(u.sms_sent) AS BIGINT) AS total_sms
FROM plan_usage u JOIN customer_account a ON rtrim(a.mobile_no) = rtrim(u.mobile_no)
WHERE u.start_date >= DATE '{params.FROM_DATE}'
GROUP BY a.mobile_no, u.plan_id
"""


def _plan_names(tables: Tables) -> DataFrame:
    """plan_id to its pooled name; plans with a null name are left out."""
    return (tables["service_plan"].filter(F.col("name").isNotNull())
            .select("plan_id", plan_name("name").alias("plan_name")))


def _usage_totals(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("data_consumption").alias("total_data"),
        F.sum("minutes_used").alias("total_minutes"),
        F.sum("sms_sent").alias("total_sms"))


def plan_consumption(tables: Tables, requests: DataFrame | None = None, *,
                     from_date: dt.date = params.FROM_DATE,
                     to_date: dt.date = params.TO_DATE) -> DataFrame:
    """Per plan name, usage over periods wholly inside [from_date, to_date], all lines.

    Usage is first reduced to one row per plan id (partial aggregation in every map
    task), so the only join is against the catalogue. With ``requests`` (plan_name,
    from_date, to_date) each request gets one row for its own range."""
    if requests is not None:
        return _plan_consumption_per_request(tables, requests)
    inside = (tables["plan_usage"]
              .filter((F.col("start_date") >= date_literal(from_date))
                      & (F.col("end_date") <= date_literal(to_date))
                      & F.col("plan_id").isNotNull()))
    per_plan = _usage_totals(inside, "plan_id")
    names = _plan_names(tables)
    per_name = _usage_totals(
        per_plan.join(names, "plan_id").select(
            "plan_name", F.col("total_data").alias("data_consumption"),
            F.col("total_minutes").alias("minutes_used"), F.col("total_sms").alias("sms_sent")),
        "plan_name")
    return (names.select("plan_name").dropDuplicates()
            .join(per_name, "plan_name", "left")
            .select("plan_name", "total_data", "total_minutes", "total_sms"))


def _plan_consumption_per_request(tables: Tables, requests: DataFrame) -> DataFrame:
    """One row per distinct request (plan_name, from_date, to_date): usage of the plans
    of that name over periods wholly inside the request's range; null totals when
    nothing matches. Usage is reduced to one row per plan and period first (a few
    thousand rows), which then meets the requests."""
    periods = (tables["plan_usage"].filter(F.col("plan_id").isNotNull())
               .groupBy("plan_id", "start_date", "end_date")
               .agg(F.sum("data_consumption").alias("_d"), F.sum("minutes_used").alias("_mi"),
                    F.sum("sms_sent").alias("_s"))
               .join(_plan_names(tables), "plan_id"))
    reqs = requests.select(plan_name("plan_name").alias("plan_name"), "from_date",
                           "to_date").dropDuplicates()
    cond = ((reqs["plan_name"] == periods["plan_name"])
            & (periods["start_date"] >= reqs["from_date"])
            & (periods["end_date"] <= reqs["to_date"]))
    totals = (reqs.join(periods, cond)
              .groupBy(reqs["plan_name"], reqs["from_date"], reqs["to_date"])
              .agg(F.sum("_d").alias("total_data"), F.sum("_mi").alias("total_minutes"),
                   F.sum("_s").alias("total_sms")))
    return (reqs.join(totals, ["plan_name", "from_date", "to_date"], "left")
            .select("plan_name", "from_date", "to_date", "total_data", "total_minutes",
                    "total_sms"))


PLAN_CONSUMPTION_SQL = f"""
WITH names AS (SELECT DISTINCT lower(rtrim(name)) AS plan_name FROM service_plan
               WHERE name IS NOT NULL)
SELECT n.plan_name,
       CAST(sum(u.data_consumption) AS BIGINT) AS total_data,
       CAST(sum(u.minutes_used) AS BIGINT) AS total_minutes,
       CAST(sum(u.sms_sent) AS BIGINT) AS total_sms
FROM names n
LEFT JOIN (SELECT u.*, lower(rtrim(p.name)) AS plan_name
           FROM plan_usage u JOIN service_plan p ON p.plan_id = u.plan_id
           WHERE u.start_date >= DATE '{params.FROM_DATE}'
             AND u.end_date <= DATE '{params.TO_DATE}') u
  ON u.plan_name = n.plan_name
GROUP BY n.plan_name
"""


def monthly_plan_consumption(tables: Tables, *, from_month: dt.date = params.FROM_MONTH,
                             to_month: dt.date = params.TO_MONTH) -> DataFrame:
    """Per calendar month in [from_month, to_month] and plan name, usage over periods
    wholly inside that month.

    A row lies inside month m when m starts on or before its start_date and ends on or
    after its end_date, i.e. for the months from end_date's to start_date's. For a
    well-formed period that is one month at most, so each row is aggregated once."""
    first = date_literal(from_month.replace(day=1))
    last = date_literal(to_month.replace(day=1))
    start_month = F.trunc("start_date", "month")
    end_month = F.trunc("end_date", "month")
    inside = (tables["plan_usage"]
              .filter(F.col("plan_id").isNotNull() & (end_month <= start_month)
                      & (start_month >= first) & (end_month <= last))
              .withColumn("month", F.explode(
                  F.sequence(end_month, start_month, F.expr("INTERVAL 1 MONTH"))))
              .filter((F.col("month") >= first) & (F.col("month") <= last)))
    per_plan = _usage_totals(inside, "month", "plan_id")
    names = _plan_names(tables)
    per_name = _usage_totals(
        per_plan.join(names, "plan_id").select(
            "month", "plan_name", F.col("total_data").alias("data_consumption"),
            F.col("total_minutes").alias("minutes_used"), F.col("total_sms").alias("sms_sent")),
        "month", "plan_name")
    grid = (names.select("plan_name").dropDuplicates()
            .select("plan_name", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))
                    .alias("month")))
    return (grid.join(per_name, ["month", "plan_name"], "left")
            .select("month", "plan_name", "total_data", "total_minutes", "total_sms"))


MONTHLY_PLAN_CONSUMPTION_SQL = f"""
WITH names AS (SELECT DISTINCT lower(rtrim(name)) AS plan_name FROM service_plan
               WHERE name IS NOT NULL),
months AS (SELECT CAST(m AS DATE) AS month
           FROM range(DATE '{params.FROM_MONTH}', DATE '{params.TO_MONTH}' + INTERVAL 1 DAY,
                      INTERVAL 1 MONTH) t(m)),
grid AS (SELECT month, plan_name FROM months, names)
SELECT g.month, g.plan_name,
       CAST(sum(u.data_consumption) AS BIGINT) AS total_data,
       CAST(sum(u.minutes_used) AS BIGINT) AS total_minutes,
       CAST(sum(u.sms_sent) AS BIGINT) AS total_sms
FROM grid g
LEFT JOIN (SELECT u.*, lower(rtrim(p.name)) AS plan_name
           FROM plan_usage u JOIN service_plan p ON p.plan_id = u.plan_id) u
  ON u.plan_name = g.plan_name
 AND u.start_date >= g.month
 AND u.end_date <= CAST(g.month + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE)
GROUP BY g.month, g.plan_name
"""


def _current_usage(tables: Tables, as_of: dt.datetime) -> DataFrame:
    day = as_of_date(as_of)
    return tables["plan_usage"].filter(
        (F.col("start_date") <= day) & (F.col("end_date") >= F.trunc(day, "month")))


# Parts into which the usage of every line is split where a line may hold much of the feed.
LINE_PARTS = 8


def current_month_usage(tables: Tables, requests: DataFrame | None = None, *,
                        as_of: dt.datetime = params.AS_OF) -> DataFrame:
    """Usage running in the month of ``as_of``, repeated once per active subscription of
    the account (whatever its plan).

    Active subscriptions are counted per line first; each usage row is then repeated
    that many times, so no many-to-many join is ever planned. The usage of one line is
    spread over LINE_PARTS tasks, each with its own copy of the line's count."""
    active = (tables["subscription"].filter(enum_is("status", "active"))
              .groupBy(mobile("mobile_no").alias("_m"))
              .agg(F.count(F.lit(1)).alias("_n")))
    usage = _current_usage(tables, as_of).select(
        mobile("mobile_no").alias("_m"), "data_consumption", "minutes_used", "sms_sent",
        F.pmod(F.hash("usage_id"), F.lit(LINE_PARTS)).alias("_part"))
    keys = (accounts(tables, requests).join(active, "_m")
            .withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(LINE_PARTS - 1)))))
    return (usage.join(keys, ["_m", "_part"])
            .select("mobile_no", "data_consumption", "minutes_used", "sms_sent",
                    F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))).alias("_copy"))
            .drop("_copy"))


CURRENT_MONTH_USAGE_SQL = f"""
SELECT a.mobile_no, u.data_consumption, u.minutes_used, u.sms_sent
FROM plan_usage u
JOIN customer_account a ON rtrim(a.mobile_no) = rtrim(u.mobile_no)
JOIN subscription s ON rtrim(s.mobile_no) = rtrim(a.mobile_no)
                   AND lower(trim(s.status)) = 'active'
WHERE u.start_date <= DATE '{params.AS_OF.date()}'
  AND u.end_date >= date_trunc('month', DATE '{params.AS_OF.date()}')
"""


def current_month_usage_per_plan(tables: Tables, requests: DataFrame | None = None, *,
                                 as_of: dt.datetime = params.AS_OF) -> DataFrame:
    """Usage running in the month of ``as_of`` on plans the account actively subscribes
    to; each usage row (and each re-sent copy) appears once."""
    active = (tables["subscription"].filter(enum_is("status", "active"))
              .select(mobile("mobile_no").alias("_m"), "plan_id"))
    usage = (_current_usage(tables, as_of).filter(F.col("plan_id").isNotNull())
             .select(mobile("mobile_no").alias("_m"), "usage_id", "plan_id",
                     "data_consumption", "minutes_used", "sms_sent"))
    return (usage.join(active, ["_m", "plan_id"], "left_semi")
            .join(accounts(tables, requests), "_m")
            .select("mobile_no", "usage_id", "plan_id", "data_consumption", "minutes_used",
                    "sms_sent"))


CURRENT_MONTH_USAGE_PER_PLAN_SQL = f"""
SELECT a.mobile_no, u.usage_id, u.plan_id, u.data_consumption, u.minutes_used, u.sms_sent
FROM plan_usage u
JOIN customer_account a ON rtrim(a.mobile_no) = rtrim(u.mobile_no)
WHERE u.start_date <= DATE '{params.AS_OF.date()}'
  AND u.end_date >= date_trunc('month', DATE '{params.AS_OF.date()}')
  AND EXISTS (SELECT 1 FROM subscription s
              WHERE rtrim(s.mobile_no) = rtrim(u.mobile_no) AND s.plan_id = u.plan_id
                AND lower(trim(s.status)) = 'active')
"""


# ---------------------------------------------------------------- payments

def account_payment_points(tables: Tables, requests: DataFrame | None = None, *,
                           as_of: dt.datetime = params.AS_OF) -> DataFrame:
    """Per account: successful payments since the day of ``as_of`` minus 12 months (the
    cutoff day counts) and the point balance summed once per such payment."""
    cutoff = F.add_months(as_of_date(as_of), -12)
    counts = (_successful_payments(tables)
              .filter(F.col("date_of_payment") >= cutoff)
              .groupBy(mobile("mobile_no").alias("_m"))
              .agg(F.count(F.lit(1)).alias("n")))
    keys = asked_numbers(tables, requests, "point")
    n = F.coalesce("n", F.lit(0).cast("bigint"))
    return (keys.join(counts, "_m", "left")
            .select("mobile_no", n.alias("transactions"),
                    F.when(n > 0, F.col("point").cast("bigint") * n).alias("points")))


ACCOUNT_PAYMENT_POINTS_SQL = f"""
SELECT a.mobile_no, CAST(count(p.payment_id) AS BIGINT) AS transactions,
       CAST(CASE WHEN count(p.payment_id) > 0 THEN a.point * count(p.payment_id) END AS BIGINT)
         AS points
FROM customer_account a
LEFT JOIN payment p ON rtrim(p.mobile_no) = rtrim(a.mobile_no)
 AND lower(trim(p.status)) = 'successful'
 AND p.date_of_payment >= CAST(DATE '{params.AS_OF.date()}' - INTERVAL 12 MONTH AS DATE)
GROUP BY a.mobile_no, a.point
"""


def account_payment_points_earned(tables: Tables, requests: DataFrame | None = None, *,
                                  as_of: dt.datetime = params.AS_OF) -> DataFrame:
    """Per account: recent successful payments (as in ``account_payment_points``) and the
    points those payments earned according to ``points_group``."""
    cutoff = F.add_months(as_of_date(as_of), -12)
    recent = (_successful_payments(tables)
              .filter(F.col("date_of_payment") >= cutoff)
              .select("payment_id", mobile("mobile_no").alias("_m")))
    earned = (tables["points_group"].filter(F.col("payment_id").isNotNull())
              .groupBy("payment_id").agg(F.sum("points_amount").alias("pts")))
    per_account = (recent.join(earned, "payment_id", "left")
                   .groupBy("_m")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("pts").alias("pts")))
    return (asked_numbers(tables, requests).join(per_account, "_m", "left")
            .select("mobile_no", F.coalesce("n", F.lit(0).cast("bigint")).alias("transactions"),
                    F.col("pts").alias("points_earned")))


def top_successful_payments(tables: Tables, requests: DataFrame | None = None, *,
                            largest: bool = False, limit: int = params.TOP_PAYMENTS) -> DataFrame:
    """Per account, its ``limit`` smallest successful payments (nulls first), or with
    ``largest`` its largest (nulls last); ties go to the lower payment id.

    The rank filter against a literal lets Spark cut each partition to ``limit`` rows
    per account before the shuffle, so a line with millions of payments stays cheap."""
    amount = F.col("amount").desc_nulls_last() if largest else F.col("amount").asc_nulls_first()
    ranked = (_successful_payments(tables)
              .select(mobile("mobile_no").alias("_m"), "payment_id", "amount",
                      "date_of_payment", "payment_method", "status")
              .filter(F.col("_m").isNotNull())
              .withColumn("rank", F.row_number().over(
                  Window.partitionBy("_m").orderBy(amount, F.col("payment_id").asc())))
              .filter(F.col("rank") <= limit))
    return (ranked.join(accounts(tables, requests), "_m")
            .select("mobile_no", "rank", "payment_id", "amount", "date_of_payment",
                    "payment_method", "status"))


def _top_payments_sql(order: str) -> str:
    return f"""
SELECT mobile_no, CAST(rank AS INTEGER) AS rank, payment_id, amount, date_of_payment,
       payment_method, status
FROM (SELECT a.mobile_no, p.payment_id, p.amount, p.date_of_payment, p.payment_method,
             p.status,
             row_number() OVER (PARTITION BY a.mobile_no ORDER BY {order}, p.payment_id)
               AS rank
      FROM payment p JOIN customer_account a ON rtrim(a.mobile_no) = rtrim(p.mobile_no)
      WHERE lower(trim(p.status)) = 'successful') t
WHERE rank <= {params.TOP_PAYMENTS}
"""


TOP_SUCCESSFUL_PAYMENTS_SQL = _top_payments_sql("p.amount ASC NULLS FIRST")
LARGEST_SUCCESSFUL_PAYMENTS_SQL = _top_payments_sql("p.amount DESC NULLS LAST")


def largest_successful_payments(tables: Tables, requests: DataFrame | None = None) -> DataFrame:
    return top_successful_payments(tables, requests, largest=True)


def payment_on_date(tables: Tables, *, days: DataFrame | None = None) -> DataFrame:
    """Per day with payments, the highest payment id of that day (any status); each of
    the requested ``days`` (``on_date``) has a row, with a null id if nothing was paid."""
    pay = tables["payment"].filter(F.col("date_of_payment").isNotNull())
    out = pay.groupBy("date_of_payment").agg(F.max("payment_id").alias("payment_id"))
    if days is not None:
        wanted = days.select(F.col("on_date").alias("date_of_payment")).dropDuplicates()
        out = wanted.join(out, "date_of_payment", "left")
    return out


PAYMENT_ON_DATE_SQL = """
SELECT date_of_payment, max(payment_id) AS payment_id
FROM payment WHERE date_of_payment IS NOT NULL GROUP BY date_of_payment
"""


def _plan_requests(tables: Tables) -> DataFrame:
    """Every distinct (trimmed mobile, plan name) a subscription names."""
    return (tables["subscription"].select(mobile("mobile_no").alias("mobile_no"), "plan_id")
            .join(_plan_names(tables), "plan_id")
            .select("mobile_no", "plan_name").dropDuplicates())


def _asked_plans(requests: DataFrame) -> DataFrame:
    """Requested (account, plan name) pairs in the spelling that reports use, once each."""
    return requests.select(mobile("mobile_no").alias("mobile_no"),
                           F.lower(F.rtrim("plan_name")).alias("plan_name")).distinct()


def remaining_plan_amount(tables: Tables, requests: DataFrame | None = None) -> DataFrame:
    """Per (account, plan name), the unpaid remainder of the account's latest payment on a
    plan of that name; null when it has none."""
    reqs = _asked_plans(requests) if requests is not None else _plan_requests(tables)
    candidates = (_priced_process_payments(tables)
                  .filter(F.col("_m").isNotNull())
                  .join(_plan_names(tables), "plan_id")
                  .groupBy(F.col("_m").alias("mobile_no"), "plan_name")
                  .agg(F.max_by(_remaining(F.col("amount"), F.col("price")),
                                F.col("payment_id")).alias("remaining_amount")))
    return (reqs.join(candidates, ["mobile_no", "plan_name"], "left")
            .select("mobile_no", "plan_name", "remaining_amount"))


_SUBSCRIBED_NAMES_CTE = """
req AS (SELECT DISTINCT rtrim(s.mobile_no) AS mobile_no, lower(rtrim(p.name)) AS plan_name
        FROM subscription s JOIN service_plan p ON p.plan_id = s.plan_id
        WHERE p.name IS NOT NULL)"""

REMAINING_PLAN_AMOUNT_SQL = f"""
WITH {_SUBSCRIBED_NAMES_CTE},
cand AS (
  SELECT rtrim(p.mobile_no) AS mobile_no, lower(rtrim(s.name)) AS plan_name, pp.payment_id,
         CAST(CASE WHEN p.amount < s.price THEN s.price - p.amount ELSE 0 END AS DECIMAL(10,2))
           AS remaining_amount,
         row_number() OVER (PARTITION BY rtrim(p.mobile_no), lower(rtrim(s.name))
                            ORDER BY pp.payment_id DESC) AS rn
  FROM process_payment pp
  JOIN payment p ON p.payment_id = pp.payment_id
  JOIN service_plan s ON s.plan_id = pp.plan_id
  WHERE s.name IS NOT NULL AND p.mobile_no IS NOT NULL)
SELECT r.mobile_no, r.plan_name, c.remaining_amount
FROM req r LEFT JOIN cand c
  ON c.mobile_no = r.mobile_no AND c.plan_name = r.plan_name AND c.rn = 1
"""


def extra_plan_amount(tables: Tables, requests: DataFrame | None = None, *,
                      own_payments: bool = False) -> DataFrame:
    """Per (account, plan name), the overpayment of the latest payment on a plan of that
    name. By default the payment may be anyone's, on a plan the account subscribes to;
    with ``own_payments`` it is the account's own payment on any plan of that name.

    Without ``own_payments`` the candidates are first reduced to the latest payment per
    plan id (a few dozen rows), so subscribers are never paired with every payment."""
    reqs = _asked_plans(requests) if requests is not None else _plan_requests(tables)
    priced = _priced_process_payments(tables).filter(F.col("plan_id").isNotNull())
    extra = _extra(F.col("amount"), F.col("price"))
    names = _plan_names(tables)
    if own_payments:
        best = (priced.filter(F.col("_m").isNotNull()).join(names, "plan_id")
                .groupBy(F.col("_m").alias("mobile_no"), "plan_name")
                .agg(F.max_by(extra, F.col("payment_id")).alias("extra_amount")))
    else:
        per_plan = (priced.groupBy("plan_id")
                    .agg(F.max("payment_id").alias("payment_id"),
                         F.max_by(extra, F.col("payment_id")).alias("extra_amount")))
        subscribed = (tables["subscription"]
                      .select(mobile("mobile_no").alias("mobile_no"), "plan_id").dropDuplicates())
        best = (subscribed.join(names, "plan_id").join(per_plan, "plan_id")
                .groupBy("mobile_no", "plan_name")
                .agg(F.max_by("extra_amount", "payment_id").alias("extra_amount")))
    return (reqs.join(best, ["mobile_no", "plan_name"], "left")
            .select("mobile_no", "plan_name", "extra_amount"))


EXTRA_PLAN_AMOUNT_SQL = f"""
WITH {_SUBSCRIBED_NAMES_CTE},
cand AS (
  SELECT DISTINCT rtrim(sub.mobile_no) AS mobile_no, lower(rtrim(s.name)) AS plan_name,
         pp.payment_id,
         CAST(CASE WHEN p.amount > s.price THEN p.amount - s.price ELSE 0 END AS DECIMAL(10,2))
           AS extra_amount
  FROM process_payment pp
  LEFT JOIN payment p ON p.payment_id = pp.payment_id
  JOIN service_plan s ON s.plan_id = pp.plan_id
  JOIN subscription sub ON sub.plan_id = pp.plan_id
  WHERE s.name IS NOT NULL),
best AS (SELECT *, row_number() OVER (PARTITION BY mobile_no, plan_name
                                      ORDER BY payment_id DESC) AS rn FROM cand)
SELECT r.mobile_no, r.plan_name, b.extra_amount
FROM req r LEFT JOIN best b
  ON b.mobile_no = r.mobile_no AND b.plan_name = r.plan_name AND b.rn = 1
"""

EXTRA_PLAN_AMOUNT_OWN_PAYMENTS_SQL = f"""
WITH {_SUBSCRIBED_NAMES_CTE},
cand AS (
  SELECT rtrim(p.mobile_no) AS mobile_no, lower(rtrim(s.name)) AS plan_name,
         CAST(CASE WHEN p.amount > s.price THEN p.amount - s.price ELSE 0 END AS DECIMAL(10,2))
           AS extra_amount,
         row_number() OVER (PARTITION BY rtrim(p.mobile_no), lower(rtrim(s.name))
                            ORDER BY pp.payment_id DESC) AS rn
  FROM process_payment pp
  JOIN payment p ON p.payment_id = pp.payment_id
  JOIN service_plan s ON s.plan_id = pp.plan_id
  WHERE s.name IS NOT NULL AND p.mobile_no IS NOT NULL)
SELECT r.mobile_no, r.plan_name, c.extra_amount
FROM req r LEFT JOIN cand c
  ON c.mobile_no = r.mobile_no AND c.plan_name = r.plan_name AND c.rn = 1
"""


def extra_plan_amount_own_payments(tables: Tables, requests: DataFrame | None = None) -> DataFrame:
    return extra_plan_amount(tables, requests, own_payments=True)


# ---------------------------------------------------------------- wallets and vouchers

def wallet_average_transfer(tables: Tables, requests: DataFrame | None = None, *,
                            from_date: dt.date = params.FROM_DATE,
                            to_date: dt.date = params.TO_DATE) -> DataFrame:
    """Per wallet, the mean amount it sent between the two dates (inclusive), rounded
    half away from zero to cents; null when it sent nothing with an amount.

    Computed exactly in whole cents: with the sum c and count n, the mean is
    (2|c| + n) div 2n with the sign of c, so no decimal division rounds first. When
    ``requests`` carries ``from_date`` and ``to_date``, each distinct request (wallet_id,
    from_date, to_date) gets one row for its own range."""
    if requests is not None and "from_date" in requests.columns:
        return _average_transfer_per_request(tables, requests)
    sent = (tables["transfer_money"]
            .filter(F.col("transfer_date").between(date_literal(from_date),
                                                   date_literal(to_date)))
            .groupBy(F.col("wallet_id1").alias("wallet_id"))
            .agg((F.sum("amount") * 100).cast("bigint").alias("_c"),
                 F.count("amount").alias("_n")))
    wallets = (tables["wallet"].select("wallet_id") if requests is None
               else requests.select("wallet_id").dropDuplicates())
    return (wallets.join(sent, "wallet_id", "left")
            .select("wallet_id", _mean_in_cents().alias("average_transfer")))


def _mean_in_cents() -> Column:
    """Exact mean of ``_c`` cents over ``_n`` values, half away from zero, as money."""
    sign = F.when(F.col("_c") < 0, F.lit(-1)).otherwise(F.lit(1))
    mean_cents = sign * F.expr("(2 * abs(_c) + _n) div (2 * _n)")
    return F.when(F.col("_n") > 0,
                  (mean_cents.cast("decimal(20,0)") / 100).cast("decimal(10,2)"))


def _average_transfer_per_request(tables: Tables, requests: DataFrame) -> DataFrame:
    """Transfers are summed per sending wallet and day first, then meet the requests."""
    daily = (tables["transfer_money"].filter(F.col("transfer_date").isNotNull())
             .groupBy(F.col("wallet_id1").alias("wallet_id"), "transfer_date")
             .agg(F.sum("amount").alias("_s"), F.count("amount").alias("_k")))
    reqs = requests.select("wallet_id", "from_date", "to_date").dropDuplicates()
    cond = ((reqs["wallet_id"] == daily["wallet_id"])
            & daily["transfer_date"].between(reqs["from_date"], reqs["to_date"]))
    sums = (reqs.join(daily, cond)
            .groupBy(reqs["wallet_id"], reqs["from_date"], reqs["to_date"])
            .agg((F.sum("_s") * 100).cast("bigint").alias("_c"), F.sum("_k").alias("_n")))
    return (reqs.join(sums, ["wallet_id", "from_date", "to_date"], "left")
            .select("wallet_id", "from_date", "to_date",
                    _mean_in_cents().alias("average_transfer")))


WALLET_AVERAGE_TRANSFER_SQL = f"""
WITH t AS (
  SELECT wallet_id1 AS wallet_id, CAST(round(sum(amount) * 100) AS HUGEINT) AS s,
         count(amount) AS n
  FROM transfer_money
  WHERE transfer_date BETWEEN DATE '{params.FROM_DATE}' AND DATE '{params.TO_DATE}'
  GROUP BY wallet_id1)
SELECT w.wallet_id,
       CAST(CASE WHEN t.n > 0
                 THEN sign(t.s) * ((2 * abs(t.s) + t.n) // (2 * t.n)) / 100.0 END
            AS DECIMAL(10,2)) AS average_transfer
FROM wallet w LEFT JOIN t ON t.wallet_id = w.wallet_id
"""


def mobile_has_wallet(tables: Tables, requests: DataFrame | None = None) -> DataFrame:
    """Per account, whether any wallet (whoever owns it) carries its mobile number."""
    carried = (tables["wallet"].filter(F.col("mobile_no").isNotNull())
               .select(mobile("mobile_no").alias("_m")).dropDuplicates()
               .withColumn("_hit", F.lit(True)))
    return (asked_numbers(tables, requests).join(carried, "_m", "left")
            .select("mobile_no", F.coalesce("_hit", F.lit(False)).alias("has_wallet")))


MOBILE_HAS_WALLET_SQL = """
SELECT a.mobile_no,
       EXISTS (SELECT 1 FROM wallet w WHERE rtrim(w.mobile_no) = rtrim(a.mobile_no)) AS has_wallet
FROM customer_account a
"""


def customer_cashback(tables: Tables, requests: DataFrame | None = None) -> DataFrame:
    """Per profile, every cashback credited to any of its wallets, with wallet details."""
    profiles = tables["customer_profile"].select("national_id")
    if requests is not None:
        profiles = profiles.join(requests.select("national_id").dropDuplicates(), "national_id",
                                 "left_semi")
    wallets = tables["wallet"].select(
        "wallet_id", "current_balance", "currency", "last_modified_date", "national_id",
        F.col("mobile_no").alias("wallet_mobile_no"))
    cash = tables["cashback"].select("cashback_id", "benefit_id", "amount", "credit_date",
                                     "wallet_id")
    return (cash.join(wallets.join(profiles, "national_id"), "wallet_id")
            .select("national_id", "cashback_id", "benefit_id", "amount", "credit_date",
                    "wallet_id", "current_balance", "currency", "last_modified_date",
                    "wallet_mobile_no"))


CUSTOMER_CASHBACK_SQL = """
SELECT p.national_id, c.cashback_id, c.benefit_id, c.amount, c.credit_date, w.wallet_id,
       w.current_balance, w.currency, w.last_modified_date, w.mobile_no AS wallet_mobile_no
FROM customer_profile p
JOIN wallet w ON w.national_id = p.national_id
JOIN cashback c ON c.wallet_id = w.wallet_id
"""


def highest_voucher(tables: Tables, requests: DataFrame | None = None) -> DataFrame:
    """Per account, the id of its most valuable voucher (redeemed or expired included);
    null values rank lowest and ties go to the lowest id. An aggregate, not a window, so
    it combines map-side however many vouchers one line holds."""
    order = F.struct(F.col("value").isNotNull(), F.col("value"), -F.col("voucher_id"))
    best = (tables["voucher"].filter(F.col("mobile_no").isNotNull())
            .groupBy(mobile("mobile_no").alias("_m"))
            .agg(F.max_by("voucher_id", order).alias("voucher_id")))
    return asked_numbers(tables, requests).join(best, "_m", "left").select("mobile_no", "voucher_id")


HIGHEST_VOUCHER_SQL = """
SELECT a.mobile_no,
       (SELECT v.voucher_id FROM voucher v WHERE rtrim(v.mobile_no) = rtrim(a.mobile_no)
        ORDER BY v.value DESC NULLS LAST, v.voucher_id ASC LIMIT 1) AS voucher_id
FROM customer_account a
"""


def wallet_plan_cashback(tables: Tables, requests: DataFrame | None = None) -> DataFrame:
    """Cashback credited to each wallet from benefits each plan provides; a benefit
    provided by two plans counts for both. Each requested pair of wallet_id and plan_id
    has a row, with a null amount if there was no such cashback."""
    links = tables["plan_provides_benefits"].select("benefit_id", "plan_id").dropDuplicates()
    cash = (tables["cashback"].filter(F.col("wallet_id").isNotNull())
            .groupBy("wallet_id", "benefit_id").agg(F.sum("amount").alias("amount")))
    out = (cash.join(links, "benefit_id")
           .filter(F.col("plan_id").isNotNull())
           .groupBy("wallet_id", "plan_id")
           .agg(F.sum("amount").alias("cashback_amount")))
    if requests is None:
        return out
    wanted = requests.select("wallet_id", "plan_id").dropDuplicates()
    return wanted.join(out, ["wallet_id", "plan_id"], "left")


WALLET_PLAN_CASHBACK_SQL = """
SELECT c.wallet_id, l.plan_id, CAST(sum(c.amount) AS BIGINT) AS cashback_amount
FROM cashback c JOIN (SELECT DISTINCT benefit_id, plan_id FROM plan_provides_benefits) l
  ON l.benefit_id = c.benefit_id
WHERE c.wallet_id IS NOT NULL AND l.plan_id IS NOT NULL
GROUP BY c.wallet_id, l.plan_id
"""


def account_sms_offers(tables: Tables, requests: DataFrame | None = None) -> DataFrame:
    """Per account, its exclusive offers with SMS, whatever the benefit's status."""
    benefits = tables["benefits"].select("benefit_id", mobile("mobile_no").alias("_m"))
    offers = (tables["exclusive_offer"].filter(F.col("sms_offered") > 0)
              .select("benefit_id", "offer_id", "sms_offered"))
    return (offers.join(benefits, "benefit_id").join(accounts(tables, requests), "_m")
            .select("mobile_no", "offer_id", "sms_offered"))


ACCOUNT_SMS_OFFERS_SQL = """
SELECT a.mobile_no, o.offer_id, o.sms_offered
FROM exclusive_offer o
JOIN benefits b ON b.benefit_id = o.benefit_id
JOIN customer_account a ON rtrim(a.mobile_no) = rtrim(b.mobile_no)
WHERE o.sms_offered > 0
"""


def unresolved_ticket_count(tables: Tables, requests: DataFrame | None = None) -> DataFrame:
    """Per profile, support tickets across its accounts whose status is known and not
    Resolved (any spelling)."""
    profiles = (tables["customer_profile"].select("national_id") if requests is None
                else requests.select("national_id").dropDuplicates())
    open_per_line = (tables["technical_support_ticket"]
                     .filter(F.col("status").isNotNull() & ~enum_is("status", "Resolved"))
                     .groupBy(mobile("mobile_no").alias("_m"))
                     .agg(F.count(F.lit(1)).alias("n")))
    per_profile = (tables["customer_account"]
                   .select(mobile("mobile_no").alias("_m"), "national_id")
                   .filter(F.col("national_id").isNotNull())
                   .join(open_per_line, "_m")
                   .groupBy("national_id").agg(F.sum("n").alias("n")))
    return (profiles.join(per_profile, "national_id", "left")
            .select("national_id",
                    F.coalesce("n", F.lit(0).cast("bigint")).alias("unresolved_tickets")))


UNRESOLVED_TICKET_COUNT_SQL = """
SELECT p.national_id, CAST(count(t.ticket_id) AS BIGINT) AS unresolved_tickets
FROM customer_profile p
LEFT JOIN customer_account a ON a.national_id = p.national_id
LEFT JOIN technical_support_ticket t ON rtrim(t.mobile_no) = rtrim(a.mobile_no)
 AND t.status IS NOT NULL AND lower(trim(t.status)) <> 'resolved'
GROUP BY p.national_id
"""


def credential_matches(tables: Tables, requests: DataFrame) -> DataFrame:
    """Reconcile (request_seq, mobile_no, password) rows against stored passwords: true
    exactly when the account exists and the password is identical. Passwords are never
    output."""
    stored = tables["customer_account"].select(mobile("mobile_no").alias("_m"), "pass")
    reqs = requests.select("request_seq", "mobile_no", "password",
                           mobile("mobile_no").alias("_m"))
    return (reqs.join(stored, "_m", "left")
            .select("request_seq", "mobile_no",
                    F.coalesce(F.col("pass") == F.col("password"), F.lit(False))
                    .alias("matches")))


# ---------------------------------------------------------------- revenue and activity

def plan_revenue_by_month(tables: Tables, *, from_month: dt.date = params.FROM_MONTH,
                          to_month: dt.date = params.TO_MONTH) -> DataFrame:
    """Successful payments per calendar month and plan: how many and how much. Payments
    linked to no plan form the null plan; payments with a null amount count but add
    nothing. Payments are summed per (month, plan id) before any join."""
    first = date_literal(from_month.replace(day=1))
    last = date_literal(to_month.replace(day=1))
    month = F.trunc("date_of_payment", "month")
    pays = (_successful_payments(tables)
            .filter((F.col("date_of_payment") >= first)
                    & (F.col("date_of_payment") < F.add_months(last, 1)))
            .select("payment_id", "amount", month.alias("month")))
    links = tables["process_payment"].select("payment_id", "plan_id")
    return (pays.join(links, "payment_id", "left")
            .groupBy("month", "plan_id")
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("revenue"))
            .select("month", "plan_id", "payments", "revenue"))


PLAN_REVENUE_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', p.date_of_payment) AS DATE) AS month, pp.plan_id,
       CAST(count(*) AS BIGINT) AS payments, CAST(sum(p.amount) AS DECIMAL(20,1)) AS revenue
FROM payment p LEFT JOIN process_payment pp ON pp.payment_id = p.payment_id
WHERE lower(trim(p.status)) = 'successful'
  AND p.date_of_payment >= DATE '{params.FROM_MONTH.replace(day=1)}'
  AND p.date_of_payment < DATE '{params.TO_MONTH.replace(day=1)}' + INTERVAL 1 MONTH
GROUP BY 1, 2
"""


def dormant_lines(tables: Tables, requests: DataFrame | None = None, *,
                  since: dt.date = params.FROM_DATE) -> DataFrame:
    """Accounts with no usage period starting and no payment made on or after ``since``,
    with their balance and the dates of their last usage and last payment (null when
    there is none at all). Usage and payments are reduced to one row per line first."""
    day = date_literal(since)
    last_use = (tables["plan_usage"].groupBy(mobile("mobile_no").alias("_m"))
                .agg(F.max("start_date").alias("last_usage_date")))
    last_pay = (tables["payment"].filter(F.col("date_of_payment").isNotNull())
                .groupBy(mobile("mobile_no").alias("_m"))
                .agg(F.max("date_of_payment").alias("last_payment_date")))
    quiet = ((F.col("last_usage_date").isNull() | (F.col("last_usage_date") < day))
             & (F.col("last_payment_date").isNull() | (F.col("last_payment_date") < day)))
    return (accounts(tables, requests, "balance")
            .join(last_use, "_m", "left").join(last_pay, "_m", "left")
            .filter(quiet)
            .select("mobile_no", "balance", "last_usage_date", "last_payment_date"))


DORMANT_LINES_SQL = f"""
WITH u AS (SELECT rtrim(mobile_no) AS m, max(start_date) AS last_usage_date
           FROM plan_usage GROUP BY 1),
p AS (SELECT rtrim(mobile_no) AS m, max(date_of_payment) AS last_payment_date
      FROM payment WHERE date_of_payment IS NOT NULL GROUP BY 1)
SELECT a.mobile_no, a.balance, u.last_usage_date, p.last_payment_date
FROM customer_account a
LEFT JOIN u ON u.m = rtrim(a.mobile_no)
LEFT JOIN p ON p.m = rtrim(a.mobile_no)
WHERE (u.last_usage_date IS NULL OR u.last_usage_date < DATE '{params.FROM_DATE}')
  AND (p.last_payment_date IS NULL OR p.last_payment_date < DATE '{params.FROM_DATE}')
"""


def wallet_transfer_summary(tables: Tables, requests: DataFrame | None = None, *,
                            from_date: dt.date = params.FROM_DATE,
                            to_date: dt.date = params.TO_DATE) -> DataFrame:
    """Per wallet, transfers between the two dates (inclusive): how many it sent and
    received and for how much, with transfers to itself counted apart. Each transfer is
    split into a sending and a receiving row and summed per wallet, so a wallet at the
    centre of many transfers is combined map-side."""
    t = tables["transfer_money"].filter(
        F.col("transfer_date").between(date_literal(from_date), date_literal(to_date)))
    own = F.col("wallet_id1") == F.col("wallet_id2")
    legs = t.select(F.explode(F.array(
        F.struct(F.col("wallet_id1").alias("wallet_id"), F.lit("sent").alias("kind"),
                 "amount", own.alias("own")),
        F.struct(F.col("wallet_id2").alias("wallet_id"), F.lit("received").alias("kind"),
                 "amount", own.alias("own")))).alias("leg")).select("leg.*")
    legs = legs.filter(~F.col("own") | (F.col("kind") == "sent"))

    def part(kind: str, own_flag: bool):
        cond = (F.col("kind") == kind) & (F.col("own") == own_flag)
        return (F.count_if(cond).alias(f"{kind if not own_flag else 'self'}_count"),
                F.sum(F.when(cond, F.col("amount"))).alias(
                    f"{kind if not own_flag else 'self'}_amount"))

    sums = legs.groupBy("wallet_id").agg(*part("sent", False), *part("received", False),
                                         *part("sent", True))
    wallets = tables["wallet"].select("wallet_id")
    if requests is not None:
        wallets = wallets.join(requests.select("wallet_id").dropDuplicates(), "wallet_id",
                               "left_semi")
    zero = F.lit(0).cast("bigint")
    return (wallets.join(sums, "wallet_id", "left")
            .select("wallet_id",
                    F.coalesce("sent_count", zero).alias("sent_count"), "sent_amount",
                    F.coalesce("received_count", zero).alias("received_count"),
                    "received_amount",
                    F.coalesce("self_count", zero).alias("self_count"), "self_amount"))


WALLET_TRANSFER_SUMMARY_SQL = f"""
WITH t AS (SELECT * FROM transfer_money
           WHERE transfer_date BETWEEN DATE '{params.FROM_DATE}' AND DATE '{params.TO_DATE}')
SELECT w.wallet_id,
  (SELECT CAST(count(*) AS BIGINT) FROM t WHERE t.wallet_id1 = w.wallet_id
     AND t.wallet_id2 <> w.wallet_id) AS sent_count,
  (SELECT CAST(sum(amount) AS DECIMAL(20,2)) FROM t WHERE t.wallet_id1 = w.wallet_id
     AND t.wallet_id2 <> w.wallet_id) AS sent_amount,
  (SELECT CAST(count(*) AS BIGINT) FROM t WHERE t.wallet_id2 = w.wallet_id
     AND t.wallet_id1 <> w.wallet_id) AS received_count,
  (SELECT CAST(sum(amount) AS DECIMAL(20,2)) FROM t WHERE t.wallet_id2 = w.wallet_id
     AND t.wallet_id1 <> w.wallet_id) AS received_amount,
  (SELECT CAST(count(*) AS BIGINT) FROM t WHERE t.wallet_id1 = w.wallet_id
     AND t.wallet_id2 = w.wallet_id) AS self_count,
  (SELECT CAST(sum(amount) AS DECIMAL(20,2)) FROM t WHERE t.wallet_id1 = w.wallet_id
     AND t.wallet_id2 = w.wallet_id) AS self_amount
FROM wallet w
"""


def voucher_redemption_by_shop(tables: Tables, *, from_month: dt.date = params.FROM_MONTH,
                               to_month: dt.date = params.TO_MONTH) -> DataFrame:
    """Per shop and calendar month of redemption: vouchers redeemed, their total value
    and points (nulls skipped), and how many were redeemed after their expiry date.
    Vouchers with no shop form the null shop. Summed per (shop, month) in one pass."""
    first = date_literal(from_month.replace(day=1))
    last = date_literal(to_month.replace(day=1))
    redeemed = tables["voucher"].filter(
        (F.col("redeem_date") >= first) & (F.col("redeem_date") < F.add_months(last, 1)))
    late = F.col("expiry_date").isNotNull() & (F.col("redeem_date") > F.col("expiry_date"))
    return (redeemed.groupBy("shop_id", F.trunc("redeem_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("vouchers"), F.sum("value").alias("total_value"),
                 F.sum("points").alias("total_points"), F.count_if(late).alias("after_expiry"))
            .select("shop_id", "month", "vouchers", "total_value", "total_points",
                    "after_expiry"))


VOUCHER_REDEMPTION_BY_SHOP_SQL = f"""
SELECT shop_id, CAST(date_trunc('month', redeem_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS vouchers, CAST(sum(value) AS BIGINT) AS total_value,
       CAST(sum(points) AS BIGINT) AS total_points,
       CAST(count(*) FILTER (WHERE expiry_date IS NOT NULL AND redeem_date > expiry_date)
            AS BIGINT) AS after_expiry
FROM voucher
WHERE redeem_date >= DATE '{params.FROM_MONTH.replace(day=1)}'
  AND redeem_date < DATE '{params.TO_MONTH.replace(day=1)}' + INTERVAL 1 MONTH
GROUP BY 1, 2
"""


def plan_churn_by_month(tables: Tables, *, from_month: dt.date = params.FROM_MONTH,
                        to_month: dt.date = params.TO_MONTH) -> DataFrame:
    """Per plan and calendar month of subscription date: subscriptions, how many are on
    hold now, and how many were renewed, that is followed by a successful payment for
    that plan by that line dated on or after the subscription date and at most one
    calendar month later. Payments are reduced to one row per line, plan and day before
    they meet the subscriptions."""
    first = date_literal(from_month.replace(day=1))
    last = date_literal(to_month.replace(day=1))
    subs = (tables["subscription"]
            .filter((F.col("subscription_date") >= first)
                    & (F.col("subscription_date") < F.add_months(last, 1))
                    & F.col("plan_id").isNotNull())
            .select(mobile("mobile_no").alias("_m"), "plan_id", "subscription_date",
                    enum_is("status", "onhold").alias("_hold")).dropDuplicates())
    paid = (_successful_payments(tables)
            .filter(F.col("date_of_payment").isNotNull())
            .select("payment_id", mobile("mobile_no").alias("_m"), "date_of_payment")
            .join(tables["process_payment"].select("payment_id", "plan_id"), "payment_id")
            .select("_m", "plan_id", "date_of_payment").dropDuplicates())
    cond = ((subs["_m"] == paid["_m"]) & (subs["plan_id"] == paid["plan_id"])
            & (paid["date_of_payment"] >= subs["subscription_date"])
            & (paid["date_of_payment"] <= F.add_months(subs["subscription_date"], 1)))
    renewed = subs.join(paid, cond, "left_semi").select("_m", "plan_id", "subscription_date",
                                                        F.lit(True).alias("_renewed"))
    return (subs.join(renewed, ["_m", "plan_id", "subscription_date"], "left")
            .groupBy("plan_id", F.trunc("subscription_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("subscriptions"),
                 F.count_if(F.coalesce("_hold", F.lit(False))).alias("on_hold"),
                 F.count_if(F.coalesce("_renewed", F.lit(False))).alias("renewed"))
            .select("plan_id", "month", "subscriptions", "on_hold", "renewed"))


PLAN_CHURN_BY_MONTH_SQL = f"""
WITH s AS (SELECT DISTINCT rtrim(mobile_no) AS m, plan_id, subscription_date,
                  lower(trim(status)) = 'onhold' AS hold
           FROM subscription
           WHERE subscription_date >= DATE '{params.FROM_MONTH.replace(day=1)}'
             AND subscription_date < DATE '{params.TO_MONTH.replace(day=1)}' + INTERVAL 1 MONTH
             AND plan_id IS NOT NULL),
p AS (SELECT DISTINCT rtrim(p.mobile_no) AS m, pp.plan_id, p.date_of_payment
      FROM payment p JOIN process_payment pp ON pp.payment_id = p.payment_id
      WHERE lower(trim(p.status)) = 'successful' AND p.date_of_payment IS NOT NULL)
SELECT s.plan_id, CAST(date_trunc('month', s.subscription_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS subscriptions,
       CAST(count(*) FILTER (WHERE coalesce(s.hold, false)) AS BIGINT) AS on_hold,
       CAST(count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM p WHERE p.m = s.m AND p.plan_id = s.plan_id
             AND p.date_of_payment >= s.subscription_date
             AND p.date_of_payment <= CAST(s.subscription_date + INTERVAL 1 MONTH AS DATE)))
            AS BIGINT) AS renewed
FROM s GROUP BY 1, 2
"""


def line_lifetime_value(tables: Tables, requests: DataFrame | None = None) -> DataFrame:
    """Per account over its whole life: successful payments (count and amount), cashback
    credited to its owner's wallets (count and amount), and vouchers redeemed (count and
    value). Each fact table is summed per line or per owner before it meets the
    accounts, so no account is paired with its rows one by one."""
    pays = (_successful_payments(tables).groupBy(mobile("mobile_no").alias("_m"))
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("paid")))
    wallet_owner = (tables["wallet"].filter(F.col("national_id").isNotNull())
                    .select("wallet_id", "national_id"))
    cash = (tables["cashback"].filter(F.col("wallet_id").isNotNull())
            .groupBy("wallet_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_a"))
            .join(wallet_owner, "wallet_id")
            .groupBy("national_id").agg(F.sum("_n").alias("cashback_credits"),
                                        F.sum("_a").alias("cashback_amount")))
    vouchers = (tables["voucher"].filter(F.col("redeem_date").isNotNull())
                .groupBy(mobile("mobile_no").alias("_m"))
                .agg(F.count(F.lit(1)).alias("vouchers_redeemed"),
                     F.sum("value").alias("voucher_value")))
    zero = F.lit(0).cast("bigint")
    return (accounts(tables, requests, "national_id")
            .join(pays, "_m", "left").join(vouchers, "_m", "left")
            .join(cash, "national_id", "left")
            .select("mobile_no", F.coalesce("payments", zero).alias("payments"), "paid",
                    F.coalesce("cashback_credits", zero).alias("cashback_credits"),
                    "cashback_amount",
                    F.coalesce("vouchers_redeemed", zero).alias("vouchers_redeemed"),
                    "voucher_value"))


LINE_LIFETIME_VALUE_SQL = """
WITH pays AS (SELECT rtrim(mobile_no) AS m, count(*) AS payments, sum(amount) AS paid
              FROM payment WHERE lower(trim(status)) = 'successful' GROUP BY 1),
cash AS (SELECT w.national_id, count(*) AS n, sum(c.amount) AS a
         FROM cashback c JOIN wallet w ON w.wallet_id = c.wallet_id
         WHERE w.national_id IS NOT NULL GROUP BY 1),
v AS (SELECT rtrim(mobile_no) AS m, count(*) AS n, sum(value) AS val
      FROM voucher WHERE redeem_date IS NOT NULL GROUP BY 1)
SELECT a.mobile_no, CAST(coalesce(pays.payments, 0) AS BIGINT) AS payments,
       CAST(pays.paid AS DECIMAL(20,1)) AS paid,
       CAST(coalesce(cash.n, 0) AS BIGINT) AS cashback_credits,
       CAST(cash.a AS BIGINT) AS cashback_amount,
       CAST(coalesce(v.n, 0) AS BIGINT) AS vouchers_redeemed,
       CAST(v.val AS BIGINT) AS voucher_value
FROM customer_account a
LEFT JOIN pays ON pays.m = rtrim(a.mobile_no)
LEFT JOIN v ON v.m = rtrim(a.mobile_no)
LEFT JOIN cash ON cash.national_id = a.national_id
"""
