"""Batch postings: a snapshot and a batch of requests in, the next snapshot out.

Each posting is a pure function of (tables, requests, as_of), so rerunning it gives
the same tables and no request can be applied twice. Requests carry a unique
``request_seq``; the result equals applying the accepted requests one at a time in
that order. To get there without a row-by-row loop, every effect on an existing row is
first reduced to one delta per key (a sum per account or wallet, with a null anywhere
making the sum null, as repeated addition would) and then joined once. New rows get
ids after the highest id ever issued, in ``request_seq`` order
(``telcolake.functions.ids``).

A request that breaks a rule is rejected whole, with the first reason that applies.

Several tables follow from the same checked and numbered requests. A job that writes them
passes ``keep``, which stores those requests, so that each check and join runs once.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telcolake import params
from telcolake.functions.columns import as_of_date, canonical_enum, enum_in, enum_is, key_text, mobile
from telcolake.functions.ids import rank_in_batch, with_next_id
from telcolake.schema import MONEY1, MONEY2, PAYMENT_METHODS, SCHEMAS
from telcolake.sources.tables import Tables
from telcolake.sources.work import Keep, not_kept

ACCEPTED = "accepted"
CASHBACK_RATE = Decimal("0.1")


@dataclass(frozen=True)
class Posting:
    """The changed tables of a posting and one outcome row per request. ``appended``
    holds, for a table that only gained rows, just the new rows, so a job can store
    them beside the existing files instead of rewriting the table."""

    tables: dict[str, DataFrame]
    outcomes: DataFrame
    appended: dict[str, DataFrame] = field(default_factory=dict)

    def snapshot(self, before: Tables) -> dict[str, DataFrame]:
        """Every table of the next snapshot: changed ones replaced, others as before."""
        out = {name: before[name] for name in before}
        out.update(self.tables)
        return out


def _as_declared(df: DataFrame, table: str) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in SCHEMAS[table].fields])


def _first_reason(*checks: tuple[Column, str]) -> Column:
    """The name of the first failing check, or ``accepted``."""
    out = F.lit(ACCEPTED)
    for ok, reason in reversed(checks):
        out = F.when(~ok, F.lit(reason)).otherwise(out)
    return out


def _request_outcomes(checked: DataFrame, accepted: DataFrame, *ids: str) -> DataFrame:
    """One row per checked request: the accepted ones with the ``ids`` they got, the others
    with nulls. The two are put together without a join."""
    rejected = checked.filter(F.col("outcome") != ACCEPTED).select("request_seq", "outcome")
    return (accepted.select("request_seq", "outcome", *ids)
            .unionByName(rejected, allowMissingColumns=True))


def _method_ok() -> Column:
    return F.col("payment_method").isNull() | enum_in("payment_method", PAYMENT_METHODS)


def _with_account_check(requests: DataFrame, tables: Tables) -> DataFrame:
    """Requests with ``_m`` (trimmed number) and ``_account`` (a null number passes)."""
    known = tables["customer_account"].select(mobile("mobile_no").alias("_m"),
                                              F.lit(True).alias("_known"))
    return (requests.withColumn("_m", mobile("mobile_no"))
            .join(known, "_m", "left")
            .withColumn("_account", F.col("_m").isNull() | F.col("_known").isNotNull())
            .drop("_known"))


def _sum_or_null(c: str) -> Column:
    """Sum as repeated addition would give it: null when any term is null."""
    return F.when(F.count(F.lit(1)) == F.count(c), F.sum(c))


def _apply_delta(table: DataFrame, key: Column, deltas: DataFrame, column: str,
                 dtype) -> DataFrame:
    """Add ``deltas`` (``_key``, ``_delta``) to ``column`` of the matching rows of
    ``table``; other rows are untouched. A null delta makes the column null."""
    joined = table.withColumn("_key", key).join(deltas.withColumn("_hit", F.lit(True)),
                                                "_key", "left")
    new = F.when(F.col("_hit").isNull(), F.col(column)).otherwise(
        (F.col(column) + F.col("_delta")).cast(dtype))
    return joined.withColumn(column, new).drop("_key", "_delta", "_hit").select(*table.columns)


# ---------------------------------------------------------------- top-ups

def topup_payment_rows(accepted: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Payment rows of accepted top-ups (request columns plus ``payment_id``)."""
    return _as_declared(accepted.select(
        "payment_id", F.col("amount").cast(MONEY1).alias("amount"),
        as_of_date(as_of).alias("date_of_payment"),
        canonical_enum("payment_method", PAYMENT_METHODS).alias("payment_method"),
        F.lit("successful").alias("status"), "mobile_no"), "payment")


def raise_balances(accounts: DataFrame, accepted: DataFrame) -> DataFrame:
    """Accounts with each balance raised by the sum of its accepted top-up amounts."""
    deltas = (accepted.select(mobile("mobile_no").alias("_key"), "amount")
              .filter(F.col("_key").isNotNull()).groupBy("_key")
              .agg(_sum_or_null("amount").alias("_delta")))
    return _apply_delta(accounts, mobile("mobile_no"), deltas, "balance", MONEY1)


def check_topups(tables: Tables, requests: DataFrame) -> DataFrame:
    """Top-up requests with their ``outcome``: accepted, ``bad_payment_method`` (a method
    other than cash or credit) or ``unknown_account``. No request affects another's."""
    columns = ["request_seq", "mobile_no", "amount", "payment_method"]
    reason = _first_reason((_method_ok(), "bad_payment_method"),
                           (F.col("_account"), "unknown_account"))
    return (_with_account_check(requests.select(*columns), tables)
            .select(*columns, reason.alias("outcome")))


def post_balance_payments(tables: Tables, requests: DataFrame, *,
                          as_of: dt.datetime = params.AS_OF, keep: Keep = not_kept) -> Posting:
    """Record each top-up as a successful payment dated the day of ``as_of`` and raise
    the account balance by the sum of its accepted amounts.

    Requests: request_seq, mobile_no, amount, payment_method. Rejects are those of
    ``check_topups``."""
    return book_topups(tables, check_topups(tables, requests), as_of=as_of, keep=keep)


def book_topups(tables: Tables, checked: DataFrame, *,
                as_of: dt.datetime = params.AS_OF, keep: Keep = not_kept) -> Posting:
    """Post requests that ``check_topups`` has checked."""
    checked = keep(checked, "checked")
    accepted = keep(with_next_id(rank_in_batch(checked.filter(F.col("outcome") == ACCEPTED)),
                                 tables["payment"], "payment_id"), "accepted")
    account = raise_balances(tables["customer_account"], accepted)
    new_payments = topup_payment_rows(accepted, as_of)
    payment = tables["payment"].unionByName(new_payments)
    return Posting({"payment": payment, "customer_account": account},
                   _request_outcomes(checked, accepted, "payment_id"), {"payment": new_payments})


# ---------------------------------------------------------------- plan payments

def post_plan_payments(tables: Tables, requests: DataFrame, *,
                       as_of: dt.datetime = params.AS_OF, per_plan: bool = False,
                       keep: Keep = not_kept) -> Posting:
    """Record each plan payment, renew the account's subscriptions, open a month of
    usage with zero counters and link the payment to the plan.

    Requests: request_seq, mobile_no, amount, payment_method, plan_id. Every
    subscription of the account becomes active and dated the day of ``as_of``; with
    ``per_plan`` only the one to the paid plan. None is created. Price is ignored.
    Rejects: ``bad_payment_method``, ``unknown_account``, ``unknown_plan``."""
    day = as_of_date(as_of)
    plans = tables["service_plan"].select("plan_id", F.lit(True).alias("_plan_known"))
    columns = ["request_seq", "mobile_no", "amount", "payment_method", "plan_id"]
    checked = (_with_account_check(requests.select(*columns), tables)
        .join(plans, "plan_id", "left")
        .withColumn("outcome", _first_reason(
            (_method_ok(), "bad_payment_method"), (F.col("_account"), "unknown_account"),
            (F.col("plan_id").isNull() | F.col("_plan_known").isNotNull(), "unknown_plan"))))
    checked = keep(checked.select(*columns, "outcome"), "checked")
    ranked = rank_in_batch(checked.filter(F.col("outcome") == ACCEPTED))
    accepted = keep(with_next_id(with_next_id(ranked, tables["payment"], "payment_id"),
                                 tables["plan_usage"], "usage_id"), "accepted")
    new_payments = accepted.select(
        "payment_id", F.col("amount").cast(MONEY1).alias("amount"), day.alias("date_of_payment"),
        canonical_enum("payment_method", PAYMENT_METHODS).alias("payment_method"),
        F.lit("successful").alias("status"), "mobile_no")
    new_usage = accepted.select(
        "usage_id", day.alias("start_date"), F.add_months(day, 1).alias("end_date"),
        F.lit(0).alias("data_consumption"), F.lit(0).alias("minutes_used"),
        F.lit(0).alias("sms_sent"), "mobile_no", "plan_id")
    links = accepted.select("payment_id", "plan_id")

    renew_keys = ["_m", "plan_id"] if per_plan else ["_m"]
    renewed = (accepted.withColumn("_m", mobile("mobile_no")).filter(F.col("_m").isNotNull())
               .select(*renew_keys).dropDuplicates().withColumn("_renew", F.lit(True)))
    subs = tables["subscription"]
    subscription = (subs.withColumn("_m", mobile("mobile_no")).join(renewed, renew_keys, "left")
                    .withColumn("status", F.when(F.col("_renew"), F.lit("active"))
                                .otherwise(F.col("status")))
                    .withColumn("subscription_date", F.when(F.col("_renew"), day)
                                .otherwise(F.col("subscription_date")))
                    .select(*subs.columns))
    outcomes = _request_outcomes(checked, accepted, "payment_id", "usage_id")
    appended = {"payment": _as_declared(new_payments, "payment"),
                "plan_usage": _as_declared(new_usage, "plan_usage"),
                "process_payment": _as_declared(links, "process_payment")}
    changed = {name: tables[name].unionByName(rows) for name, rows in appended.items()}
    return Posting({**changed, "subscription": subscription}, outcomes, appended)


# ---------------------------------------------------------------- cashback

def post_cashback(tables: Tables, requests: DataFrame, *, as_of: dt.datetime = params.AS_OF,
                  strict: bool = False, keep: Keep = not_kept) -> Posting:
    """Credit 10% of the account's payment to its owner's wallet and record a cashback row.

    Requests: request_seq, mobile_no, payment_id, benefit_id. The wallet is the highest
    wallet id of the account's owner. The credit is 0.1 times the amount of the payment
    with that id made by that number, else null; the wallet gets the exact credit, the
    cashback row its integer part. Rejects: ``unknown_benefit``; with ``strict`` also
    ``bad_payment`` (no successful own payment with an amount) and ``no_wallet``."""
    reqs = requests.select("request_seq", "mobile_no", "payment_id", "benefit_id",
                           mobile("mobile_no").alias("_m"))
    benefits = tables["benefits"].select("benefit_id", F.lit(True).alias("_benefit_known"))
    owners = tables["customer_account"].select(mobile("mobile_no").alias("_m"), "national_id")
    wallets = (tables["wallet"].filter(F.col("national_id").isNotNull())
               .groupBy("national_id").agg(F.max("wallet_id").alias("wallet_id")))
    pays = tables["payment"].select(
        "payment_id", mobile("mobile_no").alias("_m"), F.col("amount").alias("_amount"),
        enum_is("status", "successful").alias("_successful"))
    checked = (reqs.join(benefits, "benefit_id", "left")
               .join(owners, "_m", "left")
               .join(wallets, "national_id", "left")
               .join(pays, ["payment_id", "_m"], "left")
               .withColumn("_credit", F.col("_amount") * F.lit(CASHBACK_RATE)))
    rules = [(F.col("_benefit_known").isNotNull(), "unknown_benefit")]
    if strict:
        rules += [(F.coalesce(F.col("_successful"), F.lit(False)) & F.col("_amount").isNotNull(),
                   "bad_payment"),
                  (F.col("wallet_id").isNotNull(), "no_wallet")]
    checked = keep(checked.select("request_seq", "benefit_id", "wallet_id", "_credit",
                                  _first_reason(*rules).alias("outcome")), "checked")
    accepted = with_next_id(rank_in_batch(checked.filter(F.col("outcome") == ACCEPTED)),
                            tables["cashback"], "cashback_id")
    accepted = keep(accepted.withColumn("amount", F.col("_credit").cast("int")), "accepted")
    new_rows = accepted.select("cashback_id", "benefit_id", "wallet_id", "amount",
                               as_of_date(as_of).alias("credit_date"))
    deltas = (accepted.filter(F.col("wallet_id").isNotNull())
              .groupBy(F.col("wallet_id").alias("_key"))
              .agg(_sum_or_null("_credit").alias("_delta")))
    wallet = _apply_delta(tables["wallet"], F.col("wallet_id"), deltas, "current_balance", MONEY2)
    outcomes = _request_outcomes(checked, accepted, "cashback_id", "wallet_id", "amount")
    new_cashback = _as_declared(new_rows, "cashback")
    return Posting({"wallet": wallet, "cashback": tables["cashback"].unionByName(new_cashback)},
                   outcomes, {"cashback": new_cashback})


# ---------------------------------------------------------------- vouchers

def redeem_vouchers(tables: Tables, requests: DataFrame, *, as_of: dt.datetime = params.AS_OF,
                    check_expiry: bool = False, keep: Keep = not_kept) -> Posting:
    """Redeem vouchers for points. A request redeems when the voucher is the requesting
    number's, not yet redeemed, and no earlier request in the batch redeemed it; the
    account's points rise by the voucher's points and the voucher is stamped with the
    day of ``as_of``. With ``check_expiry``, a voucher that expired before that day does
    not redeem. Other requests change nothing. Outcomes: request_seq, redeemed."""
    day = as_of_date(as_of)
    open_vouchers = tables["voucher"].filter(F.col("redeem_date").isNull())
    if check_expiry:
        open_vouchers = open_vouchers.filter(F.col("expiry_date").isNull()
                                             | (F.col("expiry_date") >= day))
    open_vouchers = open_vouchers.select("voucher_id", mobile("mobile_no").alias("_m"), "points")
    reqs = requests.select("request_seq", "voucher_id", mobile("mobile_no").alias("_m"))
    winners = (reqs.join(open_vouchers, ["voucher_id", "_m"])
               .groupBy("voucher_id", "_m")
               .agg(F.min("request_seq").alias("request_seq"), F.first("points").alias("points")))
    winners = keep(winners, "winners")
    deltas = winners.groupBy(F.col("_m").alias("_key")).agg(_sum_or_null("points").alias("_delta"))
    account = _apply_delta(tables["customer_account"], mobile("mobile_no"), deltas, "point", "int")
    stamped = winners.select("voucher_id", F.lit(True).alias("_stamp"))
    vouchers = tables["voucher"]
    voucher = (vouchers.join(stamped, "voucher_id", "left")
               .withColumn("redeem_date", F.when(F.col("_stamp"), day)
                           .otherwise(F.col("redeem_date")))
               .select(*vouchers.columns))
    outcomes = (requests.select("request_seq")
                .join(winners.select("request_seq", F.lit(True).alias("_won")), "request_seq",
                      "left")
                .select("request_seq", F.coalesce("_won", F.lit(False)).alias("redeemed")))
    return Posting({"customer_account": account, "voucher": voucher}, outcomes)


# ---------------------------------------------------------------- points and benefits

def recompute_account_points(tables: Tables, requests: DataFrame, *,
                             keep: Keep = not_kept) -> Posting:
    """Overwrite each requested account's points with the total points earned by its
    payments of any status (``points_group``); an account with no earned points gets
    null. Outcomes: request_seq, mobile_no, point (the new value)."""
    reqs = requests.select("request_seq", "mobile_no", mobile("mobile_no").alias("_m"))
    earned = (tables["points_group"].filter(F.col("payment_id").isNotNull())
              .groupBy("payment_id").agg(F.sum("points_amount").alias("_pts")))
    per_account = (tables["payment"].select("payment_id", mobile("mobile_no").alias("_m"))
                   .join(earned, "payment_id")
                   .groupBy("_m").agg(F.sum("_pts").cast("int").alias("_total")))
    asked = reqs.select("_m").filter(F.col("_m").isNotNull()).dropDuplicates()
    new_points = keep(asked.join(per_account, "_m", "left").withColumn("_asked", F.lit(True)),
                      "new_points")
    accounts = tables["customer_account"]
    account = (accounts.withColumn("_m", mobile("mobile_no")).join(new_points, "_m", "left")
               .withColumn("point", F.when(F.col("_asked"), F.col("_total"))
                           .otherwise(F.col("point")))
               .select(*accounts.columns))
    known = account.select(mobile("mobile_no").alias("_m"), "point")
    outcomes = reqs.join(known, "_m", "left").select("request_seq", "mobile_no", "point")
    return Posting({"customer_account": account}, outcomes)


BENEFIT_CHILDREN = ("points_group", "exclusive_offer", "cashback", "plan_provides_benefits")


def remove_plan_benefits(tables: Tables, requests: DataFrame, *,
                         keep: Keep = not_kept) -> Posting:
    """Delete each requested account's benefits that the requested plan provides, with
    their points, offers, cashback and plan links. Balances are not reversed.

    Requests: mobile_no, plan_id (other columns are ignored; repeats change nothing).
    Outcomes: one row per deleted row, table_name and row_key (its primary key as text)."""
    reqs = (requests.select(mobile("mobile_no").alias("_m"), "plan_id")
            .filter(F.col("_m").isNotNull() & F.col("plan_id").isNotNull()).dropDuplicates())
    provided = tables["plan_provides_benefits"].select("benefit_id", "plan_id")
    doomed = (tables["benefits"].select("benefit_id", mobile("mobile_no").alias("_m"))
              .join(provided, "benefit_id").join(reqs, ["_m", "plan_id"], "left_semi")
              .select("benefit_id").dropDuplicates())
    doomed = keep(doomed, "doomed")
    keys = {"benefits": ["benefit_id"], "points_group": ["point_id"],
            "exclusive_offer": ["offer_id"], "cashback": ["cashback_id", "benefit_id"],
            "plan_provides_benefits": ["benefit_id", "plan_id"]}
    changed, deleted = {}, []
    for name in ("benefits", *BENEFIT_CHILDREN):
        table = tables[name]
        changed[name] = table.join(doomed, "benefit_id", "left_anti").select(*table.columns)
        deleted.append(table.join(doomed, "benefit_id", "left_semi").select(
            F.lit(name).alias("table_name"), key_text(*keys[name]).alias("row_key"))
            .dropDuplicates())
    outcomes = deleted[0]
    for d in deleted[1:]:
        outcomes = outcomes.unionByName(d)
    return Posting(changed, outcomes)
