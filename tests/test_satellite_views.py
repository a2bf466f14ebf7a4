"""Views and reports over shops, tickets, offers, points and plan benefits, on small
invented tables, against their SQL statements."""

import datetime as dt
from decimal import Decimal as D

from helpers import assert_matches_sql, frame, small_tables
from telcolake.operators import reports

D1 = dt.date(2024, 1, 1)


def _tables(spark):
    # Made-up shops, tickets, offers and vouchers for the test.
    t = dict(small_tables(
        spark,
        customer_profile=[(1, "A", None, None, None, None), (2, "B", None, None, None, None),
                          (3, "C", None, None, None, None)],
        customer_account=[("01000000001", "p", None, None, D1, "active", 0, 1),
                          ("01000000002", "p", None, None, D1, "active", 0, 1),
                          ("01000000003", "p", None, None, D1, "active", 0, 2)],
        benefits=[(50, "b", D1, "expired", "01000000001 "), (51, "b", D1, "active", "01000000003"),
                  (52, "b", D1, "active", None)],
        cashback=[(60, 50, 100, 4, D1), (61, 50, 100, None, D1), (62, 51, None, 2, D1),
                  (63, 52, 101, 7, D1)],
        voucher=[(70, 5, None, 1, "01000000001", 1, D1), (71, 6, None, 1, "01000000001", 1, None),
                 (72, 7, None, 1, "01000000003", 2, D1), (73, 8, None, 1, None, None, D1)],
        payment=[(10, D("1.0"), D1, "cash", "successful", "01000000001")],
    ))
    t["shop"] = frame(spark, "shop", [(1, "one", "food"), (2, "two", None), (3, "three", "x")])
    t["physical_shop"] = frame(spark, "physical_shop", [(1, "street", "9-5"), (3, "road", None)])
    t["e_shop"] = frame(spark, "e_shop", [(1, "https://one.example", 4), (4, "orphan", 1)])
    t["technical_support_ticket"] = frame(spark, "technical_support_ticket", [
        (1, "01000000001", "x", 1, "Open"), (2, "01000000002 ", "x", 1, "RESOLVED "),
        (3, "01000000002", "x", 1, None), (4, "01000000003", "x", 1, "In Progress"),
        (5, "09999999999", "x", 1, "Open")])
    t["exclusive_offer"] = frame(spark, "exclusive_offer", [(80, 50, 1, 10, 1), (81, 51, 1, 0, 1),
                                                            (82, 52, 1, 5, 1)])
    t["plan_provides_benefits"] = frame(spark, "plan_provides_benefits",
                                        [(50, 1), (50, 2), (51, 1), (52, 2), (52, 2)])
    return t


def _check(spark, fn, sql):
    t = _tables(spark)
    extra = {name: df for name, df in t.items()}
    assert_matches_sql(fn(t), None, sql, extra)


def test_offers_and_plan_cashback(spark):
    _check(spark, reports.account_sms_offers, reports.ACCOUNT_SMS_OFFERS_SQL)
    _check(spark, reports.wallet_plan_cashback, reports.WALLET_PLAN_CASHBACK_SQL)
