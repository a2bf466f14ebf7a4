"""Property: a random batch of top-ups equals its requests applied one at a time."""

from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import rows_of
from test_postings import AS_OF, _sequential, _tables
from telcolake.operators import postings

# Made-up request values: known, padded, unknown, over-long and missing numbers;
# valid, oddly written, invalid and missing methods; amounts including null and zero.
NUMBERS = ["01000000001", "01000000001 ", "01000000003", "01000000009", "010000000011", None]
METHODS = ["cash", " CREDIT", "cheque", None]
AMOUNTS = [D("5.0"), D("0.0"), D("-1.5"), None]

requests = st.lists(
    st.tuples(st.sampled_from(NUMBERS), st.sampled_from(AMOUNTS), st.sampled_from(METHODS)),
    min_size=1, max_size=4)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=requests, seqs=st.permutations(list(range(10, 14))))
def test_topup_batch_equals_sequential(spark, rows, seqs):
    batch = spark.createDataFrame(
        [(seqs[i], m, a, p) for i, (m, a, p) in enumerate(rows)],
        "request_seq bigint, mobile_no string, amount decimal(10,1), payment_method string")
    t = _tables(spark)
    together = postings.post_balance_payments(t, batch, as_of=AS_OF)
    one_by_one, outcomes = _sequential(postings.post_balance_payments, t, batch, as_of=AS_OF)
    for name in ("payment", "customer_account"):
        assert rows_of(together.snapshot(t)[name]) == rows_of(one_by_one[name])
    assert rows_of(together.outcomes) == rows_of(
        spark.createDataFrame(outcomes, together.outcomes.schema))


VOUCHERS = [40, 41, 42, 99]
HOLDERS = ["01000000001", "01000000001 ", "01000000003", None]

redemptions = st.lists(st.tuples(st.sampled_from(HOLDERS), st.sampled_from(VOUCHERS)),
                       min_size=1, max_size=4)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=redemptions, seqs=st.permutations(list(range(20, 24))))
def test_redemption_batch_equals_sequential(spark, rows, seqs):
    batch = spark.createDataFrame([(seqs[i], m, v) for i, (m, v) in enumerate(rows)],
                                  "request_seq bigint, mobile_no string, voucher_id bigint")
    t = _tables(spark)
    together = postings.redeem_vouchers(t, batch, as_of=AS_OF)
    one_by_one, outcomes = _sequential(postings.redeem_vouchers, t, batch, as_of=AS_OF)
    for name in ("customer_account", "voucher"):
        assert rows_of(together.snapshot(t)[name]) == rows_of(one_by_one[name])
    assert rows_of(together.outcomes) == rows_of(
        spark.createDataFrame(outcomes, together.outcomes.schema))
