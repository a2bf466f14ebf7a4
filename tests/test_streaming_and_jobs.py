"""Streams stopped and restarted part way, and the jobs that write and publish."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from helpers import assert_matches_sql, data_dir, rows_of
from telcolake.operators import integrity, postings
from telcolake.plans import cascades_run, integrity_run, postings_run
from telcolake.sources.tables import load_tables, table_path
from telcolake.streaming import topups, usage_totals

AS_OF = dt.datetime(2024, 6, 15, 12, 0)


def _split_in_file_order(df, parts):
    """Row ranges of a single-file table, in file order."""
    pos = df.coalesce(1).withColumn("_pos", F.monotonically_increasing_id())
    n = pos.count()
    step = -(-n // parts)
    return [pos.filter((F.col("_pos") >= i * step) & (F.col("_pos") < (i + 1) * step))
            .drop("_pos") for i in range(parts)]


def test_usage_totals_survive_restart(spark, tmp_path):
    root = data_dir("sf0.001")
    usage = load_tables(spark, root)["plan_usage"]
    chunks = _split_in_file_order(usage, 4)
    src, out, ckpt = str(tmp_path / "feed"), str(tmp_path / "totals"), str(tmp_path / "ckpt")
    for chunk in chunks[:2]:
        chunk.coalesce(1).write.mode("append").parquet(src)
    usage_totals.start_usage_totals(spark, src, out, ckpt, files_per_batch=1).awaitTermination()
    for chunk in chunks[2:]:
        chunk.coalesce(1).write.mode("append").parquet(src)
    # Restart on the same checkpoint: only the new files are read.
    usage_totals.start_usage_totals(spark, src, out, ckpt, files_per_batch=1).awaitTermination()
    assert spark.read.parquet(out).select("batch_id").distinct().count() == 4
    assert_matches_sql(usage_totals.read_usage_totals(spark, out), root,
                       usage_totals.STREAM_USAGE_TOTALS_SQL)


def test_usage_totals_of_a_table_in_one_or_several_files(spark, tmp_path):
    root = data_dir("sf0.001")
    folder = str(tmp_path / "copy")
    load_tables(spark, root)["plan_usage"].repartition(3).write.parquet(table_path(folder, "plan_usage"))
    for i, source in enumerate((root, folder)):
        out = str(tmp_path / f"totals-{i}")
        usage_totals.start_usage_totals(spark, table_path(source, "plan_usage"), out,
                                        str(tmp_path / f"ckpt-{i}")).awaitTermination()
        assert_matches_sql(usage_totals.read_usage_totals(spark, out), root,
                           usage_totals.STREAM_USAGE_TOTALS_SQL)


def test_topup_stream_equals_one_batch_in_any_order(spark, tmp_path):
    root = data_dir("sf0.001")
    t = load_tables(spark, root)
    reqs = t["payment"].select(F.col("payment_id").alias("request_seq"), "mobile_no", "amount",
                               "payment_method").orderBy("request_seq")
    src, log, ckpt = str(tmp_path / "reqs"), str(tmp_path / "log"), str(tmp_path / "ckpt")
    last, middle, first = _split_in_file_order(reqs.coalesce(1), 3)[::-1]
    last.coalesce(1).write.mode("append").parquet(src)
    topups.start_topup_stream(spark, t, src, log, ckpt, files_per_batch=1).awaitTermination()
    # The first micro-batch is replayed by hand, as after a failure before its commit.
    topups.log_topups(t, spark.read.parquet(src), log)
    # The rest comes out of order, odd numbers of one part with even ones of the other.
    odd = F.col("request_seq") % 2 == 1
    for part in (first.filter(odd).unionByName(middle.filter(~odd)),
                 first.filter(~odd).unionByName(middle.filter(odd))):
        part.coalesce(1).write.mode("append").parquet(src)
    topups.start_topup_stream(spark, t, src, log, ckpt, files_per_batch=1).awaitTermination()
    batch = postings.post_balance_payments(t, reqs, as_of=AS_OF)
    stream = topups.posted_topups(spark, t, log, as_of=AS_OF)
    assert rows_of(stream.outcomes) == rows_of(batch.outcomes)
    for name in ("customer_account", "payment"):
        assert rows_of(stream.tables[name]) == rows_of(batch.tables[name])

    out = str(tmp_path / "next")
    assert postings_run.run_streamed_topups(spark, root, log, out, as_of=AS_OF)
    assert not postings_run.run_streamed_topups(spark, root, log, out, as_of=AS_OF)
    written = postings_run.read_published(spark, out)
    for name in ("customer_account", "payment"):
        assert rows_of(written[name]) == rows_of(batch.tables[name])
    assert rows_of(written["outcomes"]) == rows_of(batch.outcomes)
    refused = batch.outcomes.filter("outcome != 'accepted'").select("request_seq", "outcome")
    assert refused.count() > 0
    assert rows_of(written["rejects"]) == rows_of(refused)


def test_publishing_after_a_stop_and_with_two_attempts(spark, tmp_path):
    out = str(tmp_path / "next")
    # A stop while a manifest was written leaves only its unfinished files.
    (tmp_path / "next" / "_published" / "attempt=stopped" / "_temporary").mkdir(parents=True)

    def build(folder):
        spark.range(3).write.parquet(table_path(folder, "numbers"))
        return {"numbers": [table_path(folder, "numbers")]}

    def build_while_another_publishes(folder):
        assert postings_run.publish(spark, out, build)
        return build(folder)

    assert postings_run.published_layout(spark, out) is None
    assert not postings_run.publish(spark, out, build_while_another_publishes)
    assert postings_run.read_published(spark, out)["numbers"].count() == 3
    assert not postings_run.publish(spark, out, build)


def test_daily_run_publishes_once(spark, tmp_path):
    root = data_dir("sf0.001")
    t = load_tables(spark, root)
    requests_root = str(tmp_path / "requests")
    t["payment"].select(F.col("payment_id").alias("request_seq"), "mobile_no", "amount",
                        "payment_method").write.parquet(table_path(requests_root, "topups"))
    (t["voucher"].select(F.col("voucher_id").alias("request_seq"), "mobile_no", "voucher_id")
     .write.parquet(table_path(requests_root, "redemptions")))
    out = str(tmp_path / "next")
    assert postings_run.run_daily_postings(spark, root, requests_root, out, as_of=AS_OF)
    assert not postings_run.run_daily_postings(spark, root, requests_root, out, as_of=AS_OF)
    published = postings_run.read_published(spark, out)
    n_pay = t["payment"].count()
    accepted = (published["outcomes"].filter("batch = 'topups' AND outcome = 'accepted'")
                .count())
    assert published["payment"].count() == n_pay + accepted
    assert integrity.audit_primary_keys(published, ("payment",)).count() == 0
    rejects = published["rejects"]
    assert rejects.count() == n_pay - accepted
    assert set(r["reason"] for r in rejects.collect()) <= {"bad_payment_method",
                                                           "unknown_account"}
    # Only new rows are stored for payments; untouched tables keep their files.
    layout = postings_run.published_layout(spark, out)
    assert layout["payment"][0] == table_path(root, "payment") and len(layout["payment"]) == 2
    assert layout["plan_usage"] == [table_path(root, "plan_usage")]
    assert layout["customer_account"][0].startswith(out)
    # The next day can start from the published snapshot.
    again = str(tmp_path / "day_after")
    assert postings_run.run_daily_postings(spark, out, requests_root, again, as_of=AS_OF)
    assert len(postings_run.published_layout(spark, again)["payment"]) == 3
    compact = str(tmp_path / "compact")
    assert postings_run.compact_snapshot(spark, again, compact, max_folders=1)
    layout = postings_run.published_layout(spark, compact)
    assert len(layout["payment"]) == 1 and layout["plan_usage"] == [table_path(root, "plan_usage")]
    before = postings_run.read_published(spark, again)
    after = postings_run.read_published(spark, compact)
    assert rows_of(after["payment"]) == rows_of(before["payment"])


@pytest.mark.parametrize("kind", ["plan_payments_per_plan", "cashback_strict", "unexpired_redemptions"])
def test_single_postings_publish_what_the_operator_returns(spark, tmp_path, kind):
    root, out, path = data_dir("sf0.001"), str(tmp_path / "next"), str(tmp_path / "requests")
    t = load_tables(spark, root)
    # Requests made up for the test: every payment and voucher asked for once more.
    requests = (t["payment"].join(t["process_payment"], "payment_id", "left")
                .select(F.col("payment_id").alias("request_seq"), "payment_id", "mobile_no", "amount",
                        "payment_method", "plan_id", F.col("payment_id").alias("voucher_id"),
                        (F.col("payment_id") % 50).alias("benefit_id")))
    requests.write.parquet(path)
    expected = postings_run.POSTINGS[kind](t, requests, as_of=AS_OF)
    stopped = tmp_path / "next" / "attempt=stopped" / "payment.parquet"  # as a stop leaves it
    stopped.mkdir(parents=True)
    assert postings_run.run_posting(spark, kind, root, path, out, as_of=AS_OF)
    assert not postings_run.run_posting(spark, kind, root, path, out, as_of=AS_OF)
    published = postings_run.read_published(spark, out)
    assert rows_of(published["outcomes"]) == rows_of(expected.outcomes)
    for name, table in expected.tables.items():
        assert rows_of(published[name]) == rows_of(table), name
    if kind == "unexpired_redemptions":
        assert "rejects" not in published
    else:
        rejected = expected.outcomes.filter("outcome != 'accepted'").select("request_seq", "outcome")
        assert rows_of(published["rejects"]) == rows_of(rejected)


def test_cascade_jobs_publish_or_report_blockers(spark, tmp_path):
    root = data_dir("sf0.001")
    t = load_tables(spark, root)
    pairs = str(tmp_path / "pairs")
    (t["customer_profile"].select(F.col("national_id").alias("old_national_id"),
                                  (F.col("national_id") + 10**15).alias("new_national_id"))
     .write.parquet(pairs))
    out = str(tmp_path / "renamed")
    assert cascades_run.run_rename_national_ids(spark, root, pairs, out)
    renamed = postings_run.read_published(spark, out)
    assert renamed["wallet"].filter(F.col("national_id") < 10**15).count() == 0
    clash = str(tmp_path / "clash")
    first, second = [r["mobile_no"] for r in t["customer_account"].limit(2).collect()]
    # Both numbers renamed onto the first one: a collision that must block the batch.
    spark.createDataFrame([(first, first), (second, first)],
                          "old_mobile_no string, new_mobile_no string").write.parquet(clash)
    blocked_out = str(tmp_path / "blocked")
    for _ in range(2):  # a blocked batch can be run again
        assert not cascades_run.run_rename_mobile_numbers(spark, root, clash, blocked_out)
    assert postings_run.published_attempt(spark, blocked_out) is None
    assert {r["table_name"] for r in cascades_run.read_changes(spark, blocked_out)
            .collect()} == {"blocked"}
    plans = str(tmp_path / "plans")
    plan = t["service_plan"].agg(F.min("plan_id")).first()[0]
    spark.createDataFrame([(plan,)], "plan_id bigint").write.parquet(plans)
    dropped = str(tmp_path / "dropped")
    assert cascades_run.run_cascade_delete(spark, root, "service_plan", plans, dropped)
    after = postings_run.read_published(spark, dropped)
    for name in ("service_plan", "plan_usage", "subscription", "process_payment"):
        assert after[name].filter(F.col("plan_id") == plan).count() == 0, name
    assert after["payment"].count() == t["payment"].count()


def test_integrity_jobs_write(spark, tmp_path):
    root = data_dir("odd")
    counts = integrity_run.write_conformed(spark, root, str(tmp_path / "typed"),
                                           str(tmp_path / "quarantine"))
    assert rows_of(counts) == rows_of(integrity.conform_counts(load_tables(spark, root)))
    typed = load_tables(spark, str(tmp_path / "typed"))
    assert integrity.audit_primary_keys(typed).count() == 0
    summary = integrity_run.write_integrity_report(spark, root, str(tmp_path / "audit"))
    assert rows_of(summary) == rows_of(integrity.integrity_report(load_tables(spark, root)))
    deduped = integrity_run.write_deduped_usage(spark, root, str(tmp_path / "usage"),
                                                str(tmp_path / "usage_q"))
    again = integrity.dedupe_usage_feed({"plan_usage": deduped})
    assert rows_of(again) == rows_of(deduped)


def test_daily_run_refuses_a_batch_it_cannot_read(spark, tmp_path):
    # An unfinished write, as a stopped job leaves it.
    (tmp_path / "requests" / f"{postings_run.DAY_ORDER[0]}.parquet" / "_temporary").mkdir(parents=True)
    with pytest.raises(AnalysisException):
        postings_run.run_daily_postings(spark, data_dir("odd"), str(tmp_path / "requests"),
                                        str(tmp_path / "out"), as_of=AS_OF)
    assert not (tmp_path / "out").exists()
