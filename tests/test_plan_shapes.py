"""Physical plans keep the work distributed, JVM-side and pruned."""

from __future__ import annotations

import pytest

from tillstream.plans import files, offsets, payments, summaries, windows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        payments.sales_by_country,
        payments.country_totals_per_row,
        payments.smallest_payment_per_country,
        payments.dedupe_payments,
        payments.sales_by_customer,
        windows.sliding_window_sales,
        windows.top_country_per_window,
        summaries.latest_published_summary,
        offsets.latest_commits,
    ],
)
def test_no_window_over_a_whole_key(spark, small, query):
    plan = _plan(query(spark, small))
    assert "Window " not in plan and "WindowGroupLimit" not in plan


@pytest.mark.parametrize(
    "query",
    [
        payments.decode_payments,
        payments.sales_by_country,
        payments.payload_status,
        windows.sliding_window_sales,
        files.file_payments_scan,
        files.file_bad_lines,
        summaries.summary_to_console,
    ],
)
def test_no_python_in_the_plan(spark, small, query):
    plan = _plan(query(spark, small) if query is not summaries.summary_to_console else query(spark, small, show=False))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(payments.sales_by_country(spark, small))
    assert "ReadSchema: struct<value:binary>" in plan


def test_totals_pre_aggregate_before_the_shuffle(spark, small):
    plan = _plan(payments.sales_by_country(spark, small))
    assert "partial_sum" in plan and "partial_count" in plan


def test_top_countries_is_a_top_k(spark, small):
    plan = _plan(payments.top_countries(spark, small))
    assert "TakeOrderedAndProject" in plan


def test_row_numbers_read_checkpointed_ranges(spark, small):
    plan = _plan(payments.payment_order_in_country(spark, small))
    assert "ExistingRDD" in plan and "from_json(" not in plan


@pytest.mark.parametrize(
    "query",
    [
        payments.payload_status,
        payments.dedupe_payments,
        payments.redelivered_payments,
        payments.publish_delay,
        payments.country_spellings,
        payments.payload_status_by_hour,
        payments.date_forms_by_partition,
        windows.sliding_window_sales,
    ],
)
def test_each_payload_is_parsed_once(spark, small, query):
    plan = _plan(query(spark, small))
    assert plan.count("from_json(") == 1


def test_each_line_is_split_once(spark, small):
    assert _plan(files.file_bad_lines(spark, small)).count("from_csv(") == 1


def test_drift_parses_each_topic_once(spark, small):
    # One parse of the summary topic and one of the payments topic.
    assert _plan(summaries.summary_drift(spark, small)).count("from_json(") == 2
