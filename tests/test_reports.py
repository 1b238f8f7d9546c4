"""Test report parameters, approximate aggregations and dashboard tables."""

from collections import defaultdict
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from swipewatch.operators import dashboard, profiling, quantiles
from swipewatch.plans import data_quality, model_evaluation, reporting, saved_model
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    read_rows,
    run_sql,
    write_rows,
)


def test_date_range_bounds_are_inclusive(spark, tmp_path):
    write_rows(tmp_path, "dim_customer", [{"customer_key": 1, "province_code": "QC"}])
    date_keys = (20190227, 20190228, 20190230, 20190301, 20190302)
    write_rows(
        tmp_path,
        "fact_transaction",
        [{"customer_key": 1, "date_key": key, "is_fraud": 0} for key in date_keys],
    )
    (row,) = reporting.province_summary_between(
        spark, str(tmp_path), [(date(2019, 2, 28), date(2019, 3, 1))]
    ).collect()
    assert (row.total_transactions, row.fraud_loss_cad, row.avg_fraud_score) == (
        2,
        0,
        None,
    )


def test_drill_through_filter_is_applied_and_pushed_down(spark, data_dir):
    filtered_df = reporting.transaction_drill_through(
        spark, data_dir, "is_fraud = 1 and customer_province = 'ON'"
    )
    all_rows = reporting.transaction_drill_through(spark, data_dir).collect()
    assert "EqualTo(is_fraud,1)" in get_physical_plan(
        filtered_df
    ) and "EqualTo(province_code,ON)" in get_physical_plan(filtered_df)
    assert_same_rows(
        filtered_df.collect(),
        [row for row in all_rows if row.is_fraud and row.customer_province == "ON"],
    )


def test_column_audit_samples_row_with_lowest_id(spark, tmp_path):
    rows = [
        {"transaction_id": 9, "gender": "F", "category": "nan"},
        {"transaction_id": -2, "category": " a "},
    ]
    audit = data_quality.column_audit(
        spark, write_rows(tmp_path, "feature_transactions", rows)
    ).collect()
    by_name = {row.column_name: tuple(row)[1:] for row in audit}
    assert len(by_name) == 30
    assert by_name["transaction_id"] == ("bigint", 0, "-2")
    assert by_name["category"] == ("string", 0, " a ")
    assert by_name["gender"] == ("string", 1, None)
    assert by_name["trans_date_trans_time"] == ("timestamp_ntz", 2, None)


def test_exploration_writes_detail_reports(spark, tiny_dir, out_dir):
    data_quality.explore_raw_transactions(spark, tiny_dir, out_dir)
    raw = read_rows(tiny_dir, "raw_transactions")

    def read_report_column(name, column):
        rows = spark.read.csv(
            f"{out_dir}/exploration/{name}.csv", header=True, multiLine=True, escape='"'
        ).collect()
        return [int(row[column]) for row in rows]

    assert (
        read_report_column("preview", "src_row")
        == sorted(row["src_row"] for row in raw)[:5]
    )
    assert read_report_column("columns", "null_count") == [
        sum(row[name] is None for row in raw) for name in raw[0]
    ]
    assert sum(read_report_column("categories", "row_count")) == sum(
        row["category"] is not None for row in raw
    )
    assert read_report_column("amounts", "value_count") == [
        sum(row["amt"] is not None for row in raw)
    ]


def test_approximate_cutoffs_are_within_rank_error_tolerance(spark, awkward_dir):
    rows = read_rows(awkward_dir, "localised_transactions")
    expected = {
        "amount_q1": ("amount_cad", 0.25),
        "amount_q3": ("amount_cad", 0.75),
        "distance_p99": ("dist_km", 0.99),
    }
    for cutoff, count, estimate in data_quality.approx_score_cutoffs(
        spark, awkward_dir
    ).collect():
        column, probability = expected.pop(cutoff)
        values = np.array([row[column] for row in rows if row[column] is not None])
        assert count == len(values)
        assert (values < estimate).sum() <= (probability + 0.001) * count + 1
        assert (values <= estimate).sum() >= (probability - 0.001) * count - 1
    assert not expected


def test_approximate_quantile_is_accurate_beyond_sketch_size_and_null_without_values(
    spark,
):
    df = spark.range(500_000).selectExpr(
        "double(id * 7919 % 500000) as spread", "double(null) as blank"
    )
    uniform, all_null = quantiles.estimate_quantiles(
        df, {"a": ("spread", 0.99), "b": ("blank", 0.5)}
    ).collect()
    assert uniform.estimate == pytest.approx(495_000, abs=500)
    assert (all_null.value_count, all_null.estimate) == (0, None)


def test_distinct_counts_are_exact_at_low_cardinality(spark, awkward_dir):
    rows_by_period = defaultdict(list)
    for row in read_rows(awkward_dir, "raw_transactions"):
        for period in ("all", f"{row['trans_date_trans_time']:%Y-%m}"):
            rows_by_period[period].append(row)
    columns = ("cc_num", "merchant", "trans_num")
    expected = [
        (
            period,
            len(rows),
            *(len({row[name] for row in rows} - {None}) for name in columns),
        )
        for period, rows in rows_by_period.items()
    ]
    assert_same_rows(
        data_quality.approx_distinct_counts(spark, awkward_dir).collect(), expected
    )


def test_high_cardinality_estimates_are_accurate_and_ignore_order_and_duplicates(spark):
    df = spark.range(300_000).withColumn(
        "trans_date_trans_time", F.lit(datetime(2020, 1, 5)).cast("timestamp_ntz")
    )
    estimates, estimates_with_duplicates = (
        dict(
            profiling.monthly_distinct_estimates(input_df, {"ids": "id"})
            .select("period", "ids")
            .collect()
        )
        for input_df in (df.coalesce(1), df.union(df).repartition(5))
    )
    assert (
        estimates
        == estimates_with_duplicates
        == pytest.approx({"2020-01": 300_000, "all": 300_000}, rel=0.03)
    )


@pytest.fixture(scope="module")
def measures(spark, data_dir, tmp_path_factory):
    importance_dir = str(tmp_path_factory.mktemp("importance"))
    saved_model.feature_importance(spark, data_dir, importance_dir)
    return reporting.refresh_dashboard_model(
        spark, data_dir, importance_csv=f"{importance_dir}/feature_importance.csv"
    )


def filter_visual_measures(measures_df, name, **slicer_values):
    filters = (
        dict.fromkeys(dashboard.SLICERS, dashboard.ALL)
        | slicer_values
        | {"visual": name}
    )
    return measures_df.filter(
        " and ".join(f"{column} = '{value}'" for column, value in filters.items())
    )


def test_dashboard_has_one_row_per_visual_item(measures):
    page_visuals = {
        tuple(row) for row in measures.select("page", "visual").distinct().collect()
    }
    assert page_visuals == {
        (page, name) for page, names in dashboard.PAGES.items() for name in names
    }
    assert (
        measures.groupBy("visual", "item", *dashboard.SLICERS)
        .count()
        .filter("count > 1")
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("name", "report", "item"),
    [
        ("key_figures", reporting.executive_kpis, "'All'"),
        (
            "monthly_trend",
            reporting.monthly_fraud_trend,
            "format_string('%d-%02d', year, month_num)",
        ),
        ("fraud_by_type", reporting.fraud_by_alert_type, "fraud_label"),
        ("rate_by_age_group", reporting.fraud_by_age_group, "age_group"),
        (
            "peak_hours",
            reporting.fraud_by_hour,
            "format_string('%02d', transaction_hour)",
        ),
        ("category_breakdown", reporting.fraud_by_category, "category"),
        ("province_summary", reporting.fraud_by_province, "province_code"),
        ("top_cities", reporting.top_fraud_cities, "province_code || ' / ' || city_ca"),
    ],
)
def test_unfiltered_visuals_match_reports(
    spark, data_dir, measures, name, report, item
):
    report_df = report(spark, data_dir).withColumn("item", F.expr(item))
    common_cols = [
        column
        for column in report_df.columns
        if column in measures.columns and column not in dashboard.SLICERS
    ]
    assert_same_rows(
        filter_visual_measures(measures, name).select(*common_cols).collect(),
        report_df.select(*common_cols).collect(),
    )


def test_rolling_and_model_visuals_match_reports(spark, data_dir, measures):
    trend_df = reporting.rolling_30_day_trend(spark, data_dir)
    assert_same_rows(
        filter_visual_measures(measures, "rolling_30_days")
        .select("item", "total_transactions", "fraud_loss_cad")
        .collect(),
        trend_df.selectExpr(
            "string(full_date)", "transactions_30d", "fraud_loss_30d_cad"
        ).collect(),
    )
    comparison_df = model_evaluation.model_comparison(spark, data_dir)
    assert_same_rows(
        filter_visual_measures(measures, "model_results")
        .selectExpr("item", "bround(pr_auc, 4)", "bround(f2, 4)")
        .collect(),
        comparison_df.selectExpr(
            "model_version", "double(pr_auc)", "double(f2)"
        ).collect(),
    )
    costs_df = model_evaluation.business_cost(spark, data_dir).filter(
        "choice = 'default'"
    )
    assert_same_rows(
        filter_visual_measures(measures, "model_results")
        .select("item", "net_benefit")
        .collect(),
        costs_df.select("model_version", "net_benefit").collect(),
    )


def test_feature_importance_visual_matches_input(spark, data_dir, measures):
    assert_same_rows(
        filter_visual_measures(measures, "feature_importance")
        .select("item", "importance_share")
        .collect(),
        saved_model.feature_importance(spark, data_dir)
        .select("feature", "share")
        .collect(),
    )


def test_all_slicer_combinations_match_sql_cube(data_dir, measures):
    query = """
        SELECT
            coalesce(CAST(date_key // 10000 AS VARCHAR), 'All'), coalesce(c.province_code, 'All'),
            coalesce(category, 'All'), count(*), count(*) FILTER (is_fraud = 1)
        FROM fact_transaction JOIN dim_customer AS c USING (customer_key) JOIN dim_merchant USING (merchant_key)
        GROUP BY CUBE (date_key // 10000, c.province_code, category)
    """
    kpis_df = measures.filter("visual = 'key_figures'").select(
        *dashboard.SLICERS, "total_transactions", "fraud_count"
    )
    assert_same_rows(kpis_df.collect(), run_sql(query, data_dir)[1])
