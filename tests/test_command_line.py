"""Test running jobs end to end through the CLI."""

from swipewatch import cli
from tests.helpers import assert_matches_sql


def test_cli_saves_job_result(spark, tiny_dir, out_dir):
    cli.main(["executive_kpis", tiny_dir, "--save", out_dir])
    assert_matches_sql(spark.read.parquet(out_dir), "executive_kpis", tiny_dir)


def test_cli_passes_typed_options(spark, tiny_dir, out_dir, capsys):
    calendar_args = [
        "--calendar-start",
        "2019-02-13",
        "--calendar-end",
        "2019-02-15",
        "--calendar-holidays",
        "2:14",
    ]
    cli.main(["build_date_dimension", tiny_dir, *calendar_args, "--save", out_dir])
    dates_df = spark.read.parquet(out_dir).select("date_key", "is_holiday_ca")
    assert dict(dates_df.collect()) == {20190213: 0, 20190214: 1, 20190215: 0}
    cli.main(
        ["province_summary_between", tiny_dir, "--periods", "2019-03-01:2019-09-30"]
    )
    assert "|2019-03-01|2019-09-30|" in capsys.readouterr().out
