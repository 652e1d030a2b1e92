"""Tests for the command-line interface."""

from datetime import date

import pytest

from forecourt.cli import build_parser, discover_jobs, main
from forecourt.fraud import models
from forecourt.sources.schemas import SALES_TABLES
from forecourt.sources.tables import table_path
from tests.building import (
    collect_sorted_column,
    read_csv_records,
    day,
    table,
    build_source_tables,
)


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in discover_jobs())


def test_as_of_defaults_to_today_and_data_dir_is_required():
    assert (
        build_parser().parse_args(["sales_kpis", "--data-dir", "x"]).as_of
        == date.today()
    )
    with pytest.raises(SystemExit):
        build_parser().parse_args(["sales_kpis"])


def test_exports_and_saves_report_for_as_of_date(spark, tmp_path):
    stock_df = table(spark, "site_stock", date=["2021-01-01", "2025-05-05"])
    stock_df.write.parquet(table_path(str(tmp_path), "site_stock"))
    options = {
        "--data-dir": tmp_path,
        "--as-of": "2021-01-31",
        "--out-dir": tmp_path / "exports",
        "--save": tmp_path / "saved",
    }
    main(["closing_stock", *(f"{option}={value}" for option, value in options.items())])
    _, records = read_csv_records(tmp_path / "exports" / "closing_stock")
    assert records == [["2021-01-01", "North", "DIESEL", "3000.0"]]
    assert collect_sorted_column(
        spark.read.parquet(str(tmp_path / "saved")), "date"
    ) == [day("2021-01-01")]


def test_generated_payments_can_be_profiled(spark, tmp_path, capsys):
    main(["generate_payments", f"--out-dir={tmp_path}", "--rows=500"])
    capsys.readouterr()
    main(["screen_accuracy", f"--data-dir={tmp_path}"])
    assert " 500|" in capsys.readouterr().out


def test_export_job_requires_out_dir():
    with pytest.raises(SystemExit):
        build_parser().parse_args(["export_all_reports", "--data-dir", "x"])


@pytest.mark.parametrize("job", ["sales_detail", "company_fuel_in_range"])
def test_default_date_range_is_relative_to_as_of_date(spark, tmp_path, job):
    sale_dates = ["2025-04-10", "2026-01-31"]
    sources = build_source_tables(
        spark,
        company=[{}],
        card_transaction=[{"created_at": sale_date} for sale_date in sale_dates],
        cash_sale=[{"transacted_at": "2026-02-02"}],
    )
    for name in ("company", *SALES_TABLES):
        sources[name].write.parquet(table_path(str(tmp_path), name))
    main(
        [
            job,
            f"--data-dir={tmp_path}",
            "--as-of=2026-02-01",
            f"--save={tmp_path}/saved",
        ]
    )
    saved_df = spark.read.parquet(f"{tmp_path}/saved")
    assert collect_sorted_column(saved_df, saved_df.columns[0]) == list(
        map(day, sale_dates)
    )


@pytest.mark.parametrize(
    "job",
    [
        "train_forest",
        "feature_importance",
        "forest_threshold_curve",
        "select_best_model",
        "score_new_transactions",
        "cross_validate_models --out-dir={}/out",
        "fraud_model_run --out-dir={}/out",
    ],
)
def test_jobs_pass_hyperparameters_to_random_forest(spark, tmp_path, monkeypatch, job):
    def raise_with_params(**params):
        raise InterruptedError(
            "{maxDepth} {maxBins} {minInstancesPerNode}".format(**params)
        )

    payments_df = table(spark, "fraud_transaction", is_fraud=[0, 1] * 10)
    payments_df.write.parquet(table_path(str(tmp_path), "fraud_transaction"))
    monkeypatch.setattr(models, "RandomForestClassifier", raise_with_params)
    hyperparameter_args = ["--max-depth=3", "--max-bins=7", "--min-leaf-rows=2"]
    with pytest.raises(InterruptedError, match="3 7 2"):
        main(
            [
                *job.format(tmp_path).split(),
                f"--data-dir={tmp_path}",
                *hyperparameter_args,
            ]
        )
