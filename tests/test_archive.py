"""Tests for parsing and merging archived exports. The malformed lines are synthetic."""

import pytest

from forecourt.archive.history import merge_exports, find_restated_figures
from forecourt.archive.parsing import (
    FIELDS,
    LINE_COLUMNS,
    bad_lines,
    parse_valid_lines,
    validate_lines,
)
from forecourt.archive.queries import parse_archived_exports, total_export_files
from forecourt.session import session_settings
from forecourt.sources.stored_table import read_stored_table
from forecourt.sources.tables import read_table
from tests.building import day, table
from tests.comparing import assert_rows_equal

NEW_YEAR = day("2019-01-01")


def test_parsing_preserves_text_and_sets_invalid_dates_to_null(spark):
    long_name, escaped = 'a"' * 20_000, 'a""' * 20_000
    cases = {
        '2019-01-01,07,"Mill, ""Old""", x ,1,-2.5,+.5e1': (
            NEW_YEAR,
            "07",
            'Mill, "Old"',
            " x ",
        ),
        '"2019-01-01 23:59:59","",,"""","1.",-25E-1,5': (NEW_YEAR, None, None, '"'),
        f'2019-02-30,1,"{escaped}",x,1,-2.5,5': (None, "1", long_name, "x"),
    }
    for invalid_date in (
        "2019-1-1",
        " 2019-01-01",
        "2019-01-01T00:00:00",
        "2019-01-01 24:00:00",
        "",
    ):
        cases[f"{invalid_date},1,a,b,1,-2.5,5"] = (None, "1", "a", "b")
    archive_df = table(spark, "export_archive", csv_line=[*cases, ",,,,,,"])
    expected = [(*fields, 1, -2.5, 5) for fields in cases.values()] + [(None,) * 7]
    assert_rows_equal(
        parse_valid_lines(validate_lines(archive_df)).drop(*LINE_COLUMNS), expected
    )


def test_malformed_lines_are_quarantined_with_reason(spark):
    reasons = {
        "": "blank_line",
        '2019-01-01,"Mil': "broken_quotes",
        '2019-01-01,1,"a"b,c,1,2,3': "broken_quotes",
        '2019-01-01,1,a,b,1,2,3,"': "broken_quotes",
        "2019-01-01,1,a,b,1,2": "wrong_field_count",
        "2019-01-01,1,a,b,1,2,3,": "wrong_field_count",
        ",".join(FIELDS): "repeated_header",
        "2019-01-01,1,a,b,NaN,2,3": "total_litres_not_a_number",
        '2019-01-01,1,a,b,1,"1,204.50",3': "total_amount_not_a_number",
        "2019-01-01,1,a,b,1,-1e999,3": "total_amount_not_a_number",
        "2019-01-01,1,a,b,,2, 3": "avg_price_not_a_number",
        "2019-01-01,1,a,b,1,2,3\r": "avg_price_not_a_number",
    }
    header = {"line_no": 1, "csv_line": "anything"}
    validated_df = validate_lines(
        table(spark, "export_archive", header, csv_line=list(reasons))
    )
    assert_rows_equal(bad_lines(validated_df)["csv_line", "reason"], reasons.items())
    assert_rows_equal(parse_valid_lines(validated_df), [])


def test_valid_and_quarantined_lines_reconcile_with_archive(spark, data_dir, tmp_path):
    valid_df = parse_archived_exports(spark, data_dir, str(tmp_path))
    quarantined_df = spark.read.parquet(str(tmp_path / "bad_lines"))
    data_lines_df = read_table(spark, data_dir, "export_archive").filter("line_no > 1")
    assert_rows_equal(
        valid_df[LINE_COLUMNS].union(quarantined_df[LINE_COLUMNS]),
        data_lines_df[LINE_COLUMNS].collect(),
    )


def test_stale_or_replayed_load_does_not_overwrite_newer_values(spark, tmp_path):
    def parse_export(exported_on, *lines):
        rows = [{"exported_on": exported_on, "csv_line": line} for line in lines]
        return parse_valid_lines(validate_lines(table(spark, "export_archive", *rows)))

    older_df = parse_export(
        "2019-03-31", "2019-01-01,,a,x,1,1,1", "2019-01-01,2,b,x,5,5,5", "junk,,,,,,"
    )
    newer_df = parse_export(
        "2019-06-30", "2019-01-01,,a,x,2,2,2", "2019-01-01,,a,x,,3,3"
    )
    for load_id, batch_df in enumerate([newer_df, older_df, newer_df, older_df]):
        merge_exports(batch_df, str(tmp_path), load=str(load_id))
    history_df = read_stored_table(spark, str(tmp_path))
    result_df = history_df["site_id", "total_litres", "total_amount", "line_no"]
    assert_rows_equal(result_df, [(None, None, 3, 3), ("2", 5, 5, 3)])


def test_figure_is_restated_only_if_first_and_latest_values_differ(spark):
    versions = {
        "same": ["1,", "1,"],
        "undone": ["1,1", "2,2", "1,1"],
        "filled": [",4", "3,4"],
    }
    lines = [f"2019-01-01,,{site},x,{v},1" for site in versions for v in versions[site]]
    parsed_df = parse_valid_lines(
        validate_lines(table(spark, "export_archive", csv_line=lines))
    )
    restated_df = find_restated_figures(parsed_df)[
        "site_name", "first_litres", "latest_litres"
    ]
    assert_rows_equal(restated_df, [("filled", None, 3)])


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_aggregates_export_files_and_isolates_malformed_lines(
    spark, tmp_path, line_end
):
    header = ",".join(FIELDS)
    sale = "2019-01-02,1,a,x,10,15,1.5"
    files = {
        "north/card_sales.csv": [
            header,
            '2019-01-02,"cut',
            sale,
            "",
            header,
            sale,
            "x,,,,1,1,1",
        ],
        "south/card_sales.csv": [
            header,
            "2019-03-31,2,b,x,,5,",
            "2019-04-01,2,b,x,9,9,1",
        ],
        "south/cash_sales.csv": [header],
        "south/swipe_sales.csv": [header, "2019-01-01,B,B,x,1,2,2"],
        "south/closing_stock.csv": [
            "date,service_station,product,closing_stock_litres",
            ",,,",
        ],
    }
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(
            "".join(line + line_end for line in lines).encode()
        )

    # Force multiple input splits per file to simulate large files.
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "50"}):
        input_glob = f"{tmp_path}/{{north,south}}"
        run_date = day("2019-03-31")
        totals_df = total_export_files(
            spark, input_glob, run_date, out_dir=str(tmp_path)
        )
    expected = [
        (run_date, "card_sales", NEW_YEAR, 3, 2, 3, 20, 35),
        (run_date, "cash_sales", NEW_YEAR, 0, 0, 0, 0, 0),
        (run_date, "swipe_sales", NEW_YEAR, 1, 0, 0, 1, 2),
    ]
    assert_rows_equal(totals_df, expected)
    quarantined_df = spark.read.parquet(str(tmp_path / "bad_lines")).filter(
        "file_name LIKE '%/north/card%'"
    )
    reasons = [(2, "broken_quotes"), (4, "blank_line"), (5, "repeated_header")]
    assert_rows_equal(quarantined_df["line_no", "reason"], reasons)
