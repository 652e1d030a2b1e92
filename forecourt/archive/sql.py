"""Independent DuckDB reference queries for testing the archive jobs."""

_TEXT = r'("(?:[^"]|"")*"|[^",]*)'
_DECIMAL = r"(?:[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)?"
_GOOD_LINE = "^" + ",".join([_TEXT] * 4 + [f'({_DECIMAL}|"{_DECIMAL}")'] * 3) + "$"

PARSE_ARCHIVED_EXPORTS_SQL = rf"""
WITH matched AS (
    SELECT *, regexp_extract(csv_line, '{_GOOD_LINE}', ['a', 'b', 'c', 'd', 'e', 'f', 'g']) AS m
    FROM export_archive WHERE line_no <> 1 AND regexp_matches(csv_line, '{_GOOD_LINE}')),
split AS (
    SELECT *, [nullif(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), '')
        FOR cell IN [m.a, m.b, m.c, m.d, m.e, m.f, m.g]] AS cells
    FROM matched)
SELECT file_name, line_no, report, exported_on,
    if(regexp_full_match(cells[1], '\d{{4}}-\d\d-\d\d( \d\d:\d\d:\d\d)?'),
        try_strptime(cells[1], ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])::DATE, NULL) AS sale_date,
    cells[2] AS site_id, cells[3] AS site_name, cells[4] AS product,
    cells[5]::DOUBLE AS total_litres, cells[6]::DOUBLE AS total_amount,
    cells[7]::DOUBLE AS avg_price
FROM split
WHERE NOT list_contains([isinf(total_litres), isinf(total_amount), isinf(avg_price)], true)
"""

MERGE_ARCHIVED_EXPORTS_SQL = f"""
SELECT report, sale_date, site_id, site_name, product, total_litres, total_amount, avg_price,
    exported_on, file_name, line_no
FROM ({PARSE_ARCHIVED_EXPORTS_SQL})
WHERE sale_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY report, sale_date, site_id, site_name, product
    ORDER BY exported_on DESC, file_name DESC, line_no DESC) = 1
"""

RESTATED_ARCHIVE_FIGURES_SQL = f"""
SELECT DISTINCT report, sale_date, site_id, site_name, product,
    first(exported_on) OVER versions AS first_exported_on,
    first(total_litres) OVER versions AS first_litres,
    first(total_amount) OVER versions AS first_amount,
    last(exported_on) OVER versions AS latest_exported_on,
    last(total_litres) OVER versions AS latest_litres,
    last(total_amount) OVER versions AS latest_amount
FROM ({PARSE_ARCHIVED_EXPORTS_SQL})
WHERE sale_date IS NOT NULL
WINDOW versions AS (
    PARTITION BY report, sale_date, site_id, site_name, product
    ORDER BY exported_on, file_name, line_no
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY first_litres IS DISTINCT FROM latest_litres OR first_amount IS DISTINCT FROM latest_amount
"""
