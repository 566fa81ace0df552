"""Ingestion, load reporting and numeric profiling of raw point-of-sale CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.aggregates import explode_rows
from shelfcast.functions.csv_text import parse_number
from shelfcast.jobs.exports import ExportLanding, merge_backlog
from shelfcast.plans.shared_sql import SALES_CTE
from shelfcast.sources.retail import RetailTables
from shelfcast.sources.till_exports import (
    BLANK,
    HEADER,
    LOADED,
    NUMERIC_COLUMNS,
    OUTCOME,
    REJECTED,
    extract_fields,
    parse_lines,
)
from shelfcast.storage.scratch import create_scratch_folder

_CSV_FIELD_PATTERN = """("(?:[^"]|"")*"|[^",]*)"""
_HEADER_NAMES = (
    "['date', 'date_block_num', 'item_cnt_day', 'item_id', 'item_price', 'shop_id']"
)

# `fields`: one row per field of each well-formed data line in files with a valid header.
# `loaded`: the lines whose fields all pass type validation.
EXPORTS_CTE = rf"""
records AS (
    SELECT line_id, file_name, line_no,
        [nullif(trim(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), ' '), '')
            FOR f IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1)] AS texts
    FROM sales_csv_lines WHERE regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN}){{5}}')),
headers AS (FROM records WHERE line_no = 1 AND list_sort(texts) = {_HEADER_NAMES}),
named AS (
    SELECT r.line_id, r.file_name, unnest(h.texts) AS name, unnest(r.texts) AS text
    FROM records AS r JOIN headers AS h USING (file_name) WHERE r.line_no > 1),
fields AS (
    SELECT *,
        if(regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(text AS DOUBLE)), try_cast(text AS DOUBLE), NULL) AS number,
        if(regexp_full_match(text, '[+-]?[0-9]+'), try_cast(text AS BIGINT), NULL) AS whole,
        CASE WHEN text IS NULL OR name = 'date' THEN true
            WHEN name = 'date_block_num' THEN try_cast(whole AS INT) IS NOT NULL
            WHEN name IN ('shop_id', 'item_id') THEN whole IS NOT NULL
            ELSE number IS NOT NULL END AS fits
    FROM named),
loaded AS (
    SELECT line_id, file_name, max(text) FILTER (name = 'date') AS sale_date,
        try_cast(max(whole) FILTER (name = 'date_block_num') AS INT) AS date_block_num,
        max(whole) FILTER (name = 'shop_id') AS shop_id,
        max(whole) FILTER (name = 'item_id') AS item_id,
        max(number) FILTER (name = 'item_price') AS item_price,
        max(number) FILTER (name = 'item_cnt_day') AS item_cnt_day
    FROM fields GROUP BY line_id, file_name HAVING bool_and(fits))"""


def sales_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all exports and return the stored, typed sales. Invalid lines are quarantined."""
    landing = ExportLanding(spark, create_scratch_folder(spark))
    landing.load(RetailTables(spark, data_dir).export_lines)
    return landing.sales()


SALES_CSV_INGEST_SQL = f"WITH {EXPORTS_CTE} SELECT * EXCLUDE (line_id) FROM loaded"


def sales_csv_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header validity and the blank, loaded and rejected line counts per export file."""
    outcome = F.col(OUTCOME)
    return (
        parse_lines(RetailTables(spark, data_dir).export_lines)
        .groupBy("file_name", "header_ok")
        .agg(
            F.count_if(outcome != HEADER).alias("data_lines"),
            *(
                F.count_if(outcome == o).alias(f"{o}_lines")
                for o in (BLANK, LOADED, REJECTED)
            ),
        )
    )


SALES_CSV_LOAD_REPORT_SQL = f"""
WITH {EXPORTS_CTE}
SELECT l.file_name, l.file_name IN (SELECT file_name FROM headers) AS header_ok,
    count(*) FILTER (line_no > 1) AS data_lines,
    count(*) FILTER (line_no > 1 AND trim(line_text, ' ') = '') AS blank_lines,
    count(loaded.line_id) AS loaded_lines, data_lines - blank_lines - loaded_lines AS rejected_lines
FROM sales_csv_lines AS l LEFT JOIN loaded ON loaded.line_id = l.line_id GROUP BY l.file_name"""


def rejected_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined lines with their rejection reasons, to send back to the shops."""
    landing = ExportLanding(spark, create_scratch_folder(spark))
    landing.load(RetailTables(spark, data_dir).export_lines)
    return landing.quarantine()


REJECTED_EXPORT_LINES_SQL = f"""
WITH {EXPORTS_CTE},
faults AS (
    SELECT line_id, bool_or(name = 'date_block_num' AND text = name) AS is_header,
        arg_min(name, list_position({NUMERIC_COLUMNS}, name)) AS first_misfit
    FROM fields WHERE NOT fits GROUP BY line_id)
SELECT file_name, line_no, line_text,
    CASE WHEN file_name NOT IN (SELECT file_name FROM headers) THEN 'bad_header'
        WHEN is_header THEN 'repeated_header'
        ELSE 'bad_' || coalesce(first_misfit, 'fields') END AS reason
FROM sales_csv_lines ANTI JOIN loaded USING (line_id) LEFT JOIN faults USING (line_id)
WHERE line_no > 1 AND trim(line_text, ' ') <> ''
"""


def numeric_string_stats(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Profile each numeric export column: valid, empty and invalid counts, min, max and mean.

    If `strict` is set, the job fails on the first non-numeric value.
    """
    fields = extract_fields(RetailTables(spark, data_dir).export_lines)
    is_record = F.col("header_ok") & F.col("well_formed") & (F.col("line_no") > 1)

    def build_column_stats(column: str) -> dict:
        raw_value = F.col(column)
        parsed_value = parse_number(raw_value)
        if strict:
            parse_error = F.raise_error(
                F.concat(F.lit(f"{column} is not a number: "), raw_value)
            )
            parsed_value = F.coalesce(
                parsed_value, F.when(raw_value.isNotNull(), parse_error)
            )
        return {
            "column_name": column,
            "n_numbers": F.count(parsed_value),
            "n_empty": F.count("*") - F.count(raw_value),
            "n_bad": F.count(raw_value) - F.count(parsed_value),
            "min_value": F.min(parsed_value),
            "max_value": F.max(parsed_value),
            "mean_value": F.avg(parsed_value),
        }

    return fields.filter(is_record).select(
        explode_rows(map(build_column_stats, NUMERIC_COLUMNS))
    )


NUMERIC_STRING_STATS_SQL = f"""
WITH {EXPORTS_CTE}
SELECT name AS column_name, count(number) AS n_numbers, count(line_id) - count(text) AS n_empty,
    count(text) - count(number) AS n_bad, min(number) AS min_value, max(number) AS max_value,
    avg(number) AS mean_value
FROM (SELECT unnest({_HEADER_NAMES}) AS name) LEFT JOIN fields USING (name)
WHERE name <> 'date' GROUP BY name"""


def csv_backlog_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge valid export sales into the stored monthly prices and units and return the result."""
    tables = RetailTables(spark, data_dir)
    store = merge_backlog(
        tables.sales, tables.export_lines, create_scratch_folder(spark)
    )
    return store.read().drop("price_sum")


CSV_BACKLOG_MERGE_SQL = f"""
WITH {SALES_CTE}, {EXPORTS_CTE}
SELECT shop_id, item_id, date_block_num, count(*) AS n_rows, count(line_id) AS backlog_rows,
    avg(item_price) AS item_price, sum(item_cnt_day) AS item_cnt_day
FROM (FROM sales UNION ALL BY NAME FROM loaded)
WHERE shop_id IS NOT NULL AND item_id IS NOT NULL AND date_block_num IS NOT NULL
    AND item_price > 0 AND item_cnt_day >= 0
GROUP BY ALL"""
