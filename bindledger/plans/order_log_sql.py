"""DuckDB reference queries for the order log maintenance jobs, using their default parameters."""

from __future__ import annotations

from bindledger.plans.billing_sql import CSV_RECORDS, csv_field
from bindledger.plans.shared_sql import (
    BILLS,
    CYCLE_ROWS,
    LATEST_FIRST,
    QUOTES,
    month_end,
    build_quotes_query,
    yyyymm,
    yyyymmdd,
)
from bindledger.sources.schemas import LOG_COLUMNS, TABLES

INCREMENTAL_QUOTE_MERGE_SQL = f"""
    SELECT log_type, order_month, quoteid, q.currenttimestamp, q.producercode, q.policynumber,
        q.costperreport, q.drivers,
        CASE WHEN f.quoteid IS NULL THEN 'inserted'
            WHEN (q.currenttimestamp, q.producercode, q.policynumber, q.costperreport, q.drivers)
                IS DISTINCT FROM
                (f.currenttimestamp, f.producercode, f.policynumber, f.costperreport, f.drivers)
            THEN 'updated' ELSE 'kept' END AS merge_action
    FROM ({QUOTES}) q
    LEFT JOIN ({build_quotes_query(CYCLE_ROWS + " AND ingestion_yyyymmdd <= 20231130")}) f
        USING (log_type, order_month, quoteid)"""

_TYPE_PATTERNS = {
    "string": ("VARCHAR", "(?s).+"),
    "double": ("DOUBLE", r"[+-]?(\d+\.?\d*|\.\d+)"),
    "int": ("INT", r"[+-]?\d+(\.0*)?"),
    "date": ("DATE", r"\d{4}-\d\d-\d\d"),
    "timestamp_ntz": (
        "TIMESTAMP",
        r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?",
    ),
    "boolean": ("BOOLEAN", "(?i)true|false"),
}


def _cast_field(name: str) -> str:
    sql_type, pattern = _TYPE_PATTERNS[LOG_COLUMNS[name]]
    field_expr = csv_field(name)
    return f"if(regexp_full_match({field_expr}, '{pattern}'), try_cast({field_expr} AS {sql_type}), NULL)"


_TYPED_FIELDS = ", ".join(f"{_cast_field(name)} AS {name}" for name in LOG_COLUMNS)
_BAD_FIELD_COUNT = " + ".join(
    f"({csv_field(n)} != '' AND {_cast_field(n)} IS NULL)::INT" for n in LOG_COLUMNS
)

READ_EXTRACTS_TYPED_SQL = f"""
    SELECT file_id, line_no, {_TYPED_FIELDS}, {_BAD_FIELD_COUNT} AS bad_fields,
        len(fields) < len(header) AS short_line
    FROM ({CSV_RECORDS})"""

_TIEBREAKERS = ", ".join(
    f"{name} DESC NULLS LAST"
    for name in ("policynumber", "producercode", "costperreport", *TABLES["order_log"])
)

LATEST_PER_QUOTE_SQL = f"""
    SELECT * FROM (SELECT * REPLACE (coalesce(quoteid, '') AS quoteid) FROM order_log)
    QUALIFY row_number() OVER (PARTITION BY log_type, quoteid ORDER BY {LATEST_FIRST}, {_TIEBREAKERS}) = 1"""

QUOTE_HISTORY_SQL = """
    SELECT log_type, quoteid, step, currenttimestamp, correlationid, producercode, policynumber,
        totalordereddrivers,
        (epoch_us(currenttimestamp) - max(epoch_us(currenttimestamp)) OVER (
            history ORDER BY step RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)) / 1e6 AS gap_seconds,
        max(totalordereddrivers) OVER (history ORDER BY step) AS peak_drivers,
        step = max(step) OVER history AS is_last
    FROM (
        SELECT *, (dense_rank() OVER (
            PARTITION BY log_type, quoteid ORDER BY currenttimestamp NULLS LAST))::INT AS step
        FROM order_log WHERE quoteid != '')
    WINDOW history AS (PARTITION BY log_type, quoteid)"""

QUOTE_STATE_PERIODS_SQL = """
    WITH states AS (
        SELECT log_type, quoteid, currenttimestamp,
            max([coalesce(policynumber, ''), coalesce(producercode, '')]) AS state
        FROM order_log WHERE quoteid != '' AND currenttimestamp IS NOT NULL GROUP BY ALL),
    periods AS (
        SELECT log_type, quoteid, state, island, min(currenttimestamp) AS valid_from, count(*) AS saves
        FROM (
            SELECT *, row_number() OVER (PARTITION BY log_type, quoteid ORDER BY currenttimestamp)
                - row_number() OVER (PARTITION BY log_type, quoteid, state ORDER BY currenttimestamp)
                AS island
            FROM states)
        GROUP BY ALL)
    SELECT log_type, quoteid, (row_number() OVER history)::INT AS period_no,
        state[2] AS producercode, state[1] AS policynumber, valid_from,
        lead(valid_from) OVER history AS valid_to, saves
    FROM periods WINDOW history AS (PARTITION BY log_type, quoteid ORDER BY valid_from)"""

CYCLE_COUNTS_SQL = f"""
    WITH placed AS (
        SELECT log_type, quoteid, coalesce({yyyymm("firstorderdate")}, 0) AS order_month,
            ingestion_yyyymmdd < {yyyymm("firstorderdate")} * 100 + 1 AS early,
            ingestion_yyyymmdd > {yyyymmdd(month_end("firstorderdate"))} AS late
        FROM order_log),
    counted AS (
        SELECT log_type, order_month, count(*) AS log_rows, count(*) FILTER (early) AS early_rows,
            count(*) FILTER (late) AS late_rows,
            count(*) FILTER (NOT early AND NOT late) AS extract_rows,
            count(DISTINCT coalesce(quoteid, '')) FILTER (NOT early AND NOT late) AS quotes
        FROM placed GROUP BY ALL)
    SELECT counted.*, coalesce(bills, 0) AS producers, if(extract_rows > 0, 'ok', 'no_data') AS status
    FROM counted LEFT JOIN (SELECT log_type, order_month, count(*) AS bills FROM ({BILLS}) GROUP BY ALL)
        USING (log_type, order_month)"""

COMPACT_ORDER_LOG_SQL = """
    SELECT * EXCLUDE (ingestion_yyyymmdd), min(ingestion_yyyymmdd) AS ingestion_yyyymmdd,
        count(*) AS copies
    FROM order_log GROUP BY ALL"""

LOG_QUALITY_PROFILE_SQL = f"""
    SELECT log_type, ingestion_month, count(*) AS log_rows,
        count(nullif(COLUMNS(* EXCLUDE (log_type, ingestion_month)), false))
    FROM (
        SELECT log_type, floor(ingestion_yyyymmdd / 100)::INT AS ingestion_month,
            coalesce(quoteid, '') = '' AS no_quote, coalesce(producercode, '') = '' AS no_producer,
            currenttimestamp IS NULL AS no_time, firstorderdate IS NULL AS no_first_order,
            (isfinite(costperreport) AND costperreport > 0) IS NOT TRUE AS bad_cost,
            coalesce(totalordereddrivers, -1) < 0 OR totalordereddrivers > totaldrivers AS bad_drivers,
            policyissued != (coalesce(policynumber, '') != '') AS flag_mismatch,
            closedate != {month_end("firstorderdate")} AS wrong_close,
            lower(reporttype) IS DISTINCT FROM log_type AS wrong_type,
            no_quote OR no_producer OR no_time OR no_first_order OR bad_cost OR bad_drivers
                OR flag_mismatch OR wrong_close OR wrong_type AS bad_rows
        FROM order_log)
    GROUP BY log_type, ingestion_month"""
