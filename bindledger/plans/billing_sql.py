"""DuckDB reference queries for the billing jobs with their default parameters."""

from __future__ import annotations

from bindledger.plans.shared_sql import (
    BILLS,
    CHARGES,
    LATEST_FIRST,
    PRICED_SAVES,
    QUOTES,
    WITHIN_CYCLE,
    build_bills_query,
    cents,
    field,
    log_with_defaults,
    integer,
    month_end,
    ratio,
    us_date,
    yyyymm,
    yyyymmdd,
)

_JANUARY_MVR = f"""
    FROM ({log_with_defaults()})
    WHERE log_type = 'mvr' AND order_month = 202301
        AND ingestion_yyyymmdd BETWEEN 20230101 AND 20230331"""

MONTHLY_BILLING_SQL = f"""
    SELECT producercode, ratio || '%' AS bindratio, totalamount FROM ({build_bills_query(_JANUARY_MVR)})"""

BILLING_CYCLES_SQL = f"""
    WITH runs AS (
        SELECT run_id, coalesce(params['report_type'], '') AS report_type,
            coalesce(params['start_date'], '') AS start_date,
            coalesce(params['end_date'], '') AS end_date,
            try_strptime(start_date, '%Y%m%d') AS first_day,
            CASE WHEN NOT regexp_full_match(start_date || '-' || end_date, '[0-9]{{8}}-[0-9]{{8}}')
                    OR first_day IS NULL OR try_strptime(end_date, '%Y%m%d') IS NULL THEN 'bad_date'
                WHEN end_date < start_date THEN 'bad_range'
                WHEN lower(report_type) NOT IN ('mvr', 'clue') THEN 'bad_type'
                ELSE 'ok' END AS status
        FROM report_runs)
    SELECT run_id, report_type, start_date, end_date, status,
        if(status = 'ok', lower(report_type), NULL) AS log_type,
        if(status = 'ok', date_trunc('month', first_day)::DATE, NULL) AS month_first,
        last_day(month_first) AS month_last,
        {month_end("month_first")} AS close_date,
        {yyyymm("close_date")} AS ingestion_yyyymm
    FROM runs"""

MONTHLY_EXTRACT_SQL = """
    SELECT * EXCLUDE (log_type) REPLACE (
        nullif(producercode, '') AS producercode, nullif(lob, '') AS lob,
        nullif(basestate, '') AS basestate, nullif(quoteid, '') AS quoteid,
        nullif(reporttype, '') AS reporttype, nullif(policynumber, '') AS policynumber,
        nullif(correlationid, '') AS correlationid, nullif(billingamount, 'NaN') AS billingamount,
        nullif(costperreport, 'NaN') AS costperreport, nullif(totalcharge, 'NaN') AS totalcharge)
    FROM order_log
    WHERE log_type = 'clue' AND ingestion_yyyymmdd BETWEEN 20231215 AND 20240229
        AND firstorderdate BETWEEN DATE '2023-12-01' AND DATE '2023-12-31'"""

TRANSACTION_REPORT_SQL = f"""
    SELECT basestate, producercode, reporttype, quoteid, costperreport, quotedate, policynumber,
        policyissuedate, if(policynumber != '', 'Y', 'N') AS waived,
        if(quoteid = '', 0, coalesce(max(totalordereddrivers) OVER quote, 0))
            AS ordereddriversforcurrreq
    FROM (
        SELECT * REPLACE (
            coalesce(reporttype, '') AS reporttype,
            coalesce(strftime(quotedate, '%Y-%m-%d %H:%M:%S'), '') AS quotedate,
            coalesce(strftime(policyissuedate, '%Y-%m-%d %H:%M:%S'), '') AS policyissuedate)
        {_JANUARY_MVR})
    WINDOW quote AS (PARTITION BY quoteid)
    QUALIFY row_number() OVER (quote ORDER BY {LATEST_FIRST}, (policynumber, producercode,
        costperreport, basestate, reporttype, quotedate, policyissuedate) DESC) = 1"""

# One row per non-empty CSV data line, with its unquoted ``fields`` and the file's ``header``.
CSV_RECORDS = """
    WITH lines AS (
        SELECT *, [if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
        FROM extract_lines)
    SELECT line.*, head.fields AS header
    FROM lines line JOIN lines head ON head.file_id = line.file_id AND head.line_no = 0
    WHERE line.line_no != 0 AND line.line_text != ''"""


def csv_field(name: str) -> str:
    """Return a SQL expression that looks up a ``CSV_RECORDS`` field by name, defaulting to ''."""
    return f"coalesce(fields[list_position(header, '{name}')], '')"


_REPORTED_FIELDS = ", ".join(
    f"{csv_field(name)} AS {name}"
    for name in """basestate producercode reporttype quoteid costperreport quotedate policynumber
        policyissuedate waived currenttimestamp totalordereddrivers""".split()
)

TRANSACTION_REPORT_FROM_CSV_SQL = rf"""
    SELECT log_type, ingestion_yyyymm, basestate, producercode, reporttype, quoteid,
        CASE WHEN costperreport = '' THEN 0
            WHEN regexp_full_match(costperreport, '[+-]?(\d+\.?\d*|\.\d+)')
            THEN costperreport::DOUBLE END AS costperreport,
        quotedate, policynumber, policyissuedate,
        CASE WHEN policynumber != '' THEN 'Y' WHEN waived = '' THEN 'N' ELSE waived END AS waived,
        if(quoteid = '', 0, coalesce(peak, 0)) AS ordereddriversforcurrreq
    FROM (
        SELECT *, max(try_cast(totalordereddrivers AS INT))
            FILTER (regexp_full_match(totalordereddrivers, '[+-]?\d+(\.0*)?')) OVER quote AS peak
        FROM (SELECT log_type, ingestion_yyyymm, {_REPORTED_FIELDS} FROM ({CSV_RECORDS}))
        WINDOW quote AS (PARTITION BY log_type, ingestion_yyyymm, quoteid)
        QUALIFY row_number() OVER (quote ORDER BY (currenttimestamp = '', currenttimestamp,
            policynumber, producercode, costperreport, waived, basestate, reporttype, quotedate,
            policyissuedate) DESC) = 1)"""

PRODUCER_REPORT_SQL = f"""
    SELECT log_type, ingestion_yyyymm, producercode, ratio || '%' AS bindratio,
        if(ratio < 50, {cents("coalesce(owed, 0)")}, 0)::DOUBLE AS totalamount
    FROM (
        SELECT log_type, ingestion_yyyymm, producercode,
            {ratio("count(*) FILTER (policynumber != '')", "count(*)")} AS ratio,
            sum(ordereddriversforcurrreq * costperreport::DECIMAL(24,4)) FILTER (waived = 'N') AS owed
        FROM ({TRANSACTION_REPORT_FROM_CSV_SQL})
        GROUP BY ALL)"""

_BILL_COLUMNS = "log_type, order_month, producercode, quotes, binds, ratio, totalamount"

BILLING_BACKFILL_SQL = f"SELECT {_BILL_COLUMNS} FROM ({BILLS})"

_ALL_RUN_ROWS = f"""
    SELECT log.*, run.run_id, run.ingestion_yyyymm
    FROM ({BILLING_CYCLES_SQL}) run JOIN ({log_with_defaults()}) log ON log.log_type = run.log_type
        AND firstorderdate BETWEEN month_first AND month_last
        AND ingestion_yyyymmdd BETWEEN try_cast(start_date AS INT) AND try_cast(end_date AS INT)"""

BILLING_RERUNS_SQL = f"""
    SELECT log_type, ingestion_yyyymm, producercode, run_id, ratio || '%' AS bindratio, totalamount
    FROM ({build_bills_query(_ALL_RUN_ROWS, "run_id, log_type, ingestion_yyyymm")})
    JOIN report_runs USING (run_id)
    QUALIFY rank() OVER (
        PARTITION BY log_type, ingestion_yyyymm ORDER BY received_at DESC, run_id DESC) = 1"""

BILLING_RUN_STATUS_SQL = f"""
    WITH sizes AS (SELECT run_id, count(*) AS taken FROM ({_ALL_RUN_ROWS}) GROUP BY ALL),
    totals AS (
        SELECT run_id, sum(quotes)::BIGINT AS counted, count(*) AS bills, sum(amount)::DOUBLE AS owed
        FROM ({build_bills_query(_ALL_RUN_ROWS, "run_id")}) GROUP BY ALL),
    runs AS (
        SELECT *, if(status = 'ok', 0, NULL) AS zero
        FROM ({BILLING_CYCLES_SQL}) LEFT JOIN sizes USING (run_id) LEFT JOIN totals USING (run_id))
    SELECT run_id, CASE WHEN taken > 0 THEN 'done' WHEN zero = 0 THEN 'no_data' ELSE status END AS status,
        CASE WHEN taken > 0 THEN 200 WHEN zero = 0 THEN 404 ELSE 500 END AS status_code,
        log_type, ingestion_yyyymm, coalesce(taken, zero) AS extract_rows, coalesce(counted, zero) AS quotes,
        coalesce(bills, zero) AS producers, coalesce(owed, zero) AS billed_amount,
        if(zero = 0, run_id IN (SELECT run_id FROM ({BILLING_RERUNS_SQL})), NULL) AS is_current
    FROM runs"""

_LOGGED_SAVES = f"""(
    SELECT lower(reporttype) AS log_type, quoteid, producercode, basestate,
        costperreport::DOUBLE AS costperreport, received_at AS currenttimestamp,
        {yyyymmdd("received_at")} AS ingestion_yyyymmdd,
        {field("policyNumber")} AS policynumber,
        {integer("totalOrderedDrivers")} AS totalordereddrivers,
        {us_date(field("firstOrderDate"))} AS firstorderdate
    FROM ({PRICED_SAVES}) WHERE quoteid IS NOT NULL AND reporttype IS NOT NULL)"""
_BILLABLE_SAVES = f"FROM ({log_with_defaults(_LOGGED_SAVES)}) WHERE {WITHIN_CYCLE}"

REQUESTS_TO_BILLS_SQL = (
    f"SELECT {_BILL_COLUMNS} FROM ({build_bills_query(_BILLABLE_SAVES)})"
)

EXPENSE_REPORT_SQL = f"""
    WITH agencies AS (
        SELECT *, {yyyymm("close_date")} AS ingestion_yyyymm
        FROM ({BILLS}) JOIN (
            SELECT log_type, order_month, producercode, sum(drivers) AS reports,
                {cents("sum(spend)")} AS spent
            FROM ({QUOTES}) GROUP BY ALL) USING (log_type, order_month, producercode)),
    lines AS (
        SELECT 'agency' AS line, * FROM agencies
        UNION ALL SELECT 'total', * REPLACE ('*' AS producercode) FROM agencies)
    SELECT log_type, ingestion_yyyymm, line, producercode,
        sum(quotes)::BIGINT AS quotes, sum(binds)::BIGINT AS binds,
        {ratio("sum(binds)", "sum(quotes)")} || '%' AS bindratio,
        sum(reports)::BIGINT AS reports, sum(spent)::DOUBLE AS expense,
        sum(amount)::DOUBLE AS billed_back, sum(spent - amount)::DOUBLE AS net_expense
    FROM lines GROUP BY ALL"""

QUOTE_CHARGES_SQL = f"""
    SELECT log_type, order_month, quoteid, producercode, drivers, costperreport,
        if(bound, 'Y', 'N') AS waived, ratio,
        CASE WHEN bound THEN 'bound' WHEN ratio >= 50 THEN 'ratio_met' ELSE 'charged' END AS reason,
        amount::DOUBLE AS amount
    FROM ({CHARGES})"""
