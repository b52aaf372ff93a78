"""DuckDB reference queries for the finance jobs, using their default parameters."""

from __future__ import annotations

from bindledger.plans.billing_sql import TRANSACTION_REPORT_FROM_CSV_SQL
from bindledger.plans.shared_sql import (
    BILLS,
    CHARGES,
    CYCLE_ROWS,
    build_bills_query,
    cents,
    log_with_defaults,
    month_end,
    ratio,
    yyyymmdd,
)

_ROWS_INCLUDING_LATE = (
    f"FROM ({log_with_defaults()}) WHERE ingestion_yyyymmdd > order_month * 100"
)

LATE_ROW_ADJUSTMENTS_SQL = f"""
    SELECT log_type, order_month, producercode, c.ratio AS closed_ratio, r.ratio AS restated_ratio,
        coalesce(c.totalamount, 0) AS closed_amount, coalesce(r.totalamount, 0) AS restated_amount,
        (coalesce(r.amount, 0) - coalesce(c.amount, 0))::DOUBLE AS adjustment
    FROM ({BILLS}) c
    FULL JOIN ({build_bills_query(_ROWS_INCLUDING_LATE)}) r USING (log_type, order_month, producercode)
    WHERE c.ratio IS DISTINCT FROM r.ratio OR c.amount != r.amount"""

_ROWS_AT_MONTH_ENDS = f"""
    FROM (SELECT *, unnest([0, 1, 2]) AS months_after {CYCLE_ROWS})
    WHERE ingestion_yyyymmdd <= {yyyymmdd(month_end("firstorderdate", "months_after"))}"""

MONTH_END_ACCRUALS_SQL = f"""
    SELECT log_type, order_month, months_after, {month_end("first_day", "months_after")} AS as_of,
        coalesce(sum(quotes), 0)::BIGINT AS quotes, coalesce(sum(binds), 0)::BIGINT AS binds,
        count(*) FILTER (ratio < 50) AS billed_producers,
        coalesce(sum(amount), 0)::DOUBLE AS accrued_amount
    FROM (SELECT DISTINCT log_type, order_month, date_trunc('month', firstorderdate) AS first_day,
        unnest([0, 1, 2]) AS months_after {CYCLE_ROWS})
    LEFT JOIN ({build_bills_query(_ROWS_AT_MONTH_ENDS, "log_type, order_month, months_after")})
        USING (log_type, order_month, months_after)
    GROUP BY ALL"""

THRESHOLD_SWEEP_SQL = f"""
    SELECT log_type, order_month, threshold, count(*) FILTER (ratio < threshold) AS billed_producers,
        sum(if(ratio < threshold, quotes - binds, 0))::BIGINT AS charged_quotes,
        sum(if(ratio < threshold, exposure, 0))::DOUBLE AS totalamount
    FROM (SELECT *, unnest(range(101))::INT AS threshold FROM ({BILLS}))
    GROUP BY ALL"""

EXPENSE_ROLLUP_SQL = f"""
    SELECT * REPLACE (coalesce(log_type, '*') AS log_type, coalesce(order_month, 0) AS order_month,
        coalesce(basestate, '*') AS basestate)
    FROM (
        SELECT (3 - bit_count(grouping(log_type, order_month, basestate)))::INT AS depth,
            log_type, order_month, basestate, count(*) AS quotes,
            coalesce(sum(drivers), 0)::BIGINT AS drivers, coalesce(sum(spend), 0)::DOUBLE AS spend,
            coalesce(sum(spend) FILTER (bound), 0)::DOUBLE AS bound_spend,
            coalesce(sum(amount), 0)::DOUBLE AS recovered_spend,
            coalesce(sum(spend) FILTER (NOT bound AND ratio >= 50), 0)::DOUBLE AS absorbed_spend
        FROM ({CHARGES})
        GROUP BY ROLLUP (log_type, order_month, basestate))"""

REPRICE_BILLS_SQL = f"""
    SELECT * EXCLUDE (owed, repriced), owed::DOUBLE AS totalamount,
        repriced::DOUBLE AS repriced_amount, (repriced - owed)::DOUBLE AS difference
    FROM (
        SELECT log_type, order_month, producercode,
            count(*) FILTER (c.costperreport IS NULL) AS unlisted_quotes,
            count(*) FILTER (c.costperreport != q.costperreport::DECIMAL(24,4)) AS repriced_quotes,
            {cents("sum(spend)")} AS owed,
            {cents("sum(coalesce(drivers * c.costperreport, spend))")} AS repriced
        FROM ({CHARGES}) q
        LEFT JOIN report_costs c ON c.basestate = q.basestate AND c.reporttype = upper(log_type)
        WHERE ratio < 50 AND NOT bound
        GROUP BY ALL)"""

WAIVER_IMPACT_SQL = f"""
    SELECT * EXCLUDE (owed, in_full), if(ratio < 50, owed, 0)::DOUBLE AS totalamount,
        if(ratio < 50, in_full - owed, 0)::DOUBLE AS forgone_amount
    FROM (
        SELECT log_type, ingestion_yyyymm, producercode,
            {ratio("count(*) FILTER (policynumber != '')", "count(*)")} AS ratio,
            count(*) FILTER (policynumber = '' AND waived != 'N') AS hand_waived,
            count(*) FILTER (waived NOT IN ('Y', 'N')) AS unclear_waivers,
            {cents("sum(if(waived = 'N', spend, 0))")} AS owed,
            {cents("sum(if(policynumber = '', spend, 0))")} AS in_full
        FROM (
            SELECT *, coalesce(ordereddriversforcurrreq * costperreport::DECIMAL(24,4), 0) AS spend
            FROM ({TRANSACTION_REPORT_FROM_CSV_SQL}))
        GROUP BY ALL)
    WHERE hand_waived > 0"""

PRICE_HISTORY_SQL = """
    WITH sightings AS (
        SELECT *, row_number() OVER (PARTITION BY log_type, basestate ORDER BY seen_at, price) AS place
        FROM (SELECT DISTINCT log_type, basestate, currenttimestamp AS seen_at,
                coalesce(try_cast(costperreport AS DECIMAL(24,4))::DOUBLE, costperreport) AS price
            FROM order_log WHERE basestate != '' AND seen_at IS NOT NULL AND isfinite(costperreport))),
    runs AS (
        SELECT log_type, basestate, price, min(place) AS first_place, min(seen_at) AS valid_from
        FROM (SELECT *, place - row_number() OVER (PARTITION BY log_type, basestate, price ORDER BY place)
            AS run FROM sightings)
        GROUP BY log_type, basestate, price, run HAVING count(*) >= 5),
    periods AS (
        SELECT *, lead(valid_from) OVER (PARTITION BY log_type, basestate ORDER BY first_place) AS valid_to
        FROM (FROM runs QUALIFY price IS DISTINCT FROM
            lag(price) OVER (PARTITION BY log_type, basestate ORDER BY first_place)))
    SELECT p.log_type, p.basestate, valid_from, valid_to, p.price, count(*) AS sightings,
        count(*) FILTER (s.price != p.price) AS mispriced, c.costperreport::DOUBLE AS list_price
    FROM sightings s
    ASOF JOIN periods p ON s.log_type = p.log_type AND s.basestate = p.basestate AND place >= first_place
    LEFT JOIN report_costs c ON c.basestate = p.basestate AND c.reporttype = upper(p.log_type)
    GROUP BY ALL"""
