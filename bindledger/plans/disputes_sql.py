"""DuckDB reference queries for the dispute checks, using their default parameters."""

from __future__ import annotations

from bindledger.plans.shared_sql import (
    BILLS,
    CHARGES,
    CYCLE_ROWS,
    QUOTES,
    cents,
    counter_key,
    ratio,
    normalize_producer_code,
)

COUNTER_DRIFT_SQL = f"""
    SELECT pk, sk, ordercounter AS stored_orders, bindcounter AS stored_binds,
        bindratio AS stored_ratio, quotes AS billed_quotes, binds AS billed_binds,
        ratio AS billed_ratio,
        CASE WHEN c.pk IS NULL THEN 'no_counter' WHEN b.pk IS NULL THEN 'no_bill'
            WHEN (bindratio < 50) != (ratio < 50) THEN 'misleading'
            WHEN ordercounter = quotes AND bindcounter = binds AND bindratio = ratio THEN 'equal'
            ELSE 'drifted' END AS verdict
    FROM producer_counters c
    FULL JOIN (SELECT *, {counter_key("upper(log_type)")} FROM ({BILLS})) b USING (pk, sk)"""

CHARGE_RECONCILIATION_SQL = """
    SELECT log_type, quoteid, saves, summed::DOUBLE AS summed_charges,
        logged::DOUBLE AS logged_total, (logged - summed)::DOUBLE AS gap
    FROM (
        SELECT log_type, quoteid, count(*) AS saves,
            coalesce(sum(try_cast(billingamount AS DECIMAL(24,4))), 0) AS summed
        FROM (SELECT DISTINCT log_type, quoteid, correlationid, currenttimestamp, billingamount
            FROM order_log)
        GROUP BY ALL)
    JOIN (SELECT log_type, quoteid, coalesce(max(try_cast(totalcharge AS DECIMAL(24,4))), 0) AS logged
        FROM order_log GROUP BY ALL) USING (log_type, quoteid)
    WHERE quoteid != '' AND logged != summed"""

DOUBLE_BILLED_QUOTES_SQL = f"""
    SELECT log_type, quoteid, count(*) AS times_billed, min(order_month) AS first_month,
        max(order_month) AS last_month, count(DISTINCT producercode) AS producers,
        sum(amount)::DOUBLE AS billed_amount,
        (sum(amount) - first(amount ORDER BY order_month))::DOUBLE AS repeat_amount
    FROM ({CHARGES}) WHERE amount > 0
    GROUP BY log_type, quoteid HAVING count(*) > 1"""

CROSS_TYPE_BIND_GAPS_SQL = f"""
    SELECT q.log_type, q.order_month, q.quoteid, q.producercode,
        other.policynumber AS other_policynumber, q.amount::DOUBLE AS amount
    FROM ({CHARGES}) q JOIN order_log other ON other.quoteid = q.quoteid
        AND other.log_type != q.log_type
        AND other.ingestion_yyyymmdd <= strftime(q.close_date, '%Y%m%d')::INT
    WHERE q.amount > 0
    QUALIFY other.policynumber != '' AND row_number() OVER (
        PARTITION BY q.log_type, q.order_month, q.quoteid
        ORDER BY other.currenttimestamp DESC NULLS FIRST, other.policynumber DESC NULLS LAST) = 1"""

QUOTE_TRANSFERS_SQL = f"""
    SELECT log_type, from_producer, producercode AS to_producer, count(*) AS quotes,
        count(*) FILTER (bound) AS binds, sum(amount)::DOUBLE AS charged_amount
    FROM ({CHARGES}) JOIN (
        SELECT log_type, order_month, quoteid,
            first(producercode ORDER BY currenttimestamp NULLS LAST, producercode) AS from_producer
        {CYCLE_ROWS} GROUP BY ALL) USING (log_type, order_month, quoteid)
    WHERE quoteid != '' AND from_producer != '' AND producercode NOT IN ('', from_producer)
    GROUP BY ALL"""

SPLIT_PRODUCER_CODES_SQL = f"""
    WITH apart AS (
        SELECT log_type, order_month, {normalize_producer_code("producercode")} AS code,
            count(*) AS spellings, sum(amount) AS billed
        FROM ({BILLS}) GROUP BY ALL),
    together AS (
        SELECT log_type, order_month, {normalize_producer_code("producercode")} AS code,
            {ratio("count(*) FILTER (bound)", "count(*)")} AS joint_ratio,
            if(joint_ratio < 50, {cents("sum(if(bound, 0, spend))")}, 0) AS due
        FROM ({QUOTES}) GROUP BY log_type, order_month, code)
    SELECT log_type, order_month, code AS producercode, spellings, joint_ratio,
        billed::DOUBLE AS billed_amount, due::DOUBLE AS joint_amount,
        (due - billed)::DOUBLE AS adjustment
    FROM apart JOIN together USING (log_type, order_month, code) WHERE spellings > 1"""
