"""DuckDB reference queries for the agency reports, using their default parameters."""

from __future__ import annotations

from bindledger.plans.shared_sql import BILLS, month_end, ratio, yyyymm, yyyymmdd

_NUMBERED_BILLS = (
    f"SELECT *, order_month // 100 * 12 + order_month % 100 AS month_no FROM ({BILLS})"
)

PRODUCER_STATEMENTS_SQL = f"""
    WITH bills AS ({BILLS})
    SELECT producercode, order_month, close_date, m.ratio AS mvr_ratio, c.ratio AS clue_ratio,
        coalesce(m.totalamount, 0) AS mvr_amount, coalesce(c.totalamount, 0) AS clue_amount,
        (coalesce(m.amount, 0) + coalesce(c.amount, 0))::DOUBLE AS total_due,
        (sum(coalesce(m.amount, 0) + coalesce(c.amount, 0)) OVER (
            PARTITION BY producercode, order_month // 100 ORDER BY order_month))::DOUBLE
            AS year_to_date
    FROM (FROM bills WHERE log_type = 'mvr') m
    FULL JOIN (FROM bills WHERE log_type = 'clue') c USING (producercode, order_month, close_date)"""

BIND_SHORTFALL_SQL = f"""
    SELECT log_type, order_month, producercode, quotes, binds, ratio, totalamount,
        min(more) AS binds_needed, close_date,
        {yyyymmdd("close_date")} > max(latest_day) AS still_open
    FROM (SELECT *, unnest(range(quotes - binds + 1)) AS more,
            (SELECT max(ingestion_yyyymmdd) FROM order_log) AS latest_day
        FROM ({BILLS}) WHERE ratio < 50)
    WHERE {ratio("binds + more", "quotes")} >= 50
    GROUP BY log_type, order_month, producercode, quotes, binds, ratio, totalamount, close_date"""

TOP_BILLED_PRODUCERS_SQL = f"""
    SELECT log_type, order_month,
        (row_number() OVER (all_bills ORDER BY amount DESC, producercode))::INT AS place,
        producercode, ratio, totalamount,
        totalamount / (sum(amount) OVER all_bills)::DOUBLE AS cycle_share
    FROM ({BILLS}) WHERE amount > 0
    WINDOW all_bills AS (PARTITION BY log_type, order_month)
    QUALIFY place <= 10"""

BILLED_STREAKS_SQL = f"""
    SELECT log_type, producercode, min(order_month) AS first_month, max(order_month) AS last_month,
        count(*)::INT AS streak_months, sum(quotes)::BIGINT AS quotes, sum(binds)::BIGINT AS binds,
        sum(amount)::DOUBLE AS totalamount, min(ratio) AS lowest_ratio
    FROM (
        SELECT *, month_no - rank() OVER (PARTITION BY log_type, producercode ORDER BY month_no) AS run
        FROM ({_NUMBERED_BILLS}) WHERE ratio < 50)
    GROUP BY log_type, producercode, run HAVING count(*) >= 3"""

TRAILING_BIND_RATIO_SQL = f"""
    WITH bills AS ({_NUMBERED_BILLS})
    SELECT b.log_type, b.order_month, b.producercode, b.ratio,
        sum(e.quotes)::BIGINT AS trailing_quotes, sum(e.binds)::BIGINT AS trailing_binds,
        {ratio("trailing_binds", "trailing_quotes")} AS trailing_ratio,
        b.ratio - max(e.ratio) FILTER (e.month_no = b.month_no - 1) AS ratio_change
    FROM bills b JOIN bills e USING (log_type, producercode)
    WHERE b.month_no - e.month_no BETWEEN 0 AND 2
    GROUP BY b.log_type, b.order_month, b.producercode, b.ratio"""

ORDER_VOLUME_SPIKES_SQL = """
    WITH daily AS (
        SELECT producercode, firstorderdate AS order_day, count(DISTINCT quoteid) AS quotes
        FROM order_log WHERE producercode != '' AND quoteid != '' AND firstorderdate IS NOT NULL
        GROUP BY ALL)
    SELECT producercode, order_day, quotes, recent / 28 AS baseline
    FROM (
        SELECT d.*, max(d.order_day - e.order_day) AS age,
            sum(if(d.order_day - e.order_day BETWEEN 1 AND 28, e.quotes, 0)) AS recent
        FROM daily d JOIN daily e USING (producercode) WHERE d.quotes >= 5 GROUP BY ALL)
    WHERE age >= 28 AND quotes * 28 > 5 * recent"""

BIND_COHORTS_SQL = f"""
    SELECT log_type, {yyyymm("began")} AS order_month, count(*) AS quotes,
        count(*) FILTER (bind_day <= began) AS bound_0,
        count(*) FILTER (bind_day <= began + 7) AS bound_7,
        count(*) FILTER (bind_day <= began + 30) AS bound_30,
        count(*) FILTER (bind_day <= began + 60) AS bound_60,
        count(*) FILTER (bind_day <= {month_end("began")}) AS bound_by_close,
        count(*) FILTER (bind_day > {month_end("began")}) AS bound_after_close
    FROM (
        SELECT log_type, quoteid, min(firstorderdate) AS began,
            (min(currenttimestamp) FILTER (policynumber != ''))::DATE AS bind_day
        FROM order_log WHERE quoteid != '' GROUP BY ALL)
    WHERE began IS NOT NULL GROUP BY ALL"""
