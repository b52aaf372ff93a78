"""DuckDB reference queries for the streaming jobs' output once caught up, using default parameters."""

from __future__ import annotations

from bindledger.plans.changes_sql import (
    LAND_ORDER_LOG_SQL,
    TRIAGED_RECORDS,
    tagged_text,
)
from bindledger.plans.intake_sql import LATEST_SAVES, REQUEST_FAILURE_AUDIT_SQL
from bindledger.plans.shared_sql import (
    BILLS,
    REQUESTS,
    EVENT_COUNTERS,
    EVENTS,
    IS_LATEST_SAVE,
    LEDGER,
    MONEY,
    AUDIT_WITH_TIMESTAMPS,
    counter_key,
    field,
    integer,
    ratio,
    us_date,
    yyyymm,
    yyyymmdd,
)

STREAM_REQUEST_INTAKE_SQL = f"""
    SELECT request_id,
        CASE WHEN outcome = 'accepted' THEN route || 's' WHEN route = 'save' THEN 'audit'
            ELSE 'rejects' END AS destination,
        outcome, correlation_id, if(destination = 'audit', a.quoteid, c.quoteid) AS quoteid,
        a.pk AS audit_pk, a.sk AS audit_sk
    FROM ({REQUESTS}) c LEFT JOIN ({REQUEST_FAILURE_AUDIT_SQL}) a USING (request_id)"""

STREAM_SAVE_QUOTES_SQL = f"""
    WITH saved AS ({LATEST_SAVES})
    SELECT pk, sk, saves, correlation_id AS correlationid, received_at AS last_saved_at, totalcharge
    FROM saved
    UNION ALL
    SELECT pk, sk, 0, correlationid, NULL, totalcharge FROM quote_store ANTI JOIN saved USING (pk, sk)"""

STREAM_FAILURE_RATES_SQL = f"""
    SELECT time_bucket(INTERVAL 15 MINUTE, received_at) - to_minutes(back) AS window_start, route,
        count(*) AS calls, count(*) FILTER (outcome != 'accepted') AS rejected,
        rejected / calls AS failure_rate, rejected >= 3 AND rejected * 5 >= calls AS alarm
    FROM (SELECT received_at, outcome, coalesce(route, 'other') AS route,
        unnest([0, 15, 30, 45]) AS back FROM ({REQUESTS}))
    GROUP BY window_start, route"""

STREAM_REQUESTS_TO_COUNTERS_SQL = f"""
    SELECT reporttype, order_month, producercode, count(*) AS ordercounter,
        count(*) FILTER ({field("policyNumber")} != '') AS bindcounter,
        {ratio("bindcounter", "ordercounter")} AS bindratio, sum(totalcharge)::{MONEY} AS totalcharge
    FROM (
        FROM ({LEDGER})
        WHERE quoteid != '' AND reporttype != '' AND 'producerCode' IN json_keys(billing)
            AND (order_month IS NOT NULL OR {field("firstOrderDate")} = ''
                OR 'firstOrderDate' NOT IN json_keys(billing))
        QUALIFY {IS_LATEST_SAVE})
    WHERE order_month IS NOT NULL
    GROUP BY reporttype, order_month, producercode"""

STREAM_FAN_OUT_SQL = f"""
    SELECT unnest(['events', 'log']) AS consumer, * FROM (
        SELECT reporttype, coalesce(producercode, '') AS producercode, count(*) AS written_rows,
            count(DISTINCT quoteid) AS quotes, sum(billingamount::{MONEY})::{MONEY} AS charges
        FROM ({LAND_ORDER_LOG_SQL}) GROUP BY ALL)"""

STREAM_FRESH_EVENTS_SQL = f"""
    SELECT sequence_number, partition_key,
        (epoch_us(read_at) - epoch_us(arrived_at)) / 1e6 AS age_seconds,
        quoteid, reporttype, correlationid
    FROM ({EVENTS}) WHERE age_seconds <= 86400"""

_PUBLISHED = f"""
    SELECT batch_id, record_index, arrived_at, {tagged_text("quoteID")} AS quoteid,
        image ->> '$.ReportType.S' AS reporttype, image ->> '$.CorrelationID.S' AS correlationid, billing
    FROM ({TRIAGED_RECORDS}) WHERE outcome = 'publish'"""

STREAM_FROM_LATEST_SQL = f"""
    FROM (
        SELECT unnest(['events', 'log']) AS consumer, batch_id AS source_id, record_index, arrived_at,
            quoteid, reporttype, correlationid
        FROM ({_PUBLISHED})
        UNION ALL
        SELECT 'fresh', sequence_number, 0, arrived_at, quoteid, reporttype, correlationid
        FROM ({EVENTS}) WHERE read_at <= arrived_at + INTERVAL 1 DAY)
    WHERE arrived_at >= TIMESTAMP '2024-01-01'"""

STREAM_FEED_TO_LOOKUPS_SQL = f"""
    WITH states AS (
        SELECT reporttype, coalesce({tagged_text("producerCode")}, '') AS producercode,
            {yyyymm(us_date(tagged_text("firstOrderDate")))} AS order_month,
            {tagged_text("policyNumber")} != '' AS bound
        FROM ({_PUBLISHED}) WHERE quoteid != '' AND reporttype != ''
        QUALIFY row_number() OVER (PARTITION BY quoteid, reporttype
            ORDER BY arrived_at DESC, batch_id DESC, record_index DESC) = 1),
    calls AS (
        SELECT concat('v0ProducerCode#', params['reporttype']) AS pk, count(*) AS lookups,
            concat('OrderMonth#', params['ordermonth'], '#OrderYear#', params['orderyear'],
                '#ProducerCode#', params['producercode']) AS sk
        FROM ratio_lookups GROUP BY ALL)
    SELECT pk, sk, count(*) AS ordercounter, count(*) FILTER (bound) AS bindcounter,
        {ratio("bindcounter", "ordercounter")} AS bindratio, coalesce(max(lookups), 0) AS lookups
    FROM (SELECT {counter_key("reporttype")}, bound FROM states WHERE order_month IS NOT NULL)
    LEFT JOIN calls USING (pk, sk)
    GROUP BY pk, sk"""

STREAM_CONSUMER_CATCH_UP_SQL = f"""
    SELECT *, outcome = 'consumed' AND coalesce(quoteid != '' AND reporttype != '', false)
        AND row_number() OVER (PARTITION BY quoteid, reporttype, outcome
            ORDER BY arrived_at DESC, batch_id DESC, record_index DESC) = 1 AS is_current
    FROM (
        SELECT batch_id, record_index, {tagged_text("producerCode")} AS partition_key, quoteid, reporttype,
            arrived_at, read_at,
            CASE WHEN read_at IS NULL THEN 'waiting'
                WHEN read_at > arrived_at + INTERVAL 2592000 SECOND THEN 'expired'
                ELSE 'consumed' END AS outcome
        FROM ({_PUBLISHED})
        ASOF LEFT JOIN unnest(['2023-12-01', '2024-02-01', '2024-03-15']::TIMESTAMP[]) clocks(read_at)
            ON arrived_at <= read_at)"""

STREAM_PRODUCER_COUNTERS_SQL = EVENT_COUNTERS

STREAM_DAILY_SPEND_SQL = f"""
    SELECT arrived_at::DATE AS spend_day, producercode, coalesce(reporttype, '') AS reporttype,
        count(*) AS saves,
        coalesce(sum(try_cast({field("currentRequestCharge")} AS {MONEY})), 0)::{MONEY} AS spend
    FROM (
        FROM ({EVENTS}) WHERE json_type(billing) = 'OBJECT'
        QUALIFY coalesce(correlationid, '') = ''
            OR row_number() OVER (PARTITION BY correlationid ORDER BY arrived_at, sequence_number) = 1)
    GROUP BY ALL"""

STREAM_THRESHOLD_ALERTS_SQL = f"""
    WITH usable AS (
        SELECT quoteid, reporttype, order_month, producercode, bound, arrived_at, sequence_number
        FROM ({EVENTS}) WHERE quoteid != '' AND reporttype != ''),
    seen AS (
        SELECT *, row_number() OVER (PARTITION BY alert_day, quoteid, reporttype
            ORDER BY arrived_at DESC, sequence_number DESC) = 1 AS stands
        FROM (SELECT DISTINCT arrived_at::DATE AS alert_day FROM usable)
        JOIN usable ON arrived_at::DATE <= alert_day),
    counters AS (
        SELECT reporttype, order_month, producercode, alert_day,
            count(*) FILTER (stands) AS ordercounter, count(*) FILTER (stands AND bound) AS bindcounter,
            {ratio("bindcounter", "ordercounter")} AS bindratio,
            if(bindratio < 50, 'at_risk', 'cleared') AS alert
        FROM seen WHERE order_month IS NOT NULL
        GROUP BY reporttype, order_month, producercode, alert_day)
    SELECT reporttype, order_month, producercode, alert_day, alert, ordercounter, bindcounter, bindratio
    FROM counters
    QUALIFY alert != lag(alert, 1, 'cleared') OVER (
        PARTITION BY reporttype, order_month, producercode ORDER BY alert_day)"""

STREAM_QUOTE_SESSIONS_SQL = f"""
    SELECT quoteid, min(arrived_at) AS session_start, max(arrived_at) AS session_end,
        count(*) AS event_count, max({integer("totalOrderedDrivers")}) AS peak_drivers,
        bool_or(bound) AS any_bound
    FROM (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY quoteid ORDER BY arrived_at) AS run
        FROM (
            SELECT *, arrived_at - INTERVAL 30 MINUTE
                > lag(arrived_at) OVER (PARTITION BY quoteid ORDER BY arrived_at) AS opens
            FROM ({EVENTS}) WHERE quoteid != ''))
    GROUP BY quoteid, run"""

STREAM_AUDIT_MATCH_SQL = f"""
    SELECT pk, sk, a.correlationid, utc AS audited_at, count(log.log_type) AS log_rows,
        min(ingestion_yyyymmdd) AS first_ingestion
    FROM ({AUDIT_WITH_TIMESTAMPS}) a
    LEFT JOIN (FROM order_log WHERE correlationid != '') log ON log.correlationid = a.correlationid
        AND currenttimestamp BETWEEN utc - INTERVAL 300 SECOND AND utc + INTERVAL 300 SECOND
    WHERE status = 'Success' GROUP BY ALL"""

STREAM_CYCLE_CLOSE_SQL = f"""
    SELECT log_type, order_month, producercode, close_date, quotes, binds, ratio, totalamount
    FROM ({BILLS})
    WHERE {yyyymmdd("close_date")} < (SELECT max(ingestion_yyyymmdd) FROM order_log)"""
