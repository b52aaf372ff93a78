"""DuckDB reference queries for the audit and reliability jobs, using their default parameters."""

from __future__ import annotations

from bindledger.operators.payloads import KNOWN_KEYS
from bindledger.plans.changes_sql import PUBLISH_AUDIT_SQL
from bindledger.plans.intake_sql import REQUEST_FAILURE_AUDIT_SQL
from bindledger.plans.shared_sql import PRICED_SAVES, SAVES, AUDIT_WITH_TIMESTAMPS

_AUDIT_ENTRY_COLUMNS = "pk, sk, status, event, correlationid, quoteid"

AUDIT_APPEND_SQL = f"""
    SELECT 'stored' AS origin, {_AUDIT_ENTRY_COLUMNS}, NULL AS reason FROM audit_log
    UNION ALL SELECT 'intake', {_AUDIT_ENTRY_COLUMNS}, reason FROM ({REQUEST_FAILURE_AUDIT_SQL})
    UNION ALL SELECT 'publish', {_AUDIT_ENTRY_COLUMNS}, reason FROM ({PUBLISH_AUDIT_SQL})"""

RETRIED_SAVES_SQL = f"""
    WITH marked AS (
        SELECT *, (received_at - INTERVAL 900 SECOND <= lag(received_at) OVER (
            PARTITION BY body ORDER BY received_at, request_id)) IS NOT TRUE AS is_original
        FROM ({PRICED_SAVES})),
    chained AS (
        SELECT *, sum(is_original::INT) OVER (
            PARTITION BY body ORDER BY received_at, request_id) AS chain_no
        FROM marked)
    SELECT request_id, first(request_id) OVER attempts AS original_request_id,
        (row_number() OVER attempts)::INT AS attempt,
        (epoch_us(received_at) - first(epoch_us(received_at)) OVER attempts) / 1e6 AS delay_seconds,
        currentrequestcharge AS extra_charge
    FROM chained
    WINDOW attempts AS (PARTITION BY body, chain_no ORDER BY received_at, request_id)
    QUALIFY attempt > 1"""

FAILED_SAVE_REPLAY_SQL = """
    SELECT correlationid, count(*) OVER tries AS attempts, min(sk) OVER tries AS first_sk,
        sk AS last_sk, event, regexp_replace(pk, '#Failure$', '') AS reporttype, quoteid, payload
    FROM audit_log ANTI JOIN order_log USING (correlationid)
    WHERE status = 'Failure' AND payload IS NOT NULL AND correlationid != ''
    WINDOW tries AS (PARTITION BY correlationid)
    QUALIFY row_number() OVER (tries ORDER BY sk DESC, pk DESC) = 1"""

UNLANDED_PUBLISHES_SQL = """
    SELECT audit_day, count(*) AS published, count(*) FILTER (log_rows = 0) AS missing,
        count(*) FILTER (log_rows = 1) AS landed_once,
        count(*) FILTER (log_rows > 1) AS landed_repeatedly,
        count(*) FILTER (log_rows > 0 AND own_rows = 0) AS wrong_quote
    FROM (
        SELECT p.*, count(log.log_type) AS log_rows, count(*) FILTER (log.quoteid = p.pk) AS own_rows
        FROM (SELECT pk, correlationid, left(min(sk), 10) AS audit_day FROM audit_log
            WHERE status = 'Success' AND correlationid != '' GROUP BY ALL) p
        LEFT JOIN order_log log USING (correlationid)
        GROUP BY ALL)
    GROUP BY ALL"""

FAILURE_BURSTS_SQL = f"""
    SELECT event, min(utc) AS started_at, max(utc) AS ended_at, count(*) AS failures,
        count(DISTINCT nullif(quoteid, '')) AS quotes
    FROM (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY event ORDER BY utc) AS burst
        FROM (
            SELECT *,
                utc - INTERVAL 600 SECOND > lag(utc) OVER (PARTITION BY event ORDER BY utc) AS opens
            FROM (SELECT coalesce(event, '') AS event, utc, quoteid FROM ({AUDIT_WITH_TIMESTAMPS})
                WHERE status = 'Failure')))
    GROUP BY event, burst HAVING count(*) >= 3"""

PAYLOAD_FIELD_DRIFT_SQL = f"""
    WITH accepted AS ({SAVES})
    SELECT member.key AS field_name,
        CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type) END AS json_type,
        field_name IN {KNOWN_KEYS} AS is_known, count(*) AS saves,
        count(*) / (SELECT count(*) FROM accepted) AS save_share,
        min(received_at) AS first_seen, max(received_at) AS last_seen
    FROM accepted, json_each(billing) member
    GROUP BY field_name, json_type"""
