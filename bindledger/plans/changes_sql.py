"""DuckDB reference queries for the change feed jobs. Unmarshalled JSON output is not supported."""

from __future__ import annotations

from bindledger.plans.shared_sql import (
    MONEY,
    boolean,
    us_timestamp,
    audit_sort_key,
    json_object,
    month_end,
    us_date,
    yyyymmdd,
)


def tagged_text(key: str, json_column: str = "billing") -> str:
    """Return a SQL expression that extracts a DynamoDB-typed attribute from a JSON column as text."""
    tag_exprs = (f"{json_column} ->> '$.{key}.{tag}'" for tag in ("S", "N", "BOOL"))
    return f"coalesce({', '.join(tag_exprs)})"


def _integer_field(key: str) -> str:
    return rf"""CASE WHEN regexp_full_match(billing ->> '$.{key}.S', '\d+')
        OR regexp_full_match(billing ->> '$.{key}.N', '-?\d+(\.0*)?')
        THEN try_cast({tagged_text(key)} AS INT) END"""


def _money_field(key: str) -> str:
    return f"coalesce(try_cast(image ->> '$.{key}.N' AS {MONEY}), 0)"


_RECORDS = f"""
    WITH batches AS (
        SELECT DISTINCT batch_id, arrived_at,
            try_cast(({json_object("batch_json")}) -> 'Records' AS JSON[]) AS records
        FROM change_feed),
    unpacked AS (
        SELECT batch_id, arrived_at, unnest(records) AS record,
            (generate_subscripts(records, 1) - 1)::INT AS record_index
        FROM batches
        UNION ALL SELECT batch_id, arrived_at, NULL, -1 FROM batches WHERE records IS NULL)
    SELECT *, record ->> 'eventName' AS event_name, record -> '$.dynamodb.NewImage' AS image,
        record -> '$.dynamodb.OldImage' AS old_image, image -> '$.payload.M.billing.M' AS billing
    FROM unpacked"""

TRIAGED_RECORDS = f"""
    SELECT *, CASE
        WHEN record_index = -1 THEN 'bad_batch'
        WHEN event_name = 'REMOVE' THEN 'remove'
        WHEN (image -> 'payload') IS NULL THEN 'no_payload'
        WHEN (image ->> '$.PK.S') = 'v0ProducerCode#' || {tagged_text("reportType")} THEN 'counter'
        WHEN list_has_all(json_keys(billing), ['quoteID', 'producerCode', 'reportType']) IS NOT TRUE
            THEN 'bad_payload'
        WHEN list_count(json_extract_string(image, ['$.PK.S', '$.SK.S', '$.ReportType.S',
            '$.CorrelationID.S', '$.chargeUpdatedFlag.BOOL'])) < 5 THEN 'missing_attribute'
        WHEN 'firstOrderDate' IN json_keys(billing) AND {tagged_text("firstOrderDate")} IS DISTINCT FROM ''
            AND {us_date(tagged_text("firstOrderDate"))} IS NULL THEN 'bad_date'
        ELSE 'publish' END AS outcome
    FROM ({_RECORDS})"""

CHANGE_TRIAGE_SQL = f"""
    SELECT batch_id, record_index, event_name, {tagged_text("dynamodb.Keys.PK", "record")} AS pk,
        {tagged_text("dynamodb.Keys.SK", "record")} AS sk, outcome
    FROM ({TRIAGED_RECORDS})"""

PUBLISH_AUDIT_SQL = f"""
    SELECT batch_id, record_index,
        if(failed, coalesce({tagged_text("reportType")}, 'UNKNOWN') || '#Failure', image ->> '$.PK.S') AS pk,
        {audit_sort_key("arrived_at")} AS sk, if(failed, 'Failure', 'Success') AS status,
        'SaveBilling/Kinesis' AS event, {tagged_text("CorrelationID", "image")} AS correlationid,
        if(failed, {tagged_text("quoteID")}, NULL) AS quoteid, if(failed, outcome, NULL) AS reason
    FROM (SELECT *, outcome IN ('bad_batch', 'bad_payload', 'missing_attribute', 'bad_date') AS failed
        FROM ({TRIAGED_RECORDS}))
    WHERE failed OR (outcome = 'publish' AND event_name = 'INSERT'
        AND (image ->> '$.PK.S') = (billing ->> '$.quoteID.S'))"""

LAND_ORDER_LOG_SQL = f"""
    SELECT {tagged_text("producerCode")} AS producercode, {tagged_text("lob")} AS lob,
        {tagged_text("baseState")} AS basestate, {tagged_text("quoteID")} AS quoteid,
        {_money_field("currentRequestCharge")}::DOUBLE AS billingamount,
        {_integer_field("totalDrivers")} AS totaldrivers,
        {_integer_field("totalOrderedDrivers")} AS totalordereddrivers,
        {_integer_field("orderedDriversForCurrReq")} AS ordereddriversforcurrreq,
        {_money_field("costPerReport")}::DOUBLE AS costperreport,
        {us_date(tagged_text("firstOrderDate"))} AS firstorderdate,
        {month_end("firstorderdate")} AS closedate, arrived_at AS currenttimestamp,
        {us_date(tagged_text("startDate"))} AS startdate, image ->> '$.ReportType.S' AS reporttype,
        {us_timestamp(tagged_text("orderDate"), tagged_text("orderTime"))} AS orderdate,
        {us_timestamp(tagged_text("quoteDate"), tagged_text("quoteTime"))} AS quotedate,
        {boolean(tagged_text("policyIssued"))} AS policyissued,
        {us_timestamp(tagged_text("policyIssueDate"), tagged_text("policyIssueTime"))} AS policyissuedate,
        {tagged_text("policyNumber")} AS policynumber, image ->> '$.CorrelationID.S' AS correlationid,
        {boolean(tagged_text("shallOrderFlag"))} AS shallorderflag,
        {_money_field("totalCharge")}::DOUBLE AS totalcharge,
        lower(reporttype) AS log_type, {yyyymmdd("arrived_at")} AS ingestion_yyyymmdd
    FROM ({TRIAGED_RECORDS}) WHERE outcome = 'publish'"""


def _build_leaves_query(image_column: str, condition: str = "true") -> str:
    return f"""
    WITH RECURSIVE nodes AS (
        SELECT batch_id, record_index, member.key AS leaf_path, member.value
        FROM (FROM ({_RECORDS}) WHERE {condition}), json_each({image_column}) member
        UNION ALL
        SELECT batch_id, record_index, leaf_path || '.' || member.key, member.value
        FROM nodes, json_each(coalesce(nodes.value -> '$.M', nodes.value -> '$.L')) member)
    SELECT batch_id, record_index, leaf_path, json_keys(value)[1] AS tag,
        coalesce(value ->> 'S', value ->> 'N', value ->> 'BOOL') AS written
    FROM nodes WHERE tag NOT IN ('M', 'L') OR (value ->> tag) IN ('{{}}', '[]')"""


DECODE_CHANGE_IMAGES_SQL = f"""
    SELECT batch_id, record_index, leaf_path, tag, if(tag = 'S', written, NULL) AS text_value,
        if(tag = 'N', try_cast(written AS DOUBLE), NULL) AS number_value,
        if(tag = 'BOOL', written = 'true', NULL) AS bool_value
    FROM ({_build_leaves_query("image")})"""

_IS_UPDATE = "event_name = 'MODIFY' AND image IS NOT NULL AND old_image IS NOT NULL"

CHANGE_FIELD_DIFFS_SQL = f"""
    SELECT batch_id, record_index, leaf_path,
        o.tag AS old_tag, o.written AS old_value, n.tag AS new_tag, n.written AS new_value
    FROM ({_build_leaves_query("old_image", _IS_UPDATE)}) o
    FULL JOIN ({_build_leaves_query("image", _IS_UPDATE)}) n USING (batch_id, record_index, leaf_path)
    WHERE o.tag IS DISTINCT FROM n.tag OR o.written IS DISTINCT FROM n.written"""

CHANGE_FEED_GAPS_SQL = f"""
    WITH checked AS (
        SELECT arrived_at::DATE AS arrival_day, lag(event_name) OVER item AS previous,
            CASE WHEN previous IS NOT NULL THEN previous != 'REMOVE'
                WHEN NOT starts_with(pk, 'v0ProducerCode#') THEN stored.pk IS NOT NULL END AS existed,
            CASE WHEN event_name = 'INSERT' AND existed THEN 'remove'
                WHEN event_name != 'INSERT' AND NOT existed THEN 'insert'
                WHEN old_image::VARCHAR != lag(image::VARCHAR) OVER item THEN 'update'
                WHEN previous IS NULL AND ((old_image ->> '$.CorrelationID.S') != correlationid
                    OR try_cast(old_image ->> '$.totalCharge.N' AS {MONEY}) != totalcharge)
                THEN 'update' END AS lost
        FROM (SELECT *, {tagged_text("dynamodb.Keys.PK", "record")} AS pk,
            {tagged_text("dynamodb.Keys.SK", "record")} AS sk FROM ({_RECORDS}))
        LEFT JOIN quote_store stored USING (pk, sk)
        WHERE pk IS NOT NULL AND sk IS NOT NULL AND event_name IS NOT NULL
        WINDOW item AS (PARTITION BY pk, sk ORDER BY batch_id, record_index))
    SELECT arrival_day, count(*) AS records, count(previous) AS compared,
        count(*) FILTER (lost = 'insert') AS lost_insert,
        count(*) FILTER (lost = 'update') AS lost_update,
        count(*) FILTER (lost = 'remove') AS lost_remove
    FROM checked GROUP BY ALL"""
