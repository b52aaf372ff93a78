"""DuckDB reference queries for the expected output of the intake jobs."""

from __future__ import annotations

from bindledger.plans.shared_sql import (
    REQUESTS,
    IS_LATEST_SAVE,
    LEDGER,
    PRICED_SAVES,
    SAVES,
    boolean,
    us_timestamp,
    audit_sort_key,
    field,
    integer,
    json_object,
    us_date,
)


def _select_text_fields(keys: str) -> str:
    return ", ".join(f"{field(key)} AS {key.lower()}" for key in keys.split())


_ACCEPTED_GETS = f"FROM ({REQUESTS}) WHERE route = 'get' AND outcome = 'accepted'"

REQUEST_INTAKE_SQL = f"""
    SELECT request_id, route, outcome, correlation_id, 'APIGateway' AS source, quoteid, reporttype
    FROM ({REQUESTS})"""

FLATTEN_SAVES_SQL = f"""
    SELECT request_id, {_select_text_fields("quoteID producerCode lob baseState startDate reportType")},
        {_select_text_fields("orderDate orderTime quoteDate quoteTime")},
        {_select_text_fields("policyIssued policyIssueDate policyIssueTime policyNumber")},
        if('shallOrderFlag' IN json_keys(billing),
            {field("shallOrderFlag")}, {field("shallOrderflag")}) AS shallorderflag,
        {integer("tracker")} AS tracker,
        if('totalDrivers' IN json_keys(billing),
            {integer("totalDrivers")}, {integer("totalDriver")}) AS totaldrivers,
        body AS payload, resource, correlation_id
    FROM ({SAVES})"""

PARSE_PAYLOADS_SQL = f"""
    SELECT request_id, {_select_text_fields("producerCode lob baseState quoteID reportType policyNumber")},
        {integer("totalDrivers")} AS totaldrivers,
        {integer("totalOrderedDrivers")} AS totalordereddrivers,
        {integer("orderedDriversForCurrReq")} AS ordereddriversforcurrreq,
        {integer("tracker")} AS tracker,
        {boolean(field("policyIssued"))} AS policyissued,
        {boolean(field("shallOrderFlag"))} AS shallorderflag,
        {us_date(field("firstOrderDate"))} AS firstorderdate,
        {us_date(field("startDate"))} AS startdate,
        {us_timestamp(field("orderDate"), field("orderTime"))} AS orderdate,
        {us_timestamp(field("quoteDate"), field("quoteTime"))} AS quotedate,
        {us_timestamp(field("policyIssueDate"), field("policyIssueTime"))} AS policyissuedate,
        [struct_pack(
            firstname := d ->> 'firstName', dob := d ->> 'DOB', lastname := d ->> 'lastName',
            licensenumber := d ->> 'licenseNumber', licensetype := d ->> 'licenseType',
            violation := [struct_pack(
                occurrencedate := v ->> 'occurrenceDate', convictiondate := v ->> 'convictionDate',
                incidentcategory := v ->> 'incidentCategory')
                FOR v IN try_cast(json_extract(d, 'violation') AS JSON[])])
            FOR d IN try_cast(json_extract(billing, 'driver') AS JSON[])] AS driver
    FROM ({SAVES})"""

REQUEST_FAILURE_AUDIT_SQL = f"""
    SELECT request_id, coalesce({field("reportType")}, 'UNKNOWN') || '#Failure' AS pk,
        {audit_sort_key("received_at")} AS sk, 'Failure' AS status, 'SaveBilling/DynamoDB' AS event,
        correlation_id AS correlationid, {field("quoteID")} AS quoteid, outcome AS reason,
        body AS payload,
        json_object('resource', resource, 'headers', headers, 'body', body)::VARCHAR AS raw_input
    FROM ({REQUESTS}) WHERE route = 'save' AND outcome != 'accepted'"""

PRICE_SAVES_SQL = f"""
    SELECT request_id, quoteid, reporttype, basestate, ordered_drivers, priced, costperreport,
        currentrequestcharge, currentrequestcharge != 0 AS chargeupdatedflag
    FROM ({PRICED_SAVES})"""

RUNNING_CHARGES_SQL = f"""
    SELECT request_id, quoteid, reporttype, producercode, order_month, event_name,
        currentrequestcharge, totalcharge, charge
    FROM ({LEDGER})"""

LATEST_SAVES = f"""
    SELECT *, quoteid AS pk, reporttype AS sk,
        count(*) OVER (PARTITION BY quoteid, reporttype) AS saves
    FROM ({LEDGER}) QUALIFY {IS_LATEST_SAVE}"""

SAVE_QUOTES_SQL = f"""
    WITH saved AS ({LATEST_SAVES})
    SELECT s.pk, s.sk, if(i.pk IS NULL, 'inserted', 'updated') AS merge_action, saves,
        correlation_id AS correlationid, body AS payload, s.costperreport, s.currentrequestcharge,
        s.totalcharge, s.charge, s.currentrequestcharge != 0 AS chargeupdatedflag
    FROM saved s LEFT JOIN quote_store i USING (pk, sk)
    UNION ALL BY NAME
    SELECT *, 'kept' AS merge_action, 0 AS saves FROM quote_store ANTI JOIN saved USING (pk, sk)"""

GET_QUOTES_SQL = f"""
    SELECT g.request_id, g.quoteid, g.reporttype, g.correlation_id,
        CASE WHEN s.request_id IS NOT NULL THEN 'save' WHEN i.pk IS NOT NULL THEN 'store'
            ELSE 'none' END AS found_in,
        if(found_in = 'save', s.body, i.payload) AS payload,
        if(found_in = 'save', s.correlation_id, i.correlationid) AS item_correlationid
    FROM ({_ACCEPTED_GETS}) g
    LEFT JOIN (FROM ({SAVES}) QUALIFY {IS_LATEST_SAVE}) s USING (quoteid, reporttype)
    LEFT JOIN quote_store i ON i.pk = g.quoteid AND i.sk = g.reporttype"""

GET_QUOTES_AS_OF_SQL = f"""
    WITH saves AS ({SAVES})
    SELECT g.request_id,
        CASE WHEN s.request_id IS NOT NULL THEN 'save' WHEN i.pk IS NOT NULL THEN 'store'
            ELSE 'none' END AS found_in,
        s.request_id AS save_request_id, s.received_at AS saved_at,
        ({json_object("coalesce(s.body, i.payload)")}) ->> '$.billing.policyNumber' AS policynumber,
        (SELECT count(*) FROM saves later WHERE later.quoteid = g.quoteid
            AND later.reporttype = g.reporttype AND later.received_at > g.received_at) AS later_saves
    FROM ({_ACCEPTED_GETS}) g
    LEFT JOIN saves s ON s.quoteid = g.quoteid AND s.reporttype = g.reporttype
        AND s.received_at <= g.received_at
    LEFT JOIN quote_store i ON i.pk = g.quoteid AND i.sk = g.reporttype
    QUALIFY row_number() OVER (
        PARTITION BY g.request_id ORDER BY s.received_at DESC, s.request_id DESC) = 1"""
