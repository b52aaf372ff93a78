"""DuckDB reference queries for the driver and household jobs, using their default parameters."""

from __future__ import annotations

from bindledger.plans.shared_sql import (
    IS_LATEST_SAVE,
    PRICED_SAVES,
    SAVES,
    field,
    ratio,
    us_date,
)

LICENCE = "upper(trim(unnest(billing ->> '$.driver[*].licenseNumber'), ' '))"

DRIVER_VIOLATIONS_SQL = f"""
    WITH people AS (
        SELECT quoteid, reporttype, unnest(listed) AS person,
            generate_subscripts(listed, 1)::INT AS driver_no
        FROM (SELECT *, billing -> '$.driver[*]' AS listed FROM ({SAVES})
            WHERE quoteid IS NOT NULL AND reporttype IS NOT NULL QUALIFY {IS_LATEST_SAVE})),
    incidents AS (
        SELECT *, unnest(if(len(listed) > 0, range(1, len(listed) + 1), [0]))::INT AS violation_no
        FROM (SELECT *, person -> '$.violation[*]' AS listed FROM people))
    SELECT quoteid, reporttype, driver_no, violation_no,
        person ->> 'licenseNumber' AS licensenumber, person ->> 'licenseType' AS licensetype,
        {us_date("(person ->> 'DOB')")} AS dob,
        {us_date("(listed[violation_no] ->> 'occurrenceDate')")} AS occurrencedate,
        {us_date("(listed[violation_no] ->> 'convictionDate')")} AS convictiondate,
        listed[violation_no] ->> 'incidentCategory' AS incidentcategory
    FROM incidents"""

REPEAT_DRIVER_ORDERS_SQL = f"""
    SELECT licence, reporttype, quoteid, received_at AS ordered_at,
        lag(quoteid) OVER orders AS previous_quoteid,
        lag(received_at) OVER orders AS previous_ordered_at, costperreport AS avoidable_cost
    FROM (
        FROM (SELECT *, {LICENCE} AS licence FROM ({PRICED_SAVES}))
        WHERE licence != '' AND quoteid IS NOT NULL AND reporttype IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY licence, reporttype, quoteid ORDER BY received_at, request_id) = 1)
    WINDOW orders AS (PARTITION BY licence, reporttype ORDER BY received_at, quoteid)
    QUALIFY ordered_at <= previous_ordered_at + INTERVAL 720 HOUR"""

_HOUSEHOLD_MEMBERS_CTE = f"""
    RECURSIVE saves AS (FROM ({SAVES}) WHERE quoteid != ''),
    listings AS (FROM (SELECT DISTINCT quoteid, {LICENCE} AS licence FROM saves) WHERE licence != ''),
    links AS (
        SELECT DISTINCT a.quoteid AS one, b.quoteid AS other
        FROM listings a JOIN listings b USING (licence)),
    reach AS (
        SELECT quoteid, quoteid AS reached FROM saves
        UNION SELECT quoteid, other FROM reach JOIN links ON one = reached),
    members AS (SELECT quoteid, min(reached) AS household FROM reach GROUP BY ALL)"""

QUOTE_HOUSEHOLDS_SQL = f"""
    WITH {_HOUSEHOLD_MEMBERS_CTE}
    SELECT * FROM members JOIN (
        SELECT household, count(DISTINCT quoteid) AS household_quotes,
            count(DISTINCT licence) AS household_licences
        FROM members LEFT JOIN listings USING (quoteid) GROUP BY ALL) USING (household)"""

HOUSEHOLD_BIND_RATIO_SQL = f"""
    WITH {_HOUSEHOLD_MEMBERS_CTE}
    SELECT producercode, count(*) AS quotes, count(*) FILTER (bound) AS binds,
        count(DISTINCT household) AS households,
        count(DISTINCT household) FILTER (bound) AS bound_households,
        {ratio("binds", "quotes")} AS quote_ratio,
        {ratio("bound_households", "households")} AS household_ratio
    FROM members JOIN (
        SELECT quoteid, coalesce({field("producerCode")}, '') AS producercode,
            {field("policyNumber")} != '' AS bound
        FROM saves
        QUALIFY row_number() OVER (
            PARTITION BY quoteid ORDER BY received_at DESC, request_id DESC) = 1) USING (quoteid)
    GROUP BY producercode"""
