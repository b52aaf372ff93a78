"""DuckDB reference queries for the counter jobs."""

from __future__ import annotations

from bindledger.plans.shared_sql import (
    EVENT_COUNTERS,
    LATEST_FIRST,
    counter_key,
    log_with_defaults,
    ratio,
    normalize_producer_code,
)

COUNTER_UPSERT_SQL = f"""
    WITH added AS (
        SELECT {counter_key("reporttype")}, ordercounter, bindcounter FROM ({EVENT_COUNTERS})),
    changed AS (
        SELECT a.pk, a.sk, if(c.pk IS NULL, 'inserted', 'updated') AS merge_action,
            coalesce(c.ordercounter, 0) + a.ordercounter AS ordercounter,
            coalesce(c.bindcounter, 0) + a.bindcounter AS bindcounter
        FROM added a LEFT JOIN producer_counters c USING (pk, sk))
    SELECT *, if(ordercounter > 0, {ratio("bindcounter", "ordercounter")}, NULL) AS bindratio
    FROM changed
    UNION ALL BY NAME
    SELECT *, 'kept' AS merge_action FROM producer_counters ANTI JOIN added USING (pk, sk)"""

REBUILD_COUNTERS_SQL = f"""
    SELECT {counter_key("upper(log_type)")}, count(*) AS ordercounter,
        count(*) FILTER (policynumber != '') AS bindcounter,
        {ratio("bindcounter", "ordercounter")} AS bindratio
    FROM (FROM ({log_with_defaults()}) WHERE quoteid != ''
        QUALIFY row_number() OVER (PARTITION BY log_type, quoteid
            ORDER BY {LATEST_FIRST}, (policynumber, producercode, firstorderdate) DESC) = 1)
    GROUP BY pk, sk"""

BIND_RATIO_LOOKUP_SQL = """
    SELECT lookup_id, asked.pk, asked.sk, c.pk IS NOT NULL AS found,
        ordercounter, bindcounter, bindratio,
        if(found, json_object('orderCounter', ordercounter, 'bindCounter', bindcounter,
            'bindRatio', bindratio::VARCHAR)::VARCHAR, NULL) AS response_json
    FROM (
        SELECT lookup_id, concat('v0ProducerCode#', params['reporttype']) AS pk,
            concat('OrderMonth#', params['ordermonth'], '#OrderYear#', params['orderyear'],
                '#ProducerCode#', params['producercode']) AS sk
        FROM ratio_lookups) asked
    LEFT JOIN producer_counters c USING (pk, sk)"""

COUNTER_POINT_READ_SQL = """
    SELECT reporttype, ordermonth, '2023' AS orderyear, producercode, pk IS NOT NULL AS found,
        ordercounter, bindcounter, bindratio
    FROM unnest(['MVR', 'CLUE']) types(reporttype)
    CROSS JOIN unnest(['9', '09', '11']) months(ordermonth)
    CROSS JOIN unnest(['00000417', '417']) codes(producercode)
    LEFT JOIN producer_counters ON pk = 'v0ProducerCode#' || reporttype
        AND sk = 'OrderMonth#' || ordermonth || '#OrderYear#2023#ProducerCode#' || producercode"""

LOOKUP_MISSES_SQL = f"""
    SELECT lookup_id, miss.pk, miss.sk,
        CASE WHEN c.pk IS NOT NULL THEN 'misspelt'
            WHEN params['reporttype'] != '' AND params['ordermonth'] != ''
                AND params['orderyear'] != '' AND params['producercode'] != '' THEN 'no_counter'
            ELSE 'incomplete' END AS cause,
        c.pk AS meant_pk, c.sk AS meant_sk
    FROM ({BIND_RATIO_LOOKUP_SQL}) miss JOIN ratio_lookups USING (lookup_id)
    LEFT JOIN producer_counters c ON c.pk = concat('v0ProducerCode#', upper(params['reporttype']))
        AND c.sk = concat('OrderMonth#', ltrim(params['ordermonth'], '0'), '#OrderYear#',
            params['orderyear'], '#ProducerCode#', {normalize_producer_code("params['producercode']")})
    WHERE NOT found"""
