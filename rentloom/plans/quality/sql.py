"""What the quality queries return, stated in plain DuckDB SQL. The tests compare the queries with it."""

from rentloom.plans.extract.sql import (
    ALTERNATE_CTE,
    CARDS_CTE,
    PRIMARY_CTE,
    RATE_LINES_CTE,
)
from rentloom.plans.ingest.sql import LOADED_PROPERTIES
from rentloom.plans.mart.sql import HISTORY

# Metres between the rows called a and b.
_DISTANCE = """
round(2 * 6371000 * asin(sqrt(least(1, sin(radians(b.latitude - a.latitude) / 2) ^ 2
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ^ 2
))))::BIGINT"""

CHECK_PRIMARY_KEYS = f"""
WITH {CARDS_CTE}, {RATE_LINES_CTE},
candidates(table_name, id) AS (
    SELECT 'properties', prop_id::VARCHAR FROM cards
    UNION ALL SELECT 'prices', prop_id || ' ' || run_date FROM cards
    UNION ALL SELECT 'rates', rate_date::VARCHAR FROM rate_lines
    UNION ALL SELECT 'closes', bar_ts::DATE::VARCHAR FROM (SELECT DISTINCT * FROM close_bars)),
held(table_name, id) AS (
    SELECT 'properties', prop_id::VARCHAR FROM stored_properties
    UNION ALL SELECT 'prices', prop_id || ' ' || price_date FROM stored_prices
    UNION ALL SELECT 'rates', rate_date::VARCHAR FROM stored_rates
    UNION ALL SELECT 'closes', close_date::VARCHAR FROM stored_closes),
counted AS (SELECT table_name, id, count(*) AS copies FROM candidates WHERE id IS NOT NULL GROUP BY ALL)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS candidate_rows, count(copies) AS distinct_keys,
    count(*) FILTER (copies > 1) AS repeated_keys, coalesce(max(copies), 0) AS max_copies,
    count(held.id) AS stored_keys
FROM (VALUES ('properties'), ('prices'), ('rates'), ('closes')) t(table_name)
LEFT JOIN counted USING (table_name) LEFT JOIN held USING (table_name, id)
GROUP BY table_name"""

CHECK_FOREIGN_KEYS = f"""
WITH {LOADED_PROPERTIES}
SELECT prop_id, count(*) AS cards, count(DISTINCT run_date) AS price_dates,
    min(run_date) AS first_date, max(run_date) AS last_date
FROM cards ANTI JOIN properties USING (prop_id)
WHERE prop_id IS NOT NULL AND price IS NOT NULL GROUP BY prop_id"""

CHECK_COLUMN_RULES = f"""
WITH {CARDS_CTE}, {PRIMARY_CTE}
SELECT run_date, rule_name, count(*) AS checked, count(*) FILTER (is_broken) AS violations
FROM (SELECT run_date,
          unnest(['prop_id_null', 'address_null', 'location_null', 'address_length', 'postcode_length',
                  'latitude_range', 'longitude_range']) AS rule_name,
          unnest([prop_id IS NULL, address IS NULL, latitude IS NULL, length(address) > 100, length(postcode) > 10,
                  abs(round(latitude, 8)) >= 100, abs(round(longitude, 8)) >= 1000]) AS is_broken
      FROM cards LEFT JOIN primary_locations USING (request))
GROUP BY ALL"""

QUARANTINE_CARDS = f"""
WITH {CARDS_CTE}, {PRIMARY_CTE}
SELECT card_id, run_date,
    CASE WHEN prop_id IS NULL THEN 'bad_id' WHEN price IS NULL THEN 'bad_price'
         WHEN address IS NULL THEN 'no_address' WHEN length(address) > 100 THEN 'long_address'
         WHEN latitude IS NULL THEN 'no_location'
         WHEN length(postcode) > 10 OR abs(round(latitude, 8)) >= 100 OR abs(round(longitude, 8)) >= 1000
         THEN 'bad_location' END AS reason,
    id_text, price_text, address
FROM cards LEFT JOIN primary_locations USING (request) WHERE reason IS NOT NULL"""

RECONCILE_CARDS_WITH_STORE = f"""
WITH {CARDS_CTE},
landed AS (
    SELECT prop_id, run_date AS price_date, arg_min(price, card_id) AS price FROM cards
    WHERE prop_id IS NOT NULL AND price IS NOT NULL GROUP BY ALL),
verdicts AS (
    SELECT price_date,
        CASE WHEN s.prop_id IS NULL THEN 'landed' WHEN l.prop_id IS NULL THEN 'stored'
             WHEN l.price = s.price THEN 'same' ELSE 'other' END AS verdict
    FROM landed l FULL JOIN stored_prices s USING (prop_id, price_date))
SELECT price_date, count(*) FILTER (verdict = 'same') AS same_price,
    count(*) FILTER (verdict = 'other') AS other_price, count(*) FILTER (verdict = 'landed') AS only_landed,
    count(*) FILTER (verdict = 'stored') AS only_stored
FROM (SELECT DISTINCT run_date AS price_date FROM cards) LEFT JOIN verdicts USING (price_date) GROUP BY ALL"""

STALE_ADDRESSES = f"""
WITH {CARDS_CTE},
latest AS (
    SELECT * FROM cards WHERE address <> ''
    QUALIFY row_number() OVER (PARTITION BY prop_id ORDER BY run_date DESC, card_id DESC) = 1)
SELECT prop_id, s.address AS stored_address, latest.address AS latest_address, run_date AS last_seen,
    lower(regexp_replace(s.address, '[^A-Za-z0-9]', '', 'g'))
        = lower(regexp_replace(latest.address, '[^A-Za-z0-9]', '', 'g')) AS spelling_only
FROM stored_properties s JOIN latest USING (prop_id) WHERE s.address <> latest.address"""

FEATURED_LISTINGS = f"""
WITH {CARDS_CTE},
searches AS (
    SELECT prop_id, run_date, search_id, count(DISTINCT page_no) AS pages, count(*) AS cards
    FROM cards WHERE prop_id IS NOT NULL GROUP BY ALL)
SELECT prop_id, count(DISTINCT run_date) FILTER (pages > 1) AS featured_runs,
    count(DISTINCT run_date) AS runs_seen, max(pages) AS max_pages, sum(cards)::BIGINT AS cards
FROM searches GROUP BY prop_id HAVING max(pages) > 1"""

MISSED_RUNS = """
WITH days AS (
    SELECT unnest(generate_series(min(price_date), max(price_date), INTERVAL 1 DAY))::DATE AS run_date
    FROM stored_prices),
sized AS (
    SELECT run_date, isodow(run_date) IN (1, 5) AS scheduled,
        (SELECT count(*) FROM stored_prices WHERE price_date = run_date) AS price_rows,
        (SELECT max(price_date) FROM stored_prices WHERE price_date < run_date) AS previous
    FROM days)
SELECT run_date, CASE WHEN price_rows = 0 THEN 'missed' WHEN scheduled THEN 'ok' ELSE 'extra' END AS run_status,
    price_rows, (run_date - previous)::INTEGER AS days_since_previous
FROM sized WHERE scheduled OR price_rows > 0"""

AREA_COVERAGE = f"""
WITH {HISTORY}
SELECT price_date, count(*) AS num_properties, count(area_code) AS listed,
    count(postcode) - count(area_code) AS unlisted, count(*) - count(postcode) AS no_postcode,
    count(*) FILTER (postcode = area_code) AS area_only, count(area_code) / count(*) AS listed_share
FROM sightings GROUP BY price_date"""

GEOCODER_AGREEMENT = f"""
WITH {PRIMARY_CTE}, {ALTERNATE_CTE}
SELECT request, a.postcode AS primary_postcode, b.postcode AS alternate_postcode,
    string_split(a.postcode, ' ')[1] = string_split(b.postcode, ' ')[1] AS same_area,
    CASE WHEN greatest(abs(a.latitude), abs(b.latitude)) <= 90
         AND greatest(abs(a.longitude), abs(b.longitude)) <= 180 THEN {_DISTANCE} END AS distance_m
FROM primary_locations a JOIN alternate_locations b USING (request)"""

MISPLACED_PROPERTIES = f"""
WITH a AS (
    SELECT * FROM stored_properties JOIN area_codes ON area_code = split_part(postcode, ' ', 1)
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180),
b AS (
    SELECT area_code, median(latitude::DOUBLE) AS latitude, median(longitude::DOUBLE) AS longitude
    FROM a GROUP BY area_code)
SELECT prop_id, area_code, address, {_DISTANCE} AS distance_m
FROM a JOIN b USING (area_code) WHERE distance_m > 3000"""

CHECK_STORE = """
SELECT table_name, rule, subject, violations FROM (
    SELECT 'properties', unnest(['unique', 'required', 'required', 'required', 'required', 'length', 'length']),
        unnest(['prop_id', 'prop_id', 'address', 'latitude', 'longitude', 'address', 'postcode']),
        unnest([count(*) - count(DISTINCT prop_id), count(*) - count(prop_id), count(*) - count(address),
                count(*) - count(latitude), count(*) - count(longitude),
                count(*) FILTER (length(address) > 100), count(*) FILTER (length(postcode) > 10)])
    FROM stored_properties
    UNION ALL SELECT 'prices', unnest(['unique', 'required', 'required', 'parent']),
        unnest(['prop_id, price_date', 'prop_id', 'price_date', 'properties']),
        unnest([count(*) - count(DISTINCT (prop_id, price_date)), count(*) - count(prop_id),
                count(*) - count(price_date), count(*) - count(address)])
    FROM stored_prices LEFT JOIN stored_properties USING (prop_id)
    UNION ALL SELECT 'rates', unnest(['unique', 'required', 'required']), unnest(['rate_date', 'rate_date', 'iumsoia']),
        unnest([count(*) - count(DISTINCT rate_date), count(*) - count(rate_date), count(*) - count(iumsoia)])
    FROM stored_rates
    UNION ALL SELECT 'closes', unnest(['unique', 'required']), 'close_date',
        unnest([count(*) - count(DISTINCT close_date), count(*) - count(close_date)])
    FROM stored_closes
    UNION ALL SELECT 'area_codes', unnest(['unique', 'required', 'required', 'length', 'length']),
        unnest(['area_code', 'area_code', 'district', 'area_code', 'district']),
        unnest([count(*) - count(DISTINCT area_code), count(*) - count(area_code), count(*) - count(district),
                count(*) FILTER (length(area_code) > 4), count(*) FILTER (length(district) > 15)])
    FROM area_codes
) findings(table_name, rule, subject, violations)"""

SEARCH_VOLUME_DRIFT = f"""
WITH {CARDS_CTE}
SELECT *,
    median(listings::DOUBLE) OVER (
        PARTITION BY search_id ORDER BY run_date ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS usual_listings,
    CASE WHEN usual_listings IS NULL THEN 'first' WHEN listings < usual_listings / 2 THEN 'low'
         WHEN listings > usual_listings * 2 THEN 'high' ELSE 'usual' END AS verdict
FROM (SELECT search_id, run_date, count(DISTINCT prop_id) AS listings FROM cards GROUP BY ALL)"""

REPAIRABLE_PRICES = rf"""
WITH {CARDS_CTE},
unpriced AS (
    SELECT *, upper(regexp_replace(replace(price_text, 'Â£', '£'), '[\s\xa0,]', '', 'g')) AS bare
    FROM cards WHERE prop_id IS NOT NULL QUALIFY count(price) OVER (PARTITION BY prop_id, run_date) = 0),
repaired AS (
    SELECT prop_id, run_date, card_id, price_text,
        CASE WHEN bare LIKE '%PW' THEN 'weekly' WHEN bare LIKE '%-%' THEN 'range'
             WHEN bare LIKE '%.%' THEN 'pence' ELSE 'spelling' END AS repair,
        TRY_CAST(round(list_avg(regexp_extract_all(bare, '[0-9.]+')::DOUBLE[])
                       * CASE WHEN repair = 'weekly' THEN 52 ELSE 12 END / 12) AS INTEGER) AS price
    FROM unpriced WHERE regexp_full_match(bare, '£\d{{1,9}}(\.\d\d)?(-£\d{{1,9}}(\.\d\d)?)?(PCM|PW)'))
SELECT * FROM repaired WHERE price IS NOT NULL QUALIFY card_id = min(card_id) OVER (PARTITION BY prop_id, run_date)"""
