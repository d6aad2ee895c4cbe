"""Reference DuckDB SQL for the ingest queries, used by the tests to compute expected results."""

from rentloom.plans.extract.sql import (
    ALTERNATE_CTE,
    CARDS_CTE,
    LATEST_BARS_CTE,
    PRIMARY_CTE,
    RATE_LINES_CTE,
    round_half_even_sql,
)

# CTEs shared by the queries here and in other packages.

_NEW_PROPERTIES_FROM_LOCATIONS = f"""
storable_locations AS (
    SELECT * REPLACE ({round_half_even_sql("latitude", 10, 8)} AS latitude, {round_half_even_sql("longitude", 11, 8)} AS longitude)
    FROM locations),
new_properties AS (
    SELECT * FROM cards JOIN storable_locations USING (request)
    WHERE prop_id IS NOT NULL AND prop_id NOT IN (SELECT prop_id FROM stored_properties)
        AND length(address) <= 100 AND coalesce(length(postcode), 0) <= 10
        AND latitude IS NOT NULL AND longitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY prop_id ORDER BY run_date, card_id) = 1)"""

LOADED_PROPERTIES = f"""
{CARDS_CTE}, {PRIMARY_CTE}, locations AS (SELECT * FROM primary_locations), {_NEW_PROPERTIES_FROM_LOCATIONS},
properties AS (
    SELECT * FROM stored_properties
    UNION ALL SELECT prop_id, address, postcode, latitude, longitude FROM new_properties)"""

LOADED_PRICES = f"""
{LOADED_PROPERTIES},
new_prices AS (
    SELECT prop_id, run_date AS price_date, arg_min(price, card_id) AS price
    FROM cards
    WHERE price IS NOT NULL AND prop_id IN (SELECT prop_id FROM properties)
        AND NOT EXISTS (SELECT 1 FROM stored_prices s WHERE s.prop_id = cards.prop_id AND s.price_date = run_date)
    GROUP BY ALL),
prices AS (SELECT * FROM stored_prices UNION ALL SELECT * FROM new_prices)"""

LOADED_RATES = f"""
{RATE_LINES_CTE},
new_rates AS (
    SELECT rate_date, iumsoia FROM rate_lines
    WHERE rate_date <= run_date AND rate_date NOT IN (SELECT rate_date FROM stored_rates)
        AND rate_date >= coalesce((SELECT max(rate_date) FROM stored_rates),
                                  (SELECT min(run_date) - 7 FROM rate_downloads))
    QUALIFY row_number() OVER (PARTITION BY rate_date ORDER BY run_date, download_id, line_no) = 1),
rates AS (SELECT * FROM stored_rates UNION ALL SELECT * FROM new_rates)"""

LOADED_CLOSES = f"""
{LATEST_BARS_CTE},
new_closes AS (
    SELECT close_date, close_price FROM newest_bars
    WHERE close_price IS NOT NULL AND close_date NOT IN (SELECT close_date FROM stored_closes)
    QUALIFY row_number() OVER (PARTITION BY close_date ORDER BY run_date, bar_id) = 1),
closes AS (SELECT * FROM stored_closes UNION ALL SELECT * FROM new_closes)"""

# Full queries.

CREATE_STORE = """
SELECT 'properties' AS table_name, count(*) AS row_count, count(DISTINCT prop_id) AS key_count,
    count(*) - count(postcode) AS null_values, NULL::DATE AS first_date, NULL::DATE AS last_date
FROM stored_properties
UNION ALL SELECT 'prices', count(*), count(DISTINCT (prop_id, price_date)), count(*) - count(price),
    min(price_date), max(price_date) FROM stored_prices
UNION ALL SELECT 'rates', count(*), count(DISTINCT rate_date), 0, min(rate_date), max(rate_date) FROM stored_rates
UNION ALL SELECT 'closes', count(*), count(DISTINCT close_date), count(*) - count(close_price),
    min(close_date), max(close_date) FROM stored_closes
UNION ALL SELECT 'area_codes', count(*), count(DISTINCT area_code), 0, NULL, NULL FROM area_codes"""

LOAD_PROPERTIES = f"WITH {LOADED_PROPERTIES} SELECT * FROM properties"

LOAD_PRICES = f"WITH {LOADED_PRICES} SELECT * FROM prices"

LOAD_RATES = f"WITH {LOADED_RATES} SELECT * FROM rates"

LOAD_CLOSES = f"WITH {LOADED_CLOSES} SELECT * FROM closes"

LOAD_PROPERTIES_WITH_FALLBACK = f"""
WITH {CARDS_CTE}, {PRIMARY_CTE}, {ALTERNATE_CTE},
locations AS (
    SELECT *, 'primary' AS geocoder FROM primary_locations
    UNION ALL SELECT *, 'alternate' FROM alternate_locations ANTI JOIN primary_locations USING (request)),
{_NEW_PROPERTIES_FROM_LOCATIONS}
SELECT prop_id, address, postcode, latitude, longitude, geocoder FROM new_properties"""

INGEST_TO_STORE = f"""
WITH {LOADED_PRICES}, {LOADED_RATES}, {LOADED_CLOSES},
sizes(table_name, rows_before, rows_after, last_date) AS (
    SELECT 'properties', (SELECT count(*) FROM stored_properties), count(*), NULL::DATE FROM properties
    UNION ALL SELECT 'prices', (SELECT count(*) FROM stored_prices), count(*), max(price_date) FROM prices
    UNION ALL SELECT 'rates', (SELECT count(*) FROM stored_rates), count(*), max(rate_date) FROM rates
    UNION ALL SELECT 'closes', (SELECT count(*) FROM stored_closes), count(*), max(close_date) FROM closes)
SELECT table_name, rows_before, rows_after - rows_before AS rows_loaded, rows_after, last_date FROM sizes"""

INGEST_RESUME_AFTER_STOP = f"""
WITH {LOADED_PRICES}
SELECT price_date, count(*) AS price_rows, count(DISTINCT prop_id) AS properties,
    count(*) FILTER (prop_id NOT IN (SELECT prop_id FROM stored_properties)) AS new_property_rows,
    sum(price)::BIGINT AS price_sum
FROM prices GROUP BY price_date"""

BACKFILL_RUNS = f"""
WITH {LOADED_PRICES},
loaded AS (
    SELECT run_date, count(*) AS cards,
        (SELECT count(*) FROM new_properties n WHERE n.run_date = cards.run_date) AS properties_loaded,
        (SELECT count(*) FROM new_prices p LEFT JOIN new_properties n USING (prop_id)
         WHERE price_date = cards.run_date AND coalesce(n.run_date <= price_date, true)) AS prices_loaded
    FROM cards GROUP BY run_date)
SELECT *,
    (SELECT count(*) FROM stored_properties) + (sum(properties_loaded) OVER so_far)::BIGINT AS properties_after,
    (SELECT count(*) FROM stored_prices) + (sum(prices_loaded) OVER so_far)::BIGINT AS prices_after
FROM loaded WINDOW so_far AS (ORDER BY run_date)"""

REPLAY_REJECTED_RENTS = f"""
WITH {LOADED_PROPERTIES}
SELECT prop_id, c.run_date AS price_date, min(c.card_id) AS card_id, arg_min(c.price, c.card_id) AS price,
    count(*) AS cards, if(n.run_date IS NULL, 'waiting', 'loaded') AS outcome
FROM cards c ANTI JOIN stored_properties USING (prop_id) LEFT JOIN new_properties n USING (prop_id)
WHERE prop_id IS NOT NULL AND c.price IS NOT NULL AND coalesce(c.run_date < n.run_date, true)
    AND NOT EXISTS (SELECT 1 FROM stored_prices s WHERE s.prop_id = c.prop_id AND s.price_date = c.run_date)
GROUP BY ALL"""
