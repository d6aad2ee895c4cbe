"""Reference DuckDB SQL that the tests use to verify each streaming query's final output."""

from rentloom.plans.extract.sql import CARDS_CTE, PRIMARY_CTE
from rentloom.plans.ingest.sql import LOADED_PRICES

INGESTED_LISTINGS = f"""
WITH {LOADED_PRICES}
SELECT prop_id, price_date, price, address, postcode FROM new_prices JOIN properties USING (prop_id)"""

CURRENT_LISTINGS = f"""
WITH {CARDS_CTE}
SELECT prop_id, min(run_date) OVER (PARTITION BY prop_id) AS first_seen, run_date AS last_seen, price, address,
    run_date = max(run_date) OVER () AS is_current
FROM cards WHERE prop_id IS NOT NULL AND price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY prop_id ORDER BY run_date DESC, card_id) = 1"""

PRICE_DROPS = f"""
WITH {CARDS_CTE},
daily AS (
    SELECT prop_id, run_date, arg_min(price, card_id) AS price FROM cards
    WHERE prop_id IS NOT NULL AND cards.price > 0 GROUP BY ALL)
SELECT n.prop_id, n.run_date, o.run_date AS previous_date, o.price AS old_price, n.price AS new_price
FROM daily n ASOF JOIN daily o ON n.prop_id = o.prop_id AND n.run_date > o.run_date
WHERE 100 * n.price::BIGINT <= 95 * o.price::BIGINT"""

GEOCODE_MATCHES = f"""
WITH {CARDS_CTE}, {PRIMARY_CTE}
SELECT request, first_scraped_at, response_id,
    CASE WHEN response_id IS NOT NULL
         THEN greatest(0, (epoch_us(fetched_at) - epoch_us(first_scraped_at)) // 1000000) END AS wait_seconds
FROM (SELECT request, min(scraped_at) AS first_scraped_at FROM cards WHERE address IS NOT NULL GROUP BY ALL)
LEFT JOIN primary_locations USING (request)"""

SCRAPE_HEALTH = f"""
WITH {CARDS_CTE}
SELECT time_bucket(INTERVAL 10 MINUTE, scraped_at) AS window_start, count(*) AS cards,
    count(DISTINCT search_id) AS searches, count(*) - count(prop_id) AS bad_ids,
    count(*) - count(price) AS bad_prices, count(*) - count(nullif(address, '')) AS no_address
FROM cards GROUP BY ALL"""

SCRAPE_SESSIONS = f"""
WITH {CARDS_CTE},
pauses AS (
    SELECT *, scraped_at - lag(scraped_at) OVER (PARTITION BY search_id ORDER BY scraped_at) AS pause FROM cards),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY search_id ORDER BY scraped_at) AS attempt
    FROM pauses)
SELECT search_id, min(scraped_at) AS started_at, max(scraped_at) AS ended_at, min(run_date) AS run_date,
    count(*) AS cards, max(page_no) AS last_page
FROM numbered GROUP BY search_id, attempt"""
