"""What the exact market queries return, stated in plain DuckDB SQL. The tests compare the queries with it.

The statements favour being obviously right over being fast; some compare every row with every other.
"""

from rentloom.plans.mart.sql import HISTORY

_RUNS = """
runs AS (
    SELECT price_date, lag(price_date) OVER (ORDER BY price_date) AS previous_run
    FROM (SELECT DISTINCT price_date FROM stored_prices))"""

AREA_RENT_TRENDS = f"""
WITH {HISTORY}
SELECT price_date, area_code, median_price, lag(price_date) OVER earlier AS previous_date,
    median_price::BIGINT - lag(median_price) OVER earlier AS median_change,
    (SELECT avg(median_price) FROM facts o
     WHERE o.area_code = f.area_code AND f.price_date - o.price_date BETWEEN 0 AND 27) AS moving_median
FROM facts f WINDOW earlier AS (PARTITION BY area_code ORDER BY price_date)"""

RENT_YEAR_OVER_YEAR = f"""
WITH {HISTORY},
months AS (
    SELECT area_code, date_trunc('month', price_date)::DATE AS month_start, median(price::DOUBLE) AS median_price
    FROM sightings WHERE price > 0 AND area_code IS NOT NULL GROUP BY ALL),
ratios AS (
    SELECT m.*, o.median_price AS median_year_ago, m.median_price / o.median_price AS ratio
    FROM months m LEFT JOIN months o ON o.area_code = m.area_code AND o.month_start + INTERVAL 1 YEAR = m.month_start)
SELECT *, CASE WHEN ratio IS NOT NULL THEN
    (SELECT 1 + count(*) FROM ratios o WHERE o.month_start = r.month_start AND o.ratio > r.ratio)
    END::INTEGER AS growth_rank
FROM ratios r"""

MONTHLY_RENT_ROLLUP = f"""
WITH {HISTORY},
dated AS (SELECT *, year(price_date)::INTEGER AS y, month(price_date)::INTEGER AS m FROM sightings),
levels(grain, year_number, month_number, district, prop_id, price) AS (
    SELECT 'month_district', y, m, district, prop_id, price FROM dated WHERE district IS NOT NULL
    UNION ALL SELECT 'month', y, m, NULL, prop_id, price FROM dated
    UNION ALL SELECT 'year_district', y, NULL, district, prop_id, price FROM dated WHERE district IS NOT NULL
    UNION ALL SELECT 'year', y, NULL, NULL, prop_id, price FROM dated
    UNION ALL SELECT 'total', NULL, NULL, NULL, prop_id, price FROM dated)
SELECT grain, year_number, month_number, district, count(*) AS price_rows, count(DISTINCT prop_id) AS listings,
    avg(price) AS avg_price, median(price::DOUBLE) AS median_price
FROM levels GROUP BY ALL"""

PRICE_WITH_MEDIANS = f"""
WITH {HISTORY}
SELECT prop_id, price_date, area_code, price,
    CASE WHEN area_code IS NOT NULL
         THEN median(price::DOUBLE) OVER (PARTITION BY price_date, area_code) END AS area_median,
    median(price::DOUBLE) OVER (PARTITION BY price_date) AS all_median
FROM sightings"""

RENT_OUTLIERS = f"""
WITH {HISTORY}
SELECT prop_id, price_date, area_code, price, quantile_cont(price::DOUBLE, 0.25) OVER peers AS q1,
    quantile_cont(price::DOUBLE, 0.75) OVER peers AS q3, CASE WHEN price < q1 THEN 'low' ELSE 'high' END AS direction
FROM sightings WHERE price IS NOT NULL AND area_code IS NOT NULL
WINDOW peers AS (PARTITION BY price_date, area_code)
QUALIFY count(*) OVER peers >= 8 AND price NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)"""

PRICE_CHANGES = """
WITH priced AS (SELECT * FROM stored_prices WHERE price IS NOT NULL)
SELECT n.prop_id, n.price_date, o.price_date AS previous_date, o.price AS old_price, n.price AS new_price,
    n.price / nullif(o.price, 0) AS change_ratio,
    (row_number() OVER (PARTITION BY n.prop_id ORDER BY n.price_date))::INTEGER AS change_no
FROM priced n ASOF JOIN priced o ON n.prop_id = o.prop_id AND n.price_date > o.price_date
WHERE n.price <> o.price"""

LISTING_SPELLS = """
WITH gaps AS (
    SELECT *, price_date - lag(price_date) OVER (PARTITION BY prop_id ORDER BY price_date) AS gap FROM stored_prices),
numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > 14) OVER (PARTITION BY prop_id ORDER BY price_date) AS spell
    FROM gaps)
SELECT prop_id, spell::INTEGER AS spell_no, min(price_date) AS first_date, max(price_date) AS last_date,
    (last_date - first_date + 1)::INTEGER AS days_listed, count(*) AS sightings,
    arg_min(price, price_date) AS first_price, arg_max(price, price_date) AS last_price,
    last_date = (SELECT max(price_date) FROM stored_prices) AS is_open
FROM numbered GROUP BY prop_id, spell"""

LISTING_TURNOVER = f"""
WITH {HISTORY}, {_RUNS},
listings AS (SELECT prop_id, area_code, list(price_date) AS seen, min(price_date) AS since FROM sightings GROUP BY ALL),
states AS (
    SELECT price_date, area_code, price_date = since AS is_new, list_contains(seen, price_date) AS is_there,
        coalesce(list_contains(seen, previous_run), false) AS was_there
    FROM runs JOIN listings ON since <= price_date)
SELECT price_date, area_code, count(*) FILTER (is_new) AS first_seen,
    count(*) FILTER (is_there AND was_there) AS continuing,
    count(*) FILTER (NOT was_there AND NOT is_new) AS returned, count(*) FILTER (NOT is_there) AS gone
FROM states WHERE is_there OR was_there GROUP BY ALL"""

TIME_ON_MARKET_CURVE = f"""
WITH {HISTORY},
lives AS (
    SELECT prop_id, area_code, (max(price_date) - min(price_date))::INTEGER AS days_listed,
        max(price_date) < (SELECT max(price_date) FROM stored_prices) AS has_ended
    FROM sightings WHERE area_code IS NOT NULL GROUP BY prop_id, area_code
    HAVING min(price_date) > (SELECT min(price_date) FROM stored_prices)),
steps AS (
    SELECT area_code, days_listed,
        (SELECT count(*) FROM lives o WHERE o.area_code = l.area_code AND o.days_listed >= l.days_listed) AS at_risk,
        count(*) AS ended
    FROM lives l WHERE has_ended GROUP BY area_code, days_listed)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY area_code ORDER BY days_listed) AS still_listed
FROM steps"""

LIKE_FOR_LIKE_INDEX = f"""
WITH {_RUNS},
rents AS (SELECT * FROM stored_prices WHERE price > 0),
links AS (
    SELECT runs.price_date, count(o.price) AS pairs, coalesce(geomean(n.price / o.price), 1) AS link_ratio
    FROM runs LEFT JOIN rents n ON n.price_date = runs.price_date
    LEFT JOIN rents o ON o.prop_id = n.prop_id AND o.price_date = previous_run
    GROUP BY ALL)
SELECT *, 100 * product(link_ratio) OVER (ORDER BY price_date) AS rent_index FROM links"""

RENTS_WITH_INDICATORS = f"""
WITH {HISTORY}
SELECT price_date, area_code, median_price,
    (SELECT max(rate_date) FROM stored_rates WHERE rate_date <= price_date) AS rate_date,
    (SELECT arg_max(iumsoia, rate_date) FROM stored_rates WHERE rate_date <= price_date) AS iumsoia,
    (SELECT max(close_date) FROM stored_closes
     WHERE close_date <= price_date AND close_price IS NOT NULL) AS close_date,
    (SELECT arg_max(close_price, close_date) FROM stored_closes WHERE close_date <= price_date) AS close_price
FROM facts"""

RENT_INDICATOR_CORRELATION = f"""
WITH {HISTORY},
levels(indicator, level_date, level) AS (
    SELECT 'rate', rate_date, iumsoia::DOUBLE FROM stored_rates
    UNION ALL SELECT 'close', close_date, close_price::DOUBLE FROM stored_closes),
paired AS (
    SELECT *, (SELECT arg_max(level, level_date) FROM levels
               WHERE levels.indicator = f.indicator AND level_date <= price_date - lag_days) AS level
    FROM (SELECT *, unnest([0, 28, 91]) AS lag_days
          FROM (SELECT *, unnest(['rate', 'close']) AS indicator FROM facts)) f)
SELECT area_code, indicator, lag_days, count(median_price + level) AS pairs,
    CASE WHEN pairs >= 3 AND isfinite(corr(median_price, level)) THEN corr(median_price, level) END AS correlation
FROM paired GROUP BY area_code, indicator, lag_days"""

NEAREST_COMPARABLES = f"""
WITH {HISTORY},
points AS (
    SELECT prop_id, price, (latitude::DECIMAL(30, 8) * 100000000)::HUGEINT * 100 AS y,
        (longitude::DECIMAL(30, 8) * 100000000)::HUGEINT * 62 AS x
    FROM on_offer WHERE price > 0)
SELECT a.prop_id,
    (row_number() OVER (PARTITION BY a.prop_id
        ORDER BY (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y), b.prop_id))::INTEGER AS neighbour_rank,
    a.price, b.prop_id AS neighbour_id, b.price AS neighbour_price
FROM points a JOIN points b ON a.prop_id <> b.prop_id
QUALIFY neighbour_rank <= 5"""

RENT_HOTSPOTS = f"""
WITH RECURSIVE {HISTORY},
hot AS (
    SELECT floor(latitude * 200)::INTEGER AS cell_y, floor(longitude * 200)::INTEGER AS cell_x,
        count(*) AS price_rows, median(price::DOUBLE) AS median_price
    FROM sightings WHERE price > 0 GROUP BY cell_y, cell_x
    HAVING price_rows >= 5
        AND 10 * median_price >= (SELECT 11 * median(price::DOUBLE) FROM sightings WHERE price > 0)),
reached(cell_y, cell_x, y, x) AS (
    SELECT cell_y, cell_x, cell_y, cell_x FROM hot
    UNION SELECT r.cell_y, r.cell_x, hot.cell_y, hot.cell_x
    FROM reached r JOIN hot ON abs(hot.cell_y - y) <= 1 AND abs(hot.cell_x - x) <= 1)
SELECT cell_y, cell_x, price_rows, median_price, min([y, x])[1] AS hotspot_y, min([y, x])[2] AS hotspot_x,
    count(*) AS hotspot_cells
FROM hot JOIN reached USING (cell_y, cell_x) GROUP BY ALL"""

RELISTING_CHAINS = f"""
WITH RECURSIVE {HISTORY},
listings AS (
    SELECT prop_id, address, min(price_date) AS first_date, arg_min(price, price_date)::BIGINT AS first_price,
        max(price_date) AS last_date, arg_max(price, price_date)::BIGINT AS last_price
    FROM sightings WHERE price > 0 GROUP BY ALL),
follows(a, b) AS (
    SELECT a.prop_id, b.prop_id FROM listings a JOIN listings b USING (address)
    WHERE b.first_date - a.last_date BETWEEN 1 AND 28 AND 10 * abs(b.first_price - a.last_price) <= a.last_price),
links(a, b) AS (SELECT * FROM (SELECT a, b FROM follows UNION SELECT b, a FROM follows)),
reached(prop_id, other) AS (
    SELECT prop_id, prop_id FROM listings UNION SELECT prop_id, b FROM reached JOIN links ON a = other)
SELECT reached.prop_id, min(other) AS chain_id, count(*) AS chain_size, min(first_date) AS chain_start
FROM reached JOIN listings ON listings.prop_id = other GROUP BY ALL"""
