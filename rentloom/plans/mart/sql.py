"""What the mart queries return, stated in plain DuckDB SQL. The tests compare the queries with it."""

from rentloom.plans.ingest.sql import LOADED_PRICES

# Named subqueries, for the WITH clauses here and in the other packages.

_FACTS_TEMPLATE = """
{name}sightings AS (
    SELECT * FROM {prices} JOIN {properties} USING (prop_id)
    LEFT JOIN area_codes ON area_code = split_part(postcode, ' ', 1)),
{name}facts AS (
    SELECT price_date, area_code, (sum(price) // count(price))::INTEGER AS avg_price,
        trunc(quantile_cont(price::DOUBLE, 0.5))::INTEGER AS median_price, count(*) AS num_properties
    FROM (SELECT price_date, area_code, price FROM {name}sightings WHERE area_code IS NOT NULL
          UNION ALL SELECT price_date, 'all', price FROM {name}sightings)
    GROUP BY price_date, area_code)"""

_STORED_FACTS = _FACTS_TEMPLATE.format(
    name="", prices="stored_prices", properties="stored_properties"
)
_LOADED_FACTS = _FACTS_TEMPLATE.format(
    name="loaded_", prices="prices", properties="properties"
)

HISTORY = f"""
{_STORED_FACTS},
on_offer AS (SELECT * FROM sightings WHERE price_date = (SELECT max(price_date) FROM stored_prices))"""

# Whole queries.

PROPERTY_FACT = f"WITH {HISTORY} SELECT * FROM facts"

AREA_FACT = f"{PROPERTY_FACT} WHERE area_code <> 'all'"

ALL_FACT = f"{PROPERTY_FACT} WHERE area_code = 'all'"

DATE_DIM = """
SELECT DISTINCT price_date, monthname(price_date) AS month_name, year(price_date)::INTEGER AS year_number
FROM stored_prices"""

CURRENT_PROPERTIES = f"""
WITH {HISTORY}
SELECT prop_id, address, postcode, latitude, longitude, area_code, price, price_date FROM on_offer"""

CREATE_MART = f"""
WITH {HISTORY}
SELECT area_code, district, count(price_date) AS fact_rows, coalesce(sum(num_properties), 0)::BIGINT AS price_rows
FROM (SELECT * FROM area_codes UNION ALL SELECT 'all', 'all districts') LEFT JOIN facts USING (area_code)
GROUP BY ALL"""

SCHEDULED_RUN = f"WITH {LOADED_PRICES}, {_LOADED_FACTS} SELECT * FROM loaded_facts"

REFRESH_MART_INCREMENTAL = f"""
WITH {LOADED_PRICES}, {_LOADED_FACTS}, {HISTORY}
SELECT n.*,
    CASE WHEN o.area_code IS NULL THEN 'inserted'
         WHEN n.avg_price IS DISTINCT FROM o.avg_price OR n.median_price IS DISTINCT FROM o.median_price
              OR n.num_properties <> o.num_properties THEN 'updated'
         ELSE 'unchanged' END AS action
FROM loaded_facts n LEFT JOIN facts o USING (price_date, area_code)
WHERE n.price_date IN (SELECT price_date FROM new_prices)"""

_TOTALS_TEMPLATE = """
SELECT '{stage}' AS stage, view_name, count(price_date) AS row_count, max(price_date) AS last_date,
    sum(listings)::BIGINT AS listings, sum(price)::BIGINT AS price_sum
FROM (SELECT unnest(['area_fact', 'all_fact', 'property_fact', 'date_dim', 'current_properties']) AS view_name)
LEFT JOIN (
    SELECT unnest(['property_fact', if(area_code = 'all', 'all_fact', 'area_fact')]) AS view_name, price_date,
        num_properties AS listings, median_price AS price FROM {name}facts
    UNION ALL SELECT DISTINCT 'date_dim', price_date, NULL, NULL FROM {prices}
    UNION ALL SELECT 'current_properties', price_date, NULL, price FROM {name}sightings
    WHERE price_date = (SELECT max(price_date) FROM {prices})) USING (view_name)
GROUP BY view_name"""

LIVE_MART_VIEWS = f"""
WITH {LOADED_PRICES}, {_LOADED_FACTS}, {HISTORY}
{_TOTALS_TEMPLATE.format(stage="before", name="", prices="stored_prices")}
UNION ALL {_TOTALS_TEMPLATE.format(stage="after", name="loaded_", prices="prices")}"""

PUBLISH_MART_TABLES = f"""
SELECT if(stage = 'before', 'created', 'refreshed') AS stage, view_name AS table_name,
    'published/' || view_name || '.parquet' AS published_as, row_count, last_date, price_sum
FROM (FROM ({LIVE_MART_VIEWS}) WHERE view_name NOT IN ('area_fact', 'all_fact')
      UNION ALL SELECT unnest(['before', 'after']), 'area_dim', count(*) + 1, NULL, NULL, NULL FROM area_codes)"""

EXPORT_DASHBOARD_STAR = f"""
WITH {HISTORY}
SELECT price_date, monthname(price_date) AS month_name, year(price_date)::INTEGER AS year_number, area_code,
    coalesce(district, 'all districts') AS district, avg_price, median_price, num_properties
FROM facts LEFT JOIN area_codes USING (area_code)"""

PRICE_HISTOGRAM = f"""
WITH {HISTORY}
SELECT round(price / 200)::BIGINT * 200 AS binned_price, count(*) AS num_properties FROM on_offer GROUP BY ALL"""

PRICE_BY_DISTRICT = f"""
WITH {HISTORY}
SELECT district, avg(price) AS avg_price, count(*) AS num_properties
FROM on_offer WHERE district IS NOT NULL GROUP BY ALL"""

RENT_MAP_GRID = f"""
WITH {HISTORY}
SELECT floor(latitude * 200)::INTEGER AS cell_y, floor(longitude * 200)::INTEGER AS cell_x,
    count(*) AS num_properties, min(price) AS min_price, median(price::DOUBLE) AS median_price,
    max(price) AS max_price
FROM on_offer GROUP BY ALL"""

CHEAPEST_BY_DISTRICT = f"""
WITH {HISTORY}
SELECT district, (row_number() OVER (PARTITION BY district ORDER BY price, prop_id))::INTEGER AS price_rank,
    prop_id, address, price
FROM on_offer WHERE district IS NOT NULL AND price > 0
QUALIFY price_rank <= 10"""

SNAPSHOT_CHANGES = """
WITH aged AS (SELECT *, dense_rank() OVER (ORDER BY price_date DESC) AS age FROM stored_prices)
SELECT prop_id,
    CASE WHEN o.age IS NULL THEN 'added' WHEN n.age IS NULL THEN 'removed' ELSE 'repriced' END AS change_type,
    address, o.price AS old_price, n.price AS new_price
FROM (SELECT * FROM aged WHERE age = 1) n FULL JOIN (SELECT * FROM aged WHERE age = 2) o USING (prop_id)
JOIN stored_properties USING (prop_id)
WHERE o.age IS NULL OR n.age IS NULL OR o.price IS DISTINCT FROM n.price"""
