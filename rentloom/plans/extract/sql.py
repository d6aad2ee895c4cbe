"""Reference DuckDB SQL for the extract queries. The tests use it to compute the expected results."""

# CTEs shared by the queries here and in the other packages.

CARDS_CTE = r"""
cards AS (
    SELECT *,
        CASE WHEN regexp_full_match(id_text, 'prop[0-9]{1,18}') THEN id_text[5:]::BIGINT END AS prop_id,
        CASE WHEN regexp_full_match(price_text, '£[0-9,]+ pcm')
             THEN TRY_CAST(regexp_replace(price_text, '[^0-9]', '', 'g') AS INTEGER) END AS price,
        replace(address || ', London, UK', ' ', '%20') AS request
    FROM (SELECT DISTINCT * FROM scraped_cards))"""

_RESPONSES_CTE_TEMPLATE = """
{name}_fields AS (
    SELECT *, doc -> '{latitude}' AS lat, doc -> '{longitude}' AS lng,
        coalesce(http_status < 300 AND json_type(lat) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                 AND json_type(lng) IN ('DOUBLE', 'BIGINT', 'UBIGINT'), false) AS located
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM geocode_{name})),
{name}_responses AS (
    SELECT response_id, request, fetched_at,
        CASE WHEN located THEN 'located' WHEN http_status < 300 THEN 'empty' ELSE 'failed' END AS outcome,
        CASE WHEN located THEN {postcode} END AS postcode,
        CASE WHEN located THEN lat::DOUBLE END AS latitude,
        CASE WHEN located THEN lng::DOUBLE END AS longitude
    FROM {name}_fields),
{name}_locations AS (
    SELECT * FROM {name}_responses WHERE outcome = 'located'
    QUALIFY row_number() OVER (PARTITION BY request ORDER BY response_id) = 1)"""

PRIMARY_CTE = _RESPONSES_CTE_TEMPLATE.format(
    name="primary",
    latitude="$.results[0].geometry.location.lat",
    longitude="$.results[0].geometry.location.lng",
    postcode="""[c ->> '$.long_name' FOR c IN json_extract(doc, '$.results[0].address_components[*]')
                 IF contains(c ->> '$.types[0]', 'postal_code')][1]""",
)

ALTERNATE_CTE = _RESPONSES_CTE_TEMPLATE.format(
    name="alternate",
    latitude="$.resourceSets[0].resources[0].geocodePoints[0].coordinates[0]",
    longitude="$.resourceSets[0].resources[0].geocodePoints[0].coordinates[1]",
    postcode="(doc ->> '$.resourceSets[0].resources[0].address.postalCode')",
)

RATE_LINES_CTE = r"""
raw_lines AS (
    SELECT download_id, run_date, unnest(parts) AS line, generate_subscripts(parts, 1)::INTEGER AS line_no
    FROM (SELECT DISTINCT *, regexp_split_to_array(body, '\r?\n') AS parts FROM rate_downloads)
    WHERE http_status < 300 AND parts[1] = 'DATE,IUMSOIA'),
rate_lines AS (
    SELECT download_id, run_date, line_no, line_date IS NOT NULL AND rate IS NOT NULL AND shaped AS is_valid,
        CASE WHEN is_valid THEN line_date END AS rate_date, CASE WHEN is_valid THEN rate END AS iumsoia
    FROM (SELECT *,
              regexp_full_match(line, '(\d\d [A-Z][a-z]{2} \d{4}|\d{4}-\d\d-\d\d),-?\d+(\.\d+)?') AS shaped,
              try_strptime(split_part(line, ',', 1), ['%d %b %Y', '%Y-%m-%d'])::DATE AS line_date,
              TRY_CAST(round(TRY_CAST(split_part(line, ',', 2) AS DECIMAL(38, 20)), 4) AS DECIMAL(6, 4)) AS rate
          FROM raw_lines WHERE line_no > 1 AND line <> ''))"""


def round_half_even_sql(expr: str, precision: int, scale: int) -> str:
    """Return SQL that casts a double to a decimal with half-even rounding, yielding null on overflow."""
    exact = f"TRY_CAST({expr}::VARCHAR AS DECIMAL(29, 20))"
    is_tie_above_even = f"abs({exact}) * {10**scale} % 2 = 0.5"
    rounded = f"CASE WHEN {is_tie_above_even} THEN trunc({exact}, {scale}) ELSE round({exact}, {scale}) END"
    return f"TRY_CAST({rounded} AS DECIMAL({precision}, {scale}))"


LATEST_BARS_CTE = f"""
newest_bars AS (
    SELECT pull_id, bar_id, run_date, bar_ts::DATE AS close_date, {round_half_even_sql("close_price", 12, 5)} AS close_price,
        count(*) OVER (PARTITION BY pull_id) AS bars
    FROM (SELECT DISTINCT * FROM close_bars)
    QUALIFY row_number() OVER (PARTITION BY pull_id ORDER BY bar_ts DESC, bar_id) = 1)"""

# Complete queries.

PARSE_CARDS = f"WITH {CARDS_CTE} SELECT card_id, prop_id, run_date AS price_date, price FROM cards"

DEDUPE_FIRST_CARDS = f"""
WITH {CARDS_CTE}
SELECT prop_id, run_date, card_id, search_id, page_no, pos, price_text, address,
    count(*) OVER (PARTITION BY prop_id, run_date) AS copies
FROM cards WHERE prop_id IS NOT NULL
QUALIFY card_id = min(card_id) OVER (PARTITION BY prop_id, run_date)"""

PARSE_GEOCODE_PRIMARY = (
    f"WITH {PRIMARY_CTE} SELECT * EXCLUDE (fetched_at) FROM primary_responses"
)

PARSE_GEOCODE_ALTERNATE = (
    f"WITH {ALTERNATE_CTE} SELECT * EXCLUDE (fetched_at) FROM alternate_responses"
)

LISTING_FRAME = f"""
WITH {CARDS_CTE}, {PRIMARY_CTE}
SELECT card_id, run_date, prop_id, price, address, postcode, latitude, longitude
FROM cards LEFT JOIN primary_locations USING (request)"""

PENDING_GEOCODE_REQUESTS = f"""
WITH {CARDS_CTE}, {PRIMARY_CTE}
SELECT request, count(*) AS cards, min(run_date) AS first_run_date,
    (SELECT count(*) FROM primary_responses r WHERE r.request = cards.request) AS attempts
FROM cards WHERE address IS NOT NULL AND request NOT IN (SELECT request FROM primary_locations)
GROUP BY request"""

PARSE_RATE_DOWNLOADS = (
    f"WITH {RATE_LINES_CTE} SELECT * EXCLUDE (run_date) FROM rate_lines"
)

LATEST_CLOSE = f"WITH {LATEST_BARS_CTE} SELECT * EXCLUDE (bar_id) FROM newest_bars"

RATE_REQUEST_WINDOW = """
WITH runs AS (SELECT run_date FROM scraped_cards UNION SELECT price_date FROM stored_prices),
marks AS (SELECT *, (SELECT max(rate_date) FROM stored_rates WHERE rate_date < run_date) AS mark FROM runs),
windows AS (SELECT run_date, coalesce(mark, run_date - 7) AS date_from, mark IS NULL AS is_fallback FROM marks)
SELECT *, strftime(date_from, '%d/%b/%Y') AS from_text, strftime(run_date, '%d/%b/%Y') AS to_text,
    (SELECT count(*) FROM stored_rates WHERE rate_date BETWEEN date_from AND run_date) AS stored_days
FROM windows"""
