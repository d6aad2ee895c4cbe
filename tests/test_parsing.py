"""Test the text parsers against manually computed examples. Malformed inputs are synthetic."""

from decimal import Decimal

from pyspark.sql.functions import col, explode, lit

from rentloom.functions.cards import (
    geocode_request,
    listing_id,
    monthly_rent,
    request_key,
)
from rentloom.functions.common import to_decimal
from rentloom.functions.geo import distance_m, grid_cell, postal_area
from rentloom.plans.extract.geocodes import (
    parse_geocode_alternate,
    parse_geocode_primary,
)
from tests.builders import alternate_body, primary_body, response
from tests.support import collect_sorted_rows


def assert_maps(spark, column_fn, examples, input_type="string"):
    input_df = spark.range(1).select(
        explode(lit(list(examples)).cast(f"array<{input_type}>")).alias("value")
    )
    results = [row[0] for row in input_df.select(column_fn(col("value"))).collect()]
    assert dict(zip(examples, results)) == examples


def test_listing_id(spark):
    malformed = [
        None,
        "",
        "prop",
        "PROP1",
        "prop1 ",
        "prop1\n",
        "prop-1",
        "prop1a",
        "prop" + "1" * 19,
    ]
    examples = {"prop7": 7, "prop007": 7, "prop0": 0, "prop" + "9" * 18: 10**18 - 1}
    assert_maps(spark, listing_id, examples | dict.fromkeys(malformed))


def test_monthly_rent(spark):
    malformed = [
        None,
        "",
        "POA",
        "£300 pw",
        "£, pcm",
        "£1.50 pcm",
        "£1\xa0pcm",
        "£1 pcm\n",
        "£2,147,483,648 pcm",
    ]
    examples = {
        "£1,950 pcm": 1950,
        "£1950 pcm": 1950,
        "£,1,2, pcm": 12,
        "£0 pcm": 0,
        "£2147483647 pcm": 2**31 - 1,
    }
    assert_maps(spark, monthly_rent, examples | dict.fromkeys(malformed))


def test_geocode_request_encodes_only_ascii_spaces(spark):
    examples = {
        "A & B\xa0Rd": "A%20&%20B\xa0Rd,%20London,%20UK",
        "": ",%20London,%20UK",
        None: None,
    }
    assert_maps(spark, geocode_request, examples)


def test_request_key_decodes_address_only_from_valid_requests(spark):
    invalid_requests = [
        "",
        "A%20B",
        "A B,%20London,%20UK",
        "A, London, UK",
        "A,%20Leeds,%20UK",
        "A,%20london,%20uk",
    ]
    examples = {"A%20B%2%20é,%20London,%20UK": "A B%2 é", ",%20London,%20UK": ""}
    assert_maps(spark, request_key, examples | dict.fromkeys(invalid_requests))


def test_postal_area(spark):
    examples = {
        "SW2 1AA": "SW2",
        "SW4": "SW4",
        " SW8 1AA": "",
        "SW9  2BB": "SW9",
        "SW11 ": "SW11",
        "": "",
        None: None,
    }
    assert_maps(spark, postal_area, examples)


def test_grid_cell_lower_bound_is_inclusive(spark):
    assert_maps(
        spark,
        grid_cell,
        {"-0.001": -1, "0": 0, "0.00499999": 0, "0.005": 1, "-0.005": -1},
        "decimal(11,8)",
    )


def test_to_decimal_rounds_half_to_even_and_returns_null_for_invalid_values(spark):
    examples = {437.015625: Decimal("437.01562"), 437.046875: Decimal("437.04688")}
    invalid_examples = dict.fromkeys(
        [9999999.999996, 1e300, float("inf"), float("nan"), None]
    )
    assert_maps(
        spark,
        lambda column: to_decimal(column, 12, 5),
        examples | invalid_examples,
        "double",
    )


def test_distance_along_the_equator(spark):
    zero = lit(0.0)
    examples = {0.0: 0, 1.0: 111_195, 180.0: 20_015_087}
    assert_maps(
        spark,
        lambda longitude: distance_m(zero, zero, zero, longitude),
        examples,
        "double",
    )


def test_parses_primary_geocode_responses(spark, tables):
    geometry = '"geometry": {"location": {"lat": 1, "lng": 2.5e0}}'
    components = (
        '{"long_name": "a"}, {"long_name": "b", "types": []}, {"long_name": "c", "types": ["x", "postal_code"]},'
        '{"long_name": "A1", "types": ["postal_code_prefix"]}, {"long_name": "d", "types": ["postal_code"]}'
    )
    empty_result = ("empty", None, None, None)
    cases = [
        (200, primary_body(), ("located", "A1 1AA", 51.5, -0.1)),
        (
            200,
            f'{{"results": [{{"address_components": [{components}], {geometry}}}]}}',
            ("located", "A1", 1.0, 2.5),
        ),
        (
            200,
            f'{{"results": [{{{geometry}}}, "later results are ignored"]}}',
            ("located", None, 1.0, 2.5),
        ),
        (200, f'{{"results": [{{}}, {{{geometry}}}]}}', empty_result),
        (200, primary_body(latitude="51.5"), empty_result),
        (200, primary_body(longitude=None), empty_result),
        (200, primary_body()[:-1], empty_result),
        (200, primary_body() + " rest", empty_result),
        (200, primary_body() + ',"end of body"', empty_result),
        (200, primary_body() + ',"0"] rest', empty_result),
        (
            200,
            f'{{"results": [{{{geometry}}}, {{"a": 1, "a": 2}}]}}',
            ("located", None, 1.0, 2.5),
        ),
        (200, primary_body().replace('"', "'"), empty_result),
        (200, None, empty_result),
        (300, primary_body(), ("failed", None, None, None)),
        (None, primary_body(), ("failed", None, None, None)),
    ]
    location = tables(
        geocode_primary=[
            response(n, body=body, status=code)
            for n, (code, body, _) in enumerate(cases)
        ]
    )
    assert [
        row[2:] for row in collect_sorted_rows(parse_geocode_primary(spark, location))
    ] == [case[2] for case in cases]


def test_parses_alternate_geocode_responses(spark, tables):
    bodies = [
        alternate_body(),
        alternate_body(postcode=None),
        alternate_body().replace(", -0.1", ""),
        "{}",
    ]
    bodies += [
        alternate_body() + ',"end of body"',
        alternate_body()[:-1] + ', "a": 1, "a": 2}',
    ]
    location = tables(
        geocode_alternate=[response(n, body=body) for n, body in enumerate(bodies)]
    )
    assert [
        row[2:] for row in collect_sorted_rows(parse_geocode_alternate(spark, location))
    ] == [
        ("located", "A1 1AA", 51.5, -0.1),
        ("located", None, 51.5, -0.1),
        *[("empty", None, None, None)] * 3,
        ("located", "A1 1AA", 51.5, -0.1),
    ]
