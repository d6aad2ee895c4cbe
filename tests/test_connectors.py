"""Offline tests for the web and database connectors. All services, API keys and responses are fake."""

import io
import urllib.error
import urllib.request

import pytest

from rentloom.plans.extract.geocodes import pending_geocode_requests
from rentloom.plans.ingest import sql
from rentloom.plans.ingest.geocoding import Quota, QuotaExhausted, geocode_pending
from rentloom.sources.folder import TableFolder
from rentloom.sources.web import call_service, make_http_fetch
from rentloom.tables import (
    CLOSES,
    GEOCODE_PRIMARY,
    PRICES,
    PROPERTIES,
    RATES,
    SCRAPED_CARDS,
)
from tests.builders import card, property_row, primary_body, request_for, response
from tests.support import collect_sorted_rows

DATABASE_TABLES = (PROPERTIES, PRICES, RATES, CLOSES)


def test_http_fetch_encodes_requests_and_reports_failures(monkeypatch):
    def fake_urlopen(url, timeout):
        if "refused" in url:
            raise urllib.error.HTTPError(url, 403, "Forbidden", None, None)
        if "slow" in url:
            raise TimeoutError
        http_response = io.BytesIO(url.encode())
        http_response.status = 200
        return http_response

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    fetch = make_http_fetch("https://geocoder.example/?q={request}&key=made-up")
    encoded_url = (
        "https://geocoder.example/?q=A%20%26%20%C3%89%20%232,%20UK&key=made-up"
    )
    assert fetch("A%20&%20É%20#2,%20UK") == (200, encoded_url)
    assert fetch("refused") == (403, None)
    assert fetch("slow") == (None, None)


def test_requests_are_rate_limited_and_stop_on_http_429(spark):
    requests_df = spark.range(6).selectExpr("string(id) AS request")
    fetch_times = sorted(
        row.fetched_at
        for row in call_service(
            requests_df, lambda _: (200, ""), 10, workers=1
        ).collect()
    )
    assert (
        len(fetch_times) == 6
        and (fetch_times[-1] - fetch_times[0]).total_seconds() >= 0.49
    )
    assert (
        call_service(requests_df, lambda _: (429, None), 1000, workers=1).count() == 1
    )


def test_throttled_request_is_retried_with_backoff(spark):
    requests_df = spark.range(2).selectExpr("string(id) AS request")
    statuses = iter([429, 429, 200, 200])
    responses_df = call_service(
        requests_df,
        lambda _: (next(statuses), ""),
        1000,
        workers=1,
        back_off_seconds=(0.01, 0.02),
    )
    assert [row.http_status for row in responses_df.collect()] == [200, 200]


def test_resumed_geocoding_skips_requests_with_saved_results(spark, tables, tmp_path):
    landing = TableFolder(
        spark,
        tables(
            scraped_cards=[card(n, "prop1", address=f"{n} Elm Road") for n in range(12)]
        ),
    )
    call_log = tmp_path / "calls.txt"
    body = primary_body()

    def run_geocoding(respond):
        def fetch(request):
            with call_log.open("a") as log_file:
                print(request, file=log_file)
            return respond(len(call_log.read_text().split()))

        call_log.write_text("")
        cards_df, responses_df = map(landing.read, (SCRAPED_CARDS, GEOCODE_PRIMARY))
        quota = Quota(1000, workers=1, calls_per_chunk=4, back_off_seconds=())
        geocode_pending(
            cards_df, responses_df, fetch, landing.path(GEOCODE_PRIMARY), quota
        )

    def get_successful_requests():
        return [
            row.request
            for row in landing.read(GEOCODE_PRIMARY)
            .where("http_status = 200")
            .collect()
        ]

    with pytest.raises(QuotaExhausted) as exc_info:
        run_geocoding(
            lambda call_count: (200, body) if call_count <= 1 else (429, None)
        )
    assert (len(get_successful_requests()), exc_info.value.unsent) == (1, 10)
    with pytest.raises(Exception, match="ZeroDivisionError"):
        run_geocoding(lambda call_count: (200, body) if call_count <= 10 else 1 / 0)
    saved = get_successful_requests()
    run_geocoding(lambda _: (200, body))
    assert len(saved) > 1 and sorted(saved + call_log.read_text().split()) == sorted(
        set(get_successful_requests())
    )
    assert len(get_successful_requests()) == 12


def test_geocoding_spends_quota_on_highest_priority_requests(spark, tables):
    addresses = ["Known"] * 4 + ["Failed Before"] * 3 + ["Popular"] * 2 + ["Rare", None]
    location = tables(
        scraped_cards=[
            card(n, "prop1", address=address) for n, address in enumerate(addresses)
        ],
        geocode_primary=[
            response(7, "Known"),
            response(8, "Failed Before", status=500),
        ],
    )
    landing = TableFolder(spark, location)
    body = primary_body()

    def run_geocoding():
        cards_df, responses_df, target = *map(
            landing.read, (SCRAPED_CARDS, GEOCODE_PRIMARY)
        ), landing.path(GEOCODE_PRIMARY)
        fetched_df = geocode_pending(
            cards_df,
            responses_df,
            lambda _: (200, body),
            target,
            Quota(1000, 2, workers=2),
        )
        return sorted(row.request for row in fetched_df.collect())

    assert run_geocoding() == [request_for("Popular"), request_for("Rare")]
    assert run_geocoding() == [request_for("Failed Before")]
    assert (
        run_geocoding()
        == collect_sorted_rows(pending_geocode_requests(spark, location))
        == []
    )
    assert landing.read(GEOCODE_PRIMARY).select("response_id").distinct().count() == 5
