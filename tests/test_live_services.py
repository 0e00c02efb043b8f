"""These tests make no network calls: all URLs, credentials and responses are fake."""

import json
import time
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlsplit

import pytest

from earshot.lookups.cache import LookupCache
from earshot.lookups.endpoints import (
    ClientCredentials,
    JsonEndpoint,
    TagEndpoint,
    fill_template,
)
from earshot.lookups.kinds import CATALOG, FEATURES
from earshot.lookups.live import RateLimitedCaller, LiveService
from earshot.lookups.passes import run_pass
from earshot.lookups.policies import CATALOG_POLICY, FEATURE_POLICY, TAG_POLICY
from earshot.lookups.rehearsal import SimulatedService
from earshot.lookups.settings import read_services
from tests.helpers import rows, table


class FakeClock:
    """Clock that advances only when sleep() is called."""

    now = 0.0

    def monotonic(self) -> float:
        return self.now

    def sleep(self, seconds: float) -> None:
        self.now += seconds


def simulate_call_times(policy, *responses, requests: int = 1) -> list[float]:
    clock = FakeClock()
    call_times = []
    response_iter = iter(responses)

    def fake_call(request):
        call_times.append(clock.now)
        response = next(response_iter)
        if isinstance(response, Exception):
            raise response
        return response

    caller = RateLimitedCaller(fake_call, policy, clock)
    for _ in range(requests):
        list(caller.attempts({}))
    return call_times


def test_each_worker_respects_its_share_of_the_rate_limit():
    assert simulate_call_times(
        CATALOG_POLICY, *[{"http_status": 200}] * 3, requests=3
    ) == [0, 2, 4]


def test_retries_back_off_exponentially_until_max_attempts():
    failures = [
        {"http_status": 429},
        TimeoutError(),
        {"http_status": 503},
        {"http_status": 500},
    ]
    assert simulate_call_times(FEATURE_POLICY, *failures, {"http_status": 200}) == [
        0,
        3,
        12,
        39,
    ]


@pytest.mark.parametrize(
    "policy, reply, calls",
    [
        (CATALOG_POLICY, {"http_status": 404}, 1),
        (CATALOG_POLICY, TimeoutError(), 1),
        (TAG_POLICY, {"error_text": None}, 1),
        (TAG_POLICY, {"error_text": "Track NOT FOUND"}, 1),
        (TAG_POLICY, {"error_text": "slow down"}, 3),
        (TAG_POLICY, TimeoutError(), 3),
    ],
)
def test_only_transient_errors_are_retried(policy, reply, calls):
    assert len(simulate_call_times(policy, *[reply] * 5)) == calls


def test_template_values_are_url_encoded():
    request = {"name": "AC/DC & é", "ids": ["a", "b,c"], "unused": None}
    assert (
        fill_template("/{name}?ids={ids}", request)
        == "/AC%2FDC%20%26%20%C3%A9?ids=a,b%2Cc"
    )


def test_access_token_is_reused_and_repr_hides_secrets():
    auth_headers = []

    def fake_send(request):
        auth_headers.append(request.get_header("Authorization"))
        return 200, json.dumps({"access_token": "made-up-token", "expires_in": 3600})

    credentials = ClientCredentials("https://auth.invalid", "id", "made-up-secret")
    endpoint = JsonEndpoint(
        "https://catalog.invalid/{lookup_key}", credentials, fake_send
    )
    assert [endpoint({"lookup_key": key})["http_status"] for key in "ab"] == [200, 200]
    assert [header.split()[0] for header in auth_headers] == [
        "Basic",
        "Bearer",
        "Bearer",
    ]
    assert "made-up" not in repr(endpoint)


def test_tag_endpoint_distinguishes_results_from_errors():
    responses = {
        "https://tags.invalid/Ann": {"top": {"tag": [{"name": "Rock", "count": 80}]}},
        "https://tags.invalid/Ann/Song": {"message": "Track not found"},
    }
    endpoint = TagEndpoint(
        "https://tags.invalid/{artist_name}/{track_name}",
        "https://tags.invalid/{artist_name}",
        list_path=("top", "tag"),
        weight_member="count",
        send=lambda request: (200, json.dumps(responses[request.full_url])),
    )
    artist_response, track_response = (
        endpoint({"artist_name": "Ann", "track_name": t}) for t in (None, "Song")
    )
    assert artist_response == {
        "error_text": None,
        "tags": [{"name": "Rock", "weight": "80"}],
    }
    assert track_response == {"error_text": "Track not found"}


def make_tracks_df(spark, count: int):
    return spark.range(count).selectExpr("concat('t', id) AS track_id")


def test_batches_are_sent_once_and_omitted_track_is_cached_as_null(spark, tmp_path):
    call_log_path = tmp_path / "calls"

    def fake_call(request):
        with call_log_path.open("a") as log_file:
            print(len(request["requested_ids"]), file=log_file)
        items = [
            {"href": f"x/{key}"} for key in request["requested_ids"] if key != "t7"
        ]
        return {"http_status": 200, "body": json.dumps(items)}

    service = LiveService(
        FEATURES, fake_call, replace(FEATURE_POLICY, calls_per_second=1000)
    )
    cache = LookupCache(spark, tmp_path / "cache", FEATURES)
    report = run_pass(make_tracks_df(spark, 81), cache, service)
    assert (report.found, report.not_found, report.error) == (80, 1, 0)
    assert run_pass(make_tracks_df(spark, 81), cache, service).cached == 81
    assert sorted(call_log_path.read_text().split()) == ["1", "40", "40"]
    assert (
        run_pass(make_tracks_df(spark, 81), cache, service, retry_nulls=True).not_found
        == 1
    )


def test_workers_respect_global_rate_limit_and_tolerate_a_failing_key(spark, tmp_path):
    def fake_call(request):
        if request["lookup_key"] == "t3":
            raise ValueError("bad key")
        return {
            "http_status": 200,
            "body": json.dumps({"id": "x", "name": str(time.time())}),
        }

    service = LiveService(
        CATALOG, fake_call, replace(CATALOG_POLICY, calls_per_second=40, workers=4)
    )
    cache = LookupCache(spark, tmp_path, CATALOG)
    report = run_pass(make_tracks_df(spark, 45), cache, service)
    assert (report.found, report.error) == (44, 1)
    call_times = [float(name) for (name,) in rows(cache.entries(), "track_name")]
    assert max(call_times) - min(call_times) >= (44 - 4) / 40


def test_rate_limit_is_enforced_across_consecutive_chunks(spark):
    policy = replace(CATALOG_POLICY, calls_per_second=0.5, workers=1)
    service = LiveService(
        CATALOG, lambda _: {"http_status": 200, "body": str(time.time())}, policy
    )
    request_df = spark.range(1).selectExpr("'t1' AS lookup_key")
    first_time, second_time = (
        float(service.ask(request_df).first().body) for _ in range(2)
    )
    assert second_time - first_time >= 2


def test_batched_requests_share_rate_limit_slot_and_backoff():
    clock = FakeClock()
    statuses = {"a": [200], "b": [429, 200], "c": [429, 503, 200]}

    def fake_call(request):
        return {"http_status": statuses[request["id"]].pop(0), "at": clock.now}

    attempts = RateLimitedCaller(fake_call, FEATURE_POLICY, clock).joint_attempts(
        [{"id": key} for key in "abc"]
    )
    call_times = [(request["id"], response["at"]) for request, response in attempts]
    assert call_times == [("a", 0), ("b", 0), ("c", 0), ("b", 3), ("c", 3), ("c", 12)]


def test_simulated_batch_counts_as_one_call_against_rate_limit(spark):
    track_ids = [f"t{i}" for i in range(FEATURE_POLICY.batch_size)]
    log_df = table(
        FEATURES.reply_schema,
        {"reply_id": 1, "requested_ids": track_ids, "http_status": 200},
    )
    service = SimulatedService(
        FEATURES, log_df, replace(FEATURE_POLICY, calls_per_second=1)
    )
    start_time = time.monotonic()
    assert rows(service.ask(log_df.select("requested_ids")), "http_status") == [
        (200,)
    ] * len(track_ids)
    assert time.monotonic() - start_time < len(track_ids)


def test_release_deletes_response_logs(spark):
    service = LiveService(
        CATALOG, lambda _: {"http_status": 404}, replace(CATALOG_POLICY, workers=1)
    )
    log_df = service.ask(spark.range(1).selectExpr("'t1' AS lookup_key"))
    log_path = Path(urlsplit(log_df.inputFiles()[0]).path)
    assert log_path.exists()
    service.release()
    assert not log_path.exists()


def test_settings_file_expands_environment_variables(tmp_path, monkeypatch):
    settings_path = tmp_path / "services.json"
    catalog_config = {
        "url": "${CATALOG_ROOT}/{lookup_key}.json",
        "policy": {"keys_per_save": 7},
    }
    settings_path.write_text(json.dumps({"catalog": catalog_config}))
    with pytest.raises(KeyError, match="CATALOG_ROOT"):
        read_services(settings_path)
    monkeypatch.setenv("CATALOG_ROOT", "https://catalog.invalid")
    services = read_services(settings_path)
    assert {name: service.instalments(15) for name, service in services.items()} == {
        "catalog": 3
    }
