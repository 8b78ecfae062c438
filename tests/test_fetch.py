"""Distributed fetching with a made-up transport (no network is used)."""

import json

import pytest

from table_checks import data_dir
from feedlake.sources.fetch import fetch_payloads, weather_requests
from feedlake.sources.tables import read_raw


def make_fake_api():
    def fake_api(url, params, headers, timeout):
        # Made up for the test: answers like a forecast API would, without any network.
        import json as _json

        assert headers == {"X-Key": "k"} and timeout == 5
        if params.get("latitude") == "bad":
            return 500, ""
        return 200, _json.dumps({"latitude": float(params["latitude"]), "timezone": params["timezone"],
                                 "hourly": {"time": []}})

    return fake_api


def test_one_payload_per_request(spark):
    locs = read_raw(spark, data_dir("sf0.001"), "locations")
    reqs = weather_requests(locs, "https://forecast.example/v1")
    got = fetch_payloads(reqs, make_fake_api(), timeout=5, concurrency=3, headers={"X-Key": "k"}).collect()
    assert len(got) == locs.where("active").count()
    for r in got:
        assert r["status"] == 200 and r["entity"].startswith("weather_")
        assert json.loads(r["payload"])["hourly"] == {"time": []}
        assert "k" not in r["payload"] or "X-Key" not in r["payload"]


def test_http_error_fails_the_batch(spark):
    reqs = spark.createDataFrame([("news", "https://news.example/api?apikey=secret", {"latitude": "bad"})],
                                 "entity string, url string, params map<string,string>")
    with pytest.raises(Exception) as err:
        fetch_payloads(reqs, make_fake_api(), timeout=5, headers={"X-Key": "k"}).collect()
    assert "HTTP 500" in str(err.value) and "secret" not in str(err.value)
