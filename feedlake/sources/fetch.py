"""Fetching feed payloads from web APIs as a Spark job.

A request table (one row per call: entity, url, query parameters) is spread over
``concurrency`` tasks; each task calls its requests with a timeout and returns one
JSON payload per request. An HTTP error fails the task and so the batch, because a
partial day must not replace a complete one. Credentials are passed as headers,
never stored in rows, and error messages show the URL without its query string.

Land the result (``sources.landing.land_raw``) before any other action: every
action or task retry on the unlanded DataFrame calls the APIs again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A transport takes (url, params, headers, timeout) and returns (status, text).
Transport = Callable[[str, Mapping[str, str], Mapping[str, str], float], tuple[int, str]]

FETCHED_SCHEMA = "entity string, url string, status int, payload string, fetched_at timestamp"


def weather_requests(locations: DataFrame, base_url: str,
                     hourly: tuple[str, ...] = ("temperature_2m", "precipitation")) -> DataFrame:
    """One forecast request per active location: hourly series and the current
    weather, in the location's own time zone."""
    return locations.where(F.col("active")).select(
        F.concat(F.lit("weather_"), F.col("city")).alias("entity"), F.lit(base_url).alias("url"),
        F.create_map(
            F.lit("latitude"), F.col("latitude").cast("string"),
            F.lit("longitude"), F.col("longitude").cast("string"),
            F.lit("hourly"), F.lit(",".join(hourly)),
            F.lit("current_weather"), F.lit("true"),
            F.lit("timezone"), F.col("timezone"),
        ).alias("params"))


def fetch_payloads(requests: DataFrame, transport: Transport | None = None, timeout: float = 30.0,
                   concurrency: int = 8, headers: Mapping[str, str] | None = None) -> DataFrame:
    """Call every request (columns ``entity``, ``url``, ``params`` map) and return
    ``entity, url, status, payload, fetched_at``; the payload is the response body
    re-serialised as compact JSON."""
    hdrs = dict(headers or {})

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Self-contained, so Python workers need no copy of this package.
        import json as _json
        import urllib.error
        import urllib.parse
        import urllib.request
        from datetime import datetime, timezone

        def http(url, params, headers, limit):
            full = url + ("?" + urllib.parse.urlencode(params) if params else "")
            req = urllib.request.Request(full, headers=dict(headers))
            try:
                with urllib.request.urlopen(req, timeout=limit) as resp:
                    return resp.status or 200, resp.read().decode("utf-8")
            except urllib.error.HTTPError as e:
                return e.code, ""

        send = transport or http
        for pdf in batches:
            out = []
            for entity, url, params in zip(pdf["entity"], pdf["url"], pdf["params"]):
                params = dict(params or {})
                status, text = send(url, params, hdrs, timeout)
                if status >= 400:
                    raise RuntimeError(f"{entity}: HTTP {status} from {url.split('?', 1)[0]}")
                body = _json.dumps(_json.loads(text), ensure_ascii=False, separators=(",", ":"))
                out.append((entity, url, int(status), body, datetime.now(timezone.utc)))
            yield pd.DataFrame(out, columns=["entity", "url", "status", "payload", "fetched_at"])

    return requests.repartition(concurrency).mapInPandas(call, FETCHED_SCHEMA)


__all__ = ["FETCHED_SCHEMA", "Transport", "fetch_payloads", "weather_requests"]
