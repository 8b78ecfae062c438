"""Raw-zone jobs: reference SQL where it states the answer, and brute-force Python
JSON parsing for the payload scans."""

import json

import pytest

from table_checks import assert_same_rows, data_dir, duck
from feedlake.plans import raw_sql, raw_zone

SETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("tables", SETS)
@pytest.mark.parametrize("job,sql", [
    (raw_zone.data_freshness, raw_sql.DATA_FRESHNESS_SQL),
    (raw_zone.late_arrivals, raw_sql.LATE_ARRIVALS_SQL),
    (raw_zone.exact_duplicate_report, raw_sql.EXACT_DUPLICATE_REPORT_SQL),
    (raw_zone.audit_raw_arrivals, raw_sql.AUDIT_RAW_ARRIVALS_SQL),
], ids=["data_freshness", "late_arrivals", "exact_duplicate_report", "audit_raw_arrivals"])
def test_raw_job_matches_sql(spark, tables, job, sql):
    src = data_dir(tables)
    assert_same_rows(job(spark, src), sql, src)


def _objects(src):
    return duck(src).execute("SELECT object_key, source, ingestion_date, payload FROM landed_objects").fetchall()


def _parse(text):
    if text is None or text.strip() == "":
        return "empty", None
    try:
        return "ok", json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "malformed", None


def _status(source, text):
    if text == "" or text is None:
        return "empty"
    state, value = _parse(text)
    if state != "ok":
        return "malformed"
    if value is None:
        return "null_document"
    want = dict if source in ("Weathers", "News") else list
    return "ok" if isinstance(value, want) else "wrong_root"


@pytest.mark.parametrize("tables", SETS)
def test_validate_payloads_brute_force(spark, tables):
    src = data_dir(tables)
    got = {r["object_key"]: r["status"] for r in raw_zone.validate_landed_payloads(spark, src).collect()}
    want = {k: _status(s, p) for k, s, _, p in _objects(src)}
    assert got == want


def _text(d, k):
    v = d.get(k) if isinstance(d, dict) else None
    return v if isinstance(v, str) else None


def _num(d, k):
    v = d.get(k) if isinstance(d, dict) else None
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def _int(d, k):
    v = d.get(k) if isinstance(d, dict) else None
    return v if isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63 else None


@pytest.mark.parametrize("tables", SETS)
def test_scan_json_object_brute_force(spark, tables):
    src = data_dir(tables)
    got = {r["object_key"]: tuple(r)[1:] for r in raw_zone.scan_json_object(spark, src).collect()}
    want = {}
    for key, source, _, payload in _objects(src):
        state, v = _parse(payload)
        if source != "News" or state != "ok" or not isinstance(v, dict):
            continue
        results = v.get("results")
        want[key] = (_text(v, "status"), _int(v, "totalResults"), _text(v, "nextPage"),
                     len(results) if isinstance(results, list) else 0)
    assert got == want


@pytest.mark.parametrize("tables", SETS)
def test_scan_json_array_brute_force(spark, tables):
    src = data_dir(tables)
    got = sorted(tuple(r) for r in raw_zone.scan_json_array(spark, src).collect())
    want = []
    for key, source, _, payload in _objects(src):
        state, v = _parse(payload)
        if source != "Crypto" or state != "ok" or not isinstance(v, list):
            continue
        for i, e in enumerate(v, start=1):
            want.append((key, i, _text(e, "id"), _num(e, "current_price"), _int(e, "market_cap"),
                         _text(e, "last_updated")))
    assert got == sorted(want)


@pytest.mark.parametrize("tables", SETS)
def test_scan_entity_files_brute_force(spark, tables):
    src = data_dir(tables)
    got = {r["object_key"]: tuple(r)[1:] for r in raw_zone.scan_entity_files(spark, src).collect()}
    want = {}
    for key, source, _, payload in _objects(src):
        state, v = _parse(payload)
        if source != "Weathers" or state != "ok" or not isinstance(v, dict):
            continue
        city = key.split("/weather_", 1)[1].split("/", 1)[0]
        hourly = v.get("hourly")
        times = hourly.get("time") if isinstance(hourly, dict) else None
        cw = v.get("current_weather")
        want[key] = (city, _num(v, "latitude"), _num(v, "longitude"),
                     len(times) if isinstance(times, list) else None, _text(cw, "time"))
    assert got == want


@pytest.mark.parametrize("tables", SETS)
def test_schema_drift_brute_force(spark, tables):
    src = data_dir(tables)
    got = {(r["source"], r["ingestion_date"], r["field"]): r["objects"]
           for r in raw_zone.schema_drift(spark, src).collect()}
    want = {}
    for _, source, day, payload in _objects(src):
        state, v = _parse(payload)
        if state != "ok":
            continue
        keys = set(v) if isinstance(v, dict) else (
            {k for e in v if isinstance(e, dict) for k in e} if isinstance(v, list) else set())
        for k in keys - set(raw_zone.KNOWN_FIELDS[source]):
            want[(source, day, k)] = want.get((source, day, k), 0) + 1
    assert got == want


@pytest.mark.parametrize("text,kind", [
    ('{"a":1}', "object"), (' [1] ', "array"), ("null", "null"), ("3", "scalar"), ("", "empty"),
    ('{"a":1} junk', "malformed"), ('{"a":1}{"b":2}', "malformed"), ('{"a":1}]', "malformed"),
    ('{"a":1}, 2', "malformed"), ('{"a":1', "malformed"), ('{"a":1,"a":2}', "malformed")])
def test_json_kind_reads_the_whole_text(spark, text, kind):
    from feedlake.functions.json import json_kind
    from pyspark.sql import functions as F

    assert spark.createDataFrame([(text,)], "t string").select(json_kind(F.col("t"))).first()[0] == kind
