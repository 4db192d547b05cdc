"""Typed reads of landed text: sites, tasks, payloads, checkpoint lines and archives."""

import datetime as dt

from pyspark.sql import functions as F

from verdant.sources import archive, checkpoint, payloads, sites, tasks

SITE_SCHEMA = "park_id bigint, name string, latitude string, longitude string, location string, area_size string, " \
              "park_type string"


def test_scan_sites_trims_coerces_and_drops_bad_coordinates(spark):
    raw = spark.createDataFrame([
        (1, "\tOak Park\n", " 38.25 ", "-85.7", "East", "1,234", " garden"),
        (2, "Elm", "abc", "-85.7", None, "12", "park"),
        (3, "Ash　", "38,2511", "-85.7", None, "", "park"),
        (4, "Yew", "3.8e1", "-85.7", None, "123.9", "park"),
        (5, "Fir", "38", "", None, "-1", "park"),
        (6, "Box", "-38.0", "+85", None, None, "park"),
    ], SITE_SCHEMA)
    out = {r.park_id: r for r in sites.scan_sites(raw).collect()}
    assert set(out) == {1, 4, 6}
    assert out[1].name == "Oak Park" and out[1].latitude == 38.25 and out[1].area_size is None
    assert out[1].park_type == "garden"
    assert out[4].latitude == 38.0 and out[4].area_size == 123
    assert {r.park_id for r in sites.rejected_sites(raw).collect()} == {2, 3, 5}


def test_rule_document_defects(spark):
    # Malformed rule documents, made up for the test.
    docs = [
        (1, '{"skip_if": [{"field": "precipitation", "operator": "gt", "value": 0.2}]}', None),
        (2, '{"skip_if": [{"field": "precipitation", "operator": "gt", "value": 0.2}', "not_json"),
        (3, "", "empty"), (4, None, "empty"), (5, "null", "not_object"), (6, "[]", "not_object"),
        (7, "{'skip_if': []}", "not_json"),
        (8, '{"skip_if": []} trailing', "not_json"),
        (9, '{"require": [{"field": "precipitation", "value": 0.2}]}', "bad_rule"),
        (10, '{"skip_if": [{"field": "precipitation", "operator": "gt", "value": "0.4"}]}', "bad_rule"),
        (11, '{"skip_if": {"field": "precipitation"}}', "bad_rule"),
        (12, '{"skip_if": [{"field": "x", "operator": "between", "value": 1, "note": "extra"}]}', None),
        (13, ' {"skip_if": []} ', None),
    ]
    raw = spark.createDataFrame([(i, f"T{i}", "c", None, "7", d) for i, d, _ in docs],
                                "task_id int, task_name string, category string, description string, "
                                "frequency_days string, weather_constraints string")
    found = {r.task_id: r.defect for r in tasks.check_rule_json(raw).collect()}
    assert found == {i: d for i, _, d in docs if d is not None}
    typed = {r.task_id: r for r in tasks.scan_tasks(raw).collect()}
    assert typed[1].rules_valid and not typed[2].rules_valid
    assert typed[2].weather_constraints.startswith('{"skip_if": []')


def test_frequency_days_parse(spark):
    raw = spark.createDataFrame([(1, "7"), (2, "7.0"), (3, "null"), (4, "weekly"), (5, ""), (6, None)],
                                "task_id int, frequency_days string").select(
        "task_id", F.lit("T").alias("task_name"), F.lit("c").alias("category"),
        F.lit(None).cast("string").alias("description"), "frequency_days",
        F.lit("{}").alias("weather_constraints"))
    got = {r.task_id: r.frequency_days for r in tasks.scan_tasks(raw).collect()}
    assert got == {1: 7, 2: 7, 3: None, 4: None, 5: None, 6: None}


PAYLOAD_SCHEMA = ("payload_id bigint, park_id bigint, park_name string, requested_at timestamp, status_code int, "
                  "hourly struct<time:bigint, time_end:bigint, interval:int, variables:array<array<double>>>")


def test_payload_shape_checks_and_expansion(spark):
    t0 = 1_700_000_000
    good = (t0, t0 + 3 * 3600, 3600, [[1.0, 2.0, float("nan")], [0.1, 0.2, 0.3], [0.0, 0.0, None], [0.0, 0.5, 0.0]])
    rows = [
        (1, 10, "A", dt.datetime(2024, 1, 1), 200, good),
        (1, 10, "A", dt.datetime(2024, 1, 1), 200, good),
        (2, 10, "A", dt.datetime(2024, 1, 1), 503, good),
        (3, 10, "A", dt.datetime(2024, 1, 1), 200, None),
        (4, 10, "A", dt.datetime(2024, 1, 1), 200, (t0, t0 + 100, 3600, good[3])),
        (5, 10, "A", dt.datetime(2024, 1, 1), 200, (t0, t0 + 3 * 3600, 3600, good[3][:3])),
        (6, 10, "A", dt.datetime(2024, 1, 1), 200, (t0, t0 + 3 * 3600, 3600, [*good[3][:3], [1.0]])),
        (7, 99, "B", dt.datetime(2024, 1, 1), 200, good),
    ]
    raw = spark.createDataFrame(rows, PAYLOAD_SCHEMA)
    known = spark.createDataFrame([(10,)], "park_id bigint")
    classified = payloads.classify_payloads(payloads.distinct_payloads(raw), known)
    reasons = {r.payload_id: r.reason for r in payloads.rejected_payloads(classified).collect()}
    assert reasons == {2: "failed", 3: "no_hourly", 4: "bad_axis", 5: "wrong_variable_count", 6: "wrong_length",
                       7: "unknown_site"}
    readings = payloads.payload_to_readings(classified.filter(F.col("reason").isNull())).orderBy("reading_ts").collect()
    assert len(readings) == 3
    assert readings[0].reading_ts == dt.datetime.fromtimestamp(t0, dt.UTC).replace(tzinfo=None)
    assert readings[2].soil_temperature_0cm is None and readings[1].precipitation == 0.5


LINES_SCHEMA = ("line_no bigint, park_id string, park_name string, forecast_date string, soil_temperature_0cm string, "
                "soil_moisture_0_to_1cm string, evapotranspiration string, precipitation string")


def test_checkpoint_lines(spark):
    lines = spark.createDataFrame([
        (1, "12", "A", "2025-03-01", " 50.5 ", "1e-1", "", "nan"),
        (2, " 12 ", "A", "2025-03-01", "51", "n/a", "NULL", "0.2.1"),
        (3, "x12", "A", "2025-03-01", "1", "1", "1", "1"),
        (4, "12.0", "A", "2025-03-01", "1", "1", "1", "1"),
        (5, "13", "B", "2025-02-30", "1", "1", "1", "1"),
        (6, "13", "B", "03/01/2025", "1", "1", "1", "1"),
        (7, "13", "B", "2025-03-01 00:00:00", "1", "1", "1", "1"),
        (8, None, "B", "2025-03-01", "1", "1", "1", "1"),
    ], LINES_SCHEMA)
    rows = {r.line_no: r for r in checkpoint.parse_checkpoint_lines(lines).collect()}
    assert set(rows) == {1, 2}
    assert rows[1].soil_temperature_0cm == 50.5 and rows[1].soil_moisture_0_to_1cm == 0.1
    assert rows[1].evapotranspiration is None and rows[1].precipitation is None
    assert {r.line_no for r in checkpoint.rejected_lines(lines).collect()} == {3, 4, 5, 6, 7, 8}
    last = checkpoint.keep_last_line(checkpoint.parse_checkpoint_lines(lines)).collect()
    assert len(last) == 1 and last[0].line_no == 2 and last[0].soil_moisture_0_to_1cm is None
    bad = {(r.line_no, r.column_name) for r in checkpoint.check_types(lines).collect()}
    assert (1, "precipitation") in bad and (1, "evapotranspiration") not in bad
    assert {(2, "soil_moisture_0_to_1cm"), (2, "evapotranspiration"), (2, "precipitation")} <= bad
    assert (3, "park_id") in bad and (5, "forecast_date") in bad and (8, "park_id") in bad


def test_checkpoint_round_trip(spark, tmp_path):
    # Awkward site names, made up for the test.
    rows = [(1, 'Say "hi", all', dt.date(2025, 3, 1), 1.0, None, 0.0, 0.123456789),
            (2, "  spaced\tname  ", dt.date(2025, 3, 2), -5.5, 0.3, 1e-9, 15.0),
            (3, "Zoë's\nline", dt.date(2025, 3, 3), None, None, 0.0, 0.0)]
    df = spark.createDataFrame(rows, checkpoint.CHECKPOINT_SCHEMA)
    path = str(tmp_path / "ckpt")
    checkpoint.write_checkpoint(df, path)
    checkpoint.write_checkpoint(df, path)
    back = checkpoint.read_checkpoint(spark, path)
    assert sorted(back.collect()) == sorted(df.collect())
    header = [p for p in (tmp_path / "ckpt").iterdir() if p.name.endswith(".csv")][0].read_text().splitlines()[0]
    assert header.startswith("park_id,park_name,forecast_date")


ARCHIVE_SCHEMA = ("payload_id bigint, park_id bigint, start_date date, end_date date, fetched_at timestamp, "
                  "daily struct<time:array<string>, soil_moisture_0_to_1cm:array<double>, "
                  "soil_temperature_0cm:array<double>, precipitation_sum:array<double>, "
                  "temperature_2m_max:array<double>, temperature_2m_min:array<double>, "
                  "et0_fao_evapotranspiration:array<double>>")


def test_archive_latest_fetch_wins_and_flag(spark):
    def block(days, et0, rain):
        n = len(days)
        return (days, [0.2] * n, [10.0] * n, rain, [15.0] * n, [5.0] * n, et0)

    rows = [
        (1, 5, dt.date(2025, 3, 1), dt.date(2025, 3, 2), dt.datetime(2025, 3, 3),
         block(["2025-03-01", "2025-03-02"], [2.0, 1.0], [0.0, 0.0])),
        (2, 5, dt.date(2025, 3, 2), dt.date(2025, 3, 3), dt.datetime(2025, 3, 5),
         block(["2025-03-02", "2025-03-03"], [3.0, None], [1.0, 5.0])),
        (3, 5, dt.date(2025, 3, 4), dt.date(2025, 3, 4), dt.datetime(2025, 3, 5), None),
        (4, 5, dt.date(2025, 3, 4), dt.date(2025, 3, 4), dt.datetime(2025, 3, 5),
         (["2025-03-04"], None, [1.0], [1.0], [1.0], [1.0], [1.0])),
    ]
    raw = spark.createDataFrame(rows, ARCHIVE_SCHEMA)
    obs = {r.observation_date: r for r in archive.archive_observations(raw).collect()}
    assert sorted(obs) == [dt.date(2025, 3, 1), dt.date(2025, 3, 2), dt.date(2025, 3, 3)]
    assert obs[dt.date(2025, 3, 2)].payload_id == 2
    rejects = {r.payload_id: r.reason for r in archive.rejected_archive_payloads(raw).collect()}
    assert rejects == {3: "no_daily", 4: "missing:soil_moisture_0_to_1cm"}
    flags = {r.observation_date: r.irrigation_needed
             for r in archive.irrigation_flag(archive.archive_observations(raw)).collect()}
    assert flags == {dt.date(2025, 3, 1): True, dt.date(2025, 3, 2): True, dt.date(2025, 3, 3): False}


def test_payloads_from_json_files(spark, tmp_path):
    """Broken lines are made up for the test."""
    from verdant.sources import json_files, payloads

    good = '{"payload_id": 1, "park_id": 7, "requested_at": "2025-03-01T05:00:00Z", "status_code": 200, "extra": {}, ' \
           '"hourly": {"time": 0, "time_end": 7200, "interval": 3600, "variables": [[1, NaN], [0.1, null], [0, 0], [0, 0.5]]}}'
    bad = ['{"payload_id": 2, "park', '{"payload_id": "x2", "park_id": 7}', "not json"]
    (tmp_path / "a.json").write_text("\n".join([good, bad[0], "", good.replace("1,", "3,", 1)]))
    (tmp_path / "b.json").write_text("\n".join(bad[1:]))
    rows, malformed = json_files.read_payload_files(spark, str(tmp_path), payloads.PAYLOAD_SCHEMA)
    assert sorted((r.payload_id, r.requested_at.hour, len(r.hourly.variables)) for r in rows.collect()) == [(1, 5, 4), (3, 5, 4)]
    assert sorted(r.line for r in malformed.collect()) == sorted(bad)
    known = spark.createDataFrame([(7,)], "park_id long")
    assert payloads.payload_to_readings(payloads.classify_payloads(rows, known).filter("reason IS NULL")).count() == 4
