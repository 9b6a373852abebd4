"""CSV scans over small files the test writes: commented irradiance exports and unit-suffixed weather exports."""

from __future__ import annotations

import datetime as dt

from terrasol.sources.csv_files import scan_radiation_csv, scan_weather_csv
from terrasol.sources.radiation import clean_radiation


def test_radiation_csv_scan_matches_by_header_name(spark, tmp_path):
    folder = tmp_path / "rad"
    folder.mkdir()
    (folder / "s01.csv").write_text(
        "# Title: made-up export for the test\n"
        "# Observation period;TOA;Clear sky GHI;Clear sky DHI;Clear sky BNI;GHI;BHI;DHI;BNI;Reliability\n"
        "2024-05-01T09:00:00.0/2024-05-01T10:00:00.0;900;700;100;800;650;500;150;700;1\n"
        "2024-05-01T10:00:00.0/2024-05-01T11:00:00.0;950;750;110;820;nan;520;160;710;0.5\n"
    )
    # Same columns in another order, as in a later year's layout.
    (folder / "s01_rerun.csv").write_text(
        "# Observation period;Reliability;GHI;TOA;Clear sky GHI;Clear sky DHI;Clear sky BNI;BHI;DHI;BNI\n"
        "2024-05-01T11:00:00.0/2024-05-01T12:00:00.0;0.9;640;980;760;120;830;510;130;690\n"
    )
    (folder / "notes.csv").write_text("no header here\n1;2;3\n")
    raw = scan_radiation_csv(spark, str(folder))
    # NaN text stays NaN here, as in the landed table; the radiation cleaner turns it into NULL.
    got = sorted((r.site_id, r.source_file, r.observation_period[:13], "nan" if r.ghi != r.ghi else r.ghi, r.reliability) for r in raw.collect())
    assert got == [
        ("s01", "s01.csv", "2024-05-01T09", 650.0, 1.0),
        ("s01", "s01.csv", "2024-05-01T10", "nan", 0.5),
        ("s01", "s01_rerun.csv", "2024-05-01T11", 640.0, 0.9),
    ]
    clean = sorted((r.ts, r.ghi_cams) for r in clean_radiation(raw).collect())
    assert clean == [(dt.datetime(2024, 5, 1, 10), 650.0), (dt.datetime(2024, 5, 1, 12), 640.0)]


MEASURES = {"temperature_2m (°C)": "temperature", "cloud_cover (%)": "cloud_cover"}


def test_weather_csv_scan_reads_measures_by_header(spark, tmp_path):
    (tmp_path / "s01.csv").write_text("time,temperature_2m (°C),cloud_cover (%)\n2024-01-01T00:00,21.5,40\n2024-01-01T01:00,,35\n")
    (tmp_path / "s02.csv").write_text("cloud_cover (%),time,temperature_2m (°C)\n10,2024-01-01T00:00,3\n")
    rows, damaged = scan_weather_csv(spark, str(tmp_path), MEASURES, drop_incomplete=False)
    first, second = dt.datetime(2024, 1, 1, 0), dt.datetime(2024, 1, 1, 1)
    assert [tuple(r) for r in rows.orderBy("site_id", "timestamp").collect()] == [
        ("s01", first, 21.5, 40.0), ("s01", second, None, 35.0), ("s02", first, 3.0, 10.0)
    ]
    assert scan_weather_csv(spark, str(tmp_path), MEASURES)[0].count() == 2
    assert damaged.count() == 0


def test_weather_csv_scan_sets_damaged_lines_aside(spark, tmp_path):
    # Made-up damage: a line cut short, one with a field too many, and a time delivered twice.
    (tmp_path / "s01.csv").write_text(
        "time,temperature_2m (°C),cloud_cover (%)\n2024-01-01T00:00,1\n2024-01-01T00:00,2,3\n2024-01-01T00:00,4,5\n2024-01-01T01:00,6,7,8\n"
    )
    rows, damaged = scan_weather_csv(spark, str(tmp_path), MEASURES)
    assert [tuple(r)[2:] for r in rows.collect()] == [(2.0, 3.0)]
    assert sorted(r.line for r in damaged.collect()) == ["2024-01-01T00:00,1", "2024-01-01T01:00,6,7,8"]
    assert all(r.source_file.endswith("s01.csv") for r in damaged.collect())
