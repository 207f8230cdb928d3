"""Flight CSV files with differing headers, written by the tests."""

from __future__ import annotations

from ferrolink.sources.flight_files import read_flight_files


def test_names_are_matched_and_files_without_coordinates_rejected(spark, tmp_path):
    files = {
        "a.csv": 'Origin,origin_lat,ORIGIN_LNG,dest_lat,dest_lon,carrier\n"Nice, ""Ville""\nSud",43.6,7.2,48.8,2.3,X\n',
        "b.csv": "to_lon, To_Lat ,from_lon,from_lat,to\n1,2,3,4,Lyon\n",
        "c.csv": "origin_lat,origin_lon,destination_lat\n1,2,3\n",
        "d.csv": "",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    legs, rejected = read_flight_files(spark, [str(tmp_path / n) for n in files])
    got = {r.file.rsplit("/", 1)[-1]: r for r in legs.collect()}
    assert set(got) == {"a.csv", "b.csv"}
    a, b = got["a.csv"], got["b.csv"]
    assert (a.origin_name, a.origin_lon, a.destination_lat, a.airline, a.destination_name) == ('Nice, "Ville"\nSud', "7.2", "48.8", "X", None)
    assert (b.origin_lat, b.origin_lon, b.destination_lat, b.destination_lon, b.destination_name) == ("4", "3", "2", "1", "Lyon")
    missing = {p.rsplit("/", 1)[-1]: m for p, m in rejected.items()}
    assert missing["c.csv"] == ["destination_lon"] and len(missing["d.csv"]) == 4
