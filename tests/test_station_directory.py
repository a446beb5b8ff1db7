"""One station under several spellings, codes and positions."""

from ridelens.operators.stations import station_directory


def test_spellings_are_one_station(spark):
    schema = (
        "layout string, start_station_name string, start_station_id string, start_lat double, start_lng double, "
        "end_station_name string, end_station_id string, end_lat double, end_lng double"
    )
    rows = [
        ("current", "Elm  St", "7", 1.0, 2.0, " elm\tst ", "6", 1.0, 2.0),
        ("current", "Elm  St", "7", float("nan"), 2.0, None, "5", 3.0, 3.0),
        ("legacy", "ELM ST", "9", 0.5, 2.0, "Café", "1", None, 2.0),
        ("legacy", "ELM ST", "9", 0.5, 2.0, " ", "1", 4.0, 2.0),
    ]
    found = sorted(tuple(r) for r in station_directory(spark.createDataFrame(rows, schema)).collect())
    assert found == [("café", "Café", None, None, None, 1, 1), ("elm st", "ELM ST", "7", 0.5, 2.0, 5, 3)]
