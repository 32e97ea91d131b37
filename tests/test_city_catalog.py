"""The catalog of cities, on made-up rows."""

from stratus.operators.weather import city_catalog


def test_city_catalog_flattens_one_country(spark):
    rows = [(1, "Pune", "IN", (73.8, 18.5)), (2, "Pune", "IN", (73.9, 18.6)), (3, "Oslo", "NO", (10.7, 59.9)), (4, "X", "in", (0.0, 0.0))]
    cities = spark.createDataFrame(rows, "id long, name string, country string, coord struct<lon: double, lat: double>")
    table = city_catalog(cities)
    assert table.columns == ["city", "id", "lon", "lat", "country"]
    assert sorted(map(tuple, table.collect())) == [("Pune", 1, 73.8, 18.5, "IN"), ("Pune", 2, 73.9, 18.6, "IN")]
    assert city_catalog(cities, "SE").count() == 0
