"""Explicit schemas of the stored tables and of the JSON documents the jobs parse.

Pipelines never infer schemas: a typed read fails fast on drift and lets the
Parquet reader skip columns a plan does not use.
"""

from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_TS, _NTZ, _DATE, _B = T.TimestampType(), T.TimestampNTZType(), T.DateType(), T.BooleanType()


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


COORD = _struct(("lon", _D), ("lat", _D))

TABLES: dict[str, T.StructType] = {
    # weather collection
    "city_list": _struct(("id", _L), ("name", _S), ("state", _S), ("country", _S), ("coord", COORD)),
    "weather_polls": _struct(("poll_id", _L), ("city_id", _L), ("city", _S), ("requested_lat", _D),
                             ("requested_lon", _D), ("units", _S), ("requested_at", _TS),
                             ("status", _I), ("payload", _S), ("error", _S)),
    "weather_messages": _struct(("key", T.BinaryType()), ("value", T.BinaryType()), ("topic", _S),
                                ("partition", _I), ("offset", _L), ("timestamp", _TS)),
    # film-rental shop
    "category": _struct(("category_id", _L), ("name", _S), ("last_update", _NTZ)),
    "film": _struct(("film_id", _L), ("title", _S), ("description", _S), ("release_year", _I),
                    ("language_id", _I), ("rental_duration", _I), ("rental_rate", T.DecimalType(4, 2)),
                    ("length", _I), ("replacement_cost", T.DecimalType(5, 2)), ("rating", _S),
                    ("special_features", T.ArrayType(_S)), ("last_update", _NTZ)),
    "film_category": _struct(("film_id", _L), ("category_id", _L), ("last_update", _NTZ)),
    "store": _struct(("store_id", _L), ("manager_staff_id", _L), ("address", _S), ("district", _S),
                     ("city", _S), ("country", _S), ("last_update", _NTZ)),
    "inventory": _struct(("inventory_id", _L), ("film_id", _L), ("store_id", _L), ("last_update", _NTZ)),
    "rental_customer": _struct(("customer_id", _L), ("store_id", _L), ("first_name", _S),
                               ("last_name", _S), ("email", _S), ("address_id", _L), ("active", _B),
                               ("preferences", _S), ("create_date", _NTZ), ("last_update", _NTZ)),
    "rental": _struct(("rental_id", _L), ("rental_date", _NTZ), ("inventory_id", _L),
                      ("customer_id", _L), ("return_date", _NTZ), ("staff_id", _L),
                      ("last_update", _NTZ)),
    "payment": _struct(("payment_id", _L), ("customer_id", _L), ("staff_id", _L), ("rental_id", _L),
                       ("amount", T.DecimalType(5, 2)), ("payment_date", _NTZ), ("last_update", _NTZ)),
    # people export
    "people": _struct(("person_id", _L), ("user_id", _S), ("first_name", _S), ("last_name", _S),
                      ("sex", _S), ("email", _S), ("phone", _S), ("date_of_birth", _DATE),
                      ("job_title", _S), ("salary", _D)),
}

RENTAL_TABLES = ("category", "film", "film_category", "inventory", "payment", "rental",
                 "rental_customer", "store")

# Fields of a current-weather API response that the readings use.
WEATHER_PAYLOAD = _struct(
    ("coord", COORD),
    ("weather", T.ArrayType(_struct(("id", _L), ("main", _S), ("description", _S), ("icon", _S)))),
    ("main", _struct(("temp", _D), ("feels_like", _D), ("temp_min", _D), ("temp_max", _D),
                     ("pressure", _D), ("humidity", _I))),
    ("sys", _struct(("country", _S), ("sunrise", _L), ("sunset", _L))),
    ("dt", _L),
    ("timezone", _I),
    ("id", _L),
    ("name", _S),
)

# The JSON value of one message on the weather topic.
WEATHER_EVENT = _struct(("city", _S), ("country", _S), ("lat", _D), ("lon", _D), ("temp", _D),
                        ("humidity", _I), ("weather_desc", _S), ("utc_timestamp", _S),
                        ("local_timestamp", _S), ("dt", _L), ("timezone_offset", _I))

# Columns of a stored reading (the batch readings table).
READING_COLUMNS = ("poll_id", "city", "country", "lat", "lon", "temp", "humidity", "weather_desc",
                   "utc_timestamp", "local_timestamp")
