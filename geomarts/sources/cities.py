"""The analysts' city file: every value arrives as text, with decimal commas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.functions.parse import decimal_comma, whole_number

CITY_COLUMNS = ("city_id", "city_name", "city_lat", "city_lon", "timezone")


def read_city_file(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read the raw city table: a delimited text file with a header, or Parquet."""
    if path.endswith((".csv", ".txt")):
        return spark.read.csv(path, sep=sep, header=True)
    return spark.read.parquet(path)


def _typed(raw: DataFrame) -> DataFrame:
    tz = F.col("timezone") if "timezone" in raw.columns else F.lit(None).cast("string")
    return raw.select(
        whole_number(F.col("id").cast("string")).alias("city_id"),
        F.col("city").cast("string").alias("city_name"),
        decimal_comma(F.col("lat").cast("string")).alias("city_lat"),
        decimal_comma(F.col("lng").cast("string")).alias("city_lon"),
        tz.cast("string").alias("timezone"),
        F.to_json(F.struct(*[F.col(c) for c in raw.columns])).alias("raw_row"),
    )


def _usable():
    return F.col("city_id").isNotNull() & F.col("city_lat").isNotNull() & F.col("city_lon").isNotNull()


def load_cities(raw: DataFrame) -> DataFrame:
    """Typed city centres; rows whose id or coordinates cannot be read are left out.

    ``city_id`` is the whole number in ``id``; ``city_lat``/``city_lon`` are the
    degrees once each decimal comma becomes a point. A Unicode minus sign or a
    stray letter makes a row unusable. ``timezone`` is copied (NULL if absent).
    """
    return _typed(raw).where(_usable()).select(*CITY_COLUMNS)


def rejected_cities(raw: DataFrame) -> DataFrame:
    """The city rows :func:`load_cities` leaves out, as JSON, with the reason."""
    reason = (
        F.when(F.col("city_id").isNull(), F.lit("id is not a whole number"))
        .when(F.col("city_lat").isNull(), F.lit("lat is not a number"))
        .otherwise(F.lit("lng is not a number"))
    )
    return _typed(raw).where(~_usable()).select("raw_row", reason.alias("reason"))
