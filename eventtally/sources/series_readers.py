"""Reading the per-country series that the sinks write.

Every reader passes an explicit schema: inference would turn ``country=047``
into the integer 47, move ``country`` last, and fail on an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from eventtally.functions.fields import TAB
from eventtally.session import glob_matches

SERIES_COLUMNS = ("country", "date", "count")

# Schema of the Parquet series: date and count are stored in the files, country
# comes from the country=<value> folder names.
PARQUET_SERIES_SCHEMA = StructType(
    [
        StructField("date", StringType()),
        StructField("count", LongType()),
        StructField("country", StringType()),
    ]
)

# The same table as written by the string-count sink.
STRING_SERIES_SCHEMA = StructType(
    [
        StructField("date", StringType()),
        StructField("count", StringType()),
        StructField("country", StringType()),
    ]
)

# One Parquet file read on its own when the country is stored inside it.
FILE_SERIES_SCHEMA = StructType(
    [
        StructField("country", StringType()),
        StructField("date", StringType()),
        StructField("count", LongType()),
    ]
)

TEXT_LINE_SCHEMA = StructType([StructField("value", StringType()), StructField("country", StringType())])


def read_parquet_series(spark: SparkSession, root: str, *, string_count: bool = False) -> DataFrame:
    """Read a per-country Parquet series folder as ``(country, date, count)``.

    ``country`` comes from the folder names and stays a string ('047' stays
    '047', a lone space stays a space). A filter on ``country`` prunes folders,
    so only the matching folders' files are read. An output with no country
    folders reads as an empty table.
    """
    schema = STRING_SERIES_SCHEMA if string_count else PARQUET_SERIES_SCHEMA
    return spark.read.schema(schema).parquet(root).select(*SERIES_COLUMNS)


def read_series_file(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet files that store ``country`` themselves, without folder names.

    ``path`` may be one data file, a folder or a glob; partition discovery is
    switched off so that the columns come from the files alone.
    """
    return (
        spark.read.schema(FILE_SERIES_SCHEMA)
        .option("recursiveFileLookup", "true")
        .parquet(path)
        .select(*SERIES_COLUMNS)
    )


def read_country_series(spark: SparkSession, root: str, country: str) -> DataFrame:
    """One country's stored series in date order: ``(date, count, pos)``.

    ``country`` is matched exactly as bytes; the filter on the partition column
    limits the scan to that country's folder. ``pos`` is the 1-based rank of the
    date by UTF-8 bytes. A series holds one row per date, so the ranking window
    only ever sees that single country's few hundred rows.
    """
    series = read_parquet_series(spark, root).where(F.col("country") == F.lit(country))
    by_date = Window.partitionBy("country").orderBy("date")
    ranked = series.withColumn("pos", F.row_number().over(by_date).cast("long"))
    return ranked.select("date", "count", "pos").orderBy("pos")


def read_text_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of a per-country text series folder, with its folder's country.

    Returns ``value`` (the line without its newline) and ``country`` (the
    unescaped folder value, kept a string). An output without country
    folders (a run over empty input) reads as an empty table.
    """
    if not glob_matches(spark, f"{root.rstrip('/')}/country=*"):
        return spark.createDataFrame([], TEXT_LINE_SCHEMA)
    return spark.read.schema(TEXT_LINE_SCHEMA).option("lineSep", "\n").text(root)


def read_text_series(spark: SparkSession, root: str) -> DataFrame:
    """Read a per-country text series folder back into typed rows.

    Each line must be exactly three tab-separated fields with a decimal count;
    any other line fails the read with an error naming the line. ``country``
    is taken from the line and must equal the folder it sits in. ``date`` stays
    a string and ``count`` is parsed as a 64-bit integer. Nothing is inferred.
    """
    lines = read_text_lines(spark, root)
    parts = F.split(F.col("value"), TAB, -1)
    country = F.get(parts, 0)
    count_text = F.get(parts, 2)
    well_formed = (
        (F.size(parts) == F.lit(3))
        & count_text.rlike(r"^[0-9]+\z")
        & (F.coalesce(F.col("country"), country) == country)
    )
    checked = F.when(
        ~well_formed,
        F.raise_error(F.concat(F.lit("not a series line of three fields: "), F.col("value"))),
    )
    return lines.select(
        F.coalesce(checked, country).alias("country"),
        F.get(parts, 1).alias("date"),
        count_text.cast("long").alias("count"),
    )

