"""Readers for the projection service's native format: JSON documents, each a single object keyed by player ID.

By default each line is a document (JSON Lines), which lets Spark split large files. With ``multiline`` each
file is one document. A malformed document fails the read, because skipping it would silently drop players.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, explode, from_json, lit

from hashmark.functions.numbers import nan_to_null

# Read age as a string because the service sometimes quotes numbers.
DIRECTORY_ENTRY_SCHEMA = """struct<gsis_id string, first_name string, last_name string, position string, team string,
    age string, fantasy_positions array<string>, injury struct<status string, notes string>>"""


def read_keyed_documents(
    spark: SparkSession, path: str, entry_type: str, multiline: bool = False
) -> DataFrame:
    """Read documents into one row per entry, with ``sleeper_id`` and ``entry``. Unknown fields are ignored."""
    documents_df = spark.read.text(path, wholetext=multiline).where(
        col("value").rlike(r"\S")
    )
    entries = from_json("value", f"map<string,{entry_type}>", {"mode": "FAILFAST"})
    return documents_df.select(explode(entries).alias("sleeper_id", "entry"))


def read_directory(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read player directory documents into the ``player_directory`` feed schema. Missing fields are null."""
    entries_df = read_keyed_documents(
        spark, path, DIRECTORY_ENTRY_SCHEMA, multiline
    ).select("sleeper_id", "entry.*")
    return entries_df.withColumn("age", nan_to_null(col("age").try_cast("double")))


def read_projections(
    spark: SparkSession,
    path: str,
    season: int,
    season_type: str = "regular",
    multiline: bool = False,
) -> DataFrame:
    """Read one season's projection documents into the ``projections`` feed schema."""
    return read_keyed_documents(spark, path, "string", multiline).select(
        "sleeper_id",
        lit(season).alias("season"),
        lit(season_type).alias("season_type"),
        col("entry").alias("stats"),
    )


def flatten_directory(player_directory: DataFrame) -> DataFrame:
    """Flatten the player directory's nested columns into comma-separated eligible positions and an injury status."""
    return player_directory.withColumns(
        {
            "eligible": array_join("fantasy_positions", ","),
            "injury_status": col("injury.status"),
        }
    ).drop("fantasy_positions", "injury")
