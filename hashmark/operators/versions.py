"""Deduplicate records by keeping the latest version of each."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct, when

from hashmark.operators.groups import repartition_by_group
from hashmark.operators.relational import quoted, union_by_name


def get_latest_versions(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[Column | str] = (),
    keep: Column | None = None,
    version: str = "loaded_at",
    gather_by: str | None = None,
) -> DataFrame:
    """Return the latest version per key: the keys and ``columns``, or the whole row if no columns are given.

    The ``keep`` filter applies only to that version, so a correction can remove a record from the result. Rows
    that fail it are shuffled without their payload. This is an aggregation, so any number of duplicates of a
    record are combined on the map side.

    ``gather_by`` names one of the keys to partition by instead of all of them. This requires counting its values,
    but saves a shuffle in later steps grouped by that key. Hot keys still use map-side aggregation.
    """
    payload = struct(
        *(columns or [quoted(name) for name in df.columns if name not in keys])
    )
    if keep is not None:
        payload = when(keep, payload)
    parts = [df]
    if gather_by:
        parts = repartition_by_group(
            df.select(*keys, version, payload.alias("_payload")), gather_by
        )
        payload = col("_payload")
    latest = union_by_name(
        part.groupBy(*keys).agg(max_by(payload, version).alias("_latest"))
        for part in parts
    )
    current = latest.where("_latest IS NOT NULL").select(*keys, "_latest.*")
    return current if columns else current.select(*map(quoted, df.columns))
