"""Idempotent ``foreachBatch`` sinks backed by plain Parquet.

Parquet does not support upserts, and rewriting a large table for every micro-batch would not scale. Instead, each
batch writes its own directory (a segment) and never modifies earlier ones. A replayed batch overwrites its segment.

To limit read amplification, every 8th batch compacts the last 8 batches into its segment, every 64th the last
64, and so on. Each row is therefore rewritten a logarithmic number of times. Segments no longer listed by
:func:`get_active_segments` are obsolete. A running job deletes only the obsolete segments that it created.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from hashmark.operators.joins import join_lookup, fits_broadcast
from hashmark.operators.relational import conform_to_schema, union_by_name
from hashmark.sources.catalog import Namespace
from hashmark.sources.storage import OwnedDirectories

MERGE_FACTOR = 8


def get_active_segments(last_batch_id: int) -> list[int]:
    """Return the segments covering all batches through ``last_batch_id``, newest first."""
    segments = []
    while last_batch_id >= 0:
        segments.append(last_batch_id)
        batch_count = 1
        while (last_batch_id + 1) % (batch_count * MERGE_FACTOR) == 0:
            batch_count *= MERGE_FACTOR
        last_batch_id -= batch_count
    return segments


def get_obsolete_segments(batch_id: int) -> list[int]:
    """Return the segments that become safe to delete in this batch.

    They were compacted two batches ago, so the compaction is committed and readers have had a one-batch grace period.
    """
    return sorted(
        set(get_active_segments(batch_id - 3)) - set(get_active_segments(batch_id - 2))
    )


class BatchLog:
    """A persistent log of the rows a stream has processed, with lookup by ``keys``.

    ``condense`` compacts rows without changing the logical result, for example by dropping superseded versions.
    """

    def __init__(
        self,
        namespace: Namespace,
        name: str,
        keys: Sequence[str],
        condense: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.spark = namespace.spark
        self.root = namespace.path(name)
        self.keys = keys
        self.condense = condense
        self.written = OwnedDirectories(self.spark)

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch, compacting segments when due, and return the full log."""
        segments = get_active_segments(batch_id)
        column_types = dict(df.dtypes)
        if segments_to_compact := sorted(
            set(get_active_segments(batch_id - 1)) - set(segments)
        ):
            compacted_df = self.condense(
                self._read(segments_to_compact, like=df).unionByName(df)
            )
            df = conform_to_schema(compacted_df, column_types).sortWithinPartitions(
                *self.keys
            )
        self.written.create(self.folder(batch_id))
        df.write.parquet(self.folder(batch_id), "overwrite")
        for segment in get_obsolete_segments(batch_id):
            self.written.remove(self.folder(segment))
        return self._read(segments, like=df)

    def append_and_recall(
        self, df: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Append a batch and return its distinct keys and all logged rows matching those keys.

        Incoming rows are clustered in time, so a range filter on the first key lets Parquet skip most of the history.
        """
        history_df = self.append(df, batch_id)
        batch_keys_df = df.select(*self.keys)
        first_key = col(self.keys[0])
        pruned_df = history_df.where(
            first_key.between(
                *batch_keys_df.agg(F.min(first_key), F.max(first_key)).first()
            )
        )
        affected_keys_df = batch_keys_df.distinct()
        lookup_df = (
            broadcast(affected_keys_df)
            if fits_broadcast(affected_keys_df)
            else affected_keys_df
        )
        return affected_keys_df, join_lookup(
            pruned_df, lookup_df, self.keys, "left_semi"
        )

    def folder(self, segment: int) -> str:
        return f"{self.root}/segment={segment}"

    def _read(self, segments: Sequence[int], like: DataFrame) -> DataFrame:
        return self.spark.read.schema(like.schema).parquet(*map(self.folder, segments))


class UpsertTable:
    """A merge-on-read table in which each batch replaces all rows for the keys it affects.

    The changelog is stored in the table ``<name>_changes``. Readers query ``<name>``, a view of the latest rows per
    key. The view is replaced only after a batch is fully written, so readers never see a partial batch.
    """

    def __init__(
        self,
        namespace: Namespace,
        name: str,
        keys: Sequence[str],
        columns: Mapping[str, str],
    ) -> None:
        self.namespace = namespace
        self.name = name
        self.keys = keys
        self.columns = columns
        self.changes = f"{name}_changes"
        self.log = BatchLog(namespace, self.changes, keys, self._condense)
        changelog_schema = {
            **columns,
            "batch_id": "bigint",
            "is_gone": "boolean",
            "segment": "bigint",
        }
        changelog_df = namespace.ensure(
            self.changes, changelog_schema, partition_by="segment"
        )
        if namespace.read_if_exists(name) is None:
            self._publish(changelog_df.selectExpr("nvl(max(segment), -1)").first()[0])

    def upsert(
        self, df: DataFrame, batch_id: int, affected_keys_df: DataFrame | None = None
    ) -> None:
        """Replace the rows for each key in ``df``; keys only in ``affected_keys_df`` are deleted via tombstones."""
        changes_df = df.withColumn("is_gone", lit(False))
        if affected_keys_df is not None:
            changes_df = union_by_name(
                [changes_df, affected_keys_df.withColumn("is_gone", lit(True))]
            )
        for segment in get_obsolete_segments(batch_id):
            self.namespace.forget_partition(self.changes, {"segment": segment})
        self.log.append(
            changes_df.withColumn("batch_id", lit(batch_id).cast("long")), batch_id
        )
        self.namespace.add_partition(self.changes, {"segment": batch_id})
        self._publish(batch_id)

    def _publish(self, batch_id: int) -> None:
        segments_sql = ", ".join(map(str, get_active_segments(batch_id))) or "NULL"
        active_changes_sql = f"(SELECT * FROM {self.namespace.qualified(self.changes)} WHERE segment IN ({segments_sql}))"
        view_sql = f"SELECT {', '.join(self.columns)} FROM ({self._newest(active_changes_sql)}) WHERE NOT is_gone"
        self.namespace.replace_view(self.name, view_sql)

    def _condense(self, changes: DataFrame) -> DataFrame:
        return changes.sparkSession.sql(self._newest("{changes}"), changes=changes)

    def _newest(self, changes: str) -> str:
        """Build SQL selecting each key's rows from its latest batch; a persistent view can't use a DataFrame."""
        join_condition = " AND ".join(
            f"change.{key} <=> newest.{key}" for key in (*self.keys, "batch_id")
        )
        latest_batch_sql = f"SELECT {', '.join(self.keys)}, max(batch_id) AS batch_id FROM {changes} GROUP BY ALL"
        return f"SELECT * FROM {changes} change LEFT SEMI JOIN ({latest_batch_sql}) newest ON {join_condition}"
