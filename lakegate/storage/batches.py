"""Tables appended to in numbered batches, so that an interrupted write can be retried idempotently."""

import json
import logging
from collections.abc import Callable, Collection, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit

from lakegate.storage import files

BATCH_COLUMN = "batch_no"

# Compaction interval, in batches. Each job compacts its own tables.
TIDY_EVERY = 64

Reduction = Callable[[DataFrame], DataFrame]

_COMPLETE, _FINISHED = "_SUCCESS", "_FINISHED"
_BASE, _CONTENTS = "compacted", "_BATCHES"

_log = logging.getLogger(__name__)


def _to_contiguous_ranges(numbers: Iterable[int]) -> list[tuple[int, int]]:
    runs = (
        list(run)
        for _, run in groupby(
            enumerate(sorted(numbers)), lambda pair: pair[1] - pair[0]
        )
    )
    return [(run[0][1], run[-1][1] + 1) for run in runs]


@dataclass(frozen=True)
class BatchTable:
    """A table with one directory per ``batch_no``, in any Spark file format that stores a schema.

    Writing a batch overwrites its directory, so retries never duplicate rows. A batch is committed only once Spark
    has written its ``_SUCCESS`` marker, so readers never see a partial batch. Old batches can be compacted into a
    few *bases*, whose rows keep their ``batch_no``. The latest finished base has a manifest of all active bases
    and their batches.
    """

    spark: SparkSession
    path: str
    schema: str | None = None
    table_format: str = "parquet"
    partition_by: Sequence[str] = ()

    def folder(self, number: int, kind: str = BATCH_COLUMN) -> str:
        return f"{self.path}/{kind}={number}"

    def batches(self) -> list[int]:
        """Return the committed batch numbers in ascending order, including compacted batches."""
        return sorted(self._marked(_COMPLETE).union(*self._bases().values()))

    def unfinished(self) -> list[int]:
        """Return the committed, uncompacted batches not yet marked by ``finish``, in ascending order."""
        return sorted(
            self._marked(_COMPLETE).difference(
                self._marked(_FINISHED), *self._bases().values()
            )
        )

    def finish(self, batch_no: int) -> None:
        """Record that a batch's changes have been applied to downstream tables."""
        if not self._is_compacted(batch_no):
            files.write_text(self.spark, f"{self.folder(batch_no)}/{_FINISHED}", "")

    def next_batch(self) -> int:
        """Return the number after the last committed batch, so an interrupted batch's number is reused."""
        return max(self.batches(), default=0) + 1

    def write(self, df: DataFrame, batch_no: int) -> None:
        """Write a batch, overwriting any previous attempt. Do nothing if the batch is already compacted."""
        if not self._is_compacted(batch_no):
            self._save(df, self.folder(batch_no))

    def write_streamed(self, df: DataFrame, batch_no: int) -> None:
        """Write a micro-batch. A replay of a committed batch goes to the noop sink so streaming state still updates."""
        if batch_no in self.batches():
            df.write.format("noop").mode("append").save()
        else:
            self._save(df, self.folder(batch_no))

    def write_once(
        self, df: DataFrame, batch_no: int, reduction: Reduction | None = None
    ) -> None:
        """Write a micro-batch idempotently, then run compaction if it is due."""
        self.write_streamed(df, batch_no)
        self.tidy(batch_no, reduction=reduction)

    def backfill(self, df: DataFrame) -> None:
        """Load multiple batches into an empty table in a single job. ``df`` must have a ``batch_no`` column."""
        if files.glob_paths(self.spark, self.path, "*"):
            raise FileExistsError(f"{self.path} is not empty")
        df.hint("rebalance", BATCH_COLUMN).write.save(
            self.path, self.table_format, "append", [BATCH_COLUMN, *self.partition_by]
        )

        def commit_batch(batch_path: str) -> None:
            folder = self.folder(int(batch_path.rpartition("=")[2]))
            files.register_created_folder(folder)
            files.write_text(self.spark, f"{folder}/{_COMPLETE}", "")

        with ThreadPoolExecutor() as pool:
            list(
                pool.map(
                    commit_batch,
                    files.glob_paths(self.spark, self.path, f"{BATCH_COLUMN}=*"),
                )
            )

    def remove_own(self, batch_no: int) -> None:
        """Remove a batch that is no longer needed, if this process wrote it."""
        files.remove_own(self.spark, self.folder(batch_no))

    def read(self, batches: Collection[int] | None = None) -> DataFrame:
        """Read the given batches (all committed batches by default), including the ``batch_no`` column."""
        remaining = set(self.batches() if batches is None else batches)
        if not remaining:
            raise FileNotFoundError(f"No complete batch in {self.path}")
        schema = self.schema and f"{self.schema}, {BATCH_COLUMN} int"
        dfs = []
        for base_no, base_batches in self._bases().items():
            if selected := base_batches & remaining:
                base_df = self.spark.read.load(
                    self.folder(base_no, _BASE), self.table_format, schema
                )
                predicates = (
                    col(BATCH_COLUMN).between(start, end - 1)
                    for start, end in _to_contiguous_ranges(selected)
                )
                dfs.append(
                    base_df
                    if selected == base_batches
                    else base_df.filter(greatest(lit(False), *predicates))
                )
                remaining -= selected
        if remaining:
            folders = list(map(self.folder, sorted(remaining)))
            dfs.append(
                self.spark.read.load(
                    folders, self.table_format, schema, basePath=self.path
                )
            )
        return reduce(DataFrame.unionByName, dfs)

    def read_others(self, batch_no: int) -> DataFrame | None:
        """Read all committed batches except ``batch_no``, or return None if there are no others."""
        other_batches = [number for number in self.batches() if number != batch_no]
        return self.read(other_batches) if other_batches else None

    def read_last(self) -> DataFrame:
        """Read the latest committed batch, for tables in which each batch is a full snapshot."""
        return self.read(self.batches()[-1:]).drop(BATCH_COLUMN)

    def compact(self, through: int, cluster_by: Sequence[str] = ()) -> list[str]:
        """Compact all batches up to and including ``through`` into a few files, sorted by ``cluster_by``.

        The new files become visible only once all are written, so an interruption cannot lose or duplicate rows.
        Superseded directories are removed if this process wrote them. The rest are no longer read, and are returned
        for their owner to delete.
        """
        bases = self._bases()
        return self._merge(
            bases,
            [base_no for base_no in bases if max(bases[base_no]) <= through],
            through,
            cluster_by,
        )

    def tidy(
        self,
        batch_no: int,
        cluster_by: Sequence[str] = (),
        reduction: Reduction | None = None,
    ) -> None:
        """Run size-tiered compaction every ``TIDY_EVERY`` batches, merging them with bases of similar or smaller size.

        The directory count and write amplification therefore grow logarithmically with the number of batches.
        An optional ``reduction`` can drop or aggregate rows superseded by later ones.
        """
        if batch_no < TIDY_EVERY or batch_no % TIDY_EVERY:
            return
        bases, bases_to_merge = self._bases(), []
        batch_count = len(self._marked(_COMPLETE).difference(*bases.values()))
        for base_no in sorted(bases, reverse=True):
            if len(bases[base_no]) < 2 * batch_count:
                bases_to_merge.append(base_no)
                batch_count += len(bases[base_no])
        self._merge(bases, bases_to_merge, batch_no, cluster_by, reduction)

    def _merge(
        self,
        bases: dict[int, set[int]],
        bases_to_merge: Sequence[int],
        through: int,
        cluster_by: Sequence[str],
        reduction: Reduction | None = None,
    ) -> list[str]:
        committed = {
            batch_no for batch_no in self._marked(_COMPLETE) if batch_no <= through
        }
        uncompacted = committed.difference(*bases.values())
        if uncompacted or len(bases_to_merge) > 1:
            new_base_no = max(bases, default=0) + 1
            merged_batches = uncompacted.union(
                *(bases[base_no] for base_no in bases_to_merge)
            )
            df = (
                reduction(self.read(merged_batches))
                if reduction
                else self.read(merged_batches)
            )
            if cluster_by:
                df = df.repartitionByRange(
                    *self.partition_by, *cluster_by
                ).sortWithinPartitions(*cluster_by)
            else:
                df = df.hint("rebalance", *self.partition_by)
            self._save(df, self.folder(new_base_no, _BASE))
            bases = {
                base_no: bases[base_no]
                for base_no in bases
                if base_no not in bases_to_merge
            } | {new_base_no: merged_batches}
            manifest = json.dumps(
                {
                    base_no: _to_contiguous_ranges(batches)
                    for base_no, batches in bases.items()
                }
            )
            files.write_text(
                self.spark, f"{self.folder(new_base_no, _BASE)}/{_CONTENTS}", manifest
            )
            files.write_text(
                self.spark, f"{self.folder(new_base_no, _BASE)}/{_FINISHED}", ""
            )
        superseded = [
            self.folder(base_no, _BASE)
            for base_no in self._marked(_FINISHED, _BASE).difference(bases)
        ]
        superseded += map(self.folder, sorted(committed))
        if orphaned := [
            folder for folder in superseded if not files.remove_own(self.spark, folder)
        ]:
            _log.info(
                "%d folders of earlier runs in %s are no longer read and may be deleted",
                len(orphaned),
                self.path,
            )
        return orphaned

    def _save(self, df: DataFrame, folder: str) -> None:
        files.register_owned_folder(self.spark, folder)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(
            folder,
            self.table_format,
            "overwrite",
            list(self.partition_by),
            partitionOverwriteMode="static",
        )

    def _bases(self) -> dict[int, set[int]]:
        """Return a mapping from each active base to the batch numbers it contains."""
        if not (finished_bases := self._marked(_FINISHED, _BASE)):
            return {}
        manifest = json.loads(
            files.read_text(
                self.spark, f"{self.folder(max(finished_bases), _BASE)}/{_CONTENTS}"
            )
        )
        return {
            int(base_no): {n for bounds in ranges for n in range(*bounds)}
            for base_no, ranges in manifest.items()
        }

    def _is_compacted(self, batch_no: int) -> bool:
        return any(batch_no in base_batches for base_batches in self._bases().values())

    def _marked(self, marker: str, kind: str = BATCH_COLUMN) -> set[int]:
        marker_paths = files.glob_paths(self.spark, self.path, f"{kind}=*/{marker}")
        return {
            int(path.split("/")[-2].removeprefix(f"{kind}=")) for path in marker_paths
        }
