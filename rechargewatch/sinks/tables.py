"""Per-batch partial tables on Parquet.

A partial table holds, for every micro-batch, the rows of that batch tagged
with ``run_id`` and ``batch_id`` and is partitioned by both.  A batch is
written with dynamic partition overwrite, so writing it again (a replay
after a failure) replaces exactly its own partition and leaves one copy.
Readers add the partials of a run together.  Any write error propagates and
fails the batch.
"""

from __future__ import annotations

import json
import os
import uuid
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARTITION_COLUMNS = ["run_id", "batch_id"]


def run_id_for(checkpoint_location: str) -> str:
    """The run id of the stream whose checkpoint this is: the query's own id,
    which a restart keeps and a new checkpoint at the same path does not.

    The checkpoint must exist, as it does once the stream has started.
    """
    spark = SparkSession.active()
    line = spark.read.text(checkpoint_location.rstrip("/") + "/metadata").first()[0]
    return run_id_of(json.loads(line)["id"])


def run_id_of(query_id: str) -> str:
    """The ``run-`` prefix keeps partition discovery from reading it as a number."""
    return f"run-{query_id}"


def write_batch_partition(df: DataFrame, path: str, run_id: str, batch_id: int) -> None:
    """Write ``df`` as partition ``(run_id, batch_id)`` of the table at ``path``."""
    tagged = df.withColumns({"run_id": F.lit(run_id), "batch_id": F.lit(int(batch_id)).cast("long")})
    (
        tagged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )


def read_partials(spark: SparkSession, path: str, run_id: str | None = None, schema: str | None = None) -> DataFrame:
    """All partial rows of a table, optionally of one run.  A table that only had
    empty batches can be read if its ``schema`` is given."""
    df = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    if run_id is not None:
        df = df.where(F.col("run_id") == run_id)
    return df


def sum_partials(partials: DataFrame, keys: list[str], measures: dict[str, str]) -> DataFrame:
    """Totals per key over all batches; ``measures`` maps column to type."""
    return partials.groupBy(*keys).agg(
        *[F.sum(col).cast(typ).alias(col) for col, typ in measures.items()]
    )


# Compaction
#
# Committed batches of a partial table are folded into totals, each time in a new
# folder under ``<path>_compacted``.  When they are complete, one row in a pointer
# table names the folder and the last batch folded in; readers take the totals
# named last plus the partial rows of later batches.  A compaction that was
# interrupted wrote no pointer, so it changes nothing and can be repeated.
# Batches that could still be replayed (after the last committed one) are never
# folded.  ``OwnFiles`` removes what newer totals replace.


class Totals(NamedTuple):
    """Complete totals of a run: the last batch in them and their folder."""

    through: int
    folder: str


def compacted_path(path: str) -> str:
    return path.rstrip("/") + "_compacted"


def pointer_path(path: str) -> str:
    return path.rstrip("/") + "_compacted_through"


def latest_totals(spark: SparkSession, path: str, run_id: str, before_batch: int | None = None) -> Totals | None:
    """The newest complete totals, None without any."""
    reader = spark.read.schema("run_id string, through long, folder string")
    # Older pointers may be removed while they are listed.
    reader = reader.option("recursiveFileLookup", "true").option("ignoreMissingFiles", "true")
    if read_if_present(spark, pointer_path(path), "run_id string") is None:
        return None
    found = reader.parquet(pointer_path(path)).where(F.col("run_id") == run_id)
    if before_batch is not None:
        found = found.where(F.col("through") < before_batch)
    row = found.agg(F.max(F.struct("through", "folder")).alias("last")).first()["last"]
    return row and Totals(row["through"], row["folder"])


def new_folder(path: str) -> str:
    return os.path.join(path, uuid.uuid4().hex)


def publish_through(spark: SparkSession, path: str, run_id: str, totals: Totals) -> str:
    """Make ``totals`` the current ones; they must be complete.  Returns the
    folder of the pointer."""
    folder = new_folder(pointer_path(path))
    row = spark.createDataFrame([(run_id, *totals)], "run_id string, through long, folder string")
    row.coalesce(1).write.parquet(folder)
    return folder


class OwnFiles:
    """What one process wrote to a table, batch by batch.

    What a compaction replaces is removed at the next one: by then no reader
    that had begun before still needs it.  Files of earlier processes stay.
    """

    def __init__(self) -> None:
        self.needed: list[tuple[str, int, tuple[str, str]]] = []
        self.replaced: list[tuple[str, str]] = []

    def wrote(self, run_id: str, batch_id: int, folder: str, part: str = "") -> None:
        """A batch went to ``folder``, or to ``part`` of the folders in it."""
        if (run_id, batch_id, (folder, part)) not in self.needed:
            self.needed.append((run_id, batch_id, (folder, part)))

    def compacted(self, spark: SparkSession, run_id: str, through: int, made: list[str]) -> None:
        """``made`` replaces all batches of the run up to ``through``."""
        path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        for folder, part in self.replaced:
            top = path_of(folder)
            files = top.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
            for target in [path_of(x.getPath(), part) for x in files.listStatus(top)] if part else [top]:
                files.delete(target, True)
        old = [x for x in self.needed if x[0] == run_id and x[1] <= through]
        self.replaced = [folder for _, _, folder in old]
        self.needed = [x for x in self.needed if x not in old] + [(run_id, through, (f, "")) for f in made]


def read_if_present(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The table at ``path``, None if there is none; other errors are raised."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def read_current(spark: SparkSession, path: str, run_id: str, schema: str | None = None) -> DataFrame:
    """Rows of a run whose sums equal the table's totals.

    The latest compacted totals (as their last batch) plus the partial rows of
    later batches, or all partial rows when nothing was compacted.
    """
    totals = latest_totals(spark, path, run_id)
    if totals is None:
        return read_partials(spark, path, run_id, schema)
    folded = spark.read.parquet(totals.folder).withColumns({"run_id": F.lit(run_id), "batch_id": F.lit(totals.through).cast("long")})
    # The declared schema serves a table whose batches have all been folded.
    newer = spark.read.schema(folded.schema).parquet(path).where((F.col("run_id") == run_id) & (F.col("batch_id") > totals.through))
    return folded.select(*newer.columns).unionByName(newer)


def compact(
    spark: SparkSession,
    path: str,
    keys: list[str],
    measures: dict[str, str],
    run_id: str,
    committed_through: int,
) -> list[str]:
    """Fold the committed batches (up to ``committed_through``) into totals.

    Returns the folders made; none if these batches are in the totals already.
    """
    done = latest_totals(spark, path, run_id)
    if done and done.through >= committed_through:
        return []
    columns = {k: "string" for k in keys} | measures | {"run_id": "string", "batch_id": "long"}
    schema = ", ".join(f"{name} {kind}" for name, kind in columns.items())
    current = read_current(spark, path, run_id, schema).where(F.col("batch_id") <= committed_through)
    totals = Totals(int(committed_through), new_folder(compacted_path(path)))
    sum_partials(current, keys, measures).coalesce(1).write.parquet(totals.folder)
    return [totals.folder, publish_through(spark, path, run_id, totals)]
