"""Derived tables that grow with their input.

A growing table remembers which parts of its input it has processed: files of a landed
log, or the parts of another growing table.  When parts were added, only those are
processed, and their rows become a new part of the table.  When a processed part is gone or
was rewritten, the table starts anew.

What was processed is written down in numbered files that only one session can create, so
of two sessions that process the same parts at once, one counts and the other reads it.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from courierflow.sources.store import code_version, create_note, file_states, note_numbers, read_note, tables_root

# Notes that only add to the one before, between two that say everything.
NOTES_IN_A_ROW = 32


@dataclass(frozen=True)
class Parts:
    """A table as the files or folders it is made of: `paths` maps what identifies a part to where it is."""

    spark: SparkSession
    name: str
    schema: StructType
    paths: dict[str, str]
    grown: bool = False

    def read(self, chosen: Iterable[str] | None = None) -> DataFrame:
        """The rows of all parts, or of the chosen ones."""
        paths = [self.paths[p] for p in (self.paths if chosen is None else chosen)]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return _read_parts(self.spark, self.name, paths, self.schema) if self.grown else self.spark.read.schema(self.schema).parquet(*paths)


def _read_parts(spark: SparkSession, folder: str, paths: Sequence[str], schema: StructType | None = None) -> DataFrame:
    """Parts of one growing table, which may be partitioned by columns themselves."""
    reader = spark.read.option("basePath", folder)
    return (reader.schema(schema) if schema else reader).parquet(*paths).drop("part")


def landed_files(table: DataFrame, name: str) -> Parts:
    """The files of a table that is read from storage; a rewritten file counts as another one."""
    states = file_states(table.sparkSession, table.inputFiles())
    return Parts(table.sparkSession, name, table.schema, {f"{path} {size} {changed}": path for path, size, changed in states})


@dataclass(frozen=True)
class Step:
    """What a growing table is built from: for every source its new and its processed rows, and the stored rows."""

    new: list[DataFrame]
    old: list[DataFrame]
    stored: DataFrame | None


def _told(spark: SparkSession, folder: str, sources: int) -> tuple[int, dict | None]:
    """The number for the next note, and what the last one says together with those it adds to."""
    numbers = note_numbers(spark, folder)
    following, told = (numbers[0] + 1 if numbers else 0), None
    for at in numbers:
        note = read_note(spark, f"{folder}/{at:08d}.json")
        if note is None or (told and at != told["adds_to"]):
            continue
        told = told or {"number": at, "in_a_row": 0, "seen": [[] for _ in range(sources)], "folders": []}
        told["seen"] = [a + b for a, b in zip(note["seen"], told["seen"], strict=True)]
        told["folders"] = note["folders"] + told["folders"]
        told["in_a_row"] += 1
        told["adds_to"] = note["adds_to"]
        if note["adds_to"] is None:
            break
    return following, told


def grow(
    spark: SparkSession,
    name: str,
    sources: Sequence[Parts],
    build: Callable[[Step], DataFrame],
    params: dict | None = None,
    snapshot: bool = False,
    partition_by: Sequence[str] = (),
) -> Parts:
    """Bring the growing table `name` up to date with its sources and return its parts.

    `build` gives the rows to add for what is new; for a `snapshot`, it gives the whole table
    again, which it can make from the stored rows and the new ones.
    """
    key = json.dumps([code_version(), name, params or {}, [s.name for s in sources]], sort_keys=True, default=str)
    folder = f"{tables_root(spark)}/{name}/{hashlib.sha1(key.encode()).hexdigest()[:16]}"
    while True:
        number, told = _told(spark, f"{folder}/notes", len(sources))
        if told and any(set(seen) - s.paths.keys() for seen, s in zip(told["seen"], sources, strict=True)):
            told = None
        seen = told["seen"] if told else [[] for _ in sources]
        added = [[p for p in s.paths if p not in known] for s, known in zip(sources, map(set, seen), strict=True)]
        if told and not any(added):
            folders = told["folders"][-1:] if snapshot else told["folders"]
            return Parts(spark, folder, _read_parts(spark, folder, folders[:1]).schema, {f: f for f in folders}, True)
        stored = _read_parts(spark, folder, told["folders"][-1:] if snapshot else told["folders"]) if told else None
        step = Step([s.read(a) for s, a in zip(sources, added, strict=True)], [s.read(k) for s, k in zip(sources, seen, strict=True)], stored)
        own = f"{folder}/part={uuid.uuid4().hex}"
        writer = build(step).write
        (writer.partitionBy(*partition_by) if partition_by else writer).parquet(own)
        if told and told["in_a_row"] < NOTES_IN_A_ROW:
            note = {"adds_to": told["number"], "seen": added, "folders": [own]}
        else:
            before = told["folders"] if told and not snapshot else []
            note = {"adds_to": None, "seen": [k + a for k, a in zip(seen, added, strict=True)], "folders": [*before, own]}
        create_note(spark, f"{folder}/notes/{number:08d}.json", note)
