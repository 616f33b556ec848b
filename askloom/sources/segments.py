"""Append-only tables stored as immutable Parquet segments and tracked by a manifest.

A commit writes only its own segment, then atomically publishes the next manifest. Files orphaned by
an interrupted run are never referenced, so readers never see a partial commit. Every eight segments
at the same level are compacted into one, so a row is rewritten once per eightfold growth and the
manifest stays small. Files are never deleted, and concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from askloom.sources.folders import Folder
from askloom.sources.workspace import run_concurrently

SEGMENTS_PER_MERGE = 8


class Segment(NamedTuple):
    """Manifest entry for the rows one commit added to each table, with metadata in ``facts``.

    Names sort in commit order. ``level`` is the compaction level, or None if the segment is
    excluded from tiered compaction.
    """

    name: str
    level: int | None
    facts: dict


class SegmentContents(NamedTuple):
    """A new segment's DataFrames by table name, plus manifest metadata such as key ranges."""

    tables: Mapping[str, DataFrame]
    facts: Mapping[str, object] = {}


class SegmentStore:
    """A set of tables in one directory that are committed together, as of the latest manifest."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schemas: Mapping[str, StructType | str] | None = None,
    ) -> None:
        """Load the latest manifest. ``schemas`` allows reading tables that have no segments yet."""
        self._spark, self._path = spark, path
        self._manifests = Folder(spark, f"{path}/manifests")
        self._schemas = {
            table: StructType.fromDDL(schema) if isinstance(schema, str) else schema
            for table, schema in (schemas or {}).items()
        }
        self.version = self._latest_version()
        self.segments: list[Segment] = []
        if self.version:
            manifest = json.loads(
                self._manifests.read_file(_manifest_name(self.version))
            )
            self.segments = [Segment(**segment) for segment in manifest["segments"]]
            self._schemas |= {
                t: StructType.fromJson(s) for t, s in manifest["schemas"].items()
            }

    def read(self, table: str, segments: Sequence[Segment] | None = None) -> DataFrame:
        """Read a table from the given segments (all by default), adding a ``segment`` column."""
        segments = self.segments if segments is None else segments
        schema = StructType(list(self._schemas[table])).add("segment", "string")
        reader = self._spark.read.schema(schema)
        if segments:
            reader = reader.option("basePath", f"{self._path}/{table}")
        return reader.parquet(
            *(self._folder(table, segment.name) for segment in segments)
        )

    def append(self, contents: SegmentContents, mergeable: bool = True) -> None:
        """Append a segment. Prefer ``mergeable=False`` for an initial full-history backfill."""
        self._commit(contents, 0 if mergeable else None, len(self.segments))

    def merge(
        self,
        rebuild: Callable[[Sequence[Segment]], SegmentContents] | None = None,
        whole: bool = False,
    ) -> None:
        """Compact the latest segments while enough share a level, or all segments if ``whole``.

        ``rebuild`` returns the contents that replace the given segments; the default keeps all rows.
        """
        rebuild = rebuild or self._all_rows
        if whole and self.segments:
            self._commit(rebuild(self.segments), None, 0)
        while (start := len(self.segments) - SEGMENTS_PER_MERGE) >= 0:
            level, *other_levels = {segment.level for segment in self.segments[start:]}
            if other_levels or level is None:
                break
            self._commit(rebuild(self.segments[start:]), level + 1, start)

    def _all_rows(self, segments: Sequence[Segment]) -> SegmentContents:
        return SegmentContents(
            {t: self.read(t, segments).drop("segment") for t in self._schemas}
        )

    def _commit(
        self, contents: SegmentContents, level: int | None, num_retained: int
    ) -> None:
        version = self.version + 1
        segment = Segment(
            f"{version:012d}-{uuid.uuid4().hex[:8]}", level, dict(contents.facts)
        )
        writes = (
            partial(df.write.parquet, self._folder(table, segment.name))
            for table, df in contents.tables.items()
        )
        run_concurrently(self._spark, *writes)
        schemas = {
            table: df.schema for table, df in contents.tables.items()
        } | self._schemas
        segments = [*self.segments[:num_retained], segment]
        manifest = {
            "segments": [entry._asdict() for entry in segments],
            "schemas": {table: schema.jsonValue() for table, schema in schemas.items()},
        }
        self._manifests.publish_file(
            _manifest_name(version), json.dumps(manifest).encode()
        )
        self.version, self.segments, self._schemas = version, segments, schemas

    def _latest_version(self) -> int:
        """Find the latest version by exponential search; gapless versions need no file listing."""
        version, stride = 0, 1
        while self._has_version(stride):
            stride *= 2
        while stride := stride // 2:
            version += stride * self._has_version(version + stride)
        return version

    def _has_version(self, version: int) -> bool:
        return self._manifests.has(_manifest_name(version))

    def _folder(self, table: str, name: str) -> str:
        return f"{self._path}/{table}/segment={name}"


def _manifest_name(version: int) -> str:
    return f"{version:012d}.json"
