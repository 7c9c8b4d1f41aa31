"""A schema registry that jobs add to: one file for each registered schema.

The file's name is the schema's id, and a file is never changed. Jobs that
register at the same time compete for the next id; whoever loses looks again,
so an id never stands for two schemas and equal schemas of a subject share one.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from keyflow.sinks.stored import CommitLog
from keyflow.sources.registry import Registry, Schema


class SchemaStore:
    """The schemas in ``folder``, and those of ``given``, a table of schemas registered elsewhere."""

    def __init__(self, spark: SparkSession, folder: str, given: DataFrame | None = None):
        self.spark = spark
        self.log = CommitLog(spark, folder)
        self.given = Registry.from_frame(given) if given is not None else Registry([])

    def registry(self) -> Registry:
        """All schemas registered so far."""
        stored = [(number, self.log.read(number)) for number in self.log.numbers()]
        return Registry([*self.given.schemas, *(Schema(n, s["subject"], s["version"], s["schema"]) for n, s in stored)],
                        self.given.last_id)

    def register(self, subject: str, schema: Any) -> Schema:
        """The subject's entry for ``schema``, stored before this returns; an earlier one is used again."""
        while True:
            known = self.registry()
            found = known.find(subject, schema)
            if found:
                return found
            new = known.register(subject, schema)
            if self.log.add(new.id, {"subject": subject, "version": new.version, "schema": new.schema}):
                return new

    def register_record(self, subject: str, schema: Any) -> Schema:
        """As :meth:`register`, for a record of which only the fields matter, not its name and namespace."""
        return self.registry().find_record(subject, schema) or self.register(subject, schema)
