"""The schema registry table ``(id, subject, version, schema_json)``.

The registry holds one row per registered schema version. A job reads the rows
of its own topic on the Spark driver each time a plan is built, and each writer
schema becomes one branch of the decoding plan.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from keyflow.sources.topics import REGISTRY_SCHEMA, read_table


@dataclass(frozen=True)
class Schema:
    id: int
    subject: str
    version: int
    schema: Any

    @property
    def json(self) -> str:
        return json.dumps(self.schema, separators=(",", ":"))


def parsed(schema: Any) -> Any:
    """A schema given as JSON text, as the name of a primitive type or parsed already."""
    return json.loads(schema) if isinstance(schema, str) and schema[:1] in ("{", "[", '"') else schema


def canonical(schema: Any) -> str:
    return json.dumps(parsed(schema), sort_keys=True, separators=(",", ":"))


class Registry:
    def __init__(self, schemas: list[Schema], last_id: int = 0):
        self.schemas = sorted(schemas, key=lambda s: s.id)
        self.last_id = max([last_id, *(s.id for s in schemas)])

    @classmethod
    def load(cls, spark: SparkSession, path: str, topic: str | None = None) -> "Registry":
        """The key and value schemas of ``topic``, or all schemas."""
        return cls.from_frame(read_table(spark, path, REGISTRY_SCHEMA), topic)

    @classmethod
    def from_frame(cls, df: DataFrame, topic: str | None = None) -> "Registry":
        last_id = df.agg({"id": "max"}).first()[0] or 0
        rows = df if topic is None else df.where(df.subject.isin(f"{topic}-key", f"{topic}-value"))
        return cls([Schema(r.id, r.subject, r.version, json.loads(r.schema_json)) for r in rows.collect()], last_id)

    def subject(self, subject: str) -> list[Schema]:
        return [s for s in self.schemas if s.subject == subject]

    def get(self, schema_id: int) -> Schema:
        for s in self.schemas:
            if s.id == schema_id:
                return s
        raise KeyError(schema_id)

    def latest(self, subject: str) -> Schema:
        return max(self.subject(subject), key=lambda s: s.version)

    def find(self, subject: str, schema: Any) -> Schema | None:
        want = canonical(schema)
        for s in self.subject(subject):
            if canonical(s.schema) == want:
                return s
        return None

    def find_record(self, subject: str, schema: Any) -> Schema | None:
        """The subject's record schema with the same fields (names and types
        in order), whatever its record name and namespace."""
        from keyflow.functions.avro import same_fields
        for s in self.subject(subject):
            if isinstance(s.schema, dict) and s.schema.get("type") == "record" and same_fields(s.schema, schema):
                return s
        return None

    def register(self, subject: str, schema: Any) -> Schema:
        """The schema's registered entry, adding it (next id, next version)
        when the subject does not hold it yet."""
        found = self.find(subject, schema)
        if found:
            return found
        new = Schema(self.last_id + 1, subject,
                     max([s.version for s in self.subject(subject)], default=0) + 1, parsed(schema))
        self.schemas.append(new)
        self.last_id = new.id
        return new

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(s.id, s.subject, s.version, s.json) for s in self.schemas],
                                     REGISTRY_SCHEMA)
