"""A streaming source for JSON Lines files, with a persisted schema that can evolve."""

import json
import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, from_json, lit
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructType

from millrace.errors import SchemaError, SettingsError
from millrace.files import Journal
from millrace.functions.json_values import common_type
from millrace.operators.json_lines import LINE, MemberStats, collect_member_stats
from millrace.schemas import accept_schema
from millrace.sources.tables import file_source_options

log = logging.getLogger(__name__)

SOURCE_FILE = "source_file"

InferenceMode = Literal["always", "first_batch", "never"]

# Objects and arrays are prone to schema drift, so they stay JSON strings unless given a hint.
_INFERRED_TYPES = {
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
}


def stream_lines(
    spark: SparkSession, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Stream the files arriving under ``path`` as ``raw_line`` and ``source_file`` columns.

    Lines are read as text so that a running stream is not tied to a fixed schema.
    """
    read_options = {
        "recursiveFileLookup": "true",
        "lineSep": "\n",
        **file_source_options(options),
    }
    return (
        spark.readStream.options(**read_options)
        .text(path)
        .select(col("value").alias(LINE), col("_metadata.file_path").alias(SOURCE_FILE))
    )


@dataclass(frozen=True)
class JsonFields:
    """Schema and inference settings for a JSON feed. Schemas may be given as DDL strings.

    Fields missing from the schema and values with a type mismatch go to the row's ``_rescued``
    column, so none of these settings causes data loss.

    Attributes:
        declared: Fields in the initial schema.
        strict: Declared fields for which a type mismatch makes the whole record invalid.
        hints: Schema hints giving the types of fields that are added once they appear.
        infer: When to infer columns for other fields: 'always', 'first_batch' or 'never'.
        max_columns: Guards against producers that encode data in field names. A batch that would
            exceed the limit fails before anything is written. Unlimited by default.
    """

    declared: StructType | str = ""
    strict: Sequence[str] = ()
    hints: StructType | str = ""
    infer: InferenceMode = "always"
    max_columns: int | None = None

    def also_declaring(self, schema: StructType) -> "JsonFields":
        """Return a copy that also declares any fields of ``schema`` not already declared."""
        declared = _as_schema(self.declared)
        new_fields = [field for field in schema if field.name not in declared.names]
        return replace(self, declared=StructType([*declared, *new_fields]))


class StreamSchema:
    """The schema of a JSON stream, persisted at ``location`` across restarts.

    Each undeclared field is tracked with a type that widens as needed, from bigint to double to
    string, giving the same result as inference over all lines at once. A column's type is fixed
    when the column is added, because tables reject type changes.

    Args:
        run_no: Run number recorded for fields first seen in this run.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        fields: JsonFields = JsonFields(),
        run_no: int = 1,
    ):
        self.spark = spark
        self.location = location
        self.run_no = run_no
        self.fields = fields
        self._declared = _as_schema(fields.declared)
        self._hints = {field.name: field.dataType for field in _as_schema(fields.hints)}
        self._journal = Journal(spark, location)
        if fields.infer not in get_args(InferenceMode):
            raise SettingsError(f"infer must be one of {get_args(InferenceMode)}")
        if undeclared := [
            name for name in fields.strict if name not in self._declared.names
        ]:
            raise SettingsError(
                f"Strict fields must be declared: {', '.join(undeclared)}"
            )

    def current(self) -> StructType:
        """Return the stored schema with any newly declared fields appended."""
        entry = self._journal.latest()
        stored_schema = StructType.fromJson(entry) if entry else StructType()
        return accept_schema(
            stored_schema, self._declared, self.location, may_grow=True
        )

    def awaits_first_batch(self) -> bool:
        """Return whether one-time schema inference from the first batch is still pending."""
        return self.fields.infer == "first_batch" and not self._journal.latest()

    def is_open(self) -> bool:
        """Return whether the next batch can add columns."""
        return self.fields.infer == "always" or self.awaits_first_batch()

    def observed(self) -> DataFrame:
        """Return each observed ``field`` with its ``field_type``, ``first_seen`` and ``run_no``.

        Fields that have only ever been null are reported as strings.
        """
        schema_ddl = (
            "map<string, struct<field_type string, first_seen bigint, run_no int>>"
        )
        entries = explode(from_json(lit(json.dumps(self._observed())), schema_ddl))
        fields_df = self.spark.range(1, numPartitions=1).select(entries)
        return fields_df.selectExpr(
            "key AS field",
            "coalesce(value.field_type, 'string') AS field_type",
            "timestamp_micros(value.first_seen) AS first_seen",
            "value.run_no",
        )

    def extend(
        self, df: DataFrame, reserved_prefix: str = "_", seen_at: str | None = None
    ) -> StructType:
        """Run ``learn`` on all fields of parsed lines. ``seen_at`` is the arrival time column."""
        return self.learn(
            collect_member_stats(df, seen_at), df.columns, reserved_prefix
        )

    def learn(
        self,
        field_stats: Sequence[MemberStats],
        reserved: Sequence[str],
        reserved_prefix: str = "_",
    ) -> StructType:
        """Record a batch's fields, add columns for the new ones, and return the evolved schema.

        Args:
            reserved: Column names already used by the input DataFrame.
            reserved_prefix: Prefix reserved for columns added by downstream steps.
        """
        schema = self.current()
        previous = self._observed()
        observed = self._merged(previous, field_stats) if self.is_open() else previous
        used_names = {name.lower() for name in [*schema.names, *reserved]}
        counts = Counter()
        for stats in field_stats:
            counts[stats.field] += stats.lines
        candidates = (
            (observed.keys() & counts.keys()) - set(schema.names)
            if self.is_open()
            else ()
        )
        # When names differ only in case, the most frequent one becomes the column.
        for name in sorted(
            candidates, key=lambda name: (name not in self._hints, -counts[name], name)
        ):
            field_type = observed[name]["field_type"]
            if name.lower() in used_names or not self._is_usable(name, reserved_prefix):
                if name not in previous:
                    log.warning(
                        "The name %r is taken or reserved, so its values are rescued",
                        name,
                    )
            elif field_type or name in self._hints:
                schema.add(
                    name,
                    self._hints.get(
                        name, _INFERRED_TYPES.get(field_type, StringType())
                    ),
                )
                used_names.add(name.lower())
                log.info("Adding %s to %s", schema[-1].simpleString(), self.location)
        if (
            self.fields.max_columns is not None
            and len(schema) > self.fields.max_columns
        ):
            raise SchemaError(
                f"{self.location} needs {len(schema)} columns, above max_columns"
            )
        if (
            entry := schema.jsonValue() | {"observed": observed}
        ) != self._journal.latest():
            self._journal.add(entry)
        return schema

    def _observed(self) -> dict[str, dict]:
        return (self._journal.latest() or {}).get("observed", {})

    def _merged(
        self, previous: dict[str, dict], field_stats: Sequence[MemberStats]
    ) -> dict[str, dict]:
        observed = dict(previous)
        default_entry = {"run_no": self.run_no}
        for _, name, field_type, _, first_seen in field_stats:
            if name is not None:
                entry = observed.get(name, default_entry)
                observed[name] = entry | {
                    "field_type": common_type(entry.get("field_type"), field_type),
                    "first_seen": min(
                        {entry.get("first_seen"), first_seen} - {None}, default=None
                    ),
                }
        return observed

    def _is_usable(self, name: str, reserved_prefix: str) -> bool:
        """Return whether ``name`` can be used as a column name.

        Internal columns start with an underscore, and Spark substitutes ``${...}`` as a variable.
        """
        if name in self._hints:
            return not name.lower().startswith(reserved_prefix)
        is_reserved = name.lower().startswith(("_", reserved_prefix)) or "${" in name
        return not is_reserved and name.lower() not in [
            "",
            *map(str.lower, self._hints),
        ]


def _as_schema(schema: StructType | str) -> StructType:
    if isinstance(schema, str):
        return StructType.fromDDL(schema) if schema.strip() else StructType()
    return schema
