"""Schema enforcement and evolution for table writes. Parquet handles validation on read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.errors import SchemaError


def accept_schema(
    table_schema: StructType, batch_schema: StructType, path: str, may_grow: bool
) -> StructType:
    """Validate the batch schema against the table schema and return the merged schema.

    Column order and nullability are ignored. Changing a column's type or the case of its name is
    always rejected. ``may_grow`` enables schema evolution, so the batch can add or omit columns.

    Raises:
        SchemaError: If the schemas are incompatible. The message lists every conflicting column.
    """
    table_fields = {field.name.lower(): field for field in table_schema}
    new_fields = [
        field
        for field in batch_schema.toNullable()
        if field.name.lower() not in table_fields
    ]
    errors = [
        f"{table_fields[field.name.lower()].simpleString()} would become {field.simpleString()}"
        for field in batch_schema
        if table_fields.get(field.name.lower(), field).simpleString()
        != field.simpleString()
    ]
    if not may_grow:
        batch_cols = {name.lower() for name in batch_schema.names}
        errors += [f"{field.name} is new" for field in new_fields]
        errors += [
            f"{name} is missing"
            for name in table_schema.names
            if name.lower() not in batch_cols
        ]
    if errors:
        raise SchemaError(f"The table {path} refuses the batch: {'; '.join(errors)}")
    return StructType([*table_schema, *new_fields])


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimiser knows is empty, so it schedules no tasks."""
    return spark.createDataFrame([], schema).limit(0)
