"""Schema evolution rules for adding a batch to an existing table."""

from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from wirelake.errors import SchemaError


def merge_schemas(
    existing: StructType, batch: StructType, prefix: str = ""
) -> StructType:
    """Recursively merge two schemas, appending the batch's new fields to the existing ones.

    Field names are case-insensitive, as in Spark. A type change raises `SchemaError`, because the
    table's files would no longer be readable with a single schema.
    """
    fields = {
        field.name.lower(): StructField(field.name, field.dataType)
        for field in existing
    }
    for field in batch:
        existing_field = fields.get(field.name.lower(), field)
        merged_type = _merge_types(
            existing_field.dataType, field.dataType, prefix + existing_field.name
        )
        fields[field.name.lower()] = StructField(existing_field.name, merged_type)
    return StructType(list(fields.values()))


def _merge_types(existing: DataType, batch: DataType, field_path: str) -> DataType:
    match existing, batch:
        case StructType(), StructType():
            return merge_schemas(existing, batch, f"{field_path}.")
        case ArrayType(), ArrayType():
            return ArrayType(
                _merge_types(existing.elementType, batch.elementType, field_path)
            )
        case MapType(), MapType() if existing.keyType == batch.keyType:
            return MapType(
                existing.keyType,
                _merge_types(existing.valueType, batch.valueType, field_path),
            )
    if existing != batch:
        raise SchemaError(
            f"column {field_path} is stored as {existing.simpleString()}, "
            f"but the batch has {batch.simpleString()}"
        )
    return existing
