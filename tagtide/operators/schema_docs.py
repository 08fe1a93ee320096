"""Output-table schema documents: check them, turn them into Spark schemas.

A document is JSON ``{"fields": [{"name", "type", "mode"}, ...]}``; field
order is column order and values bind to columns by position.  Types are
``NUMERIC`` (``decimal(38,9)``), ``BOOL``, ``STRING`` and ``TIMESTAMP``, case
sensitive.  The ``mode`` key is not read: every column is nullable, so a
missing or misspelt mode key is no fault.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtide.functions.envelope import END_MARKER

# Document type name -> Spark type.
DOCUMENT_TYPES = {
    "NUMERIC": T.DecimalType(38, 9),
    "BOOL": T.BooleanType(),
    "STRING": T.StringType(),
    "TIMESTAMP": T.TimestampType(),
}

# The three output tables and the type of the value that the ingest job puts in each position.
OUTPUT_TABLE_TYPES = {
    "fact_main": ["NUMERIC", "NUMERIC", "BOOL", "STRING", "NUMERIC", "NUMERIC", "TIMESTAMP", "TIMESTAMP"],
    "error_cache": ["STRING", "STRING", "NUMERIC", "NUMERIC", "TIMESTAMP", "TIMESTAMP"],
    "invalid_schema": ["STRING", "STRING", "STRING"],
}


class SchemaDocumentError(ValueError):
    """A schema document cannot describe its output table."""


def _is_json_string(value: Column) -> Column:
    return F.schema_of_variant(value) == "STRING"


def check_documents(docs: DataFrame) -> DataFrame:
    """``doc_name, readable, n_fields, field_names, unknown_types`` per document.

    A document is readable when its body is exactly one JSON object holding
    an array ``fields`` of objects, each with a string ``name`` and ``type``.
    ``unknown_types`` lists types outside the known four, first seen first.
    A key repeated within an object keeps its last value (the variant parser
    is switched to allow repeated keys for this).
    """
    docs.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(f'\n,"{END_MARKER}"]')))
    root = F.try_variant_get(wrapped, "$[0]", "variant")
    fields = F.try_variant_get(root, "$.fields", "array<variant>")
    readable = F.coalesce(
        (F.try_variant_get(wrapped, "$[1]", "string") == END_MARKER)
        & (F.try_variant_get(wrapped, "$[2]", "variant").isNull())
        & F.schema_of_variant(root).startswith("OBJECT")
        & fields.isNotNull()
        & F.forall(fields, lambda f: F.schema_of_variant(f).startswith("OBJECT")
                   & _is_json_string(F.try_variant_get(f, "$.name", "variant"))
                   & _is_json_string(F.try_variant_get(f, "$.type", "variant"))),
        F.lit(False),
    )
    names = F.transform(fields, lambda f: F.try_variant_get(f, "$.name", "string"))
    types = F.transform(fields, lambda f: F.try_variant_get(f, "$.type", "string"))
    known = F.array(*[F.lit(t) for t in DOCUMENT_TYPES])
    unknown = F.array_distinct(F.filter(types, lambda t: ~F.array_contains(known, t)))
    return docs.select(
        "doc_name",
        readable.alias("readable"),
        F.when(readable, F.size(fields)).alias("n_fields"),
        F.when(readable, names).alias("field_names"),
        F.when(readable, unknown).alias("unknown_types"),
        F.when(readable, types).alias("field_types"),
    )


def schema_from_fields(names: list[str], types: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, DOCUMENT_TYPES[t], True) for n, t in zip(names, types)])


def resolve_output_schemas(docs: DataFrame, tables: dict[str, list[str]] | None = None) -> dict[str, T.StructType]:
    """Spark schemas of the output tables, checked before anything is written.

    Raises ``SchemaDocumentError`` when a document is missing or unreadable,
    names an unknown type, has another field count than its table needs, or
    declares a type that the value in that position can't take (every value can
    be text).  Only the few documents named in ``tables`` reach the driver.
    """
    tables = tables or OUTPUT_TABLE_TYPES
    rows = (check_documents(docs.filter(F.col("doc_name").isin(list(tables))))
            .select("doc_name", "readable", "n_fields", "field_names", "field_types", "unknown_types")
            .collect())
    found: dict[str, object] = {}
    for row in rows:
        if row["doc_name"] in found:
            raise SchemaDocumentError(f"schema document {row['doc_name']} appears twice")
        found[row["doc_name"]] = row
    schemas = {}
    for name, types in tables.items():
        row = found.get(name)
        if row is None:
            raise SchemaDocumentError(f"no schema document for {name}")
        if not row["readable"]:
            raise SchemaDocumentError(f"schema document {name} is unreadable")
        if row["unknown_types"]:
            raise SchemaDocumentError(f"schema document {name} has unknown types {row['unknown_types']}")
        if row["n_fields"] != len(types):
            raise SchemaDocumentError(f"schema document {name} has {row['n_fields']} fields, expected {len(types)}")
        for field, declared, value in zip(row["field_names"], row["field_types"], types):
            if declared not in (value, "STRING"):
                raise SchemaDocumentError(f"schema document {name} declares {field} as {declared}; its values are {value}")
        schemas[name] = schema_from_fields(list(row["field_names"]), list(row["field_types"]))
    return schemas


def conform_to_schema(frame: DataFrame, schema: T.StructType) -> DataFrame:
    """Give ``frame``'s columns, by position, the names and types of ``schema``.

    Values that do not fit the declared type become null instead of failing
    the job.
    """
    if len(frame.columns) != len(schema.fields):
        raise SchemaDocumentError(
            f"{len(frame.columns)} columns cannot take a schema of {len(schema.fields)} fields")
    return frame.select([
        F.col(f"`{src}`").try_cast(field.dataType).alias(field.name)
        for src, field in zip(frame.columns, schema.fields)
    ])


def describe_columns(table_name: str, schema: T.StructType) -> list[tuple]:
    """``(table_name, position, column_name, data_type, nullable)`` rows of a schema."""
    return [(table_name, i + 1, f.name, f.dataType.simpleString(), True)
            for i, f in enumerate(schema.fields)]
