"""Source extracts: declared schemas and schema-checked scans."""

from starloom.sources.reader import SchemaMismatch, check_schema, read_source, read_sources, source_path
from starloom.sources.schemas import SOURCE_KEYS, SOURCE_SCHEMAS, SOURCE_TABLES

__all__ = [
    "SOURCE_KEYS",
    "SOURCE_SCHEMAS",
    "SOURCE_TABLES",
    "SchemaMismatch",
    "check_schema",
    "read_source",
    "read_sources",
    "source_path",
]
