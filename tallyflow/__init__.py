"""Declarative Spark loads, keyed tables and data quality checks for yearly population files."""

from tallyflow.operators.expressions import Field, Scope, add_fields, filter_rows
from tallyflow.operators.latest import latest_per_key
from tallyflow.operators.upsert import MergeRule, upsert
from tallyflow.plans.declaration import Declaration
from tallyflow.plans.runner import RunReport, run_declaration
from tallyflow.plans.settings import RunSettings
from tallyflow.sinks.files import FileTarget, write_family, write_files
from tallyflow.sinks.table import Table, WriteId
from tallyflow.sources.family import FileFamily
from tallyflow.sources.files import FileSource, read_family

__all__ = [
    "Declaration",
    "Field",
    "FileFamily",
    "FileSource",
    "FileTarget",
    "MergeRule",
    "RunReport",
    "RunSettings",
    "Scope",
    "Table",
    "WriteId",
    "add_fields",
    "filter_rows",
    "latest_per_key",
    "read_family",
    "run_declaration",
    "upsert",
    "write_family",
    "write_files",
]
