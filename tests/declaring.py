"""Helpers for building dataflow declarations and for writing and reading their data files."""

from pathlib import Path

CSV = {"header": True, "delimiter": ";"}


def write_lines(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_data_files(directory: Path) -> dict[str, bytes]:
    """Return the contents of all part files under a directory, keyed by relative path."""
    return {
        str(path.relative_to(directory)): path.read_bytes()
        for path in directory.rglob("part-*")
    }


def make_declaration(*dataflows: dict) -> dict:
    return {"dataflows": list(dataflows)}


def dataflow(inputs=(), transformations=(), outputs=(), name="flow") -> dict:
    return {
        "name": name,
        "inputs": list(inputs),
        "transformations": list(transformations),
        "outputs": list(outputs),
    }


def csv_input(name: str, path: str, **config) -> dict:
    return {
        "name": name,
        "type": "file",
        "config": {"path": path, "format": "csv", **config},
        "spark_options": CSV,
    }


def fields_step(name: str, source: str, **expressions: str) -> dict:
    fields = [
        {"name": field, "expression": expression}
        for field, expression in expressions.items()
    ]
    return {
        "name": name,
        "type": "add_fields",
        "input": source,
        "config": {"fields": fields},
    }


def filter_step(name: str, source: str, predicate: str) -> dict:
    return {
        "name": name,
        "type": "filter",
        "input": source,
        "config": {"filter": predicate},
    }


def folder_output(name: str, source: str, save_mode: str, **config) -> dict:
    config = {"path": name, "format": "json", "save_mode": save_mode, **config}
    return {"name": name, "type": "file", "input": source, "config": config}


def table_output(name: str, source: str, save_mode: str, **config) -> dict:
    return {
        "name": name,
        "type": "table",
        "input": source,
        "config": {"table": name, "save_mode": save_mode, **config},
    }
