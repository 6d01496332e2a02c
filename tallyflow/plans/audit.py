"""Post-run auditing of a declaration's outputs against the rows expected from its inputs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyflow.errors import DeclarationError
from tallyflow.operators.columns import union_by_name
from tallyflow.operators.compare import count_differences
from tallyflow.operators.copies import estimate_uncompressed_bytes
from tallyflow.plans.declaration import Declaration
from tallyflow.plans.runner import run_declaration
from tallyflow.plans.settings import RunSettings


def audit_outputs(
    spark: SparkSession, declaration: Declaration, settings: RunSettings
) -> DataFrame:
    """Return the `expected_rows`, `missing_rows` and `other_rows` counts for each `output` of a completed run.

    Expected rows are recomputed from the inputs, so `settings` must specify the run date or run ID.
    Missing rows mean that a write was lost or an input has changed since the run. Other rows come from other runs
    and are preserved by appends and merges.
    """
    if not declaration.outputs:
        raise DeclarationError("the declaration has no outputs to audit")
    dry_run_settings = replace(settings, count_rows=False, cache_inputs=False)
    datasets = run_declaration(
        spark, declaration, dry_run_settings, dry_run=True
    ).datasets
    sizes = {
        name: estimate_uncompressed_bytes(datasets[name].rows)
        for name in {output.input for output in declaration.outputs}
    }
    audits = []
    for output in declaration.outputs:
        dataset = datasets[output.input]
        counts = count_differences(
            output.expected_rows(dataset),
            output.read(dataset, settings),
            sizes[output.input],
        )
        audits.append(counts.select(lit(output.name).alias("output"), "*"))
    return union_by_name(audits)
