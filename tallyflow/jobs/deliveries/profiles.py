"""Data profiles and samples for comparing incoming files with previous deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    length,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from tallyflow.functions.names import column
from tallyflow.functions.numbers import parse_count
from tallyflow.jobs.population import BY_SEX
from tallyflow.operators.sampling import stratified_sample
from tallyflow.sources.datasets import read_dataset

PERCENTS = (10, 25, 50, 75, 90, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# 2**14 HyperLogLog registers give a standard error of 0.8%, so a 5% error is about six standard errors.
SKETCH_REGISTER_BITS = 14


def audit_text_columns(df: DataFrame, group_col: str) -> DataFrame:
    """Compute row, null and space-padded counts and the maximum length per group and string column, in one pass."""

    def build_metrics(name: str) -> Column:
        col = column(name)
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(col.isNull()).alias("null_count"),
            count_if(col.startswith(" ") | col.endswith(" ")).alias("padded_count"),
            F.max(length(col)).alias("max_length"),
        )

    metrics = array(
        *(
            build_metrics(name)
            for name, dtype in df.dtypes
            if dtype == "string" and name != group_col
        )
    )
    return (
        df.groupBy(group_col)
        .agg(metrics.alias("audits"))
        .select(group_col, inline("audits"))
    )


def input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the string columns of every yearly file and age file."""
    yearly_audit_df, age_audit_df = (
        audit_text_columns(read_dataset(spark, data_dir, name), "file_year").select(
            lit(name).alias("source"), "*"
        )
        for name in ("population_rows", "population_ages")
    )
    return yearly_audit_df.unionByName(age_audit_df)


def file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and estimate distinct municipalities and keys per age file and province.

    Far more rows than keys suggests a duplicate delivery; too few municipalities suggests an incomplete one.
    """

    def approx_distinct(value: Column) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(value, SKETCH_REGISTER_BITS))

    # Hash each column separately to preserve null positions; a single multi-column hash would skip nulls.
    key_hash = xxhash64(
        *(xxhash64(name) for name in ("municipio", "seccion", "sexo", "edad"))
    )
    municipality_hash = when(F.col("municipio").isNotNull(), xxhash64("municipio"))
    return (
        read_dataset(spark, data_dir, "population_ages")
        .groupBy("file_year", "provincia")
        .agg(
            count("*").alias("row_count"),
            approx_distinct(municipality_hash).alias("municipalities_estimate"),
            approx_distinct(key_hash).alias("keys_estimate"),
        )
    )


def size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the parseable totals per yearly file and sex."""
    quantiles = percentile_approx(
        "people", [percent / 100 for percent in PERCENTS], QUANTILE_ACCURACY
    )
    return (
        read_dataset(spark, data_dir, "population_rows")
        .filter(F.col("sexo").isin(*BY_SEX.labels.values()))
        .withColumn("people", parse_count("total"))
        .groupBy("file_year", "sexo")
        .agg(count("people").alias("value_count"), quantiles.alias("people"))
        .withColumn("percent", lit(list(PERCENTS)))
        .select(
            "file_year", "sexo", "value_count", inline(arrays_zip("percent", "people"))
        )
        .select("file_year", "sexo", "percent", "value_count", "people")
    )


def review_sample(
    spark: SparkSession, data_dir: str, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a deterministic sample for manual review, stratified by yearly file and province."""
    population_df = read_dataset(spark, data_dir, "population_rows")
    return stratified_sample(
        population_df, ["file_year", "provincia"], "row_id", one_in, seed
    )
