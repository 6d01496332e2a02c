"""Tests for comparing document versions as paragraph sets, using synthetic documents."""

from pyspark.sql.functions import lit, size

from tallyflow.llm.versions import compare_corpora, with_fingerprints
from tests.comparing import to_multiset
from tests.llm.texts import documents


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def test_compare_corpora_reports_changes_per_document(spark):
    old = {
        1: "a\nb",
        2: "a\nb",
        3: "gone",
        4: None,
        5: make_paragraphs(range(900)),
        None: "nameless",
    }
    new = {
        1: "b\n\n a",
        2: "a\nc",
        4: "",
        5: make_paragraphs(range(300, 1200)),
        6: "x\ny",
        7: None,
    }
    duplicated_df = (
        documents(spark, old).union(documents(spark, old)).withColumn("old", lit(0))
    )
    changes_df = compare_corpora(duplicated_df, documents(spark, new))
    assert to_multiset(
        changes_df.select(
            "doc_id", "change", size("removed"), size("added"), "likeness"
        )
    ) == to_multiset(
        [
            (1, "same", 0, 0, 1.0),
            (2, "edited", 1, 1, 1 / 3),
            (3, "removed", 1, 0, 0.0),
            (4, "same", 0, 0, 1.0),
            (5, "edited", 300, 300, 0.5),
            (6, "added", 0, 2, 0.0),
            (7, "added", 0, 0, 1.0),
        ]
    )


def test_empty_corpora_have_no_changes(spark):
    assert compare_corpora(documents(spark, []), documents(spark, [])).isEmpty()


def test_version_columns_are_fingerprinted_and_compared(spark):
    df = spark.createDataFrame(
        [("a\nb", "b\na", None, 0)], "text string, copy string, lost string, n int"
    )
    (row,) = with_fingerprints(
        df.withColumn("lost_difference", lit("x")), "text", ["copy", "lost"]
    ).collect()
    assert row.text_fingerprint == row.copy_fingerprint != row.lost_fingerprint
    assert (
        row.copy_difference.likeness,
        row.lost_difference.likeness,
        len(row.lost_difference.removed),
    ) == (1, 0, 2)
    assert tuple(with_fingerprints(df).first()) == (*df.first(), row.text_fingerprint)
