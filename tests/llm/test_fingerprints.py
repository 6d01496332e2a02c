"""Test sketch decoding (peeling) against the exact set difference of paragraphs."""

from pyspark.sql.functions import col

from tallyflow.llm.fingerprints import (
    compare_fingerprints,
    compare_sketches,
    fingerprint,
    paragraph_digests,
    sketch,
)
from tests.comparing import get_query_plan
from tests.llm.texts import EDGE_CASE_TEXTS, documents


def make_paragraphs(start, end):
    return "\n".join(f"paragraph {i}" for i in range(start, end))


def test_sketch_comparison_recovers_exact_paragraph_diff(spark):
    pairs = [
        (make_paragraphs(0, 3000), make_paragraphs(1, 3001)),
        (make_paragraphs(0, 3000), make_paragraphs(2000, 9000)),
    ]
    pairs += [
        (
            make_paragraphs(size, 2 * size),
            make_paragraphs(size + size // 3, 2 * size + size % 7),
        )
        for size in range(90)
    ]
    pairs += [
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[1:]),
        ("a\na\nb", "b\n\n a\r\n"),
    ]
    old, new = col("old"), col("new")
    result_df = spark.createDataFrame(pairs, "old string, new string").select(
        compare_sketches(sketch(old), sketch(new)),
        paragraph_digests(old),
        paragraph_digests(new),
    )
    rows = [
        (diff, set(before), set(after)) for diff, before, after in result_df.collect()
    ]
    for diff, before, after in rows:
        assert (diff.removed, diff.added) == (
            sorted(before - after),
            sorted(after - before),
        )
        assert diff.likeness == (
            len(before & after) / len(before | after) if before | after else 1
        )
    assert rows[0][0].cells == 36 and rows[1][0].cells > 8000
    assert not any(
        node in get_query_plan(result_df) for node in ("Exchange", "Python", "Arrow")
    )


def test_fingerprint_is_compact_and_depends_only_on_paragraph_set(spark):
    texts = [None, "", "a\nb", "b \n\na\na", "a\nc", make_paragraphs(0, 5000)]
    fingerprints = [
        value
        for (value,) in documents(spark, texts)
        .select(fingerprint(sketch(col("text"))))
        .collect()
    ]
    assert (
        fingerprints[0]
        == fingerprints[1]
        != fingerprints[2]
        == fingerprints[3]
        != fingerprints[4]
    )
    assert max(map(len, fingerprints)) < 1200


def test_stored_fingerprints_recover_small_diffs_and_return_null_for_large_diffs(spark):
    small_edits = [
        (make_paragraphs(9 * n, 12 * n + 6), make_paragraphs(9 * n + 6, 12 * n + 12))
        for n in range(100)
    ]
    edge_cases = [
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[1:]),
    ]
    pairs_df = spark.createDataFrame(
        [*small_edits, *edge_cases, (make_paragraphs(0, 99), make_paragraphs(50, 149))],
        "old string, new string",
    )
    old = sketch(col("old"))
    new = sketch(col("new"))
    rows = pairs_df.select(
        fingerprint(old), fingerprint(new), compare_sketches(old, new)
    ).collect()

    stored_df = spark.createDataFrame(
        [*(row[:2] for row in rows), (None, rows[0][0])], pairs_df.schema
    )
    *diffs, null_input_diff = (
        value
        for (value,) in stored_df.select(
            compare_fingerprints(stored_df.old, stored_df.new)
        ).collect()
    )
    assert diffs == [
        expected if expected.cells == 36 else None for _, _, expected in rows
    ]
    assert diffs[: len(small_edits)].count(None) <= 10
    assert diffs[-1] is None and null_input_diff is None
