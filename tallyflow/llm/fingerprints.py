"""Document fingerprints as invertible Bloom lookup tables (Goodrich and Mitzenmacher; Eppstein et al., 2011).

Each paragraph digest is inserted into three cells of a small table. A cell stores a count, the XOR of its digests and
the XOR of their checksums. Subtracting two tables cancels their common paragraphs. The difference is decoded by
peeling: a pure cell (one with a single digest) is read and its digest removed, which can make other cells pure. If
decoding fails, both tables are rebuilt with four times as many cells. Uses only built-in Spark functions; no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    array_repeat,
    btrim,
    coalesce,
    concat,
    concat_ws,
    conv,
    element_at,
    flatten,
    forall,
    get,
    lit,
    pmod,
    raise_error,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

# Number of subtables (one per hash function) and number of cells per subtable in a fingerprint.
PARTS, FINGERPRINT_WIDTH = 3, 12
_MAX_PASSES, _MAX_RETRIES = 40, 10
_LOW_32_MASK = 0xFFFFFFFF
_CELLS_SCHEMA = "array<struct<count: int, digest: bigint, checksum: int>>"


def paragraph_digests(text: Column) -> Column:
    """Return the distinct 64-bit digests of the trimmed, non-blank lines of a text."""
    lines = transform(
        split(coalesce(text, lit("")), "\n"), lambda line: btrim(line, lit(" \t\r"))
    )
    return array_distinct(
        transform(array_remove(lines, ""), lambda line: xxhash64(line))
    )


def sketch(text: Column) -> Column:
    """Return a text's `table` and the paragraph `entries` needed to build a larger one. Null is treated as empty."""
    entries = transform(
        paragraph_digests(text),
        lambda digest: _make_cell(lit(1), digest, _checksum(digest)),
    )
    width = lit(FINGERPRINT_WIDTH)
    return _let(
        entries,
        lambda items: struct(
            items.alias("entries"), _table(items, width).alias("table")
        ),
    )


def fingerprint(sketch_col: Column) -> Column:
    """Serialize a `sketch` table to a bounded-length string of comma-separated `count.digest.checksum` hex cells.

    The result depends only on the set of paragraphs, so equal texts have equal fingerprints.
    """

    def serialize_cell(cell: Column) -> Column:
        fields = (
            F.hex(cell["count"]),
            F.hex(cell["digest"]),
            F.hex(cell["checksum"].bitwiseAND(_LOW_32_MASK)),
        )
        return when(cell["count"] > 0, concat_ws(".", *fields))

    return array_join(transform(sketch_col["table"], serialize_cell), ",", "")


def compare_sketches(old: Column, new: Column) -> Column:
    """Compute the paragraph-level diff between two `sketch` values.

    Returns a struct with the sorted `removed` and `added` digests, the number of `cells` needed to decode them, and
    `likeness`, the Jaccard similarity of the paragraph sets. Two texts without paragraphs have a similarity of 1.
    """

    def compare(pair: Column) -> Column:
        old_sketch, new_sketch = pair["old"], pair["new"]
        size_diff = F.abs(size(old_sketch["entries"]) - size(new_sketch["entries"]))

        def try_decode(width: Column) -> Column:
            def get_table(side: Column) -> Column:
                return when(width == FINGERPRINT_WIDTH, side["table"]).otherwise(
                    _table(side["entries"], width)
                )

            tables = transform(array(old_sketch, new_sketch), get_table)
            decoded = _let(
                tables,
                lambda table_pair: _peel(
                    _subtract_tables(table_pair[0], table_pair[1]), width
                ),
            )
            return struct(decoded.alias("found"), width.alias("width"))

        def retry(acc: Column, width: Column) -> Column:
            # Skip undersized tables: at least `size_diff` digests differ, and each cell decodes to at most one.
            return when(
                acc["found"].isNull() & (size_diff <= PARTS * width), try_decode(width)
            ).otherwise(acc)

        widths = lit(
            [FINGERPRINT_WIDTH * 4**retries for retries in range(_MAX_RETRIES + 1)]
        )
        initial = struct(
            lit(None).cast(_CELLS_SCHEMA).alias("found"), lit(0).alias("width")
        )
        return aggregate(
            widths,
            initial,
            retry,
            lambda acc: _build_diff_result(acc, size(old_sketch["entries"])),
        )

    return _let(struct(old.alias("old"), new.alias("new")), compare)


def compare_fingerprints(old: Column, new: Column) -> Column:
    """Compute the same diff as `compare_sketches` from two stored `fingerprint` values, without the source texts.

    Up to a dozen differing paragraphs can usually be decoded, regardless of text length. Returns null if decoding
    fails or a fingerprint is null. Only those pairs need their texts, so `compare_sketches` can build larger tables.
    """
    width = lit(FINGERPRINT_WIDTH)

    def compare(tables: Column) -> Column:
        # Every paragraph is in exactly one cell per subtable, so one subtable's counts sum to the paragraph count.
        old_size = aggregate(
            F.slice(tables[0], 1, width), lit(0), lambda acc, cell: acc + cell["count"]
        )
        decoded = struct(
            _peel(_subtract_tables(tables[0], tables[1]), width).alias("found"),
            width.alias("width"),
        )
        return _let(
            decoded,
            lambda result: when(
                result["found"].isNotNull(), _build_diff_result(result, old_size)
            ),
        )

    return when(
        old.isNotNull() & new.isNotNull(),
        _let(transform(array(old, new), _parse_fingerprint), compare),
    )


def _parse_fingerprint(written: Column) -> Column:
    def parse_cell(fields: Column) -> Column:
        values = (conv(get(fields, i), 16, -10).cast("long") for i in range(3))
        count, digest, checksum = (coalesce(value, lit(0)) for value in values)
        return _make_cell(
            count.cast("int"),
            digest,
            shiftright(shiftleft(checksum, 32), 32).cast("int"),
        )

    return transform(
        split(written, ","), lambda cell: _let(split(cell, r"\."), parse_cell)
    )


def _build_diff_result(result: Column, old_size: Column) -> Column:
    decoded = coalesce(
        result["found"],
        raise_error("two texts differ in too many paragraphs to be compared"),
    )
    removed = sort_array(F.filter(decoded, lambda cell: cell["count"] > 0)["digest"])
    added = sort_array(F.filter(decoded, lambda cell: cell["count"] < 0)["digest"])
    jaccard = coalesce(
        try_divide(old_size - size(removed), old_size + size(added)), lit(1.0)
    )
    cells = PARTS * result["width"]
    return struct(
        removed.alias("removed"),
        added.alias("added"),
        cells.alias("cells"),
        jaccard.alias("likeness"),
    )


def _peel(diff_table: Column, width: Column) -> Column:
    """Decode all entries of a table, each with a count of 1 or -1. Return null if decoding is incomplete."""

    def make_state(table: Column, decoded: Column, stalled: Column) -> Column:
        return struct(
            table.alias("table"), decoded.alias("found"), stalled.alias("stuck")
        )

    def is_pure(cell: Column) -> Column:
        return (F.abs(cell["count"]) == 1) & (
            cell["checksum"] == _checksum(cell["digest"])
        )

    def peel_once(acc: Column, _: Column) -> Column:
        def remove_pure(pure: Column) -> Column:
            next_state = make_state(
                _subtract_tables(table, _table(pure, width)),
                concat(decoded, pure),
                lit(False),
            )
            return when(size(pure) > 0, next_state).otherwise(
                make_state(table, decoded, lit(True))
            )

        table, decoded = acc["table"], acc["found"]
        return when(acc["stuck"], acc).otherwise(
            _let(array_distinct(F.filter(table, is_pure)), remove_pure)
        )

    def finalize(acc: Column) -> Column:
        return when(
            forall(
                acc["table"], lambda cell: (cell["count"] == 0) & (cell["digest"] == 0)
            ),
            acc["found"],
        )

    initial = make_state(diff_table, array().cast(_CELLS_SCHEMA), lit(False))
    return aggregate(array_repeat(lit(0), _MAX_PASSES), initial, peel_once, finalize)


def _table(entries: Column, width: Column) -> Column:
    """Build a table from `entries`. Sorting them by cell keeps the cost near linear even for very long texts.

    Each sort key packs a cell index and a 1-based entry position. Every cell also gets a marker key with position 0.
    """

    def make_sort_keys(entry: Column, index: Column) -> Column:
        cell_ids = (
            part * width + pmod(xxhash64(entry["digest"], width + part), width)
            for part in range(PARTS)
        )
        return array(*(shiftleft(cell_id, 32) + index + 1 for cell_id in cell_ids))

    def add_entry(cell: Column, key: Column) -> Column:
        return _combine_cells(
            cell, element_at(entries, key.bitwiseAND(_LOW_32_MASK).cast("int")), 1
        )

    def fill_table(keys: Column) -> Column:
        def aggregate_cell(marker: Column, next_marker: Column) -> Column:
            cell = aggregate(
                F.slice(keys, marker + 1, next_marker - marker - 1),
                empty_cell,
                add_entry,
            )
            return when(next_marker > marker + 1, cell).otherwise(empty_cell)

        def build_cells(bounds: Column) -> Column:
            return zip_with(
                F.slice(bounds, 1, PARTS * width),
                F.slice(bounds, 2, PARTS * width),
                aggregate_cell,
            )

        positions = sequence(lit(1), size(keys))
        return _let(
            F.filter(
                positions,
                lambda pos: element_at(keys, pos).bitwiseAND(_LOW_32_MASK) == 0,
            ),
            build_cells,
        )

    empty_cell = _make_cell(lit(0), lit(0).cast("long"), lit(0))
    markers = sequence(
        lit(0), shiftleft((PARTS * width).cast("long"), 32), lit(1 << 32)
    )
    return _let(
        sort_array(concat(markers, flatten(transform(entries, make_sort_keys)))),
        fill_table,
    )


def _subtract_tables(left: Column, right: Column) -> Column:
    return zip_with(
        left,
        right,
        lambda left_cell, right_cell: _combine_cells(left_cell, right_cell, -1),
    )


def _combine_cells(left: Column, right: Column, sign: int) -> Column:
    count = (
        left["count"] + right["count"] if sign > 0 else left["count"] - right["count"]
    )
    return _make_cell(
        count,
        left["digest"].bitwiseXOR(right["digest"]),
        left["checksum"].bitwiseXOR(right["checksum"]),
    )


def _make_cell(count: Column, digest: Column, checksum: Column) -> Column:
    return struct(
        count.alias("count"), digest.alias("digest"), checksum.alias("checksum")
    )


def _checksum(digest: Column) -> Column:
    return F.hash(digest)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once no matter how often `body` references it."""
    return transform(array(value), body)[0]
