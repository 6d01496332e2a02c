"""Test jobs on small synthetic datasets against results calculated by hand, independently of their SQL."""

from datetime import date, datetime
from decimal import Decimal
from math import pi

import pytest

from tallyflow.jobs.catalog import JOBS
from tallyflow.jobs.population import AGE_LABELS, BOTH_SEXES, MEN, RUN_DATE, WOMEN
from tests.awkward_data import write_dataset
from tests.comparing import to_multiset

AGES = list(AGE_LABELS.values())


def make_yearly_data(*rows):
    """Build population_rows for province P from (year, municipality, sex, total) tuples."""
    return {
        "population_rows": [
            (row_id, year, "P", *rest) for row_id, (year, *rest) in enumerate(rows)
        ]
    }


def make_time_series(**totals):
    """Build population_rows from each municipality's yearly totals, starting in 2020. None skips a year."""
    rows = (
        (2020 + i, name, BOTH_SEXES, total)
        for name, series in totals.items()
        for i, total in enumerate(series)
    )
    return make_yearly_data(
        *((*row[:3], str(row[3])) for row in rows if row[3] is not None)
    )


def make_age_data(*rows):
    """Build population_ages for province P, municipality "a" from (year, section, sex, age, count) tuples."""
    return {
        "population_ages": [
            (i, year, "P", "a", *key, str(count))
            for i, (year, *key, count) in enumerate(rows)
        ]
    }


def make_municipality(
    name="a", province="P", area=None, centre=None, aliases=None, attributes=None
):
    return name, province, area, centre, aliases, attributes


SEX_BREAKDOWNS = make_yearly_data(
    *(
        (2020, "sound", sex, total)
        for sex, total in ((BOTH_SEXES, "1.000"), (MEN, "400"), (WOMEN, "600"))
    ),
    *(
        (2020, "off", sex, total)
        for sex, total in ((BOTH_SEXES, "9"), (MEN, "4"), (WOMEN, "3"))
    ),
    *((2020, "short", sex, total) for sex, total in ((BOTH_SEXES, "9"), (MEN, "4"))),
    *(
        (2020, "text", sex, total)
        for sex, total in ((BOTH_SEXES, "n/a"), (MEN, "1"), (WOMEN, "2"))
    ),
)
TWO_YEARS = make_time_series(
    same=("1.234", 1234), grew=(10, 13), gone=(5, None), new=(None, 7), text=(4, "n/a")
)
RESUBMITTED_ROWS = make_yearly_data(
    (2020, "a", WOMEN, "5"),
    (2020, "a", MEN, "1"),
    (2020, "a", MEN, "2"),
    (2020, "a", MEN, "2"),
)
REFERENCE_TABLES = {
    "provinces": [("P", "North", True)],
    "municipalities": [make_municipality(area=2.0), make_municipality("b", "Q")],
}
MISSPELT = make_yearly_data(
    (2020, "Alba", MEN, "1"),
    (2020, "Alba", "mujeres ", "2"),
    (2020, " ALBA", "Total", "3"),
    (2020, "Alta", None, "4"),
    (2020, "Soria", MEN, "5"),
    (2020, None, MEN, "6"),
) | {
    "municipalities": [
        make_municipality("Alma"),
        make_municipality("Alba"),
        make_municipality("Sorio", "Q"),
    ]
}

# Job name -> (input datasets, output columns to compare, expected rows).
EXAMPLES = {
    "population_totals_by_level": (
        make_time_series(a=(10,), b=("1.000",), c=("?",)) | REFERENCE_TABLES,
        "level comunidad provincia places people",
        [
            ("province", "North", "P", 2, 1010),
            ("region", "North", None, 2, 1010),
            ("country", None, None, 2, 1010),
        ],
    ),
    "municipal_growth": (
        make_time_series(a=(100, None, 400)) | REFERENCE_TABLES,
        "file_year previous_year change annual_factor density",
        [(2020, None, None, None, 50), (2022, 2020, 300, 2, 200)],
    ),
    "top_movers": (
        make_time_series(b=(1, 4), a=(5, 8), c=(0, 9), d=(9, 2), e=(3, 3)),
        "direction position municipio change",
        [
            ("gain", 1, "c", 9),
            ("gain", 2, "a", 3),
            ("gain", 3, "b", 3),
            ("loss", 1, "d", -7),
        ],
    ),
    "depopulation_streaks": (
        make_time_series(a=(9, 9, 8, 7, 6, 7), b=(9, 8, None, 7, 6, 5)),
        "municipio start_year end_year people_start people_end",
        [("a", 2021, 2024, 9, 6)],
    ),
    "population_trend_forecast": (
        make_time_series(a=(10, 14, 12), b=(30, 20, 10), c=(1, 2)),
        "municipio years_used slope forecast",
        [("a", 3, 1, 17), ("b", 3, -10, 0)],
    ),
    "age_pyramid": (
        make_age_data(
            (2020, "1", MEN, "0-4", 1),
            (2020, "2", MEN, "0-4", 2),
            (2020, "1", WOMEN, "0-4", 6),
            (2020, "1", MEN, "85+", 1),
        ),
        "edad men women men_per_100_women share",
        [("0-4", 3, 6, 50, 0.9), ("85+", 1, 0, None, 0.1)],
    ),
    "age_indicators": (
        make_age_data(
            *(
                (2020, "1", BOTH_SEXES, *cell)
                for cell in (("10-14", 2), ("15-19", 3), ("60-64", 1), ("65-69", 4))
            )
        ),
        "children working seniors dependency_ratio median_group",
        [(2, 4, 4, 1.5, "15-19")],
    ),
    "cohort_projection": (
        make_age_data(
            *(
                (year, "1", BOTH_SEXES, age, n)
                for year, n in ((2020, 1), (2025, 2))
                for age in AGES
            )
        ),
        "projected_year people",
        [(2030, 4), (2035, 8), (2040, 16), (2045, 32), (2050, 64)] * 18,
    ),
    "age_table_balancing": (
        make_age_data(
            *(
                (2020, "1", sex, age, n)
                for sex, n in ((MEN, 1), (WOMEN, 1), (BOTH_SEXES, 4))
                for age in AGES
            ),
            *((2020, "1", sex, "Total", n) for sex, n in ((MEN, 18), (WOMEN, 54))),
        ),
        "sexo original balanced",
        [(MEN, 1, 1), (WOMEN, 1, 3)] * 18,
    ),
    "strict_sex_reconciliation": (
        SEX_BREAKDOWNS,
        "municipio difference problem",
        [
            ("off", 2, "mismatch"),
            ("short", None, "missing_part"),
            ("text", None, "unreadable"),
        ],
    ),
    "fill_missing_totals": (
        SEX_BREAKDOWNS,
        "municipio sexo people cause",
        [("short", WOMEN, 5, "missing"), ("text", BOTH_SEXES, 3, "unreadable")],
    ),
    "age_total_reconciliation": (
        make_age_data(
            *((2020, section, MEN, age, 1) for section in "12" for age in AGES),
            *(
                (2020, section, MEN, "Total", n)
                for section, n in (("1", 18), ("2", 20), ("3", 5))
            ),
        ),
        "seccion stated parts_sum parts_found problem",
        [("2", 20, 18, 18, "mismatch"), ("3", 5, 0, 0, "incomplete")],
    ),
    "ages_against_yearly_totals": (
        make_time_series(a=(6, 7))
        | make_age_data(
            *(
                (year, s, BOTH_SEXES, "Total", 3)
                for year in (2020, 2021, 2022)
                for s in "12"
            )
        ),
        "file_year sections section_sum stated problem",
        [(2021, 2, 6, 7, "mismatch"), (2022, 2, 6, None, "no_yearly_row")],
    ),
    "duplicate_key_report": (
        make_age_data(
            *(
                (2020, s, MEN, "0-4", n)
                for s, n in (("1", 1), ("1", 1), (None, 1), (None, 1.0), ("2", 1))
            )
        ),
        "seccion row_count first_row_id last_row_id distinct_values conflict",
        [("1", 2, 0, 1, 1, False), (None, 2, 2, 3, 2, True)],
    ),
    "unregistered_places": (
        make_time_series(a=(1,), b=(1, 1), c=(None, 1)) | REFERENCE_TABLES,
        "municipio problem row_count first_year last_year",
        [
            ("b", "wrong_province", 2, 2020, 2021),
            ("c", "unknown_municipality", 1, 2021, 2021),
        ],
    ),
    "typed_year_changes": (
        TWO_YEARS,
        "municipio change_type difference",
        [
            ("grew", "changed", 3),
            ("gone", "removed", -5),
            ("new", "added", 7),
            ("text", "unreadable", None),
        ],
    ),
    "province_change_breakdown": (
        TWO_YEARS,
        "people_change changed added removed unreadable",
        [(1, 3, 7, -5, -4)],
    ),
    "year_coverage_gaps": (
        make_time_series(a=(1, None, None, "?"), b=(None, 1, 1, None)),
        "municipio gap_from gap_to missing_years",
        [("a", 2021, 2022, 2)],
    ),
    "growth_outliers": (
        make_time_series(
            a=(100, 100), b=(100, 101), c=(100, 102), d=(100, 103), e=(100, 200)
        ),
        "municipio growth median_growth spread",
        [("e", 1, 0.02, 0.01)],
    ),
    "merge_dropped_rows_report": (
        RESUBMITTED_ROWS,
        "kept_row_id kept_sexo dropped_rows dropped_other_sex dropped_conflicts dropped_copies",
        [(3, MEN, 3, 1, 1, 1)],
    ),
    "merge_change_counts": (
        make_time_series(same=(1, 1), grew=(1, 2), gone=(1, None), new=(None, 1)),
        "file_year rows_read discarded inserted changed unchanged table_rows",
        [(2020, 3, 0, 3, 0, 0, 3), (2021, 3, 0, 1, 1, 1, 4)],
    ),
    "stale_stored_keys": (
        TWO_YEARS
        | {
            "stored_population": [
                ("P", name, BOTH_SEXES, "1", "d", RUN_DATE)
                for name in ("grew", "gone", "old")
            ]
        },
        "municipio last_file_year",
        [("gone", 2020), ("old", None)],
    ),
    "add_fields_chain": (
        make_time_series(a=(" 1.234 ", "10.0", "-1")),
        "total people domain",
        [
            ("1234", 1234, "demography/large"),
            ("100", 100, "demography/small"),
            ("-1", None, "demography/unknown"),
        ],
    ),
    "derive_place_codes": (
        {
            "population_rows": [
                (0, 2020, " 01  Sur ", name, MEN, "1")
                for name in ("0107 Río 2", "0207 Río", "0107")
            ]
        },
        "province_code province_name municipality_code municipality_name code_matches",
        [
            ("01", "Sur", "0107", "Río 2", True),
            ("01", "Sur", "0207", "Río", False),
            ("01", "Sur", None, "0107", None),
        ],
    ),
    "normalize_place_names": (
        make_yearly_data(
            *((2020, name, MEN, "1") for name in ("0107 PEÑA/Río, La ", "12 ..."))
        ),
        "name_key",
        [("la pena rio",), (None,)],
    ),
    "parse_locale_totals": (
        make_time_series(a=("1.234", "10.0", "1,5", " ")),
        "plain_value local_value status",
        [
            (Decimal("1.234"), 1234, "ambiguous"),
            (10, None, "plain_only"),
            (None, 1.5, "local_only"),
            (None, None, "missing"),
        ],
    ),
    "derive_age_bounds": (
        make_age_data(
            *((2020, "1", MEN, age, 1) for age in ("5 A 9", "60+", "9-5", " Total"))
        ),
        "age_from age_to band",
        [
            (5, 9, "child"),
            (60, None, "mixed"),
            (None, None, "unknown"),
            (None, None, "all"),
        ],
    ),
    "derive_population_shares": (
        make_time_series(a=(4,), b=(4,), c=(2,), d=("?",)),
        "province_people share size_rank",
        [(10, 0.4, 1), (10, 0.4, 1), (10, 0.2, 3), (10, None, None)],
    ),
    "derive_revision_dates": (
        {
            "population_revisions": [
                (1, datetime(2025, 1, 31, 23, 59), datetime(2025, 2, 1, 0, 1))
            ]
        },
        "revised_month revised_week delay_seconds delay_days review_on",
        [(date(2025, 1, 1), date(2025, 1, 27), 120, 1, date(2025, 2, 28))],
    ),
    "derive_register_attributes": (
        {
            "municipalities": [
                make_municipality(
                    attributes='{"altitud": "7", "comarca": {"rural": true}}'
                ),
                make_municipality("b"),
            ]
        },
        "valid_json altitud comarca rural",
        [(True, None, None, True), (False, None, None, None)],
    ),
    "derive_nested_geography": (
        {
            "municipalities": [
                make_municipality(area=4 * pi, centre={"lat": 1.3, "lon": -0.1}),
                make_municipality("b", area=-1.0),
            ]
        },
        "radius_km grid_cell problems.area",
        [(2, (5, -1), None), (None, None, "out_of_range")],
    ),
    "expand_aliases": (
        {
            "municipalities": [
                make_municipality(aliases=[" x", None, "X", "x ", ""]),
                make_municipality("b"),
            ]
        },
        "position alias alias_count",
        [(1, "x", 2), (2, "X", 2)],
    ),
    "merge_key_candidates": (
        make_yearly_data(*((2020, "a", sex) for sex in (WOMEN, MEN, MEN, None))),
        "merge_key kept discarded never_matching largest_group",
        [
            ("provincia,municipio", 1, 3, 0, 4),
            ("provincia,municipio,sexo", 3, 1, 1, 2),
            ("municipio,sexo", 3, 1, 1, 2),
        ],
    ),
    "place_name_matching": (
        MISSPELT,
        "municipio matched_municipio distance",
        [(" ALBA", "Alba", 0), ("Alta", "Alba", 1), ("Soria", None, None)],
    ),
    "repair_labels": (
        MISSPELT,
        "municipio sexo repaired",
        [
            ("Alba", MEN, False),
            ("Alba", WOMEN, True),
            ("Alba", "Total", True),
            ("Alba", None, True),
        ]
        + [("Soria", MEN, False), (None, MEN, False)],
    ),
    "filter_compound_predicate": (
        {
            "population_ages": [
                (1, 2020, "01", "a", "000002", MEN, "80-84", "1"),
                (2, 2020, "01", "a", "000001", MEN, "80-84", "1"),
                (3, 2020, "11", "a", None, MEN, "85+", "1"),
                (4, 2020, "01", "a", None, MEN, "85+", "1"),
                (5, 2020, "11", "a", "000001", MEN, None, None),
                (6, 2020, "11", "a", "000001", MEN, None, "1"),
                (7, 2020, "11", "a", "000002", None, "85+", "1"),
                (8, 2020, "11", "a", "000002", BOTH_SEXES, "85+", "1"),
            ]
        },
        "row_id",
        [(1,), (3,), (5,)],
    ),
    "filter_by_subquery": (
        {
            "population_rows": [
                *(
                    (row_id, 2020, "P", name)
                    for row_id, name in enumerate(("whole", "split", "merged", None))
                ),
                *((4, 2020, "Q", "inland"), (5, 2020, None, "nowhere")),
            ],
            "provinces": [("P", "North", True), ("Q", "North", False)],
            "boundary_changes": [
                (1, "split", "x", "split"),
                (2, "merged", "x", "merger"),
                (3, None, "x", "rename"),
            ],
        },
        "municipio",
        [("whole",), ("split",), (None,)],
    ),
}


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_output_matches_expected_rows(spark, tmp_path, job):
    datasets, columns, expected = EXAMPLES[job]
    for name, rows in datasets.items():
        write_dataset(tmp_path, name, rows)
    actual = JOBS[job](spark, str(tmp_path)).select(*columns.split()).collect()
    assert to_multiset(
        [round(v, 9) if isinstance(v, float) else v for v in row] for row in actual
    ) == to_multiset(expected)
