"""Generate small test datasets with as many edge cases as their definitions allow.

All data is synthetic, including the deliberately malformed CSV and JSON lines. Low cardinality produces
duplicate keys and ties, one skewed place accounts for a third of the rows, and one year is missing.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyflow.jobs.population import AGE_LABELS
from tallyflow.sources.datasets import SCHEMAS

NO_BREAK_SPACE = chr(0xA0)
BYTE_ORDER_MARK = chr(0xFEFF)
COMBINING_ACUTE = chr(0x301)
NAN, INFINITY = float("nan"), float("inf")

YEARS = (2015, 2016, 2017, 2018, 2020, 2021, 2022, 2023, 2024, 2025)
SEXES = ("Ambos sexos", "Hombres", "Mujeres")
PROVINCES = ("01 Álamo", "02 Brezo", "13 Cañada")
PLACES = [
    (PROVINCES[n % 3], f"{PROVINCES[n % 3][:2]}000000{n:02d} Villa {'ñoáu'[n % 4]}, La")
    for n in range(45)
]
EDGE_CASE_LABELS = (
    *(
        None,
        "",
        " ",
        "01",
        "01 ",
        " 01  Álamo ",
        f"01{NO_BREAK_SPACE}Álamo",
        f"01 A{COMBINING_ACUTE}lamo",
    ),
    *(
        'a;"b"',
        '"',
        "back\\slash\\",
        "two\nlines",
        "dos\r\nlíneas, los",
        "#note",
        "null",
        "\t",
        "😀 x",
        "ｚ",
    ),
    *(
        "0100000000 Villa n, La",
        "0100000003 VILLA U, LA ",
        "100000006 Vila á, La",
        "Villa, el\n",
        '"\0 x',
    ),
)
EDGE_CASE_SEXES = (None, "", "hombres", "Mujeres ", "Total")
EDGE_CASE_TOTALS = (
    *(
        None,
        "",
        " ",
        "0",
        "00",
        " 7 ",
        "7\n",
        "\t7",
        "-7",
        "+7",
        "7.",
        ".5",
        "1e2",
        "1d",
        "NaN",
        "Infinity",
    ),
    *(
        "0x10",
        "1.234",
        "1.234.567",
        "1.234.567.890",
        "12.34",
        "1234.567",
        "10,5",
        "1.234,56",
        "٣",
        "9" * 9,
    ),
    *("9" * 10, "9" * 24, "n/a"),
)
EDGE_CASE_AGES = (
    None,
    "",
    " TOTAL ",
    "5 A 9",
    "9-5",
    "7",
    "64",
    "60+",
    "14-15",
    "1000",
    "5-9\n",
    "oct-14",
    "1 a 2-3",
)


def write_edge_case_data(data_dir: Path, seed: int = 0) -> None:
    """Write all datasets to `data_dir`. Requires an active Spark session."""
    generator = _DataGenerator(seed)
    for name in SCHEMAS:
        rows = list(getattr(generator, name)())
        generator.shuffle(rows)
        write_dataset(data_dir, name, rows)


def write_dataset(data_dir: Path, name: str, rows: list[tuple]) -> None:
    """Write one dataset as Parquet. Rows shorter than the schema are padded with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, data_dir / f"{name}.parquet")


def _with_row_ids(rows):
    """Prepend increasing, non-consecutive row ids that start below zero."""
    return [(7 * index - 100, *row) for index, row in enumerate(rows)]


class _DataGenerator(random.Random):
    def mostly(self, default, edge_cases, rate=0.05):
        return self.choice(edge_cases) if self.random() < rate else default

    def place(self):
        return PLACES[0] if self.random() < 1 / 3 else self.choice(PLACES)

    def figure(self, place, sex, total, rate=0.05):
        province, municipality = (
            self.mostly(label, EDGE_CASE_LABELS, rate) for label in place
        )
        return (
            province,
            municipality,
            self.mostly(sex, EDGE_CASE_SEXES, rate),
            self.mostly(str(total), EDGE_CASE_TOTALS, rate),
        )

    def population_rows(self):
        rows = []
        for year in YEARS:
            for index, place in enumerate(PLACES):
                men = max(
                    0, 40 * index + (index % 5 - 3) * (year - 2015) + self.randint(0, 2)
                )
                rows += [
                    (year, *self.figure(place, sex, n))
                    for sex, n in zip(SEXES, (2 * men, men, men))
                ]
            rows += [
                (
                    year,
                    *self.figure(
                        PLACES[0], self.choice(SEXES), self.randint(0, 3), 0.2
                    ),
                )
                for _ in range(70)
            ]
        return _with_row_ids(
            [*rows, (2014, None, None, None, None), (2025, None, None, None, None)]
        )

    def population_ages(self):
        rows = []
        for year in (2020, 2024, 2025):
            for index, place in enumerate([*PLACES[:8], *PLACES[:1] * 3]):
                men = [
                    self.randint(0 if index % 2 else 1, 9) * (index != 3)
                    for _ in AGE_LABELS
                ]
                women = [self.randint(1, 9) * (index != 3) for _ in AGE_LABELS]
                for sex, counts in zip(
                    SEXES, ([m + w for m, w in zip(men, women)], men, women)
                ):
                    for age, count in zip(
                        ["Total", *AGE_LABELS.values()], [sum(counts), *counts]
                    ):
                        for _ in range(self.mostly(1, (2, 3))):
                            rate = 0.15 if index == 5 else 0.002
                            *labels, sexo, total = self.figure(
                                place, sex, self.mostly(count, (0, 50), 0.02), rate
                            )
                            section = self.mostly(f"{index // 3:06d}", (None, ""), rate)
                            rows.append(
                                (
                                    year,
                                    *labels,
                                    section,
                                    sexo,
                                    self.mostly(age, EDGE_CASE_AGES, 2 * rate),
                                    total,
                                )
                            )
        return _with_row_ids(rows)

    def age_corrections(self):
        rows = []
        for _ in range(200):
            *labels, sex, total = self.figure(
                self.choice(PLACES[:3]), self.choice(SEXES), self.randint(100, 199)
            )
            section = self.mostly("000000", (None, "000009"))
            age = self.choice(("Total", "0-4", "85+"))
            rows.append((self.choice((2024, 2025)), *labels, section, sex, age, total))
        return _with_row_ids(rows)

    def archive_files(self):
        headers = {
            "archivo/poblacion2001.csv": "provincia;municipio;sexo;total",
            "reenvio/poblacion2001.csv": f"{BYTE_ORDER_MARK}Total;SEXO;municipio;provincia;notas",
            "tarde/poblacion2001.csv": "provincia;municipio;sexo;total",
            "archivo/poblacion2002.csv": "provincia;total;municipio;sexo;TOTAL",
            "archivo/poblacion2003.csv": None,
            "archivo/poblacion2004.csv": '"provincia";;municipio;sexo;total;a.b;x;x',
            "archivo/poblacion2005.csv": "provincia; municipio;poblacion;periodo",
            "otros.datos/sin extension 2006": "",
            "archivo/poblacion2007.csv": "provincia;municipio;sexo;total",
        }
        for index, (path, header) in enumerate(headers.items()):
            yield index, path, int(path.removesuffix(".csv")[-4:]), header, datetime(
                2020, 1, 1 + min(index, 1)
            )

    def archive_lines(self):
        fields = (
            "a",
            "b",
            "a",
            "b",
            '"a"',
            '"x;y"',
            "",
            '""',
            " a ",
            "c\\",
            '"c\\"',
            "ñ",
        )
        malformed = (
            "",
            "   ",
            ";",
            "provincia;municipio;sexo;total",
            'a;b;"cut;here',
            'a;b;a;"',
            "a,b,c,d",
            "#a;b;a;b",
        )
        malformed += ("\t", "a\t;b")
        lines = (
            ";".join(self.choices(fields, k=self.mostly(4, (1, 3, 5, 9), 0.3)))
            for _ in range(700)
        )
        return _with_row_ids(
            (self.choice([*range(8), 99]), self.mostly(line, malformed, 0.15))
            for line in lines
        )

    def stored_population(self):
        dates = (date(2019, 4, 2), date(2020, 4, 2), date(2024, 4, 2))
        return [
            (
                *self.figure(self.place(), self.choice(SEXES), 5, 0.1),
                "old",
                self.choice(dates),
            )
            for _ in range(150)
        ]

    def history_records(self):
        malformed = (
            "",
            "  ",
            "null",
            "[]",
            '[{"sexo":"a"},{}]',
            "{}",
            "{} {}",
            "{}]",
            "{'sexo':'a'}",
            '{"SEXO":"a"} ',
        )
        rows = []
        for _ in range(900):
            values = self.figure(
                self.choice(PLACES[:6]), self.choice(SEXES), self.randint(1, 2)
            )
            record = dict(
                zip(
                    ("provincia", "municipio", "sexo", "total", "domain", "periodo"),
                    (*values, "d", [1]),
                )
            )
            payload = {
                name: value
                for name, value in record.items()
                if value is not None or self.random() < 0.5
            }
            payload |= self.mostly(
                {},
                (
                    {"provincia": 12},
                    {"municipio": {"a": 1}},
                    {"sexo": True},
                    {"total": 1},
                ),
            )
            text = json.dumps(payload, ensure_ascii=self.random() < 0.5)
            rows.append(
                (
                    date(2023, self.randint(1, 9), 1),
                    self.mostly(text, (*malformed, text[:-1], text * 2), 0.15),
                )
            )
        return _with_row_ids([*rows, (date(2026, 3, 1), '{"provincia":"01 Álamo"}')])

    def population_revisions(self):
        rows = []
        for _ in range(700):
            revised = datetime(2024, 12, 1) + timedelta(
                days=self.randrange(0, 420, 7), hours=self.choice((0, 2, 23))
            )
            delay = timedelta(
                seconds=self.choice((-1.5, 0, 3599.9, 86400, 86400.000001, 4e6))
            )
            figure = self.figure(self.place(), self.choice(SEXES), self.randint(0, 2))
            timestamps = (
                self.mostly(revised, (None, datetime(2025, 1, 31))),
                revised + delay,
            )
            rows.append(
                (*timestamps, *figure, self.mostly(None, EDGE_CASE_LABELS, 0.3))
            )
        rows_with_ids = _with_row_ids(rows)
        return (
            rows_with_ids + self.choices(rows_with_ids, k=80) + rows_with_ids[:1] * 300
        )

    def provinces(self):
        yield from [(PROVINCES[0], "Norte", True), (PROVINCES[1], None, None)]
        yield from [("", "unknown", True), ("99 X", "Sur", False)]

    def municipalities(self):
        areas = (None, 0.0, -1.0, NAN, INFINITY)
        centres = (
            None,
            (None, 1.0),
            (91.0, 0.0),
            (NAN, 0.0),
            (-90.0, 180.0),
            (0.0, -INFINITY),
            (95.0, None),
        )
        attributes = (
            *(
                None,
                "",
                "{",
                "[]",
                "7",
                "{}",
                "{} x",
                '{"altitud": "7"}',
                '{"altitud": 7.0}',
                '{"Altitud": 7}',
            ),
            *(
                '{"altitud": 2147483648, "postales": []}',
                '{"altitud": -2147483648, "comarca": null}',
            ),
            '{"altitud": [1], "comarca": {"nombre": "a\\"b", "rural": null}, "postales": ["01", "01", null]}',
            ' {"altitud": 7, "comarca": {"nombre": "Valle", "rural": false}, "postales": null} ',
        )
        for index, (province, label) in enumerate(
            [*PLACES[:40], (PROVINCES[0], "x"), (PROVINCES[0], "X ")]
        ):
            centre = self.mostly((-0.1, 3.3), centres, 0.6)
            aliases = self.mostly(
                self.choices(("a", " a", "A", "", " ", None, "b\t"), k=index % 6),
                (None,),
            )
            area = self.mostly(2.5, areas, 0.4)
            coordinates = centre and dict(zip(("lat", "lon"), centre))
            attributes_json = attributes[index % len(attributes)]
            yield label, self.mostly(
                province, (None, "")
            ), area, coordinates, aliases, attributes_json

    def boundary_changes(self):
        labels = [label for _, label in PLACES]
        dates = (None, date(2020, 1, 1), date(2021, 1, 1))
        chain = [f"paso {n}" for n in self.sample(range(70), 70)] + labels[:1]
        edges = [
            *zip(chain, chain[1:]),
            ("😀", "ｚ"),
            ("ｚ", "😀"),
            ("😀 x", "ｚ"),
            ("", labels[1]),
            (" ", " "),
        ]
        rows = [(old, new, "merger", dates[2]) for old, new in edges]
        for _ in range(30):
            old, new = self.choice(labels[5:30]), self.mostly(
                self.choice(labels[5:]), (None,), 0.1
            )
            rows.append(
                (
                    old,
                    new,
                    self.choice(("rename", "merger", "split", None)),
                    self.choice(dates),
                )
            )
        return _with_row_ids(rows)
