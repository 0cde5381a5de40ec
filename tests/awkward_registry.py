"""Generate a small test registry in which nearly every value is an edge case.

All rows are synthetic, and much of the text is deliberately malformed. Values are sampled from
short lists, so ties, zero totals and duplicate keys are common.
"""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wellbook.plans.registry import SOURCE_SCHEMAS
from wellbook.settings import DEFAULT_SETTINGS

NBSP = chr(0xA0)
WIDE_SPACE = chr(0x3000)
BOM = chr(0xFEFF)
ACUTE = chr(0x301)
ASTRAL_LETTER = chr(0x20000)
LATE_BMP_LETTER = chr(0xFF21)
ARABIC_TWO = chr(0x662)

COMPANY_RULES = [
    (7, "Alfa", "ALFA"),
    (-2, "Beta Energía", "BETA S.A"),
    (30, "Alfa", "ALFA SUR"),
    (9, "K&Z", "K&Z "),
    (11, "O'Hara \\ Hnos", "O'HARA"),
    (12, "Nadie", "(.*)"),
]
COMPANIES = [
    *["ALFA S.A.", " alfa s.a. ", "Beta S.A.", "BETA SA", "ALFA SUR - BETA S.A."] * 3,
    *[
        "K&Z",
        "k&z norte",
        "o'hara",
        f"{NBSP}gamma{NBSP}oil\t",
        "GAMMA OIL",
        "GAMA OIL",
        "GAMA OI",
    ],
    *[
        "straße uno",
        "ñandú-sur s.a.",
        f"NANDU{ACUTE}-SUR",
        'DOS "X", S.A.',
        "...",
        "#1 OIL",
    ],
    *[
        f"{ASTRAL_LETTER}MINERA",
        f"{LATE_BMP_LETTER}MINERA",
        None,
        "",
        "  ",
        "none",
        "nan ",
    ],
]
BASINS = ["Talmarina"] * 12 + [f"{WIDE_SPACE}cuenca talmarina", "Orzana", None, ""]
FORMATIONS = ["pizarra honda"] * 9 + [
    "PIZARRA  HONDA",
    "tosca",
    None,
    "",
    " none",
    "Nan",
]
RESOURCES = ["No Convencional"] * 5 + ["convencional", None, ""]
FIELDS = ["Loma A"] * 4 + [
    " loma a",
    "Loma\nB",
    ASTRAL_LETTER,
    LATE_BMP_LETTER,
    None,
    "",
    "NA",
]
VOLUMES = [0.0] * 4 + [
    10.0,
    10.0,
    15.0,
    40.0,
    60.0,
    0.125,
    0.25,
    250.0,
    4096.0,
    -10.0,
    -0.0,
]
BAD_VOLUMES = [None, float("nan"), float("inf"), float("-inf")]
VOLUME_TEXTS = [
    *["0", "10", "10.0", "40", "-10", "+15", ".5", "7.", "1.25E+02", f"{NBSP}60\t"] * 2,
    *[
        None,
        "",
        " ",
        "1,5",
        "30d",
        "1f",
        "0x1p3",
        "NaN",
        "Infinity",
        "1e999",
        "1e",
        ".",
        "1_0",
    ],
    *[ARABIC_TWO, "-", "1 0"],
]
BAD_PERIODS = [
    *[
        None,
        "",
        "abril",
        "202413",
        "202400",
        "2024-1",
        "24-01",
        "2024123",
        "099912",
        "0000-01",
    ],
    *[
        "2024-02-30",
        "2024/02-01",
        "2024/02/01 08:00:00",
        "2024-02-01 24:00:00",
        "2024-02-01T08",
    ],
    *["2024-02-01 08:00:60", f"{ARABIC_TWO}02401", "+2024-01", "2023-02-29"],
]
RARE_PERIODS = [
    "100001",
    "1582-10-10",
    "9999-12-31",
    "2026-06-30",
    "2026/07/01",
    "2024-02-29",
]
NOTES = [None] * 6 + [
    *[
        "",
        " ",
        " padded ",
        'a "b", c; d',
        "line\nbreak",
        "cr\rlf\r\nend\r",
        "back\\slash\\",
    ],
    *[
        '\\"',
        '"',
        '""',
        "#hash",
        "NA",
        "null",
        f"{BOM}mark",
        "\n",
        "x" * 9000 + "\n\n" + "y",
    ],
]
CSV_HEADERS = [
    f"{BOM}idpozo,sigla,empresa,cuenca,formacion,tipo_recurso,yacimiento,anio,mes,prod_pet,"
    "prod_gas,prod_agua,nota",
    f" ID_POZO ;Operadora{NBSP};Cuenca;TipoRecurso;Campo;Periodo;Petroleo;Gas;Agua;nota, b, c",
    '"AÑO";"MES";"IDPOZO";"EMPRESA";"FORMACIÓN";"YAC";"GAS";"PET_M3";"no""ta.`x`"',
    "pozoid,periodo,fecha,anio,mes,petroleo,petroleo,gas,boe,,row_ord,provincia",
    "idpozo;periodo;cuenca",
    "empresa,cuenca,prod_pet,prod_gas",
]


def write_edge_case_registry(output_dir: Path, seed: int = 1) -> None:
    """Write all registry tables to ``output_dir``."""
    generator = _RegistryGenerator(random.Random(seed))
    files, records = generator.csv_delivery()
    tables = {
        "prod_history": generator.numbered(generator.history()),
        "prod_2024": generator.annual("prod_2024", 250),
        "prod_2025": generator.annual("prod_2025", 250),
        "prod_2026": generator.annual("prod_2026", 200),
        "prod_2026_reissue": generator.annual("prod_2026_reissue", 220),
        "csv_files": files,
        "csv_records": records,
        "company_rules": COMPANY_RULES,
        "column_spellings": [
            (index, *pair) for index, pair in enumerate(DEFAULT_SETTINGS.spellings)
        ][::-1],
    }
    for name, rows in tables.items():
        write_table(output_dir, name, rows)


def write_table(output_dir: Path, name: str, rows) -> None:
    """Write row tuples to Parquet using the schema of the named registry table."""
    arrow_types = {
        "bigint": pa.int64(),
        "int": pa.int32(),
        "double": pa.float64(),
        "string": pa.string(),
        "boolean": pa.bool_(),
        "timestamp_ltz": pa.timestamp("us", "UTC"),
    }
    schema = pa.schema(
        [(column, arrow_types[dtype]) for column, dtype in _columns(name)]
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
    )


def _columns(table: str) -> list[list[str]]:
    return [column.split() for column in SOURCE_SCHEMAS[table].split(", ")]


class _RegistryGenerator:
    def __init__(self, rng: random.Random) -> None:
        self.rng = rng
        self.pick = rng.choice
        self.canonical = {variant: name for name, variant in DEFAULT_SETTINGS.spellings}

    def rarely(self, edge_cases: list, default, probability: float = 0.06):
        return self.pick(edge_cases) if self.rng.random() < probability else default

    def numbered(self, rows: list[tuple]) -> list[tuple]:
        """Prepend a unique random ordinal to each row, independent of its physical position."""
        ordinals = self.rng.sample(range(-len(rows), 3 * len(rows)), len(rows))
        return [(ordinal, *row) for ordinal, row in zip(ordinals, rows, strict=True)]

    def history(self) -> list[tuple]:
        rows = []
        for well_id in range(-3, 45):
            start_month = self.pick([2021, 2022, 2023]) * 12 + self.pick([0, 1, 11])
            company = self.pick(COMPANIES)
            field = self.pick(FIELDS)
            volumes = [self.pick(VOLUMES) for _ in range(3)]
            for month_index in range(
                start_month, start_month + self.pick([1, 14, 30, 40, 40])
            ):
                company = self.rarely(COMPANIES, company, 0.15)
                volumes = [self.rarely(VOLUMES, volume, 0.4) for volume in volumes]
                if self.rng.random() < 0.9 and month_index != 2023 * 12 + 6:
                    for _ in range(self.pick([1, 1, 1, 2])):
                        rows.append(
                            self.filing(well_id, month_index, company, field, volumes)
                        )
        hot_key = (7, 2024 * 12, "ALFA S.A.", "Loma A", [10.0, 40.0, 15.0])
        return rows + [self.filing(*hot_key) for _ in range(len(rows) // 2)]

    def filing(self, well_id: int, month_index: int, company, field, volumes) -> tuple:
        due_at = datetime(
            (month_index + 2) // 12, (month_index + 2) % 12 + 1, 1, tzinfo=UTC
        )
        entered_at = due_at + timedelta(
            minutes=self.pick([-90_000, -60, -30, 0, 0, 29, 30, 90, 120, 500_000]),
            microseconds=self.pick([0, 0, 0, -1, 1]),
        )
        chained_label = (
            f"p-{well_id + self.pick([0, 1])}" if well_id < 25 else f" Q-{well_id}\t"
        )
        return (
            self.rarely([None], well_id, 0.02),
            self.rarely(
                [None, "", "S/D", "sin sigla"], chained_label if well_id < 42 else None
            ),
            company,
            self.pick(BASINS),
            self.pick(["Valdelún", "valdelún", "Río", None]),
            self.rarely(FIELDS, field),
            self.pick(FORMATIONS),
            self.pick(RESOURCES),
            self.rarely(
                [None, 24, -2024, 999, 1899, 2027, 9999, 2**31 - 1],
                month_index // 12,
                0.02,
            ),
            self.rarely([None, 0, 13, 123, -1], month_index % 12 + 1, 0.02),
            *[self.rarely(BAD_VOLUMES + VOLUMES, volume) for volume in volumes],
            self.pick([None, 2500.0, 3000.1 / 3, 1e21]),
            self.rarely(
                [None, datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=UTC)], entered_at
            ),
            self.pick(NOTES),
        )

    def cell(self, column_name: str):
        """Generate a raw string value for the given column."""
        year = self.pick([2024, 2024, 2026])
        month = self.pick([1, 2, 3])
        periods = [
            f"{year}{month:02d}",
            f" {year}-{month:02d}{NBSP}",
            f"{year}/{month:02d}/01",
        ]
        periods += [f"{year}-{month:02d}-28", f"{year}-{month:02d}-01 23:59:59"]
        well_id = self.rng.randrange(20)
        edge_case_ids = [
            f" {well_id}",
            f"0{well_id}",
            f"P-{well_id}",
            f"q-{well_id + 30}",
            "",
            None,
        ]
        choices = {
            "pozo_id": [str(well_id)] * 6 + edge_case_ids,
            "periodo": [
                self.rarely(BAD_PERIODS + RARE_PERIODS, self.pick(periods), 0.25)
            ],
            "anio": [str(year)] * 9 + [f" {year} ", f"{year}.0", "24", "9" * 30, None],
            "mes_num": [str(month)] * 9 + [f"0{month}", "+1", "13", "123", None],
            "empresa": COMPANIES,
            "cuenca": BASINS,
            "formacion": FORMATIONS,
            "tipo_recurso": RESOURCES,
            "yacimiento": FIELDS,
            "provincia": ["Río", None],
            **dict.fromkeys(("petroleo_m3", "gas_mm3", "agua_m3"), VOLUME_TEXTS),
        }
        return self.pick(choices.get(self.canonical.get(column_name), NOTES))

    def annual(self, table: str, num_rows: int) -> list[tuple]:
        def generate_value(column: str, dtype: str):
            if dtype == "bigint":
                return self.rarely([None], self.rng.randrange(20))
            return self.cell(column)

        columns = _columns(table)[1:]
        return self.numbered(
            [
                tuple(generate_value(*column) for column in columns)
                for _ in range(num_rows)
            ]
        )

    def record(self, header: str) -> str:
        delimiter = ";" if ";" in header else ","
        column_names = [
            name.strip(f' "{NBSP}{BOM}').lower() for name in header.split(delimiter)
        ]
        cells = []
        for name in column_names[: self.rarely([1, 3], len(column_names))]:
            text = self.rarely(
                ["NA", "#N/A N/A", "-nan", " NA"], self.cell(name) or "", 0.03
            )
            must_quote = any(char in text for char in ',;"\r\n')
            quoted = '"' + text.replace('"', '""') + '"'
            cells.append(quoted if must_quote else self.rarely([quoted], text))
        return self.rarely(["", f" {NBSP}", delimiter], delimiter.join(cells), 0.04)

    def csv_delivery(self) -> tuple[list[tuple], list[tuple]]:
        files = [
            (3 * index - 4, f"año [{index}] *%.csv", header, True)
            for index, header in enumerate(CSV_HEADERS)
        ]
        default_header = CSV_HEADERS[0]
        files += [
            (-9, "_cut off.csv", default_header, False),
            (-8, "one cell too many", default_header, True),
            (2**40, ".no header.csv", None, True),
            (50, "empty header.csv", "", True),
        ]
        records = [
            (file[0], self.record(file[2] or default_header))
            for file in files
            for _ in range(90)
        ]
        files += [
            (51, "no records.csv", default_header, True),
            (52, "blank records.csv", default_header, True),
        ]
        records += [(-8, "," * 13), (52, " "), (52, ""), (99, "1,unlisted")]
        return files, self.numbered(records)
