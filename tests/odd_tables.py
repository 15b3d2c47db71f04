"""Generate a small dataset with far more edge cases than real data.

All data is synthetic, including the corrupted codes and lines.
"""

import json
import random
from datetime import timedelta

from tallyhouse.questionnaire import HOUSEHOLD
from tallyhouse.sources import tables
from tests.support import utc_datetime, write_rows

PATHS = [
    "in/ano=2020/mes=11/a.csv",
    "in/ano=2020/mes=12/a.csv",
    "in/ano=2020/mes=12/b c/d.csv",
    "in/ano=2021/mes=01/a.csv",
    "in/ano=2021/mes=1/a.csv",
    "in/ano=2021/mes=03/a.csv",
]
EDGE_CASE_PATHS = [
    "in/ano=2020/mes=13/a.csv",
    "in/ano=2020/mes=123/a.csv",
    "in/ano=0000/mes=0/a.csv",
    "in/plano=2019/ano=2020/mes=11/a.csv",
    "in/ano=x/ano=2021/mes=/mes=1/_a/b.csv",
    "in/mes=3_ano=2021.csv",
]
NO_PERIOD_PATHS = [
    "in/ano=20/mes=11/a.csv",
    "in/ano=2021/a.csv",
    "in/ANO=2021/MES=02/a.csv",
    "a.csv",
]
EDGE_CASE_CODES = [
    None,
    "",
    " ",
    "01",
    "1.0",
    " 1",
    "2 ",
    "\t1",
    "1\n",
    "0",
    "4",
    "8",
    "１",
    "sim",
    " NÃO ",
    "Nao",
    "sp",
    "035",
    "26.00",
    "rural",
    'a"b',
    "1,2",
    "\\",
    "\r",
    "2" * 300,
]
EDGE_CASE_AGES = [
    "-1",
    "+5",
    ".5",
    "-.",
    ".",
    "-0.5",
    "59.",
    "034",
    " 34 ",
    "\t60\n",
    "\v7",
    "34.7",
    "1e2",
    "24,5",
    "1.2.3",
    "２５",
    " 34",
    "\x0134",
    "+",
    "2147483647",
    "2147483648",
    "-2147483648",
    "0" * 30 + "15",
]
EDGE_CASE_WEIGHTS = [
    None,
    "",
    "0",
    "0.0",
    "-5",
    "1e3",
    "12,5",
    " 7",
    "7\n",
    "5.",
    "1234567890",
    "NaN",
]
EDGE_CASE_LABELS = [
    None,
    None,
    "",
    "1",
    "SIM",
    "Sim ",
    "Não",
    "x" * 41,
    "😷" * 10,
    "😷" * 16,
    "o'",
]
EDGE_CASE_STATES = [None, "", "sp", "S", "S ", " ", "035", "a/b", "%2F", "'"]
HEADERS = HOUSEHOLD.headers


def write_edge_case_tables(data_dir, seed=0):
    rng = random.Random(seed)
    raw_rows = _make_raw_rows(rng)
    curated_rows = _make_curated_rows(rng)
    deliveries, lines = _make_deliveries_and_lines(rng)
    rows_by_table = {
        tables.RAW: raw_rows,
        tables.REVISIONS: _make_revision_rows(rng, raw_rows),
        tables.DELIVERIES: deliveries,
        tables.LINES: lines,
        tables.CURATED: curated_rows,
        tables.SERVING: _make_serving_rows(rng, curated_rows),
        tables.COLUMN_MAP: _make_column_map_rows(),
        tables.CODEBOOKS: _make_codebook_rows(),
        tables.POPULATION: _make_population_rows(rng),
    }
    for name, rows in rows_by_table.items():
        write_rows(
            tables.table_path(str(data_dir), name), name, rng.sample(rows, len(rows))
        )
    return str(data_dir)


def _sample_with_edge_cases(rng, typical_values, edge_cases, edge_case_rate=0.04):
    return (
        rng.choice(edge_cases)
        if rng.random() < edge_case_rate
        else rng.choice(typical_values)
    )


def _random_codes(rng):
    codes = {
        source: _sample_with_edge_cases(rng, "1112222239", EDGE_CASE_CODES)
        for source in HOUSEHOLD.sources
    }
    return codes | {
        "uf": _sample_with_edge_cases(rng, ["26", "35", "35"], EDGE_CASE_CODES, 0.1),
        "v1022": _sample_with_edge_cases(rng, "12", EDGE_CASE_CODES),
        "a003": _sample_with_edge_cases(rng, "12", EDGE_CASE_CODES),
        "a005": _sample_with_edge_cases(rng, "1234567", EDGE_CASE_CODES, 0.1),
        "a002": _sample_with_edge_cases(
            rng,
            ["0", "14", "15", "24", "25", "39", "40", "59", "60"],
            EDGE_CASE_AGES,
            0.3,
        ),
    }


def _random_path(rng):
    return _sample_with_edge_cases(rng, PATHS, EDGE_CASE_PATHS + NO_PERIOD_PATHS, 0.15)


def _random_timestamp(rng):
    offset = timedelta(days=rng.choice([0, 1, 2, 33]), hours=rng.choice([0, 1, 23]))
    return utc_datetime(2020, 12, 30) + offset


def _make_raw_rows(rng):
    rows = []
    for _ in range(400):
        person_id = _sample_with_edge_cases(rng, range(90), [None, 7, 7, 7], 0.35)
        rows.append(
            {
                **_random_codes(rng),
                "source_path": _random_path(rng),
                "person_id": person_id,
                "household_id": _sample_with_edge_cases(
                    rng, [(person_id or 0) // 4], [None, 1], 0.3
                ),
                "psu_id": _sample_with_edge_cases(rng, range(6), [None]),
                "weight_text": _sample_with_edge_cases(
                    rng, ["1", "250.5", "0.000000001", "031.25"], EDGE_CASE_WEIGHTS, 0.2
                ),
                "c007": _sample_with_edge_cases(
                    rng, [str(code) for code in range(120)], EDGE_CASE_CODES, 0.2
                ),
                "remarks": rng.choice(
                    [None, None, "", 'say "a,b"\nand\\', "x" * 20_000]
                ),
            }
        )
    rows += [
        row | {"source_path": _random_path(rng)} for row in rng.choices(rows, k=40)
    ]
    rows += rng.choices(rows, k=30)
    landed_rows = [
        row | {"row_id": i - 5, "landed_at": _random_timestamp(rng)}
        for i, row in enumerate(rows)
    ]
    return [
        *landed_rows,
        rows[0]
        | {"row_id": 2**62, "landed_at": utc_datetime(1969, 12, 31, 23, 59, 59)},
    ]


def _make_revision_rows(rng, raw_rows):
    existing_ids = [row["row_id"] for row in raw_rows]
    rare_path_ids = [
        row["row_id"] for row in raw_rows if row["source_path"] == EDGE_CASE_PATHS[0]
    ]
    row_ids = rare_path_ids + [
        _sample_with_edge_cases(rng, existing_ids, [None, 3, 3, 3, 9000, 9001], 0.5)
        for _ in range(90)
    ]
    duplicate_answers = _random_codes(rng) | {"source_path": PATHS[0]}
    rows = [
        {**_random_codes(rng), "source_path": _random_path(rng), "row_id": row_id}
        for row_id in row_ids
    ] + [duplicate_answers | {"row_id": 9002}] * 2
    rows = [
        row
        | {
            "revision_id": i,
            "revised_at": _sample_with_edge_cases(
                rng, [_random_timestamp(rng)], [None], 0.3
            ),
            "received_at": _random_timestamp(rng),
        }
        for i, row in enumerate(rows)
    ]
    return rows + rng.choices(rows, k=25)


def _make_curated_rows(rng):
    periods = [(2020, 6), (2020, 11), (2020, 12), (2020, 12), (2021, 1), (2021, 1)]
    rows = []
    for _ in range(450):
        year, month = _sample_with_edge_cases(
            rng, periods, [(2020, 13), (0, 0), (-1, 12), (0, 1)]
        )
        labels = {
            field.target: _sample_with_edge_cases(
                rng, field.rule.labels[:2] * 3 + field.rule.labels, EDGE_CASE_LABELS
            )
            for field in HOUSEHOLD.fields
        }
        state = _sample_with_edge_cases(
            rng, ["PE", "SP", "SP"], EDGE_CASE_STATES, 0.3 if month == 1 else 0
        )
        rows.append(labels | {"ano": year, "mes": month, "uf_sigla": state})
    return rows + rng.choices(rows, k=60) + [{"ano": 2020, "mes": 6}] * 3


def _make_serving_rows(rng, curated_rows):
    def filter_by_month(month):
        return [row for row in curated_rows if row["mes"] == month]

    stale_rows = [
        row | {"febre": "Ignorado"} if row["uf_sigla"] in ("PE", "S", "") else row
        for row in filter_by_month(1)
    ]
    orphan_rows = [
        row | rng.choice([{"ano": None}, {"mes": None}, {"mes": 2}])
        for row in curated_rows[:9]
    ]
    return (
        filter_by_month(6) + filter_by_month(11) * 2 + stale_rows + orphan_rows + [{}]
    )


def _make_deliveries_and_lines(rng):
    ordered_positions = {
        name: position for position, name in enumerate(HEADERS, start=1)
    }
    shuffled_headers = ["Ano", *rng.sample(HEADERS, len(HEADERS)), "NOTE"]
    malformed_headers = ["uf", "A003 ", "A005", "A005", "", *HEADERS[4:-1]]
    partial_positions = {"UF": "01", "A002": "5", "A003": 2, "V1022": 2, "uf": "x"}
    invalid_positions = {"UF": 0, "A002": 2.0, "A003": True, "A005": None, "B002": "x"}
    delivery_specs = [
        (None, None, None, None, [HEADERS, shuffled_headers, HEADERS]),
        (";", " TRUE ", "True", "{", [shuffled_headers, HEADERS]),
        ("\t", "", "yes", None, [malformed_headers, ["A", "B"], HEADERS]),
        (",", "true", " true", None, [HEADERS, malformed_headers]),
        ("||", "true", None, json.dumps({"UF": 99}), [shuffled_headers]),
        (".", "no", "true", json.dumps(ordered_positions), [HEADERS, HEADERS]),
        ("\\", "0", "", json.dumps(partial_positions), [HEADERS]),
        ("|", "false", "true", json.dumps({"UF": 1}), [HEADERS]),
        (",", "false", None, json.dumps(invalid_positions), [HEADERS]),
        (
            ",",
            " ",
            None,
            json.dumps({"UF": 1, "B005": 20, "B006": 10**30, "B002": -1}),
            [HEADERS],
        ),
        (",", "false", None, "[1, 2]", [HEADERS]),
        (",", "false", None, '{"UF": 1} and more', [HEADERS]),
        (",", "false", None, json.dumps({"UF": 1}), []),
        (",", "true", "true", None, []),
        ("", "true", None, None, [HEADERS]),
    ]
    deliveries = []
    files = {(999, PATHS[0]): ["UF", "26"], (0, "blank.csv"): [" ", ""]}
    for delivery_id, (sep, header, strict, positions, layouts) in enumerate(
        delivery_specs
    ):
        values = delivery_id, _random_timestamp(rng), sep, header, strict, positions
        deliveries.append(dict(zip(tables.SCHEMAS[tables.DELIVERIES].names, values)))
        has_header = (header or "true").strip().lower() == "true"
        for path, layout in zip(
            rng.sample(PATHS + EDGE_CASE_PATHS[:1], len(layouts)), layouts
        ):
            files[delivery_id, path] = _file(rng, sep or ",", layout, has_header)
    files[0, "only_a_header.csv"] = [",".join(HEADERS)]
    files[len(delivery_specs) - 1, NO_PERIOD_PATHS[0]] = _file(rng, ",", HEADERS, True)
    lines = [
        {
            "delivery_id": delivery_id,
            "source_path": path,
            "line_no": 3 * i - 4,
            "line_text": text,
        }
        for (delivery_id, path), texts in files.items()
        for i, text in enumerate(texts)
    ]
    return deliveries, [line | {"line_id": i} for i, line in enumerate(lines)]


def _file(rng, sep, layout, has_header):
    def format_line(values):
        unquoted = [(value or "").replace('"', "") for value in values]
        return sep.join(
            f'"{v}"' if sep in v or rng.random() < 0.05 else v for v in unquoted
        )

    def make_data_line():
        codes = _random_codes(rng)
        codes["ano"] = {"1": "2020", "2": " 2021"}.get(codes["a003"], f"a{sep}b")
        values = [codes.get(name.lower(), f"a{sep}b") for name in layout]
        return format_line(
            _sample_with_edge_cases(
                rng, [values], [values[:3], values[:-1], [*values, ""]], 0.2
            )
        )

    header_lines = [format_line(layout)] if has_header else []
    body = [
        _sample_with_edge_cases(
            rng, [make_data_line()], ["", " \t", sep, *header_lines], 0.15
        )
        for _ in range(14)
    ]
    return [""] * rng.randrange(2) + header_lines + body + body[-1:]


def _make_column_map_rows():
    entries = [
        ("uf_sigla", "uf", "state"),
        ("regiao", "uf", "region"),
        ("febre", "b0011", "reply"),
        ("tosse", "B0012", "reply"),
        ("fadiga", "b0019", "Reply"),
        ("sexo", None, "reply"),
        ("internacao", "b005", None),
        ("ocupacao", "c007", "job"),
        ("escolaridade", "a005", "job"),
        ("plano_saude", "psu_id", "reply"),
        ("extra", "remarks", "reply"),
    ]
    return [
        dict(zip(tables.SCHEMAS[tables.COLUMN_MAP].names, entry)) for entry in entries
    ]


def _make_codebook_rows():
    entries = [
        ("state", "26", "Pernambuco"),
        ("state", "26", "Pernambuco"),
        ("state", "35", None),
        ("region", "26", "a"),
        ("region", "26", "b"),
        ("reply", "1", "it's ${yes} \\n"),
        ("reply", "2", "no"),
        ("reply", "2", "No"),
        ("reply", "", "empty"),
        ("reply", "3", ""),
        ("reply", "\\", "slash"),
        ("reply", None, "none"),
        (None, "1", "lost"),
        ("job", "5", "other"),
        *[("job", str(code), f"job {code}") for code in range(100)],
    ]
    return [
        dict(zip(tables.SCHEMAS[tables.CODEBOOKS].names, entry)) for entry in entries
    ]


def _make_population_rows(rng):
    return [
        {
            "uf_sigla": state,
            "situacao_domicilio": area,
            "sexo": sex,
            "faixa_idade": age_band,
            "persons": (
                0
                if age_band == "60+"
                else _sample_with_edge_cases(rng, range(1, 10**6), [0, -5], 0.1)
            ),
        }
        for state in ("PE", "SP", "AC")
        for area in ("Urbano", "Rural")
        for sex in ("Masculino", "Feminino")
        for age_band in HOUSEHOLD.field("faixa_idade").rule.labels
    ]
