"""Synthetic raw tables for edge case tests, far dirtier than any real input.

Values are sampled from small pools to produce duplicate keys, ties and combinations of edge cases.
"""

import json
import random
from datetime import date

PORTS = [
    "AAA",
    "AAA",
    "AAA",
    "BBB",
    "CCC",
    "DDD",
    "E1E",
    "aaa",
    " AAA",
    "ZZZ",
    " ",
    None,
]
STATES = ["NO", "NO", "SO", "EA", "WE", "MI", "99", "no", "NO ", None]
CITIES = [
    "Élan",
    "ÉLAN",
    "élan ",
    "O'Brook",
    'Two "Towns"',
    "Port, Old; New",
    "#1",
    "a\\",
    None,
]
NAMES = [
    "North",
    "South, Lower",
    "L'Éast",
    "WEST ",
    " Mid|dle=",
    "'Quoted'",
    "😀",
    "Ａ",
    None,
]
AIRLINES = ["XA", "XA", "XB", "xa", "XC*", " ", "0", None]
INTEGERS = [
    "7",
    " 7 ",
    "+12",
    "-3",
    "0",
    "007",
    "900",
    "2147483647",
    "2147483648",
    "7.0",
    None,
]
INTEGERS += ["1e2", "12[e]", "\t7", "٧", "45", "310", "77"]
NUMBERS = [
    "0.25",
    "-0.25",
    " 12.5 ",
    "+3",
    "31.75",
    "8",
    "-11.5",
    "1e3",
    "NaN",
    "1,5",
    "--",
    None,
]
DATES = [
    "2015-01-01",
    " 2015-04-01 ",
    "2014-07-01",
    "1750-10-01",
    "2012-02-29",
    "2015-12-31",
]
DATES += ["2013-02-29", "2015-4-1", "2015", "2015-04-01T00", "0000-04-01", None]
COORDINATES = [
    "40, -100",
    "40.3,-100",
    " 40.6 , -100.0 ",
    "41.04, -100",
    "41.5, -100",
    "90, 0",
]
COORDINATES += [
    "89.9, 170",
    "10, 179.9",
    "10, -179.9",
    "-45, 20",
    "91, 0",
    "40",
    "x, y",
    None,
]


def generate_edge_case_tables(seed: int, num_records: int = 900) -> dict[str, list]:
    """Generate all raw tables as lists of rows, keyed by table name."""
    rng = random.Random(seed)

    def generate_table(num_rows: int, *pools: list) -> list[tuple]:
        rows = [tuple(rng.choice(pool) for pool in pools) for _ in range(num_rows)]
        return rows + rng.sample(rows, num_rows // 8) + [(None,) * len(pools)]

    upper_names = [name and name.strip().upper() for name in NAMES]
    regions = ["US-NO", "US-so", "US-EA-X", "US-", "US", None]
    countries = ["United States"] * 5 + ["united states", "United States ", None]
    latitudes = ["40.00N", "40.0N", "41N", "89.5N", "44S", "10N", "95N", "-4N", None]
    longitudes = ["99W", "101W", "100.00W", "180E", "20.5E", "181E", "20", None]
    return {
        "arrival_records": _generate_records(rng, num_records),
        "airline_codes": generate_table(
            16, AIRLINES, NAMES, NAMES, CITIES, [*NAMES, "two\nlines"]
        ),
        "airport_codes": generate_table(
            60,
            NAMES,
            NAMES,
            CITIES,
            INTEGERS,
            ["US"] * 5 + ["us", None],
            regions,
            CITIES,
            [*PORTS[2:4], *PORTS[7:], *(f"A{i:02d}" for i in range(25))],
            COORDINATES,
        ),
        "country_codes": generate_table(24, INTEGERS, NAMES),
        "state_codes": generate_table(
            16, STATES, [*upper_names[:6] * 2, "NORHT", "north", "X", " ", None]
        ),
        "state_gdp": generate_table(
            16,
            INTEGERS,
            [*NAMES, " Northe ", "Far Far Away"],
            INTEGERS,
            NUMBERS,
            INTEGERS,
            ["Coast", "Coast [a]", "coast", "[b]", None],
        ),
        "city_codes": generate_table(24, PORTS, CITIES, STATES),
        "city_temperatures": generate_table(
            300, DATES, NUMBERS, NUMBERS, CITIES, countries, latitudes, longitudes
        ),
        "city_demographics": generate_table(
            80, CITIES, NAMES, *[NUMBERS] * 5, STATES, ["Group A", "Group B"], NUMBERS
        ),
        "label_lines": _generate_label_lines(rng),
        "delivered_lines": _generate_delivered_lines(rng),
    }


def _generate_records(rng: random.Random, num_records: int) -> list[dict]:
    months = [date(2016, 1, 1), date(2016, 2, 1), date(2016, 7, 1), date(2017, 1, 1)]
    months += [date(2017, 12, 1)]
    offsets = [20454 + 7 * week for week in range(7)] * 2 + [
        20453.9,
        20455,
        20790,
        20820,
        21001,
    ]
    offsets += [
        21100,
        21160,
        21184,
        21185,
        57000,
        0,
        -0.5,
        -1.5,
        3e6,
        -8e5,
        1e300,
        None,
    ]
    pools = {
        "admnum": [None] * 20 + [11e9] * 40 + [11e9 + i for i in range(num_records)],
        "arrdate": offsets,
        "depdate": offsets + [None] * 5,
        "i94yr": [2016, 2016, 2016, 2017, 2016.5, -1, 1e12, None],
        "i94mon": [1, 1, 2, 4, 7, 10, 12, 0, 13, 3.5, None],
        "dtadfile": [
            "20160105",
            "20171229",
            "20171230",
            "20171231",
            "201712291",
            "x",
            None,
        ],
        "i94res": [7, 7, 7, 12, -3, 0, 7.5, 45, 310, 77, 555, None],
        "i94cit": [7, None],
        "i94port": PORTS,
        "i94addr": [*STATES, "XX"],
        "i94mode": [1, 1, 1, 2, 3, 9, 1.5, None],
        "i94visa": [1, 2, 2, 3, 3.5, 0, None],
        "visatype": ["B1", "B2", "b2", None],
        "visapost": ["POS", " ", None],
        "i94bir": [0, 17, 17.5, 18, 40, 64, 65, 120, 120.5, -1, None],
        "gender": ["F", "M", "f", "X", None],
        "airline": AIRLINES,
        "fltno": ["42", "00042", " 042 ", "000", " ", "0a1", "0 7", None],
        "occup": [None] * 8 + ["é" * 3000],
    }
    rows = [
        {"file_month": months[i % len(months)], "cicid": i // len(months)}
        | {name: rng.choice(pool) for name, pool in pools.items()}
        for i in range(num_records)
    ]
    rows += rng.choices(rows, k=num_records // 10) + [rows[2]] * 30
    rng.shuffle(rows)
    return rows


def _generate_label_lines(rng: random.Random) -> list[tuple]:
    texts = [
        "1 = 'BEFORE ANY HEADING'",
        "/* I94CIT & I94RES = origins */",
        "  value origin_codes",
        "   7 =  'North'",
        "\t'12'\t=\t' L'Éast ' ;",
        " 12 = 'Later = Wins'",
        "  tbd = 'PENDING'",
        " 555 = ''",
        " 556 = '",
        " 2147483648 = 'TOO LARGE'",
        "=",
        "/* I94PORT",
        "   'AAA'\t=\t'ÉLAN, NO (BPS)   '",
        "   'BBB '='O'BROOK, SO #ARPT'",
        "   'BBB '='O'BROOK, SO #ARPT'",
        "   'FOR'='SAN JUAN, EL DORADO';",
        "   'COM'='PACIFIC, HWY. STATION, WE'",
        "   'QUO'='HOMER, AK'   '",
        "   'EMP'='NOWHERE, '",
        "   'NON'=''",
        "   'X01'='No PORT Code (X01)'",
        "   'X02'='NOT REPORTED/UNKNOWN'",
        "   'X03'='UN AVAILABLE, NO'",
        "   'X04'='Not Reported, NO'",
        "   'CCC'='Merged into (OLD) 01/17'",
        "   'CCC '='Merged into (M1) 02/17'",
        *(f"   'M{step}'='Merged into (M{step + 1}) 03/17'" for step in range(1, 9)),
        "   'M9'='Merged into (AAA) 03/17'",
        "   'DDD'='Merged into (L1) 04/17'",
        "   'L1'='Merged into (L2) 04/17'",
        "   'L2'='Merged into (L1) 04/17'",
        "   'E1E'='Merged into (E1E) 05/17'",
        "   'ZZZ'='merged into (AAA) 06/17'",
        " /* I94ADDR is no heading when it is indented",
        "   'IND'='INDENT, NO'",
        "/* i94addr",
        "   'XX'='WRONG CASE'",
        "/* I94ADDR */",
        "\t'NO'='NORTH '",
        "\t99='All Other (code=99)' ;",
        "",
    ]
    lines = [(40_000 * position + 1, text) for position, text in enumerate(texts)]
    rng.shuffle(lines)
    return lines


def _generate_delivered_lines(rng: random.Random) -> list[tuple]:
    def generate_line(separator: str, quote: str, *pools: list) -> str:
        fields = []
        for pool in [*pools, NAMES][: len(pools) + rng.choice([0] * 6 + [-1, 1])]:
            text = (rng.choice(pool) or "").replace(quote, "")
            is_quoted = separator in text or rng.random() < 0.3
            fields.append(
                f"{quote}{text}{quote}{rng.choice(['', '  '])}" if is_quoted else text
            )
        return separator.join(fields)

    layouts = {
        "temperatures": (
            ",",
            '"',
            DATES,
            NUMBERS,
            NUMBERS,
            CITIES,
            NAMES,
            NAMES,
            NAMES,
        ),
        "demographics": (";", '"', CITIES, *[NUMBERS] * 6, STATES, NAMES, NUMBERS),
        "countries": ("|", "'", INTEGERS, NAMES),
        "states": ("=", "'", STATES, NAMES),
    }
    rows = []
    for feed, layout in layouts.items():
        texts = [generate_line(*layout) for _ in range(80)]
        texts += ["", "   ", "\t", layout[0], layout[0] * 25_000]
        rows += [
            (f"{feed}/1.csv", line_no, feed, text)
            for line_no, text in enumerate(texts, 1)
        ]

    ports = [
        {"city_code": "A", "city_name": city, "state": None, "more": [{}]}
        for city in CITIES
    ]
    valid_json = json.dumps([*ports, ports[0], {}, {"CITY_CODE": "B"}], indent=2)
    documents = [
        valid_json,
        valid_json[:-1],
        valid_json[:90],
        valid_json + " x",
        valid_json * 2,
        "[]",
        " [ ]\n",
        "",
        "no",
    ]
    documents += ["[{'city_code': 'A'}]"]
    return rows + [
        (f"cities/{n}.json", 1, "cities", text) for n, text in enumerate(documents)
    ]
