"""Generators for small input tables in which nearly every row is an edge case.

All data is synthetic, including the names, the email addresses and the deliberately corrupted text. Values are
sampled from small pools, so key collisions, overlapping periods and duplicate readings are frequent.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

WATERBODIES = (
    ["St. Margarets Bay", "Shad Bay", "Étang/Nord=1"],
    ["SHAD BAY", "Shad Bay ", "", "é" * 250, "x" * 251],
)
STATIONS = (["Ledge", 'Cove, "outer"'], ["ledge", "", "～", "\U0001d400", "s" * 251])
LEASES = (
    ["NA", "12", "0012", "7"],
    ["pending", "", " 7", "7\n", "-7", "9" * 18, "9" * 19, "٣"],
)
POSITIONS = (
    ["44.5", "44.51", "44.53"],
    ["999.99999", "1000", "-1000", "-0.00001", "90"],
)
PERIODS = (
    [
        "2018-03-09 to 2018-03-12",
        "2018-03-12 to 2018-03-20",
        "2021-12-30 to 2022-01-02",
    ],
    [
        "2018-03-20 to 2018-03-10",
        "2020-02-29 to 2020-02-29",
        "2019-02-29 to 2019-03-01",
        "2018-3-9 to 2018-03-12",
        "2018-03-09 to 2018-03-12\n",
        "2018-03-09",
        "",
    ],
)
SENSORS = (
    ["probe-1", "probe-2", "gauge-3"],
    [
        "gauge-001-x",
        "-4",
        "probe",
        "a-b-1",
        "p-5 ",
        "m" * 251 + "-6",
        "m-7-" + "x" * 300,
    ],
)
DEPTHS = (["1", "2.5", "5"], ["1.004", "1.005", "-0.004", "999999.994", "999999.995"])
MOORINGS = (["fixed", "float"], ["", "m" * 50, "m" * 51])
MEASURES = [
    (
        "Temperature",
        "degrees Celsius",
        ["4", "4.005", "-0.005", "9", "9.001", "15.25", "-99.999", "99999.999"],
    ),
    ("Temperature", "degrees Celsius", ["4", "5", "6"]),
    (
        "Dissolved Oxygen",
        "percent saturation",
        ["10", "27.004", "27.005", "75.004", "75.005", "98"],
    ),
    ("Dissolved Oxygen", "mg/L", ["1", "3.004", "3.005", "7.994", "7.995"]),
]
# Starts of date ranges that span a daylight saving time transition and the year boundaries that reports filter on.
START_DATES = [datetime(2018, 3, 9), datetime(2018, 12, 29), datetime(2021, 12, 29)]

TEXT_FRAGMENTS = [
    *"microplastic Micro-plastics MICROPLASTIC ocean Lake flake water the and s of".split(),
    *'good GOOD Good bad BAD meh zero void very VERY barely not isn\'t but BUT (but) "good" good!! bad?? ?'.split(),
    *"net nets glass glasses bus gas ga 12 ²³ 3rd swim green snake_case café NAÏVE İYİ ΟΔΟΣ Straße 海洋 𝐀𝐁 x".split(),
    *"http://a.example/x xhttps:y http bit.ly/a bit-ly/ [link] <b> </b> < > &gt; &lt;i&gt;".split(),
    *"u/some-one menu/items u/x".split(),
    *"@some_one me@example.org @4x #Sea #sea_2 ##x # #é #e\u0301x 🌊 👍 👍🏽 1️⃣ 🐙 $1 \\ , NA".split(),
    *["food chain"] * 4,
    "nets net",
]
SEPARATORS = [" "] * 8 + [
    "",
    "\n",
    "\r\n",
    "\t",
    "\u00a0",
    "\u2028",
    "\u3000",
    "\u0085",
    "\u200b",
    "\x1f",
]

ROSTER_ENTRIES = [
    "Ada - Lovell; ada@example.org",
    " ADA - LOVELL; ADA@example.org\r",
    "Bo-Li;bo@example.org;",
    "Jean-Luc - O'Marsh-Lee;\tj l@example.org",
    "É - İnce; e@example.org",
    "\u00a0Cy - Fox; cy@example.org\u00a0",
    "No Dash; a-b@example.org",
    "Dee - ; dee@example.org",
    "42 - Stone; x@example.org",
    "Eli - Ng; ;",
    "Eli - Ng",
    "",
    " \t",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        "readings": _generate_readings(rng, 2500) + _generate_stuck_sensor_readings(),
        "reading_lines": _generate_reading_lines(rng),
        "warehouse_edits": _generate_edits(rng),
        "forum_comments": _generate_comments(rng),
        "comment_exports": [(i * 3, _generate_csv_export(rng)) for i in range(25)]
        + [(-1, ""), (100, "id\n")],
        "microblog_posts": [
            (
                i * 2**19 - 7,
                _maybe_null(rng, _generate_timestamp(rng)),
                _generate_text(rng),
            )
            for i in range(250)
        ],
        "tagged_sentences": _generate_sentences(rng),
        "roster_lines": _generate_roster_lines(rng),
        "sentiment_lexicon": [
            ("good", "valence", Decimal("1.9")),
            ("bad", "valence", Decimal("-1.9")),
            ("meh", "valence", Decimal("-0.2")),
            ("zero", "valence", Decimal(0)),
            ("naïve", "valence", Decimal(-4)),
            ("void", "valence", None),
            ("very", "booster", Decimal(1)),
            ("barely", "dampener", None),
            ("not", "negation", None),
            ("isn't", "negation", None),
        ],
        "word_tags": [
            ("the", "DET"),
            ("swim", "VERB"),
            ("green", "ADJ"),
            ("lake", "PROPN"),
            ("12", "NOUN"),
        ],
        "stop_words": [("and",), ("ga",), ("not",)],
        "emoji_names": [
            ("🌊", ":water wave:"),
            ("👍", ":thumbs, up 🌊:"),
            ("👍🏽", ": Thumbs\u00a0up: tan :"),
            ("1️⃣", ":key $1:"),
            ("", ":nothing:"),
        ],
    }


def _maybe_null(rng: random.Random, value, null_probability: float = 0.03):
    return None if rng.random() < null_probability else value


def _sample_value(rng: random.Random, pools: tuple[list, list], convert=str):
    typical_values, edge_cases = pools
    return _maybe_null(
        rng, convert(rng.choice(edge_cases if rng.random() < 0.07 else typical_values))
    )


def _generate_timestamp(rng: random.Random) -> datetime:
    jitter = rng.choice([0, 0, 0, 1, -1, 1_500_000])
    return rng.choice(START_DATES) + timedelta(
        hours=6 * rng.randrange(24), microseconds=jitter
    )


def _generate_readings(rng: random.Random, count: int) -> list[tuple]:
    rows = []
    for _ in range(count):
        variable, units, values = rng.choice(MEASURES)
        row = (
            _sample_value(rng, WATERBODIES),
            _sample_value(rng, STATIONS),
            _sample_value(rng, LEASES),
            _sample_value(rng, POSITIONS, Decimal),
            _sample_value(rng, POSITIONS, Decimal),
            _sample_value(rng, PERIODS),
            _maybe_null(rng, _generate_timestamp(rng)),
            _sample_value(rng, SENSORS),
            _sample_value(rng, DEPTHS, Decimal),
            _sample_value(rng, ([variable], ["temperature", "v" * 151])),
            _maybe_null(rng, Decimal(rng.choice(values))),
            _sample_value(rng, ([units], ["PSU", "u" * 251])),
            _sample_value(rng, MOORINGS),
        )
        rows += [row] * rng.choice([1, 1, 1, 1, 2, 3])
    return rows


def _generate_stuck_sensor_readings() -> list[tuple]:
    """Generate readings two days apart: a run of seven identical values followed by a run of eight."""
    deployment = (
        "Shad Bay",
        "Ledge",
        "NA",
        Decimal("44.5"),
        Decimal("44.5"),
        "2019-05-01 to 2019-05-31",
    )
    return [
        (
            *deployment,
            datetime(2019, 5, 2 * i + 1),
            "probe-1",
            Decimal(1),
            "Salinity",
            Decimal(value),
            "PSU",
            "fixed",
        )
        for i, value in enumerate([30] * 7 + [31] * 8)
    ]


def csv_field(value) -> str:
    if value is None:
        return ""
    text = (
        value.strftime("%Y-%m-%d %H:%M:%S")
        if isinstance(value, datetime)
        else str(value)
    )
    needs_quotes = text == "" or any(character in text for character in ',"\r\n')
    return '"' + text.replace('"', '""') + '"' if needs_quotes else text


def _generate_reading_lines(rng: random.Random) -> list[tuple]:
    """Generate one CSV file per valid or malformed field variant, injected into otherwise well-formed lines."""
    variants_by_column = {
        0: ["New Water", '"a""b"', 'a"b', '"a"b', '"open', "a,b"],
        2: ["555"],
        3: ["+44.500004", '"44.5"', '""', "1e2", ".5", "5.", " 5", "99999.999995", "٣"],
        6: [
            "2018-02-30 00:00:00",
            "2018-03-11 02:30:00",
            "2018-03-09 24:00:00",
            "2018-03-09T00:00:00",
            "2018-03-09",
        ],
        7: ["aaa-1", "new-77"],
        10: ["-0.0005", "99999.9994", "99999.9995", "NA"],
    }
    files = [[], [""], [",,,,,,,,,,,,"], ["too,few"]]
    for column_index, variants in variants_by_column.items():
        for variant in variants:
            lines = [
                [csv_field(value) for value in row]
                for row in _generate_readings(rng, 30)
            ]
            rng.choice(lines)[column_index] = variant
            files.append([",".join(fields).replace("\n", "") for fields in lines])
    return [
        (file_id, line_no, line)
        for file_id, lines in enumerate(files)
        for line_no, line in enumerate(['any "header', *lines], start=1)
    ]


def _generate_edits(rng: random.Random) -> list[tuple]:
    edits = [
        ("delete_waterbody", "SHAD BAY", None, None, None),
        ("delete_waterbody", None, None, None, None),
        ("delete_station", "Shad Bay", "Ledge", 2, None),
        ("delete_station", "SHAD BAY", "Ledge", None, None),
        ("delete_station", "Shad Bay", None, None, None),
        ("delete_sensor", None, None, 3, None),
        ("delete_sensor", None, None, 3, 5),
        (None, "Shad Bay", None, 1, 2),
    ]
    sensor_ids = [None, *range(40)]
    edits += [
        ("rekey_sensor", None, None, rng.choice(sensor_ids), rng.choice(sensor_ids))
        for _ in range(70)
    ]
    edits += [
        ("rekey_sensor", None, None, old_id, new_id)
        for old_id, new_id in [(1, 50), (2, 50), (3, 3), (4, None)]
    ]
    return [(edit_id, *edit) for edit_id, edit in enumerate(edits)]


def _generate_text(rng: random.Random) -> str | None:
    fragments = rng.choices(TEXT_FRAGMENTS, k=rng.choice([0, 1, 3, 10, 30, 80]))
    if rng.random() < 0.6:
        fragments.insert(rng.randint(0, len(fragments)), " microplastics in water ")
    text = "".join(fragment + rng.choice(SEPARATORS) for fragment in fragments)
    return _maybe_null(rng, text.upper() if rng.random() < 0.05 else text)


def _generate_comment_id(rng: random.Random) -> str | None:
    return _maybe_null(rng, rng.choice("aA") + str(rng.randrange(120)))


def _generate_comments(rng: random.Random) -> list[tuple]:
    labels = ["negative", "neutral", "positive", "Positive", None]
    return [
        (
            row_id,
            _generate_comment_id(rng),
            rng.choice(["sea", "Sea", None]),
            _maybe_null(rng, _generate_timestamp(rng)),
            _generate_text(rng),
            rng.choice(labels),
        )
        for row_id in rng.sample(range(-(2**23), 2**23), 300)
    ]


def _generate_csv_export(rng: random.Random) -> str:
    numeric_pools = (
        ["5", "-3", '"17"', "NA", ""],
        ["+5", "1.0", " 5", "many", str(2**63), str(-(2**63)), "5,6"],
    )
    records = ["id,community.name,created_utc,body,votes"]
    for _ in range(rng.randrange(15)):
        created_utc, votes = (_sample_value(rng, numeric_pools) or "" for _ in range(2))
        community = rng.choice(["sea", '"NA"', '""', " NA"])
        records.append(
            ",".join(
                [
                    csv_field(_generate_comment_id(rng)),
                    community,
                    created_utc,
                    csv_field(_generate_text(rng)),
                    votes,
                ]
            )
        )
        records += rng.choice([[], [], [], [""], [" "]])
    line_end = rng.choice(["\n", "\r\n"])
    return line_end.join(records) + rng.choice(
        ["", line_end, f'{line_end}z,sea,1,"cut off{line_end}y,sea,1,text,2']
    )


def _generate_sentences(rng: random.Random) -> list[tuple]:
    tokens_and_tags = [
        (["the", "fish", "swim"], ["DET", "NOUN", "VERB"]),
        (["we", "fish", ""], ["PRON", "VERB", "X"]),
        (["the", None], ["DET", "NOUN"]),
        (["the", "net"], ["DET", None]),
        (["the"], ["DET", "NOUN"]),
        (None, ["DET"]),
        (["the"], None),
        ([], []),
    ]
    return [
        (sentence_id, rng.choice(["train", "test", None]), *rng.choice(tokens_and_tags))
        for sentence_id in range(120)
    ]


def _generate_roster_lines(rng: random.Random) -> list[tuple]:
    rosters = [rng.choices(ROSTER_ENTRIES, k=rng.choice([1, 3, 5])) for _ in range(30)]
    rosters.append(rng.choices(ROSTER_ENTRIES[-3:], k=200))
    rosters.append([f"Sam - Same; sam{i}@example.org" for i in range(80)])
    rows = []
    for list_id, lines in enumerate(rosters):
        line_no = 0
        for line in lines:
            line_no += rng.choice([1, 1, 2, 2**20, 2**41])
            rows.append((list_id, line_no, line))
    rng.shuffle(rows)
    return rows
