"""Odd rows for every input table. All of them, the corrupted texts too, are made up for the tests.

They are added to the sample tables, so their ids start above the samples' own.
"""

from __future__ import annotations

import datetime
import json
from math import inf, nan

from tests.support import at

_BASE_ID = 1_000_000
_WEATHER_HEADER = "time,tavg,tmin,tmax,prcp"

# This local time doesn't exist in the test time zone because of the DST transition.
_DST_GAP_TIMESTAMP = datetime.datetime(2024, 3, 31, 2, 30)

_EDGE_CASE_TIMES = [
    *(
        None,
        None,
        "",
        " ",
        "noon",
        "1-1-2020",
        "2020-1-5",
        "01/02/2020",
        "2020-01-05T10:00:00",
    ),
    *(
        "29-02-2020",
        "29-02-2021",
        "2021-13-01",
        "00-01-2020",
        "0000-01-01",
        "01-01-0000",
    ),
    *(
        "05-01-2020",
        "2020-01-05",
        " 05-01-2020",
        "05-01-2020 ",
        "05-01-2020\n",
        "\t05-01-2020",
    ),
    *(
        "05-01-2020 00:00:00",
        "05-01-2020 24:00:00",
        "05-01-2020 23:59:60",
        "2020-01-05 7:00:00",
    ),
    *("2020-03-29 02:30:00", "２０２０-01-05", "2020-01-0599", "+2020-01-05"),
    *("07-01-2020" + "☂" * 10, "07-01-2020" + "🌧" * 11, "x" * 4096, "x" * 4097),
]
_EDGE_CASE_MEASURES = [
    (None, None, None, None),
    (nan, nan, nan, nan),
    (inf, -inf, inf, inf),
    (-999.0, -999.0, -999.0, -999.0),
    (-90.0, -90.0, 60.0, 2000.0),
    (60.1, -90.1, 61.0, -0.1),
    (5.0, 9.0, 1.0, 0.0),
    (None, 1.0, 9.0, 0.0),
    (None, 1.0, 9.0, 0.0),
    (1e12, None, None, -0.0),
]

LAKE_READINGS = [
    *(
        ("Odd", time, 1.0 + i, 0.0, 50.0, 0.0)
        for i, time in enumerate(_EDGE_CASE_TIMES)
    ),
    *(("Odd", "10-01-2020", *measures) for measures in _EDGE_CASE_MEASURES),
    *(
        ("Ödd", f"{i + 11}-01-2020", *measures)
        for i, measures in enumerate(_EDGE_CASE_MEASURES)
    ),
    ("ODD", "05-01-2020", 1.0, 0.0, 2.0, 0.0),
    ("Old", "1582-10-04", 1.0, 0.0, 2.0, 0.0),
    ("Old", "10-10-1582", 4.0, 0.0, 9.0, 0.0),
    ("", "05-01-2020", 1.0, 0.0, 2.0, 0.0),
    ("Keyless", None, None, None, None, None),
    ("\uffee", "a", 0.0, nan, None, None),
    ("🌧", "a", 0.0, nan, None, None),
    *[("Chain", "stored", 1.0, 1.0, 1.0, 1.0)] * 3,
]

_UPDATES = [
    *((at(1), "Odd", time, 2.0, None, None, None) for time in _EDGE_CASE_TIMES),
    *(
        (at(2 + i / 3), "Odd", "10-01-2020", *m)
        for i, m in enumerate(_EDGE_CASE_MEASURES)
    ),
    *((at(9), "Ödd", "11-01-2020", *measures) for measures in _EDGE_CASE_MEASURES),
    *(
        (at(h), "Swing", "k", v, None, None, None)
        for h, v in enumerate([1.0, 1.0, 2.0, 2.0, 1.0])
    ),
    (at(3), "🌧", "a", -0.0, nan, None, None),
    (at(4), "🌧", "a", 0.0, nan, None, None),
    (_DST_GAP_TIMESTAMP, "Unseen", None, None, None, None, None),
    (_DST_GAP_TIMESTAMP, "Unseen", None, None, None, None, None),
    (_DST_GAP_TIMESTAMP, "odd", "01-07-2031", 1.0, 1.0, 1.0, 1.0),
    # Each batch duplicates the key introduced by the previous batch, so verdicts alternate.
    *(
        (at(batch), "Chain", key, float(batch), float(i), None, None)
        for batch, keys in enumerate(
            ["stored stored a", "a a b", "b b c", "c c d", "d d", "a c"]
        )
        for i, key in enumerate(keys.split())
    ),
]
READING_UPDATES = [(_BASE_ID + i, *update) for i, update in enumerate(_UPDATES)]

_EDGE_CASE_LINES = [
    _WEATHER_HEADER,
    "k1,1,2,3,4",
    "k1, 1.5 ,+2.,-.5,1e3",
    "",
    ",,,,",
    '"","","","",""',
    '"k,2","1","2","3","4"',
    '"k""3",1,2,3,4',
    'k"4,x",1,2,3,4',
    '"k5,1,2,3,4',
    'k6,1,2,3,"',
    " k7 ,1,2,3,4",
    "k8,NaN,Infinity,1d,0x1",
    'k9,1,"2,5",NA,4',
    "k10,1,2,3",
    "k11,1,2,3,4,5",
    "k12,1, ,3,4",
    "k13,1,2,3,4\t",
    "k14,.,e3,٣,4",
    _WEATHER_HEADER,
    "é" * 4096 + ",1,2,3,4",
    '"' + "é" * 4096 + '",1,2,3,4,' + "🌧" * 4097,
    "x" * 4097 + ",1,2,3,4",
]
_TYPE_INFERENCE_LINES = [
    "time,small,big,huge,padded,day,moment,flag,mixed,blank,,SMALL,no day,load max",
    "a,+7,2147483648,9223372036854775808, 1,2020-02-29,2020-02-29,TRUE,1,,x,1.5,2021-02-29,1",
    "b,-2147483648,1,1,2,1582-10-10,2024-03-31 02:30:00,false,true,,y,2,0000-01-01,2",
    "c,000000000000000000000001",
]
_FILES = [
    (0, "box/staging/odd", "Lines.csv", _EDGE_CASE_LINES),
    (1, "box/staging/odd", "Typed.csv", _TYPE_INFERENCE_LINES),
    (
        2,
        "box/staging/odd",
        "Typed.csv",
        [_TYPE_INFERENCE_LINES[0], "a,1.5" + "," * 12, "d,8" + "," * 12],
    ),
    (3, "box/staging/odd", "Typed.csv", ["TIME,small,new", "2020-01-01,1,x"]),
    (4, None, None, [_WEATHER_HEADER, "k,1,1,1,1", "k,2,2,2,2", ",9,9,9,9"]),
    (5, "", "", ["PRCP,note,tmax,tmin,Tavg,Time", "4,x,3,,1,k", "4,x,3,2,1,"]),
    (6, "", None, [_WEATHER_HEADER, "k,5,5,5,5", "k,6,6,6,6", "only refused,1,1,1,1"]),
    (
        7,
        "",
        "",
        [
            _WEATHER_HEADER,
            "only refused,1,1,1,1",
            "only refused,2,2,2,2",
            "k,7,7,7,7",
            "k,x,,,",
        ],
    ),
    (8, "box/a/b/odd", "A.B.csv", [_WEATHER_HEADER, "k,1,1,1,1", "m,2,2,2,2"]),
    (8, "box/odd", "A_B.csv", [_WEATHER_HEADER, "k,1,1,1,1", "m,2,2,2,2"]),
    (9, "box/odd", "A_B.csv", [_WEATHER_HEADER, "m,2,2,2,2", "k,1,1,1,1"]),
    (
        10,
        "box/a/b/odd",
        "A.B.csv",
        [_WEATHER_HEADER, None, "k,1,1,1,1", None, "m,2,2,2,2"],
    ),
    (7, "other/ODD", "a_b.CSV", [_WEATHER_HEADER]),
    (11, "box/odd", "Headless.csv", [None, "k,1,1,1,1"]),
    (12, "box/odd", "Headless.csv", []),
    (13, "box/odd", "Headless.csv", ["", "k"]),
    (14, "box/odd", "Twice.csv", [_WEATHER_HEADER + ",TAVG,time", "k,1,2,3,4,x,m"]),
    (15, "box/odd", "Padded.csv", ["time, tavg,tmin,tmax,prcp,,", "k,x,2,3,4,,"]),
    (16, "box/odd/", "Slash.csv", [_WEATHER_HEADER, "k,1,1,1,1"]),
    (17, "/odd", "Slash.csv", [_WEATHER_HEADER, "k,1,1,1,1"]),
    (18, "odd", "nodot", [_WEATHER_HEADER, "k,1,1,1,1"]),
    (19, "odd", ".csv", [_WEATHER_HEADER, "k,1,1,1,1"]),
    (20, "odd", "..", [_WEATHER_HEADER, "k,1,1,1,1"]),
    (21, "../..", "it's `${x}` \\.csv", [_WEATHER_HEADER, "k,1,1,1,1"]),
    (22, "_box/a:b", "sub/dir.csv", [_WEATHER_HEADER, "k,1,1,1,1"]),
    (23, "b x+%20/{a,b}*=é", "T" * 300 + ".csv", [_WEATHER_HEADER, "k,1,1,1,1"]),
    (24, "box/" + "d" * 300, "T.csv", [_WEATHER_HEADER, "k,1,1,1,1"]),
    (25, "box/TWIN", "SAME.csv", [_WEATHER_HEADER]),
    (26, "box/twin", "Fresh.csv", ['"TIME"']),
    (27, "box/odd", "Tabs.csv", ['"a,b,c"\ttime', '"\t"\tk', "k", "1,5\tk"]),
    (28, "box/odd", "Bars.csv", ['k|"1.5"|;', "k|2|", "k;2;"]),
]
LANDED_FILES = [
    (_BASE_ID + i, at(hour), [None, "", "account"][i % 3], prefix, name)
    for i, (hour, prefix, name, _) in enumerate(_FILES)
]
LANDED_LINES = [
    *(
        (_BASE_ID + i, line_no, line)
        for i, (*_, lines) in enumerate(_FILES)
        for line_no, line in enumerate(lines, start=1)
        if line is not None
    ),
    (-1, 1, _WEATHER_HEADER),
    (-1, 2, "k,1,1,1,1"),
]


def _build_message(
    schema="odd", table="t", location="/odd/t", query="CREATE t (a int)", **extra_fields
) -> str:
    fields = {
        "schema_name": schema,
        "table_name": table,
        "location": location,
        "query": query,
    }
    return json.dumps({**fields, **extra_fields}, indent=2)


_MESSAGES = [
    *(
        None,
        "",
        "\n",
        "\r\n\r",
        "a\r\n\r\nb\n",
        "null",
        "{}",
        '"text"',
        "7",
        "a\u2028b\x0bc",
    ),
    *(
        f"[{_build_message()}]",
        _build_message()[:-3],
        _build_message() + " x",
        _build_message() + "," + _build_message(),
    ),
    *(
        _build_message() + "]",
        _build_message().replace('"', "'"),
        _build_message().upper(),
    ),
    _build_message(
        query="CREATE t (a int, B float, b date, gone bit, load  max decimal(12,3))"
    ),
    _build_message(
        query="CREATE t (x f(g(1, 2), 3), , lonely,\tb\nFLOAT , a text) WITH (c d)"
    ),
    _build_message(query="CREATE t (never closed(1)"),
    _build_message(query="no list )"),
    _build_message(table="deep", query="x) (a f(g(h(1,2))), b c(d(e)) f) (g h)"),
    _build_message(table="deep", query="()"),
    _build_message(table="u", query="(a f(g(1)), b"),
    _build_message(schema="ODD", table="T", location="/odd/moved//", query=""),
    _build_message(schema="ÖDD", table='"é\\\n🌧', run={"table_name": "inner"}),
    _build_message(schema=7),
    _build_message(table=None),
    _build_message(table=["t"]),
    _build_message(location=True),
    _build_message(table="🌧" * 128, location="é" * 512, query="q" * 1025),
    _build_message(table="x" * 129),
    _build_message(schema="x" * 256, table="x" * 255, location="x" * 513),
    _build_message(schema="twin", table="same", location="/twin/2"),
    _build_message(schema="TWIN", table="new", location="///"),
    *(
        _build_message(table=f"link{i // 2}", location=f"/chain/{(i + 1) // 2}")
        for i in range(12)
    ),
]
_MESSAGE_ROWS = [(_BASE_ID + i, at(i // 2), doc) for i, doc in enumerate(_MESSAGES)]
RESULT_MESSAGES = _MESSAGE_ROWS + _MESSAGE_ROWS[::2]

_EDGE_CASE_IDS = [
    *(
        "1",
        '"1"',
        "-0",
        '"007"',
        "2147483647",
        "-2147483648",
        "2147483648",
        "1.0",
        "1.5",
        "1e2",
    ),
    *(
        '"1.0"',
        '" 1"',
        '""',
        '"x"',
        "true",
        "null",
        "[1]",
        '{"id": 1}',
        "123456789012345678901",
    ),
]
_DOCUMENTS = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        "{}",
        '[{"id": 1}',
        '[{"id": 1}] x',
        "[{id: 1}]",
    ),
    *('{"id": 1},{"id": 2}', '[{"id": 1}]]', '[{"id": 01}]', ' \n{"id": 3}\r\n'),
    '[null, 7, "{\\"id\\": 1}", [{"id": 1}], {"ID": 1}, {"id": 4}]',
    "[" + ", ".join(f'{{"id": {value}}}' for value in _EDGE_CASE_IDS) + "]",
    "[" + ", ".join(f'{{"id": 5, "age": {value}}}' for value in _EDGE_CASE_IDS) + "]",
    json.dumps(
        [
            {"id": 6, "dob": dob}
            for dob in [
                *(
                    "2000-02-29",
                    "2001-02-29",
                    "2024-03-31T02:30:00",
                    "2000-01-01 10:00:00",
                ),
                *(
                    "2000-01-01T24:00:00",
                    "2000-01-01T10:00",
                    "2000-01-01T10:00:00Z",
                    20000101,
                ),
                *("0000-01-01", "1582-10-10", " 2000-01-01", None),
            ]
        ]
    ),
    json.dumps(
        [
            {"id": 7, "info": info}
            for info in [
                *(None, "text", [], {"Name": "x"}, {"skills": []}, {"skills": "SQL"}),
                {"name": 12, "surname": False, "skills": {"a": "long enough to cut"}},
                {"name": "{}", "surname": "[1]", "skills": [None]},
                {
                    "name": {"a": 1},
                    "surname": ["x"],
                    "skills": [1.5, 2.0, True, [], {}, 1234567890],
                },
                {
                    "name": "🌧" * 50,
                    "surname": "é" * 51,
                    "skills": ["🌧" * 8, "\n" * 9, "null"],
                },
                {
                    "name": "",
                    "surname": " x ",
                    "skills": ["SQL", " sql ", "Sql", "", " ", "\tsql"],
                },
            ]
        ]
    ),
    json.dumps({"id": "x", "info": {"name": "n" * 51, "skills": ["refused but long"]}}),
    json.dumps(
        {
            "id": 8,
            "a.b": 1,
            "a": {"b": 2, "": {"[*]": None}},
            "d": [[[[[[[[{"e": []}]]]]]]]],
        }
    ),
]
_DOCUMENT_ROWS = [
    (_BASE_ID + i, at(-(i // 2)), doc) for i, doc in enumerate(_DOCUMENTS)
]
PEOPLE_DOCS = _DOCUMENT_ROWS + _DOCUMENT_ROWS[::2]

CATALOG_SCHEMAS = [
    (_BASE_ID + i, name)
    for i, name in enumerate(["Twin", "TWIN", "Vacant", "Ödd", "Reset", "WeatheR"])
]
CATALOG_TABLES = [
    (_BASE_ID + i, name, _BASE_ID + schema, location)
    for i, (name, schema, location) in enumerate(
        [
            ("SAME", 1, "/twin/1"),
            ("Same", 0, "/twin/2/"),
            ("same", 0, "/twin/2//"),
            ("", 0, "/Twin/2"),
            ("é", 3, "/"),
            ("Z", 3, ""),
            ('it\'s [a] "name"', 3, "/it's"),
            ("old", 4, "/chain/6"),
            ("ÖDD", 5, "/odd"),
            ("orphan", 6, "/twin/2"),
        ]
    )
]
TABLE_COLUMNS = [
    (_BASE_ID, 10, 'a "b"\\ é]', "DecimalType(12,3)"),
    (_BASE_ID, 2, "", "DecimalType"),
    (_BASE_ID, 3, "twice", "ByteType()"),
    (_BASE_ID, 4, "twice", "DecimalType()"),
    *(
        (_BASE_ID + 1, i, "x", data_type)
        for i, data_type in enumerate(
            ["longtype", "LongType()()", "char", "", "DecimalType(1, 2)"]
        )
    ),
    (-1, 1, "of no table", "StringType"),
]

_CALLS = [
    ("create_external_table", "fresh", "too early"),
    ("create_schema", "Fresh", None),
    ("create_schema", "FRESH", None),
    ("create_external_table", "fresh", "a"),
    ("create_external_table", "Fresh", "A"),
    ("create_external_table", "twin", "sAme"),
    ("create_external_table", "twin", "other"),
    ("create_external_table", "TWIN", "Other"),
    ("drop_schema_cascade", "twin", None),
    ("create_external_table", "twin", "in between"),
    ("drop_schema_cascade", "twin", None),
    ("create_schema", "twin", None),
    ("create_external_table", "twin", "same"),
    ("drop_schema_cascade", "VACANT", None),
    ("create_external_table", "vacant", "too late"),
    ("drop_schema_cascade", "ödd", None),
    ("recreate_schema", "reset", None),
    ("create_external_table", "reset", "lost"),
    ("recreate_schema", "RESET", None),
    ("create_external_table", "reset", "old"),
    ("create_schema", "reset", None),
    ("recreate_schema", "never seen", None),
    ("create_external_table", "reset", ""),
    ("create_external_table", "reset", None),
    ("create_external_table", "reset ", "padded"),
    ("DROP_SCHEMA_CASCADE", "fresh", None),
    *(
        (procedure, name, "t")
        for name in (None, "")
        for procedure in ("create_schema", "recreate_schema", "create_external_table")
    ),
]
CATALOG_CALLS = [
    (_BASE_ID + i, at(i // 2 * 0.4), *call, "CREATE (a int) WITH (LOCATION = '/it''s')")
    for i, call in enumerate(_CALLS)
]

TABLES = {
    "lake_readings": LAKE_READINGS,
    "reading_updates": READING_UPDATES,
    "landed_files": LANDED_FILES,
    "landed_lines": LANDED_LINES,
    "result_messages": RESULT_MESSAGES,
    "people_docs": PEOPLE_DOCS,
    "catalog_schemas": CATALOG_SCHEMAS,
    "catalog_tables": CATALOG_TABLES,
    "table_columns": TABLE_COLUMNS,
    "catalog_calls": CATALOG_CALLS,
}
