"""Naive reference implementations of order-dependent logic, one row and one file at a time."""

from __future__ import annotations

import datetime
import re
import statistics
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

from tests.support import read_rows

WEATHER_COLUMNS = [
    ("time", "string"),
    *((m, "double") for m in ("tavg", "tmin", "tmax", "prcp")),
]


class Table:
    """An in-memory table of rows indexed by merge key, upserted one batch at a time."""

    def __init__(self):
        self.by_key = defaultdict(list)

    def __len__(self) -> int:
        return sum(map(len, self.by_key.values()))

    def rows(self) -> list:
        return [row for rows in self.by_key.values() for row in rows]

    def merge(self, batch: list[tuple]) -> tuple[int, int] | None:
        """Upsert (key, row) pairs; return (updated, inserted) counts, or None if ambiguous."""
        match_counts = Counter(
            key for key, _ in batch if key is not None and key in self.by_key
        )
        if any(count > 1 for count in match_counts.values()):
            return None
        for key, row in batch:
            if key in match_counts:
                self.by_key[key] = [row] * len(self.by_key[key])
            else:
                self.by_key[key].append(row)
        return sum(len(self.by_key[key]) for key in match_counts), len(batch) - len(
            match_counts
        )


def merge_deliveries(
    existing_rows: Iterable[tuple], updates: Iterable[tuple]
) -> tuple[list, list]:
    """Merge deliveries in arrival order and return the final readings and the ledger."""
    tables = defaultdict(Table)
    batches = defaultdict(list)
    ledger = []
    for row in existing_rows:
        tables[row[0]].by_key[row[1]].append(tuple(row))
    for _, arrived_at, *row in updates:
        batches[row[0], arrived_at].append((row[1], tuple(row)))
    for (station, arrived_at), batch in sorted(batches.items()):
        outcome = "merged" if tables[station] else "created"
        counts = tables[station].merge(batch)
        result = (
            (outcome, len(batch), *counts) if counts else ("refused", len(batch), 0, 0)
        )
        ledger.append((station, arrived_at, *result, len(tables[station])))
    return [row for table in tables.values() for row in table.rows()], ledger


def split_fields(line: str) -> list[str | None]:
    """Split a CSV line into unquoted fields, using None for empty ones."""
    fields, in_quotes = [""], False
    for character in line:
        in_quotes ^= character == '"'
        if character == "," and not in_quotes:
            fields.append("")
        else:
            fields[-1] += character
    return [
        (f[1:-1] if len(f) > 1 and f[0] == f[-1] == '"' else f) or None for f in fields
    ]


def _parse_integer(text: str, bits: int) -> int:
    limit = 2 ** (bits - 1)
    if not re.fullmatch(r"[+-]?[0-9]+", text) or not -limit <= int(text) < limit:
        raise ValueError(text)
    return int(text)


def _parse_float(text: str) -> float:
    if set(text) - set("0123456789+-.eE "):
        raise ValueError(text)
    return float(text)


def _parse_timestamp(text: str) -> datetime.datetime:
    if not re.fullmatch(r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?", text, re.ASCII):
        raise ValueError(text)
    return datetime.datetime(*map(int, re.findall(r"\d+", text)))


_PARSERS = {
    "int": lambda text: _parse_integer(text, 32),
    "bigint": lambda text: _parse_integer(text, 64),
    "double": _parse_float,
    "date": lambda text: _parse_timestamp(text + " 00:00:00").date(),
    "timestamp": _parse_timestamp,
    "boolean": lambda text: bool(["false", "true"].index(text.lower())),
    "string": str,
}


def read_value(text: str | None, data_type: str):
    """Parse ``text`` as ``data_type``, returning None if it is null or invalid."""
    try:
        return None if text is None else _PARSERS[data_type](text)
    except ValueError:
        return None


def infer_type(raw_values: Iterable[str | None]) -> str:
    """Return the first type that parses all non-null values, or string if there are none."""
    values = [text for text in raw_values if text is not None]
    valid_types = (
        t for t in _PARSERS if all(read_value(value, t) is not None for value in values)
    )
    return next(valid_types) if values else "string"


def landed_files(
    folder: str,
) -> Iterator[tuple[int, tuple[str, str, str], str | None, list[str]]]:
    """Yield each file's ID, target table, header and data lines, in arrival order."""
    lines = defaultdict(dict)
    for file_id, line_no, line in read_rows(folder, "landed_lines"):
        lines[file_id][line_no] = line
    for file in sorted(
        read_rows(folder, "landed_files"), key=lambda f: (f.landed_at, f.file_id)
    ):
        segments = (file.input_path_prefix or "weather-external/staging/weather").split(
            "/"
        )
        table_name = "_".join((file.file_name or "Bangalore.csv").split(".")[:-1])
        header = lines[file.file_id].pop(1, None)
        rows = [line for _, line in sorted(lines[file.file_id].items())]
        yield file.file_id, (segments[0], segments[-1], table_name), header, rows


def _unique_names(names: list[str | None]) -> list[str]:
    counts = Counter(name.lower() for name in names if name)
    return [
        f"_c{i}" if not name else f"{name}{i}" if counts[name.lower()] > 1 else name
        for i, name in enumerate(names)
    ]


_TYPE_PROMOTIONS = {
    "int": ["int", "bigint", "double"],
    "bigint": ["bigint", "double"],
    "date": ["date", "timestamp"],
}


def widest(kind: str) -> str:
    """Return the widest type ``kind`` can be promoted to, which ``Lake`` uses to store values."""
    return _TYPE_PROMOTIONS.get(kind, [kind])[-1]


def _narrowest_type(candidate_types: list[str], raw_values: list[str]) -> str:
    return next(
        t
        for t in candidate_types
        if all(read_value(v, t) is not None for v in raw_values)
    )


class Lake:
    """An in-memory lake that loads files sequentially with the weather schema or an inferred one.

    ``rows_after`` maps each loaded file's ID to a snapshot of its table after that load.
    """

    def __init__(self, folder: str, inferred: bool):
        self.inferred = inferred
        self.tables = {}
        self.columns = {}
        self.outcomes = []
        self.rows_after = {}
        for file_id, table_key, header, lines in landed_files(folder):
            outcome = "merged" if table_key in self.tables else "created"
            reason, valid_count, invalid_count = self._load(table_key, header, lines)
            outcome = "refused" if reason else outcome
            self.outcomes.append(
                (file_id, *table_key, outcome, reason, valid_count, invalid_count)
            )
            if not reason:
                self.rows_after[file_id] = self.tables[table_key].rows()

    def _load(
        self, table_key: tuple, header: str | None, lines: list[str]
    ) -> tuple[str | None, int, int]:
        if not all(table_key):
            return "no_table_name", 0, 0
        if header is None:
            return "no_header", 0, 0
        names = split_fields(header)
        rows = [split_fields(line) for line in lines if line not in (header, "")]
        rows = [row for row in rows if len(row) == len(names)]
        schema = WEATHER_COLUMNS
        if self.inferred:
            names = _unique_names(names)
            inferred_schema = [
                (n, infer_type(row[i] for row in rows)) for i, n in enumerate(names)
            ]
            schema = self.columns.get(table_key, inferred_schema)

        source_cols = [(n or "").lower() for n in names]
        target_cols = [n.lower() for n, _ in schema]
        if any(n not in source_cols for n in ["time", *target_cols]):
            return "missing_columns", 0, 0
        if any(source_cols.count(n) > 1 for n in target_cols):
            return "repeated_columns", 0, 0

        batch, valid_rows = [], []
        candidate_types = [
            _TYPE_PROMOTIONS.get(data_type, [data_type]) for _, data_type in schema
        ]
        for row in rows:
            fields = [row[source_cols.index(n)] for n in target_cols]
            values = [
                read_value(text, types[-1])
                for text, types in zip(fields, candidate_types)
            ]
            if values.count(None) == fields.count(None):
                batch.append((values[target_cols.index("time")], tuple(values)))
                valid_rows.append(fields)
        if merge_counts := self.tables.setdefault(table_key, Table()).merge(batch):
            self.columns[table_key] = [
                (
                    column,
                    _narrowest_type(
                        types, [fields[i] for fields in valid_rows if fields[i]]
                    ),
                )
                for i, ((column, _), types) in enumerate(zip(schema, candidate_types))
            ]
        return (
            None if merge_counts else "ambiguous_keys",
            len(batch),
            len(lines) - len(batch),
        )


def sigma_clip(values: list[float]) -> tuple[int, int, int, float, float]:
    """Iteratively remove outliers more than three standard deviations from the mean.

    Return the inlier and outlier counts, the number of passes that removed values, and the
    final mean and standard deviation.
    """
    remaining, passes = values, 0
    while True:
        mean, stddev = statistics.fmean(remaining), statistics.pstdev(remaining)
        inliers = [
            value for value in remaining if abs(value - mean) <= 3 * stddev + 1e-9
        ]
        if len(inliers) == len(remaining):
            return len(remaining), len(values) - len(remaining), passes, mean, stddev
        remaining, passes = inliers, passes + 1


def replay_calls(folder: str) -> tuple[dict[str, dict], dict[int, str]]:
    """Return the final schemas, mapping each table to its creating call ID, and call outcomes."""
    names = {
        row.schema_id: row.name.lower() for row in read_rows(folder, "catalog_schemas")
    }
    schemas = {name: {} for name in names.values()}
    outcomes = {}
    for table in read_rows(folder, "catalog_tables"):
        if table.schema_id in names:
            schemas[names[table.schema_id]][table.name.lower()] = None
    for call in sorted(
        read_rows(folder, "catalog_calls"), key=lambda c: (c.called_at, c.call_id)
    ):
        schema = (call.schema_name or "").lower()
        table = (call.table_name or "").lower()
        match call.proc_name if schema else None:
            case "create_schema":
                outcome = "exists" if schema in schemas else "created"
                schemas.setdefault(schema, {})
            case "recreate_schema":
                outcome = "recreated" if schema in schemas else "created"
                schemas[schema] = {}
            case "drop_schema_cascade":
                outcome = (
                    "no_schema" if schemas.pop(schema, None) is None else "dropped"
                )
            case "create_external_table" if table and schema in schemas:
                outcome = "exists" if table in schemas[schema] else "created"
                schemas[schema].setdefault(table, call.call_id)
            case "create_external_table" if table:
                outcome = "no_schema"
            case _:
                outcome = "invalid"
        outcomes[call.call_id] = outcome
    return schemas, outcomes
