"""Generators for test input folders. All names and malformed text are synthetic.

The messy tables sample from small value pools, so cases that are rare in real data occur often:
nulls in every column, duplicate keys, ties, duplicate names, season boundaries and key skew.
"""

import csv
import io
import random
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from pitchlake.entities import ENTITIES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
}
RECORD_COLUMNS = {
    "record_id": "bigint",
    "entity": "string",
    "file_name": "string",
    "delivered_on": "date",
    "record_no": "bigint",
    "body": "string",
}

EDGE_CASE_TEXTS = [
    "",
    "  ",
    ",",
    ", \t\n\x0bHeader",
    ",\xa0Header",
    ",, twice",
    " , late comma",
    "N/A",
    "Unknown",
    "null",
    'say "hi"',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "ends with a break\n",
    "carriage\rreturn",
    "both\r\nbreaks",
    "#hash",
    "Ž̌😀",
    "￮",
]

_CLUB_NAMES = [
    "Alba",
    "Alba",
    "ALBA",
    " alba ",
    "Émet",
    "émet",
    'Oro, "B"',
    "",
    "Zet",
    "😀",
    "￮",
]
_SAMPLE_DATES = [
    date(1999, 7, 1),
    date(2000, 6, 30),
    date(2009, 7, 1),
    *(date(2011, 6, 30) + timedelta(days) for days in (0, 1, 3, 4, 64, 89, 90, 151)),
]
_VALUES_BY_COLUMN = {
    "competition_id": ["L1", "L1", "L2", "l1", "CUP", ""],
    "country": ["Arvia", "Arvia", "arvia", "Belor", "International"],
    "confederation": ["east", "west"],
    "competitions.type": [
        "domestic_league",
        "domestic_league",
        "domestic_league",
        "other",
    ],
    "game_lineups.type": ["starter", "starter", "starter", "bench", "bench", "Starter"],
    "event_type": [
        "goal",
        "goal",
        "goal",
        "Goal",
        "yellow",
        "red",
        "substitution",
        "substitution",
    ],
    "event_minute": [0, 1, 10, 10, 45, 46, 90],
    "main_position": ["Goalkeeper", "Attack", "attack"],
    "game_lineups.position": ["Goalkeeper", "Winger", "Striker", "Unknown"],
    "manager_name": ["Ana", "Ana", "Ana", "ana", "Bo", "Unknown"],
    "referee": ["Ira", "Ira ", "Unknown", "Jo"],
    "first_name": ["Ana", " ana", "Anna", "", "Åna"],
    "last_name": ["Velkor", "Velkora", "VELKOR ", "Vlekor", "Ost"],
    "clubs.name": _CLUB_NAMES,
    "club_name": [*_CLUB_NAMES, "Unattached", "Nowhere"],
    "minutes_played": [0, 1, 45, 90, 90, 90],
    "in_eur": [-1, 0, 100, 100, 250, 999, 5000],
    "transfer_fee": [-5, -1, 0, 100, 100, 700, 10**12],
    "date_of_birth": [date(1990, 6, 30), date(1990, 7, 1), date(2007, 7, 1)],
    "contract_expiration_date": [
        "2012-07-01",
        " 2013-06-30 23:59:59 ",
        "2013-07-01 00:00:00",
        "2012-06-30 23:59:59",
        "2099-12-31 23:59:59",
        "2013-02-30",
        "2013-01-01 24:00:00",
        "2013",
        "",
    ],
}
_VALUES_BY_TYPE = {
    "bigint": [-1, 0, 0, 1, 1, 2, 3],
    "double": [0.5, 26.0],
    "string": EDGE_CASE_TEXTS,
    "date": _SAMPLE_DATES,
}
_ID_RANGES = {"game_id": 50, "club_id": 8, "opponent_id": 8, "player_id": 14}
_ROW_COUNTS = {
    "appearances": 500,
    "game_lineups": 900,
    "game_events": 600,
    "clubs": 16,
    "players": 30,
}
_EXTRA_COLUMNS = [
    "ref.no",
    "feed score",
    "_place",
    "status",
    "fields",
    "club_id",
    "a`b",
]
_CSV_CORRUPTIONS = [
    lambda body: body + ",",
    lambda body: body.rpartition(",")[0],
    lambda body: '"open,' + body.replace('"', ""),
    lambda body: '"closed"early,' + body.partition(",")[2],
    lambda body: body.replace("1", " 1"),
    lambda body: body.replace("2", "99999999999999999999"),
    lambda body: body.replace("-06-30", "-06-31"),
]


def write_table(path, columns, rows):
    """Write tuples as a Parquet file with the given column names and Spark types."""
    arrays = {
        name: pa.array([row[index] for row in rows], _ARROW_TYPES[data_type])
        for index, (name, data_type) in enumerate(columns.items())
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(arrays), path)


def csv_line(values):
    """Format values as one CSV record without a line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def _random_value(rng, column, data_type):
    for pattern, pool in _VALUES_BY_COLUMN.items():
        if pattern in column and (data_type == "string") == isinstance(pool[0], str):
            return rng.choice(pool)
    for suffix, max_id in _ID_RANGES.items():
        if column.endswith(suffix):
            return 1 if rng.random() < 0.25 else rng.randint(1, max_id)
    if column.endswith(("_in_id", "_assist_id")):
        return rng.randint(-1, 14)
    return rng.choice(_VALUES_BY_TYPE[data_type])


def _random_row(rng, entity):
    row = {
        c: _random_value(rng, f"{entity.name}.{c}", data_type)
        for c, data_type in entity.columns.items()
    }
    if "game_id" in row and rng.random() < 0.9:
        home_id = 1 + row["game_id"] % 3
        away_id = 1 + row["game_id"] % 7
        player_club_id = rng.choice([home_id, away_id])
        club_ids = {"home_club_id": home_id, "away_club_id": away_id}
        club_ids |= {"club_id": player_club_id, "player_club_id": player_club_id}
        row |= {name: club_id for name, club_id in club_ids.items() if name in row}
    for id_column in {"appearance_id", "game_event_id", "game_lineups_id"} & set(row):
        row[id_column] = (
            f"{row['game_id']}_{rng.randint(1, 40)}" if rng.random() < 0.9 else "same"
        )
    return tuple(None if rng.random() < 0.04 else value for value in row.values())


def generate_messy_rows(rng, entity, count):
    """Generate `count` random raw rows for an entity, plus duplicates of 10% of them."""
    rows = [_random_row(rng, entity) for _ in range(count)]
    return rows + rng.sample(rows, count // 10)


def _generate_messy_records(rng):
    records = []
    for delivered_on in (date(2012, 6, 1), date(2012, 4, 1), date(2012, 5, 1)):
        rows_by_entity = {
            entity.name: [entity.columns, *generate_messy_rows(rng, entity, 20)]
            for entity in ENTITIES
        }
        rows_by_entity["Games"] = [
            ["id", "seen", "share"],
            [1, "2012-02-29 23:59:59", "-1.5"],
            [2, "", 3],
        ]
        for name, rows in rows_by_entity.items():
            for record_no, body in enumerate(map(csv_line, rows)):
                if record_no and rng.random() < 0.2:
                    body = rng.choice(_CSV_CORRUPTIONS)(body)
                file_name = f"{delivered_on}/{name}-000.csv"
                records.append(
                    (len(records), name, file_name, delivered_on, record_no, body)
                )
    return records


def _generate_schema_drift_records(rng):
    """Generate CSV records with reordered, missing or extra columns and some invalid headers."""
    header_formatters = [
        csv_line,
        lambda names: "\ufeff" + ",".join(f'" {name.upper()}"' for name in names),
        lambda names: rng.choice(['"', ",", f"{names[0]},"]) + csv_line(names),
        lambda names: rng.choice([None, "1,2,3"]),
    ]
    records = []
    for file_no, entity in enumerate(ENTITIES * 8):
        names = list(entity.columns)
        if file_no % 8 > 1:
            names = [name for name in names if rng.random() > 0.05]
            names += rng.sample(
                [c for c in _EXTRA_COLUMNS if c not in entity.columns], 2
            )
        if file_no % 2:
            rng.shuffle(names)
        bodies = [rng.choices(header_formatters, [5, 3, 1, 1])[0](names)]
        for row in generate_messy_rows(rng, entity, rng.randrange(15)):
            values = dict(zip(entity.columns, row))
            body = csv_line(
                [values.get(name, rng.choice(["007", "a,b", ""])) for name in names]
            )
            bodies.append(
                rng.choice(_CSV_CORRUPTIONS)(body) if rng.random() < 0.2 else body
            )
        entity_name = entity.name if file_no % 11 else "unheard_of"
        for record_no, body in enumerate(bodies):
            file_metadata = (
                entity_name,
                f"2012-04-01/{entity_name}-{file_no}.csv",
                date(2012, 4, 1),
            )
            records += [(len(records), *file_metadata, record_no, body)] if body else []
    return records


def write_messy_tables(folder, seed=0):
    """Write the ten raw tables and the CSV record tables to a folder and return its path."""
    rng = random.Random(seed)
    for entity in ENTITIES:
        rows = generate_messy_rows(rng, entity, _ROW_COUNTS.get(entity.name, 120))
        write_table(folder / f"{entity.name}_raw.parquet", entity.columns, rows)
    write_table(
        folder / "csv_records.parquet", RECORD_COLUMNS, _generate_messy_records(rng)
    )
    write_table(
        folder / "csv_drift_records.parquet",
        RECORD_COLUMNS,
        _generate_schema_drift_records(rng),
    )
    return str(folder)


def write_empty_tables(folder):
    """Write all input tables to a folder with no rows and return its path."""
    for entity in ENTITIES:
        write_table(folder / f"{entity.name}_raw.parquet", entity.columns, [])
    write_table(folder / "csv_records.parquet", RECORD_COLUMNS, [])
    write_table(folder / "csv_drift_records.parquet", RECORD_COLUMNS, [])
    return str(folder)
