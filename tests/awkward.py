"""Small source tables of edge-case rows. All values, including the malformed ones, are synthetic."""

from __future__ import annotations

import datetime as dt
import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow.parquet as pq

from pitchworks import schemas as s
from tests.helpers import make_arrow_table

_BLANKS = [None, "", "  ", " \t\x0b\x0c"]
_TEXTS = [
    *_BLANKS,
    " padded ",
    'a, "quoted"\nname',
    '"',
    "back\\slash\\",
    "carriage\r\nreturn\r",
    "#hash",
    "\N{NO-BREAK SPACE}",
    "Émile Ærø",
    "x" * 255 + "é",
    "x" * 254 + "😀" + "tail",
    "é" * 200,
]
_DATES = [
    *_BLANKS,
    "TBD",
    "2015-02-30",
    "2015-8-9",
    " 2015-09-01 12:00",
    "2015-09-01T10:00",
    "15-9-1",
]
_PLAYER_IDS = range(100, 130)
_TEAM_IDS = range(10, 18)


def write_tables(output_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write every source table to `output_dir` as Parquet. Tables missing from `tables` are written empty."""
    for spec in s.SOURCE_TABLES.values():
        pq.write_table(
            make_arrow_table(spec, tables.get(spec.name, [])),
            output_dir / f"{spec.name}.parquet",
        )
    return str(output_dir)


class EdgeCaseTableGenerator:
    """Seeded test data generator that produces frequent nulls, ties, duplicates and boundary values."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._pick = self._random.choice

    def _mostly(self, default, edge_cases=(None,), chance=0.06):
        return (
            self._pick(list(edge_cases)) if self._random.random() < chance else default
        )

    def _with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self._random.choices(rows, k=len(rows) // 8) + [rows[1]] * 9
        return self._random.sample(rows, len(rows))

    def _date(self, start_year: int, range_days: int) -> str | None:
        day = dt.date(start_year, 8, 1) + dt.timedelta(
            self._random.randrange(0, range_days, 9)
        )
        return self._mostly(f"{day} 00:00:00", _DATES, 0.1)

    def _markup(self, tag: str, teams: list) -> str | None:
        def make_event_xml(team) -> str:
            children = {
                "elapsed": self._mostly(
                    self._random.randint(1, 90), ["", "4.5", "9" * 12, " 7 "]
                ),
                "team": self._mostly(team, [99, "x"], 0.03),
                "player1": self._pick(_PLAYER_IDS),
                "player2": self._pick(_PLAYER_IDS),
                f"{tag}_type": self._pick(
                    ["n", "n", "n", "n", "p", "o", "y", "y", "y2", "r", ""]
                ),
                "homepos": self._mostly(self._random.randint(30, 70), ["half"], 0.2),
                "awaypos": self._random.randint(30, 70),
            }
            elements = (
                f"<{k}>{v}</{k}>"
                for k, v in children.items()
                if self._random.random() > 0.04
            )
            return self._mostly(
                f"<value>\n{''.join(elements)}</value>", ["<value />"], 0.02
            )

        xml = f"<{tag}>{''.join(map(make_event_xml, teams))}</{tag}>"
        truncated_xml = xml[: self._random.randrange(len(xml))]
        return self._mostly(
            xml, [*_BLANKS, truncated_xml, truncated_xml, f"<{tag} />"], 0.3
        )

    def _result(self, match_id: int) -> dict:
        year = self._pick([2013, 2014, 2015, 2015])
        edge_case_seasons = [
            *_BLANKS,
            " 2015/2016",
            "2015 %é=",
            "2015" + "y" * 300 + "1",
            "2015" + "y" * 300 + "2",
        ]
        return {
            "id": match_id,
            "country_id": self._mostly(self._random.randint(1, 4)),
            "league_id": self._mostly(self._pick([1, 1, 1, 2, 3, 4])),
            "season": self._mostly(f"{year}/{year + 1}", edge_case_seasons, 0.1),
            "stage": self._mostly(self._random.randint(1, 6)),
            "date": self._date(year, 120),
            "match_api_id": self._mostly(match_id + 5000, [None, 5001]),
            "home_team_api_id": self._mostly(
                self._pick([10, 10, *_TEAM_IDS]), [None, 77]
            ),
            "away_team_api_id": self._mostly(self._pick(_TEAM_IDS), [None, 77]),
            "home_team_goal": self._mostly(self._random.randint(0, 3)),
            "away_team_goal": self._mostly(self._random.randint(0, 2)),
        }

    def _match(self, match_id: int) -> dict:
        match = self._result(match_id)
        home = match["home_team_api_id"]
        away = match["away_team_api_id"]
        goals = [home] * (match["home_team_goal"] or 0) + [away] * (
            match["away_team_goal"] or 0
        )
        edge_case_odds = [None, 0.0, -0.0, 1.0, 2.5, -2.5, 0.49999999999999994]
        return {
            **match,
            **{
                name: self._mostly(self._pick([3, 3, 7, 10]), chance=0.02)
                for name in s.COORDINATES
            },
            **{
                name: self._mostly(self._pick(_PLAYER_IDS), [None, 999])
                for name in s.PLAYER_SLOTS
                if match_id % 7
            },
            **{
                kind: self._markup(kind, self._random.sample(goals, len(goals)))
                for kind in s.EVENT_KINDS
            },
            **{
                name: self._mostly(
                    self._pick([1.5, 2.2, 3.1, 7.0]), edge_case_odds, 0.3
                )
                for name in s.ODDS
            },
        }

    def _snapshot(self, spec: s.TableSpec, row_id: int, entity_ids: range) -> dict:
        generators = {
            s.INT: lambda: self._mostly(self._pick([40, 40, 55, 70]), chance=0.02),
            s.TEXT: lambda: self._mostly(
                self._pick(["Fast", "Slow", "unknown"]), _TEXTS, 0.2
            ),
            s.ID: lambda: self._mostly(
                self._pick([entity_ids[0], *entity_ids]), [None, 998]
            ),
        }
        row = {field.name: generators[field.dataType]() for field in spec.schema}
        return {**row, "id": row_id, "date": self._date(2013, 800)}

    def _player(self, row_id: int) -> dict:
        return {
            "id": row_id,
            "player_api_id": self._mostly(self._pick(_PLAYER_IDS)),
            "player_name": self._mostly(f"Player {row_id}", _TEXTS, 0.5),
            "player_fifa_api_id": self._mostly(row_id, [None, 1], 0.2),
            "birthday": self._pick(
                ["1992-02-29", "1990-8-1", "1988-12-31 00:00:00", "2014-08-01", "TBD"]
            ),
            "height": self._mostly(self._pick([182.5, 170.18, 181.5])),
            "weight": self._mostly(self._pick([-2.5, 160.0])),
        }

    def _player_records(self) -> list[dict]:
        edge_case_numbers = [
            "7.0",
            "NA",
            '"182,88"',
            "1e3",
            "9" * 19,
            "9" * 18 + ".5",
            ".5",
            "5.",
            "- 1",
        ]
        names = [
            '"Lo, ""Zib""\nVa"',
            " pad ",
            "NA",
            "slash\\",
            '""',
            '" "',
            "é" * 200,
            '""""',
        ]
        records = []
        for file_index, file_name in enumerate(
            ["b.csv", "a+b %41=é.csv", "c.csv", "B.csv", "empty.csv", "d.csv"]
        ):
            error_rate = 0.05 * (file_index % 2 == 0)
            lines = ["Any,Header"]
            for _ in range(0 if file_name == "empty.csv" else 25):
                integers = [
                    self._pick(["1", "+2", " 3 ", '"4"', "-5", "006", "", '" "'])
                    for _ in range(3)
                ]
                decimals = [
                    self._pick(["182.5", "-2.5", " 7 ", '"0.49"', "\t", "9" * 18])
                    for _ in range(2)
                ]
                a, b, c, d, e = (
                    self._mostly(text, edge_case_numbers, error_rate)
                    for text in integers + decimals
                )
                line = ",".join([a, b, self._pick(names), c, self._pick(names), d, e])
                lines.append(
                    self._mostly(line, [line + ",", "1,2", " "], 2 * error_rate)
                )
            records += [
                {
                    "record_id": len(records) + i,
                    "file_name": file_name,
                    "record_no": i + 1,
                    "raw_record": line,
                }
                for i, line in enumerate(lines)
            ]
        return self._random.sample(records, len(records))

    def _track(self) -> tuple:
        titles = [
            "Écho",
            "écho ",
            "Echo",
            "cho",
            "Échos",
            "éhco",
            "a",
            "b",
            "x" * 256 + "1",
            "x" * 256 + "2",
        ]
        return (
            self._mostly(
                self._pick(["Ann", " ann", "Bo", "Cy", "Édith", "édith", "Flo", "Gus"]),
                _BLANKS,
            ),
            self._mostly(self._pick(titles), _TEXTS),
            self._mostly(self._pick([99.5, 100.49, 102.0, 102.5, 200.0])),
        )

    def _event(self) -> dict:
        # Generate timestamps in 30-minute steps around New Year and a daylight saving transition.
        start = self._pick([1545955200000, 1546214400000, 1548979200000, 1552176000000])
        ts = (
            start
            + self._random.randrange(60) * 1_800_000
            + self._pick([0, 0, 0, 1, 999])
        )
        pages = ["NextSong"] * 8 + [
            "Upgrade",
            "Upgrade",
            "Submit Upgrade",
            "Submit Upgrade",
            "Home",
        ]
        return {
            **dict(zip(("artist", "song", "length"), self._track())),
            **{
                name: self._mostly("same", _TEXTS, 0.03)
                for name in ("firstname", "lastname", "gender", "location")
            },
            "iteminsession": self._mostly(self._random.randint(0, 2), chance=0.3),
            "level": self._mostly(
                self._pick(["free", "paid"]), [*_BLANKS, "Paid", "unknown"]
            ),
            "page": self._mostly(self._pick(pages), [None, "nextsong", "NextSong "]),
            "registration": self._mostly(1540502504062.0),
            "sessionid": self._mostly(self._pick([1, 1, *range(1, 9)])),
            "status": self._mostly(self._pick([200, 399, 400])),
            "ts": self._mostly(ts, chance=0.03),
            "userid": self._mostly(self._pick([1, 1, 1, 2, 3, 4, 5, 2**40])),
            "log_date": dt.date(1970, 1, 1)
            + dt.timedelta(ts // 86_400_000 + self._pick([0, 0, 0, 45])),
        }

    def _song(self) -> dict:
        return {
            **dict(zip(("artist_name", "title", "duration"), self._track())),
            "artist_id": self._mostly(f"AR{self._random.randrange(70)}", _BLANKS),
            "artist_latitude": self._mostly(self._pick([-0.5, 40.5])),
            "artist_location": self._pick(_TEXTS),
            "song_id": self._mostly(f"SO{self._random.randrange(30)}", _BLANKS),
            "year": self._mostly(self._pick([0, 1999])),
        }

    def tables(self) -> dict[str, list[dict]]:
        """Generate rows for every source table, keyed by table name."""
        teams = [
            (10, "Ash"),
            (11, "Ash"),
            (12, "Birch"),
            (12, "Alder"),
            (13, " "),
            (None, "Nobody"),
        ]
        teams += zip(
            [13, 14, 15, 16, 17],
            ["Émile", 'a, "b"\nc', "é" * 200, "é" * 201, " padded "],
        )
        start = dt.datetime(2016, 8, 1)
        feed = [
            {
                **self._result(self._random.randrange(200, 280)),
                "feed_id": feed_id,
                "received_at": start
                + dt.timedelta(
                    self._random.randrange(100), 0, self._pick([0, 1, 500_000])
                ),
            }
            for feed_id in range(90)
        ]
        events = [self._event() for _ in range(700)]
        redelivered_events = [
            {**event, "log_date": event["log_date"] + dt.timedelta(90)}
            for event in events[:40]
        ]
        tables = {
            "country": [
                {"id": 1, "name": "Northland"},
                {"id": 2, "name": " "},
                {"id": 3, "name": "Northland"},
            ],
            "league": [
                {"id": i, "country_id": i * i, "name": name}
                for i, name in enumerate(["Z", "One", "", "One"])
            ],
            "team": [
                {
                    "id": i,
                    "team_api_id": team_id,
                    "team_fifa_api_id": i % 9,
                    "team_long_name": name,
                }
                for i, (team_id, name) in enumerate(teams)
            ],
            "team_attributes": [
                self._snapshot(s.TEAM_ATTRIBUTES, i, _TEAM_IDS) for i in range(80)
            ],
            "player": [self._player(i) for i in range(40)],
            "player_attributes": [
                self._snapshot(s.PLAYER_ATTRIBUTES, i, _PLAYER_IDS) for i in range(300)
            ],
            "football_match": [self._match(i) for i in range(250)],
            "match_feed": feed,
            "staging_events": events + redelivered_events,
            "staging_songs": [self._song() for _ in range(50)],
        }
        tables_with_duplicates = {
            name: self._with_copies(rows) for name, rows in tables.items()
        }
        return {**tables_with_duplicates, "player_csv": self._player_records()}
