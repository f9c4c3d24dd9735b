"""Generate a small dataset with nearly every kind of data quality issue, at far higher rates than in real uploads.

All data, including the corrupted documents, is synthetic and generated from a fixed seed.
"""

from __future__ import annotations

import datetime
import hashlib
import json
import random
from pathlib import Path

from tests.support.documents import make_sample_match
from tests.support.rows import add_parquet_file, header, line, make_lineage, listing

TEAMS = ["North", "South", "Éast", "north", "West ", "𝕎est"]
PLAYERS = ["Ana", "Bo", "Cy", "Di", "Em", "ana", "O'Fi", "Γη", "Ａ", "😀"]
MALFORMED_VALUES = [
    None,
    "",
    "null",
    "\\n",
    "n/a",
    [],
    {},
    [1],
    {"a": 1},
    True,
    "007",
    -3,
    "-3",
    2.5,
    "[x",
    "2023-02-30",
    "7\n",
]
DISMISSAL_KINDS = [
    "bowled",
    "caught",
    "caught and bowled",
    "stumped",
    "run out",
    "retired out",
    None,
    "x" * 300,
]
FIELDERS = [
    *(None, "[", "{}"),
    '[{"name":"Em"},{"name":"Em"},{"name":"Di"}]',
    '[{"name":""},{"name":7},{},3,{"name":"Bo"}]',
]


class EdgeCaseDataGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def pick(self, *choices: object) -> object:
        return self.random.choice(choices)

    def repeated(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.sample(rows, len(rows) // 6)
        return self.random.sample(rows, len(rows))

    def corrupted(self, value: object) -> object:
        if self.random.random() < 0.03:
            return self.pick(*MALFORMED_VALUES)
        if isinstance(value, dict):
            return {
                key: self.corrupted(child)
                for key, child in value.items()
                if self.random.random() > 0.01
            }
        return (
            [self.corrupted(child) for child in value]
            if isinstance(value, list)
            else value
        )

    def document(self) -> object:
        document = make_sample_match(
            self.pick(*range(1, 25), "3", "n/a"),
            dates=[self.pick("2022-12-24", "2023-01-08", "2023-1-9")],
            outcome=self.pick(
                {"winner": "Southland"},
                {"winner": "North Isle"},
                {"result": "tie"},
                {"result": "draw"},
            ),
            toss={
                "winner": "Southland",
                "decision": self.pick("bat", "FIELD first", "put-in"),
            },
            season=self.pick(2023, "2023/24"),
        )
        document["meta"].update(
            revision=self.pick(1, 2, "2"), data_version=self.pick("1.0.0", "1.1.0", 2)
        )
        document["info"]["players"]["Southland"].append(self.pick(*PLAYERS[3:], "Cy"))
        return self.corrupted(document)

    def landing_files(self) -> list[dict]:
        valid_json = json.dumps(make_sample_match(30))
        bodies = {
            f"matches/json/{i} (1).json.gz": json.dumps(self.document())
            for i in range(15)
        }
        bodies |= {
            f"matches/json/{i}.json": json.dumps(self.document(), indent=1)
            for i in range(15)
        }
        bodies |= {
            "matches/json/batch[1].json": json.dumps(
                [self.document(), None, valid_json, [], self.document(), 7]
            ),
            "matches/json/lines.jsonl": f"{valid_json}\r\n\n [{valid_json}]\n{valid_json[:50]}\n{valid_json}",
            "matches/json/one line.jsonl": f"{valid_json}\n",
            "matches/json/resent.JSON": f"{valid_json}\n",
            "matches/json/roots.json": '[{"meta":{},"info":"text","innings":[]},{"Meta":{},"info":{},"innings":[]}]',
            "matches/json/cut.json": valid_json[:-1],
            "matches/json/trailing.json": f"{valid_json}] and more",
            "matches/json/blank.json": "",
            "matches/json/none.json": " [ ] ",
            "misc/résumé.csv": "day,remark\n1,rain\n",
        }
        start_ts = datetime.datetime(2022, 12, 31, 23, 40)
        return [
            {
                "file_name": name,
                "body": body,
                "modified_ts": start_ts
                + datetime.timedelta(minutes=self.pick(*range(40))),
            }
            for name, body in bodies.items()
        ]

    def raw_matches(self, landing_rows: list[dict]) -> list[dict]:
        rows = []
        for i in range(30):
            document = self.document()
            root_fields = document if isinstance(document, dict) else {}
            if (
                isinstance(root_fields.get("meta"), dict)
                and root_fields.get("info")
                and isinstance(root_fields.get("innings"), list)
            ):
                json_columns = {
                    key: json.dumps(value) for key, value in root_fields.items()
                }
                rows.append(
                    json_columns
                    | make_lineage(f"{i // 2}.json", day=i // 2 * 5, position=i % 2 + 1)
                )
        file_hash = hashlib.sha256(landing_rows[0]["body"].encode()).hexdigest()
        resent_rows = [
            rows[0]
            | {
                "stg_file_name": landing_rows[0]["file_name"],
                "stg_file_hashkey": file_hash,
            },
            rows[1] | {"stg_file_name": landing_rows[1]["file_name"]},
        ]
        return self.repeated(rows + resent_rows)

    def header(self, number: int, teams: list[str], lineage: dict) -> dict:
        row = header(
            number,
            event_date=datetime.date(2022, 1, 1)
            + datetime.timedelta(days=self.pick(0, 0, 1, 100, 364, 365, 366, 500)),
            match_type=self.pick("T20", "ODI", "NA"),
            season=self.pick("2022", "2022/23"),
            overs=self.pick("2", "3", "0", "1000", " 2"),
            city=self.pick("Port", "Hill", "NA"),
            venue=self.pick("Quay Oval", "quay oval", "Top Field"),
            gender=self.pick("female", "female", "male"),
            first_team=teams[0],
            second_team=teams[1],
            match_result=self.pick("Result Declared", "Tie"),
            winner=self.pick(*teams, *teams, "NA", "Nobody"),
            toss_winner=self.pick(*teams, *teams, "Nobody"),
            toss_decision=self.pick("Bat", "Field", "bat"),
        )
        required_columns = ("match_type_number", "match_stage", "winner")
        return {
            name: value
            for name, value in row.items()
            if name in required_columns or self.random.random() > 0.04
        } | lineage

    def ball_lines(
        self, number: int, innings: int, ball: int, team: str, lineage: dict
    ) -> list[dict]:
        """Generate the delivery rows for one ball. The rows may conflict, and line_no may not start at 1."""
        return [
            line(
                ball,
                self.pick(0, 0, 0, 1, 2, 4, 5, 6, 60, -1, None),
                number,
                innings_no=innings,
                line_no=line_no,
                team_name=team if self.random.random() > 0.03 else self.pick(*TEAMS),
                bowler=self.pick(*PLAYERS[2:6]),
                batter=self.pick(*PLAYERS[:2], self.pick(*PLAYERS)),
                non_striker=self.pick(*PLAYERS[:2], self.pick(*PLAYERS), "Stranger"),
                extras=self.pick(0, 0, 1, 2, None),
                extra_type=self.pick(
                    None,
                    None,
                    None,
                    "wides",
                    "noballs",
                    "byes",
                    "legbyes",
                    "penalty",
                    "other",
                ),
                extra_runs=self.pick(None, 1, 2) if number % 3 else None,
                player_out=self.pick(None, None, self.pick(*PLAYERS[:3])),
                player_out_kind=self.pick(*DISMISSAL_KINDS),
                player_out_fielders=self.pick(*FIELDERS),
                **lineage,
            )
            for line_no in self.pick([1], [1], [1], [1, 2], [1, 2, 3, 4], [2, 3])
        ]

    def clean_layer(self) -> dict[str, list[dict]]:
        headers = []
        roster_rows = []
        delivery_rows = [line(ball, number=99) for ball in range(1, 8)]
        lineages = [
            make_lineage(name, day, position)
            for name in "aＢ😀"
            for day in (1, 60)
            for position in (2, 10)
        ]
        for number in [4667, *range(1, 40)]:
            for lineage in self.random.sample(
                lineages, 10 if number == 4667 else self.pick(1, 1, 1, 2, 3)
            ):
                teams = [self.pick("North", self.pick(*TEAMS)), self.pick(*TEAMS)]
                if self.random.random() > 0.1:
                    headers.append(self.header(number, teams, lineage))
                for team in self.pick(teams, teams, [], [f"{teams[0]} XI"]):
                    squad = random.Random(team).sample(PLAYERS, 4)
                    roster_rows += [
                        listing(name, team, number, **lineage)
                        for name in self.random.sample(squad, 3)
                    ]
                for innings in self.pick(
                    [1, 2], [1, 2], [1, 2], [1], [2], [], [1, 2, 3]
                ):
                    for ball in self.random.sample(range(1, 15), 12):
                        delivery_rows += self.ball_lines(
                            number, innings, ball, teams[innings % 2], lineage
                        )
        tables = {
            "match_headers": headers,
            "roster_rows": roster_rows,
            "delivery_rows": delivery_rows,
        }
        return {name: self.repeated(rows) for name, rows in tables.items()}

    def venue_sheet(self, number: int) -> dict:
        return {
            "sheet_id": number,
            "sent_ts": datetime.datetime(2022, 1, self.pick(1, 2, 3)),
            "venue_name": self.pick(
                "Quay Oval", "Quay Oval ", "New Park", "null", None
            ),
            "city": self.pick("Port", "", None),
            "curator": self.pick("Jo", "Kit ", "\\n", None),
            "capacity": self.pick(
                "500", "0042", "1234567890", " 5", "5\n", "-1", "٥", None
            ),
            "flood_light": self.pick("1", "0", "true", None),
            "established_dt": self.pick(
                "1901-02-28", "1901-02-30", "1901", "1901-2-3", None
            ),
            "latitude": self.pick(
                "90", "-12.123456", "90.000001", "1.1234567", "+1", "1.", "123456", None
            ),
            "longitude": self.pick("-180.0", "179.5", "1e1", "east", None),
        }

    def tables(self) -> dict[str, list[dict]]:
        landing_rows = self.landing_files()
        days = [
            datetime.date(2022, 1, 1) + datetime.timedelta(days=offset)
            for offset in (0, 0, 1, 58, 364, 900)
        ]
        return {
            "landing_files": landing_rows,
            "raw_matches": self.raw_matches(landing_rows),
            **self.clean_layer(),
            "venue_sheets": self.repeated(
                [self.venue_sheet(sheet_id) for sheet_id in range(50)]
            ),
            "known_teams": [
                {"team_id": 7, "team_name": "South"},
                {"team_id": 3, "team_name": "Retired"},
            ],
            "known_players": [
                {"player_id": 40, "team_id": 7, "player_name": "Ana"},
                {"player_id": 2, "team_id": 9, "player_name": "Bo"},
            ],
            "known_venues": [
                {"venue_id": 12, "venue_name": "Quay Oval", "city": "NA"},
                {"venue_id": 5, "venue_name": "Old Yard", "city": "Port"},
            ],
            "calendar_days": [{"cal_date": day} for day in (*days, None)],
        }


def write_edge_case_data(data_dir: Path, seed: int = 1) -> Path:
    for name, rows in EdgeCaseDataGenerator(seed).tables().items():
        add_parquet_file(data_dir, name, rows)
    return data_dir
