"""A synthetic match with hand-calculated results, and helpers for writing documents to a landing directory."""

from __future__ import annotations

import gzip
import json
import os
from pathlib import Path

from tests.support.rows import make_lineage


def ball(
    batter: str, non_striker: str, bowler: str, runs: int, **fields: object
) -> dict:
    extras = sum(fields.get("extras", {}).values())
    run_breakdown = {"batter": runs, "extras": extras, "total": runs + extras}
    return {
        "batter": batter,
        "non_striker": non_striker,
        "bowler": bowler,
        "runs": run_breakdown,
        **fields,
    }


def make_sample_match(number: int = 9001, **info_overrides: object) -> dict:
    """Build a match document that covers several edge cases.

    The second-listed team bats first and has no extras. One ball has two types of extra, and another has two wickets.
    """
    southland_deliveries = [
        ball("Di", "Em", "Cy", 2),
        ball("Di", "Em", "Cy", 0, wickets=[{"player_out": "Di", "kind": "bowled"}]),
        ball("Fi", "Em", "Cy", 1),
    ]
    run_out = {"player_out": "Bo", "kind": "run out", "fielders": [{"name": "Em"}]}
    first_over = [
        ball("Ana", "Bo", "Di", 4),
        ball("Ana", "Bo", "Di", 0, extras={"wides": 1}),
        ball("Ana", "Bo", "Di", 0, extras={"noballs": 1, "byes": 2}, wickets=[run_out]),
    ]
    two_wickets = [
        {"player_out": "Ana", "kind": "run out"},
        {"player_out": "Cy", "kind": "retired out"},
    ]
    second_over = [
        ball("Ana", "Cy", "Em", 6),
        ball("Ana", "Cy", "Em", 1, wickets=two_wickets),
    ]
    return {
        "meta": {"data_version": "1.0.0", "created": "2024-01-02", "revision": 1},
        "info": {
            "match_type_number": number,
            "event": {"name": "Island Cup", "stage": "Final"},
            "dates": ["2023-12-31", "2024-01-01"],
            "match_type": "ODI",
            "season": "2023/24",
            "team_type": "international",
            "overs": 50,
            "city": "Port",
            "venue": "Quay Oval",
            "gender": "female",
            "teams": ["North Isle", "Southland"],
            "outcome": {"winner": "North Isle"},
            "toss": {"winner": "Southland", "decision": "bat"},
            "players": {
                "North Isle": ["Ana", "Bo", "Cy"],
                "Southland": ["Di", "Em", "Fi"],
            },
            "officials": {
                "match_referees": ["Ref"],
                "tv_umpires": ["Tv"],
                "umpires": ["U1", "U2"],
            },
            **info_overrides,
        },
        "innings": [
            {
                "team": "Southland",
                "overs": [{"over": 0, "deliveries": southland_deliveries}],
            },
            {
                "team": "North Isle",
                "overs": [
                    {"over": 0, "deliveries": first_over},
                    {"over": 1, "deliveries": second_over},
                ],
            },
        ],
    }


def make_raw_row(document: dict, **lineage_kwargs: object) -> dict:
    return {
        key: json.dumps(document[key]) for key in ("meta", "info", "innings")
    } | make_lineage(**lineage_kwargs)


def write_landing_file(
    landing_dir: Path, name: str, content: object, mtime: int = 1_700_000_000
) -> None:
    """Write a landing file with the given modification time.

    Strings are written as is and other content as JSON. The file is gzipped if ``name`` ends in .gz.
    """
    data = (content if isinstance(content, str) else json.dumps(content)).encode()
    path = landing_dir / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(data) if name.endswith(".gz") else data)
    os.utime(path, (mtime, mtime))
