"""Small edge-case feeds with nulls, NaN, ties, duplicates, restatements, unusual names and malformed JSON.

All content, including the malformed text, is synthetic. Values are drawn from low-cardinality domains, so key
collisions and tied scores are far more common than in real feeds.
"""

import json
import random
from datetime import date
from itertools import product
from pathlib import Path
from typing import Any

from hashmark.functions.scoring import STAT_WEIGHTS
from hashmark.plans.weekly.points import WEEKLY_COLUMNS
from tests.support import at, write_feeds

NAN = float("nan")
SEASONS = (2011, 2022, 2023, 2024, 2025)
WEEKS = (1, 2, 3, 4, 6, 7, 19)
TEAMS = ("AAA", "BBB", "aaa", "")
POSITIONS = ("QB", "RB", "WR", "WR", "TE")
NUM_PLAYERS = 30

FIRST_NAMES = (
    "Sam",
    "SAM",
    " Sam",
    "D.J.",
    "DJ",
    "Émile",
    "Emile",
    "Tom",
    "Tavrik",
    "𝒜da",
    "",
    None,
)
LAST_NAMES = (
    "Vale",
    "Vale Jr.",
    "Vale III",
    "Vale IV",
    "Vael",
    "O'Hara-Lee ",
    "Sroka\t",
    "Ondrelune",
    ".",
    None,
)
MALFORMED_LINES = (
    None,
    "",
    "[]",
    "null",
    "7",
    "{}",
    '{"rec": 5, "pts_std": 1',
    '{"rec": 5, "pts_std": 1} and more',
    '{"rec": 5, "pts_std": 1},{"rec": 6}',
    '[{"rec": 5, "pts_std": 1}]',
    "{'rec': 5, 'pts_std': 1}",
    '{"rec": 5, "ptsx": 1}',
    '{"rec": 5, "rec": 9, "rec_yd": 40, "rec_yd": null, "pts_": null}',
    '{"rec": true, "rec_yd": [4], "rec_td": {"a": 1}, "rush_yd": 1.5e2, "a.b": 1, "": 2, "pts_std": "NaN"}',
    '{"rec": 0.3, "rush_yd": "12d", "pts_std": 0}',
    '{"fum_lost": 3, "pts_std": -6}',
)


def write_edge_case_feeds(output_dir: Path, seed: int = 7) -> str:
    generator = _FeedGenerator(seed)
    return write_feeds(
        output_dir,
        plays=generator.plays(),
        game_snaps=generator.snaps(),
        weekly_stats=generator.weekly_stats(),
        tracking_passing=generator.tracking(),
        tracking_receiving=generator.tracking(),
        tracking_rushing=generator.tracking(),
        opportunity=generator.opportunity(),
        player_master=generator.registry(),
        platform_ids=generator.platform_ids(),
        player_directory=generator.directory(),
        projections=generator.projections(),
        league_rules=generator.league_rules(),
    )


class _FeedGenerator(random.Random):
    def pick(self, *values: Any) -> Any:
        return self.choice(values)

    def mostly(self, default: Any, *edge_cases: Any) -> Any:
        return default if self.random() < 0.93 else self.pick(None, *edge_cases)

    def position(self, player: int) -> str | None:
        return self.mostly(
            POSITIONS[player % len(POSITIONS)], "wr", "WR ", "K", "TE", "QB"
        )

    def team(self, player: int) -> str | None:
        return self.mostly(TEAMS[player % 2], *TEAMS)

    def anyone(self) -> str:
        return f"G{self.randrange(NUM_PLAYERS + 2)}"

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 10) + rows[-1:] * 20
        self.shuffle(rows)
        return rows

    def load_times(self, season: int) -> list:
        """Return one to three load timestamps. Only seasons from 2024 on can load after the start of October 2025."""
        hours = range(0, 3000 if season >= 2024 else 700, 30)
        return [at(hour) for hour in self.sample(hours, self.pick(1, 1, 1, 2, 3))]

    def player_weeks(self) -> list[tuple[int, int, int]]:
        return [
            key
            for key in product(range(NUM_PLAYERS + 1), SEASONS, WEEKS)
            if self.random() < 0.8
        ]

    def plays(self) -> list[dict]:
        rows = []
        for season, week, game, play_index in product(
            SEASONS, WEEKS[1:], range(2), range(50)
        ):
            for loaded_at in self.load_times(season):
                flags = ("shotgun", "pass_attempt", "rush_attempt", "complete_pass")
                row = {
                    name: self.mostly(self.pick(0.0, 1.0, 1.0), NAN, 2.0)
                    for name in flags
                }
                row |= {
                    name: self.mostly(float(self.random() < 0.1))
                    for name in ("sack", "interception", "touchdown")
                }
                row |= {
                    "game_id": f"{season}_{week}_{game}",
                    "play_id": play_index * 1_500 - 9_000,
                    "season": season,
                    "week": week if self.random() < 0.98 else 5,
                    "posteam": self.team(game) if week % 2 else TEAMS[game],
                    "defteam": self.team(game + 1),
                    "drive": self.mostly(play_index // 12),
                    "game_seconds_remaining": self.mostly(self.randrange(3600), -5),
                    "down": self.mostly(self.randint(1, 4), 0, 5),
                    "ydstogo": self.mostly(self.randint(1, 15), -3),
                    "yardline_100": self.mostly(
                        self.pick(1, 10, 11, 20, 21, 50, 99), 0, 100
                    ),
                    "score_differential": self.mostly(
                        self.randint(-20, 20), 2_000_000_000
                    ),
                    "play_type": self.mostly(
                        self.pick("pass", "run"), "punt", "field_goal", "Pass"
                    ),
                    "air_yards": self.mostly(self.randint(-3, 30)),
                    "yards_gained": self.mostly(self.randint(-5, 20)),
                    "passer_player_id": self.mostly(self.pick("G0", "G5")),
                    "receiver_player_id": self.pick(
                        None, self.mostly(self.anyone(), "")
                    ),
                    "rusher_player_id": self.pick(None, self.anyone()),
                    "play_time": self.mostly(
                        self.pick(at(-1), at(0.25), at(29), at(29.99), loaded_at)
                    ),
                    "loaded_at": loaded_at,
                }
                rows.append(row)
        return self.with_repeats(rows)

    def snaps(self) -> list[dict]:
        rows = [
            {
                "game_id": self.mostly(f"{season}_{week}_{player % 2}", ""),
                "season": season,
                "week": self.mostly(week, 2),
                "pfr_player_id": self.mostly(f"P{player}", ""),
                "player": self.mostly(f"Player {player}", "Other spelling"),
                "position": self.position(player),
                "team": self.team(player),
                "offense_pct": self.mostly(
                    self.pick(0.0, 0.1, 0.25, 0.5, 0.7, 1.0),
                    NAN,
                    float("inf"),
                    85.0,
                    -0.5,
                ),
                "loaded_at": self.load_times(season)[0],
            }
            for player, season, week in self.player_weeks()
        ]
        return self.with_repeats(rows)

    def weekly_stats(self) -> list[dict]:
        stats = (
            *WEEKLY_COLUMNS.values(),
            "attempts",
            "targets",
            "carries",
            "receiving_air_yards",
        )
        versions = {}
        for player, season, week in self.player_weeks():
            for loaded_at in self.load_times(season):
                key = {
                    "player_id": self.mostly(f"G{player}"),
                    "season": season,
                    "week": self.mostly(week),
                    "loaded_at": loaded_at,
                }
                row = {
                    name: self.mostly(self.pick(0, 0, 0, 1, 2, 7), -9)
                    for name in stats
                    if player % 7
                }
                row |= {
                    "position": self.position(player),
                    "season_type": self.mostly("REG" if week < 19 else "POST"),
                    "team": self.team(player),
                    "opponent_team": self.team(player + 1),
                    "fantasy_points_ppr": self.mostly(
                        self.pick(0.0, -0.0, -1.2, 3.4, 3.41, 20.0), NAN
                    ),
                }
                versions[tuple(key.values())] = key | row
        return self.with_repeats(list(versions.values()))

    def tracking(self) -> list[dict]:
        metrics = (
            "avg_cushion",
            "avg_separation",
            "avg_intended_air_yards",
            "efficiency",
            "aggressiveness",
        )
        rows = [
            {name: self.pick(None, NAN, self.uniform(0, 9)) for name in metrics}
            | {
                "player_gsis_id": self.mostly(f"G{player}"),
                "player_position": self.position(player),
                "season": season,
                "week": self.mostly(week, 0, 2),
                "targets": self.mostly(self.randint(1, 9), 0),
            }
            for player, season, week in self.player_weeks()
        ]
        return self.with_repeats(rows)

    def opportunity(self) -> list[dict]:
        rows = [
            {
                "player_id": self.mostly(f"G{player}"),
                "position": self.position(player),
                "season": season,
                "week": self.mostly(week, 2),
                "model_version": self.pick("latest", "latest", "v1.0.0"),
                "total_fantasy_points_exp": self.mostly(
                    round(self.uniform(0, 20), 2), NAN
                ),
            }
            for player, season, week in self.player_weeks()
        ]
        return self.with_repeats(rows)

    def registry(self) -> list[dict]:
        players = [*range(NUM_PLAYERS), *self.choices(range(NUM_PLAYERS), k=15)]
        return [
            {
                "src_order": order,
                "gsis_id": self.mostly(f"G{player}", "", f"H:{player}"),
                "pfr_id": self.mostly(f"P{player}", "", "P1"),
                "display_name": self.mostly(
                    f"{self.choice(FIRST_NAMES[:8])} {self.choice(LAST_NAMES[:7])}",
                    "",
                    ".",
                ),
                "position": self.position(player),
                "birth_date": self.mostly(
                    date(1990 + player % 13, 12, 31), date(1900, 1, 1)
                ),
                "height": self.mostly(self.randint(68, 78)),
                "weight": self.mostly(self.randint(180, 260), 0),
                "latest_team": self.team(player),
            }
            for order, player in zip(self.sample(range(1000), len(players)), players)
        ]

    def platform_ids(self) -> list[dict]:
        names = (
            'Vale, "Sam"',
            "two\nlines",
            "two\r\nlines",
            "a\rb",
            " padded ",
            "back\\slash\\",
            "#é",
            "NA",
            "",
            "na",
        )
        rows = [
            {
                "registry_id": self.mostly(f"{i:05d}", "#1"),
                "gsis_id": self.pick(None, self.mostly(self.anyone(), "")),
                "sleeper_id": self.pick(None, str(self.randrange(400))),
                "pfr_id": self.pick(None, None, f"P{self.randrange(NUM_PLAYERS * 3)}"),
                "media_id": self.mostly(str(i // 2), " "),
                "name": self.choice(names),
                "position": self.position(i),
                "team": self.pick("NA", "FA", "", None),
                "draft_year": self.mostly(2020),
            }
            for i in range(40)
        ]
        return self.with_repeats([{}, *rows])

    def directory(self) -> list[dict]:
        entries = [
            {
                "sleeper_id": str(sleeper_id),
                "gsis_id": self.pick(None, None, self.mostly(self.anyone(), "", " G1")),
                "first_name": self.choice(FIRST_NAMES),
                "last_name": self.choice(LAST_NAMES),
                "position": self.position(sleeper_id),
                "team": self.team(sleeper_id),
                "age": self.mostly(
                    self.pick(21.0, 23.0, 23.5, 28.0, 31.0, 99.0), NAN, 100.0, -1.0
                ),
                "fantasy_positions": self.pick(None, [], ["WR"], ["RB", None, "WR"]),
                "injury": self.pick(
                    None, {"status": "Out", "notes": 'a "long"\nnote'}, {"status": None}
                ),
            }
            for sleeper_id in range(520)
        ]
        return [{"sleeper_id": "007"}, *entries]

    def projections(self) -> list[dict]:
        def generate_stats_json() -> str | None:
            if self.random() < 0.2:
                return self.choice(MALFORMED_LINES)
            values = (0.3, 1.5, 2.5, 7, 25, 80.5, "25", "-3.5", "", "n/a", None)
            stats = {
                stat: self.choice(values)
                for stat in self.sample(list(STAT_WEIGHTS), self.pick(1, 2, 9))
            }
            return json.dumps({"rush_td": 1, **stats, "pts_std": None})

        seasons = ((2026, "regular"), (2026, "pre"), (2025, "regular"))
        return [
            {
                "sleeper_id": str(i),
                "season": season,
                "season_type": season_type,
                "stats": generate_stats_json(),
            }
            for i, (season, season_type) in product(range(5, 530), seasons)
        ]

    def league_rules(self) -> list[dict]:
        leagues = [
            (3, 1.5, 20, 200),
            (9, 1.0, 1200, 5000),
            (5, -1.0, 30, 10),
            (0, 1.5, 20, 200),
            (1, 1.5, 20, 200),
        ]
        return [
            {
                f"ppr_{position}": self.pick(0.0, 0.25, 1.5)
                for position in ("qb", "rb", "wr", "te")
            }
            | {
                "demand_qb": demand,
                "demand_rb": demand**2,
                "demand_wr": demand**2,
                "demand_te": demand,
            }
            | {
                "league_id": league_id,
                "pass_td_pts": 6.0,
                "qb_premium": premium,
                "top_n": top_n,
                "budget": budget,
            }
            for league_id, (demand, premium, top_n, budget) in enumerate(leagues)
        ]
