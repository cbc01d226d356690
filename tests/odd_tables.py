"""Generate small test tables with many nulls, duplicates, conflicts, ties and malformed rows.

All names and corrupted text are synthetic. Values are sampled from small sets so that keys
collide and thresholds are hit exactly.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from annals.basketball.model import SEASON_SCHEMA
from annals.queries.inputs import SCHEMAS, table_path
from tests.helpers import create_arrow_table

PLACEHOLDER_NAME = "Unknown Player"
NAME_VARIANTS = ["Zo\xe9 Ash", "Zoé Ash", "zo\xe9\xa0 ASH\t", "", " ", 'O"Dd, Jr.']
# These two names sort in opposite orders by UTF-8 bytes and by UTF-16 code units.
NAME_VARIANTS += ["Ａ", "\U0001d400"]
NAMES = [PLACEHOLDER_NAME, *NAME_VARIANTS, *(f"Player {i}" for i in range(24))]
SEASONS = [1994, *range(1996, 2001), 2009, 2010, 2011, *range(2015, 2026)]
CLASSES = ["star", "star", "good", "average", "bad", "bad", "bad", "elite", ""]
POINTS = [0.0, 0.1, 3.0, 8.0, 10.0, 11.0, 15.0, 16.0, 20.0, 20.5, 24.0, 33.3]
MALFORMED_FIELDS = ['"', 'a"b', '"a"b', ' "a"']
MALFORMED_NUMBERS = ["1.", ".5", "-1", " 7", "1e3", "1234567890", "٣", "7\n"]
VALID_FIELDS = ["", '""', '"7"', "007"]


def write_edge_case_tables(output_dir: str, seed: int) -> str:
    for name, rows in _RowGenerator(seed).tables().items():
        pq.write_table(
            create_arrow_table(rows, SCHEMAS[name]), table_path(output_dir, name)
        )
    return output_dir


class _RowGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[tuple]]:
        keys = [(name, season) for name in NAMES for season in SEASONS]
        return {
            "player_seasons": self.with_copies(self.season() for _ in range(700)),
            "new_seasons": self.with_copies(self.season() for _ in range(500)),
            "season_updates": self.with_copies(self.update(i) for i in range(250)),
            "season_exports": [(i, f"{i % 3}.csv", self.line()) for i in range(300)],
            "name_links": [(i, *self.link()) for i in range(22)],
            "players": [self.snapshot(*key) for key in self.random.sample(keys, 520)],
            "players_scd": [
                self.interval(*key) for key in self.random.sample(keys, 260)
            ],
            "player_states": self.with_copies(self.state() for _ in range(700)),
            "box_scores": self.with_copies(self.game_line(i) for i in range(900)),
            "customer": [(key,) for key in range(8)],
            "orders": self.with_copies(self.order() for _ in range(120)),
            "events": self.with_copies(self.event() for _ in range(200)),
        }

    def pick(self, choices):
        """Return a random choice, or None with 8% probability."""
        return None if self.random.random() < 0.08 else self.random.choice(choices)

    def with_copies(self, rows) -> list[tuple]:
        rows = list(rows)
        rows += self.random.choices(rows, k=len(rows) // 5)
        self.random.shuffle(rows)
        return rows

    def name(self) -> str | None:
        return PLACEHOLDER_NAME if self.random.random() < 1 / 3 else self.pick(NAMES)

    def attributes(self) -> tuple:
        return (
            self.pick(["6-7", "6-7", "6-8", "tall"]),
            self.pick(["North", "North", "", "None"]),
            self.pick(["X", "X", "x"]),
            self.pick(["1995", "Undrafted"]),
            self.pick(["7", "07", " 12", "2nd pick", "1234567890", "3\n"]),
        )

    def element(self, season: int | None) -> tuple:
        return (
            season,
            self.pick([-1, 0, 1, 82]),
            *(self.pick(POINTS) for _ in range(3)),
        )

    def season(self) -> tuple:
        return (self.name(), *self.attributes(), *self.element(self.pick(SEASONS)))

    def update(self, row_index: int) -> tuple:
        operation = self.pick(["upsert", "upsert", "delete", "UPSERT"])
        return (
            row_index - 100,
            self.moment(datetime(2023, 7, 1)),
            operation,
            *self.season(),
        )

    def line(self) -> str | None:
        def format_field(value: object) -> str:
            if self.random.random() < 0.1:
                return self.random.choice(
                    MALFORMED_FIELDS + MALFORMED_NUMBERS + VALID_FIELDS * 4
                )
            text = "" if value is None else str(value)
            return '"' + text.replace('"', '""') + '"' if "," in text else text

        line = ",".join(map(format_field, self.season()))
        header = ",".join(SEASON_SCHEMA.names)
        return self.pick(
            [line] * 12 + ["", " ", header, line + ",", line[:12], line + "\n"]
        )

    def link(self) -> tuple:
        names = NAMES + ["Never Played"]
        return (self.pick(names[:14]), self.pick(names), self.pick([2000, 2001]))

    def snapshot(self, name: str, season: int) -> tuple:
        career_gen = _RowGenerator(NAMES.index(name))
        history = [
            career_gen.element(year)
            for year in SEASONS
            if year <= season and career_gen.pick([0, 1, 1])
        ]
        invalid_histories = [
            [],
            history[::-1],
            history + history[-1:],
            [None, *history],
            [*history, None],
        ]
        invalid_histories += [
            [*history, self.element(None)],
            [*history, self.element(season + 1)],
        ]
        is_active = self.pick([True, True, False])
        state = (self.pick(CLASSES), self.pick([0, 0, 1, 4]), season, is_active)
        return (
            name,
            *self.attributes(),
            self.pick([history] * 12 + invalid_histories),
            *state,
        )

    def interval(self, name: str, start: int) -> tuple:
        end = self.pick(
            [start, start, start + 1, start + 6, 2021, 2021, start - 1, 9999]
        )
        version = self.pick([2021] * 12 + [2020, 2022])
        return (
            name,
            self.pick(CLASSES),
            self.pick([True, True, False]),
            start,
            end,
            version,
        )

    def state(self) -> tuple:
        season = self.pick(SEASONS + [2022, 2023, 2024])
        return (self.name(), self.pick(CLASSES), self.pick([True, True, False]), season)

    def moment(self, start: datetime) -> datetime | None:
        """Return a nullable timestamp whole weeks after start, with up to 1 microsecond of jitter."""
        ts = start + timedelta(weeks=self.random.randrange(70))
        return self.pick(
            [ts, ts, ts + timedelta(microseconds=1), ts - timedelta(microseconds=1)]
        )

    def game_line(self, row_index: int) -> tuple:
        game_id = self.pick(range(9))
        team = self.pick(["Otters", "Otters", "otters", "Voles"])
        time_fields = (self.pick(SEASONS), self.moment(datetime(1969, 10, 6)))
        stats = (self.pick([0, 5, 10, 15, 20, 21, 40]) for _ in range(3))
        return (row_index - 100, game_id, self.name(), team, *time_fields, *stats)

    def order(self) -> tuple:
        price = self.pick([0.005, -0.005, 1.005, 150_000.0, 250_000.0, 400_000.0])
        order_dates = [datetime(year, 12, 31, 23, 59) for year in range(1994, 2003)]
        return (self.pick(range(10)), price, self.pick(order_dates))

    def event(self) -> tuple:
        ts = datetime(2023, 12, 30, 23, 59) + timedelta(days=self.random.randrange(34))
        value = self.pick([0.005, -0.015, 20.0, 40.0, 80.0])
        return (
            self.pick([ts]),
            self.pick(range(6)),
            self.pick(["purchase", "Purchase"]),
            value,
        )
