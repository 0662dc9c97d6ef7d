"""Generate a small synthetic dataset of edge cases for the tests.

Values are sampled from short lists, so ties, duplicates, zero sums and key collisions are common.
The data is skewed: one partner and one source row ID each account for about a third of the rows.
"""

import csv
import io
import json
import random
from datetime import date, timedelta
from pathlib import Path

from tallystar.schemas import FEED_COLUMNS
from tests.support import parse_utc_timestamp, month, write_data_folder

# "ｚ" sorts before "😀" by code point, and after it in UTF-16.
LABELS = ["North", "north", "North ", "Unknown", "ｚ", "😀", 'a,"b"\nc\\', "", None]
PARTNER_IDS = [
    "P1",
    "p1",
    " P1",
    "P5",
    "P10",
    "P15",
    "ｚ",
    "😀",
    "",
    *(f"Q{n}" for n in range(25)),
]
TYPES = ["Creator", "Voucher Portal", "Unknown", "", None]
AMOUNTS = ["0", "0", "10", "10", "-10", "9", "11", "0.01", "33.35", "1234.56", None]


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    """Write the edge-case tables to `folder` and return its path."""
    generator = _EdgeCaseGenerator(seed)
    return write_data_folder(
        folder,
        performance_feed=[generator.feed_row(loadable=True) for _ in range(500)],
        feed_updates=[generator.update(index) for index in range(500)],
        feed_files=generator.files(30),
        dim_partner=[
            (key, generator.name(), generator.choice(TYPES))
            for key in [*PARTNER_IDS[:-3], "idle"]
        ],
        dim_campaign=[
            (7, "Spring"),
            (3, "Unknown"),
            (40, "😀"),
            (-2, ""),
            (11, "idle"),
        ],
        fact_performance=[generator.fact(index) for index in range(900)],
        performance_quarantine=[generator.reject() for _ in range(150)],
        revenue_history=generator.history(),
    )


class _EdgeCaseGenerator(random.Random):
    def partner(self) -> str | None:
        return "P1" if self.random() < 1 / 3 else self.choice([*PARTNER_IDS, None])

    def row_number(self) -> int:
        return (
            77
            if self.random() < 1 / 3
            else self.choice([self.randrange(-70, 400), 5 * 10**9])
        )

    def name(self) -> str:
        return self.choice(
            [f"Shop {self.randrange(40)}", " ", '"Quoted", \r\nLtd.\\', "商店 😀 "]
        )

    def day(self) -> date:
        month_offset = self.choice(
            [0, 1, 2, 3, 4, 5, 6, 9, 10, 11, 12, 13, 17, 20, 26, 27, 29]
        )
        return month(month_offset) + timedelta(self.choice([0, 1, 27]))

    def often(self, common_value, rare_values):
        return common_value if self.random() < 0.93 else self.choice(rare_values)

    def feed_row(self, loadable: bool = False) -> dict:
        day, partner_id = self.day(), self.partner()
        dates = [
            day.isoformat(),
            f"{day.month}/{day.day}/{day.year}",
            f"\t{day:%d-%m-%Y}\xa0",
        ]
        counts = ["0", "7", "+12.", "1.29e1", " 40 ", "-0.9"] + ["-3"] * (not loadable)
        amounts = ["0", "$1,000.005", ".5", "9", "1E1", "$ 11"] + ["-2.345"] * (
            not loadable
        )
        invalid_values = ["", "N/A", "inf", "17d", "1 0", "2025-02-30", "1e30", None]
        return {
            "row_id": self.often(
                str(self.row_number()),
                ["3.0"] if loadable else ["3.0", *invalid_values],
            ),
            "partner_id": partner_id,
            "partner_name": self.often(
                f"Shop {partner_id}", [" shop  Q3", "SHOP Q4", " ", "NA"]
            ),
            "partner_type": self.choice(TYPES),
            "click_date": self.often(self.choice(dates), invalid_values),
            "clicks": self.often(self.choice(counts), [*invalid_values, "1,000"]),
            "conversions": self.often(self.choice(counts), invalid_values),
            "revenue": self.often(self.choice(amounts), invalid_values),
            "commission_paid": self.often(self.choice(amounts), invalid_values),
            "campaign": self.choice(["Spring", *LABELS]),
            "device_type": self.choice(LABELS),
            "region": self.choice(LABELS + ["x" * 11] * (not loadable)),
        }

    def update(self, index: int) -> dict:
        hours = self.choice([0, 0, 1, 6, 24, 167, 168, 169, 336, self.randrange(900)])
        sent_at = parse_utc_timestamp("2025-03-01") + timedelta(hours=hours)
        envelope = {
            "update_id": index * 7 % 500,
            "load_id": index % 4,
            "sent_at": sent_at,
        }
        return {**envelope, **self.feed_row()}

    def fact(self, index: int) -> dict:
        day = self.day()
        loaded_at = parse_utc_timestamp(day.isoformat()) + timedelta(
            hours=self.choice([-1, 23, 24, 800, 2000])
        )
        row = {
            "fact_id": 3 * (index * 7 % 900),
            "source_row_id": self.often(self.row_number(), [None]),
            "loaded_at": self.often(loaded_at, [None]),
        }
        if self.random() < 0.1:
            return {**row, "click_date": month(3), "revenue": self.choice(["5", None])}
        return {
            **row,
            "partner_id": self.partner(),
            "campaign_id": self.choice([7, 7, 3, 40, -2, 99, None]),
            "click_date": day,
            "clicks": self.choice([0, 8, 100, 100, -8, None]),
            "conversions": self.choice([0, 1, 9, -1, None]),
            "revenue": self.often(
                self.choice(AMOUNTS), ["9999999999.99"] + AMOUNTS * 3
            ),
            "commission_paid": self.choice(AMOUNTS),
            "device_type": self.choice(LABELS[-4:]),
            "region": self.choice(LABELS),
        }

    def reject(self) -> dict:
        raw_data = json.dumps(
            {**self.feed_row(), "clicks": self.choice([97, 125.0, "x"])}
        )
        return {
            "source_row_id": self.often(self.row_number(), [None]),
            "quarantine_reason": self.choice(["invalid clicks", "a; b", "", None]),
            "raw_data": self.often(raw_data, [None, "{}", "[1]", "7", raw_data[:-9]]),
            "quarantined_at": self.choice(["2024-01-01", "2024-02-01 10:00", None]),
        }

    def files(self, count: int) -> list[tuple]:
        contents = [self.file_content() for _ in range(count // 2)] + ["", "\ufeff\n"]
        return [
            (n * 7 % count, "a.csv", "2026-01-01", self.choice(contents))
            for n in range(count)
        ]

    def file_content(self) -> str:
        buffer = io.StringIO()
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, lineterminator=self.choice(["\n", "\r\n"]), quoting=quoting
        )
        writer.writerow(
            self.often(FEED_COLUMNS, [FEED_COLUMNS[::-1], FEED_COLUMNS[:-1]])
        )
        for _ in range(self.randrange(12)):
            fields = [*self.feed_row().values(), "extra"]
            writer.writerow(fields[: self.choice([12, 12, 12, 13, 9, 1, 0])])
        return self.choice(["", "\ufeff", "\r\n"]) + buffer.getvalue()

    def history(self) -> list[tuple]:
        months_by_type = {
            "Creator": range(27),
            "Voucher Portal": range(0, 26, 2),
            "": range(20, 27),
        }
        months_by_type |= {
            "Unknown": range(4),
            "Six": range(6),
            "Three": range(3),
            None: range(9),
        }
        rows = []
        for partner_type, month_offsets in months_by_type.items():
            for start in map(month, month_offsets):
                for amount in self.choices(AMOUNTS, k=3):
                    partner_id = self.partner()
                    day = self.often(start, [None, start + timedelta(9)])
                    rows.append((partner_id, None, partner_type, day, amount))
        return rows
