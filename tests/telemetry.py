"""Builders for small raw test tables. All data, including the deliberately malformed text, is synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq

from playtrail.marts.instances import SOCIAL_EVENTS
from playtrail.marts.properties import PROPERTY_EVENTS, SOCIAL_CHANNEL
from playtrail.sources.feeds import PURCHASE_EVENT
from playtrail.sources.schemas import PLAY_FEEDS, RAW_TABLES

_ARROW_TYPES = {
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "string": pa.utf8(),
    "bigint": pa.int64(),
}


def day(day_of_month: int) -> date:
    """Return the given date in April 2022."""
    return date(2022, 4, day_of_month)


def at(day_of_month: int, time_of_day: str = "12:00") -> datetime:
    """Return the UTC timestamp for the given day and time in April 2022."""
    return datetime.fromisoformat(f"{day(day_of_month)}T{time_of_day}").replace(
        tzinfo=UTC
    )


def play(
    time: datetime | None, event: str = "session_start", **columns: object
) -> dict:
    """Build a play feed row. The arrival date defaults to the event date."""
    defaults = {
        "user_id": 1,
        "global_user_id": "g1",
        "play_session_id": "p1",
        "channel": SOCIAL_CHANNEL,
    }
    return {
        "date": time and time.date(),
        "time": time,
        "event": event,
        "game": "chess",
        **defaults,
        **columns,
    }


def social(time: datetime | None, user_id: str | None, **columns: object) -> dict:
    """Build a social feed row. The arrival date defaults to the event date."""
    defaults = {
        "game": "chess",
        "country_code": "XA",
        "social_session_id": "s1",
        "event": "context_change",
    }
    return {
        "date": time and time.date(),
        "time": time,
        "user_id": user_id,
        **defaults,
        **columns,
    }


def label(
    user_id: str | None, campaign_name: str | None = "spring", **columns: object
) -> dict:
    defaults = {
        "cohort": day(1),
        "game": "chess",
        "country_code": "XA",
        "adset_id": "1",
        "ad_id": "1",
        "ad_name": "ad",
    }
    return {"user_id": user_id, "campaign_name": campaign_name, **defaults, **columns}


def write_tables(data_dir: Path, **rows_by_table: Sequence[dict]) -> str:
    """Append one Parquet file to every raw table under ``data_dir``. Omitted tables get an empty file."""
    for name, columns in RAW_TABLES.items():
        schema = pa.schema(
            {column: _ARROW_TYPES[data_type] for column, data_type in columns.items()}
        )
        (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(list(rows_by_table.get(name, ())), schema)
        pq.write_table(table, data_dir / f"{name}.parquet" / f"{uuid4().hex}.parquet")
    return str(data_dir)


def messy_tables(seed: int = 7, n_rows: int = 400) -> dict[str, list[dict]]:
    """Generate low-cardinality raw tables with many ties, duplicates, nulls, late-arriving rows and hot keys."""
    generator = _MessyDataGenerator(seed)
    tables = {
        name: [generator.play(schema["user_id"]) for _ in range(n_rows)]
        for name, schema in PLAY_FEEDS.items()
    }
    tables["social_feed"] = [generator.social() for _ in range(4 * n_rows)]
    tables["acquisition_labels"] = [generator.label() for _ in range(n_rows // 3)]
    for table in tables.values():
        duplicates = generator.choices(table, k=len(table) // 10)
        table += duplicates + [
            {**row, "date": _add_days_capped(row["date"], 1)}
            for row in duplicates[::2]
            if "date" in row
        ]
        generator.shuffle(table)
    return tables


def _add_days_capped(start: date, days: int) -> date:
    """Add days, capped at the feeds' end date of May 1, so later dates can only come from clock skew."""
    return min(start + timedelta(days), date(2022, 5, 1))


class _MessyDataGenerator(random.Random):
    """Random row generator. Users 1 to 59 have staggered start dates in April; user 0 is a hot key on every day."""

    _FLOORS = (date(2020, 9, 10), date(2022, 1, 1), date(2022, 4, 1))
    _ENROLMENTS = (
        "ab_Price",
        "ab_price",
        "ab_1.5x",
        "ab_Menü",
        "ab_x(",
        "ab_a\nb",
        "ab_",
        "ab",
        "about",
        "tab_switch",
    )
    _PARAMS = (
        '{"EVENT":"control"}',
        '{"EVENT":"Control","rev":1}',
        '{"EVENT":"B"}',
        '{"EVENT":"_Ü"}',
        '{"EVENT":""}',
        '{"EVENT": "spaced"}',
        '{"EVENT":2}',
        '{"outer":{"EVENT":"nested"}}',
        '{"EVENT":"two\nlines","EVENT":"second"}',
        '{"EVENT":"cut off',
        '{"price_cents":99}',
        '{"price_cents": 499,"sku":"gems"}',
        '{"price_cents":1.5}',
        "{}",
        "[1]",
        "",
    )

    def play(self, user_id_type: str) -> dict:
        user = self._user()
        time_fields = self._moment(user)
        event = self._mostly(
            (*PROPERTY_EVENTS, PURCHASE_EVENT, "level_complete", "ab_Price"),
            self._ENROLMENTS,
            0.25,
        )
        user_id = (
            self._mostly([user])
            if user_id_type == "bigint"
            else self._mostly([str(user)], ["", "guest-1"])
        )
        entry_point = self._mostly([None, None, "paid_ad", "Friend_Invite"], [""])
        session_id = self._mostly(
            [f"p{user}-{time_fields['date'].day // 2}" if user else "stuck"],
            ["", f"p{user + 1}-14"],
        )
        return {
            **time_fields,
            **self._place(user),
            "user_id": user_id,
            "global_user_id": self._mostly(
                [f"g{user}"], ["", f"g{user ^ 1}", str(user)]
            ),
            "anonymous_user_id": self._mostly([f"a{user}", None]),
            "country_name": self._mostly(["Ardovenia", "Émbria"]),
            "play_session_id": session_id,
            "channel": self._mostly([SOCIAL_CHANNEL], ["web", "Web", ""], 0.25),
            "app_version": self._mostly(["2.9.0", "2.10.0"]),
            "app_build": self._mostly([9, 10]),
            "event": event,
            "web_url": self._mostly(
                [None], ["B.example", "a.example", "_.example", "É.example"], 0.3
            ),
            "entry_point": entry_point,
            "facebook_entrypoint": entry_point,
            "_params": self._mostly(
                [template.replace("EVENT", event or "") for template in self._PARAMS]
            ),
        }

    def social(self) -> dict:
        user = self._user()
        session_id = self._mostly(
            ["viral", f"s{user // 3}", f"s{user // 3 - 1}"], ["", f"own{user}"]
        )
        return {
            **self._moment(user),
            **self._place(user),
            "user_id": self._mostly([str(user)], ["", f"{user} ", "\0"]),
            "social_session_id": session_id,
            "event": self._mostly(
                (*SOCIAL_EVENTS, "context_change"), ["Context_Change", "ad_show"]
            ),
        }

    def label(self) -> dict:
        user = self._user() // 3 * 3
        return {
            **self._place(user),
            "user_id": self._mostly([str(user)], [""]),
            "cohort": self._mostly([day(1), day(2), None]),
            "campaign_name": self._mostly(["spring", "Spring", "summer"], [""]),
            "adset_id": self._mostly(["1", "2"]),
            "ad_id": self._mostly(["1", "2"]),
            "ad_name": self._mostly(["banner"], ["video"]),
        }

    def _user(self) -> int:
        return 0 if self.random() < 1 / 3 else self.randrange(1, 60)

    def _place(self, user: int) -> dict:
        return {
            "game": self._mostly(
                ["chess" if user % 4 < 3 else "go"], ["Chess", "", "囲碁"]
            ),
            "country_code": self._mostly(["XA"], ["XB", "xa"], 0.15),
        }

    def _moment(self, user: int) -> dict:
        """Generate an arrival date and an event time.

        Times fall on a half-hour boundary or one microsecond after it, so gaps between events test the thresholds.
        """
        day_offset = (
            self.choice([0, 0, 0, 1, 1, 2, 3, 7, 8, 14]) if user else self.randrange(31)
        )
        event_date = _add_days_capped(day(1), user // 2 + day_offset)
        if self.random() < 0.005:
            event_date = self.choice(self._FLOORS) - timedelta(self.randrange(2))
        time_of_day = timedelta(
            minutes=30 * self.choice([0, 1, 2, 3, 5, 24, 46, 47]),
            microseconds=self.random() < 0.2,
        )
        time = datetime.combine(event_date, datetime.min.time(), UTC) + time_of_day
        reset_time = datetime(1969, 12, 31, 23, tzinfo=UTC) + time_of_day
        future_time = time + timedelta(hours=36)
        skewed_times = [
            reset_time,
            future_time,
            future_time,
            time.replace(year=self.choice([1, 9999])),
        ]
        delay_days = self.choice([1, 1, 2, 9]) if self.random() < 0.15 else 0
        return {
            "date": _add_days_capped(event_date, delay_days),
            "time": self._mostly([time], skewed_times, 0.05),
        }

    def _mostly(
        self,
        common_values: Sequence,
        rare_values: Sequence = (),
        rare_probability: float = 0.06,
    ) -> object:
        return self.choice(
            [None, *rare_values] if self.random() < rare_probability else common_values
        )
