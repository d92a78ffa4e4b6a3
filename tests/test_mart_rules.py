"""Test the business rules of the five marts against hand-computed results."""

from datetime import UTC, date, datetime

import pytest

from playtrail.marts.metrics import campaign_metrics
from playtrail.marts.properties import session_properties
from playtrail.marts.warehouse import Warehouse
from playtrail.sources.feeds import PURCHASE_EVENT
from tests.comparing import values
from tests.telemetry import at, day, label, play, social, write_tables


@pytest.fixture
def house(spark, tmp_path):
    return lambda **tables: Warehouse(spark, write_tables(tmp_path, **tables))


def test_each_feed_has_its_own_start_date_and_column_mapping(house):
    march = datetime(2022, 3, 31, tzinfo=UTC)
    events_df = house(
        play_feed_1=[play(march), play(march, date=date(2020, 9, 9))],
        play_feed_3=[play(march), play(at(1), anonymous_user_id="a1")],
        play_feed_5=[play(at(1), user_id="guest-1", facebook_entrypoint="invite")],
    ).play_events()
    assert values(events_df, "feed", "user_id", "global_user_id", "entry_point") == [
        (1, "1", "g1", None),
        (3, "1", "a1", None),
        (5, "guest-1", "g1", "invite"),
    ]


def test_first_values_respect_nulls_except_user_and_entry_point(house):
    rows = [
        play(None, PURCHASE_EVENT, date=day(2), user_id=None),
        play(at(1, "09:00"), "level_complete", user_id=5, entry_point="ignored"),
        play(
            at(1, "10:00"),
            "entry_point",
            user_id=7,
            country_code="XA",
            entry_point="ad",
        ),
        play(at(1, "11:00"), PURCHASE_EVENT, user_id=6),
    ]
    properties_df = session_properties(house(play_feed_1=rows).play_events())
    assert values(
        properties_df, "acquisition_date", "acquisition_time", "first_country_code"
    ) == [(day(2), None, None)]
    assert values(
        properties_df,
        "first_user_id",
        "first_entry_point",
        "entry_timestamp",
        "first_purchase_time",
    ) == [("7", "ad", at(1, "10:00"), at(1, "11:00"))]


def test_session_values_are_shared_across_channels_and_url_is_lowercased_after_max(
    house,
):
    rows = [
        play(at(1), channel="web", web_url="B"),
        play(at(2), channel=None, web_url="_A"),
        play(at(3), channel=""),
    ]
    properties_df = session_properties(house(play_feed_1=rows).play_events())
    assert values(properties_df, "first_channel", "web_url") == [("web", "_a")] * 2
    assert len(set(values(properties_df, "id"))) == 2


def test_instances_are_ranked_per_feed_date_but_dated_by_event_time(house):
    rows = [
        social(at(1, "10:00"), "u"),
        social(at(1, "10:00"), "u", country_code="XB"),
        social(at(1, "11:00"), "u"),
        social(at(1, "10:00"), "u", date=day(2)),
        social(at(1, "12:00"), "u", date=day(3)),
        social(at(1, "09:00"), "u", event="ad_show"),
        social(at(1, "09:00"), "u", social_session_id=None),
    ]
    assert values(
        house(social_feed=rows).all_instances(), "date", "time", "country_code"
    ) == [
        (day(1), at(1, "10:00"), "XA"),
        (day(1), at(1, "10:00"), "XB"),
        (day(1), at(1, "12:00"), "XA"),
    ]


def test_creators_include_tied_users_and_exclude_reset_clock_events(house):
    reset_clock_event = social(datetime(1970, 1, 1, tzinfo=UTC), "3", date=day(2))
    creators_df = house(
        social_feed=[
            social(at(2), "1"),
            social(at(2), "2"),
            social(at(3), "4"),
            reset_clock_event,
        ],
        play_feed_1=[
            play(at(5)),
            play(at(1), user_id=2, play_session_id="p2", channel="web"),
        ],
    ).creators()
    assert values(creators_df, "user_id", "acquisition_date") == [
        ("1", day(5)),
        ("2", None),
    ]


def test_interactions_exclude_creation_event_and_other_countries(house):
    rows = [social(at(1, "08:00"), "host"), social(at(1), "abroad", country_code="XB")]
    rows += [
        social(at(day_number), user)
        for day_number in (1, 2)
        for user in ("host", "guest", None)
    ]
    assert values(house(social_feed=rows).interactions(), "session_age", "user_id") == [
        (0, "guest"),
        (1, None),
        (1, "guest"),
        (1, "host"),
    ]


def test_metrics_give_each_ad_full_attribution_and_count_old_sessions_only_in_totals(
    house,
):
    warehouse = house(
        play_feed_1=[play(at(1))],
        social_feed=[
            social(at(1, "08:00"), "1"),
            social(at(1), "2"),
            social(at(9), "2"),
            social(at(9), None),
        ],
        acquisition_labels=[
            label("1"),
            label("1"),
            label("1", "summer", game="go"),
            label("1", None),
            label("2"),
        ],
    )
    metrics_df = campaign_metrics(warehouse.interactions(), warehouse.labels())
    count_columns = (
        "total_social_installs_new",
        "total_users_age0",
        "total_social_retarget",
        "d7_social_retarget",
    )
    assert values(metrics_df, "date_interaction", "campaign_name", *count_columns) == [
        (day(1), "spring", 1, 1, 1, 0),
        (day(1), "summer", 1, 1, 1, 0),
        (day(9), "spring", 0, 0, 1, 0),
        (day(9), "summer", 0, 0, 1, 0),
    ]
