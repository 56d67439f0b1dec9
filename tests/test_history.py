"""Test SCD Type 2 history against hand-written cases and a brute-force reference."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import groupby

import pytest

from tests.helpers import assert_same_rows, day, create_df, collect_rows
from tillhouse.operators.history import Scd2History

SCHEMA = "id string, place string, price double, day date"
HISTORY_SPEC = Scd2History(("id",), ("place", "price"), "day")

# Each case holds the snapshot places by day and the expected versions: (place, start day, end day).
CASES = {
    "change": ({1: "F", 2: "F", 3: "G"}, [("F", 1, 2), ("G", 3, None)]),
    "revert": ({1: "F", 2: "G", 3: "F"}, [("F", 1, 1), ("G", 2, 2), ("F", 3, None)]),
    "conflict in the middle": (
        {1: "F", 2: "FG", 3: "G"},
        [("F", 1, 2), ("G", 3, None)],
    ),
    "conflict at the end": ({1: "F", 2: "FG"}, [("F", 1, None)]),
    "only conflicts": ({1: "FG", 2: "GH"}, []),
    "repeated rows": ({1: "FF", 2: "FFF"}, [("F", 1, None)]),
    "long absence": ({1: "F", 900: "F"}, [("F", 1, None)]),
    "null is a value": ({1: "F", 2: [None], 3: [None]}, [("F", 1, 1), (None, 2, None)]),
    "null beside a value": ({1: ["F", None]}, []),
}


def random_snapshots(seed: int, days: range = range(-70, 70)) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for key in [None, "", *map(str, range(40))]:
        states = [(place, price) for place in ("F", "G", None) for price in (1.0, None)]
        state = rng.choice(states)
        for day_number in days:
            state = rng.choice(states) if rng.random() < 0.05 else state
            observed = rng.choice(
                [[], [state], [state], [state] * 2, [state, rng.choice(states)]]
            )
            rows += [(key, *values, day(day_number)) for values in observed]
    return rows


def states_by_day(snapshots: list[tuple]) -> dict[tuple, set]:
    states = defaultdict(set)
    for key, *state, snapshot_date in snapshots:
        if key is not None:
            states[key, snapshot_date].add(tuple(state))
    return states


def brute_force_versions(snapshots: list[tuple]) -> list[tuple]:
    states = states_by_day(snapshots)
    valid = [
        (*key_day, *states[key_day])
        for key_day in sorted(states)
        if len(states[key_day]) == 1
    ]
    starts = [next(run) for _, run in groupby(valid, lambda row: (row[0], row[2]))]
    versions = []
    for (key, valid_from, state), next_start in zip(
        starts, [*starts[1:], (None,)], strict=True
    ):
        valid_to = next_start[1] - timedelta(days=1) if next_start[0] == key else None
        versions.append((key, *state, valid_from, valid_to, valid_to is None))
    return versions


def test_versions_match_expected_cases(spark):
    snapshots, expected = [], []
    for name, (places_by_day, versions) in CASES.items():
        snapshots += [
            (name, place, 1.0, day(n))
            for n in places_by_day
            for place in places_by_day[n]
        ]
        expected += [
            (
                name,
                place,
                1.0,
                day(start_day),
                end_day and day(end_day),
                end_day is None,
            )
            for place, start_day, end_day in versions
        ]
    assert_same_rows(
        HISTORY_SPEC.versions(create_df(spark, SCHEMA, snapshots)), expected
    )


@pytest.mark.parametrize(
    "days", [range(-70, 70), range(-19790, -19650)], ids=["2024", "1970"]
)
def test_versions_match_brute_force_on_random_snapshots(spark, days):
    snapshots = random_snapshots(1, days)
    assert_same_rows(
        HISTORY_SPEC.versions(create_df(spark, SCHEMA, snapshots)),
        brute_force_versions(snapshots),
    )


def test_conflicts_returns_days_with_multiple_states(spark):
    snapshots = random_snapshots(2)
    expected = [
        key_day
        for key_day, states in states_by_day(snapshots).items()
        if len(states) > 1
    ]
    assert_same_rows(
        HISTORY_SPEC.conflicts(create_df(spark, SCHEMA, snapshots)), expected
    )


def test_handles_hot_key_with_thousands_of_states(spark):
    snapshots = [
        ("hot", "F", float(price), day(2 + price % 3)) for price in range(5000)
    ]
    snapshots += [
        ("hot", "F", 7.0, day(1)),
        ("hot", "F", 8.0, day(5)),
        ("hot", "F", 8.0, day(6)),
    ]
    assert_same_rows(
        HISTORY_SPEC.versions(create_df(spark, SCHEMA, snapshots)),
        brute_force_versions(snapshots),
    )


def test_extend_matches_full_rebuild_and_is_idempotent(spark):
    snapshots = random_snapshots(3)
    df = create_df(spark, SCHEMA, snapshots)
    incremental_df = df.where(df.day >= day(10))
    extended_df = HISTORY_SPEC.extend(
        HISTORY_SPEC.versions(df.where(df.day < day(10))), incremental_df
    )
    assert_same_rows(extended_df, brute_force_versions(snapshots))
    assert_same_rows(
        HISTORY_SPEC.extend(extended_df, incremental_df),
        brute_force_versions(snapshots),
    )


def test_outdated_keys_match_keys_with_changed_history(spark):
    changed_days = [day(-69), day(5), day(70)]
    old_rows = random_snapshots(4)
    updates = [
        row for row in random_snapshots(5, range(-70, 71)) if row[0] and row[0] < "2"
    ]
    new_rows = [row for row in old_rows if row[-1] not in changed_days]
    new_rows += [row for row in updates if row[-1] in changed_days]

    history_df = HISTORY_SPEC.versions(create_df(spark, SCHEMA, old_rows))
    outdated_df = HISTORY_SPEC.outdated_keys(
        history_df, create_df(spark, SCHEMA, new_rows), changed_days
    )

    changed_versions = set(brute_force_versions(old_rows)) ^ set(
        brute_force_versions(new_rows)
    )
    assert set(collect_rows(outdated_df)) == {
        version[:1] for version in changed_versions
    }
