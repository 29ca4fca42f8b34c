"""Test consumer lag incidents on boundary cases and against a per-second brute-force reference."""

import itertools
import random

from hailstat.plans.health import consumer_lag_incidents
from tests.compare import assert_rows
from tests.rows import at, commit, message


def test_lag_incident_boundary_cases(spark, dataset):
    commits_by_group = {
        "just in time": [(0, 10), (60, 11), (159, 99)],
        "late": [(0, 10), (60.0015, 99)],
        "slow throughout": [(0, 10), (160, 11), (170, 99)],
        "slow twice": [(0, 10), (159, 11), (170, 99)],
        "stopped": [(0, 11)],
        "gone back": [(0, 99), (200, 10), (300, 99)],
        "back for no time": [(0, 99), (200, 10), (200, 99)],
        "new at the end": [(300, 0)],
    }
    data_dir = dataset(
        telemetry_messages=[
            message(0, None, msg_offset=10),
            message(100, None, msg_offset=20),
        ],
        consumer_commits=[
            commit(*entry, group)
            for group, history in commits_by_group.items()
            for entry in history
        ],
    )
    assert_rows(
        consumer_lag_incidents(spark, data_dir).drop("partition_id"),
        [
            ("late", at(60), at(60.0015), 60_001),
            ("slow throughout", at(60), at(170), 160_000),
            ("slow twice", at(60), at(159), 159_000),
            ("slow twice", at(160), at(170), 70_000),
            ("stopped", at(160), None, 200_000),
            ("gone back", at(200), at(300), 300_000),
            ("new at the end", at(300), None, 300_000),
        ],
    )


def test_lag_incidents_match_per_second_reference(spark, dataset, as_if_huge):
    rng, lag_threshold, end = random.Random(0), 7, 150
    arrivals = {
        offset: offset + rng.randrange(10) for offset in rng.sample(range(140), 60)
    }
    arrivals[999] = end
    commits, expected = [], []
    for group in "abcd":
        times = sorted(rng.choices(range(end + 1), k=30))
        history = [(time, time - rng.randrange(-5, 25)) for time in times]
        commits += [commit(*entry, group) for entry in history]

        oldest_unread = {}
        for now in range(times[0], end + 1):
            committed_offset = [offset for time, offset in history if time <= now][-1]
            oldest_unread[now] = min(
                time for offset, time in arrivals.items() if offset >= committed_offset
            )
        lagging = {
            now: now - arrival >= lag_threshold
            for now, arrival in oldest_unread.items()
        }
        runs = itertools.groupby(lagging, lagging.get)
        for period in (list(seconds) for is_lagging, seconds in runs if is_lagging):
            ended_at = None if period[-1] == end else at(period[-1] + 1)
            max_lag = max(min(now + 1, end) - oldest_unread[now] for now in period)
            expected.append((group, 0, at(period[0]), ended_at, max_lag * 1000))

    messages = [
        message(time, None, msg_offset=offset) for offset, time in arrivals.items()
    ]
    data_dir = dataset(telemetry_messages=messages, consumer_commits=commits)
    assert len(expected) > 10
    assert_rows(consumer_lag_incidents(spark, data_dir, lag_threshold), expected)
