"""The feature stream's keyed state against brute force over invented events."""

from __future__ import annotations

import random

from ledgerlens.operators.features import MICROS, WINDOWS
from ledgerlens.streaming.stream_features import HOUR, PAGE, THIRTY_DAYS, RecentEvents


class Entries(dict):
    """Keyed map state held in memory."""

    getValue, updateValue, removeKey = dict.get, dict.__setitem__, dict.pop

    def iterator(self):
        return iter(list(self.items()))


def test_windows_match_brute_force_and_entries_stay_small():
    rng, hours, pages, seen, now = random.Random(4), Entries(), Entries(), [], 10**15
    for batch in range(40):
        recent = RecentEvents(hours, pages)
        for _ in range(rng.choice([1, 30, 700])):
            now += rng.choice([0, MICROS, 40 * MICROS, HOUR // 3 if batch % 4 == 0 else 1])
            for k, (_, secs) in enumerate(WINDOWS):
                inside = [a for t, a in seen if t > now - secs * MICROS]
                expect = [len(inside), sum(inside), sum(a % 100 == 0 for a in inside)]
                assert recent.after(now - secs * MICROS, k).tolist() == expect
            late = now - rng.randrange(2 * HOUR) if rng.random() < 0.1 else now
            seen.append((late, float(rng.choice([50, 100, 300, 7]))))
            recent.add([late], [seen[-1][1]])
        recent.save(now)
        now += rng.choice([0, 0, 26 * HOUR])
    assert max(len(times) for times, _ in pages.values()) <= PAGE < len(seen)
    assert min(hour for hour, in hours) * HOUR > seen[-1][0] - THIRTY_DAYS - HOUR
    assert {hour for hour, _ in pages} == {hour for hour, in hours}
