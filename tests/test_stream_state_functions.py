"""The per-key state functions, fed many Arrow-sized batches of one key."""

import pandas as pd

from salescope.streaming import feed_stream


class FakeState:
    def __init__(self, value=None):
        self.value = value
        self.hasTimedOut = False

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    def update(self, value):
        self.value = value


def _records(ids):
    return pd.DataFrame({"feed_id": ids, "line": [f"r{i}" for i in ids]})


def test_first_delivery_is_lowest_feed_id_across_batches():
    batches = [_records([50, 40, 70]), _records([90, 10, 30]), _records([20, 60])]
    state = FakeState()
    out = pd.concat(feed_stream._flag_deliveries(("f", 1), iter(batches), state))
    assert len(out) == 8
    assert out.loc[~out.is_redelivery, "feed_id"].tolist() == [10]
    assert state.get == (10,)
    again = pd.concat(feed_stream._flag_deliveries(("f", 1), iter([_records([5])]), state))
    assert again.is_redelivery.tolist() == [True]


def test_first_deliveries_of_a_whole_file_in_one_call():
    def records(rows):
        return pd.DataFrame(rows, columns=["feed_id", "line_no"])

    def flags(frames):
        out = pd.concat(feed_stream._flag_files(("f",), iter(frames), state))
        return dict(zip(out.feed_id, out.is_redelivery))

    state = FakeState()
    assert flags([records([(5, 1), (6, 2), (7, 1)]), records([(3, 2), (8, 3)])]) == {5: False, 7: True, 6: True, 3: False, 8: False}
    assert sorted(state.get[0]) == [1, 2, 3]
    assert flags([records([(9, 3), (10, 4)])]) == {9: True, 10: False}
    assert flags([records([(11, 4)])]) == {11: True}


def test_newest_version_wins_and_retracts_the_old_one():
    def versions(rows):
        return pd.DataFrame(rows, columns=["customer_key", "order_day", "sales_amount", "arrived_us", "feed_id"])

    state = FakeState()
    first = list(feed_stream._track_versions(("SO1", 7), iter([versions([(1, 100, 50, 10, 1), (1, 100, 60, 30, 3)]), versions([(2, 100, 70, 30, 4), (1, 100, 55, 20, 2)])]), state))
    assert first[0].values.tolist() == [["SO1", 7, 2, 100, 70, 30, 4, 1]]
    second = list(feed_stream._track_versions(("SO1", 7), iter([versions([(2, 100, 80, 40, 5)])]), state))
    assert second[0].weight.tolist() == [-1, 1]
    assert second[0].sales_amount.tolist() == [70, 80]
    stale = list(feed_stream._track_versions(("SO1", 7), iter([versions([(3, 100, 1, 35, 9)])]), state))
    assert stale == []
