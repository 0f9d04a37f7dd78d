"""Regrouped batches hold every row once and never cut a group."""

import numpy as np
import pyarrow as pa

from relaykit.llm.grouped import whole_groups


def test_groups_stay_whole():
    rng = np.random.default_rng(0)
    for _ in range(200):
        numbers = np.sort(rng.integers(0, 30, rng.integers(1, 200)))
        cuts = np.sort(rng.integers(0, len(numbers), 5))
        batches = [pa.record_batch({"g": part}) for part in np.split(numbers, cuts)]
        tables = [t["g"].to_numpy() for t in whole_groups(iter(batches), "g", int(rng.integers(1, 50)))]
        assert np.concatenate(tables).tolist() == numbers.tolist()
        assert sum(len(set(t)) for t in tables) == len(set(numbers))
    assert list(whole_groups(iter([]), "g")) == []
