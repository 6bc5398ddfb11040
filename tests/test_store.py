"""The change store against a dictionary, and what it writes and keeps."""

from __future__ import annotations

import random

from tidewatch.plans.store import ChangeStore, newest

SCHEMA = "key string, value long, step long"


def test_steps_write_what_changes_and_few_partitions_stay(spark, tmp_path):
    r, want = random.Random(1), {}
    store = ChangeStore(spark, str(tmp_path / "table"), newest("key", "step"))
    assert store.read(SCHEMA).count() == 0
    written, put = [], store._put

    def counted(rows):
        written.append((found := put(rows))[1])
        return found

    store._put = counted
    for step, n in enumerate([64, 4, 1, 0, 2, 9]):
        changes = {f"k{r.randrange(200)}": (r.randrange(9), step) for _ in range(n)}
        want |= changes
        store.add(spark.createDataFrame([(k, *v) for k, v in changes.items()], SCHEMA), mark=f"step {step}")
        assert store.state.mark == f"step {step}"
        sizes = store.state.sizes
        assert all(a > 2 * b for a, b in zip(sizes, sizes[1:]))
    assert {x.key: (x.value, x.step) for x in store.read(SCHEMA).collect()} == want
    assert sum(written[1:]) < 3 * 16 + 30  # the first, large partition was never written again
    assert len(list((tmp_path / "table" / "log").glob("turn=*"))) <= 4
