"""Test that every posting is routed to a shard with its set's values, directly or via a relay."""

import random

import numpy as np
import pytest

from tests.compare import assert_rows_equal
from tidetable.llm.postings import (
    FAN_OUT_SETTING,
    POSTINGS_PER_SALT_SETTING,
    search_index,
)
from tidetable.llm.ragged import as_structs
from tidetable.session import create_local_dataframe

ENTRIES_SCHEMA = "set_id bigint, size int, prefix array<bigint>, is_open boolean, marks array<bigint>"


@pytest.mark.parametrize("fan_out", [3, 10**6])
def test_sharding_preserves_postings_with_hot_token(spark, configure, fan_out):
    configure(FAN_OUT_SETTING, fan_out)
    configure(POSTINGS_PER_SALT_SETTING, 40)
    rng = random.Random(0)
    prefixes = [[*rng.sample(range(-99, 0), rng.randrange(6)), 7] for _ in range(200)]
    rows = [
        (n, len(prefix), prefix, n % 3 > 0, [-n] * len(prefix))
        for n, prefix in enumerate([*prefixes, []])
    ]

    def list_postings(shard):
        last_marks = shard.sets["marks"][np.cumsum(shard.sets["size"]) - 1]
        yield as_structs(
            set_id=shard.sets["set_id"][shard.owners],
            token=shard.tokens,
            position=(shard.sizes - shard.reaches) // 2,
            mark=last_marks[shard.owners],
        )

    schema = "set_id bigint, token bigint, position bigint, mark bigint"
    entries_df = create_local_dataframe(spark, rows, ENTRIES_SCHEMA).repartition(2)
    postings_df = search_index(
        entries_df, 100, list_postings, schema, across_lanes=False
    )
    expected = [
        (n, token, pos, -n)
        for n, prefix in enumerate(prefixes)
        for pos, token in enumerate(prefix)
    ]
    assert_rows_equal(postings_df, expected)
