"""Check that lateness under the observed watermark is independent of read order."""

import pytest

from tests.compare import assert_rows_equal
from tests.inputs import timestamp_at, ms, write_tables
from tidetable.plans.audit.lateness import audit_counts_by_observed_watermark
from tidetable.sinks.batch_tables import read_output
from tidetable.sources.tables import AUDIT_TRAIL

# Message ID -> (arrival time, event time) in seconds. Message 2 closes the window for second 0, so
# message 3 is late. Messages 1 (earlier arrival) and 4 (same arrival time as 2) are on time.
RECORDS = {1: (10, 0), 2: (20, 19), 3: (200, 0), 4: (20, 0)}
READ_ORDERS = {"closer_last": [[1, 3, 4], [2]], "closer_first": [[2], [3], [1, 4]]}


@pytest.mark.parametrize("job", READ_ORDERS)
def test_lateness_depends_on_earlier_arrivals_regardless_of_read_order(
    side_by_side, tmp_path, job
):
    def check(spark, name):
        output = tmp_path / name / "output"
        for batch in READ_ORDERS[name]:
            rows = [
                (
                    msg_id,
                    timestamp_at(arrival_sec),
                    msg_id,
                    "Ann",
                    "Customer",
                    "Query",
                    ms(event_sec),
                    1,
                    1,
                )
                for msg_id, (arrival_sec, event_sec) in RECORDS.items()
                if msg_id in batch
            ]
            source = write_tables(tmp_path / name / "input", {AUDIT_TRAIL: rows})
            counts = audit_counts_by_observed_watermark(spark, source, output)
        assert_rows_equal(counts, [(timestamp_at(0), 2, 1), (timestamp_at(19), 1, 0)])
        late_df = read_output(spark, f"{output}/late")
        assert_rows_equal(
            late_df.select("msg_id", "closed_at"), [(3, timestamp_at(20))]
        )

    side_by_side(check, job)
