"""Runtime options for streaming jobs."""

from __future__ import annotations

import enum
from collections.abc import Mapping
from dataclasses import dataclass, field


class StopCondition(enum.Enum):
    """The condition that ends a run of a streaming job."""

    CAUGHT_UP = "caught-up"
    """Process the available input and stop. Open windows stay open for the next run."""

    END_OF_INPUT = "end-of-input"
    """Process the available input, then treat it as complete and close all open windows."""

    STOPPED = "stopped"
    """Run continuously until the process or one of the job's queries is stopped."""


@dataclass(frozen=True)
class StreamOptions:
    """Settings common to all streaming jobs.

    Attributes:
        until: The stop condition. By default a job with an output directory is resumable and
            stops when caught up; a job without one runs once and treats its input as complete.
        poll_interval_ms: The trigger interval of a continuously running job.
        batch_limit: The maximum number of files or Kafka messages per micro-batch.
        from_latest: Skip a topic's existing messages when the job first starts.
        wall_clock: Use the micro-batch start time as the arrival time, instead of the broker or
            file system timestamp. No record can then miss its window, and a continuously running
            job closes windows while its input is idle, but replays are not deterministic.
        clock_tolerance_ms: How long windows wait for out-of-order arrival times, such as those
            from clock skew between brokers. A record beyond this tolerance produces an extra row.
        topic: Where a publishing job sends messages: a ``kafka://`` address or a new directory.
            Defaults to ``topic`` in the job's output directory.
        batch_bytes: The approximate maximum input per source and micro-batch, if ``batch_limit``
            is unset. Defaults to 128 MB per core. Remaining input is read in later batches.
        state_partitions: The number of state store partitions, fixed for the life of the output
            directory. Defaults to the session's shuffle partitions if set, or one per core.
        client_properties: Kafka consumer and producer properties, such as
            ``security.protocol``. They are never persisted with the job.
    """

    until: StopCondition | None = None
    poll_interval_ms: int = 1_000
    batch_limit: int | None = None
    from_latest: bool = False
    wall_clock: bool = False
    clock_tolerance_ms: int = 1_000
    topic: str | None = None
    batch_bytes: int | None = None
    state_partitions: int | None = None
    client_properties: Mapping[str, str] = field(default_factory=dict, repr=False)
