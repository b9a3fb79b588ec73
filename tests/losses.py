"""Simulate executor loss in a local Spark session."""

import threading
from contextlib import contextmanager

# Spark aborts a stage after four consecutive attempts end in fetch failures.
LOSSES = 3


@contextmanager
def repeated_losses(spark, seconds_between=0.4):
    """Simulate executor loss by periodically dropping shuffle output and cached RDD blocks."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()
    executor_id = spark_env.executorId()

    def simulate_losses():
        for _ in range(LOSSES):
            if stop_event.wait(seconds_between):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(executor_id)
            for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
                spark_env.blockManager().removeRdd(rdd_id)

    loss_thread = threading.Thread(target=simulate_losses)
    loss_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        loss_thread.join()
