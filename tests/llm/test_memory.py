"""Test that memory used by one step is released before the next step needs it."""

from unittest.mock import Mock

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.test_pipeline import write_corpus
from tidetable.llm import tables, tasks


@pytest.mark.parametrize("name", ["decontamination", "bpe"])
def test_stage_frees_jvm_heap_from_earlier_work(spark, tmp_path, name):
    corpus_dir = write_corpus(spark, tmp_path, [(1, "a b")])
    java_lang = spark._jvm.java.lang
    stale_object = java_lang.Object()
    weak_ref = java_lang.ref.WeakReference(stale_object)
    # Promote the object to the old generation so that frequent minor GCs cannot collect it.
    java_lang.System.gc()
    # Py4J's detach only queues the release, so it could happen after the stage has run.
    stale_object._gateway_client.garbage_collect_object(
        stale_object._target_id, enqueue=False
    )
    dict(corpus_pipeline.STAGES)[name](
        spark, tables.read(spark, corpus_dir, "documents"), corpus_dir
    )
    assert weak_ref.get() is None


def test_worker_releases_memory_after_last_batch(monkeypatch):
    release_spy = Mock(wraps=tasks.release_memory)
    monkeypatch.setattr(tasks, "release_memory", release_spy)
    batches = tasks.to_record_batches(
        iter([pa.array([{"n": 1}]), pa.array([{"n": 2}])])
    )
    observed = [(batch["n"][0].as_py(), release_spy.called) for batch in batches]
    assert observed == [(1, False), (2, False)]
    release_spy.assert_called_once()
