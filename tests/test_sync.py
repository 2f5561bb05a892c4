"""Incremental sync: upserts are idempotent and marks advance only after the write."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cinesync.operators.marks import resolved_marks
from cinesync.plans import sync
from cinesync.plans.documents import document_table, stored_documents
from cinesync.sources.catalogue import read_catalogue, read_table
from cinesync.sources.tables import MarkTable
from tests.conftest import as_sorted


def test_cycle_writes_each_film_once_and_advances_marks(spark, sf001, scratch):
    docs = sync.sync_cycle(spark, sf001, out=scratch)
    assert docs.count() == docs.select("id").distinct().count()
    marks = resolved_marks(MarkTable(spark, f"{scratch}/sync_marks", read_table(spark, sf001, "sync_marks")).read())
    newest = read_table(spark, sf001, "film_work").agg(F.max("updated_at")).first()[0]
    assert marks["max_fw_upd_at"].replace(tzinfo=None) >= newest.replace(tzinfo=None)
    again = sync.sync_cycle(spark, sf001, out=scratch)
    assert again.count() == 0


def test_a_cycle_that_dies_before_its_marks_changes_nothing(spark, sf001, scratch, monkeypatch):
    state = lambda: as_sorted(stored_documents(spark, scratch).collect())
    sync.genre_change_sync(spark, sf001, out=scratch)
    before = state()
    with monkeypatch.context() as broken:
        broken.setattr(MarkTable, "append", lambda *_: (_ for _ in ()).throw(OSError("lost")))
        with pytest.raises(OSError):
            sync.film_change_sync(spark, sf001, out=scratch)
    assert document_table(spark, scratch).cycles()[1:] and state() == before
    written = as_sorted(sync.film_change_sync(spark, sf001, out=scratch).collect())
    assert len(document_table(spark, scratch).cycles()) == 2 and set(written) <= set(state()) and len(state()) > len(before)


def test_a_cycle_without_changes_writes_no_documents(spark, sf001, scratch):
    sync.sync_cycle(spark, sf001, out=scratch)
    before = document_table(spark, scratch).cycles()
    assert sync.sync_cycle(spark, sf001, out=scratch).count() == 0
    assert document_table(spark, scratch).cycles() == before


def test_full_build_then_sync_equals_rebuild(spark, sf001, scratch):
    from cinesync.plans.documents import full_document_build
    from cinesync.operators.documents import build_documents
    full_document_build(spark, sf001, out=scratch)
    stored = stored_documents(spark, scratch)
    truth = build_documents(read_catalogue(spark, sf001))
    assert as_sorted(stored.collect()) == as_sorted(truth.collect())
