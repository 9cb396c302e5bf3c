"""Tests for commits, drafts and partial rewrites of stored tables."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starmart.operators.stacking import create_literal_df
from starmart.sources.scratch import new_scratch_path
from starmart.sources.store import Store
from tests.comparing import collect_sorted_tuples


def make_committed_store(spark, target, df) -> Store:
    store = Store(spark, target)
    store.replace("numbers", df)
    store.commit()
    return store


def test_commit_publishes_changes_atomically(spark, target):
    writer = make_committed_store(spark, target, spark.range(2))
    snapshot_df = writer.read("numbers")
    writer.replace("numbers", spark.range(5))
    writer.append("more", spark.range(1))
    assert Store(spark, target).read("numbers").count() == 2
    assert "more" not in Store(spark, target)

    writer.commit()
    reader = Store(spark, target)
    assert (reader.read("numbers").count(), reader.read("more").count()) == (5, 1)
    assert snapshot_df.count() == 2


def test_commit_from_stale_snapshot_is_rejected(spark, target):
    stale_writer = Store(spark, target)
    stale_writer.replace("numbers", spark.range(9))
    make_committed_store(spark, target, spark.range(2))
    with pytest.raises(FileExistsError):
        stale_writer.commit()
    assert Store(spark, target).read("numbers").count() == 2


def test_draft_is_not_visible_until_resumed_and_committed(spark, target):
    writer = make_committed_store(spark, target, spark.range(2))
    writer.append("numbers", spark.range(3))
    writer.notes["step"] = 1
    writer.save_draft()

    next_writer = Store(spark, target)
    assert (next_writer.read("numbers").count(), next_writer.draft_notes) == (
        2,
        {"step": 1},
    )
    next_writer.resume_draft()
    next_writer.commit()
    reader = Store(spark, target)
    assert (reader.read("numbers").count(), reader.draft_notes) == (5, None)


def test_append_rejects_schema_mismatch(spark, target):
    store = make_committed_store(spark, target, spark.range(1))
    with pytest.raises(ValueError, match="numbers holds"):
        store.append("numbers", spark.range(1).select(col("id").cast("string")))


def test_rewrite_replaces_only_buckets_with_matching_keys(spark, tmp_path, as_if_large):
    ids = [-1, 5, 2**21, 2**21 + 1, 2**40, 2**63 - 1]
    store = Store(spark, str(tmp_path / "name with spaces"))
    df = create_literal_df(spark, zip(ids), "id long")
    store.create("numbers", df.schema, bucket_by="id")
    store.replace("numbers", df)
    folders_before = set(store.folders("numbers"))
    keys_df = create_literal_df(spark, zip([2**21, 2**40]), "id long")
    store.rewrite(
        "numbers", keys_df, lambda stored_df: stored_df.join(keys_df, "id", "left_anti")
    )
    store.commit()

    reader = Store(spark, store.root)
    assert collect_sorted_tuples(reader.read("numbers")) == list(
        zip([-1, 5, 2**21 + 1, 2**63 - 1])
    )
    assert (
        len(folders_before),
        len(folders_before & set(reader.folders("numbers"))),
    ) == (4, 2)


def test_compaction_limits_folder_count_across_batches(spark, target):
    def sum_by_date(df):
        return df.groupBy("date").agg(F.sum("n").alias("n"))

    for batch_id in range(1, 19):
        store = Store(spark, target)
        assert store.last_batch("feed") == (batch_id - 1 or -1) and store.claim_batch(
            "feed", batch_id
        )
        batch_df = create_literal_df(
            spark, [(date(2024, 1 + batch_id % 2, 1), batch_id)], "date date, n long"
        )
        store.accumulate("totals", batch_df, ["date"], sum_by_date)
        store.append("log", batch_df)
        store.commit()
        assert len(store.folders("totals")) <= 2
        assert len(store.folders("log")) == batch_id.bit_count()
    assert collect_sorted_tuples(store.read("totals"), "n") == [(81,), (90,)]
    assert collect_sorted_tuples(store.read("log"), "n") == list(zip(range(1, 19)))
    assert store.notes == {"batches.feed": [[1, 18]]}


def test_late_batch_is_not_treated_as_duplicate(spark, target):
    store = Store(spark, target)
    claims = [
        store.claim_batch("feed", batch_id) for batch_id in (1, 5, 3, 3, 2, 1, 4, 2, 0)
    ]
    assert claims == [True, True, True, False, True, False, True, False, True]
    assert store.last_batch("feed") == 5


def test_committed_batch_cannot_be_claimed_again(spark, target):
    store = Store(spark, target)
    assert store.claim_batch("feed", 0)
    assert Store(spark, target).claim_batch("feed", 0)
    store.commit()
    assert not Store(spark, target).claim_batch("feed", 0)
    assert Store(spark, target).claim_batch("other feed", 0)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path, second_path = (Path(new_scratch_path(spark, "trial")) for _ in range(2))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_path != second_path
    assert first_path.parent == Path(checkpoint_dir)
