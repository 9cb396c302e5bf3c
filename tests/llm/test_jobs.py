import re

import pyarrow.parquet as pq
import pytest

from starmart.llm.__main__ import main
from starmart.llm.queries import chat_texts, repeated_passages, url_verdicts
from tests.comparing import get_physical_plan
from tests.event_log import capture_stages
from tests.llm.corpora import read_stored_rows


def test_cli_writes_all_result_rows(spark, sample, target):
    main(["personal_data", sample, target])
    assert len(pq.read_table(target)) == len(read_stored_rows(sample, "documents"))


@pytest.mark.parametrize("job", [chat_texts, url_verdicts])
def test_native_jobs_avoid_python_udfs_and_cross_joins(spark, sample, tmp_path, job):
    operators = set().union(
        *capture_stages(spark, tmp_path, lambda: job(spark, sample).collect())
    )
    assert "Window" in operators
    for forbidden in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop"):
        assert not [name for name in operators if forbidden in str(name)]


def test_passage_removal_shuffles_texts_once(spark, sample, tmp_path, as_if_large):
    stages = capture_stages(
        spark, tmp_path, lambda: repeated_passages(spark, sample).collect()
    )
    scan_stages = [stage for stage in stages if "documents" in stage]
    assert sum("MapInArrow" not in stage for stage in scan_stages) == 1


def test_chat_turns_are_aggregated_in_one_shuffle(spark, sample):
    rendered_df = chat_texts(spark, sample)
    rendered_df.collect()
    final_plan = get_physical_plan(rendered_df).partition("Initial Plan")[0]
    assert final_plan.count("partial_collect_set") == 1
    assert "ObjectHashAggregate(keys=[conv_id, part]" in re.sub(
        r"#\d+L?", "", final_plan
    )
