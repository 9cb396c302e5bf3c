"""Tests for reading operational tables from files and databases, and writing to a database."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from starmart.maintenance.members import repair_late_members
from starmart.maintenance.periods import backfill_services
from starmart.plans.incidents import reports
from starmart.reports.demand import services_by_month
from starmart.sources.operational import (
    ParquetSource,
    SourceError,
    open_source,
)
from starmart.warehouse.tables import Warehouse
from tests.comparing import collect_sorted_tuples


def test_verify_reports_all_schema_errors(spark, tmp_path):
    pq.write_table(pa.table({"id": ["1"]}), tmp_path / "usuario.parquet")
    with pytest.raises(SourceError) as exc_info:
        ParquetSource(spark, str(tmp_path)).verify(["usuario", "sede"])
    assert str(exc_info.value).split("; ") == [
        "column usuario.id is string, not bigint",
        "column usuario.sede_id is missing",
        f"table sede is missing from {tmp_path}",
    ]


def test_int32_ids_and_extra_columns_are_accepted(spark, tmp_path):
    arrow_table = pa.table(
        {"note": ["x"], "sede_id": [2], "id": pa.array([1], pa.int32())}
    )
    pq.write_table(arrow_table, tmp_path / "usuario.parquet")
    source = ParquetSource(spark, str(tmp_path))
    source.verify(["usuario"])
    assert collect_sorted_tuples(source.table("usuario")) == [(1, 2)]
