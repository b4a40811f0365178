"""Test that the business report and ad-hoc SQL never write to the warehouse."""

from __future__ import annotations

import pytest

from recadero.plans.reporting import (
    answer_questions,
    business_report,
    query_warehouse,
    warehouse_sql,
)
from recadero.sources.schemas import SourceError
from recadero.sources.store import MissingTableError
from recadero.warehouse.model import SERVICE_ID


def test_missing_warehouse_raises_without_creating_files(spark, tmp_path):
    missing_path = tmp_path / "absent"
    target = tmp_path / "report"
    with pytest.raises(
        MissingTableError, match="absent holds no published table Dim_Fecha"
    ):
        answer_questions(spark, missing_path, target)
    with pytest.raises(MissingTableError):
        query_warehouse(spark, missing_path, "SELECT 1")
    with pytest.raises(SourceError, match="found no warehouse"):
        business_report(spark, missing_path, target)
    assert list(tmp_path.iterdir()) == []
