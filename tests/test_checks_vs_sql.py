"""Quality checks, profiling and extract parsing match their DuckDB statements."""

from __future__ import annotations

import os

import pytest

from salesyard.operators.quality_sql import QUALITY_SQL
from salesyard.plans import jobs
from salesyard.sources.extracts_sql import EXTRACT_SQL
from tests.compare import duck_over, duck_rows, spark_rows

STATEMENTS = {**QUALITY_SQL, **EXTRACT_SQL}
FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_check_matches_sql(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    cols, expected = duck_rows(duck_over(base), STATEMENTS[name])
    df = getattr(jobs, name)(spark, base)
    assert df.columns == cols
    got = spark_rows(df, cols)
    assert len(got) == len(expected)
    assert got == expected
