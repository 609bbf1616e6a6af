"""Cached dimensions are reused while the inputs are unchanged and rebuilt when a file changes."""

from __future__ import annotations

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq

from salesyard.plans.warehouse import session_star, star_from_bronze
from salesyard.sources.bronze import BRONZE_TABLES


def _copy_tables(src: str, dst: str) -> None:
    for name in BRONZE_TABLES:
        shutil.copyfile(os.path.join(src, f"{name}.parquet"), os.path.join(dst, f"{name}.parquet"))


def test_session_star_reuses_and_rebuilds(spark, data_root, scratch):
    _copy_tables(os.path.join(data_root, "sf0.001"), scratch)
    first = session_star(spark, scratch)
    assert session_star(spark, scratch) is first

    # One more current product version, with a new product number, appended to the products file.
    path = os.path.join(scratch, "crm_prd_info.parquet")
    table = pq.read_table(path)
    extra = {c: [None] for c in table.column_names}
    extra.update(prd_id=[987654321], prd_key=["AC-HE-ZZ-9999"], prd_nm=["Extra Item"], prd_cost=[10])
    pq.write_table(pa.concat_tables([table, pa.table(extra, schema=table.schema)]), path)

    second = session_star(spark, scratch)
    assert second is not first
    assert second.products.rows == first.products.rows + 1
    fresh = star_from_bronze(spark, scratch)
    key_of = lambda star: sorted(tuple(r) for r in star.products.df.collect())
    assert key_of(second) == key_of(fresh)
