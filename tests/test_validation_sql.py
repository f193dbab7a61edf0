"""The Spark validation reports equal the DuckDB statements of the same rules,
on the sample tables and on the table copy with nulls and repeats."""

import pytest

from tests.compare import assert_same_rows
from tidemark.plans import stage, validation
from tidemark.plans import validation_sql as sql
from tidemark.plans.mart import mart_frame

CASES = [
    ("clientes_rejections_standard", validation.clientes_rejections_standard, sql.CLIENTES_REJECTIONS_STANDARD),
    ("clientes_valid_standard", validation.clientes_valid_standard, sql.CLIENTES_VALID_STANDARD),
    ("valid_customer_keys", validation.valid_customer_keys, sql.VALID_CUSTOMER_KEYS),
    ("enderecos_rejections_standard", validation.enderecos_rejections_standard, sql.ENDERECOS_REJECTIONS_STANDARD),
    ("enderecos_valid_standard", validation.enderecos_valid_standard, sql.ENDERECOS_VALID_STANDARD),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,statement", CASES, ids=[c[0] for c in CASES])
def test_validation_matches_sql(spark, data_root, folder, name, query, statement):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(query(spark, data_dir), data_dir, statement)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_snapshots_and_mart_match_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    snap_c, snap_e = stage.snapshots(spark, data_dir)
    assert_same_rows(snap_c, data_dir, sql.STAGE_CLIENTES)
    assert_same_rows(snap_e, data_dir, sql.STAGE_ENDERECOS)
    assert_same_rows(mart_frame(spark, data_dir), data_dir, sql.MART)
