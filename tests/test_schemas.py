"""Declared table schemas agree with what Parquet inference finds in the test tables."""

import os

import pytest

from ledgerline.sources.schemas import TABLE_SCHEMAS
from ledgerline.sources.tables import read_table, table_path

from .conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_declared_schemas_match_files(spark, folder):
    path = os.path.join(data_root(), folder)
    for name in TABLE_SCHEMAS:
        inferred = spark.read.parquet(table_path(path, name)).schema
        declared = read_table(spark, path, name).schema
        assert [(f.name, f.dataType) for f in declared] == [(f.name, f.dataType) for f in inferred], name
