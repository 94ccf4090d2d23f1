"""Every query with a SQL restatement gives the same rows as DuckDB does.

The checks run on the sf0.01 extract and on the small extract with NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from tallyspark import catalog
from tallyspark.oracles import oracle_queries

from .compare import assert_same_rows
from .conftest import duck, extract_folder

QUERIES = sorted(oracle_queries())


@pytest.mark.parametrize("extract", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql(spark, name, extract):
    folder = extract_folder(extract)
    result = getattr(catalog, name)(spark, folder)
    con = duck(folder)
    expected = con.execute(oracle_queries()[name])
    want_cols = [d[0] for d in expected.description]
    want = expected.fetchall()
    assert result.columns == want_cols
    assert_same_rows(result.collect(), want, f"{name}@{extract}")
