"""Reports compared with their reference SQL, run by DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from leadspark.plans import reports

TABLES = ["captures", "org_records", "lead_ledger", "archived_leads", "seed_lines", "suffix_rules"]


def _norm(value):
    if isinstance(value, float) and math.isnan(value):
        return None
    return value


def _duck(folder, sql):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name + '.parquet')}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(v) for v in row) for row in rel.fetchall()]


@pytest.mark.parametrize("name", sorted(reports.REFERENCE_SQL))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_report_matches_reference_sql(spark, data_dir, name, scale):
    folder = os.path.join(data_dir, scale)
    cols, expected = _duck(folder, reports.REFERENCE_SQL[name])
    df = getattr(reports, name)(spark, folder)
    assert df.columns == cols
    got = [tuple(_norm(v) for v in row) for row in df.collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
