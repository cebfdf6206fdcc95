"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from ledgerlake.plans import documents, filings, prices, ratios, statements
from ledgerlake.plans.reference_sql import reference_sql
from tests.compare import assert_same_rows, duck_rows, spark_rows

MODULES = [prices, filings, statements, ratios, documents]

# Columns compared where the query leaves a choice open: duplicate accessions that tie on
# filed date and ticker may keep either copy, so only the deciding columns are compared.
COMPARED = {"dedupe_filing_metadata": [0, 2, 4]}


def _job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(reference_sql()))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, scale):
    import os

    root = os.path.join(data_dir, scale)
    got = spark_rows(_job(name)(spark, root))
    want = duck_rows(reference_sql()[name], root)
    if name in COMPARED:
        got = [tuple(r[i] for i in COMPARED[name]) for r in got]
        want = [tuple(r[i] for i in COMPARED[name]) for r in want]
    assert_same_rows(got, want)
