"""Jobs whose result plain SQL can state are compared with DuckDB over the same
tables, on the regular tables and on the odd ones (nulls, repeats, repeated keys)."""

from __future__ import annotations

import pytest

from support import as_multiset, duck
from lakekit.plans import  runlog, shop


@pytest.fixture(scope="module")
def ducks(sf01, odd):
    return {"sf0.01": (sf01, duck(sf01)), "odd": (odd, duck(odd))}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_item_pivot_matches_sql_by_column_name(spark, ducks, folder):
    """Pivot columns follow the catalog's row order, which differs between folders;
    rows are compared by column name."""
    root, con = ducks[folder]
    got = shop.order_item_pivot(spark, root)
    cur = con.execute(shop.ORDER_ITEM_PIVOT_SQL)
    names = [d[0] for d in cur.description]
    want = [dict(zip(names, r)) for r in cur.fetchall()]
    assert sorted(got.columns) == sorted(names)
    got_rows = sorted((tuple(sorted(r.asDict().items())) for r in got.collect()), key=repr)
    want_rows = sorted((tuple(sorted(d.items())) for d in want), key=repr)
    assert got_rows == want_rows


def test_lineage_matches_sql(spark, ducks):
    for root, con in ducks.values():
        got = as_multiset(runlog.runlog_lineage(spark, root).collect())
        assert got == as_multiset(con.execute(runlog.LINEAGE_SQL).fetchall())
