"""Erasure of users, against a plain version."""

from __future__ import annotations

import pytest

from marketgraph.plans import erasure
from marketgraph.session import work_dir
from tests.conftest import duck_for


def plain(value: str | None) -> str | None:
    return value and "".join(c.lower() if c.isascii() else c for c in value.strip())


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_no_row_of_erased_users_is_left(spark, request, which):
    folder, users = request.getfixturevalue(which), ["usr_4242", " SEL_100"]
    con = duck_for(folder)
    target = work_dir(spark, "erased")
    found = {r["table_name"]: (r["rows_erased"], r["rows_kept"]) for r in erasure.erase_users(spark, folder, target, users).collect()}
    for name, columns in erasure.ID_COLUMNS.items():
        rows = con.execute(f"SELECT {', '.join(columns)} FROM {name}").fetchall()
        erased = sum(any(plain(v) in ("usr_4242", "sel_100") for v in row) for row in rows)
        assert found[name] == (erased, len(rows) - erased)
    assert found["market_events"][0] > 0
    again = erasure.erase_users(spark, target, work_dir(spark, "again"), users).collect()
    assert [r["rows_erased"] for r in again] == [0, 0, 0]


def test_spelling_variants(spark):
    values = ["usr_1", " USR_1\n", " 　Usr_1 ", "usr_11", "usr 1", "", None, "ſusr_1"]
    table = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "id string, n int")
    assert [r["n"] for r in erasure.without_users(table, ["id"], ["usr_1"]).orderBy("n").collect()] == [3, 4, 5, 6, 7]
    assert erasure.without_users(table, ["id"], []).count() == len(values)
