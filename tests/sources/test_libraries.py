"""Tables of several folders, named as ``library.table``."""

from __future__ import annotations

import pytest

from capweave.plans.extracts.jobs import cross_library_sql
from capweave.sources.libraries import Libraries, UnknownTableError
from capweave.sources.schemas import MissingColumnsError
from capweave.sources.tables import store_by_decade
from tests.support import (
    assert_rows_equal,
    day,
    get_physical_plan,
    table,
    write_sources,
)


@pytest.fixture(scope="module")
def libraries(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("libraries")
    old_dir = write_sources(root / "old", float_factors=[(1, 0.5), (2, 1.0), (3, None)])
    new_dir = write_sources(root / "new one", float_factors=[(1, 0.75)])
    notes = table(spark, "date date, `day.text` string", [("1999-01-29", "1999/2/1")])
    store_by_decade(notes, new_dir, "Notes")
    return Libraries(spark, {"old": old_dir, "New": new_dir})


def test_query_resolves_same_named_tables_and_preserves_all_columns(spark, libraries):
    query = """
        SELECT old.iwf, b.iwf, b.iwf * 2.0, 'new.missing' AS note  -- old.absent
        FROM old.float_factors AS old JOIN `NEW`.Float_Factors AS b USING (permno)
        WHERE permno IN :wanted
    """
    result = cross_library_sql(spark, "", query, libraries.folders, {"wanted": [1, 2]})
    assert result.columns == ["iwf", "iwf_2", "(iwf * 2.0)", "note"]
    assert_rows_equal(result, [(0.5, 0.75, 1.5, "new.missing")])
    assert [database.name for database in spark.catalog.listDatabases()] == ["default"]


def test_query_prunes_partitions_and_parses_date_columns(libraries):
    query = "SELECT * FROM new.notes WHERE decade = 1990"
    notes = libraries.query(query, date_columns=["day.text"])
    assert "PartitionFilters: [isnotnull(decade" in get_physical_plan(notes)
    assert_rows_equal(notes, [(day("1999-01-29"), day("1999-02-01"), 1990)])
    assert_rows_equal(libraries.table("new.notes", ["day.text"]), [("1999/2/1",)])


def test_projection_and_limit_are_pushed_down(libraries):
    selected = libraries.table("old.float_factors", ["iwf"], limit=2)
    for df in (selected, libraries.query("SELECT iwf FROM old.float_factors", limit=2)):
        plan = get_physical_plan(df)
        assert (
            "Limit 2" in plan
            and "Exchange" not in plan
            and "struct<iwf:double>" in plan
        )
        assert len(df.collect()) == 2
    assert libraries.table("old.float_factors").count() == 3


@pytest.mark.parametrize(
    ("name", "message"),
    [
        ("odd.msf", "library 'odd'"),
        ("old.notes", "table 'old.notes'"),
        ("msf", "library.table"),
    ],
)
def test_error_identifies_unknown_library_table_or_column(libraries, name, message):
    with pytest.raises(UnknownTableError, match=message):
        libraries.table(name)
    with pytest.raises(UnknownTableError, match=message):
        libraries.query(f"SELECT * FROM old.msf UNION ALL SELECT * FROM {name}")
    with pytest.raises(MissingColumnsError, match="colour"):
        libraries.table("old.msf", ["colour"])


def test_rejects_library_name_conflicting_with_database_or_other_library(
    spark, libraries
):
    with pytest.raises(ValueError, match="rename the library"):
        Libraries(spark, {"default": libraries.folders["old"]}).query(
            "SELECT * FROM default.msf"
        )
    with pytest.raises(ValueError, match="distinct names"):
        Libraries(spark, {"a": "here", "A": "there"})
