import pytest

from quarry.operators import warehouse
from quarry.plans import cells, staff
from tests.oracle import assert_same

CASES = [
    (cells.cell_table_scan, cells.CELL_TABLE_SCAN_SQL),
    (cells.cell_table_get, cells.CELL_TABLE_GET_SQL),
    (cells.cell_table_upsert, cells.CELL_TABLE_UPSERT_SQL),
    (staff.staff_staged_load, staff.STAFF_STAGED_LOAD_SQL),
    (staff.staff_salary_by_city, staff.STAFF_SALARY_BY_CITY_SQL),
    (staff.staff_lookup_by_id, staff.STAFF_LOOKUP_BY_ID_SQL),
    (staff.staff_high_earners, staff.STAFF_HIGH_EARNERS_SQL),
    (staff.staff_city_earners, staff.STAFF_CITY_EARNERS_SQL),
    (staff.staff_schema_evolution, staff.STAFF_SCHEMA_EVOLUTION_SQL),
    (staff.staff_keyed_load, staff.STAFF_KEYED_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_upsert_twice_changes_nothing(spark, odd, tmp_path):
    from pyspark.sql import functions as F
    from quarry.operators.keyed import CellStore
    writes = cells.puts(spark, odd)
    store = CellStore(spark, str(tmp_path / "cells"))
    store.upsert("a", writes.where(F.col("version") % 2 == 0))
    store.upsert("b", writes.where(F.col("version") % 2 == 1))
    first = sorted(store.current().collect())
    store.upsert("b", writes.where(F.col("version") % 2 == 1))
    assert sorted(store.current().collect()) == first
    assert first == sorted(cells.cell_table_scan(spark, odd).collect())


def test_schema_evolution_keeps_rows_and_rejects_second_add(spark, sf001):
    report = {}
    cols = staff.staff_schema_evolution(spark, sf001, database="staffdb_evolution", report=report)
    assert [tuple(r) for r in cols.collect()][-1] == (5, "city", "string", "city name")
    assert report == {"city_added": True, "duplicate_add_accepted": False}
    table = spark.table("staffdb_evolution.staff")
    assert table.count() == staff.staff_rows(spark, sf001).count()
    assert table.where("city IS NOT NULL").count() == 0
    assert table.where("salary <> round(salary)").count() == 0  # whole amounts survive the widening
    info = spark.catalog.getTable("staffdb_evolution.staff")
    assert info.description == "staff records"


def test_compaction_keeps_the_same_table(spark, odd, tmp_path):
    from pyspark.sql import functions as F
    from quarry.operators.keyed import CellStore
    writes = cells.puts(spark, odd)
    store = CellStore(spark, str(tmp_path / "cells"), compact_every=2)
    for part in range(5):
        store.upsert(f"p{part}", writes.where(F.pmod(F.col("version"), F.lit(5)) == part))
    kinds = [kind for _, _, kind, _ in store.table.log()]
    assert kinds.count("base") >= 1 and kinds.count("delta") == 5
    assert sorted(store.current().collect()) == sorted(cells.cell_table_scan(spark, odd).collect())


def test_resolution_matches_brute_force_on_built_rows(spark):
    from quarry.operators import keyed
    # Built rows: a hot cell with many versions, a tie at the top version,
    # a tie below the top, null values, null versions and negative versions.
    rows = [("hot", "f", "q", f"v{i % 7}", i) for i in range(200)]
    rows += [("tie", "f", "q", "a", 5), ("tie", "f", "q", "b", 5), ("tie", "f", "q", "c", 4),
             ("low", "f", "q", "x", 3), ("low", "f", "q", "y", 2), ("low", "f", "q", "z", 2),
             ("same", "f", "q", "s", 9), ("same", "f", "q", "s", 9),
             ("nullv", "f", "q", None, 8), ("nullv", "f", "q", "kept", 1),
             ("onlynull", "f", "q", None, 1),
             ("nullver", "f", "q", "old", None), ("nullver", "f", "q", "new", 0),
             ("allnullver", "f", "q", "p", None), ("allnullver", "f", "q", "r", None),
             ("neg", "g", "q", "m", -4), ("neg", "g", "q", "n", -3)]
    writes = spark.createDataFrame(rows, keyed.CELL_SCHEMA)
    best: dict = {}
    for key, fam, qual, value, version in rows:
        if value is None:
            continue
        best.setdefault((key, fam, qual), []).append((version, value))
    want_current, want_conflicts = set(), set()
    for cell, writes_of_cell in best.items():
        versions = [v for v, _ in writes_of_cell if v is not None]
        top = max(versions) if versions else None
        values = {value for v, value in writes_of_cell if v == top}
        if len(values) == 1:
            want_current.add((*cell, values.pop(), top))
        else:
            want_conflicts.add((*cell, top))
    state = keyed.resolve(writes)
    assert {tuple(r) for r in keyed.current_cells(state).collect()} == want_current
    assert {tuple(r) for r in keyed.conflicts(state).collect()} == want_conflicts
    # Resolving the resolved state again changes nothing.
    assert sorted(keyed.resolve(state).collect()) == sorted(state.collect())


# Made-up writes: one cell with two values at its newest version.
PUTS = [("1", "profile", "name", "Ana", 1), ("1", "profile", "name", "Eva", 2), ("2", "profile", "name", "Leo", 3), ("2", "profile", "name", "Lea", 3)]
PUTS_SCHEMA = "row_key string, family string, qualifier string, value string, version bigint"


def test_kept_store_takes_new_writes(spark, tmp_path):
    spark.createDataFrame(PUTS, PUTS_SCHEMA).write.parquet(str(tmp_path / "cell_puts.parquet"))
    first = cells.cell_table_upsert(spark, str(tmp_path), cutoff=1, store_path=str(tmp_path / "store"))
    assert [r.value for r in first.collect()] == ["Eva"]
    spark.createDataFrame([("1", "profile", "name", "Ida", 9)], PUTS_SCHEMA).write.mode("append").parquet(str(tmp_path / "cell_puts.parquet"))
    again = cells.cell_table_upsert(spark, str(tmp_path), cutoff=1, store_path=str(tmp_path / "store"))
    assert [r.value for r in again.collect()] == ["Ida"]


def test_conflicting_cells_are_stored(spark, tmp_path):
    from quarry.streaming import feeds
    spark.createDataFrame(PUTS, PUTS_SCHEMA).write.parquet(str(tmp_path / "cell_puts.parquet"))
    cells.cell_table_scan(spark, str(tmp_path), str(tmp_path / "scan"))
    feeds.cell_put_stream_apply(spark, str(tmp_path), str(tmp_path / "stream"))
    spark.createDataFrame([("7,Ana,Clerk,10,Lom",), ("7,Ana,Cook,10,Lom",)], "line string").write.parquet(str(tmp_path / "staff_lines.parquet"))
    staff.staff_keyed_load(spark, str(tmp_path), store_path=str(tmp_path / "staff"))
    for folder, want in (("scan", ("2", "name")), ("stream/conflicts", ("2", "name")), ("staff/conflicts", ("7", "job"))):
        assert [(r.row_key, r.qualifier) for r in spark.read.parquet(str(tmp_path / folder)).collect()] == [want]


def test_schema_evolution_is_the_same_on_every_run(spark, tmp_path):
    # The second salary has more digits than the first table's type.
    spark.createDataFrame([("1,Ana,Cook,10.6,Lom",), ("2,Leo,Cook,99999999999,Lom",)], "line string").write.parquet(str(tmp_path / "staff_lines.parquet"))
    for _ in range(2):
        staff.staff_schema_evolution(spark, str(tmp_path), database="staffdb_twice")
        assert sorted((r.id, r.salary, r.city) for r in spark.table("staffdb_twice.staff").collect()) == [(1, 11.0, None), (2, None, None)]


def test_latest_listing(spark, odd, sf001):
    for base in (odd, sf001):
        assert_same(staff.staff_latest_listing(spark, base), base, staff.STAFF_LATEST_LISTING_SQL)


def test_a_stop_at_any_statement_leaves_a_readable_table(spark):
    warehouse.ensure_database(spark, "versions")
    rows = [(1, 10), (2, None)]

    class Stopped(Exception):
        pass

    class Stopping:
        """The session, until a number of SQL statements have been run."""

        def __init__(self, statements):
            self.left = statements

        def __getattr__(self, name):
            return getattr(spark, name)

        def sql(self, text):
            if text.startswith(("CREATE", "ALTER")):
                self.left -= 1
                if self.left < 0:
                    raise Stopped
            return spark.sql(text)

    for statements in range(6):
        name = f"versions.t{statements}"
        table = warehouse.VersionedTable(spark, name)
        table.create("a INT, b INT COMMENT \"it's b\"", "some rows")
        table.overwrite(spark.createDataFrame(rows, "a int, b int"))
        stopping = warehouse.VersionedTable(Stopping(statements), name)
        try:
            stopping.change_type("b", "double")
            stopping.add_column("c", "string", "new")
        except Stopped:
            assert statements < 4
        assert sorted((r.a, r.b) for r in spark.table(name).collect() if r.b) == [(1, 10)]
        table.change_type("b", "double")
        if "c" not in spark.table(name).columns:
            table.add_column("c", "string", "new")
        assert [(c.name, c.dataType, c.description) for c in spark.catalog.listColumns(name)] == [
            ("a", "int", None), ("b", "double", "it's b"), ("c", "string", "new")]
        assert {tuple(r) for r in spark.table(name).collect()} == {(1, 10.0, None), (2, None, None)}
        assert spark.catalog.getTable(name).description == "some rows"
        with pytest.raises(warehouse.ColumnExistsError):
            table.add_column("c", "string")
