import pytest
from pyspark.sql import DataFrameWriter

from tests.comparison import assert_rows_equal, create_df
from watchmill.errors import DatabaseError
from watchmill.session import session_settings
from watchmill.sources.database import (
    FolderDatabase,
    JdbcDatabase,
    get_configured_database,
    create_temp_database,
)

SCHEMA = "Contract string, Total bigint"
OLD_ROWS = [("old", 1)]
NEW_ROWS = [
    ("", None),
    (None, -(2**63)),
    ("bóng đá 🎬 " * 400, 7),
    *((f"c{n} ", n) for n in range(30)),
]


@pytest.fixture(params=["jdbc", "folder"])
def database(request, spark, tmp_path):
    if request.param == "jdbc":
        return create_temp_database(spark)
    return FolderDatabase(spark, str(tmp_path))


def list_table_names(database):
    tables_df = database.read("SYS.SYSTABLES").filter("TABLETYPE = 'T'")
    return [row["TABLENAME"] for row in tables_df.collect()]


def test_replace_creates_then_overwrites_table(spark, database):
    database.check()
    for rows in (OLD_ROWS, NEW_ROWS, NEW_ROWS, []):
        database.replace("summary", create_df(spark, SCHEMA, rows))
        assert_rows_equal(database.read("summary"), rows)


def test_failed_load_preserves_existing_rows_and_drops_staging_table(spark):
    database = create_temp_database(spark)
    int_column_writer = create_df(spark, SCHEMA, OLD_ROWS).write.option(
        "createTableColumnTypes", "Total INT"
    )
    int_column_writer.jdbc(database.url, "summary")
    with pytest.raises(DatabaseError):
        database.replace("summary", create_df(spark, SCHEMA, NEW_ROWS))
    assert_rows_equal(database.read("summary"), OLD_ROWS)
    assert list_table_names(database) == ["SUMMARY"]


def test_duplicate_rows_from_task_retry_are_not_published(spark, monkeypatch):
    database = create_temp_database(spark)
    original_jdbc = DataFrameWriter.jdbc
    write_counts = iter([2, 1])

    def write_first_load_twice(self, url, table, mode, properties):
        for _ in range(next(write_counts) if mode == "append" else 1):
            original_jdbc(self, url, table, mode, properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_first_load_twice)
    database.replace("summary", create_df(spark, SCHEMA, NEW_ROWS))
    assert_rows_equal(database.read("summary"), NEW_ROWS)


def test_check_raises_for_unreachable_database(spark, tmp_path):
    for database in (
        JdbcDatabase(spark, "jdbc:none:"),
        FolderDatabase(spark, f"{tmp_path}/gone"),
    ):
        with pytest.raises(DatabaseError):
            database.check()


def test_rejects_sql_injection_and_path_traversal_in_table_names(spark, database):
    for name in ("t; DROP TABLE u", "../t"):
        with pytest.raises(ValueError, match="table name"):
            database.replace(name, create_df(spark, SCHEMA, OLD_ROWS))


def test_reads_config_from_session_with_environment_fallback(spark, monkeypatch):
    assert get_configured_database(spark) is None
    # The URL and credentials are dummy test values.
    monkeypatch.setenv("WATCHMILL_JDBC_URL", "jdbc:mysql://db.invalid/tv")
    monkeypatch.setenv("WATCHMILL_JDBC_USER", "from-environment")
    monkeypatch.setenv("WATCHMILL_JDBC_PASSWORD", "made-up")
    with session_settings(spark, {"spark.watchmill.jdbc.user": "from-session"}):
        database = get_configured_database(spark)
    assert database.url == "jdbc:mysql://db.invalid/tv"
    assert database.properties == {"user": "from-session", "password": "made-up"}
