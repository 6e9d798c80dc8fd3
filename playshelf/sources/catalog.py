"""Register stored tables in the Spark catalog for SQL users and reporting tools."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from playshelf.sources.folder import Folder
from playshelf.sources.stored import StoredTable


def register_tables(
    spark: SparkSession,
    database: str,
    location: str,
    tables: Mapping[str, StoredTable],
    published_paths: Mapping[str, str],
) -> None:
    """Register the current version of each unpartitioned table as `<database>.<name>`.

    Views are used because replacing one switches the data, schema and comments atomically.
    Views for names in `published_paths` read the published directory, so they always match it.
    """
    location = Folder(spark, location).full_path()
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {_quote_string(location)}"
    )
    for name, table in tables.items():
        (current_path,) = table.folders()
        data_path = Folder(spark, published_paths.get(name, current_path)).full_path()
        columns_ddl = ", ".join(
            _quote_identifier(field.name)
            + _comment_clause(field.metadata.get("comment"))
            for field in table.read().schema
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {_quote_identifier(database)}.{_quote_identifier(name)} ({columns_ddl})"
            f"{_comment_clause(table.properties().get('description'))} "
            f"AS SELECT * FROM parquet.{_quote_identifier(data_path)}"
        )


def _comment_clause(description: str | None) -> str:
    return f" COMMENT {_quote_string(description)}" if description else ""


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
