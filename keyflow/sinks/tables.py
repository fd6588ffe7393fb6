"""Merging keyed totals into SQL tables.

:func:`merge_totals` states the merge as a DataFrame (update matching rows,
insert new keys, delete nothing), so it can rewrite a Parquet table as a new
version. :func:`jdbc_merge` does the same against a database table: each batch
is staged with Spark's JDBC writer and merged with one ``MERGE`` statement, so
replaying a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def merge_totals(existing: DataFrame, totals: DataFrame, key: str, value: str) -> DataFrame:
    """The table after merging ``totals`` (one row per key) into ``existing``.

    Every existing row whose key matches exactly gets the new value (duplicate
    rows all do); other rows stay as they are; new keys are inserted once.
    """
    fresh = totals.select(F.col(key), F.col(value).alias("_new"))
    updated = existing.join(fresh, on=key, how="left").select(
        F.col(key), F.when(F.col("_new").isNotNull(), F.col("_new")).otherwise(F.col(value)).alias(value)
    )
    inserted = fresh.join(existing.select(key).distinct(), on=key, how="left_anti").select(
        F.col(key), F.col("_new").alias(value)
    )
    return updated.unionByName(inserted)


def write_version(df: DataFrame, table_path: str, version: int) -> str:
    """Write ``df`` as version ``version`` of a folder table; returns the version path."""
    path = f"{table_path.rstrip('/')}/version={version}"
    df.write.mode("errorifexists").parquet(path)
    return path


MERGE_TEMPLATE = (
    "MERGE INTO {table} AS t USING {staging} AS s ON t.{key} = s.{key} "
    "WHEN MATCHED THEN UPDATE SET {value} = s.{value} "
    "WHEN NOT MATCHED THEN INSERT ({key}, {value}) VALUES (s.{key}, s.{value})"
)


def jdbc_merge(
    spark: SparkSession,
    totals: DataFrame,
    url: str,
    table: str,
    key: str,
    value: str,
    properties: dict[str, str],
    staging_table: str | None = None,
) -> None:
    """Stage ``totals`` in the database and merge them into ``table`` with one statement.

    The executors write the staging table in parallel; the driver issues only
    the ``MERGE``. Use as the body of ``foreachBatch`` for streams.
    """
    staging = staging_table or f"{table}_staging"
    totals.select(key, value).write.jdbc(url, staging, mode="overwrite", properties=properties)
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    connection = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        statement = connection.createStatement()
        statement.executeUpdate(MERGE_TEMPLATE.format(table=table, staging=staging, key=key, value=value))
        statement.close()
    finally:
        connection.close()


def merge_rows(existing: DataFrame, rows: DataFrame, keys: list[str], first_by: str) -> DataFrame:
    """The table after adding ``rows`` by ``keys``: of several rows with a key, the one with the least ``first_by`` stays.

    Rows with a key that the table has from no later than theirs change nothing, so replays are harmless.
    """
    known = existing.withColumn("_new", F.lit(0)).unionByName(rows.withColumn("_new", F.lit(1)))
    whole = F.struct(*existing.columns)
    first = known.groupBy(*[F.col(k) for k in keys]).agg(F.min_by(whole, F.struct(first_by, "_new")).alias("_row"))
    return first.select("_row.*")


def latest_version(spark: SparkSession, table_path: str) -> tuple[DataFrame | None, int]:
    """The newest version of a folder table written by :func:`write_version`, and its number."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_path)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None, 0
    versions = [
        int(status.getPath().getName().split("=", 1)[1])
        for status in fs.listStatus(path)
        if status.getPath().getName().startswith("version=")
        and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
    ]
    if not versions:
        return None, 0
    newest = max(versions)
    return spark.read.parquet(f"{table_path.rstrip('/')}/version={newest}"), newest


def upsert_table(spark: SparkSession, rows: DataFrame, table_path: str, keys: list[str], first_by: str) -> DataFrame:
    """Upsert ``rows`` into the folder table at ``table_path`` as a new version; returns it.

    Readers of the previous version are not disturbed, and a failed write
    leaves no ``_SUCCESS`` marker, so that version is never read.
    """
    current, version = latest_version(spark, table_path)
    merged = rows if current is None else merge_rows(current, rows, keys, first_by)
    return spark.read.parquet(write_version(merged, table_path, version + 1))
