"""Warehouse catalog and daily storage reports from the metastore and the file listing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import compaction
from kiln.operators import warehouse as W
from kiln.session import new_work_dir
from kiln.sources.snapshots import read_snapshots, replace_day
from kiln.tables import read_table

REPORT_DAY = "2024-04-01"


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.table_catalog(_t(spark, data_dir, "meta_tbls"), _t(spark, data_dir, "meta_dbs"),
                           _t(spark, data_dir, "meta_sds"), _t(spark, data_dir, "meta_partition_keys"),
                           _t(spark, data_dir, "meta_columns"))


def _partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.partition_catalog(_t(spark, data_dir, "meta_partitions"), _t(spark, data_dir, "meta_tbls"),
                               _t(spark, data_dir, "meta_dbs"), _t(spark, data_dir, "meta_sds"))


def table_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One catalog row per warehouse table."""
    return _catalog(spark, data_dir).drop("create_time")


TABLE_CATALOG_SQL = """
WITH pk AS (SELECT tbl_id, string_agg(pkey_name, ',' ORDER BY integer_idx) AS part_cols FROM meta_partition_keys
            GROUP BY 1),
nc AS (SELECT cd_id, count(*) AS n FROM meta_columns GROUP BY 1)
SELECT t.tbl_id, d.name AS db_name, t.tbl_name, t.tbl_type, d.owner_name AS db_owner, t.owner AS tbl_owner,
       s.location, pk.part_cols, nc.n AS cols_num, strftime(make_timestamp(t.create_time * 1000000), '%Y-%m-%d') AS create_day
FROM meta_tbls t LEFT JOIN meta_dbs d ON d.db_id = t.db_id LEFT JOIN meta_sds s ON s.sd_id = t.sd_id
LEFT JOIN pk ON pk.tbl_id = t.tbl_id LEFT JOIN nc ON nc.cd_id = s.cd_id
"""


def partition_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per partition of a known table, with database, table and location."""
    return _partitions(spark, data_dir).drop("tbl_id")


PARTITION_CATALOG_SQL = """
SELECT p.part_id, d.name AS db_name, t.tbl_name, s.location
FROM meta_partitions p JOIN meta_tbls t ON t.tbl_id = p.tbl_id LEFT JOIN meta_dbs d ON d.db_id = t.db_id
LEFT JOIN meta_sds s ON s.sd_id = p.sd_id
"""


def partition_key_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table, its partition columns in key order, joined by ','."""
    return W.partition_key_lists(_t(spark, data_dir, "meta_partition_keys"))


PARTITION_KEY_LISTS_SQL = """
SELECT tbl_id, string_agg(pkey_name, ',' ORDER BY integer_idx) AS part_cols, count(*) AS n_keys
FROM meta_partition_keys GROUP BY 1
"""


def location_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kilobytes stored under each storage location."""
    return W.location_usage(_t(spark, data_dir, "fs_files"), _t(spark, data_dir, "meta_sds"))


LOCATION_USAGE_SQL = """
WITH l AS (SELECT DISTINCT location, regexp_replace(location, '/$', '') AS folder FROM meta_sds
           WHERE location IS NOT NULL AND location <> ''),
s AS (SELECT l.location, sum(f.length) AS b FROM l JOIN fs_files f ON starts_with(f.path, l.folder || '/') GROUP BY 1)
SELECT l.location, CAST((CAST(coalesce(s.b, 0) AS HUGEINT) * 2000 + 1024) // 2048 AS DECIMAL(38, 0)) / 1000 AS disk_usage_kb
FROM l LEFT JOIN s ON s.location = l.location
"""


def _partition_usage(spark: SparkSession, data_dir: str, analyze: bool = True,
                     only_tables: Sequence[str] | None = None) -> DataFrame:
    return W.partition_usage(_partitions(spark, data_dir), location_usage(spark, data_dir), analyze, only_tables)


def partition_usage(spark: SparkSession, data_dir: str, analyze: bool = True,
                    only_tables: Sequence[str] | None = None) -> DataFrame:
    """Each partition's stored kilobytes, or -1.000 when it is not measured."""
    return _partition_usage(spark, data_dir, analyze, only_tables).drop("tbl_id")


PARTITION_USAGE_SQL = """
WITH u AS (""" + LOCATION_USAGE_SQL + """),
pc AS (""" + PARTITION_CATALOG_SQL + """)
SELECT pc.part_id, pc.db_name, pc.tbl_name, pc.location,
       CAST(CASE WHEN pc.location IS NULL THEN -1 ELSE coalesce(u.disk_usage_kb, 0) END AS DECIMAL(19, 3)) AS disk_usage_kb
FROM pc LEFT JOIN u ON u.location = pc.location
"""


def table_usage(spark: SparkSession, data_dir: str, day: str = REPORT_DAY) -> DataFrame:
    """The per-table storage report of ``day``."""
    return W.table_usage_report(_catalog(spark, data_dir), _partition_usage(spark, data_dir),
                                location_usage(spark, data_dir), day)


def partition_usage_rows(spark: SparkSession, data_dir: str, day: str = REPORT_DAY) -> DataFrame:
    """The per-partition storage report of ``day``."""
    return partition_usage(spark, data_dir).select(F.lit(day).cast("date").alias("day"), "part_id", "db_name",
                                                   "tbl_name", "location", "disk_usage_kb")


def publish_report(spark: SparkSession, rows: DataFrame, report_root: str, day: str) -> DataFrame:
    """Replace ``day`` in the report table at ``report_root`` and return that day's rows from it."""
    replace_day(rows, report_root, day)
    return read_snapshots(spark, report_root).filter(F.col("day") == F.lit(day).cast("date")).select(*rows.columns)


def table_usage_report(spark: SparkSession, data_dir: str, report_root: str | None = None,
                       day: str = REPORT_DAY) -> DataFrame:
    """Daily table storage report, written over that day's snapshot of the report table."""
    root = report_root or new_work_dir(spark, "table-usage-report")
    return publish_report(spark, table_usage(spark, data_dir, day), root, day)


def partition_usage_report(spark: SparkSession, data_dir: str, report_root: str | None = None,
                           day: str = REPORT_DAY) -> DataFrame:
    """Daily partition storage report, written over that day's snapshot of the report table."""
    root = report_root or new_work_dir(spark, "partition-usage-report")
    return publish_report(spark, partition_usage_rows(spark, data_dir, day), root, day)


TABLE_USAGE_REPORT_SQL = """
WITH u AS (""" + LOCATION_USAGE_SQL + """),
pu AS (""" + PARTITION_USAGE_SQL + """),
pt AS (SELECT p.tbl_id, count(*) AS n, sum(x.disk_usage_kb) AS kb
       FROM meta_partitions p JOIN meta_tbls t ON t.tbl_id = p.tbl_id JOIN pu x ON x.part_id = p.part_id GROUP BY 1),
c AS (""" + TABLE_CATALOG_SQL + """),
t AS (SELECT c.*, CASE tbl_type WHEN 'MANAGED_TABLE' THEN 0 WHEN 'EXTERNAL_TABLE' THEN 1
                  WHEN 'VIRTUAL_VIEW' THEN 2 ELSE 3 END AS code FROM c)
SELECT DATE '2024-04-01' AS day, t.tbl_id, t.db_name, t.tbl_name, CAST(t.code AS INTEGER) AS tbl_type, t.db_owner,
       t.tbl_owner, t.location, t.part_cols, t.cols_num, make_timestamp(m.create_time * 1000000) AS tbl_create_time,
       CAST(CASE WHEN t.code IN (0, 1) THEN coalesce(pt.n, 0) ELSE 0 END AS BIGINT) AS load_part_num,
       CAST(greatest(CASE WHEN t.code = 0 THEN coalesce(u.disk_usage_kb, 0)
                          WHEN t.code = 1 THEN CASE WHEN coalesce(pt.n, 0) > 0 THEN pt.kb ELSE coalesce(u.disk_usage_kb, 0) END
                          ELSE 0 END, 0) AS DECIMAL(19, 3)) AS disk_usage_kb
FROM t JOIN meta_tbls m ON m.tbl_id = t.tbl_id LEFT JOIN pt ON pt.tbl_id = t.tbl_id LEFT JOIN u ON u.location = t.location
"""

PARTITION_USAGE_REPORT_SQL = """
SELECT DATE '2024-04-01' AS day, * FROM (""" + PARTITION_USAGE_SQL + """)
"""


def storage_by_database(spark: SparkSession, data_dir: str, day: str = REPORT_DAY) -> DataFrame:
    """The day's table report rolled up per database and table type, with database and grand totals.

    ``rollup`` adds one subtotal row per database (tbl_type null) and one
    grand-total row (both null); ``grouping_id`` tells them apart.
    """
    report = table_usage(spark, data_dir, day)
    return (report.rollup("db_name", "tbl_type")
            .agg(F.grouping_id().alias("level"), F.count(F.lit(1)).alias("n_tables"),
                 F.sum("load_part_num").alias("n_partitions"),
                 F.sum("disk_usage_kb").cast("decimal(38,3)").alias("disk_usage_kb")))


STORAGE_BY_DATABASE_SQL = """
WITH r AS (""" + TABLE_USAGE_REPORT_SQL + """)
SELECT db_name, tbl_type, CAST(grouping(db_name, tbl_type) AS INTEGER) AS level, count(*) AS n_tables,
       CAST(sum(load_part_num) AS BIGINT) AS n_partitions, CAST(sum(disk_usage_kb) AS DECIMAL(38, 3)) AS disk_usage_kb
FROM r GROUP BY ROLLUP (db_name, tbl_type)
"""


def idle_tables(spark: SparkSession, data_dir: str, day: str = REPORT_DAY) -> DataFrame:
    """Tables that hold storage but saw no audited metastore read and no catalog load in the logs.

    Joins the day's storage report with the distinct tables named by the
    access audit (reads) and the catalog audit (loads) through anti joins, so
    only one row per active table is shuffled, never the log itself.
    """
    from kiln.plans import bus

    report = table_usage(spark, data_dir, day).filter(F.col("disk_usage_kb") > 0)
    read = (bus.metastore_access_audit(spark, data_dir).filter(F.col("cmd_type") == 1)
            .select("db_name", "tbl_name").distinct())
    loaded = (bus.catalog_load_audit(spark, data_dir).filter(F.col("cmd_type") == 1)
              .select("db_name", "tbl_name").distinct())
    idle = (report.join(read, ["db_name", "tbl_name"], "left_anti")
            .join(loaded, ["db_name", "tbl_name"], "left_anti"))
    return idle.select("tbl_id", "db_name", "tbl_name", "tbl_type", "disk_usage_kb", "load_part_num")


def warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folders with files that no table or partition owns, and registered locations without files."""
    owners = (_t(spark, data_dir, "meta_tbls").select("sd_id")
              .unionByName(_t(spark, data_dir, "meta_partitions").select("sd_id")))
    registered = _t(spark, data_dir, "meta_sds").join(owners, "sd_id", "left_semi")
    return W.unregistered_and_empty(_t(spark, data_dir, "fs_files"), registered)


WAREHOUSE_RECONCILIATION_SQL = """
WITH l AS (SELECT DISTINCT regexp_replace(location, '/$', '') AS path FROM meta_sds
           WHERE location <> '' AND sd_id IN (SELECT sd_id FROM meta_tbls UNION ALL SELECT sd_id FROM meta_partitions)),
loose AS (SELECT regexp_replace(path, '/[^/]*$', '') AS path, length, mtime FROM fs_files f
          WHERE NOT EXISTS (SELECT 1 FROM l WHERE starts_with(f.path, l.path || '/')))
SELECT 'unregistered' AS kind, path, count(*) AS n_files,
       CAST((CAST(sum(length) AS HUGEINT) * 2000 + 1024) // 2048 AS DECIMAL(38, 0)) / 1000 AS disk_usage_kb,
       max(mtime) AS last_modified FROM loose GROUP BY path
UNION ALL SELECT 'empty', path, 0, 0, NULL FROM l
WHERE NOT EXISTS (SELECT 1 FROM fs_files f WHERE starts_with(f.path, l.path || '/'))
"""


def storage_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each table's reported storage from one report day to the next."""
    return W.storage_growth(_t(spark, data_dir, "storage_reports"))


STORAGE_GROWTH_SQL = """
WITH r AS (SELECT DISTINCT * FROM storage_reports),
d AS (SELECT day, lag(day) OVER (ORDER BY day) AS prev_day FROM (SELECT DISTINCT day FROM r)),
c AS (SELECT d.day, d.prev_day, r.* EXCLUDE (day) FROM d JOIN r ON r.day = d.day WHERE d.prev_day IS NOT NULL),
p AS (SELECT d.day, d.prev_day, r.* EXCLUDE (day) FROM d JOIN r ON r.day = d.prev_day)
SELECT coalesce(c.day, p.day) AS day, coalesce(c.prev_day, p.prev_day) AS prev_day, coalesce(c.tbl_id, p.tbl_id) AS tbl_id,
       CASE WHEN c.tbl_id IS NULL THEN p.db_name ELSE c.db_name END AS db_name,
       CASE WHEN c.tbl_id IS NULL THEN p.tbl_name ELSE c.tbl_name END AS tbl_name,
       p.disk_usage_kb AS prev_kb, c.disk_usage_kb,
       CASE WHEN c.tbl_id IS NULL THEN 0 ELSE c.disk_usage_kb END
       - CASE WHEN p.tbl_id IS NULL THEN 0 ELSE p.disk_usage_kb END AS change_kb
FROM c FULL JOIN p ON p.day = c.day AND p.tbl_id = c.tbl_id
"""


def storage_forecast(spark: SparkSession, data_dir: str, ahead: int = 30) -> DataFrame:
    """Capacity planning: each table's storage ``ahead`` days after the latest report, by the trend of its reports."""
    return W.storage_forecast(_t(spark, data_dir, "storage_reports"), ahead)


STORAGE_FORECAST_SQL = """
WITH r AS (SELECT * FROM storage_reports WHERE disk_usage_kb IS NOT NULL),
t AS (SELECT max(day) + 30 AS target_day FROM r),
x AS (SELECT r.*, t.target_day, day - t.target_day AS x, CAST(disk_usage_kb AS DOUBLE) AS y FROM r, t)
SELECT tbl_id, max(day) AS last_day, arg_max(disk_usage_kb, day) AS last_kb, any_value(target_day) AS target_day,
       greatest(0, CASE WHEN count(*) = 1 THEN max(y) ELSE
         (sum(y) * sum(x * x) - sum(x) * sum(x * y)) / (count(*) * sum(x * x) - sum(x) * sum(x)) END) AS forecast_kb
FROM x GROUP BY tbl_id
"""


def compaction_plan(spark: SparkSession, data_dir: str, target: int = compaction.TARGET_BYTES) -> DataFrame:
    """Which small files of each folder to rewrite together as one file of at most ``target`` bytes."""
    return compaction.compaction_plan(_t(spark, data_dir, "fs_files").select("path", "length"), target)
