"""Warehouse catalog and storage accounting over metastore tables and a file listing.

Metastore tables are small next to the file listing, which grows with the
warehouse; every step here is a join or grouped aggregate, and the one
prefix match (a file lies under a location) is turned into an equi-join by
exploding each file path into its ancestor folders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.operators.aggregates import ordered_concat

# Report codes of table types.
TABLE_TYPE_CODES = {"MANAGED_TABLE": 0, "EXTERNAL_TABLE": 1, "VIRTUAL_VIEW": 2}
OTHER_TABLE_TYPE = 3


def kilobytes(total_bytes: Column) -> Column:
    """Bytes / 1024 rounded half up to three decimals, as decimal(19,3), computed exactly."""
    b = total_bytes.cast("decimal(38,0)")
    milli = F.floor((b * 2000 + 1024) / 2048)
    return (milli.cast("decimal(38,0)") / 1000).cast("decimal(19,3)")


def partition_key_lists(keys: DataFrame) -> DataFrame:
    """Per table, partition column names in key order joined by ',' and their number."""
    return ordered_concat(keys, ["tbl_id"], "pkey_name", "integer_idx", "part_cols")


def table_catalog(tbls: DataFrame, dbs: DataFrame, sds: DataFrame, keys: DataFrame,
                  columns: DataFrame) -> DataFrame:
    """One row per table with database, owners, location, partition columns and column count.

    Partition keys and columns are aggregated per table / column set before
    they are joined, so each join meets at most one row per key.
    """
    db = dbs.select("db_id", F.col("name").alias("db_name"), F.col("owner_name").alias("db_owner"))
    sd = sds.select("sd_id", "cd_id", "location")
    parts = partition_key_lists(keys).select("tbl_id", "part_cols")
    ncols = columns.groupBy("cd_id").agg(F.count(F.lit(1)).alias("cols_num"))
    t = (tbls.join(db, "db_id", "left").join(sd, "sd_id", "left").join(parts, "tbl_id", "left")
         .join(ncols, "cd_id", "left"))
    return t.select("tbl_id", "db_name", "tbl_name", "tbl_type", "db_owner", F.col("owner").alias("tbl_owner"),
                    "location", "part_cols", F.col("cols_num").cast("bigint"), "create_time",
                    F.date_format(F.timestamp_seconds("create_time"), "yyyy-MM-dd").alias("create_day"))


def partition_catalog(partitions: DataFrame, tbls: DataFrame, dbs: DataFrame, sds: DataFrame) -> DataFrame:
    """One row per partition of a known table, with database, table and location."""
    t = tbls.select("tbl_id", "db_id", "tbl_name")
    db = dbs.select("db_id", F.col("name").alias("db_name"))
    sd = sds.select("sd_id", "location")
    return (partitions.select("part_id", "tbl_id", "sd_id").join(t, "tbl_id")
            .join(db, "db_id", "left").join(sd, "sd_id", "left")
            .select("part_id", "tbl_id", "db_name", "tbl_name", "location"))


def folders_above(path: Column) -> Column:
    """Every folder that a file lies in: the parts of its path before each '/'."""
    pieces = F.split(path, "/", -1)
    above = F.transform(F.sequence(F.lit(1), F.greatest(F.size(pieces) - 1, F.lit(1))),
                        lambda i: F.array_join(F.slice(pieces, 1, i), "/"))
    return F.when(path.contains("/"), F.array_distinct(above))


def registered_folders(sds: DataFrame) -> DataFrame:
    """Distinct non-empty ``location`` with ``folder``, the location without one trailing '/'."""
    return (sds.select("location").filter(F.col("location").isNotNull() & (F.col("location") != ""))
            .distinct().withColumn("folder", F.regexp_replace("location", r"/\z", "")))


def location_usage(files: DataFrame, sds: DataFrame) -> DataFrame:
    """Kilobytes stored under each distinct non-empty location (0 when none).

    A file lies under location L when its path starts with L + '/'; one
    trailing '/' of L is ignored. Each file path is exploded into the folders
    above it, so matching is an equi-join on the folder.
    """
    locs = registered_folders(sds)
    up = files.select("length", F.explode(folders_above(F.col("path"))).alias("folder"))
    # Summing per folder first collapses the busiest folders map-side before any join.
    sums = up.groupBy("folder").agg(F.sum("length").alias("bytes"))
    return (locs.join(sums, "folder", "left")
            .select("location", kilobytes(F.coalesce(F.col("bytes"), F.lit(0))).alias("disk_usage_kb")))


def partition_usage(catalog: DataFrame, usage: DataFrame, analyze: bool = True,
                    only_tables: Sequence[str] | None = None) -> DataFrame:
    """Each partition's stored kilobytes, or -1.000 when it is not measured."""
    measured = F.lit(analyze) & F.col("location").isNotNull()
    if only_tables is not None:
        measured = measured & F.concat_ws(".", "db_name", "tbl_name").isin(list(only_tables))
    kb = F.coalesce(F.col("disk_usage_kb"), F.lit(0).cast("decimal(19,3)"))
    return (catalog.join(usage, "location", "left")
            .select("part_id", "tbl_id", "db_name", "tbl_name", "location",
                    F.when(measured, kb).otherwise(F.lit(-1).cast("decimal(19,3)"))
                    .cast("decimal(19,3)").alias("disk_usage_kb")))


def table_type_code(tbl_type: Column) -> Column:
    code = None
    for name, value in TABLE_TYPE_CODES.items():
        code = F.when(tbl_type == name, value) if code is None else code.when(tbl_type == name, value)
    return code.otherwise(OTHER_TABLE_TYPE)


def table_usage_report(catalog: DataFrame, part_usage: DataFrame, usage: DataFrame, day: str) -> DataFrame:
    """Daily per-table storage report.

    Managed tables report the size of their location; external tables the
    sum of their partitions, or their location when they have none; views and
    other types 0. A negative size becomes 0.
    """
    per_table = part_usage.groupBy("tbl_id").agg(F.count(F.lit(1)).alias("n_parts"),
                                                F.sum("disk_usage_kb").alias("parts_kb"))
    t = (catalog.withColumn("code", table_type_code(F.col("tbl_type")))
         .join(per_table, "tbl_id", "left").join(usage, "location", "left"))
    loc_kb = F.coalesce(F.col("disk_usage_kb"), F.lit(0))
    has_parts = F.coalesce(F.col("n_parts"), F.lit(0)) > 0
    size = (F.when(F.col("code") == 0, loc_kb)
            .when(F.col("code") == 1, F.when(has_parts, F.col("parts_kb")).otherwise(loc_kb))
            .otherwise(F.lit(0)))
    size = F.greatest(F.coalesce(size, F.lit(0)), F.lit(0)).cast("decimal(19,3)")
    parts = F.when(F.col("code").isin(0, 1), F.coalesce(F.col("n_parts"), F.lit(0))).otherwise(F.lit(0))
    return t.select(F.lit(day).cast("date").alias("day"), "tbl_id", "db_name", "tbl_name",
                    F.col("code").cast("int").alias("tbl_type"), "db_owner", "tbl_owner", "location", "part_cols",
                    "cols_num", F.timestamp_seconds("create_time").alias("tbl_create_time"),
                    parts.cast("bigint").alias("load_part_num"), size.alias("disk_usage_kb"))


def unregistered_and_empty(files: DataFrame, registered: DataFrame) -> DataFrame:
    """Folders whose files no registered location owns, and registered locations that hold no file.

    Files are first summed per folder. A folder belongs to every location that is
    the folder itself or lies above it, so both directions are equi-joins on the
    folders above: one drops the owned folders, the other the locations in use.
    """
    in_folder = F.regexp_extract("path", r"(?s)\A(.*)/", 1)
    folders = files.filter(F.col("path").contains("/")).groupBy(in_folder.alias("path")).agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("length").alias("bytes"), F.max("mtime").alias("last_modified"))
    locations = registered_folders(registered).select(F.col("folder").alias("owner")).distinct()
    above = folders.select("path", F.explode(folders_above(F.concat("path", F.lit("/")))).alias("owner"))
    owned = above.join(locations, "owner", "left_semi").select("path").distinct()
    loose = folders.join(owned, "path", "left_anti").select(
        F.lit("unregistered").alias("kind"), "path", "n_files", kilobytes(F.col("bytes")).alias("disk_usage_kb"),
        "last_modified")
    empty = locations.join(above.select("owner").distinct(), "owner", "left_anti").select(
        F.lit("empty").alias("kind"), F.col("owner").alias("path"), F.lit(0).cast("bigint").alias("n_files"),
        F.lit(0).cast("decimal(19,3)").alias("disk_usage_kb"), F.lit(None).cast("timestamp").alias("last_modified"))
    return loose.unionByName(empty)


def storage_growth(reports: DataFrame) -> DataFrame:
    """Each table's reported size on every report day beside that of the report day before.

    A table missing from one of the two snapshots has a row too, and counts as 0
    there; a null size gives a null change. Each report row serves its own day and
    the following one, so a single grouping brings the two sizes together.
    """
    days = reports.select("day").distinct()
    order = Window.orderBy("day")
    pairs = days.select("day", F.lag("day").over(order).alias("prev_day"), F.lead("day").over(order).alias("next_day"))
    size = F.struct("db_name", "tbl_name", "disk_usage_kb")
    rows = reports.join(pairs, "day").select("tbl_id", F.explode(F.array(
        F.struct("day", "prev_day", size.alias("now"), F.lit(None).cast(
            "struct<db_name:string,tbl_name:string,disk_usage_kb:decimal(19,3)>").alias("then")),
        F.struct(F.col("next_day").alias("day"), F.col("day").alias("prev_day"), F.lit(None).cast(
            "struct<db_name:string,tbl_name:string,disk_usage_kb:decimal(19,3)>").alias("now"), size.alias("then"))
    )).alias("r")).select("tbl_id", "r.*")
    both = (rows.filter(F.col("day").isNotNull() & F.col("prev_day").isNotNull())
            .groupBy("day", "prev_day", "tbl_id").agg(F.max("now").alias("now"), F.max("then").alias("then")))
    named = F.coalesce("now", "then")

    def counted(side: str) -> Column:
        return F.when(F.col(side).isNull(), F.lit(0)).otherwise(F.col(f"{side}.disk_usage_kb"))

    return both.select("day", "prev_day", "tbl_id", named["db_name"].alias("db_name"), named["tbl_name"].alias("tbl_name"),
                       F.col("then.disk_usage_kb").alias("prev_kb"), F.col("now.disk_usage_kb").alias("disk_usage_kb"),
                       (counted("now") - counted("then")).cast("decimal(20,3)").alias("change_kb"))


def storage_forecast(reports: DataFrame, ahead: int = 30) -> DataFrame:
    """Each table's size ``ahead`` days after the latest report, on the straight line that fits its reports best.

    Reports without a size don't count. A table with one report keeps that size, and
    a falling line ends at 0. The regression sums are built before the shuffle, so a
    table costs one row per task whatever its history.
    """
    sized = reports.filter(F.col("disk_usage_kb").isNotNull())
    target = F.date_add(sized.agg(F.max("day")).scalar(), ahead)
    size, day = F.col("disk_usage_kb").cast("double"), F.unix_date("day").cast("double")
    trends = sized.groupBy("tbl_id").agg(
        F.max("day").alias("last_day"), F.max_by("disk_usage_kb", "day").alias("last_kb"),
        F.avg(size).alias("mean_kb"), F.avg(day).alias("mean_day"), F.regr_slope(size, day).alias("slope"))
    forecast = F.col("mean_kb") + F.coalesce("slope", F.lit(0.0)) * (F.unix_date("target_day") - F.col("mean_day"))
    return trends.withColumn("target_day", target).select(
        "tbl_id", "last_day", "last_kb", "target_day", F.greatest(forecast, F.lit(0.0)).alias("forecast_kb"))
