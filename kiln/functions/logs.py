"""Parsers for warehouse service log lines, as column expressions.

Metastore audit lines look like
``2024-03-01 00:53:00,331 INFO HiveMetaStore.audit: ugi=U<TAB>ip=A<TAB>cmd=get_table : db=D tbl=T``
and catalog daemon lines like
``I0301 00:20:20.359496 89524 CatalogServiceCatalog.java:1202] Loading metadata for: D.T``.
Fields are the pieces between runs of spaces (tabs count as spaces for the
metastore log); field numbers below are 1-based.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.functions.values import computed_once

# Markers of metastore audit lines.
AUDIT_MARKER = "HiveMetaStore.audit:"
LIST_DATABASES = "get_all_databases"
GET_TABLE = "get_table : db="
SERVICE_MARKER = "HiveMetaStore:"
NOT_ADDING_PARTITION = "Not adding partition"
# Reads of this database are the monitoring service's own and are not audited.
EXCLUDED_DB_PREFIX = "db=cloudera"
METASTORE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss,SSS"
CATALOG_TIME_FORMAT = "yyyyMMdd HH:mm:ss.SSSSSS"

# Catalog daemon phrases, in matching order, with their event kind and command type.
CATALOG_PHRASES = [
    ("Invalidating all metadata", "start_load", 0),
    ("Invalidated all metadata", "end_load", 0),
    ("Loading metadata for:", "start_load", 1),
    ("Fetching partition metadata from the Metastore:", "start_fetch", 1),
    ("Fetched partition metadata from the Metastore:", "end_fetch", 1),
    ("Loaded metadata for:", "end_load", 1),
]


def strict_time(text: Column, time_format: str) -> Column:
    """The time in ``text``, or null unless it has a digit for every letter of the format."""
    digits = "".join("[0-9]" if c.isalpha() else "[" + c + "]" for c in time_format)
    return F.when(text.rlike(rf"\A{digits}\z"), F.try_to_timestamp(text, F.lit(time_format)))


def fields(text: Column) -> Column:
    return F.split(text, " +", -1)


def field(parts: Column, n: int) -> Column:
    return F.get(parts, n - 1)


def last_field_after(parts: Column, prefix: str) -> Column:
    """Text after ``prefix`` in the last field that starts with it."""
    matching = F.filter(parts, lambda f: f.startswith(prefix))
    last = F.try_element_at(matching, F.lit(-1))
    return F.substring(last, len(prefix) + 1, 1 << 30)


def _followed_by(text: Column, first: str, later: str) -> Column:
    """``first`` occurs and ``later`` occurs somewhere after it."""
    return text.rlike(r"(?s)\Q" + first + r"\E.*\Q" + later + r"\E")


def metastore_event(text: Column, excluded_db_prefix: str = EXCLUDED_DB_PREFIX) -> Column:
    """Struct (cmd_type, ugi, db_name, tbl_name, event_time) or null for other lines."""
    null = F.lit(None).cast("string")

    def event(line: Column) -> Column:
        cmd_type, parts = line["cmd_type"], line["parts"]
        event_time = strict_time(F.concat_ws(" ", field(parts, 1), field(parts, 2)), METASTORE_TIME_FORMAT)
        ugi = F.when(cmd_type == 1, last_field_after(parts, "ugi=")).otherwise(null)
        db = (F.when(cmd_type == 1, last_field_after(parts, "db="))
              .when(cmd_type == 2, F.regexp_replace(last_field_after(parts, "dbName:"), ",", "")).otherwise(null))
        tbl = (F.when(cmd_type == 1, last_field_after(parts, "tbl="))
               .when(cmd_type == 2, F.regexp_replace(last_field_after(parts, "tableName:"), ",", "")).otherwise(null))
        return F.struct(cmd_type.alias("cmd_type"), ugi.alias("ugi"), db.alias("db_name"), tbl.alias("tbl_name"),
                        event_time.alias("event_time"))

    def audited(norm: Column) -> Column:
        is_list = norm.contains(AUDIT_MARKER) & norm.contains(LIST_DATABASES)
        is_read = _followed_by(norm, AUDIT_MARKER, GET_TABLE) & ~_followed_by(norm, AUDIT_MARKER, excluded_db_prefix)
        is_part = _followed_by(norm, SERVICE_MARKER, NOT_ADDING_PARTITION)
        line = F.struct(F.when(is_list, 0).when(is_read, 1).when(is_part, 2).alias("cmd_type"),
                        fields(norm).alias("parts"))
        return computed_once(line, event)

    found = computed_once(F.regexp_replace(text, "\t", " "), audited)
    return computed_once(found, lambda e: F.when(e["cmd_type"].isNotNull() & e["event_time"].isNotNull(), e))


def catalog_event(text: Column, as_of: dt.date) -> Column:
    """Struct (thread_id, cmd_type, kind, db_name, tbl_name, event_time) or null.

    Catalog lines carry no year: it is that of ``as_of``, or the year before
    when the month and day would fall after ``as_of``.
    """
    null = F.lit(None).cast("string")

    def event(line: Column) -> Column:
        parts, cmd, mmdd = line["parts"], line["phrase"]["cmd_type"], F.substring(field(line["parts"], 1), -4, 4)
        this_year = F.try_to_date(F.concat(F.lit(str(as_of.year)), mmdd), "yyyyMMdd")
        year = F.when(this_year > F.lit(as_of), F.lit(as_of.year - 1)).otherwise(F.lit(as_of.year))
        stamp = F.concat(year.cast("string"), mmdd, F.lit(" "), field(parts, 2))
        last = F.try_element_at(parts, F.lit(-1))
        db = F.when(cmd == 1, F.substring_index(last, ".", 1)).otherwise(null)
        tbl = F.when((cmd == 1) & last.contains("."),
                     F.regexp_extract(last, r"(?s)^[^.]*\.(.*)$", 1)).otherwise(null)
        return F.struct(field(parts, 3).alias("thread_id"), cmd.alias("cmd_type"), line["phrase"]["kind"].alias("kind"),
                        db.alias("db_name"), tbl.alias("tbl_name"),
                        computed_once(stamp, lambda s: strict_time(s, CATALOG_TIME_FORMAT)).alias("event_time"))

    def phrase(line: Column) -> Column:
        found = None
        for words, kind, cmd in CATALOG_PHRASES:
            named = F.struct(F.lit(kind).alias("kind"), F.lit(cmd).alias("cmd_type"))
            found = F.when(line.contains(words), named) if found is None else found.when(line.contains(words), named)
        return F.struct(found.alias("phrase"), fields(line).alias("parts"))

    found = computed_once(computed_once(text, phrase), event)
    return computed_once(found, lambda e: F.when(e["kind"].isNotNull() & e["event_time"].isNotNull(), e))


def parsed(records: DataFrame, event: Column, *columns: str) -> DataFrame:
    """``columns`` and the fields of ``event`` for each record that has one.

    As rows of a generator the events are computed once, whatever is filtered or selected later.
    """
    found = F.filter(F.array(event), lambda e: e.isNotNull())
    return records.select(*columns, F.explode(found).alias("_event")).select(*columns, "_event.*")
