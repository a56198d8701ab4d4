"""Planning which small files of a folder to rewrite together as one larger file."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.session import new_work_dir

TARGET_BYTES = 128 * 1024 * 1024


def _filled(batches: Iterator[pd.DataFrame], target: int) -> Iterator[pd.DataFrame]:
    """Adds ``pack``, the first item of the pack that an item goes into, to items sorted by folder."""
    folder, pack, filled = None, 0, 0
    for batch in batches:
        packs = np.empty(len(batch), dtype="int64")
        for i, (name, item, size) in enumerate(zip(batch["folder"], batch["item"], batch["bytes"])):
            if name != folder or filled + size > target:
                folder, pack, filled = name, item, 0
            filled += size
            packs[i] = pack
        yield batch.assign(pack=packs)


def fill_packs(items: DataFrame, target: int) -> DataFrame:
    """Items (item, folder, bytes) of each partition put into packs of at most ``target`` bytes, one open at a time.

    Items over half the target stay alone, so that of the packs a partition makes for a
    folder, all but one are over half full.
    """
    alone = F.col("bytes") * 2 > target
    schema = items.withColumn("pack", F.lit(0).cast("bigint")).schema
    shared = items.filter(~alone).sortWithinPartitions("folder", "item").mapInPandas(
        lambda batches: _filled(batches, target), schema)
    return items.filter(alone).withColumn("pack", F.col("item")).unionByName(shared)


def compaction_plan(files: DataFrame, target: int = TARGET_BYTES) -> DataFrame:
    """The small files of a listing (path, length) with the group of its folder that each is to be merged into.

    Small are files above 0 and below ``target`` bytes whose name starts with neither
    '_' nor '.'. No group is over ``target``, and no two groups of a folder would fit
    into one.

    Two groups that are over half full never fit together. So every task first packs
    the files it reads, without a shuffle, and only what it leaves less than half full,
    at most one pack per folder and task, is packed again folder by folder. That leaves
    at most one such group in a folder; it joins the next smallest if the two fit.
    A busy folder thus costs one task a row per input split and per group, never one
    per file.
    """
    name = F.substring_index("path", "/", -1)
    small = files.filter((F.col("length") > 0) & (F.col("length") < target)
                         & ~name.startswith("_") & ~name.startswith("."))
    items = small.select("path", F.regexp_extract("path", r"(?s)\A(.*)/", 1).alias("folder"),
                         F.col("length").alias("bytes"), F.monotonically_increasing_id().alias("item"))
    # Written, so that a task that runs again can't number its files anew for only one of the uses below.
    folder = new_work_dir(files.sparkSession, "compaction")
    fill_packs(items, target).write.parquet(folder)
    packed = files.sparkSession.read.parquet(folder)

    packs = packed.groupBy("folder", F.col("pack").alias("item")).agg(F.sum("bytes").alias("bytes"))
    merged = fill_packs(packs.repartition("folder"), target)
    totals = merged.groupBy("folder", "pack").agg(F.sum("bytes").alias("bytes"),
                                                  F.collect_list("item").alias("items"))
    in_folder = Window.partitionBy("folder")
    ranked = totals.withColumn("place", F.row_number().over(in_folder.orderBy("bytes", "pack")))
    ranked = ranked.withColumns({
        "smallest_two": F.sum(F.when(F.col("place") <= 2, F.col("bytes"))).over(in_folder),
        "n_groups": F.count("pack").over(in_folder)})
    joined = (F.col("n_groups") > 1) & (F.col("smallest_two") <= target)
    groups = ranked.select(
        F.explode("items").alias("pack"),
        F.when(joined, F.greatest(F.col("place") - 1, F.lit(1))).otherwise(F.col("place")).alias("group_no"),
        F.when(joined & (F.col("place") <= 2), F.col("smallest_two")).otherwise(F.col("bytes")).alias("group_bytes"))
    return packed.join(groups, "pack").select("path", "folder", "group_no", "group_bytes")
