"""Compaction plans: every small file once, no group too large, no two groups of a folder that fit together."""

import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from kiln.operators.compaction import TARGET_BYTES, compaction_plan
from kiln.plans import warehouse


def check_plan(rows, listing, target):
    small = {path: size for path, size in listing
             if size and 0 < size < target and path.rpartition("/")[2][:1] not in ("_", ".")}
    assert sorted(r.path for r in rows) == sorted(small)
    groups = defaultdict(lambda: defaultdict(list))
    for r in rows:
        assert r.folder == r.path.rpartition("/")[0]
        groups[r.folder][r.group_no].append(r)
    for found in groups.values():
        assert sorted(found) == list(range(1, len(found) + 1))
        sizes = []
        for members in found.values():
            sizes.append(sum(small[r.path] for r in members))
            assert {r.group_bytes for r in members} == {sizes[-1]}
        sizes.sort()
        assert sizes[-1] <= target
        assert len(sizes) == 1 or sizes[0] + sizes[1] > target


@pytest.mark.parametrize("which", ["sf", "odd"])
@pytest.mark.parametrize("target", [TARGET_BYTES, 1_000_000])
def test_plan_of_the_file_listing(spark, request, which, target):
    d = request.getfixturevalue(which)
    files = pq.read_table(f"{d}/fs_files.parquet").to_pylist()
    check_plan(warehouse.compaction_plan(spark, d, target).collect(), [(f["path"], f["length"]) for f in files], target)


@pytest.mark.parametrize("largest", [4, 40, 100])
def test_one_busy_folder_over_many_tasks(spark, largest):
    """Sizes from 1 to a bound, most of them in one folder; names and folders are made up."""
    draw = random.Random(largest)
    listing = [(f"{draw.choice(['/hot'] * 9 + ['/cold', '', '/a b/c'])}/f{i}", draw.randint(1, largest))
               for i in range(3000)]
    listing += [("loose", 5), ("/hot/_SUCCESS", 0), ("/hot/.x.crc", 9), ("/hot/_tmp", 9), ("/hot/full", 100), ("/hot/", 7)]
    files = spark.createDataFrame(listing, "path string, length long").repartition(37)
    check_plan(compaction_plan(files, 100).collect(), listing, 100)


def test_no_files(spark):
    assert compaction_plan(spark.createDataFrame([], "path string, length long")).collect() == []
