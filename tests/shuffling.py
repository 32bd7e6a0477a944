"""Helpers for measuring shuffle volume and generating input data for those measurements."""

from contextlib import suppress
from datetime import date, timedelta
from pathlib import Path
from random import Random
from uuid import uuid4

from shelfcast.schemas import STORES
from tests import made_up

FIRST_DAY, DAYS = date(2024, 1, 1), 900


def measure_shuffle(spark, action) -> tuple[int, int]:
    """Run ``action`` and return the shuffle records and bytes written across all of its Spark jobs."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    tracker = sc.statusTracker()
    sc.setJobGroup(job_group, "measured")
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    status_store = sc._jsc.sc().statusStore()
    stages = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    return sum(stage.shuffleWriteRecords() for stage in stages), sum(
        stage.shuffleWriteBytes() for stage in stages
    )


def write_long_history(input_dir, name_bytes: int = 4) -> tuple[str, int]:
    """Write 900 days of sales for one randomly named store and return the input directory and sales row count."""
    days = [FIRST_DAY + timedelta(offset) for offset in range(DAYS)]
    sales = [
        made_up.make_sale(day, "S1", product)
        for day in days
        for product in made_up.PRICES
    ]
    stores = {STORES: [("S1", Random(1).randbytes(name_bytes).hex(), "Mall", 1.0)]}
    return made_up.write_tables(
        input_dir, made_up.make_clean_tables(sales) | stores
    ), len(sales)


def get_shuffle_file_sizes(spark) -> dict[Path, int]:
    """Return the size in bytes of each shuffle file the local session has on disk."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    sizes = {}
    for path in (
        path
        for local_dir in local_dirs
        for path in Path(local_dir).rglob("shuffle_*.data")
    ):
        with suppress(FileNotFoundError):
            sizes[path] = path.stat().st_size
    return sizes
