"""Reports that jobs write beside their tables, and landed files older than those already read."""

import glob
import os
import time
from voltaic.plans import changes, history
from voltaic.sources.tables import checkpoint_root, read_table


def newest_report(spark, job):
    folder = checkpoint_root(spark).removeprefix("file:")
    return spark.read.parquet(max(glob.glob(f"{folder}/voltaic/{job}-report/*"), key=os.path.getmtime))


def test_change_jobs_write_an_outcome_for_every_request(spark, odd):
    requests = read_table(spark, odd, "consumption_changes")
    changes.apply_consumption_changes(spark, odd)
    assert newest_report(spark, "apply_consumption_changes").count() == requests.count()
    history.backfill_meter_readings(spark, odd)
    assert newest_report(spark, "backfill_meter_readings").count() == read_table(spark, odd, "backfill_requests").count()
    history.migrate_text_dates(spark, odd)
    assert newest_report(spark, "migrate_text_dates").count() > 0
