"""Reports on archive deliveries and stored contributions, checked on small made-up rows."""

import datetime as dt

from commitlake import jobs
from commitlake.operators import gold, silver
from events import bronze


def at(text):
    return dt.datetime.fromisoformat(text)


def test_delivery_report_counts_what_lands(spark, small_dir):
    landed = jobs.land_archive_files(spark, small_dir).collect()
    report = jobs.archive_delivery_report(spark, small_dir).collect()
    assert sum(r.landed_lines for r in report) == len(landed)
    assert sum(r.invalid_lines for r in report) == sum(not r.is_valid_json for r in landed)
    assert sum(r.files for r in report) == len({r.file_name for r in landed})
