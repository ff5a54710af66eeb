"""Loading compressed archive files: each once, lines unchanged, only new files opened."""

import gzip
import os

import pytest

from commitlake import jobs
from events import push


def deliver(folder, time, name, content):
    path = os.path.join(folder, f"received_at={time}")
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "wb") as file:
        file.write(content)


def test_each_file_is_loaded_once_and_unchanged(spark, scratch):
    # made-up archive files
    good = push("1")
    lines = ["\ufeff" + good, "", " \t\r", good + "\r", "a b\x0bc", "[]", good]
    folder = f"{scratch}/arrived files"
    deliver(folder, "2024-03-29 13%3A05%3A00", "f1.json.gz", gzip.compress("".join(f"{x}\n" for x in lines[:4]).encode()) + gzip.compress("\n".join(lines[4:]).encode()))
    deliver(folder, "2024-03-29 18%3A00%3A00", "f1.json.gz", gzip.compress(b"a later copy\n"))
    deliver(folder, "2024-03-29 18%3A00%3A00", "empty.json.gz", gzip.compress(b""))
    first = jobs.load_archive_folder(spark, folder, f"{scratch}/work", until="2024-03-29 13:05:00").collect()
    assert {(r.line_no, r.event_data, r.is_valid_json) for r in first} == {(1, lines[0], False), (4, lines[3], True), (5, lines[4], False), (6, "[]", False), (7, good, True)}
    assert {str(r.event_time) for r in first} == {"2024-03-29 13:05:00"}

    deliver(folder, "2024-03-29 13%3A05%3A00", "f1.json.gz", b"no gzip file any more: opening it would fail")
    deliver(folder, "2024-03-29 19%3A00%3A00", "f2.json.gz", gzip.compress(f"{good}\n".encode() * 25_000))
    second = jobs.load_archive_folder(spark, folder, f"{scratch}/work")
    assert second.count() == 25_000 and second.agg({"line_no": "max"}).first()[0] == 25_000
    assert jobs.load_archive_folder(spark, folder, f"{scratch}/work").count() == 0

    deliver(f"{scratch}/undated", "some day", "f3.json.gz", gzip.compress(b"x\n"))
    with pytest.raises(ValueError):
        jobs.load_archive_folder(spark, f"{scratch}/undated", f"{scratch}/work")
