"""A stored count table that follows a folder's files. The texts are made up."""

import gzip
import os

from lextally.plans.corrected import refresh_folder_counts
from lextally.sinks.versioned import VersionedTable


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def counts(table):
    return {r.word: r.cnt for r in table.read().collect()}


def test_files_corrected_withdrawn_and_added(spark, tmp_dir):
    root, table = f"{tmp_dir}/in", VersionedTable(spark, f"{tmp_dir}/table")
    write(f"{root}/a b+c%20.txt", "x y x\n")
    write(f"{root}/day/b.txt", "y only\n")
    write(f"{root}/_tmp/c.txt", "hidden\n")
    write(f"{root}/empty.txt", "")
    assert refresh_folder_counts(spark, root, table) == 1
    assert counts(table) == {"x": 2, "y": 2, "only": 1}
    assert refresh_folder_counts(spark, root, table) == 1

    write(f"{root}/a b+c%20.txt", "x z\n")
    os.remove(f"{root}/day/b.txt")
    write(f"{root}/new.txt", "z\n")
    assert refresh_folder_counts(spark, root, table) == 2
    assert counts(table) == {"x": 1, "z": 2}

    # A file may come back, and one may lose all its text.
    write(f"{root}/day/b.txt", "y\n")
    write(f"{root}/new.txt", "")
    assert refresh_folder_counts(spark, root, table) == 3
    assert counts(table) == {"x": 1, "y": 1, "z": 1}


def test_only_changed_files_are_read(spark, tmp_dir):
    """The unchanged file is damaged, but keeps its time and size: reading it would fail."""
    root, table = f"{tmp_dir}/in", VersionedTable(spark, f"{tmp_dir}/table")
    os.makedirs(root)
    path = f"{root}/a.txt.gz"
    with open(path, "wb") as f:
        f.write(gzip.compress(b"old\n"))
    refresh_folder_counts(spark, root, table)
    before = os.stat(path)
    with open(path, "wb") as f:
        f.write(b"?" * before.st_size)
    os.utime(path, ns=(before.st_atime_ns, before.st_mtime_ns))
    write(f"{root}/b.txt", "more\n")
    refresh_folder_counts(spark, root, table)
    assert counts(table) == {"old": 1, "more": 1}


def test_stopped_run_changes_nothing(spark, tmp_dir, monkeypatch):
    root, table = f"{tmp_dir}/in", VersionedTable(spark, f"{tmp_dir}/table")
    write(f"{root}/a.txt", "x\n")
    refresh_folder_counts(spark, root, table)
    write(f"{root}/b.txt", "x\n")

    def stop(*args, **options):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(table, "commit", stop)
        try:
            refresh_folder_counts(spark, root, table)
        except KeyboardInterrupt:
            pass
    assert counts(table) == {"x": 1}
    refresh_folder_counts(spark, root, table)
    assert counts(table) == {"x": 2}
