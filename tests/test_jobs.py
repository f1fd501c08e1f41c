"""The command-line jobs on small text files they read at launch."""

from __future__ import annotations

import os

from kithweave.jobs.cli import main


def lines_of(folder: str) -> list[str]:
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as fh:
                out.extend(fh.read().splitlines())
    return out


def write(folder: str, name: str, lines: list[str]) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


# Adjacency lines made up for the test.
ADJ = ["1\t2,3,4,10", "2\t1,3,4,10", "3\t1,2,9", "4\t1,2", "7\t", "9\t3,10", "10\t1,2,9"]


def test_mutual_friends_job(spark, scratch):
    adj = write(scratch, "adj.txt", ADJ)
    out = os.path.join(scratch, "out")
    os.makedirs(out)
    write(out, "stale.txt", ["old"])
    main(["mutual-friends", adj, out, "2", "1"])
    assert lines_of(out) == ["1,2\t3,4,10"]
    assert not os.path.exists(os.path.join(out, "stale.txt"))


def test_top_pairs_jobs(spark, scratch):
    adj = write(scratch, "adj.txt", ADJ)
    main(["top-pairs", adj, os.path.join(scratch, "t")])
    got = lines_of(os.path.join(scratch, "t"))
    assert got[:2] == ["1,2\t3", "10,3\t3"] and len(got) == 10
    main(["top-pairs", adj, os.path.join(scratch, "d"), "--doubled"])
    assert lines_of(os.path.join(scratch, "d"))[0] == "1,2\t6"


def test_pair_files_job(spark, scratch):
    adj = write(scratch, "adj.txt", ADJ)
    out = os.path.join(scratch, "pf")
    main(["pair-files", adj, out, "--files", "3"])
    per_file = []
    for name in sorted(os.listdir(out)):
        if name.startswith("part-"):
            with open(os.path.join(out, name), encoding="utf-8") as fh:
                per_file.append(fh.read().splitlines())
    keys = [tuple(l.split("\t")[0].split(",")) for f in per_file for l in f]
    assert len(keys) == len(set(keys))
    for f in per_file:
        k = [tuple(l.split("\t")[0].split(",")) for l in f]
        assert k == sorted(k)
    assert "1,2\t3,4,10" in [l for f in per_file for l in f]


def test_review_jobs(spark, scratch):
    # Review and business lines made up for the test.
    rev = write(scratch, "rev.txt", ["r1::u1::b1::5.0", "r2::u2::b1::4.0", "r3::u1::b2::5.0",
                                     "r4::u3::b3::2.0", "r5::u1::b1::5.0", "r6::u2::b9::5.0",
                                     "r7::u3::b4::3.0"])
    biz = write(scratch, "biz.txt", ["b1::1 Pine StPalo Alto, CA 94301::List(Bakeries, Food)",
                                     "b2::2 Elm StAustin, TX 78701::List()",
                                     "b3::3 Bay RdEast Palo Alto, CA 94303::List(Books)",
                                     "b4::4 Oak Stpalo alto, CA 94301::List(Florists)"])
    out, stage = os.path.join(scratch, "top"), os.path.join(scratch, "stage")
    main(["top-rated", rev, biz, out, "--stage", stage])
    got = lines_of(out)
    assert [l.split("\t")[0] for l in got] == ["b1", "b2", "b3", "b4", "b9"]
    assert got[-1] == "b9\t\t\t5.0"
    area = os.path.join(scratch, "area")
    main(["ratings-in-area", biz, rev, area])
    assert lines_of(area) == ["u1\t5.0", "u1\t5.0", "u2\t4.0", "u3\t2.0"]


def test_strict_feed_job_writes_nothing(spark, scratch):
    import pytest

    from tests.conftest import data_root

    base = os.path.join(data_root(), "sf0.01")
    feed_path = os.path.join(base, "review_feed.parquet")
    out = os.path.join(scratch, "strict")
    with pytest.raises(SystemExit, match="invalid review line"):
        main(["read-feed", feed_path, out, "--strict"])
    assert not os.path.exists(out)
    main(["read-feed", feed_path, out])
    assert spark.read.parquet(out).count() > 0
