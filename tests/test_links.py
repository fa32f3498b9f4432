"""As-of joins, linked keys and header-checked loads over small made-up rows."""

from __future__ import annotations

import datetime as dt
import gzip

from skuline.operators.linked_keys import linked_keys
from skuline.operators.sequence import with_latest
from skuline.sources import csv_feed


def day(n):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def test_latest_version_of_every_event(spark):
    events = spark.createDataFrame(
        [(1, "a", day(0)), (2, "a", day(3)), (3, "a", day(40)), (4, "b", day(9)), (5, None, day(9)), (6, "a", None), (7, "a", day(3)), (8, "a", day(4))],
        "id int, sku string, seen timestamp_ntz",
    )
    versions = spark.createDataFrame(
        [("a", day(3), 10), ("a", day(3), 12), ("a", day(4), None), ("a", day(5), 30), (None, day(1), 50), ("b", None, 60), ("b", day(10), 70)],
        "sku string, since timestamp_ntz, price int",
    )
    got = {r.id: (r.since, r.price) for r in with_latest(events, versions, "sku", "seen", "since", ["since", "price"]).collect()}
    nothing = (None, None)
    assert got == {1: nothing, 2: (day(3), 12), 3: (day(5), 30), 4: nothing, 5: nothing, 6: nothing, 7: (day(3), 12), 8: (day(4), None)}
    assert with_latest(events, versions.limit(0), "sku", "seen", "since", ["price"]).where("price is null").count() == 8
    assert with_latest(events.limit(0), versions, "sku", "seen", "since", ["price"]).count() == 0


def test_linked_keys_follow_chains(spark):
    chain = [(f"k{i:02}", f"x{i // 2}", f"y{(i + 1) // 2}") for i in range(40)]
    odd = [("m", None, None), ("n", None, None), ("x0", None, "x1"), (None, "x0", "y9"), ("m", None, None)]
    rows = spark.createDataFrame(chain + odd, "key string, x string, y string")
    got = {r.key: r.group_key for r in linked_keys(rows, "key", ["x", "y"]).collect()}
    assert got == {k: "k00" for k, *_ in chain} | {"m": "m", "n": "n", "x0": "x0"}
    assert linked_keys(rows.limit(0), "key", ["x", "y"]).count() == 0


def test_files_with_drifting_headers(spark, tmp_path):
    files = {
        "a": "index,title,brand\n1,Lamp,Oak\nbad,Desk,Oak\n",
        "b": "extra,brand,index,title\n9,,2,\"Sofa, wide\"\n9,Elm,3\n",
        "c": "index,title\n4,Chair\n",
        "d": "index,title,brand\n",
    }
    columns = csv_feed.RAW_COLUMNS
    rest = [c for c in columns if c not in ("index", "title", "brand")]
    for name, text in files.items():
        head, *lines = text.splitlines()
        with gzip.open(tmp_path / f"{name}.csv.gz", "wt") as out:  # the other agreed columns stand first, empty
            out.write(",".join([*rest, head]) + "\n" + "".join("," * len(rest) + line + "\n" for line in lines))
    for _ in range(2):
        loaded = csv_feed.contract_checked_load(spark, str(tmp_path))
        rows = sorted((int(r["index"]), r.title, r.brand) for r in loaded.collect())
        assert rows == [(1, "Lamp", "Oak"), (2, "Sofa, wide", None), (3, None, "Elm")] and loaded.columns == columns
        assert [tuple(r) for r in spark.table("staging.raw_products_refused_files").collect()] == [("c.csv.gz", ["brand"])]
        assert [(r.source_file, r["index"]) for r in csv_feed.quarantined_lines(spark).collect()] == [("a.csv.gz", "bad")]
