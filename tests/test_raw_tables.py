"""Raw tables from CSV files without declared types. All lines are made up for the tests."""

from __future__ import annotations

import datetime as dt
import gzip

from taxilake.operators import writers
from taxilake.plans import raw_tables

FILES = {
    "2024-01": ["id,code,at,note,big", "1,1,2024-01-02 03:04:05,,9223372036854775808", '2,,2024-01-02 03:04:06,"a, b",1', "2,,2024-01-02 03:04:06,NA,1"],
    # Columns in another order, a new one, and codes with a decimal point.
    "2024-02": ["code,id,at,note,late", "1.0,3,,7,", "2.50,-4,2024-02-30 00:00:00,,"],
}


def _write(folder, months):
    paths = {}
    for month in months:
        paths[month] = f"{folder}/green_tripdata_{month}.csv.gz"
        with gzip.open(paths[month], "wt") as f:
            f.write("\n".join(FILES[month]) + "\n")
    return paths


def test_types_fit_all_months(spark, scratch):
    first, both = _write(scratch, ["2024-01"]), _write(scratch, FILES)
    report = raw_tables.build_raw_tables(spark, {"green": first}, f"{scratch}/t").collect()
    assert [r.column_type for r in report] == ["bigint", "bigint", "timestamp", "string", "double"]
    at = dt.datetime(2024, 1, 2, 3, 4, 5)
    assert writers.read_table(spark, f"{scratch}/t/green").where("id = 1").collect() == [(1, 1, at, None, 9223372036854775808.0)]

    report = raw_tables.build_raw_tables(spark, {"green": both}, f"{scratch}/t").collect()
    assert {r.column_name: (r.column_type, r.row_count, r.null_count) for r in report} == {
        "id": ("bigint", 5, 0), "code": ("double", 5, 2), "at": ("string", 5, 1), "note": ("string", 5, 2), "big": ("double", 5, 2),
        "late": ("string", 5, 5)}
    rows = writers.read_table(spark, f"{scratch}/t/green").select("id", "code", "note").collect()
    assert sorted(rows, key=repr) == sorted([(1, 1.0, None), (2, None, "a, b"), (2, None, "NA"), (3, 1.0, "7"), (-4, 2.5, None)], key=repr)


def test_converted_months_are_skipped(spark, scratch):
    paths = _write(scratch, FILES)
    text = f"{scratch}/text"
    assert raw_tables.convert_text_months(spark, {"2024-01": paths["2024-01"]}, text) == ["2024-01"]
    assert raw_tables.convert_text_months(spark, paths | {"2024-01": f"{scratch}/no-such-file"}, text) == ["2024-02"]
    assert raw_tables.convert_text_months(spark, paths, text) == []
    assert writers.read_table(spark, text).count() == 5
