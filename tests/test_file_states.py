"""Damaged, cut off and empty files get different statuses, from their footers alone."""

from pathlib import Path

from lakemetrics.session import work_dir
from lakemetrics.sources import lake


def test_states_of_whole_and_damaged_files(spark):
    folder = Path(work_dir(spark, "states"))
    for name, rows in (("full", spark.range(1000)), ("none", spark.range(0))):
        rows.coalesce(1).write.parquet(str(folder / name))
    part = next((folder / "full").glob("part-*.parquet")).read_bytes()
    made = folder / "app=a b%2Fc"
    made.mkdir()
    (made / "cut.parquet").write_bytes(part[: len(part) // 2])
    (made / "damaged.parquet").write_bytes(part[:-60] + b"\xff" * 52 + part[-8:])
    (made / "empty.parquet").write_bytes(b"")
    (made / "text.parquet").write_bytes(b"made up for the test")
    (made / "notes.txt").write_bytes(b"x")
    rows = {r["path"].rsplit("/", 1)[1].split("-")[0]: r for r in lake.file_states(spark, str(made)).collect()}
    assert {n: r["status"] for n, r in rows.items()} == {
        "cut.parquet": "truncated", "damaged.parquet": "corrupt", "empty.parquet": "empty",
        "text.parquet": "corrupt", "notes.txt": "not_parquet",
    }
    assert [(r["n_rows"], r["status"]) for r in lake.file_states(spark, str(folder / "full")).collect() if "part-" in r["path"]] == [(1000, "read")]
    assert {(r["n_rows"], r["status"]) for r in lake.file_states(spark, str(folder / "none")).collect() if "part-" in r["path"]} == {(0, "no_rows")}
