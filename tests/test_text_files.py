"""Trees of day files written to a mounted folder, against Spark's own partition writer."""

from pathlib import Path

from stridelake.sinks.day_files import write_day_files


def contents_of(root) -> dict:
    """The text in every folder below a root."""
    return {str(f.parent.relative_to(root)): f.read_text() for f in Path(root).rglob("part-*.txt") if f.stat().st_size}


def test_day_files_lie_where_sparks_writer_puts_them(spark, workdir):
    paths = [f"{home}/bronze/activities/year=2026/month=01/day={day}.json" for home in ("s3://b/h 1", "a+b%41=ü", "x'{y}[z]^?#*") for day in ("01", "15")]
    rows = [(p, f'[{{"n": {n}, "name": "朝ラン\\r"}}]') for n, p in enumerate(paths)]
    contents = spark.createDataFrame(rows, "file_path string, content string")
    write_day_files(spark.createDataFrame([("old/bronze/activities/year=2025/month=01/day=01.json", "[]")], contents.schema), f"{workdir}/days")
    write_day_files(contents, f"{workdir}/days")

    keys = ["home", "category", "year", "month", "day"]
    pattern = r"^(.*)/bronze/([^/]+)/year=([0-9]+)/month=([0-9]+)/day=([0-9]+)\.json$"
    parts = [f"regexp_extract(file_path, r'{pattern}', {n}) AS {k}" for n, k in enumerate(keys, 1)]
    contents.selectExpr("content AS value", *parts).repartition(1).write.partitionBy(*keys).text(f"{workdir}/want")
    assert contents_of(f"{workdir}/days") == contents_of(f"{workdir}/want")
    assert len(contents_of(f"{workdir}/want")) == len(paths)
    assert (Path(workdir) / "days/_SUCCESS").exists()


def test_no_checksum_file_is_made_for_each_day(spark, workdir):
    rows = [(f"h/bronze/activities/year=2026/month=01/day={day:02d}.json", "[]") for day in range(1, 29)]
    write_day_files(spark.createDataFrame(rows, "file_path string, content string"), f"{workdir}/days")
    assert len([f for f in Path(workdir).rglob("day=*/*") if f.is_file()]) == len(rows)
