"""FIT decoding and the fit_records table on archives built by the test."""

import datetime as dt

import pytest
from stridelake.operators.fit import decode_objects, fit_quarantine, fit_records_from_objects
from stridelake.schemas import FIT_RECORDS
from tests.fit_writer import encode, encode_messages, sample_records, zipped

START = int(dt.datetime(2024, 9, 17, 6, 43, 10, tzinfo=dt.timezone.utc).timestamp())
ROOT = "s3a://bucket/home-a/bronze/fit/year=2026/month=01/day=05"


def broken_deflate(archive: bytes) -> bytes:
    """Deliberately corrupted for the test: scramble the compressed member data."""
    data = bytearray(archive)
    start = 30 + data[26] + (data[27] << 8) + data[28] + (data[29] << 8)
    for i in range(start, start + 16):
        data[i] ^= 0x5A
    return bytes(data)


def objects(spark, rows):
    return spark.createDataFrame(rows, "path string, content binary")


def test_round_trip_values_and_scaling(spark):
    data = zipped({"7001.fit": encode(sample_records(START, 10))})
    out = fit_records_from_objects(objects(spark, [(f"{ROOT}/7001.zip", data)])).orderBy("timestamp").collect()
    assert len(out) == 10
    first = out[0]
    assert first["activity_id"] == 7001
    assert first["timestamp"] == dt.datetime(2024, 9, 17, 6, 43, 10)
    assert (first["heart_rate"], first["cadence"], first["power"]) == (97, 54, 265)
    assert first["speed"] == pytest.approx(1.42)
    assert out[3]["distance"] == pytest.approx(4.26)
    assert first["altitude"] == pytest.approx(1034.0)
    assert first["position_lat"] == pytest.approx(46.55, abs=1e-6)
    assert first["position_lon"] == pytest.approx(7.98, abs=1e-6)
    assert (first["year"], first["month"]) == (2024, 9)


def test_schema_is_declared(spark):
    empty = fit_records_from_objects(objects(spark, []))
    assert empty.schema == FIT_RECORDS
    assert empty.count() == 0


def test_absent_power_and_invalid_heart_rate_are_null(spark):
    records = sample_records(START, 3, power=False)
    records[1]["heart_rate"] = 0xFF  # the uint8 invalid marker, a strap dropout
    data = zipped({"7002.fit": encode(records)})
    out = fit_records_from_objects(objects(spark, [(f"{ROOT}/7002.zip", data)])).orderBy("timestamp").collect()
    assert [r["power"] for r in out] == [None, None, None]
    assert out[1]["heart_rate"] is None and out[0]["heart_rate"] == 97


def test_raw_fit_big_endian_and_upper_case_member(spark):
    raw = encode(sample_records(START, 4), big_endian=True)
    rows = [
        (f"{ROOT}/7003.zip", raw),
        (f"{ROOT}/7004.zip", zipped({"notes.txt": b"x", "7004.FIT": encode(sample_records(START, 2))})),
    ]
    out = fit_records_from_objects(objects(spark, rows))
    counts = {r["activity_id"]: r["n"] for r in out.groupBy("activity_id").count().withColumnRenamed("count", "n").collect()}
    assert counts == {7003: 4, 7004: 2}


def test_first_fit_member_is_used(spark):
    data = zipped({"a.fit": encode(sample_records(START, 2)), "b.fit": encode(sample_records(START, 5))})
    assert fit_records_from_objects(objects(spark, [(f"{ROOT}/7005.zip", data)])).count() == 2


def test_bad_objects_are_isolated_with_reasons(spark):
    good = encode(sample_records(START, 5))
    corrupted = bytearray(good)
    corrupted[40] ^= 0xFF  # deliberately corrupted for the test: the CRC no longer matches
    rows = [
        (f"{ROOT}/7010.zip", zipped({"7010.fit": good})),
        (f"{ROOT}/not-an-id.zip", zipped({"x.fit": good})),
        (f"{ROOT}/7011.zip", b"this is not an archive"),
        (f"{ROOT}/7012.zip", b""),
        (f"{ROOT}/7013.zip", zipped({"readme.txt": b"no fit here"})),
        (f"{ROOT}/7014.zip", bytes(corrupted)),
        (f"{ROOT}/7015.zip", good[: len(good) // 2]),
        (f"{ROOT}/7016.zip", encode([])),
        (f"{ROOT}/7017.zip", broken_deflate(zipped({"7017.fit": good}))),
    ]
    reasons = {r["path"].rsplit("/", 1)[1]: r["reason"] for r in fit_quarantine(objects(spark, rows)).collect()}
    assert reasons == {
        "not-an-id.zip": "bad_stem",
        "7011.zip": "unreadable",
        "7012.zip": "unreadable",
        "7013.zip": "no_member",
        "7014.zip": "bad_file",
        "7015.zip": "bad_file",
        "7016.zip": "no_records",
        "7017.zip": "unreadable",
    }
    out = fit_records_from_objects(objects(spark, rows))
    assert {r["activity_id"] for r in out.select("activity_id").distinct().collect()} == {7010}


@pytest.mark.parametrize("power", [250.5, 3e9])
def test_a_value_that_does_not_fit_marks_only_its_own_file(spark, power):
    # made-up device that writes power as a floating-point number
    odd = encode_messages([(20, {253: ("I", 1000), 7: ("f", power)})])
    whole = encode_messages([(20, {253: ("I", 1000), 7: ("f", 250.0)})])
    rows = [(f"{ROOT}/7101.zip", odd), (f"{ROOT}/7102.zip", whole)]
    assert [tuple(r) for r in fit_quarantine(objects(spark, rows)).collect()] == [(f"{ROOT}/7101.zip", "bad_file")]
    assert [(r.activity_id, r.power) for r in fit_records_from_objects(objects(spark, rows)).collect()] == [(7102, 250)]


def test_last_path_wins_per_second(spark):
    early = f"s3a://bucket/home-a/bronze/fit/year=2026/month=01/day=05/7020.zip"
    late = f"s3a://bucket/home-a/bronze/fit/year=2026/month=01/day=06/7020.zip"
    rows = [
        (late, zipped({"7020.fit": encode(sample_records(START, 3, first_pulse=151))})),
        (early, zipped({"7020.fit": encode(sample_records(START, 3, first_pulse=88))})),
    ]
    out = fit_records_from_objects(objects(spark, rows)).orderBy("timestamp").collect()
    assert [r["heart_rate"] for r in out] == [151, 152, 153]


def test_decoded_rows_keep_file_order(spark):
    data = encode(sample_records(START, 6))
    decoded = decode_objects(objects(spark, [(f"{ROOT}/7030.zip", data)])).orderBy("pos").collect()
    assert [r["pos"] for r in decoded] == list(range(6))


def test_compressed_timestamps_roll_over(spark):
    from tests.fit_writer import encode_compressed

    records = sample_records(START, 70)  # 70 seconds: the 5-bit offset wraps twice
    data = encode_compressed(records)
    out = fit_records_from_objects(objects(spark, [(f"{ROOT}/7040.zip", data)])).orderBy("timestamp").collect()
    assert [r["timestamp"] for r in out] == [dt.datetime(2024, 9, 17, 6, 43, 10) + dt.timedelta(seconds=s) for s in range(70)]
    assert [r["heart_rate"] for r in out] == [97 + s for s in range(70)]
