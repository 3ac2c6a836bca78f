"""The fixity audit finds exactly the damaged records."""

from pxlake.llm import fixity


def test_damage_is_located(spark, monkeypatch):
    monkeypatch.setattr(fixity, "RANGE_BYTES", 50)
    monkeypatch.setattr(fixity, "FAN", 3)
    schema = "archive string, start long, record binary"
    rows = [(a, 20 * i, f"{a} {i}".encode()) for a in ("a", "b", "c") for i in range(200)] + [("n", 0, None)]
    # Deliberately corrupted copy.
    other = [r for r in rows if r != rows[7]]
    other[50] = (*other[50][:2], b"changed")
    other += [("b", 3991, b"new"), ("d", 0, b"alone")]
    got = fixity.damaged_records(spark.createDataFrame(rows, schema), spark.createDataFrame(other, schema)).collect()
    assert sorted((r["archive"], r["start"], r["state"]) for r in got) == [
        ("a", 140, "missing"), ("a", 1020, "changed"), ("b", 3991, "extra"), ("d", 0, "extra")]
    none = spark.createDataFrame([], schema)
    assert fixity.damaged_records(none, none).count() == 0
    assert fixity.damaged_records(none, spark.createDataFrame(rows[:3], schema)).count() == 3


def test_damage_without_an_archive_is_located(spark, monkeypatch):
    monkeypatch.setattr(fixity, "RANGE_BYTES", 50)
    monkeypatch.setattr(fixity, "FAN", 3)
    schema = "archive string, start long, record binary"
    rows = [(None, 20 * i, f"{i}".encode()) for i in range(50)]
    # Deliberately corrupted copy.
    other = [*rows[:7], (None, 140, b"changed"), *rows[8:30], *rows[31:], (None, 991, b"new")]
    got = fixity.damaged_records(spark.createDataFrame(rows, schema), spark.createDataFrame(other, schema)).collect()
    assert sorted((r["archive"], r["start"], r["state"]) for r in got) == [
        (None, 140, "changed"), (None, 600, "missing"), (None, 991, "extra")]
