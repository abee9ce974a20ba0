"""Landed streams: totals after every batch, repeated batches, damaged state."""

import os

import pytest

from tablerecon.operators.exact import diff_side_totals, exact_diff
from tablerecon.operators.tolerance import compare_with_tolerance, status_counts
from tablerecon.streaming.landing import land_exact_diff, land_key_status, landed_exact_diff, landed_key_status

SCHEMA = "id long, batch long, amount double"
EXPECTED = [(1, 70, 1.0), (1, 70, 1.0), (2, 80, 2.0), (3, 90, 3.0), (None, 0, None)]
#: Each list lands as one batch; later ones repeat keys and rows of earlier ones.
LANDING = [[(1, 70, 1.0), (2, 80, 2.5)], [(1, 70, 1.0), (9, 9, 9.0)], [(1, 70, 1.0), (2, 80, 2.0), (None, 0, None)], [(3, 90, 3.001)]]


def _rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("kind", ["exact", "keys"])
def test_totals_follow_every_batch(spark, tmp_path, kind):
    source, state = str(tmp_path / "source"), str(tmp_path / "state")
    expected = spark.createDataFrame(EXPECTED, SCHEMA)
    land, landed = (land_exact_diff, landed_exact_diff) if kind == "exact" else (
        lambda *a: land_key_status(*a, ["id"], 0.01), landed_key_status)
    total = (lambda a: diff_side_totals(exact_diff(expected, a))) if kind == "exact" else (
        lambda a: status_counts(compare_with_tolerance(expected, a, 0.01, keys=["id"])))
    assert _rows(landed(spark, expected, state)) == _rows(total(expected.filter("false")))
    so_far = []
    for rows in LANDING:
        so_far += rows
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(source)
        land(spark.readStream.schema(SCHEMA).parquet(source), expected, state)
        assert _rows(landed(spark, expected, state)) == _rows(total(spark.createDataFrame(so_far, SCHEMA)))


def test_a_repeated_batch_changes_nothing(spark, tmp_path):
    source, state = str(tmp_path / "source"), str(tmp_path / "state")
    expected = spark.createDataFrame(EXPECTED, SCHEMA)
    for rows in LANDING[:2]:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(source)
        land_key_status(spark.readStream.schema(SCHEMA).parquet(source), expected, state, ["id"], 0.01)
    before = _rows(landed_key_status(spark, expected, state))
    # As if the stop came before Spark noted that the last batch was done.
    for name in ("1", ".1.crc"):
        os.remove(os.path.join(state, "checkpoint", "commits", name))
    land_key_status(spark.readStream.schema(SCHEMA).parquet(source), expected, state, ["id"], 0.01)
    assert _rows(landed_key_status(spark, expected, state)) == before


def test_damaged_state_raises(spark, tmp_path):
    state = str(tmp_path)
    folder = os.path.join(state, "totals", "000000000000", "attempt")
    os.makedirs(folder)
    for name in ("_SUCCESS", "part-0.parquet"):
        with open(os.path.join(folder, name), "w") as f:
            f.write("not a Parquet file, made up for the test")
    with pytest.raises(Exception, match="(?i)parquet"):
        landed_key_status(spark, spark.createDataFrame(EXPECTED, SCHEMA), state).collect()
