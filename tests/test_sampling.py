import json

from quarry.plans import logs, messages, sampling


def test_split_is_repeatable_and_sized(spark, sf01):
    rows = sampling.random_split(spark, sf01).collect()
    n, test = len(rows), sum(r.split == "test" for r in rows)
    assert abs(test - 0.2 * n) <= 4 * (0.16 * n) ** 0.5
    assert sorted(rows) == sorted(sampling.random_split(spark, sf01).collect())


def test_copies_leave_the_holdout_together(spark):
    df = spark.createDataFrame([(i // 2, None if i % 4 < 2 else "x") for i in range(4000)], "a long, b string")
    rows = sampling.sample_rows(df, 0.1).collect()
    assert len(rows) == 2000 and all(r.held == (0 if r.sampled else 2) for r in rows)
    assert abs(sum(r.sampled for r in rows) - 400) <= 4 * (0.09 * 4000) ** 0.5
    assert {r.sampled for r in rows} == {0, 1, 2}


def test_shipped_log(spark):
    event = (1, None, "my group-a", "", "1_0", "Warn", "a b/c\td\r\n")
    schema = "log_id long, host string, service_group string, service_artifact string, service_version string, level string, message string"
    row = logs.shipped_logs(spark.createDataFrame([event], schema)).first()
    assert (row.key, row.message, row.host) == ("my.group.a_unKnowArtifact_1.0", "ab-cd\r", "unKnow")
    assert json.loads(row.payload) == {"message": "ab-cd\r", "type": row.key, "level": "Warn", "host": "unKnow"}


def test_keys_are_made_once(spark, tmp_path):
    senders = spark.createDataFrame([(1,), (2,), (2,)], "source_id long")
    first = messages.ensure_keys(senders, str(tmp_path / "keys")).collect()
    again = messages.ensure_keys(senders.union(spark.createDataFrame([(3,)], "source_id long")), str(tmp_path / "keys")).collect()
    assert len(first) == 2 and len(again) == 3 and set(first) < set(again)
