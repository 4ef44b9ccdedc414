"""Tables built once: a second job reads them, changed input builds them anew."""

from quarry.plans import messages, search
from quarry.sources.stored import built_once


def test_built_again_only_for_changed_input(spark, tmp_path):
    built, source = [], f"{tmp_path}/in"
    spark.range(3).write.parquet(source)

    def build(folder):
        built.append(folder)
        spark.read.parquet(source).write.parquet(folder)

    first = built_once(spark, "test", [source], build)
    assert built_once(spark, "test", [source], build) == first and built == [first]
    spark.range(4).write.mode("append").parquet(source)
    second = built_once(spark, "test", [source], build)
    assert built == [first, second] and spark.read.parquet(second).count() == 7


def test_second_job_parses_and_analyses_nothing(spark, sf001, monkeypatch):
    messages.stored_messages(spark, sf001)
    search.article_index(spark, sf001)

    def fail(*args):
        raise AssertionError("built again")

    monkeypatch.setattr(messages, "judge_requests", fail)
    monkeypatch.setattr(search, "build_index", fail)
    assert messages.stored_messages(spark, sf001).count() > 0
    assert search.search_ranked(spark, sf001).columns[0] == "rank"
