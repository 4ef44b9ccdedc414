"""Every row goes to one company, or to none, unchanged."""

import os
from collections import Counter

from quarry.plans import handover, messages
from quarry.sources.tables import read_table


def test_company_export(spark, sf01, tmp_path):
    tables = handover.owned_tables(spark, sf01)
    counts = {(r.tenant_id, r.table_name): r.rows for r in handover.hand_over(tables, str(tmp_path)).collect()}
    given = {name: read_table(spark, sf01, name) for name in tables if name != "messages"}
    owner = {r.inst_id: r.tenant_id for r in given["wf_instances"].collect()}
    task = {r.task_id: owner.get(r.inst_id) for r in given["wf_tasks"].collect()}
    sender = {r.id: r.tenant_id for r in given["principals"].collect()}
    company = {"wf_tasks": lambda r: owner.get(r.inst_id), "task_actions": lambda r: task.get(r.task_id), "messages": lambda r: sender[r.source_id]}
    expected = Counter()
    for name, df in {**given, "messages": messages.stored_messages(spark, sf01)}.items():
        expected.update((company.get(name, lambda r: r.tenant_id)(r), name) for r in df.collect())
    assert counts == expected and (None, "task_actions") in counts
    for name, df in given.items():
        back = spark.read.schema(df.schema).parquet(*[f"{tmp_path}/{c}/table_name={name}" for c in os.listdir(tmp_path) if os.path.isdir(f"{tmp_path}/{c}/table_name={name}")])
        assert Counter(map(str, back.collect())) == Counter(map(str, df.collect()))
    kept = spark.read.parquet(f"{tmp_path}/company=1/table_name=messages")
    assert kept.where("content_type = 5 and content is null").count() > 0


def test_keys_given_twice(spark):
    rows = spark.createDataFrame([(1, 5), (2, 6), (2, 6), (3, None)], "id long, ref long")
    owners = spark.createDataFrame([(5, 9), (5, 9), (6, None)], "ref_id long, tenant_id long")
    found = handover.with_owner(rows, "ref", owners, "ref_id")
    assert Counter(map(tuple, found.collect())) == Counter([(1, 5, 9), (2, 6, None), (2, 6, None), (3, None, None)])
