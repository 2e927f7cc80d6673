"""Physical plan shapes: no Python between files and facts, pushed filters, broadcast dimension joins."""

import contextlib
import io

from cardflow.operators.ledger import find_new_statement_files
from cardflow.operators.statements import StatementExtraction
from cardflow.plans import jobs
from cardflow.plans.ingest import with_paths
from cardflow.sources.tables import Tables


def formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def test_files_to_facts_is_one_jvm_stage(spark, small_dir):
    ex = StatementExtraction(Tables(spark, small_dir).statement_files)
    for df in (ex.transactions(), ex.payments(), ex.installments()):
        plan = formatted(df)
        assert not any(node in plan for node in PYTHON_NODES)
        exchanges = [line for line in plan.splitlines() if line.startswith("Arguments:") and "Partitioning" in line]
        assert all("RoundRobinPartitioning" in line for line in exchanges)
        assert "ReadSchema: struct<path:string,content:binary>" in plan


def test_reports_push_filters_and_prune_columns(spark, small_dir):
    plan = formatted(jobs.top_merchants_by_month(spark, small_dir))
    assert "PushedFilters: [IsNotNull(posted_at), IsNotNull(merchant_key), IsNotNull(amount)]" in plan
    assert "ReadSchema: struct<posted_at:timestamp,merchant_key:string,amount:decimal(10,2)>" in plan
    assert "WindowGroupLimit" in plan


def test_dimension_joins_are_broadcast(spark, small_dir):
    for job in (jobs.monthly_spend_by_category, jobs.unmapped_merchant_keys, jobs.enrichment_coverage_by_month):
        plan = formatted(job(spark, small_dir))
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_loads_do_not_shuffle_file_bytes(spark, small_dir, tmp_path):
    files = Tables(spark, small_dir).statement_files
    files.repartition(2 * spark.sparkContext.defaultParallelism).write.parquet(str(tmp_path / "files"))
    sizes = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.files.openCostInBytes": str(128 << 20)}  # one split a file
    before = {key: spark.conf.get(key) for key in sizes}
    try:
        for key, value in sizes.items():
            spark.conf.set(key, value)
        many = spark.read.parquet(str(tmp_path / "files"))
        new = find_new_statement_files(many, Tables(spark, small_dir).ingest_ledger).select("path")
        plan = formatted(StatementExtraction(with_paths(many, new), glob=None, spread=False).transactions())
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    moved = [node for node in plan.split("\n\n") if ") Exchange" in node.split("\n")[0]]
    assert "content" in plan and not any("content#" in node for node in moved)
