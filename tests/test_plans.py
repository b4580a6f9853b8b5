"""Plan checks: filters reach the scan, columns are pruned, no Python evaluation, bounded top-k."""

from ledgerflow.plans import jobs


def plan(df) -> str:
    """The formatted physical plan, with scan metadata shown in full."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_landed_filter_and_pruning_reach_the_scan(spark, small_dir):
    p = plan(jobs.status_breakdown(spark, small_dir))
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(merchant_id)" in p
    assert "ReadSchema: struct<user_id:bigint,merchant_id:bigint,amount:decimal(10,2),tx_time:timestamp_ntz," \
           "status:string>" in p


def test_top_k_is_take_ordered(spark, small_dir):
    p = plan(jobs.top_flagged_cities(spark, small_dir))
    assert "TakeOrderedAndProject" in p and "EqualTo(status,FLAGGED)" in p


def test_no_python_evaluation_in_core_jobs(spark, small_dir):
    for job in (jobs.banking_dashboard, jobs.banking_dataset, jobs.validate_and_quarantine,
                jobs.branch_overlay, jobs.assign_identity, jobs.load_history, jobs.score_decision):
        p = plan(job(spark, small_dir))
        assert "EvalPython" not in p and "PythonUDF" not in p, job.__name__


def test_dashboard_scans_transactions_once(spark, small_dir):
    p = plan(jobs.banking_dashboard(spark, small_dir))
    assert p.count("bank_transactions.parquet") == 1 and "Expand" in p
    p = plan(jobs.cross_filtered_dashboard(spark, small_dir))
    assert p.count("bank_transactions.parquet") == 1
