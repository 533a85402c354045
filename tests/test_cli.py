from tessera.cli import available_jobs, main


def test_every_job_is_listed():
    jobs = available_jobs()
    assert {"team_record", "tx_kpis", "wordcount_whitespace", "user_facets", "stream_relay", "salary_stats"} <= set(jobs)
    assert "read_table" not in jobs


def test_run_saves_result(spark, root_odd, scratch_dir):
    out = scratch_dir + "/team_record"
    assert main(["run", "team_record", "--tables", root_odd, "--save", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_unknown_job(capsys):
    assert main(["run", "no_such_job", "--tables", "/nowhere"]) == 2
