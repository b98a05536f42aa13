from clearwatch.__main__ import available_jobs, main


def test_every_job_is_listed_with_a_description(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out.splitlines()
    jobs = available_jobs()
    assert len(out) == len(jobs) >= 70
    assert all(line.split(maxsplit=1)[1].strip() for line in out)


def test_a_job_runs_from_the_command_line(spark, small_dir, scratch):
    assert main(["date_range", small_dir, "--output", scratch + "/out"]) == 0
    row = spark.read.parquet(scratch + "/out").first()
    assert row.first_date <= row.last_date
