from carestar.__main__ import JOBS, parse_args


def test_every_job_is_runnable_by_name():
    assert {"build_warehouse", "readmission_rate_oltp", "stream_claim_dedup"} <= set(JOBS)
    assert all(not name.startswith("_") for name in JOBS)
    args = parse_args(["revenue_by_month_star", "/data/raw", "--show", "5"])
    assert (args.job, args.source_dir, args.show, args.output) == ("revenue_by_month_star", "/data/raw", 5, None)
