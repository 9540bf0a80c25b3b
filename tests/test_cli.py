import os
import subprocess
import sys

import duckdb

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run(*args, timeout=600):
    return subprocess.run([sys.executable, "-m", "tessera", *args], cwd=REPO, capture_output=True,
                          text=True, timeout=timeout, env=dict(os.environ, PYTHONPATH=REPO))


def test_list_names_jobs():
    out = run("list")
    assert out.returncode == 0, out.stderr
    names = [line.split()[0] for line in out.stdout.splitlines() if line.strip()]
    assert "channel_value_report" in names and "score_request_stream" in names


def test_runs_a_job_into_parquet(root, scratch):
    target = f"{scratch}/daily"
    out = run("daily_totals", f"{root}/sf0.001", target, "--master", "local[2]")
    assert out.returncode == 0, out.stderr[-2000:]
    got = duckdb.sql(f"SELECT count(*), sum(n_posts) FROM read_parquet('{target}/*.parquet')").fetchall()[0]
    posts = duckdb.sql(f"SELECT count(*) FROM read_parquet('{root}/sf0.001/posts.parquet')").fetchall()[0][0]
    assert got[1] == posts and got[0] > 0


def test_unknown_job_is_refused():
    out = run("no_such_job", "a", "b")
    assert out.returncode != 0
