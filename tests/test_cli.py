import pytest

from tagtide import cli
from tagtide.streaming.job import StreamJob
from tests.support import (
    START_EPOCH_SECONDS,
    append_rows,
    line,
    post,
    collect_sorted_rows,
)


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "session_builder", lambda name: spark.builder)


def test_list_describes_every_query(capsys):
    cli.main(["list"])
    descriptions = dict(
        entry.split(maxsplit=1) for entry in capsys.readouterr().out.splitlines()
    )
    assert "sliding window" in descriptions["top_hashtags"]


def test_query_accepts_parameters_and_writes_output(spark, tmp_path):
    append_rows(tmp_path, "posts", [post(1, 0, "#a #b #b")])
    output_path = str(tmp_path / "top")
    options = ["--window=5/5", "--set=k=1", "--output", output_path]
    cli.main(["query", "top_hashtags", str(tmp_path), *options])
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [
        (START_EPOCH_SECONDS + 5, 1, "#b", 2)
    ]


def test_query_prints_selected_posts(tmp_path, capsys):
    append_rows(
        tmp_path, "posts", [post(1, 0, "inside", lon=-5, lat=0), post(2, 0, "#outside")]
    )
    cli.main(["query", "select_posts", str(tmp_path), "--box=-10,-10,0,10"])
    stdout = capsys.readouterr().out
    assert "inside" in stdout and "outside" not in stdout


def test_second_backfill_makes_first_version_obsolete(tmp_path, capsys):
    history_path = str(tmp_path / "history")
    for post_id in range(2):
        append_rows(tmp_path, "posts", [post(post_id, 0, "#a")])
        cli.main(
            ["query", "backfill_top_hashtags", str(tmp_path), "--output", history_path]
        )
    capsys.readouterr()
    cli.main(["obsolete", history_path, "--keep-hours", "0"])
    data_path, commit_path = capsys.readouterr().out.splitlines()
    assert data_path.startswith(f"{history_path}/version=1-") and commit_path.endswith(
        "0000000001.json"
    )


def test_rejects_unknown_parameter(tmp_path):
    with pytest.raises(SystemExit, match="top_hashtags takes no colour"):
        cli.main(["query", "top_hashtags", str(tmp_path), "--set", "colour=red"])


def test_stream_prints_previews_reports_and_sql_results(tmp_path, folders, capsys):
    input_path = append_rows(tmp_path, "socket_lines", [line(0, "a b a")])
    statement = "SELECT sum(word_count) * 1000 AS total FROM words"
    options = ["--once", "--preview", "--sql", statement]
    cli.main(["stream", "words", input_path, folders.checkpoint, *options])
    stdout = capsys.readouterr().out
    assert "|a b a|" in stdout
    assert stdout.count("*** Top 10 Words ***\na|2\nb|1") == stdout.count("3000") == 3


def test_show_prints_result_without_consuming_new_input(tmp_path, folders, capsys):
    for text, mode in [("#counted", "--once"), ("#waiting", "--show")]:
        input_path = append_rows(tmp_path, "socket_lines", [line(0, text)])
        cli.main(["stream", "totals", input_path, folders.checkpoint, mode])
        stdout = capsys.readouterr().out
        assert "#counted" in stdout and "#waiting" not in stdout


@pytest.mark.parametrize(
    ("feeder", "scheme", "job", "reports"),
    [("feed-to-lines", "feeder:", "words", 3), ("feed-to-topic", "", "topic-words", 1)],
)
def test_job_reads_feeder_output(
    tmp_path, folders, capsys, feeder, scheme, job, reports
):
    # The feed, including its malformed line, is synthetic.
    (tmp_path / "feed.json").write_text('{"text":"#a","lang":"en"}\n{broken\n')
    source = f"text:{tmp_path}/feed.json"
    feeder_dirs = folders.of("feeder")
    cli.main(
        [
            "stream",
            feeder,
            source,
            feeder_dirs.checkpoint,
            "--output",
            feeder_dirs.output,
            "--once",
        ]
    )
    cli.main(
        [
            "stream",
            job,
            scheme + feeder_dirs.output,
            folders.of("job").checkpoint,
            "--once",
        ]
    )
    stdout = capsys.readouterr().out
    assert stdout.count("*** Top 10 Words ***\n#a|1") == reports
    assert "broken" not in stdout


@pytest.mark.parametrize(
    ("job", "option"),
    [
        ("totals", "--max-lateness=5"),
        ("all-reports", "--sql=FROM words"),
        ("words", "--echo"),
    ],
)
def test_rejects_unsupported_job_option(tmp_path, folders, job, option):
    with pytest.raises(SystemExit, match=f"{job} takes no {option.partition('=')[0]}"):
        cli.main(["stream", job, str(tmp_path), folders.checkpoint, "--once", option])


UNBOUNDED_STATE_JOBS = (
    "feed-to-lines feed-to-topic totals lifetime-leaders count-once spells".split()
)


@pytest.mark.parametrize("job", cli.STREAM_JOBS)
def test_every_job_starts_and_registers_signal_handlers(
    data_dir, tmp_path, folders, monkeypatch, job
):
    started_jobs, handlers = [], []
    monkeypatch.setattr(StreamJob, "run", lambda self: started_jobs.append(self))
    monkeypatch.setattr(
        cli.signal, "signal", lambda signum, handler: handlers.append(handler)
    )
    required_args = {
        "merged-sources": ["--log", str(tmp_path)],
        "selection-trends": ["--selections", f"{data_dir}/feed_selections.parquet"],
    }
    extra_args = required_args.get(job, []) + (
        [] if job in UNBOUNDED_STATE_JOBS else ["--max-lateness=60"]
    )
    cli.main(["stream", job, str(tmp_path), folders.checkpoint, *extra_args])
    assert len(started_jobs) == 1 and len(handlers) == 2
