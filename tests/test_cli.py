import json
import shutil
from pathlib import Path

import pytest

from depositcast.cli import main
from depositcast.streaming.features import live_scores_table
from depositcast.streaming.predictions import answers_table
from tests.comparing import sorted_rows


@pytest.fixture
def run(spark, store, capsys):
    """Return a helper that runs a subcommand on the test store and parses its JSON lines output."""

    def run_command(command: str, *options: str) -> list[dict]:
        assert main([command, "--store", store.root, *options]) == 0
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def test_end_to_end_from_ingestion_to_evaluation(spark, run, store, odd_tables):
    run("ingest", "--export", f"{odd_tables}/web_sessions.parquet")
    run("publish-preprocessor")
    (train_result,) = run(
        "train", "--as-of", "2024-05-01", "--trees", "5", "--max-depth", "4"
    )
    (score_result,) = run("score", "--as-of", "2024-05-06", "--keep-training-scaling")
    assert score_result == {
        "predicted_week": "2024-05-06",
        "model": train_result["file_name_in_bucket"],
    }

    (lookup_result,) = run("lookup", "--user-id", "kiosk")
    assert (lookup_result["status"], lookup_result["predicted_week"]) == (
        "found",
        "2024-05-06",
    )
    (audience_result,) = run("audience", "--week", "2024-05-06")
    assert spark.read.parquet(audience_result["location"]).count() == 7
    (evaluation_result,) = run("evaluate", "--as-of", "2024-05-13")
    assert evaluation_result["file_name_in_bucket"] == score_result["model"]

    source_args = ["--source", f"{odd_tables}/web_sessions*"]
    assert (
        main(
            [
                "stream",
                "scores",
                "--store",
                store.root,
                *source_args,
                "--as-of",
                "2024-05-06",
            ]
        )
        == 0
    )
    assert set(sorted_rows(live_scores_table(store, "2024-05-06").read(), "model")) == {
        (score_result["model"],)
    }


def test_migrates_existing_tables(spark, run, tmp_path, odd_tables):
    def table_path(name: str) -> str:
        return f"{odd_tables}/{name}.parquet"

    run(
        "import",
        "--registry",
        table_path("model_registry"),
        "--trees",
        table_path("model_trees"),
    )
    assert run("catch-up", "--batches", table_path("score_batches")) == [
        {"last_batch_id": 2**40}
    ]
    (cycle_result,) = run(
        "cycle", "--first", "2024-05-06", "--sessions", table_path("web_sessions")
    )
    assert cycle_result["scoring_model"] == "prefix-2024-05-01.pkl"
    run(
        "lookup",
        "--requests",
        table_path("lookup_requests"),
        "--output",
        str(tmp_path / "answers"),
    )
    assert spark.read.parquet(str(tmp_path / "answers")).count() == 400


def test_stream_processes_available_files_and_stops(store, tmp_path, odd_tables):
    source_dir = tmp_path / "arrivals"
    source_dir.mkdir()
    for file_stem in ("first", "repeat"):
        shutil.copy(
            f"{odd_tables}/lookup_requests.parquet", source_dir / f"{file_stem}.parquet"
        )
        assert (
            main(
                [
                    "stream",
                    "lookups",
                    "--store",
                    store.root,
                    "--source",
                    str(source_dir),
                ]
            )
            == 0
        )
    assert answers_table(store).read().count() == 400


@pytest.mark.parametrize(
    "job", ["ingest", "hourly", "features", "evaluation", "training", "upsert"]
)
def test_every_stream_starts_from_the_command_line(store, tmp_path, odd_tables, job):
    extra_options = {
        "features": ["--as-of", "2024-05-20"],
        "evaluation": ["--batches", f"{odd_tables}/score_batches.parquet"],
    }
    (tmp_path / "arrivals").mkdir()
    options = [
        "--store",
        store.root,
        "--source",
        str(tmp_path / "arrivals"),
        *extra_options.get(job, []),
    ]
    assert main(["stream", job, *options]) == 0
    assert any(Path(store.root, "stream_checkpoints").glob(f"{job}*"))


@pytest.mark.parametrize("command", ["train", "score", "evaluate"])
def test_job_on_empty_store_fails_with_error_message(spark, store, capsys, command):
    assert main([command, "--store", store.root]) == 1
    assert " was " in capsys.readouterr().err


def test_malformed_date_is_a_usage_error(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["score", "--store", "unused", "--as-of", "2024-4-8"])
    assert "not a date written yyyy-MM-dd" in capsys.readouterr().err


def test_runs_query_by_name(spark, odd_tables, capsys):
    assert main(["query", "evaluation_coverage", "--data", odd_tables]) == 0
    assert "other_week" in capsys.readouterr().out


def test_recovers_anonymous_sessions(spark, run, tmp_path, odd_tables):
    report_path = str(tmp_path / "report")
    run(
        "recover",
        "--sessions",
        f"{odd_tables}/web_sessions.parquet",
        "--output",
        report_path,
    )
    assert spark.read.parquet(report_path).filter("adds_conversion").count() > 0
