import pytest

from crawlshelf import cli
from crawlshelf.jobs import get_all_jobs
from tests.support.tables import SITE, page, write_tables


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "create_session", lambda: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(get_all_jobs()) <= set(capsys.readouterr().out.split())


def test_job_parameters_map_to_cli_options(awkward_dir, capsys):
    cli.main(["title_search", awkward_dir, "--keyword", "1+1", "--literal"])
    assert "VELMOR 1+1" in capsys.readouterr().out


def test_streaming_job_accepts_directory_trigger_and_save_options(spark, tmp_path):
    for capture_id in range(2):
        input_dir = write_tables(
            tmp_path / "in", crawl_pages=[page(capture_id, SITE, "index", "")]
        )
    dir_options = [
        f"--{name}={tmp_path / name}"
        for name in ("output-dir", "checkpoint-dir", "save")
    ]
    cli.main(
        [
            "stream_page_intake",
            input_dir,
            *dir_options,
            "--files-per-batch=1",
            "--format=json",
        ]
    )
    assert spark.read.json(str(tmp_path / "save")).count() == 2
    assert (tmp_path / "checkpoint-dir" / "commits" / "1").exists()


def test_user_error_exits_with_message(awkward_dir, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["title_search", awkward_dir, "--keyword", "[a-"])
    assert exc_info.value.code == 1
    assert "invalid regular expression" in capsys.readouterr().err
