"""End-to-end tests that run CLI commands in typical user workflows."""

import shutil

import pytest

from shelfmark.cli import main
from shelfmark.operators.variants import NoMisreadingsError
from shelfmark.sources.tables import read_table, table_path


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to a temporary directory and returns stdout."""

    def run_command(command):
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        return capsys.readouterr().out

    return run_command


def test_training_metrics_and_batch_commands(odd_dir, empty_dir, tmp_path, run):
    data_arg = f"--data-dir {odd_dir}"
    assert "best checkpoint" in run(
        f"train-heads {data_arg} --artifact-dir @models --experiment a"
    )
    tracked_cmd = f"train-tracked {data_arg} --artifact-dir @models --experiment b --history @history"
    assert "2.0E-4" in run(
        f"{tracked_cmd} --run-id 3 --epochs 1 --learning-rate 0.02 --updates 1"
    )
    assert "skipped_count" in run(f"record-scores {data_arg} --output @metrics")
    run(f"batches {data_arg} --output @batches")
    assert (tmp_path / "batches/split_name=train").exists()
    with pytest.raises(NoMisreadingsError):
        run(f"refit --data-dir {empty_dir} --model-dir @model --output @predictions")


def test_stream_command(odd_dir, tmp_path, run):
    (tmp_path / "arrivals").mkdir()
    shutil.copy(table_path(odd_dir, "sub_ocrs"), tmp_path / "arrivals")
    command = "stream new-segments --arrivals-dir @arrivals --output-dir @watch"
    with pytest.raises(SystemExit, match="needs --static-dir"):
        run(command)
    assert "XX" in run(f"{command} --static-dir {odd_dir}")
