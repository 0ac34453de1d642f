import json
from datetime import datetime

import pytest

from tallyhouse.cli import build_parser, discover_commands, main
from tallyhouse.streaming.feeds import Feed
from tests.tables import write_files


def test_every_command_has_help(capsys):
    parser = build_parser()
    for args in [[], *([name] for name in discover_commands())]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*args, "--help"])
    assert "run-nightly-maintenance" in capsys.readouterr().out


def test_options_are_converted_to_parameter_types():
    parse = build_parser().parse_args
    scoring_args = parse(
        "run-quartile-scoring --warehouse-dir w --save --run-time 2025-06-06".split()
    )
    assert (scoring_args.save, scoring_args.run_time) == (True, datetime(2025, 6, 6))
    feed_json = json.dumps({"path": "in", "progress_dir": "seen"})
    stream_args = parse(
        ["run-statement-stream", "--warehouse-dir=w", f"--feed={feed_json}"]
    )
    assert stream_args.feed == Feed("in", "seen")


def test_job_prints_json_summary(spark, tmp_path, capsys):
    main(["run-warehouse-setup", f"--warehouse-dir={tmp_path}"])
    assert len(json.loads(capsys.readouterr().out)) == 10
    main(["run-health-scoring", f"--warehouse-dir={tmp_path}"])
    assert json.loads(capsys.readouterr().out) == {"score_count": 0, "insight_count": 0}


def test_failed_table_load_exits_with_nonzero_code(spark, tmp_path):
    data_dir = write_files(
        tmp_path, {"tables.json": '[{"table": "typo", "key": [], "update": []}]'}
    )
    dir_args = [f"--delivery-dir={data_dir}", f"--warehouse-dir={data_dir}"]
    with pytest.raises(SystemExit, match="1"):
        main(["run-partial-load", *dir_args, f"--config-path={data_dir}/tables.json"])
