"""Test the command-line interface."""

from __future__ import annotations

import pytest

from bindledger.cli import main
from tests.support import to_multiset, event, log_row, write_tables


def test_passes_options_to_job_and_writes_result(spark, tmp_path, out):
    rows = [
        log_row("001", log_type="clue"),
        log_row("002", log_type="clue", policynumber="P"),
    ]
    data_dir = write_tables(tmp_path / "in", order_log=rows)
    main(
        [
            "monthly_billing",
            data_dir,
            "--report-type",
            "CLUE",
            "--threshold",
            "60",
            "--result",
            out,
        ]
    )
    assert to_multiset(spark.read.parquet(out)) == to_multiset([("A", "50%", 5.0)])


def test_streaming_job_accepts_trigger_options_and_previews_result(
    spark, tmp_path, capsys
):
    data_dir = write_tables(tmp_path, producer_events=[event(4711)])
    main(["stream_fresh_events", data_dir, "--max-bytes", "1"])
    assert "4711" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("options", "complaint"),
    [(["--end-date", "20220101"], "bad_range"), ([], "no table order_log")],
)
def test_invalid_input_exits_with_error_message(
    spark, tmp_path, capsys, options, complaint
):
    with pytest.raises(SystemExit):
        main(["monthly_billing", str(tmp_path), *options])
    assert complaint in capsys.readouterr().err
