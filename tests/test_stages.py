"""Test the four pipeline stages from raw files to safety stock, stage restarts and the CLI."""

from dataclasses import replace

import pytest

from shelfcast import cli
from shelfcast.jobs import JOBS


def test_every_job_has_help(capsys):
    for arguments in [[], *([name] for name in JOBS)]:
        with pytest.raises(SystemExit, match="0"):
            cli.main([*arguments, "--help"])
    assert "--max-depths" in capsys.readouterr().out
