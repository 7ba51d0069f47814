"""Tests for CLI command options, help output, exit codes and documentation coverage."""

import inspect
import shlex
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from alicerce import cli
from alicerce.plans import tables
from alicerce.queries import get_all_queries
from tests import rows


@pytest.mark.parametrize("command", cli.COMMANDS, ids=lambda command: command.name)
def test_command_has_help_and_options_match_job_signature(command, capsys):
    inspect.signature(command.job).bind(
        None, **{option.name: None for option in command.options}
    )
    with pytest.raises(SystemExit, match="0"):
        cli.main([command.name, "--help"])
    assert command.name in capsys.readouterr().out


def test_every_command_and_query_is_documented():
    root = Path(__file__).parents[1]
    readme, query_docs = (
        (root / name).read_text("utf-8") for name in ("README.md", "docs/queries.md")
    )
    assert [
        command.name for command in cli.COMMANDS if f"`{command.name}`" not in readme
    ] == []
    assert [name for name in get_all_queries() if f"`{name}`" not in query_docs] == []
