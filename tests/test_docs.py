"""Check that the docs list every query and CLI command, and that their examples run."""

import re
import shutil
from pathlib import Path

import pytest

from curblake import cli
from curblake.queries.catalog import all_queries

ROOT = Path(__file__).parents[1]


def test_every_query_is_documented():
    documented_queries = re.findall(
        r"^- `(\w+)`", (ROOT / "docs" / "queries.md").read_text(), re.MULTILINE
    )
    assert documented_queries == list(all_queries())


def test_every_command_is_documented():
    readme = (ROOT / "README.md").read_text()
    assert all(
        f"`{command.__name__.replace('_', '-')}`" in readme for command in cli.COMMANDS
    )


@pytest.mark.parametrize(
    ("document", "shown"),
    [("README.md", ["PASS", "Docks"]), ("docs/operations.md", ["Docks"])],
)
def test_python_example_runs(spark, awkward_dir, tmp_path, capsys, document, shown):
    data_dir = shutil.copytree(awkward_dir, tmp_path / "data")
    (data_dir / "zones.csv").write_text(
        "LocationID,Borough,Zone,service_zone\n1,North,Docks,x\n"
    )
    (example,) = re.findall(
        r"```python\n(.*?)```", (ROOT / document).read_text(), re.DOTALL
    )
    exec(example.replace('"/data/', f'"{data_dir}/'), {"spark": spark})
    stdout = capsys.readouterr().out
    assert all(text in stdout for text in shown)
