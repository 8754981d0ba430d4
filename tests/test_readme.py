"""Test that the README's Python examples run as written."""

import re
from pathlib import Path

import pytest

EXAMPLES = re.findall(
    r"```python\n(.*?)```",
    (Path(__file__).parents[1] / "README.md").read_text(),
    re.DOTALL,
)


@pytest.mark.parametrize("example", EXAMPLES, ids=range(len(EXAMPLES)))
def test_example_prints_a_table(spark, odd_market, tmp_path, capsys, example):
    exec(example, {"spark": spark, "data_dir": odd_market, "output": str(tmp_path)})
    assert len(capsys.readouterr().out.splitlines()) > 10
