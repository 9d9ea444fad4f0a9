"""Test the examples in the corpus package's README."""

import re
from pathlib import Path

from featurewatch import llm


def test_readme_examples_run(spark, tiny_dir):
    namespace = {"data": tiny_dir}
    for example in re.findall(
        r"```python\n(.*?)```",
        Path(llm.__file__).with_name("README.md").read_text(),
        re.DOTALL,
    ):
        exec(example, namespace)
    assert (
        0.75 < namespace["model"].prior < 0.95 and namespace["sequences"].count() > 100
    )
