import re
from pathlib import Path

import pytest

from tripleweave.jobs import JOBS


@pytest.fixture
def readme():
    return (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")


def test_readme_examples_run(spark, small, tmp_path, readme):
    exec_globals = {
        "spark": spark,
        "metadata_folder": small,
        "output_folder": str(tmp_path),
    }
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(example, exec_globals)
    assert (
        not exec_globals["impact"].isEmpty()
        and not spark.table("job_triples").isEmpty()
    )


def test_readme_lists_all_non_mapping_jobs(readme):
    assert [
        name
        for name in JOBS
        if f"`{name}`" not in readme and not name.startswith("map_")
    ] == []
