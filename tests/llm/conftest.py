import re

import pytest
from pyspark import cloudpickle


@pytest.fixture(autouse=True)
def tasks_need_no_installed_library(monkeypatch):
    """Assert that pickled tasks use no library code outside ``llm``, the only subpackage shipped to executors."""
    original_dumps = cloudpickle.dumps

    def checked_dumps(*args):
        pickled = original_dumps(*args)
        assert not re.findall(rb"searchtide\.(?!llm)\w+", pickled)
        return pickled

    monkeypatch.setattr(cloudpickle, "dumps", checked_dumps)
