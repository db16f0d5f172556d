import os

import pytest

# Spark starts Python workers that import the library from here too.
ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))


@pytest.fixture(scope="session")
def definition():
    """The tokenizer definition that the queries use."""
    from shelfwise.llm.queries import vocabulary

    return vocabulary()
