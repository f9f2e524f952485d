import os

import pytest


@pytest.fixture(scope="session")
def small(spark):
    """Folder of the smallest stored tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd(spark):
    """Folder of small tables with nulls, repeated rows and repeated keys."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
