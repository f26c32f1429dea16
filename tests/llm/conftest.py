"""A session for the text jobs; all rows in these tests are made up."""

from __future__ import annotations

import pytest

from assayflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    return build_session("local[4]", shuffle_partitions=4, app_name="assayflow-tests")
