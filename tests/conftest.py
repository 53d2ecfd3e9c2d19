from __future__ import annotations

import pytest

from listing_analytics.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session(app_name="listing-analytics-tests")
