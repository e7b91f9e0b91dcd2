import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from wlmlens.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session("wlmlens-tests", cores=4)
    yield s
    s.stop()
