"""Library tests. ``TEST_DATA_DIR`` must point to the folder of sample tables."""

import pytest

pytest.register_assert_rewrite("tests.support.tables")
