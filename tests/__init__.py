"""Library tests. TEST_DATA_DIR must point to the directory containing the sample snapshots."""

import pytest

pytest.register_assert_rewrite("tests.comparing")
