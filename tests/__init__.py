"""Test suite. TEST_DATA_DIR must point to the directory containing the sample datasets."""

import pytest

pytest.register_assert_rewrite("tests.comparing")
