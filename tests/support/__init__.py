"""Shared test data builders, comparison helpers and reference implementations."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
