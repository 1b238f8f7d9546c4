"""Test suite for swipewatch."""

import pytest

pytest.register_assert_rewrite("tests.helpers")
