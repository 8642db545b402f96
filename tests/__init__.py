"""Tests for the library. All people, names and salaries are synthetic."""

import pytest

pytest.register_assert_rewrite("tests.support")
