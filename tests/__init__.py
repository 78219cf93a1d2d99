"""Tests of the library. All people, plans, addresses and credentials in them are made up."""

import pytest

pytest.register_assert_rewrite("tests.checks")
