"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from the
``TEST_DATA_DIR`` environment variable; there is no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from fleetscope.session import build_session, ensure_checkpoint_dir


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[8]", shuffle_partitions=8)
    # Tests run without a cluster-provided shared folder, so they take a scratch one.
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="fleetscope-test-"))
    yield session
    session.stop()
