"""Python workers import the package from an archive, without its source folder."""

from __future__ import annotations

import subprocess
import sys

import pytest

from evcharge.session import package_archive


@pytest.mark.parametrize("module", ["evcharge.operators.charging_plan", "evcharge.models.clustering"])
def test_worker_modules_import_from_the_archive(tmp_path, module):
    archive = package_archive(str(tmp_path))
    code = f"import sys; sys.path.insert(0, {archive!r}); import {module} as m; print(m.__file__)"
    done = subprocess.run([sys.executable, "-I", "-c", code], cwd=tmp_path, capture_output=True, text=True)
    assert done.returncode == 0, done.stderr
    assert done.stdout.startswith(archive)
