"""Reference SQL kept beside the jobs it states, for checking them."""

from __future__ import annotations

from pathlib import Path


def sql_text(package_file: str, name: str) -> str:
    """The SQL file ``name``.sql stored in the same folder as ``package_file``."""
    return (Path(package_file).parent / f"{name}.sql").read_text()
