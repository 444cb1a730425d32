"""DuckDB statements that state what some jobs return, used to check the Spark plans.

Statements are stored beside the jobs they describe, as ``.sql`` files or module
constants, and take ``${as_of}`` and ``${first}`` (the run date and the first day of its
period) as parameters.
"""

from __future__ import annotations

from datetime import date
from pathlib import Path
from string import Template

from wardline.functions.periods import Period

_HERE = Path(__file__).resolve().parent


def load(name: str) -> str:
    """Text of a ``.sql`` file stored beside the plans."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def render(sql: str, as_of: date, **extra) -> str:
    """Fill in the run date, its period start and any extra parameters."""
    period = Period(as_of)
    values = {"as_of": period.as_of.isoformat(), "first": period.first.isoformat()}
    values.update({k: (v.isoformat() if isinstance(v, date) else v) for k, v in extra.items()})
    return Template(sql).safe_substitute(values)
