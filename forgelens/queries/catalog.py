"""All ready-made queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping
from dataclasses import dataclass, is_dataclass, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from forgelens.days import DayRange, parse_day
from forgelens.plans.dashboard import View
from forgelens.plans.staging import Run
from forgelens.queries import (
    audits,
    contributors,
    dashboard,
    estimates,
    ingestion,
    learning,
    marts,
    network,
    repos,
    staging,
    streams,
    upkeep,
)
from forgelens.queries.defaults import TODAY

_MODULES = (
    ingestion,
    upkeep,
    staging,
    marts,
    dashboard,
    audits,
    repos,
    contributors,
    network,
    estimates,
    learning,
    streams,
)
_PARAM_PARSERS = {str: str, int: int, float: float, date: parse_day}


@dataclass(frozen=True)
class Query:
    """A query, with the DuckDB statement for its default parameters if it has one."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def purpose(self) -> str:
        """What the query is for, in one line."""
        return inspect.getdoc(self.run).splitlines()[0]

    def parameters(
        self, today: date, texts: Mapping[str, str] | None = None
    ) -> dict[str, object]:
        """Return the default parameters, with all dates moved to count back from `today`.

        `texts` override them by name, each read like its default. They also reach the fields of a
        parameter that groups several, such as `lookback_days` in a `Run`.
        """
        options = list(inspect.signature(self.run).parameters.values())[2:]
        defaults = {
            option.name: _shift_dates(option.default, today - TODAY)
            for option in options
        }
        settable = _list_overridable_params(defaults)
        if unknown := sorted(set(texts or ()) - set(settable)):
            raise ValueError(
                f"cannot set {unknown}; this query's parameters are {settable}"
            )
        return _apply_overrides(defaults, texts or {})


def _list_overridable_params(values: Mapping[str, object]) -> list[str]:
    groups = [vars(value) for value in values.values() if is_dataclass(value)]
    plain = [name for name, value in values.items() if type(value) in _PARAM_PARSERS]
    return plain + [
        name for group in groups for name in _list_overridable_params(group)
    ]


def _apply_overrides(
    values: Mapping[str, object], texts: Mapping[str, str]
) -> dict[str, object]:
    def override(name: str, value: object) -> object:
        if is_dataclass(value):
            return replace(value, **_apply_overrides(vars(value), texts))
        return _PARAM_PARSERS[type(value)](texts[name]) if name in texts else value

    return {name: override(name, value) for name, value in values.items()}


def _shift_dates(value: object, shift: timedelta) -> object:
    match value:
        case date():
            return value + shift
        case DayRange():
            return DayRange(value.first + shift, value.last + shift)
        case Run():
            return Run(value.today + shift, value.lookback_days)
        case View():
            return replace(value, today=value.today + shift)
    return value


QUERIES = {
    name: Query(function, getattr(module, f"{name.upper()}_SQL", None))
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
