"""Report discovery. A report is a public function that takes ``spark`` and ``folder`` and returns a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

_PACKAGES = ("models", "plans", "jobs", "quality", "analytics", "learning", "streaming")


def _is_report(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "folder"] and signature.return_annotation is DataFrame


def available_reports() -> dict[str, Callable[..., DataFrame]]:
    """Return all reports in the library, keyed by function name."""
    packages = [importlib.import_module(f"filingforge.{name}") for name in _PACKAGES]
    modules = [
        importlib.import_module(module.name)
        for package in packages
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return dict(
        sorted(
            {
                member
                for module in modules
                for member in inspect.getmembers(module, _is_report)
            }
        )
    )
