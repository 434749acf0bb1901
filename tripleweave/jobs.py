"""Job registry, keyed by job name.

A job is a public function in ``plans`` or ``streaming`` whose first parameters are ``spark`` and ``source`` and
whose return annotation is DataFrame. Jobs are discovered automatically and exposed through the CLI.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from tripleweave import plans, streaming


def _find_jobs() -> Iterator[Callable[..., DataFrame]]:
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, member in vars(importlib.import_module(module.name)).items():
                if (
                    inspect.isfunction(member)
                    and member.__module__ == module.name
                    and not name.startswith("_")
                ):
                    signature = inspect.signature(member)
                    if [*signature.parameters][:2] == [
                        "spark",
                        "source",
                    ] and signature.return_annotation is DataFrame:
                        yield member


JOBS = {job.__name__: job for job in _find_jobs()}
