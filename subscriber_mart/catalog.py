"""Everything that can be run by name. Each is a function of a session and the lake's folder."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from subscriber_mart import models, plans, reports, streaming

JobFunction = Callable[..., DataFrame]

JOBS: dict[str, JobFunction] = {
    name: getattr(package, name)
    for package in (plans, reports, streaming, models)
    for name in package.__all__
}
