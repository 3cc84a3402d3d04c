"""Registry of reports, models and job trial runs by name. Each takes a SparkSession and a data directory."""

from quaywatch import models, plans, reports, streaming

QUERIES = {
    name: getattr(package, name)
    for package in (reports, models, plans, streaming)
    for name in package.__all__
}
