"""Registry of all predefined queries, keyed by name."""

from inspect import getmembers, isfunction

from findling.queries import (
    indexes,
    ingestion,
    learning,
    preparation,
    reports,
    search,
    streams,
    upkeep,
)

RUNS = {
    name: function
    for module in (
        preparation,
        ingestion,
        upkeep,
        reports,
        search,
        indexes,
        learning,
        streams,
    )
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
