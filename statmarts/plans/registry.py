"""Registry of custom marts, persisted in the warehouse so later runs build and export them."""

from collections.abc import Iterable
from dataclasses import asdict

from statmarts.errors import InvalidMartError
from statmarts.marts.definitions import Mart
from statmarts.plans.custom_marts import ScriptMart, SqlMart
from statmarts.storage.warehouse import Warehouse

_MART_CLASSES = {
    mart_class.__name__: mart_class for mart_class in (SqlMart, ScriptMart)
}


def register_mart(warehouse: Warehouse, mart: SqlMart | ScriptMart) -> None:
    """Register a mart for all subsequent runs, replacing any existing mart of the same name."""
    if type(mart) not in _MART_CLASSES.values():
        raise InvalidMartError(
            f"{mart.name} is not given as SQL, so it cannot be registered"
        )
    register_on_publish(warehouse, [mart])
    warehouse.publish()


def unregister_mart(warehouse: Warehouse, name: str) -> None:
    """Remove a mart from the registry. Its table is dropped on the next run."""
    if warehouse.mart_definitions.pop(name, None) is None:
        raise InvalidMartError(f"{name} is not registered")
    warehouse.publish()


def load_registered_marts(warehouse: Warehouse) -> list[Mart]:
    """Return the registered marts in the order they were first registered."""
    definitions = warehouse.mart_definitions.values()
    return [
        _MART_CLASSES[definition["kind"]](**definition["mart"])
        for definition in definitions
    ]


def register_on_publish(warehouse: Warehouse, marts: Iterable[Mart]) -> None:
    """Add the SQL-defined marts to the registry. The change is persisted on the next publish."""
    for mart in marts:
        if type(mart) in _MART_CLASSES.values():
            definition = {"kind": type(mart).__name__, "mart": asdict(mart)}
            warehouse.mart_definitions[mart.name] = definition
