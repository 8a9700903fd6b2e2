"""Column metadata and a container for the five clinical tables."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from typing import Self

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class RawLayout:
    """Column roles for a raw table.

    ``required`` lists the columns that must be populated for a row to be valid. The first column
    in ``dates`` is the record's start date.
    """

    patient: str
    required: tuple[str, ...]
    dates: tuple[str, ...]
    encounter: str | None = "encounter"
    code: str | None = "code"


RAW_LAYOUTS = {
    "patients": RawLayout("id", ("id",), ("birthdate",), encounter=None, code=None),
    "conditions": RawLayout("patient", ("patient", "code"), ("start", "stop")),
    "medications": RawLayout("patient", ("patient", "code"), ("start", "stop")),
    "encounters": RawLayout(
        "patient", ("id", "patient"), ("start", "stop"), encounter="id"
    ),
    "observations": RawLayout("patient", ("patient", "code"), ("date",)),
}
CLINICAL_TABLES = tuple(RAW_LAYOUTS)


class Records:
    """Container for the clinical tables in one data layer: raw, staged or leniently staged.

    Tables are built lazily on first access, so a job depends only on the tables it uses.
    ``database`` is the catalog database, if any, that stores the tables under the same names.
    """

    def __init__(
        self, build_table: Callable[[str], DataFrame], database: str | None = None
    ):
        self._build = cache(build_table)
        self.database = database

    @classmethod
    def of(cls, **tables: DataFrame) -> Self:
        """Create an instance from existing DataFrames, keyed by table name."""
        return cls(tables.__getitem__)

    def __getitem__(self, table: str) -> DataFrame:
        return self._build(table)

    @property
    def patients(self) -> DataFrame:
        return self["patients"]

    @property
    def conditions(self) -> DataFrame:
        return self["conditions"]

    @property
    def medications(self) -> DataFrame:
        return self["medications"]

    @property
    def encounters(self) -> DataFrame:
        return self["encounters"]

    @property
    def observations(self) -> DataFrame:
        return self["observations"]
