"""A batch of readings to load, split into a catalogue of descriptions (dimension attributes) and narrow observations.

A sensor logs thousands of readings with the same description, so each description is validated, parsed and looked up
only once. An observation holds just a value, a timestamp and a 128-bit fingerprint of its description. Loading the facts
then takes a single join, which shuffles only four numbers per reading if the catalogue is too large to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brackish.operators.fingerprints import FINGERPRINT_COLUMNS, with_fingerprint
from brackish.operators.sizes import fits_broadcast
from brackish.scratch import materialize
from brackish.sources.tables import READING_COLUMNS
from brackish.warehouse.staging import (
    OBSERVATION_COLUMNS,
    OBSERVATION_EXPRS,
    deduplicate_descriptions,
    in_warehouse_terms,
    sound_rows,
)


@dataclass(frozen=True)
class Batch:
    """Readings to load. `catalogue` holds each valid description in the warehouse schema, with its `n_readings` count."""

    catalogue: DataFrame
    observations: DataFrame

    @classmethod
    def from_source(cls, readings: DataFrame) -> Batch:
        """Build a batch from source readings, excluding those that staging would quarantine."""
        return cls._split(readings.select(*READING_COLUMNS), sound_rows)

    @classmethod
    def from_staged(cls, staged: DataFrame) -> Batch:
        """Build a batch from rows of the transformed layer, which are already validated."""
        return cls._split(staged, in_warehouse_terms)

    @classmethod
    def _split(cls, readings: DataFrame, transform: Callable[..., DataFrame]) -> Batch:
        description_columns = readings.drop(*OBSERVATION_COLUMNS).columns
        descriptions = with_fingerprint(
            deduplicate_descriptions(readings), description_columns
        )
        catalogue = transform(descriptions, "n_readings", *FINGERPRINT_COLUMNS).drop(
            "mes_value", "mes_timestamp"
        )
        observations = with_fingerprint(readings, description_columns).selectExpr(
            *FINGERPRINT_COLUMNS, *OBSERVATION_EXPRS
        )
        return cls(materialize(catalogue, "catalogue"), observations)

    def readings_of(self, descriptions: DataFrame) -> DataFrame:
        """Join catalogue rows to their observations, giving one row per reading with `mes_value` and `mes_timestamp`.

        `descriptions` may be filtered or have ID columns added, but has no duplicates, so the catalogue's size bounds it.
        """
        lookup = (
            F.broadcast(descriptions)
            if fits_broadcast(self.catalogue)
            else descriptions
        )
        return self.observations.join(lookup, FINGERPRINT_COLUMNS).drop(
            "n_readings", *FINGERPRINT_COLUMNS
        )
