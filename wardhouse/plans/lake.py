"""Table access for a lake: a root directory with one ``<table>.parquet`` file or directory per table."""

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from wardhouse.plans import schemas
from wardhouse.plans.code_books.reconcile import merged_drg_codes
from wardhouse.plans.facilities.changes import (
    MAINTAINED_FACILITY,
    maintained_facilities,
)
from wardhouse.plans.quality.gates import published_discharges
from wardhouse.plans.quality.integrity import canonical_mdc_codes
from wardhouse.plans.star import convert
from wardhouse.plans.star.refresh import is_refreshing
from wardhouse.plans.star.release import get_current_release
from wardhouse.session import run_concurrently
from wardhouse.sources import folders
from wardhouse.sources.published import get_current_version_dir
from wardhouse.sources.scratch import new_scratch_path
from wardhouse.sources.tables import Table, IncompleteTableError, is_write_complete

_DERIVATIONS = {
    schemas.DISCHARGE: (schemas.RAW_DISCHARGES, convert.to_discharges),
    schemas.MEDICAL_FACILITY: (schemas.RAW_FACILITIES, convert.to_facilities),
    schemas.APR_DRG_CODE: (schemas.DRG_CODE_BOOK, convert.to_drg_codes),
    schemas.APR_MDC_CODE: (schemas.RAW_DISCHARGES, convert.to_mdc_codes),
}
_PUBLISHED_READERS = {
    schemas.DISCHARGE: published_discharges,
    schemas.MEDICAL_FACILITY: maintained_facilities,
    schemas.APR_DRG_CODE: merged_drg_codes,
    schemas.APR_MDC_CODE: canonical_mdc_codes,
}


@dataclass(frozen=True)
class Lake:
    """Reader for the tables under one root directory.

    A star schema table is read from the first available source, from most to least validated:

    1. the current release, which each ``Lake`` instance resolves once for all four tables
    2. the version published by the batch quality gate or by the job that maintains the dimension
    3. the output of a load; if that load or a refresh is incomplete, reading raises an error
    4. the raw table, converted on the fly
    """

    spark: SparkSession
    root: str

    @cached_property
    def _release(self) -> str | None:
        return get_current_release(self.spark, self.root)

    def _loaded_path(self, table: Table) -> str | None:
        path = table.under(self.root)
        path_exists = folders.exists(self.spark, path)
        if (
            is_refreshing(self.spark, self.root)
            or path_exists
            and not is_write_complete(self.spark, path)
        ):
            raise IncompleteTableError(
                f"{path} is being written, or its run failed and must be started again"
            )
        return path if path_exists else None

    def _held_path(self, table: Table) -> str | None:
        """Return the highest-priority stored path of a star schema table, or None if it is not stored."""
        if self._release:
            return table.under(self._release)
        return get_current_version_dir(
            self.spark, _PUBLISHED_READERS[table](self.root).path
        ) or self._loaded_path(table)

    def _open(self, table: Table, path: str | None) -> DataFrame:
        if not path:
            source, transform = _DERIVATIONS[table]
            return transform(self.read(source))
        if path.startswith(maintained_facilities(self.root).path):
            return (
                MAINTAINED_FACILITY.read(self.spark, path)
                .filter("NOT deleted")
                .select(*table.columns)
            )
        return table.read(self.spark, path)

    def read(self, table: Table) -> DataFrame:
        """Read a raw or star schema table with its declared schema."""
        return self._open(
            table,
            self._held_path(table) if table in _DERIVATIONS else table.under(self.root),
        )

    def original(self, table: Table) -> DataFrame:
        """Read a star schema table as loaded or converted, before any quality gate, change or merge."""
        return self._open(table, self._loaded_path(table))

    def stored_path(self, table: Table) -> str:
        """Return a star schema table's path, first writing it to scratch space if it is not stored in the lake."""
        if existing_path := self._held_path(table):
            return existing_path
        path = new_scratch_path(self.spark, table.name)
        table.write(self._open(table, None), path)
        return path

    def stored(self, *tables: Table) -> list[DataFrame]:
        """Read star schema tables from their ``stored_path``."""
        if self._release:
            return list(map(self.read, tables))
        paths = run_concurrently(
            self.spark, [partial(self.stored_path, table) for table in tables]
        )
        return list(map(self._open, tables, paths))

    @property
    def discharges(self) -> DataFrame:
        """The fact table."""
        return self.read(schemas.DISCHARGE)

    @property
    def facilities(self) -> DataFrame:
        """The facility dimension."""
        return self.read(schemas.MEDICAL_FACILITY)

    @property
    def drg_codes(self) -> DataFrame:
        """The DRG dimension."""
        return self.read(schemas.APR_DRG_CODE)

    @property
    def mdc_codes(self) -> DataFrame:
        """The MDC dimension."""
        return self.read(schemas.APR_MDC_CODE)

    @property
    def lines(self) -> DataFrame:
        """The facts with ``batch_id``, ``line_no`` and ``exported_at``, which exist only in the raw table."""
        raw_df = self.read(schemas.RAW_DISCHARGES)
        return convert.to_discharges(raw_df, keep=[*schemas.LINE_KEY, "exported_at"])

    @property
    def infections(self) -> DataFrame:
        """The typed infection reports."""
        return convert.to_infections(self.read(schemas.RAW_INFECTIONS))

    @property
    def facility_changes(self) -> DataFrame:
        """The typed change feed of the facility register."""
        return convert.to_facility_changes(self.read(schemas.FACILITY_CHANGES))
