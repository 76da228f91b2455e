"""Jobs over the wide-column store export, the loaders' inputs and the typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.operators.cells import cell_export
from tributary.plans.common import job, load, run_dir, write_parquet
from tributary.sources import orc, roster, store

SCAN_FAMILY = "info"
SCAN_START = "100"
SCAN_STOP = "107"
EXPORT_COLUMNS = ["row_id", "int1", "long1", "float1", "double1", "string1"]
ORC_COLUMNS = ["row_id", "boolean1", "byte1", "long1", "decimal1", "date1", "timestamp1",
               "bytes1", "string1", "a", "m", "st"]


@job
def keyed_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest cells of family ``info`` with row keys in [100, 107) as bytes."""
    return store.range_scan(load(spark, data_dir, "store_cells"), SCAN_FAMILY, SCAN_START, SCAN_STOP)


@job
def keyed_row_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The range scan's rows with cell values joined in qualifier order."""
    scanned = store.range_scan(load(spark, data_dir, "store_cells"), SCAN_FAMILY, SCAN_START, SCAN_STOP)
    return store.row_concat(scanned)


@job
def store_latest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current view of the whole store: a column map per (row_key, family)."""
    return store.rows_with_maps(load(spark, data_dir, "store_cells"))


@job
def keyed_load_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``key,name,age`` lines into family ``cf1`` (cells written and returned)."""
    cells = roster.upsert_cells(roster.csv_cells(load(spark, data_dir, "roster_csv"), "cf1"))
    return write_parquet(cells, f"{run_dir(spark, 'keyed_load_csv')}/cf1")


@job
def keyed_load_mapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load JSON person records into family ``info`` (cells written and returned)."""
    cells = roster.upsert_cells(roster.json_cells(load(spark, data_dir, "roster_json"), "info"))
    return write_parquet(cells, f"{run_dir(spark, 'keyed_load_mapped')}/info")


@job
def roster_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines either loader refuses, with a reason."""
    return roster.rejects(load(spark, data_dir, "roster_csv"), load(spark, data_dir, "roster_json"))


@job
def keyed_cell_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows unpivoted into big-endian binary cells."""
    return cell_export(load(spark, data_dir, "typed_rows"), "row_id", EXPORT_COLUMNS)


def _orc_copy(spark: SparkSession, data_dir: str) -> str:
    path = f"{run_dir(spark, 'typed_rows_orc')}/typed_rows.orc"
    orc.write_orc(load(spark, data_dir, "typed_rows"), path)
    return path


@job
def orc_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed table as ORC and read chosen columns back."""
    return orc.read_orc(spark, _orc_copy(spark, data_dir), ORC_COLUMNS)


@job
def orc_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names and types of the ORC copy of the typed table, in column order."""
    return orc.schema_rows(spark, orc.read_orc(spark, _orc_copy(spark, data_dir)).schema)
