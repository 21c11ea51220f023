"""Inputs shared by the jobs: source bundles per change batch and the replayed warehouse.

The jobs all take a Spark session and the folder holding the extracts. Jobs that report on the loaded star need the
warehouse as it stands after the initial load and both incremental runs; within one Spark application that
warehouse is built once, under the shared checkpoint folder, and later jobs read it at the run they need (every run
is a commit, so earlier states stay readable).
"""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.changes import customer_snapshot, product_snapshot
from starloom.plans.dimensions import extract_individuals
from starloom.plans.pipelines import INITIAL_WATERMARK, SalesSources, incremental_load, initial_load
from starloom.plans.warehouse import Warehouse
from starloom.runtime import application_id, new_work_dir
from starloom.sources import read_source

# The incremental runs replayed after the initial load: change batch and the day the run loads through.
RUNS = ((1, dt.date(2014, 3, 31)), (2, dt.date(2014, 6, 30)))
# Watermark before each change batch is applied.
BATCH_WATERMARKS = {1: INITIAL_WATERMARK, 2: dt.date(2014, 3, 31)}

_lock = threading.Lock()
_warehouses: dict[tuple[str, str, str], str] = {}


def src(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_source(spark, source_dir, name)


def sources_for_batch(spark: SparkSession, source_dir: str, batch: int) -> SalesSources:
    """Catalogue and private buyers as of change batch `batch` (0 = the extracts), with orders and lines."""
    customers = src(spark, source_dir, "src_customer")
    persons = src(spark, source_dir, "src_person")
    products = src(spark, source_dir, "src_product")
    if batch == 0:
        individuals = extract_individuals(customers, persons)
        catalogue = products.select("product_id", "name", "list_price")
    else:
        individuals = customer_snapshot(customers, persons, src(spark, source_dir, "customer_changes"), batch)
        catalogue = product_snapshot(products, src(spark, source_dir, "product_changes"), batch)
    return SalesSources(
        catalogue, individuals, src(spark, source_dir, "src_order_header"), src(spark, source_dir, "src_order_detail")
    )


def source_state(spark: SparkSession, source_dir: str) -> str:
    """Changes whenever a file of the extracts is added, removed, resized or written again."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{source_dir.rstrip('/')}/{{src_*,*_changes}}.parquet")
    state = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{source_dir.rstrip('/')}:{state[0]}:{state[1]}"


def replayed_warehouse(
    spark: SparkSession, source_dir: str, through_run: int = len(RUNS), history: str = "current"
) -> Warehouse:
    """The shared warehouse after the initial load and the first `through_run` incremental runs (all by default).

    Built once per application and state of the source files, and only as far as asked: a later call that needs more
    runs adds them to the same warehouse, so every earlier state stays readable at its own run.
    """
    key = (application_id(spark), source_state(spark, source_dir), history)
    with _lock:
        root = _warehouses.get(key)
        if root is None:
            root = new_work_dir(spark, f"replay-{history}")
            initial_load(spark, root, sources_for_batch(spark, source_dir, 0))
            _warehouses[key] = root
        wh = Warehouse(spark, root)
        done = sum(1 for c in wh.history() if c.kind == "incremental")
        for batch, as_of in RUNS[done:through_run]:
            incremental_load(spark, root, sources_for_batch(spark, source_dir, batch), as_of, history=history)
        return wh.refresh()


def run_seq(wh: Warehouse, kind: str, occurrence: int = 1) -> int:
    """The sequence number of the `occurrence`-th committed run of `kind`."""
    seqs = [c.seq for c in wh.history() if c.kind == kind]
    return seqs[occurrence - 1]
