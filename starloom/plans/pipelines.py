"""End-to-end loads of the sales star: initial, incremental, full, history reload and the first-draft line load.

Every load is one warehouse run (see `starloom.plans.warehouse`): it writes its tables into a fresh folder and
commits them, with the watermark, as its very last step. Dimensions are written before the facts that look them up,
and the fact lookups read the dimensions back from what was written, so the staged plan does not recompute them.
Staged rows are persisted once and feed the quarantine, the fact and the run statistics.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.dates import OPEN_END_2099, as_date
from starloom.operators.keys import lookup_key
from starloom.operators.scd2 import CUSTOMER_SPEC, PRODUCT_SPEC, DimensionSpec, Scd2Result, scd2
from starloom.operators.transforms import current_rows, day_window, filter_online, merge_to_grain
from starloom.plans import dimensions as dims
from starloom.plans.sales import (
    FACT_KEYS,
    FACT_MEASURES,
    STAGED_COLUMNS,
    Lookups,
    fact_rows,
    line_fact,
    rejected_condition,
    stage_sales,
)
from starloom.plans.warehouse import Run, Warehouse, WarehouseError
from starloom.runtime import checkpointed, concurrently

INITIAL_WATERMARK = dt.date(2013, 12, 31)

D_DATE, D_CUSTOMER, D_PRODUCT, FACT, QUARANTINE = (
    "d_date",
    "d_individual_customer",
    "d_product",
    "f_internet_sales",
    "quarantine",
)
PRODUCT_CHANGES, CUSTOMER_CHANGES = "product_change_classes", "customer_change_classes"
LATE_ORDERS, LATE_SALES = "late_orders", "late_sales"

_TS = T.TimestampNTZType()
DATE_SCHEMA = T.StructType(
    [
        T.StructField("date_key", T.LongType()),
        T.StructField("date_sql", T.DateType()),
        T.StructField("month_number", T.IntegerType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("day_of_month", T.IntegerType()),
    ]
)
CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("individual_customer_key", T.LongType()),
        T.StructField("individual_customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("valid_from", _TS),
        T.StructField("valid_to", _TS),
    ]
)
PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("product_key", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("current_price", T.DecimalType(19, 4)),
        T.StructField("valid_from", _TS),
        T.StructField("valid_to", _TS),
    ]
)
FACT_SCHEMA = T.StructType(
    [
        T.StructField("date_key", T.LongType()),
        T.StructField("individual_customer_key", T.LongType()),
        T.StructField("product_key", T.LongType()),
        T.StructField("product_quantity", T.IntegerType()),
        T.StructField("line_total", T.DecimalType(38, 6)),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("sales_order_id", T.LongType()),
        T.StructField("sales_order_detail_id", T.LongType()),
        T.StructField("line_product_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", _TS),
        T.StructField("date_key", T.LongType()),
        T.StructField("individual_customer_key", T.LongType()),
        T.StructField("product_key", T.LongType()),
        T.StructField("order_qty", T.IntegerType()),
        T.StructField("line_total", T.DecimalType(38, 6)),
    ]
)
WAREHOUSE_SCHEMAS = {
    D_DATE: DATE_SCHEMA,
    D_CUSTOMER: CUSTOMER_SCHEMA,
    D_PRODUCT: PRODUCT_SCHEMA,
    FACT: FACT_SCHEMA,
    QUARANTINE: QUARANTINE_SCHEMA,
}


class RejectedRows(WarehouseError):
    """Staged rows failed a lookup or a measure and `on_violation="error"` was asked for."""


@dataclass(frozen=True)
class SalesSources:
    """What the star is loaded from, already as of the run.

    products: catalogue (product_id, name, list_price); individuals: private buyers (customer_id, first_name,
    last_name); orders and lines: the order header and order line extracts.
    """

    products: DataFrame
    individuals: DataFrame
    orders: DataFrame
    lines: DataFrame


@dataclass
class LoadResult:
    """What a load did; `skipped` is true when it had nothing to do."""

    warehouse: Warehouse
    run: int | None
    skipped: bool = False


Progress = Callable[[str], None]


def create_warehouse(spark: SparkSession, root: str, progress: Progress | None = None) -> Warehouse:
    """Create the typed, empty calendar, customer, product, fact and quarantine tables (no watermark yet)."""
    wh = Warehouse(spark, root)
    if wh.latest() is not None:
        return wh
    run = wh.begin("create")
    run.on_write = progress
    for name, schema in WAREHOUSE_SCHEMAS.items():
        run.empty(name, schema)
    run.commit(None)
    return wh


def key_lookups(calendar: DataFrame, customers: DataFrame, products: DataFrame, strict: bool = True) -> Lookups:
    """The three dimensions reduced to the (natural key, surrogate key) pairs the fact lookups need."""
    return Lookups(
        calendar.select("date_sql", "date_key"),
        customers.select("individual_customer_id", "individual_customer_key"),
        products.select("product_id", "product_key"),
        strict,
    )


def _load_staged(run: Run, staged: DataFrame, on_violation: str) -> None:
    """Quarantine the rejected staged rows, append the fact, and record the run's staged totals."""
    staged = staged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejects = staged.where(rejected_condition())
        if on_violation == "error":
            if rejects.limit(1).count() > 0:
                raise RejectedRows("staged rows failed a key lookup or a measure; nothing was loaded")
        elif on_violation != "quarantine":
            raise ValueError(f"on_violation must be 'quarantine' or 'error', not {on_violation!r}")
        run.append(QUARANTINE, rejects.select(*STAGED_COLUMNS), sort_by=("sales_order_id",))
        run.append(FACT, fact_rows(staged), sort_by=("date_key",))
        _count_staged(run, run.seq, staged)
    finally:
        staged.unpersist()


def _count_staged(run: Run, seq: int, staged: DataFrame) -> None:
    """Add the staged rows to the totals recorded for run `seq`."""
    totals = staged.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.col("order_qty").cast("bigint")), F.lit(0)).alias("quantity"),
        F.coalesce(F.sum("line_total"), F.lit(0)).cast("decimal(38,6)").alias("line_total"),
    ).first()
    before = run.stats.get(str(seq), {"staged_rows": 0, "staged_quantity": 0, "staged_line_total": "0"})
    run.stats[str(seq)] = {
        "staged_rows": before["staged_rows"] + totals["rows"],
        "staged_quantity": before["staged_quantity"] + totals["quantity"],
        "staged_line_total": str(Decimal(before["staged_line_total"]) + totals["line_total"]),
    }


def initial_load(
    spark: SparkSession,
    root: str,
    sources: SalesSources,
    watermark: dt.date | str = INITIAL_WATERMARK,
    calendar_start: dt.date | str = dims.CALENDAR_START,
    calendar_end: dt.date | str = dims.CALENDAR_END,
    valid_from: dt.datetime = dims.FIRST_VALID_FROM,
    on_violation: str = "quarantine",
    progress: Progress | None = None,
) -> LoadResult:
    """Build the versioned star up to the watermark day and store the watermark last.

    Refuses a warehouse that already holds a load, so rerunning it can never duplicate the dimensions.
    """
    watermark = as_date(watermark)
    wh = create_warehouse(spark, root, progress)
    latest = wh.latest()
    if latest.watermark is not None or latest.kind != "create":
        raise WarehouseError(f"{root} is already loaded (watermark {latest.watermark}); use an incremental load")
    run = wh.begin("initial")
    run.on_write = progress
    calendar, customers, products = concurrently(
        lambda: run.replace(D_DATE, dims.calendar_dimension(spark, calendar_start, calendar_end)),
        lambda: run.replace(D_CUSTOMER, dims.customer_dimension(sources.individuals, valid_from)),
        lambda: run.replace(D_PRODUCT, dims.product_dimension(sources.products, valid_from)),
    )
    staged = stage_sales(
        sources.orders, sources.lines, key_lookups(calendar, customers, products), through=watermark
    )
    _load_staged(run, staged, on_violation)
    run.commit(watermark)
    return LoadResult(wh, run.seq)


def version_dimension(
    wh: Warehouse,
    table: str,
    classes_table: str,
    snapshot: DataFrame,
    spec: DimensionSpec,
    watermark: dt.date | str,
    history: str = "current",
    progress: Progress | None = None,
) -> LoadResult:
    """One type-2 run on a stored dimension alone; `classes_table` gets what the run found new, deleted or changed.

    Until the run commits, readers and a rerun after a crash see the previous dimension whole.
    """
    run = wh.begin("versions")
    run.on_write = progress
    result = scd2(run.table(table), snapshot, spec, watermark, history)
    try:
        run.replace(table, result.dimension, sort_by=(spec.surrogate_key,))
        run.append(classes_table, result.classes.withColumn("run", F.lit(run.seq)))
    finally:
        result.release()
    run.commit(wh.watermark())
    return LoadResult(wh, run.seq)


def incremental_load(
    spark: SparkSession,
    root: str,
    sources: SalesSources,
    as_of: dt.date | str | None = None,
    history: str = "current",
    on_violation: str = "quarantine",
    progress: Progress | None = None,
) -> LoadResult:
    """Version both dimensions from the snapshots, append the fact delta for days in (W, as_of], advance W.

    W is the stored watermark; the load fails when there is none and does nothing when `as_of` is not after it.
    Without `as_of` the load goes to the current date, read once when it starts.
    Delta rows take the open versions of the updated dimensions; earlier fact rows are never rewritten.
    """
    as_of = as_date(as_of if as_of is not None else spark.sql("SELECT current_date()").first()[0])
    wh = Warehouse(spark, root)
    latest = wh.latest()
    if latest is None or latest.watermark is None:
        raise WarehouseError(f"{root} has no watermark; run the initial load first")
    watermark = latest.watermark
    if as_of <= watermark:
        return LoadResult(wh, None, skipped=True)
    run = wh.begin("incremental")
    run.on_write = progress
    # Each snapshot feeds the classification, the new versions and the change classes: built once per run.
    products_now = dims.product_snapshot_for_dimension(sources.products).persist(StorageLevel.MEMORY_AND_DISK)
    buyers_now = dims.customer_snapshot_for_dimension(sources.individuals).persist(StorageLevel.MEMORY_AND_DISK)
    results: dict[str, Scd2Result] = {}

    def version(table: str, classes_table: str, dim_now: DataFrame, spec: DimensionSpec, sort_key: str) -> DataFrame:
        result = scd2(run.table(table), dim_now, spec, watermark, history)
        results[table] = result
        written = run.replace(table, result.dimension, sort_by=(sort_key,))
        run.append(classes_table, result.classes.withColumn("run", F.lit(run.seq)))
        return written

    try:
        products, customers = concurrently(
            lambda: version(D_PRODUCT, PRODUCT_CHANGES, products_now, PRODUCT_SPEC, "product_key"),
            lambda: version(D_CUSTOMER, CUSTOMER_CHANGES, buyers_now, CUSTOMER_SPEC, "individual_customer_key"),
        )
    finally:
        for result in results.values():
            result.release()
        products_now.unpersist()
        buyers_now.unpersist()

    calendar = run.table(D_DATE)
    extension = dims.extend_calendar(spark, calendar, as_of)
    if extension is not None:
        calendar = run.replace(D_DATE, calendar.unionByName(extension))

    staged = stage_sales(
        sources.orders,
        sources.lines,
        key_lookups(calendar, current_rows(customers), current_rows(products)),
        after=watermark,
        through=as_of,
    )
    _load_staged(run, staged, on_violation)
    run.commit(as_of)
    return LoadResult(wh, run.seq)


def backfill_late_orders(
    spark: SparkSession, root: str, orders: DataFrame, lines: DataFrame, progress: Progress | None = None
) -> LoadResult:
    """Add the online orders that reached the extract after the load covering their order day had run.

    An order is late if its `modified_date` lies after the last day of that load. Late rows take the dimension
    versions that were open after the load, and are summed into the fact rows it wrote; rejects go to the quarantine.
    Only the parts of the fact whose window has late orders are written anew. Dimensions and the watermark stay as they
    are. Loaded orders are remembered in `late_orders`, so that running this again adds nothing; what was added to each
    fact row stands in `late_sales`.
    """
    wh = Warehouse(spark, root)
    loads = [c for c in wh.history() if c.kind in ("initial", "reload", "incremental")]
    first = max((i for i, c in enumerate(loads) if c.kind != "incremental"), default=None)
    if first is None:
        raise WarehouseError(f"{root} does not hold the load that its fact began with")
    run = wh.begin("backfill")
    run.on_write = progress
    late, after = None, None
    for load in loads[first:]:
        heads = day_window(filter_online(orders), "order_date", after, load.watermark)
        heads = day_window(heads, "modified_date", after=load.watermark).withColumn("load", F.lit(load.seq))
        late, after = heads if late is None else late.unionByName(heads), load.watermark
    if LATE_ORDERS in run.tables:
        late = late.join(run.table(LATE_ORDERS), "sales_order_id", "left_anti")
    late = checkpointed(late.select("sales_order_id", "customer_id", "order_date", "online_order_flag", "load"))
    # All loads' late orders find their lines in one pass over the order lines.
    late_lines = checkpointed(lines.join(late.select("sales_order_id"), "sales_order_id", "left_semi"))
    with_late = {r["load"] for r in late.select("load").distinct().collect()}  # one number per load
    for load in (c for c in loads[first:] if c.seq in with_late):
        calendar, customers, products = (wh.table(t, at=load.seq) for t in (D_DATE, D_CUSTOMER, D_PRODUCT))
        if load.kind == "incremental":
            customers, products = current_rows(customers), current_rows(products)
        lookups = key_lookups(calendar, customers, products, strict=load.kind != "reload")
        staged = checkpointed(stage_sales(late.where(F.col("load") == load.seq), late_lines, lookups))
        run.append(QUARANTINE, staged.where(rejected_condition()).select(*STAGED_COLUMNS), ("sales_order_id",), load.seq)
        added = run.append(LATE_SALES, fact_rows(staged))
        whole = run.table(FACT, load.seq).unionByName(added)
        measures = {name: (name, kind) for name, (_, kind) in FACT_MEASURES.items()}
        run.replace_part(FACT, load.seq, merge_to_grain(whole, FACT_KEYS, measures), ("date_key",))
        _count_staged(run, load.seq, staged)
    if not with_late:
        return LoadResult(wh, None, skipped=True)
    run.append(LATE_ORDERS, late.select("sales_order_id"))
    run.commit(wh.watermark())
    return LoadResult(wh, run.seq)


def retry_quarantine(spark: SparkSession, root: str, progress: Progress | None = None) -> DataFrame:
    """Look up the quarantined rows anew and load those that now have all keys and measures.

    Buyers and products are those of the versions open now. Loaded rows are summed into new fact rows of the run that had
    set them aside and leave the quarantine. The fact rows written before stay as they are: a row whose buyer or product
    was missing gets a key that no earlier row could have. Dimensions and the watermark don't change, and without rows to
    load nothing is written, so that a second retry adds nothing.

    Returns every row that was in the quarantine, with its keys as found now, its `run` and whether it was `loaded`.
    """
    wh = Warehouse(spark, root)
    lookups = key_lookups(wh.table(D_DATE), current_rows(wh.table(D_CUSTOMER)), current_rows(wh.table(D_PRODUCT)))
    rows = wh.table(QUARANTINE, with_run=True).drop(*FACT_KEYS).withColumn("order_day", F.to_date("order_date"))
    rows = lookup_key(rows, lookups.customers, "individual_customer_id", "individual_customer_key", "customer_id")
    rows = lookup_key(rows, lookups.products, "product_id", "product_key", "line_product_id")
    rows = lookup_key(rows, lookups.calendar, "date_sql", "date_key", "order_day")
    tried = checkpointed(rows.select("run", *STAGED_COLUMNS, (~rejected_condition()).alias("loaded")))
    runs = sorted(r["run"] for r in tried.where("loaded").select("run").distinct().collect())  # one number per load
    if runs:
        run = wh.begin("retry")
        run.on_write = progress
        for seq in runs:
            own = tried.where(F.col("run") == seq)
            run.append(FACT, fact_rows(own.where("loaded")), ("date_key",), seq)
            run.replace_part(QUARANTINE, seq, own.where("not loaded").select(*STAGED_COLUMNS), ("sales_order_id",))
        run.commit(wh.watermark())
    return tried


def full_load(
    spark: SparkSession,
    root: str,
    sources: SalesSources,
    calendar_start: dt.date | str = dims.LONG_CALENDAR_START,
    calendar_end: dt.date | str = dims.LONG_CALENDAR_END,
    progress: Progress | None = None,
) -> LoadResult:
    """Unversioned star over every online order: long calendar, plain dimensions, lowest-key lookups."""
    wh = Warehouse(spark, root)
    if wh.latest() is not None:
        raise WarehouseError(f"{root} is not empty; a full load starts from an empty warehouse")
    run = wh.begin("full")
    run.on_write = progress
    calendar, customers, products = concurrently(
        lambda: run.replace(D_DATE, dims.calendar_dimension(spark, calendar_start, calendar_end)),
        lambda: run.replace(D_CUSTOMER, dims.customer_dimension(sources.individuals, valid_from=None)),
        lambda: run.replace(D_PRODUCT, dims.product_dimension(sources.products, valid_from=None)),
    )
    staged = stage_sales(sources.orders, sources.lines, key_lookups(calendar, customers, products, strict=False))
    _load_staged(run, staged, "quarantine")
    run.commit(None)
    return LoadResult(wh, run.seq)


def reset_tables(wh: Warehouse, names: list[str], progress: Progress | None = None) -> None:
    """Empty the named tables in one commit without a watermark; keys restart with the next load."""
    run = wh.begin("reset")
    run.on_write = progress
    _empty(run, names)
    run.commit(None)


def _empty(run: Run, names: list[str]) -> None:
    for name in names:
        if name in run.tables:
            run.empty(name, T.StructType.fromJson(run.tables[name]["schema"]))
    run.stats.clear()  # totals of runs whose rows are gone


def history_reload(
    spark: SparkSession,
    root: str,
    sources: SalesSources,
    cutoff: dt.date | str = INITIAL_WATERMARK,
    valid_from: dt.datetime = dims.FIRST_VALID_FROM,
    open_end: dt.datetime = OPEN_END_2099,
    progress: Progress | None = None,
) -> LoadResult:
    """Empty the warehouse (fact first) and reload to the cutoff with keys from 1 and validity on products only.

    Both happen in one run: until it commits, readers and a rerun after a crash see the old star whole.
    """
    cutoff = as_date(cutoff)
    wh = Warehouse(spark, root)
    run = wh.begin("reload")
    run.on_write = progress
    _empty(run, [FACT, QUARANTINE, D_CUSTOMER, D_PRODUCT, D_DATE, PRODUCT_CHANGES, CUSTOMER_CHANGES, LATE_ORDERS, LATE_SALES])
    calendar, customers, products = concurrently(
        lambda: run.replace(D_DATE, dims.calendar_dimension(spark, dims.LONG_CALENDAR_START, dims.LONG_CALENDAR_END)),
        lambda: run.replace(D_CUSTOMER, dims.customer_dimension(sources.individuals, valid_from=None)),
        lambda: run.replace(D_PRODUCT, dims.product_dimension(sources.products, valid_from, open_end)),
    )
    staged = stage_sales(
        sources.orders, sources.lines, key_lookups(calendar, customers, products, strict=False), through=cutoff
    )
    _load_staged(run, staged, "quarantine")
    run.commit(cutoff)
    return LoadResult(wh, run.seq)


def line_level_load(
    spark: SparkSession,
    root: str,
    customers: DataFrame,
    persons: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    progress: Progress | None = None,
) -> LoadResult:
    """First-draft star: person, product and order-date dimensions and an unaggregated line fact."""
    wh = Warehouse(spark, root)
    run = wh.begin("line_level")
    run.on_write = progress
    person_dim, product_dim, order_date_dim = concurrently(
        lambda: run.replace("d_person", dims.person_dimension(customers, persons)),
        lambda: run.replace(
            D_PRODUCT, dims.product_dimension(products.select("product_id", "name", "list_price"), valid_from=None)
        ),
        lambda: run.replace("d_order_date", dims.order_date_dimension(orders)),
    )
    run.replace(
        "f_internet_sales_lines", line_fact(orders, lines, customers, person_dim, product_dim, order_date_dim)
    )
    run.commit(None)
    return LoadResult(wh, run.seq)

