"""Jobs that load the star and return what a load wrote: facts, rejects, dimensions and change classes.

Runs of the replayed warehouse (see `starloom.jobs.shared`): the initial load, then incremental run 1 (change batch
1, through 2014-03-31) and run 2 (batch 2, through 2014-06-30). Each job reads the table at the run it reports on.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import OPEN_END, OPEN_END_2099
from starloom.jobs.shared import BATCH_WATERMARKS, RUNS, replayed_warehouse, run_seq, sources_for_batch, src
from starloom.operators.changes import customer_snapshot, product_snapshot
from starloom.operators.differences import differences
from starloom.operators.scd2 import CUSTOMER_SPEC, PRODUCT_SPEC
from starloom.operators.transforms import current_rows, day_window
from starloom.plans import dated
from starloom.plans import dimensions as dims
from starloom.plans import pipelines as pl
from starloom.plans.sales import FACT_KEYS, REJECT_COLUMNS, rejected_condition, stage_sales
from starloom.plans.warehouse import Warehouse
from starloom.runtime import checkpointed, concurrently, new_work_dir


_ADDED = ("product_quantity AS added_quantity", "line_total AS added_line_total")


class StopRun(RuntimeError):
    """Raised by a progress hook to stop a run part-way, as a crash would."""


def _fact(wh: Warehouse, at: int) -> DataFrame:
    return wh.table(pl.FACT, at=at)


def initial_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily sales fact loaded by the initial load up to watermark 2013-12-31."""
    wh = replayed_warehouse(spark, source_dir, through_run=0)
    return _fact(wh, run_seq(wh, "initial"))


def sales_fact_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged rows of the initial load that failed a key lookup or a measure."""
    wh = replayed_warehouse(spark, source_dir, through_run=0)
    seq = run_seq(wh, "initial")
    return wh.table(pl.QUARANTINE, with_run=True, at=seq).where(F.col("run") == seq).select(*REJECT_COLUMNS)


def merged_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows of the initial load formed from two or more staged rows, with how many rows and orders merged."""
    wh = replayed_warehouse(spark, source_dir, through_run=0)
    seq = run_seq(wh, "initial")
    sources = sources_for_batch(spark, source_dir, 0)
    lookups = pl.key_lookups(
        wh.table(pl.D_DATE, at=seq), wh.table(pl.D_CUSTOMER, at=seq), wh.table(pl.D_PRODUCT, at=seq)
    )
    staged = stage_sales(sources.orders, sources.lines, lookups, through=pl.INITIAL_WATERMARK)
    return (
        staged.where(~rejected_condition())
        .groupBy(*FACT_KEYS)
        .agg(F.count(F.lit(1)).alias("staged_rows"), F.countDistinct("sales_order_id").alias("orders"))
        .where(F.col("staged_rows") >= 2)
    )


def incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole fact after incremental run 1: the initial rows plus the delta through 2014-03-31."""
    wh = replayed_warehouse(spark, source_dir, through_run=1)
    return _fact(wh, run_seq(wh, "incremental", 1))


def incremental_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact rows incremental run 1 appended."""
    wh = replayed_warehouse(spark, source_dir, through_run=1)
    seq = run_seq(wh, "incremental", 1)
    return wh.table(pl.FACT, with_run=True, at=seq).where(F.col("run") == seq).drop("run")


def incremental_fact_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged rows of incremental run 1 rejected for a failed lookup or measure."""
    wh = replayed_warehouse(spark, source_dir, through_run=1)
    seq = run_seq(wh, "incremental", 1)
    return wh.table(pl.QUARANTINE, with_run=True, at=seq).where(F.col("run") == seq).select(*REJECT_COLUMNS)


def batch_replay_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole fact after the initial load and both incremental runs."""
    return replayed_warehouse(spark, source_dir).table(pl.FACT)


def incremental_load_rerun(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incremental run 1 stopped after its second write, then run again; the fact after the rerun.

    The run starts from a clone of the initial load. The stopped attempt's files are never committed, so the rerun
    starts from the same state and must give the same warehouse as one clean run.
    """
    base = replayed_warehouse(spark, source_dir, through_run=0)
    wh = base.clone_into(new_work_dir(spark, "rerun"), at=run_seq(base, "initial"))
    batch, as_of = RUNS[0]
    sources = sources_for_batch(spark, source_dir, batch)
    writes: list[str] = []

    def stop_after_two(name: str) -> None:
        writes.append(name)
        if len(writes) == 2:
            raise StopRun(f"stopped after writing {writes}")

    try:
        pl.incremental_load(spark, wh.root, sources, as_of, progress=stop_after_two)
    except StopRun:
        pass
    if wh.refresh().watermark() != pl.INITIAL_WATERMARK:
        raise RuntimeError("a stopped run moved the watermark")
    pl.incremental_load(spark, wh.root, sources, as_of)
    return wh.refresh().table(pl.FACT)


def full_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unversioned star over all online orders; the daily fact."""
    root = new_work_dir(spark, "full-load")
    pl.full_load(spark, root, sources_for_batch(spark, source_dir, 0))
    return Warehouse(spark, root).table(pl.FACT)


def history_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Empty a loaded warehouse and reload it to 2013-12-31 with validity on products only; the daily fact."""
    base = replayed_warehouse(spark, source_dir, through_run=0)
    wh = base.clone_into(new_work_dir(spark, "history-reload"), at=run_seq(base, "initial"))
    pl.history_reload(spark, wh.root, sources_for_batch(spark, source_dir, 0))
    return wh.refresh().table(pl.FACT)


def line_level_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-draft star with an unaggregated line fact; the line fact."""
    root = new_work_dir(spark, "line-level")
    pl.line_level_load(
        spark,
        root,
        src(spark, source_dir, "src_customer"),
        src(spark, source_dir, "src_person"),
        src(spark, source_dir, "src_product"),
        src(spark, source_dir, "src_order_header"),
        src(spark, source_dir, "src_order_detail"),
    )
    return Warehouse(spark, root).table("f_internet_sales_lines")


def full_load_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged rows that the unversioned full load set aside for a failed lookup or a missing measure."""
    root = new_work_dir(spark, "full-load")
    pl.full_load(spark, root, sources_for_batch(spark, source_dir, 0))
    return Warehouse(spark, root).table(pl.QUARANTINE).select(*REJECT_COLUMNS)


def catch_up_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole fact after one incremental run from the first watermark to the current date."""
    base = replayed_warehouse(spark, source_dir, through_run=0)
    wh = base.clone_into(new_work_dir(spark, "catch-up"), at=run_seq(base, "initial"))
    pl.incremental_load(spark, wh.root, sources_for_batch(spark, source_dir, len(RUNS)))
    return wh.refresh().table(pl.FACT)


def punctual_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The initial load and both incremental runs, each over the orders that had arrived by its last day only."""
    root = new_work_dir(spark, "punctual")

    def arrived(batch: int, end: dt.date) -> pl.SalesSources:
        sources = sources_for_batch(spark, source_dir, batch)
        return replace(sources, orders=day_window(sources.orders, "modified_date", through=end))

    pl.initial_load(spark, root, arrived(0, pl.INITIAL_WATERMARK))
    for batch, as_of in RUNS:
        pl.incremental_load(spark, root, arrived(batch, as_of), as_of)
    return Warehouse(spark, root)


def late_order_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """What loading the late orders afterwards adds to each fact row, and the row's totals with it."""
    wh = punctual_warehouse(spark, source_dir)
    pl.backfill_late_orders(spark, wh.root, src(spark, source_dir, "src_order_header"), src(spark, source_dir, "src_order_detail"))
    wh.refresh()
    if not wh.has(pl.LATE_SALES):  # every order came in time
        return _fact(wh, wh.latest().seq).limit(0).selectExpr(*FACT_KEYS, *_ADDED, "product_quantity", "line_total")
    return wh.table(pl.LATE_SALES).selectExpr(*FACT_KEYS, *_ADDED).join(wh.table(pl.FACT), list(FACT_KEYS))


def quarantine_retry(spark: SparkSession, source_dir: str) -> DataFrame:
    """What became of each rejected row once later runs had brought some of the missing products and buyers."""
    base = replayed_warehouse(spark, source_dir)
    wh, first = base.clone_into(new_work_dir(spark, "retry")), run_seq(base, "initial")
    tried = pl.retry_quarantine(spark, wh.root)
    run = (F.col("run") - first).cast("int").alias("run")
    return tried.select(run, "sales_order_id", "sales_order_detail_id", *(F.col(k).cast("long").alias(k) for k in FACT_KEYS), "loaded")


def sales_by_source_ids(wh: Warehouse) -> DataFrame:
    """The fact by day, customer_id and product_id, all versions of a buyer or product together."""
    calendar = F.broadcast(wh.table(pl.D_DATE).select("date_key", "date_sql"))
    buyers = wh.table(pl.D_CUSTOMER).select("individual_customer_key", F.col("individual_customer_id").alias("customer_id"))
    products = wh.table(pl.D_PRODUCT).select("product_key", "product_id")
    sales = wh.table(pl.FACT).join(calendar, "date_key").join(products, "product_key").join(buyers, "individual_customer_key")
    return sales.groupBy("date_sql", "customer_id", "product_id").agg(
        F.sum(F.col("product_quantity").cast("long")).alias("quantity"), F.sum("line_total").cast("decimal(38,6)").alias("line_total")
    )


def reload_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales that a full reload from the present sources would add, remove or change.

    The reload is written to a warehouse of its own; the loaded one, which lacks orders that arrived late, stays as it is.
    """
    kept, root = punctual_warehouse(spark, source_dir), new_work_dir(spark, "reload-preview")
    last, through = RUNS[-1]
    pl.initial_load(spark, root, sources_for_batch(spark, source_dir, last), watermark=through)
    facts = [checkpointed(sales_by_source_ids(wh)) for wh in (kept, Warehouse(spark, root))]
    found = differences(*facts, ["date_sql", "customer_id", "product_id"], ["quantity", "line_total"], part="date_sql")
    return found.withColumnsRenamed({"new_quantity": "reloaded_quantity", "new_line_total": "reloaded_line_total"})


def history_reload_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension after a history reload replaced an earlier one: keys from 1, open until 2099-12-31."""
    products = src(spark, source_dir, "src_product")
    wh = Warehouse(spark, new_work_dir(spark, "reload-products"))
    for kind, open_end in (("initial", OPEN_END), ("reload", OPEN_END_2099)):
        run = wh.begin(kind)
        run.replace(pl.D_PRODUCT, dims.product_dimension(products, open_end=open_end))
        run.commit(None)
    return wh.table(pl.D_PRODUCT)


def line_level_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The person, product and order-date dimensions of the first-draft load, one below the other."""
    products = src(spark, source_dir, "src_product").select("product_id", "name", "list_price")
    wh = Warehouse(spark, new_work_dir(spark, "line-level-dimensions"))
    run = wh.begin("dimensions")
    person, product, order_date = concurrently(
        lambda: run.replace("d_person", dims.person_dimension(src(spark, source_dir, "src_customer"), src(spark, source_dir, "src_person"))),
        lambda: run.replace(pl.D_PRODUCT, dims.product_dimension(products, valid_from=None)),
        lambda: run.replace("d_order_date", dims.order_date_dimension(src(spark, source_dir, "src_order_header"))),
    )
    run.commit(None)
    parts = (
        ("person", person, "individual_customer_key", "individual_customer_id", {"first_name": "first_name", "last_name": "last_name"}),
        ("product", product, "product_key", "product_id", {"product_name": "product_name"}),
        ("order_date", order_date, "date_key", "date_id", {c: c for c in ("order_date_sql", "order_month_number", "order_month_name")}),
    )
    columns = {"first_name": "string", "last_name": "string", "product_name": "string", "order_date_sql": "timestamp_ntz", "order_month_number": "int", "order_month_name": "string"}
    rows = [
        dim.select(
            F.lit(name).alias("dimension"), F.col(key).cast("bigint").alias("dimension_key"), F.col(natural).cast("bigint").alias("natural_id"),
            *[(F.col(own[c]) if c in own else F.lit(None)).cast(t).alias(c) for c, t in columns.items()],
        )
        for name, dim, key, natural, own in parts
    ]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


def versioned_dimension(
    spark: SparkSession, source_dir: str, dimension: str, runs: int = len(RUNS), history: str = "current"
) -> tuple[DataFrame, DataFrame]:
    """A dimension after its first `runs` change batches, and what each run found new, deleted or changed.

    dimension: `product` or `customer`. Reads the dimension's own extracts only. Every run writes the dimension anew and
    commits it last, so a stopped run leaves the previous one in place.
    """
    if dimension == "product":
        spec, products, feed = PRODUCT_SPEC, src(spark, source_dir, "src_product"), src(spark, source_dir, "product_changes")
        dim = dims.product_dimension(products)
        snapshots = [dims.product_snapshot_for_dimension(product_snapshot(products, feed, b)) for b, _ in RUNS[:runs]]
    else:
        spec, feed = CUSTOMER_SPEC, src(spark, source_dir, "customer_changes")
        customers, persons = src(spark, source_dir, "src_customer"), src(spark, source_dir, "src_person")
        dim = dims.customer_dimension(dims.extract_individuals(customers, persons))
        snapshots = [dims.customer_snapshot_for_dimension(customer_snapshot(customers, persons, feed, b)) for b, _ in RUNS[:runs]]
    table, changes = (pl.D_PRODUCT, pl.PRODUCT_CHANGES) if dimension == "product" else (pl.D_CUSTOMER, pl.CUSTOMER_CHANGES)
    wh = Warehouse(spark, new_work_dir(spark, f"{dimension}-dimension"))
    run = wh.begin("dimension")
    run.replace(table, dim)
    run.commit(None)
    for (batch, _), snapshot in zip(RUNS, snapshots):
        pl.version_dimension(wh, table, changes, snapshot, spec, BATCH_WATERMARKS[batch], history)
    return wh.table(table), wh.table(changes)


def product_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension after one current-mode history run on change batch 1."""
    return versioned_dimension(spark, source_dir, "product", runs=1)[0]


def customer_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """The individual-customer dimension after one current-mode history run on change batch 1."""
    return versioned_dimension(spark, source_dir, "customer", runs=1)[0]


def current_product_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The open version of every product after both incremental runs."""
    dim, _ = versioned_dimension(spark, source_dir, "product")
    return current_rows(dim).select("product_key", "product_id", "product_name", "current_price", "valid_from")


def product_scd2_all_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension after both change batches, each diffed against every version."""
    return versioned_dimension(spark, source_dir, "product", history="all")[0]


def customer_scd2_all_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension after both change batches, each diffed against every version."""
    return versioned_dimension(spark, source_dir, "customer", history="all")[0]


def product_change_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per incremental run, the products it found new, deleted or changed."""
    return versioned_dimension(spark, source_dir, "product")[1].select("run", "product_id", "change_class")


def customer_change_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per incremental run, the private buyers it found new, deleted or changed."""
    classes = versioned_dimension(spark, source_dir, "customer")[1]
    return classes.select("run", F.col("individual_customer_id").alias("customer_id"), "change_class")


def _dated_history(spark: SparkSession, source_dir: str, kind: str) -> DataFrame:
    """The history of `product` or `customer` by change time, written after each change batch."""
    feed = src(spark, source_dir, f"{kind}_changes")
    root = new_work_dir(spark, f"{kind}-history")
    for batch, _ in RUNS:
        changes = feed.where(F.col("batch_id") == batch)
        if kind == "product":
            start, changes = dated.product_events(src(spark, source_dir, "src_product"), changes)
        else:
            start, changes = dated.buyer_events(src(spark, source_dir, "src_customer"), src(spark, source_dir, "src_person"), changes)
        dated.apply_changes_by_time(spark, root, start, changes, f"{kind}_id")
    return dated.history(Warehouse(spark, root), f"{kind}_id")


def product_history_by_change_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every name and price a product had, from and to the moment it was changed, late changes included."""
    return _dated_history(spark, source_dir, "product")


def customer_history_by_change_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every name under which an account was a private buyer, from and to the moment it was changed."""
    return _dated_history(spark, source_dir, "customer")


def sales_at_order_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Online sales booked on the buyer and product versions that were valid when each order was placed."""
    buyers, products = concurrently(
        lambda: customer_history_by_change_time(spark, source_dir), lambda: product_history_by_change_time(spark, source_dir)
    )
    root = new_work_dir(spark, "sales-at-order-time")
    orders, lines = src(spark, source_dir, "src_order_header"), src(spark, source_dir, "src_order_detail")
    dated.load_sales_at_order_time(spark, root, orders, lines, buyers, products, RUNS[-1][1])
    return Warehouse(spark, root).table(dated.DATED_FACT).drop("month")
