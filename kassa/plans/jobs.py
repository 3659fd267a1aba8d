"""Entry points: one function per query, each taking a session and a folder of landed
tables (``<table>.parquet``) and returning the query's DataFrame."""

from __future__ import annotations

import hashlib
import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.operators import approximate, checks, constraints, customer_history, drift, history, learning, many_fits, marts, point_in_time
from kassa.plans import incremental, loads, quality, refresh, training, warehouse
from kassa.plans.inputs import Warehouse
from kassa.session import prepare_session, table_path
from kassa.sources import schemas, tables
from kassa.sources.landed import read_deletions
from kassa.streaming import compaction, landing
from kassa.sources.tables import write_table


def _wh(spark: SparkSession, folder: str) -> Warehouse:
    """Models planned lazily from the landed tables."""
    return Warehouse.read(spark, folder)


def _stored(spark: SparkSession, folder: str, job: str) -> Warehouse:
    """Models written to the job's shared folder as they are first needed."""
    return Warehouse.read(spark, folder, store=os.path.join(_run_dir(spark, job, folder), "models"))


def stg_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).stg_customers


def stg_products(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).stg_products


def stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).stg_orders


def stg_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).stg_order_items


def stg_payments(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).stg_payments


def stg_returns(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).stg_returns


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).dim_customers


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).dim_products


def returns_by_order_item(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).returns_by_order_item


def payments_by_order(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).payments_by_order


def order_item_financials(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).order_item_financials


def orders_enriched(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).orders_enriched


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    return marts.daily_sales(_wh(spark, folder).order_fact)


def customer_360(spark: SparkSession, folder: str, as_of: str = marts.DEFAULT_AS_OF) -> DataFrame:
    """Customer 360 as of a date; the line fact is written once and read by both the
    order-level and the line-level measures."""
    wh = _stored(spark, folder, "customer_360")
    return marts.customer_360(wh.dim_customers, wh.order_fact, wh.order_item_financials, as_of)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return marts.cohort_retention(wh.dim_customers, wh.order_fact)


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly product figures; the line fact is written once for its two readers."""
    wh = _stored(spark, folder, "product_performance")
    return marts.product_performance(wh.dim_products, wh.order_fact, wh.order_item_financials, wh.landed.products)


def prediction_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).prediction_cutoffs


def qualifying_orders_as_of(spark: SparkSession, folder: str) -> DataFrame:
    wh = _stored(spark, folder, "qualifying_orders_as_of")
    return point_in_time.qualifying_orders_as_of(wh.calendar, wh.orders_enriched, wh.stg_payments)


def returns_as_of(spark: SparkSession, folder: str) -> DataFrame:
    wh = _stored(spark, folder, "returns_as_of")
    return point_in_time.returns_as_of(wh.calendar, wh.stg_returns)


def orders_as_of(spark: SparkSession, folder: str) -> DataFrame:
    wh = _stored(spark, folder, "orders_as_of")
    return point_in_time.orders_as_of(
        wh.calendar, wh.orders_enriched, wh.stg_payments, wh.stg_returns, wh.order_item_financials
    )


def payment_success_rate_90d(spark: SparkSession, folder: str) -> DataFrame:
    wh = _stored(spark, folder, "payment_success_rate_90d")
    return point_in_time.payment_success_rate_90d(wh.calendar, wh.stg_orders, wh.stg_payments)


def customer_features_frame(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(spark, folder, "customer_features").feature_panel(with_label=False)


def training_dataset_frame(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(spark, folder, "training_dataset").feature_panel(with_label=True)


def customer_360_history(spark: SparkSession, folder: str) -> DataFrame:
    """The customer 360 view at every month end, written as a table."""
    root = _run_dir(spark, "customer_360_history", folder)
    wh = Warehouse.read(spark, folder, store=os.path.join(root, "models"))
    view = customer_history.customer_360_history(
        wh.dim_customers, wh.stg_orders, wh.orders_enriched, wh.stg_payments, wh.stg_returns, wh.order_item_financials
    )
    return write_table(view, os.path.join(root, "customer_360_history"))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Which products are bought together, and how much more often than by chance."""
    wh = _wh(spark, folder)
    baskets = marts.baskets(wh.stg_orders, wh.stg_order_items, wh.stg_products)
    return marts.products_bought_together(write_table(baskets, os.path.join(_run_dir(spark, "products_bought_together", folder), "baskets")))


def _run_dir(spark: SparkSession, job: str, folder: str) -> str:
    """A new shared folder for the tables that one run of a job writes. No later run touches
    it, so a returned DataFrame stays readable; delete it when the result is no longer needed."""
    return table_path(spark, job, _slug(folder), uuid.uuid4().hex)


def _state_dir(spark: SparkSession, job: str, folder: str) -> str:
    """The shared folder where a streaming job keeps its state from run to run."""
    return table_path(spark, job, _slug(folder), "state")


def _slug(folder: str) -> str:
    """A short name for an input path, taken as given, whatever store it lies in."""
    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]


def order_fact_full(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the order fact from all landed rows and write it as a table."""
    return write_table(_wh(spark, folder).order_fact, os.path.join(_run_dir(spark, "order_fact_full", folder), "fct_orders"))


def customer_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the point-in-time feature table and write it."""
    panel = customer_features_frame(spark, folder)
    return write_table(panel, os.path.join(_run_dir(spark, "customer_features", folder), "customer_features"))


def training_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Build the labelled training table and write it."""
    panel = training_dataset_frame(spark, folder)
    return write_table(panel, os.path.join(_run_dir(spark, "training_dataset", folder), "training_dataset"))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    staged = {
        "stg_customers": wh.stg_customers,
        "stg_products": wh.stg_products,
        "stg_orders": wh.stg_orders,
        "stg_order_items": wh.stg_order_items,
        "stg_payments": wh.stg_payments,
        "stg_returns": wh.stg_returns,
    }
    return checks.check_unique(staged)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_not_null(checks.current_landed(_wh(spark, folder).landed))


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_accepted_values(checks.current_landed(_wh(spark, folder).landed))


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_relationships(checks.current_landed(_wh(spark, folder).landed))


def check_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_non_negative(checks.current_landed(_wh(spark, folder).landed))


def check_order_line_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return checks.check_order_line_reconciliation(wh.order_fact, wh.order_item_financials)


def check_payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_payment_reconciliation(_wh(spark, folder).order_fact)


def check_return_quantity(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return checks.check_return_quantity(wh.stg_order_items, wh.returns_by_order_item)


def check_feature_rates(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_feature_rates(_stored(spark, folder, "check_feature_rates").feature_panel(with_label=False))


def check_no_future_events(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_no_future_events(_stored(spark, folder, "check_no_future_events").feature_panel(with_label=False))


def check_label_windows(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_label_windows(_stored(spark, folder, "check_label_windows").feature_panel(with_label=True))


def source_freshness(spark: SparkSession, folder: str, now: str | None = None) -> DataFrame:
    return checks.source_freshness(_wh(spark, folder).landed, now)


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """All violations; each table's loaded rows are written once for the rules that read them."""
    root = _run_dir(spark, "constraint_violations", folder)
    loaded = constraints.loaded_tables(_wh(spark, folder).landed)
    loaded = {name: write_table(rows, os.path.join(root, name)) for name, rows in loaded.items()}
    return constraints.constraint_violations(None, loaded)


def violation_history(spark: SparkSession, folder: str) -> DataFrame:
    """When each rule violation appeared and when it was repaired; the versions of each table are
    written once for the rules that read them."""
    root = _run_dir(spark, "violation_history", folder)
    dated = history.loaded_versions(_wh(spark, folder).landed)
    return history.violation_history({name: write_table(rows, os.path.join(root, name)) for name, rows in dated.items()})


def record_history(spark: SparkSession, folder: str, since: str = loads.DEFAULT_SINCE) -> DataFrame:
    """Which values every record held and when. The history of each table is written through
    ``since``, then brought up to date with all later batches; returns the periods of all tables."""
    landed, deletions = _wh(spark, folder).landed, read_deletions(spark, folder)
    root, bound = _run_dir(spark, "record_history", folder), F.lit(since).cast("timestamp")
    earlier, later = landed.loaded_through(since).by_name(), landed.loaded_after(since).by_name()
    parts = []
    for t in schemas.LANDED_TABLES:
        stored = history.record_history(earlier[t.name], deletions.filter(F.col("_loaded_at") <= bound), t)
        stored = write_table(stored, os.path.join(root, "before", t.name))
        whole = history.extend_record_history(stored, later[t.name], deletions.filter(F.col("_loaded_at") > bound), t)
        whole = write_table(whole, os.path.join(root, "history", t.name))
        key = F.col(t.key).alias("key_value")
        parts.append(whole.select(F.lit(t.name).alias("table_name"), key, "valid_from", "valid_to", "changed_columns"))
    return reduce(DataFrame.unionByName, parts)


def month_close_restatement(spark: SparkSession, folder: str, close_days: int = history.CLOSE_DAYS) -> DataFrame:
    """How far each month's sales have moved since the month was closed."""
    return history.month_close_restatement(_wh(spark, folder).landed, close_days)


def warehouse_build(spark: SparkSession, folder: str, as_of: str = marts.DEFAULT_AS_OF) -> DataFrame:
    """Write every model and run the quality report; returns the model row counts."""
    counts, _ = warehouse.build_warehouse(spark, _wh(spark, folder).landed, _run_dir(spark, "warehouse", folder), as_of)
    return counts


def warehouse_delta_build(
    spark: SparkSession, folder: str, since: str = loads.DEFAULT_SINCE, as_of: str = marts.DEFAULT_AS_OF
) -> DataFrame:
    """Bring the warehouse stored through ``since`` up to date with all later batches; returns what
    changed in each model.

    The warehouse of an earlier run is taken if there is one, else it is built first. Each run
    publishes its refreshed tables in a folder of its own, so runs of equal rows give equal results.
    """
    landed = _wh(spark, folder).landed
    stored = os.path.join(_state_dir(spark, "warehouse_delta", folder), hashlib.sha1(f"{since} {as_of}".encode()).hexdigest()[:12])
    before = tables.read_version(spark, stored) or refresh.store_warehouse(spark, landed.loaded_through(since), stored, as_of)
    after = refresh.refresh_warehouse(spark, before, landed.loaded_after(since), _run_dir(spark, "warehouse_delta", folder), as_of)
    return after[refresh.CHANGES]


def warehouse_deletions(spark: SparkSession, folder: str, as_of: str = marts.DEFAULT_AS_OF) -> DataFrame:
    """Take records deleted at the source out of the stored warehouse; returns what each model lost.

    The warehouse of an earlier run is taken if there is one, else it is built first. It stays as it
    is, and each run publishes the remaining rows in a folder of its own.
    """
    stored = os.path.join(_state_dir(spark, "warehouse_deletions", folder), as_of)
    before = tables.read_version(spark, stored) or refresh.store_warehouse(spark, _wh(spark, folder).landed, stored, as_of)
    after = refresh.remove_deleted(spark, before, read_deletions(spark, folder), _run_dir(spark, "warehouse_deletions", folder), as_of)
    return after[refresh.CHANGES].select("model", "rows_before", "rows_after", "deleted_rows", "updated_rows")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse and grade every check over it."""
    _, report = warehouse.build_warehouse(spark, _wh(spark, folder).landed, _run_dir(spark, "quality", folder))
    return report


def model_column_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The declared column checks of every derived model, over a fresh build."""
    wh = _wh(spark, folder)
    root = _run_dir(spark, "model_checks", folder)
    counts, _ = warehouse.build_warehouse(spark, wh.landed, root)
    built = {r[0] for r in counts.collect()}
    models = {name: spark.read.parquet(os.path.join(root, name)) for name in warehouse.MODEL_ORDER if name in built}
    return quality.model_column_checks(spark, models)


def load_baseline_batch(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return loads.load_baseline_batch(spark, wh.landed, _run_dir(spark, "state_baseline", folder))


def load_delta_batch(spark: SparkSession, folder: str, since: str = loads.DEFAULT_SINCE) -> DataFrame:
    """Publish the state from batches up to ``since``, then upsert the later batches onto it."""
    wh = _wh(spark, folder)
    root = _run_dir(spark, "state_delta", folder)
    base_root = os.path.join(root, "baseline")
    loads.load_baseline_batch(spark, wh.landed.loaded_through(since), base_root)
    earlier = tables.read_version(spark, base_root)
    return loads.load_delta_batch(spark, earlier, wh.landed.loaded_after(since), os.path.join(root, "state"))


def current_rows_upsert(spark: SparkSession, folder: str, since: str = loads.DEFAULT_SINCE) -> DataFrame:
    return loads.current_rows_upsert(_wh(spark, folder).landed.payments, since)


def order_fact_incremental(spark: SparkSession, folder: str, since: str = loads.DEFAULT_SINCE) -> DataFrame:
    """Store the fact as of ``since``, then recompute only the orders that later rows touch."""
    wh = _wh(spark, folder)
    root = _run_dir(spark, "order_fact_incremental", folder)
    existing = write_table(Warehouse(wh.landed.loaded_through(since)).order_fact, os.path.join(root, "existing"))
    touched = incremental.affected_orders(wh.landed, wh.landed.loaded_after(since))
    touched = write_table(touched, os.path.join(root, "touched"))
    recomputed = Warehouse(incremental.rows_behind(wh.landed, touched)).order_fact.join(touched, "order_id", "left_semi")
    refreshed = incremental.refresh_order_fact(existing, recomputed)
    return write_table(refreshed, os.path.join(root, "refreshed"))


def delta_changed_orders(spark: SparkSession, folder: str, since: str = loads.DEFAULT_SINCE) -> DataFrame:
    wh = _wh(spark, folder)
    before = Warehouse(wh.landed.loaded_through(since)).order_fact
    return incremental.changed_orders(before, wh.order_fact)


def incremental_full_refresh_diff(spark: SparkSession, folder: str) -> DataFrame:
    refreshed = order_fact_incremental(spark, folder)
    return incremental.incremental_vs_full(refreshed, _wh(spark, folder).order_fact)


def _training(spark: SparkSession, folder: str) -> DataFrame:
    return training_dataset(spark, folder)


def _fitted(spark: SparkSession, folder: str):
    tagged = training.with_split(spark, _training(spark, folder))
    return tagged, learning.fit_models(tagged)


def training_frame(spark: SparkSession, folder: str) -> DataFrame:
    return learning.training_frame(_training(spark, folder))


def temporal_split(spark: SparkSession, folder: str) -> DataFrame:
    return training.with_split(spark, _training(spark, folder)).select(
        "customer_id", "prediction_cutoff_date", "split"
    )


def median_impute_stats(spark: SparkSession, folder: str) -> DataFrame:
    tagged = training.with_split(spark, _training(spark, folder))
    medians = learning.exact_medians(tagged.filter("split = 'train'"))
    return training.medians_frame(spark, medians)


def approx_feature_medians(spark: SparkSession, folder: str) -> DataFrame:
    tagged = training.with_split(spark, _training(spark, folder))
    medians = learning.approximate_medians(tagged.filter("split = 'train'"))
    return training.medians_frame(spark, medians, "median_approx")


def standard_scale_stats(spark: SparkSession, folder: str) -> DataFrame:
    train = training.with_split(spark, _training(spark, folder)).filter("split = 'train'")
    return training.scales_frame(spark, learning.scale_stats(learning.impute(train, learning.exact_medians(train))))


def feature_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """How far each model feature has moved at each cutoff from the values trained on."""
    tagged = training.with_split(spark, _training(spark, folder))
    counts = write_table(drift.value_counts(tagged), os.path.join(_run_dir(spark, "feature_drift_report", folder), "value_counts"))
    return drift.feature_drift(counts, learning.scale_stats(tagged.filter("split = 'train'")))


def _stored_frame(spark: SparkSession, folder: str, job: str) -> DataFrame:
    """The model's input rows, written for jobs that read them many times."""
    frame = learning.training_frame(_training(spark, folder), ordered=False)
    return write_table(frame, os.path.join(_run_dir(spark, job, folder), "training_frame"))


def repeat_purchase_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How well the model would have ranked the customers of every past cutoff."""
    return many_fits.backtest(_stored_frame(spark, folder, "repeat_purchase_backtest"))


def feature_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """How well the model ranks customers when it is trained without each of its features."""
    return many_fits.feature_ablation(_stored_frame(spark, folder, "feature_ablation"))


def repeat_purchase_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each customer buys again within 30 days after the last order date,
    written as a table."""
    root = _run_dir(spark, "repeat_purchase_forecast", folder)
    wh = Warehouse.read(spark, folder, store=os.path.join(root, "models"))
    known = write_table(wh.feature_panel(with_label=True), os.path.join(root, "training_dataset"))
    fitted = learning.fit_models(training.with_split(spark, known))
    today = wh.feature_panel(with_label=False, calendar=point_in_time.LiveCutoff.of(wh.stg_orders))
    return write_table(training.forecast(today, fitted), os.path.join(root, "forecast"))


def prior_classifier(spark: SparkSession, folder: str) -> DataFrame:
    tagged = training.with_split(spark, _training(spark, folder))
    prior = learning.positive_share(learning.class_sizes(tagged.filter("split = 'train'")))
    return training.score_frame(learning.score_prior(tagged, prior), "dummy_classifier")


def logistic_regression_fit(spark: SparkSession, folder: str) -> DataFrame:
    _, fitted = _fitted(spark, folder)
    return training.coefficients_frame(spark, fitted)


def score_rows(spark: SparkSession, folder: str) -> DataFrame:
    tagged, fitted = _fitted(spark, folder)
    return training.score_frame(learning.score(tagged, fitted), "logistic_regression")


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    tagged, fitted = _fitted(spark, folder)
    return learning.roc_auc(learning.score(tagged, fitted))


def binned_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    tagged, fitted = _fitted(spark, folder)
    return learning.binned_roc_auc(learning.score(tagged, fitted))


def average_precision(spark: SparkSession, folder: str) -> DataFrame:
    tagged, fitted = _fitted(spark, folder)
    return learning.average_precision(learning.score(tagged, fitted))


def threshold_metrics(spark: SparkSession, folder: str) -> DataFrame:
    tagged, fitted = _fitted(spark, folder)
    return learning.threshold_metrics(learning.score(tagged, fitted))


def partition_summary(spark: SparkSession, folder: str) -> DataFrame:
    return learning.partition_summary(training.with_split(spark, _training(spark, folder)))


def repeat_purchase_train_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Train and evaluate both models, write the JSON report, return the metric rows."""
    report, metrics = training.train_and_evaluate(_training(spark, folder))
    training.write_report(spark, report, os.path.join(_run_dir(spark, "train_evaluate", folder), "metrics_report"))
    return training.metrics_frame(spark, metrics)


def approx_daily_unique_customers(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_daily_unique_customers(_wh(spark, folder).order_fact)


def approx_distinct_products_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    wh = _stored(spark, folder, "approx_distinct_products_per_customer")
    return approximate.approx_distinct_products_per_customer(wh.dim_customers, wh.order_fact, wh.order_item_financials)


def _streamed(spark: SparkSession, folder: str, job: str) -> landing.StreamedTables:
    prepare_session(spark)
    return landing.StreamedTables(spark, folder, _state_dir(spark, job, folder))


def stream_current_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest order rows as a stream and upsert them into the current, normalised order table."""
    streamed = _streamed(spark, folder, "stream_current_orders")
    streamed.ingest((schemas.ORDERS,))
    return landing.refresh_current_orders(streamed)


def stream_order_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the five fact sources as streams and upsert the touched orders into the fact."""
    streamed = _streamed(spark, folder, "stream_order_fact")
    streamed.ingest(landing.FACT_SOURCES)
    return landing.refresh_order_fact(streamed)


def stream_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales kept current from the stream-maintained order fact, group by group."""
    streamed = _streamed(spark, folder, "stream_daily_sales")
    streamed.ingest(landing.FACT_SOURCES)
    landing.refresh_order_fact(streamed)
    return landing.refresh_daily_sales(streamed)


def order_fact_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all tables as streams, compact their changelogs and refresh the order fact from the
    compacted tables and later batches; returns the version kept of each key."""
    streamed = _streamed(spark, folder, "order_fact_compaction")
    streamed.ingest()
    compaction.compact(streamed)
    landing.refresh_order_fact(streamed)
    return compaction.kept_versions(compaction.compact(streamed))


def stream_constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all tables as streams, quarantine rows that break a rule, and list the violations."""
    streamed = _streamed(spark, folder, "stream_constraint_violations")
    streamed.ingest()
    return landing.refresh_quarantine(streamed)


def stream_freshness_watch(spark: SparkSession, folder: str) -> DataFrame:
    streamed = _streamed(spark, folder, "stream_freshness_watch")
    streamed.ingest()
    return landing.freshness_watch(streamed)
