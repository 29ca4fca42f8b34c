"""Vehicle profitability queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstat.functions.clock import CLOCK_ORIGIN, DAY
from hailstat.functions.events import has_vehicle_day
from hailstat.jobs import reconciliation
from hailstat.jobs.archive import import_archive
from hailstat.jobs.costs import import_costs, refresh_current_costs
from hailstat.models import loss_risk
from hailstat.operators import audit, cost_files, decode, profitability, reports, trends
from hailstat.operators.costs import to_loaded_records, current_costs
from hailstat.operators.days import newest_day, filter_by_day
from hailstat.sources.dataset import read_for_parsing, read_table, stream_table
from hailstat.streaming import catch_up, live_views
from hailstat.streaming import costs as cost_streams
from hailstat.tables import (
    ARCHIVE,
    CURRENT_COSTS,
    LIVE_MARGINS,
    OUTPUT_CHECKS,
    PROFITABILITY,
    TRACED_PROFITABILITY,
)
from hailstat.warehouse import Warehouse


def daily_profitability(
    spark: SparkSession,
    data_dir: str,
    day: int | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Reconcile fares with the loaded costs for one or all days, and return the written table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    reconciliation.reconcile_loaded(warehouse, *_read_inputs(spark, data_dir), day)
    return PROFITABILITY.read(warehouse)


def batch_reconciliation(
    spark: SparkSession,
    data_dir: str,
    day: int | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Run the daily job: reconcile one day (the latest by default) against its cost files."""
    warehouse = warehouse or Warehouse.scratch(spark)
    telemetry = read_table(spark, data_dir, "raw_telemetry")
    deliveries = read_for_parsing(spark, data_dir, "cost_drops")
    day = reconciliation.reconcile_files(warehouse, telemetry, deliveries, day)
    return filter_by_day(PROFITABILITY.read(warehouse), day)


def reconcile_on_arrival(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the cost deliveries, reconcile each affected day, and return the table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    _reconcile_deliveries(warehouse, data_dir, files_overwrite=False)
    return PROFITABILITY.read(warehouse)


def reconcile_rewritten_files(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream cost files that are overwritten in place, using only the latest valid version of each.

    Each result row records the source delivery of its costs.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    _reconcile_deliveries(warehouse, data_dir, files_overwrite=True)
    return TRACED_PROFITABILITY.read(warehouse)


def profitability_catch_up(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream late fares and cost corrections into the report, and return the whole table.

    If the warehouse's archive or cost table is empty, it is first seeded from the dataset.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    telemetry, loaded_costs = _read_inputs(spark, data_dir)
    if ARCHIVE.read(warehouse).isEmpty():
        import_archive(warehouse, telemetry)
    if CURRENT_COSTS.read(warehouse).isEmpty():
        import_costs(warehouse, loaded_costs)
    catch_up.start_catch_up(
        stream_table(spark, data_dir, "telemetry_messages"),
        stream_table(spark, data_dir, "cost_messages"),
        warehouse,
    ).awaitTermination()
    return PROFITABILITY.read(warehouse)


def full_day_cycle(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Process raw messages from both topics end to end, and return the latest day's report."""
    warehouse = warehouse or Warehouse.scratch(spark)
    day = cost_streams.run_day_cycle(
        stream_table(spark, data_dir, "telemetry_messages"),
        stream_table(spark, data_dir, "cost_messages"),
        warehouse,
    )
    return filter_by_day(PROFITABILITY.read(warehouse), day)


def profitability_restatement(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Apply the cost topic's corrections to the published report, and return the changed rows."""
    messages = read_for_parsing(spark, data_dir, "cost_messages")
    corrections = to_loaded_records(
        decode.accepted_messages(decode.validate_costs(messages))
    )
    restated_results = reconciliation.restate(
        _ensure_report_published(spark, data_dir, warehouse), corrections
    )
    return profitability.find_changed_results(restated_results)


def profitability_audit(
    spark: SparkSession,
    data_dir: str,
    origin: float = CLOCK_ORIGIN,
    day_seconds: float = DAY,
) -> DataFrame:
    """Measure how duplicate and misdated events affect each result's net profit and loss flag."""
    telemetry, loaded_costs = _read_inputs(spark, data_dir)
    costs = current_costs(loaded_costs, *profitability.BILLED_COST_COLUMNS)
    return audit.audit_results(telemetry, costs, origin, day_seconds)


def output_check(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Check that each day's published report has a row for every vehicle in the cost files."""
    parsed_deliveries = cost_files.parse_deliveries(
        read_for_parsing(spark, data_dir, "cost_drops")
    )
    warehouse = _ensure_report_published(spark, data_dir, warehouse)
    expected_vehicle_days = cost_files.extract_vehicle_days(parsed_deliveries)
    reconciliation.check_output(
        warehouse, PROFITABILITY.read(warehouse), expected_vehicle_days
    )
    return OUTPUT_CHECKS.read(warehouse)


def live_margin_stream(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream each vehicle's live margin: running fares minus its latest earlier day's costs."""
    warehouse = warehouse or Warehouse.scratch(spark)
    refresh_current_costs(warehouse, read_table(spark, data_dir, "daily_costs"))
    messages = stream_table(spark, data_dir, "telemetry_messages")
    live_views.start_live_margins(messages, warehouse).awaitTermination()
    return LIVE_MARGINS.read(warehouse)


def profitability_report(
    spark: SparkSession, data_dir: str, day: int = 3, required: bool = False
) -> DataFrame:
    """Return all vehicles' results for one day, ranked by ascending net profit."""
    return reports.build_daily_report(
        _compute_profitability(spark, data_dir, day), day, required
    ).drop("sim_day")


def profitability_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the latest day's results as text for the dashboard panel, lowest net profit first."""
    day = newest_day(_get_input_days(spark, data_dir))
    return reports.format_profitability_panel(
        reports.build_daily_report(_compute_profitability(spark, data_dir, day), day)
    )


def fleet_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each vehicle's state on the live topic with its latest daily result."""
    messages = read_for_parsing(spark, data_dir, "telemetry_messages")
    states = reports.get_live_vehicle_states(
        decode.timestamped_events(messages, "status", "zone")
    )
    return reports.overview(states, _compute_profitability(spark, data_dir))


def unprofitable_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every vehicle-day with a negative net profit."""
    return profitability.filter_losses(_compute_profitability(spark, data_dir))


def worst_vehicles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the `k` vehicles with the lowest net profit on each day."""
    return reports.get_bottom_k_per_day(_compute_profitability(spark, data_dir), k)


def reconciliation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily fleet totals, including total and unprofitable vehicle counts."""
    return profitability.compute_daily_totals(_compute_profitability(spark, data_dir))


def zone_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily profit by zone, assigning each vehicle to its most frequent zone that day."""
    telemetry, loaded_costs = _read_inputs(spark, data_dir)
    return profitability.compute_profit_by_zone(
        telemetry, current_costs(loaded_costs, *profitability.BILLED_COST_COLUMNS)
    )


def loss_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vehicle's streaks of consecutive unprofitable days."""
    last_day = _get_input_days(spark, data_dir).agg(F.max("sim_day")).scalar()
    return trends.find_loss_streaks(_compute_profitability(spark, data_dir), last_day)


def becoming_unprofitable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag vehicles turning unprofitable by comparing the last three days to the previous three."""
    return trends.compute_profit_trend(_compute_profitability(spark, data_dir))


def loss_risk_model(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Train and save the loss risk model, and return its scores on the three latest days."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return loss_risk.train_and_evaluate(
        warehouse, _compute_profitability(spark, data_dir)
    )


def next_day_loss_risk(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Predict each vehicle's next-day loss probability, training a model if none is saved."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return loss_risk.score_next_day(warehouse, _compute_profitability(spark, data_dir))


def cost_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each vehicle-day has telemetry, a cost record or both."""
    return profitability.coverage(*_read_inputs(spark, data_dir))


def day_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which days are closed and have both inputs, so are ready for final reconciliation."""
    return profitability.check_day_readiness(*_read_inputs(spark, data_dir))


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "raw_telemetry"), read_table(
        spark, data_dir, "daily_costs"
    )


def _compute_profitability(
    spark: SparkSession, data_dir: str, day: int | None = None
) -> DataFrame:
    """Compute profitability for one or all days without writing it to the warehouse."""
    return profitability.reconcile_loaded_costs(*_read_inputs(spark, data_dir), day)


def _reconcile_deliveries(
    warehouse: Warehouse, data_dir: str, files_overwrite: bool
) -> None:
    """Reconcile the dataset's cost files against its archive, which is read in place."""
    cost_streams.start_reconciliation_on_arrival(
        stream_table(warehouse.spark, data_dir, "cost_drops"),
        warehouse,
        read_archive=lambda *_: ARCHIVE.batches(Warehouse(warehouse.spark, data_dir)),
        files_overwrite=files_overwrite,
    ).awaitTermination()


def _get_input_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `sim_day` for every input row that contributes to the report, without reconciling."""
    telemetry, loaded_costs = (
        df.filter(has_vehicle_day()) for df in _read_inputs(spark, data_dir)
    )
    return telemetry.select("sim_day").union(loaded_costs.select("sim_day"))


def _ensure_report_published(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None
) -> Warehouse:
    """Return a warehouse with a published report, computing it from the dataset if missing."""
    warehouse = warehouse or Warehouse.scratch(spark)
    if PROFITABILITY.read(warehouse).isEmpty():
        PROFITABILITY.replace_days(warehouse, _compute_profitability(spark, data_dir))
    return warehouse
