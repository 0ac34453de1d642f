"""Score the margins of incoming statements with an anomaly model trained on warehouse data."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tallyhouse.operators.checkpoints import checkpoint
from tallyhouse.operators.frames import dataframe_from_rows
from tallyhouse.operators.isolation_forest import IsolationForest, grow_trees
from tallyhouse.plans.clean.statements import parse_amount_columns
from tallyhouse.plans.models.anomalies import SEED, flag_anomalies, with_margin
from tallyhouse.schemas import FACT_KEY, PROFIT_LOSS, RAW_PROFIT_LOSS
from tallyhouse.session import create_scratch_dir
from tallyhouse.sources.files import SharedPath
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.feeds import Feed, create_replay_feed

log = logging.getLogger(__name__)

MODEL_TABLE = "margin_model"
SCORED_TABLE = "scored_statements"
SCORED_DDL = "row_no bigint, margin_pct double, anomaly_score double, cut_off double, is_anomaly boolean"


def run_margin_stream(
    spark: SparkSession,
    feed: Feed,
    warehouse_dir: str,
    output_dir: str,
    seed: int = SEED,
) -> None:
    """Append an anomaly score and flag for each statement that has arrived since the last run.

    The first run fits the model and saves it in ``output_dir``. Later runs reuse it so that
    scores stay comparable as the warehouse changes. If there is no training data, the files are
    left unprocessed for a later run.
    """
    store = TableStore(spark, output_dir)
    if not store.has(MODEL_TABLE) and not _save_model(
        Warehouse(spark, warehouse_dir), store, seed
    ):
        log.warning("%s holds no statements to fit a model on", warehouse_dir)
        return

    forest = IsolationForest.of(store.read(MODEL_TABLE))
    incoming = feed.stream(spark, RAW_PROFIT_LOSS.ddl).withColumns(
        parse_amount_columns(RAW_PROFIT_LOSS)
    )
    scored = with_margin(incoming, ["row_no"]).withColumns(
        {
            "anomaly_score": forest.score(["margin_pct"]),
            "cut_off": lit(store.notes["cut_off"]),
        }
    )
    flagged = scored.withColumn("is_anomaly", expr("anomaly_score > cut_off"))
    feed.append(flagged, f"{store.folder}/{SCORED_TABLE}")


def scored_statements(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all statements that ``run_margin_stream`` has scored so far."""
    table_path = SharedPath(spark, output_dir) / SCORED_TABLE
    if not table_path.exists():
        return dataframe_from_rows(spark, [], SCORED_DDL)
    return spark.read.schema(SCORED_DDL).parquet(str(table_path))


def preview_margin_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived statements as a stream and return their scores."""
    output_dir = create_scratch_dir(spark)
    feed = create_replay_feed(data_dir, RAW_PROFIT_LOSS.name, output_dir)
    run_margin_stream(spark, feed, data_dir, output_dir)
    return scored_statements(spark, output_dir)


def _save_model(warehouse: Warehouse, store: TableStore, seed: int) -> bool:
    """Fit and commit the nightly margin model and its threshold. Return False if there is no data."""
    margins = checkpoint(with_margin(warehouse.table(PROFIT_LOSS), FACT_KEY))
    if margins.count:
        trees = store.stage(
            MODEL_TABLE, grow_trees(margins, FACT_KEY, ["margin_pct"], seed)
        )
        flagged = flag_anomalies(margins, ["margin_pct"], store.read_version(trees))
        store.commit(trees, notes={"cut_off": flagged.cut_off})
    return margins.count > 0
